"""Store sales kept by month: merges rewrite the months they touch, and dated reports read only theirs.

The table is a folder of Parquet partitions, ``month=2008-03-01`` and so on; sales
without a readable date have a partition of their own.  Spark overwrites the
partitions that a merge brings and leaves all others as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.dates import in_range, sale_time, to_bound, year_range
from martlens.operators.maintenance import keep_latest
from martlens.plans.sqlparts import in_range as sql_in_range
from martlens.plans.sqlparts import sale_time as sql_time
from martlens.session import run_folder
from martlens.sources.tables import read_table, stored

#: Between rows of one key: the latest version, then the latest sale, then the largest amount.
NEWEST = ["UpdateDate", "_sold", "SalesAmount"]


def with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("month", F.trunc(sale_time("DateKey"), "month"))


def latest_versions(sales: DataFrame) -> DataFrame:
    """One row per SalesKey, NULL being one value."""
    return keep_latest(sales.withColumn("_sold", sale_time("DateKey")), ["SalesKey"], NEWEST).drop("_sold")


def one_of(months: list[dt.date | None]) -> Column:
    known = F.col("month").isin([m for m in months if m is not None])
    return known | F.col("month").isNull() if None in months else known


def write_by_month(sales: DataFrame, table: str) -> None:
    with_month(sales).hint("rebalance", "month").write.partitionBy("month").parquet(table)


def read_months(spark: SparkSession, table: str, start=None, end=None) -> DataFrame:
    """The sales of a date range, both bounds optional; only the folders of its months are read."""
    sales = spark.read.parquet(table)
    lo, hi = to_bound(start), to_bound(end)
    if lo is not None:
        sales = sales.where(F.col("month") >= F.lit(lo.date().replace(day=1)))
    if hi is not None:
        sales = sales.where(F.col("month") <= F.lit(hi.date()))
    within = in_range(sale_time("DateKey"), start, end)
    return sales if within is None else sales.where(within)


def merge_by_month(spark: SparkSession, table: str, batch: DataFrame, folder: str) -> DataFrame:
    """Merge ``batch`` into the table, so that each SalesKey keeps its newest row; returns figures per month.

    A row of the batch replaces one of the table unless that is newer, and may move the
    sale to another month.  ``folder`` must be new.  It takes a backup of the months
    to be rewritten (``before``) and their new content (``after``).  So if the job stops while
    months are being replaced, either can be put in their place.
    """
    sales = spark.read.parquet(table)
    arriving = with_month(latest_versions(batch))
    held = sales.select(F.col("SalesKey").alias("_key"), F.col("UpdateDate").alias("_date"), F.col("month").alias("left"), F.lit(True).alias("held"))
    newer = F.col("held").isNull() | (F.col("UpdateDate") >= F.col("_date"))
    moves = stored(arriving.join(held, F.col("SalesKey").eqNullSafe(F.col("_key")), "left").where(newer).drop("_key", "_date"), f"{folder}/moves")
    count = lambda rows, month, name: rows.groupBy(F.col(month).alias("month")).agg(F.count("*").alias(name))
    figures = (count(sales, "month", "rows_before").unionByName(count(moves.where("held"), "left", "replaced"), allowMissingColumns=True)
               .unionByName(count(moves, "month", "arrived"), allowMissingColumns=True))
    figures = stored(figures, f"{folder}/figures")

    touched = [r.month for r in figures.where("replaced > 0 OR arrived > 0").select("month").distinct().collect()]
    old = sales.where(one_of(touched))
    old.write.partitionBy("month").parquet(f"{folder}/before")
    gone = moves.where("held").select(F.col("SalesKey").alias("_key"))
    kept = old.join(gone, F.col("SalesKey").eqNullSafe(F.col("_key")), "left_anti")
    new = kept.unionByName(moves.drop("left", "held").select(*[c for c in sales.columns if c in moves.columns]), allowMissingColumns=True)
    new.hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder}/after")
    after = spark.read.schema(sales.schema).parquet(f"{folder}/after")
    after.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table)
    # A month whose last sale moved away brings no rows, so it has to be emptied by name.
    filled = {r.month for r in after.select("month").distinct().collect()}
    for month in set(touched) - filled:
        after.drop("month").limit(0).write.mode("overwrite").parquet(f"{table}/month={month or '__HIVE_DEFAULT_PARTITION__'}")

    left = spark.read.schema(sales.schema).parquet(table).groupBy("month").agg(
        F.count("*").alias("rows_after"), F.sum("SalesAmount").alias("revenue"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (figures.unionByName(left, allowMissingColumns=True).groupBy("month")
            .agg(*map(total, ("rows_before", "replaced", "arrived", "rows_after")), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
            .withColumn("rewritten", F.col("replaced") + F.col("arrived") > 0))


def merge_sales_by_month_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the delivered sales by month and merge the incoming batch; one row per month."""
    folder = folder or run_folder(spark, "sales-by-month")
    write_by_month(latest_versions(read_table(spark, tables_dir, "fact_store_sales")), f"{folder}/sales")
    return merge_by_month(spark, f"{folder}/sales", read_table(spark, tables_dir, "store_sales_batch"), f"{folder}/merge")


def one_year_sales_report(spark: SparkSession, table: str, year: int) -> DataFrame:
    """Sale lines, units, revenue and cost per month of one year, from sales kept by month.

    Only the folders of that year are read.  Months without sales have no row; NULL
    amounts count as 0.
    """
    total = lambda name, alias: F.coalesce(F.sum(name), F.lit(0)).alias(alias)
    return (read_months(spark, table, *year_range(year)).groupBy("month")
            .agg(F.count("*").alias("sale_lines"), total("SalesQuantity", "units"), total("SalesAmount", "revenue"), total("TotalCost", "cost")))


def one_year_sales_report_job(spark: SparkSession, tables_dir: str, year: int = 2008, folder: str | None = None) -> DataFrame:
    """Keep the delivered sales by month, one row per SalesKey, and report one year of them."""
    table = f"{folder or run_folder(spark, 'sales-by-month')}/sales"
    write_by_month(latest_versions(read_table(spark, tables_dir, "fact_store_sales")), table)
    return one_year_sales_report(spark, table, year)


_NEWEST_SQL = f"ORDER BY UpdateDate DESC, {sql_time()} DESC NULLS LAST, SalesAmount DESC NULLS LAST"

#: Figures per month of the merged sales.
MERGED_MONTHS_SQL = f"""
WITH latest AS (SELECT SalesKey, UpdateDate, SalesAmount, CAST(date_trunc('month', {sql_time()}) AS DATE) AS month
                FROM fact_store_sales QUALIFY row_number() OVER (PARTITION BY SalesKey {_NEWEST_SQL}) = 1),
batch AS (SELECT SalesKey, UpdateDate, SalesAmount, CAST(date_trunc('month', {sql_time()}) AS DATE) AS month
          FROM store_sales_batch QUALIFY row_number() OVER (PARTITION BY SalesKey {_NEWEST_SQL}) = 1),
j AS (SELECT t.month AS old_month, b.month AS new_month, t.UpdateDate IS NOT NULL AS held, t.SalesAmount AS old_amount, b.SalesAmount AS new_amount,
             b.UpdateDate IS NOT NULL AND (t.UpdateDate IS NULL OR b.UpdateDate >= t.UpdateDate) AS wins
      FROM latest t FULL JOIN batch b ON t.SalesKey IS NOT DISTINCT FROM b.SalesKey),
e AS (SELECT old_month AS month, 1 AS rows_before, CAST(wins AS INT) AS replaced, 0 AS arrived,
             CASE WHEN NOT wins THEN old_amount END AS revenue FROM j WHERE held
      UNION ALL SELECT new_month, 0, 0, 1, new_amount FROM j WHERE wins)
SELECT month, CAST(sum(rows_before) AS BIGINT) AS rows_before, CAST(sum(replaced) AS BIGINT) AS replaced, CAST(sum(arrived) AS BIGINT) AS arrived,
       CAST(sum(rows_before - replaced + arrived) AS BIGINT) AS rows_after, coalesce(sum(revenue), 0) AS revenue,
       sum(replaced + arrived) > 0 AS rewritten
FROM e GROUP BY month
"""


def one_year_sales_sql(year: int = 2008) -> str:
    """Figures per month of one year of the latest versions of all sales."""
    return f"""
WITH latest AS (SELECT *, {sql_time()} AS sold FROM fact_store_sales QUALIFY row_number() OVER (PARTITION BY SalesKey {_NEWEST_SQL}) = 1)
SELECT CAST(date_trunc('month', sold) AS DATE) AS month, count(*) AS sale_lines, CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(SalesAmount), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(TotalCost), 0) AS DOUBLE) AS cost
FROM latest WHERE {sql_in_range("sold", f"{year}-01-01", f"{year}-12-31")} GROUP BY 1
"""
