"""Streaming jobs: upsert, validation and running reports over files as they arrive.

Each job reads a file source with Structured Streaming and keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped.
Outputs are written per micro-batch inside ``foreachBatch``; a micro-batch
replayed after a failure replaces its own earlier output instead of doubling it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions.dates import quarter_label, sale_time
from martlens.operators import maintenance as M
from martlens.operators.series import DAILY_COLUMNS, product_names
from martlens.plans.sqlparts import quarter, sale_time as sql_time
from martlens.session import checkpoint, exists, run_folder
from martlens.sources.managed import ManagedTable, open_database
from martlens.sources.tables import read_table, table_path


def file_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over the files of table ``name`` (its schema taken from the files present)."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    source = f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str):
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# -- upsert ------------------------------------------------------------------

def merge_batch(managed: ManagedTable, batch: DataFrame, key: str = "SalesKey", order_col: str = "UpdateDate",
                marker_col: str = "ETLLoadID") -> None:
    """Merge one micro-batch into the managed table as a new version; only the micro-batch is written.

    Rows carrying ``marker_col`` came from a batch and beat table rows with
    the same stamp, whatever micro-batch brought them.  So the result does not
    depend on how the stream was split, and a micro-batch replayed after a stop
    changes nothing.
    """
    managed.merge(batch, key, f"`{order_col}`, `{marker_col}` IS NOT NULL")


def stream_upsert(managed: ManagedTable, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Apply a stream of incoming rows to a managed table as keyed upserts."""
    _run(stream.writeStream.foreachBatch(lambda df, _: merge_batch(managed, df)), checkpoint)
    return managed.read()


def stream_upsert_store_sales_job(spark: SparkSession, tables_dir: str, work: str | None = None,
                                  database: str | None = None) -> DataFrame:
    """Merge the incoming store-sales files into the managed table as a stream; returns the final table.

    ``work`` keeps the stream's progress and ``database`` the table, so give both or neither.
    """
    work, managed = work or run_folder(spark, "stream-upsert"), ManagedTable(spark, open_database(spark, database), "fact_store_sales")
    if not managed.exists():
        if exists(spark, f"{work}/checkpoint"):
            raise RuntimeError(f"the stream in {work} has made progress, but its table is not in the catalog")
        managed.replace(read_table(spark, tables_dir, "fact_store_sales"))
    return stream_upsert(managed, file_stream(spark, tables_dir, "store_sales_batch", 1), f"{work}/checkpoint")


# -- validation ----------------------------------------------------------------

def stream_validate_store_sales_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Validate store lines as they stream in; returns the whole quarantine.

    Each micro-batch writes its lines once, with a folder for each reason; those without one passed.
    """
    work = work or run_folder(spark, "stream-validate")
    products = read_table(spark, tables_dir, "dim_product")

    def each(df, epoch):
        checked = M.validate_sales(df, products)
        checked.write.mode("overwrite").partitionBy("reason").parquet(f"{work}/lines/epoch={epoch}")

    _run(file_stream(spark, tables_dir, "fact_store_sales").writeStream.foreachBatch(each), f"{work}/checkpoint")
    schema = read_table(spark, tables_dir, "fact_store_sales").schema.add("epoch", "long").add("reason", "string")
    lines = f"{work}/lines"
    return M.quarantine(spark.read.schema(schema).parquet(lines) if exists(spark, lines) else spark.createDataFrame([], schema))


# -- running aggregates --------------------------------------------------------

def keyed_table_sink(work: str, keys: list[str], part: Column | None = None):
    """foreachBatch sink that replaces the rows of updated keys in a table kept by ``part``.

    ``part`` is computed from the keys, such as the month; only the parts that a micro-batch
    touches are read and rewritten.  Without it the table is one part.  The new
    content of these parts is written beside the table first.  So after a stop at any
    point the replayed micro-batch finds either the old parts or their full new content.
    """
    part = F.lit(0) if part is None else part

    def each(df, epoch):
        spark, table, change = df.sparkSession, f"{work}/table", f"{work}/changes/{epoch}"
        schema = df.withColumn("_part", part).schema
        if not exists(spark, f"{change}/_SUCCESS"):
            updated = checkpoint(df.withColumn("_part", part))
            if exists(spark, table):
                touched = [r[0] for r in updated.select("_part").distinct().collect()]
                old, new = spark.read.schema(schema).parquet(table).where(F.col("_part").isin(touched)), updated.select(*keys)
                updated = old.join(new, [old[k].eqNullSafe(new[k]) for k in keys], "left_anti").unionByName(updated)
            updated.write.mode("overwrite").partitionBy("_part").parquet(change)
        (spark.read.schema(schema).parquet(change).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_part").parquet(table))
    return each


def _final(spark: SparkSession, work: str, schema: str) -> DataFrame:
    if not exists(spark, f"{work}/table"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{work}/table").drop("_part")


def stream_daily_sales_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily demand per product kept current while store lines stream in (late lines included)."""
    work = work or run_folder(spark, "stream-daily")
    products = product_names(read_table(spark, tables_dir, "dim_product"))
    lines = file_stream(spark, tables_dir, "fact_store_sales")
    prepared = (lines.withColumn("_t", sale_time("DateKey"))
                .where(F.col("_t").isNotNull() & F.col("ProductKey").isNotNull())
                .join(products, "ProductKey", "left")
                .select(F.to_date("_t").alias("DateKey"), "ProductKey",
                        F.when(F.col("_known"), F.col("_name"))
                        .otherwise(F.concat(F.lit("Unknown Product "), F.col("ProductKey").cast("string")))
                        .alias("ProductName"),
                        F.coalesce("_price", "UnitPrice").alias("UnitPrice"), "SalesQuantity", "SalesAmount",
                        "DiscountAmount"))
    daily = prepared.groupBy("DateKey", "ProductKey", "ProductName").agg(
        F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("long").alias("SalesQuantity"),
        F.coalesce(F.sum("SalesAmount"), F.lit(0.0)).alias("SalesAmount"),
        F.avg("UnitPrice").alias("UnitPrice"),
        F.coalesce(F.sum("DiscountAmount"), F.lit(0.0)).alias("DiscountAmount")).select(*DAILY_COLUMNS)
    month = F.year("DateKey") * 100 + F.month("DateKey")
    _run(daily.writeStream.outputMode("update").foreachBatch(keyed_table_sink(work, ["DateKey", "ProductKey"], month)),
         f"{work}/checkpoint")
    return _final(spark, work, "DateKey date, ProductKey long, ProductName string, SalesQuantity long, "
                               "SalesAmount double, UnitPrice double, DiscountAmount double")


def stream_location_revenue_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running online revenue per customer country and quarter, all countries."""
    work = work or run_folder(spark, "stream-location")
    customers = read_table(spark, tables_dir, "dim_customer").select("CustomerKey", "GeographyKey")
    geo = read_table(spark, tables_dir, "dim_geography").select(
        "GeographyKey", F.col("RegionCountryName").alias("country"))
    lines = file_stream(spark, tables_dir, "fact_online_sales")
    counted = (lines.select("CustomerKey", "SalesAmount", sale_time("DateKey").alias("_t"))
               .where(F.col("_t").isNotNull())
               .join(customers, "CustomerKey").join(geo, "GeographyKey"))
    agg = counted.groupBy("country", quarter_label(F.col("_t")).alias("quarter")).agg(
        F.sum("SalesAmount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    _run(agg.writeStream.outputMode("update").foreachBatch(keyed_table_sink(work, ["country", "quarter"])),
         f"{work}/checkpoint")
    return _final(spark, work, "country string, quarter string, revenue double, lines long")


def stream_trending_products_job(spark: SparkSession, tables_dir: str, k: int = 10,
                                 work: str | None = None) -> DataFrame:
    """Running top-k product names by units sold over the online stream."""
    work = work or run_folder(spark, "stream-trending")
    names = read_table(spark, tables_dir, "dim_product").select("ProductKey", F.col("ProductName").alias("name"))
    lines = file_stream(spark, tables_dir, "fact_online_sales")
    per_name = (lines.select("ProductKey", "SalesQuantity").join(names, "ProductKey")
                .where(F.col("name").isNotNull())
                .groupBy("name").agg(F.sum("SalesQuantity").cast("long").alias("qty")))
    _run(per_name.writeStream.outputMode("update").foreachBatch(keyed_table_sink(work, ["name"])),
         f"{work}/checkpoint")
    totals = _final(spark, work, "name string, qty long")
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("qty"), F.asc("name"))
    return (totals.orderBy(F.desc("qty"), F.asc("name")).limit(k)
            .select("name", "qty", F.row_number().over(order).alias("rank")))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB) of the final results.

LOCATION_REVENUE_ALL_SQL = f"""
SELECT g.RegionCountryName AS country, {quarter(sql_time('o.DateKey'))} AS quarter,
       sum(o.SalesAmount) AS revenue, count(*) AS lines
FROM fact_online_sales o JOIN dim_customer c ON o.CustomerKey = c.CustomerKey
     JOIN dim_geography g ON c.GeographyKey = g.GeographyKey
WHERE {sql_time('o.DateKey')} IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_ONLINE_SQL = """
WITH n AS (SELECT p.ProductName AS name, CAST(sum(o.SalesQuantity) AS BIGINT) AS qty
           FROM fact_online_sales o JOIN dim_product p ON o.ProductKey = p.ProductKey
           WHERE p.ProductName IS NOT NULL GROUP BY 1)
SELECT name, qty, CAST(row_number() OVER (ORDER BY qty DESC, name) AS INTEGER) AS rank
FROM n ORDER BY qty DESC, name LIMIT 10
"""
