"""Daily demand series per product, from raw store-sales lines.

Skew note: one product may hold a large share of the sale lines.  The lines
are collapsed to one row per (day, product) first, with Spark's map-side
partial aggregation, so everything per product afterwards handles at most one
row per calendar day of the product's span — a bound set by the calendar, not
by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.dates import sale_time

DAILY_COLUMNS = ["DateKey", "ProductKey", "ProductName", "SalesQuantity", "SalesAmount", "UnitPrice",
                 "DiscountAmount"]


def product_names(products: DataFrame) -> DataFrame:
    """Name and list price by product key; of a key listed more than once the first name by alphabet."""
    row = F.min(F.struct(F.col("ProductName").isNull(), "ProductName", "UnitPrice"))
    return (products.groupBy("ProductKey").agg(row.alias("_row"))
            .select("ProductKey", F.col("_row.ProductName").alias("_name"), F.col("_row.UnitPrice").alias("_price"),
                    F.lit(True).alias("_known")))


def prepare_sales(fact: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sale day, product name and preferred unit price of each store line.

    Returns ``(rows, rejects)``.  ``rejects`` are the lines with no readable
    sale day or no ProductKey.  The dimension price wins over the line's;
    a key missing from ``products`` is named ``Unknown Product <key>``.
    """
    if "DiscountAmount" not in fact.columns:
        fact = fact.withColumn("DiscountAmount", F.lit(0.0))
    timed = fact.withColumn("_t", sale_time("DateKey"))
    bad = F.col("_t").isNull() | F.col("ProductKey").isNull()
    rejects = timed.where(bad).drop("_t")
    rows = (timed.where(~bad).join(product_names(products), "ProductKey", "left")
            .select(F.col("SalesKey").cast("long"), F.to_date("_t").alias("DateKey"), F.col("ProductKey").cast("long"),
                    F.when(F.col("_known"), F.col("_name"))
                    .otherwise(F.concat(F.lit("Unknown Product "), F.col("ProductKey").cast("string")))
                    .alias("ProductName"),
                    F.coalesce("_price", "UnitPrice").cast("double").alias("UnitPrice"),
                    F.col("SalesQuantity").cast("long"), F.col("SalesAmount").cast("double"),
                    F.col("DiscountAmount").cast("double")))
    return rows, rejects


def daily_sales(prepared: DataFrame) -> DataFrame:
    """One row per (day, product): summed units, revenue and discount, mean price."""
    if "DiscountAmount" not in prepared.columns:
        prepared = prepared.withColumn("DiscountAmount", F.lit(0.0))
    return (prepared.groupBy("DateKey", "ProductKey", "ProductName")
            .agg(F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("long").alias("SalesQuantity"),
                 F.coalesce(F.sum("SalesAmount"), F.lit(0.0)).alias("SalesAmount"),
                 F.avg("UnitPrice").alias("UnitPrice"),
                 F.coalesce(F.sum("DiscountAmount"), F.lit(0.0)).alias("DiscountAmount"))
            .select(*DAILY_COLUMNS))


def list_products(daily: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` lowest product keys with name and totals of daily demand."""
    if not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError("limit must be an integer from 1 to 100")
    return (daily.groupBy("ProductKey")
            .agg(F.min_by("ProductName", "DateKey").alias("product_name"),
                 F.sum("SalesQuantity").cast("long").alias("total_quantity"),
                 F.avg("SalesQuantity").alias("avg_daily_quantity"),
                 F.max("SalesQuantity").cast("long").alias("max_daily_quantity"))
            .orderBy("ProductKey").limit(limit)
            .select(F.col("ProductKey").alias("product_key"), "product_name", "total_quantity",
                    "avg_daily_quantity", "max_daily_quantity"))


def available_products(daily: DataFrame) -> DataFrame:
    """Distinct product keys with any daily demand."""
    return daily.select("ProductKey").where(F.col("ProductKey").isNotNull()).distinct()


def eligible_series(daily: DataFrame, min_obs: int = 30) -> DataFrame:
    """Products with at least ``min_obs`` sale days, with first and last day."""
    return (daily.groupBy("ProductKey")
            .agg(F.count(F.lit(1)).alias("days"), F.min("DateKey").alias("first_day"),
                 F.max("DateKey").alias("last_day"))
            .where(F.col("days") >= min_obs))


def require_eligible(daily: DataFrame, product_key: int, min_obs: int = 30) -> None:
    """Fail unless the product has at least ``min_obs`` sale days."""
    days = daily.where(F.col("ProductKey") == int(product_key)).count()
    if days < min_obs:
        raise ValueError(f"product {product_key} has {days} sale days; at least {min_obs} are needed")


def fill_missing_dates(daily: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Every product's series from first to last sale day, or to ``until`` if that is later, with zero-demand days added.

    Added days get 0 units, revenue and discount; a missing price becomes the
    mean of the product's daily prices (each day once).  All products are
    filled in one pass: one row per product carries its observed days as a
    map, the calendar is generated with ``sequence`` and looked up in the map.
    The daily rows (at most one per product and day) are hash-partitioned by
    ProductKey into ``spark.sql.shuffle.partitions`` parts explicitly: they
    are few, so adaptive execution would otherwise merge them into one
    partition just before the calendar multiplies them.  The aggregate, the
    calendar and the per-product feature windows all reuse this partitioning.
    """
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_product = daily.repartition(parts, "ProductKey").groupBy("ProductKey").agg(
        F.min("DateKey").alias("_first"), F.greatest(F.max("DateKey"), F.lit(until).cast("date")).alias("_last"),
        F.first("ProductName", ignorenulls=True).alias("ProductName"),
        F.avg("UnitPrice").alias("_mean_price"),
        F.map_from_entries(F.collect_list(F.struct(
            "DateKey", F.struct("SalesQuantity", "SalesAmount", "UnitPrice", "DiscountAmount")))).alias("_obs"))
    days = per_product.select("ProductKey", "ProductName", "_mean_price", "_obs",
                              F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("DateKey"))
    day = F.col("_obs")[F.col("DateKey")]
    return days.select(
        "DateKey", "ProductKey", "ProductName",
        F.coalesce(day["SalesQuantity"], F.lit(0)).cast("long").alias("SalesQuantity"),
        F.coalesce(day["SalesAmount"], F.lit(0.0)).alias("SalesAmount"),
        F.coalesce(day["UnitPrice"], F.col("_mean_price")).alias("UnitPrice"),
        F.coalesce(day["DiscountAmount"], F.lit(0.0)).alias("DiscountAmount"))


def recent_history(filled: DataFrame, n: int = 90) -> DataFrame:
    """Each product's ``n`` latest days with ``days_back`` (0 = its last day)."""
    last = F.max("DateKey").over(Window.partitionBy("ProductKey"))
    return (filled.select("ProductKey", "DateKey", "SalesQuantity", "UnitPrice", "DiscountAmount",
                          F.datediff(last, F.col("DateKey")).alias("days_back"))
            .where(F.col("days_back") < n))


def demand_anomalies(daily: DataFrame, eligible: DataFrame, limit: float = 3.0) -> DataFrame:
    """Sale days on which a product's demand was more than ``limit`` standard deviations from its mean.

    Mean and deviation are those of the product's own sale days, the judged day included.
    """
    days = Window.partitionBy("ProductKey")
    judged = daily.join(eligible.select("ProductKey"), "ProductKey", "left_semi").withColumns({
        "usual": F.avg("SalesQuantity").over(days), "spread": F.stddev_samp("SalesQuantity").over(days)})
    off = F.col("SalesQuantity") - F.col("usual")
    return judged.where(F.abs(off) > limit * F.col("spread")).select(
        "ProductKey", "DateKey", "ProductName", "SalesQuantity", "usual", "spread", (off / F.col("spread")).alias("score"))
