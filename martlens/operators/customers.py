"""Customer measures from online orders: RFM inputs and segments, distinct customers, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.dates import sale_time
from martlens.sources.tables import stored


def customer_rfm(online: DataFrame, customers: DataFrame, as_of="2010-01-01") -> DataFrame:
    """Recency, frequency (distinct orders), money and lines per known customer.

    Skewed buyers are no problem: every measure is a mergeable aggregate, and
    the distinct-order count shuffles by (customer, order) first.
    """
    ref = dt.date.fromisoformat(str(as_of)[:10])
    rows = (online.select("CustomerKey", "SalesOrderNumber", "SalesAmount", sale_time("DateKey").alias("_t"))
            .where(F.col("_t").isNotNull() & F.col("CustomerKey").isNotNull()))
    per = rows.groupBy("CustomerKey").agg(
        F.max(F.to_date("_t")).alias("last_purchase"),
        F.countDistinct("SalesOrderNumber").alias("frequency"),
        F.sum("SalesAmount").alias("monetary"),
        F.count(F.lit(1)).alias("lines"))
    known = customers.select("CustomerKey").where(F.col("CustomerKey").isNotNull()).distinct()
    return per.join(known, "CustomerKey", "left_semi").select(
        F.col("CustomerKey").cast("long"), "last_purchase",
        F.datediff(F.lit(ref), F.col("last_purchase")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long"), F.col("monetary").cast("double"), F.col("lines").cast("long"))


def segment_customers(rfm: DataFrame, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 in recency, frequency and money; the three digits are the segment.

    ``rfm`` is the result of :func:`customer_rfm`.  A score tells in which fifth a customer
    stands by the number of customers who are strictly worse, so equal figures score alike.

    Customers are counted per value, and the counts added up over ranges of values, so no
    task sees all customers.  What remains are the lowest values of each score, at most
    fifteen numbers, with which every customer is scored in place.
    """
    figures = rfm.select("CustomerKey", (-F.col("recency_days")).cast("double").alias("recency"),
                         F.col("frequency").cast("double").alias("frequency"),
                         F.round(F.coalesce("monetary", F.lit(0.0)), 2).alias("monetary"))
    names = figures.columns[1:]
    counts = (figures.select(F.inline(F.array(*[F.struct(F.lit(n).alias("figure"), F.col(n).alias("value")) for n in names])))
              .groupBy("figure", "value").agg(F.count("*").alias("n")))
    ranges = stored(counts.repartitionByRange("figure", "value").withColumn("part", F.spark_partition_id()), f"{folder}/values")
    figure = Window.partitionBy("figure")
    before = ranges.groupBy("figure", "part").agg(F.sum("n").alias("held")).select(
        "figure", "part", F.sum("held").over(figure).alias("all"), (F.sum("held").over(figure.orderBy("part")) - F.col("held")).alias("below"))
    within = F.sum("n").over(Window.partitionBy("figure", "part").orderBy("value")) - F.col("n")
    ranked = ranges.withColumn("within", within).join(before, ["figure", "part"])
    score = (1 + F.floor(5 * (F.col("below") + F.col("within")) / F.col("all"))).cast("int")
    lowest = ranked.groupBy("figure", score.alias("score")).agg(F.min("value").alias("value")).collect()
    scores = {n: F.greatest(F.lit(1), F.lit(1), *[F.when(F.col(n) >= r.value, r.score) for r in lowest if r.figure == n]) for n in names}
    scored = figures.select("CustomerKey", *[column.alias(f"{n}_score") for n, column in scores.items()])
    return scored.withColumn("Segment", F.concat(*[F.col(f"{n}_score").cast("string") for n in names]))


def customer_retention(online: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: how many of the customers were active, and what they spent."""
    rows = (online.select("CustomerKey", "SalesAmount", F.trunc(sale_time("DateKey"), "month").alias("month"))
            .where(F.col("month").isNotNull() & F.col("CustomerKey").isNotNull()))
    months = rows.groupBy("CustomerKey", "month").agg(F.sum("SalesAmount").alias("revenue"))
    # A customer has at most one row a month, so the list is as short as the calendar.
    active = (months.groupBy("CustomerKey").agg(F.min("month").alias("first_month"), F.collect_list(F.struct("month", "revenue")).alias("m"))
              .select("first_month", F.inline("m")))
    later = F.months_between("month", "first_month").cast("int")
    cells = active.groupBy("first_month", later.alias("months_later")).agg(
        F.count("*").alias("active"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    customers = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("first_month"))
    return (cells.withColumn("customers", customers)
            .select("first_month", "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("share"), "revenue"))


def customer_sketches(online: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable sketch of the distinct customers per sale day: ``day``, ``sketch``."""
    rows = (online.select("CustomerKey", F.to_date(sale_time("DateKey")).alias("day"))
            .where(F.col("day").isNotNull() & F.col("CustomerKey").isNotNull()))
    return rows.groupBy("day").agg(F.hll_sketch_agg("CustomerKey", lg_k).alias("sketch"))


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers of each month, quarter and year, and of the whole span, from daily sketches alone."""
    day = F.col("day")
    start = {"month": F.trunc(day, "month"), "quarter": F.trunc(day, "quarter"), "year": F.trunc(day, "year")}
    length = {"month": 1, "quarter": 3, "year": 12}
    periods = [F.struct(F.lit(name).alias("period"), first.alias("start_day"), F.date_sub(F.add_months(first, length[name]), 1).alias("end_day"))
               for name, first in start.items()]
    whole = F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("start_day"), F.lit(None).cast("date").alias("end_day"))
    return (sketches.select("day", "sketch", F.inline(F.array(*periods, whole))).groupBy("period", "start_day", "end_day")
            .agg(F.min("day").alias("first"), F.max("day").alias("last"), F.count("*").alias("days"), F.hll_union_agg("sketch").alias("s"))
            .select("period", F.coalesce("start_day", "first").alias("start_day"), F.coalesce("end_day", "last").alias("end_day"), "days",
                    F.hll_sketch_estimate("s").cast("double").alias("customers")))


def approx_distinct_customers(online: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per sale month, from mergeable HLL sketches.

    ``hll_sketch_agg`` keeps small sets exactly (list mode) and bounds the
    relative error (about 1.04/sqrt(2^lg_k)) beyond; per-month sketches are
    fixed-size, so partial aggregation ships kilobytes, not keys.
    """
    rows = (online.select("CustomerKey", F.trunc(sale_time("DateKey"), "month").alias("month"))
            .where(F.col("month").isNotNull()))
    return (rows.groupBy("month").agg(F.hll_sketch_agg("CustomerKey", lg_k).alias("_sk"))
            .select("month", F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).cast("double").alias("customers")))
