"""Time-ordered train/test split and fit metrics of demand forecasts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.session import checkpoint


#: Ranges of keys counted at a time.
RANGES = 10_000


def key_at(keys: DataFrame, place: int) -> int:
    """The key at a place, from 1 on, among the sorted whole numbers of the only column of ``keys``.

    Counts the keys in ranges, then goes on within the range that holds the place, so nothing is sorted.
    """
    key = keys.columns[0]
    low, high = keys.agg(F.min(key), F.max(key)).first()
    while low < high:
        width = (high - low) // RANGES + 1
        within = keys.where(F.col(key).between(low, high)).groupBy(F.expr(f"(`{key}` - {low}) div {width}").alias("range"))
        for found in sorted(within.count().collect()):
            if place <= found["count"]:
                break
            place -= found["count"]
        low += found["range"] * width
        high = min(high, low + width - 1)
    return low


def split_cutoff(rows: DataFrame, share: float = 0.8) -> tuple[int, object, int | None]:
    """Where the first ``floor(share × N)`` rows in (DateKey, ProductKey) order end.

    Returns ``(train_rows, cutoff_day, cutoff_product)``: train rows are those
    before ``cutoff_day``, and on ``cutoff_day`` those with ProductKey up to
    ``cutoff_product``.  Only per-day counts (one row per day) are ranked; the data
    itself is never sorted.
    """
    per_day = rows.groupBy("DateKey").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy(F.lit(0)).orderBy("DateKey")
    per_day = per_day.select("DateKey", "n",
                             F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("through"),
                             F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"))
    first = per_day.where(F.col("through") >= F.floor(F.col("total") * F.lit(share))).orderBy("DateKey").limit(1)
    found = first.collect()
    if not found:
        return 0, None, None
    day, n, through, total = found[0]["DateKey"], found[0]["n"], found[0]["through"], found[0]["total"]
    train_rows = int(math.floor(total * share))
    k = train_rows - (through - n)
    if k <= 0:
        return train_rows, day, None
    return train_rows, day, key_at(rows.where(F.col("DateKey") == F.lit(day)).select("ProductKey"), k)


def with_split(rows: DataFrame, share: float = 0.8) -> DataFrame:
    """Label each row 'train' (the earliest ``share`` of rows) or 'test'.

    The rows are read three times (day counts, the cutoff day, labelling), so
    they are checkpointed once first rather than recomputed.
    """
    rows = checkpoint(rows)
    _, day, product = split_cutoff(rows, share)
    if day is None:
        return rows.withColumn("split", F.lit("test"))
    d = F.col("DateKey")
    on_cut = (d == F.lit(day)) & (F.col("ProductKey") <= F.lit(product)) if product is not None else F.lit(False)
    return rows.withColumn("split", F.when((d < F.lit(day)) | on_cut, "train").otherwise("test"))


def temporal_split(rows: DataFrame, share: float = 0.8) -> DataFrame:
    """``ProductKey, DateKey, split`` for every row, time-ordered 80/20 by default."""
    return with_split(rows.select("ProductKey", "DateKey"), share)


def _clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def metric_columns(y: Column, p: Column, lower: Column | None = None, upper: Column | None = None) -> list[Column]:
    """Aggregates of fit quality: rows, rmse, mape, wape, interval width and coverage."""
    err = y - p
    cols = [F.count(F.lit(1)).alias("rows"),
            _clip(F.sqrt(F.avg(err * err)), 0.0, 1e6).alias("rmse"),
            _clip(F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(1e-8))) * 100.0, 0.0, 100000.0).alias("mape"),
            F.when(F.sum(F.abs(y)) != 0, F.sum(F.abs(err)) / F.sum(F.abs(y))).alias("wape")]
    if lower is not None and upper is not None:
        cols += [F.avg(upper - lower).alias("interval_width"),
                 F.avg(((lower <= y) & (y <= upper)).cast("double")).alias("interval_coverage")]
    return cols


def fit_metrics(scored: DataFrame, y: str = "actual", p: str = "predicted", lower: str | None = "lower",
                upper: str | None = "upper", by: str = "split") -> DataFrame:
    """One row of metrics per value of ``by``."""
    lo = F.col(lower).cast("double") if lower else None
    hi = F.col(upper).cast("double") if upper else None
    return scored.groupBy(by).agg(*metric_columns(F.col(y).cast("double"), F.col(p).cast("double"), lo, hi))
