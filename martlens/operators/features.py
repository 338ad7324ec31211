"""Model features of completed daily series: lags, rolling statistics, calendar parts.

All features of all products come from one window specification
(``partitionBy(ProductKey).orderBy(DateKey)``): one exchange and one sort for
every column, nothing crossing products.  Lags count rows, so the series must
be gap-filled first (one row per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = (7, 14, 30)
ROLLING = 7
FEATURE_SOURCES = ("SalesQuantity", "UnitPrice", "DiscountAmount")
CALENDAR = ("day_of_week", "month", "quarter", "day_of_month", "week_of_year", "is_weekend")
TARGET = "SalesQuantity"
TARGET_LAGS = tuple(f"{TARGET}_lag_{k}" for k in LAGS)
# Columns never used as model inputs: keys, names and the day's own values.
NON_FEATURES = ("DateKey", "ProductKey", "ProductName", "SalesQuantity", "SalesAmount", "UnitPrice",
                "DiscountAmount")


def feature_names(sources=FEATURE_SOURCES, lags=LAGS, window: int = ROLLING) -> list[str]:
    """The feature column names in their fixed order (21 by default)."""
    names = []
    for c in sources:
        names += [f"{c}_lag_{k}" for k in lags]
        names += [f"{c}_rolling_mean_{window}", f"{c}_rolling_std_{window}"]
    return names + list(CALENDAR)


def calendar_columns(day: str = "DateKey") -> list:
    d = F.col(day)
    return [F.weekday(d).alias("day_of_week"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
            F.dayofmonth(d).alias("day_of_month"), F.weekofyear(d).alias("week_of_year"),
            F.weekday(d).isin(5, 6).cast("int").alias("is_weekend")]


def add_features(filled: DataFrame, include_current: bool = True, lags=LAGS, window: int = ROLLING,
                 sources=FEATURE_SOURCES) -> DataFrame:
    """Add lag, rolling and calendar features to a gap-filled daily series.

    ``include_current=True`` gives rolling windows over the day and the six
    before it (the target leaks into its own features, kept for comparison);
    ``False`` covers the seven days before the row only, the form used to
    train and score models.
    """
    order = Window.partitionBy("ProductKey").orderBy("DateKey")
    frame = order.rowsBetween(-(window - 1), 0) if include_current else order.rowsBetween(-window, -1)
    cols = []
    for c in sources:
        if c not in filled.columns:
            continue
        x = F.col(c).cast("double")
        cols += [F.lag(x, k).over(order).alias(f"{c}_lag_{k}") for k in lags]
        cols += [F.avg(x).over(frame).alias(f"{c}_rolling_mean_{window}"),
                 F.stddev_samp(x).over(frame).alias(f"{c}_rolling_std_{window}")]
    return filled.select(*filled.columns, *cols, *calendar_columns())


def model_rows(features: DataFrame, how: str = "target_lags") -> DataFrame:
    """Rows fit for a model: ``target_lags`` keeps rows with all demand lags known, ``all`` drops any NULL."""
    if how == "all":
        return features.dropna()
    if how == "target_lags":
        return features.dropna(subset=list(TARGET_LAGS))
    raise ValueError("how must be 'target_lags' or 'all'")


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric columns of ``df`` that are model inputs (keys, names, targets excluded)."""
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint"}
    return [c for c, t in df.dtypes if c not in NON_FEATURES and t in numeric]
