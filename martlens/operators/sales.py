"""The combined sales view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARED_COLUMNS = ["ProductKey", "PromotionKey", "SalesQuantity", "SalesAmount", "DateKey"]


def combine_sales(store: DataFrame, online: DataFrame) -> DataFrame:
    """Store and online lines as one bag on their shared columns.

    Adds ``channel`` ('store'/'online') and ``CustomerKey`` (NULL for store
    rows).  Nothing is filtered or de-duplicated.
    """
    s = store.select(*SHARED_COLUMNS, F.lit("store").alias("channel"),
                     F.lit(None).cast("long").alias("CustomerKey"))
    o = online.select(*SHARED_COLUMNS, F.lit("online").alias("channel"),
                      F.col("CustomerKey").cast("long"))
    return s.unionByName(o)
