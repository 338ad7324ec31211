"""Referential health of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Foreign keys of the star schema: (child table, column, parent table); the
# parent's key column has the same name.
RELATIONSHIPS = [
    ("fact_store_sales", "ProductKey", "dim_product"),
    ("fact_store_sales", "PromotionKey", "dim_promotion"),
    ("fact_store_sales", "StoreKey", "dim_store"),
    ("fact_online_sales", "ProductKey", "dim_product"),
    ("fact_online_sales", "PromotionKey", "dim_promotion"),
    ("fact_online_sales", "CustomerKey", "dim_customer"),
    ("customer_segments", "CustomerKey", "dim_customer"),
    ("dim_customer", "GeographyKey", "dim_geography"),
    ("dim_product", "ProductSubcategoryKey", "dim_product_subcategory"),
]


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relationship: child rows, NULL keys, orphan rows and keys, and repeated parent keys.

    ``tables`` holds every table named in ``RELATIONSHIPS``.  Each is read once: its rows
    name their keys in all relationships, and one aggregate counts how often a key occurs
    on either side, so hot keys are combined before the shuffle and nothing is joined.
    """
    spark = next(iter(tables.values())).sparkSession
    # One entry without counts each, so that a relationship of empty tables has a row too.
    uses = spark.createDataFrame([(i, None, 0, 0) for i in range(len(RELATIONSHIPS))],
                                 "relationship int, key long, in_child int, in_parent int")
    for name, table in tables.items():
        uses = uses.union(table.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("relationship"), F.col(column).cast("long").alias("key"),
                     F.lit(int(name == child)).alias("in_child"), F.lit(int(name == parent)).alias("in_parent"))
            for i, (child, column, parent) in enumerate(RELATIONSHIPS) if name in (child, parent)]))))
    per_key = uses.groupBy("relationship", "key").agg(F.sum("in_child").alias("n"), F.sum("in_parent").alias("parents"))
    known = F.col("key").isNotNull()
    orphan = known & (F.col("parents") == 0)
    names = F.array(*[F.struct(*[F.lit(part).alias(column) for part, column in
                                 zip(r, ("child_table", "child_column", "parent_table"), strict=True)]) for r in RELATIONSHIPS])
    return (per_key.groupBy("relationship").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_keys"),
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
        F.count_if(known & (F.col("parents") > 1)).alias("parent_duplicate_keys"))
        .select(names[F.col("relationship")].alias("names"), "*").select("names.*", "rows", "null_keys", "orphan_rows",
                                                                        "orphan_keys", "parent_duplicate_keys"))


# The column of each table in which no value should occur twice.
UNIQUE_KEYS = {
    "fact_store_sales": "SalesKey",
    "store_sales_batch": "SalesKey",
    "fact_online_sales": "OnlineSalesKey",
    "dim_product": "ProductKey",
    "dim_product_subcategory": "ProductSubcategoryKey",
    "dim_promotion": "PromotionKey",
    "dim_customer": "CustomerKey",
    "customer_segments": "CustomerKey",
    "dim_geography": "GeographyKey",
    "dim_store": "StoreKey",
}


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """Key values that more than one row holds: ``key_value``, ``rows``, and how many different ``versions`` they have.

    NULL is a value like any other.  Only the rows of repeated keys are compared as a whole.
    """
    counts = table.groupBy(F.col(key).cast("long").alias("key_value")).agg(F.count("*").alias("rows")).where("rows > 1")
    content = table.select(F.col(key).cast("long").alias("key"), F.struct(*table.columns).alias("content"))
    held = content.join(counts, F.col("key").eqNullSafe(F.col("key_value")))
    return (held.groupBy("key_value", "rows", "content").agg(F.lit(1).alias("one")).groupBy("key_value", "rows")
            .agg(F.count("*").alias("versions")))


def assert_unique(table: DataFrame, key: str, name: str = "table") -> DataFrame:
    """The table itself, if no value of ``key`` occurs twice; else an error that names some that do."""
    found = repeated_keys(table, key).orderBy("key_value").limit(5).collect()
    if found:
        raise ValueError(f"{key} of {name} is not unique: " + ", ".join(f"{r.key_value} ({r.rows} rows)" for r in found))
    return table
