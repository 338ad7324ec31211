"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(online: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products with the orders that hold both, those that hold each, and their lift.

    Lift compares the orders with both products to those expected if the two were bought
    independently.  An order counts once, whatever its quantities or repeated lines.
    """
    baskets = (online.where(F.col("ProductKey").isNotNull() & F.col("SalesOrderNumber").isNotNull())
               .groupBy("SalesOrderNumber").agg(F.array_sort(F.collect_set(F.col("ProductKey").cast("long"))).alias("held")))
    # One pass gives the orders of each product (no partner), of each pair, and of all (no product).
    partners = F.transform("held", lambda a, i: F.transform(
        F.concat(F.array(F.lit(None).cast("long")), F.slice("held", i + 2, F.size("held"))), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    alone = F.array(F.struct(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")))
    counts = baskets.select(F.inline(F.concat(alone, F.flatten(partners)))).groupBy("a", "b").agg(F.count("*").alias("n"))
    names = products.groupBy("ProductKey").agg(F.min("ProductName").alias("name"))
    single = counts.where("a IS NOT NULL AND b IS NULL").select(F.col("a").alias("key"), F.col("n").alias("orders"))
    named = single.join(names, single["key"] == names["ProductKey"], "left").select(
        "key", "orders", F.coalesce("name", F.concat(F.lit("Unknown Product "), F.col("key").cast("string"))).alias("name"))
    first, second = ([F.col(c).alias(f"{c}_{side}") for c in ("key", "orders", "name")] for side in "ab")
    orders = counts.where("a IS NULL").select(F.col("n").alias("all_orders"))
    lift = F.col("n") * F.col("all_orders") / (F.col("orders_a") * F.col("orders_b"))
    return (counts.where("b IS NOT NULL").join(named.select(*first), F.col("a") == F.col("key_a"))
            .join(named.select(*second), F.col("b") == F.col("key_b")).crossJoin(orders)
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "name_a", "name_b", F.col("n").alias("orders_together"),
                    "orders_a", "orders_b", lift.alias("lift")))
