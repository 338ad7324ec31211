"""Sales reports over the star schema.

Every report pre-aggregates the fact rows on the fact side (Spark's partial
aggregation absorbs hot keys such as one product or customer holding a large
share of rows) before it joins dimensions, so the shuffles carry aggregates,
not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.dates import in_range, quarter_label, sale_time
from martlens.functions.text import category_name, money_text, whole_dollar_text
from martlens.operators.common import dense_grid, dsum, one_row, wide
from martlens.session import checkpoint


def _in_range(df: DataFrame, start, end) -> DataFrame:
    cond = in_range(sale_time("DateKey"), start, end)
    return df if cond is None else df.where(cond)


def active_customers(online: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct non-null CustomerKey of online rows in the range."""
    return (_in_range(online.select("CustomerKey", "DateKey"), start, end)
            .where(F.col("CustomerKey").isNotNull())
            .select(F.col("CustomerKey").cast("long")).distinct())


def summary_stats(combined: DataFrame, segments: DataFrame, start=None, end=None) -> DataFrame:
    """One row: total revenue, distinct online customers and their most common segment.

    ``combined`` is :func:`martlens.operators.sales.combine_sales`.  The top
    segment counts segment rows of active customers; ties go to the
    alphabetically first label; ``N/A`` when there is none.
    """
    rows = _in_range(combined.select("CustomerKey", "SalesAmount", "DateKey", "channel"), start, end)
    keyed_online = (F.col("channel") == "online") & F.col("CustomerKey").isNotNull()
    # One aggregate per customer (store rows fall in the NULL group) feeds both the totals
    # and the active customers; it is kept, so the facts are read once.
    per_customer = checkpoint(rows.groupBy("CustomerKey").agg(
        F.sum("SalesAmount").alias("revenue"), F.count(F.when(keyed_online, F.lit(1))).alias("online_lines")))
    active = per_customer.where(F.col("online_lines") > 0).select("CustomerKey")
    totals = per_customer.agg(
        dsum("revenue").alias("total_revenue"),
        F.count(F.when(F.col("online_lines") > 0, F.lit(1))).alias("total_customers"))
    counts = (segments.where(F.col("Segment").isNotNull())
              .join(active, "CustomerKey", "left_semi")
              .groupBy("Segment").agg(F.count(F.lit(1)).alias("n")))
    top = counts.agg(F.min_by("Segment", F.struct(-F.col("n"), F.col("Segment"))).alias("top_segment"))
    out = one_row(totals, top)
    return out.select(
        F.col("total_revenue").cast("double"),
        F.col("total_customers").cast("long"),
        F.coalesce(F.col("top_segment"), F.lit("N/A")).alias("top_segment"),
        money_text(F.col("total_revenue")).alias("revenue_text"))


def _location_cells(online: DataFrame, customers: DataFrame, geography: DataFrame, start, end) -> DataFrame:
    """Revenue per (country, quarter), quarter NULL for rows without a sale time."""
    lines = _in_range(online.select("CustomerKey", "SalesAmount", "DateKey"), start, end)
    per_customer = (lines.where(F.col("CustomerKey").isNotNull())
                    .groupBy("CustomerKey", quarter_label(sale_time("DateKey")).alias("quarter"))
                    .agg(F.sum("SalesAmount").alias("revenue")))
    cust = customers.select("CustomerKey", "GeographyKey").where(F.col("GeographyKey").isNotNull())
    geo = geography.select("GeographyKey", F.col("RegionCountryName").alias("country"))
    return (per_customer.join(cust, "CustomerKey").join(geo, "GeographyKey")
            .groupBy("country", "quarter").agg(F.sum("revenue").alias("revenue")))


def _top_cells(online: DataFrame, customers: DataFrame, geography: DataFrame,
                      start=None, end=None, k: int = 5) -> DataFrame:
    """Cells of the top-k countries, with a NULL quarter for revenue without a sale time.

    The facts are aggregated once to (country, quarter) cells; the countries
    are ranked over those cells (a few hundred rows at most), so the fact
    table is scanned once and no join is needed to pick the top k.
    """
    cells = _location_cells(online, customers, geography, start, end)
    total = F.coalesce(F.sum("revenue").over(Window.partitionBy("country")), F.lit(0.0))
    ranked = cells.withColumn("_total", total).withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("_total"), F.asc("country"))))
    return ranked.where(F.col("_rank") <= k).select("country", "quarter", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def sales_by_location(online: DataFrame, customers: DataFrame, geography: DataFrame,
                      start=None, end=None, k: int = 5) -> DataFrame:
    """Online revenue by customer country and quarter for the top-k countries of the range."""
    return _top_cells(online, customers, geography, start, end, k).where(F.col("quarter").isNotNull())


def sales_by_location_dense(online: DataFrame, customers: DataFrame, geography: DataFrame,
                            start=None, end=None, k: int = 5) -> DataFrame:
    """The location report as a full grid of top countries × quarters, 0 in holes, plus dollar text."""
    long = _top_cells(online, customers, geography, start, end, k)
    grid = dense_grid(long, "country", "quarter", "revenue", 0.0)
    return grid.select("country", "quarter", F.col("revenue").cast("double"),
                       whole_dollar_text(F.col("revenue")).alias("revenue_text"))


def sales_by_location_wide(online: DataFrame, customers: DataFrame, geography: DataFrame,
                           start=None, end=None, k: int = 5) -> DataFrame:
    """The location report with one column per quarter (both axes sorted), 0 in holes."""
    long = sales_by_location(online, customers, geography, start, end, k)
    return wide(long, "country", "quarter", "revenue")


def sales_by_location_year(online: DataFrame, customers: DataFrame, geography: DataFrame,
                           year, k: int = 5) -> DataFrame:
    """One year's quarters of the all-time report; the countries stay the all-time top k."""
    grid = sales_by_location_dense(online, customers, geography, None, None, k)
    return grid.where(F.col("quarter").contains(str(year))).select("country", "quarter", "revenue")


def customer_segments(segments: DataFrame, online: DataFrame, start=None, end=None) -> DataFrame:
    """Customers per segment label, largest first.

    With any bound, only segment rows of customers who bought online in the
    range count; with none, every segment row counts.
    """
    seg = segments.where(F.col("Segment").isNotNull())
    if in_range(F.lit(None), start, end) is not None:
        seg = seg.join(active_customers(online, start, end), "CustomerKey", "left_semi")
    counts = seg.groupBy(F.col("Segment").alias("segment")).agg(F.count(F.lit(1)).alias("customers"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("customers"), F.asc("segment"))
    return counts.select("segment", F.col("customers").cast("long"), F.row_number().over(order).alias("rank"))


def segment_share(counts: DataFrame) -> DataFrame:
    """Each segment's share of counted customers: one decimal and whole percent."""
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    share = F.col("customers") * 100.0 / total
    return counts.select("segment", "customers", F.round(share, 1).alias("pct"),
                         F.round(share, 0).cast("long").alias("pct_round"))


def trending_products(combined: DataFrame, products: DataFrame, start=None, end=None, k: int = 10) -> DataFrame:
    """The k product names with the most units sold; equal names merge, ties by name."""
    per_key = (_in_range(combined.select("ProductKey", "SalesQuantity", "DateKey"), start, end)
               .groupBy("ProductKey").agg(F.sum("SalesQuantity").alias("qty")))
    names = products.select("ProductKey", F.col("ProductName").alias("name"))
    by_name = (per_key.join(names, "ProductKey").where(F.col("name").isNotNull())
               .groupBy("name").agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty")))
    top = by_name.orderBy(F.desc("qty"), F.asc("name")).limit(k)
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("qty"), F.asc("name"))
    return top.select("name", "qty", F.row_number().over(order).alias("rank"))


def promotion_impact(combined: DataFrame, promotions: DataFrame, products: DataFrame,
                     subcategories: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue by promotion name × product category as a full grid, 0 in empty cells."""
    per_key = (_in_range(combined.select("PromotionKey", "ProductKey", "SalesAmount", "DateKey"), start, end)
               .groupBy("PromotionKey", "ProductKey").agg(F.sum("SalesAmount").alias("revenue")))
    promo = promotions.select("PromotionKey", F.col("PromotionName").alias("promotion"))
    prod = products.select("ProductKey", "ProductSubcategoryKey")
    sub = subcategories.select("ProductSubcategoryKey",
                                                  F.col("ProductCategoryKey").cast("long").alias("category_key"))
    cells = (per_key.join(promo, "PromotionKey").join(prod, "ProductKey").join(sub, "ProductSubcategoryKey")
             .where(F.col("category_key").isNotNull())
             .groupBy("promotion", "category_key").agg(dsum("revenue").alias("revenue")))
    grid = dense_grid(cells, "promotion", "category_key", "revenue", 0.0)
    return grid.select("promotion", "category_key", category_name(F.col("category_key")).alias("category"),
                       F.col("revenue").cast("double"))


def promotion_impact_wide(combined: DataFrame, promotions: DataFrame, products: DataFrame,
                          subcategories: DataFrame, start=None, end=None) -> DataFrame:
    """Promotion impact with one column per category name, 0 in holes."""
    long = promotion_impact(combined, promotions, products, subcategories, start, end)
    return wide(long, "promotion", "category", "revenue")


def monthly_sales_kpis(store: DataFrame, online: DataFrame) -> DataFrame:
    """Monthly revenue, cost, margin, transactions, order value and change on the month before."""
    # Each channel counts its own transactions, so no row is multiplied for a second distinct count.
    channels = [rows.select(F.trunc(sale_time("DateKey"), "month").alias("month"), "SalesAmount", "TotalCost", key)
                .where(F.col("month").isNotNull()).groupBy("month")
                .agg(dsum("SalesAmount").alias("total_sales"), dsum("TotalCost").alias("total_cost"),
                     F.countDistinct(key).alias("transactions"))
                for rows, key in ((store, "SalesKey"), (online, "SalesOrderNumber"))]
    monthly = channels[0].unionByName(channels[1]).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("total_sales", "total_cost", "transactions")])
    by_month = Window.partitionBy(F.lit(0)).orderBy("month")
    prev_month = F.lag("month").over(by_month)
    prev_sales = F.lag("total_sales").over(by_month)
    previous = F.when(F.add_months(prev_month, 1) == F.col("month"), prev_sales)
    return monthly.select(
        "month", "total_sales", "total_cost",
        F.when(F.col("total_sales") != 0, (F.col("total_sales") - F.col("total_cost")) / F.col("total_sales"))
        .alias("profit_margin"),
        F.col("transactions").cast("long"),
        F.when(F.col("transactions") > 0, F.col("total_sales") / F.col("transactions")).alias("avg_order_value"),
        F.when(previous != 0, (F.col("total_sales") - previous) / previous).alias("sales_mom"))


def store_leaderboard(store: DataFrame, stores: DataFrame, year: int, target: float) -> DataFrame:
    """Stores ranked by sales in a year, with the average over stores and achievement of a target."""
    totals = (store.select("StoreKey", "SalesAmount", sale_time("DateKey").alias("t"))
              .where((F.year("t") == int(year)) & F.col("StoreKey").isNotNull())
              .groupBy("StoreKey").agg(dsum("SalesAmount").alias("total")))
    names = stores.select("StoreKey", F.col("StoreName").alias("store_name"))
    everyone = Window.partitionBy(F.lit(0))
    return (totals.join(names, "StoreKey", "left")
            .select("StoreKey", "store_name", "total",
                    F.rank().over(everyone.orderBy(F.desc("total"))).alias("rank"),
                    F.avg("total").over(everyone).alias("team_avg"),
                    (F.col("total") * 100.0 / F.lit(float(target))).alias("pct_of_target")))
