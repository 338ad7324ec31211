"""Report jobs over a folder of star-schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.dates import sale_time, strict_day, year_range
from martlens.operators import reports as R
from martlens.operators.sales import combine_sales
from martlens.plans.sqlparts import in_range, quarter, sale_time as sql_time
from martlens.sources.managed import ManagedTable, open_database
from martlens.sources.tables import read_optional, read_table

SEGMENTS_SCHEMA = "CustomerKey long, Segment string"


def _combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combine_sales(read_table(spark, tables_dir, "fact_store_sales"),
                         read_table(spark, tables_dir, "fact_online_sales"))


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_optional(spark, tables_dir, "customer_segments", SEGMENTS_SCHEMA)


def combine_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and online lines as one view, marked by channel."""
    return _combined(spark, tables_dir)


def parse_sale_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw sale-day text with its lenient and strict reading."""
    texts = (read_table(spark, tables_dir, "fact_store_sales").select("DateKey")
             .unionByName(read_table(spark, tables_dir, "fact_online_sales").select("DateKey"))
             .distinct())
    return texts.select(F.col("DateKey").alias("raw_text"), sale_time("DateKey").alias("lenient"),
                        strict_day("DateKey").alias("strict"))


def summary_stats_job(spark: SparkSession, tables_dir: str, start="2008-01-01", end="2008-12-31") -> DataFrame:
    """Headline figures of a date range; a missing segments table gives 'N/A'."""
    return R.summary_stats(_combined(spark, tables_dir), _segments(spark, tables_dir), start, end)


def _location_inputs(spark, tables_dir):
    return (read_table(spark, tables_dir, "fact_online_sales"), read_table(spark, tables_dir, "dim_customer"),
            read_table(spark, tables_dir, "dim_geography"))


def sales_by_location_job(spark: SparkSession, tables_dir: str, start="2007-01-01", end="2009-12-31",
                          k: int = 5) -> DataFrame:
    """Online revenue by country and quarter for the top-k countries."""
    return R.sales_by_location(*_location_inputs(spark, tables_dir), start, end, k)


def sales_by_location_dense_job(spark: SparkSession, tables_dir: str, start="2007-01-01", end="2009-12-31",
                                k: int = 5) -> DataFrame:
    """The location report as a full country × quarter grid with dollar text."""
    return R.sales_by_location_dense(*_location_inputs(spark, tables_dir), start, end, k)


def sales_by_location_year_job(spark: SparkSession, tables_dir: str, year: int = 2008, k: int = 5) -> DataFrame:
    """One year's quarters of the all-time top-k country grid."""
    return R.sales_by_location_year(*_location_inputs(spark, tables_dir), year, k)


def customer_segments_job(spark: SparkSession, tables_dir: str, start="2008-01-01", end="2008-12-31") -> DataFrame:
    """Customers per segment, active customers only when a range is given."""
    return R.customer_segments(_segments(spark, tables_dir), read_table(spark, tables_dir, "fact_online_sales"),
                               start, end)


def segment_share_job(spark: SparkSession, tables_dir: str, start="2008-01-01", end="2008-12-31") -> DataFrame:
    """Share of each segment among counted customers."""
    counts = customer_segments_job(spark, tables_dir, start, end).select("segment", "customers")
    return R.segment_share(counts)


def trending_products_job(spark: SparkSession, tables_dir: str, start="2009-01-01", end="2009-12-31",
                          k: int = 10) -> DataFrame:
    """Top-k product names by units sold, store and online together."""
    return R.trending_products(_combined(spark, tables_dir), read_table(spark, tables_dir, "dim_product"),
                               start, end, k)


def promotion_impact_job(spark: SparkSession, tables_dir: str, start="2009-01-01", end="2009-12-31") -> DataFrame:
    """Revenue grid of promotion × product category."""
    return R.promotion_impact(_combined(spark, tables_dir), read_table(spark, tables_dir, "dim_promotion"),
                              read_table(spark, tables_dir, "dim_product"),
                              read_table(spark, tables_dir, "dim_product_subcategory"), start, end)


def monthly_sales_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly dashboard figures over store and online sales."""
    return R.monthly_sales_kpis(read_table(spark, tables_dir, "fact_store_sales"),
                                read_table(spark, tables_dir, "fact_online_sales"))


def store_leaderboard_job(spark: SparkSession, tables_dir: str, year: int = 2009, target: float = 500000.0) -> DataFrame:
    """Stores ranked by a year's sales against a target."""
    return R.store_leaderboard(read_table(spark, tables_dir, "fact_store_sales"),
                               read_table(spark, tables_dir, "dim_store"), year, target)


def year_reports(spark: SparkSession, tables_dir: str, year="all") -> dict[str, DataFrame]:
    """Every dashboard report for one year filter (2007, 2008, 2009 or 'all')."""
    start, end = year_range(year)
    location = (R.sales_by_location_dense(*_location_inputs(spark, tables_dir), None, None)
                if start is None else
                R.sales_by_location_year(*_location_inputs(spark, tables_dir), year)
                .withColumn("revenue_text", F.concat(F.lit("$"), F.format_number(F.round("revenue", 0), 0))))
    segments = customer_segments_job(spark, tables_dir, start, end)
    return {
        "summary": summary_stats_job(spark, tables_dir, start, end),
        "location": location,
        "segments": segments,
        "segment_share": R.segment_share(segments.select("segment", "customers")),
        "trending": trending_products_job(spark, tables_dir, start, end),
        "promotion": promotion_impact_job(spark, tables_dir, start, end),
    }


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB, tables registered as views under their names).

_T = sql_time("DateKey")

COMBINED_SALES_SQL = """
SELECT ProductKey, PromotionKey, SalesQuantity, SalesAmount, DateKey, 'store' AS channel,
       CAST(NULL AS BIGINT) AS CustomerKey FROM fact_store_sales
UNION ALL
SELECT ProductKey, PromotionKey, SalesQuantity, SalesAmount, DateKey, 'online' AS channel,
       CustomerKey FROM fact_online_sales
"""

SALE_DATE_READINGS_SQL = f"""
SELECT raw_text, {sql_time('raw_text')} AS lenient,
       CASE WHEN regexp_full_match(raw_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(raw_text, '%Y-%m-%d') END AS strict
FROM (SELECT DISTINCT DateKey AS raw_text FROM
      (SELECT DateKey FROM fact_store_sales UNION ALL SELECT DateKey FROM fact_online_sales))
"""


def summary_stats_sql(start="2008-01-01", end="2008-12-31") -> str:
    return f"""
WITH c AS ({COMBINED_SALES_SQL}),
r AS (SELECT * FROM c WHERE {in_range(_T, start, end)}),
act AS (SELECT DISTINCT CustomerKey FROM r WHERE channel = 'online' AND CustomerKey IS NOT NULL),
seg AS (SELECT Segment, count(*) AS n FROM customer_segments
        WHERE Segment IS NOT NULL AND CustomerKey IN (SELECT CustomerKey FROM act) GROUP BY Segment),
top AS (SELECT Segment FROM seg ORDER BY n DESC, Segment ASC LIMIT 1)
SELECT CAST(coalesce((SELECT sum(SalesAmount) FROM r), 0) AS DOUBLE) AS total_revenue,
       (SELECT count(*) FROM act) AS total_customers,
       coalesce((SELECT Segment FROM top), 'N/A') AS top_segment,
       '$' || format('{{:,.2f}}', CAST(coalesce((SELECT sum(SalesAmount) FROM r), 0) AS DOUBLE)) AS revenue_text
"""


def _location_cells_sql(start, end) -> str:
    t = sql_time("o.DateKey")
    return f"""
cells AS (
  SELECT g.RegionCountryName AS country,
         CASE WHEN {t} IS NOT NULL THEN {quarter(t)} END AS quarter,
         sum(o.SalesAmount) AS revenue
  FROM fact_online_sales o JOIN dim_customer c ON o.CustomerKey = c.CustomerKey
       JOIN dim_geography g ON c.GeographyKey = g.GeographyKey
  WHERE {in_range(t, start, end)}
  GROUP BY 1, 2),
top AS (SELECT country FROM cells GROUP BY country
        ORDER BY coalesce(sum(revenue), 0) DESC, country ASC LIMIT 5)"""


def sales_by_location_sql(start="2007-01-01", end="2009-12-31") -> str:
    return f"""
WITH {_location_cells_sql(start, end)}
SELECT country, quarter, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue
FROM cells WHERE quarter IS NOT NULL AND country IN (SELECT country FROM top)
"""


def sales_by_location_dense_sql(start="2007-01-01", end="2009-12-31") -> str:
    return f"""
WITH {_location_cells_sql(start, end)},
long AS (SELECT * FROM cells WHERE quarter IS NOT NULL AND country IN (SELECT country FROM top)),
grid AS (SELECT t.country, q.quarter FROM top t, (SELECT DISTINCT quarter FROM long) q)
SELECT g.country, g.quarter, CAST(coalesce(l.revenue, 0) AS DOUBLE) AS revenue,
       '$' || format('{{:,.0f}}', round(coalesce(l.revenue, 0))) AS revenue_text
FROM grid g LEFT JOIN long l ON g.country = l.country AND g.quarter = l.quarter
"""


def sales_by_location_year_sql(year: int = 2008) -> str:
    return f"""
WITH {_location_cells_sql(None, None)},
long AS (SELECT * FROM cells WHERE quarter IS NOT NULL AND country IN (SELECT country FROM top)),
grid AS (SELECT t.country, q.quarter FROM top t, (SELECT DISTINCT quarter FROM long) q)
SELECT g.country, g.quarter, CAST(coalesce(l.revenue, 0) AS DOUBLE) AS revenue
FROM grid g LEFT JOIN long l ON g.country = l.country AND g.quarter = l.quarter
WHERE contains(g.quarter, '{year}')
"""


def customer_segments_sql(start="2008-01-01", end="2008-12-31") -> str:
    flt = "TRUE"
    if start or end:
        flt = f"""CustomerKey IN (SELECT CustomerKey FROM fact_online_sales
                 WHERE CustomerKey IS NOT NULL AND {in_range(_T, start, end)})"""
    return f"""
SELECT Segment AS segment, count(*) AS customers,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Segment ASC) AS INTEGER) AS rank
FROM customer_segments WHERE Segment IS NOT NULL AND {flt} GROUP BY Segment
"""


def segment_share_sql(start="2008-01-01", end="2008-12-31") -> str:
    return f"""
WITH c AS ({customer_segments_sql(start, end)})
SELECT segment, customers, round(100.0 * customers / sum(customers) OVER (), 1) AS pct,
       CAST(round(100.0 * customers / sum(customers) OVER ()) AS BIGINT) AS pct_round
FROM c
"""


def trending_products_sql(start="2009-01-01", end="2009-12-31", k: int = 10) -> str:
    return f"""
WITH c AS ({COMBINED_SALES_SQL}),
n AS (SELECT p.ProductName AS name, CAST(sum(c.SalesQuantity) AS BIGINT) AS qty
      FROM c JOIN dim_product p ON c.ProductKey = p.ProductKey
      WHERE {in_range(sql_time('c.DateKey'), start, end)} AND p.ProductName IS NOT NULL
      GROUP BY 1)
SELECT name, qty, CAST(row_number() OVER (ORDER BY qty DESC, name ASC) AS INTEGER) AS rank
FROM n ORDER BY qty DESC, name ASC LIMIT {k}
"""


# Names of the eight product categories, by key, for the SQL side.
_CATEGORY_CASE = """CASE {k} WHEN 1 THEN 'Audio Devices' WHEN 2 THEN 'TV & Video' WHEN 3 THEN 'Computers'
  WHEN 4 THEN 'Cameras & Imaging' WHEN 5 THEN 'Mobile Phones & Accessories'
  WHEN 6 THEN 'Media & Entertainment Content' WHEN 7 THEN 'Gaming' WHEN 8 THEN 'Home Appliances'
  ELSE 'Category ' || CAST({k} AS VARCHAR) END"""


def promotion_impact_sql(start="2009-01-01", end="2009-12-31") -> str:
    return f"""
WITH c AS ({COMBINED_SALES_SQL}),
cells AS (SELECT pr.PromotionName AS promotion, s.ProductCategoryKey AS category_key, sum(c.SalesAmount) AS revenue
          FROM c JOIN dim_promotion pr ON c.PromotionKey = pr.PromotionKey
               JOIN dim_product p ON c.ProductKey = p.ProductKey
               JOIN dim_product_subcategory s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
          WHERE {in_range(sql_time('c.DateKey'), start, end)} AND s.ProductCategoryKey IS NOT NULL
          GROUP BY 1, 2),
grid AS (SELECT p.promotion, k.category_key FROM (SELECT DISTINCT promotion FROM cells) p,
                                                  (SELECT DISTINCT category_key FROM cells) k)
SELECT g.promotion, g.category_key, {_CATEGORY_CASE.format(k='g.category_key')} AS category,
       CAST(coalesce(c.revenue, 0) AS DOUBLE) AS revenue
FROM grid g LEFT JOIN cells c ON g.promotion = c.promotion AND g.category_key = c.category_key
"""


MONTHLY_SALES_KPIS_SQL = f"""
WITH r AS (
  SELECT CAST(SalesKey AS VARCHAR) AS store_tx, NULL AS online_tx, SalesAmount, TotalCost,
         CAST(date_trunc('month', {_T}) AS DATE) AS month FROM fact_store_sales
  UNION ALL
  SELECT NULL, SalesOrderNumber, SalesAmount, TotalCost,
         CAST(date_trunc('month', {_T}) AS DATE) FROM fact_online_sales),
m AS (SELECT month, CAST(coalesce(sum(SalesAmount), 0) AS DOUBLE) AS total_sales,
             CAST(coalesce(sum(TotalCost), 0) AS DOUBLE) AS total_cost,
             count(DISTINCT store_tx) + count(DISTINCT online_tx) AS transactions
      FROM r WHERE month IS NOT NULL GROUP BY month)
SELECT m.month, m.total_sales, m.total_cost,
       CASE WHEN m.total_sales <> 0 THEN (m.total_sales - m.total_cost) / m.total_sales END AS profit_margin,
       m.transactions,
       CASE WHEN m.transactions > 0 THEN m.total_sales / m.transactions END AS avg_order_value,
       CASE WHEN p.total_sales <> 0 THEN (m.total_sales - p.total_sales) / p.total_sales END AS sales_mom
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""


def store_leaderboard_sql(year: int = 2009, target: float = 500000.0) -> str:
    return f"""
WITH t AS (SELECT StoreKey, CAST(coalesce(sum(SalesAmount), 0) AS DOUBLE) AS total
           FROM fact_store_sales WHERE year({_T}) = {int(year)} AND StoreKey IS NOT NULL GROUP BY StoreKey)
SELECT t.StoreKey, s.StoreName AS store_name, t.total,
       CAST(rank() OVER (ORDER BY t.total DESC) AS INTEGER) AS rank,
       avg(t.total) OVER () AS team_avg, t.total * 100.0 / {float(target)} AS pct_of_target
FROM t LEFT JOIN dim_store s ON t.StoreKey = s.StoreKey
"""


def year_dashboard_job(spark: SparkSession, tables_dir: str, year="all", database: str | None = None) -> DataFrame:
    """Refresh every report for one year filter and write each as a managed table for the dashboard.

    Returns one row per report: its name, the year filter, rows written and the table written.
    """
    database, label, out = open_database(spark, database), str(year).lower(), []
    for name, df in year_reports(spark, tables_dir, year).items():
        table = ManagedTable(spark, database, f"{name}_{label}").replace(df)
        out.append((name, label, spark.table(table).count(), table.replace("`", "")))
    return spark.createDataFrame(out, "report string, year string, rows long, table string")
