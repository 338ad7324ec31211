"""Customer and schema-health jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import customers as C
from martlens.operators.audit import RELATIONSHIPS, UNIQUE_KEYS, key_audit, repeated_keys
from martlens.operators.baskets import products_bought_together
from martlens.operators.customers import approx_distinct_customers, customer_rfm
from martlens.plans.sqlparts import sale_time as sql_time
from martlens.session import run_folder
from martlens.sources.managed import ManagedTable, open_database
from martlens.sources.tables import read_optional, read_table, stored


def dimension_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and dangling foreign keys per relationship, and repeated parent keys."""
    names = sorted({name for child, _, parent in RELATIONSHIPS for name in (child, parent)})
    return key_audit({name: read_table(spark, tables_dir, name) for name in names})


def customer_rfm_job(spark: SparkSession, tables_dir: str, as_of="2010-01-01") -> DataFrame:
    """Recency, frequency and monetary value per online customer."""
    return customer_rfm(read_table(spark, tables_dir, "fact_online_sales"),
                        read_table(spark, tables_dir, "dim_customer"), as_of)


def approx_distinct_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct online customers per month."""
    return approx_distinct_customers(read_table(spark, tables_dir, "fact_online_sales"))


def assert_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key value that occurs more than once in a table whose keys should be unique."""
    found = [repeated_keys(read_table(spark, tables_dir, name), key).select(
        F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "rows", "versions")
        for name, key in UNIQUE_KEYS.items()]
    return reduce(DataFrame.unionByName, found)


def build_customer_segments_job(spark: SparkSession, tables_dir: str, as_of="2010-01-01", database: str | None = None) -> DataFrame:
    """Score all customers and make their segments the managed segment table, which reports read; keeps the earlier one."""
    scored = stored(C.segment_customers(customer_rfm_job(spark, tables_dir, as_of), run_folder(spark, "segments")),
                    run_folder(spark, "scores"))
    segments = ManagedTable(spark, open_database(spark, database), "customer_segments")
    if not segments.exists():
        segments.replace(read_optional(spark, tables_dir, "customer_segments", "CustomerKey long, Segment string"))
    segments.backup("segments")
    segments.replace(scored.select("CustomerKey", "Segment"), unique_key="CustomerKey")
    return scored


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers won in each month who buy again in later months, and what they spend."""
    return C.customer_retention(read_table(spark, tables_dir, "fact_online_sales"))


def daily_sales_sketches_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store one customer sketch per sale day, then estimate the customers of every period from the stored sketches."""
    sketches = C.customer_sketches(read_table(spark, tables_dir, "fact_online_sales"))
    return C.customers_by_period(stored(sketches, folder or run_folder(spark, "customer-sketches")))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that online customers buy in the same order."""
    return products_bought_together(read_table(spark, tables_dir, "fact_online_sales"), read_table(spark, tables_dir, "dim_product"))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB).

def _audit_sql(child, col, parent) -> str:
    return f"""
SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
       (SELECT count(*) FROM {child}) AS rows,
       (SELECT count(*) FROM {child} WHERE {col} IS NULL) AS null_keys,
       (SELECT count(*) FROM {child} c WHERE {col} IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})) AS orphan_rows,
       (SELECT count(DISTINCT {col}) FROM {child} c WHERE {col} IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})) AS orphan_keys,
       (SELECT count(*) FROM (SELECT {col} FROM {parent} WHERE {col} IS NOT NULL
                              GROUP BY {col} HAVING count(*) > 1)) AS parent_duplicate_keys"""


DIMENSION_KEY_AUDIT_SQL = "\nUNION ALL".join(_audit_sql(*r) for r in RELATIONSHIPS)


def customer_rfm_sql(as_of="2010-01-01") -> str:
    t = sql_time("DateKey")
    return f"""
SELECT CustomerKey, CAST(max({t}) AS DATE) AS last_purchase,
       CAST(datediff('day', CAST(max({t}) AS DATE), DATE '{as_of}') AS INTEGER) AS recency_days,
       count(DISTINCT SalesOrderNumber) AS frequency, CAST(sum(SalesAmount) AS DOUBLE) AS monetary,
       count(*) AS lines
FROM fact_online_sales
WHERE {t} IS NOT NULL AND CustomerKey IS NOT NULL AND CustomerKey IN (SELECT CustomerKey FROM dim_customer)
GROUP BY CustomerKey
"""


EXACT_DISTINCT_CUSTOMERS_SQL = f"""
SELECT CAST(date_trunc('month', {sql_time('DateKey')}) AS DATE) AS month,
       CAST(count(DISTINCT CustomerKey) AS DOUBLE) AS customers
FROM fact_online_sales WHERE {sql_time('DateKey')} IS NOT NULL GROUP BY 1
"""


REPEATED_KEYS_SQL = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, {key} AS key_value, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {key} HAVING sum(n) > 1""" for table, key in UNIQUE_KEYS.items())

CUSTOMER_SEGMENTS_SQL = f"""
WITH r AS (SELECT CustomerKey, recency_days, frequency, round(coalesce(monetary, 0), 2) AS money, count(*) OVER () AS n
           FROM ({customer_rfm_sql()})),
s AS (SELECT CustomerKey, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS recency_score,
             CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS INTEGER) AS frequency_score,
             CAST(1 + 5 * (rank() OVER (ORDER BY money) - 1) // n AS INTEGER) AS monetary_score FROM r)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS Segment FROM s
"""

CUSTOMER_RETENTION_SQL = f"""
WITH a AS (SELECT CustomerKey, CAST(date_trunc('month', {sql_time('DateKey')}) AS DATE) AS month, sum(SalesAmount) AS revenue
           FROM fact_online_sales WHERE {sql_time('DateKey')} IS NOT NULL AND CustomerKey IS NOT NULL GROUP BY ALL),
f AS (SELECT *, min(month) OVER (PARTITION BY CustomerKey) AS first_month FROM a)
SELECT first_month, CAST(datediff('month', first_month, month) AS INTEGER) AS months_later, any_value(customers) AS customers,
       count(*) AS active, count(*) / any_value(customers) AS share, coalesce(sum(revenue), 0) AS revenue
FROM f JOIN (SELECT first_month, count(DISTINCT CustomerKey) AS customers FROM f GROUP BY 1) USING (first_month) GROUP BY first_month, month
"""

#: Exact customers of every period; the job estimates them.
CUSTOMERS_BY_PERIOD_SQL = f"""
WITH d AS (SELECT CustomerKey, CAST({sql_time('DateKey')} AS DATE) AS day FROM fact_online_sales
           WHERE {sql_time('DateKey')} IS NOT NULL AND CustomerKey IS NOT NULL)
""" + "\nUNION ALL".join(f"""
SELECT '{period}' AS period, CAST(date_trunc('{period}', day) AS DATE) AS start_day,
       CAST(date_trunc('{period}', day) + INTERVAL 1 {period} - INTERVAL 1 DAY AS DATE) AS end_day,
       count(DISTINCT day) AS days, CAST(count(DISTINCT CustomerKey) AS DOUBLE) AS customers FROM d GROUP BY ALL"""
                             for period in ("month", "quarter", "year")) + """
UNION ALL SELECT 'all', min(day), max(day), count(DISTINCT day), count(DISTINCT CustomerKey) FROM d HAVING count(*) > 0
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT SalesOrderNumber AS o, ProductKey AS p FROM fact_online_sales
           WHERE ProductKey IS NOT NULL AND SalesOrderNumber IS NOT NULL),
n AS (SELECT p, count(*) AS orders, coalesce((SELECT min(ProductName) FROM dim_product WHERE ProductKey = p), 'Unknown Product ' || p) AS name
      FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, any_value(a.name) AS name_a, any_value(c.name) AS name_b, count(*) AS orders_together,
       any_value(a.orders) AS orders_a, any_value(c.orders) AS orders_b,
       orders_together * (SELECT count(DISTINCT o) FROM b) / (orders_a * orders_b) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN n a ON a.p = x.p JOIN n c ON c.p = y.p GROUP BY x.p, y.p
"""
