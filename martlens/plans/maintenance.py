"""Table-maintenance jobs on managed tables of Spark's catalog.

The managed tables live in a database: the one given, whose tables keep their
changes from job to job, or a new one for the run.  A table's first job copies the
delivery in as its first version, so backups never depend on a file that the next
delivery replaces.  Reports read a managed table when they are given
``catalog:<database>|<folder>`` as their tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.functions.dates import required_day, sale_time
from martlens.operators import maintenance as M
from martlens.plans.sqlparts import in_range, sale_time as sql_time
from martlens.session import run_folder
from martlens.sources.deliveries import read_delivery
from martlens.sources.managed import ManagedTable, open_database
from martlens.sources.registry import Registry, TableEntry, apply_types, default_registry
from martlens.sources.tables import CATALOG, read_table, stored


def managed_from_delivery(spark: SparkSession, tables_dir: str, table: str, database: str | None = None) -> ManagedTable:
    """The managed table; a new one starts with a copy of the delivered table of ``tables_dir``."""
    managed = ManagedTable(spark, open_database(spark, database), table)
    if not managed.exists():
        managed.replace(read_table(spark, tables_dir, table))
    return managed


# -- load --------------------------------------------------------------------

def load_sales(raw: DataFrame, registry: Registry | None = None, strict: bool = False) -> DataFrame:
    """Raw store lines typed by the registry, sale time parsed, one row per SalesKey (latest UpdateDate).

    An unreadable sale date becomes NULL; ``strict`` fails on any text but a real ``yyyy-MM-dd`` day, and names it.
    """
    entry = (registry or default_registry())["FactSales"]
    typed = apply_types(raw, entry, parse_dates=required_day if strict else sale_time)
    return M.keep_latest(typed, entry.primary_keys, ["UpdateDate"])


def load_store_sales_job(spark: SparkSession, tables_dir: str, database: str | None = None, strict: bool = False) -> DataFrame:
    """Load raw store sales into the managed table as a new version; returns that version.

    A rerun on the same input writes the same rows.
    """
    managed = ManagedTable(spark, open_database(spark, database), "fact_store_sales")
    raw = read_table(spark, tables_dir, "fact_store_sales", schema=default_registry()["FactSales"].schema(raw_dates=True))
    managed.replace(load_sales(raw, strict=strict), unique_key="SalesKey")
    return managed.read()


def load_sales_csv(spark: SparkSession, path: str, schema: StructType, out_dir: str | None = None) -> DataFrame:
    """Take in a delivery of text files: sound records and broken ones go to tables of their own; returns both.

    See :func:`martlens.sources.deliveries.read_delivery` for what counts as broken.
    """
    out = out_dir or run_folder(spark, "csv-delivery")
    records = stored(read_delivery(spark, path, schema), f"{out}/records")
    records.where("reason IS NULL").drop("reason", "line").write.parquet(f"{out}/accepted")
    records.where("reason IS NOT NULL").select("reason", "line").write.parquet(f"{out}/rejected")
    return records


# -- validate ----------------------------------------------------------------

def validate_store_sales_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of failing store lines.

    One pass writes all lines, whole, to ``lines``, where each reason and the clean lines have a
    folder of their own.  Counts per reason go to ``reasons``.
    """
    checked = M.validate_sales(read_table(spark, tables_dir, "fact_store_sales"), read_table(spark, tables_dir, "dim_product"))
    out = out_dir or run_folder(spark, "validate-store-sales")
    failed = M.quarantine(stored(checked, f"{out}/lines", "reason"))
    failed.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/reasons")
    return failed


# -- preview -----------------------------------------------------------------

def preview_incoming_file_job(spark: SparkSession, tables_dir: str, table: str = "FactSales",
                              incoming: str = "store_sales_batch", out_dir: str | None = None) -> DataFrame:
    """Profile of an incoming file against its registered table; five sample rows are written beside."""
    registry = default_registry()
    entry = registry[table] if table in registry else None
    profile, sample = M.preview(read_table(spark, tables_dir, incoming), entry, table)
    sample.write.mode("errorifexists").parquet(f"{out_dir or run_folder(spark, 'preview')}/sample")
    return profile


# -- upsert ------------------------------------------------------------------

def ingest(managed: ManagedTable, batch: DataFrame, key: str, order_col: str = "UpdateDate") -> int:
    """Back up the current version, merge ``batch`` in as a new one; returns the new row count.

    If the current version is known to have each key once, only the rows whose keys
    arrive in ``batch`` are shuffled.
    """
    if managed.exists():
        managed.backup("upsert")
        merged = M.upsert(managed.read(), batch, [key], order_col, old_is_unique=managed.unique_key() == key)
    else:
        merged = M.keep_latest(batch, [key], [order_col])
    managed.replace(merged, unique_key=key)
    return managed.read().count()


def upsert_store_sales_job(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Merge the incoming batch into the store-sales table; returns the new version."""
    managed = managed_from_delivery(spark, tables_dir, "fact_store_sales", database)
    ingest(managed, read_table(spark, tables_dir, "store_sales_batch"), "SalesKey")
    return managed.read()


def upsert_store_sales_incremental_job(spark: SparkSession, tables_dir: str, database: str | None = None,
                                       buckets: int | None = None) -> DataFrame:
    """Merge the incoming batch into a table bucketed by SalesKey, moving only the batch; returns the new version.

    A new table starts with the delivery, one row per SalesKey.  More buckets suit larger tables.
    """
    managed = ManagedTable(spark, open_database(spark, database), "fact_store_sales")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not managed.exists():
        delivery = M.keep_latest(read_table(spark, tables_dir, "fact_store_sales"), ["SalesKey"], ["UpdateDate"])
        managed.replace(delivery, unique_key="SalesKey", buckets=buckets)
    managed.backup("upsert")
    merged = M.upsert_bucketed(managed.read(), read_table(spark, tables_dir, "store_sales_batch"), "SalesKey")
    managed.replace(merged, unique_key="SalesKey", buckets=buckets)
    return managed.read()


# -- purge -------------------------------------------------------------------

def purge(managed: ManagedTable, entry: TableEntry, start=None, end=None, value=None, allow_all: bool = False) -> dict:
    """Purge a managed table by its registry rule; backs up first; returns the counts."""
    before = managed.read()
    rows_before, unique = before.count(), managed.unique_key()
    if entry.deletion_strategy == "DATE_RANGE":
        kept = M.purge_dates(before, start, end, allow_all, entry.date_column or "DateKey")
    elif entry.deletion_strategy == "CATEGORY":
        kept = M.purge_category(before, value, entry.category_column or "BrandName")
    else:
        return {"table_name": entry.name, "strategy": entry.deletion_strategy, "deleted": 0, "remaining": rows_before}
    managed.backup("purge")
    managed.replace(kept, unique_key=unique)
    remaining = managed.read().count()
    return {"table_name": entry.name, "strategy": entry.deletion_strategy, "deleted": rows_before - remaining, "remaining": remaining}


def purge_sales_by_date_job(spark: SparkSession, tables_dir: str, start="2008-01-01", end="2008-12-31",
                            allow_all: bool = False, database: str | None = None) -> DataFrame:
    """Delete store lines of a date range; returns the remaining rows (the new version)."""
    entry = default_registry()["FactSales"]
    managed = managed_from_delivery(spark, tables_dir, entry.table, database)
    purge(managed, entry, start=start, end=end, allow_all=allow_all)
    return managed.read()


def purge_products_by_brand_job(spark: SparkSession, tables_dir: str, brand="Harlowe", database: str | None = None) -> DataFrame:
    """Delete the products of one brand; returns the remaining rows (the new version)."""
    entry = default_registry()["DimProduct"]
    managed = managed_from_delivery(spark, tables_dir, entry.table, database)
    purge(managed, entry, value=brand)
    return managed.read()


def purge_table_job(spark: SparkSession, tables_dir: str, database: str | None = None,
                    calls: list[dict] | None = None) -> DataFrame:
    """Purge registered tables by their own rules; one row of counts per call."""
    registry, database = default_registry(), open_database(spark, database)
    calls = calls or [{"table": "FactSales", "start": "2008-01-01", "end": "2008-12-31"},
                      {"table": "DimProduct", "value": "Harlowe"}]
    out = []
    for call in calls:
        entry = registry[call["table"]]
        managed = managed_from_delivery(spark, tables_dir, entry.table, database)
        res = purge(managed, entry, **{name: v for name, v in call.items() if name != "table"})
        out.append((res["table_name"], res["strategy"], int(res["deleted"]), int(res["remaining"])))
    return spark.createDataFrame(out, "table_name string, strategy string, deleted long, remaining long")


# -- a sequence of changes ---------------------------------------------------

def maintain_sales_table_job(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Take a delivery in, purge a year, merge a batch, then undo the merge; the table's figures after each change.

    Each change starts from the table as the one before left it.  The figures are read
    the way reports read the managed table.
    """
    database = open_database(spark, database)
    managed = managed_from_delivery(spark, tables_dir, "fact_store_sales", database)
    stages = []

    def report(change: str) -> None:
        sales = read_table(spark, f"{CATALOG}{database}|{tables_dir}", "fact_store_sales")
        figures = sales.agg(F.count("*").alias("rows"), F.coalesce(F.sum("SalesAmount"), F.lit(0.0)).alias("revenue")).first()
        stages.append((len(stages) + 1, change, figures.rows, figures.revenue))

    report("delivered")
    purge(managed, default_registry()["FactSales"], start="2007-01-01", end="2007-12-31")
    report("purged")
    ingest(managed, read_table(spark, tables_dir, "store_sales_batch"), "SalesKey")
    report("merged")
    managed.restore(managed.backups()[-1])
    report("restored")
    return spark.createDataFrame(stages, "stage int, change string, rows long, revenue double")


def list_brands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product brands, ascending."""
    return M.distinct_values(read_table(spark, tables_dir, "dim_product"), "BrandName")


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB).

_T = sql_time("DateKey")
_SALES_COLS = ("SalesKey, DateKey, channelKey, StoreKey, ProductKey, PromotionKey, CurrencyKey, UnitCost, UnitPrice, "
               "SalesQuantity, ReturnQuantity, ReturnAmount, DiscountQuantity, DiscountAmount, SalesAmount, "
               "TotalCost, UpdateDate")

_TIE_BREAK = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _SALES_COLS.split(","))

LOADED_SALES_SQL = f"""
SELECT {_SALES_COLS}
FROM (SELECT *, row_number() OVER (PARTITION BY SalesKey ORDER BY UpdateDate DESC, {_TIE_BREAK}) AS rn
      FROM (SELECT * REPLACE ({_T} AS DateKey) FROM fact_store_sales))
WHERE rn = 1
"""

QUARANTINE_SQL = f"""
SELECT f.SalesKey, f.DateKey, f.UpdateDate,
       CASE WHEN f.SalesKey IS NULL THEN 'null_key'
            WHEN {sql_time('f.DateKey')} IS NULL THEN 'bad_date'
            WHEN f.ProductKey IS NULL THEN 'null_product'
            WHEN f.ProductKey NOT IN (SELECT ProductKey FROM dim_product WHERE ProductKey IS NOT NULL)
                 THEN 'unknown_product'
            WHEN f.SalesAmount IS NULL THEN 'null_amount' END AS reason
FROM fact_store_sales f WHERE reason IS NOT NULL
"""

PREVIEW_PROFILE_SQL = """
SELECT column_name, null_count, row_count, in_registry FROM (
  SELECT unnest(map_keys(m)) AS column_name, unnest(map_values(m)) AS null_count,
         (SELECT count(*) FROM store_sales_batch) AS row_count FROM (
    SELECT MAP {'SalesKey': count(*) FILTER (SalesKey IS NULL), 'DateKey': count(*) FILTER (DateKey IS NULL),
                'channelKey': count(*) FILTER (channelKey IS NULL), 'StoreKey': count(*) FILTER (StoreKey IS NULL),
                'ProductKey': count(*) FILTER (ProductKey IS NULL),
                'PromotionKey': count(*) FILTER (PromotionKey IS NULL),
                'CurrencyKey': count(*) FILTER (CurrencyKey IS NULL), 'UnitCost': count(*) FILTER (UnitCost IS NULL),
                'UnitPrice': count(*) FILTER (UnitPrice IS NULL),
                'SalesQuantity': count(*) FILTER (SalesQuantity IS NULL),
                'ReturnQuantity': count(*) FILTER (ReturnQuantity IS NULL),
                'ReturnAmount': count(*) FILTER (ReturnAmount IS NULL),
                'DiscountQuantity': count(*) FILTER (DiscountQuantity IS NULL),
                'DiscountAmount': count(*) FILTER (DiscountAmount IS NULL),
                'SalesAmount': count(*) FILTER (SalesAmount IS NULL), 'TotalCost': count(*) FILTER (TotalCost IS NULL),
                'UpdateDate': count(*) FILTER (UpdateDate IS NULL), 'ETLLoadID': count(*) FILTER (ETLLoadID IS NULL)}
           AS m FROM store_sales_batch)) x
  JOIN (SELECT unnest(['SalesKey', 'DateKey', 'channelKey', 'StoreKey', 'ProductKey', 'PromotionKey', 'CurrencyKey',
                       'UnitCost', 'UnitPrice', 'SalesQuantity', 'ReturnQuantity', 'ReturnAmount', 'DiscountQuantity',
                       'DiscountAmount', 'SalesAmount', 'TotalCost', 'UpdateDate', 'ETLLoadID']) AS c,
               unnest([true, true, true, true, true, true, true, true, true, true, true, true, true, true, true, true,
                       false, false]) AS in_registry) r ON r.c = x.column_name
"""

UPSERTED_SALES_SQL = f"""
WITH u AS (SELECT {_SALES_COLS}, CAST(NULL AS BIGINT) AS ETLLoadID, 0 AS src FROM fact_store_sales
           UNION ALL SELECT {_SALES_COLS}, ETLLoadID, 1 AS src FROM store_sales_batch)
SELECT {_SALES_COLS}, ETLLoadID FROM (
  SELECT *, row_number() OVER (PARTITION BY SalesKey ORDER BY UpdateDate DESC, src DESC, {_TIE_BREAK},
                                ETLLoadID DESC NULLS LAST) AS rn FROM u)
WHERE rn = 1
"""


def purged_sales_sql(start="2008-01-01", end="2008-12-31") -> str:
    return f"SELECT {_SALES_COLS} FROM fact_store_sales WHERE NOT coalesce({in_range(_T, start, end)}, false)"


def purged_products_sql(brand="Harlowe") -> str:
    return f"SELECT * FROM dim_product WHERE BrandName IS DISTINCT FROM '{brand}'"


def purge_counts_sql(start="2008-01-01", end="2008-12-31", brand="Harlowe") -> str:
    return f"""
SELECT 'FactSales' AS table_name, 'DATE_RANGE' AS strategy,
       count(*) FILTER (coalesce({in_range(_T, start, end)}, false)) AS deleted,
       count(*) FILTER (NOT coalesce({in_range(_T, start, end)}, false)) AS remaining FROM fact_store_sales
UNION ALL
SELECT 'DimProduct', 'CATEGORY', count(*) FILTER (BrandName = '{brand}'),
       count(*) FILTER (BrandName IS DISTINCT FROM '{brand}') FROM dim_product
"""


#: The first two stages of the managed sales table: as delivered, and without the year 2007.
PURGE_STAGES_SQL = f"""
SELECT 1 AS stage, 'delivered' AS change, count(*) AS rows, coalesce(sum(SalesAmount), 0) AS revenue FROM fact_store_sales
UNION ALL SELECT 2, 'purged', count(*), coalesce(sum(SalesAmount), 0) FROM ({purged_sales_sql("2007-01-01", "2007-12-31")})
"""

BRANDS_SQL = "SELECT DISTINCT BrandName FROM dim_product WHERE BrandName IS NOT NULL ORDER BY BrandName"
