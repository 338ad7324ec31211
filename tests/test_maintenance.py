"""Maintenance jobs: expected-result SQL, versioned-table laws, refusal and error cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from result_checks import assert_matches_sql, assert_matches_sql_keyed, tables_dir
from martlens.operators import maintenance as M
from martlens.plans import maintenance as P
from martlens.sources.registry import default_registry
from martlens.sources.managed import ManagedTable, open_database

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture()
def database(spark):
    return open_database(spark)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_store_sales(spark, duck_factory, folder, database):
    d = tables_dir(folder)
    con = duck_factory(d)
    loaded = P.load_store_sales_job(spark, d, database)
    assert_matches_sql_keyed(loaded, con, P.LOADED_SALES_SQL, ["SalesKey"])
    again = P.load_store_sales_job(spark, d, database)
    assert again.exceptAll(loaded).count() == 0 and loaded.exceptAll(again).count() == 0
    assert ManagedTable(spark, database, "fact_store_sales").versions() == ["fact_store_sales_v0001", "fact_store_sales_v0002"]
    with pytest.raises(Exception, match="not a day"):
        P.load_store_sales_job(spark, d, database, strict=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_and_preview(spark, duck_factory, folder, tmp_path):
    d = tables_dir(folder)
    con = duck_factory(d)
    out = str(tmp_path / "v")
    assert_matches_sql(P.validate_store_sales_job(spark, d, out), con, P.QUARANTINE_SQL)
    raw = spark.read.parquet(f"{d}/fact_store_sales.parquet")
    lines = spark.read.parquet(f"{out}/lines")
    clean, quarantined = M.passed(lines), M.quarantine(lines).count()
    assert clean.columns == raw.columns and clean.exceptAll(raw).isEmpty()
    assert clean.count() + quarantined == raw.count()
    assert sum(r.rows for r in spark.read.parquet(f"{out}/reasons").collect()) == quarantined
    assert_matches_sql(P.preview_incoming_file_job(spark, d, out_dir=str(tmp_path / "p")), con,
                       P.PREVIEW_PROFILE_SQL)
    assert spark.read.parquet(str(tmp_path / "p" / "sample")).count() == 5


def test_preview_errors(spark):
    entry = default_registry()["FactSales"]
    # A made-up incoming file lacking two registry columns.
    df = spark.createDataFrame([(1, "2008-01-01")], "SalesKey long, DateKey string")
    with pytest.raises(ValueError, match="channelKey"):
        M.preview(df, entry, "FactSales")
    with pytest.raises(ValueError, match="not registered"):
        M.preview(df, None, "Nope")


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert(spark, duck_factory, folder, database):
    d = tables_dir(folder)
    con = duck_factory(d)
    merged = P.upsert_store_sales_job(spark, d, database)
    assert_matches_sql_keyed(merged, con, P.UPSERTED_SALES_SQL, ["SalesKey"])
    managed = ManagedTable(spark, database, "fact_store_sales")
    assert len(managed.versions()) == 2 and len(managed.backups()) == 1 and managed.unique_key() == "SalesKey"
    # Merging the same batch again changes nothing, on both merge paths.
    batch = spark.read.parquet(f"{d}/store_sales_batch.parquet")
    for unique in (False, True):
        again = M.upsert(merged, batch, ["SalesKey"], old_is_unique=unique)
        assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_upsert_odd_rows(spark):
    # Made-up rows: a key in both inputs, a key twice in the batch, NULL keys on both sides.
    old = spark.createDataFrame([(1, 10.0, 1), (2, 20.0, 1), (None, 5.0, 1), (3, 30.0, 1), (3, 30.0, 1)],
                                "k long, v double, t long")
    new = spark.createDataFrame([(1, 11.0, 2, 7), (2, 21.0, 2, 7), (2, 22.0, 3, 7), (None, 6.0, 1, 7)],
                                "k long, v double, t long, load long")
    for unique in (False,):
        got = {r.k: (r.v, r.load) for r in M.upsert(old, new, ["k"], "t", unique).collect()}
        assert got == {1: (11.0, 7), 2: (22.0, 7), None: (6.0, 7), 3: (30.0, None)}
    dedup = M.keep_latest(old, ["k"], ["t"])
    got = {r.k: r.v for r in M.upsert(dedup, new, ["k"], "t", True).collect()}
    assert got == {1: 11.0, 2: 22.0, None: 6.0, 3: 30.0}


@pytest.mark.parametrize("folder", FOLDERS)
def test_purges(spark, duck_factory, folder, database):
    d = tables_dir(folder)
    con = duck_factory(d)
    assert_matches_sql(P.purge_sales_by_date_job(spark, d), con, P.purged_sales_sql())
    assert_matches_sql(P.purge_sales_by_date_job(spark, d, None, "2007-06-30"), con,
                       P.purged_sales_sql(None, "2007-06-30"))
    assert_matches_sql(P.purge_products_by_brand_job(spark, d), con, P.purged_products_sql())
    assert_matches_sql(P.purge_table_job(spark, d), con, P.purge_counts_sql())
    assert_matches_sql(P.list_brands_job(spark, d), con, P.BRANDS_SQL)
    with pytest.raises(ValueError, match="allow_all"):
        P.purge_sales_by_date_job(spark, d, None, None)
    assert P.purge_sales_by_date_job(spark, d, None, None, allow_all=True).count() == 0


def test_purge_edges(spark):
    # Made-up rows on the end day at 00:00 and 13:00, plus unreadable and NULL days.
    df = spark.createDataFrame([("2008-12-31",), ("2008-12-31 13:00:00",), ("TBD",), (None,), ("2008-01-01",)],
                               "DateKey string")
    kept = sorted((r.DateKey or "") for r in M.purge_dates(df, "2008-01-01", "2008-12-31").collect())
    assert kept == ["", "2008-12-31 13:00:00", "TBD"]
    brands = spark.createDataFrame([("A",), (None,), ("a",), ("A ",)], "BrandName string")
    assert sorted((r.BrandName or "-") for r in M.purge_category(brands, "A").collect()) == ["-", "A ", "a"]
    assert M.purge_category(brands, None).count() == 4
    assert M.purge_category(brands.withColumnRenamed("BrandName", "x"), "A").count() == 4
    assert M.distinct_values(brands.withColumnRenamed("BrandName", "x")).count() == 0


def test_versions_backups_and_restore(spark, database):
    managed = ManagedTable(spark, database, "Numbers")
    with pytest.raises(LookupError, match="Numbers"):
        managed.read()
    managed.replace(spark.range(3), unique_key="id", buckets=4)
    backup = managed.backup("check")
    managed.replace(spark.range(5))
    assert managed.read().count() == 5 and managed.unique_key() is None
    managed.restore(backup)
    assert managed.read().count() == 3 and len(managed.versions()) == 3
    # Another table whose name starts alike is not mixed up with this one.
    ManagedTable(spark, database, "numbers_v").replace(spark.range(9))
    assert managed.read().count() == 3 and managed.backups() == [backup]


def test_second_writer_of_a_version_fails(spark, database):
    first, late = ManagedTable(spark, database, "t"), ManagedTable(spark, database, "t")
    taken = late._next()
    first.replace(spark.range(4))
    late._next = lambda: taken  # as it saw the table before the other change
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        late.replace(spark.range(5))
    assert first.read().count() == 4


def test_ingest_into_loaded_table(spark, database):
    d = tables_dir("sf0.001")
    managed = ManagedTable(spark, database, "fact_store_sales")
    P.load_store_sales_job(spark, d, database)
    batch = P.load_sales(spark.read.parquet(f"{d}/store_sales_batch.parquet").drop("ETLLoadID"))
    rows = P.ingest(managed, batch, "SalesKey")
    full = M.keep_latest(P.load_sales(spark.read.parquet(f"{d}/fact_store_sales.parquet"))
                         .unionByName(batch), ["SalesKey"], ["UpdateDate"])
    assert managed.read().select(full.columns).exceptAll(full).count() == 0
    assert managed.read().select("SalesKey").distinct().count() == rows == managed.read().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_build_on_each_other(spark, duck_factory, folder, database, tmp_path):
    d = tables_dir(folder)
    delivered = str(tmp_path / "delivery")
    for name in ("fact_store_sales", "store_sales_batch"):
        spark.read.parquet(f"{d}/{name}.parquet").write.parquet(f"{delivered}/{name}.parquet")
    assert_matches_sql(P.maintain_sales_table_job(spark, delivered, database).where("stage < 3"), duck_factory(d), P.PURGE_STAGES_SQL)
    # A new delivery replaces the file; the backups do not depend on it.
    spark.range(1).write.mode("overwrite").parquet(f"{delivered}/fact_store_sales.parquet")
    managed = ManagedTable(spark, database, "fact_store_sales")
    first, before_merge = managed.backups()
    purged = spark.table(f"{database}.{before_merge}")
    assert managed.read().exceptAll(purged).count() == 0 and managed.read().count() == purged.count() < spark.table(f"{database}.{first}").count()
    merged = spark.table(f"{database}.{managed.versions()[-2]}")
    keys = purged.select("SalesKey").union(spark.read.parquet(f"{d}/store_sales_batch.parquet").select("SalesKey")).distinct()
    assert merged.count() == merged.select("SalesKey").distinct().count() == keys.count()
    # Reports of the managed table see the purge.
    from martlens.plans.reports import summary_stats_job
    assert summary_stats_job(spark, f"catalog:{database}|{d}", "2007-01-01", "2007-12-30").first().total_revenue < \
        summary_stats_job(spark, d, "2007-01-01", "2007-12-30").first().total_revenue
