"""Streaming jobs equal their batch counterparts, survive restarts and do not depend on the split."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from result_checks import assert_matches_sql, assert_matches_sql_keyed, tables_dir
from martlens.plans import demand as D
from martlens.plans import maintenance as MP
from martlens.sources.managed import ManagedTable, open_database
from martlens.streaming import jobs as S

FOLDER = "sf0.001"

def test_stream_upsert_restart_and_split(spark, duck_factory, tmp_path):
    d = tables_dir(FOLDER)
    con = duck_factory(d)
    work, database = str(tmp_path / "w"), open_database(spark)
    managed = ManagedTable(spark, database, "fact_store_sales")
    first = S.stream_upsert_store_sales_job(spark, d, work, database)
    assert_matches_sql_keyed(first, con, MP.UPSERTED_SALES_SQL, ["SalesKey"])
    versions = managed.versions()
    again = S.stream_upsert_store_sales_job(spark, d, work, database)  # restart: nothing new to apply
    assert managed.versions() == versions
    assert again.exceptAll(first).count() == 0
    # The same batch delivered as four files, in four micro-batches.
    split_dir = tmp_path / "split"
    spark.read.parquet(f"{d}/store_sales_batch.parquet").repartition(4).write.parquet(
        str(split_dir / "store_sales_batch.parquet"))
    other = ManagedTable(spark, open_database(spark), "fact_store_sales")
    other.replace(spark.read.parquet(f"{d}/fact_store_sales.parquet"))
    stream = spark.readStream.schema(first.schema).option("maxFilesPerTrigger", 1).parquet(
        str(split_dir / "store_sales_batch.parquet"))
    split = S.stream_upsert(other, stream, str(tmp_path / "w2" / "checkpoint"))
    assert len(other.versions()) == 5
    assert_matches_sql_keyed(split, con, MP.UPSERTED_SALES_SQL, ["SalesKey"])


def test_stream_validate(spark, duck_factory, tmp_path):
    d = tables_dir(FOLDER)
    con = duck_factory(d)
    work = str(tmp_path / "v")
    assert_matches_sql(S.stream_validate_store_sales_job(spark, d, work), con, MP.QUARANTINE_SQL)
    assert_matches_sql(S.stream_validate_store_sales_job(spark, d, work), con, MP.QUARANTINE_SQL)


def test_stream_daily_and_reports(spark, duck_factory, tmp_path):
    d = tables_dir(FOLDER)
    con = duck_factory(d)
    assert_matches_sql_keyed(S.stream_daily_sales_job(spark, d, str(tmp_path / "d")), con, D.DAILY_SALES_SQL,
                             ["DateKey", "ProductKey"])
    assert_matches_sql(S.stream_location_revenue_job(spark, d, work=str(tmp_path / "l")), con, S.LOCATION_REVENUE_ALL_SQL)
    assert_matches_sql(S.stream_trending_products_job(spark, d, work=str(tmp_path / "t")), con, S.TOP_PRODUCTS_ONLINE_SQL)


def test_stream_upsert_on_odd_rows(spark, duck_factory, tmp_path):
    d = tables_dir("odd")
    assert_matches_sql_keyed(S.stream_upsert_store_sales_job(spark, d, str(tmp_path / "w")), duck_factory(d),
                             MP.UPSERTED_SALES_SQL, ["SalesKey"])
    assert_matches_sql(S.stream_validate_store_sales_job(spark, d, str(tmp_path / "v")), duck_factory(d),
                       MP.QUARANTINE_SQL)


def test_second_stream_into_a_table_is_applied(spark, tmp_path):
    managed, schema = ManagedTable(spark, open_database(spark), "t"), "SalesKey long, UpdateDate timestamp, ETLLoadID long"
    rows = spark.sql("SELECT id AS SalesKey, timestamp'2009-01-01' AS UpdateDate, 1L AS ETLLoadID FROM range(6)")
    managed.replace(rows.where("SalesKey < 2"))
    for k, part in enumerate(("SalesKey IN (2, 3)", "SalesKey IN (4, 5)")):
        rows.where(part).write.parquet(str(tmp_path / f"in{k}"))
        S.stream_upsert(managed, spark.readStream.schema(schema).parquet(str(tmp_path / f"in{k}")), str(tmp_path / f"c{k}"))
    assert sorted(r[0] for r in managed.read().select("SalesKey").collect()) == list(range(6))


def test_stream_writes_only_what_arrives(spark, tmp_path):
    database = open_database(spark)
    managed, folder = ManagedTable(spark, database, "t"), spark.catalog.getDatabase(database).locationUri.removeprefix("file:")
    rows = spark.range(20_000).selectExpr("IF(id = 7, NULL, id) AS SalesKey", "timestamp'2009-01-01' AS UpdateDate", "uuid() AS note")
    managed.replace(rows)
    size = lambda: sum(f.stat().st_size for f in Path(folder).rglob("*.parquet"))
    before, expected = size(), {}
    for k in range(25):  # each changes a row of its own, the row without a key, and one that all change
        spark.createDataFrame([(key, dt.datetime(2010, 1, 1 + k % 20), str(k), k) for key in (100 + k, None, 5)],
                              "SalesKey long, UpdateDate timestamp, note string, ETLLoadID long").coalesce(1).write.parquet(str(tmp_path / f"in/{k}"))
        expected |= {100 + k: k, None: 19, 5: 19}
    stream = spark.readStream.schema("SalesKey long, UpdateDate timestamp, note string, ETLLoadID long").option("maxFilesPerTrigger", 1)
    result = S.stream_upsert(managed, stream.parquet(str(tmp_path / "in/*")), str(tmp_path / "c"))
    assert len(managed.versions()) == 26 and managed.unique_key() == "SalesKey" and size() < 1.5 * before
    assert result.count() == 20_000 and {r.SalesKey: r.ETLLoadID for r in result.where("ETLLoadID IS NOT NULL").collect()} == expected


def test_many_changes_become_a_whole_version(spark):
    managed = ManagedTable(spark, open_database(spark), "t")
    managed.replace(spark.range(20).selectExpr("id AS k", "0 AS v"))
    for v in range(1, 14):
        managed.merge(spark.range(v, v + 2).selectExpr("id AS k", f"{v} AS v"), "k", "v")
    kinds = [spark.catalog.getTable(f"{managed.database}.{name}").tableType for name in managed.versions()]
    assert [i for i, kind in enumerate(kinds) if kind != "VIEW"] == [0, 11]
    assert {r.k: r.v for r in managed.read().collect()} == {k: min(k, 13) for k in range(20)} | {k: 0 for k in range(15, 20)}


def test_untouched_parts_keep_their_files(spark, tmp_path):
    sink = S.keyed_table_sink(str(tmp_path), ["month", "k"], F.col("month"))
    rows = lambda *r: spark.createDataFrame(list(r), "month int, k long, v double")
    files = lambda: {f.split("_part=")[1] for f in spark.read.parquet(f"{tmp_path}/table").inputFiles()}
    sink(rows((1, 1, 1.0), (1, None, 2.0), (2, 1, 3.0), (3, 1, 4.0)), 0)
    before = files()
    sink(rows((2, 1, 30.0), (2, 2, 5.0), (4, 1, 6.0)), 1)
    assert {f[0] for f in files() - before} == {"2", "4"} and {f[0] for f in before - files()} == {"2"}
    # After a stop between the two writes, a part may be missing; the micro-batch comes again.
    spark.createDataFrame([], "month int, k long, v double").write.mode("overwrite").parquet(f"{tmp_path}/table/_part=2")
    sink(rows((2, 1, 30.0), (2, 2, 5.0), (4, 1, 6.0)), 1)
    sink(rows().limit(0), 2)
    assert sorted(map(str, map(tuple, spark.read.parquet(f"{tmp_path}/table").drop("_part").collect()))) == [
        "(1, 1, 1.0)", "(1, None, 2.0)", "(2, 1, 30.0)", "(2, 2, 5.0)", "(3, 1, 4.0)", "(4, 1, 6.0)"]
