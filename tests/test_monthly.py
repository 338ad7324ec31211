"""Sales kept by month and by bucket: merges against SQL, untouched files, pruned reads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martlens.operators import maintenance as M
from martlens.plans import maintenance as P
from martlens.plans import monthly as B
from martlens.sources.managed import ManagedTable, open_database
from result_checks import assert_matches_sql, assert_matches_sql_keyed, tables_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_by_month(spark, duck_factory, folder, tmp_path):
    d, work = tables_dir(folder), str(tmp_path / "w")
    assert_matches_sql(B.merge_sales_by_month_job(spark, d, work), duck_factory(d), B.MERGED_MONTHS_SQL)
    again = B.merge_by_month(spark, f"{work}/sales", spark.read.parquet(f"{d}/store_sales_batch.parquet"), f"{work}/again")
    assert again.where("rows_before <> rows_after").count() == 0
    sales = spark.read.parquet(f"{work}/sales")
    assert sales.count() == sales.select("SalesKey").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_year_report_reads_that_year_only(spark, duck_factory, folder, tmp_path):
    d = tables_dir(folder)
    report = B.one_year_sales_report_job(spark, d, 2008, str(tmp_path))
    assert_matches_sql(report, duck_factory(d), B.one_year_sales_sql(2008))
    year = B.read_months(spark, f"{tmp_path}/sales", "2008-01-01", "2008-12-31")
    scan = year._jdf.queryExecution().executedPlan().collectLeaves().head()
    months = {f"2008-{m:02}-01" for m in range(1, 13)}
    held = {p.removeprefix("month=") for p in os.listdir(f"{tmp_path}/sales") if p.startswith("month=")}
    assert scan.selectedPartitions().partitionCount() == len(months & held) < len(held)
    assert B.one_year_sales_report(spark, f"{tmp_path}/sales", 1999).count() == 0


def test_only_touched_months_are_rewritten(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "k long, d string, a double, u string").selectExpr(
        "k AS SalesKey", "d AS DateKey", "a AS SalesAmount", "CAST(u AS timestamp) AS UpdateDate")
    table = str(tmp_path / "sales")
    B.write_by_month(rows((1, "2008-01-05", 1.0, "2010-01-01"), (2, "2008-02-05", 2.0, "2010-01-01"), (3, "2009-03-01", 3.0, "2010-01-01"),
                          (4, "TBD", 4.0, "2010-01-01"), (None, "2008-02-07", 5.0, "2010-01-01")), table)
    files = lambda: {os.path.join(p, f) for p, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before = files()
    # Sale 1 moves to April, sale 4 gets a date, sale 3 arrives in an older version.
    batch = rows((1, "2008-04-01", 10.0, "2010-02-01"), (4, "2008-02-01", 40.0, "2010-01-01"), (3, "2009-03-02", 30.0, "2009-12-31"))
    got = {str(r.month): (r.rows_before, r.replaced, r.arrived, r.rows_after, r.revenue, r.rewritten)
           for r in B.merge_by_month(spark, table, batch, str(tmp_path / "m")).collect()}
    assert got == {"2008-01-01": (1, 1, 0, 0, 0.0, True), "2008-02-01": (2, 0, 1, 3, 47.0, True), "2008-04-01": (0, 0, 1, 1, 10.0, True),
                   "2009-03-01": (1, 0, 0, 1, 3.0, False), "None": (1, 1, 0, 0, 0.0, True)}
    assert {f for f in before & files()} == {f for f in before if "2009-03" in f}
    assert spark.read.parquet(str(tmp_path / "m" / "before")).count() == 4
    year = B.read_months(spark, table, "2009-01-01", "2009-12-31")
    assert [r.SalesKey for r in year.collect()] == [3]
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_into_buckets(spark, duck_factory, folder):
    d, database = tables_dir(folder), open_database(spark)
    merged = P.upsert_store_sales_incremental_job(spark, d, database)
    assert_matches_sql_keyed(merged, duck_factory(d), P.UPSERTED_SALES_SQL, ["SalesKey"])
    managed = ManagedTable(spark, database, "fact_store_sales")
    assert len(managed.backups()) == 1 and managed.unique_key() == "SalesKey"
    again = M.upsert_bucketed(managed.read(), spark.read.parquet(f"{d}/store_sales_batch.parquet"), "SalesKey")
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_buckets_are_not_shuffled(spark):
    managed = ManagedTable(spark, open_database(spark), "t")
    table = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("u"), F.lit("old").alias("v"))
    managed.replace(table, unique_key="k", buckets=8)
    new = spark.range(90, 110).select(F.col("id").alias("k"), F.lit(2).alias("u"), F.lit("new").alias("v"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    merged = M.upsert_bucketed(managed.read(), new.where("k IS NOT NULL"), "k", "u")
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Union")[1]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    join = plan.split("SortMergeJoin")[1]
    table_side = join.split("Range")[0].split("Scan parquet")[0]
    assert "Bucketed: true" in join and "Exchange" not in table_side
    assert {r.v: r.n for r in merged.groupBy("v").agg(F.count("*").alias("n")).collect()} == {"old": 90, "new": 20}
