"""Schema audit and customer measures against expected-result SQL; the sketch against exact counts."""

from __future__ import annotations

import pytest

from result_checks import assert_matches_sql, rows_of_duck, rows_of_spark, tables_dir
from martlens.operators.audit import assert_unique
from martlens.operators.customers import approx_distinct_customers, segment_customers
from martlens.plans import customers as C
from martlens.sources.managed import ManagedTable, open_database

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_and_rfm(spark, duck_factory, folder):
    d = tables_dir(folder)
    con = duck_factory(d)
    assert_matches_sql(C.dimension_key_audit_job(spark, d), con, C.DIMENSION_KEY_AUDIT_SQL)
    assert_matches_sql(C.customer_rfm_job(spark, d), con, C.customer_rfm_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_error(spark, duck_factory, folder):
    d = tables_dir(folder)
    con = duck_factory(d)
    got = dict(rows_of_spark(C.approx_distinct_customers_job(spark, d)))
    _, exact = rows_of_duck(con, C.EXACT_DISTINCT_CUSTOMERS_SQL)
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_segments_retention_baskets_and_repeated_keys(spark, duck_factory, folder):
    d, database = tables_dir(folder), open_database(spark)
    con = duck_factory(d)
    scores = C.build_customer_segments_job(spark, d, database=database)
    assert_matches_sql(scores, con, C.CUSTOMER_SEGMENTS_SQL)
    segments = ManagedTable(spark, database, "customer_segments")
    assert segments.read().exceptAll(scores.select("CustomerKey", "Segment")).count() == 0
    assert spark.table(f"{database}.{segments.backups()[0]}").count() == spark.read.parquet(f"{d}/customer_segments.parquet").count()
    assert_matches_sql(C.customer_retention_job(spark, d), con, C.CUSTOMER_RETENTION_SQL)
    assert_matches_sql(C.products_bought_together_job(spark, d), con, C.PRODUCTS_BOUGHT_TOGETHER_SQL)
    assert_matches_sql(C.assert_unique_job(spark, d), con, C.REPEATED_KEYS_SQL)


def test_equal_customers_score_alike(spark, tmp_path):
    rows = [(i, 10 * (i % 2), 1, None if i % 2 else 5.0) for i in range(10)]
    got = segment_customers(spark.createDataFrame(rows, "CustomerKey long, recency_days int, frequency long, monetary double"), str(tmp_path / "a"))
    assert {(r.CustomerKey % 2, r.Segment) for r in got.collect()} == {(0, "313"), (1, "111")}
    assert segment_customers(got.limit(0).selectExpr("CustomerKey", "1 AS recency_days", "1L AS frequency", "1D AS monetary"), str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_of_any_period_from_daily_sketches(spark, duck_factory, folder):
    d = tables_dir(folder)
    got = {r[:4]: r[4] for r in rows_of_spark(C.daily_sales_sketches_job(spark, d))}
    _, exact = rows_of_duck(duck_factory(d), C.CUSTOMERS_BY_PERIOD_SQL)
    assert set(got) == {r[:4] for r in exact}
    assert all(got[r[:4]] == r[4] if r[4] < 100 else abs(got[r[:4]] - r[4]) <= 0.05 * r[4] for r in exact)


def test_months_without_known_customers_count_none(spark):
    online = spark.createDataFrame([(None, "2008-01-02"), (1, "2008-02-02"), (1, "2/3/2008")], "CustomerKey long, DateKey string")
    assert sorted(r.customers for r in approx_distinct_customers(online).collect()) == [0, 1]


def test_repeated_keys_are_named(spark):
    products = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "ProductKey long, ProductName string")
    with pytest.raises(ValueError, match=r"ProductKey of products is not unique: 7 \(2 rows\)"):
        assert_unique(products, "ProductKey", "products")
    assert assert_unique(products.where("ProductKey = 8"), "ProductKey").count() == 1
