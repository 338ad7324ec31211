"""Demand series and features against expected-result SQL; roll-forward and percentiles against brute force."""

from __future__ import annotations

import math

import pytest

from result_checks import assert_matches_sql, assert_matches_sql_keyed, rows_of_duck, tables_dir
from martlens.operators import evaluation as E
from martlens.plans import demand as D

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepared_and_daily(spark, duck_factory, folder):
    d = tables_dir(folder)
    con = duck_factory(d)
    rows, rejects = D.prepared_and_rejects(spark, d)
    assert_matches_sql(rows, con, D.PREPARED_SALES_SQL)
    total = con.execute("SELECT count(*) FROM fact_store_sales").fetchone()[0]
    assert rows.count() + rejects.count() == total
    assert_matches_sql(D.daily_sales_job(spark, d), con, D.DAILY_SALES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalogue_jobs(spark, duck_factory, folder):
    d = tables_dir(folder)
    con = duck_factory(d)
    assert_matches_sql(D.list_products_job(spark, d), con, D.list_products_sql())
    assert_matches_sql(D.available_products_job(spark, d), con, D.AVAILABLE_PRODUCTS_SQL)
    assert_matches_sql(D.eligible_series_job(spark, d), con, D.eligible_series_sql())
    with pytest.raises(ValueError):
        D.list_products_job(spark, d, 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_and_features(spark, duck_factory, folder):
    d = tables_dir(folder)
    con = duck_factory(d)
    key = ["ProductKey", "DateKey"]
    assert_matches_sql_keyed(D.fill_missing_dates_job(spark, d), con, D.FILLED_SERIES_SQL, key)
    assert_matches_sql_keyed(D.forecast_features_job(spark, d), con, D.FORECAST_FEATURES_SQL, key)
    assert_matches_sql_keyed(D.model_rows_job(spark, d), con, D.MODEL_ROWS_SQL, key)
    assert_matches_sql_keyed(D.recent_history_job(spark, d), con, D.recent_history_sql(), key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_and_naive_metrics(spark, duck_factory, folder):
    d = tables_dir(folder)
    con = duck_factory(d)
    assert_matches_sql_keyed(D.temporal_split_job(spark, d), con, D.temporal_split_sql(), ["ProductKey", "DateKey"])
    assert_matches_sql(D.naive_forecast_metrics_job(spark, d), con, D.naive_forecast_metrics_sql())


def test_rollforward_matches_brute_force(spark, duck_factory):
    d = tables_dir("sf0.001")
    con = duck_factory(d)
    got = {(r.ProductKey, r.step): (r.DateKey, r.predicted) for r in D.rolling_mean_rollforward_job(spark, d).collect()}
    _, hist = rows_of_duck(con, f"""
        SELECT ProductKey, DateKey, SalesQuantity FROM ({D.FILLED_SERIES_SQL})
        WHERE ProductKey IN (SELECT ProductKey FROM ({D.eligible_series_sql()})) ORDER BY ProductKey, DateKey""")
    series: dict = {}
    for pk, day, q in hist:
        series.setdefault(pk, []).append((day, float(q)))
    assert len(got) == 14 * len(series)
    import datetime as dt
    for pk, days in series.items():
        values = [q for _, q in days]
        last = dt.date.fromisoformat(days[-1][0])
        lo, hi = min(values[-7:]), max(values[-7:])
        for s in range(1, 15):
            p = sum(values[-7:]) / 7
            values.append(p)
            day, pred = got[(pk, s)]
            assert day == last + dt.timedelta(days=s)
            assert math.isclose(pred, p, rel_tol=1e-9, abs_tol=1e-9)
            assert lo - 1e-9 <= pred <= hi + 1e-9


def test_percentiles_within_rank_error(spark, duck_factory):
    d = tables_dir("sf0.001")
    con = duck_factory(d)
    got = {r.ProductKey: r for r in D.approx_demand_percentiles_job(spark, d).collect()}
    _, rows = rows_of_duck(con, f"SELECT ProductKey, SalesQuantity FROM ({D.FILLED_SERIES_SQL})")
    values: dict = {}
    for pk, q in rows:
        values.setdefault(pk, []).append(q)
    assert set(got) == set(values)
    for pk, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pk].days == n
        for q, est in ((0.05, got[pk].p05), (0.5, got[pk].p50), (0.95, got[pk].p95)):
            exact_rank = max(1, math.ceil(q * n))
            assert est in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            tol = max(1, math.ceil(0.01 * n))
            assert min(abs(r - exact_rank) for r in ranks) <= tol


def test_prepare_sales_writes_rejects(spark, duck_factory, tmp_path):
    d = tables_dir("odd")
    con = duck_factory(d)
    rows = D.prepare_sales_job(spark, d, str(tmp_path / "rej"))
    rejected = spark.read.parquet(str(tmp_path / "rej" / "rows")).count()
    assert spark.read.json(str(tmp_path / "rej" / "count")).first().rejected == rejected
    assert rows.count() + rejected == con.execute("SELECT count(*) FROM fact_store_sales").fetchone()[0]


def test_key_at_a_place(spark, monkeypatch):
    monkeypatch.setattr(E, "RANGES", 3)
    keys = [-40, 7, 7, 7, 12, 100, 2_000_000, 13, 0]
    frame = spark.createDataFrame([(k,) for k in keys], "ProductKey long")
    for place in (1, 3, 4, 5, 8, 9):
        assert E.key_at(frame, place) == sorted(keys)[place - 1]
