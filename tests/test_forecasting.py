"""Demand models: quantile boosting accuracy on held-out rows, persistence, bound laws, errors."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from result_checks import tables_dir
from martlens.operators import forecasting as FC
from martlens.operators.quantile_boost import RENEW, advance, blocks_after, fit_bounds, leaf_blocks
from martlens.plans import forecast as P
from martlens.plans.demand import daily_from_tables
from martlens.operators import series as S

SMALL = FC.TrainParams(rounds=4, depth=3)


def test_boosted_bounds_cover_held_out_rows(spark):
    # Made-up data: y = 10·x + uniform noise in [0, 10), so the 0.9 quantile is 10·x + 9.
    df = (spark.range(40000).select((F.rand(7) * 10).alias("x"), (F.rand(11) * 10).alias("e"))
          .withColumn("label", F.col("x") * 10 + F.col("e")))
    train, test = VectorAssembler(inputCols=["x"], outputCol="features").transform(df).randomSplit([0.5, 0.5], seed=3)
    trees = GBTRegressor(leafCol="leaves", maxIter=30, maxDepth=4, stepSize=0.3, seed=1).fit(train)

    def leaves(part):
        return trees.transform(part).select("x", "label", vector_to_array("leaves").cast("array<int>").alias("leaves"),
                                            F.lit(1).alias("weight"))

    low, high = fit_bounds(leaves(train).cache(), [0.1, 0.9], 30, 0.3)
    scored = leaves(test).select("x", "label", low.predict(F.col("leaves")).alias("low"), high.predict(F.col("leaves")).alias("high"))
    below, covered, err = scored.select(F.avg((F.col("label") < F.col("low")).cast("double")),
                                        F.avg((F.col("label") <= F.col("high")).cast("double")),
                                        F.avg(F.abs(F.col("high") - (F.col("x") * 10 + 9)))).first()
    assert 0.05 <= below <= 0.15 and 0.85 <= covered <= 0.95 and err < 1.5


def test_bounds_match_plain_boosting(spark):
    # Made-up leaves and labels.
    rng = np.random.default_rng(5)
    leaves, labels, weights = rng.integers(0, 4, (3000, 3)), rng.integers(0, 900, 3000), rng.integers(1, 4, 3000)
    rows = spark.createDataFrame(list(zip(leaves.tolist(), labels.tolist(), weights.tolist(), strict=True)),
                                 "leaves array<int>, label long, weight long")

    def quantile(values, weight, alpha):
        order = np.argsort(values, kind="stable")
        return values[order][np.searchsorted(np.cumsum(weight[order]), alpha * weight.sum() * (1 - 1e-12))]

    for alpha, bound in zip([0.05, 0.95], fit_bounds(rows, [0.05, 0.95], 3, 0.5), strict=True):
        reached = np.full(3000, quantile(labels, weights, alpha), float)
        assert bound.start == reached[0]
        for tree in range(3):
            off = np.rint((labels - reached) * 100) / 100
            want = [quantile(off[leaves[:, tree] == k], weights[leaves[:, tree] == k], alpha) for k in range(4)]
            assert bound.steps[tree] == pytest.approx(want)
            reached += 0.5 * np.array(want)[leaves[:, tree]]


def test_bounds_leave_passed_trees_behind(spark):
    # Made-up leaves and labels, with more trees than the blocks are renewed after.
    rng = np.random.default_rng(8)
    leaves, labels = rng.integers(0, 3, (600, 2 * RENEW + 3)), rng.integers(0, 300, 600)
    rows = spark.createDataFrame(list(zip(leaves.tolist(), labels.tolist(), strict=True)), "leaves array<int>, label long").withColumn("weight", F.lit(1))
    bound = fit_bounds(rows, [0.9], leaves.shape[1], 0.5)[0]
    reached = np.full(600, bound.start)
    for tree, steps in enumerate(bound.steps):
        off = np.rint((labels - reached) * 100) / 100
        assert steps == pytest.approx([np.quantile(off[leaves[:, tree] == k], 0.9, method="inverted_cdf") for k in range(3)])
        reached += 0.5 * np.array(steps)[leaves[:, tree]]
    after = advance((np.zeros((1, 600)), leaves.T, labels, labels), [0.5 * np.array([steps]) for steps in bound.steps[:RENEW]])
    assert len(after[1]) == RENEW + 3


def test_blocks_hold_leaves_of_the_next_trees_only(spark):
    # Made-up leaves and labels.
    leaves = np.random.default_rng(9).integers(0, 3, (50, 2 * RENEW + 3))
    rows = spark.createDataFrame([(x, 5) for x in leaves.tolist()], "leaves array<int>, label long").withColumn("weight", F.lit(1)).coalesce(1)
    stored, steps = leaf_blocks(rows), [np.array([[1.0, 2.0, 3.0]])] * 2 * RENEW
    for passed, ahead in ((0, RENEW), (RENEW, RENEW), (2 * RENEW, 3)):
        reached, held, _, _ = blocks_after(stored, np.array([[7.0]]), steps[:passed]).first()
        assert held.tolist() == leaves.T[passed:passed + ahead].tolist()
        assert reached[0].tolist() == (7 + passed + leaves[:, :passed].sum(axis=1)).tolist()


def test_trees_read_equal_parts(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = FC.spread_evenly(spark.range(0, 8000, 1, cores + 1)).rdd.glom().map(len).collect()
    assert len(sizes) == 2 * cores and max(sizes) < 2 * min(sizes)


def test_merged_rows_train_like_single_rows(spark):
    # Made-up series rows: few distinct values, so most rows merge.
    few = [F.floor(F.rand(i) * 3).cast("double").alias(c) for i, c in enumerate(["SalesQuantity_lag_7", "UnitPrice_lag_7"])]
    rows = spark.range(3000).select(*few).withColumn("SalesQuantity", F.col("SalesQuantity_lag_7") * 4 + F.col("UnitPrice_lag_7"))
    model = FC.train(rows, rows.columns[:2], FC.TrainParams(rounds=3, depth=4))  # nine merged rows, each of some 300
    worst = model.predict(rows).select(F.max(F.abs(F.col("predicted") - F.col("SalesQuantity")))).first()[0]
    assert worst < 1e-6
    missing = rows.limit(1).withColumn("UnitPrice_lag_7", F.lit(None).cast("double"))
    assert model.predict(missing).first().predicted is not None


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("models"))
    model, metrics, record = P.train_global(spark, tables_dir("sf0.001"), SMALL, store_root=root)
    return root, model, metrics.first(), record


def test_train_metrics_and_persistence(spark, small_model, tmp_path):
    root, model, m, record = small_model
    assert m.train_rows > 0 and m.test_rows > 0
    assert 0.0 <= m.interval_coverage <= 1.0
    assert m.train_rmse >= 0 and m.test_rmse >= 0
    imp = model.feature_importance(spark).collect()
    assert len(imp) == 21 and abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in imp)
    loaded = FC.DemandModel.load(spark, record["path"])
    rows = P.scoring_rows(S.fill_missing_dates(daily_from_tables(spark, tables_dir("sf0.001"))))
    a = model.predict(rows).select("ProductKey", "DateKey", "predicted", "lower_bound", "upper_bound")
    b = loaded.predict(rows).select("ProductKey", "DateKey", "predicted", "lower_bound", "upper_bound")
    assert a.exceptAll(b).count() == 0
    with pytest.raises(RuntimeError):
        FC.DemandModel(features=["a"]).save(spark, str(tmp_path / "untrained"))


def test_scores_are_ordered(spark, small_model):
    root, model, _, _ = small_model
    d = tables_dir("sf0.001")
    scored = P.score(model, S.fill_missing_dates(daily_from_tables(spark, d)))
    bad = scored.where((F.col("lower_bound") < 0) | (F.col("lower_bound") > F.col("upper_bound"))
                       | (F.col("predicted") > F.col("upper_bound"))
                       | ((F.col("predicted") >= 0) & (F.col("lower_bound") > F.col("predicted"))))
    assert scored.count() > 0 and bad.count() == 0


def test_forecast_service_answers(spark, small_model):
    root, model, _, _ = small_model
    d = tables_dir("sf0.001")
    # The serving model of these tables is the small one trained above.
    recent = P.forecast_window(model, daily_from_tables(spark, d), 1462, 7).collect()
    assert 1 <= len(recent) <= 7
    assert all(r.lower_bound <= r.upper_bound for r in recent)
    assert [r.date for r in recent] == sorted((r.date for r in recent), reverse=True)
    with pytest.raises(ValueError):
        P.forecast_recent_job(spark, d, 1462, 31, store_root=root)
    with pytest.raises(ValueError):
        P.forecast_latest_job(spark, d, 1462, 0, store_root=root)
    with pytest.raises(ValueError, match="sale days"):
        S.require_eligible(daily_from_tables(spark, d), 9999)


def test_recursive_forecast_laws(spark, small_model):
    _, model, _, _ = small_model
    d = tables_dir("sf0.001")
    daily = daily_from_tables(spark, d)
    eligible = S.eligible_series(daily)
    out = FC.recursive_forecast(model, S.fill_missing_dates(daily), eligible, 5)
    last = {r.ProductKey: r.last_day for r in eligible.collect()}
    rows = out.collect()
    assert len(rows) == 5 * len(last)
    for r in rows:
        assert r.DateKey == last[r.ProductKey] + dt.timedelta(days=r.step)
        assert 0 <= r.lower_bound <= r.upper_bound


def test_product_model_and_split(spark):
    d = tables_dir("sf0.001")
    model, metrics = P.train_product(spark, d, 1462, SMALL)
    m = metrics.first()
    assert model.product_key == 1462
    n = m.train_rows + m.test_rows
    assert m.train_rows == int(0.8 * n)
    with pytest.raises(ValueError):
        P.train_product(spark, d, 9999, SMALL)


def test_refresh_always_retrains(spark, tmp_path, monkeypatch):
    d = tables_dir("sf0.001")
    root = str(tmp_path / "models")
    monkeypatch.setattr(FC, "TrainParams", lambda: SMALL)
    first = P.refresh_model_job(spark, d, root).first()
    assert first.trained and first.train_rows > 0 and first.products > 0
    served = P.model_store(spark, root).serving_record()
    again = P.refresh_model_job(spark, d, root).first()
    assert again == first and P.model_store(spark, root).serving_record()["path"] != served["path"]


def test_forecast_of_unseen_days(spark):
    d = tables_dir("sf0.001")
    daily = daily_from_tables(spark, d)
    rows = P.backtest_recursive_forecast_job(spark, d, params=SMALL).orderBy("step").collect()
    products = S.eligible_series(daily.where("DateKey <= '2009-12-24'")).select("ProductKey")
    assert [(r.step, str(r.DateKey)) for r in rows] == [(i, f"2009-12-{24 + i}") for i in range(1, 8)]
    for r in rows:
        sold = lambda day: {x.ProductKey: x.SalesQuantity for x in daily.where(F.col("DateKey") == F.lit(day)).join(products, "ProductKey").collect()}
        actual, before = sold(r.DateKey), sold(r.DateKey - dt.timedelta(days=7))
        off = [before.get(p.ProductKey, 0) - actual.get(p.ProductKey, 0) for p in products.collect()]
        assert r.products == len(off) and r.actual_units == sum(actual.values()) and 0 <= r.interval_coverage <= 1
        assert r.naive_rmse == pytest.approx((sum(x * x for x in off) / len(off)) ** 0.5)


def test_simple_forecasts_by_hand(spark):
    days = [(1, dt.date(2009, 1, 1) + dt.timedelta(days=i), i % 7 + (i > 30)) for i in range(40)]
    got = P.simple_forecasts(spark.createDataFrame(days, "ProductKey long, DateKey date, SalesQuantity long")).first()
    demand, level = [q for _, _, q in days], days[0][2]
    for q in demand[1:]:
        level = 0.3 * q + 0.7 * level
    assert got.last_week == demand[-7:] and got.average == pytest.approx(sum(demand[-28:]) / 28) and got.smoothed == pytest.approx(level)


def test_best_method_and_holidays(spark, small_model):
    d = tables_dir("sf0.001")
    for r in P.choose_forecast_method_job(spark, d, days=8, params=SMALL).collect():
        errors = {m: r[f"{m}_error"] for m in ("last_week", "average", "smoothed", "model")}
        assert r.best_method == min(errors, key=errors.get)
    without, with_holidays = P.holiday_demand_gain_job(spark, d, SMALL).collect()
    assert (without.features, with_holidays.features) == (21, 22) and without.model == "without_holiday"
    assert without[2] == with_holidays[2] == small_model[2].test_rows and without.holiday_rows == with_holidays.holiday_rows
    assert without.test_rmse == pytest.approx(small_model[2].test_rmse)


def test_strict_service_needs_a_model(spark, tmp_path):
    with pytest.raises(RuntimeError, match="no trained model"):
        P.forecast_recent_job(spark, tables_dir("sf0.001"), store_root=str(tmp_path), train_if_missing=False)


def test_product_listed_twice_keeps_one_series(spark):
    products = spark.createDataFrame([(1, "b", 2.0), (1, "a", 3.0)], "ProductKey long, ProductName string, UnitPrice double")
    sales = spark.createDataFrame([(i, f"2009-01-0{i}", 1, 9.0, 2, 5.0, 0.0) for i in (1, 3)], "SalesKey long, DateKey string, ProductKey long, "
                                  "UnitPrice double, SalesQuantity long, SalesAmount double, DiscountAmount double")
    filled = S.fill_missing_dates(S.daily_sales(S.prepare_sales(sales, products)[0]))
    assert [(r.ProductName, r.SalesQuantity, r.UnitPrice) for r in filled.orderBy("DateKey").collect()] == [("a", 2, 3.0), ("a", 0, 3.0), ("a", 2, 3.0)]
