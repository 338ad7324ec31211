"""Forecasting jobs: train, explain, test, score and roll forward the demand model.

The global model is trained once per state of the input tables and kept in
a model store (inside the shared work folder); scoring jobs use the serving
model trained on the same data, and train it when there is none.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import evaluation as E
from martlens.operators import features as X
from martlens.operators import forecasting as FC
from martlens.operators import series as S
from martlens.plans.demand import daily_from_tables
from martlens.session import checkpoint, work_dir
from martlens.sources.models import ModelStore, data_fingerprint
from martlens.sources.tables import read_table


def model_store(spark: SparkSession, root: str | None = None) -> ModelStore:
    return ModelStore(spark, root or work_dir(spark, "martlens-models", "global"))


def _fingerprint(spark, tables_dir, params: FC.TrainParams, share: float) -> str:
    tables = [read_table(spark, tables_dir, name) for name in ("fact_store_sales", "dim_product")]
    return data_fingerprint(tables, f"{sorted(params.__dict__.items())}|{share}")


def training_rows(filled: DataFrame, share: float = 0.8) -> DataFrame:
    """Leak-free feature rows with no NULL, labelled train/test in time order, checkpointed."""
    return E.with_split(X.model_rows(X.add_features(filled, include_current=False), "all"), share)


def train_global(spark: SparkSession, tables_dir: str, params: FC.TrainParams | None = None, share: float = 0.8,
                 store_root: str | None = None, gap_fill: bool = True) -> tuple[FC.DemandModel, DataFrame, dict]:
    """Train, evaluate, save and serve the global model; returns (model, metrics row, serve record).

    ``gap_fill=False`` trains on the sale days only, so lags count sale days
    rather than calendar days; scoring always uses filled series, hence the
    default.
    """
    params = params or FC.TrainParams()
    fingerprint = _fingerprint(spark, tables_dir, params, share) + ("" if gap_fill else "|no-fill")
    daily = daily_from_tables(spark, tables_dir)
    rows = training_rows(S.fill_missing_dates(daily) if gap_fill else daily, share)
    model = FC.train(rows.where(F.col("split") == "train"), X.feature_names(), params)
    metrics = checkpoint(FC.evaluate(model, rows))
    model.metrics = metrics.first().asDict()
    model.metrics["products"] = rows.select("ProductKey").distinct().count()
    record = model_store(spark, store_root).serve(model, fingerprint)
    return model, metrics, record


def serving_model(spark: SparkSession, tables_dir: str, params: FC.TrainParams | None = None, share: float = 0.8,
                  store_root: str | None = None, train_if_missing: bool = True) -> FC.DemandModel:
    """The serving global model trained on these tables; trains one when there is none."""
    params = params or FC.TrainParams()
    store = model_store(spark, store_root)
    record = store.serving_record(_fingerprint(spark, tables_dir, params, share))
    if record is None:
        if not train_if_missing:
            raise RuntimeError("no trained model is in service")
        return train_global(spark, tables_dir, params, share, store_root)[0]
    return store.load(record)


def train_global_model_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Train the global demand model on all products; one row of fit metrics."""
    return train_global(spark, tables_dir, store_root=store_root)[1]


def feature_importance_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Importance of each feature in the serving mean model."""
    return serving_model(spark, tables_dir, store_root=store_root).feature_importance(spark)


def scoring_rows(filled: DataFrame) -> DataFrame:
    """Completed-series rows whose 21 leak-free features are all known."""
    feats = X.add_features(filled, include_current=False)
    return feats.dropna(subset=X.feature_names())


def score(model: FC.DemandModel, filled: DataFrame) -> DataFrame:
    """Predicted demand with an ordered, non-negative 90 % interval for every complete product-day."""
    return model.predict(scoring_rows(filled)).select(
        "ProductKey", "DateKey", F.col("SalesQuantity").cast("double").alias("actual"), "predicted",
        "lower_bound", "upper_bound")


def score_with_intervals_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Score every complete product-day with the serving global model."""
    model = serving_model(spark, tables_dir, store_root=store_root)
    return score(model, S.fill_missing_dates(daily_from_tables(spark, tables_dir)))


def forecast_window(model: FC.DemandModel, daily: DataFrame, product_key: int, days: int) -> DataFrame:
    """Fitted values with bounds over the last ``days`` complete days of one product (rounded)."""
    S.require_eligible(daily, product_key)
    one = daily.where(F.col("ProductKey") == int(product_key))
    scored = score(model, S.fill_missing_dates(one))
    return (scored.orderBy(F.desc("DateKey")).limit(days)
            .select(F.date_format("DateKey", "yyyy-MM-dd").alias("date"),
                    *[F.round(c, 2).alias(c) for c in ("actual", "predicted", "lower_bound", "upper_bound")]))


def forecast_recent_job(spark: SparkSession, tables_dir: str, product: int = 1462, days: int = 7,
                        store_root: str | None = None, train_if_missing: bool = True) -> DataFrame:
    """Fitted demand of one product's last 1–30 days, as the forecast service answers it.

    An ineligible product or a window outside 1–30 days is an error.  When no
    model serves these tables yet, one is trained first, or with
    ``train_if_missing=False`` that is an error.
    """
    if not isinstance(days, int) or not 1 <= days <= 30:
        raise ValueError("days must be an integer from 1 to 30")
    daily = daily_from_tables(spark, tables_dir)
    S.require_eligible(daily, product)
    model = serving_model(spark, tables_dir, store_root=store_root, train_if_missing=train_if_missing)
    return forecast_window(model, daily, product, days)


def forecast_latest_job(spark: SparkSession, tables_dir: str, product: int = 1462, days: int = 30,
                        store_root: str | None = None) -> DataFrame:
    """Fitted demand of one product's last 1–90 days, with the product the model was trained on."""
    if not isinstance(days, int) or not 1 <= days <= 90:
        raise ValueError("days must be an integer from 1 to 90")
    daily = daily_from_tables(spark, tables_dir)
    S.require_eligible(daily, product)
    model = serving_model(spark, tables_dir, store_root=store_root)
    return forecast_window(model, daily, product, days).withColumn(
        "model_product_key", F.lit(model.product_key).cast("long"))


def recursive_forecast_job(spark: SparkSession, tables_dir: str, days: int = 7,
                           store_root: str | None = None) -> DataFrame:
    """Forecast every eligible product ``days`` days past its last sale day."""
    model = serving_model(spark, tables_dir, store_root=store_root)
    daily = daily_from_tables(spark, tables_dir)
    return FC.recursive_forecast(model, S.fill_missing_dates(daily), S.eligible_series(daily), days)


def refresh_model_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the series from the current tables, retrain, save, then put the new model in service.

    A failed training leaves the model in
    service untouched and raises.
    """
    store = model_store(spark, store_root)
    _, _, record = train_global(spark, tables_dir, FC.TrainParams(), 0.8, store_root)
    served = store.serving_record()
    model = store.load(record)
    trained = served is not None and served["path"] == record["path"] and model.is_trained
    m = model.metrics
    return spark.createDataFrame(
        [(int(m["products"]), int(m["train_rows"]), int(m["test_rows"]), bool(trained))],
        "products long, train_rows long, test_rows long, trained boolean")


def train_product(spark: SparkSession, tables_dir: str, product: int, params: FC.TrainParams | None = None,
                  share: float = 0.8) -> tuple[FC.DemandModel, DataFrame]:
    """Train the three models on one product's completed series; returns (model, metrics row).

    The model is returned to the caller and does not replace the serving model.
    """
    daily = daily_from_tables(spark, tables_dir)
    S.require_eligible(daily, product)
    one = S.fill_missing_dates(daily.where(F.col("ProductKey") == int(product)))
    rows = E.with_split(X.model_rows(X.add_features(one, include_current=False), "target_lags"), share)
    model = FC.train(rows.where(F.col("split") == "train"), X.feature_names(), params, product_key=int(product))
    return model, FC.evaluate(model, rows)


def train_product_model_job(spark: SparkSession, tables_dir: str, product: int = 1462) -> DataFrame:
    """Fit metrics of the three models trained on one product."""
    _, metrics = train_product(spark, tables_dir, product)
    return metrics.select(F.lit(int(product)).cast("long").alias("product_key"), "*")


# -- tests on days not seen ----------------------------------------------------

def forecast_unseen(daily: DataFrame, cutoff: str, days: int, params: FC.TrainParams | None = None) -> tuple[DataFrame, DataFrame]:
    """Train on the days up to ``cutoff`` alone and forecast the ``days`` after it.

    Returns the completed series up to the cutoff, and one row per product and forecast day:
    the forecast with its bounds and ``actual`` demand.  Products need 30 known sale days.
    The model is not saved, so the one in service stays.
    """
    last = dt.date.fromisoformat(cutoff)
    known = daily.where(F.col("DateKey") <= F.lit(last))
    series = checkpoint(S.fill_missing_dates(known, last))
    model = FC.train(X.model_rows(X.add_features(series, include_current=False), "all"), X.feature_names(), params)
    forecast = FC.recursive_forecast(model, series, S.eligible_series(known), days)
    sold = daily.where(F.col("DateKey") > F.lit(last)).select("ProductKey", "DateKey", F.col("SalesQuantity").alias("_sold"))
    return series, (forecast.join(sold, ["ProductKey", "DateKey"], "left")
                    .withColumn("actual", F.coalesce("_sold", F.lit(0))).drop("_sold"))


def backtest_recursive_forecast_job(spark: SparkSession, tables_dir: str, cutoff: str = "2009-12-24", days: int = 7,
                                    params: FC.TrainParams | None = None) -> DataFrame:
    """Errors of the forecast per day ahead, beside those of the demand seven days earlier."""
    series, tested = forecast_unseen(checkpoint(daily_from_tables(spark, tables_dir)), cutoff, days, params)
    earlier = series.select("ProductKey", F.date_add("DateKey", 7).alias("DateKey"), F.col("SalesQuantity").alias("naive"))
    rows = tested.join(earlier, ["ProductKey", "DateKey"], "left")

    def errors(name: str, prefix: str) -> list:
        off, actual = F.col(name) - F.col("actual"), F.sum(F.abs("actual"))
        return [F.sqrt(F.avg(off * off)).alias(f"{prefix}rmse"), F.when(actual != 0, F.sum(F.abs(off)) / actual).alias(f"{prefix}wape")]

    return rows.groupBy("step", "DateKey").agg(
        F.count("*").alias("products"), F.sum("actual").cast("long").alias("actual_units"), *errors("predicted", ""), *errors("naive", "naive_"),
        F.avg(F.col("actual").between(F.col("lower_bound"), F.col("upper_bound")).cast("double")).alias("interval_coverage"))


def simple_forecasts(series: DataFrame) -> DataFrame:
    """Three simple forecasts from each product's completed series.

    ``last_week`` holds the last seven days, which repeat; ``average`` is the mean of the
    last 28 days; ``smoothed`` is a level that moves by 0.3 of the way to each day's demand.
    """
    demand = F.transform(F.array_sort(F.collect_list(F.struct("DateKey", "SalesQuantity"))), lambda d: d["SalesQuantity"].cast("double"))
    held = series.groupBy("ProductKey").agg(demand.alias("demand"))
    last = lambda n: F.slice("demand", F.greatest(F.size("demand") - n + 1, F.lit(1)), n)
    level = F.aggregate("demand", F.get("demand", F.lit(0)), lambda level, d: 0.3 * d + 0.7 * level)
    return held.select("ProductKey", last(7).alias("last_week"), level.alias("smoothed"),
                       (F.aggregate(last(28), F.lit(0.0), lambda total, d: total + d) / F.size(last(28))).alias("average"))


def choose_forecast_method_job(spark: SparkSession, tables_dir: str, cutoff: str = "2009-12-03", days: int = 28,
                               params: FC.TrainParams | None = None) -> DataFrame:
    """Per product the errors of four forecasting methods on days not seen, and the method that errs least."""
    series, tested = forecast_unseen(checkpoint(daily_from_tables(spark, tables_dir)), cutoff, days, params)
    rows = tested.join(simple_forecasts(series), "ProductKey").withColumns({
        "last_week": F.get("last_week", (F.col("step") - 1) % 7), "model": F.col("predicted")})
    methods = ["last_week", "average", "smoothed", "model"]
    off = lambda m: F.col(m) - F.col("actual")
    errors = rows.groupBy("ProductKey").agg(F.sum("actual").cast("long").alias("actual_units"),
                                            *[F.sqrt(F.avg(off(m) * off(m))).alias(f"{m}_error") for m in methods])
    least = F.least(*[f"{m}_error" for m in methods])
    return errors.withColumn("best_method", F.coalesce(*[F.when(F.col(f"{m}_error") == least, m) for m in methods]))


def holiday_demand_gain_job(spark: SparkSession, tables_dir: str, params: FC.TrainParams | None = None) -> DataFrame:
    """Errors of the mean model on the same test rows, trained without and with the knowledge of public holidays."""
    params = params or FC.TrainParams()
    holidays = read_table(spark, tables_dir, "dim_date").where("IsHoliday = 1").select("DateKey", F.lit(1).alias("_holiday")).distinct()
    rows = (training_rows(S.fill_missing_dates(daily_from_tables(spark, tables_dir))).join(holidays, "DateKey", "left")
            .withColumn("holiday", F.coalesce("_holiday", F.lit(0))).drop("_holiday"))
    rows = checkpoint(rows)
    results = []
    for name, features in (("without_holiday", X.feature_names()), ("with_holiday", [*X.feature_names(), "holiday"])):
        model: PipelineModel = FC.fit_mean(rows.where("split = 'train'"), features, params)[0]
        test = rows.where("split = 'test'").withColumn("actual", F.col("SalesQuantity").cast("double"))
        scored = model.transform(test.select("actual", F.col("holiday").alias("on_holiday"), *[F.col(f).cast("double") for f in features]))
        rmse = lambda y: E.metric_columns(y, F.col("prediction"))[1]
        results.append(scored.agg(
            F.count("*").alias("test_rows"), rmse(F.col("actual")).alias("test_rmse"), F.count_if(F.col("on_holiday") == 1).alias("holiday_rows"),
            rmse(F.when(F.col("on_holiday") == 1, F.col("actual"))).alias("holiday_rmse"))
            .select(F.lit(name).alias("model"), F.lit(len(features)).alias("features"), "test_rows", "test_rmse", "holiday_rows",
                    F.when(F.col("holiday_rows") > 0, F.col("holiday_rmse")).alias("holiday_rmse")))
    return results[0].unionByName(results[1])


def model_scoring_latency_job(spark: SparkSession, tables_dir: str, product: int = 1462, store_root: str | None = None) -> DataFrame:
    """Seconds that the serving model takes to score all days of one product, from daily sales in hand to the rows delivered."""
    daily = checkpoint(daily_from_tables(spark, tables_dir))
    S.require_eligible(daily, product)
    model = serving_model(spark, tables_dir, store_root=store_root)
    start = time.perf_counter()
    scored = score(model, S.fill_missing_dates(daily.where(F.col("ProductKey") == int(product)))).collect()
    seconds = time.perf_counter() - start
    return spark.createDataFrame([(int(product), len(scored), seconds, seconds < 1)],
                                 "product_key long, scored_days long, seconds double, sub_second boolean")
