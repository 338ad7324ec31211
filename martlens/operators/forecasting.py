"""Demand models: a boosted mean forecast with a boosted 90 % interval.

``DemandModel`` holds Spark ML's boosted trees for the mean (squared error) and the
5 % and 95 % quantiles boosted on the same trees
(:mod:`martlens.operators.quantile_boost`).  Scoring orders and floors the bounds:
``lower = max(min(lower, predicted), 0)``, ``upper = max(upper, predicted)``.  The
interval is a 90 % one (5th to 95th percentile).
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.operators.evaluation import metric_columns
from martlens.operators.features import CALENDAR, TARGET, calendar_columns, feature_names
from martlens.operators.quantile_boost import QuantileBound, fit_bounds
from martlens.session import checkpoint


@dataclass
class TrainParams:
    """Boosting settings shared by the three models."""
    rounds: int = 100
    depth: int = 8
    rate: float = 0.1
    seed: int = 42
    lower_alpha: float = 0.05
    upper_alpha: float = 0.95
    max_bins: int = 32
    leaf_rows: int = 20  # each leaf stands for at least so many sale days,
    leaf_share: float = 0.0005  # and for this share of all


@dataclass
class DemandModel:
    features: list[str]
    mean: PipelineModel | None = None
    lower: QuantileBound | None = None
    upper: QuantileBound | None = None
    product_key: int | None = None
    trained_at: str | None = None
    params: dict = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)

    @property
    def is_trained(self) -> bool:
        return self.mean is not None and self.lower is not None and self.upper is not None

    def raw_predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, ``lower`` and ``upper`` (raw quantile outputs) to feature rows.

        A missing feature takes the right branch of a split.
        """
        if not self.is_trained:
            raise RuntimeError("the model is not trained")
        scored = self.mean.transform(df.withColumns({f: F.col(f).cast("double") for f in self.features}))
        leaves = vector_to_array("leaves").cast("array<int>")
        return scored.select(*df.columns, F.col("prediction").alias("predicted"), leaves.alias("leaves")).select(
            *df.columns, "predicted", self.lower.predict(F.col("leaves")).alias("lower"),
            self.upper.predict(F.col("leaves")).alias("upper"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, ``lower_bound`` and ``upper_bound`` (ordered, floored at 0)."""
        x = self.raw_predict(df)
        return (x.withColumn("lower_bound", F.greatest(F.least("lower", "predicted"), F.lit(0.0)))
                .withColumn("upper_bound", F.greatest("upper", "predicted"))
                .drop("lower", "upper"))

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """The mean model's importance per feature (non-negative, summing to 1)."""
        if not self.is_trained:
            raise RuntimeError("the model is not trained")
        imp = self.mean.stages[-1].featureImportances.toArray()
        total = float(imp.sum()) or 1.0
        return spark.createDataFrame([(f, float(v) / total) for f, v in zip(self.features, imp, strict=True)],
                                     "feature string, importance double")

    # -- persistence ---------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the three models, the feature list and the training time into one folder."""
        if not self.is_trained:
            raise RuntimeError("refusing to save an untrained model")
        path = path.rstrip("/")
        self.mean.write().overwrite().save(f"{path}/mean")
        meta = {"features": self.features, "product_key": self.product_key, "trained_at": self.trained_at,
                "params": self.params, "metrics": self.metrics, "lower": asdict(self.lower), "upper": asdict(self.upper)}
        (spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1)
         .write.mode("overwrite").text(f"{path}/meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        path = path.rstrip("/")
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        bounds = {name: QuantileBound(**meta.pop(name)) for name in ("lower", "upper")}
        return cls(mean=PipelineModel.load(f"{path}/mean"), **bounds, **meta)


def feature_bins(rows: DataFrame, features: list[str], max_bins: int) -> Bucketizer:
    """Bins for measured features: one for zero, the others hold about equally many of the non-zero values."""
    shares = [i / (max_bins - 2) for i in range(max_bins - 1)]
    found = rows.agg(*[F.percentile_approx(F.when(F.col(f) != 0, F.col(f)), shares, 1000) for f in features]).first()
    edges = [[-float("inf"), *sorted({0.0, *(e or [])}), float("inf")] for e in found]
    return Bucketizer(splitsArray=edges, inputCols=features, outputCols=[f"{f}_bin" for f in features], handleInvalid="keep")


def spread_evenly(rows: DataFrame) -> DataFrame:
    """Checkpointed rows in equal parts, as many as keep all cores busy: each tree reads them once per level."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return checkpoint(rows.repartition(cores * -(-rows.rdd.getNumPartitions() // cores)))


def fit_mean(rows: DataFrame, features: list[str], p: TrainParams) -> tuple[PipelineModel, DataFrame]:
    """Fit boosted trees for the mean; returns them with their merged, weighted training rows.

    Trees see features by bin only, so rows that agree in all bins and in demand
    are merged into one row with a weight before the fit.  Most product-days are
    quiet and merge; leaves are limited by weight, so the fit is the same as on the single rows.
    """
    data = rows.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(TARGET).cast("double").alias("label"))
    bins = feature_bins(data, [f for f in features if f not in CALENDAR], p.max_bins)
    inputs = [f if f in CALENDAR else f"{f}_bin" for f in features]
    # Without the bins' metadata, trees take bin numbers as ordered values, not as categories.
    binned = bins.transform(data).select(*[F.col(c).alias(c, metadata={}) for c in inputs], "label")
    merged = spread_evenly(checkpoint(binned.groupBy(*inputs, "label").agg(F.count(F.lit(1)).alias("weight"))))
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    vectors = assembler.transform(merged).select("features", "label", "weight")
    days = merged.agg(F.sum("weight")).first()[0] or 1
    least = min(max(p.leaf_rows / days, p.leaf_share), 0.49)
    trees = GBTRegressor(weightCol="weight", leafCol="leaves", maxIter=p.rounds, maxDepth=p.depth, stepSize=p.rate, seed=p.seed,
                         maxBins=p.max_bins, minInstancesPerNode=1, minWeightFractionPerNode=least).fit(vectors)
    return PipelineModel([bins, assembler, trees]), vectors


def train(rows: DataFrame, features: list[str] | None = None, params: TrainParams | None = None,
          product_key: int | None = None) -> DemandModel:
    """Fit the mean and both quantile models on ``rows`` (feature columns + SalesQuantity)."""
    p = params or TrainParams()
    feats = features or feature_names()
    mean, vectors = fit_mean(rows, feats, p)
    trees = mean.stages[-1]
    leaves = trees.transform(vectors).select(vector_to_array("leaves").cast("array<int>").alias("leaves"), "label", "weight")
    lower, upper = fit_bounds(leaves, [p.lower_alpha, p.upper_alpha], trees.getNumTrees, p.rate)
    return DemandModel(feats, mean, lower, upper, product_key, dt.datetime.now(dt.timezone.utc).isoformat(), asdict(p))


def evaluate(model: DemandModel, rows: DataFrame, split_col: str = "split") -> DataFrame:
    """One row of fit metrics: rmse and mape per part, interval width and coverage on the test part."""
    scored = model.raw_predict(rows).select(
        split_col, F.col(TARGET).cast("double").alias("y"), "predicted", "lower", "upper")
    part = F.col(split_col)
    y, p = F.col("y"), F.col("predicted")

    def on(name, c):
        return F.when(part == name, c)

    aggs = [F.count(on("train", F.lit(1))).alias("train_rows"), F.count(on("test", F.lit(1))).alias("test_rows")]
    for name in ("train", "test"):
        cols = metric_columns(on(name, y), on(name, p))
        aggs += [cols[1].alias(f"{name}_rmse"), cols[2].alias(f"{name}_mape")]
    test_cols = metric_columns(on("test", y), on("test", p), on("test", F.col("lower")), on("test", F.col("upper")))
    aggs += [test_cols[4].alias("interval_width"), test_cols[5].alias("interval_coverage")]
    return scored.agg(*aggs).select(
        F.col("train_rows").cast("long"), F.col("test_rows").cast("long"), "train_rmse", "test_rmse",
        "train_mape", "test_mape", "interval_width", "interval_coverage")


def recursive_forecast(model: DemandModel, filled: DataFrame, eligible: DataFrame, days: int = 7,
                       history: int = 30, window: int = 7) -> DataFrame:
    """Forecast every eligible product ``days`` days past its last day, feeding predictions back.

    State per product is one row with arrays of its last ``history`` days of
    demand, price and discount (enough for the 30-day lag).  Each step
    derives the features of the next day from the arrays (lags by position,
    rolling statistics over the ``window`` days before the day), scores them,
    and appends the prediction (revenue 10 × units, last price, no
    discount).  Steps are narrow projections over one row per product; the
    state is checkpointed after each step so the plan stays flat.
    """
    last_days = filled.join(eligible.select("ProductKey"), "ProductKey", "left_semi").withColumn(
        "_back", F.datediff(F.max("DateKey").over(Window.partitionBy("ProductKey")), F.col("DateKey"))
    ).where(F.col("_back") < history)
    entries = F.sort_array(F.collect_list(F.struct(
        "DateKey", F.col("SalesQuantity").cast("double").alias("q"), F.col("UnitPrice").cast("double").alias("u"),
        F.col("DiscountAmount").cast("double").alias("x"))))
    state = last_days.groupBy("ProductKey").agg(F.max("DateKey").alias("last_day"), entries.alias("_h")).select(
        "ProductKey", "last_day",
        F.transform("_h", lambda e: e["q"]).alias("SalesQuantity"),
        F.transform("_h", lambda e: e["u"]).alias("UnitPrice"),
        F.transform("_h", lambda e: e["x"]).alias("DiscountAmount"),
        F.array().cast("array<struct<step:int,DateKey:date,predicted:double,lower_bound:double,"
                       "upper_bound:double>>").alias("_out"))
    lags = (7, 14, 30)

    def stats(arr):
        tail = F.filter(F.slice(F.col(arr), -window, window), lambda v: v.isNotNull())
        n = F.size(tail)
        mean = F.aggregate(tail, F.lit(0.0), lambda a, v: a + v) / n
        ss = F.aggregate(tail, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean))
        return (F.when(n > 0, mean), F.when(n > 1, F.sqrt(ss / (n - 1))))

    for step in range(1, days + 1):
        day = F.date_add("last_day", step)
        feats = []
        for c in ("SalesQuantity", "UnitPrice", "DiscountAmount"):
            size = F.size(F.col(c))
            feats += [F.when(size >= k, F.element_at(F.col(c), -k)).alias(f"{c}_lag_{k}") for k in lags]
            m, s = stats(c)
            feats += [m.alias(f"{c}_rolling_mean_{window}"), s.alias(f"{c}_rolling_std_{window}")]
        rows = state.select("*", day.alias("DateKey")).select("*", *feats)
        rows = rows.select("*", *calendar_columns("DateKey"))
        scored = model.predict(rows)
        state = scored.select(
            "ProductKey", "last_day",
            F.concat("SalesQuantity", F.array("predicted")).alias("SalesQuantity"),
            F.concat("UnitPrice", F.array(F.element_at("UnitPrice", -1))).alias("UnitPrice"),
            F.concat("DiscountAmount", F.array(F.lit(0.0))).alias("DiscountAmount"),
            F.concat("_out", F.array(F.struct(F.lit(step).alias("step"), F.col("DateKey"), F.col("predicted"),
                                              F.col("lower_bound"), F.col("upper_bound")))).alias("_out"))
        state = state.select("ProductKey", "last_day",
                             *[F.slice(c, -history, history).alias(c)
                               for c in ("SalesQuantity", "UnitPrice", "DiscountAmount")], "_out")
        state = checkpoint(state)
    return state.select("ProductKey", F.explode("_out").alias("o")).select(
        "ProductKey", "o.DateKey", "o.step", "o.predicted", "o.lower_bound", "o.upper_bound")
