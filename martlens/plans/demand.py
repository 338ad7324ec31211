"""Demand-series jobs: from raw store sales to model-ready feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import evaluation as E
from martlens.operators import features as X
from martlens.operators import series as S
from martlens.plans.sqlparts import sale_time as sql_time
from martlens.session import run_folder
from martlens.sources.tables import read_table


def prepared_and_rejects(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return S.prepare_sales(read_table(spark, tables_dir, "fact_store_sales"),
                           read_table(spark, tables_dir, "dim_product"))


def daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_sales(prepared_and_rejects(spark, tables_dir)[0])


def filled_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.fill_missing_dates(daily_from_tables(spark, tables_dir))


def prepare_sales_job(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Store lines with sale day, product name and preferred price.

    Lines without a readable day or a ProductKey are written to a reject
    table (``rejects_path``, by default a new folder under the work folder)
    together with a one-row count table beside it.
    """
    rows, rejects = prepared_and_rejects(spark, tables_dir)
    target = rejects_path or run_folder(spark, "sales-rejects")
    rejects.write.mode("errorifexists").parquet(f"{target}/rows")
    spark.read.parquet(f"{target}/rows").agg(F.count(F.lit(1)).alias("rejected")) \
        .write.mode("errorifexists").json(f"{target}/count")
    return rows


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand per product."""
    return daily_from_tables(spark, tables_dir)


def list_products_job(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Product catalogue of the forecasting service, lowest keys first."""
    return S.list_products(daily_from_tables(spark, tables_dir), limit)


def demand_anomalies_job(spark: SparkSession, tables_dir: str, limit: float = 3.0) -> DataFrame:
    """Days with demand far from a product's usual level, such as bulk orders."""
    daily = daily_from_tables(spark, tables_dir)
    return S.demand_anomalies(daily, S.eligible_series(daily), limit)


def available_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys with any daily demand."""
    return S.available_products(daily_from_tables(spark, tables_dir))


def eligible_series_job(spark: SparkSession, tables_dir: str, min_obs: int = 30) -> DataFrame:
    """Products with at least ``min_obs`` sale days."""
    return S.eligible_series(daily_from_tables(spark, tables_dir), min_obs)


def fill_missing_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed daily series of all products."""
    return filled_from_tables(spark, tables_dir)


def forecast_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every product-day (rolling windows include the day itself)."""
    return X.add_features(filled_from_tables(spark, tables_dir), include_current=True)


def model_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows whose demand lags are all known."""
    return X.model_rows(forecast_features_job(spark, tables_dir), "target_lags")


def temporal_split_job(spark: SparkSession, tables_dir: str, share: float = 0.8) -> DataFrame:
    """Earliest ``share`` of complete feature rows for training, the rest for testing."""
    return E.temporal_split(X.model_rows(forecast_features_job(spark, tables_dir), "all"), share)


def recent_history_job(spark: SparkSession, tables_dir: str, n: int = 90) -> DataFrame:
    """Each product's last ``n`` completed days."""
    return S.recent_history(filled_from_tables(spark, tables_dir), n)


def naive_forecast_metrics_job(spark: SparkSession, tables_dir: str, share: float = 0.8) -> DataFrame:
    """Fit metrics of the seasonal naive forecast (demand 7 days earlier) per split."""
    complete = X.model_rows(forecast_features_job(spark, tables_dir), "all")
    rows = E.with_split(complete.select("ProductKey", "DateKey", "SalesQuantity", *X.TARGET_LAGS), share)
    lags = [F.col(c) for c in X.TARGET_LAGS]
    scored = rows.select("split", F.col("SalesQuantity").cast("double").alias("actual"),
                         F.col("SalesQuantity_lag_7").alias("predicted"),
                         F.least(*lags).alias("lower"), F.greatest(*lags).alias("upper"))
    return E.fit_metrics(scored)


def rolling_mean_rollforward(filled: DataFrame, eligible: DataFrame, days: int = 14, window: int = 7) -> DataFrame:
    """Roll each eligible product forward with the mean of its previous ``window`` days.

    Each product's last ``window`` values become an array; every step appends
    the mean of the array's last ``window`` entries (JVM-side higher-order
    functions, no Python), so predicted days feed the next ones.
    """
    last = S.recent_history(filled.join(eligible.select("ProductKey"), "ProductKey", "left_semi"), window)
    hist = last.groupBy("ProductKey").agg(
        F.max("DateKey").alias("last_day"),
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("DateKey"), F.col("SalesQuantity").cast("double").alias("SalesQuantity")))),
                    lambda s: s["SalesQuantity"]).alias("hist"))

    def step(acc, _):
        tail = F.slice(acc, -window, window)
        mean = F.aggregate(tail, F.lit(0.0), lambda a, x: a + x) / F.size(tail)
        return F.concat(acc, F.array(mean))

    rolled = hist.select("ProductKey", "last_day",
                         F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(days)), F.col("hist"), step),
                                 -days, days).alias("pred"))
    return rolled.select("ProductKey", F.posexplode("pred").alias("pos", "predicted"), "last_day").select(
        "ProductKey", F.date_add("last_day", F.col("pos") + 1).alias("DateKey"),
        (F.col("pos") + 1).cast("int").alias("step"), "predicted")


def rolling_mean_rollforward_job(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Seven-day moving-average roll-forward of every eligible product."""
    daily = daily_from_tables(spark, tables_dir)
    return rolling_mean_rollforward(S.fill_missing_dates(daily), S.eligible_series(daily), days)


def approx_demand_percentiles(filled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product, approximate 5th/50th/95th percentiles of daily demand (rank error ≤ 1/accuracy)."""
    q = F.percentile_approx(F.col("SalesQuantity").cast("double"), [0.05, 0.5, 0.95], accuracy)
    return (filled.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("ProductKey", "days", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def approx_demand_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-demand percentiles of every product's completed series."""
    return approx_demand_percentiles(filled_from_tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB).

PREPARED_SALES_SQL = f"""
SELECT f.SalesKey, CAST({sql_time('f.DateKey')} AS DATE) AS DateKey, f.ProductKey,
       CASE WHEN p.ProductKey IS NOT NULL THEN p.ProductName
            ELSE 'Unknown Product ' || CAST(f.ProductKey AS VARCHAR) END AS ProductName,
       CAST(coalesce(p.UnitPrice, f.UnitPrice) AS DOUBLE) AS UnitPrice,
       f.SalesQuantity, f.SalesAmount, f.DiscountAmount
FROM fact_store_sales f LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
WHERE {sql_time('f.DateKey')} IS NOT NULL AND f.ProductKey IS NOT NULL
"""

DAILY_SALES_SQL = f"""
SELECT DateKey, ProductKey, ProductName, CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS SalesQuantity,
       CAST(coalesce(sum(SalesAmount), 0) AS DOUBLE) AS SalesAmount, avg(UnitPrice) AS UnitPrice,
       CAST(coalesce(sum(DiscountAmount), 0) AS DOUBLE) AS DiscountAmount
FROM ({PREPARED_SALES_SQL}) GROUP BY DateKey, ProductKey, ProductName
"""


def list_products_sql(limit: int = 10) -> str:
    return f"""
SELECT ProductKey AS product_key, arg_min(ProductName, DateKey) AS product_name,
       CAST(sum(SalesQuantity) AS BIGINT) AS total_quantity, avg(SalesQuantity) AS avg_daily_quantity,
       CAST(max(SalesQuantity) AS BIGINT) AS max_daily_quantity
FROM ({DAILY_SALES_SQL}) GROUP BY ProductKey ORDER BY ProductKey LIMIT {int(limit)}
"""


AVAILABLE_PRODUCTS_SQL = f"SELECT DISTINCT ProductKey FROM ({DAILY_SALES_SQL})"


def eligible_series_sql(min_obs: int = 30) -> str:
    return f"""
SELECT ProductKey, count(*) AS days, min(DateKey) AS first_day, max(DateKey) AS last_day
FROM ({DAILY_SALES_SQL}) GROUP BY ProductKey HAVING count(*) >= {int(min_obs)}
"""


FILLED_SERIES_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}),
s AS (SELECT ProductKey, min(DateKey) AS f, max(DateKey) AS l, avg(UnitPrice) AS mp,
             any_value(ProductName) AS name FROM d GROUP BY ProductKey),
cal AS (SELECT ProductKey, mp, name, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS DateKey FROM s)
SELECT cal.DateKey, cal.ProductKey, cal.name AS ProductName,
       CAST(coalesce(d.SalesQuantity, 0) AS BIGINT) AS SalesQuantity,
       CAST(coalesce(d.SalesAmount, 0) AS DOUBLE) AS SalesAmount,
       coalesce(d.UnitPrice, cal.mp) AS UnitPrice,
       CAST(coalesce(d.DiscountAmount, 0) AS DOUBLE) AS DiscountAmount
FROM cal LEFT JOIN d ON cal.ProductKey = d.ProductKey AND cal.DateKey = d.DateKey
"""


def _feature_sql_columns() -> str:
    w = "OVER (PARTITION BY ProductKey ORDER BY DateKey"
    parts = []
    for c in X.FEATURE_SOURCES:
        x = f"CAST({c} AS DOUBLE)"
        parts += [f"lag({x}, {k}) {w}) AS {c}_lag_{k}" for k in X.LAGS]
        parts += [f"avg({x}) {w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS {c}_rolling_mean_7",
                  f"stddev_samp({x}) {w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS {c}_rolling_std_7"]
    parts += ["CAST(isodow(DateKey) - 1 AS INTEGER) AS day_of_week", "CAST(month(DateKey) AS INTEGER) AS month",
              "CAST(quarter(DateKey) AS INTEGER) AS quarter", "CAST(day(DateKey) AS INTEGER) AS day_of_month",
              "CAST(weekofyear(DateKey) AS INTEGER) AS week_of_year",
              "CAST(isodow(DateKey) IN (6, 7) AS INTEGER) AS is_weekend"]
    return ",\n       ".join(parts)


FORECAST_FEATURES_SQL = f"""
SELECT *,
       {_feature_sql_columns()}
FROM ({FILLED_SERIES_SQL})
"""

MODEL_ROWS_SQL = f"""
SELECT * FROM ({FORECAST_FEATURES_SQL})
WHERE SalesQuantity_lag_7 IS NOT NULL AND SalesQuantity_lag_14 IS NOT NULL AND SalesQuantity_lag_30 IS NOT NULL
"""

_COMPLETE_ROWS = f"SELECT * FROM ({FORECAST_FEATURES_SQL}) x WHERE COLUMNS(*) IS NOT NULL"


def temporal_split_sql(share: float = 0.8) -> str:
    return f"""
WITH r AS ({_COMPLETE_ROWS}),
o AS (SELECT ProductKey, DateKey, row_number() OVER (ORDER BY DateKey, ProductKey) AS pos,
             count(*) OVER () AS n FROM r)
SELECT ProductKey, DateKey, CASE WHEN pos <= floor({share} * n) THEN 'train' ELSE 'test' END AS split FROM o
"""


def recent_history_sql(n: int = 90) -> str:
    return f"""
SELECT * FROM (
  SELECT ProductKey, DateKey, SalesQuantity, UnitPrice, DiscountAmount,
         CAST(datediff('day', DateKey, max(DateKey) OVER (PARTITION BY ProductKey)) AS INTEGER) AS days_back
  FROM ({FILLED_SERIES_SQL})) WHERE days_back < {int(n)}
"""


def naive_forecast_metrics_sql(share: float = 0.8) -> str:
    return f"""
WITH r AS ({_COMPLETE_ROWS}),
o AS (SELECT *, row_number() OVER (ORDER BY DateKey, ProductKey) AS pos, count(*) OVER () AS n FROM r),
s AS (SELECT CASE WHEN pos <= floor({share} * n) THEN 'train' ELSE 'test' END AS split,
             CAST(SalesQuantity AS DOUBLE) AS y, SalesQuantity_lag_7 AS p,
             least(SalesQuantity_lag_7, SalesQuantity_lag_14, SalesQuantity_lag_30) AS lo,
             greatest(SalesQuantity_lag_7, SalesQuantity_lag_14, SalesQuantity_lag_30) AS hi FROM o)
SELECT split, count(*) AS rows,
       least(greatest(sqrt(avg((y - p) * (y - p))), 0), 1e6) AS rmse,
       least(greatest(avg(abs(y - p) / greatest(abs(y), 1e-8)) * 100, 0), 100000) AS mape,
       CASE WHEN sum(abs(y)) <> 0 THEN sum(abs(y - p)) / sum(abs(y)) END AS wape,
       avg(hi - lo) AS interval_width,
       avg(CAST(lo <= y AND y <= hi AS DOUBLE)) AS interval_coverage
FROM s GROUP BY split
"""


DEMAND_ANOMALIES_SQL = f"""
WITH d AS (SELECT *, avg(SalesQuantity) OVER p AS usual, stddev_samp(SalesQuantity) OVER p AS spread, count(*) OVER p AS days
           FROM ({DAILY_SALES_SQL}) WINDOW p AS (PARTITION BY ProductKey))
SELECT ProductKey, DateKey, ProductName, SalesQuantity, usual, spread, (SalesQuantity - usual) / spread AS score
FROM d WHERE days >= 30 AND abs(SalesQuantity - usual) > 3 * spread
"""
