"""Forecast-universe jobs: the feature table, baselines, scores and model inputs.

A forecast universe pairs one target instrument with the bond fund and the
yield index. Every job here starts from the curated bars, aligns each
universe on the dates where all three have a bar, and works per universe
with windows partitioned by ``universe_id`` -- a universe's rows are bounded
by the trading calendar, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import running, safe_corr, series_window, trailing
from tidemark.operators import align, forecast, metrics, pnl, sarimax, scoring
from tidemark.operators.split import chronological_split as add_split
from tidemark.plans.bars import CURATED_BARS_SQL
from tidemark.session import run_folder
from tidemark.sources import bars as bar_source
from tidemark.sources import tables

KEY = ["universe_id"]


def forecast_table(spark: SparkSession, root: str) -> DataFrame:
    bars = bar_source.curated_bars(spark, root)
    prices = align.forecast_prices(bars, tables.read_universes(spark, root))
    return align.forecast_features(prices)


def forecast_table_with_split(spark: SparkSession, root: str) -> DataFrame:
    return add_split(forecast_table(spark, root), KEY, "bar_date")


def forecast_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the forecasting table partitioned by split; return it."""
    out_dir = run_folder(spark, "forecast_features")
    (forecast_table_with_split(spark, root)
     .write.mode("errorifexists").partitionBy("split").parquet(out_dir))
    cols = ["universe_id", "bar_date", *align.FORECAST_FEATURE_COLUMNS, "target"]
    return spark.read.parquet(out_dir).select(*cols)


def baseline_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Naive, seasonal, drift and moving-average forecasts, long by model."""
    table = forecast_table_with_split(spark, root)
    return forecast.baseline_forecasts(table, KEY, "bar_date", "t_ret", "target",
                                       carry=["split"])


def _scored_pairs(spark: SparkSession, root: str, splits: tuple[str, ...]) -> DataFrame:
    preds = baseline_forecasts(spark, root)
    return metrics.complete_pairs(preds.filter(F.col("split").isin(*splits)))


def baseline_forecast_metrics(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    """Metrics per (universe, model, split) on val and test days.

    Also writes the scored pairs and the stacked result tables -- metrics,
    coverage curve and P&L summary, each with model and split columns --
    under ``out_dir``
    (a new folder under the shared root by default).
    """
    group = [*KEY, "model", "split"]
    out_dir = out_dir or run_folder(spark, "baseline_results")
    _scored_pairs(spark, root, ("val", "test")).write.mode("errorifexists").parquet(
        f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs")
    scores = metrics.forecast_metrics(pairs, group)
    scores.write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    metrics.coverage_curve(pairs, group).write.mode("errorifexists").parquet(
        f"{out_dir}/coverage_curve")
    curve = pnl.equity_curve(pairs.select(*group, "bar_date", "y_true", "y_pred"), group,
                             "bar_date")
    pnl.pnl_summary(curve, group).write.mode("errorifexists").parquet(f"{out_dir}/pnl_summary")
    return spark.read.parquet(f"{out_dir}/metrics")


def baseline_forecast_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per universe, baselines ranked by test-day directional skill, with Sharpe."""
    pairs = _scored_pairs(spark, root, ("test",))
    y, p = F.col("y_true"), F.col("y_pred")
    d = metrics.direction_aggregates(y, p)
    r = pnl.position(p, 0.0) * y
    board = pairs.groupBy(*KEY, "model").agg(
        F.count(F.lit(1)).alias("n"), d["dir_acc"].alias("dir_acc"),
        d["trivial_acc"].alias("trivial_acc"), d["skill"].alias("skill"),
        pnl.sharpe(r).alias("sharpe"))
    rank = F.row_number().over(Window.partitionBy(*KEY)
                               .orderBy(F.col("skill").desc_nulls_last(), "model"))
    return board.withColumn("rank", rank.cast("int"))


def moving_average_window_search(spark: SparkSession, root: str,
                                 windows: tuple[int, ...] = (5, 10, 20, 40, 60)) -> DataFrame:
    """Pick each universe's moving-average window by validation rmse."""
    table = forecast_table_with_split(spark, root)
    preds = forecast.moving_average_grid(table, KEY, "bar_date", "t_ret", "target",
                                         windows, carry=["split"])
    pairs = metrics.complete_pairs(preds.filter(F.col("split") == "val"))
    y, p = F.col("y_true"), F.col("y_pred")
    e = y - p
    scored = pairs.groupBy(*KEY, "k").agg(
        F.sqrt(F.avg(e * e)).alias("val_rmse"),
        metrics.direction_aggregates(y, p)["dir_acc"].alias("val_dir_acc"))
    grid = (table.filter(F.col("split") == "val").select(*KEY).distinct()
            .select(*KEY, F.explode(F.array(*[F.lit(k) for k in windows])).alias("k")))
    full = grid.join(scored, [*KEY, "k"], "left")
    best = F.row_number().over(
        Window.partitionBy(*KEY).orderBy(F.col("val_rmse").asc_nulls_last(),
                                         F.col("val_dir_acc").desc_nulls_last(), "k"))
    return full.select(*KEY, "k", "val_rmse", "val_dir_acc", (best == 1).alias("chosen"))


def sequence_windows(spark: SparkSession, root: str, seq_len: int = 20) -> DataFrame:
    """Full windows of the 25 feature columns ending at each row, with the target.

    The last max(1, floor(0.15 m)) of a universe's m train windows are
    flagged as the holdout used for early stopping.
    """
    table = forecast_table_with_split(spark, root)
    w = series_window(KEY, "bar_date")
    part = Window.partitionBy(*KEY, "split")
    # Rows are numbered and counted before they carry a window, which is much wider.
    full = (F.row_number().over(w) >= seq_len) & F.col("target").isNotNull()
    ends = table.withColumn("_full", full)
    m = F.count_if("_full").over(part)
    rn = F.count_if("_full").over(running(part.orderBy(F.col("bar_date").desc())))
    ends = ends.withColumn("holdout", (F.col("split") == "train") & (
        rn <= F.greatest(F.lit(1), F.floor(m * 0.15))))
    row = F.array(*[F.col(c).cast("float") for c in align.FORECAST_FEATURE_COLUMNS])
    return ends.select(
        *KEY, "bar_date", "split",
        F.collect_list(row).over(trailing(w, seq_len)).alias("window"),
        F.col("target").cast("float").alias("target"), "holdout", "_full").filter(
        "_full").drop("_full")


def context_windows(spark: SparkSession, root: str, max_len: int = 1024,
                    known_future: bool = False) -> DataFrame:
    """Up to ``max_len`` trailing returns with past and next-step covariates.

    With ``known_future`` the next row's covariates are used as the forecast
    step's covariates (they must then be known in advance); by default this
    row's are, so nothing from the future is read.
    """
    table = forecast_table(spark, root)
    w = series_window(KEY, "bar_date")
    pair = F.array("b_ret", "y_chg")
    next_pair = F.lead(pair).over(w)
    return (table.select(
        *KEY, "bar_date",
        F.collect_list("t_ret").over(trailing(w, max_len)).alias("context"),
        F.collect_list(pair).over(trailing(w, max_len)).alias("past_cov"),
        (next_pair if known_future else pair).alias("next_cov"),
        F.lead("bar_date").over(w).alias("next_date"))
        .filter(F.col("next_date").isNotNull())
        .drop("next_date"))


def rolling_correlation(spark: SparkSession, root: str, k: int = 60) -> DataFrame:
    """60-row Pearson correlation of target and bond returns, with its sign."""
    table = forecast_table(spark, root)
    wk = trailing(series_window(KEY, "bar_date"), k)
    t, b = F.col("t_ret"), F.col("b_ret")
    den = F.stddev_samp(t).over(wk) * F.stddev_samp(b).over(wk)
    corr = F.when((F.count(F.lit(1)).over(wk) == k) & (den > 0),
                  F.covar_samp(t, b).over(wk) / den)
    return (table.select(*KEY, "bar_date", corr.alias("corr_60"))
            .withColumn("positive", F.when(F.col("corr_60").isNotNull(),
                                           F.col("corr_60") > 0)))


def pair_regression(spark: SparkSession, root: str) -> DataFrame:
    """OLS of target return on bond return per universe."""
    table = forecast_table(spark, root)
    t, b = F.col("t_ret"), F.col("b_ret")
    var_b = F.var_samp(b)
    return table.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(var_b > 0, F.regr_slope(t, b)).alias("slope"),
        F.when(var_b > 0, F.regr_intercept(t, b)).alias("intercept"),
        safe_corr(t, b).alias("r"))


def annual_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Target-bond correlation per universe and calendar year."""
    table = forecast_table(spark, root)
    return (table.groupBy(*KEY, F.year("bar_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 safe_corr(F.col("t_ret"), F.col("b_ret")).alias("corr")))


# ---------------------------------------------------------------- SQL checks

_FORECAST_BASE_SQL = f"""
WITH bars AS ({CURATED_BARS_SQL}),
tgt AS (SELECT DISTINCT universe_id, ticker, start_date, end_date FROM universes
        WHERE kind = 'forecast' AND role = 'target'),
aligned AS (
  SELECT t.universe_id, b.bar_date, b.close AS t_price, bb.close AS b_price, y.close AS y_level
  FROM tgt t JOIN bars b ON b.ticker = t.ticker
  JOIN bars bb ON bb.ticker = 'TRSF' AND bb.bar_date = b.bar_date
  JOIN bars y ON y.ticker = '^YLDT' AND y.bar_date = b.bar_date
  WHERE b.bar_date >= t.start_date AND (t.end_date IS NULL OR b.bar_date <= t.end_date)
),
r AS (
  SELECT *, ln(t_price / lag(t_price) OVER w) AS t_ret, ln(b_price / lag(b_price) OVER w) AS b_ret,
         y_level - lag(y_level) OVER w AS y_chg
  FROM aligned WINDOW w AS (PARTITION BY universe_id ORDER BY bar_date)
)
"""


def _full(agg: str, col: str, k: int) -> str:
    frame = f"(PARTITION BY universe_id ORDER BY bar_date ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) OVER {frame} = {k} THEN {agg}({col}) OVER {frame} END"


# The forecasting table: features of every forecast universe, complete rows.
FORECAST_FEATURE_TABLE_SQL = _FORECAST_BASE_SQL + f"""
, f AS (
  SELECT universe_id, bar_date, t_price, b_price, y_level, t_ret, b_ret, y_chg,
    lag(t_ret, 1) OVER w AS t_ret_lag1, lag(t_ret, 2) OVER w AS t_ret_lag2,
    lag(t_ret, 3) OVER w AS t_ret_lag3, lag(t_ret, 5) OVER w AS t_ret_lag5,
    lag(t_ret, 10) OVER w AS t_ret_lag10,
    lag(b_ret, 1) OVER w AS b_ret_lag1, lag(b_ret, 2) OVER w AS b_ret_lag2,
    lag(y_chg, 1) OVER w AS y_chg_lag1, lag(y_chg, 2) OVER w AS y_chg_lag2,
    {_full('avg', 't_ret', 5)} AS t_mean_5, {_full('avg', 't_ret', 10)} AS t_mean_10,
    {_full('avg', 't_ret', 20)} AS t_mean_20,
    {_full('stddev_samp', 't_ret', 5)} AS t_std_5, {_full('stddev_samp', 't_ret', 10)} AS t_std_10,
    {_full('stddev_samp', 't_ret', 20)} AS t_std_20,
    {_full('avg', 'b_ret', 5)} AS b_mean_5, {_full('avg', 'b_ret', 20)} AS b_mean_20,
    ({_full('stddev_samp', 't_ret', 20)}) * sqrt(252) * 100 AS t_ann_vol_20,
    (isodow(bar_date) - 1)::INTEGER AS day_of_week,
    lead(t_ret) OVER w AS target
  FROM r WINDOW w AS (PARTITION BY universe_id ORDER BY bar_date)
)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL
"""

# The forecasting table with each universe's chronological split ('sum').
_FORECAST_SPLIT_SQL = f"""
SELECT *, CASE WHEN i <= floor(n * 0.7::DOUBLE) THEN 'train'
               WHEN i <= floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'val'
               ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY universe_id ORDER BY bar_date) AS i,
             count(*) OVER (PARTITION BY universe_id) AS n
      FROM ({FORECAST_FEATURE_TABLE_SQL}))
"""

# Naive, seasonal (m = 5), drift and 20-row moving-average forecasts.
BASELINE_FORECASTS_SQL = f"""
WITH s AS ({_FORECAST_SPLIT_SQL}),
p AS (
  SELECT universe_id, bar_date, split, target AS y_true,
         t_ret AS naive,
         lag(t_ret, 4) OVER w AS seasonal,
         avg(t_ret) OVER (PARTITION BY universe_id ORDER BY bar_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drift,
         CASE WHEN count(t_ret) OVER w20 = 20 THEN avg(t_ret) OVER w20 END AS moving_average
  FROM s WINDOW w AS (PARTITION BY universe_id ORDER BY bar_date),
       w20 AS (PARTITION BY universe_id ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT universe_id, model, bar_date, split, y_true, y_pred
FROM p UNPIVOT INCLUDE NULLS (y_pred FOR model IN (naive, seasonal, drift, moving_average))
"""

_PAIR_METRICS_SQL = """
  count(*) AS n,
  sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
  avg(abs(y_true - y_pred)) AS mae,
  avg(CASE WHEN y_true <> 0 THEN (sign(y_true) = sign(y_pred))::INT END) AS dir_acc,
  greatest(avg(CASE WHEN y_true <> 0 THEN (y_true > 0)::INT END),
           1 - avg(CASE WHEN y_true <> 0 THEN (y_true > 0)::INT END)) AS trivial_acc,
  avg(CASE WHEN y_true <> 0 THEN (sign(y_true) = sign(y_pred))::INT END)
    - greatest(avg(CASE WHEN y_true <> 0 THEN (y_true > 0)::INT END),
               1 - avg(CASE WHEN y_true <> 0 THEN (y_true > 0)::INT END)) AS skill,
  CASE WHEN sum(abs(y_true)) > 0
       THEN sum(abs(y_true) * (sign(y_true) = sign(y_pred))::INT) / sum(abs(y_true)) END AS weighted_acc,
  CASE WHEN stddev_samp(y_true) * stddev_samp(y_pred) > 0
       THEN covar_samp(y_true, y_pred) / (stddev_samp(y_true) * stddev_samp(y_pred)) END AS ic_pearson,
  CASE WHEN stddev_samp(rt) * stddev_samp(rp) > 0
       THEN covar_samp(rt, rp) / (stddev_samp(rt) * stddev_samp(rp)) END AS ic_spearman
"""

# Forecast metrics of the baselines on val and test rows.
BASELINE_FORECAST_METRICS_SQL = f"""
WITH p AS (SELECT * FROM ({BASELINE_FORECASTS_SQL})
           WHERE split IN ('val', 'test') AND y_true IS NOT NULL AND y_pred IS NOT NULL),
r AS (SELECT *,
        rank() OVER (PARTITION BY universe_id, model, split ORDER BY y_true)
          + (count(*) OVER (PARTITION BY universe_id, model, split, y_true) - 1) / 2.0 AS rt,
        rank() OVER (PARTITION BY universe_id, model, split ORDER BY y_pred)
          + (count(*) OVER (PARTITION BY universe_id, model, split, y_pred) - 1) / 2.0 AS rp
      FROM p)
SELECT universe_id, model, split, {_PAIR_METRICS_SQL}
FROM r GROUP BY universe_id, model, split
"""

# Test-day skill and Sharpe of each baseline, ranked within its universe.
BASELINE_FORECAST_LEADERBOARD_SQL = f"""
WITH p AS (SELECT *, (CASE WHEN y_pred > 0 THEN 1 WHEN y_pred < 0 THEN -1 ELSE 0 END) * y_true AS r
           FROM ({BASELINE_FORECASTS_SQL})
           WHERE split = 'test' AND y_true IS NOT NULL AND y_pred IS NOT NULL),
b AS (
  SELECT universe_id, model, count(*) AS n,
    avg(CASE WHEN y_true <> 0 THEN (sign(y_true) = sign(y_pred))::INT END) AS dir_acc,
    greatest(avg(CASE WHEN y_true <> 0 THEN (y_true > 0)::INT END),
             1 - avg(CASE WHEN y_true <> 0 THEN (y_true > 0)::INT END)) AS trivial_acc,
    CASE WHEN stddev_samp(r) > 0 THEN avg(r) / stddev_samp(r) * sqrt(252) ELSE 0 END AS sharpe
  FROM p GROUP BY universe_id, model
)
SELECT universe_id, model, n, dir_acc, trivial_acc, dir_acc - trivial_acc AS skill, sharpe,
       row_number() OVER (PARTITION BY universe_id
                          ORDER BY dir_acc - trivial_acc DESC NULLS LAST, model)::INTEGER AS rank
FROM b
"""

# 60-row rolling target-bond correlation and its sign.
ROLLING_CORRELATION_SQL = f"""
WITH f AS ({FORECAST_FEATURE_TABLE_SQL}),
c AS (
  SELECT universe_id, bar_date,
    CASE WHEN count(*) OVER w = 60 AND stddev_samp(t_ret) OVER w * stddev_samp(b_ret) OVER w > 0
         THEN covar_samp(t_ret, b_ret) OVER w / (stddev_samp(t_ret) OVER w * stddev_samp(b_ret) OVER w)
    END AS corr_60
  FROM f WINDOW w AS (PARTITION BY universe_id ORDER BY bar_date
                      ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT universe_id, bar_date, corr_60, corr_60 > 0 AS positive FROM c
"""

# OLS of target return on bond return per universe.
PAIR_REGRESSION_SQL = f"""
SELECT universe_id, count(*) AS n,
  CASE WHEN var_samp(b_ret) > 0 THEN regr_slope(t_ret, b_ret) END AS slope,
  CASE WHEN var_samp(b_ret) > 0 THEN regr_intercept(t_ret, b_ret) END AS intercept,
  CASE WHEN stddev_samp(t_ret) * stddev_samp(b_ret) > 0
       THEN covar_samp(t_ret, b_ret) / (stddev_samp(t_ret) * stddev_samp(b_ret)) END AS r
FROM ({FORECAST_FEATURE_TABLE_SQL}) GROUP BY universe_id
"""

# Target-bond correlation per universe and year.
ANNUAL_CORRELATION_SQL = f"""
SELECT universe_id, year(bar_date)::INTEGER AS year, count(*) AS n,
  CASE WHEN stddev_samp(t_ret) * stddev_samp(b_ret) > 0
       THEN covar_samp(t_ret, b_ret) / (stddev_samp(t_ret) * stddev_samp(b_ret)) END AS corr
FROM ({FORECAST_FEATURE_TABLE_SQL}) GROUP BY universe_id, year(bar_date)
"""


# ------------------------------------------------------------ model forecasts

# Regressions with ARMA errors that are compared; the first has no covariate.
SARIMAX_MODELS = (sarimax.ErrorModel("sarimax_101", (1, 1), covariate=False),
                  sarimax.ErrorModel("sarimax_101_yield", (1, 1)),
                  sarimax.ErrorModel("sarimax_202_yield", (2, 2)))


def _sarimax_table(spark: SparkSession, root: str, known_future: bool) -> DataFrame:
    """Forecast rows with the covariate used in the fit and in the forecast step.

    By default the return at t is regressed on the yield change at t-1, so
    the forecast of t+1 uses the change at t, already observed. With
    ``known_future`` the return is regressed on the same day's change and
    the forecast uses the next day's change, which must then be known in
    advance.
    """
    table = forecast_table_with_split(spark, root)
    w = series_window(KEY, "bar_date")
    if known_future:
        return table.select("*", F.col("y_chg").alias("_x"),
                            F.coalesce(F.lead("y_chg").over(w), F.lit(0.0)).alias("_x_next"))
    return table.select("*", F.col("y_chg_lag1").alias("_x"), F.col("y_chg").alias("_x_next"))


def sarimax_fit(spark: SparkSession, root: str, models=SARIMAX_MODELS[1:],
                known_future: bool = False) -> DataFrame:
    """Regression with (seasonal) ARMA errors per universe on train rows: parameters, AIC, BIC."""
    table = _sarimax_table(spark, root, known_future).filter(F.col("split") == "train")
    return sarimax.fit_per_series(table, KEY, "bar_date", "t_ret", "_x", list(models))


def _sarimax_forecasts(table: DataFrame, fits: DataFrame) -> DataFrame:
    preds = sarimax.forecast_per_series(table, fits, KEY, "bar_date", "t_ret", "_x", "_x_next",
                                        ["split", "target"])
    return preds.filter(F.col("split").isin("val", "test")).select(
        *KEY, F.col("config").alias("model"), "bar_date", "split",
        F.col("target").alias("y_true"), "y_pred")


def sarimax_forecast(spark: SparkSession, root: str, models=SARIMAX_MODELS[1:],
                     known_future: bool = False) -> DataFrame:
    """Rolling one-step forecasts over val and test days with frozen train parameters.

    The shocks are filtered through every earlier row, train included, so
    each forecast uses all history up to its day and no refit happens.
    """
    return _sarimax_forecasts(_sarimax_table(spark, root, known_future),
                              sarimax_fit(spark, root, models, known_future))


def sarimax_comparison(spark: SparkSession, root: str, models=SARIMAX_MODELS,
                       out_dir: str | None = None) -> DataFrame:
    """Likelihood criteria and held-out forecast error of each error model per universe.

    Seasonal orders are part of the models. Writes ``fits`` and the held-out
    ``forecasts`` under ``out_dir`` (a new folder under the shared root by
    default). A universe with too few train rows for a model has only its
    row and parameter counts.
    """
    out_dir = out_dir or run_folder(spark, "sarimax_comparison")
    sarimax_fit(spark, root, models).write.mode("errorifexists").parquet(f"{out_dir}/fits")
    fits = spark.read.parquet(f"{out_dir}/fits")
    _sarimax_forecasts(_sarimax_table(spark, root, False), fits).write.mode(
        "errorifexists").parquet(f"{out_dir}/forecasts")
    error = F.col("y_true") - F.col("y_pred")
    errors = spark.read.parquet(f"{out_dir}/forecasts").groupBy(
        *KEY, F.col("model").alias("config")).agg(
        *[F.sqrt(F.avg(F.when(F.col("split") == split, error * error))).alias(f"{split}_rmse")
          for split in ("val", "test")])
    return fits.join(errors, [*KEY, "config"], "left")


def fit_window_model(windows: DataFrame, reg: float = 1e-3) -> scoring.LinearWindowModel:
    """Ridge regression of the target on flattened train windows, fitted by MLlib.

    Holdout windows are left out. Only the coefficients reach the driver.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    train = windows.filter((F.col("split") == "train") & ~F.col("holdout")).select(
        array_to_vector(F.flatten("window")).alias("features"),
        F.col("target").cast("double").alias("label"))
    model = LinearRegression(regParam=reg, elasticNetParam=0.0, solver="normal",
                             standardization=True).fit(train)
    return scoring.LinearWindowModel(model.coefficients.toArray(), model.intercept)


def score_windows(spark: SparkSession, root: str, seq_len: int = 20,
                  batch_size: int = 256) -> DataFrame:
    """Score every validation and test window with a model trained on train windows.

    The model here is a ridge regression over the flattened window; any
    object with ``predict(windows) -> forecasts`` can be scored the same
    way through :func:`tidemark.operators.scoring.score_windows`.
    """
    windows = sequence_windows(spark, root, seq_len)
    model = fit_window_model(windows)
    held_out = windows.filter(F.col("split").isin("val", "test"))
    scored = scoring.score_windows(held_out, lambda: model,
                                   [*KEY, "bar_date", "split", "target"],
                                   batch_size=batch_size)
    return scored.select(*KEY, F.lit(f"window_ridge_{seq_len}").alias("model"), "bar_date",
                         "split", F.col("target").cast("double").alias("y_true"), "y_pred")


def compare_forecasters(spark: SparkSession, root: str) -> DataFrame:
    """Score every forecaster on val and test days and rank them per universe.

    Baselines extend their history by construction (one window over the
    whole series), the state-space models filter new days through frozen
    train parameters, and the window model scores each day's trailing
    window: all are fitted on train only. Ranked by skill on each split.
    """
    baselines = baseline_forecasts(spark, root).filter(F.col("split").isin("val", "test"))
    cols = [*KEY, "model", "bar_date", "split", "y_true", "y_pred"]
    preds = (baselines.select(*cols)
             .unionByName(sarimax_forecast(spark, root).select(*cols))
             .unionByName(score_windows(spark, root).select(*cols)))
    group = [*KEY, "model", "split"]
    scores = metrics.forecast_metrics(metrics.complete_pairs(preds), group)
    rank = F.row_number().over(Window.partitionBy(*KEY, "split").orderBy(
        F.col("skill").desc_nulls_last(), "model"))
    return scores.withColumn("rank", rank)


BACKTEST_MODELS = (*forecast.BASELINE_MODELS, "sarimax", "sequence")


def _backtest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    cols = [*KEY, "model", "bar_date", "y_pred"]
    return (baseline_forecasts(spark, root).filter(F.col("split").isin("val", "test")).select(*cols)
            .unionByName(sarimax_forecast(spark, root, models=SARIMAX_MODELS[1:2])
                         .withColumn("model", F.lit("sarimax")).select(*cols))
            .unionByName(score_windows(spark, root)
                         .withColumn("model", F.lit("sequence")).select(*cols)))


def forecaster_backtest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Trade each forecaster's val and test forecasts long or short, beside buy-and-hold.

    One row per universe, model and split; a model without forecasts in a
    split stays in cash there. Holding is measured over all days of the
    split, so it is the same for every model. Writes ``forecasts``,
    ``coverage_curve`` and the daily ``equity`` under ``out_dir`` (a new
    folder under the shared root by default).
    """
    out_dir = out_dir or run_folder(spark, "forecaster_backtest")
    group = [*KEY, "model", "split"]
    w = running(series_window([*KEY, "split"], "bar_date"))
    days = (forecast_table_with_split(spark, root).filter(F.col("split").isin("val", "test"))
            .select(*KEY, "bar_date", "split", F.col("target").alias("y_true"),
                    F.exp(F.sum("target").over(w)).alias("hold")))
    models = F.explode(F.array(*[F.lit(m) for m in BACKTEST_MODELS])).alias("model")
    (days.select("*", models).join(_backtest_forecasts(spark, root), [*KEY, "model", "bar_date"],
                                   "left")
     .write.mode("errorifexists").parquet(f"{out_dir}/forecasts"))
    rows = spark.read.parquet(f"{out_dir}/forecasts")
    pairs = metrics.complete_pairs(rows)
    metrics.coverage_curve(pairs, group).write.mode("errorifexists").parquet(
        f"{out_dir}/coverage_curve")
    (pnl.equity_curve(pairs, group, "bar_date").drop("hold_equity")
     .join(rows.select(*group, "bar_date", F.col("hold").alias("hold_equity")),
           [*group, "bar_date"])
     .write.mode("errorifexists").parquet(f"{out_dir}/equity"))
    traded = pnl.pnl_summary(spark.read.parquet(f"{out_dir}/equity"), group)
    held = rows.groupBy(*group).agg(F.exp(F.sum("y_true")).alias("hold_equity"))
    idle = {c: 0 for c in traded.columns if c not in (*group, "hit_rate", "final_equity")}
    idle["final_equity"] = 1
    no_trades = F.col("n_days").isNull()
    return held.join(traded, group, "left").select(
        *group, *[F.when(no_trades, F.lit(idle[c]).cast(t)).otherwise(F.col(c)).alias(c)
                  if c in idle else F.col(c)
                  for c, t in traded.dtypes if c not in group],
        "hold_equity")


# Long/short results of the four baselines on val and test days, beside holding.
BASELINE_BACKTEST_SQL = f"""
WITH b AS ({BASELINE_FORECASTS_SQL}),
h AS (SELECT universe_id, model, split, exp(sum(y_true)) AS hold_equity
      FROM b WHERE split IN ('val', 'test') GROUP BY ALL),
p AS (SELECT *, CASE WHEN y_pred > 0 THEN 1 WHEN y_pred < 0 THEN -1 ELSE 0 END AS position
      FROM b WHERE y_pred IS NOT NULL),
e AS (SELECT *, position * y_true AS r,
             exp(sum(position * y_true) OVER (PARTITION BY universe_id, model, split
                                              ORDER BY bar_date)) AS equity FROM p),
d AS (SELECT *, equity / max(equity) OVER (PARTITION BY universe_id, model, split
                                           ORDER BY bar_date) - 1 AS drawdown FROM e),
s AS (SELECT universe_id, model, split, count(*) AS n_days, 100 * avg((position <> 0)::INT) AS active_pct,
             avg((r > 0)::INT) FILTER (WHERE position <> 0) AS hit_rate,
             (exp(sum(r)) - 1) * 100 AS total_return_pct,
             (exp(sum(r)) ^ (252 / count(*)) - 1) * 100 AS ann_return_pct,
             stddev_samp(r) * sqrt(252) * 100 AS ann_vol_pct,
             CASE WHEN stddev_samp(r) > 0 THEN avg(r) / stddev_samp(r) * sqrt(252) ELSE 0 END AS sharpe,
             100 * min(drawdown) AS max_drawdown_pct, exp(sum(r)) AS final_equity
      FROM d GROUP BY ALL)
SELECT universe_id, model, split, coalesce(n_days, 0) AS n_days,
       CASE WHEN n_days IS NULL THEN 0 ELSE active_pct END AS active_pct, hit_rate,
       CASE WHEN n_days IS NULL THEN 0 ELSE total_return_pct END AS total_return_pct,
       CASE WHEN n_days IS NULL THEN 0 ELSE ann_return_pct END AS ann_return_pct,
       CASE WHEN n_days IS NULL THEN 0 ELSE ann_vol_pct END AS ann_vol_pct,
       CASE WHEN n_days IS NULL THEN 0 ELSE sharpe END AS sharpe,
       CASE WHEN n_days IS NULL THEN 0 ELSE max_drawdown_pct END AS max_drawdown_pct,
       coalesce(final_equity, 1) AS final_equity, hold_equity
FROM h LEFT JOIN s USING (universe_id, model, split)
"""
