"""Jobs scoring stored model forecasts against returns realised in the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import metrics, pnl, significance
from tidemark.plans.bars import CURATED_BARS_SQL
from tidemark.session import run_folder
from tidemark.sources import bars as bar_source
from tidemark.sources import forecasts as fsrc
from tidemark.sources import tables

GROUP = ["model", "ticker", "horizon"]
HORIZONS = (1, 5, 30)


def merged_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.merge_runs(tables.read_forecasts(spark, root))


def merge_forecast_runs(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged forecast table and return it.

    Deterministic: the winner is fixed by (created_at, forecast_id), so a
    rerun on the same input writes the same rows.
    """
    out_dir = run_folder(spark, "merged_forecasts")
    merged_forecasts(spark, root).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def forecast_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Complete (y_true, y_pred) pairs of the merged forecasts."""
    bars = bar_source.curated_bars(spark, root)
    pairs = fsrc.realised_pairs(merged_forecasts(spark, root), bars)
    return metrics.complete_pairs(pairs).select(*GROUP, "origin_date", "y_true", "y_pred")


def model_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.forecast_metrics(forecast_pairs(spark, root), GROUP)


def coverage_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.coverage_curve(forecast_pairs(spark, root), GROUP)


def _horizon_one(spark: SparkSession, root: str) -> DataFrame:
    return forecast_pairs(spark, root).filter(F.col("horizon") == 1).drop("horizon")


def forecast_pnl_summary(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Long/short P&L of horizon-1 forecasts per (model, ticker)."""
    curve = pnl.equity_curve(_horizon_one(spark, root), ["model", "ticker"], "origin_date",
                             threshold)
    return pnl.pnl_summary(curve, ["model", "ticker"])


def equity_curves(spark: SparkSession, root: str) -> DataFrame:
    """Daily strategy and buy-and-hold equity with drawdown, horizon 1."""
    curve = pnl.equity_curve(_horizon_one(spark, root), ["model", "ticker"], "origin_date")
    return curve.select("model", "ticker", "origin_date", "position", "r", "equity",
                        "hold_equity", "drawdown")


def horizon_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Pooled directional accuracy per model at 1, 5 and 30 days, side by side."""
    pairs = forecast_pairs(spark, root).filter(F.col("horizon").isin(*HORIZONS))
    y, p = F.col("y_true"), F.col("y_pred")
    per_h = pairs.groupBy("model", "horizon").agg(
        metrics.direction_aggregates(y, p)["dir_acc"].alias("dir_acc"),
        F.count(F.lit(1)).alias("n"))
    wide = per_h.groupBy("model").pivot("horizon", list(HORIZONS)).agg(
        F.first("dir_acc").alias("dir_acc"), F.first("n").alias("n"))
    models = (merged_forecasts(spark, root).filter(F.col("horizon").isin(*HORIZONS))
              .select("model").distinct())
    out = models.join(wide, "model", "left")
    return out.select(
        "model", *[F.col(f"{h}_dir_acc").alias(f"dir_acc_{h}") for h in HORIZONS],
        *[F.coalesce(F.col(f"{h}_n"), F.lit(0)).cast("bigint").alias(f"n_{h}")
          for h in HORIZONS])


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked by pooled skill, Spearman IC, Sharpe and Pearson IC (horizon 1)."""
    pairs = _horizon_one(spark, root)
    scored = metrics.forecast_metrics(pairs, ["model"], pooled=True)
    r = pnl.position(F.col("y_pred"), 0.0) * F.col("y_true")
    sharpe = pairs.groupBy("model").agg(pnl.sharpe(r).alias("sharpe"))
    board = scored.select("model", "skill", "ic_spearman", "ic_pearson").join(sharpe, "model")

    def rank(col: str) -> F.Column:
        # One row per model: this window orders a handful of rows.
        w = Window.orderBy(F.col(col).desc_nulls_last(), "model")
        return F.row_number().over(w).cast("int")

    return board.select("model", "skill", "ic_spearman", "sharpe", "ic_pearson",
                        rank("skill").alias("rank_skill"),
                        rank("ic_spearman").alias("rank_spearman"),
                        rank("sharpe").alias("rank_sharpe"),
                        rank("ic_pearson").alias("rank_pearson"))


def forecast_skill_test(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Which model has directional skill on which ticker, beyond drift and luck (horizon 1)."""
    out_dir = run_folder(spark, "skill_tests")
    significance.directional_tests(_horizon_one(spark, root), ["model", "ticker"]).write.mode(
        "errorifexists").parquet(out_dir)
    return significance.with_discovery_rate(spark.read.parquet(out_dir), alpha)


def quantile_point_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Median of each merged quantile forecast."""
    merged = merged_forecasts(spark, root).filter(
        F.col("quantiles").isNotNull() & (F.size("quantiles") > 0))
    return merged.select("model", "ticker", "origin_date", "horizon",
                         fsrc.point_forecast(F.col("quantiles")).alias("point"))


# ---------------------------------------------------------------- SQL checks

# Latest run per forecast key, with the number of runs.
MERGE_FORECAST_RUNS_SQL = """
SELECT model, ticker, origin_date, horizon,
       arg_max(y_pred, (created_at, forecast_id)) AS y_pred,
       arg_max(quantiles, (created_at, forecast_id)) AS quantiles,
       arg_max(run_id, (created_at, forecast_id)) AS run_id,
       max(created_at) AS created_at, count(*) AS n_runs
FROM forecasts GROUP BY model, ticker, origin_date, horizon
"""

# Complete pairs of merged forecasts and realised h-bar log returns.
_PAIRS_SQL = f"""
WITH m AS ({MERGE_FORECAST_RUNS_SQL}),
b AS (SELECT ticker, bar_date, close,
             row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS idx
      FROM ({CURATED_BARS_SQL})),
p AS (
  SELECT m.model, m.ticker, m.horizon, m.origin_date, ln(bh.close / b0.close) AS y_true,
         m.y_pred
  FROM m JOIN b b0 ON b0.ticker = m.ticker AND b0.bar_date = m.origin_date
  JOIN b bh ON bh.ticker = m.ticker AND bh.idx = b0.idx + m.horizon
  WHERE m.y_pred IS NOT NULL
)
"""

_METRICS_BODY = """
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

# Forecast metrics per (model, ticker, horizon).
MODEL_FORECAST_METRICS_SQL = _PAIRS_SQL + f"""
, r AS (SELECT *,
    rank() OVER (PARTITION BY model, ticker, horizon ORDER BY y_true)
      + (count(*) OVER (PARTITION BY model, ticker, horizon, y_true) - 1) / 2.0 AS rt,
    rank() OVER (PARTITION BY model, ticker, horizon ORDER BY y_pred)
      + (count(*) OVER (PARTITION BY model, ticker, horizon, y_pred) - 1) / 2.0 AS rp
  FROM p)
SELECT model, ticker, horizon, {_METRICS_BODY} FROM r GROUP BY model, ticker, horizon
"""

# Accuracy and coverage at 0 and 20 quantiles of |y_pred|.
COVERAGE_CURVE_SQL = _PAIRS_SQL + """
, g AS (SELECT model, ticker, horizon, count(*) AS pairs,
          list_concat([0.0::DOUBLE], quantile_cont(abs(y_pred),
            [0.05::DOUBLE + 0.9::DOUBLE * k / 19 for k in range(20)])) AS thr
        FROM p GROUP BY ALL),
t AS (SELECT model, ticker, horizon, pairs, unnest(range(21))::INTEGER AS point,
             unnest(thr) AS threshold FROM g)
SELECT t.model, t.ticker, t.horizon, t.point, t.threshold,
  avg(CASE WHEN abs(p.y_pred) > t.threshold
           THEN (sign(p.y_true) = sign(p.y_pred))::INT END) AS accuracy,
  count(*) FILTER (WHERE abs(p.y_pred) > t.threshold) / any_value(t.pairs) AS coverage,
  count(*) FILTER (WHERE abs(p.y_pred) > t.threshold) AS n
FROM t JOIN p USING (model, ticker, horizon)
GROUP BY t.model, t.ticker, t.horizon, t.point, t.threshold
"""

# Daily equity of horizon-1 forecasts.
EQUITY_CURVES_SQL = _PAIRS_SQL + """
, q AS (SELECT model, ticker, origin_date, y_true,
          (CASE WHEN y_pred > 0 THEN 1 WHEN y_pred < 0 THEN -1 ELSE 0 END)::INTEGER AS position
        FROM p WHERE horizon = 1),
e AS (SELECT *, position * y_true AS r,
        exp(sum(position * y_true) OVER w) AS equity, exp(sum(y_true) OVER w) AS hold_equity
      FROM q WINDOW w AS (PARTITION BY model, ticker ORDER BY origin_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, ticker, origin_date, position, r, equity, hold_equity,
       equity / max(equity) OVER (PARTITION BY model, ticker ORDER BY origin_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
FROM e
"""

# P&L summary of horizon-1 forecasts per (model, ticker).
FORECAST_PNL_SUMMARY_SQL = f"""
SELECT model, ticker, count(*) AS n_days,
  100 * avg((position <> 0)::INT) AS active_pct,
  avg(CASE WHEN position <> 0 THEN (r > 0)::INT END) AS hit_rate,
  (exp(sum(r)) - 1) * 100 AS total_return_pct,
  (pow(exp(sum(r)), 252.0 / count(*)) - 1) * 100 AS ann_return_pct,
  stddev_samp(r) * sqrt(252) * 100 AS ann_vol_pct,
  CASE WHEN stddev_samp(r) > 0 THEN avg(r) / stddev_samp(r) * sqrt(252) ELSE 0 END AS sharpe,
  100 * min(drawdown) AS max_drawdown_pct,
  exp(sum(r)) AS final_equity
FROM ({EQUITY_CURVES_SQL}) GROUP BY model, ticker
"""

# Pooled directional accuracy per model at horizons 1, 5, 30.
HORIZON_COMPARISON_SQL = _PAIRS_SQL + f"""
, h AS (SELECT model, horizon,
          avg(CASE WHEN y_true <> 0 THEN (sign(y_true) = sign(y_pred))::INT END) AS dir_acc,
          count(*) AS n FROM p GROUP BY model, horizon),
models AS (SELECT DISTINCT model FROM ({MERGE_FORECAST_RUNS_SQL}) WHERE horizon IN (1, 5, 30))
SELECT m.model,
  max(CASE WHEN horizon = 1 THEN dir_acc END) AS dir_acc_1,
  max(CASE WHEN horizon = 5 THEN dir_acc END) AS dir_acc_5,
  max(CASE WHEN horizon = 30 THEN dir_acc END) AS dir_acc_30,
  coalesce(max(CASE WHEN horizon = 1 THEN n END), 0) AS n_1,
  coalesce(max(CASE WHEN horizon = 5 THEN n END), 0) AS n_5,
  coalesce(max(CASE WHEN horizon = 30 THEN n END), 0) AS n_30
FROM models m LEFT JOIN h ON h.model = m.model GROUP BY m.model
"""

# Models ranked on pooled horizon-1 pairs.
MODEL_LEADERBOARD_SQL = _PAIRS_SQL + f"""
, r AS (SELECT *,
    rank() OVER (PARTITION BY model ORDER BY y_true)
      + (count(*) OVER (PARTITION BY model, y_true) - 1) / 2.0 AS rt,
    rank() OVER (PARTITION BY model ORDER BY y_pred)
      + (count(*) OVER (PARTITION BY model, y_pred) - 1) / 2.0 AS rp,
    (CASE WHEN y_pred > 0 THEN 1 WHEN y_pred < 0 THEN -1 ELSE 0 END) * y_true AS pr
  FROM p WHERE horizon = 1),
s AS (SELECT model, {_METRICS_BODY},
        CASE WHEN stddev_samp(pr) > 0 THEN avg(pr) / stddev_samp(pr) * sqrt(252) ELSE 0 END AS sharpe
      FROM r GROUP BY model)
SELECT model, skill, ic_spearman, sharpe, ic_pearson,
  row_number() OVER (ORDER BY skill DESC NULLS LAST, model)::INTEGER AS rank_skill,
  row_number() OVER (ORDER BY ic_spearman DESC NULLS LAST, model)::INTEGER AS rank_spearman,
  row_number() OVER (ORDER BY sharpe DESC NULLS LAST, model)::INTEGER AS rank_sharpe,
  row_number() OVER (ORDER BY ic_pearson DESC NULLS LAST, model)::INTEGER AS rank_pearson
FROM s
"""

# Median of the non-null quantiles, lower middle for even counts.
QUANTILE_POINT_FORECAST_SQL = f"""
WITH m AS ({MERGE_FORECAST_RUNS_SQL}),
s AS (SELECT *, list_sort(list_filter(quantiles, lambda x: x IS NOT NULL)) AS v
      FROM m WHERE quantiles IS NOT NULL AND len(quantiles) > 0)
SELECT model, ticker, origin_date, horizon,
       CASE WHEN len(v) > 0 THEN v[(len(v) - 1) // 2 + 1] END AS point
FROM s
"""
