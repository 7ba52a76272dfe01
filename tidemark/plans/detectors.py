"""Jobs over stored crash-detector scores: labels, metrics, thresholds, backtest.

Scores are labelled with the regime of the realised next-bar return, then
evaluated per (detector, ticker, split). Every per-ticker window here runs
over one ticker's scored days, which the trading calendar bounds; pooled
results (reliability, calibration) are grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import argmax_class, running, series_window
from tidemark.operators import detection, metrics, pnl
from tidemark.plans.bars import CURATED_BARS_SQL
from tidemark.session import run_folder
from tidemark.sources import bars as bar_source
from tidemark.sources import detectors as dsrc
from tidemark.sources import tables

GROUP = ["detector", "ticker", "split"]
PAIR = ["detector", "ticker"]
PRECISION_FLOOR = 0.10


def label_detector_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every stored score once, with next_ret, its regime label and is_crash."""
    return dsrc.label_scores(tables.read_detector_scores(spark, root),
                             bar_source.curated_bars(spark, root))


def _alarm_rows(spark: SparkSession, root: str) -> DataFrame:
    return label_detector_scores(spark, root).filter(
        F.col("crash_score").isNotNull() & F.col("is_crash").isNotNull())


def _class_rows(spark: SparkSession, root: str) -> DataFrame:
    return label_detector_scores(spark, root).filter(
        F.col("label").isNotNull() & F.col("class_probs").isNotNull())


def detector_confusion(spark: SparkSession, root: str) -> DataFrame:
    rows = _class_rows(spark, root).select(
        *GROUP, F.col("label").alias("actual"),
        argmax_class(F.col("class_probs")).alias("predicted"))
    return metrics.confusion_counts(rows, GROUP)


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.per_class_metrics(detector_confusion(spark, root), GROUP)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(detector_confusion(spark, root), GROUP)


def reliability_table(spark: SparkSession, root: str) -> DataFrame:
    return detection.reliability_table(_alarm_rows(spark, root), ["detector", "split"])


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return detection.pr_curve(_alarm_rows(spark, root), GROUP)


def pooled_detector_scores(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at every distinct score, all instruments of a panel pooled."""
    return detection.pooled_pr_curve(
        _alarm_rows(spark, root).filter(~F.isnan("crash_score")), ["detector", "split"])


def operating_point(spark: SparkSession, root: str,
                    floor: float = PRECISION_FLOOR) -> DataFrame:
    val = _alarm_rows(spark, root).filter(F.col("split") == "val")
    return detection.operating_point(detection.pr_curve(val, PAIR), PAIR, floor)


def threshold_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return detection.threshold_metrics(_alarm_rows(spark, root), GROUP, F.lit(threshold))


def _at_operating_threshold(spark: SparkSession, root: str) -> DataFrame:
    return threshold_table(_alarm_rows(spark, root), operating_point(spark, root), PAIR)


def threshold_table(rows: DataFrame, points: DataFrame, pair: list[str]) -> DataFrame:
    """Precision, recall and alarms on val and test at each detector's operating point."""
    ops = points.select(*pair, "threshold")
    per_split = detection.threshold_metrics(rows.join(ops, pair), [*pair, "threshold", "split"],
                                            F.col("threshold"))
    wide = per_split.groupBy(*pair, "threshold").pivot("split", ["val", "test"]).agg(
        F.first("precision").alias("precision"), F.first("recall").alias("recall"),
        F.first("n_alarms").alias("n_alarms"))
    return ops.join(wide.drop("threshold"), pair, "left").select(
        *pair, "threshold",
        F.col("val_precision"), F.col("val_recall"), F.col("val_n_alarms"),
        F.col("test_precision"), F.col("test_recall"), F.col("test_n_alarms"))


def select_crash_detector(spark: SparkSession, root: str, select_on: str = "val") -> DataFrame:
    """Threshold each detector on val, score on val and test, pick one per ticker."""
    if select_on not in ("val", "test"):
        raise ValueError(f"select_on must be 'val' or 'test', not {select_on!r}")
    return with_winner(_at_operating_threshold(spark, root), "ticker", select_on)


def with_winner(table: DataFrame, key: str, select_on: str = "val") -> DataFrame:
    """Mark one detector per ``key``: meets the precision floor, then recall, then detector order."""
    meets = F.coalesce(F.col(f"{select_on}_precision") >= PRECISION_FLOOR, F.lit(False))
    order = Window.partitionBy(key).orderBy(
        meets.desc(), F.col(f"{select_on}_recall").desc_nulls_last(),
        dsrc.detector_rank(F.col("detector")).asc_nulls_last(), "detector")
    return table.withColumn("winner", F.row_number().over(order) == 1)


def _backtest_days(spark: SparkSession, root: str) -> DataFrame:
    winners = (select_crash_detector(spark, root).filter("winner")
               .select(*PAIR, "threshold"))
    rows = (label_detector_scores(spark, root)
            .filter((F.col("split") == "test") & F.col("crash_score").isNotNull()
                    & F.col("next_ret").isNotNull())
            .join(winners, PAIR))
    signal = (F.col("crash_score") >= F.col("threshold")).cast("int")
    return exit_days(rows.select("ticker", "detector", "score_date", "next_ret", "label",
                                 signal.alias("signal")), "ticker", "score_date")


def exit_days(days: DataFrame, key: str, order: str) -> DataFrame:
    """Daily returns, equity and drawdown of leaving on ``signal``, and of holding ``next_ret``."""
    w = series_window(key, order)
    days = days.withColumn("strat_ret", F.when(F.col("signal") == 1, F.lit(0.0))
                           .otherwise(F.col("next_ret")))
    days = days.select("*",
                       F.exp(F.sum("strat_ret").over(running(w))).alias("equity_strat"),
                       F.exp(F.sum("next_ret").over(running(w))).alias("equity_hold"))
    return days.select(
        "*",
        (F.col("equity_strat") / F.max("equity_strat").over(running(w)) - 1).alias("dd_strat"),
        (F.col("equity_hold") / F.max("equity_hold").over(running(w)) - 1).alias("dd_hold"))


def crash_exit_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Step out to cash on the winning detector's alarms; compare with holding.

    Writes the daily table (signal, label, strategy and buy-and-hold equity
    and drawdown per ticker and day) and returns its per-ticker summary.
    """
    out_dir = run_folder(spark, "crash_exit_equity")
    _backtest_days(spark, root).write.mode("errorifexists").parquet(out_dir)
    return exit_summary(spark.read.parquet(out_dir), ["ticker", "detector"])


def exit_summary(days: DataFrame, by: list[str]) -> DataFrame:
    """One row per series from :func:`exit_days`."""
    crash = F.col("label") == "crash"
    sig = F.col("signal") == 1
    return days.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.exp(F.sum("strat_ret")).alias("final_eq_strat"),
        F.exp(F.sum("next_ret")).alias("final_eq_hold"),
        (F.exp(252 * F.avg("strat_ret")) - 1).alias("ann_return_strat"),
        (F.exp(252 * F.avg("next_ret")) - 1).alias("ann_return_hold"),
        pnl.sharpe(F.col("strat_ret")).alias("sharpe_strat"),
        pnl.sharpe(F.col("next_ret")).alias("sharpe_hold"),
        F.min("dd_strat").alias("max_drawdown_strat"),
        F.min("dd_hold").alias("max_drawdown_hold"),
        F.count_if(sig).alias("n_signals"),
        F.count_if(crash).alias("n_crashes"),
        F.count_if(crash & sig).alias("evaded"),
        F.count_if(crash & ~sig).alias("missed"),
        F.count_if(~crash & sig).alias("false_alarms"))


def tune_class_shifts(spark: SparkSession, root: str) -> DataFrame:
    val = _class_rows(spark, root).filter(F.col("split") == "val")
    return detection.tune_class_shifts(val, PAIR)


def shifted_class_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Regime predicted from shifted probabilities (shift 0 without val rows)."""
    shifts = tune_class_shifts(spark, root).select(*PAIR, "shift_crash", "shift_correction")
    rows = (label_detector_scores(spark, root).filter(F.col("class_probs").isNotNull())
            .join(shifts, PAIR, "left"))
    probs = detection.shifted_probs(F.col("class_probs"),
                                    F.coalesce("shift_crash", F.lit(0.0)),
                                    F.coalesce("shift_correction", F.lit(0.0)))
    return rows.select("score_id", "detector", "ticker", "split",
                       argmax_class(probs).alias("predicted"))


def alarm_override_predictions(spark: SparkSession, root: str) -> DataFrame:
    """'crash' when its probability reaches the operating threshold, else argmax."""
    ops = operating_point(spark, root).select(*PAIR, "threshold")
    rows = (label_detector_scores(spark, root).filter(F.col("class_probs").isNotNull())
            .join(ops, PAIR))
    pred = (F.when(F.element_at("class_probs", 1) >= F.col("threshold"), F.lit("crash"))
            .otherwise(argmax_class(F.col("class_probs"))))
    return rows.select("score_id", "detector", "ticker", "split", pred.alias("predicted"))


def platt_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per detector, a sigmoid fitted on pooled val rows, applied to every row."""
    rows = _alarm_rows(spark, root)
    fitted = detection.fit_platt(rows.filter(F.col("split") == "val"), ["detector"])
    return detection.apply_platt(rows, fitted, ["detector"]).select(
        "score_id", "detector", "split", "a", "b", "calibrated")


# ---------------------------------------------------------------- SQL checks

# Each score once with its realised next-bar return and regime.
LABEL_DETECTOR_SCORES_SQL = f"""
WITH b AS (SELECT ticker, bar_date,
                  ln(lead(close) OVER (PARTITION BY ticker ORDER BY bar_date) / close) AS next_ret
           FROM ({CURATED_BARS_SQL})),
s AS (SELECT DISTINCT ON (score_id) * FROM detector_scores),
j AS (SELECT s.*, b.next_ret FROM s LEFT JOIN b ON b.ticker = s.ticker AND b.bar_date = s.score_date),
l AS (SELECT *, CASE WHEN next_ret <= -0.02 THEN 'crash' WHEN next_ret <= -0.005 THEN 'correction'
                     WHEN next_ret <= 0.005 THEN 'normal' WHEN next_ret IS NOT NULL THEN 'rally' END AS label
      FROM j)
SELECT score_id, detector, ticker, score_date, split, crash_score, class_probs, next_ret, label,
       CASE WHEN label IS NOT NULL THEN (label = 'crash')::INTEGER END AS is_crash
FROM l
"""

_ARGMAX_SQL = """['crash', 'correction', 'normal', 'rally'][list_position({p}, list_max({p}))]"""

# Dense actual x predicted counts per (detector, ticker, split).
DETECTOR_CONFUSION_SQL = f"""
WITH r AS (SELECT detector, ticker, split, label AS actual,
                  {_ARGMAX_SQL.format(p='class_probs')} AS predicted
           FROM ({LABEL_DETECTOR_SCORES_SQL})
           WHERE label IS NOT NULL AND class_probs IS NOT NULL),
g AS (SELECT DISTINCT detector, ticker, split FROM r),
c AS (SELECT unnest(['crash', 'correction', 'normal', 'rally']) AS k)
SELECT g.detector, g.ticker, g.split, a.k AS actual, p.k AS predicted,
       (SELECT count(*) FROM r WHERE r.detector = g.detector AND r.ticker = g.ticker
          AND r.split = g.split AND r.actual = a.k AND r.predicted = p.k) AS count
FROM g, c a, c p
"""

# Precision, recall, F1 and support per class.
PER_CLASS_METRICS_SQL = f"""
WITH c AS ({DETECTOR_CONFUSION_SQL}),
m AS (SELECT detector, ticker, split, k.k AS class,
        sum(CASE WHEN actual = k.k AND predicted = k.k THEN count ELSE 0 END) AS tp,
        sum(CASE WHEN predicted = k.k THEN count ELSE 0 END) AS pt,
        sum(CASE WHEN actual = k.k THEN count ELSE 0 END) AS support
      FROM c, (SELECT unnest(['crash', 'correction', 'normal', 'rally']) AS k) k
      GROUP BY detector, ticker, split, k.k),
s AS (SELECT *, CASE WHEN pt > 0 THEN tp / pt ELSE 0 END AS precision,
                CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM m)
SELECT detector, ticker, split, class, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0 END AS f1, support::BIGINT AS support
FROM s
"""

# Crash-score calibration bins pooled over tickers.
RELIABILITY_TABLE_SQL = f"""
SELECT detector, split,
       greatest(0, len(list_filter([k * 0.1::DOUBLE for k in range(10)], lambda e: e <= crash_score)) - 1)::INTEGER AS bin,
       avg(crash_score) AS p_mean, avg(is_crash) AS freq, count(*) AS n
FROM ({LABEL_DETECTOR_SCORES_SQL})
WHERE crash_score IS NOT NULL AND is_crash IS NOT NULL
GROUP BY ALL
"""

_ALARM_ROWS_SQL = f"""(SELECT * FROM ({LABEL_DETECTOR_SCORES_SQL})
  WHERE crash_score IS NOT NULL AND is_crash IS NOT NULL)"""

# Precision and recall at every distinct score.
PR_CURVE_SQL = f"""
WITH t AS (SELECT detector, ticker, split, crash_score AS threshold, count(*) AS n,
                  sum(is_crash) AS pos
           FROM {_ALARM_ROWS_SQL} GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS n_alarms, sum(pos) OVER w AS tp,
             sum(pos) OVER (PARTITION BY detector, ticker, split) AS positives
      FROM t WINDOW w AS (PARTITION BY detector, ticker, split ORDER BY threshold DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT detector, ticker, split, threshold, n_alarms::BIGINT AS n_alarms, tp::BIGINT AS tp,
       tp / n_alarms AS precision, tp / positives AS recall
FROM c WHERE positives > 0
"""

# The same curve per detector and split, all tickers pooled.
POOLED_DETECTOR_SCORES_SQL = PR_CURVE_SQL.replace("detector, ticker, split", "detector, split")

_VAL_PR_SQL = PR_CURVE_SQL.replace(f"FROM {_ALARM_ROWS_SQL} GROUP BY ALL",
                                   f"FROM {_ALARM_ROWS_SQL} WHERE split = 'val' GROUP BY ALL")

# Validation operating point per (detector, ticker), floor 0.10.
OPERATING_POINT_SQL = f"""
SELECT detector, ticker, threshold, precision, recall, n_alarms, precision >= 0.1 AS meets_floor
FROM ({_VAL_PR_SQL})
QUALIFY row_number() OVER (PARTITION BY detector, ticker ORDER BY (precision >= 0.1) DESC,
  CASE WHEN precision >= 0.1 THEN recall ELSE precision END DESC, threshold) = 1
"""

# Alarm counts at threshold 0.5.
THRESHOLD_METRICS_SQL = f"""
WITH a AS (SELECT detector, ticker, split,
             count(*) FILTER (WHERE crash_score >= 0.5 AND is_crash = 1) AS tp,
             count(*) FILTER (WHERE crash_score >= 0.5 AND is_crash = 0) AS fp,
             count(*) FILTER (WHERE crash_score < 0.5 AND is_crash = 1) AS fn
           FROM {_ALARM_ROWS_SQL} GROUP BY ALL)
SELECT detector, ticker, split, tp, fp, fn, tp + fp AS n_alarms,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
FROM a
"""

# Predictions after the tuned class shifts.
ALARM_OVERRIDE_PREDICTIONS_SQL = f"""
WITH o AS ({OPERATING_POINT_SQL})
SELECT s.score_id, s.detector, s.ticker, s.split,
       CASE WHEN s.class_probs[1] >= o.threshold THEN 'crash'
            ELSE {_ARGMAX_SQL.format(p='s.class_probs')} END AS predicted
FROM ({LABEL_DETECTOR_SCORES_SQL}) s JOIN o USING (detector, ticker)
WHERE s.class_probs IS NOT NULL
"""

# Operating thresholds scored on val and test, one winner per ticker.
SELECT_CRASH_DETECTOR_SQL = f"""
WITH o AS ({OPERATING_POINT_SQL}),
m AS (SELECT r.detector, r.ticker, r.split,
        count(*) FILTER (WHERE crash_score >= o.threshold AND is_crash = 1) AS tp,
        count(*) FILTER (WHERE crash_score >= o.threshold AND is_crash = 0) AS fp,
        count(*) FILTER (WHERE crash_score < o.threshold AND is_crash = 1) AS fn
      FROM {_ALARM_ROWS_SQL} r JOIN o USING (detector, ticker) GROUP BY ALL),
s AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
                tp + fp AS n_alarms FROM m),
w AS (SELECT o.detector, o.ticker, o.threshold,
        v.precision AS val_precision, v.recall AS val_recall, v.n_alarms AS val_n_alarms,
        t.precision AS test_precision, t.recall AS test_recall, t.n_alarms AS test_n_alarms
      FROM o LEFT JOIN s v ON v.detector = o.detector AND v.ticker = o.ticker AND v.split = 'val'
      LEFT JOIN s t ON t.detector = o.detector AND t.ticker = o.ticker AND t.split = 'test')
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY coalesce(val_precision >= 0.1, false) DESC,
   val_recall DESC NULLS LAST,
   list_position(['calibrated_multiclass', 'cost_weighted', 'binary_reframe'], detector) NULLS LAST,
   detector) = 1 AS winner
FROM w
"""

# Macro-F1 grid search over crash and correction shifts on val rows.
TUNE_CLASS_SHIFTS_SQL = f"""
WITH r AS (SELECT detector, ticker, label, class_probs FROM ({LABEL_DETECTOR_SCORES_SQL})
           WHERE split = 'val' AND label IS NOT NULL AND class_probs IS NOT NULL),
g AS (SELECT i, j, -0.2::DOUBLE + i * 0.02::DOUBLE AS sc, -0.2::DOUBLE + j * 0.02::DOUBLE AS sk
      FROM range(21) a(i), range(21) b(j)),
p AS (SELECT r.detector, r.ticker, r.label, g.i, g.j, g.sc, g.sk,
        {_ARGMAX_SQL.format(p='[class_probs[1] + g.sc, class_probs[2] + g.sk, class_probs[3], class_probs[4]]')} AS pred
      FROM r, g),
f AS (SELECT detector, ticker, i, j, sc, sk,
        ( coalesce(2 * count(*) FILTER (WHERE label = 'crash' AND pred = 'crash')
            / nullif(count(*) FILTER (WHERE pred = 'crash') + count(*) FILTER (WHERE label = 'crash'), 0), 0)
        + coalesce(2 * count(*) FILTER (WHERE label = 'correction' AND pred = 'correction')
            / nullif(count(*) FILTER (WHERE pred = 'correction') + count(*) FILTER (WHERE label = 'correction'), 0), 0)
        + coalesce(2 * count(*) FILTER (WHERE label = 'normal' AND pred = 'normal')
            / nullif(count(*) FILTER (WHERE pred = 'normal') + count(*) FILTER (WHERE label = 'normal'), 0), 0)
        + coalesce(2 * count(*) FILTER (WHERE label = 'rally' AND pred = 'rally')
            / nullif(count(*) FILTER (WHERE pred = 'rally') + count(*) FILTER (WHERE label = 'rally'), 0), 0)
        ) / 4 AS macro_f1
      FROM p GROUP BY detector, ticker, i, j, sc, sk),
best AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY detector, ticker
                                                    ORDER BY macro_f1 DESC, i, j) = 1),
base AS (SELECT detector, ticker, macro_f1 AS base_macro_f1 FROM f WHERE i = 10 AND j = 10)
SELECT b.detector, b.ticker,
       CASE WHEN b.macro_f1 > base.base_macro_f1 THEN b.sc ELSE 0 END AS shift_crash,
       CASE WHEN b.macro_f1 > base.base_macro_f1 THEN b.sk ELSE 0 END AS shift_correction,
       base.base_macro_f1, b.macro_f1 AS best_macro_f1
FROM best b JOIN base USING (detector, ticker)
"""
