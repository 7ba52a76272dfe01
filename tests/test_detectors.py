import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import detection, metrics
from tidemark.plans import detectors as dt
from tests.oracle import assert_same

CASES = [
    ("label_detector_scores", dt.LABEL_DETECTOR_SCORES_SQL, ["score_id"]),
    ("detector_confusion", dt.DETECTOR_CONFUSION_SQL,
     ["detector", "ticker", "split", "actual", "predicted"]),
    ("per_class_metrics", dt.PER_CLASS_METRICS_SQL, ["detector", "ticker", "split", "class"]),
    ("reliability_table", dt.RELIABILITY_TABLE_SQL, ["detector", "split", "bin"]),
    ("pr_curve", dt.PR_CURVE_SQL, ["detector", "ticker", "split", "threshold"]),
    ("pooled_detector_scores", dt.POOLED_DETECTOR_SCORES_SQL, ["detector", "split", "threshold"]),
    ("operating_point", dt.OPERATING_POINT_SQL, ["detector", "ticker"]),
    ("threshold_metrics", dt.THRESHOLD_METRICS_SQL, ["detector", "ticker", "split"]),
    ("select_crash_detector", dt.SELECT_CRASH_DETECTOR_SQL, ["detector", "ticker"]),
    ("alarm_override_predictions", dt.ALARM_OVERRIDE_PREDICTIONS_SQL, ["score_id"]),
    ("tune_class_shifts", dt.TUNE_CLASS_SHIFTS_SQL, ["detector", "ticker"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_detector_jobs_match_sql(spark, odd, name, sql, key):
    assert assert_same(getattr(dt, name)(spark, odd), sql, odd, key) > 0


def _scores(spark):
    rows = [("d", "x", s, y) for s, y in zip([.9, .8, .7, .6, .5, .4], [0, 1, 1, 0, 0, 1])]
    return spark.createDataFrame(rows, "detector string, ticker string, crash_score double, "
                                       "is_crash int")


@pytest.mark.parametrize("floor,threshold,meets", [(0.6, 0.7, True), (0.5, 0.4, True),
                                                   (0.9, 0.7, False)])
def test_operating_point_cases(spark, floor, threshold, meets):
    curve = detection.pr_curve(_scores(spark), ["detector", "ticker"])
    op = detection.operating_point(curve, ["detector", "ticker"], floor).first()
    assert op.threshold == threshold and op.meets_floor == meets
    if floor == 0.5:
        assert (op.precision, op.recall, op.n_alarms) == (0.5, 1.0, 6)


def test_reliability_bins_use_double_edges(spark):
    df = spark.createDataFrame([(0.3,), (0.6,), (0.7,), (1.0,), (-0.1,)], "s double")
    got = [r.b for r in df.select(detection.reliability_bin(F.col("s")).alias("b")).collect()]
    assert got == [2, 5, 6, 9, 0]


def test_classification_report_worked_example(spark):
    classes = ("crash", "correction", "normal", "rally")
    grid = [[1, 0, 1, 0], [0, 1, 1, 0], [0, 0, 3, 1], [0, 0, 1, 1]]
    rows = [("g", classes[a], classes[p], grid[a][p]) for a in range(4) for p in range(4)]
    conf = spark.createDataFrame(rows, "g string, actual string, predicted string, count bigint")
    r = metrics.classification_report(conf, ["g"]).first()
    assert round(r.macro_f1, 6) == 0.608333 and r.balanced_accuracy == 0.5625
    assert round(r.mcc, 6) == 0.433289 and round(r.g_mean, 6) == 0.553341
    assert r.accuracy == 0.6


def test_platt_matches_direct_newton_fit(spark):
    rng = np.random.default_rng(7)
    f = rng.uniform(0, 1, 400)
    y = (rng.uniform(0, 1, 400) < 0.2 + 0.5 * f).astype(int)
    df = spark.createDataFrame([("d", float(a), int(b)) for a, b in zip(f, y)],
                               "detector string, crash_score double, is_crash int")
    fitted = detection.fit_platt(df, ["detector"]).first()
    npos, nneg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (npos + 1) / (npos + 2), 1 / (nneg + 2))
    a, b = 0.0, math.log((nneg + 1) / (npos + 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(a * f + b))
        g = np.array([((t - p) * f).sum(), (t - p).sum()])
        h = p * (1 - p)
        hess = np.array([[(h * f * f).sum(), (h * f).sum()], [(h * f).sum(), h.sum()]])
        step = np.linalg.solve(hess, g)
        a, b = a - step[0], b - step[1]
    p_ref = 1 / (1 + np.exp(a * f + b))
    p_got = 1 / (1 + np.exp(fitted.a * f + fitted.b))
    assert np.max(np.abs(p_ref - p_got)) < 1e-7


def test_exit_counts_signal_before_crash_as_evaded(spark, odd):
    out = dt.crash_exit_backtest(spark, odd).collect()
    assert out
    for r in out:
        assert r.evaded + r.missed == r.n_crashes
        assert r.false_alarms + r.evaded == r.n_signals


def test_platt_calibration_runs(spark, odd):
    out = dt.platt_calibration(spark, odd)
    assert out.filter(F.col("calibrated").isNull()).count() == 0
    assert out.count() > 0
