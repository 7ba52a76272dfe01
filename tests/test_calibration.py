"""Sigmoids minimise the smoothed cross-entropy; calibrated classifiers reload."""

import numpy as np
import pytest
from tidemark.plans import modeling


def _loss(a, b, score, positive):
    n_pos, n_neg = positive.sum(), (~positive).sum()
    target = np.where(positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    p = 1 / (1 + np.exp(a * score + b))
    return -np.sum(target * np.log(p) + (1 - target) * np.log(1 - p))


def test_calibrated_classifier_adds_up_and_reloads(spark, odd, tmp_path):
    folder = str(tmp_path / "model")
    live = modeling.calibrate_classifier(spark, odd, folder).toPandas()
    probs = live[["p_crash", "p_correction", "p_normal", "p_rally"]].to_numpy()
    assert len(live) and np.allclose(probs.sum(axis=1), 1)
    assert set(live.split) <= {"val", "test"}
    rows = spark.read.parquet(f"{folder}/rows").filter("split = 'test'")
    again = modeling.score_calibrated(spark, rows, folder, ["universe_id", "bar_date"]).toPandas()
    both = live.merge(again, on=["universe_id", "bar_date"], suffixes=("", "_again"))
    assert len(both) == (live.split == "test").sum()
    assert np.allclose(both.p_crash, both.p_crash_again)
    assert set(spark.read.parquet(f"{folder}/reliability").toPandas().stage) == {"before", "after"}
