"""Directional skill tests against exact binomial sums and a plain correction."""

from math import comb

import numpy as np
import pandas as pd
import pytest

from tidemark.operators.significance import directional_tests, with_discovery_rate
from tidemark.plans import stored_forecasts


def corrected(p):
    return [min(len(p) * x / (p <= x).sum() for x in p[p >= own]) for own in p]


def test_tests_match_exact_sums(spark):
    draw = np.random.default_rng(6)
    rows = pd.DataFrame({"g": draw.integers(0, 40, 3000), "y_true": draw.normal(0.2, 1, 3000),
                         "y_pred": draw.normal(size=3000)})
    rows.loc[rows.index % 17 == 0, "y_true"] = 0.0
    rows.loc[rows.g < 3, "y_pred"] = rows.y_true
    rows.loc[rows.g == 5, ["y_true", "y_pred"]] = 1.0, 0.0
    tests = directional_tests(spark.createDataFrame(rows), ["g"])
    got = with_discovery_rate(tests).toPandas().set_index("g").sort_index()
    for g, own in rows[rows.y_true != 0].groupby("g"):
        n, hits = len(own), int((np.sign(own.y_true) == np.sign(own.y_pred)).sum())
        up = (own.y_true > 0).mean()
        p = max(up, 1 - up)
        tail = sum(comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(hits, n + 1))
        assert (got.n[g], got.hits[g]) == (n, hits)
        assert got.p_value[g] == pytest.approx(tail, rel=1e-9)
        assert got.skill[g] == pytest.approx(hits / n - p)
    assert np.allclose(got.q_value, corrected(got.p_value))
    assert got.significant[:3].all() and not got.significant[5]


def test_stored_forecasts_are_tested_once_per_model_and_ticker(spark, odd):
    got = stored_forecasts.forecast_skill_test(spark, odd).toPandas()
    assert len(got) and not got.duplicated(["model", "ticker"]).any()
    assert np.allclose(got.q_value, corrected(got.p_value))
    assert ((got.p_value <= got.q_value) & (got.q_value <= 1)).all()
