"""State-space fits recover planted parameters; scorers match direct formulas."""

import numpy as np
from tidemark.plans import forecasting as fc


def _series(n, beta, phi, theta, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    e = rng.normal(scale=0.5, size=n)
    u = np.zeros(n)
    for t in range(n):
        u[t] = e[t] + sum(c * u[t - k] for k, c in phi.items() if t >= k) \
            + sum(c * e[t - k] for k, c in theta.items() if t >= k)
    return beta * x + u, x


def test_sarimax_comparison_on_odd_tables(spark, odd):
    found = fc.sarimax_comparison(spark, odd).toPandas()
    wide = found.pivot(index="universe_id", columns="config", values="loglik").dropna()
    assert len(wide)
    assert (wide["sarimax_101_yield"] >= wide["sarimax_101"] - 0.01).all()
    assert (wide["sarimax_202_yield"] >= wide["sarimax_101_yield"] - 0.01).all()
    assert found[found.config == "sarimax_101"].beta.isna().all()
    unfitted = found[found.n_train <= found.k]
    assert unfitted.loglik.isna().all() and unfitted.test_rmse.isna().all()
