"""Imputers and scaling fitted on training rows only, then applied to every split.

Fitted state is tiny -- one row of fill values (or mean and deviation) per
series -- and is joined back on the series key. Fills that look along the
time axis run as windows per (series, split), which the calendar bounds.
Nearest-neighbour imputation runs per series in ``applyInPandas``: exact
k-NN has to compare each incomplete row with every donor, so the distances
are computed block by block in NumPy inside the series' task instead of
being emitted as row pairs into a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import running, series_window

METHODS = ("mean", "median")

# Incomplete rows that the approximate search compares with their candidates at once.
NEAR_BLOCK = 1024


def _fill_name(c: str) -> str:
    return f"_fill_{c}"


def train_statistics(df: DataFrame, keys: list[str], features: list[str],
                     method: str = "mean", split_col: str = "split") -> DataFrame:
    """One row per series: the train mean or exact median of each feature."""
    if method not in METHODS:
        raise ValueError(f"unknown imputation method {method!r}; use one of {METHODS}")
    agg = F.avg if method == "mean" else F.median
    train = df.filter(F.col(split_col) == "train")
    return train.groupBy(*keys).agg(*[agg(c).alias(_fill_name(c)) for c in features])


def _with_fill_values(df: DataFrame, keys: list[str], features: list[str],
                      method: str) -> DataFrame:
    stats = train_statistics(df, keys, features, method)
    return df.join(stats, keys, "left")


def impute_from_train(df: DataFrame, keys: list[str], features: list[str],
                      method: str = "mean") -> DataFrame:
    """Replace nulls by the series' train mean or median (null if train has none)."""
    joined = _with_fill_values(df, keys, features, method)
    return joined.select(*[F.coalesce(F.col(c), F.col(_fill_name(c))).alias(c)
                           if c in features else F.col(c) for c in df.columns])


def impute_fill_within_split(df: DataFrame, keys: list[str], order: str,
                             features: list[str], split_col: str = "split") -> DataFrame:
    """Forward fill, then back fill, within (series, split); else the train mean.

    Not causal: a back fill reads later rows of the same split.
    """
    part = [*keys, split_col]
    asc, desc = series_window(part, order), series_window(part, F.col(order).desc())
    joined = _with_fill_values(df, keys, features, "mean")
    return joined.select(*[
        F.coalesce(F.last(c, True).over(running(asc)), F.last(c, True).over(running(desc)),
                   F.col(_fill_name(c))).alias(c) if c in features else F.col(c)
        for c in df.columns])


def impute_linear(df: DataFrame, keys: list[str], order: str, features: list[str],
                  split_col: str = "split") -> DataFrame:
    """Interpolate on row position within (series, split), ends take the nearest value.

    The previous and next observed (position, value) pairs come from two
    running frames, one ascending and one descending.
    """
    part = [*keys, split_col]
    asc, desc = series_window(part, order), series_window(part, F.col(order).desc())
    pos = F.row_number().over(asc)
    staged = _with_fill_values(df, keys, features, "mean").withColumn("_pos", pos)

    def fill(c: str) -> Column:
        obs = F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("i"), F.col(c).alias("v")))
        prev = F.last(obs, True).over(running(asc))
        nxt = F.last(obs, True).over(running(desc))
        interp = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["i"]) / (
            nxt["i"] - prev["i"])
        return (F.when(F.col(c).isNotNull(), F.col(c))
                .when(prev.isNotNull() & nxt.isNotNull(), interp)
                .when(prev.isNotNull(), prev["v"])
                .when(nxt.isNotNull(), nxt["v"])
                .otherwise(F.col(_fill_name(c))))

    return staged.select(*[fill(c).alias(c) if c in features else F.col(c) for c in df.columns])


def standardize_from_train(df: DataFrame, keys: list[str], features: list[str],
                           split_col: str = "split") -> DataFrame:
    """(x - mu) / sigma with the train mean and population deviation; x - mu if sigma = 0."""
    train = df.filter(F.col(split_col) == "train")
    stats = train.groupBy(*keys).agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"_sd_{c}") for c in features])
    joined = df.join(stats, keys, "left")

    def scale(c: str) -> Column:
        centred = F.col(c) - F.col(f"_mu_{c}")
        sd = F.col(f"_sd_{c}")
        return F.when(sd > 0, centred / sd).otherwise(centred)

    return joined.select(*[scale(c).alias(c) if c in features else F.col(c) for c in df.columns])


def knn_fill_frame(pdf: pd.DataFrame, features: list[str], order: str, k: int = 5,
                   split_col: str = "split", block: int = 128) -> pd.DataFrame:
    """Fill each null feature with the mean of its k nearest train donors.

    Distance is sqrt(d / s * sum of squared differences) over the s features
    both rows have; donors must have the feature being filled; ties in
    distance go to the earlier donor. No donor: the train mean.
    """
    pdf = pdf.sort_values(order).reset_index(drop=True)
    x = pdf[features].to_numpy(dtype=float)
    train = (pdf[split_col] == "train").to_numpy()
    donors = x[train]
    donor_ok = ~np.isnan(donors)
    train_mean = np.nanmean(donors, axis=0) if len(donors) else np.full(len(features), np.nan)
    d = len(features)
    out = x.copy()
    rows = np.nonzero(np.isnan(x).any(axis=1))[0]
    donor_filled = np.where(donor_ok, donors, 0.0)
    for start in range(0, len(rows), block):
        idx = rows[start:start + block]
        a = x[idx]
        a_ok = ~np.isnan(a)
        a_filled = np.where(a_ok, a, 0.0)
        sq, s = np.zeros((len(idx), len(donors))), np.zeros((len(idx), len(donors)))
        for f in range(d):
            both = a_ok[:, f, None] & donor_ok[:, f]
            s += both
            sq += np.where(both, (a_filled[:, f, None] - donor_filled[:, f]) ** 2, 0.0)
        dist = np.where(s > 0, np.sqrt(d / np.maximum(s, 1) * sq), np.inf)
        for f in range(d):
            gaps = np.nonzero(~a_ok[:, f])[0]
            usable = np.nonzero(donor_ok[:, f])[0]
            if not len(gaps) or not len(usable):
                out[idx[gaps], f] = train_mean[f]
                continue
            near = dist[np.ix_(gaps, usable)]
            last = min(k, len(usable)) - 1
            furthest = np.partition(near, last, axis=1)[:, last]
            for gap, row, limit in zip(gaps, near, furthest):
                # The k nearest with all ties of the k-th, in donor order.
                cand = np.nonzero((row <= limit) & np.isfinite(row))[0]
                nearest = usable[cand[np.argsort(row[cand], kind="stable")[:k]]]
                out[idx[gap], f] = donors[nearest, f].mean() if len(nearest) else train_mean[f]
    res = pdf.copy()
    res[features] = out
    return res


def impute_knn(df: DataFrame, keys: list[str], order: str, features: list[str],
               k: int = 5) -> DataFrame:
    """k-nearest-neighbour imputation per series with train rows as donors."""
    schema = df.schema
    columns = df.columns

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return knn_fill_frame(pdf, features, order, k)[columns]

    return df.groupBy(*keys).applyInPandas(run, schema)


def missing_flags(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add 0/1 ``was_missing_<name>`` flags for the given {name: column} pairs."""
    return df.select("*", *[F.col(c).isNull().cast("tinyint").alias(f"was_missing_{n}")
                            for n, c in columns.items() if c in df.columns])


def bayesian_ridge(x: np.ndarray, y: np.ndarray, max_iter: int = 300, tol: float = 1e-3,
                   hyper: float = 1e-6) -> tuple[np.ndarray, float]:
    """Bayesian ridge regression with evidence maximisation (MacKay, 1992).

    Gamma hyperpriors of shape and rate ``hyper`` on the noise precision
    alpha and the weight precision lambda; the posterior mean is returned as
    (coefficients, intercept). Inputs are centred, so the intercept is free.
    """
    x_mean, y_mean = x.mean(axis=0), y.mean()
    xc, yc = x - x_mean, y - y_mean
    n, d = xc.shape
    alpha = 1.0 / (np.var(yc) + np.finfo(float).eps)
    lam = 1.0
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    eig = s ** 2
    xty = vt @ (xc.T @ yc)
    coef = np.zeros(d)
    for _ in range(max_iter):
        coef_new = vt.T @ (alpha * xty / (lam + alpha * eig))
        rss = float(np.sum((yc - xc @ coef_new) ** 2))
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * hyper) / (float(np.sum(coef_new ** 2)) + 2 * hyper)
        alpha = (n - gamma + 2 * hyper) / (rss + 2 * hyper)
        done = np.sum(np.abs(coef_new - coef)) < tol
        coef = coef_new
        if done:
            break
    return coef, float(y_mean - x_mean @ coef)


def iterative_fill_frame(pdf: pd.DataFrame, features: list[str], split_col: str = "split",
                         max_rounds: int = 10, tol: float = 1e-3) -> pd.DataFrame:
    """Round-robin regression imputation fitted on train rows, replayed on all rows.

    Start from the train means. Each round visits the features with missing
    train values, fewest missing first, and regresses each on all the
    others (Bayesian ridge) over the train rows where it is observed, then
    predicts its missing train values. Rounds stop after ``max_rounds`` or
    when the largest change is below ``tol`` times the largest value. The
    fitted sequence is then replayed in order on val and test rows, so no
    val or test value shapes any fit.
    """
    # One row order whatever the shuffle delivered, so re-runs agree to the bit;
    # rows go back in the caller's order at the end.
    given = pdf.index
    pdf = pdf.sort_values(list(pdf.columns), kind="mergesort")
    x = pdf[features].to_numpy(dtype=float)
    train = (pdf[split_col] == "train").to_numpy()
    missing = np.isnan(x)
    xt = x[train]
    with np.errstate(all="ignore"):
        train_mean = (np.nanmean(xt, axis=0) if train.any()
                      else np.full(len(features), np.nan))
    # A feature with no train value is regressed as 0 and stays null in the output.
    means = np.where(np.isnan(train_mean), 0.0, train_mean)
    filled = np.where(missing, means[None, :], x)
    miss_t = missing[train]
    order = [j for j in np.argsort(miss_t.sum(axis=0), kind="stable") if miss_t[:, j].any()]
    sequence = []
    cur = filled[train].copy()
    limit = np.max(np.abs(np.nan_to_num(xt))) if xt.size else 0.0
    for _ in range(max_rounds if order else 0):
        before = cur.copy()
        for j in order:
            obs = ~miss_t[:, j]
            if obs.sum() < 2:
                continue
            others = [i for i in range(len(features)) if i != j]
            coef, icpt = bayesian_ridge(cur[obs][:, others], cur[obs, j])
            cur[miss_t[:, j], j] = cur[miss_t[:, j]][:, others] @ coef + icpt
            sequence.append((j, others, coef, icpt))
        if np.max(np.abs(cur - before)) < tol * max(limit, 1e-12):
            break
    out = filled.copy()
    out[train] = cur
    rest = ~train
    for j, others, coef, icpt in sequence:
        rows = rest & missing[:, j]
        out[rows, j] = out[rows][:, others] @ coef + icpt
    out[:, np.isnan(train_mean)] = np.nan
    res = pdf.copy()
    res[features] = np.where(missing, out, x)
    return res.loc[given]


def impute_iterative(df: DataFrame, keys: list[str], features: list[str],
                     max_rounds: int = 10, tol: float = 1e-3) -> DataFrame:
    """Iterative regression imputation per series, fitted on its train rows."""
    schema = df.schema
    columns = df.columns

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return iterative_fill_frame(pdf, features, max_rounds=max_rounds, tol=tol)[columns]

    return df.groupBy(*keys).applyInPandas(run, schema)


def near_fill_frame(pdf: pd.DataFrame, order: str, features: list[str], projections: list[str],
                    k: int, reach: int, split_col: str = "split") -> pd.DataFrame:
    """Fill one series' nulls from the train rows next to each row along ``projections``.

    Features without a usable neighbour stay null.
    """
    pdf = pdf.sort_values(order, kind="stable")
    x = pdf[features].to_numpy(dtype=float)
    train = (pdf[split_col] == "train").to_numpy()
    n, d = x.shape
    steps = np.arange(-reach, reach + 1)
    filled = x.copy()
    sorted_rows = [np.argsort(pdf[p].to_numpy(), kind="stable") for p in projections]
    places = [np.argsort(rows) for rows in sorted_rows]
    open_rows = np.nonzero(np.isnan(x).any(axis=1))[0]
    for start in range(0, len(open_rows), NEAR_BLOCK):
        block = open_rows[start:start + NEAR_BLOCK]
        near = []
        for rows, place in zip(sorted_rows, places):
            at = place[block, None] + steps
            near.append(np.where((at >= 0) & (at < n), rows[np.clip(at, 0, n - 1)], n))
        near = np.sort(np.concatenate(near, axis=1), axis=1)
        usable = near < n
        usable[:, 1:] &= near[:, 1:] != near[:, :-1]
        near = np.minimum(near, n - 1)
        usable &= train[near]
        gaps = x[near] - x[block, None]
        shared = np.count_nonzero(~np.isnan(gaps), axis=2)
        dist = np.where(usable & (shared > 0),
                        np.sqrt(d / np.maximum(shared, 1) * np.nansum(gaps * gaps, axis=2)), np.inf)
        for f in range(d):
            gap = np.isnan(x[block, f])
            values = x[near[gap], f]
            far = np.where(np.isnan(values), np.inf, dist[gap])
            best = np.argsort(far, axis=1, kind="stable")[:, :k]  # ties go to the earlier donor
            found = np.isfinite(np.take_along_axis(far, best, axis=1))
            total = np.where(found, np.take_along_axis(values, best, axis=1), 0.0).sum(axis=1)
            count = found.sum(axis=1)
            filled[block[gap], f] = np.where(count > 0, total / np.maximum(count, 1), np.nan)
    pdf[features] = filled
    return pdf


def impute_knn_approx(df: DataFrame, keys: list[str], order: str, features: list[str],
                      k: int = 5, n_tables: int = 4, reach: int = 16, seed: int = 42,
                      split_col: str = "split") -> DataFrame:
    """Approximate k-nearest-neighbour imputation for very large series.

    Candidates come from random projections instead of all train rows:
    every row is projected onto ``n_tables`` random directions of its
    standardised features (nulls at the train mean), and within each
    (series, direction) sorted by the projection, the train rows among the
    ``reach`` rows on either side are its candidates. A series is one group,
    bounded by the calendar, and is searched where it lies, so no candidate
    is ever shuffled.
    Distances over the candidates are exact, as in :func:`impute_knn`:
    sqrt(d/s x sum of squared differences) over the s shared features. Each
    null takes the mean of its k nearest candidates that have the feature
    (ties to the earlier donor), else the train mean. Values present never
    change.
    """
    d = len(features)
    stats = train_statistics(df, keys, features, "mean")
    sd = df.filter(F.col(split_col) == "train").groupBy(*keys).agg(
        *[F.stddev_pop(c).alias(f"_sd_{c}") for c in features])
    z = [F.coalesce(F.try_divide(F.col(c) - F.col(_fill_name(c)), F.col(f"_sd_{c}")),
                    F.lit(0.0)) for c in features]
    directions = np.random.default_rng(seed).standard_normal((n_tables, d))
    proj = [sum((F.lit(float(directions[j, i])) * z[i] for i in range(d)), F.lit(0.0))
            for j in range(n_tables)]
    names = [f"_proj_{j}" for j in range(n_tables)]
    rows = df.join(stats, keys, "left").join(sd, keys, "left").select(
        *df.columns, *[_fill_name(c) for c in features], *[p.alias(n) for p, n in zip(proj, names)])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return near_fill_frame(pdf, order, features, names, k, reach, split_col).drop(columns=names)

    found = rows.groupBy(*keys).applyInPandas(run, rows.drop(*names).schema)
    return found.select(*[F.coalesce(F.col(c), F.col(_fill_name(c))).alias(c)
                          if c in features else F.col(c) for c in df.columns])
