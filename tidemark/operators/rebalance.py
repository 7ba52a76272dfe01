"""Class rebalancing of training rows: weights, undersampling, SMOTE, ADASYN, SMOTE-ENN.

Random choices come from a hash of (seed, row key), so which rows are kept
or generated depends only on the data and the seed, never on how Spark
partitions it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import REGIME_CLASSES, hash_uniform
from tidemark.operators.neighbors import knn_indices

# Fixed misclassification costs per regime class.
CLASS_COSTS = {"crash": 10.0, "correction": 3.0, "rally": 2.0, "normal": 1.0}


def class_weights(df: DataFrame, keys: list[str], label: str = "regime",
                  positive: str = "crash") -> DataFrame:
    """Balanced, fixed-cost and positive-versus-rest weights per row.

    balanced = n / (K n_c); cost from :data:`CLASS_COSTS`, failing on any
    other label; positive rows weigh n_neg / max(n_pos, 1), others 1.
    """
    w = Window.partitionBy(*keys)
    wc = Window.partitionBy(*keys, label)
    n = F.count(F.lit(1)).over(w)
    k = F.size(F.collect_set(label).over(w))
    n_c = F.count(F.lit(1)).over(wc)
    n_pos = F.sum((F.col(label) == positive).cast("int")).over(w)
    cost_map = F.create_map(*[x for c, v in CLASS_COSTS.items() for x in (F.lit(c), F.lit(v))])
    cost = F.coalesce(F.element_at(cost_map, F.col(label)),
                      F.raise_error(F.concat(F.lit("no cost for class "), F.col(label)))
                      .cast("double"))
    pos_w = F.when(F.col(label) == positive,
                   (n - n_pos) / F.greatest(n_pos, F.lit(1))).otherwise(F.lit(1.0))
    return df.select("*", (n / (k * n_c)).alias("balanced"), cost.alias("cost"),
                     pos_w.cast("double").alias("crash_weight"))


def undersample(df: DataFrame, keys: list[str], row_key: str, label: str = "regime",
                seed: int = 42) -> DataFrame:
    """Keep m rows of every class, m the rarest class's size, chosen by hash."""
    w_class = Window.partitionBy(*keys, label)
    draw = hash_uniform(seed, *[F.col(k) for k in keys], F.col(row_key))
    ranked = df.select("*", F.row_number().over(w_class.orderBy(draw, row_key)).alias("_r"),
                       F.count(F.lit(1)).over(w_class).alias("_nc"))
    smallest = F.min("_nc").over(Window.partitionBy(*keys))
    return (ranked.withColumn("_m", smallest).filter(F.col("_r") <= F.col("_m"))
            .select(*df.columns))


def _group_seed(seed: int, *parts) -> int:
    text = "|".join(str(p) for p in (seed, *parts))
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "little")


def nearest_same_class(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of each row's k nearest other rows (Euclidean), nearest first."""
    sq = (x * x).sum(axis=1)
    dist = sq[:, None] + sq[None, :] - 2 * x @ x.T
    np.fill_diagonal(dist, np.inf)
    kk = min(k, len(x) - 1)
    return np.argsort(dist, axis=1, kind="stable")[:, :kk]


def in_fixed_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """The group's rows sorted on every column.

    Row order inside a group is not fixed after a shuffle; draws by position
    must see one order, so a task re-run after a lost executor reproduces
    the same rows.
    """
    return pdf.sort_values(list(pdf.columns), kind="mergesort").reset_index(drop=True)


def smote_frame(pdf: pd.DataFrame, features: list[str], label: str, key_cols: list[str],
                seed: int, k: int = 5, strict: bool = False) -> pd.DataFrame:
    """Originals plus synthetic rows growing every class to the majority size.

    A class with a single row has no neighbour to interpolate towards: with
    ``strict`` that fails the job, otherwise the class is left as it is.
    """
    pdf = in_fixed_order(pdf)
    counts = pdf[label].value_counts()
    target = int(counts.max())
    out = [pdf.assign(synthetic=False)]
    for cls in [c for c in REGIME_CLASSES if c in counts.index] + \
               [c for c in counts.index if c not in REGIME_CLASSES]:
        members = pdf[pdf[label] == cls]
        need = target - len(members)
        if need <= 0:
            continue
        if len(members) < 2:
            if strict:
                raise ValueError(f"class {cls!r} has one training row and cannot be oversampled")
            continue
        x = members[features].to_numpy(dtype=float)
        nbrs = knn_indices(np.nan_to_num(x), np.nan_to_num(x), k, same=True)
        rng = np.random.default_rng(_group_seed(seed, *pdf[key_cols].iloc[0].tolist(), cls))
        base = rng.integers(0, len(x), size=need)
        pick = nbrs[base, rng.integers(0, nbrs.shape[1], size=need)]
        u = rng.random(need)[:, None]
        synth = x[base] + u * (x[pick] - x[base])
        rows = pd.DataFrame(synth, columns=features)
        for c in key_cols:
            rows[c] = pdf[c].iloc[0]
        rows[label] = cls
        rows["synthetic"] = True
        out.append(rows)
    return pd.concat(out, ignore_index=True)


def smote(df: DataFrame, keys: list[str], features: list[str], label: str = "regime",
          seed: int = 42, k: int = 5, strict: bool = False) -> DataFrame:
    """SMOTE per series: interpolate towards one of the k nearest same-class rows.

    A series' training rows are one group (bounded by the calendar); the
    neighbour search and the draws run in NumPy inside that task.
    """
    other = [c for c in df.columns if c not in (*keys, *features, label)]
    out_cols = [*keys, *other, "synthetic", *features, label]
    schema = ", ".join([f"`{c}` {t}" for c, t in df.select(*keys, *other).dtypes]
                       + ["synthetic boolean"]
                       + [f"`{c}` double" for c in features] + [f"`{label}` string"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        res = smote_frame(pdf, features, label, keys, seed, k, strict)
        for c in other:
            if c not in res:
                res[c] = None
        return res[out_cols]

    return df.groupBy(*keys).applyInPandas(run, schema)


def _synthetic_rows(x: np.ndarray, base: np.ndarray, nbrs: np.ndarray,
                    rng: np.random.Generator) -> np.ndarray:
    """x[base] + u (x[neighbour] - x[base]) with a random one of base's neighbours."""
    pick = nbrs[base, rng.integers(0, nbrs.shape[1], size=len(base))]
    u = rng.random(len(base))[:, None]
    return x[base] + u * (x[pick] - x[base])


def _frame_of(synth: np.ndarray, features: list[str], pdf: pd.DataFrame,
              key_cols: list[str], label: str, cls: str) -> pd.DataFrame:
    rows = pd.DataFrame(synth, columns=features)
    for c in key_cols:
        rows[c] = pdf[c].iloc[0]
    rows[label] = cls
    rows["synthetic"] = True
    return rows


def _ordered_classes(counts: pd.Series) -> list[str]:
    return [c for c in REGIME_CLASSES if c in counts.index] + \
           [c for c in counts.index if c not in REGIME_CLASSES]


def adasyn_frame(pdf: pd.DataFrame, features: list[str], label: str, key_cols: list[str],
                 seed: int, k: int = 5) -> pd.DataFrame:
    """Originals plus adaptive synthetic rows for every class below the majority.

    For a class c with deficit G = M - n_c, each row's difficulty r is the
    share of its k nearest rows (all classes) that are not of class c. Row
    i then seeds rint(G r_i / sum r) synthetic rows, each interpolated
    towards one of its k nearest rows of class c (He et al., 2008). A class
    whose rows have no other-class neighbour at all (sum r = 0) is
    separable already; its rows then share the deficit evenly. A class with
    one row has no same-class neighbour and is left as it is.
    """
    pdf = in_fixed_order(pdf)
    counts = pdf[label].value_counts()
    target = int(counts.max())
    x_all = np.nan_to_num(pdf[features].to_numpy(dtype=float))
    y_all = pdf[label].to_numpy()
    out = [pdf.assign(synthetic=False)]
    for cls in _ordered_classes(counts):
        mask = y_all == cls
        need = target - int(mask.sum())
        if need <= 0 or mask.sum() < 2:
            continue
        x = x_all[mask]
        around = knn_indices(x, x_all, k + 1)
        own = np.nonzero(mask)[0]
        # Drop each row itself from its all-class neighbours.
        r = np.array([np.mean(y_all[[j for j in row if j != own[i]][:k]] != cls)
                      for i, row in enumerate(around)])
        weights = r / r.sum() if r.sum() > 0 else np.full(len(x), 1.0 / len(x))
        quota = np.rint(weights * need).astype(int)
        if quota.sum() == 0:
            continue
        rng = np.random.default_rng(_group_seed(seed, *pdf[key_cols].iloc[0].tolist(), cls))
        base = np.repeat(np.arange(len(x)), quota)
        nbrs = knn_indices(x, x, k, same=True)
        out.append(_frame_of(_synthetic_rows(x, base, nbrs, rng), features, pdf, key_cols,
                             label, cls))
    return pd.concat(out, ignore_index=True)


def edited_nearest_neighbours(frame: pd.DataFrame, features: list[str], label: str,
                              k: int = 3) -> pd.DataFrame:
    """Drop rows whose k nearest other rows are not all of their own class."""
    x = np.nan_to_num(frame[features].to_numpy(dtype=float))
    y = frame[label].to_numpy()
    nbrs = knn_indices(x, x, k, same=True)
    if nbrs.shape[1] == 0:
        return frame
    keep = (y[nbrs] == y[:, None]).all(axis=1)
    return frame[keep]


def _resampled(df: DataFrame, keys: list[str], features: list[str], label: str,
               fn) -> DataFrame:
    other = [c for c in df.columns if c not in (*keys, *features, label)]
    out_cols = [*keys, *other, "synthetic", *features, label]
    schema = ", ".join([f"`{c}` {t}" for c, t in df.select(*keys, *other).dtypes]
                       + ["synthetic boolean"]
                       + [f"`{c}` double" for c in features] + [f"`{label}` string"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        res = fn(pdf)
        for c in other:
            if c not in res:
                res[c] = None
        return res[out_cols]

    return df.groupBy(*keys).applyInPandas(run, schema)


def adasyn(df: DataFrame, keys: list[str], features: list[str], label: str = "regime",
           seed: int = 42, k: int = 5) -> DataFrame:
    """ADASYN per series: more synthetic rows where a class borders the others."""
    return _resampled(df, keys, features, label,
                      lambda pdf: adasyn_frame(pdf, features, label, keys, seed, k))


def smote_enn(df: DataFrame, keys: list[str], features: list[str], label: str = "regime",
              seed: int = 42, k: int = 5, k_enn: int = 3) -> DataFrame:
    """SMOTE per series, then edited nearest neighbours over all resulting rows."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        grown = smote_frame(pdf, features, label, keys, seed, k)
        return edited_nearest_neighbours(grown.reset_index(drop=True), features, label, k_enn)

    return _resampled(df, keys, features, label, run)
