"""Crash-alarm evaluation: thresholds, operating points, calibration, shifts.

Inputs are labelled score rows: a group key (detector, ticker, split, ...),
a crash score, a 0/1 crash flag and, for multi-class detectors, the class
probabilities in the order crash, correction, normal, rally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import REGIME_CLASSES, argmax_class
from tidemark.operators.pooled import running_totals

# Reliability bin edges k * 0.1 as double products (0.30000000000000004 ...),
# so a score of exactly 0.3 falls in bin 2.
RELIABILITY_EDGES = [k * 0.1 for k in range(10)]

# Additive shift grid for the crash and correction probabilities.
SHIFT_GRID = [-0.2 + k * 0.02 for k in range(21)]


def pr_curve(rows: DataFrame, group: list[str], score: str = "crash_score",
             label: str = "is_crash") -> DataFrame:
    """Precision and recall of 'score >= t' at every distinct score t.

    Rows are first collapsed to one per (group, score), then running sums
    in descending score order give the alarms and hits at each threshold.
    Groups without a positive row are dropped.
    """
    per_t = rows.groupBy(*group, score).agg(F.count(F.lit(1)).alias("n"),
                                            F.sum(label).alias("pos"))
    w = (Window.partitionBy(*group).orderBy(F.col(score).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("pos").over(Window.partitionBy(*group))
    curve = per_t.select(*group, F.col(score).alias("threshold"),
                         F.sum("n").over(w).alias("n_alarms"),
                         F.sum("pos").over(w).alias("tp"), total.alias("positives"))
    return (curve.filter(F.col("positives") > 0)
            .select(*group, "threshold", F.col("n_alarms").cast("bigint").alias("n_alarms"),
                    F.col("tp").cast("bigint").alias("tp"),
                    (F.col("tp") / F.col("n_alarms")).alias("precision"),
                    (F.col("tp") / F.col("positives")).alias("recall")))


def pooled_pr_curve(rows: DataFrame, group: list[str], score: str = "crash_score",
                    label: str = "is_crash") -> DataFrame:
    """The curve of :func:`pr_curve` for groups of any size, each spread over many tasks."""
    per_score = rows.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("n_alarms"), F.sum(label).cast("bigint").alias("tp"))
    positives = rows.groupBy(*group).agg(F.sum(label).alias("positives")).where("positives > 0")
    curve = running_totals(per_score, group, "threshold", ["n_alarms", "tp"])
    return curve.join(positives, group).select(
        *group, "threshold", "n_alarms", "tp", (F.col("tp") / F.col("n_alarms")).alias("precision"),
        (F.col("tp") / F.col("positives")).alias("recall"))


def operating_point(curve: DataFrame, group: list[str], floor: float = 0.10) -> DataFrame:
    """Highest recall with precision >= floor, else highest precision.

    Ties go to the lowest threshold. ``meets_floor`` tells which case won.
    """
    meets = F.col("precision") >= floor
    merit = F.when(meets, F.col("recall")).otherwise(F.col("precision"))
    best = F.row_number().over(Window.partitionBy(*group).orderBy(
        meets.desc(), merit.desc(), F.col("threshold").asc()))
    return (curve.withColumn("_rank", best).filter(F.col("_rank") == 1)
            .select(*group, "threshold", "precision", "recall", "n_alarms",
                    meets.alias("meets_floor")))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def threshold_metrics(rows: DataFrame, group: list[str], threshold: Column,
                      score: str = "crash_score", label: str = "is_crash") -> DataFrame:
    """tp, fp, fn, alarms, precision and recall of 'score >= threshold'."""
    alarm = F.col(score) >= threshold
    pos = F.col(label) == 1
    agg = rows.groupBy(*group).agg(
        F.count_if(alarm & pos).alias("tp"), F.count_if(alarm & ~pos).alias("fp"),
        F.count_if(~alarm & pos).alias("fn"))
    return agg.select(*group, "tp", "fp", "fn", (F.col("tp") + F.col("fp")).alias("n_alarms"),
                      _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def reliability_bin(score: Column) -> Column:
    """Largest k in 0..9 with k * 0.1 <= score; 0 below 0."""
    edges = F.array(*[F.lit(e) for e in RELIABILITY_EDGES])
    return F.greatest(F.lit(0), F.size(F.filter(edges, lambda e: e <= score)) - 1)


def reliability_table(rows: DataFrame, group: list[str], score: str = "crash_score",
                      label: str = "is_crash") -> DataFrame:
    """Mean score, event rate and count per non-empty probability bin."""
    return (rows.groupBy(*group, reliability_bin(F.col(score)).cast("int").alias("bin"))
            .agg(F.avg(score).alias("p_mean"), F.avg(F.col(label).cast("double")).alias("freq"),
                 F.count(F.lit(1)).alias("n")))


def shifted_probs(probs: Column, shift_crash: Column, shift_correction: Column) -> Column:
    """Add shifts to the crash and correction probabilities (no renormalising)."""
    return F.array(F.element_at(probs, 1) + shift_crash, F.element_at(probs, 2) + shift_correction,
                   F.element_at(probs, 3), F.element_at(probs, 4))


def macro_f1_columns(label: Column, pred: Column,
                     classes: tuple[str, ...] = REGIME_CLASSES) -> Column:
    """Macro-F1 over all classes as one aggregate: mean of 2 tp / (pred + support)."""
    f1s = []
    for c in classes:
        tp = F.count_if((label == c) & (pred == c))
        den = F.count_if(pred == c) + F.count_if(label == c)
        f1s.append(F.when(den > 0, 2 * tp / den).otherwise(F.lit(0.0)))
    total = f1s[0]
    for f in f1s[1:]:
        total = total + f
    return total / len(classes)


def tune_class_shifts(rows: DataFrame, group: list[str], probs: str = "class_probs",
                      label: str = "label", grid: list[float] = SHIFT_GRID) -> DataFrame:
    """Crash / correction shifts that maximise macro-F1 per group.

    Every row is scored under each of the 21 x 21 grid points inside one
    map stage (an ``explode`` of a literal grid, not a join), and confusion
    counts are combined map-side before the shuffle, so the exchange carries
    at most one partial row per (group, grid point) and task. No shift wins
    unless a grid point scores strictly higher; otherwise the first best
    point, crash shift in the outer loop, both ascending.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                               F.lit(sc).alias("sc"), F.lit(sk).alias("sk"))
                      for i, sc in enumerate(grid) for j, sk in enumerate(grid)])
    exploded = rows.select(*group, label, probs, F.explode(cells).alias("g"))
    pred = argmax_class(shifted_probs(F.col(probs), F.col("g.sc"), F.col("g.sk")))
    scored = (exploded.groupBy(*group, F.col("g.i").alias("i"), F.col("g.j").alias("j"),
                               F.col("g.sc").alias("sc"), F.col("g.sk").alias("sk"))
              .agg(macro_f1_columns(F.col(label), pred).alias("macro_f1")))
    base = (rows.groupBy(*group)
            .agg(macro_f1_columns(F.col(label), argmax_class(F.col(probs)))
                 .alias("base_macro_f1")))
    best_rank = F.row_number().over(Window.partitionBy(*group).orderBy(
        F.col("macro_f1").desc(), "i", "j"))
    best = (scored.withColumn("_r", best_rank).filter(F.col("_r") == 1)
            .select(*group, "sc", "sk", F.col("macro_f1").alias("best_macro_f1")))
    out = base.join(best, group)
    better = F.col("best_macro_f1") > F.col("base_macro_f1")
    return out.select(*group,
                      F.when(better, F.col("sc")).otherwise(F.lit(0.0)).alias("shift_crash"),
                      F.when(better, F.col("sk")).otherwise(F.lit(0.0)).alias("shift_correction"),
                      "base_macro_f1", "best_macro_f1")


def platt_targets(rows: DataFrame, group: list[str], label: str) -> DataFrame:
    """Smoothed targets (N+ + 1)/(N+ + 2) for positives and 1/(N- + 2) for others.

    Class counts come from a grouped aggregate joined back (one row per
    group), not a window, so a pooled group never lands in one task.
    """
    counts = rows.groupBy(*group).agg(F.sum(F.col(label)).alias("_np"),
                                      F.count(F.lit(1)).alias("_n"))
    n_pos, n_neg = F.col("_np"), F.col("_n") - F.col("_np")
    t = F.when(F.col(label) == 1, (n_pos + 1) / (n_pos + 2)).otherwise(1 / (n_neg + 2))
    return (rows.join(F.broadcast(counts), group)
            .withColumn("_t", t.cast("double")).drop("_np", "_n"))


def _softplus(z: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


# Step sizes tried in one pass per Newton iteration (backtracking line search).
_STEPS = [0.5 ** k for k in range(16)]


def _param_frame(spark, group: list[str], types: dict[str, str], params: dict,
                 direction: dict) -> DataFrame:
    schema = ", ".join([f"`{g}` {types[g]}" for g in group]
                       + ["a double", "b double", "da double", "db double"])
    rows = [(*k, v[0], v[1], *direction.get(k, (0.0, 0.0))) for k, v in params.items()]
    return spark.createDataFrame(rows, schema)


def fit_platt(rows: DataFrame, group: list[str], score: str = "crash_score",
              label: str = "is_crash", max_iter: int = 50, tol: float = 1e-10) -> DataFrame:
    """Fit p = 1 / (1 + exp(a * score + b)) per group by damped Newton steps.

    The rows stay distributed. Each iteration runs two aggregates per group:
    gradient, Hessian and loss at the current point, then the loss at a
    ladder of step sizes along the Newton direction; the driver keeps only
    (a, b) per group -- the parameter table joined back is one row per group.
    Returns (group..., a, b).
    """
    spark = rows.sparkSession
    types = dict(rows.dtypes)
    data = (platt_targets(rows, group, label)
            .select(*group, F.col(score).cast("double").alias("_f"), "_t")
            .persist())
    f, t = F.col("_f"), F.col("_t")
    params = {}
    for r in data.groupBy(*group).agg(F.count_if(F.col("_t") > 0.5).alias("pos"),
                                      F.count(F.lit(1)).alias("n")).collect():
        pos, neg = r["pos"], r["n"] - r["pos"]
        params[tuple(r[g] for g in group)] = (0.0, math.log((neg + 1.0) / (pos + 1.0)))
    active = set(params)
    for _ in range(max_iter):
        if not active:
            break
        joined = data.join(F.broadcast(_param_frame(spark, group, types, params, {})), group)
        z = F.col("a") * f + F.col("b")
        p = 1 / (1 + F.exp(z))
        h = p * (1 - p)
        grad = joined.groupBy(*group).agg(
            F.sum((t - p) * f).alias("ga"), F.sum(t - p).alias("gb"),
            F.sum(h * f * f).alias("haa"), F.sum(h * f).alias("hab"), F.sum(h).alias("hbb"),
            F.sum(_softplus(z) - (1 - t) * z).alias("loss")).collect()
        direction, base = {}, {}
        for r in grad:
            key = tuple(r[g] for g in group)
            if key not in active:
                continue
            haa, hab, hbb = r["haa"] + 1e-12, r["hab"], r["hbb"] + 1e-12
            det = haa * hbb - hab * hab
            if det <= 0:
                active.discard(key)
                continue
            da = -(hbb * r["ga"] - hab * r["gb"]) / det
            db = -(-hab * r["ga"] + haa * r["gb"]) / det
            direction[key] = (da, db)
            base[key] = (r["loss"], r["ga"] * da + r["gb"] * db)
        if not direction:
            break
        joined = data.join(
            F.broadcast(_param_frame(spark, group, types, params, direction)), group)
        ladder = []
        for k, step in enumerate(_STEPS):
            zs = (F.col("a") + step * F.col("da")) * f + (F.col("b") + step * F.col("db"))
            ladder.append(F.sum(_softplus(zs) - (1 - t) * zs).alias(f"l{k}"))
        for r in joined.groupBy(*group).agg(*ladder).collect():
            key = tuple(r[g] for g in group)
            if key not in direction:
                continue
            loss, slope = base[key]
            da, db = direction[key]
            chosen = next((s for k, s in enumerate(_STEPS)
                           if r[f"l{k}"] <= loss + 1e-4 * s * slope), 0.0)
            a, b = params[key]
            params[key] = (a + chosen * da, b + chosen * db)
            if chosen == 0.0 or max(abs(chosen * da), abs(chosen * db)) < tol:
                active.discard(key)
    data.unpersist()
    schema = ", ".join([f"`{g}` {types[g]}" for g in group] + ["a double", "b double"])
    return spark.createDataFrame([(*k, v[0], v[1]) for k, v in params.items()], schema)


def apply_platt(rows: DataFrame, fitted: DataFrame, group: list[str],
                score: str = "crash_score") -> DataFrame:
    """Calibrated probability 1 / (1 + exp(a * score + b)) per row."""
    out = rows.join(F.broadcast(fitted), group)
    return out.withColumn("calibrated", 1 / (1 + F.exp(F.col("a") * F.col(score) + F.col("b"))))
