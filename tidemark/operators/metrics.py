"""Forecast and classification scoring as grouped aggregates.

Forecast metrics score (y_true, y_pred) pairs per group. Classification
metrics are margins of a dense confusion table, which is itself a
``groupBy(actual, predicted).count()`` -- a tiny table per group -- so every
metric of a group comes from one pass over its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import REGIME_CLASSES, safe_corr, sign_hit
from tidemark.operators.pooled import with_average_rank

# Probabilities of the 20 coverage-curve quantiles: 0.05 + 0.9 k / 19.
COVERAGE_PROBS = [0.05 + 0.9 * k / 19 for k in range(20)]


def complete_pairs(df: DataFrame) -> DataFrame:
    return df.filter(F.col("y_true").isNotNull() & F.col("y_pred").isNotNull())


def average_rank(value: str, group: list[str]) -> Column:
    """1-based rank within ``group``; tied values share the mean of their ranks."""
    w = Window.partitionBy(*group).orderBy(value)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
    return F.rank().over(w) + (ties - 1) / 2.0


def direction_aggregates(y: Column, p: Column) -> dict[str, Column]:
    """dir_acc, trivial_acc and skill over pairs with a nonzero truth."""
    nz = y != 0
    dir_acc = F.avg(F.when(nz, sign_hit(y, p)))
    up = F.avg(F.when(nz, (y > 0).cast("double")))
    trivial = F.greatest(up, 1 - up)
    return {"dir_acc": dir_acc, "trivial_acc": trivial, "skill": dir_acc - trivial}


def forecast_metrics(pairs: DataFrame, group: list[str], pooled: bool = False) -> DataFrame:
    """n, rmse, mae, dir_acc, trivial_acc, skill, weighted_acc, ic_pearson, ic_spearman.

    ``pairs`` must hold complete (y_true, y_pred) pairs. Undefined values
    (no nonzero truth, zero variance, zero weight) are null. ``pooled`` is
    for groups of any size: they are ranked in many tasks instead of one.
    """
    ranked = pairs.select(*group, "y_true", "y_pred")
    if pooled:
        for value, name in (("y_true", "rank_true"), ("y_pred", "rank_pred")):
            ranked = with_average_rank(ranked, group, value, name)
    else:
        ranked = ranked.select("*", average_rank("y_true", group).alias("rank_true"),
                               average_rank("y_pred", group).alias("rank_pred"))
    y, p = F.col("y_true"), F.col("y_pred")
    e = y - p
    d = direction_aggregates(y, p)
    weight = F.sum(F.abs(y))
    return ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        d["dir_acc"].alias("dir_acc"),
        d["trivial_acc"].alias("trivial_acc"),
        d["skill"].alias("skill"),
        F.when(weight > 0, F.sum(F.abs(y) * sign_hit(y, p)) / weight).alias("weighted_acc"),
        safe_corr(y, p).alias("ic_pearson"),
        safe_corr(F.col("rank_true"), F.col("rank_pred")).alias("ic_spearman"))


def coverage_curve(pairs: DataFrame, group: list[str]) -> DataFrame:
    """Accuracy against coverage at 21 thresholds of |y_pred| per group.

    Thresholds are 0 and the exact (interpolated) quantiles of |y_pred| at
    :data:`COVERAGE_PROBS`; point 0..20 in that order, duplicates kept. A
    pair is kept at a threshold when |y_pred| exceeds it. Instead of
    crossing every pair with every threshold, each pair is tagged with the
    number m of thresholds below its |y_pred| (the thresholds are sorted),
    counts are summed per (group, m), and each point adds up the tags above
    it -- one pass over the pairs plus a 22-row table per group.
    """
    absp = F.abs(F.col("y_pred"))
    thresholds = (pairs.groupBy(*group)
                  .agg(F.count(F.lit(1)).alias("pairs"),
                       F.percentile(absp, COVERAGE_PROBS).alias("q"))
                  .select(*group, "pairs",
                          F.concat(F.array(F.lit(0.0)), F.col("q")).alias("thr")))
    hit = sign_hit(F.col("y_true"), F.col("y_pred"))
    tagged = (pairs.join(thresholds.select(*group, "thr"), group)
              .select(*group, hit.alias("hit"),
                      F.size(F.filter("thr", lambda t: t < absp)).alias("m")))
    per_m = tagged.groupBy(*group, "m").agg(F.count(F.lit(1)).alias("c"),
                                            F.sum("hit").alias("h"))
    tags = per_m.groupBy(*group).agg(F.collect_list(F.struct("m", "c", "h")).alias("tags"))
    points = thresholds.join(tags, group, "left").select(
        *group, "pairs", "tags", F.posexplode("thr").alias("point", "threshold"))
    above = F.filter(F.coalesce("tags", F.array().cast("array<struct<m:int,c:bigint,h:double>>")),
                     lambda x: x["m"] > F.col("point"))
    n = F.aggregate(above, F.lit(0).cast("bigint"), lambda acc, x: acc + x["c"])
    hits = F.aggregate(above, F.lit(0.0), lambda acc, x: acc + x["h"])
    return points.select(
        *group, F.col("point").cast("int").alias("point"), "threshold",
        F.when(n > 0, hits / n).alias("accuracy"),
        (n / F.col("pairs")).alias("coverage"),
        n.alias("n"))


def confusion_counts(df: DataFrame, group: list[str], actual: str = "actual",
                     predicted: str = "predicted",
                     classes: tuple[str, ...] = REGIME_CLASSES) -> DataFrame:
    """Dense counts: every (actual, predicted) pair of ``classes`` per group."""
    counts = df.groupBy(*group, actual, predicted).agg(F.count(F.lit(1)).alias("count"))
    grid = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                     for a in classes for p in classes])
    dense = (df.select(*group).distinct()
             .select(*group, F.explode(grid).alias("cell"))
             .select(*group, F.col("cell.actual").alias(actual),
                     F.col("cell.predicted").alias(predicted)))
    return (dense.join(counts, [*group, actual, predicted], "left")
            .select(*group, actual, predicted,
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def class_margins(confusion: DataFrame, group: list[str],
                  classes: tuple[str, ...] = REGIME_CLASSES) -> DataFrame:
    """tp, predicted total and support of every class per group."""
    rows = confusion.select(
        *group, F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"),
        "actual", "predicted", "count")
    cls, act, pred, cnt = F.col("class"), F.col("actual"), F.col("predicted"), F.col("count")
    return rows.groupBy(*group, "class").agg(
        F.sum(F.when((act == cls) & (pred == cls), cnt).otherwise(0)).alias("tp"),
        F.sum(F.when(pred == cls, cnt).otherwise(0)).alias("pred_total"),
        F.sum(F.when(act == cls, cnt).otherwise(0)).alias("support"))


def _with_scores(margins: DataFrame) -> DataFrame:
    precision = _ratio(F.col("tp"), F.col("pred_total"))
    recall = _ratio(F.col("tp"), F.col("support"))
    scored = margins.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return scored.withColumn("f1", f1)


def per_class_metrics(confusion: DataFrame, group: list[str],
                      classes: tuple[str, ...] = REGIME_CLASSES) -> DataFrame:
    """Precision, recall, F1 and support per class; 0 on a zero denominator."""
    return _with_scores(class_margins(confusion, group, classes)).select(
        *group, "class", "precision", "recall", "f1",
        F.col("support").cast("bigint").alias("support"))


def classification_report(confusion: DataFrame, group: list[str],
                          classes: tuple[str, ...] = REGIME_CLASSES) -> DataFrame:
    """macro-F1, balanced accuracy, MCC, G-mean, accuracy and per-class recall.

    macro-F1 averages all declared classes, present or not; balanced
    accuracy averages recall over classes with support; MCC is the
    multi-class form from the confusion margins, 0 when undefined.
    """
    scored = _with_scores(class_margins(confusion, group, classes))
    p_k, t_k = F.col("pred_total").cast("double"), F.col("support").cast("double")
    agg = scored.groupBy(*group).agg(
        F.avg("f1").alias("macro_f1"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
        F.sum(t_k).alias("s"),
        F.sum(F.col("tp").cast("double")).alias("c"),
        F.sum(p_k * t_k).alias("pt"),
        F.sum(p_k * p_k).alias("pp"),
        F.sum(t_k * t_k).alias("tt"),
        F.min("recall").alias("min_recall"),
        F.avg(F.ln(F.when(F.col("recall") > 0, F.col("recall")))).alias("mean_log_recall"),
        *[F.max(F.when(F.col("class") == c, F.col("recall"))).alias(f"recall_{c}")
          for c in classes])
    s, c = F.col("s"), F.col("c")
    den = (s * s - F.col("pp")) * (s * s - F.col("tt"))
    mcc = F.when(den > 0, (c * s - F.col("pt")) / F.sqrt(den)).otherwise(F.lit(0.0))
    g_mean = F.when(F.col("min_recall") > 0, F.exp(F.col("mean_log_recall"))).otherwise(0.0)
    return agg.select(*group, "macro_f1", "balanced_accuracy", mcc.alias("mcc"),
                      g_mean.alias("g_mean"), _ratio(c, s).alias("accuracy"),
                      *[f"recall_{k}" for k in classes])
