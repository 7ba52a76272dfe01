"""Reusable column expressions. All run inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Regime classes of a next-day return, in their fixed order.
REGIME_CLASSES = ("crash", "correction", "normal", "rally")

# Right-closed upper edges of the crash, correction and normal regimes;
# anything above the last edge is a rally.
REGIME_EDGES = (-0.02, -0.005, 0.005)


def regime_label(ret: Column, edges: tuple[float, float, float] = REGIME_EDGES) -> Column:
    """crash / correction / normal / rally for a return; null stays null."""
    crash, correction, normal = edges
    return (F.when(ret <= crash, F.lit("crash"))
            .when(ret <= correction, F.lit("correction"))
            .when(ret <= normal, F.lit("normal"))
            .when(ret.isNotNull(), F.lit("rally")))


def class_order(label: Column, classes: tuple[str, ...] = REGIME_CLASSES) -> Column:
    """1-based position of a label in ``classes``."""
    return F.array_position(F.array(*[F.lit(c) for c in classes]), label).cast("int")


def argmax_class(probs: Column, classes: tuple[str, ...] = REGIME_CLASSES) -> Column:
    """Class of the largest probability; the earlier class wins a tie."""
    pos = F.array_position(probs, F.array_max(probs))
    return F.element_at(F.array(*[F.lit(c) for c in classes]), pos.cast("int"))


def series_window(keys: list[str] | str, order: str) -> WindowSpec:
    keys = [keys] if isinstance(keys, str) else keys
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, k: int) -> WindowSpec:
    """The last ``k`` rows including the current one."""
    return w.rowsBetween(-(k - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_window(agg: Column, x: Column, w: WindowSpec, k: int) -> Column:
    """``agg`` over the last k rows, null unless all k values are present."""
    wk = trailing(w, k)
    return F.when(F.count(x).over(wk) == k, agg.over(wk))


def log_return(x: Column, w: WindowSpec) -> Column:
    """ln(x_t / x_{t-1}); null when either price is missing."""
    return F.ln(F.try_divide(x, F.lag(x).over(w)))


def first_difference(x: Column, w: WindowSpec) -> Column:
    return x - F.lag(x).over(w)


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs; null when undefined.

    Spark's ``corr`` raises on a constant column under ANSI mode; this form
    gives null for zero variance or fewer than two pairs.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(den > 0, F.try_divide(F.covar_samp(xs, ys), den))


def sign_hit(y_true: Column, y_pred: Column) -> Column:
    """1 when the signs agree; a zero forecast never hits a nonzero truth."""
    return (F.signum(y_true) == F.signum(y_pred)).cast("double")


def hash_uniform(seed: int, *cols: Column) -> Column:
    """Deterministic uniform draw in [0, 1) from row content and a seed.

    Depends only on the values, never on partitioning or task order.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


# Coefficients of the rational approximations of the standard normal
# quantile function (Wichura 1988, algorithm AS 241, PPND16).
_PPND16_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
             1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
             3.3430575583588128105e4, 2.5090809287301226727e3)
_PPND16_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2,
             5.3941960214247511077e3, 2.1213794301586595867e4, 3.9307895800092710610e4,
             2.8729085735721942674e4, 5.2264952788528545610e3)
_PPND16_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
             3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
             2.27238449892691845833e-2, 7.74545014278341407640e-4)
_PPND16_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0,
             6.89767334985100004550e-1, 1.48103976427480074590e-1, 1.51986665636164571966e-2,
             5.47593808499534494600e-4, 1.05075007164441684324e-9)
_PPND16_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
             2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
             2.71155556874348757815e-5, 2.01033439929228813265e-7)
_PPND16_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1,
             1.48753612908506148525e-2, 7.86869131145613259100e-4, 1.84631831751005468180e-5,
             1.42151175831644588870e-7, 2.04426310338993978564e-15)


def _poly(coefs: tuple[float, ...], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF as a column expression, for 0 < p < 1."""
    q = p - 0.5
    r_central = 0.180625 - q * q
    central = q * _poly(_PPND16_A, r_central) / _poly(_PPND16_B, r_central)
    r_tail = F.sqrt(-F.ln(F.least(p, 1 - p)))
    near = _poly(_PPND16_C, r_tail - 1.6) / _poly(_PPND16_D, r_tail - 1.6)
    far = _poly(_PPND16_E, r_tail - 5.0) / _poly(_PPND16_F, r_tail - 5.0)
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


def normal_density(x: Column, mean: Column, std: Column) -> Column:
    z = (x - mean) / std
    return F.exp(-0.5 * z * z) / (std * F.lit((2 * 3.141592653589793) ** 0.5))
