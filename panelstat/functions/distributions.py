"""Distribution functions as Spark column expressions.

Spark has no log-gamma function or Student's t distribution, so these are built
from arithmetic and higher-order array functions.  They run inside the JVM on the
(few) aggregated rows that need a p-value or a probability mass, never on the
raw data, so their cost does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.functions.columns import clamp

# Coefficients of Stirling's series for ln Gamma(z): B_2k / (2k (2k - 1)), k = 1..5,
# i.e. 1/12, -1/360, 1/1260, -1/1680, 1/1188.
_STIRLING = (1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0, 1.0 / 1188.0)
_SHIFT = 10
# The range of the trapezoidal rule for tails of distributions, and its steps per unit.
_STEP_RANGE = (-4, 5)
_STEPS_PER_UNIT = 16


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z > 0.

    Stirling's series is accurate for large arguments, so it is evaluated at
    w = z + 10 and the shift is undone with ln(z (z+1) ... (z+9)).
    """
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = F.lit(_STIRLING[-1])
    for coef in reversed(_STIRLING[:-1]):
        series = F.lit(coef) + inv2 * series
    stirling = (w - F.lit(0.5)) * F.log(w) - w + F.lit(0.5 * math.log(2 * math.pi)) + inv * series
    shift = F.lit(0.0)
    for i in range(_SHIFT):
        shift = shift + F.log(z + F.lit(float(i)))
    return stirling - shift


def binomial_pmf(p: Column, trials: Column, k: Column) -> Column:
    """P(X = k) for X ~ Binomial(trials, p), evaluated in log space.

    p = 0 and p = 1 are exact point masses; k outside 0..trials has mass 0.
    """
    n = trials.cast("double")
    kd = k.cast("double")
    log_choose = log_gamma(n + 1) - log_gamma(kd + 1) - log_gamma(n - kd + 1)
    general = F.exp(log_choose + kd * F.log(p) + (n - kd) * F.log1p(-p))
    return (
        F.when(p.isNull() | trials.isNull() | k.isNull(), F.lit(None).cast("double"))
        .when((k < 0) | (k > trials), F.lit(0.0))
        .when(p <= 0, F.when(k == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(p >= 1, F.when(k == trials, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(general)
    )


def binomial_upper_tail(p: Column, trials: Column, k: Column) -> Column:
    """P(X >= k), the sum of the mass from k to trials."""
    return F.aggregate(
        F.sequence(k, F.greatest(k, trials)),
        F.lit(0.0),
        lambda acc, j: acc + F.when(j <= trials, binomial_pmf(p, trials, j)).otherwise(F.lit(0.0)),
    )


def _tail_integral(start: Column, decay: Column, log_height: Callable[[Column], Column]) -> Column:
    """The integral of exp(``log_height``(v)) over v from ``start`` to infinity; ``decay`` is its slope at ``start``.

    The substitution v = start + scale * exp(w - exp(-w)) makes the integrand
    vanish double exponentially on one side and fast on the other, so that the
    trapezoidal rule over w reaches full precision in the same few steps for
    every bell-shaped curve of about unit width.
    """
    scale = F.lit(1.0) / (F.lit(1.0) + decay)

    def add(total: Column, step: Column) -> Column:
        w = step / F.lit(float(_STEPS_PER_UNIT))
        beyond = scale * F.exp(w - F.exp(-w))
        return total + F.exp(log_height(start + beyond)) * beyond * (F.lit(1.0) + F.exp(-w))

    first, last = (F.lit(w * _STEPS_PER_UNIT) for w in _STEP_RANGE)
    return F.aggregate(F.sequence(first, last), F.lit(0.0), add)


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) of the standard normal distribution; NULL for NULL."""

    def log_height(v: Column) -> Column:
        return v * v * F.lit(-0.5)

    p = _tail_integral(F.abs(z), F.abs(z), log_height) / F.lit(math.sqrt(math.pi / 2))
    return clamp(p / F.lit(float(_STEPS_PER_UNIT)), 0.0, 1.0)


def chi_square_tail(x: Column, dof: Column) -> Column:
    """P(X >= x) of the chi-square distribution with ``dof`` (a whole number, 1 or more) degrees of freedom.

    Two more degrees of freedom add one term to the tail, which starts from the
    normal distribution for odd numbers and from nothing for even ones.
    """
    half, odd, terms = x / 2, dof % 2, F.floor(dof / 2)

    def add(total: Column, k: Column) -> Column:
        power = k + odd / 2
        return total + F.when(k < terms, F.exp(power * F.log(half) - half - log_gamma(power + 1))).otherwise(0.0)

    start = F.when(odd == 1, normal_two_sided_p(F.sqrt(x))).otherwise(0.0)
    tail = start + F.aggregate(F.sequence(F.lit(0).cast("long"), terms), F.lit(0.0), add)
    return F.when(x <= 0, F.lit(1.0)).when(x.isNotNull(), clamp(tail, 0.0, 1.0))


def _with_two_sided_p(df: DataFrame, ratio: Column, dof: Column, name: str) -> DataFrame:
    """Adds P(|T| >= t) of Student's t as column ``name``, given ``ratio`` = t / sqrt(dof) >= 0.

    With t = sqrt(dof) sinh(v / sqrt(dof)) the density is proportional to
    cosh(v / sqrt(dof)) ** -dof, so p is one tail integral over another.
    """
    v = F.sqrt(dof) * F.log1p(ratio + ratio * ratio / (F.lit(1.0) + F.sqrt(F.lit(1.0) + ratio * ratio)))
    staged = df.select("*", v.alias("__v"), F.sqrt(dof).alias("__root"))
    start, root = F.col("__v"), F.col("__root")

    def log_height(v: Column) -> Column:
        return root * root * F.lit(-0.5) * F.log1p(F.sinh(v / root) ** 2)

    tail = _tail_integral(start, root * F.tanh(start / root), log_height)
    p = tail / _tail_integral(F.lit(0.0), F.lit(0.0), log_height)
    return staged.withColumn(name, clamp(p, 0.0, 1.0)).drop("__v", "__root")


def with_student_t_p(df: DataFrame, t: str, dof: str, name: str = "p_value") -> DataFrame:
    """Adds the two-sided Student-t p of columns ``t`` and ``dof`` (1 or more); NULL without degrees of freedom."""
    tc = F.col(t)
    known = F.when(F.col(dof) > 0, F.col(dof).cast("double"))
    return _with_two_sided_p(df, F.abs(tc) / F.sqrt(known), known, name)


def with_pearson_p(df: DataFrame, r: str, n: str, name: str = "p_value") -> DataFrame:
    """Adds the two-sided p of Pearson's ``r`` over ``n`` pairs (Student's t, n - 2 dof).

    t / sqrt(dof) equals r / sqrt(1 - r^2); p is 0 at |r| = 1 and NULL for n < 3 or NULL r.
    """
    size = F.abs(F.col(r))
    dof = F.when(F.col(n) >= 3, (F.col(n) - 2).cast("double"))
    ratio = F.when(size < 1, size / F.sqrt((F.lit(1.0) - size) * (F.lit(1.0) + size)))
    out = _with_two_sided_p(df, ratio, dof, "__p")
    return out.withColumn(name, F.when((size >= 1) & (F.col(n) >= 3), F.lit(0.0)).otherwise(F.col("__p"))).drop("__p")
