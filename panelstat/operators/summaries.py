"""Distribution summaries: box-plot statistics, outliers, equal-width classes, map layers.

Quartiles are either exact (distributed ranks, linear interpolation at position
1 + (n - 1) p) or approximate (``percentile_approx``, a mergeable sketch with a
bounded rank error).  Fences are stored once, one row per group, and joined back
or, for a single global group, attached as one scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.operators.cohorts import exact_quantiles, join_groups
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000


def quartile_fences(df: DataFrame, value: str, by: Sequence[str] = (), exact: bool = True,
                    accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``(by..., n, q1, median, q3, iqr, lower_fence, upper_fence)`` per group, as a stored table.

    Exact quartiles come from distributed ranks (:func:`exact_quantiles`);
    approximate ones from ``percentile_approx``, a mergeable sketch whose rank
    error is at most n / ``accuracy``.
    """
    if exact:
        q = exact_quantiles(df, value, QUARTILES, by)
    else:
        v = F.col(value).cast("double")
        sketch = F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), accuracy)
        q = df.groupBy(*by).agg(F.count(v).alias("n"), sketch.alias("__q"))
        q = q.select(*by, "n", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(QUARTILES))])
    q1, q3 = F.col("q0"), F.col("q2")
    fences = q.select(
        *by,
        "n",
        q1.alias("q1"),
        F.col("q1").alias("median"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(1.5) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(1.5) * (q3 - q1)).alias("upper_fence"),
    )
    return write_table(fences, f"{new_run_folder(df.sparkSession, 'fences')}/fences")


def _with_fences(df: DataFrame, fences: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` with its group's row of ``fences`` as the struct ``__box``."""
    box = F.struct(*[c for c in fences.columns if c not in by]).alias("__box")
    if by:
        return join_groups(df, fences.select(*by, box), by)
    return df.withColumn("__box", fences.select(box).scalar())


def box_summary(df: DataFrame, value: str, by: Sequence[str] = (), exact: bool = True,
                accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whiskers at the outermost values within the fences, and the
    number of values strictly outside them. All but n are NULL for an empty group."""
    fences = quartile_fences(df, value, by, exact, accuracy)
    v = F.col(value).cast("double")
    low, high = F.col("__box.lower_fence"), F.col("__box.upper_fence")
    tails = _with_fences(df.select(*by, value), fences, by).groupBy(*by).agg(
        F.min(F.when(v >= low, v)).alias("whisker_low"),
        F.max(F.when(v <= high, v)).alias("whisker_high"),
        F.count_if((v < low) | (v > high)).alias("n_outliers"),
    )
    summary = _with_fences(tails, fences, by)
    return summary.select(
        *by, "__box.*", "whisker_low", "whisker_high", F.when(F.col("__box.n") > 0, F.col("n_outliers")).alias("n_outliers")
    )


def box_outliers(df: DataFrame, value: str, by: Sequence[str] = (), exact: bool = True,
                 accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """The rows whose value is strictly outside their group's fences, columns unchanged."""
    fences = quartile_fences(df, value, by, exact, accuracy)
    v = F.col(value)
    outside = (v < F.col("__box.lower_fence")) | (v > F.col("__box.upper_fence"))
    return _with_fences(df, fences, by).where(outside).select(*df.columns)


def equal_width_class(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Class 1..bins of v on equal widths from lo to hi (the maximum in the last class);
    class 1 when lo = hi; NULL when v is NULL."""
    raw = F.lit(1) + F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo))
    return (
        F.when(v.isNull() | lo.isNull(), F.lit(None).cast("int"))
        .when(hi == lo, F.lit(1))
        .otherwise(F.least(F.lit(bins), F.greatest(F.lit(1), raw)).cast("int"))
    )


def histogram(df: DataFrame, value: str, bins: int = 36) -> DataFrame:
    """``(bin, bin_low, bin_high, n_rows)`` for every class 1..bins, empty classes included;
    no rows when there are no values."""
    v = F.col(value).cast("double")
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    counts = equal_width_bins(df.where(v.isNotNull()).select(value), value, bins).groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"))
    edges = stats.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi"
    )
    wd = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = edges.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * wd).alias("bin_low"),
        (F.col("lo") + F.col("bin") * wd).alias("bin_high"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "bin_low", "bin_high", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def equal_width_bins(df: DataFrame, value: str, bins: int = 36, name: str = "bin") -> DataFrame:
    """Adds the equal-width class of each row (min and max over the whole input)."""
    v = F.col(value).cast("double")
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    return df.withColumn(name, equal_width_class(v, lo, hi, bins))


def region_values(regions: DataFrame, df: DataFrame, region_key: str, key: str, value: str,
                  bins: int = 36, with_edges: bool = False) -> DataFrame:
    """Per map region: the largest ``value`` among rows whose ``key`` equals the region key
    exactly, ``has_data``, and its equal-width class over all rows of ``df``."""
    v = F.col(value)
    per_key = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.max(v).alias(value))
    stats = df.agg(F.min(v.cast("double")).alias("lo"), F.max(v.cast("double")).alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    out = regions.join(per_key, regions[region_key] == per_key["__key"], "left").drop("__key")
    out = out.withColumn("has_data", v.isNotNull())
    out = out.withColumn("bin", equal_width_class(v.cast("double"), lo, hi, bins))
    if with_edges:
        w = (hi - lo) / F.lit(float(bins))
        b = F.col("bin")
        out = out.withColumn("bin_low", F.when(b.isNull(), None).when(hi == lo, lo).otherwise(lo + (b - 1) * w))
        out = out.withColumn("bin_high", F.when(b.isNull(), None).when(hi == lo, lo).otherwise(lo + b * w))
    return out


def correlation_pairs(df: DataFrame, keep: Sequence[str], x: str, ys: Sequence[str]) -> DataFrame:
    """Scatter-plot points: one row per input row and measure, ``(keep..., measure, x, y)``."""
    pts = F.explode(
        F.array(*[F.struct(F.lit(y).alias("measure"), F.col(y).cast("double").alias("y")) for y in ys])
    )
    return df.select(*keep, F.col(x).cast("double").alias("x"), pts.alias("p")).select(
        *keep, "p.measure", "x", "p.y"
    )
