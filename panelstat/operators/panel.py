"""A gap-free yearly panel from raw deliveries, and trends over its years.

Deliveries are first reduced to one row per entity and year with a partial
aggregate, so an entity that reports its years over and over is as small
afterwards as any other.  What follows works on the years of one entity at a
time, a number that the calendar bounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstat.functions.columns import nan_to_null


def latest_values(df: DataFrame, keys: Sequence[str], measures: Sequence[str], loaded: str) -> DataFrame:
    """One row per ``keys`` with each measure's value from the latest delivery that has one, as a double.

    NaN counts as NULL.  Of values delivered at the same time the largest counts.
    """
    def latest(measure: str) -> Column:
        value = nan_to_null(measure) if df.schema[measure].dataType.typeName() in ("double", "float") else F.col(measure)
        return F.max(F.when(value.isNotNull(), F.struct(loaded, value.cast("double").alias("value"))))["value"].alias(measure)

    return df.groupBy(*keys).agg(*[latest(m) for m in measures])


def fill_gaps(yearly: DataFrame, entity: Sequence[str], year: str, measures: Sequence[str]) -> DataFrame:
    """A row for every year from each entity's first to its last, with missing values interpolated.

    ``yearly`` has one row per entity and year.  A missing value lies on the
    straight line between the nearest known ones on either side, and stays NULL
    where one side has none.  ``n_filled`` counts the interpolated values of a row.
    """
    # Neighbours are looked up before rows are added, and all in one order, so that only the delivered values are sorted.
    order = Window.partitionBy(*entity).orderBy(year)
    so_far, later = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), order.rowsBetween(1, Window.unboundedFollowing)
    neighbours = []
    for m in measures:
        known = F.when(F.col(m).isNotNull(), F.col(year))
        neighbours += [F.last(c, ignorenulls=True).over(so_far).alias(f"__{m}_{k}_before") for k, c in (("year", known), ("value", F.col(m)))]
        neighbours += [F.first(c, ignorenulls=True).over(later).alias(f"__{m}_{k}_after") for k, c in (("year", known), ("value", F.col(m)))]
    until = F.coalesce(F.lead(year).over(order) - 1, F.col(year)).alias("__until")
    every = yearly.select(*entity, year, *measures, until, *neighbours).withColumn("__year", F.explode(F.sequence(year, "__until")))
    delivered = {m: (F.col("__year") == F.col(year)) & F.col(m).isNotNull() for m in measures}

    def between(measure: str) -> Column:
        (a, u), (b, v) = ([F.col(f"__{measure}_{k}_{side}") for k in ("year", "value")] for side in ("before", "after"))
        return u + (v - u) * (F.col("__year") - a) / (b - a)

    filled = [F.when(delivered[m], F.col(m)).otherwise(between(m)).alias(m) for m in measures]
    n_filled = [(~delivered[m] & F.col(f"__{m}_year_before").isNotNull() & F.col(f"__{m}_year_after").isNotNull()).cast("int") for m in measures]
    return every.select(*entity, F.col("__year").alias(year), *filled, sum(n_filled[1:], n_filled[0]).alias("n_filled"))


_PAIRS_AT_ONCE = 1 << 22


def _pair_statistics(years: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For series of equal length, one per row: median slope, rises less falls, and the latter's two-sided p-value."""
    n = years.shape[1]
    i, j = np.triu_indices(n, 1)
    slopes = (values[:, j] - values[:, i]) / (years[:, j] - years[:, i])
    equal = (values[:, :, None] == values[:, None, :]).sum(axis=2)
    s = np.sign(slopes).sum(axis=1)
    # Each of m equal values takes its part of m (m - 1) (2 m + 5) from the variance, which is 0 only where s is.
    variance = (n * (n - 1) * (2 * n + 5) - ((equal - 1) * (2 * equal + 5)).sum(axis=1)) / 18
    z = (np.abs(s) - 1) / np.sqrt(np.where(s == 0, 1, variance))
    return np.median(slopes, axis=1), s, np.where(s == 0, 1.0, [math.erfc(x / math.sqrt(2)) for x in z])


def _trend(points: Column) -> Column:
    """Slope, rises less falls, and p-value of each series; as arrays, since a row has hundreds of pairs of points."""

    @F.arrow_udf("struct<slope:double,s:long,p_value:double>")
    def over_pairs(points: pa.Array) -> pa.Array:
        sizes = points.value_lengths().to_numpy(zero_copy_only=False)
        first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        years, values = (points.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.float64) for k in (0, 1))
        slope, s, p = np.zeros((3, len(points)))
        for n in np.unique(sizes[sizes > 1]):
            rows = np.flatnonzero(sizes == n)
            for part in np.array_split(rows, -(-len(rows) * int(n) ** 2 // _PAIRS_AT_ONCE)):
                at = first[part][:, None] + np.arange(n)
                slope[part], s[part], p[part] = _pair_statistics(years[at], values[at])
        none = sizes < 2
        columns = [pa.array(slope, mask=none), pa.array(s.astype(np.int64), mask=none), pa.array(p, mask=none)]
        return pa.StructArray.from_arrays(columns, ["slope", "s", "p_value"])

    return over_pairs(points)


def yearly_trends(yearly: DataFrame, entity: Sequence[str], year: str, measures: Sequence[str]) -> DataFrame:
    """``(entity..., measure, n, slope, s, p_value)``: each measure's trend over an entity's years, safe from outliers.

    ``yearly`` has one row per entity and year.  ``slope`` is the median change
    per year over all pairs of years with a value, ``s`` the pairs that rise
    less those that fall, and ``p_value`` the two-sided chance of such an ``s``
    without a trend (normal approximation, corrected for equal values).  With
    fewer than two values these are NULL.
    """
    def points(measure: str) -> Column:
        there = F.filter("years", lambda y: y[measure].isNotNull())
        return F.transform(there, lambda y: F.struct(y[year].alias("year"), y[measure].alias("value")))

    years = yearly.groupBy(*entity).agg(F.sort_array(F.collect_list(F.struct(year, *measures))).alias("years"))
    series = years.select(*entity, F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), points(m).alias("points")) for m in measures])))
    return series.select(*entity, "measure", F.size("points").alias("n"), _trend(F.col("points")).alias("t")).select(*entity, "measure", "n", "t.*")
