"""Regression within entities, with lasting differences between entities and between periods removed.

A constant per entity is removed by taking its mean out of its points, so the
number of entities doesn't matter.  The constants per period follow from one
small system of equations whose size the calendar bounds; tasks add up their
parts of it, one entity's points at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstat.operators.inference import with_student_t_p
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

#: Sums of squares below this share of the raw values' own are rounding errors of 0.
_ROUNDING = 1e-22


def _grids(batch: pa.RecordBatch, periods: np.ndarray) -> np.ndarray:
    """Values of a batch of entities by (variable, entity, period), NaN where there is none."""
    series = batch.column(0)
    points = series.flatten()
    entity = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy(zero_copy_only=False))
    period, *values = (points.field(k).to_numpy(zero_copy_only=False) for k in range(points.type.num_fields))
    grids = np.full((len(values), len(series), len(periods)), np.nan)
    grids[:, entity, np.searchsorted(periods, period)] = values
    return grids


def _points(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where entities with two points or more have both values, and how many each entity has (1 for none)."""
    there = ~(np.isnan(x) | np.isnan(y))
    there &= there.sum(axis=1, keepdims=True) > 1
    return there, np.maximum(there.sum(axis=1, keepdims=True), 1)


def _centred(values: np.ndarray, there: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``values`` less their entity's mean, 0 where there is no point."""
    held = np.where(there, values, 0.0)
    return np.where(there, held - held.sum(axis=1, keepdims=True) / n, 0.0)


def _period_effects(series: DataFrame, periods: np.ndarray, outcomes: int) -> np.ndarray:
    """Constants of x and y by (outcome, period, variable) that fit best beside a constant per entity."""
    width = len(periods)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((outcomes, width, width + 2))
        for batch in batches:
            x, *ys = _grids(batch, periods)
            for k, y in enumerate(ys):
                there, n = _points(x, y)
                total[k, :, :width] += np.diag(there.sum(axis=0)) - there.T @ (there / n)
                total[k, :, width] += _centred(x, there, n).sum(axis=0)
                total[k, :, width + 1] += _centred(y, there, n).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    summed = series.mapInArrow(equations, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    system = np.zeros((outcomes, width, width + 2))
    for row in summed.collect():
        system.flat[row["cell"]] = row["value"]
    # Constants are free up to one for each set of linked periods; the shortest solution will do.
    return np.array([np.linalg.lstsq(s[:, :width], s[:, width:], rcond=1e-12)[0] for s in system])


def within_regression(df: DataFrame, entity: Sequence[str], period: str, outcomes: Sequence[str], regressor: str) -> DataFrame:
    """``(outcome, n_entities, n, coefficient, std_error, p_value)``: effect of ``regressor`` within entities.

    ``df`` has one row per entity and period.  Each outcome is fitted by least
    squares from the regressor, a constant per entity and a constant per period,
    over the rows that have a period and both values; entities with a single such
    row don't count.  Standard errors allow for dependence within entities, and the
    two-sided Student-t ``p_value`` has one degree of freedom less than there are
    entities.  With fewer than two entities, or a regressor that the constants
    explain fully, all but the counts are NULL; so is the p-value of a
    coefficient without error.
    """
    spark = df.sparkSession
    values = [F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate((regressor, *outcomes))]
    grouped = df.where(F.col(period).isNotNull()).groupBy(*entity).agg(F.collect_list(F.struct(F.col(period).alias("period"), *values)).alias("points"))
    series = write_table(grouped.select("points"), f"{new_run_folder(spark, 'within-regression')}/series")
    found = series.select(F.explode("points.period").alias("period")).distinct().collect()
    periods = np.array(sorted(row["period"] for row in found), dtype=np.int64)
    effects = _period_effects(series, periods, len(outcomes))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, *ys = _grids(batch, periods)
            for k, y in enumerate(ys):
                there, n = _points(x, y)
                u, v = (_centred(z - effects[k, :, i], there, n) for i, z in enumerate((x, y)))
                raw = [np.where(there, z * z, 0.0).sum(axis=1) for z in (x, y)]
                sums = [there.sum(axis=1), (u * u).sum(axis=1), (u * v).sum(axis=1), *raw]
                used = there.any(axis=1)
                columns = [np.full(used.sum(), k), *[s[used] for s in sums]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["k", "n", "uu", "uv", "xx", "yy"])

    own = series.mapInArrow(products, "k long, n long, uu double, uv double, xx double, yy double")
    whole = own.groupBy("k").agg(F.count("*").alias("n_entities"), *[F.sum(c).alias(c) for c in ("n", "uu", "uv", "xx", "yy")])
    explained = (F.col("n_entities") < 2) | (F.col("uu") <= _ROUNDING * F.col("xx"))
    whole = whole.withColumn("coefficient", F.when(~explained, F.col("uv") / F.col("uu")))
    errors = (
        own.select("k", F.col("uu").alias("own_uu"), F.col("uv").alias("own_uv"))
        .join(whole.select("k", "coefficient"), "k")
        .groupBy("k")
        .agg(F.sum(F.pow(F.col("own_uv") - F.col("coefficient") * F.col("own_uu"), 2)).alias("spread"))
    )
    names = spark.range(1).select(F.posexplode(F.array(*[F.lit(name) for name in outcomes])).alias("k", "outcome"))
    fitted = names.join(whole, "k", "left").join(errors, "k", "left")
    spread = F.when(F.col("spread") > _ROUNDING * F.col("uu") * F.col("yy"), F.col("spread")).when(F.col("spread").isNotNull(), 0.0)
    groups = F.col("n_entities")
    tested = fitted.withColumns({"dof": groups - 1, "std_error": F.sqrt(spread * F.try_divide(groups, groups - 1)) / F.when(F.col("uu") > 0, F.col("uu"))})
    tested = tested.withColumn("t", F.when(F.col("std_error") > 0, F.col("coefficient") / F.col("std_error")))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_entities", "n")]
    return with_student_t_p(tested, "t", "dof").select("outcome", *counts, "coefficient", "std_error", "p_value")
