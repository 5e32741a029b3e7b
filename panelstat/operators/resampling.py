"""Bootstrap intervals from one pass over the data.

A resample counts each entity a random number of times, drawn from a Poisson
distribution with mean 1.  The numbers come from a hash of the entity's name
and the resample, so they don't depend on where a row is stored, and every task
adds up its own entities for all resamples at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Resamples; more of them place the ends of the intervals more exactly.
RESAMPLES = 4000
#: Entities whose numbers a task draws at a time.
_ROWS = 512

_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def resample_counts(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample (a column) counts each entity (a row), given 64-bit hashes of the entities."""
    with np.errstate(over="ignore"):
        x = keys.view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_POISSON, uniform.ravel(), side="right").reshape(uniform.shape).astype(np.float64)


def resampled_sums(entities: DataFrame, entity: str, sums: Sequence[str], resamples: int = RESAMPLES) -> DataFrame:
    """The sum of each column of ``sums`` in every resample; resample 0 counts every entity once.

    ``entities`` has one row per entity.  NULL adds nothing.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((resamples + 1, len(sums)))
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                keys, *columns = batch.slice(first, _ROWS).columns
                values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
                total[0] += values.sum(axis=0)
                total[1:] += resample_counts(keys.to_numpy(), resamples).T @ values
        yield pa.record_batch({"resample": pa.array(np.arange(resamples + 1)), **{c: total[:, k] for k, c in enumerate(sums)}})

    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in sums]
    parts = entities.select(F.xxhash64(entity).alias("key"), *values).mapInArrow(add, ", ".join(["resample long", *[f"{c} double" for c in sums]]))
    return parts.groupBy("resample").agg(*[F.sum(c).alias(c) for c in sums])


def intervals(sums: DataFrame, statistics: Mapping[str, Column], confidence: float = 0.95) -> DataFrame:
    """``(statistic, estimate, lower, upper)`` for statistics computed from the sums of each resample.

    Resamples in which a statistic is NULL don't count for it.  Values are
    rounded to 12 decimals, so that the order of additions doesn't show.
    """
    rows = [F.struct(F.lit(name).alias("statistic"), F.round(value.cast("double"), 12).alias("value")) for name, value in statistics.items()]
    values = sums.select("resample", F.inline(F.array(*rows)))
    drawn = F.when(F.col("resample") > 0, F.col("value"))
    ends = [F.percentile(drawn, F.lit(p)) for p in ((1 - confidence) / 2, (1 + confidence) / 2)]
    estimate = F.max(F.when(F.col("resample") == 0, F.col("value")))
    known = values.groupBy("statistic").agg(estimate.alias("estimate"), *[e.alias(n) for e, n in zip(ends, ("lower", "upper"), strict=True)])
    return known.select("statistic", "estimate", *[F.when(F.col("estimate").isNotNull(), F.col(c)).alias(c) for c in ("lower", "upper")])
