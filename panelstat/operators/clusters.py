"""Clusters of similar rows (k-means) that come out the same in every run.

A few starting rows, spread out by keyed random numbers, tell how much each row
matters to the result.  A weighted sample drawn by that importance stands for
the whole in the search for the best start, which tries many.  The centres
found are then moved over all rows until they stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

#: Rows in the sample, about; a table with fewer is searched whole.
SAMPLE_ROWS = 10_000
_STARTS = 40


def _squared_distances(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Squared distance of a row to each of ``centres``, as an array."""
    def to(centre: np.ndarray) -> Column:
        parts = [(F.col(c) - float(x)) * (F.col(c) - float(x)) for c, x in zip(columns, centre)]
        return sum(parts[1:], parts[0])

    return F.array(*[to(centre) for centre in centres])


def _with_nearest(points: DataFrame, columns: Sequence[str], centres: np.ndarray) -> DataFrame:
    """``points`` with the number of their nearest centre, from 1, and its squared distance."""
    apart = points.withColumn("apart", _squared_distances(columns, centres)).withColumn("nearest2", F.array_min("apart"))
    return apart.withColumn("cluster", F.array_position("apart", F.col("nearest2")).cast("int")).drop("apart")


def _uniform(keys: Sequence[str], seed: int) -> Column:
    """A number above 0 and below 1 that depends on a row's keys only."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(1 << 52)


def _spread_rows(points: DataFrame, columns: Sequence[str], keys: Sequence[str], k: int) -> np.ndarray:
    """Up to ``k`` different rows, each drawn with a chance in proportion to its squared distance to those before."""
    chosen: list[list[float]] = []
    for seed in range(k):
        weight = F.array_min(_squared_distances(columns, np.array(chosen))) if chosen else F.lit(1.0)
        race = F.struct((-F.log(_uniform(keys, seed)) / F.col("weight")).alias("turn"), *columns)
        first = points.withColumn("weight", weight).where("weight > 0").agg(F.min(race).alias("first")).first()["first"]
        if first is None:
            break
        chosen.append([first[c] for c in columns])
    return np.array(chosen)


def _weighted_sample(points: DataFrame, columns: Sequence[str], keys: Sequence[str], rough: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows drawn by distance to the rough centres and rarity of their cluster, with the number of rows each stands for."""
    near = _with_nearest(points, columns, rough)
    sizes = {r["cluster"]: (r["n"], r["cost"]) for r in near.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("nearest2").alias("cost")).collect()}
    cost = sum(c for _, c in sizes.values())
    rarity = F.get(F.array(*[F.lit(1.0 / (len(sizes) * sizes[i + 1][0]) if i + 1 in sizes else 0.0) for i in range(len(rough))]), F.col("cluster") - 1)
    chance = F.least(F.lit(1.0), rows / 2 * (rarity + (F.col("nearest2") / cost if cost > 0 else 0.0)))
    drawn = near.withColumn("chance", chance).where(_uniform(keys, -1) < F.col("chance")).select(*columns, "chance").collect()
    table = np.array(sorted(tuple(r) for r in drawn))
    return table[:, :-1], 1 / table[:, -1]


def _best_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = _STARTS) -> np.ndarray:
    """The centres with the smallest weighted sum of squared distances that any of ``starts`` starts leads to."""
    rng = np.random.default_rng(0)
    best, least = points[:k], np.inf
    for _ in range(starts):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        apart = ((points - centres[0]) ** 2).sum(axis=1)
        while len(centres) < k and (apart * weights).sum() > 0:
            chance = apart * weights
            centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
            apart = np.minimum(apart, ((points - centres[-1]) ** 2).sum(axis=1))
        cost = np.inf
        while True:
            distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centres])
            nearest, now = distances.argmin(axis=0), (distances.min(axis=0) * weights).sum()
            if now >= cost * (1 - 1e-9):
                break
            cost = now
            for i in np.unique(nearest):
                mine = nearest == i
                centres[i] = np.average(points[mine], axis=0, weights=weights[mine])
        if cost < least:
            best, least = centres, cost
    return best


def similar_groups(df: DataFrame, keys: Sequence[str], values: str, k: int, width: int, tolerance: float = 0.001, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(keys..., values, cluster, distance)``: ``k`` clusters with small distances to their centres.

    ``values`` is an array of ``width`` numbers, none NULL, and ``keys`` are
    unique.  ``cluster`` counts from 1; ``distance`` is the Euclidean one to the
    mean of the cluster's rows.  No row is nearer to another cluster's mean by
    more than ``tolerance``.  With fewer than ``k`` different rows each forms a
    cluster.  Values are compared to 12 decimals, and means are exact sums, so
    neither order nor partitioning of the rows changes the result.
    """
    columns = [f"v{i}" for i in range(width)]
    rounded = {c: F.round(F.get(values, F.lit(i)), 12) for i, c in enumerate(columns)}
    points = write_table(df.select(*keys, values).withColumns(rounded), f"{new_run_folder(df.sparkSession, 'clusters')}/points")
    rough = _spread_rows(points, columns, keys, k)
    if not len(rough):
        return points.select(*keys, values, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    centres = _best_centres(*_weighted_sample(points, columns, keys, rough, sample_rows), k)
    while True:
        near = _with_nearest(points, columns, centres)
        means = near.groupBy("cluster").agg(*[F.avg(F.col(c).cast("decimal(28,12)")).cast("double").alias(c) for c in columns])
        moved = centres.copy()
        for row in means.collect():
            moved[row["cluster"] - 1] = [row[c] for c in columns]
        # A row can come nearer to another centre by twice the way that centres moved, no more.
        if 2 * np.sqrt(((moved - centres) ** 2).sum(axis=1)).max() <= tolerance:
            break
        centres = moved
    apart = F.get(_squared_distances(columns, moved), F.col("cluster") - 1)
    return near.select(*keys, values, "cluster", F.sqrt(apart).alias("distance"))
