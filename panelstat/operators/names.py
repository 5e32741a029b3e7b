"""Names that are spelt almost like known ones, found without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), length.cast("int"))


def closest_names(names: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(name, distance, matches)``: for each of ``names`` the most similar ``known`` ones.

    Both tables have one distinct ``name`` per row.  ``distance`` is the
    smallest number of characters to insert, delete or replace, and ``matches``
    the known names at that distance in order; names without any within
    ``max_distance`` aren't in the result.

    A known name is cut into ``max_distance`` + 1 pieces.  So few edits leave
    one of them whole, moved by no more places than there are edits, so only
    names that share such a piece are compared.
    """
    pieces = max_distance + 1

    def cut(length: Column, k: Column) -> Column:
        return F.floor(length * k / pieces)

    numbers = F.sequence(F.lit(0), F.lit(max_distance))
    shifts = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    size = F.length("name")
    held = known.select(F.col("name").alias("match"), size.alias("length"), F.explode(numbers).alias("k"), "name").select(
        "match", "length", "k", _piece(F.col("name"), cut(F.col("length"), F.col("k")), cut(F.col("length"), F.col("k") + 1) - cut(F.col("length"), F.col("k"))).alias("piece")
    )
    sought = names.select("name", F.explode(F.transform(shifts, lambda d: size + d)).alias("length")).where("length >= 0")
    sought = sought.select("name", "length", F.explode(numbers).alias("k")).select("*", F.explode(shifts).alias("shift"))
    start, end = cut(F.col("length"), F.col("k")), cut(F.col("length"), F.col("k") + 1)
    inside = (start + F.col("shift") >= 0) & (end + F.col("shift") <= size)
    sought = sought.where(inside).select("name", "length", "k", _piece(F.col("name"), start + F.col("shift"), end - start).alias("piece")).distinct()
    pairs = sought.join(held, ["length", "k", "piece"]).select("name", "match").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "match", max_distance)).where("distance >= 0")
    return (
        near.groupBy("name", "distance")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .groupBy("name")
        .agg(F.min(F.struct("distance", "matches")).alias("best"))
        .select("name", "best.distance", "best.matches")
    )
