"""Mixing sources so that each contributes its share of the words.

Every document has a fixed place between 0 and 1, a hash of it, and a source
contributes the documents below a threshold.  Word counts are summed by source
and by bucket of places, which tells the bucket that holds the threshold; only
the documents in that bucket are counted again, in finer buckets, until one
place is left.  No documents are sorted, and thresholds are nested: a source
that gets a larger share keeps all documents that it contributed before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstat.operators.cohorts import join_groups, running_sums
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

#: Places are whole numbers of so many bits, and each refinement settles some of them.
PLACE_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: int, total: float | None = None) -> DataFrame:
    """``sources`` (``source``, ``size``, ``weight``) with the words each contributes in ``target``.

    The targets share ``total`` (all sizes together, if not given) by weight.
    None exceeds ``max_repeats`` times its source's size; what others can't
    contribute is shared by the rest, again by weight.  Sources without words
    have a target of 0.
    """
    cap = F.col("size") * F.lit(float(max_repeats))
    ranked = sources.withColumn("cap", cap).withColumn("fills", F.struct((F.col("cap") / F.col("weight")).alias("at"), "source"))
    summed = running_sums(ranked, "fills", ["cap", "weight", "size"])
    # At the level where this source is full, that many words are given out.
    given = F.col("cap_so_far") + F.col("fills.at") * (F.col("weight_in_all") - F.col("weight_so_far"))
    wanted = F.col("size_in_all") if total is None else F.lit(float(total))
    full = given <= wanted
    rest = summed.agg(
        F.try_divide(F.max(wanted) - F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))).alias("level")
    ).first()
    level = float("inf") if rest.level is None else rest.level
    return ranked.select("source", "size", "weight", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def _thresholds(placed: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """For each source how often all its documents repeat, and the place below which they do once more."""
    repeats = F.floor(F.col("target") / F.col("size"))
    found = write_table(
        targets.where("size > 0").select(
            "source", repeats.alias("repeats"), (F.col("target") - repeats * F.col("size")).alias("left"), F.lit(0).cast("long").alias("bucket")
        ),
        f"{folder}/thresholds-0",
    )
    for settled in range(0, PLACE_BITS, BUCKET_BITS):
        inside = join_groups(placed, found, ["source"]).where(F.shiftright("place", PLACE_BITS - settled) == F.col("bucket"))
        counts = inside.groupBy("source", "repeats", "left", F.shiftright("place", PLACE_BITS - settled - BUCKET_BITS).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("place").alias("low"), F.max("place").alias("high")
        )
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        reached = counts.withColumn("left", F.col("left") - before).where("left >= 0 and left < words")
        found = write_table(reached, f"{folder}/thresholds-{settled + BUCKET_BITS}")
        if found.where("low < high").isEmpty():
            break
    # The last document goes in if that comes closer to the target than leaving it out.
    return found.select("source", "repeats", (F.col("low") + (2 * F.col("left") >= F.col("words")).cast("long")).alias("below"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, total: float | None = None, seed: int = 0) -> DataFrame:
    """How often each document goes into a mix in which sources have the given weights.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``weights`` has one row
    per ``source`` and a positive ``weight``, and sources that aren't in it
    contribute nothing.  Returns one row per row of ``docs``: ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted
    from its source) and ``copies``, from 0 to ``max_repeats``.

    A source misses its target by half a document at most, since documents
    stay whole.  The same ``seed`` gives the same mix, however the rows are
    stored.  Null and empty texts count 0 words.  A null source is a source of
    its own.  Repeated rows have the same place, so they go in together.
    """
    folder = new_run_folder(docs.sparkSession, "mixing")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - PLACE_BITS)
    placed = write_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), f"{folder}/sizes")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("size"))
    weighted = join_groups(sizes, weights.select("source", F.col("weight").cast("double").alias("weight")), ["source"])
    targets = write_table(source_targets(write_table(weighted, f"{folder}/weights"), max_repeats, total), f"{folder}/targets")
    limits = _thresholds(placed.where("size > 0"), targets, folder)
    chosen = write_table(
        join_groups(sizes.withColumnRenamed("size", "source_size"), join_groups(targets.select("source", "target"), limits, ["source"], "left"), ["source"], "left"),
        f"{folder}/chosen",
    )
    copies = F.coalesce(F.col("repeats") + (F.col("place") < F.col("below")).cast("long"), F.lit(0)).cast("int")
    return join_groups(placed, chosen, ["source"]).select(
        "doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), copies.alias("copies")
    )
