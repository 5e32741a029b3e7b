"""Texts that share most of their word n-grams: a Jaccard join through a MinHash LSH forest.

Every text gets several short MinHash signatures, one per tree of the forest.
Sorted by signature, a tree is a prefix trie, and texts under one node agree on
that prefix.  The join starts from long prefixes, which few unlike texts share,
verifies the texts that meet exactly, and estimates from the verified
similarities how many links prefixes of that length miss.  While that estimate
is short of the target recall, it shortens the prefix by one level.

Identical texts are joined once, as one text with a number of copies.  Texts
that meet, directly or through others, form a candidate group.  Small groups
are verified many at a time; a large group is cut into blocks, and each pair of
blocks is compared in a task of its own.  Tasks return one row per text (how
many links it has, and the smallest text it is connected to), never pairs, so
the output grows with the texts even where thousands of them resemble each
other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.llm.graph import connected_components
from panelstat.llm.text_arrays import mix, slices, word_shingles
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

TREES = 16
LEVELS = 5
#: Texts and shingles that one block of a candidate group holds at most, on average.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 1_000_000

_SIGNATURE = "struct<shingles:int,levels:binary>"


def text_identity(text: Column) -> Column:
    """A 64-bit hash of the lower-cased text; equal texts are joined as one."""
    return F.xxhash64(F.lower(text))


def signatures(text: Column, width: int, trees: int = TREES, levels: int = LEVELS) -> Column:
    """Number of shingles, and two bytes per tree and level of the MinHash signature."""
    with np.errstate(over="ignore"):
        factors = mix(np.arange(1, trees * levels + 1, dtype=np.uint64)) | np.uint64(1)

    @F.arrow_udf(_SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        count = np.zeros(len(texts), dtype=np.int32)
        smallest = np.zeros((len(texts), trees * levels), dtype=np.uint16)
        for first, _, data, at in slices(texts):
            shingles, rows = word_shingles(data, at, width)
            there, starts = np.unique(rows, return_index=True)
            if not len(there):
                continue
            count[first + there] = np.diff(np.append(starts, len(rows)))
            for k, factor in enumerate(factors):
                with np.errstate(over="ignore"):
                    smallest[first + there, k] = mix(np.minimum.reduceat(shingles * factor, starts)) & np.uint64(0xFFFF)
        size = 2 * trees * levels
        packed = pa.Array.from_buffers(pa.binary(size), len(texts), [None, pa.py_buffer(smallest.tobytes())])
        return pa.StructArray.from_arrays([pa.array(count), packed.cast(pa.binary())], ["shingles", "levels"])

    return sign(F.lower(text))


def _meeting(texts: DataFrame, depth: int, trees: int, levels: int) -> DataFrame:
    """Edges from each text to the smallest one that shares a prefix of ``depth`` levels in some tree."""
    prefixes = texts.select(
        "text_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(trees - 1)),
                lambda t: F.xxhash64(t, F.substring("levels", t * (2 * levels) + 1, F.lit(2 * depth))),
            )
        ).alias("prefix"),
    )
    shared = prefixes.groupBy("prefix").agg(F.min("text_id").alias("anchor"), F.count("*").alias("n")).where("n > 1")
    return prefixes.join(shared, "prefix").where("text_id != anchor").select("text_id", "anchor").distinct()


def _strips(n: int) -> list[slice]:
    """Rows of a matrix of ``n`` columns, a few at a time, so that no step needs a second matrix of its size."""
    height = max(1, (1 << 18) // max(1, n))
    return [slice(first, min(n, first + height)) for first in range(0, n, height)]


def _compare(shingles: np.ndarray, owner: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """The Jaccard similarity of all pairs of ``n`` shingle sets, 0 where it is under ``threshold``."""
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    once = np.ones(len(shingles), dtype=bool)
    once[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[once], owner[once]
    sizes = np.bincount(owner, minlength=n).astype(np.float64)
    column = np.cumsum(np.concatenate(([0], shingles[1:] != shingles[:-1])))
    common = np.bincount(column)[column] > 1
    column, owner = column[common], owner[common]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    similar = np.zeros((n, n))
    width = max(64, (1 << 22) // n)
    for first in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, (first, first + width))
        held = np.zeros((n, width), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        for rows in _strips(n):
            similar[rows] += held[rows] @ held.T
    for rows in _strips(n):
        both = similar[rows]
        both /= np.maximum(1, sizes[rows, None] + sizes[None, :] - both)
        both[both < threshold] = 0
    np.fill_diagonal(similar, 0)
    return similar


def _smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected to."""
    n = len(linked)
    root = np.arange(n)
    while True:
        nearest = [np.where(linked[rows], root[None, :], n).min(axis=1, initial=n) for rows in _strips(n)]
        near = np.minimum(root, np.concatenate(nearest))
        near = near[near]
        if (near == root).all():
            return root
        root = near


def _verified(candidates: DataFrame, width: int, threshold: float, trees: int, depth: int) -> DataFrame:
    """Compare the texts of each task exactly; one row per text of a task that has a link."""

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["text_id"].to_numpy()
        group = table["component"].to_numpy()
        # Repeated rows of one document carry the same text; one of them is enough.
        order = np.lexsort((ids, group))
        keep = np.ones(len(order), dtype=bool)
        keep[1:] = (ids[order][1:] != ids[order][:-1]) | (group[order][1:] != group[order][:-1])
        table = table.take(pa.array(order[keep]))
        ids, group = table["text_id"].to_numpy(), table["component"].to_numpy()
        copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
        across = bool(table["across"][0].as_py())
        text = table["text"].combine_chunks()
        parts = [(s, r + first) for first, _, data, at in slices(text) for s, r in [word_shingles(data, at, width)]]
        shingles, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        bounds = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
        cuts = np.searchsorted(owner, bounds)
        out = []
        for a, b, s, e in zip(bounds[:-1], bounds[1:], cuts[:-1], cuts[1:], strict=True):
            if b - a < 2:
                continue
            similar = _compare(shingles[s:e], owner[s:e] - a, b - a, threshold)
            if across:
                similar[block[a:b][:, None] == block[a:b][None, :]] = 0
            linked = similar > 0
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                links, expected = np.zeros(b - a, dtype=np.int64), np.zeros(b - a)
                for rows in _strips(b - a):
                    chance = 1 - (1 - np.where(linked[rows], similar[rows], 1.0) ** depth) ** trees
                    links[rows] = linked[rows] @ copies[a:b]
                    expected[rows] = (linked[rows] / chance).sum(axis=1)
                out.append(
                    (
                        ids[a:b][some],
                        ids[a:b][_smallest_linked(linked)][some],
                        links[some],
                        linked.sum(axis=1)[some].astype(np.float64),
                        expected[some],
                    )
                )
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0)] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = ("text_id", "root", "links", "found", "expected")
        return pa.table({k: pa.array(x).cast(t) for k, x, t in zip(names, columns, kinds, strict=True)})

    return candidates.groupBy("task").applyInArrow(
        verify, "text_id long, root long, links long, found double, expected double"
    )


def _tasks(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Deal candidate groups to tasks: small groups together, pairs of blocks of a large group apart."""
    members = components.join(texts, components.vertex == texts.text_id).select(
        "component", "text_id", "document", "copies", "shingles"
    )
    sized = members.groupBy("component").agg(
        F.greatest(
            F.ceil(F.sum("shingles") / F.lit(BLOCK_SHINGLES)), F.ceil(F.count("*") / F.lit(BLOCK_TEXTS))
        ).alias("blocks")
    )
    spread = F.ceil(F.lit(members.agg(F.sum("shingles")).first()[0] or 1) / F.lit(BLOCK_SHINGLES)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (
        members.join(sized, "component")
        .withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks"))
        .select("*", other)
        .withColumn("across", F.col("block") != F.col("other"))
        .withColumn(
            "task",
            F.when(F.col("blocks") == 1, F.struct(F.lit(0).cast("long").alias("c"), F.pmod(F.xxhash64("component"), spread).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
            .otherwise(F.struct(F.col("component").alias("c"), low.cast("long").alias("i"), high.cast("long").alias("j"))),
        )
        .select("task", "component", "text_id", "document", "copies", "block", "across")
    )


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    target_recall: float = 0.999,
    trees: int = TREES,
    levels: int = LEVELS,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``threshold`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``text_id`` (equal for equal
    texts), ``class_id`` (the smallest doc_id of the documents linked directly
    or through others) and ``n_links`` (how many other rows are at least that
    similar).  Words are runs of letters and digits in lower case; a text of
    fewer words than ``width`` has one shingle, all of its words.

    A null, empty or wordless text resembles nothing, not even another one: it
    has 0 links and is its own class.  Repeated rows count as copies.  A null
    doc_id takes part like any other but names a class only where all are null.
    Too few ``trees`` for the ``target_recall`` are an error.
    """

    def chance(depth: int) -> float:
        """Of two texts just similar enough to share a prefix in some tree."""
        return 1 - (1 - threshold**depth) ** trees

    if chance(1) < target_recall:
        raise ValueError(f"{trees} trees can't find {target_recall} of the links at a similarity of {threshold}; use more")
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    signed = write_table(
        docs.select("doc_id", text_identity(F.col("text")).alias("text_id"), signatures(F.col("text"), width, trees, levels).alias("s"))
        .select("doc_id", "text_id", "s.shingles", "s.levels"),
        f"{folder}/signatures",
    )
    texts = write_table(
        signed.where("shingles > 0").groupBy("text_id").agg(
            F.min("doc_id").alias("document"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"), F.first("levels").alias("levels")
        ),
        f"{folder}/texts",
    )
    for depth in range(levels, 0, -1):
        tasks = _tasks(texts, connected_components(_meeting(texts, depth, trees, levels)))
        held = docs.select(F.col("doc_id").alias("document"), text_identity(F.col("text")).alias("text_id"), F.lower("text").alias("text"))
        candidates = tasks.join(held, tasks.document.eqNullSafe(held.document) & (tasks.text_id == held.text_id)).select(
            "task", "component", tasks.text_id, "copies", "block", "across", "text"
        )
        links = write_table(_verified(candidates, width, threshold, trees, depth), f"{folder}/links-{depth}")
        found, expected = links.agg(F.sum("found"), F.sum("expected")).first()
        # Without any link there is nothing to estimate from, but links may still lie below this depth.
        if found >= target_recall * expected if found else chance(depth) >= target_recall:
            break
    linked = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    classes = connected_components(links.select("text_id", "root"))
    placed = (
        texts.select("text_id", "document", "copies")
        .join(linked, "text_id", "left")
        .join(classes, F.col("text_id") == classes.vertex, "left")
        .withColumn("component", F.coalesce("component", "text_id"))
    )
    named = placed.groupBy("component").agg(F.min("document").alias("class_id"))
    found_in = placed.join(named, "component").select(
        "text_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    wordless = F.col("shingles") == 0
    return (
        signed.join(found_in, "text_id", "left")
        .select(
            "doc_id",
            "text_id",
            F.when(wordless, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.when(wordless, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        )
    )


def keep_one_of_each(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest doc_id.

    Documents that resemble no other stay, wordless ones included.  Of several
    rows with that doc_id and text, one stays.  Columns are those of ``docs``.
    """
    found = near_duplicates(docs, **options)
    alone = found.where("n_links = 0").select("doc_id", "text_id", F.lit(1).cast("long").alias("rows")).distinct()
    first = (
        found.where("n_links > 0")
        .groupBy("class_id", "doc_id", "text_id")
        .agg(F.count("*").alias("rows"))
        .groupBy("class_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id", "rows")).alias("kept"))
        .select("kept.doc_id", "kept.text_id", "kept.rows")
    )
    kept = write_table(alone.union(first), f"{new_run_folder(docs.sparkSession, 'near-duplicates')}/kept")

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = docs.doc_id.eqNullSafe(chosen.doc_id) & text_identity(docs.text).eqNullSafe(chosen.text_id)
        return docs.join(chosen.hint("shuffle_hash"), same, "left_semi")

    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return rows_of(kept)
    return rows_of(kept.where("rows = 1")).union(rows_of(repeated).dropDuplicates(["doc_id", "text"]))
