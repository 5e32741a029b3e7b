"""A tree of digests over a dataset, and what each changed row makes of it.

Rows are the leaves of one tree per source, and the trees' roots are the leaves
of a tree above them, so a single digest stands for the whole dataset.  A row
with the digests beside its path, its proof, can be checked against the root
without any other row.

The trees are persistent: a changed leaf makes a new version of the tree that
shares all nodes but the leaf's ancestors.  A task holds an aligned block of
leaves with the nodes above them, and makes all versions of its own leaves.
The blocks' roots are the leaves of the next, far smaller table of nodes, and a
version goes on from there along the path that this table knows for its block.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.operators.cohorts import ordered_positions
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

#: Children of a node, and levels of nodes above the leaves of a block.
CHILDREN = 3
BLOCK_LEVELS = 6

_NODES = "tree string, position long, size long, digest string"
_PATHS = "tree string, position long, before array<string>, after array<string>, subroot string, root string"


def row_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 of some fields, each written as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def node_digest(parts: Iterable[str]) -> str:
    """SHA-256 of some digests, taken as text one after another."""
    return sha256("".join(parts).encode()).hexdigest()


def nodes_above(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a block, and level by level those above them, up to the block's one root.

    ``size`` counts the nodes of the whole tree on the lowest level.  If they
    are more than a block ``height`` levels high has, a node without siblings
    still gets its parents.
    """
    levels = [nodes]
    while len(levels) <= height if size > CHILDREN**height else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([node_digest(below[k : k + CHILDREN]) for k in range(0, len(below), CHILDREN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """On each level below the root, the digests before and after the path from leaf ``at``, within their run."""
    before, after = [], []
    for level in levels[:-1]:
        first = at - at % CHILDREN
        before.append("".join(level[first:at]))
        after.append("".join(level[at + 1 : first + CHILDREN]))
        at //= CHILDREN
    return before, after


def climb(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root of the version in which ``node`` has these siblings: only its ancestors are new."""
    for left, right in zip(before, after, strict=True):
        node = node_digest((left, node, right))
    return node


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {CHILDREN**height}"))


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The next table of nodes: one root per block."""
    block = CHILDREN**height

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size, position = table["size"][0].as_py(), table["position"][0].as_py()
        top = nodes_above(table["digest"].to_pylist(), size, height)[-1][0]
        return pa.table({"tree": [table["tree"][0].as_py()], "position": [position // block], "size": [-(-size // block)], "digest": [top]})

    return _in_blocks(nodes.select("tree", "position", "size", "digest"), height).groupBy("tree", "block").applyInArrow(root, _NODES)


def _grown(nodes: DataFrame, height: int, folder: str) -> list[DataFrame]:
    """All tables of nodes, from the given leaves to the trees' roots."""
    tables = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        tables.append(write_table(_block_roots(tables[-1], height), f"{folder}/nodes-{len(tables)}"))
        size = -(-size // CHILDREN**height)
    return tables


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The path to the root of each node, from the paths of its block's root."""

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        levels = nodes_above(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), height)
        rest = above.to_pylist()[0]
        sides = [siblings(levels, at) for at in range(len(nodes))]
        return pa.table(
            {
                "tree": nodes["tree"],
                "position": nodes["position"],
                "before": pa.array([b + rest["before"] for b, _ in sides], pa.list_(pa.string())),
                "after": pa.array([a + rest["after"] for _, a in sides], pa.list_(pa.string())),
                "subroot": [rest["subroot"]] * len(nodes),
                "root": [rest["root"]] * len(nodes),
            }
        ).cast(pa.schema([(f.name, f.type) for f in above.schema]))

    blocks = _in_blocks(nodes.select("tree", "position", "size", "digest"), height).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "position")).applyInArrow(extend, _PATHS)


def _checked(leaves: DataFrame, above: DataFrame, height: int, id_type: str) -> DataFrame:
    """Proof of every leaf, and the root of the version that its present value makes."""

    def check(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("position")
        digests = leaves["digest"].to_pylist()
        levels = nodes_above(digests, leaves["size"][0].as_py(), height)
        rest = above.to_pylist()[0]
        proofs, folded = [], []
        for at, (old, now) in enumerate(zip(digests, leaves["now"].to_pylist(), strict=True)):
            before, after = siblings(levels, at)
            before, after = before + rest["before"], after + rest["after"]
            proofs.append(node_digest(x for side in zip(before, after, strict=True) for x in side))
            folded.append(climb(old if now is None else now, before, after))
        same = {k: [rest[k]] * len(leaves) for k in ("subroot", "root")}
        return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], **same, "proof_sha256": proofs, "folded_root": folded})

    columns = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _in_blocks(leaves, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "position")).applyInArrow(check, columns)


def check_against_manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    found: Mapping[str, str] | None = None,
    height: int = BLOCK_LEVELS,
) -> DataFrame:
    """The manifest of ``docs``, and whether each row as found today still belongs to it.

    ``docs`` needs ``doc_id``, ``source`` and all ``fields``, which make up a
    row's digest.  ``found`` names, for fields that may have changed since the
    manifest was made, the columns that hold their present values.  A task
    holds blocks ``height`` levels high; that doesn't change the result.

    Returns one row per row of ``docs``: ``doc_id``; ``leaf``, ``subroot`` and
    ``root``, the recorded digests of the row, its source and the whole
    dataset; ``proof_sha256``, the digest of all siblings on the path from the
    leaf to the root; ``folded_root``, the root of the version with the present
    row in place of the recorded one; and ``verified``, whether the two roots
    are equal.

    Within a source, leaves are in order of doc_id, nulls first, and repeated
    doc_ids in order of their digests.  Rows with a null source form a source
    of their own, before all others.  Null fields differ from empty ones.
    """
    found = found or {}
    folder = new_run_folder(docs.sparkSession, "manifest")
    recorded, present = [docs[f] for f in fields], [docs[found.get(f, f)] for f in fields]
    unchanged = F.lit(True)
    for was, now in zip(recorded, present, strict=True):
        unchanged &= was.eqNullSafe(now)
    rows = write_table(
        docs.select(
            "doc_id",
            # One text for every source, null included, in the order of the sources.
            F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("-")).alias("tree"),
            row_digest(recorded).alias("digest"),
            F.when(~unchanged, row_digest(present)).alias("now"),
        ),
        f"{folder}/rows",
    )
    order = [F.col(c).asc_nulls_first() for c in ("tree", "doc_id", "digest", "now")]
    placed = ordered_positions(rows, order, f"{folder}/rows-in-order", "place")
    trees = write_table(placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size")), f"{folder}/trees")
    leaves = placed.join(trees, "tree").withColumn("position", F.col("place") - F.col("first"))
    tables = _grown(leaves, height, f"{folder}/sources")

    tops = ordered_positions(tables[-1].select(F.col("tree").alias("member"), "digest"), [F.col("member")], f"{folder}/sources-in-order")
    tops = tops.select("member", F.lit("").alias("tree"), (F.col("position") - 1).alias("position"), F.lit(tops.count()).cast("long").alias("size"), "digest")
    above = _grown(tops, height, f"{folder}/dataset")
    none = F.array().cast("array<string>")
    paths = above[-1].select("tree", "position", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(above[:-1]):
        paths = _paths(nodes, paths, height)
    paths = paths.join(tops.select("position", "member", "digest"), "position").select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("position"), "before", "after", F.col("digest").alias("subroot"), "root"
    )
    for nodes in reversed(tables[1:-1]):
        paths = _paths(nodes, paths, height)
    checked = _checked(leaves.select("tree", "position", "size", "digest", "now", "doc_id"), paths, height, rows.schema["doc_id"].dataType.simpleString())
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
