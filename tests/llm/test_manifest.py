"""The digest tree of a dataset against one built row by row."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelstat.llm.manifest import check_against_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, now string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def path_of(levels, at):
    for level in levels[:-1]:
        first = at - at % 3
        yield level[first:at], level[at + 1 : first + 3]
        at //= 3


def expected_rows(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([leaf(r[:5]) for r in sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))]) for s in names}
    top = levels_of([trees[s][-1][0] for s in names])
    out = []
    for s in names:
        for at, row in enumerate(sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))):
            path = [*path_of(trees[s], at), *path_of(top, names.index(s))]
            node = leaf((*row[:4], row[5]))
            for before, after in path:
                node = digest(*before, node, *after)
            proof = digest(*[x for before, after in path for x in (*before, *after)])
            out.append((row[0], leaf(row[:5]), trees[s][-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return out


@pytest.mark.parametrize("height", [1, 2, 6])
def test_manifest_matches_a_tree_built_row_by_row(spark, height):
    """Low blocks make versions pass through several tables of nodes."""
    rng = random.Random(height)
    sizes = {None: 4, "": 1, "-": 2, "a": 28, "b": 9, "é": 10, "\U0001f600": 3, "￮": 1, "z": 81}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "one\ntwo", "é\n", "plain"]) if rng.random() < 0.5 else f"text {rng.random()}\n"
            now = text if text is None or rng.random() < 0.5 else text.replace("\n", "")
            rows.append((len(rows) * 7 % 1000, source, rng.choice([None, "en"]), rng.choice([None, 0, 12]), text, now))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit(1)).withColumn("root", F.lit("clash"))
    found = [tuple(r) for r in check_against_manifest(docs, found={"text": "now"}, height=height).collect()]
    assert sorted(found) == sorted(expected_rows(rows))
    assert {r[-1] for r in found} == {True, False}


def test_manifest_of_few_and_repeated_rows(spark):
    for rows in (
        [],
        [(5, "a", None, None, None, None)],
        [(None, None, "en", 1, "x\n", "x")] * 3 + [(None, None, "en", 1, "y", "y")] * 2,
        [(1, "a", "en", 1, "x" * 3_000_000, "x" * 3_000_000)] * 4,
    ):
        docs = spark.createDataFrame(rows, SCHEMA)
        found = [tuple(r) for r in check_against_manifest(docs, found={"text": "now"}).collect()]
        assert sorted(found, key=str) == sorted(expected_rows(rows), key=str)
