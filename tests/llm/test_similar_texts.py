"""Near duplicates, repeated passages and lines, and benchmark leaks against plain Python versions."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelstat.llm import decontamination
from panelstat.llm.decontamination import benchmark_leaks, without_leaks
from panelstat.llm.graph import connected_components
from panelstat.llm.near_duplicates import _compare, keep_one_of_each, near_duplicates
from panelstat.llm.queries import documents_without_repeats
from panelstat.llm.repeated_chunks import remove_repeated_chunks
from panelstat.llm.repeated_passages import remove_repeated_passages
from panelstat.llm.text_arrays import text_bytes

DOCS = "doc_id long, text string, lang string, text_id string, class_id int, removed_spans int"
_WORDS = [a + b for a in "ba ce di fo gu".split() for b in ["n", "rta", "lé", "st", "moo", "xi", "que"]]


def prose(rng, words):
    """Made-up sentences of about ten words."""
    out = [rng.choice(_WORDS) for _ in range(words)]
    for k in range(0, words, 10):
        out[k] = out[k].capitalize()
        out[k - 1] += "."
    return " ".join(out)


def table(spark, rows):
    """Documents with extra columns that are named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "x", 1, 2) for i, t in rows], DOCS)


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def named(doc_id):
    return -1 if doc_id is None else doc_id


def brute_force_classes(rows):
    sets = [shingles(t) for _, t in rows]
    root, links = list(range(len(rows))), Counter()
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and both / len(sets[a] | sets[b]) >= 0.8:
                links[a] += 1
                links[b] += 1
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    names = defaultdict(list)
    for k, r in enumerate(root):
        names[r].append(rows[k][0])
    return sorted((named(rows[k][0]), min((x for x in names[r] if x is not None), default=-1), links[k]) for k, r in enumerate(root))


@pytest.fixture(scope="module")
def similar_rows():
    rng = random.Random(5)
    rows = [(k, prose(rng, 40 + 10 * k)) for k in range(12)]
    base = prose(rng, 200).split()
    for k in range(40):  # a group in which some pairs are similar enough and others aren't
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
        rows.append((100 + k, " ".join(words)))
    rows += [(7, rows[7][1]), (200, rows[3][1].upper()), (201, ""), (202, None), (203, "..."), (None, rows[4][1])]
    return [*rows, (204, "two words"), (205, "Two, words!"), (206, ""), (207, "word " * 5000)]


def test_near_duplicates_match_all_pairs(spark, similar_rows):
    got = near_duplicates(table(spark, similar_rows)).collect()
    assert sorted((named(r.doc_id), named(r.class_id), r.n_links) for r in got) == brute_force_classes(similar_rows)


def test_large_groups_are_compared_in_blocks(spark, similar_rows, monkeypatch):
    monkeypatch.setattr("panelstat.llm.near_duplicates.BLOCK_TEXTS", 9)
    got = near_duplicates(table(spark, similar_rows)).collect()
    assert sorted((named(r.doc_id), named(r.class_id), r.n_links) for r in got) == brute_force_classes(similar_rows)


def test_comparing_a_block_needs_little_more_than_its_similarities():
    n = 1500
    shingles, owner = np.tile(np.arange(20, dtype=np.uint64), n), np.repeat(np.arange(n), 20)
    tracemalloc.start()
    similar = _compare(shingles, owner, n, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (similar == 1 - np.eye(n)).all()
    assert peak < 3 * similar.nbytes


def test_one_document_of_each_class_stays(spark, similar_rows):
    docs = table(spark, similar_rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    classes = {c for i, c, n in brute_force_classes(similar_rows) if n}
    alone = [i for i, _, n in brute_force_classes(similar_rows) if not n]
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*classes, *alone])


def test_components_of_paths_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (60, 50), (60, 40), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted([(k, 1) for k in range(1, 31)] + [(k, 40) for k in (40, 50, 60)])


def test_links_below_the_longest_prefix_are_found(spark):
    """Pairs of texts with a similarity of about 0.59, of which long prefixes find none."""
    rng = random.Random(14)
    rows = []
    for k in range(0, 24, 2):
        words = prose(rng, 100).split()
        rows += [(k, " ".join(words)), (k + 1, " ".join(words[:74] + prose(rng, 26).split()))]
    with pytest.raises(ValueError, match="trees"):
        near_duplicates(table(spark, rows), threshold=0.5, trees=2)
    found = near_duplicates(table(spark, rows), threshold=0.5, trees=12, levels=8).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {k: (k - k % 2, 1) for k in range(24)}


def test_repeated_passages_go_from_all_but_the_first(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    loud = re.sub("[a-z]", lambda m: m[0].upper(), passage)
    own = [prose(rng, 70) for _ in range(4)]
    short = prose(rng, 20)
    rows = [
        (1, f"{own[0]} {short}"),
        (2, f"{own[1]}\n{passage}\n{own[2]}"),
        (3, f"{own[3]}\n{loud} {short}"),
        (4, passage),
        (4, passage),
        (None, f"{passage} End."),
        (5, None),
        (6, ""),
    ]
    got = remove_repeated_passages(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted(
        [(1, rows[0][1]), (2, rows[1][1]), (3, f"{own[3]}\n{short}"), (4, ""), (4, ""), (0, "End."), (5, ""), (6, "")]
    )
    assert {(r.doc_id, tuple(r.first_doc_ids)) for r in got if r.removed_spans} == {(3, (2,)), (4, (2,)), (None, (2,))}


def test_passages_query_returns_every_document(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = documents_without_repeats(spark, sf0001).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    assert all((r.removed_spans is None) == (r.first_doc_ids is None) == (r.text == texts[r.doc_id]) for r in got)


def test_passages_that_begin_or_end_inside_a_sentence_go(spark):
    rng = random.Random(9)
    rows = []
    for k in range(0, 120, 2):
        # Half of them in sentences of 10 words, half without any end mark.
        shared = [w if k % 4 else w.strip(".") for w in prose(rng, 60).split()][k % 10 :][:50]
        for doc in (k, k + 1):
            before, after = (" ".join(f"own{doc}x{rng.randrange(10**6)}" for _ in range(30)) for _ in range(2))
            rows.append((doc, f"{before} {' '.join(shared)} {after}"))
    rows.append((500, "word " * 400))
    got = {r.doc_id: r.text for r in remove_repeated_passages(table(spark, rows)).collect()}
    for doc, text in rows[:-1]:
        own = [w for w in got[doc].split() if w.startswith("own")]
        assert own == [w for w in text.split() if w.startswith("own")]
        left = len(got[doc].split()) - len(own)
        assert left <= 30 if doc % 2 else left == 50
    assert 45 <= len(got[500].split()) < 100


def word_runs(text, n):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.lower())
    return [tuple(words[k : k + n]) for k in range(len(words) - n + 1)]


def test_no_long_run_is_left_twice_and_nothing_else_goes(spark, sf0001):
    """Against all runs of words: what goes is in a run that another place has, and no run of 50 is left in two texts."""
    rng = random.Random(11)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    blocks = [prose(rng, rng.randrange(48, 90)) for _ in range(12)]
    for k in range(60):
        texts[1000 + k] = " ".join(x for _ in range(3) for x in (prose(rng, rng.randrange(25)), rng.choice(blocks)))
    texts[2000] = " ".join(f"w{k}" for k in range(300_000)) + " " + blocks[0]
    got = {r.doc_id: r for r in remove_repeated_passages(table(spark, list(texts.items()))).collect()}
    assert set(got) == set(texts)
    seen, places = {}, Counter(x for t in texts.values() for x in word_runs(t, 45))
    for doc, r in got.items():
        for x in set(word_runs(r.text, 50)):
            assert seen.setdefault(x, doc) == doc or len(set(x)) < 5, (doc, seen[x])
        covered = set()
        for k, x in enumerate(word_runs(texts[doc], 45)):
            if places[x] > 1:
                covered.update(range(k, k + 45))
        data = texts[doc].encode()
        at = [m.end() for m in re.finditer(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", data)]
        for a, b in r.removed_spans or []:
            assert all(k in covered for k, end in enumerate(at) if a < end <= b), doc


def test_repeated_lines_go_wherever_they_stand(spark):
    rng = random.Random(4)
    lines = [prose(rng, 8) for _ in range(60)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["An own line.", *lines, "Another one."])), (3, lines[0]), (4, "\n".join(lines)), (5, None), (6, "")]
    got = {r.doc_id: r for r in remove_repeated_chunks(table(spark, rows)).collect()}
    assert set(got) == {1, 2, 3, 5, 6}  # nothing is left of the full copy
    assert got[1].text == rows[0][1] and got[3].text == lines[0] and got[5].text is None
    left = got[2].text.split("\n")
    assert "An own line." in left and "Another one." in left and len(left) < 30
    assert [x for x in rows[1][1].split("\n") if x in set(left)] == [x for x in left if x]


def test_every_shared_run_of_two_lines_goes(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for k in range(0, 80, 2):
        own, run = [prose(rng, 12) for _ in range(4)], [prose(rng, 12) for _ in range(2)]
        rows.append((k, "\n".join([own[0], *run, own[1]])))
        # At the end of a text, the last line has no line break.
        later = [own[2], *run, own[3]] if k % 4 else [own[2], own[3], *run]
        rows.append((k + 1, "\r\n".join(later) if k % 3 else "\n\n".join(later)))
        expected |= {k: rows[-2][1].split("\n"), k + 1: own[2:]}
    got = remove_repeated_chunks(table(spark, rows)).collect()
    assert {r.doc_id: [x for x in r.text.splitlines() if x] for r in got} == expected


def test_lines_go_only_in_runs_of_enough_words(spark):
    """Against all runs of lines, in made-up code and prose with repeated lines."""
    rng = random.Random(12)
    lines = ["  }", "}", "", "return x;", "# part", *[prose(rng, n) for n in (3, 5, 8, 8, 12, 20, 40)]]
    blocks = [[rng.choice(lines) for _ in range(rng.randrange(2, 12))] for _ in range(15)]
    rows = [(k, "\n".join(x for _ in range(3) for x in [f"own line {k} {rng.random()}", *rng.choice(blocks)])) for k in range(80)]
    rows += [(100, "int a(int b) {\n  if (b) {\n    b++;\n  }\n}"), (101, "int c(int d) {\n  for (;;) {\n    d--;\n  }\n}"), (102, "x\n" * 200_000)]
    solid = {k: [x for x in t.split("\n") if x] for k, t in rows[:-1]}
    places = Counter(tuple(x[a:b]) for x in solid.values() for a in range(len(x)) for b in range(a + 2, len(x) + 1))
    got = {r.doc_id: r for r in remove_repeated_chunks(table(spark, rows)).collect()}
    assert got[100].text == rows[80][1] and got[101].text == rows[81][1] and len(got[102].text) < 100
    for doc, before in solid.items():
        left = Counter(x for x in got[doc].text.split("\n") if x)
        runs = [(a, b) for a in range(len(before)) for b in range(a + 2, len(before) + 1) if places[tuple(before[a:b])] > 1 and len(" ".join(before[a:b]).split()) >= 15]
        covered = Counter(before[k] for k in {k for a, b in runs for k in range(a, b)})
        assert not (Counter(before) - left) - covered
    kept = Counter(tuple(x[a : a + 2]) for x in ([x for x in r.text.split("\n") if x] for d, r in got.items() if d < 100) for a in range(len(x) - 1))
    assert all(n == 1 for run, n in kept.items() if len(" ".join(run).split()) >= 30)


def test_leaks_are_found_with_their_edits(spark):
    rng = random.Random(2)
    items = [(k, prose(rng, 30)) for k in range(20)] + [(90, "short"), (91, None), (None, prose(rng, 30))]
    own = [prose(rng, 80) for _ in range(30)]
    rows = [(k, f"{own[k]} {items[k][1]} {own[k]}") for k in range(10)]
    edited = items[10][1].replace("a", "", 2).replace("o", "oo", 2)
    rows += [(10, f"é {edited}"), (11, own[11]), (12, None), (13, ""), (14, f"{items[1][1]}, {re.sub('[a-z]', lambda m: m[0].upper(), items[22][1])}"), (15, "short")]
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    for block in (8_000_000, 1500):
        got = benchmark_leaks(docs, benchmark, block=block).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(k, k) for k in range(11)} | {(14, 1), (14, None)}
        text = dict(rows)
        for r in got:
            found = text[r.doc_id].encode()[r.start : r.end].decode()
            if r.doc_id < 10:
                assert r.edits == 0 and found.rstrip(". ") == items[r.item_id][1].rstrip(".")
        clean = without_leaks(docs, benchmark, block=block)
        assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {11, 12, 13, 15}


def fewest_edits(item, text):
    """Edits between an item and the part of a text most like it, by the full table of distances."""
    row = np.zeros(len(text) + 1, dtype=int)
    steps, codes = np.arange(len(text) + 1), np.array([ord(c) for c in text])
    for i, c in enumerate(item, 1):
        row = np.concatenate(([i], np.minimum(row[1:] + 1, row[:-1] + (codes != ord(c)))))
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


@pytest.mark.parametrize("part", [400, 1_000_000])
def test_leaks_equal_full_alignment(monkeypatch, part):
    """Items and texts share phrases, and each item stands in some text with more and more edits."""
    monkeypatch.setattr(decontamination, "PART_MATCHES", part)
    rng = random.Random(13)
    opening = "which of these statements about it is true "
    items = [opening + " ".join(rng.choice(_WORDS) for _ in range(rng.randrange(8, 30))) for _ in range(25)]
    texts = [opening * 40]
    for item in items:
        for edits in (0, 1, 3, 6, 9, 14):
            broken = list(item)
            for _ in range(edits):
                broken[rng.randrange(len(broken))] = rng.choice(["", "q", "qq"])
            texts.append(" ".join([rng.choice(_WORDS), "".join(broken), opening, rng.choice(_WORDS)]))
    index = decontamination._Index(list(range(25)), items, 0.06)
    data, at = text_bytes(pa.array(texts))
    codes, ends, _ = decontamination._characters(data, at)
    got = {(r, i): cost for r, i, _, _, cost in decontamination._leaks(index, codes, ends)}
    plain = ["".join(map(chr, codes[a:b])) for a, b in zip(ends, ends[1:])]
    expected = {(r, i): fewest_edits(item, t) for r, t in enumerate(plain) for i, item in enumerate(items)}
    assert got == {k: v for k, v in expected.items() if v <= index.edits[k[1]]} and len(got) > 60


def test_empty_tables(spark):
    empty, benchmark = table(spark, []), spark.createDataFrame([(1, "x" * 100)], "item_id long, text string")
    assert near_duplicates(empty).count() == keep_one_of_each(empty).count() == 0
    assert remove_repeated_passages(empty).count() == remove_repeated_chunks(empty).count() == 0
    assert benchmark_leaks(empty, benchmark).count() == without_leaks(empty, benchmark).count() == 0
    some = table(spark, [(1, "text")])
    assert benchmark_leaks(some, benchmark.limit(0)).count() == 0
    assert without_leaks(some, benchmark.limit(0)).select(F.count("*")).first()[0] == 1
