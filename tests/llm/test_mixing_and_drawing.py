"""Mixing sources to weights, and drawing documents that read like a target text."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstat.llm import importance
from panelstat.llm.importance import crc_shift, draw_like_target
from panelstat.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string"


def fair_targets(sizes, weights, max_repeats):
    """Share out all words by weight; as long as a source exceeds its cap, fix it there and share the rest again."""
    left, free, targets = float(sum(sizes.values())), set(sizes), {}
    while free:
        shares = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if shares[s] > max_repeats * sizes[s]}
        if not over:
            return targets | shares
        for s in over:
            targets[s] = max_repeats * sizes[s]
            left -= targets[s]
        free -= over
    return targets


def mixed(spark, rows, weights, **options):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("clash")).withColumn("bucket", F.lit(None).cast("int"))
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    return mix_sources(docs, table, **options).collect()


def test_mix_comes_as_near_as_half_a_document(spark):
    rng = random.Random(5)
    sources = [None, "", "a", "b", "é", "tiny", "silent"]
    rows = [(k, rng.choice(sources[:5]), "w " * rng.choice([0, 1, 5, 40, 300])) for k in range(1500)]
    rows += [(2000, "tiny", "one two"), (2001, "silent", None), (2002, "silent", " \n "), (None, "a", "x y"), (None, None, None)]
    weights = {s: 1 + k % 3 for k, s in enumerate(sources)}
    sizes, largest = Counter(), defaultdict(int)
    for _, source, text in rows:
        n = len((text or "").split())
        sizes[source] += n
        largest[source] = max(largest[source], n)
    found = mixed(spark, rows, weights)
    targets = fair_targets({s: sizes[s] for s in sources}, weights, 3)
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.copies <= 3 or r.size == 0
        taken[r.source] += r.size * r.copies
    assert len(found) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in sources)
    assert targets["tiny"] == 6 == taken["tiny"]


def test_mix_is_nested_and_repeatable(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice("ab"), "w " * rng.randrange(60)) for k in range(800)]
    once = {r.doc_id: r.copies for r in mixed(spark, rows, {"a": 1, "b": 1})}
    rng.shuffle(rows)
    assert once == {r.doc_id: r.copies for r in mixed(spark, rows, {"a": 1, "b": 1})}
    more = {r.doc_id: r.copies for r in mixed(spark, rows, {"a": 3, "b": 1}) if r.source == "a"}
    assert all(more[k] >= once[k] for k in more) and sum(more.values()) > sum(once[k] for k in more)


def test_mix_of_repeated_rows_unlisted_sources_and_nothing(spark):
    found = mixed(spark, [(1, "a", "w w w")] * 4 + [(2, "a", "w")] * 2 + [(3, "other", "w w")], {"a": 1})
    assert len({(r.doc_id, r.copies) for r in found}) == 3
    assert [(r.target, r.copies) for r in found if r.source == "other"] == [(0.0, 0)]
    assert mixed(spark, [], {"a": 1}) == []


def runs_of(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return words, [b" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_draw_matches_plain_hashing(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = ["", None, " \t", "É é\x85ß naïve  CAFÉ", "word", "The cat", "the the the the", "x" * 3000 + " y", "last words " * 40, "\xa0  ", "a-b_c3"]
    docs = docs.union(spark.createDataFrame([(-k, t) for k, t in enumerate(odd, 1)], "doc_id long, text string")).withColumn("weight", F.lit("clash"))
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("text").union(spark.createDataFrame([(None,), ("Cafés",)], "text string"))
    corpus, wanted = (Counter(zlib.crc32(x) % 10000 for r in t.collect() for x in runs_of(r.text)[1]) for t in (docs, target))
    n, m = (float(sum(c.values())) for c in (corpus, wanted))
    gain = [math.floor(1000 * math.log((wanted[b] + 1.0) * (n + 10000) / ((corpus[b] + 1.0) * (m + 10000)))) for b in range(10000)]
    expected, able = {}, []
    for r in docs.collect():
        words, runs = runs_of(r.text)
        weight = sum(gain[zlib.crc32(x) % 10000] for x in runs)
        u = (int(sha256(f"42:{r.doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        score = weight + math.floor(-1000 * math.log(-math.log(u)))
        expected[r.doc_id] = (len(runs), weight, score)
        if len(words) >= 20:
            able.append((-score, r.doc_id))
    ranks = {d: k for k, (_, d) in enumerate(sorted(able)[: 5 * len(able) // 100], 1)}
    found = draw_like_target(docs, target).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in found} == expected
    assert {r.doc_id: r["rank"] for r in found if r["rank"]} == ranks and ranks


def test_long_texts_are_scanned_in_parts(monkeypatch):
    monkeypatch.setattr(importance, "SCAN_BYTES", 50)
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab c-É") for _ in range(n)) for n in (0, 700, 1, 49, 50, 51, 0, 300)] + ["y" * 200, " " * 200, ""]
    ends = np.cumsum([0] + [len(t.encode()) for t in texts])
    n_words, found, rows = importance.run_buckets(np.frombuffer("".join(texts).encode(), dtype=np.uint8), ends, 10000)
    assert n_words.tolist() == [len(runs_of(t)[0]) for t in texts]
    expected = Counter((k, zlib.crc32(x) % 10000) for k, t in enumerate(texts) for x in runs_of(t)[1])
    assert Counter(zip(np.concatenate(rows).tolist(), np.concatenate(found).tolist(), strict=True)) == expected


def test_draw_from_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c " * 9), (None, None)] + [(7, "a b c " * 9)] * 3, "doc_id long, text string")
    none = docs.where("false")
    found = draw_like_target(docs, none, percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 5
    assert draw_like_target(none, docs).collect() == []


def test_crc_shift_appends_bytes():
    for length in (1, 2, 3, 17, 1000):
        head, tail = b"some words", bytes(range(256)) * 4
        table, crc = crc_shift(length), np.array([zlib.crc32(head)], dtype=np.uint32)
        moved = table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]
        assert moved[0] ^ zlib.crc32(tail[:length]) == zlib.crc32(head + tail[:length])
