"""Quality model and rules, licences, archives, sharding and packing."""

import gzip
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelstat.llm.licences import evaluate, leading_expression, licences
from panelstat.llm.packing import choose_cuts, choose_last_cuts, pack
from panelstat.llm.quality_model import features, fit
from panelstat.llm.quality_rules import RULES, apply_rules, rule_order
from panelstat.llm.sharding import assign_shards, lookup_table
from panelstat.llm.text_arrays import slices
from panelstat.llm.web_archive import read_archive, with_revisits, write_archive
from panelstat.session import new_run_folder

ODD_TEXTS = ["", None, " \n\t ", "a a a a", "x y\x0bz\nx y z\n\nx y z\n q", "a b c d a b c", "#|é é é", "word " * 3000, "a b c a b c a b c d"]


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def test_features_of_a_large_batch_take_little_memory():
    texts = pa.array([" ".join(f"w{i * k % 997}" for i in range(400)) for k in range(2000)])
    tracemalloc.start()
    for _, _, data, at in slices(texts):
        features(data, at)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6


def test_quality_model_on_held_out_labels(spark, documents, sf001):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf001}/labels.parquet").selectExpr("doc_id", "quality as label")
    model = fit(documents, labels.where(~held_out))
    scored = documents.join(labels.where(held_out), "doc_id").select("label", model.score(F.col("text")).alias("score")).collect()
    right = sum((r.score >= 0.3) == (r.label == 1) for r in scored)
    assert len(scored) > 50 and right / len(scored) > 0.97


def test_quality_model_without_both_classes(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    for rows, share in (([], 0.5), ([(0, 1), (3, 1), (None, 0), (4, None)], 0.75)):
        model = fit(docs, spark.createDataFrame(rows, "doc_id long, label int"))
        assert [r[0] for r in docs.select(model.score(F.col("text"))).collect()] == pytest.approx([share] * len(ODD_TEXTS))


def test_rule_measures_match_plain_python(spark, documents):
    odd = spark.createDataFrame([(-k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(odd).withColumn("n_words", F.lit("clash"))
    for r in apply_rules(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_rule_order_puts_idle_rules_last(spark, documents):
    sample = documents.limit(50).cache()
    rules = {"never": "text = 'none'", "always": "true"}
    sample.count()
    assert rule_order(sample, rules) == ["always", "never"]
    assert set(rule_order(apply_rules(documents.limit(50)), RULES)) == set(RULES)


def test_rules_are_ordered_by_cost_not_only_by_rejections(spark, documents):
    sample = documents.select("text").limit(200).cache()
    rules = {"slow": "length(sha2(repeat(text, 20), 512)) > 0", "quick": "length(text) % 2 = 0"}
    assert sample.where(rules["quick"]).count() < sample.count()
    assert rule_order(sample, rules) == ["quick", "slow"]


def test_licences(spark):
    texts = {
        "Released under the MIT License. MIT, license!": ("mit", "mit", 2, 3, 5),
        "GNU General Public License, version 3": ("gpl", "gpl", 1, 1, 1),
        "permit license": ("", "", 0, None, None),
        "# SPDX-License-Identifier: (GPL-2.0-only OR MIT) AND CC0-1.0\nmore": ("", "cc0,gpl,mit", 0, None, None),
        "apache-license é mit\nlicense": ("apache,mit", "apache,mit", 2, 0, 3),
        "": ("", "", 0, None, None),
        None: ("", "", 0, None, None),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licences(F.col("text")).alias("x")).collect()
    for r in rows:
        assert (r.x.base_labels, r.x.labels, r.x.n_base, r.x.first_word, r.x.last_word) == texts[r.text]
        assert r.x.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
        assert 0 <= r.x.score <= 1


def test_licence_expressions():
    assert evaluate("mit or gpl-3.0-only and cc0-1.0") == ({"mit", "gpl", "cc0"}, 0.95)
    assert evaluate("(mit or gpl-3.0-only) and gpl-2.0-only with classpath-exception-2.0")[1] == pytest.approx(0.5)
    assert evaluate("cc-by-nc-4.0") == ({"cc-by-nc"}, 0.2)
    assert evaluate("artistic-2.0 and mit with some-exception") == ({"other", "mit"}, 0.1)
    assert [evaluate(x) for x in ("", "mit or", "(mit", "mit)", "and")] == [None] * 5


def test_licence_tags_with_other_text_on_their_line(spark):
    # These notices and the name in them are made up for the test.
    tag = "SPDX-License-Identifier:"
    texts = {
        f"<!-- {tag} MIT -->": ("mit", 0.95),
        f"{tag} MIT Copyright 2020 A. Nobody": ("mit", 0.95),
        f"{tag} MIT.": ("mit", 0.95),
        f"({tag} (GPL-2.0-only OR MIT) AND ISC) and more": ("gpl,isc,mit", 0.95),
        f"/* {tag} GPL-2.0+ */ {tag} MIT": ("gpl,mit", 0.4),
        f"{tag} -->": ("", 0.0),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licences(F.col("text")).alias("x")).collect()
    assert {r.text: (r.x.labels, r.x.score) for r in rows} == texts
    assert [leading_expression(x) for x in ("mit or -->", "mit (see below)", "(mit", "or mit")] == ["mit", "mit", "", ""]


def test_archive_round_trip(spark):
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 100, "y" * 100
    pages = [(1, "http://a/1", "short"), (2, "http://a/2", "short"), (5, "http://a/5", long), (3, "http://a/\n3", long), (4, None, other)]
    pages += [(7, "u", long), (7, "u", long), (8, "", None), (9, "u", ""), (None, "u", long), (3, "http://a/\n3", long)]
    folder = new_run_folder(spark, "archive-test")
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    archive = write_archive(with_revisits(table), folder)
    got = read_archive(spark, folder, archive).collect()
    first = {long: 3}
    expected = []
    for page, _, html in pages:
        data = (html or "").encode()
        original = first.get(html) if page is not None and page != first.get(html) else None
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if original else "response", original, None if original else html or ""))
    order = lambda x: (x[0] or 0, str(x))
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in got], key=order) == sorted(expected, key=order)


def plain_records(folder):
    """Headers and block of every record, found by the stated lengths alone."""
    for path in Path(folder).glob("*.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            version, *lines = head.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            size = int(headers["Content-Length"])
            assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
            yield headers, data[:size]
            data = data[size + 4 :]


def test_archives_can_be_walked_by_record_lengths(spark):
    html = ["é\r\n\r\n" * 50, "é\r\n\r\n" * 50, "short", None, "\r\n"]
    table = spark.createDataFrame([(k, f"http://a/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_run_folder(spark, "archive-test")
    archive = write_archive(with_revisits(table), folder, records_per_file=2)
    records = list(plain_records(folder.removeprefix("file:")))
    (info,) = [h for h, _ in records if h["WARC-Type"] == "warcinfo"]
    pages = {int(h["Page-ID"]): (h, block) for h, block in records if h is not info}
    assert len(records) == 6 and info["WARC-Record-ID"] == f"<urn:uuid:{archive}>"
    assert {h["WARC-Warcinfo-ID"] for h, _ in pages.values()} == {info["WARC-Record-ID"]}
    assert len({h["WARC-Record-ID"] for h, _ in records}) == 6
    assert pages[1][0]["WARC-Type"] == "revisit" and pages[1][0]["WARC-Refers-To"] == pages[0][0]["WARC-Record-ID"]
    for k, (headers, block) in pages.items():
        head, payload = block.split(b"\r\n\r\n", 1)
        assert head.startswith(b"HTTP/1.1 200 OK\r\n") and payload == (b"" if k == 1 else (html[k] or "").encode())
    none = new_run_folder(spark, "archive-test")
    assert read_archive(spark, none, write_archive(with_revisits(table.limit(0)), none)).collect() == []


def test_shards_share_slots_evenly_and_move_little(spark):
    shards = [f"s{k}" for k in range(20)]
    table = lookup_table(shards, 10_007)
    assert set(Counter(table).values()) <= {500, 501}
    smaller = lookup_table(shards[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, smaller, strict=True) if a != 19)
    assert moved < 0.05 * len(table)
    docs = spark.createDataFrame([(k, "t", "x") for k in range(2000)] + [(None, f"text {k}", "x") for k in range(500)] + [(5, "u", "x")], "doc_id long, text string, shard string")
    got = assign_shards(docs, shards, slots=10_007).collect()
    assert len(got) == 2501 and all(r.shard == shards[table[r.slot]] for r in got)
    assert len({r.shard for r in got if r.doc_id == 5}) == 1 and len({r.shard for r in got if r.doc_id is None}) == 20
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            lookup_table(wrong)
    with pytest.raises(ValueError):
        lookup_table(["a"], 10)


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(30):
        places = sorted(rng.sample(range(1, 30), 8))
        places, penalties = [0, *places], [0] + [rng.randrange(6) for _ in places]
        cost = lambda cuts, p=dict(zip(places, penalties, strict=True)): sum(12 - (b - a) + p[b] for a, b in pairwise([0, *cuts]))
        options = [[p for p, use in zip(places[1:-1], flags, strict=True) if use] + [places[-1]] for flags in product([0, 1], repeat=len(places) - 2)]
        fitting = [cuts for cuts in options if all(b - a <= 12 for a, b in pairwise([0, *cuts]))]
        if fitting:
            assert cost(choose_cuts(places, penalties, 12)) == min(map(cost, fitting))


def test_last_cuts_fall_between_documents():
    assert choose_last_cuts([48] * 16 + [0] + [48] * 31 + [0], 4096) == [16, 48]
    assert choose_last_cuts([48] * 4095 + [0], 4096) == [4095]  # one token of padding instead of 12 pieces
    assert choose_last_cuts([0, 0], 4096) == [1]


def test_packing_keeps_every_token_once(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "It's ΣΑΣ <|endoftext|> x|y | İstanbul áb 12.5% don't!'re   !!?"]
    odd = spark.createDataFrame([(-k - 1, t) for k, t in enumerate(texts)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(odd)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted(pieces[doc.doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    padding = total = 0
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
        total += at
        padding += 4096 - at if at & (at - 1) else 0
    assert padding < 0.02 * total
