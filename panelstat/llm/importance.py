"""Drawing the documents that read most like a target text, by importance weights.

Runs of one to three words are hashed into buckets, counted over the corpus and
over the target, and a document's weight says how much likelier its runs are in
the target.  Noise of a fixed distribution on top turns the highest sums into a
random draw by these weights.

The bucket of a run is the CRC of its words with single spaces between them.
An Aho-Corasick automaton holds the distinct words of a stretch of text, each
between delimiters, with their CRC and length.  One scan gives these payloads
in the order of the text, and since CRCs are linear, those of neighbouring
words make up the CRC of every run without looking at its letters again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.llm.text_arrays import WORD_BYTES, slices
from panelstat.operators.cohorts import ordered_positions
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

BUCKETS = 10_000
#: Words of the longest runs.
LONGEST_RUN = 3
#: Bytes that one scan covers, and so the words that one automaton holds.
SCAN_BYTES = 1 << 22

#: What a byte of text is in the scanned text: itself, lower-cased, or a delimiter.
_SCANNED = bytes(b if WORD_BYTES[b] else 0x20 for b in range(256)).lower()


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][(crc >> 8) & 0xFF] ^ table[2][(crc >> 16) & 0xFF] ^ table[3][crc >> 24]


@lru_cache(maxsize=4096)
def crc_shift(length: int) -> np.ndarray:
    """What each byte of a CRC adds to the CRC of the same text with ``length`` bytes after it."""
    if length == 1:
        after = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], dtype=np.uint32)
        values = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
        return (values >> 8) ^ after[values & 0xFF]
    half = crc_shift(length // 2)
    whole = _apply(half, half)
    return _apply(crc_shift(1), whole) if length % 2 else whole


def _words(scanned: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word in order: where its last delimiter stands, its CRC, that with a space before it, and its length with the space."""
    distinct = list(set(scanned.split()))
    if not distinct:
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint32), none.astype(np.uint32), none
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k, word in enumerate(distinct):
        automaton.add_word(f" {word.decode('latin-1')} ", k)
    automaton.make_automaton()
    hits = np.fromiter(chain.from_iterable(automaton.iter(scanned.decode("latin-1"))), dtype=np.int64).reshape(-1, 2)
    crc = np.array([zlib.crc32(w) for w in distinct], dtype=np.uint32)
    spaced = np.array([zlib.crc32(w, zlib.crc32(b" ")) for w in distinct], dtype=np.uint32)
    length = np.array([len(w) + 1 for w in distinct])
    return hits[:, 0], crc[hits[:, 1]], spaced[hits[:, 1]], length[hits[:, 1]]


def _scans(scanned: bytes) -> Iterator[tuple[int, bytes]]:
    """Parts of a text and where they begin; each begins and ends with a delimiter."""
    first = 0
    while first < len(scanned) - 1:
        last = scanned.find(b" ", first + SCAN_BYTES)
        last = len(scanned) - 1 if last < 0 else last
        yield first, scanned[first : last + 1]
        first = last


def run_buckets(data: np.ndarray, at: np.ndarray, buckets: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words of each text, and for runs of one word, two and so on their buckets and texts."""
    # A delimiter before each text keeps it apart from the one before.
    scanned = np.insert(data, at[:-1], 0x20).tobytes().translate(_SCANNED) + b" "
    starts = at[:-1] + np.arange(len(at) - 1)
    parts = [(end + first, *more) for first, part in _scans(scanned) for end, *more in [_words(part)]]
    ends, crc, spaced, length = (np.concatenate(x) for x in zip(*parts, strict=True))
    # The last word of a text ends where the next begins.
    row = np.searchsorted(starts, ends - 1, side="right") - 1
    lengths, kind = np.unique(length, return_inverse=True)
    shifts = np.stack([crc_shift(int(n)) for n in lengths]) if len(lengths) else np.zeros((1, 4, 256), dtype=np.uint32)
    found, rows = [crc % buckets], [row]
    for width in range(2, LONGEST_RUN + 1):
        k, crc = kind[width - 1 :], crc[: max(0, len(row) - width + 1)]
        crc = shifts[k, 0, crc & 0xFF] ^ shifts[k, 1, (crc >> 8) & 0xFF] ^ shifts[k, 2, (crc >> 16) & 0xFF] ^ shifts[k, 3, crc >> 24]
        crc ^= spaced[width - 1 :]
        within = row[: len(crc)] == row[width - 1 :]
        found.append(crc[within] % buckets)
        rows.append(row[: len(crc)][within])
    return np.bincount(row, minlength=len(at) - 1), found, rows


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many runs of words in the column ``text`` each bucket holds; null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, data, at in slices(batch.column(0)):
                _, found, _ = run_buckets(data, at, buckets)
                total += np.bincount(np.concatenate(found), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(some), "n": pa.array(total[some])})

    counts = [0] * buckets
    # One row per bucket, a number that is fixed in advance.
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down; one run is added to every bucket."""
    n, all_corpus, all_target = len(corpus), float(sum(corpus)), float(sum(target))
    return [
        math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n)))) for s, t in zip(corpus, target, strict=True)
    ]


def weigh(text: Column, gains: list[int]) -> Column:
    """Words, runs and sum of gains of a text: a struct ``n_words``, ``n_features``, ``weight``."""
    gain = np.array(gains, dtype=np.int64)

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def total(texts: pa.Array) -> pa.Array:
        columns = np.zeros((3, len(texts)), dtype=np.int64)
        for first, end, data, at in slices(texts):
            n_words, found, rows = run_buckets(data, at, len(gain))
            row = np.concatenate(rows)
            columns[0, first:end] = n_words
            columns[1, first:end] = np.bincount(row, minlength=end - first)
            # Sums of whole numbers stay exact in doubles up to 2**53.
            columns[2, first:end] = np.bincount(row, weights=gain[np.concatenate(found)], minlength=end - first)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return total(text)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, those like ``target`` with the highest chance.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_features`` (runs of one to
    three words), ``weight``, ``score`` (weight and noise) and ``rank``, 1 for
    the highest score drawn, null if not drawn.

    The noise depends on ``seed`` and doc_id alone, so the same rows give the
    same draw.  Equal scores go to the smaller doc_id, and a null doc_id comes
    last and has the noise of an empty one.  Null, empty and wordless texts
    have no runs and weigh 0.  Repeated rows are drawn one by one.  With an
    empty target no run counts as likelier for its meaning, only for being rare.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    folder = new_run_folder(docs.sparkSession, "importance")
    weighed = docs.select("doc_id", weigh(F.col("text"), gains).alias("w")).select("doc_id", "w.*")
    scored = write_table(weighed.withColumn("score", F.col("weight") + noise), f"{folder}/scores")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    placed = ordered_positions(scored, [able.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], f"{folder}/ranks", "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(able & (F.col("place") <= drawn), F.col("place")).alias("rank"))
