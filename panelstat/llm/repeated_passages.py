"""Passages of consecutive sentences that occur more than once in a corpus.

From every sentence a run goes on, and to every sentence a run leads, until it
has enough words to be a passage.  The runs' hashes are joined over the whole
corpus, and a sentence is removed if any repeated run covers it that isn't the
first of its kind.  A passage may also begin or end inside a sentence, for
instance at an edited word; windows of words, placed by the words alone, find
these in the same way.

Few runs repeat, so few are shuffled.  A text is first known by its seeds, runs
of words with small hashes, of which any passage holds one.  Only texts that
share a seed with another one have their runs hashed and joined, and only the
runs around such seeds.  What repeats within a single text is found there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.llm.spans import text_key, without
from panelstat.llm.text_arrays import WORD_BYTES, lower_ascii, mix, runs, slices, span_hashes, window_hashes
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

#: Words between the windows around one seed.
STEP = 5
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_SPACES = np.isin(np.arange(256), [ord(c) for c in " \t\r\n"])


class _Words:
    """The words of several texts in a row, with the hash of every run of ``width`` of them."""

    def __init__(self, data: np.ndarray, at: np.ndarray, min_words: int) -> None:
        self.data, self.at, self.min_words = data, at, min_words
        self.starts, self.ends = runs(WORD_BYTES[data], at)
        self.row = np.searchsorted(at, self.starts, side="right") - 1
        self.words = span_hashes(lower_ascii(data), self.starts, self.ends)
        self.width = max(1, min_words // 2)
        self.hashes = window_hashes(self.words, self.width)
        across = self.row[: len(self.hashes)] != self.row[self.width - 1 :]
        self.hashes[across] = np.iinfo(np.uint64).max

    def seeds(self) -> np.ndarray:
        """The words with the smallest hash in each passage of the least length; equal passages have equal seeds."""
        begin = np.flatnonzero(self.row[: max(0, len(self.row) - self.min_words + 1)] == self.row[self.min_words - 1 :])
        if not len(begin):
            return begin
        within = np.lib.stride_tricks.sliding_window_view(self.hashes, self.min_words - self.width + 1)
        return np.unique(begin + within[begin].argmin(axis=1))

    def _openings(self) -> np.ndarray:
        """The words that begin a sentence: the first after an end mark, and the first of a text."""
        mark = self.data == 0x0A
        mark[:-1] |= _STOPS[self.data[:-1]] & _SPACES[self.data[1:]]
        part = np.concatenate(([0], np.cumsum(mark)))[self.starts]
        return np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (self.row[1:] != self.row[:-1])))[: len(part)])

    def _sentence_runs(self, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end word of the shortest runs of sentences with enough words, onward and back from each."""
        closes = np.append(opens[1:], len(self.starts))[: len(opens)]
        ahead = np.searchsorted(closes, opens + self.min_words)
        back = np.searchsorted(opens, closes - self.min_words, side="right") - 1
        here = np.arange(len(opens))
        pairs = np.concatenate((np.stack((here, ahead))[:, ahead < len(opens)], np.stack((back, here))[:, back >= 0]), axis=1)
        of = self.row[opens]
        pairs = pairs[:, of[pairs[0]] == of[pairs[1]]]
        a, b = np.divmod(np.unique(pairs[0] * len(opens) + pairs[1]), len(opens))
        return opens[a], closes[b]

    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First and end word of windows around seeds; ``STEP`` - 1 more words than a window has always hold one."""
        a = (self.seeds()[:, None] - np.arange(0, self.min_words - self.width + 1, STEP)).ravel()
        a = np.unique(a[(a >= 0) & (a + self.min_words <= len(self.starts))])
        a = a[self.row[a] == self.row[a + self.min_words - 1]]
        return a, a + self.min_words

    def passages(self) -> dict[str, np.ndarray]:
        """All runs and windows: text, hash of the words, smallest seed, and bytes from and to, in the order of the texts.

        Where a window begins or ends with a few words of a sentence, its bytes
        leave them to that sentence.
        """
        opens = self._openings()
        parts = [self._sentence_runs(opens), self._windows()]
        a, b = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(a, kind="stable")
        a, b, whole = a[order], b[order], order < len(parts[0][0])
        seed = np.minimum.reduceat(np.append(self.hashes, np.uint64(0)), np.stack((a, b - self.width + 1), axis=1).ravel())[::2] if len(a) else a.astype(np.uint64)
        found = {"row": self.row[a], "hash": span_hashes(self.words, a, b), "seed": seed}
        few, edges = self.min_words // 4, np.append(opens, len(self.starts))
        after, before = edges[np.searchsorted(edges, a)], edges[np.searchsorted(edges, b, side="right") - 1]
        a = np.where(~whole & (after - a <= few), after, a)
        b = np.where(~whole & (b - before <= few), before, b)
        # The end mark and the space after it go with the sentence.
        until = np.minimum(np.append(self.starts[1:], len(self.data))[b - 1], self.at[found["row"] + 1])
        base = self.at[found["row"]]
        return found | {"start": self.starts[a] - base, "end": until - base}


def _lists(row: np.ndarray, n: int, items: pa.Array) -> pa.ListArray:
    """A list of items for each of ``n`` texts; ``row`` tells the text of each and ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32)), items)


def _items(lists: pa.Array, first: int, end: int) -> tuple[np.ndarray, pa.Array]:
    """The items of some of the lists, and the list of each; a null list has none."""
    part = lists.slice(first, end - first)
    return np.repeat(np.arange(end - first), pc.fill_null(pc.list_value_length(part), 0).to_numpy()), part.flatten()


def _in_text(row: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """One hash of a text's number and some hashes."""
    out = mix(row.astype(np.uint64))
    for h in hashes:
        out = mix(out ^ h)
    return out


def text_seeds(text: Column, min_words: int) -> Column:
    """A struct of a text's distinct ``seeds``, none if it has fewer than ``min_words`` words, and whether one ``repeats``."""

    @F.arrow_udf("struct<seeds:array<long>,repeats:boolean>")
    def pick(texts: pa.Array) -> pa.Array:
        rows, hashes, repeats = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)], np.zeros(len(texts), dtype=bool)
        for first, _, data, at in slices(texts):
            words = _Words(data, at, min_words)
            seeds = words.seeds()
            row, seed = words.row[seeds], words.hashes[seeds]
            order = np.lexsort((seed, row))
            row, seed = row[order], seed[order]
            again = np.concatenate(([False], (row[1:] == row[:-1]) & (seed[1:] == seed[:-1])))[: len(row)]
            repeats[first + row[again]] = True
            rows.append(first + row[~again])
            hashes.append(seed[~again])
        seeds = _lists(np.concatenate(rows), len(texts), pa.array(np.concatenate(hashes).view(np.int64)))
        return pa.StructArray.from_arrays([seeds, pa.array(repeats)], ["seeds", "repeats"])

    return pick(text)


def passages_with(text: Column, seeds: Column, min_words: int) -> Column:
    """Hash and smallest seed of each passage of a text, as far as the latter is among ``seeds``.

    Equal hashes of different words are told apart by the seed, so that 128
    bits have to agree.
    """

    @F.arrow_udf("array<struct<hash:long,seed:long>>")
    def find(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        rows, keys = [np.zeros(0, dtype=np.int64)], [np.zeros((0, 2), dtype=np.uint64)]
        for first, end, data, at in slices(texts):
            p = _Words(data, at, min_words).passages()
            of, wanted = _items(seeds, first, end)
            near = np.isin(_in_text(p["row"], p["seed"]), _in_text(of, wanted.to_numpy().view(np.uint64)))
            order = np.flatnonzero(near)[np.unique(_in_text(p["row"], p["hash"], p["seed"])[near], return_index=True)[1]]
            order.sort()
            rows.append(first + p["row"][order])
            keys.append(np.stack((p["hash"], p["seed"]), axis=1)[order])
        both = np.concatenate(keys).view(np.int64)
        return _lists(np.concatenate(rows), len(texts), pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["hash", "seed"]))

    return find(text, seeds)


def removed_passages(text: Column, repeated: Column, everything: Column, min_words: int) -> Column:
    """What goes from a text: ``spans`` of bytes, and whether a passage repeats ``within`` it.

    ``repeated`` are the passages that an earlier text has; with ``everything``
    all go.  Of those that repeat within the text, the first stays, and with it
    what overlaps it.
    """

    @F.arrow_udf("struct<spans:array<struct<start:int,end:int>>,within:boolean>")
    def mark(texts: pa.Array, repeated: pa.Array, everything: pa.Array) -> pa.Array:
        rows, spans, within = [np.zeros(0, dtype=np.int64)], [np.zeros((0, 2), dtype=np.int32)], np.zeros(len(texts), dtype=bool)
        all_of = pc.fill_null(everything, False).to_numpy(zero_copy_only=False)
        for first, end, data, at in slices(texts):
            p = _Words(data, at, min_words).passages()
            row, start, until = p["row"], p["start"], p["end"]
            key = _in_text(row, p["hash"], p["seed"])
            _, one, group = np.unique(key, return_index=True, return_inverse=True)
            later = start >= until[one][group]
            of, gone = _items(repeated, first, end)
            known = _in_text(of, *(gone.field(k).to_numpy().view(np.uint64) for k in (0, 1)))
            within[first + row[later]] = True
            some = np.flatnonzero(later | all_of[first + row] | np.isin(key, known))
            # Spans that touch or overlap become one; those of different texts are kept apart by an offset.
            offset = row[some] * (len(data) + 2)
            order = np.argsort(start[some] + offset, kind="stable")
            a, b = (start[some] + offset)[order], np.maximum.accumulate((until[some] + offset)[order])
            opens = np.flatnonzero(np.concatenate(([True], a[1:] > b[:-1]))[: len(a)])
            row = a[opens] // (len(data) + 2)
            b = b[np.append(opens[1:], len(a))[: len(opens)] - 1]
            rows.append(first + row)
            spans.append(np.stack((a[opens], b), axis=1) - (row * (len(data) + 2))[:, None])
        ends = np.concatenate(spans).astype(np.int32)
        items = pa.StructArray.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["start", "end"])
        return pa.StructArray.from_arrays([_lists(np.concatenate(rows), len(texts), items), pa.array(within)], ["spans", "within"])

    return mark(text, repeated, everything)


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def _repeated_elsewhere(docs: DataFrame, min_words: int) -> DataFrame:
    """The documents to look at again: ``doc_id``, ``text_key``, the ``passages`` that earlier ones have,
    those documents' ids in ``firsts``, and whether ``everything`` goes."""
    folder = new_run_folder(docs.sparkSession, "repeated-passages")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    seeded = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.md5("text").alias("copy"), text_seeds(F.col("text"), min_words).alias("s"))
    texts = write_table(seeded.select("doc_id", "text_key", "copy", "s.*").where(F.size("seeds") > 0), f"{folder}/texts")

    first = texts.groupBy("copy").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("copy", "first")
    copies = texts.select("doc_id", "text_key", "copy").join(first, "copy").where(place != F.col("first"))
    copies = write_table(copies.select("doc_id", "text_key", F.col("first.doc_id").alias("first_id")).distinct(), f"{folder}/copies")

    seeds = texts.select("doc_id", "text_key", F.explode("seeds").alias("seed"))
    shared = seeds.groupBy("seed").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a != b").select("seed")
    held = seeds.join(shared, "seed", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("seed").alias("seeds"))
    held = held.join(copies, _same(held, copies), "left_anti")
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    near = keyed.join(held, _same(keyed, held)).select(keyed["doc_id"], keyed["text_key"], F.inline(passages_with(keyed["text"], held["seeds"], min_words)))
    # A table of its own lets Spark split the join where very many documents have one passage.
    passages = write_table(near, f"{folder}/passages")
    first = passages.groupBy("hash", "seed").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("hash", "seed", "first")
    later = passages.join(first, ["hash", "seed"]).where(place != F.col("first"))

    none = F.lit(None).cast("array<struct<hash:long,seed:long>>")
    found = (
        later.groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("hash", "seed")).alias("passages"), F.collect_set("first.doc_id").alias("firsts"))
        .withColumn("everything", F.lit(False))
        .unionByName(copies.select("doc_id", "text_key", none.alias("passages"), F.array("first_id").alias("firsts"), F.lit(True).alias("everything")))
        .unionByName(texts.where("repeats").select("doc_id", "text_key", none.alias("passages"), F.array().cast(f"array<{docs.schema['doc_id'].dataType.simpleString()}>").alias("firsts"), F.lit(False).alias("everything")))
    )
    return found.groupBy("doc_id", "text_key").agg(
        F.first("passages", ignorenulls=True).alias("passages"), F.flatten(F.collect_set("firsts")).alias("firsts"), F.bool_or("everything").alias("everything")
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 45) -> DataFrame:
    """``docs`` without passages of ``min_words`` or more words that occur earlier in the corpus.

    Passages of whole sentences go from ``min_words`` words on, and all others
    at the latest from ``min_words + STEP - 1`` on.  A few words at their ends
    stay if they belong to a sentence that is shared only in part.  Spacing,
    punctuation and the case of A-Z don't matter.

    Returns all rows and columns of ``docs``, ``removed_spans`` (byte ranges of
    the original text) and ``first_doc_ids`` (the documents that keep the
    passages: those with the smallest doc_id, nulls last), both null if nothing
    went.  Null, empty and short texts stay as they are.  Repeated rows of one
    document are treated alike.  Columns of ``docs`` with the names of these
    two are replaced.
    """
    again = _repeated_elsewhere(docs, min_words).withColumnsRenamed({"doc_id": "_again_id", "text_key": "_again_key", "passages": "_passages", "firsts": "_firsts", "everything": "_everything"})
    same = docs["doc_id"].eqNullSafe(again["_again_id"]) & (text_key(docs["text"]) == again["_again_key"])
    both = docs.join(again, same, "left")
    looked_at = F.when(F.col("_again_key").isNotNull(), docs["text"])
    both = both.withColumn("_gone", removed_passages(looked_at, F.col("_passages"), F.col("_everything"), min_words))
    spans = F.when(F.size("_gone.spans") > 0, F.col("_gone.spans"))
    own = F.when(F.col("_gone.within"), F.array_union("_firsts", F.array(docs["doc_id"]))).otherwise(F.col("_firsts"))
    text = F.when(spans.isNull(), docs["text"]).otherwise(without(docs["text"], spans))
    kept = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c not in ("removed_spans", "first_doc_ids")]
    return both.select(*kept, spans.alias("removed_spans"), F.when(spans.isNotNull(), F.sort_array(own)).alias("first_doc_ids"))
