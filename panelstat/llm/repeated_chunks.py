"""Runs of lines that many documents share, found through content-defined chunks.

From every line a chunk goes on until it has enough words and the hashes of its
first and last line agree on a boundary, by any of several rules.  What stands
around the chunk has no say, so shared lines are cut into the same chunks
wherever they stand, and with that many rules hardly any run is missed.  Chunks are compared by
a rolling hash over their lines' hashes, and removed from all places but the
first, once their bytes have been compared with those at the first place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelstat.llm.spans import text_key, without
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

#: Words that a chunk has at least, so that no closing brackets or headings go on their own.
MIN_WORDS = 15
#: Rules for boundaries, each with a bit of a line's hash for beginnings and one for ends.
RULES = 32
#: Lines that a chunk with enough words waits for its end before it ends in any case.
PATIENCE = 32

_PRIME = (1 << 61) - 1
_BASE = 0x1B873593CC9E2D51 % _PRIME


class _Lines:
    """The lines of a text that aren't blank, and the chunks they form."""

    def __init__(self, data: bytes) -> None:
        self.starts: list[int] = []
        self.lines: list[bytes] = []
        at = 0
        for line in data.splitlines(keepends=True):
            if not line.isspace():
                self.starts.append(at)
                # Without its line break, the last line of a text equals the same line inside another.
                self.lines.append(line.rstrip(b"\r\n"))
            at += len(line)
        self.starts.append(at)

    def content(self, first: int, last: int) -> bytes:
        """The bytes that make up a chunk; blank lines between its lines don't count."""
        return b"\n".join(self.lines[first : last + 1])

    def chunks(self) -> list[tuple[int, int, int]]:
        """Hash, first and last line of every chunk."""
        hashes = [xxh3_64_intdigest(line) for line in self.lines]
        words = [0, *accumulate(len(line.split()) for line in self.lines)]
        rolled = list(accumulate(hashes, lambda total, h: (total * _BASE + h) % _PRIME, initial=0))
        found = []
        for first, h in enumerate(hashes):
            last = enough = max(first + 1, bisect_left(words, words[first] + MIN_WORDS) - 1)
            while last < len(hashes) and last < enough + PATIENCE and not h & (hashes[last] >> RULES):
                last += 1
            if last < len(hashes):
                found.append(((rolled[last + 1] - rolled[first] * pow(_BASE, last + 1 - first, _PRIME)) % _PRIME, first, last))
        return found


def _each(texts: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in texts.cast(pa.large_binary()))


def chunk_hashes(text: Column) -> Column:
    """A struct of the distinct hashes of a text's ``chunks``, and whether one ``repeats`` within the text."""

    @F.arrow_udf("struct<chunks:array<long>,repeats:boolean>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for data in _each(texts):
            hashes = [h for h, _, _ in _Lines(data).chunks()]
            distinct = set(hashes)
            out.append({"chunks": list(distinct), "repeats": len(distinct) < len(hashes)})
        return pa.array(out, pa.struct([("chunks", pa.list_(pa.int64())), ("repeats", pa.bool_())]))

    return find(text)


def chunk_contents(text: Column, wanted: Column) -> Column:
    """Hash and bytes of those chunks of a text whose hashes are ``wanted``."""

    @F.arrow_udf("array<struct<chunk:long,content:binary>>")
    def fetch(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for data, hashes in zip(_each(texts), wanted.to_pylist(), strict=True):
            lines, places = _Lines(data), set(hashes)
            first = {h: (a, b) for h, a, b in reversed(lines.chunks()) if h in places}
            out.append([{"chunk": h, "content": lines.content(a, b)} for h, (a, b) in first.items()])
        return pa.array(out, pa.list_(pa.struct([("chunk", pa.int64()), ("content", pa.binary())])))

    return fetch(text, wanted)


def repeated_spans(text: Column, known: Column) -> Column:
    """Bytes from and to of the lines that go: chunks that equal one in ``known`` byte by byte, or an earlier one of the text."""

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def mark(texts: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for data, contents in zip(_each(texts), known.to_pylist(), strict=True):
            lines, spans = _Lines(data), []
            elsewhere = {c["chunk"]: c["content"] for c in contents or []}
            here: dict[int, tuple[int, int]] = {}
            for h, first, last in lines.chunks():
                a, b = here.setdefault(h, (first, last))
                again = first > b and lines.lines[first : last + 1] == lines.lines[a : b + 1]
                if again or h in elsewhere and elsewhere[h] == lines.content(first, last):
                    # Chunks come in the order of their first lines.
                    start, end = lines.starts[first], lines.starts[last + 1]
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": start, "end": end})
            out.append(spans or None)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return mark(text, known)


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def _known_contents(docs: DataFrame) -> DataFrame:
    """The documents to look at again, and the ``known`` chunks of each: those that an earlier document has, with their bytes there."""
    folder = new_run_folder(docs.sparkSession, "repeated-chunks")
    key = text_key(F.col("text")).alias("text_key")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    texts = write_table(docs.select("doc_id", key, chunk_hashes(F.col("text")).alias("c")).select("doc_id", "text_key", "c.*").where(F.size("chunks") > 0), f"{folder}/texts")
    chunks = texts.select("doc_id", "text_key", F.explode("chunks").alias("chunk"))
    shared = chunks.groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1").select("chunk")
    # A table of its own lets Spark split the joins where very many documents have one chunk.
    copies = write_table(chunks.join(shared, "chunk", "left_semi"), f"{folder}/copies")
    first = write_table(copies.groupBy("chunk").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("chunk", "first"), f"{folder}/first")

    wanted = first.groupBy("first.doc_id", "first.text_key").agg(F.collect_list("chunk").alias("chunks"))
    keyed = docs.select("doc_id", key, "text")
    one_each = keyed.join(wanted, _same(keyed, wanted)).select(F.inline(chunk_contents(keyed["text"], wanted["chunks"])))
    # Repeated rows of a document fetch the same bytes.
    contents = one_each.groupBy("chunk").agg(F.min("content").alias("content"))
    later = copies.join(first, "chunk").where(place != F.col("first")).select("doc_id", "text_key", "chunk")
    known = later.join(contents, "chunk").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("chunk", "content")).alias("known"))
    alone = texts.where("repeats").select("doc_id", "text_key").distinct()
    within = alone.join(known, _same(alone, known), "left_anti").withColumn("known", F.lit(None).cast(known.schema["known"].dataType))
    return known.unionByName(within)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without runs of two or more lines that an earlier place in the corpus already has.

    A run goes if it has ``MIN_WORDS`` words or more.  About one run of two
    lines in ten thousand isn't cut into a chunk of its own and stays.  Earlier means a smaller doc_id (nulls last), or further up in the
    same text.

    Returns the columns of ``docs``, with what is left in ``text``, and
    ``removed_spans`` (byte ranges of the original text; null if none).  A
    document of which nothing but white space is left goes: all its lines stand
    elsewhere.  Documents that were empty or null before stay.  Repeated rows
    of one document are treated alike, so none of them counts as a copy of
    another.
    """
    again = _known_contents(docs).toDF("_again_id", "_again_key", "_known")
    both = docs.join(again, docs["doc_id"].eqNullSafe(again["_again_id"]) & (text_key(docs["text"]) == again["_again_key"]), "left")
    looked_at = F.when(F.col("_again_key").isNotNull(), docs["text"])
    both = both.withColumn("_gone", repeated_spans(looked_at, F.col("_known")))
    text = F.when(F.col("_gone").isNull(), docs["text"]).otherwise(without(docs["text"], F.col("_gone")))
    left = both.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "removed_spans"], F.col("_gone").alias("removed_spans"))
    return left.where(F.col("removed_spans").isNull() | F.col("text").rlike(r"\S"))
