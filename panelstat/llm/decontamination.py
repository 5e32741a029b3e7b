"""Benchmark items that stand in training documents, word for word or with a few edits.

By the q-gram lemma, a passage within ``k`` edits of an item with ``m``
characters shares at least ``m - q + 1 - k * q`` of its ``q``-grams with it,
and all of them lie within ``k`` diagonals of each other (position in the
document less position in the item).  So the q-grams of a document that the
benchmark also has are counted in overlapping bands of diagonals, and only
bands with enough of them go on to a banded alignment, which gives the number
of edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.llm.text_arrays import WORD_BYTES, lower_ascii, slices, text_bytes, window_hashes
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARACTERS = 8_000_000
Q = 10
#: Shorter q-grams tell apart most of what shares only a long phrase with an item.
SHORT_Q = 7
_FILTER_BITS = 22
#: Matches of q-grams that are looked at together, which bounds a task's memory.
PART_MATCHES = 1_000_000

_LEAKS = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def _characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters in lower case (A-Z only), with one space for anything between words: codes, text offsets, byte positions."""
    word = WORD_BYTES[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[at] = True
    kept = word | np.concatenate(([False], word[:-1])) & ~first[:-1]
    place = np.flatnonzero(kept)
    clean = np.where(word[place], lower_ascii(data[place]), 0x20).astype(np.uint8)
    place = place[(clean & 0xC0) != 0x80]
    codes = np.frombuffer(clean.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    return codes, np.searchsorted(place, at), place


class _Index:
    """The q-grams of some benchmark items, and where each stands."""

    def __init__(self, ids: list[int | None], texts: list[str], max_edits: float) -> None:
        codes, at, _ = _characters(*text_bytes(pa.array(texts, pa.string())))
        self.ids = ids
        self.items = [codes[a:b - 1] if b > a and codes[b - 1] == 0x20 else codes[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        size = np.array([len(item) for item in self.items])
        # Short items allow fewer edits, so that a q-gram at least must be shared.
        self.edits = np.maximum(0, np.minimum((size * max_edits).astype(np.int64), (size - Q) // Q))
        self.needed = size - Q + 1 - self.edits * Q
        self.short = [window_hashes(item.astype(np.uint64), SHORT_Q) for item in self.items]
        grams = [window_hashes(item.astype(np.uint64), Q) for item in self.items]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        gram = np.concatenate(grams)
        order = np.argsort(gram, kind="stable")
        self.grams, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order], place[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def may_stand_in(self, i: int, grams: np.ndarray) -> bool:
        """Whether a text with these (sorted) short q-grams has as many of an item's as its edits leave."""
        own = self.short[i]
        there = grams[np.minimum(np.searchsorted(grams, own), len(grams) - 1)] == own if len(grams) else own[:0]
        return int(there.sum()) >= len(own) - int(self.edits[i]) * SHORT_Q

    def shared(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The q-grams of the characters that an item has too: position, item, position in the item.

        A phrase that many items have can stand in a text many times, so they
        come in parts of about ``PART_MATCHES``.  Parts overlap by more than the
        longest item: each place where an item may stand is whole in one of them.
        """
        grams = window_hashes(codes.astype(np.uint64), Q)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
        i = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[i] == grams[at]
        at, i = at[same], i[same]
        first, count, owner, place = self.first, self.count, self.owner, self.place
        if count[i].sum() > PART_MATCHES:
            # Most items that share a common phrase with the texts can't stand in any of them.
            there = _short_grams(codes)
            kept = np.array([self.may_stand_in(k, there) for k in range(len(self.items))])[owner]
            count = np.add.reduceat(kept.astype(np.int64), first)
            first, owner, place = np.cumsum(count) - count, owner[kept], place[kept]
        matches = np.concatenate(([0], np.cumsum(count[i])))
        reach = max(map(len, self.items)) + 4 * int(self.edits.max()) + Q
        begin = 0
        while begin < len(at):
            end = max(int(np.searchsorted(matches, matches[begin] + PART_MATCHES)), int(np.searchsorted(at, at[begin] + 2 * reach)))
            part, n = i[begin:end], count[i[begin:end]]
            entry = np.repeat(first[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            yield np.repeat(at[begin:end], n), owner[entry], place[entry]
            begin = int(np.searchsorted(at, at[end] - reach)) if end < len(at) else end


def align(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and where the part ends.

    Only positions on the ``width`` diagonals from ``low`` on are tried.
    """
    far = len(item) + len(text) + 1
    steps = np.arange(width)
    padded = np.full(len(item) + width, np.iinfo(np.uint32).max, dtype=np.uint32)
    begin, end = max(0, low), min(len(text), low + len(padded))
    padded[begin - low : end - low] = text[begin:end]
    # A column is a number of characters read; it must lie inside the text.
    cost = np.where((low + steps >= 0) & (low + steps <= len(text)), 0, far)
    for i, code in enumerate(item):
        replaced = cost + (padded[i : i + width] != code)
        replaced[:-1] = np.minimum(replaced[:-1], cost[1:] + 1)
        read = low + i + 1 + steps
        replaced[(read < 0) | (read > len(text))] = far
        cost = np.minimum.accumulate(replaced - steps) + steps
    last = int(np.argmin(cost))
    return int(cost[last]), low + len(item) + last


def _short_grams(codes: np.ndarray) -> np.ndarray:
    return np.unique(window_hashes(codes.astype(np.uint64), SHORT_Q))


def _leaks(index: _Index, codes: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Text, item, first and end character, and edits of every leak in a slice of texts."""
    longest = max(map(len, index.items))
    origin = len(codes) + longest
    # Bands are as many as the widths of those of items without edits.
    bands = 2 * origin + 2
    candidates: dict[tuple[int, int, int], int] = {}
    for place, item, inside in index.shared(codes):
        row = np.searchsorted(at, place, side="right") - 1
        whole = place + Q <= at[row + 1]
        place, item, inside, row = place[whole], item[whole], inside[whole], row[whole]
        band = (place - inside - at[row] + origin) // (2 * index.edits[item] + 1)
        # Each q-gram counts for its own band and the one before it, which overlaps it.
        key = np.concatenate((band, band - 1)) + bands * np.tile(item + len(index.items) * row, 2)
        kinds, which, hits = np.unique(key, return_inverse=True, return_counts=True)
        needed = index.needed[kinds // bands % len(index.items)]
        # A q-gram of the item that occurs twice in a band counts once.
        some = np.flatnonzero((hits >= needed)[which])
        pairs = np.unique(which[some] * longest + np.tile(inside, 2)[some])
        hits = np.bincount(pairs // longest, minlength=len(kinds))
        for k in np.flatnonzero(hits >= needed):
            rest, b = divmod(int(kinds[k]), bands)
            r, i = divmod(rest, len(index.items))
            candidates[r, i, b] = max(candidates.get((r, i, b), 0), int(hits[k]))
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    grams: dict[int, np.ndarray] = {}
    for r, i, _ in candidates:
        if r not in grams:
            grams[r] = _short_grams(codes[at[r] : at[r + 1]])
    possible = {(r, i) for r, i in {c[:2] for c in candidates} if index.may_stand_in(i, grams[r])}
    for r, i, b in sorted((c for c in candidates if c[:2] in possible), key=lambda c: (-candidates[c], c)):
        edits, step = int(index.edits[i]), 2 * int(index.edits[i]) + 1
        low = b * step - origin
        known = found.setdefault((r, i), [])
        if any(low - step <= start < low + 3 * step for start, _, _ in known):
            continue
        text, wanted = codes[at[r] : at[r + 1]], index.items[i]
        begin = max(0, low - edits)
        if not index.may_stand_in(i, _short_grams(text[begin : max(begin, low + 2 * step + edits + len(wanted))])):
            continue
        # A passage may leave the band on either side by as many diagonals as it has edits.
        cost, end = align(wanted, text, low - edits, 2 * step + 2 * edits)
        if cost <= edits:
            # The same alignment from the end backwards finds where the passage starts.
            _, back = align(wanted[::-1], text[:end][::-1], -edits, 2 * edits + 1)
            known.append((max(0, end - back), end, cost))
    return [(r, i, a, b, cost) for (r, i), spans in found.items() for a, b, cost in sorted(spans)]


def leaks_of(text: Column, ids: list[int | None], items: list[str], max_edits: float) -> Column:
    """The benchmark items in a text: item_id, first byte and end byte, and edits of each."""
    index = _Index(ids, items, max_edits)
    struct = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])

    @F.arrow_udf(_LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, _, data, offsets in slices(texts):
            if not len(data):
                continue
            codes, at, place = _characters(data, offsets)
            place = np.append(place, len(data))
            for r, i, a, b, edits in _leaks(index, codes, at):
                start, end = (int(place[at[r] + x] - offsets[r]) for x in (a, b))
                out[first + r].append({"item_id": index.ids[i], "start": start, "end": min(end, int(offsets[r + 1] - offsets[r])), "edits": edits})
        return pa.array(out, pa.list_(struct))

    return search(text)


def _blocks(benchmark: DataFrame, min_characters: int, size: int) -> list[tuple[list[int | None], list[str]]]:
    """The usable items in blocks of about ``size`` characters, each small enough to send to every task."""
    usable = benchmark.select("item_id", "text").where(F.length(F.regexp_replace("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")) >= min_characters).distinct()
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // size)
    for k in range(n):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        if rows:
            yield [r.item_id for r in rows], [r.text for r in rows]


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.06, min_characters: int = 40, block: int = BLOCK_CHARACTERS
) -> DataFrame:
    """One row per benchmark item found in a document: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Case, punctuation and spacing are ignored; of the rest, up to
    ``max_edits`` of an item's characters may be inserted, deleted or replaced.
    ``start`` and ``end`` are byte positions in the document's text.

    Items under ``min_characters`` are too short to tell a leak from chance and
    are left out, as are null ones.  A benchmark larger than ``block``
    characters is searched for in several passes, so tasks hold one block at a
    time.  Null and empty texts have no leaks; repeated rows have theirs each.
    """
    folder = new_run_folder(docs.sparkSession, "benchmark-leaks")
    found = docs.select("doc_id").limit(0).selectExpr("doc_id", "0L item_id", "0 start", "0 end", "0 edits")
    for k, (ids, items) in enumerate(_blocks(benchmark, min_characters, block)):
        # Written one by one, so that no job or plan holds more than one block.
        found = found.union(write_table(docs.select("doc_id", F.inline(leaks_of(F.col("text"), ids, items, max_edits))), f"{folder}/block-{k}"))
    return found


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.06, min_characters: int = 40, block: int = BLOCK_CHARACTERS
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, by the rules of :func:`benchmark_leaks`."""
    folder = new_run_folder(docs.sparkSession, "decontamination")
    for k, (ids, items) in enumerate(_blocks(benchmark, min_characters, block)):
        if k:
            docs = write_table(docs, f"{folder}/pass-{k}")
        docs = docs.where(F.size(leaks_of(docs["text"], ids, items, max_edits)) == 0)
    return docs
