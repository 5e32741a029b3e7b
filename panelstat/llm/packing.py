"""Packing tokenized documents into training sequences, in order and with little padding.

Each task reads its documents as one stream of tokens and cuts it into
sequences of at most ``length``.  A cut may fall at the end of a document, at
the end of a sentence for a small penalty, or inside a very long sentence for a
larger one.  Dynamic programming picks the cuts with the least padding and
penalties in total.  The best previous cut of every position comes from a
monotone queue over the positions one sequence length back, so the cost is
linear in the number of possible cuts.
"""

from __future__ import annotations

import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SENTENCE_PENALTY = 8
BROKEN_SENTENCE_PENALTY = 48
#: Tokens between possible cuts inside a sentence that is longer than LONG_SENTENCE.
STEP = 32
LONG_SENTENCE = 64
#: Sequences' worth of tokens that are packed at a time; this bounds a task's memory.
WINDOW_SEQUENCES = 128
CACHED_WORDS = 1_000_000

_COLUMNS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
}


_LETTERS = np.zeros(256, dtype=bool)
_MARKS = np.zeros(256, dtype=bool)
for _code in range(0x21, 0x7F):
    _LETTERS[_code] = chr(_code).isalnum()
    _MARKS[_code] = not chr(_code).isalnum() and chr(_code) != "'"


def _words(text: str) -> list[str]:
    """The words of a text in lower case, with ASCII punctuation as words of its own.

    Apostrophes stay where they are, as ``'s`` and the like are tokens.
    """
    data = np.frombuffer(text.encode().lower(), dtype=np.uint8)
    letter, mark = _LETTERS[data], _MARKS[data]
    apart = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    spaced = np.full(len(data) + len(apart), 0x20, dtype=np.uint8)
    there = np.ones(len(spaced), dtype=bool)
    there[apart + np.arange(len(apart))] = False
    spaced[there] = data
    return spaced.tobytes().decode().replace("\n", " ").replace("\t", " ").split(" ")


#: Byte-level tokenizers write bytes that aren't printable in Latin-1 as the characters from 256 on.
_HIDDEN_BYTES = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
_BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(_HIDDEN_BYTES)}


class WordTokenizer(dict):
    """The token ids of words, each encoded once, as little-endian unsigned 32-bit numbers.

    For byte-level tokenizers that lower-case, drop white space and never join
    tokens across it or between letters and punctuation: the ids of a text are
    then those of its words in a row.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        sample = "Wörter, and more words."
        if self._ids(sample) != np.frombuffer(self.encode(sample), dtype="<u4").tolist():
            raise ValueError("this tokenizer's ids don't follow from single words in lower case")
        tokens = (self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size()))
        self.ends_sentence = np.array([t.removesuffix("</w>").endswith((".", "!", "?")) for t in tokens])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        lower = word if word.isascii() else word.lower()
        if lower.isalpha() and max(lower) < "\u0250":
            # Latin letters are one word to the model, which saves the steps before it.
            spelled = lower if lower.isascii() else lower.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = [token.id for token in self._model.tokenize(spelled)]
        else:
            ids = self._ids(word)
        self[word] = found = array("I", ids).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self._special):
            return array("I", self._ids(text)).tobytes()
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, _words(text)))


def choose_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """The cheapest cuts from ``places[0]`` to the last place, none more than ``length`` apart.

    The cost is ``length`` less the distance for every sequence, plus the
    penalty of the place where it ends.
    """
    cost, previous = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(places[0], 0)])
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0][1]] < here - length:
            queue.popleft()
        best, previous[j] = queue[0]
        cost[j] = best + length - here + penalties[j]
        key = cost[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = previous[j]
    return cuts[::-1]


def choose_last_cuts(penalties: list[int], length: int) -> list[int]:
    """The cheapest cuts of the rest of a stream, which is no longer than a sequence.

    ``penalties`` has one entry for every place from 0 to the end.  Sequences
    whose length is a power of two need no padding; others are filled up to
    ``length``.
    """
    cost, previous = [0] * len(penalties), [0] * len(penalties)
    for j in range(1, len(penalties)):
        options = [(cost[j - (1 << k)], j - (1 << k)) for k in range(j.bit_length())]
        best, previous[j] = min(*options, (length - j, 0))
        cost[j] = best + penalties[j]
    cuts, j = [], len(penalties) - 1
    while j:
        cuts.append(j)
        j = previous[j]
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray) -> tuple[list[int], list[int]]:
    """Where the stream may be cut, and the penalty of each place."""
    penalty = np.full(len(ids) + 1, -1, dtype=np.int64)
    penalty[1:][sentence_end[ids]] = SENTENCE_PENALTY
    penalty[ends] = 0
    penalty[0] = 0
    places = np.flatnonzero(penalty >= 0)
    for i in np.flatnonzero(np.diff(places) > LONG_SENTENCE):
        penalty[places[i] + STEP : places[i + 1] : STEP] = BROKEN_SENTENCE_PENALTY
    places = np.flatnonzero(penalty >= 0)
    return places.tolist(), penalty[places].tolist()


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer definition in JSON whose tokens
    never hold white space; it is read here and sent to the tasks.  Every
    document's ids are followed by ``end_id``; a null text counts as empty and
    is that one id.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (ids of the sequence before the piece).  Repeated rows and null
    doc_ids are packed like any other row.

    Documents keep the order in which the tasks read them, and nothing is
    shuffled.  The rest of a task's stream, shorter than a sequence, is cut
    into powers of two, which need no padding, at the ends of documents and
    sentences where that is possible.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(definition)
        sentence_end = words.ends_sentence
        closing = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        # Documents not packed yet: id, number of ids, ids packed before, the other ids as bytes.
        waiting: list[tuple[int | None, int, int, bytes]] = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting
            data = b"".join(w[3] for w in waiting)
            ids = np.frombuffer(data, dtype="<u4")
            ends = np.cumsum([len(w[3]) // 4 for w in waiting])
            places, penalties = _possible_cuts(ids, ends, sentence_end)
            cuts = choose_cuts(places, penalties, length)
            until = cuts.pop()
            if last:
                at = cuts[-1] if cuts else 0
                rest = [BROKEN_SENTENCE_PENALTY] * (until - at + 1)
                for place, penalty in zip(places, penalties, strict=True):
                    if place >= at:
                        rest[place - at] = penalty
                cuts += [at + cut for cut in choose_last_cuts(rest, length)]
            rows: list[tuple] = []
            doc, doc_start, begin = 0, 0, 0
            for cut in cuts:
                at = begin
                while at < cut:
                    doc_id, total, before, _ = waiting[doc]
                    until = min(cut, int(ends[doc]))
                    crc = zlib.crc32(data[4 * at : 4 * until])
                    rows.append((doc_id, before + at - doc_start, until - at, crc, total, sequence, at - begin))
                    at = until
                    if at == ends[doc]:
                        doc, doc_start = doc + 1, at
                begin = cut
                sequence += 1
            waiting = waiting[doc:]
            if waiting and begin > doc_start:
                doc_id, total, before, left = waiting[0]
                waiting[0] = (doc_id, total, before + begin - doc_start, left[4 * (begin - doc_start) :])
            columns = zip(*rows, strict=True) if rows else [[]] * len(_COLUMNS)
            return pa.record_batch({n: pa.array(x, t) for (n, t), x in zip(_COLUMNS.items(), columns, strict=True)})

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py() or "") + closing
                waiting.append((doc_id, len(ids) // 4, 0, ids))
                held += len(ids) // 4
                if held >= WINDOW_SEQUENCES * length:
                    yield packed(last=False)
                    held = sum(len(w[3]) // 4 for w in waiting)
        if waiting:
            yield packed(last=True)

    kinds = ", ".join(f"{name} long" for name in _COLUMNS)
    return docs.select("doc_id", "text").mapInArrow(pack_partition, kinds)
