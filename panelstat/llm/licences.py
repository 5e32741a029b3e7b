"""Licence notices and identifier tags in documents.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's
words.  Where it finds an ``SPDX-License-Identifier`` tag, the expression after
it is parsed by the shunting-yard method and evaluated: ``or`` lets a reader
choose the freer licence, ``and`` binds them to both, and ``with`` adds an
exception that loosens a licence.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that name a licence wherever their words stand in a row.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Other phrases of licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}

#: How freely a text under each licence may be used, from 0 to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.95, "isc": 0.95, "bsd": 0.95, "apache": 0.9, "cc-by": 0.85,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "other": 0.1, "reserved": 0.0,
}
#: The label of identifiers that none of the others fits: a licence, but one to look up.
OTHER = "other"

_TAG = re.compile(rb"spdx-license-identifier[ \t]*:((?:(?!spdx-license-identifier)[^\r\n])*)")
_TOKEN = re.compile(r"[()]|[a-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}
_TAG_WORDS = "spdx license identifier"


def licence_of(identifier: str) -> str:
    """The label of an identifier such as ``gpl-2.0-or-later``: the longest label that it starts with, else ``other``."""
    names = [name for name in FREEDOM if identifier == name or identifier.startswith((f"{name}-", f"{name}+"))]
    return max(names, key=len, default=OTHER)


def leading_expression(line: str) -> str:
    """The longest whole expression that a lower-case line begins with, without what follows it.

    A tag may stand in a comment or before other text: ``mit -->`` gives ``mit``.
    """
    tokens: list[str] = []
    whole, depth, operand = 0, 0, False
    for found in _TOKEN.finditer(line):
        token = found[0].strip(".-")
        # After an operand comes an operator or a closing bracket, and nowhere else.
        if not token or operand != (token in _BINDS or token == ")") or (token == ")" and not depth):
            break
        depth += (token == "(") - (token == ")")
        operand = token not in _BINDS and token != "("
        tokens.append(token)
        if operand and not depth:
            whole = len(tokens)
    return " ".join(tokens[:whole])


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences in a lower-case expression and how free it leaves a reader; None if it is malformed."""
    output: list[str] = []
    waiting: list[str] = []
    for token in _TOKEN.findall(expression):
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                output.append(waiting.pop())
            waiting.append(token)
        else:
            output.append(token)
    output += reversed(waiting)
    values: list[tuple[set[str], float]] = []
    for token in output:
        if token == "(":
            return None
        if token not in _BINDS:
            label = licence_of(token)
            values.append(({label}, FREEDOM[label]))
            continue
        if len(values) < 2:
            return None
        (right, free), (left, freer) = values.pop(), values.pop()
        if token == "with":
            values.append((left, min(1.0, freer + 0.1)))
        else:
            values.append((left | right, max(free, freer) if token == "or" else min(free, freer)))
    return values[0] if len(values) == 1 else None


def _plain_words() -> bytes:
    """A table that lower-cases A-Z and turns every ASCII character outside words into a space."""
    table = bytearray(range(256))
    for code in range(0x80):
        lower = chr(code).lower()
        table[code] = ord(lower) if lower.isalnum() else 0x20
    return bytes(table)


_PLAIN = _plain_words()
_RESULT = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}


def licences(text: Column) -> Column:
    """What a text says about its licence, as a struct.

    Words are runs of letters, digits and non-ASCII characters, in lower case.

    * ``n_words``: words in the text; 0 for a null or empty text
    * ``n_base``, ``first_word``, ``last_word``: how many :data:`NAMES` it has,
      and the first word of the first and last of them (from 0, else null)
    * ``base_labels``: the licences so named, sorted, with commas between them
    * ``labels``: these and the ones of :data:`NOTICES` and of identifier tags
    * ``score``: how freely the text may be used, from 0 to 1.  All notices and
      tags bind together, so the strictest counts; 0 if there is none.
    """

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scan(texts: pa.Array) -> pa.Array:
        phrases = ahocorasick.Automaton()
        for phrase, label in (NOTICES | NAMES | {_TAG_WORDS: ""}).items():
            phrases.add_word(f" {phrase} ", (phrase, label))
        phrases.make_automaton()
        rows = []
        for value in texts.cast(pa.large_binary()):
            data = value.as_py() or b""
            words = data.translate(_PLAIN).split()
            plain = b" %s " % b" ".join(words)
            places: list[int] = []
            base: set[str] = set()
            labels: set[str] = set()
            freedom: list[float] = []
            tagged, at, before = False, 0, 0
            for end, (phrase, label) in phrases.iter(plain.decode("latin-1")):
                if phrase in NAMES:
                    start = end - len(phrase) - 1
                    before += plain.count(b" ", at, start) if start >= at else -plain.count(b" ", start, at)
                    at = start
                    places.append(before)
                    base.add(label)
                if label:
                    labels.add(label)
                    freedom.append(FREEDOM[label])
                else:
                    tagged = True
            for tag in _TAG.findall(data.lower()) if tagged else ():
                if found := evaluate(leading_expression(tag.decode("utf-8", "replace"))):
                    labels |= found[0]
                    freedom.append(found[1])
            rows.append(
                (
                    len(words),
                    len(places),
                    min(places, default=None),
                    max(places, default=None),
                    ",".join(sorted(base)),
                    ",".join(sorted(labels)),
                    min(freedom, default=0.0),
                )
            )
        columns = zip(*rows, strict=True) if rows else [[]] * len(_RESULT)
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, _RESULT.values(), strict=True)], list(_RESULT))

    return scan(text)
