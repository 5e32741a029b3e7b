"""Cutting spans of bytes out of documents, where a job has found them repeated elsewhere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """A 64-bit hash of a text.  With doc_id it tells rows apart where keys repeat or are null."""
    return F.xxhash64(text)


def without(text: Column, spans: Column) -> Column:
    """``text`` without the bytes in ``spans``, which are in order and don't overlap."""
    data = text.cast("binary")
    kept = F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["start"], F.array(F.octet_length(text))),
        lambda a, b: F.substring(data, a + 1, b - a).cast("string"),
    )
    return F.array_join(kept, "")
