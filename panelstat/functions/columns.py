"""Scalar column helpers used by the profile and the reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(name: str | Column) -> Column:
    """A column by name; names with spaces, ``$`` or brackets are quoted."""
    if isinstance(name, Column):
        return name
    return F.col(f"`{name}`") if any(ch in name for ch in " $()[].") else F.col(name)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that it neither passes comparisons nor survives ``coalesce``."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def zero_if_null(c: str | Column) -> Column:
    """NULL becomes 0."""
    return F.coalesce(col_of(c), F.lit(0.0))


def row_total(columns: Sequence[str | Column]) -> Column:
    """Sum of the columns left to right; NULL if any of them is NULL."""
    return reduce(lambda a, b: a + b, [col_of(c) for c in columns])


def positive_flag(c: str | Column) -> Column:
    """1 when the value is above 0, else 0 (NULL counts as not positive)."""
    return F.when(col_of(c) > 0, F.lit(1)).otherwise(F.lit(0))


def combination_label(mask: Column, width: int, prefix: str = "Set") -> Column:
    """Label a bitmask of events, e.g. mask 0b1010 -> 'Set2 and Set4' (events numbered from 1)."""
    parts = [
        F.when(mask.bitwiseAND(1 << i) != 0, F.lit(f"{prefix}{i + 1}")) for i in range(width)
    ]
    return F.concat_ws(" and ", *parts)


def format_decimal(c: Column, digits: int) -> Column:
    """Shortest decimal text of ``c`` rounded half away from zero to ``digits`` places.

    0.125 -> '0.13', 0.5 -> '0.5', 1.0 -> '1'.
    """
    rounded = F.round(c.try_cast("decimal(38,18)"), digits).cast(f"decimal(38,{digits})")
    text = rounded.cast("string")
    if digits > 0:
        text = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(text)


def format_probability(c: Column, digits: int = 2, percent: bool = False) -> Column:
    """Text of a probability: two decimals, or a percentage with four decimals and ' %'."""
    if percent:
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
            F.concat(format_decimal(c * F.lit(100.0), digits), F.lit(" %"))
        )
    return format_decimal(c, digits)


def clamp(c: Column, lo: float, hi: float) -> Column:
    """``c`` limited to [lo, hi]; NULL stays NULL (``least``/``greatest`` alone would skip it)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.lit(hi), F.greatest(F.lit(lo), c)))
