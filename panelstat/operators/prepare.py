"""From the raw yearly panel to the per-entity profile.

The profile is one row per (entity id, code) group with the mean of each
measure, the mean row total and a flag, inner-joined to the entity attributes.
Filters run before the aggregate so Spark pushes them into the Parquet scan;
the aggregate is partial on the map side, so a group holding a large share of
the rows costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.functions.columns import col_of, nan_to_null, positive_flag, row_total, zero_if_null
from panelstat.sources.schemas import RENEWABLE_MEASURES

DEFAULT_EXCLUSIONS: Mapping[str, Sequence[object]] = {"country_id": (224,), "iso_code": ("VIR",)}
PROFILE_KEYS = ("country_id", "iso_code")


def select_columns(df: DataFrame, columns: Sequence[str], aliases: Sequence[str] | None = None) -> DataFrame:
    """Keep (and optionally rename) columns; names with spaces or symbols are quoted."""
    aliases = aliases or columns
    return df.select(*[col_of(c).alias(a) for c, a in zip(columns, aliases)])


def period_condition(period: str, start: int | None = 2000, end: int | None = None) -> Column:
    """``start <= period`` (and ``period <= end``); false for a NULL period."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(period) >= start)
    if end is not None:
        cond = cond & (F.col(period) <= end)
    return cond


def filter_period(df: DataFrame, period: str, start: int | None = 2000, end: int | None = None) -> DataFrame:
    """Keep rows with ``start <= period`` (and ``period <= end`` when given); NULL periods drop."""
    return df.where(period_condition(period, start, end))


def exclusion_condition(exclusions: Mapping[str, Sequence[object]]) -> Column:
    """Every key non-NULL and none equal to an excluded value."""
    cond = F.lit(True)
    for name, values in exclusions.items():
        cond = cond & F.col(name).isNotNull() & ~F.col(name).isin(list(values))
    return cond


def exclude_keys(df: DataFrame, exclusions: Mapping[str, Sequence[object]] = DEFAULT_EXCLUSIONS) -> DataFrame:
    """Drop rows whose key equals an excluded value, and rows whose key is NULL."""
    return df.where(exclusion_condition(exclusions))


def kept_panel(
    panel: DataFrame,
    *,
    period: str = "ano",
    start: int | None = 2000,
    end: int | None = None,
    exclusions: Mapping[str, Sequence[object]] = DEFAULT_EXCLUSIONS,
) -> DataFrame:
    """The panel rows that feed the profile: year window and key exclusions applied."""
    return exclude_keys(filter_period(panel, period, start, end), exclusions)


_COMPARISONS = {">": "__gt__", ">=": "__ge__", "<": "__lt__", "<=": "__le__", "=": "__eq__", "!=": "__ne__"}


def filter_threshold(df: DataFrame, column: str, op: str, value: object) -> DataFrame:
    """Keep rows where ``column op value`` holds (op one of >, >=, <, <=, =, !=); NULL fails."""
    if op not in _COMPARISONS:
        raise ValueError(f"unsupported comparison {op!r}")
    return df.where(getattr(col_of(column), _COMPARISONS[op])(F.lit(value)))


def group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    prefix: str = "avg_",
    total_name: str = "renewable_electricity",
    flag_name: str = "FLG_electricity",
    more: Sequence[Column] = (),
) -> DataFrame:
    """Per key: mean of each measure (0 when all NULL), mean row total over complete rows
    (0 when there is none) and a flag that the total is positive. NaN counts as NULL.
    ``more`` are further aggregates, taken in the same pass."""
    clean = {m: nan_to_null(m) for m in measures}
    total = zero_if_null(F.avg(row_total(list(clean.values()))))
    aggs = [zero_if_null(F.avg(clean[m])).alias(f"{prefix}{m}") for m in measures]
    aggs += [total.alias(total_name), positive_flag(total).alias(flag_name)]
    return df.groupBy(*keys).agg(*aggs, *more)


def join_dimension(df: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join on differently named keys, keeping both keys and all columns.

    The join strategy is left to the planner and adaptive execution: a small
    dimension is broadcast at runtime, a large one is sort-merge joined.
    """
    return df.join(dim, df[left_key] == dim[right_key], "inner")


def entity_profile(
    panel: DataFrame,
    dim: DataFrame,
    *,
    keys: Sequence[str] = PROFILE_KEYS,
    dim_key: str = "id",
    measures: Sequence[str] = RENEWABLE_MEASURES,
    period: str = "ano",
    start: int | None = 2000,
    end: int | None = None,
    exclusions: Mapping[str, Sequence[object]] = DEFAULT_EXCLUSIONS,
    prefix: str = "avg_",
    total_name: str = "renewable_electricity",
    flag_name: str = "FLG_electricity",
) -> DataFrame:
    """The whole preparation: filter, aggregate per group, join the dimension on ``keys[0]``."""
    kept = kept_panel(panel, period=period, start=start, end=end, exclusions=exclusions)
    kept = kept.select(*keys, *measures)
    groups = group_aggregates(
        kept, keys, measures, prefix=prefix, total_name=total_name, flag_name=flag_name
    )
    return join_dimension(groups, dim, keys[0], dim_key)


def profile_measure_columns(prefix: str = "avg_", measures: Sequence[str] = RENEWABLE_MEASURES) -> list[str]:
    """Names of the profile's mean columns, in the panel's measure order."""
    return [f"{prefix}{m}" for m in measures]
