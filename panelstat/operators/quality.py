"""Checks on the raw panel and its hand-keyed dimension, and the current-state merge.

Everything here is a grouped aggregate or an anti join, so each runs as a
partial aggregate per task and one shuffle by key; a key that carries a large
share of the rows (an entity re-reporting its years many times) is reduced on
the map side before it reaches a reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from panelstat.functions.columns import nan_to_null


def column_checks(df: DataFrame) -> DataFrame:
    """One row per column: ``(column, n_rows, n_null, n_nan, n_negative, min_value, max_value,
    n_distinct)``.

    Each column is checked by its own single-column aggregate, so a columnar scan
    reads only that column; NaN counts as one distinct value.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        dt = field.dataType
        is_float = isinstance(dt, (DoubleType, FloatType))
        numeric = isinstance(dt, NumericType)
        parts.append(
            df.select(c.alias("v")).agg(
                F.lit(field.name).alias("column"),
                F.count(F.lit(1)).cast("long").alias("n_rows"),
                F.count_if(F.col("v").isNull()).cast("long").alias("n_null"),
                (F.count_if(F.isnan(F.col("v"))) if is_float else F.lit(0)).cast("long").alias("n_nan"),
                (F.count_if(F.col("v") < 0) if numeric else F.lit(0)).cast("long").alias("n_negative"),
                (F.min((nan_to_null("v") if is_float else F.col("v")).cast("double")) if numeric else F.lit(None))
                .cast("double").alias("min_value"),
                (F.max((nan_to_null("v") if is_float else F.col("v")).cast("double")) if numeric else F.lit(None))
                .cast("double").alias("max_value"),
                F.count_distinct(F.col("v")).cast("long").alias("n_distinct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _hashable(df: DataFrame, name: str) -> Column:
    """A column as grouping compares it: every NaN alike, -0.0 equal to 0.0."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
    return c


def repeated_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, identical in every column, with their count.
    NULL matches NULL and NaN matches NaN, as in Spark's grouping.

    A first pass counts a 64-bit hash of each row, which shuffles about 16 bytes
    per row instead of the row; only rows whose hash occurs twice or more are
    then grouped by every column, so hash collisions cannot change the result.
    """
    row_hash = F.xxhash64(*[_hashable(df, c) for c in df.columns]).alias("__h")
    repeated_hashes = (
        df.select(row_hash).groupBy("__h").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2).select("__h")
    )
    candidates = df.select("*", row_hash).join(repeated_hashes, "__h", "left_semi").drop("__h")
    cols = [F.col(f"`{c}`") for c in df.columns]
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias(copies)).where(F.col(copies) >= 2)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], count_name: str,
                  count: Column | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` (then greatest remaining columns), plus
    the number of deliveries (``count`` summed, 1 per row by default).

    ``max`` of a struct is a mergeable aggregate, so a key delivered millions of
    times is reduced per task before the shuffle.
    """
    values = [c for c in df.columns if c != count_name]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.struct(*[F.col(c) for c in values]).alias("__row"))
    n = count if count is not None else F.lit(1)
    agg = df.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(
        F.max(packed).alias("__best"), F.sum(n).cast("long").alias(count_name)
    )
    return agg.select(*[F.col(f"__best.__row.{c}").alias(c) for c in values], count_name)


def current_report_order() -> list[Column]:
    """Newest ``loaded_at`` wins; among equal times the largest generation, NULL last."""
    return [F.col("loaded_at"), F.col("electricity_generation").isNotNull(), F.col("electricity_generation")]


REPORT_KEYS = ("country_id", "iso_code", "ano")


def current_reports(deliveries: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """The latest delivered report per key, with ``n_deliveries``."""
    return latest_by_key(deliveries, keys, current_report_order(), "n_deliveries")


def merge_current_reports(stored: DataFrame | None, deliveries: DataFrame,
                          keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Upsert new deliveries into a stored current-reports table: per key the newest row
    wins and delivery counts add up. The merge is associative, so any batching of the
    deliveries gives the same table."""
    fresh = deliveries.withColumn("n_deliveries", F.lit(1).cast("long"))
    both = fresh if stored is None else stored.unionByName(fresh)
    return latest_by_key(both, keys, current_report_order(), "n_deliveries", F.col("n_deliveries"))


def merge_deliveries_into(table, deliveries: DataFrame, number: int, partition: str = "ano",
                          keys: Sequence[str] = REPORT_KEYS) -> None:
    """Merge a batch of deliveries into a stored current-reports table as version ``number``.

    ``table`` is a :class:`panelstat.streaming.state.PartitionedVersionedTable` split by
    ``partition`` (a key column); only the partitions the deliveries touch are read and
    rewritten, the newest report per key wins and delivery counts add up.
    """
    values = [r[0] for r in deliveries.select(partition).distinct().collect()]
    if not values:
        return
    previous = table.read(before=number, only=values)
    table.commit(merge_current_reports(previous, deliveries, keys), number, values)


def quarantine_reason(period: str = "ano", start: int = 2000, id_col: str = "country_id",
                      code_col: str = "iso_code", excluded_id: int = 224, excluded_code: str = "VIR") -> Column:
    """The first reason a panel row is not used by the profile, NULL when it passes the filters."""
    return (
        F.when(F.col(period).isNull(), F.lit("null_year"))
        .when(F.col(period) < start, F.lit("before_2000"))
        .when(F.col(id_col).isNull(), F.lit("null_id"))
        .when(F.col(id_col) == excluded_id, F.lit("excluded_id"))
        .when(F.col(code_col).isNull(), F.lit("null_code"))
        .when(F.col(code_col) == excluded_code, F.lit("excluded_code"))
    )


def quarantine(panel: DataFrame, dim: DataFrame, key: str = "country_id", dim_key: str = "id") -> DataFrame:
    """Every panel row the profile does not use, with ``reason``; rows passing the filters but
    matching no dimension key get 'no_country'.  Keys are compared once each, whatever their number of rows."""
    reason = quarantine_reason()
    failed = panel.withColumn("reason", reason).where(F.col("reason").isNotNull())
    passing = panel.where(reason.isNull())
    unknown = passing.select(F.col(key).alias("__id")).distinct().join(dim.select(F.col(dim_key).alias("__id")), "__id", "left_anti")
    orphans = passing.join(unknown, F.col(key) == F.col("__id"), "left_semi").withColumn("reason", F.lit("no_country"))
    return failed.unionByName(orphans)


def unmatched_keys(kept: DataFrame, dim: DataFrame, key: str = "country_id", dim_key: str = "id") -> DataFrame:
    """``(side, id, n_rows)``: ids the inner join loses on either side; both sides are counted
    per id before they are compared."""
    left = kept.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    right = dim.groupBy(F.col(dim_key).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    energy_side = left.join(right.select("id"), "id", "left_anti").select(F.lit("energy").alias("side"), "id", "n_rows")
    dim_side = right.join(left.select("id"), "id", "left_anti").select(F.lit("country").alias("side"), "id", "n_rows")
    return energy_side.unionByName(dim_side).select("side", F.col("id").cast("long"), F.col("n_rows").cast("long"))


def code_variants(panel: DataFrame, entity: str = "country_id", code: str = "iso_code") -> DataFrame:
    """Entities whose code is spelled several ways: ``(entity, n_codes, codes, n_rows)``."""
    per_code = panel.where(F.col(entity).isNotNull() & F.col(code).isNotNull()).groupBy(entity, code).agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_code.groupBy(entity).agg(
        F.count(F.lit(1)).cast("int").alias("n_codes"),
        F.sort_array(F.collect_list(F.struct(F.col(code).alias("c"), F.col("n").alias("n")))).alias("__s"),
    )
    return agg.where(F.col("n_codes") >= 2).select(
        entity, "n_codes", F.col("__s.c").alias("codes"), F.col("__s.n").cast("array<bigint>").alias("n_rows")
    )


def year_coverage(kept: DataFrame, keys: Sequence[str], period: str, measures: Sequence[str]) -> DataFrame:
    """Per group: first and last year, distinct years, missing years in between, rows, complete rows."""
    complete = F.lit(True)
    for m in measures:
        complete = complete & nan_to_null(m).isNotNull()
    agg = kept.groupBy(*keys).agg(
        F.min(period).cast("int").alias("first_year"),
        F.max(period).cast("int").alias("last_year"),
        F.count_distinct(F.col(period)).cast("int").alias("n_years"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(complete).cast("long").alias("n_complete_rows"),
    )
    missing = (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("int")
    return agg.select(*keys, "first_year", "last_year", "n_years", missing.alias("n_missing_years"), "n_rows", "n_complete_rows")


def repeated_keys(dim: DataFrame, key: str = "id", name: str = "country_name") -> DataFrame:
    """Keys on two or more rows: ``(key, n_rows, n_names, identical)``."""
    row = F.struct(*[F.col(c) for c in dim.columns])
    agg = dim.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct(F.struct(F.col(name))).cast("long").alias("n_names"),
        F.min(row).alias("__lo"),
        F.max(row).alias("__hi"),
    )
    return agg.where(F.col("n_rows") >= 2).select(
        key, "n_rows", "n_names", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")
    )


def key_coverage(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                 left_count: str, right_count: str) -> DataFrame:
    """Keys present on exactly one side, with row counts per side (one of them 0)."""
    lc = left.groupBy(F.col(left_key).alias("key")).agg(F.count(F.lit(1)).alias(left_count))
    rc = right.groupBy(F.col(right_key).alias("key")).agg(F.count(F.lit(1)).alias(right_count))
    both = lc.join(rc, "key", "full").select(
        "key",
        F.coalesce(F.col(left_count), F.lit(0)).cast("long").alias(left_count),
        F.coalesce(F.col(right_count), F.lit(0)).cast("long").alias(right_count),
    )
    return both.where((F.col(left_count) == 0) | (F.col(right_count) == 0))


def parse_decimal_comma(c: Column) -> Column:
    """Text with ',' as the decimal separator to a double ('103,4' -> 103.4); NULL when NULL,
    empty or not a plain number."""
    t = F.trim(c)
    ok = t.rlike(r"^[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)$")
    return F.when(ok, F.regexp_replace(t, ",", ".").try_cast("double"))


