"""The entity profile kept current from the panel, as a stream or in day batches.

The profile is rebuilt from mergeable per-group sums: for each (country_id,
iso_code) the sum and count of every measure and of the complete-row total.
Sums from any split of the rows add up to the sums of all rows, so the
profile does not depend on batch boundaries, late rows simply add to their
group, and only the groups a batch touches change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.functions.columns import nan_to_null, positive_flag, row_total
from panelstat.operators.prepare import PROFILE_KEYS, kept_panel
from panelstat.sources.schemas import RENEWABLE_MEASURES
from panelstat.streaming.state import VersionedTable

MICROS_PER_DAY = 86_400_000_000


def group_sum_aggregates(measures: Sequence[str] = RENEWABLE_MEASURES) -> list[Column]:
    """Sum and count of each measure (NaN as NULL) and of the complete-row total."""
    clean = [nan_to_null(m) for m in measures]
    aggs = []
    for m, c in zip(measures, clean):
        aggs += [F.sum(c).alias(f"sum_{m}"), F.count(c).cast("long").alias(f"cnt_{m}")]
    total = row_total(clean)
    return aggs + [F.sum(total).alias("sum_total"), F.count(total).cast("long").alias("cnt_total")]


def group_sums(kept: DataFrame, keys: Sequence[str] = PROFILE_KEYS,
               measures: Sequence[str] = RENEWABLE_MEASURES) -> DataFrame:
    """Per group: sum and count of each measure and of the complete-row total."""
    return kept.groupBy(*keys).agg(*group_sum_aggregates(measures))


def merge_sums(a: DataFrame, b: DataFrame, keys: Sequence[str] = PROFILE_KEYS) -> DataFrame:
    """Add two sum tables group by group."""
    cols = [c for c in a.columns if c not in keys]
    both = a.unionByName(b)
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols]).select(
        *keys, *[F.col(c).cast(a.schema[c].dataType).alias(c) for c in cols]
    )


def profile_from_sums(sums: DataFrame, dim: DataFrame, keys: Sequence[str] = PROFILE_KEYS,
                      measures: Sequence[str] = RENEWABLE_MEASURES, dim_key: str = "id") -> DataFrame:
    """The profile columns from group sums, inner-joined to the dimension."""
    def mean(s: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(s) / F.col(n)).otherwise(F.lit(0.0))

    total = mean("sum_total", "cnt_total")
    groups = sums.select(
        *keys,
        *[mean(f"sum_{m}", f"cnt_{m}").alias(f"avg_{m}") for m in measures],
        total.alias("renewable_electricity"),
        positive_flag(total).alias("FLG_electricity"),
    )
    return groups.join(dim, groups[keys[0]] == dim[dim_key], "inner")


def day_start(day: int) -> Column:
    """The instant a UTC day (days since 1970-01-01) starts."""
    return F.timestamp_micros(F.lit(int(day) * MICROS_PER_DAY))


def utc_day(ts: str = "loaded_at") -> Column:
    """The UTC day number of a timestamp."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("long")


def merge_by_day(spark: SparkSession, panel: DataFrame, dim: DataFrame, state_path: str,
                 batch_days: int = 1, max_batches: int | None = None, ts: str = "loaded_at") -> DataFrame:
    """Merge the panel into stored group sums in batches of ``batch_days`` UTC days of ``ts``.

    After each batch the stored profile (``state_path`` + '-profile') is written
    anew from the sums; the newest one is returned.

    A version is numbered by the last day merged into it.  More may still land
    on the newest day, so that day is always a batch of its own, and the next
    run merges it again from the version before it, with whatever has landed
    since.  No delivery is lost or counted twice, and a run that broke off
    between the sums and the profile is put right the same way.

    Each batch reads only its own days (a range filter on ``ts`` that the scan
    can skip row groups with), reduces them to group sums and adds them to the
    previous version.  ``max_batches`` stops early, as a stop in the middle would.
    """
    kept = kept_panel(panel)
    table = VersionedTable(spark, state_path, group_sums(kept).schema)
    stored_profile = VersionedTable(spark, f"{state_path.rstrip('/')}-profile", profile_from_sums(group_sums(kept), dim).schema)
    newest = table.latest_number()
    final = None if newest is None else table.latest_number(before=newest)
    current = table.read(final)
    pending = kept if final is None else kept.where(F.col(ts) >= day_start(final + 1))
    # The newest version comes first, as more may have landed on its last day.
    batches = [] if newest is None else [(None if final is None else final + 1, newest)]
    fresh = pending if newest is None else pending.where(F.col(ts) >= day_start(newest + 1))
    first_day = fresh.agg(F.min(utc_day(ts))).first()[0]
    if first_day is not None:
        # The batches that hold rows: at most one per day, a small list.
        batch = F.floor((utc_day(ts) - F.lit(int(first_day))) / F.lit(batch_days)).cast("long")
        days = fresh.groupBy(batch.alias("b")).agg(F.min(utc_day(ts)).alias("first"), F.max(utc_day(ts)).alias("last"))
        batches += [(row["first"], row["last"]) for row in days.orderBy("b").collect()]
        first, last = batches.pop()
        batches += [(first, last - 1), (last, last)] if first < last else [(last, last)]
    if not batches:
        return profile_from_sums(current, dim)
    for first, last in batches[:max_batches]:
        rows = pending.where(F.col(ts) < day_start(last + 1))
        rows = rows if first is None else rows.where(F.col(ts) >= day_start(first))
        current = table.read_folder(table.commit(merge_sums(current, group_sums(rows)), last))
        # The stored profile follows each merged batch, derived from the new sums.
        stored_profile.commit(profile_from_sums(current, dim), last)
    return stored_profile.latest()
