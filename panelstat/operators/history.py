"""Every version of a record with the time span in which it was current.

Deliveries are merged into the stored history in order of their time.  A batch
touches only the partitions of the records it brings and the newest version of
each; versions closed before are carried over as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from panelstat.streaming.profile import day_start, utc_day
from panelstat.streaming.state import PartitionedVersionedTable


#: Deliveries of one record in a batch from which they are thinned out before they meet.
MANY_DELIVERIES = 100_000
#: Groups in which deliveries are counted; only records of a group with many deliveries can have many themselves.
RECORD_GROUPS = 100


def _versions(deliveries: DataFrame, keys: Sequence[str], first: str) -> DataFrame:
    """Deliveries whose content differs from that of the one before.

    Rows of a key with the same ``valid_from`` are one delivery, for which the
    row with the largest ``first`` stands, then with the largest other columns
    in order.
    """
    values = [c for c in deliveries.columns if c not in (*keys, "valid_from", "version")]
    ordered = F.struct(first, *[c for c in values if c != first])
    one = deliveries.groupBy(*keys, "valid_from").agg(F.max(ordered).alias("row"), F.max("version").alias("version"))
    before = F.lag(F.struct("row")).over(Window.partitionBy(*keys).orderBy("valid_from"))
    changed = one.withColumn("__changed", before.isNull() | ~before["row"].eqNullSafe(F.col("row"))).where("__changed")
    return changed.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values], "version", "valid_from")


def _group(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*sorted(keys)), F.lit(RECORD_GROUPS))


def _outline(deliveries: DataFrame, column: str, keys: Sequence[str], batch: Column, day: Column) -> DataFrame:
    """One row per batch: its ``last`` day, the values of ``column`` it has (``touched``) and the ``crowded`` groups of records."""
    groups = deliveries.groupBy(batch.alias("batch"), column, _group(keys).alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.max(day).alias("last")
    )
    return groups.groupBy("batch").agg(
        F.max("last").alias("last"),
        F.collect_set(F.struct(column)).alias("touched"),
        F.collect_set(F.when(F.col("n") > MANY_DELIVERIES, F.col("group"))).alias("crowded"),
    )


def _thinned_out(deliveries: DataFrame, keys: Sequence[str], first: str, crowded: Sequence[int] | None) -> DataFrame:
    """``deliveries``, where records with very many lose those that repeat the one before in the same month.

    Such records are looked for in the ``crowded`` groups, or in all if that is None.
    """
    if crowded is not None and not crowded:
        return deliveries
    record = F.xxhash64(*keys)
    searched = deliveries if crowded is None else deliveries.where(_group(keys).isin(list(crowded)))
    counts = searched.groupBy(record.alias("record")).count()
    busy = [row["record"] for row in counts.where(F.col("count") > MANY_DELIVERIES).collect()]
    if not busy:
        return deliveries
    monthly = deliveries.where(record.isin(busy)).withColumn("__month", F.trunc("valid_from", "month"))
    return deliveries.where(~record.isin(busy)).unionByName(_versions(monthly, [*keys, "__month"], first).drop("__month"))


def merge_versions(history: DataFrame, deliveries: DataFrame, keys: Sequence[str], loaded: str, first: str,
                   crowded: Sequence[int] | None = None) -> DataFrame:
    """``history`` with the versions that ``deliveries`` bring, and those that they replace closed.

    ``deliveries`` must be later than all that was merged before.  ``version``
    counts from 1 within a key, and ``valid_to`` is NULL for the newest.  Rows
    are dealt out once, in ranges of ``keys``, which serve every step.  Records with
    very many deliveries are looked for in the ``crowded`` groups, or in all.
    """
    fresh = deliveries.withColumnRenamed(loaded, "valid_from").withColumn("version", F.lit(None).cast("int"))
    newest = history.where("valid_to is null").drop("valid_to")
    both = newest.unionByName(_thinned_out(fresh, keys, first, crowded)).repartitionByRange(*keys)
    order = Window.partitionBy(*keys).orderBy("valid_from")
    # The newest stored version comes first and has the only number.
    known = F.coalesce(F.first("version").over(order), F.lit(1))
    numbered = _versions(both, keys, first).withColumns({
        "version": (known + F.row_number().over(order) - 1).cast("int"),
        "valid_to": F.lead("valid_from").over(order),
    })
    return history.where("valid_to is not null").unionByName(numbered)


def merge_into_history(table: PartitionedVersionedTable, deliveries: DataFrame, number: int, keys: Sequence[str], loaded: str, first: str,
                       outline: Row | None = None) -> None:
    """Merge a batch of deliveries into a stored history as version ``number`` of its table.

    The table is split by one of ``keys``; only partitions that the batch
    touches are read and written.  Batches must come in order of delivery time,
    and rows with the same time in the same batch.  ``outline`` is what
    :func:`_outline` tells of the batch, if that is known already.
    """
    outline = outline or _outline(deliveries, table.column, keys, F.lit(0), F.lit(0)).first()
    if outline:
        touched = [row[0] for row in outline["touched"]]
        stored = table.read(before=number, only=touched)
        # With the table's column first, ranges of keys lie within few of its partitions.
        keys = [table.column, *[k for k in keys if k != table.column]]
        table.commit(merge_versions(stored, deliveries, keys, loaded, first, outline["crowded"]), number, touched, together=True)


def history_schema(deliveries: DataFrame, loaded: str) -> StructType:
    """Columns of the history: those of the deliveries but their time, ``version``, ``valid_from`` and ``valid_to``."""
    spans = [StructField("version", IntegerType()), StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())]
    return StructType([f for f in deliveries.schema if f.name != loaded] + spans)


def merge_in_order(table: PartitionedVersionedTable, deliveries: DataFrame, keys: Sequence[str], loaded: str, first: str, batch_days: int) -> None:
    """Merge all deliveries into an empty or older history, in batches of ``batch_days`` UTC days of delivery.

    A batch is numbered by its last day.  Days up to the newest number are
    merged already and left out, so a day should be over before it is merged.
    """
    done = table.latest_number()
    pending = deliveries if done is None else deliveries.where(F.col(loaded) >= day_start(done + 1))
    batch = F.floor(utc_day(loaded) / F.lit(batch_days)).cast("long")
    # One pass over the deliveries tells all that the batches need to know before they are merged.
    batches = _outline(pending.where(F.col(loaded).isNotNull()), table.column, keys, batch, utc_day(loaded))
    for row in batches.orderBy("batch").collect():
        rows = pending.where((F.col(loaded) >= day_start(row["batch"] * batch_days)) & (F.col(loaded) < day_start(row["last"] + 1)))
        merge_into_history(table, rows, row["last"], keys, loaded, first, row)
