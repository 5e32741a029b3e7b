"""Structured Streaming jobs over the panel.

The panel is read as a file stream.  Spark's own stateful aggregation keeps,
per key, the mergeable sums (for the profile) or the newest report and a
delivery count (for the current reports) in its checkpointed state store; no
watermark is set, because a row that lands years late must still count, and
the state is bounded by the number of keys, not rows.  Each micro-batch
receives the keys it changed (update mode) and upserts them into a versioned
table; a replayed batch rewrites the same version, so a restart neither loses
nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelstat.operators import events as ev
from panelstat.operators.prepare import PROFILE_KEYS, kept_panel
from panelstat.operators.quality import REPORT_KEYS, current_report_order
from panelstat.session import new_run_folder
from panelstat.sources.schemas import ENERGY_SCHEMA
from panelstat.sources.tables import write_table
from panelstat.streaming.profile import group_sum_aggregates, profile_from_sums
from panelstat.streaming.state import PartitionedVersionedTable, VersionedTable

# The current-reports table is split by report year, the part of the key late rows touch.
PARTITION_COLUMN = "ano"


def panel_stream(spark: SparkSession, source: str, schema: StructType = ENERGY_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The panel as a stream of Parquet files arriving under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys) -> list:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def upsert(previous: DataFrame, changed: DataFrame, keys) -> DataFrame:
    """Rows of ``previous`` whose key did not change, plus all ``changed`` rows (NULL keys match)."""
    changed_keys = changed.select(*keys)
    kept = previous.join(changed_keys, _null_safe_keys(previous, changed_keys, keys), "left_anti")
    return kept.unionByName(changed.select(*previous.columns))


def _stored(batch: DataFrame) -> DataFrame:
    """The batch as a table: whatever reads it again doesn't run the stream's stateful stage again."""
    return write_table(batch, f"{new_run_folder(batch.sparkSession, 'stream-batches')}/batch")


def _run(query_writer, trigger_once: bool, checkpoint: str):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_profile_stream(panel: DataFrame, dim: DataFrame, table_path: str, checkpoint: str,
                         probabilities_path: str | None = None, available_now: bool = True):
    """Keep the profile table (and optionally the event probabilities) current from a panel stream.

    Returns the running ``StreamingQuery``.
    """
    spark = dim.sparkSession
    sums = kept_panel(panel).groupBy(*PROFILE_KEYS).agg(*group_sum_aggregates())
    profile_schema = profile_from_sums(sums, dim).schema
    table = VersionedTable(spark, table_path, profile_schema)
    probs_table = None
    if probabilities_path:
        probs_schema = ev.event_probabilities(spark.createDataFrame([], profile_schema), "country_name", ev.source_events()).schema
        probs_table = VersionedTable(spark, probabilities_path, probs_schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = _stored(profile_from_sums(batch, dim))
        new = upsert(table.latest(before=batch_id), changed, PROFILE_KEYS)
        table.commit(new, batch_id)
        if probs_table is not None:
            current = table.read(batch_id)
            probs_table.commit(ev.event_probabilities(current, "country_name", ev.source_events()), batch_id)

    writer = sums.writeStream.outputMode("update").foreachBatch(merge)
    return _run(writer, available_now, checkpoint)


def start_current_reports_stream(panel: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep the current report per (country_id, iso_code, ano) from a panel stream."""
    spark = panel.sparkSession
    values = [c for c in panel.columns]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(current_report_order())],
                      F.struct(*[F.col(c) for c in values]).alias("__row"))
    agg = panel.groupBy(*[F.col(k).alias(f"__k_{k}") for k in REPORT_KEYS]).agg(
        F.max(packed).alias("__best"), F.count(F.lit(1)).alias("n_deliveries")
    )
    current = agg.select(*[F.col(f"__best.__row.{c}").alias(c) for c in values],
                         F.col("n_deliveries").cast("long").alias("n_deliveries"))
    schema = StructType(list(panel.schema.fields) + [current.schema["n_deliveries"]])
    table = PartitionedVersionedTable(spark, table_path, schema, PARTITION_COLUMN)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Only the report years this batch touches are read and rewritten; they are noted as the batch is stored.
        noted = Observation()
        batch = _stored(batch.observe(noted, F.collect_set(F.struct(PARTITION_COLUMN)).alias("years")))
        years = [r[0] for r in noted.get["years"]]
        if not years:
            return
        previous = table.read(before=batch_id, only=years)
        table.commit(upsert(previous, batch, REPORT_KEYS), batch_id, years)

    writer = current.writeStream.outputMode("update").foreachBatch(merge)
    return _run(writer, available_now, checkpoint)


def run_to_end(start: Callable[[], object]) -> None:
    """Start a query with an available-now trigger and wait until it has consumed its input."""
    query = start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
