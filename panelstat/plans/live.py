"""The profile, the event probabilities and the current reports, kept current as rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstat.operators import events as ev
from panelstat.operators.history import history_schema, merge_in_order
from panelstat.operators.quality import REPORT_KEYS
from panelstat.plans.profile import ENTITY, profile_of
from panelstat.session import new_run_folder
from panelstat.sources.schemas import CURRENT_REPORTS_SCHEMA, ENERGY_SCHEMA
from panelstat.sources.tables import read_table
from panelstat.streaming.jobs import (
    PARTITION_COLUMN,
    panel_stream,
    run_to_end,
    start_current_reports_stream,
    start_profile_stream,
)
from panelstat.streaming.profile import merge_by_day
from panelstat.streaming.state import PartitionedVersionedTable, VersionedTable

# Days merged per batch by the incremental job; any grouping gives the same profile.
INCREMENTAL_BATCH_DAYS = 366
# Days per batch when the whole history is built at once.
HISTORY_BATCH_DAYS = 4 * 366


def energy_source(folder: str) -> str:
    """The panel's files as a stream source (a pattern matching only the panel table)."""
    return f"{folder.rstrip('/')}/[e]nergy.parquet"


def profile_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the panel into a stored profile batch by batch of UTC days of delivery."""
    energy = read_table(spark, folder, "energy")
    country = read_table(spark, folder, "country")
    state = f"{new_run_folder(spark, 'incremental_profile')}/sums"
    return merge_by_day(spark, energy, country, state, batch_days=INCREMENTAL_BATCH_DAYS)


def energy_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each report with the time span in which it was current.

    The panel as of a time ``t`` is the rows with ``valid_from <= t`` and a
    ``valid_to`` that is later or NULL.
    """
    energy = read_table(spark, folder, "energy")
    path = f"{new_run_folder(spark, 'report_history')}/versions"
    table = PartitionedVersionedTable(spark, path, history_schema(energy, "loaded_at"), PARTITION_COLUMN)
    merge_in_order(table, energy, REPORT_KEYS, "loaded_at", "electricity_generation", HISTORY_BATCH_DAYS)
    return table.read()


def _stream_profile(spark: SparkSession, folder: str, with_probabilities: bool) -> tuple[str, str]:
    run = new_run_folder(spark, "streaming_profile")
    country = read_table(spark, folder, "country")
    panel = panel_stream(spark, energy_source(folder))
    profile_path, probs_path = f"{run}/profile", f"{run}/probabilities"
    run_to_end(
        lambda: start_profile_stream(
            panel, country, profile_path, f"{run}/checkpoint", probs_path if with_probabilities else None
        )
    )
    return profile_path, probs_path


def streaming_energy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the profile current from the panel read as a stream; the table after all rows."""
    profile_path, _ = _stream_profile(spark, folder, False)
    return VersionedTable(spark, profile_path, profile_of(spark, folder).schema).latest()


def streaming_event_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the five source-event probabilities current from the panel stream."""
    _, probs_path = _stream_profile(spark, folder, True)
    profile_schema = profile_of(spark, folder).schema
    schema = ev.event_probabilities(profile_of(spark, folder), ENTITY, ev.source_events()).schema
    table = VersionedTable(spark, probs_path, schema)
    if table.latest_number() is None:
        # No row has arrived yet: every event is reported with zero counts.
        return ev.event_probabilities(spark.createDataFrame([], profile_schema), ENTITY, ev.source_events())
    return table.latest()


def streaming_current_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest report per (entity, code, year) current from the panel stream."""
    run = new_run_folder(spark, "streaming_current_reports")
    panel = panel_stream(spark, energy_source(folder))
    path = f"{run}/current"
    run_to_end(lambda: start_current_reports_stream(panel, path, f"{run}/checkpoint"))
    return PartitionedVersionedTable(spark, path, CURRENT_REPORTS_SCHEMA, PARTITION_COLUMN).read()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table energy.
# ---------------------------------------------------------------------------

_CONTENT = [f.name for f in ENERGY_SCHEMA if f.name not in (*REPORT_KEYS, "loaded_at")]
_BEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ("electricity_generation", *_CONTENT))

ENERGY_REPORT_HISTORY_SQL = f"""WITH one AS (
  SELECT *, {{{', '.join(f"'{c}': {c}" for c in _CONTENT)}}} AS content FROM energy
  QUALIFY row_number() OVER (PARTITION BY country_id, iso_code, ano, loaded_at ORDER BY {_BEST_FIRST}) = 1
), changes AS (
  SELECT * FROM one QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY country_id, iso_code, ano ORDER BY loaded_at)
)
SELECT * EXCLUDE (loaded_at, content), (row_number() OVER later)::INTEGER AS version, loaded_at AS valid_from, lead(loaded_at) OVER later AS valid_to
FROM changes WINDOW later AS (PARTITION BY country_id, iso_code, ano ORDER BY loaded_at)"""
