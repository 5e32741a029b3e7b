"""Streaming and day-batch jobs against the batch results, including a stop and restart.

The panel rows here are a slice of the sf0.001 tables, split into several files
so that a stream sees several micro-batches.
"""

import pytest
from pyspark.sql import functions as F

from panelstat.operators import events as ev
from panelstat.operators.prepare import entity_profile
from panelstat.operators.quality import current_reports, merge_current_reports
from panelstat.session import new_run_folder
from panelstat.sources.tables import read_table
from panelstat.streaming.jobs import panel_stream, run_to_end, start_current_reports_stream, start_profile_stream, upsert
from panelstat.streaming.profile import merge_by_day, utc_day
from panelstat.streaming.state import PartitionedVersionedTable, VersionedTable

TOL = 1e-9


def _rows(df, key):
    return sorted((tuple(r) for r in df.select(*key).collect()), key=repr)


def _assert_frames_close(got, exp, cols):
    g = sorted((tuple(r[c] for c in cols) for r in got.collect()), key=repr)
    e = sorted((tuple(r[c] for c in cols) for r in exp.collect()), key=repr)
    assert len(g) == len(e)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=TOL, abs=TOL, nan_ok=True)
            else:
                assert x == y


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_table(spark, sf0001, "energy"), read_table(spark, sf0001, "country")


@pytest.fixture(scope="module")
def split_panel(spark, tables):
    """The panel written as several files, in an order unrelated to loaded_at."""
    energy, _ = tables
    folder = new_run_folder(spark, "test-stream-input")
    parts = energy.withColumn("__part", F.pmod(F.xxhash64("country", "ano", "loaded_at"), F.lit(4)))
    for i in range(4):
        parts.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part={i}-data")
    return folder


def test_stream_profile_with_restart_equals_batch(spark, tables, split_panel):
    energy, country = tables
    run = new_run_folder(spark, "test-stream-profile")
    source = f"{split_panel}/part=*"
    # First run consumes one file and stops; the second resumes from the checkpoint.
    first = panel_stream(spark, source, max_files_per_trigger=1)
    q = start_profile_stream(first, country, f"{run}/profile", f"{run}/ck", f"{run}/probs", available_now=False)
    q.stop()
    run_to_end(lambda: start_profile_stream(panel_stream(spark, source, max_files_per_trigger=1), country,
                                            f"{run}/profile", f"{run}/ck", f"{run}/probs"))
    expected = entity_profile(energy, country)
    got = VersionedTable(spark, f"{run}/profile", expected.schema).latest()
    _assert_frames_close(got, expected, expected.columns)
    probs_schema = ev.event_probabilities(expected, "country_name", ev.source_events()).schema
    got_p = VersionedTable(spark, f"{run}/probs", probs_schema).latest()
    _assert_frames_close(got_p, ev.event_probabilities(expected, "country_name", ev.source_events()), probs_schema.names)


def test_stream_profile_restart_after_some_batches(spark, tables, split_panel):
    energy, country = tables
    run = new_run_folder(spark, "test-stream-profile-2")
    source = f"{split_panel}/part=*"
    q = start_profile_stream(panel_stream(spark, source, max_files_per_trigger=1), country,
                             f"{run}/profile", f"{run}/ck", available_now=False)
    q.processAllAvailable()
    q.stop()
    run_to_end(lambda: start_profile_stream(panel_stream(spark, source, max_files_per_trigger=1), country,
                                            f"{run}/profile", f"{run}/ck"))
    expected = entity_profile(energy, country)
    got = VersionedTable(spark, f"{run}/profile", expected.schema).latest()
    _assert_frames_close(got, expected, expected.columns)


def test_stream_current_reports_equals_batch(spark, tables, split_panel):
    energy, _ = tables
    run = new_run_folder(spark, "test-stream-current")
    source = f"{split_panel}/part=*"
    run_to_end(lambda: start_current_reports_stream(panel_stream(spark, source, max_files_per_trigger=1),
                                                    f"{run}/current", f"{run}/ck"))
    expected = current_reports(energy)
    got = PartitionedVersionedTable(spark, f"{run}/current", expected.schema, "ano").read()
    _assert_frames_close(got, expected, expected.columns)


def test_current_reports_merge_is_batching_independent(spark, tables):
    energy, _ = tables
    day = utc_day()
    days = energy.select(F.min(day), F.max(day)).first()
    mid = (days[0] + days[1]) // 2
    first = merge_current_reports(None, energy.where(day <= mid))
    merged = merge_current_reports(first, energy.where(day > mid))
    expected = current_reports(energy)
    _assert_frames_close(merged, expected, expected.columns)
    assert merged.agg(F.sum("n_deliveries")).first()[0] == energy.count()


@pytest.mark.parametrize("batch_days", [90, 400])
def test_merge_by_day_any_grouping(spark, tables, batch_days):
    energy, country = tables
    state = f"{new_run_folder(spark, 'test-incremental')}/sums"
    got = merge_by_day(spark, energy, country, state, batch_days=batch_days)
    expected = entity_profile(energy, country)
    _assert_frames_close(got, expected, expected.columns)


def test_merge_by_day_resumes_without_double_counting(spark, tables):
    energy, country = tables
    state = f"{new_run_folder(spark, 'test-incremental-resume')}/sums"
    merge_by_day(spark, energy, country, state, batch_days=90, max_batches=3)
    got = merge_by_day(spark, energy, country, state, batch_days=90)
    expected = entity_profile(energy, country)
    _assert_frames_close(got, expected, expected.columns)


@pytest.mark.parametrize("batch_days", [1, 90, 366])
def test_merge_by_day_takes_up_deliveries_that_land_between_runs(spark, tables, batch_days):
    energy, country = tables
    # Few days, so that one-day batches stay few.  The first run comes between two deliveries of one day.
    days = [r[0] for r in energy.where("ano >= 2000").select(utc_day()).distinct().orderBy(utc_day()).tail(4)]
    energy = energy.where(utc_day() >= days[0])
    now = energy.where(utc_day() == days[2]).agg(F.min("loaded_at")).first()[0]
    later = energy.where(F.col("loaded_at") == now).withColumn("loaded_at", F.lit(now) + F.expr("interval 1 second"))
    energy = energy.unionByName(later)
    state = f"{new_run_folder(spark, 'test-incremental-landing')}/sums"
    before = energy.where(F.col("loaded_at") <= F.lit(now))
    for delivered in (before, energy, energy):
        merge_by_day(spark, delivered, country, state, batch_days=batch_days, max_batches=2)  # breaks off
        got = merge_by_day(spark, delivered, country, state, batch_days=batch_days)
        expected = entity_profile(delivered, country)
        _assert_frames_close(got, expected, expected.columns)


def test_restart_picks_up_new_files_without_double_counting(spark, tables):
    energy, country = tables
    folder = new_run_folder(spark, "test-stream-restart-input")
    run = new_run_folder(spark, "test-stream-restart")
    half = F.pmod(F.xxhash64("country", "ano", "loaded_at", "gdp"), F.lit(2))
    energy.where(half == 0).coalesce(2).write.parquet(f"{folder}/first")

    def once():
        source = panel_stream(spark, f"{folder}/*", max_files_per_trigger=1)
        run_to_end(lambda: start_current_reports_stream(source, f"{run}/current", f"{run}/ck-current"))
        source = panel_stream(spark, f"{folder}/*", max_files_per_trigger=1)
        run_to_end(lambda: start_profile_stream(source, country, f"{run}/profile", f"{run}/ck-profile"))

    once()
    # More deliveries land, including re-deliveries of keys already seen; the jobs restart.
    energy.where(half == 1).coalesce(2).write.parquet(f"{folder}/second")
    once()
    expected = current_reports(energy)
    got = PartitionedVersionedTable(spark, f"{run}/current", expected.schema, "ano").read()
    _assert_frames_close(got, expected, expected.columns)
    expected_profile = entity_profile(energy, country)
    got_profile = VersionedTable(spark, f"{run}/profile", expected_profile.schema).latest()
    _assert_frames_close(got_profile, expected_profile, expected_profile.columns)


def test_batch_merge_of_deliveries_in_two_batches(spark, tables):
    from panelstat.operators.quality import merge_deliveries_into
    from panelstat.sources.schemas import CURRENT_REPORTS_SCHEMA

    energy, _ = tables
    table = PartitionedVersionedTable(spark, f"{new_run_folder(spark, 'test-merge-deliveries')}/current",
                                      CURRENT_REPORTS_SCHEMA, "ano")
    half = F.pmod(F.xxhash64("country", "ano", "loaded_at"), F.lit(2))
    merge_deliveries_into(table, energy.where(half == 0), 0)
    merge_deliveries_into(table, energy.where(half == 1), 1)
    expected = current_reports(energy)
    _assert_frames_close(table.read(), expected, expected.columns)


def test_upsert_replaces_rows_by_key_with_missing_and_repeated_keys(spark):
    schema = "id int, year int, v int"
    previous = spark.createDataFrame([(1, 2000, 1), (1, None, 2), (None, None, 3), (2, 2000, 4), (2, 2000, 4)], schema)
    changed = spark.createDataFrame([(1, None, 5), (None, None, 6), (3, 2000, 7), (3, 2000, 7)], schema)
    merged = upsert(previous, changed, ["id", "year"])
    assert _rows(merged, ["id", "year", "v"]) == sorted(
        [(1, 2000, 1), (2, 2000, 4), (2, 2000, 4), (1, None, 5), (None, None, 6), (3, 2000, 7), (3, 2000, 7)], key=repr
    )


def test_upsert_into_an_empty_table_reads_the_changed_rows_once(spark, capsys):
    changed = spark.createDataFrame([(1, 2000, 1), (None, None, 2)], "id int, year int, v int")
    table = PartitionedVersionedTable(spark, f"{new_run_folder(spark, 'test-upsert')}/current", changed.schema, "year")
    merged = upsert(table.read(only=[2000, None]), changed, ["id", "year"])
    capsys.readouterr()
    merged.explain()
    plan = capsys.readouterr().out
    assert plan.count("Scan ") == 1 and "Join" not in plan and "Exchange" not in plan
    assert _rows(merged, ["id", "year", "v"]) == [(1, 2000, 1), (None, None, 2)]
