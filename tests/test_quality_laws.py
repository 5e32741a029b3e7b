"""Laws of the quality and approximate queries, on the odd tables (nulls, repeats, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from panelstat.operators.prepare import entity_profile, kept_panel
from panelstat.operators.quality import current_reports, quarantine, repeated_rows
from panelstat.plans import distributions, probabilities, quality
from panelstat.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_quarantine_plus_profile_rows_is_everything(spark, odd):
    energy = read_table(spark, odd, "energy")
    country = read_table(spark, odd, "country")
    q = quarantine(energy, country)
    used = kept_panel(energy).join(country.select(F.col("id")).distinct(), F.col("country_id") == F.col("id"), "left_semi")
    assert q.count() + used.count() == energy.count()
    assert q.drop("reason").unionByName(used).exceptAll(energy).count() == 0


def test_repeated_rows_law(spark, odd):
    energy = read_table(spark, odd, "energy")
    rep = repeated_rows(energy)
    removed = rep.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert energy.count() - energy.distinct().count() == removed


def test_current_reports_one_row_per_key_and_latest(spark, odd):
    energy = read_table(spark, odd, "energy")
    cur = current_reports(energy)
    keys = ["country_id", "iso_code", "ano"]
    assert cur.count() == energy.select(*keys).distinct().count()
    latest = energy.groupBy(*keys).agg(F.max("loaded_at").alias("m"))
    joined = cur.join(latest, [cur[k].eqNullSafe(latest[k]) for k in keys])
    assert joined.where(F.col("loaded_at") != F.col("m")).count() == 0
    assert cur.agg(F.sum("n_deliveries")).first()[0] == energy.count()


def test_profile_on_odd_tables_has_one_row_per_group_and_country_row(spark, odd):
    energy = read_table(spark, odd, "energy")
    country = read_table(spark, odd, "country")
    prof = entity_profile(energy, country)
    groups = kept_panel(energy).select("country_id", "iso_code").distinct()
    expected = groups.join(country, groups["country_id"] == country["id"]).count()
    assert prof.count() == expected


def test_event_probabilities_bounds_on_odd(spark, odd):
    rows = probabilities.source_event_probabilities(spark, odd).collect()
    assert len(rows) == 5
    assert len({r["n_total"] for r in rows}) == 1
    assert all(0 <= r["probability"] <= 1 for r in rows)


def _rank_ok(values, p, got, slack_rel=0.001):
    n = len(values)
    pos = 1 + (n - 1) * p
    vs = sorted(values)
    ranks = [i + 1 for i, v in enumerate(vs) if v == got]
    return any(abs(r - pos) <= slack_rel * n + 1 for r in ranks)


def test_approx_quartiles_within_rank_error(spark, sf001):
    from panelstat.plans.profile import profile_of

    vals = [r[0] for r in profile_of(spark, sf001).select("renewable_electricity").collect()]
    q = distributions.approx_renewable_quartiles(spark, sf001).first()
    assert q["n"] == len(vals)
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        assert _rank_ok(vals, p, q[name]), name
    assert q["q1"] <= q["median"] <= q["q3"]


def test_approx_deciles_within_rank_error(spark, sf001):
    energy = kept_panel(read_table(spark, sf001, "energy"))
    out = distributions.approx_measure_deciles(spark, sf001).collect()
    assert len(out) == 45
    for m in ("hydro_electricity", "solar_electricity"):
        vals = [r[0] for r in energy.select(m).where(F.col(m).isNotNull() & ~F.isnan(m)).collect()]
        rows = sorted((r for r in out if r["measure"] == m), key=lambda r: r["p"])
        assert all(r["n"] == len(vals) for r in rows)
        for r in rows:
            assert _rank_ok(vals, r["p"], r["value"]), (m, r["p"])
        assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)


def test_approx_entities_by_year(spark, sf001):
    energy = read_table(spark, sf001, "energy")
    exact = {r["ano"]: (r["n"], r["e"]) for r in energy.groupBy("ano").agg(F.count("*").alias("n"), F.count_distinct("country_id").alias("e")).collect()}
    got = {r["ano"]: r for r in distributions.approx_entities_by_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for year, (n, e) in exact.items():
        assert got[year]["n_rows"] == n
        assert abs(got[year]["n_entities"] - e) <= 0.05 * e


def test_column_checks_on_odd(spark, odd):
    out = {r["column"]: r for r in quality.energy_column_checks(spark, odd).collect()}
    energy = read_table(spark, odd, "energy")
    assert len(out) == 16
    assert out["hydro_electricity"]["n_null"] == energy.where(F.col("hydro_electricity").isNull()).count()
    assert out["hydro_electricity"]["n_nan"] == energy.where(F.isnan("hydro_electricity")).count()
    assert out["country"]["min_value"] is None
