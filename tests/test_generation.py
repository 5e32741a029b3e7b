"""Fossil shares, per-inhabitant correlation and revision impact on rows made up for the tests."""

from datetime import datetime

import duckdb
import pytest

from panelstat.plans import generation
from panelstat.session import new_run_folder
from panelstat.sources.schemas import SCHEMAS

NAN = float("nan")


def report(entity, year, hour=0, population=10, gdp=100.0, made=10.0, coal=None, gas=None, oil=None, wind=0.0, hydro=0.0):
    values = {
        "country_id": entity, "country": f"E{entity}", "iso_code": f"C{entity}", "ano": year, "population": population, "gdp": gdp,
        "electricity_generation": made, "coal_electricity": coal, "gas_electricity": gas, "oil_electricity": oil,
        "wind_electricity": wind, "hydro_electricity": hydro, "solar_electricity": 0.0, "biofuel_electricity": 0.0,
        "nuclear_electricity": 0.0, "loaded_at": datetime(2024, 1, 1, hour),
    }
    return tuple(values[f.name] for f in SCHEMAS["energy"])


@pytest.fixture
def folder(spark):
    def written(rows, ids):
        path = new_run_folder(spark, "test-generation")
        spark.createDataFrame(rows, SCHEMAS["energy"]).write.parquet(f"{path}/energy.parquet")
        country = [tuple({"id": i, "country_name": f"E{i}"}.get(f.name) for f in SCHEMAS["country"]) for i in ids]
        spark.createDataFrame(country, SCHEMAS["country"]).write.parquet(f"{path}/country.parquet")
        return path

    return written


def test_fossil_shares(spark, folder):
    rows = [report(1, 2001, coal=2.0, gas=1.0, oil=1.0), report(1, 2002, coal=4.0, gas=NAN, oil=1.0), report(1, 2003, made=0.0, coal=1.0)]
    rows += [report(2, 2001, made=None, coal=1.0), report(3, 2001, coal=1.0)]
    got = {r.country_id: r for r in generation.fossil_share_profile(spark, folder(rows, [1, 2])).collect()}
    assert set(got) == {1, 2}
    assert (got[1].coal_share, got[1].gas_share, got[1].oil_share, got[1].fossil_share) == pytest.approx((0.3, 0.1, 0.1, 0.4))
    assert got[2].coal_share is None and got[2].fossil_share is None


def test_fossil_shares_match_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("energy", "country"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    key = lambda r: repr([x for x in r if not isinstance(x, float)])
    expected = sorted(con.execute(generation.FOSSIL_SHARE_PROFILE_SQL).fetchall(), key=key)
    got = sorted(map(tuple, generation.fossil_share_profile(spark, sf001).collect()), key=key)
    assert len(got) == len(expected)
    for a, b in zip(got, expected, strict=True):
        assert a == tuple(pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in b)


def test_per_capita_correlation(spark, folder):
    rows = [report(1, 2001, gdp=10.0, made=1.0), report(1, 2001, gdp=30.0, made=3.0), report(2, 2001, gdp=40.0, made=4.0)]
    rows += [report(3, 2001, gdp=60.0, made=6.0), report(4, 2001, population=0), report(5, 2001, gdp=NAN), report(1, 2002, made=None)]
    got = {r.ano: r for r in generation.per_capita_generation_correlation(spark, folder(rows, [1])).collect()}
    assert got[2001].n == 3 and got[2001].r == pytest.approx(1.0) and got[2001].p_value == pytest.approx(0.0, abs=1e-6)
    assert (got[2002].n, got[2002].r, got[2002].p_value) == (0, None, None)


def test_revision_impact(spark, folder):
    rows = [report(1, 2001, 0, wind=1.0), report(1, 2001, 5, wind=4.0), report(1, 2001, 5, wind=2.0, hydro=None), report(1, 2002, wind=1.0)]
    rows += [report(1, 2003, 0, hydro=8.0), report(1, 2003, 1, hydro=None), report(9, 2001)]
    got = {r.measure: r for r in generation.profile_revision_impact(spark, folder(rows, [1, 1])).collect()}
    assert len(got) == 6
    wind, hydro, solar = (got[f"avg_{s}_electricity"] for s in ("wind", "hydro", "solar"))
    assert (wind.value_all, wind.value_latest, wind.n_rows, wind.n_reports) == (pytest.approx(8 / 6), pytest.approx(5 / 3), 6, 3)
    assert (hydro.value_all, hydro.value_latest, hydro.ratio) == (2.0, 0.0, 0.0)
    assert solar.ratio is None


def test_more_events_than_can_be_combined(spark):
    from pyspark.sql import functions as F

    from panelstat.operators.events import event_probabilities, joint_probabilities

    events = {f"e{k}": F.col("x") > k for k in range(40)}
    df = spark.createDataFrame([("a", 5), ("b", 50)], "name string, x int")
    got = {r.event: r.n_event for r in event_probabilities(df, "name", events).collect()}
    assert got["e0"] == 2 and got["e39"] == 1 and len(got) == 40
    with pytest.raises(ValueError):
        joint_probabilities(df, "name", events)
