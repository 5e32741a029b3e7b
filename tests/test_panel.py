"""The gap-free panel, trends and the regression on rows made up for the tests, against direct computations."""

import math
import random
from datetime import datetime
from itertools import combinations
from statistics import NormalDist, median

import numpy as np
import pytest

from panelstat.operators.inference import linear_regression
from panelstat.operators.panel import fill_gaps, latest_values, yearly_trends
from panelstat.plans import correlations, panel
from panelstat.session import new_run_folder
from panelstat.sources.schemas import SCHEMAS

NAN = float("nan")


def report(entity, code, year, hour=0, **measures):
    values = {"country_id": entity, "country": f"E{entity}", "iso_code": code, "ano": year, "loaded_at": datetime(2024, 1, 1, hour), **measures}
    return tuple(values.get(f.name) for f in SCHEMAS["energy"])


def stored(spark, reports, countries):
    path = new_run_folder(spark, "test-panel")
    spark.createDataFrame(reports, SCHEMAS["energy"]).write.parquet(f"{path}/energy.parquet")
    country = [tuple({"id": i, "country_name": f"E{i}", "region": r}.get(f.name) for f in SCHEMAS["country"]) for i, r in countries]
    spark.createDataFrame(country, SCHEMAS["country"]).write.parquet(f"{path}/country.parquet")
    return path


REPORTS = [
    report(1, " abc", 2001, wind_electricity=2.0, population=10),
    report(1, "ABC ", 2001, 5, wind_electricity=NAN, population=12),
    report(1, "ABC", 2001, 3, wind_electricity=3.0),
    report(1, "ABC", 2001, 3, wind_electricity=4.0),
    report(1, "Abc", 2003, wind_electricity=None, solar_electricity=1.0),
    report(1, "ABC", 2005, wind_electricity=8.0, solar_electricity=3.0),
    report(1, "ABC", 2006),
    report(2, "X", 2002, wind_electricity=1.0),
    report(3, "Y", 1999, wind_electricity=1.0),
    report(3, "vir ", 2003, wind_electricity=1.0),
    report(224, "Z", 2003, wind_electricity=1.0),
    report(None, "Z", 2003, wind_electricity=1.0),
    report(4, "W", 2002, wind_electricity=5.0, hydro_electricity=5.0),
]


def test_gaps_are_filled_between_known_years_only(spark):
    rows = {(r.country_id, r.iso_code, r.ano): r for r in panel.yearly_panel_build(spark, stored(spark, REPORTS * 2, [])).collect()}
    assert set(rows) == {(1, "ABC", y) for y in range(2001, 2007)} | {(2, "X", 2002), (4, "W", 2002)}
    mine = [rows[1, "ABC", y] for y in range(2001, 2007)]
    assert [r.wind_electricity for r in mine] == [4, 5, 6, 7, 8, None]
    assert [r.solar_electricity for r in mine] == [None, None, 1, 2, 3, None]
    assert [r.population for r in mine] == [12, None, None, None, None, None]
    assert [r.n_filled for r in mine] == [0, 1, 1, 2, 0, 0]


def test_an_entity_in_two_regions_counts_once_in_the_world(spark):
    countries = [(1, "NORTH "), (1, "SOUTH"), (1, "SOUTH"), (2, "SOUTH")]
    rows = {(r.region, r.ano, r.source): r for r in panel.regional_generation_by_year(spark, stored(spark, REPORTS, countries)).collect()}
    assert {r for r, _, _ in rows} == {None, "NORTH ", "SOUTH"} and len(rows) == 3 * 6 * 8
    for region, n, made in ((None, 2, 6.0), ("NORTH ", 1, 5.0), ("SOUTH", 2, 6.0)):
        wind = rows[region, 2002, "wind"]
        assert (wind.n_entities, wind.generation, wind.share) == (n, made, 1.0)
    assert rows[None, 2003, "wind"].share == pytest.approx(6 / 7) and rows[None, 2006, "wind"].share is None


def test_no_task_holds_the_regions_of_all_countries(spark, capsys):
    panel.regional_generation_by_year(spark, stored(spark, REPORTS, [(1, "NORTH")])).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
    # Filling the gaps and the join share one order: deliveries are sorted twice to find the latest, then once by year.
    assert plan.count("- Sort [") == 3


def test_gaps_are_filled_with_one_sort(spark, capsys):
    few = spark.createDataFrame([(1, 2000, 1.0), (1, 2003, 4.0)], "id int, year int, v double")
    filled = fill_gaps(few, ["id"], "year", ["v"])
    assert sorted(map(tuple, filled.collect())) == [(1, 2000, 1.0, 0), (1, 2001, 2.0, 1), (1, 2002, 3.0, 1), (1, 2003, 4.0, 0)]
    capsys.readouterr()
    filled.explain()
    assert capsys.readouterr().out.count("- Sort [") == 1


def plain_trend(points):
    n = len(points)
    if n < 2:
        return n, None, None, None
    slopes = [(v - u) / (b - a) for (a, u), (b, v) in combinations(sorted(points), 2)]
    s = sum((x > 0) - (x < 0) for x in slopes)
    values = [v for _, v in points]
    ties = sum(m * (m - 1) * (2 * m + 5) for m in (values.count(v) for v in set(values)))
    spread = math.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18)
    return n, median(slopes), s, 2 * NormalDist().cdf(-(abs(s) - 1) / spread) if s else 1.0


def test_trends_equal_all_pairs_of_years(spark):
    rng = random.Random(3)
    series = [[(y, float(rng.choice([0, 0, 1, 2, 7, 1000]))) for y in rng.sample(range(1990, 2025), n)] for n in (0, 1, 2, 2, 3, 5, 8, 13, 30)]
    series += [[(y, 4.0) for y in range(9)], [(y, 2.0 * y) for y in range(9)]]
    rows = [(k, y, v) for k, points in enumerate(series) for y, v in points] + [(k, 1900, None) for k in range(len(series))]
    df = spark.createDataFrame(rows, "id int, year int, v double").repartition(5)
    found = {r.id: (r.n, r.slope, r.s, r.p_value) for r in yearly_trends(df, ["id"], "year", ["v"]).collect()}
    assert len(found) == len(series)
    for k, points in enumerate(series):
        assert found[k] == pytest.approx(plain_trend(points), abs=1e-12), k


def test_trends_of_delivered_values(spark, sf0001):
    rows = panel.entity_generation_trends(spark, sf0001).collect()
    values = panel.delivered_values(spark, sf0001).collect()
    assert len(rows) == 9 * len({(r.country_id, r.iso_code) for r in values})
    for r in rows[::37]:
        points = [(v.ano, v[r.measure]) for v in values if (v.country_id, v.iso_code) == (r.country_id, r.iso_code) and v[r.measure] is not None]
        assert (r.n, r.slope, r.s, r.p_value) == pytest.approx(plain_trend(points), abs=1e-9)


def test_latest_values_and_gaps_of_an_empty_panel(spark):
    none = spark.createDataFrame([], "id int, year int, at timestamp, v double")
    assert fill_gaps(latest_values(none, ["id", "year"], ["v"], "at"), ["id"], "year", ["v"]).collect() == []


def least_squares(data):
    """Coefficients, their errors and the explained share, by solving for the standardised columns directly."""
    z = (data - data.mean(axis=0)) / data.std(axis=0)
    x, y = z[:, :-1], z[:, -1]
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ b
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (left @ left) / (len(z) - z.shape[1]))
    return b, error, 1 - left @ left / (y @ y)


def test_regression_equals_direct_solution(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 3)) * [1, 1e9, 1e-3] + [5, 3e9, 0]
    x[:, 2] += 1e-12 * x[:, 1]
    y = x @ [1.0, 2e-9, -300.0] + rng.normal(size=60)
    rows = [tuple(map(float, r)) for r in np.column_stack((x, y))]
    df = spark.createDataFrame(rows + [(None, 1.0, 1.0, 1.0)], "a double, b double, c double, y double").repartition(7)
    b, error, explained = least_squares(np.column_stack((x, y)))
    found = linear_regression(df, "y", ["a", "b", "c"]).collect()
    assert [r.n for r in found] == [60] * 3 and [r.predictor for r in found] == ["a", "b", "c"]
    assert [r.coefficient for r in found] == pytest.approx(b) and [r.std_error for r in found] == pytest.approx(error)
    assert [r.r_squared for r in found] == pytest.approx([explained] * 3) and all(0 <= r.p_value <= 1 for r in found)


@pytest.mark.parametrize(
    "make",
    [
        lambda k: (float(k), 3.0 * k + 1, float(k * k)),  # dependent
        lambda k: (float(k), 0.1, float(k * k)),  # constant predictor
        lambda k: (float(k), float(k * k), 0.1),  # constant outcome
    ],
)
def test_regression_without_a_unique_fit_is_null(spark, make):
    df = spark.createDataFrame([make(k) for k in range(20)], "a double, b double, y double").repartition(4)
    assert [tuple(r)[1:] for r in linear_regression(df, "y", ["a", "b"]).collect()] == [(20, None, None, None, None)] * 2


def test_regression_of_few_rows_and_of_a_perfect_fit(spark):
    df = spark.createDataFrame([(float(k), float(k * k), 2.0 * k - k * k) for k in range(9)], "a double, b double, y double")
    found = linear_regression(df, "y", ["a", "b"]).collect()
    assert [(r.std_error, r.p_value, r.r_squared) for r in found] == [(0.0, None, 1.0)] * 2
    for n in (0, 1, 3):
        assert [tuple(r)[1:] for r in linear_regression(df.limit(n), "y", ["a", "b"]).collect()] == [(n, None, None, None, None)] * 2


def test_driver_regression_of_the_profile(spark, sf001):
    profile = correlations.profile_of(spark, sf001).select(*correlations.DRIVERS, correlations.TOTAL).toPandas().dropna()
    for c in ("pop_density", "literacy_pct"):
        profile[c] = profile[c].str.strip().str.replace(",", ".").astype(float)
    b, error, explained = least_squares(profile.to_numpy(dtype=float))
    found = correlations.renewable_driver_regression(spark, sf001).collect()
    assert {r.n for r in found} == {len(profile)} and [r.predictor for r in found] == list(correlations.DRIVERS)
    assert [r.coefficient for r in found] == pytest.approx(b) and [r.std_error for r in found] == pytest.approx(error)
    assert [r.r_squared for r in found] == pytest.approx([explained] * 5)
