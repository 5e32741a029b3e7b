"""Effects within entities, clusters and report histories on rows made up for the tests, against direct computations."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest

from panelstat.operators.clusters import similar_groups
from panelstat.operators import history
from panelstat.operators.history import history_schema, merge_in_order, merge_versions
from panelstat.operators.within import within_regression
from panelstat.plans import generation
from panelstat.session import new_run_folder
from panelstat.streaming.state import PartitionedVersionedTable


def dummy_regression(points):
    """Entities, points, coefficient and its error, from a column for every entity and period."""
    sizes = {e: sum(p[0] == e for p in points) for e, *_ in points}
    points = [p for p in points if sizes[p[0]] > 1]
    entities, periods = (sorted({p[i] for p in points}) for i in (0, 1))
    constants = np.array([[e == p[0] for e in entities] + [t == p[1] for t in periods] for p in points], dtype=float)
    x, y = (np.array([p[i] for p in points]) for i in (2, 3))
    u, v = (z - constants @ np.linalg.lstsq(constants, z, rcond=None)[0] for z in (x, y))
    b = (u @ v) / (u @ u)
    scores = [sum(u[i] * (v[i] - b * u[i]) for i, p in enumerate(points) if p[0] == e) for e in entities]
    g = len(entities)
    return g, len(points), b, np.sqrt(sum(s * s for s in scores) * g / (g - 1)) / (u @ u)


def test_effect_within_entities_equals_a_constant_for_each(spark):
    rng = random.Random(5)
    rows = []
    for e in range(30):
        # Two groups of entities that share no period, and entities with one period.
        years = rng.sample(range(2000, 2008) if e % 2 else range(2010, 2016), rng.choice([1, 2, 4, 6]))
        for t in years:
            x = 1e4 * e + t + rng.gauss(0, 3)
            rows.append((e, t, x, 2 * x + 1e5 * e - 50 * t + rng.gauss(0, 5), None if rng.random() < 0.3 else rng.gauss(0, 1)))
    df = spark.createDataFrame([*rows, (99, 2001, None, 1.0, 1.0), (98, None, 1.0, 1.0, 1.0)], "e int, t int, x double, y double, z double").repartition(5)
    found = {r.outcome: r for r in within_regression(df, ["e"], "t", ["y", "z"], "x").collect()}
    for name, column in (("y", 3), ("z", 4)):
        r = found[name]
        expected = dummy_regression([(p[0], p[1], p[2], p[column]) for p in rows if p[column] is not None])
        assert (r.n_entities, r.n, r.coefficient, r.std_error) == pytest.approx(expected, rel=1e-6)
        assert 0 <= r.p_value <= 1


def test_effect_within_entities_without_a_unique_fit(spark):
    schema = "e int, t int, x double, y double"

    def fit(rows):
        (r,) = within_regression(spark.createDataFrame(rows, schema), ["e"], "t", ["y"], "x").collect()
        return tuple(r)[1:]

    assert fit([]) == (0, 0, None, None, None)
    assert fit([(1, t, float(t * t), 1.0) for t in range(5)]) == (1, 5, None, None, None)
    # The regressor is an entity's constant plus a period's.
    assert fit([(e, t, 0.1 * e + 0.3 * t * t, float(e * t)) for e in range(4) for t in range(5)]) == (4, 20, None, None, None)
    # Two entities deviate from the periods' constants by opposite amounts, so their errors cancel out.
    n_entities, n, b, error, p = fit([(e, t, 0.1 * (e + 1) * t * t, (e + 0.7) * t + 0.01 * t**3) for e in range(2) for t in range(6)])
    assert (n_entities, n, error, p) == (2, 12, 0.0, None) and b is not None


def cost(points, centres):
    return np.min([((points - c) ** 2).sum(axis=1) for c in centres], axis=0).sum()


def check_clusters(rows, k, best):
    values, cluster = np.array([r.v for r in rows]), np.array([r.cluster for r in rows])
    centres = np.array([values[cluster == i].mean(axis=0) for i in range(1, k + 1)])
    apart = np.sqrt(((values[:, None] - centres) ** 2).sum(axis=2))
    own = apart[np.arange(len(rows)), cluster - 1]
    assert [r.distance for r in rows] == pytest.approx(own, abs=1e-9)
    assert (own <= apart.min(axis=1) + 0.001).all()
    assert (own**2).sum() <= 1.1 * best


@pytest.mark.parametrize("sample_rows", [300, 10_000])
def test_clusters_are_tight_and_the_same_in_every_run(spark, sample_rows):
    rng = np.random.default_rng(6)
    centres = rng.random((6, 3)) * 10
    # One cluster has most of the rows, another very few.
    sizes = [2500, 300, 100, 60, 30, 4]
    points = np.vstack([c + rng.normal(size=(n, 3)) * 0.1 for c, n in zip(centres, sizes)])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id int, v array<double>")
    first = similar_groups(df.repartition(7), ["id"], "v", 6, 3, sample_rows=sample_rows).orderBy("id").collect()
    check_clusters(first, 6, cost(points, centres))
    again = similar_groups(df.orderBy("v").coalesce(2), ["id"], "v", 6, 3, sample_rows=sample_rows).orderBy("id").collect()
    assert [(r.id, r.cluster) for r in again] == [(r.id, r.cluster) for r in first]


def test_few_different_rows_form_a_cluster_each(spark):
    rows = [(i, [[0.1, 0.9], [0.5, 0.5], [1.0, 0.0]][i % 3]) for i in range(20)]
    df = spark.createDataFrame(rows, "id int, v array<double>")
    found = similar_groups(df, ["id"], "v", 6, 2).collect()
    assert len({(tuple(r.v), r.cluster) for r in found}) == len({r.cluster for r in found}) == 3
    assert max(r.distance for r in found) == pytest.approx(0, abs=1e-9)
    assert similar_groups(df.limit(0), ["id"], "v", 6, 2).collect() == []


def test_energy_mixes(spark, sf0001):
    rows = generation.energy_mix_clusters(spark, sf0001).collect()
    assert {r.cluster for r in rows} == set(range(1, 7))
    assert all(sum(r.shares) == pytest.approx(1) and len(r.shares) == 8 for r in rows)


def plain_history(rows):
    """Versions by key, one delivery after another; None is the lowest value."""
    found = {}
    for key, mine in groupby(sorted(rows, key=lambda r: (str(r[:2]), r[2])), key=lambda r: r[:2]):
        versions = []
        for at, same in groupby(mine, key=lambda r: r[2]):
            best = max(((r[4], r[3]) for r in same), key=lambda c: [(v is not None, v or 0) for v in c])
            if not versions or versions[-1][0] != best:
                versions.append((best, at))
        ends = [at for _, at in versions[1:]] + [None]
        found[key] = [(b, a, n + 1, at, end) for n, (((a, b), at), end) in enumerate(zip(versions, ends))]
    return found


@pytest.mark.parametrize("batch_days", [7, 45, 10_000])
def test_history_does_not_depend_on_batches(spark, batch_days):
    rng = random.Random(8)
    start = datetime(2020, 1, 20)
    rows = [
        (rng.choice([1, 2, None]), rng.choice([2000, None]), start + timedelta(hours=12 * rng.randrange(160)), rng.choice([1, 2]), rng.choice([5.0, 6.0, None]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "id int, year int, at timestamp, a int, b double")
    table = PartitionedVersionedTable(spark, new_run_folder(spark, "test-history"), history_schema(df, "at"), "year")
    # The later half lands in a second run.
    for part in (df.where("at < '2020-02-20'"), df):
        merge_in_order(table, part, ["id", "year"], "at", "b", batch_days)
    found = {}
    for r in table.read().orderBy("version").collect():
        found.setdefault((r.id, r.year), []).append((r.a, r.b, r.version, r.valid_from, r.valid_to))
    assert found == plain_history(rows)


def test_history_of_records_with_very_many_deliveries(spark, monkeypatch):
    monkeypatch.setattr(history, "MANY_DELIVERIES", 20)
    start = datetime(2020, 1, 20)
    rows = [(1, 2000, start + timedelta(days=k), k // 9 % 2, 5.0) for k in range(60)] + [(2, 2000, start, 1, None)]
    df = spark.createDataFrame(rows, "id int, year int, at timestamp, a int, b double")
    table = PartitionedVersionedTable(spark, new_run_folder(spark, "test-history"), history_schema(df, "at"), "year")
    merge_in_order(table, df, ["id", "year"], "at", "b", 45)
    found = {}
    for r in table.read().orderBy("version").collect():
        found.setdefault((r.id, r.year), []).append((r.a, r.b, r.version, r.valid_from, r.valid_to))
    assert found == plain_history(rows)


def test_a_merge_shuffles_rows_once(spark, capsys):
    df = spark.createDataFrame([(1, 2000, datetime(2020, 1, 20), 1, 5.0)], "id int, year int, at timestamp, a int, b double")
    merged = merge_versions(spark.createDataFrame([], history_schema(df, "at")), df, ["year", "id"], "at", "b")
    capsys.readouterr()
    merged.explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1


def test_a_merge_looks_through_its_deliveries_once_before_it_deals_them_out(spark):
    start = datetime(2020, 1, 20)
    rows = [(k % 5 or None, 2000 if k % 3 else None, start + timedelta(days=k), k % 2, 5.0) for k in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    schema = "id int, year int, at timestamp, a int, b double"
    df = spark.createDataFrame(spark.createDataFrame(rows, schema).rdd.map(counted), schema)
    table = PartitionedVersionedTable(spark, new_run_folder(spark, "test-history"), history_schema(df, "at"), "year")
    merge_in_order(table, df, ["id", "year"], "at", "b", 10_000)
    # Dealing rows out in ranges reads them twice: to find the ranges, and to send the rows.
    assert read.value == 3 * len(rows)
    assert table.read().where("valid_to is null").count() == len({r[:2] for r in rows})
