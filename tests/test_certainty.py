"""Closest names, independence tests, influence and bootstrap intervals against direct computations."""

import math
import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstat.functions.distributions import chi_square_tail
from panelstat.operators.events import independence_tests
from panelstat.operators.inference import welch_t_test, welch_without_each
from panelstat.operators.names import closest_names
from panelstat.operators.resampling import intervals, resample_counts, resampled_sums
from panelstat.plans import cohorts, report
from panelstat.plans.profile import shared_profile


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_equal_all_pairs(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("abé\U0001f600") for _ in range(rng.randrange(9))) for _ in range(300)} | {"republic of " + c for c in "xyz"}
    known, names = set(sorted(words)[::3]), set(sorted(words)[1::3]) | {"", "republik ofx", "q" * 400}
    expected = {}
    for name in names:
        best = min(edits(name, k) for k in known)
        if best <= 2:
            expected[name] = (best, sorted((k for k in known if edits(name, k) == best), key=lambda k: k.encode()))
    tables = [spark.createDataFrame([(w,) for w in sorted(t)], "name string") for t in (names, known)]
    assert {r.name: (r.distance, r.matches) for r in closest_names(*tables).collect()} == expected and expected
    assert closest_names(tables[0], tables[1].where("false")).collect() == []


def test_chi_square_tail(spark):
    """Against closed forms for 1, 2 and 4 degrees of freedom, and tabulated 5 % points."""
    rows = [(x, d) for x in (0.0, 0.01, 1.0, 7.5, 90.0) for d in (1, 2, 4)] + [(19.675, 11), (38.885, 26), (None, 3)]
    df = spark.createDataFrame(rows, "x double, dof int")
    found = [r[0] for r in df.select(chi_square_tail(F.col("x"), F.col("dof"))).collect()]
    exact = {1: lambda x: math.erfc(math.sqrt(x / 2)), 2: lambda x: math.exp(-x / 2), 4: lambda x: math.exp(-x / 2) * (1 + x / 2)}
    assert found[:15] == pytest.approx([exact[d](x) for x, d in rows[:15]], rel=1e-9)
    assert found[15:17] == pytest.approx([0.05, 0.05], abs=1e-5) and found[17] is None


def test_independence_equals_sums_over_all_cells(spark):
    rng = random.Random(2)
    rows = []
    for k in range(400):
        a = rng.random() < 0.4
        rows.append((f"E{k}", a, rng.random() < (0.7 if a else 0.3), rng.random() < 0.1, rng.random() < 0.5, True))
    events = {c: F.col(c) for c in "abcde"}
    df = spark.createDataFrame(rows + rows[:50], "name string, a boolean, b boolean, c boolean, d boolean, e boolean")
    found = {r.combination: r for r in independence_tests(df, "name", events).collect()}
    shares = [sum(r[i] for r in rows) / 400 for i in range(1, 6)]
    assert len(found) == 26
    for size in (2, 3, 4, 5):
        for chosen in combinations(range(5), size):
            r = found[" and ".join(f"Set{i + 1}" for i in chosen)]
            expect = {cell: 400 * math.prod(shares[i] if there else 1 - shares[i] for i, there in zip(chosen, cell)) for cell in product((True, False), repeat=size)}
            assert r.min_expected == pytest.approx(min(expect.values())) and r.dof == 2**size - size - 1
            if 4 in chosen:
                assert r.chi_square is r.p_value is r.p_adjusted is r.reject is None
                continue
            count = {cell: sum(tuple(row[i + 1] for i in chosen) == cell for row in rows) for cell in expect}
            assert r.chi_square == pytest.approx(sum((count[c] - expect[c]) ** 2 / expect[c] for c in expect))
    tested = sorted((r.p_value, r.p_adjusted) for r in found.values() if r.p_value is not None)
    raised = [min(1, (len(tested) - k) * p) for k, (p, _) in enumerate(tested)]
    assert [a for _, a in tested] == pytest.approx([max(raised[: k + 1]) for k in range(len(raised))])
    assert found["Set1 and Set2"].reject and not found["Set3 and Set4"].reject
    none = independence_tests(df.where("false"), "name", events).collect()
    assert len(none) == 26 and {tuple(r[1:3]) + tuple(r[4:]) for r in none} == {(None,) * 5}


def test_influence_equals_recomputing_without_each(spark):
    rng = random.Random(3)
    rows = [(f"E{k % 17}", rng.choice([0.0, 1.0, 5.5, 1e6]), rng.choice([True, False, None])) for k in range(60)] + [("big", 1e9, True), ("out", 3.0, None)]
    for chosen in (rows, [("a", 1e9, True), ("b", 5.0, True), ("b", 5.0, True), ("c", 7.0, False), ("c", 0.0, False), ("d", 0.0, False), ("d", 0.0, False)]):
        df = spark.createDataFrame(chosen, "name string, v double, top boolean")
        result = welch_t_test(df, "v", "top").first().reject
        found = {r.name: r for r in welch_without_each(df, "name", "v", "top").collect()}
        assert set(found) == {n for n, _, t in chosen if t is not None}
        for name, r in found.items():
            direct = welch_t_test(df.where(F.col("name") != name), "v", "top").first()
            ratio = direct.mean_top / direct.mean_rest if direct.mean_top is not None and direct.mean_rest else None
            assert (r.n_top, r.n_rest) == (direct.n_top, direct.n_rest)
            for got, exact in ((r.ratio, ratio), (r.t, direct.t), (r.p_value, direct.p_value)):
                assert got is exact is None or got == pytest.approx(exact, rel=1e-6), name
            assert r.changes_result == (None if None in (direct.reject, result) else direct.reject != result)


def test_influence_on_the_cohort_test(spark, sf0001):
    found = cohorts.top20_test_influence(spark, sf0001).collect()
    whole = cohorts.top20_gdp_welch_test(spark, sf0001).first()
    assert len(found) == len({r.country_name for r in found}) and max(r.n_top for r in found) == whole.n_top


def test_resample_counts_are_poisson_and_independent():
    counts = resample_counts(np.arange(2000, dtype=np.int64), 500)
    assert counts.mean() == pytest.approx(1, abs=0.01) and counts.var() == pytest.approx(1, abs=0.02)
    assert (counts == 0).mean() == pytest.approx(math.exp(-1), abs=0.005)
    assert np.abs(np.corrcoef(counts[:40])[np.triu_indices(40, 1)]).max() < 0.25


def test_intervals_do_not_depend_on_partitions_and_cover(spark):
    rng = np.random.default_rng(5)
    covered = 0
    for trial in range(20):
        rows = [(f"{trial}-{k}", 1.0, float(v)) for k, v in enumerate(rng.normal(10, 3, size=80))]
        df = spark.createDataFrame(rows, "name string, n double, v double")
        mean = {"mean": F.try_divide("v", "n"), "never": F.lit(None).cast("double")}
        first, never = sorted(intervals(resampled_sums(df.repartition(3), "name", ["n", "v"], 1000), mean).collect())
        assert tuple(never) == ("never", None, None, None) and first.estimate == pytest.approx(np.mean([r[2] for r in rows]))
        if trial == 0:
            assert first in intervals(resampled_sums(df.orderBy("v").repartition(7), "name", ["n", "v"], 1000), mean).collect()
        covered += first.lower <= 10 <= first.upper
    assert covered >= 16


def test_report_intervals_hold_the_report(spark, sf0001):
    found = {r.statistic: r for r in report.statistics_report_intervals(spark, sf0001).collect()}
    answers = {r.statistic: r.value for r in report.report_of(shared_profile(spark, sf0001)).collect()}
    assert len(found) == 13
    for name, r in found.items():
        assert r.estimate == pytest.approx(answers[name], abs=1e-9) and r.lower <= r.estimate <= r.upper, name
