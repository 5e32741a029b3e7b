"""Edge cases and laws of the operators on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstat.operators import events as ev
from panelstat.operators.cohorts import (
    descending_positions,
    exact_quantiles,
    kth_largest,
    kth_largest_by,
    sort_descending,
    top_k_split,
)
from panelstat.operators.inference import pearson_correlation, rank_sum_test, welch_t_test
from panelstat.operators.prepare import entity_profile, select_columns
from panelstat.operators.sampling import bernoulli_sample, keyed_sample, sample_size
from panelstat.operators.summaries import box_outliers, box_summary, equal_width_bins, histogram
from panelstat.session import new_run_folder
from tests.fixtures import COUNTRY_TYPE, ENERGY_TYPE, golden_profile

PROFILE_COLS = "country_name string, region string, gdp_per_capita int, renewable_electricity double, " + ", ".join(
    f"avg_{s}_electricity double" for s in ("biofuel", "hydro", "nuclear", "solar", "wind")
)


def profile_rows(spark, rows):
    return spark.createDataFrame(rows, PROFILE_COLS)


def test_empty_profile_gives_zero_counts_and_null_probabilities(spark):
    empty = profile_rows(spark, [])
    rows = ev.event_probabilities(empty, "country_name", ev.source_events()).collect()
    assert len(rows) == 5
    assert all(r["n_total"] == 0 and r["n_event"] == 0 and r["probability"] is None for r in rows)
    joint = ev.joint_probabilities(empty, "country_name", ev.source_events()).collect()
    assert len(joint) == 26 and all(r["probability"] is None for r in joint)
    size = sample_size(empty, "country_name", "renewable_electricity").first()
    assert size["n_total"] == 0 and size["sigma"] is None and size["n_required"] is None
    box = box_summary(empty, "renewable_electricity").first()
    assert box["n"] == 0 and box["q1"] is None and box["n_outliers"] is None
    assert histogram(empty, "renewable_electricity").count() == 0


def test_name_on_two_rows_counts_once(spark):
    rows = [("A", "R", 1, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0), ("A", "R", 1, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("B", "R", 1, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    probs = {r["event"]: r for r in ev.event_probabilities(profile_rows(spark, rows), "country_name", ev.source_events()).collect()}
    assert probs["biofuel"]["n_total"] == 2 and probs["biofuel"]["n_event"] == 1


def test_disjoint_events_and_empty_given(spark):
    rows = [("A", "R", 1, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0), ("B", "R", 1, 1.0, 0.0, 2.0, 0.0, 0.0, 0.0)]
    df = profile_rows(spark, rows)
    joint = {r["combination"]: r for r in ev.joint_probabilities(df, "country_name", ev.source_events()).collect()}
    assert joint["Set1 and Set2"]["n_joint"] == 0 and joint["Set1 and Set2"]["probability"] == 0.0
    e = ev.source_events()
    cond = ev.conditional_probability(df, "country_name", e["hydro"], e["solar"]).first()
    assert cond["n_given"] == 0 and cond["probability"] is None


def test_fewer_than_k_values_and_null_gdp(spark):
    rows = [(n, "R", g, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0) for n, g in [("A", 3), ("B", None), ("C", 1)]]
    df = profile_rows(spark, rows)
    cut = kth_largest(df, "gdp_per_capita", 20).first()
    assert cut["cutoff"] is None and cut["n_values"] == 2
    assert all(r["is_top"] is None for r in top_k_split(df, "gdp_per_capita", 20).collect())
    two = {r["country_name"]: r["is_top"] for r in top_k_split(df, "gdp_per_capita", 2).collect()}
    assert two == {"A": True, "B": None, "C": True}


def test_constant_measure_correlation_is_null(spark):
    rows = [(n, "R", g, 1.0, 5.0, float(i), 0.0, 0.0, 0.0) for i, (n, g) in enumerate([("A", 3), ("B", 5), ("C", 9)])]
    out = {r["measure"]: r for r in pearson_correlation(profile_rows(spark, rows), "gdp_per_capita",
                                                         ["avg_biofuel_electricity", "avg_hydro_electricity"]).collect()}
    assert out["avg_biofuel_electricity"]["r"] is None and out["avg_biofuel_electricity"]["p_value"] is None
    assert out["avg_hydro_electricity"]["r"] == pytest.approx(0.9819805060619657)
    bins = [r["bin"] for r in equal_width_bins(profile_rows(spark, rows), "avg_biofuel_electricity").collect()]
    assert bins == [1, 1, 1]


def test_welch_undefined_and_swap(spark):
    one = spark.createDataFrame([(1.0, True), (2.0, False), (3.0, False)], "v double, c boolean")
    w = welch_t_test(one, "v", "c").first()
    assert w["t"] is None and w["p_value"] is None and w["reject"] is None
    flat = spark.createDataFrame([(1.0, True), (1.0, True), (2.0, False), (2.0, False)], "v double, c boolean")
    assert welch_t_test(flat, "v", "c").first()["t"] is None
    data = spark.createDataFrame([(float(i * i % 7), i % 3 == 0) for i in range(30)], "v double, c boolean")
    a = welch_t_test(data, "v", "c").first()
    b = welch_t_test(data.withColumn("c", ~F.col("c")), "v", "c").first()
    assert a["t"] == pytest.approx(-b["t"]) and a["p_value"] == pytest.approx(b["p_value"])


def test_nan_measure_is_null(spark):
    energy = spark.createDataFrame(
        [(1, "AAA", 2001, float("nan"), 2.0, 0.0, 0.0, 0.0), (1, "AAA", 2002, 4.0, 2.0, 0.0, 0.0, 0.0)], ENERGY_TYPE
    )
    country = spark.createDataFrame([(1, "Alfa", "R", 10)], COUNTRY_TYPE)
    r = entity_profile(energy, country).first()
    assert r["avg_biofuel_electricity"] == 4.0 and r["renewable_electricity"] == 6.0


def test_keyed_sample_ignores_partitioning_and_caps_fraction(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "country_id")
    a = {r[0] for r in keyed_sample(df.repartition(1), "country_id", 0.3, 7).collect()}
    b = {r[0] for r in keyed_sample(df.repartition(13, "country_id"), "country_id", 0.3, 7).collect()}
    assert a == b and 450 < len(a) < 750
    assert keyed_sample(df, "country_id", 1.5, 7).count() == 2000


def test_joint_never_exceeds_marginal(spark):
    profile = golden_profile(spark)
    marg = {r["event"]: r["probability"] for r in ev.event_probabilities(profile, "country_name", ev.source_events()).collect()}
    names = list(ev.source_events())
    for r in ev.joint_probabilities(profile, "country_name", ev.source_events()).collect():
        members = [names[int(s[3:]) - 1] for s in r["combination"].split(" and ")]
        assert r["probability"] <= min(marg[m] for m in members) + 1e-12


def test_grouped_equals_per_group(spark):
    rows = [(f"N{i}", f"R{i % 3}", i, float(i % 5), float(i % 4), float(i % 3), 0.0, 2.0, 0.0) for i in range(40)]
    df = profile_rows(spark, rows)
    grouped = {(r["region"], r["event"]): r["probability"]
               for r in ev.event_probabilities(df, "country_name", ev.source_events(), by=["region"]).collect()}
    for region in ("R0", "R1", "R2"):
        one = ev.event_probabilities(df.where(F.col("region") == region), "country_name", ev.source_events()).collect()
        for r in one:
            assert grouped[(region, r["event"])] == pytest.approx(r["probability"])


def test_kth_largest_by_matches_sorting(spark):
    rows = [(f"R{i % 4}", (i * 37) % 23) for i in range(400)] + [("R9", 1)]
    df = spark.createDataFrame(rows, "region string, v int")
    got = {r["region"]: (r["n_values"], r["cutoff"]) for r in kth_largest_by(df, "v", ["region"], 20, salt=5).collect()}
    for region in {r[0] for r in rows}:
        vals = sorted((v for g, v in rows if g == region), reverse=True)
        assert got[region] == (len(vals), vals[19] if len(vals) >= 20 else None)


def test_descending_positions(spark):
    rows = [(i % 7, None if i % 11 == 0 else (i * 13) % 9, f"n{i % 5}") for i in range(120)]
    df = spark.createDataFrame(rows, "a int, g int, name string").repartition(5)
    out = descending_positions(df, "g", ["a", "name"], new_run_folder(spark, "test-ranking"), rank="rank").collect()
    assert sorted(r["position"] for r in out) == list(range(1, 121))
    ordered = sorted(out, key=lambda r: r["position"])
    keys = [((r["g"] is None), -(r["g"] or 0), r["a"], r["name"]) for r in ordered]
    assert keys == sorted(keys)
    for r in out:
        if r["g"] is None:
            assert r["rank"] is None
        else:
            assert r["rank"] == 1 + sum(1 for x in rows if x[1] is not None and x[1] > r["g"])


def test_events_combine_per_entity_not_per_row(spark):
    # "A" is in hydro through one row and in solar through another, so it is in both.
    rows = [("A", "R", 1, 0.0, 0.0, 5.0, 0.0, 0.0, 0.0), ("A", "R", 1, 0.0, 0.0, 0.0, 0.0, 5.0, 0.0),
            ("B", "R", 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    df = profile_rows(spark, rows)
    u = ev.union_probability(df, "country_name", ev.source_events(), F.col("wind"), F.col("hydro") & F.col("solar")).first()
    assert u["n_union"] == 1 and u["p_exact"] == 0.5
    both = ev.event_intersection(df, "country_name", ev.source_events()["hydro"], ev.source_events()["solar"]).collect()
    assert [r["country_name"] for r in both] == ["A"]
    joint = {r["combination"]: r["n_joint"] for r in ev.joint_probabilities(df, "country_name", ev.source_events()).collect()}
    assert joint["Set2 and Set4"] == 1


def test_exact_quantiles_with_a_hot_group(spark):
    # One group holds most rows, many of them tied; another has a single value.
    rows = [("hot", float(i % 17)) for i in range(3000)] + [("cold", float(i)) for i in range(7)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(9)
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75, 0.9], ["g"]).collect()}
    for g in ("hot", "cold", "one"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        for i, p in enumerate([0.25, 0.5, 0.75, 0.9]):
            assert got[g][f"q{i}"] == pytest.approx(float(np.quantile(vals, p)))


def test_quartiles_of_tied_values_and_a_null_group(spark):
    rows = [(None, 0.0)] * 500 + [(None, float(i)) for i in range(100)] + [("a", 3.0), ("a", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    box = {r["g"]: r for r in box_summary(df, "v", ["g"]).collect()}
    vals = np.array([v for g, v in rows if g is None])
    q1, median, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    assert (box[None]["n"], box[None]["q1"], box[None]["median"], box[None]["q3"]) == (600, q1, median, q3)
    assert box[None]["n_outliers"] == int(np.sum(vals > q3 + 1.5 * (q3 - q1)))
    assert (box["a"]["n"], box["a"]["whisker_low"], box["a"]["n_outliers"]) == (1, 3.0, 0)
    assert box["none"]["n"] == 0 and box["none"]["q1"] is None and box["none"]["n_outliers"] is None
    outliers = box_outliers(df, "v", ["g"])
    assert outliers.columns == df.columns and outliers.count() == box[None]["n_outliers"]


def test_approximate_quartiles_keep_their_rank_bound(spark):
    values = [float((i * 7919) % 5003) for i in range(5003)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double").repartition(6)
    box = box_summary(df, "v", ["g"], exact=False, accuracy=100).first()
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert abs(sum(v <= box[name] for v in values) - p * len(values)) <= len(values) / 100 + 1


@pytest.mark.parametrize("cohorts", ["mixed", "one empty", "all equal"])
def test_rank_sum_against_all_pairs(spark, cohorts):
    rows = [(float(i * i % 11) if cohorts != "all equal" else 4.0, i % 3 == 0 and cohorts != "one empty") for i in range(60)]
    df = spark.createDataFrame([*rows, (None, True), (3.0, None)], "v double, c boolean").repartition(5)
    got = rank_sum_test(df, "v", "c").first()
    top, rest = [v for v, c in rows if c], [v for v, c in rows if not c]
    u = sum((a > b) + (a == b) / 2 for a in top for b in rest)
    assert (got["n_top"], got["n_rest"], got["u"]) == (len(top), len(rest), u)
    if cohorts == "one empty":
        assert got["p_superior"] is None
    if cohorts != "mixed":
        assert got["z"] is None and got["p_value"] is None and got["p_greater"] is None and got["reject"] is None
        return
    n, pairs, values = len(rows), len(top) * len(rest), [v for v, _ in rows]
    ties = sum(values.count(v) ** 3 - values.count(v) for v in set(values))
    z = (u - pairs / 2) / math.sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1))))
    assert got["z"] == pytest.approx(z) and got["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)


def test_selected_columns_may_have_odd_names(spark):
    df = spark.createDataFrame([(1, 2)], ["GDP ($ per capita)", "b"])
    assert select_columns(df, ["GDP ($ per capita)"], ["gdp"]).first().asDict() == {"gdp": 1}


def test_kth_largest_of_a_null_group(spark):
    df = spark.createDataFrame([(None, i) for i in range(5)] + [("a", 1)], "g string, v int")
    assert {r["g"]: r["cutoff"] for r in kth_largest_by(df, "v", ["g"], 2).collect()} == {None: 3, "a": None}


def test_repeated_rows_match_plain_grouping(spark):
    from panelstat.operators.quality import repeated_rows

    # Made-up rows: -0.0 next to 0.0, NaN next to NaN, NULLs, and one row repeated three times.
    rows = [(1, -0.0, "a"), (1, 0.0, "a"), (2, float("nan"), None), (2, float("nan"), None),
            (3, 1.5, "b"), (3, 1.5, "b"), (3, 1.5, "b"), (4, 2.0, "c"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "k int, v double, s string").repartition(3)
    got = sorted(((r["k"] is None, r["k"] or 0), r["copies"]) for r in repeated_rows(df).collect())
    plain = df.groupBy("k", "v", "s").count().where("count >= 2")
    exp = sorted(((r["k"] is None, r["k"] or 0), r["count"]) for r in plain.collect())
    assert got == exp


def test_descending_order_puts_nulls_last(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (2,)], "v int")
    assert [r["v"] for r in sort_descending(df, "v").collect()] == [3, 2, 1, None]


def test_keyed_sample_keeps_or_drops_a_key_whole(spark):
    df = spark.range(2000).selectExpr("id div 4 as k")
    kept = bernoulli_sample(df, 0.3, seed=5, key="k")
    sizes = [r["count"] for r in kept.groupBy("k").count().collect()]
    assert set(sizes) == {4} and 100 < len(sizes) < 200
    assert bernoulli_sample(df, 1.5, seed=5, key="k").count() == 2000
