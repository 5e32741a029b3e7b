import math

import pytest
from pyspark.sql import functions as F

from panelstat.functions.distributions import binomial_pmf
from panelstat.operators import events as ev
from panelstat.operators.cohorts import cohort_means, kth_largest, top_k_split
from panelstat.operators.inference import pearson_correlation, welch_t_test
from panelstat.operators.sampling import keyed_sample, population_stddev, sample_size
from panelstat.operators.summaries import box_outliers, box_summary, equal_width_bins
from tests.fixtures import golden_profile

MEASURES = [
    "avg_biofuel_electricity",
    "avg_hydro_electricity",
    "avg_nuclear_electricity",
    "avg_solar_electricity",
    "avg_wind_electricity",
]


@pytest.fixture(scope="module")
def profile(spark):
    return golden_profile(spark).cache()


def test_profile_rows(profile):
    rows = {r["country_id"]: r for r in profile.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    expected = {
        1: (3, 15, 5, 3, 4, 30, 1),
        2: (0, 10, 0, 3, 0, 10, 1),
        3: (2, 0, 3, 0, 2, 7, 1),
        4: (1, 1, 1, 1, 1, 5, 1),
        5: (0, 6, 2, 0, 0, 0, 0),
        6: (0, 0, 0, 0, 0, 0, 0),
        7: (0, 3, 0, 0, 2, 5, 1),
        8: (0, 0.5, 0, 0, 0, 0.5, 1),
    }
    for k, exp in expected.items():
        r = rows[k]
        got = tuple(r[c] for c in MEASURES) + (r["renewable_electricity"], r["FLG_electricity"])
        assert got == pytest.approx(exp), k


def test_event_probabilities(profile):
    rows = ev.event_probabilities(profile, "country_name", ev.source_events()).collect()
    assert [r["event"] for r in rows] == ["biofuel", "hydro", "wind", "solar", "nuclear"]
    assert [r["probability"] for r in rows] == pytest.approx([0.25, 0.5, 0.375, 0.25, 0.375])
    assert {r["n_total"] for r in rows} == {8}


def test_event_members(profile):
    rows = ev.event_members(profile, "country_id", ev.source_events()).collect()
    members = {}
    for r in rows:
        members.setdefault(r["event"], set()).add(r["country_id"])
    assert members == {
        "biofuel": {1, 3},
        "hydro": {1, 2, 5, 7},
        "wind": {1, 3, 7},
        "solar": {1, 2},
        "nuclear": {1, 3, 5},
    }


def test_joint_probabilities(profile):
    rows = {r["combination"]: r for r in ev.joint_probabilities(profile, "country_name", ev.source_events()).collect()}
    assert len(rows) == 26
    r = rows["Set1 and Set2 and Set3"]
    assert r["probability"] == pytest.approx(0.125)
    assert r["probability_first_last"] == pytest.approx(0.25)
    assert r["size"] == 3
    for r in rows.values():
        assert r["probability"] <= r["probability_first_last"] + 1e-12
        if r["size"] == 2:
            assert r["probability"] == r["probability_first_last"]


def test_combination_members_match_counts(profile):
    joint = {r["combination"]: r["n_joint"] for r in ev.joint_probabilities(profile, "country_name", ev.source_events()).collect()}
    members = ev.event_combinations(profile, "country_name", ev.source_events()).groupBy("combination").count().collect()
    got = {r["combination"]: r["count"] for r in members}
    assert got == {k: v for k, v in joint.items() if v > 0}


def test_union_and_conditional(profile):
    u = ev.union_probability(profile, "country_name", ev.source_events(), F.col("wind"), F.col("hydro") & F.col("solar")).first()
    assert u["p_exact"] == pytest.approx(0.5)
    assert u["p_independent"] == pytest.approx(0.53125)
    c = ev.conditional_probability(profile, "country_name", ev.source_events()["nuclear"], ev.source_events()["hydro"]).first()
    assert c["probability"] == pytest.approx(0.5)


def test_binomial(profile, spark):
    p = spark.range(1).select(binomial_pmf(F.lit(0.375), F.lit(10), F.lit(7)).alias("v")).first()["v"]
    assert p == pytest.approx(0.030552037, abs=1e-9)


def test_pearson(profile):
    rows = {r["measure"]: r for r in pearson_correlation(profile, "gdp_per_capita", MEASURES).collect()}
    r_exp = [0.844120, 0.717485, 0.666083, 0.795163, 0.789755]
    p_exp = [0.008397, 0.045103, 0.071326, 0.018321, 0.019724]
    order = [f"avg_{source}_electricity" for source in ("biofuel", "hydro", "wind", "solar", "nuclear")]
    assert [rows[m]["r"] for m in order] == pytest.approx(r_exp, abs=1e-6)
    assert [rows[m]["p_value"] for m in order] == pytest.approx(p_exp, abs=1e-6)
    assert all(rows[m]["n"] == 8 for m in order)


def test_cutoff_split_and_means(profile):
    cut = kth_largest(profile, "gdp_per_capita", 2).first()
    assert cut["cutoff"] == 30000 and cut["n_values"] == 8
    split = top_k_split(profile, "gdp_per_capita", 2)
    top = {r["country_id"] for r in split.where("is_top").collect()}
    assert top == {1, 2, 3}
    m = cohort_means(split, "renewable_electricity", "is_top").first()
    assert m["mean_top"] == pytest.approx(15.666667, abs=1e-6)
    assert m["mean_rest"] == pytest.approx(2.1)
    assert m["ratio"] == pytest.approx(7.460317, abs=1e-6)
    w = welch_t_test(split, "renewable_electricity", "is_top").first()
    assert w["t"] == pytest.approx(1.854431, abs=1e-6)
    assert w["dof"] == pytest.approx(2.108923, abs=1e-6)
    assert w["p_value"] == pytest.approx(0.198255, abs=1e-6)
    assert w["reject"] is False


def test_spread_and_sample_size(profile):
    s = population_stddev(profile, "renewable_electricity").first()
    assert s["stddev_pop"] == pytest.approx(9.259919, abs=1e-6)
    n = sample_size(profile, "country_name", "renewable_electricity", z=1.96, margin=2.0).first()
    assert n["n_required"] == 8 and n["n_margin_scaled"] == 2


def test_keyed_sample(profile):
    kept = {r["country_id"] for r in keyed_sample(profile, "country_id", 0.25, 42).collect()}
    assert kept == {3, 5, 6, 8}
    probs = ev.event_probabilities(keyed_sample(profile, "country_id", 0.25, 42), "country_name", ev.source_events()).collect()
    assert [r["probability"] for r in probs] == pytest.approx([0.25, 0.25, 0.25, 0.0, 0.5])


def test_equal_width_bins(profile):
    rows = {r["country_id"]: r["bin"] for r in equal_width_bins(profile, "renewable_electricity", 36).collect()}
    assert [rows[i] for i in range(1, 9)] == [36, 13, 9, 7, 1, 1, 7, 1]


def test_box_summary(profile):
    b = box_summary(profile, "renewable_electricity").first()
    assert (b["q1"], b["median"], b["q3"]) == pytest.approx((0.375, 5.0, 7.75))
    assert (b["lower_fence"], b["upper_fence"]) == pytest.approx((-10.6875, 18.8125))
    assert (b["whisker_low"], b["whisker_high"]) == pytest.approx((0.0, 10.0))
    assert b["n_outliers"] == 1
    out = [r["country_id"] for r in box_outliers(profile, "renewable_electricity").collect()]
    assert out == [1]


def test_lgamma_sanity(spark):
    from panelstat.functions.distributions import log_gamma

    for z in (0.5, 1.0, 3.7, 25.0, 1e6):
        got = spark.range(1).select(log_gamma(F.lit(z)).alias("v")).first()["v"]
        assert got == pytest.approx(math.lgamma(z), rel=1e-12, abs=1e-12)


def test_small_operators(spark, profile):
    from panelstat.operators.prepare import filter_threshold, group_aggregates
    from panelstat.operators.sampling import compare_sample, sample_probabilities
    from panelstat.sources.views import query_views
    from tests.fixtures import golden_tables

    energy, _ = golden_tables(spark)
    kept = energy.where("ano >= 2000 AND country_id = 2")
    sources = [f"{s}_electricity" for s in ("biofuel", "hydro", "nuclear", "solar", "wind")]
    means = group_aggregates(kept, ["country_id"], sources).first()
    assert means["avg_nuclear_electricity"] == 0.0 and means["avg_hydro_electricity"] == 10.0
    assert means["renewable_electricity"] == 10.0
    assert filter_threshold(profile, "gdp_per_capita", ">=", 30000).count() == 3
    assert filter_threshold(profile, "gdp_per_capita", "<", 30000).count() == 5
    probs = sample_probabilities(profile, "country_name", ev.source_events(), 0.25, 42, "country_id").collect()
    assert [r["probability"] for r in probs] == pytest.approx([0.25, 0.25, 0.25, 0.0, 0.5])
    cmp = {r["event"]: r for r in compare_sample(profile, profile.where("country_id = 1"), "country_name", ev.source_events()).collect()}
    assert cmp["hydro"]["p_sample"] == 1.0 and cmp["hydro"]["difference"] == pytest.approx(0.5)
    out = query_views(spark, "SELECT count(*) AS n FROM energia WHERE gdp_per_capita > :g", {"energia": profile}, {"g": 25000})
    assert out.first()["n"] == 3
