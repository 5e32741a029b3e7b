"""Distribution functions against independent methods."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstat.functions.distributions import binomial_pmf, binomial_upper_tail, with_pearson_p, with_student_t_p


def t_two_sided_by_integration(t: float, dof: float) -> float:
    """P(|T| >= |t|) from Simpson's rule on the substitution t = sqrt(dof) tan(phi)."""
    upper = math.atan(abs(t) / math.sqrt(dof))
    phi = np.linspace(0.0, upper, 20001)
    w = np.ones_like(phi)
    w[1:-1:2] = 4
    w[2:-1:2] = 2
    integral = (upper / 20000 / 3) * float(np.sum(w * np.cos(phi) ** (dof - 1)))
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(math.pi)
    return 1 - 2 * c * integral


POINTS = [(0.0, 5.0), (0.5, 1.0), (1.0, 2.0), (2.0, 10.0), (-2.5, 3.5), (4.0, 30.0), (1.3, 483.0),
          (3.1, 2000.0), (8.0, 12.0), (0.2, 15000.0)]


def test_student_t_against_integration(spark):
    df = spark.createDataFrame([(float(t), float(d)) for t, d in POINTS], "t double, dof double")
    rows = with_student_t_p(df, "t", "dof").collect()
    for r in rows:
        assert r["p_value"] == pytest.approx(t_two_sided_by_integration(r["t"], r["dof"]), abs=1e-9), (r["t"], r["dof"])


def test_student_t_closed_forms(spark):
    ts = [0.1, 0.7, 1.0, 3.0, 12.0]
    df = spark.createDataFrame([(t, d) for t in ts for d in (1.0, 2.0)], "t double, dof double")
    for r in with_student_t_p(df, "t", "dof").collect():
        t, d = r["t"], r["dof"]
        exact = 1 - 2 / math.pi * math.atan(abs(t)) if d == 1 else 1 - abs(t) / math.sqrt(2 + t * t)
        assert r["p_value"] == pytest.approx(exact, abs=1e-12)


def test_student_t_meets_the_normal_limit(spark):
    df = spark.createDataFrame([(t, d) for t in (0.0, 0.3, 2.0, 6.0) for d in (1e10, 1e12)], "t double, dof double")
    for r in with_student_t_p(df, "t", "dof").collect():
        assert r["p_value"] == pytest.approx(math.erfc(r["t"] / math.sqrt(2)), rel=1e-7, abs=1e-9)
        assert abs(r["p_value"] - math.erfc(r["t"] / math.sqrt(2))) < 1e-9


def test_far_tails_keep_their_digits(spark):
    # With two degrees of freedom p = 1 - t / sqrt(2 + t^2), about 1 / t^2 for large t.
    df = spark.createDataFrame([(1e4, 2.0), (1e7, 2.0)], "t double, dof double")
    for r in with_student_t_p(df, "t", "dof").collect():
        root = math.sqrt(2 + r["t"] ** 2)
        assert r["p_value"] == pytest.approx(2 / (root * (root + r["t"])), rel=1e-9)


def test_pearson_p_edges(spark):
    df = spark.createDataFrame(
        [(1.0, 10), (-1.0, 10), (0.5, 2), (None, 10), (0.0, 10), (0.6, 27)], "r double, n long"
    )
    rows = with_pearson_p(df, "r", "n").collect()
    p = [r["p_value"] for r in rows]
    assert p[0] == 0.0 and p[1] == 0.0
    assert p[2] is None and p[3] is None
    assert p[4] == pytest.approx(1.0)
    t = 0.6 * math.sqrt(25 / (1 - 0.36))
    assert p[5] == pytest.approx(t_two_sided_by_integration(t, 25.0), abs=1e-9)


def test_binomial_pmf_against_comb(spark):
    cases = [(0.3, 10, k) for k in range(11)] + [(0.01, 1000, 7), (0.5, 60, 30)]
    df = spark.createDataFrame([(p, n, k) for p, n, k in cases], "p double, n int, k int")
    rows = df.select("p", "n", "k", binomial_pmf(F.col("p"), F.col("n"), F.col("k")).alias("pmf")).collect()
    for r in rows:
        exact = math.comb(r["n"], r["k"]) * r["p"] ** r["k"] * (1 - r["p"]) ** (r["n"] - r["k"])
        assert r["pmf"] == pytest.approx(exact, rel=1e-11)


def test_binomial_edges_and_tail(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (0.37,)], "p double")
    ks = F.explode(F.sequence(F.lit(0), F.lit(10))).alias("k")
    rows = df.select("p", ks).select(
        "p", "k", binomial_pmf(F.col("p"), F.lit(10), F.col("k")).alias("pmf"),
        binomial_upper_tail(F.col("p"), F.lit(10), F.col("k")).alias("tail"),
    ).collect()
    by_p = {}
    for r in rows:
        by_p.setdefault(r["p"], []).append(r)
    assert [r["pmf"] for r in by_p[0.0]] == [1.0] + [0.0] * 10
    assert [r["pmf"] for r in by_p[1.0]] == [0.0] * 10 + [1.0]
    assert all(r["pmf"] is None for r in by_p[None])
    mid = by_p[0.37]
    assert sum(r["pmf"] for r in mid) == pytest.approx(1.0, abs=1e-12)
    assert mid[0]["tail"] == pytest.approx(1.0, abs=1e-12)
    assert mid[7]["tail"] == pytest.approx(sum(r["pmf"] for r in mid[7:]), abs=1e-15)
