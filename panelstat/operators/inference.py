"""Correlation and hypothesis tests as one aggregate of mergeable moments.

Each statistic is computed from sums that Spark merges across partitions
(``regr_sxx``/``regr_sxy`` and friends, conditional ``avg``/``var_samp``), so a
test over a billion rows is one partial aggregate per task plus a one-row
finish; the p-values are column expressions on that finished row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.functions.columns import clamp
from panelstat.functions.distributions import normal_two_sided_p, with_pearson_p, with_student_t_p
from panelstat.operators.cohorts import running_sums


def _pearson_from_moments(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when((n < 2) | (sxx <= 0) | (syy <= 0), F.lit(None).cast("double")).otherwise(r)
    return clamp(r, -1.0, 1.0)


def pearson_correlation(df: DataFrame, x: str, ys: Sequence[str], by: Sequence[str] = (),
                        measure: str = "measure") -> DataFrame:
    """``(by..., measure, n, r, p_value)`` of ``x`` against each of ``ys``; incomplete pairs drop.

    r is NULL when n < 2 or a side is constant; p is two-sided under Student's t
    with n - 2 degrees of freedom, 0 at |r| = 1, NULL when n < 3.
    """
    xc = F.col(x).cast("double")
    aggs = []
    for i, y in enumerate(ys):
        yc = F.col(y).cast("double")
        aggs += [
            F.regr_count(yc, xc).alias(f"__n{i}"),
            F.regr_sxx(yc, xc).alias(f"__sxx{i}"),
            F.regr_syy(yc, xc).alias(f"__syy{i}"),
            F.regr_sxy(yc, xc).alias(f"__sxy{i}"),
        ]
    agg = df.groupBy(*by).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(y).alias("measure"),
                    F.col(f"__n{i}").alias("n"),
                    F.col(f"__sxx{i}").alias("sxx"),
                    F.col(f"__syy{i}").alias("syy"),
                    F.col(f"__sxy{i}").alias("sxy"),
                )
                for i, y in enumerate(ys)
            ]
        )
    )
    m = agg.select(*by, rows.alias("m")).select(*by, "m.*")
    m = m.withColumn("r", _pearson_from_moments(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")))
    m = with_pearson_p(m.select(*by, F.col("measure").alias(measure), F.col("n").cast("long").alias("n"), "r"), "r", "n")
    return m


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """``(var_a, var_b, n, r, p_value)`` for every unordered pair, var_a earlier in ``variables``;
    all pairs come from one aggregate."""
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, yb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(yb, xa).alias(f"__n{i}"),
            F.regr_sxx(yb, xa).alias(f"__sxx{i}"),
            F.regr_syy(yb, xa).alias(f"__syy{i}"),
            F.regr_sxy(yb, xa).alias(f"__sxy{i}"),
        ]
    agg = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("var_a"),
                    F.lit(b).alias("var_b"),
                    F.col(f"__n{i}").alias("n"),
                    F.col(f"__sxx{i}").alias("sxx"),
                    F.col(f"__syy{i}").alias("syy"),
                    F.col(f"__sxy{i}").alias("sxy"),
                )
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    m = agg.select(rows.alias("m")).select("m.*")
    m = m.withColumn("r", _pearson_from_moments(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")))
    return with_pearson_p(m.select("var_a", "var_b", F.col("n").cast("long").alias("n"), "r"), "r", "n")


def welch_aggregates(value: Column, cohort: Column, suffix: str = "") -> list[Column]:
    """The per-cohort count, mean and sample variance a Welch test needs."""
    return [
        F.count(F.when(cohort, value)).alias(f"n_top{suffix}"),
        F.count(F.when(~cohort, value)).alias(f"n_rest{suffix}"),
        F.avg(F.when(cohort, value)).alias(f"mean_top{suffix}"),
        F.avg(F.when(~cohort, value)).alias(f"mean_rest{suffix}"),
        F.var_samp(F.when(cohort, value)).alias(f"var_top{suffix}"),
        F.var_samp(F.when(~cohort, value)).alias(f"var_rest{suffix}"),
    ]


def with_welch(df: DataFrame, n1: str, n2: str, m1: str, m2: str, v1: str, v2: str,
               alpha: float = 0.05) -> DataFrame:
    """Adds ``t, dof, p_value, p_greater, reject`` of Welch's unequal-variance test.

    With u = s^2 / n per cohort: t = (m1 - m2) / sqrt(u1 + u2) and
    dof = (u1 + u2)^2 / (u1^2 / (n1 - 1) + u2^2 / (n2 - 1)).  All five are NULL
    when a cohort has fewer than 2 values or both variances are 0.
    """
    N1, N2 = F.col(n1), F.col(n2)
    u = df.select("*", (F.col(v1) / N1).alias("__u1"), (F.col(v2) / N2).alias("__u2"))
    s = F.col("__u1") + F.col("__u2")
    undefined = (N1 < 2) | (N2 < 2) | s.isNull() | (s <= 0)
    u = u.select(
        "*",
        F.when(undefined, F.lit(None).cast("double")).otherwise((F.col(m1) - F.col(m2)) / F.sqrt(s)).alias("t"),
        F.when(undefined, F.lit(None).cast("double"))
        .otherwise(s * s / (F.col("__u1") ** 2 / (N1 - 1) + F.col("__u2") ** 2 / (N2 - 1)))
        .alias("dof"),
    ).drop("__u1", "__u2")
    u = with_student_t_p(u, "t", "dof")
    p = F.col("p_value")
    return u.select(
        "*",
        F.when(F.col("t") > 0, p / 2).otherwise(F.lit(1.0) - p / 2).alias("p_greater"),
        (p <= F.lit(alpha)).alias("reject"),
    )


def welch_t_test(df: DataFrame, value: str, cohort: str, alpha: float = 0.05,
                 by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_top, n_rest, mean_top, mean_rest, t, dof, p_value, p_greater, reject)``.

    Rows with a NULL cohort are in neither group; ``p_value`` and ``reject`` are
    two-sided, ``p_greater`` tests top > rest.
    """
    agg = df.groupBy(*by).agg(*welch_aggregates(F.col(value), F.col(cohort)))
    return welch_select(agg, by, alpha)


def welch_select(agg: DataFrame, keep: Sequence, alpha: float = 0.05) -> DataFrame:
    """From per-cohort moments to ``(keep..., n_top, n_rest, mean_top, mean_rest, t, dof,
    p_value, p_greater, reject)``."""
    base = agg.select(
        *keep,
        F.col("n_top").cast("long").alias("n_top"),
        F.col("n_rest").cast("long").alias("n_rest"),
        "mean_top",
        "mean_rest",
        "var_top",
        "var_rest",
    )
    out = with_welch(base, "n_top", "n_rest", "mean_top", "mean_rest", "var_top", "var_rest", alpha)
    return out.drop("var_top", "var_rest")


def welch_t_test_each(df: DataFrame, values: Sequence[str], cohort: str, alpha: float = 0.05,
                      measure: str = "measure") -> DataFrame:
    """Welch's test of each column in ``values`` between the cohorts, from one aggregate."""
    c = F.col(cohort)
    aggs = []
    for i, v in enumerate(values):
        aggs += welch_aggregates(F.col(v), c, f"__{i}")
    agg = df.agg(*aggs)
    fields = ["n_top", "n_rest", "mean_top", "mean_rest", "var_top", "var_rest"]
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(v).alias(measure), *[F.col(f"{f}__{i}").alias(f) for f in fields])
                for i, v in enumerate(values)
            ]
        )
    )
    m = agg.select(rows.alias("m")).select("m.*")
    return welch_select(m, [measure], alpha)


def _settled(value: Column, scale: Column) -> Column:
    """``value``, or 0 where it is only the rounding error of a difference of numbers as large as ``scale``."""
    return F.when(F.abs(value) > scale * 1e-12, value).when(value.isNotNull(), 0.0)


def welch_without_each(df: DataFrame, entity: str, value: str, cohort: str, alpha: float = 0.05) -> DataFrame:
    """Welch's test and the ratio of means with the rows of one entity left out, for every entity in turn.

    Returns ``(entity, n_top, n_rest, ratio, t, p_value, changes_result)``, the
    last telling whether the test then decides otherwise than over all rows.
    Means and variances can be taken apart as they can be merged, so each
    entity's own are taken out of the whole, and no test reads the rows again.
    Rows with a NULL cohort don't count.
    """
    rows = df.where(F.col(cohort).isNotNull())
    moments = welch_aggregates(F.col(value), F.col(cohort))
    whole = rows.agg(*moments).withColumns({"spread_top": F.col("var_top"), "spread_rest": F.col("var_rest")})
    whole = welch_select(whole, ["spread_top", "spread_rest"], alpha)
    own = rows.groupBy(entity).agg(*moments)
    all_rows = whole.select(F.struct(*[F.col(c).alias(f"all_{c}") for c in whole.columns])).scalar()
    both = own.withColumn("__whole", all_rows).select("*", "__whole.*")

    def left(side: str) -> list[Column]:
        n, all_n = F.col(f"n_{side}"), F.col(f"all_n_{side}")
        rest = all_n - n
        mean, apart = F.col(f"all_mean_{side}"), F.coalesce(F.col(f"mean_{side}") - F.col(f"all_mean_{side}"), F.lit(0.0))
        shift = apart * F.try_divide(n, rest)
        spread = F.coalesce(F.col(f"all_spread_{side}"), F.lit(0.0)) * (all_n - 1)
        own_spread = F.coalesce(F.col(f"var_{side}"), F.lit(0.0)) * F.greatest(n - 1, F.lit(0))
        without = spread - own_spread - apart * shift * all_n
        return [
            rest.alias(f"n_{side}"),
            _settled(mean - shift, F.abs(mean) + F.abs(shift)).alias(f"mean_{side}"),
            F.when(rest > 1, F.greatest(_settled(without, spread), F.lit(0.0)) / (rest - 1)).alias(f"var_{side}"),
        ]

    tests = welch_select(both.select(entity, "all_reject", *left("top"), *left("rest")), [entity, "all_reject"], alpha)
    return tests.select(
        entity, "n_top", "n_rest", F.try_divide("mean_top", "mean_rest").alias("ratio"), "t", "p_value",
        (F.col("reject") != F.col("all_reject")).alias("changes_result"),
    )


#: Share of a predictor's variance that the others must leave unexplained for it to count as independent of them.
_INDEPENDENT = 1e-11
#: Unexplained shares of variance below this are rounding errors of a perfect fit.
_ROUNDING = 1e-13


def _sweep(matrix: Column, pivot: Column, width: int) -> Column:
    """One step of Gauss-Jordan elimination of a square matrix, given row by row as one array.

    After a step for each predictor, their block holds its inverse, the last
    column the coefficients and the last cell what stays unexplained.  All cells
    are NULL once a pivot shows that a predictor depends on earlier ones.
    """
    def cell(row: Column, column: Column) -> Column:
        return F.get(matrix, row * width + column)

    d = F.when(cell(pivot, pivot) > _INDEPENDENT, cell(pivot, pivot))

    def swept(value: Column, place: Column) -> Column:
        row, column = F.floor(place / width).cast("int"), place % width
        return (
            F.when((row == pivot) & (column == pivot), 1 / d)
            .when(row == pivot, value / d)
            .when(column == pivot, -value / d)
            .otherwise(value - cell(row, pivot) * cell(pivot, column) / d)
        )

    return F.transform(matrix, swept)


def linear_regression(df: DataFrame, outcome: str, predictors: Sequence[str]) -> DataFrame:
    """``(predictor, n, coefficient, std_error, p_value, r_squared)`` of a least-squares fit with intercept.

    Rows with a NULL in any of the columns don't count.  All variables are
    standardised, so coefficients are in standard deviations and don't depend
    on units.  The fit needs only the variables' covariances, which come from
    one mergeable aggregate.  Everything but ``n`` is NULL with no degree of
    freedom left, a constant variable or linearly dependent predictors, and
    ``p_value`` also for a coefficient without error.
    """
    names = [*predictors, outcome]
    width = len(names)
    complete = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(names)]).dropna()
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    moments = complete.agg(F.count("*").alias("n"), *[F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}_{j}") for i, j in pairs])

    def correlation(i: int, j: int) -> Column:
        i, j = min(i, j), max(i, j)
        spread = F.sqrt(F.col(f"c{i}_{i}")) * F.sqrt(F.col(f"c{j}_{j}"))
        return F.when(spread > 0, F.lit(1.0) if i == j else F.col(f"c{i}_{j}") / spread)

    dof = F.col("n") - width
    matrix = F.array(*[correlation(i, j) for i in range(width) for j in range(width)])
    solved = moments.select("n", F.when(dof > 0, matrix).alias("m")).select(
        "n", F.aggregate(F.sequence(F.lit(0), F.lit(width - 2)), F.col("m"), lambda m, k: _sweep(m, k, width)).alias("m")
    )
    left = F.get("m", F.lit(width * width - 1))
    left = F.when(left.isNotNull(), F.when(left > _ROUNDING, left).otherwise(0.0))
    rows = [
        F.struct(F.lit(name).alias("predictor"), F.get("m", F.lit(i * width + width - 1)).alias("coefficient"), F.get("m", F.lit(i * width + i)).alias("inverse"))
        for i, name in enumerate(predictors)
    ]
    fitted = solved.select("n", left.alias("left"), F.inline(F.array(*rows))).select(
        "predictor", "n", "coefficient", F.sqrt(F.col("left") * F.col("inverse") / F.when(dof > 0, dof)).alias("std_error"), (1 - F.col("left")).alias("r_squared"), dof.alias("dof")
    )
    tested = with_student_t_p(fitted.withColumn("t", F.when(F.col("std_error") > 0, F.col("coefficient") / F.col("std_error"))), "t", "dof")
    return tested.select("predictor", "n", "coefficient", "std_error", "p_value", "r_squared")


def rank_sum_test(df: DataFrame, value: str, cohort: str, alpha: float = 0.05) -> DataFrame:
    """One row ``(n_top, n_rest, u, p_superior, z, p_value, p_greater, reject)`` of the Mann-Whitney test.

    ``u`` counts the pairs of a top and a rest row in which the top value is
    larger, ties half; they follow from running counts per distinct value, so
    no pairs are formed.  z has the usual correction for ties.  Rows without a
    value or cohort don't count.  With an empty cohort all but the counts and
    ``u`` are NULL; with a single value in both, ``z`` and what follows from it are.
    """
    v, c = F.col(value), F.col(cohort)
    counts = df.where(v.isNotNull() & c.isNotNull()).groupBy(v.alias("v")).agg(
        F.count_if(c).alias("top"), F.count_if(~c).alias("rest")
    )
    m = (F.col("top") + F.col("rest")).cast("double")
    sums = running_sums(counts, "v", ["rest"]).agg(
        F.coalesce(F.sum("top"), F.lit(0)).alias("n_top"),
        F.coalesce(F.sum("rest"), F.lit(0)).alias("n_rest"),
        F.coalesce(F.sum(F.col("top") * (F.col("rest_so_far") - F.col("rest") / 2)), F.lit(0.0)).alias("u"),
        F.sum(m * m * m - m).alias("ties"),
        F.count("*").alias("values"),
    )
    pairs = F.col("n_top").cast("double") * F.col("n_rest")
    n = (F.col("n_top") + F.col("n_rest")).cast("double")
    spread = F.sqrt(pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    tested = sums.select(
        "n_top", "n_rest", "u",
        F.try_divide(F.col("u"), pairs).alias("p_superior"),
        F.when((pairs > 0) & (F.col("values") > 1), (F.col("u") - pairs / 2) / spread).alias("z"),
    )
    p = F.col("p_value")
    return tested.withColumn("p_value", normal_two_sided_p(F.col("z"))).select(
        "*", F.when(F.col("z") > 0, p / 2).otherwise(F.lit(1.0) - p / 2).alias("p_greater"), (p <= F.lit(alpha)).alias("reject")
    )
