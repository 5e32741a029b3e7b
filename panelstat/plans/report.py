"""The analysis's printed answers as one table of named values, end to end.

The raw tables are read once into the profile, which is written as a table;
every statistic is then computed from the stored profile, and the report is
written as a table too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.functions.columns import clamp
from panelstat.functions.distributions import binomial_pmf
from panelstat.operators import events as ev
from panelstat.operators.cohorts import cohort_means, kth_largest, top_k_split
from panelstat.operators.inference import welch_t_test
from panelstat.operators.resampling import intervals, resampled_sums
from panelstat.plans import cohorts, correlations, probabilities, sampling
from panelstat.plans.correlations import SCATTER_MEASURES, gdp_correlations
from panelstat.plans.profile import ENTITY, GDP, TOTAL, profile_of, shared_profile, store_profile
from panelstat.plans.sampling import sizes_of
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table


def _named(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("statistic"), F.col(c).cast("double").alias("value")) for n, c in pairs]))
    return df.select(rows.alias("r")).select("r.*")


def report_of(profile: DataFrame) -> DataFrame:
    """The 20 named statistics of a profile, one row each."""
    probs = ev.event_probabilities(profile, ENTITY, ev.source_events()).select(
        F.concat(F.lit("p_"), F.col("event")).alias("statistic"), F.col("probability").alias("value")
    )
    union = ev.union_probability(profile, ENTITY, ev.source_events(), F.col("wind"), F.col("hydro") & F.col("solar"))
    union = _named(union, [("p_wind_or_hydro_solar", "p_exact"), ("p_wind_or_hydro_solar_reference", "p_independent")])
    given = ev.conditional_probability(profile, ENTITY, ev.source_events()["nuclear"], ev.source_events()["hydro"])
    given = _named(given, [("p_nuclear_given_hydro", "probability")])
    nuclear = ev.event_probabilities(profile, ENTITY, {"nuclear": ev.source_events()["nuclear"]})
    pmf = nuclear.select(binomial_pmf(F.col("probability"), F.lit(10), F.lit(7)).alias("pmf"))
    pmf = _named(pmf, [("p_nuclear_7_of_10", "pmf")])
    corr = gdp_correlations(profile).select(
        F.concat(F.lit("r_gdp_"), F.regexp_extract(F.col("measure"), r"^avg_([a-z]+)_", 1)).alias("statistic"),
        F.col("r").alias("value"),
    )
    cutoff = _named(kth_largest(profile, GDP, 20), [("gdp_top20_cutoff", "cutoff")])
    split = top_k_split(profile, GDP, 20)
    welch = _named(welch_t_test(split, TOTAL, "is_top"), [("welch_p_value", "p_value")])
    ratio = _named(cohort_means(split, TOTAL, "is_top"), [("top20_mean_ratio", "ratio")])
    sizes = _named(
        sizes_of(profile),
        [("renewable_stddev_pop", "sigma"), ("sample_size", "n_required"), ("sample_size_reference", "n_margin_scaled")],
    )
    out = probs
    for part in (union, given, pmf, corr, cutoff, welch, ratio, sizes):
        out = out.unionByName(part)
    return out


def statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis's 20 printed answers as one stored table, from one read of the raw tables."""
    run = new_run_folder(spark, "report")
    profile = store_profile(profile_of(spark, folder), f"{run}/profile")
    return write_table(report_of(profile), f"{run}/report")


def interval_statistics(profile: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """One row of sums per entity, and the report's answers as expressions of such sums.

    GDP and production are taken relative to their means, which changes no
    correlation but keeps its sums small.
    """
    split = top_k_split(profile, GDP, 20)
    centre = profile.agg(F.struct(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in (GDP, *SCATTER_MEASURES)])).scalar()
    x, top, total = F.col(GDP) - centre[GDP], F.col("is_top"), F.col(TOTAL)
    sums = {"n_top": F.count(F.when(top, total)), "sum_top": F.sum(F.when(top, total)), "n_rest": F.count(F.when(~top, total)), "sum_rest": F.sum(F.when(~top, total))}
    sums |= {"n": F.count(x), "x": F.sum(x), "xx": F.sum(x * x)}
    for i, measure in enumerate(SCATTER_MEASURES):
        y = F.when(x.isNotNull(), F.col(measure) - centre[measure])
        sums |= {f"y{i}": F.sum(y), f"yy{i}": F.sum(y * y), f"xy{i}": F.sum(x * y)}
    events = {e: F.bool_or(F.coalesce(holds, F.lit(False))) for e, holds in ev.source_events().items()}
    entities = split.groupBy(ENTITY).agg(*[c.alias(n) for n, c in (sums | events).items()])
    entities = entities.withColumns({"entities": F.lit(1), "wind_or_hydro_solar": F.expr("wind or (hydro and solar)"), "nuclear_and_hydro": F.expr("nuclear and hydro")})
    flags = [*events, "wind_or_hydro_solar", "nuclear_and_hydro"]
    entities = entities.withColumns({c: F.col(c).cast("int") for c in flags})

    def correlation(i: int) -> Column:
        n = F.when(F.col("n") >= 2, F.col("n"))
        xx, yy = (F.col(s) - F.col(c) * F.col(c) / n for s, c in (("xx", "x"), (f"yy{i}", f"y{i}")))
        varied = (xx > F.col("xx") * 1e-12) & (yy > F.col(f"yy{i}") * 1e-12)
        return F.when(varied, clamp((F.col(f"xy{i}") - F.col("x") * F.col(f"y{i}") / n) / F.sqrt(xx * yy), -1.0, 1.0))

    answers = {f"p_{c}": F.try_divide(c, "entities") for c in flags[:-1]}
    answers["p_nuclear_given_hydro"] = F.try_divide("nuclear_and_hydro", "hydro")
    answers |= {f"r_gdp_{m.split('_')[1]}": correlation(i) for i, m in enumerate(SCATTER_MEASURES)}
    answers["top20_mean_ratio"] = F.try_divide(F.try_divide("sum_top", "n_top"), F.try_divide("sum_rest", "n_rest"))
    return entities.select(ENTITY, "entities", *flags, *sums), answers


def statistics_report_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """95 % bootstrap intervals of the report's probabilities, correlations and ratio of means.

    Entities are drawn with all their profile rows; the top-20 cohorts stay
    those of the whole profile.
    """
    entities, answers = interval_statistics(shared_profile(spark, folder))
    return intervals(resampled_sums(entities, ENTITY, entities.columns[1:]), answers)


# Reference SQL (DuckDB): the report assembled from each question's own reference SQL.
STATISTICS_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT 'p_' || event AS statistic, probability AS value FROM ({probabilities.SOURCE_EVENT_PROBABILITIES_SQL})",
        f"SELECT 'p_wind_or_hydro_solar', p_exact FROM ({probabilities.WIND_OR_HYDRO_SOLAR_PROBABILITY_SQL})",
        f"SELECT 'p_wind_or_hydro_solar_reference', p_independent FROM ({probabilities.WIND_OR_HYDRO_SOLAR_PROBABILITY_SQL})",
        f"SELECT 'p_nuclear_given_hydro', probability FROM ({probabilities.NUCLEAR_GIVEN_HYDRO_PROBABILITY_SQL})",
        f"SELECT 'p_nuclear_7_of_10', pmf FROM ({probabilities.NUCLEAR_SEVEN_OF_TEN_BINOMIAL_SQL})",
        f"SELECT 'r_gdp_' || regexp_extract(measure, '^avg_([a-z]+)_', 1), r FROM ({correlations.GDP_SOURCE_CORRELATIONS_SQL})",
        f"SELECT 'gdp_top20_cutoff', CAST(cutoff AS DOUBLE) FROM ({cohorts.GDP_TOP20_CUTOFF_SQL})",
        f"SELECT 'welch_p_value', p_value FROM ({cohorts.TOP20_GDP_WELCH_TEST_SQL})",
        f"SELECT 'top20_mean_ratio', ratio FROM ({cohorts.TOP20_GDP_MEAN_RATIO_SQL})",
        f"SELECT 'renewable_stddev_pop', sigma FROM ({sampling.RENEWABLE_SAMPLE_SIZE_SQL})",
        f"SELECT 'sample_size', CAST(n_required AS DOUBLE) FROM ({sampling.RENEWABLE_SAMPLE_SIZE_SQL})",
        f"SELECT 'sample_size_reference', CAST(n_margin_scaled AS DOUBLE) FROM ({sampling.RENEWABLE_SAMPLE_SIZE_SQL})",
    ]
)
