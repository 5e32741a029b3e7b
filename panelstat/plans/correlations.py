"""GDP per capita against source production: correlations and scatter points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.operators.inference import correlation_matrix, linear_regression, pearson_correlation
from panelstat.operators.quality import parse_decimal_comma
from panelstat.operators.summaries import correlation_pairs
from panelstat.plans.probabilities import PROFILE_CTE
from panelstat.plans.profile import ENTITY, GDP, REGION, TOTAL, profile_of, shared_profile
from panelstat.plans.sampling import SAMPLE_CTE, sample_of

# Measures in the order the scatter grid shows them.
SCATTER_MEASURES = (
    "avg_hydro_electricity",
    "avg_wind_electricity",
    "avg_solar_electricity",
    "avg_nuclear_electricity",
    "avg_biofuel_electricity",
)
# Variables of the correlation matrix, in order.
MATRIX_VARIABLES = (
    GDP,
    "avg_biofuel_electricity",
    "avg_hydro_electricity",
    "avg_wind_electricity",
    "avg_solar_electricity",
    "avg_nuclear_electricity",
    TOTAL,
)

# What may drive renewable production, all attributes of the country table.
DRIVERS = (GDP, "population", "area_sq_mi", "pop_density", "literacy_pct")


def renewable_driver_regression(spark: SparkSession, folder: str) -> DataFrame:
    """How renewable production depends on GDP per capita, population, area, density and literacy together."""
    profile = profile_of(spark, folder)
    numbers = {c: parse_decimal_comma(F.col(c)) for c in ("pop_density", "literacy_pct")}
    return linear_regression(profile.withColumns(numbers), TOTAL, DRIVERS)


def gdp_correlations(profile: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pearson r and p of GDP per capita against each source mean, optionally per group."""
    return pearson_correlation(profile, GDP, SCATTER_MEASURES, by=by)


def gdp_source_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and two-sided p of GDP per capita against each source mean."""
    return gdp_correlations(profile_of(spark, folder))


def gdp_correlation_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The GDP correlations computed within each region."""
    return gdp_correlations(profile_of(spark, folder), by=(REGION,))


def source_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise correlations among GDP per capita, the five source means and the total."""
    return correlation_matrix(profile_of(spark, folder), MATRIX_VARIABLES)


def gdp_source_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter-plot points: one (x = GDP, y = source mean) per profile row and source."""
    return correlation_pairs(profile_of(spark, folder), ["country_id", "iso_code", ENTITY], GDP, SCATTER_MEASURES)


def sample_vs_population_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The GDP correlations over the whole profile and over its repeatable sample, side by side."""
    profile = shared_profile(spark, folder)
    pop = gdp_correlations(profile).select(
        "measure", F.col("n").alias("n_population"), F.col("r").alias("r_population")
    )
    smp = gdp_correlations(sample_of(profile)).select(
        "measure", F.col("n").alias("n_sample"), F.col("r").alias("r_sample")
    )
    return pop.join(smp, "measure", "full").select(
        "measure", "n_population", "r_population", "n_sample", "r_sample",
        (F.col("r_sample") - F.col("r_population")).alias("difference"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables energy and country.  The two-sided
# Student-t p-value is computed independently of the library's continued
# fraction: p = 1 - 2 G / sqrt(pi) * integral of cos^(dof-1) from 0 to
# atan(|t| / sqrt(dof)), G = Gamma((dof+1)/2) / Gamma(dof/2), by Simpson's rule.
# ---------------------------------------------------------------------------

def student_t_p_sql(source: str, keys: str) -> str:
    """SELECT ``keys``, p_value FROM ``source`` (which has columns ``keys``, t and dof)."""
    upper = "atan(abs(t) / sqrt(dof))"
    return f"""SELECT {keys}, CASE WHEN t IS NULL OR dof IS NULL OR dof <= 0 THEN NULL ELSE least(1.0, greatest(0.0,
         1 - 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * ({upper} / 6000)
             * sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos({upper} * i / 2000), dof - 1)))) END AS p_value
FROM {source}, range(0, 2001) r(i)
GROUP BY {keys}, t, dof"""


def pearson_sql(pairs: list[tuple[str, str]], source: str = "p", by: str = "", label: str = "measure",
                both: bool = False) -> str:
    """Rows (by..., label(s), n, r, p_value) for each (x, y) pair over relation ``source``."""
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    names = "'{a}' AS var_a, '{b}' AS var_b" if both else "'{b}' AS " + label
    parts = " UNION ALL ".join(
        f"SELECT {key}{names.format(a=x, b=y)}, regr_count({y}, {x}) AS n, regr_sxx({y}, {x}) AS sxx, "
        f"regr_syy({y}, {x}) AS syy, regr_sxy({y}, {x}) AS sxy FROM {source} {group}"
        for x, y in pairs
    )
    labels = "var_a, var_b" if both else label
    keys = f"{key}{labels}"
    return f"""m AS ({parts}),
rr AS (SELECT {keys}, CAST(n AS BIGINT) AS n,
              CASE WHEN n < 2 OR sxx <= 0 OR syy <= 0 THEN NULL
                   ELSE least(1.0, greatest(-1.0, sxy / sqrt(sxx * syy))) END AS r FROM m),
tt AS (SELECT {keys}, n, r, CASE WHEN n >= 3 AND r IS NOT NULL AND abs(r) < 1
                                 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t,
              CAST(n - 2 AS DOUBLE) AS dof FROM rr),
pp AS ({student_t_p_sql('tt', keys)})
SELECT {keys}, rr.n, rr.r,
       CASE WHEN rr.n < 3 OR rr.r IS NULL THEN NULL WHEN abs(rr.r) >= 1 THEN 0.0 ELSE pp.p_value END AS p_value
FROM rr JOIN pp USING ({keys})"""


GDP_SOURCE_CORRELATIONS_SQL = f"WITH {PROFILE_CTE}, " + pearson_sql([(GDP, m) for m in SCATTER_MEASURES])

GDP_CORRELATION_BY_REGION_SQL = f"WITH {PROFILE_CTE}, " + pearson_sql([(GDP, m) for m in SCATTER_MEASURES], by="region")

SOURCE_CORRELATION_MATRIX_SQL = f"WITH {PROFILE_CTE}, " + pearson_sql(
    [(a, b) for i, a in enumerate(MATRIX_VARIABLES) for b in MATRIX_VARIABLES[i + 1:]], both=True
)

GDP_SOURCE_SCATTER_POINTS_SQL = f"WITH {PROFILE_CTE} " + " UNION ALL ".join(
    f"SELECT country_id, iso_code, country_name, '{m}' AS measure, CAST(gdp_per_capita AS DOUBLE) AS x, {m} AS y FROM p"
    for m in SCATTER_MEASURES
)


def _n_r_sql(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST(regr_count({m}, {GDP}) AS BIGINT) AS n, "
        f"CASE WHEN regr_count({m}, {GDP}) < 2 OR regr_sxx({m}, {GDP}) <= 0 OR regr_syy({m}, {GDP}) <= 0 THEN NULL "
        f"ELSE least(1.0, greatest(-1.0, regr_sxy({m}, {GDP}) / sqrt(regr_sxx({m}, {GDP}) * regr_syy({m}, {GDP})))) END AS r "
        f"FROM {source}"
        for m in SCATTER_MEASURES
    )


SAMPLE_VS_POPULATION_CORRELATIONS_SQL = f"""WITH {SAMPLE_CTE},
a AS ({_n_r_sql('p')}), b AS ({_n_r_sql('smp')})
SELECT a.measure, a.n AS n_population, a.r AS r_population, b.n AS n_sample, b.r AS r_sample,
       b.r - a.r AS difference
FROM a JOIN b USING (measure)"""
