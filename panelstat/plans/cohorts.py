"""The top-20 GDP per capita cohort against the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.operators.cohorts import (
    cohort_mean_ratio,
    cohort_means,
    descending_positions,
    join_groups,
    kth_largest,
    kth_largest_by,
    kth_largest_value,
    top_k_split,
)
from panelstat.operators.inference import (
    rank_sum_test,
    welch_aggregates,
    welch_select,
    welch_t_test,
    welch_t_test_each,
    welch_without_each,
)
from panelstat.operators.prepare import filter_threshold, select_columns
from panelstat.operators.summaries import box_outliers, box_summary
from panelstat.plans.correlations import student_t_p_sql
from panelstat.plans.probabilities import PROFILE_CTE
from panelstat.plans.profile import ENTITY, GDP, PROFILE_VIEW, REGION, TOTAL, profile_of, shared_profile
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table
from panelstat.sources.views import query_views

K = 20
SPLIT_COLUMNS = ("country_id", "iso_code", ENTITY, GDP, TOTAL)
EACH_VALUE = (
    "avg_biofuel_electricity",
    "avg_hydro_electricity",
    "avg_wind_electricity",
    "avg_solar_electricity",
    "avg_nuclear_electricity",
    TOTAL,
)


def split_of(profile: DataFrame) -> DataFrame:
    """The profile with ``is_top`` for the top-20 GDP per capita cohort."""
    return top_k_split(profile, GDP, K)


def gdp_top20_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The 20th largest GDP per capita among profile rows, repeats counted."""
    return kth_largest(write_table(profile_of(spark, folder).select(GDP), f"{new_run_folder(spark, 'gdp')}/gdp"), GDP, K)


def profile_top20_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile row marked top-20 GDP cohort, rest, or neither (NULL GDP)."""
    return split_of(shared_profile(spark, folder)).transform(select_columns, [*SPLIT_COLUMNS, "is_top"])


def top20_gdp_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The full profile rows of the top-20 GDP cohort, ties at the cutoff included."""
    profile = shared_profile(spark, folder)
    cutoff = kth_largest(profile, GDP, K).first()["cutoff"]
    return query_views(spark, f"SELECT * FROM {PROFILE_VIEW} WHERE {GDP} >= :cutoff", {PROFILE_VIEW: profile}, {"cutoff": cutoff})


def top20_gdp_welch_test(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's test: does mean total renewable production differ between the top-20 GDP cohort and the rest?"""
    profile = shared_profile(spark, folder)
    test = welch_t_test(split_of(profile), TOTAL, "is_top")
    return test.select(kth_largest_value(profile, GDP, K).alias("cutoff"), "*")


def top20_rank_sum_test(spark: SparkSession, folder: str) -> DataFrame:
    """Do top-20 GDP entities tend to make more renewable electricity than the rest?  By ranks, so outliers don't matter.

    Totals are rounded to 9 decimals first, so that equal ones tie.
    """
    split = split_of(shared_profile(spark, folder)).select(F.round(TOTAL, 9).alias(TOTAL), "is_top")
    return rank_sum_test(split, TOTAL, "is_top")


def top20_test_influence(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort test and the ratio of means without each entity in turn; the cohorts stay as they are."""
    return welch_without_each(split_of(shared_profile(spark, folder)), ENTITY, TOTAL, "is_top")


def top20_welch_test_each_source(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's test of the top-20 GDP cohort against the rest for each source mean and the total."""
    profile = shared_profile(spark, folder)
    test = welch_t_test_each(split_of(profile), EACH_VALUE, "is_top")
    return test.select("measure", kth_largest_value(profile, GDP, K).alias("cutoff"), *test.columns[1:])


def top20_gdp_mean_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """How many times larger the top-20 GDP cohort's mean total is than the rest's."""
    profile = shared_profile(spark, folder)
    means = cohort_mean_ratio(split_of(profile), TOTAL, "is_top")
    return means.select(kth_largest_value(profile, GDP, K).alias("cutoff"), "mean_top", "mean_rest", "ratio")


def top20_mean_ratio_each_source(spark: SparkSession, folder: str) -> DataFrame:
    """The top-20 cohort's mean over the rest's mean, for each source and the total."""
    split = split_of(shared_profile(spark, folder))
    c = F.col("is_top")
    agg = split.agg(
        *[F.avg(F.when(c, F.col(v))).alias(f"__t{i}") for i, v in enumerate(EACH_VALUE)],
        *[F.avg(F.when(~c, F.col(v))).alias(f"__r{i}") for i, v in enumerate(EACH_VALUE)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(v).alias("measure"), F.col(f"__t{i}").alias("mean_top"), F.col(f"__r{i}").alias("mean_rest"))
                for i, v in enumerate(EACH_VALUE)
            ]
        )
    )
    m = agg.select(rows.alias("m")).select("m.*")
    return m.withColumn("ratio", F.try_divide(F.col("mean_top"), F.col("mean_rest")))


def top20_renewable_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of total renewable production in the top-20 GDP cohort."""
    top = split_of(shared_profile(spark, folder)).where(F.col("is_top"))
    return box_summary(top, TOTAL)


def top20_renewable_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Top-20 cohort rows whose total lies outside the cohort's box-plot fences."""
    profile = shared_profile(spark, folder)
    top = select_columns(filter_threshold(profile, GDP, ">=", kth_largest_value(profile, GDP, K)), SPLIT_COLUMNS)
    return box_outliers(top, TOTAL)


def cohort_means_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: mean total of the global top-20 GDP cohort and of the rest, and their ratio."""
    return cohort_means(split_of(shared_profile(spark, folder)), TOTAL, "is_top", by=[REGION])


def top_k_by_region_welch_test(spark: SparkSession, folder: str) -> DataFrame:
    """Within each region: Welch's test of the total between the region's own top-20 GDP rows
    and the rest of the region."""
    profile = shared_profile(spark, folder)
    cut = kth_largest_by(profile, GDP, [REGION], K).select(REGION, "cutoff")
    marked = join_groups(profile, cut, [REGION], "left").withColumn("is_top", F.col(GDP) >= F.col("cutoff"))
    agg = marked.groupBy(REGION).agg(F.first("cutoff").alias("cutoff"), *welch_aggregates(F.col(TOTAL), F.col("is_top")))
    return welch_select(agg, [REGION, F.col("cutoff").cast("int").alias("cutoff")])


def gdp_descending_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows numbered by descending GDP per capita, with competition ranks."""
    profile = shared_profile(spark, folder).select("country_id", "iso_code", ENTITY, GDP)
    ranked = descending_positions(
        profile, GDP, ["country_id", "iso_code", ENTITY], new_run_folder(spark, "ranking"), rank="gdp_rank"
    )
    return ranked.select(
        "position", "country_id", "iso_code", ENTITY, GDP, F.col("gdp_rank").cast("long").alias("gdp_rank")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables energy and country.
# ---------------------------------------------------------------------------

_CUT_CTE = """cut AS (
  SELECT CASE WHEN count(*) = 20 THEN min(v) END AS cutoff
  FROM (SELECT gdp_per_capita AS v FROM p WHERE gdp_per_capita IS NOT NULL ORDER BY v DESC LIMIT 20)
)"""
_SPLIT_CTE = "s AS (SELECT p.*, p.gdp_per_capita >= cut.cutoff AS is_top FROM p, cut)"
_BASE = f"WITH {PROFILE_CTE}, {_CUT_CTE}, {_SPLIT_CTE}"

GDP_TOP20_CUTOFF_SQL = f"""WITH {PROFILE_CTE}, {_CUT_CTE}
SELECT CAST(20 AS INTEGER) AS k, (SELECT CAST(count(gdp_per_capita) AS BIGINT) FROM p) AS n_values,
       CAST(cutoff AS INTEGER) AS cutoff FROM cut"""

PROFILE_TOP20_SPLIT_SQL = f"""{_BASE}
SELECT country_id, iso_code, country_name, gdp_per_capita, renewable_electricity, is_top FROM s"""

TOP20_GDP_PROFILES_SQL = f"""{_BASE}
SELECT country_id, iso_code, avg_biofuel_electricity, avg_hydro_electricity, avg_nuclear_electricity,
       avg_solar_electricity, avg_wind_electricity, renewable_electricity, FLG_electricity,
       id, country_name, region, population, area_sq_mi, pop_density, gdp_per_capita, literacy_pct
FROM s WHERE is_top"""

TOP20_GDP_MEAN_RATIO_SQL = f"""{_BASE},
m AS (SELECT avg(CASE WHEN is_top THEN renewable_electricity END) AS mean_top,
             avg(CASE WHEN NOT is_top THEN renewable_electricity END) AS mean_rest FROM s)
SELECT CAST(cutoff AS INTEGER) AS cutoff, mean_top, mean_rest,
       CASE WHEN mean_rest = 0 THEN NULL ELSE mean_top / mean_rest END AS ratio FROM m, cut"""

TOP20_MEAN_RATIO_EACH_SOURCE_SQL = f"{_BASE} " + " UNION ALL ".join(
    f"SELECT '{v}' AS measure, mt AS mean_top, mr AS mean_rest, CASE WHEN mr = 0 THEN NULL ELSE mt / mr END AS ratio "
    f"FROM (SELECT avg(CASE WHEN is_top THEN {v} END) AS mt, avg(CASE WHEN NOT is_top THEN {v} END) AS mr FROM s)"
    for v in EACH_VALUE
)

COHORT_MEANS_BY_REGION_SQL = f"""{_BASE},
m AS (SELECT region, count(CASE WHEN is_top THEN 1 END) AS n_top, count(CASE WHEN NOT is_top THEN 1 END) AS n_rest,
             avg(CASE WHEN is_top THEN renewable_electricity END) AS mean_top,
             avg(CASE WHEN NOT is_top THEN renewable_electricity END) AS mean_rest FROM s GROUP BY region)
SELECT region, CAST(n_top AS BIGINT) AS n_top, CAST(n_rest AS BIGINT) AS n_rest, mean_top, mean_rest,
       CASE WHEN mean_rest = 0 THEN NULL ELSE mean_top / mean_rest END AS ratio FROM m"""

GDP_DESCENDING_RANKING_SQL = f"""WITH {PROFILE_CTE}
SELECT CAST(row_number() OVER (ORDER BY gdp_per_capita DESC NULLS LAST, country_id, iso_code, country_name) AS BIGINT)
       AS position, country_id, iso_code, country_name, gdp_per_capita,
       CASE WHEN gdp_per_capita IS NULL THEN NULL
            ELSE CAST(rank() OVER (ORDER BY gdp_per_capita DESC NULLS LAST) AS BIGINT) END AS gdp_rank
FROM p"""


def box_summary_sql(values: str, by: str = "") -> str:
    """Box summary of ``v`` over relation ``values`` (optionally grouped by ``by``)."""
    key = f"{by}, " if by else ""
    join = f"USING ({by})" if by else "ON true"
    group = f"GROUP BY {by}" if by else ""
    return f"""q AS (
  SELECT {key}count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM {values} {group}
), fz AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
t AS (
  SELECT {key}min(CASE WHEN v >= lower_fence THEN v END) AS whisker_low,
         max(CASE WHEN v <= upper_fence THEN v END) AS whisker_high,
         count_if(v < lower_fence OR v > upper_fence) AS n_out
  FROM {values} JOIN fz {join} {group}
)
SELECT {key}CAST(n AS BIGINT) AS n, q1, median, q3, iqr, lower_fence, upper_fence, whisker_low, whisker_high,
       CASE WHEN n = 0 THEN NULL ELSE CAST(coalesce(n_out, 0) AS BIGINT) END AS n_outliers
FROM fz LEFT JOIN t {join}"""


TOP20_RENEWABLE_BOX_SUMMARY_SQL = f"""{_BASE},
vals AS (SELECT renewable_electricity AS v FROM s WHERE is_top),
{box_summary_sql('vals')}"""

TOP20_RENEWABLE_OUTLIERS_SQL = f"""{_BASE},
vals AS (SELECT renewable_electricity AS v FROM s WHERE is_top),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM vals)
SELECT country_id, iso_code, country_name, gdp_per_capita, renewable_electricity
FROM s, q WHERE is_top AND (renewable_electricity < q1 - 1.5 * (q3 - q1) OR renewable_electricity > q3 + 1.5 * (q3 - q1))"""


def welch_sql(source: str, value: str, cohort: str, keys: str, key_select: str = "") -> str:
    """Welch's test of ``value`` between ``cohort`` true and false over relation ``source``, one row
    per ``keys`` group, with the p-value from :func:`student_t_p_sql`."""
    group = f"GROUP BY {keys}"
    return f"""w0 AS (
  SELECT {keys}{key_select}, count(CASE WHEN {cohort} THEN {value} END) AS n1, count(CASE WHEN NOT {cohort} THEN {value} END) AS n2,
         avg(CASE WHEN {cohort} THEN {value} END) AS m1, avg(CASE WHEN NOT {cohort} THEN {value} END) AS m2,
         var_samp(CASE WHEN {cohort} THEN {value} END) AS v1, var_samp(CASE WHEN NOT {cohort} THEN {value} END) AS v2
  FROM {source} {group}
), w1 AS (
  SELECT *, CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 / n1 + v2 / n2 > 0 THEN (m1 - m2) / sqrt(v1 / n1 + v2 / n2) END AS t,
         CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 / n1 + v2 / n2 > 0
              THEN pow(v1 / n1 + v2 / n2, 2) / (pow(v1 / n1, 2) / (n1 - 1) + pow(v2 / n2, 2) / (n2 - 1)) END AS dof
  FROM w0
), wp AS ({student_t_p_sql('w1', keys)})"""


def _welch_select(keys: str, cutoff: str) -> str:
    return f"""SELECT {cutoff}, CAST(n1 AS BIGINT) AS n_top, CAST(n2 AS BIGINT) AS n_rest, m1 AS mean_top, m2 AS mean_rest,
       t, dof, wp.p_value, CASE WHEN wp.p_value IS NULL THEN NULL WHEN t > 0 THEN wp.p_value / 2 ELSE 1 - wp.p_value / 2 END
       AS p_greater, wp.p_value <= 0.05 AS reject
FROM w1 JOIN wp USING ({keys})"""


TOP20_GDP_WELCH_TEST_SQL = f"""{_BASE}, one AS (SELECT 1 AS g, s.* FROM s),
{welch_sql('one', TOTAL, 'is_top', 'g')}
{_welch_select('g', '(SELECT CAST(cutoff AS INTEGER) FROM cut) AS cutoff')}"""

TOP20_WELCH_TEST_EACH_SOURCE_SQL = f"""{_BASE}, long AS (
  {" UNION ALL ".join(f"SELECT '{v}' AS measure, {v} AS v, is_top FROM s" for v in EACH_VALUE)}
),
{welch_sql('long', 'v', 'is_top', 'measure')}
{_welch_select('measure', 'measure, (SELECT CAST(cutoff AS INTEGER) FROM cut) AS cutoff')}"""

TOP_K_BY_REGION_WELCH_TEST_SQL = f"""WITH {PROFILE_CTE},
ranked AS (SELECT region, gdp_per_capita AS v,
                  row_number() OVER (PARTITION BY region ORDER BY gdp_per_capita DESC) AS rn
           FROM p WHERE gdp_per_capita IS NOT NULL),
rc AS (SELECT region, max(CASE WHEN rn = 20 THEN v END) AS cutoff FROM ranked GROUP BY region),
allr AS (SELECT DISTINCT region FROM p),
cuts AS (SELECT allr.region, rc.cutoff FROM allr LEFT JOIN rc USING (region)),
rs AS (SELECT p.*, cuts.cutoff, p.gdp_per_capita >= cuts.cutoff AS is_top FROM p JOIN cuts USING (region)),
{welch_sql('rs', TOTAL, 'is_top', 'region', ', any_value(cutoff) AS cutoff')}
{_welch_select('region', 'region, CAST(cutoff AS INTEGER) AS cutoff')}"""
