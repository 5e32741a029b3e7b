"""Source-event probabilities on the entity profile.

An entity is a distinct ``country_name`` of the profile, compared exactly as
stored; it is in a source event when any of its rows averages more than 1 TWh
from that source.  Events are numbered 1 biofuel, 2 hydro, 3 wind, 4 solar,
5 nuclear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.functions.columns import format_probability, nan_to_null
from panelstat.functions.distributions import binomial_pmf
from panelstat.operators import events as ev
from panelstat.operators.cohorts import top_k_split
from panelstat.operators.prepare import kept_panel
from panelstat.operators.sampling import distinct_entities
from panelstat.operators.sampling import population_size as entity_count
from panelstat.plans.profile import ENERGY_PROFILE_SQL, ENTITY, GDP, REGION, profile_of, shared_profile
from panelstat.sources.schemas import RENEWABLE_MEASURES
from panelstat.sources.tables import read_table


def source_event_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Share of entities averaging more than 1 TWh from each source: the bar chart's data."""
    return ev.event_probabilities(profile_of(spark, folder), ENTITY, ev.source_events())


def event_members(spark: SparkSession, folder: str) -> DataFrame:
    """The entities in each source event."""
    return ev.event_members(profile_of(spark, folder), ENTITY, ev.source_events())


def hydro_and_solar_members(spark: SparkSession, folder: str) -> DataFrame:
    """The entities in both the hydro and the solar event."""
    return ev.event_intersection(profile_of(spark, folder), ENTITY, ev.source_events()["hydro"], ev.source_events()["solar"])


def entity_event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entity: its membership in each source event, a bitmask and a count."""
    return ev.entity_flags(profile_of(spark, folder), ENTITY, ev.source_events())


def conditional_probability_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """P(event | given) for every ordered pair of different source events."""
    return ev.conditional_matrix(profile_of(spark, folder), ENTITY, ev.source_events())


def nuclear_given_hydro_probability(spark: SparkSession, folder: str) -> DataFrame:
    """P(nuclear | hydro) over entities."""
    out = ev.conditional_probability(profile_of(spark, folder), ENTITY, ev.source_events()["nuclear"], ev.source_events()["hydro"])
    return out.select(
        F.col("n_given").alias("n_hydro"), F.col("n_both").alias("n_nuclear_and_hydro"), "probability"
    )


def wind_or_hydro_solar_probability(spark: SparkSession, folder: str) -> DataFrame:
    """P(wind or (hydro and solar)), exactly and under the independence formula."""
    return ev.union_probability(
        profile_of(spark, folder), ENTITY, ev.source_events(), F.col("wind"), F.col("hydro") & F.col("solar")
    )


def nuclear_seven_of_ten_binomial(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that exactly 7 of 10 entities drawn with replacement produce nuclear power."""
    probs = source_event_probabilities(spark, folder).where(F.col("event") == "nuclear")
    return ev.binomial_probability(probs, trials=10, successes=(7,), keys=()).select(
        "p", "trials", F.col("successes").cast("int").alias("successes"), "pmf"
    )


def binomial_pmf_table(spark: SparkSession, folder: str) -> DataFrame:
    """Binomial mass and upper tail of k members among 10 draws, for each source event."""
    return ev.binomial_table(source_event_probabilities(spark, folder), trials=10)


def event_combination_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Joint probability of every combination of two or more source events."""
    return ev.joint_probabilities(profile_of(spark, folder), ENTITY, ev.source_events())


def event_independence_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Whether source events are independent of each other: a chi-square test of every combination."""
    return ev.independence_tests(profile_of(spark, folder), ENTITY, ev.source_events())


def event_combination_members(spark: SparkSession, folder: str) -> DataFrame:
    """The entities in each combination of two or more source events."""
    return ev.event_combinations(profile_of(spark, folder), ENTITY, ev.source_events())


def event_probabilities_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Source-event probabilities within each region."""
    return ev.event_probabilities(profile_of(spark, folder), ENTITY, ev.source_events(), by=[REGION])


def event_probabilities_by_gdp_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Source-event probabilities within the top-20 GDP cohort and within the rest."""
    split = top_k_split(shared_profile(spark, folder), GDP, 20)
    marked = split.where(F.col("is_top").isNotNull()).withColumn(
        "cohort", F.when(F.col("is_top"), F.lit("top")).otherwise(F.lit("rest"))
    )
    probs = ev.event_probabilities(marked, ENTITY, ev.source_events(), by=["cohort"])
    # Both cohorts are always reported, even when one of them has no rows.
    grid = spark.range(1).select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("cohort"), F.lit(n).alias("event")) for c in ("top", "rest") for n in ev.source_events()]
            )
        ).alias("g")
    ).select("g.*")
    return grid.join(probs, ["cohort", "event"], "left").select(
        "cohort",
        "event",
        F.coalesce(F.col("n_event"), F.lit(0)).cast("long").alias("n_event"),
        F.coalesce(F.col("n_total"), F.lit(0)).cast("long").alias("n_total"),
        "probability",
    )


def union_probability_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For every unordered pair of source events: P(a or b) exactly and by the independence formula."""
    profile = profile_of(spark, folder)
    flags = ev.entity_flags(profile, ENTITY, ev.source_events())
    names = list(ev.source_events())
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("n_total")] + [F.count_if(F.col(n)).alias(f"__n_{n}") for n in names]
    aggs += [F.count_if(F.col(a) | F.col(b)).alias(f"__u_{a}__{b}") for a, b in pairs]
    agg = flags.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("event_a"), F.lit(b).alias("event_b"),
                    F.col(f"__n_{a}").alias("n_a"), F.col(f"__n_{b}").alias("n_b"),
                    F.col(f"__u_{a}__{b}").alias("n_union"),
                )
                for a, b in pairs
            ]
        )
    )
    r = agg.select("n_total", rows.alias("r")).select("n_total", "r.*")
    pa = F.try_divide(F.col("n_a"), F.col("n_total"))
    pb = F.try_divide(F.col("n_b"), F.col("n_total"))
    return r.select(
        "event_a", "event_b",
        F.col("n_union").cast("long").alias("n_union"),
        F.try_divide(F.col("n_union"), F.col("n_total")).cast("double").alias("p_exact"),
        (pa + pb - pa * pb).cast("double").alias("p_independent"),
    )


def probability_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The printed probability sentences as numbers and formatted text."""
    profile = profile_of(spark, folder)
    flags = ev.entity_flags(profile, ENTITY, ev.source_events())
    f = {n: F.col(n) for n in ev.source_events()}
    agg = flags.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(f[n]).alias(n) for n in ev.source_events()],
        F.count_if(f["hydro"] & f["solar"]).alias("hs"),
        F.count_if(f["nuclear"] & f["hydro"]).alias("nh"),
    )
    p = {n: F.try_divide(F.col(n), F.col("n")) for n in ev.source_events()}
    p_hs = F.try_divide(F.col("hs"), F.col("n"))
    p_union_ref = p["wind"] + p_hs - p["wind"] * p_hs
    p_given = F.try_divide(F.col("nh"), F.col("hydro"))
    pmf = binomial_pmf(p["nuclear"], F.lit(10), F.lit(7))
    rows = [(f"p_{n}", p[n], False) for n in ev.source_events()] + [
        ("p_wind_or_hydro_solar", p_union_ref, False),
        ("p_nuclear_given_hydro", p_given, False),
        ("p_nuclear_7_of_10", pmf, True),
    ]
    out = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("statistic"),
                        val.cast("double").alias("value"),
                        format_probability(val.cast("double"), 4 if pct else 2, percent=pct).alias("text"),
                    )
                    for name, val, pct in rows
                ]
            )
        ).alias("r")
    )
    return out.select("r.*")


def yearly_source_event_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: the share of (entity, code) groups whose mean of each source that year exceeds 1."""
    energy = read_table(spark, folder, "energy")
    kept = kept_panel(energy)
    by_source = {m.split("_")[0]: m for m in RENEWABLE_MEASURES}
    groups = kept.groupBy("country_id", "iso_code", "ano").agg(
        *[F.coalesce(F.avg(nan_to_null(by_source[s])), F.lit(0.0)).alias(s) for s in ev.source_events()]
    )
    agg = groups.groupBy("ano").agg(
        F.count(F.lit(1)).alias("n_groups"), *[F.count_if(F.col(s) > 1).alias(f"__n_{s}") for s in ev.source_events()]
    )
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("event"), F.col(f"__n_{s}").alias("n_event")) for s in ev.source_events()]))
    r = agg.select("ano", "n_groups", rows.alias("r"))
    return r.select(
        F.col("ano").cast("int").alias("ano"),
        F.col("r.event").alias("event"),
        F.col("n_groups").cast("long").alias("n_groups"),
        F.col("r.n_event").cast("long").alias("n_event"),
        F.try_divide(F.col("r.n_event"), F.col("n_groups")).cast("double").alias("share"),
    )


def population_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct entity names in the profile, the denominator of every probability."""
    return entity_count(profile_of(spark, folder), ENTITY)


def distinct_entity_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct entity name with the number of profile rows carrying it."""
    return distinct_entities(profile_of(spark, folder), ENTITY).select(
        ENTITY, F.col("n_profile_rows").cast("long").alias("n_profile_rows")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables energy and country.
# ---------------------------------------------------------------------------

_ORDER = ("biofuel", "hydro", "wind", "solar", "nuclear")


def flags_sql(source: str, by: str = "") -> str:
    """Entity flags ``f`` over profile rows ``source``; ``by`` is an extra grouping column."""
    key = f"{by}, " if by else ""
    flags = ", ".join(f"bool_or(avg_{e}_electricity > 1) AS {e}" for e in _ORDER)
    return f"SELECT {key}country_name, {flags} FROM {source} GROUP BY {key}country_name"


def event_rows_sql(flags: str, by: str = "") -> str:
    """Reference SQL: one row per (group, event) with counts and probability from flags."""
    key = f"{by}, " if by else ""
    parts = [
        f"SELECT {key}'{e}' AS event, CAST(count_if({e}) AS BIGINT) AS n_event, CAST(count(*) AS BIGINT) AS n_total "
        f"FROM {flags} {'GROUP BY ' + by if by else ''}"
        for e in _ORDER
    ]
    union = " UNION ALL ".join(parts)
    return (
        f"SELECT {key}event, n_event, n_total, CAST(CASE WHEN n_total = 0 THEN NULL ELSE n_event / n_total END AS DOUBLE) "
        f"AS probability FROM ({union})"
    )


PROFILE_CTE = f"p AS ({ENERGY_PROFILE_SQL})"
FLAGS_CTE = f"{PROFILE_CTE}, f AS ({flags_sql('p')})"

SOURCE_EVENT_PROBABILITIES_SQL = f"WITH {FLAGS_CTE} {event_rows_sql('f')}"

EVENT_MEMBERS_SQL = f"WITH {FLAGS_CTE} " + " UNION ALL ".join(
    f"SELECT '{e}' AS event, country_name FROM f WHERE {e}" for e in _ORDER
)

HYDRO_AND_SOLAR_MEMBERS_SQL = f"WITH {FLAGS_CTE} SELECT country_name FROM f WHERE hydro AND solar"

ENTITY_EVENT_FLAGS_SQL = f"""WITH {FLAGS_CTE}
SELECT country_name, biofuel, hydro, wind, solar, nuclear,
       CAST({' + '.join(f'(CASE WHEN {e} THEN {1 << i} ELSE 0 END)' for i, e in enumerate(_ORDER))} AS INTEGER) AS mask,
       CAST({' + '.join(f'CAST({e} AS INTEGER)' for e in _ORDER)} AS INTEGER) AS n_events
FROM f"""

CONDITIONAL_PROBABILITY_MATRIX_SQL = f"WITH {FLAGS_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS event, '{b}' AS given, CAST(count_if({b}) AS BIGINT) AS n_given, "
    f"CAST(count_if({a} AND {b}) AS BIGINT) AS n_both, "
    f"CAST(CASE WHEN count_if({b}) = 0 THEN NULL ELSE count_if({a} AND {b}) / count_if({b}) END AS DOUBLE) AS probability FROM f"
    for a in _ORDER for b in _ORDER if a != b
)

UNION_PROBABILITY_ALL_PAIRS_SQL = f"WITH {FLAGS_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS event_a, '{b}' AS event_b, "
    f"CAST(count_if({a} OR {b}) AS BIGINT) AS n_union, "
    f"CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if({a} OR {b}) / count(*) END AS DOUBLE) AS p_exact, "
    f"CAST(CASE WHEN count(*) = 0 THEN NULL ELSE count_if({a}) / count(*) + count_if({b}) / count(*) "
    f"- (count_if({a}) / count(*)) * (count_if({b}) / count(*)) END AS DOUBLE) AS p_independent FROM f"
    for i, a in enumerate(_ORDER) for b in _ORDER[i + 1:]
)

EVENT_PROBABILITIES_BY_REGION_SQL = (
    f"WITH {PROFILE_CTE}, f AS ({flags_sql('p', 'region')}) {event_rows_sql('f', 'region')}"
)

WIND_OR_HYDRO_SOLAR_PROBABILITY_SQL = f"""WITH {FLAGS_CTE},
c AS (SELECT count(*) AS n, count_if(wind) AS nw, count_if(hydro AND solar) AS nhs,
             count_if(wind OR (hydro AND solar)) AS nu FROM f)
SELECT CAST(n AS BIGINT) AS n_total, CAST(nu AS BIGINT) AS n_union,
       CAST(CASE WHEN n = 0 THEN NULL ELSE nu / n END AS DOUBLE) AS p_exact,
       CAST(CASE WHEN n = 0 THEN NULL ELSE nw / n + nhs / n - (nw / n) * (nhs / n) END AS DOUBLE) AS p_independent
FROM c"""

NUCLEAR_GIVEN_HYDRO_PROBABILITY_SQL = f"""WITH {FLAGS_CTE}
SELECT CAST(count_if(hydro) AS BIGINT) AS n_hydro, CAST(count_if(nuclear AND hydro) AS BIGINT) AS n_nuclear_and_hydro,
       CAST(CASE WHEN count_if(hydro) = 0 THEN NULL ELSE count_if(nuclear AND hydro) / count_if(hydro) END AS DOUBLE)
       AS probability
FROM f"""

_PMF_SQL = (
    "CASE WHEN p IS NULL THEN NULL "
    "ELSE CAST(factorial(10) / (factorial(k) * factorial(10 - k)) AS DOUBLE) * pow(p, k) * pow(1 - p, 10 - k) END"
)

BINOMIAL_PMF_TABLE_SQL = f"""WITH e AS ({SOURCE_EVENT_PROBABILITIES_SQL}),
t AS (SELECT event, probability AS p, CAST(10 AS INTEGER) AS trials, CAST(k AS INTEGER) AS k
      FROM e, range(0, 11) r(k)),
m AS (SELECT *, {_PMF_SQL} AS pmf FROM t)
SELECT event, p, trials, k, pmf,
       CASE WHEN p IS NULL THEN NULL ELSE sum(pmf) OVER (PARTITION BY event ORDER BY k DESC) END AS p_at_least
FROM m"""

NUCLEAR_SEVEN_OF_TEN_BINOMIAL_SQL = f"""WITH e AS ({SOURCE_EVENT_PROBABILITIES_SQL}),
t AS (SELECT probability AS p, 7 AS k FROM e WHERE event = 'nuclear')
SELECT p, CAST(10 AS INTEGER) AS trials, CAST(7 AS INTEGER) AS successes, {_PMF_SQL} AS pmf FROM t"""

_MASK_SQL = " + ".join(f"(CASE WHEN {e} THEN {1 << i} ELSE 0 END)" for i, e in enumerate(_ORDER))
_LABEL_SQL = "concat_ws(' and ', " + ", ".join(
    f"CASE WHEN (combo & {1 << i}) <> 0 THEN 'Set{i + 1}' END" for i in range(len(_ORDER))
) + ")"

EVENT_COMBINATION_PROBABILITIES_SQL = f"""WITH {FLAGS_CTE},
m AS (SELECT {_MASK_SQL} AS mask FROM f),
n AS (SELECT count(*) AS n_total FROM f),
c AS (SELECT CAST(combo AS INTEGER) AS combo FROM range(1, 32) r(combo) WHERE bit_count(CAST(combo AS INTEGER)) >= 2),
c2 AS (SELECT combo,
              (combo & -combo) | CAST(pow(2, floor(log2(combo))) AS INTEGER) AS fl FROM c)
SELECT {_LABEL_SQL} AS combination, CAST(bit_count(combo) AS INTEGER) AS size,
       CAST((SELECT count(*) FROM m WHERE (mask & combo) = combo) AS BIGINT) AS n_joint,
       CAST(CASE WHEN n_total = 0 THEN NULL ELSE (SELECT count(*) FROM m WHERE (mask & combo) = combo) / n_total END AS DOUBLE)
       AS probability,
       CAST(CASE WHEN n_total = 0 THEN NULL ELSE (SELECT count(*) FROM m WHERE (mask & fl) = fl) / n_total END AS DOUBLE)
       AS probability_first_last
FROM c2, n"""

EVENT_COMBINATION_MEMBERS_SQL = f"""WITH {FLAGS_CTE},
m AS (SELECT country_name, {_MASK_SQL} AS mask FROM f),
c AS (SELECT CAST(combo AS INTEGER) AS combo FROM range(1, 32) r(combo) WHERE bit_count(CAST(combo AS INTEGER)) >= 2)
SELECT {_LABEL_SQL} AS combination, country_name FROM m JOIN c ON (mask & combo) = combo"""

POPULATION_SIZE_SQL = f"WITH {PROFILE_CTE} SELECT CAST(count(DISTINCT country_name) AS BIGINT) AS n_total FROM p"

DISTINCT_ENTITY_NAMES_SQL = (
    f"WITH {PROFILE_CTE} SELECT country_name, CAST(count(*) AS BIGINT) AS n_profile_rows FROM p GROUP BY country_name"
)

YEARLY_SOURCE_EVENT_SHARES_SQL = """WITH g AS (
  SELECT ano, """ + ", ".join(
    f"coalesce(avg(CASE WHEN isnan({e}_electricity) THEN NULL ELSE {e}_electricity END), 0) AS {e}" for e in _ORDER
) + """
  FROM energy
  WHERE ano >= 2000 AND country_id IS NOT NULL AND country_id <> 224 AND iso_code IS NOT NULL AND iso_code <> 'VIR'
  GROUP BY country_id, iso_code, ano
)
""" + " UNION ALL ".join(
    f"SELECT CAST(ano AS INTEGER) AS ano, '{e}' AS event, CAST(count(*) AS BIGINT) AS n_groups, "
    f"CAST(count_if({e} > 1) AS BIGINT) AS n_event, CAST(count_if({e} > 1) / count(*) AS DOUBLE) AS share "
    f"FROM g GROUP BY ano"
    for e in _ORDER
)

EVENT_PROBABILITIES_BY_GDP_COHORT_SQL = f"""WITH {PROFILE_CTE},
cut AS (SELECT CASE WHEN count(*) >= 20 THEN min(v) END AS cutoff
        FROM (SELECT gdp_per_capita AS v FROM p WHERE gdp_per_capita IS NOT NULL ORDER BY v DESC LIMIT 20)),
s AS (SELECT p.*, CASE WHEN gdp_per_capita >= cutoff THEN 'top' ELSE 'rest' END AS cohort
      FROM p, cut WHERE gdp_per_capita IS NOT NULL AND cutoff IS NOT NULL),
f AS ({flags_sql('s', 'cohort')}),
r AS ({event_rows_sql('f', 'cohort')}),
grid AS (SELECT cohort, event FROM (VALUES ('top'), ('rest')) a(cohort),
         (VALUES {', '.join(f"('{e}')" for e in _ORDER)}) b(event))
SELECT grid.cohort, grid.event, coalesce(r.n_event, 0) AS n_event, coalesce(r.n_total, 0) AS n_total, r.probability
FROM grid LEFT JOIN r ON grid.cohort = r.cohort AND grid.event = r.event"""

PROBABILITY_LABELS_SQL = f"""WITH {FLAGS_CTE},
c AS (SELECT count(*) AS n, """ + ", ".join(f"count_if({e}) AS {e}" for e in _ORDER) + """,
             count_if(hydro AND solar) AS hs, count_if(nuclear AND hydro) AS nh FROM f),
v AS (
""" + " UNION ALL ".join(
    f"SELECT 'p_{e}' AS statistic, CAST(CASE WHEN n = 0 THEN NULL ELSE {e} / n END AS DOUBLE) AS value, 2 AS digits, false AS pct FROM c"
    for e in _ORDER
) + """
  UNION ALL SELECT 'p_wind_or_hydro_solar', CAST(CASE WHEN n = 0 THEN NULL ELSE wind / n + hs / n - (wind / n) * (hs / n) END AS DOUBLE), 2, false FROM c
  UNION ALL SELECT 'p_nuclear_given_hydro', CAST(CASE WHEN hydro = 0 THEN NULL ELSE nh / hydro END AS DOUBLE), 2, false FROM c
  UNION ALL SELECT 'p_nuclear_7_of_10', CASE WHEN n = 0 THEN NULL ELSE 120.0 * pow(nuclear / n, 7) * pow(1 - nuclear / n, 3) END, 4, true FROM c
)
SELECT statistic, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN pct THEN rtrim(rtrim(CAST(round(CAST(value * 100 AS DECIMAL(38, 18)), 4) AS VARCHAR), '0'), '.') || ' %'
            ELSE rtrim(rtrim(CAST(round(CAST(value AS DECIMAL(38, 18)), 2) AS VARCHAR), '0'), '.') END AS text
FROM v"""
