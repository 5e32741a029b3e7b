"""Sample size, the repeatable profile sample, and sample-versus-population comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.operators import events as ev
from panelstat.operators.sampling import bernoulli_sample, compare_sample, key_hash_unit, sample_fraction, sample_probabilities, sample_size, sample_size_grid
from panelstat.plans.probabilities import PROFILE_CTE, event_rows_sql, flags_sql
from panelstat.plans.profile import ENTITY, REGION, TOTAL, profile_of, shared_profile
from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

Z = 1.96
MARGIN = 2.0
SEED = 42
SWEEP_Z = (1.645, 1.96, 2.576)
SWEEP_MARGINS = (0.25, 0.5, 1.0, 2.0, 5.0)
SPREAD_SEEDS = 100
# Seeds whose choices share one 64-bit mask.
SEED_BLOCK = 50
SAMPLE_VIEW = "sample_data"


def sizes_of(profile: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sample size of total renewable production at z = 1.96 and margin 2, optionally per group."""
    return sample_size(profile, ENTITY, TOTAL, z=Z, margin=MARGIN, by=by)


def fraction_of(profile: DataFrame) -> Column:
    """The sampling fraction as a scalar subquery: min(1, n_margin_scaled / n_total)."""
    sizes = sizes_of(profile)
    return sizes.select(sample_fraction(F.col("n_margin_scaled"), F.col("n_total"))).scalar()


def sample_of(profile: DataFrame, seed: int = SEED) -> DataFrame:
    """Profile rows kept by the keyed hash of (seed, country_id) below the computed fraction."""
    return bernoulli_sample(profile, fraction_of(profile), seed, key="country_id")


def renewable_sample_size(spark: SparkSession, folder: str) -> DataFrame:
    """Finite-population sample size for the mean total, with the variant dividing by the margin twice."""
    return sizes_of(profile_of(spark, folder))


def sample_size_margin_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Sample sizes over a grid of confidence levels and margins."""
    return sample_size_grid(sizes_of(profile_of(spark, folder)), SWEEP_Z, SWEEP_MARGINS)


def sample_size_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The sample size computed within each region."""
    return sizes_of(profile_of(spark, folder), by=(REGION,))


def profile_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the sample, store it as a table and register it as the view ``sample_data``."""
    stored = write_table(sample_of(shared_profile(spark, folder)), f"{new_run_folder(spark, 'sample')}/sample")
    stored.createOrReplaceTempView(SAMPLE_VIEW)
    return stored


def region_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each region sampled at the fraction its own sample size implies; stored as a table."""
    profile = shared_profile(spark, folder)
    fractions = sizes_of(profile, by=(REGION,)).select(
        REGION,
        F.coalesce(sample_fraction(F.col("n_margin_scaled"), F.col("n_total")), F.lit(0.0)).alias("__fraction"),
    )
    marked = profile.join(fractions, REGION, "left")
    kept = marked.where(key_hash_unit(F.col("country_id"), SEED) < F.col("__fraction")).select(*profile.columns)
    return write_table(kept, f"{new_run_folder(spark, 'stratified_sample')}/sample")


def sample_event_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Source-event probabilities in the profile sample, over its realised size."""
    profile = shared_profile(spark, folder)
    return sample_probabilities(profile, ENTITY, ev.source_events(), fraction_of(profile), SEED, "country_id")


def sample_vs_population_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sample and population event probabilities side by side: the paired bars' data."""
    profile = shared_profile(spark, folder)
    return compare_sample(profile, sample_of(profile), ENTITY, ev.source_events())


def sample_total_summary_vs_population(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, entities, mean and spread of the total in the sample and in the population."""
    profile = shared_profile(spark, folder)

    def summary(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("set"),
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.count_distinct(F.struct(F.col(ENTITY))).cast("long").alias("n_entities"),
            F.avg(TOTAL).alias("mean_total"),
            F.stddev_pop(TOTAL).alias("stddev_total"),
        )

    return summary(profile, "population").unionByName(summary(sample_of(profile), "sample"))


def repeated_sample_event_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Event probabilities over 100 keyed samples (seeds 1..100) at the computed fraction.

    The seeds that keep a profile row are the bits of a mask.  Masks are combined
    per entity, and only then expanded to one row per seed, which are counted
    where they are; so a row is shuffled once for 50 samples.
    """
    profile = shared_profile(spark, folder)
    fraction = sizes_of(profile).select(sample_fraction(F.col("n_margin_scaled"), F.col("n_total")).alias("fraction")).first()
    frac = F.lit(fraction["fraction"]).cast("double")
    names = list(ev.source_events())
    none = F.lit(0).cast("long")

    def bit(i: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), i)

    def with_seed(mask: Column, i: Column) -> Column:
        kept = key_hash_unit(F.col("country_id"), F.col("block") + i + 1) < frac
        return mask.bitwiseOR(F.when(kept, bit(i)).otherwise(none))

    seeds = F.sequence(F.lit(0), F.lit(SEED_BLOCK - 1))
    blocks = F.explode(F.array(*[F.lit(b) for b in range(0, SPREAD_SEEDS, SEED_BLOCK)]))
    masks = profile.select("*", blocks.alias("block")).withColumn("kept", F.aggregate(seeds, none, with_seed))
    entities = masks.groupBy("block", ENTITY).agg(
        F.bit_or("kept").alias("kept"),
        *[F.bit_or(F.when(pred, F.col("kept")).otherwise(none)).alias(n) for n, pred in ev.source_events().items()],
    )
    flags = entities.select("*", F.explode(seeds).alias("i")).where(F.col("kept").bitwiseAND(bit(F.col("i"))) != 0).select(
        (F.col("block") + F.col("i") + 1).alias("seed"), *[(F.col(n).bitwiseAND(bit(F.col("i"))) != 0).alias(n) for n in names]
    )
    per_seed = ev.event_counts(flags, names, by=["seed"])
    spread = per_seed.where(F.col("probability").isNotNull()).groupBy("event").agg(
        F.count(F.lit(1)).cast("int").alias("n_samples"),
        F.avg("probability").alias("mean_p"),
        F.min("probability").alias("min_p"),
        F.max("probability").alias("max_p"),
        F.stddev_pop("probability").alias("stddev_p"),
    )
    pop = ev.event_probabilities(profile, ENTITY, ev.source_events()).select("event", F.col("probability").alias("p_population"))
    return pop.join(spread, "event", "left").select(
        "event",
        F.coalesce(F.col("n_samples"), F.lit(0)).cast("int").alias("n_samples"),
        "mean_p", "min_p", "max_p", "stddev_p", "p_population",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables energy and country.
# ---------------------------------------------------------------------------

def _sizes_sql(z: str, margin: str, by: str = "") -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""SELECT {key}CAST(n AS BIGINT) AS n_total, CASE WHEN n > 0 THEN sigma END AS sigma,
       CAST({z} AS DOUBLE) AS z, CAST({margin} AS DOUBLE) AS margin,
       CAST(ceil(q) AS BIGINT) AS n_required, CAST(ceil(q / ({margin} * {margin})) AS BIGINT) AS n_margin_scaled
FROM (
  SELECT *, CASE WHEN n <= 0 OR den = 0 THEN NULL ELSE n * zs2 / den END AS q
  FROM (
    SELECT *, pow({z} * sigma, 2) AS zs2, (n - 1) * {margin} * {margin} + pow({z} * sigma, 2) AS den
    FROM (SELECT {key}count(DISTINCT country_name) AS n, stddev_pop(renewable_electricity) AS sigma FROM p {group})
  )
)"""


def _hash_sql(seed: str, key: str = "country_id") -> str:
    return f"(('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


RENEWABLE_SAMPLE_SIZE_SQL = f"WITH {PROFILE_CTE} {_sizes_sql('1.96', '2.0')}"

SAMPLE_SIZE_BY_REGION_SQL = f"WITH {PROFILE_CTE} {_sizes_sql('1.96', '2.0', 'region')}"

SAMPLE_SIZE_MARGIN_SWEEP_SQL = f"WITH {PROFILE_CTE}, " + "all_sizes AS (" + " UNION ALL ".join(
    f"SELECT * FROM ({_sizes_sql(repr(z), repr(m))})" for z in SWEEP_Z for m in SWEEP_MARGINS
) + """)
SELECT z, margin, n_total, sigma, n_required, n_margin_scaled,
       CASE WHEN n_required IS NULL OR n_total = 0 THEN NULL ELSE least(1.0, n_required / n_total) END AS fraction
FROM all_sizes"""

SAMPLE_CTE = f"""{PROFILE_CTE},
sz AS ({_sizes_sql('1.96', '2.0')}),
fr AS (SELECT CASE WHEN n_margin_scaled IS NULL OR n_total = 0 THEN NULL
                   ELSE least(1.0, n_margin_scaled / n_total) END AS fraction FROM sz),
smp AS (SELECT p.* FROM p, fr WHERE {_hash_sql('42')} < fr.fraction)"""

_PROFILE_COLUMNS = (
    "country_id, iso_code, avg_biofuel_electricity, avg_hydro_electricity, avg_nuclear_electricity, "
    "avg_solar_electricity, avg_wind_electricity, renewable_electricity, FLG_electricity, "
    "id, country_name, region, population, area_sq_mi, pop_density, gdp_per_capita, literacy_pct"
)

PROFILE_SAMPLE_SQL = f"WITH {SAMPLE_CTE} SELECT {_PROFILE_COLUMNS} FROM smp"

REGION_STRATIFIED_SAMPLE_SQL = f"""WITH {PROFILE_CTE},
sz AS ({_sizes_sql('1.96', '2.0', 'region')}),
fr AS (SELECT region, coalesce(CASE WHEN n_margin_scaled IS NULL OR n_total = 0 THEN NULL
                                    ELSE least(1.0, n_margin_scaled / n_total) END, 0.0) AS fraction FROM sz)
SELECT {_PROFILE_COLUMNS} FROM p JOIN fr USING (region) WHERE {_hash_sql('42')} < fr.fraction"""

SAMPLE_EVENT_PROBABILITIES_SQL = f"WITH {SAMPLE_CTE}, f AS ({flags_sql('smp')}) {event_rows_sql('f')}"

SAMPLE_VS_POPULATION_EVENTS_SQL = f"""WITH {SAMPLE_CTE},
fs AS ({flags_sql('smp')}), fp AS ({flags_sql('p')}),
es AS ({event_rows_sql('fs')}), ep AS ({event_rows_sql('fp')})
SELECT es.event, es.probability AS p_sample, ep.probability AS p_population,
       es.probability - ep.probability AS difference
FROM es JOIN ep USING (event)"""

SAMPLE_TOTAL_SUMMARY_VS_POPULATION_SQL = f"""WITH {SAMPLE_CTE}
SELECT 'population' AS set, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT country_name) AS BIGINT) AS n_entities,
       avg(renewable_electricity) AS mean_total, stddev_pop(renewable_electricity) AS stddev_total FROM p
UNION ALL
SELECT 'sample', CAST(count(*) AS BIGINT), CAST(count(DISTINCT country_name) AS BIGINT),
       avg(renewable_electricity), stddev_pop(renewable_electricity) FROM smp"""

REPEATED_SAMPLE_EVENT_SPREAD_SQL = f"""WITH {PROFILE_CTE},
sz AS ({_sizes_sql('1.96', '2.0')}),
fr AS (SELECT CASE WHEN n_margin_scaled IS NULL OR n_total = 0 THEN NULL
                   ELSE least(1.0, n_margin_scaled / n_total) END AS fraction FROM sz),
smp AS (SELECT s.seed, p.* FROM p, fr, range(1, 101) s(seed) WHERE {_hash_sql('s.seed')} < fr.fraction),
f AS ({flags_sql('smp', 'seed')}),
e AS ({event_rows_sql('f', 'seed')}),
fp AS ({flags_sql('p')}), ep AS ({event_rows_sql('fp')}),
agg AS (SELECT event, count(*) AS n_samples, avg(probability) AS mean_p, min(probability) AS min_p,
               max(probability) AS max_p, stddev_pop(probability) AS stddev_p
        FROM e WHERE probability IS NOT NULL GROUP BY event)
SELECT ep.event, CAST(coalesce(agg.n_samples, 0) AS INTEGER) AS n_samples, mean_p, min_p, max_p, stddev_p,
       ep.probability AS p_population
FROM ep LEFT JOIN agg USING (event)"""
