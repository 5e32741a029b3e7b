"""Questions about all generation in the panel: fossil shares, output per inhabitant, revised reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.functions.columns import nan_to_null
from panelstat.operators.clusters import similar_groups
from panelstat.operators.inference import pearson_correlation
from panelstat.operators.prepare import PROFILE_KEYS, group_aggregates, join_dimension, kept_panel
from panelstat.plans.profile import ENERGY_PROFILE_SQL, MEASURES, TOTAL, profile_of
from panelstat.sources.schemas import RENEWABLE_MEASURES
from panelstat.sources.tables import read_table
from panelstat.streaming.profile import group_sum_aggregates

FOSSIL_SOURCES = ("coal", "gas", "oil")
MIX_CLUSTERS = 6


def fossil_share_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile with the mean shares of coal, gas, oil and all three in total generation.

    A share is taken row by row, over rows that report the source and a positive
    total; NaN counts as NULL, and repeated rows all count.  A share is NULL
    where no row reports it, since an unknown share is not 0.
    """
    total = nan_to_null("electricity_generation")
    sources = {s: nan_to_null(f"{s}_electricity") for s in FOSSIL_SOURCES}

    def share(part: Column, name: str) -> Column:
        return F.avg(F.when(total > 0, part / total)).alias(name)

    shares = [share(part, f"{source}_share") for source, part in sources.items()]
    shares.append(share(reduce(Column.__add__, sources.values()), "fossil_share"))
    groups = group_aggregates(kept_panel(read_table(spark, folder, "energy")), PROFILE_KEYS, RENEWABLE_MEASURES, more=shares)
    joined = join_dimension(groups, read_table(spark, folder, "country"), PROFILE_KEYS[0], "id")
    return joined.select(*profile_of(spark, folder).columns, *[f"{s}_share" for s in (*FOSSIL_SOURCES, "fossil")])


def energy_mix_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Six clusters of entities whose electricity comes from similar sources.

    ``shares`` are those of biofuel, hydro, nuclear, solar, wind, coal, gas and
    oil in their total, each taken as its mean over the years.  Entities that
    make no electricity are left out.
    """
    sources = (*RENEWABLE_MEASURES, *[f"{s}_electricity" for s in FOSSIL_SOURCES])
    means = [F.col(f"avg_{s}") for s in sources]
    groups = group_aggregates(kept_panel(read_table(spark, folder, "energy")), PROFILE_KEYS, sources)
    mix = groups.withColumn("total", reduce(Column.__add__, means)).where("total > 0")
    shares = mix.select(*PROFILE_KEYS, F.array(*[m / F.col("total") for m in means]).alias("shares"))
    return similar_groups(shares, PROFILE_KEYS, "shares", MIX_CLUSTERS, len(sources))


def per_capita_generation_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, Pearson's r of GDP and electricity generation, both per inhabitant.

    An entity has one point a year, the means over its rows that report both
    measures and a positive population, however often it reports.  Years
    without a point are listed with n = 0.
    """
    gdp, made = nan_to_null("gdp"), nan_to_null("electricity_generation")
    usable = (F.col("population") > 0) & gdp.isNotNull() & made.isNotNull()
    points = (
        kept_panel(read_table(spark, folder, "energy"))
        .groupBy(*PROFILE_KEYS, "ano")
        .agg(*[F.avg(F.when(usable, v / F.col("population"))).alias(n) for n, v in (("gdp", gdp), ("generation", made))])
    )
    return pearson_correlation(points, "gdp", ["generation"], by=["ano"]).select("ano", "n", "r", "p_value")


def profile_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile value beside the one from the latest report per entity, code and year alone.

    Reports that tie for latest count as one, with the largest value of each
    source.  A value missing from the latest report isn't filled from an older
    one.  ``ratio`` is NULL where the profile's value is 0.
    """
    kept = kept_panel(read_table(spark, folder, "energy"))
    # Of (time, value) pairs the largest has the latest time, then the largest value; NULL comes first.
    latest = [F.max(F.struct("loaded_at", nan_to_null(m).alias("value"))).alias(m) for m in RENEWABLE_MEASURES]
    yearly = kept.groupBy(*PROFILE_KEYS, "ano").agg(*group_sum_aggregates(), *latest, F.count("*").alias("rows"))
    sums = [(f"sum_{m}", f"cnt_{m}") for m in (*RENEWABLE_MEASURES, "total")]
    names = [*MEASURES, TOTAL]
    groups = group_aggregates(
        yearly.withColumns({m: F.col(f"{m}.value") for m in RENEWABLE_MEASURES}),
        PROFILE_KEYS,
        RENEWABLE_MEASURES,
        more=[
            *[F.coalesce(F.try_divide(F.sum(s), F.sum(n)), F.lit(0.0)).alias(f"all_{name}") for name, (s, n) in zip(names, sums)],
            F.sum("rows").alias("n_rows"),
            F.count("*").alias("n_reports"),
        ],
    )
    country = read_table(spark, folder, "country")
    values = [F.struct(F.lit(m).alias("measure"), F.col(f"all_{m}").alias("value_all"), F.col(m).alias("value_latest")) for m in names]
    return (
        groups.join(country, groups.country_id == country.id, "left_semi")
        .select(*PROFILE_KEYS, F.inline(F.array(*values)), "n_rows", "n_reports")
        .select(
            *PROFILE_KEYS, "measure", "value_all", "value_latest",
            F.try_divide("value_latest", "value_all").alias("ratio"), "n_rows", "n_reports",
        )
    )


def _clean(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


_KEPT_SQL = """ano >= 2000 AND country_id IS NOT NULL AND country_id <> 224 AND iso_code IS NOT NULL AND iso_code <> 'VIR'"""

# Fossil shares joined to the profile, as reference SQL over energy and country.
FOSSIL_SHARE_PROFILE_SQL = f"""
WITH clean AS (
  SELECT country_id, iso_code, {_clean("coal_electricity")} AS coal, {_clean("gas_electricity")} AS gas,
         {_clean("oil_electricity")} AS oil, {_clean("electricity_generation")} AS made
  FROM energy WHERE {_KEPT_SQL}
), shares AS (
  SELECT country_id, iso_code, avg(coal / made) FILTER (made > 0) AS coal_share, avg(gas / made) FILTER (made > 0) AS gas_share,
         avg(oil / made) FILTER (made > 0) AS oil_share, avg((coal + gas + oil) / made) FILTER (made > 0) AS fossil_share
  FROM clean GROUP BY ALL
)
SELECT p.*, coal_share, gas_share, oil_share, fossil_share
FROM ({ENERGY_PROFILE_SQL}) p JOIN shares USING (country_id, iso_code)
"""
