"""Questions about the yearly panel: its gap-free form, generation per region, and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.operators.panel import fill_gaps, latest_values, yearly_trends
from panelstat.operators.prepare import PROFILE_KEYS, kept_panel
from panelstat.operators.within import within_regression
from panelstat.session import new_run_folder
from panelstat.sources.schemas import RENEWABLE_SOURCES
from panelstat.sources.tables import read_table, write_table

SOURCES = ("biofuel", "hydro", "nuclear", "solar", "wind", "coal", "gas", "oil")
GENERATION = (*[f"{s}_electricity" for s in SOURCES], "electricity_generation")
PANEL_MEASURES = ("population", "gdp", *GENERATION)


def delivered_values(spark: SparkSession, folder: str) -> DataFrame:
    """The latest value of every measure per entity and year, with codes in upper case and without outer spaces."""
    energy = read_table(spark, folder, "energy").withColumn("iso_code", F.upper(F.trim("iso_code")))
    return latest_values(kept_panel(energy), [*PROFILE_KEYS, "ano"], PANEL_MEASURES, "loaded_at")


def yearly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel without gaps: every year of each entity, missing values interpolated."""
    return fill_gaps(delivered_values(spark, folder), PROFILE_KEYS, "ano", PANEL_MEASURES)


def yearly_panel_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gap-free yearly panel and store it as a table."""
    return write_table(yearly_panel(spark, folder), f"{new_run_folder(spark, 'yearly_panel')}/panel")


def regional_generation_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Generation, reporting entities and share in the mix per region, year and source; region NULL is the world.

    An entity with several regions counts in each of them, but once in the
    world.  Entities without a country row are left out.
    """
    regions = read_table(spark, folder, "country").groupBy("id").agg(F.sort_array(F.collect_set("region")).alias("regions"))
    # Dealt out by country, the panel stays in place for its gaps to be filled and for the join, whose other side may be large.
    panel = fill_gaps(delivered_values(spark, folder).repartition("country_id"), PROFILE_KEYS, "ano", PANEL_MEASURES)
    measured = [f"{s}_electricity" for s in SOURCES]

    def added_up(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "ano").agg(*[F.sum(c).alias(c) for c in (*measured, *[f"n_{s}" for s in SOURCES])])

    counted = panel.join(regions.hint("shuffle_hash"), panel.country_id == regions.id).withColumns({f"n_{s}": F.col(f"{s}_electricity").isNotNull().cast("long") for s in SOURCES})
    # Entities with the same regions are added up first, so few rows are repeated for each of their regions.
    groups = added_up(counted, "regions").withColumn("region", F.explode(F.concat(F.array(F.lit(None).cast("string")), "regions")))
    made = {s: F.coalesce(f"{s}_electricity", F.lit(0.0)) for s in SOURCES}
    rows = [F.struct(F.lit(s).alias("source"), F.col(f"n_{s}").alias("n_entities"), made[s].alias("generation")) for s in SOURCES]
    return (
        added_up(groups, "region")
        .withColumn("total", sum(made.values(), F.lit(0.0)))
        .select("region", "ano", "total", F.inline(F.array(*rows)))
        .select("region", "ano", "source", "n_entities", "generation", F.when(F.col("total") != 0, F.col("generation") / F.col("total")).alias("share"))
    )


def entity_generation_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each entity's generation per source grows or shrinks over its reported years."""
    return yearly_trends(delivered_values(spark, folder), PROFILE_KEYS, "ano", GENERATION)


def gdp_effect_within_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Whether entities make more renewable electricity per inhabitant in their richer years, by source.

    Electricity is in MWh and GDP in thousands, both per inhabitant.  Lasting
    differences between entities, and years that were special everywhere, don't
    count; nor do interpolated values.
    """
    people = F.when(F.col("population") > 0, F.col("population"))
    made = {s: (F.col(f"{s}_electricity") / people * 1e6).alias(s) for s in RENEWABLE_SOURCES}
    yearly = delivered_values(spark, folder).select(*PROFILE_KEYS, "ano", (F.col("gdp") / people / 1000).alias("gdp"), *made.values())
    return within_regression(yearly, PROFILE_KEYS, "ano", RENEWABLE_SOURCES, "gdp").withColumnRenamed("outcome", "source")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables energy and country.
# ---------------------------------------------------------------------------

_DELIVERED_SQL = f"""
kept AS (
  SELECT country_id, upper(trim(iso_code, ' ')) AS iso_code, ano, loaded_at, CAST(population AS DOUBLE) AS population, {', '.join(PANEL_MEASURES[1:])}
  FROM energy WHERE ano >= 2000 AND country_id <> 224 AND upper(trim(iso_code, ' ')) <> 'VIR'
), reports AS (
  SELECT * FROM (UNPIVOT kept ON {', '.join(PANEL_MEASURES)} INTO NAME measure VALUE value) WHERE NOT isnan(value)
), delivered AS (
  SELECT country_id, iso_code, ano, measure, value FROM reports
  QUALIFY row_number() OVER (PARTITION BY country_id, iso_code, ano, measure ORDER BY loaded_at DESC, value DESC) = 1
)"""

_PANEL_SQL = f"""{_DELIVERED_SQL}, grid AS (
  SELECT country_id, iso_code, unnest(years)::INTEGER AS ano
  FROM (SELECT country_id, iso_code, range(min(ano), max(ano) + 1) AS years FROM kept GROUP BY ALL)
), cells AS (
  SELECT * FROM grid, (SELECT unnest({list(PANEL_MEASURES)!r}) AS measure)
), filled AS (
  SELECT c.*, a.ano <> c.ano AND b.ano IS NOT NULL AS is_filled,
         CASE WHEN a.ano = c.ano THEN a.value ELSE a.value + (b.value - a.value) * (c.ano - a.ano) / (b.ano - a.ano) END AS value
  FROM cells c
  ASOF LEFT JOIN delivered a ON a.country_id = c.country_id AND a.iso_code = c.iso_code AND a.measure = c.measure AND a.ano <= c.ano
  ASOF LEFT JOIN delivered b ON b.country_id = c.country_id AND b.iso_code = c.iso_code AND b.measure = c.measure AND b.ano >= c.ano
), panel AS (
  SELECT country_id, iso_code, ano, {', '.join(f"max(value) FILTER (measure = '{m}') AS {m}" for m in PANEL_MEASURES)},
         count_if(is_filled)::INTEGER AS n_filled
  FROM filled GROUP BY ALL
)"""

YEARLY_PANEL_BUILD_SQL = f"WITH {_PANEL_SQL} SELECT * FROM panel"

REGIONAL_GENERATION_BY_YEAR_SQL = f"""WITH {_PANEL_SQL}, places AS (
  SELECT DISTINCT id, region FROM country UNION ALL SELECT DISTINCT id, NULL FROM country
), made AS (
  SELECT region, ano, m.source, count(m.value)::BIGINT AS n_entities, coalesce(sum(m.value), 0) AS generation
  FROM (SELECT region, ano, unnest([{', '.join(f"{{'source': '{s}', 'value': {s}_electricity}}" for s in SOURCES)}]) AS m FROM panel JOIN places ON id = country_id)
  GROUP BY ALL
)
SELECT *, generation / nullif(sum(generation) OVER (PARTITION BY region, ano), 0) AS share FROM made"""
