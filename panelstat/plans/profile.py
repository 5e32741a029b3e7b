"""The entity profile of the electricity panel, the input of every analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstat.operators.prepare import entity_profile, profile_measure_columns
from panelstat.session import new_run_folder
from panelstat.sources.tables import read_table, write_table

PROFILE_VIEW = "energia"
ENTITY = "country_name"
REGION = "region"
GDP = "gdp_per_capita"
TOTAL = "renewable_electricity"
FLAG = "FLG_electricity"
MEASURES = profile_measure_columns()  # avg_biofuel .. avg_wind, the profile's column order


def profile_of(spark: SparkSession, folder: str, start: int | None = 2000, end: int | None = None) -> DataFrame:
    """The lazy profile: kept panel rows averaged per (country_id, iso_code), joined to country."""
    energy = read_table(spark, folder, "energy")
    country = read_table(spark, folder, "country")
    return entity_profile(energy, country, start=start, end=end)


def store_profile(profile: DataFrame, path: str, view: str | None = PROFILE_VIEW) -> DataFrame:
    """Write the profile as a table, read it back and register it as a named view."""
    stored = write_table(profile, path)
    if view:
        stored.createOrReplaceTempView(view)
    return stored


def energy_profile_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the profile, store it as a table and register it as the view ``energia``."""
    return store_profile(profile_of(spark, folder), f"{new_run_folder(spark, 'profile')}/profile")


def energy_profile_2000_2020(spark: SparkSession, folder: str) -> DataFrame:
    """The profile restricted to the years 2000 to 2020."""
    return profile_of(spark, folder, start=2000, end=2020)


def profile_sql(year_condition: str = "ano >= 2000") -> str:
    """Reference SQL of the profile over tables ``energy`` and ``country``."""
    def clean(m: str) -> str:
        return f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END"

    sources = ("biofuel", "hydro", "nuclear", "solar", "wind")
    means = ",\n         ".join(
        f"coalesce(avg({clean(s + '_electricity')}), 0) AS avg_{s}_electricity" for s in sources
    )
    total = " + ".join(clean(f"{s}_electricity") for s in sources)
    return f"""
SELECT g.*, CAST(CASE WHEN renewable_electricity > 0 THEN 1 ELSE 0 END AS INTEGER) AS FLG_electricity,
       c.id, c.country_name, c.region, c.population, c.area_sq_mi, c.pop_density, c.gdp_per_capita, c.literacy_pct
FROM (
  SELECT country_id, iso_code,
         {means},
         coalesce(avg({total}), 0) AS renewable_electricity
  FROM energy
  WHERE {year_condition} AND country_id IS NOT NULL AND country_id <> 224
    AND iso_code IS NOT NULL AND iso_code <> 'VIR'
  GROUP BY country_id, iso_code
) g JOIN country c ON g.country_id = c.id
"""


# The profile and its restriction to 2000-2020, as reference SQL over energy and country.
ENERGY_PROFILE_SQL = f"""
SELECT country_id, iso_code, avg_biofuel_electricity, avg_hydro_electricity, avg_nuclear_electricity,
       avg_solar_electricity, avg_wind_electricity, renewable_electricity, FLG_electricity,
       id, country_name, region, population, area_sq_mi, pop_density, gdp_per_capita, literacy_pct
FROM ({profile_sql()})
"""
ENERGY_PROFILE_2000_2020_SQL = f"""
SELECT country_id, iso_code, avg_biofuel_electricity, avg_hydro_electricity, avg_nuclear_electricity,
       avg_solar_electricity, avg_wind_electricity, renewable_electricity, FLG_electricity,
       id, country_name, region, population, area_sq_mi, pop_density, gdp_per_capita, literacy_pct
FROM ({profile_sql("ano >= 2000 AND ano <= 2020")})
"""


def shared_profile(spark: SparkSession, folder: str, start: int | None = 2000, end: int | None = None) -> DataFrame:
    """The profile written once to the shared folder and read back.

    Questions that use the profile several times (a cutoff or a sampling fraction
    as a scalar subquery, fences joined back, two samples compared) read the
    small stored profile instead of scanning and aggregating the panel again
    for every use.
    """
    return write_table(profile_of(spark, folder, start, end), f"{new_run_folder(spark, 'profile')}/profile")
