"""Data-quality questions about the raw panel, the country table and the map keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.operators import quality as q
from panelstat.operators.names import closest_names
from panelstat.operators.prepare import PROFILE_KEYS, kept_panel
from panelstat.plans.probabilities import PROFILE_CTE
from panelstat.plans.profile import profile_of
from panelstat.session import new_run_folder
from panelstat.sources.schemas import CURRENT_REPORTS_SCHEMA, ENERGY_SCHEMA, RENEWABLE_MEASURES
from panelstat.sources.tables import read_table, write_table
from panelstat.streaming.state import PartitionedVersionedTable


def energy_column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel column: rows, NULLs, NaNs, negatives, range and distinct values; stored as a table."""
    checks = q.column_checks(read_table(spark, folder, "energy"))
    return write_table(checks, f"{new_run_folder(spark, 'column_checks')}/checks")


def energy_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows delivered more than once, identical in every column, with their count."""
    return q.repeated_rows(read_table(spark, folder, "energy"))


def energy_current_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the panel's deliveries into a (new, empty) stored current-reports table, split by
    report year; later deliveries merge into the same table with a higher batch number."""
    table = PartitionedVersionedTable(
        spark, f"{new_run_folder(spark, 'current_reports')}/current", CURRENT_REPORTS_SCHEMA, "ano"
    )
    q.merge_deliveries_into(table, read_table(spark, folder, "energy"), 0)
    return table.read()


def energy_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel row the profile does not use, with the first reason; stored as a table."""
    out = q.quarantine(read_table(spark, folder, "energy"), read_table(spark, folder, "country"))
    return write_table(out, f"{new_run_folder(spark, 'quarantine')}/quarantine")


def unmatched_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the panel-country join loses, on either side, with their row counts."""
    kept = kept_panel(read_table(spark, folder, "energy"))
    return q.unmatched_keys(kept, read_table(spark, folder, "country"))


def code_variants_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose code is spelled several ways, which splits them into several groups."""
    return q.code_variants(read_table(spark, folder, "energy"))


def entity_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Years each profile group reports from 2000 on: range, gaps, rows and complete rows."""
    kept = kept_panel(read_table(spark, folder, "energy"))
    return q.year_coverage(kept, PROFILE_KEYS, "ano", RENEWABLE_MEASURES)


def repeated_country_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Country ids on two or more rows, their names and whether the rows are identical."""
    return q.repeated_keys(read_table(spark, folder, "country"))


def country_key_from_names(spark: SparkSession, folder: str) -> DataFrame:
    """The country id that each entity name of the panel leads to, beside the ids typed in; stored as a table.

    Names are compared in lower case without outer spaces.  A name without
    exactly one country id gets none, and ``agrees`` is then NULL; rows without
    a name are left out.
    """
    def ids_by_name(table: str, name: str, key: str, ids: str) -> DataFrame:
        rows = read_table(spark, folder, table).select(F.lower(F.trim(name)).alias("name"), F.col(key).cast("long").alias(key))
        return rows.where(F.col("name").isNotNull()).groupBy("name").agg(F.sort_array(F.collect_set(key)).alias(ids))

    typed = ids_by_name("energy", "country", "country_id", "panel_ids")
    named = typed.join(ids_by_name("country", "country_name", "id", "name_ids"), "name", "left")
    keys = named.select("name", F.coalesce("name_ids", F.array().cast("array<long>")).alias("name_ids"), "panel_ids")
    keys = keys.withColumn("derived_id", F.when(F.size("name_ids") == 1, F.get("name_ids", F.lit(0))))
    agrees = F.when(F.col("derived_id").isNotNull(), F.col("panel_ids") == F.col("name_ids"))
    return write_table(keys.withColumn("agrees", agrees), f"{new_run_folder(spark, 'country_keys')}/keys")


def misspelt_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the panel that no country has, the countries spelt most like them, and the id these suggest.

    Names are compared as in :func:`country_key_from_names`, up to two edits
    apart.  ``suggested_id`` is for review, and NULL unless all matches share one id.
    """
    ids = read_table(spark, folder, "country").select(F.lower(F.trim("country_name")).alias("match"), "id").distinct()
    panel = read_table(spark, folder, "energy").select(F.lower(F.trim("country")).alias("name")).where("name is not null").distinct()
    known = ids.select(F.col("match").alias("name")).distinct()
    unknown = panel.join(known, "name", "left_anti")
    near = write_table(closest_names(unknown, known), f"{new_run_folder(spark, 'closest_names')}/near")
    found = near.select("name", F.explode("matches").alias("match")).join(ids, "match").groupBy("name").agg(F.collect_set("id").alias("ids"))
    suggested = found.select("name", F.when(F.size("ids") == 1, F.get("ids", F.lit(0))).alias("suggested_id"))
    return (
        unknown.join(near, "name", "left")
        .join(suggested, "name", "left")
        .select("name", "distance", F.coalesce("matches", F.array().cast("array<string>")).alias("matches"), "suggested_id")
    )


def region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Map region keys and profile codes that match nothing on the other side."""
    regions = read_table(spark, folder, "map_regions")
    profile = profile_of(spark, folder)
    return q.key_coverage(regions, "su_a3", profile, "iso_code", "map_rows", "profile_rows")


def country_clean_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Country attributes with decimal-comma text parsed to numbers."""
    c = read_table(spark, folder, "country")
    return c.select(
        "id", "country_name", "region", "population", "area_sq_mi",
        q.parse_decimal_comma(F.col("pop_density")).alias("pop_density"),
        "gdp_per_capita",
        q.parse_decimal_comma(F.col("literacy_pct")).alias("literacy_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables energy, country and map_regions.
# ---------------------------------------------------------------------------

_ENERGY_COLUMNS = [f.name for f in ENERGY_SCHEMA.fields]
_DOUBLE_COLUMNS = {f.name for f in ENERGY_SCHEMA.fields if f.dataType.typeName() == "double"}
_NUMERIC_COLUMNS = {f.name for f in ENERGY_SCHEMA.fields if f.dataType.typeName() in ("double", "long", "integer")}
_KEPT = ("ano >= 2000 AND country_id IS NOT NULL AND country_id <> 224 "
         "AND iso_code IS NOT NULL AND iso_code <> 'VIR'")


def _check_sql(c: str) -> str:
    clean = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _DOUBLE_COLUMNS else c
    nan = f"count_if(isnan({c}))" if c in _DOUBLE_COLUMNS else "0"
    neg = f"count_if({c} < 0)" if c in _NUMERIC_COLUMNS else "0"
    lo = f"CAST(min({clean}) AS DOUBLE)" if c in _NUMERIC_COLUMNS else "CAST(NULL AS DOUBLE)"
    hi = f"CAST(max({clean}) AS DOUBLE)" if c in _NUMERIC_COLUMNS else "CAST(NULL AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if({c} IS NULL) AS BIGINT) AS n_null, "
        f"CAST({nan} AS BIGINT) AS n_nan, CAST({neg} AS BIGINT) AS n_negative, {lo} AS min_value, {hi} AS max_value, "
        f"CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM energy"
    )


ENERGY_COLUMN_CHECKS_SQL = " UNION ALL ".join(_check_sql(c) for c in _ENERGY_COLUMNS)

ENERGY_REPEATED_ROWS_SQL = (
    f"SELECT {', '.join(_ENERGY_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies FROM energy "
    f"GROUP BY ALL HAVING count(*) >= 2"
)

ENERGY_CURRENT_REPORTS_SQL = f"""
SELECT {', '.join(_ENERGY_COLUMNS)}, n_deliveries FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY country_id, iso_code, ano) AS BIGINT) AS n_deliveries,
         row_number() OVER (PARTITION BY country_id, iso_code, ano
                            ORDER BY loaded_at DESC, electricity_generation IS NOT NULL DESC,
                                     electricity_generation DESC, {', '.join(c + ' DESC NULLS LAST' for c in _ENERGY_COLUMNS)}) AS rn
  FROM energy
) WHERE rn = 1"""

ENERGY_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN ano IS NULL THEN 'null_year' WHEN ano < 2000 THEN 'before_2000'
                 WHEN country_id IS NULL THEN 'null_id' WHEN country_id = 224 THEN 'excluded_id'
                 WHEN iso_code IS NULL THEN 'null_code' WHEN iso_code = 'VIR' THEN 'excluded_code'
                 WHEN country_id NOT IN (SELECT id FROM country WHERE id IS NOT NULL) THEN 'no_country' END AS reason
  FROM energy
) WHERE reason IS NOT NULL"""

UNMATCHED_JOIN_KEYS_SQL = f"""WITH e AS (SELECT country_id AS id, count(*) AS n FROM energy WHERE {_KEPT} GROUP BY 1),
c AS (SELECT id, count(*) AS n FROM country GROUP BY 1)
SELECT 'energy' AS side, CAST(id AS BIGINT) AS id, CAST(n AS BIGINT) AS n_rows FROM e WHERE id NOT IN (SELECT id FROM c)
UNION ALL
SELECT 'country', CAST(id AS BIGINT), CAST(n AS BIGINT) FROM c WHERE id NOT IN (SELECT id FROM e)"""

CODE_VARIANTS_PER_ENTITY_SQL = """WITH k AS (
  SELECT country_id, iso_code, count(*) AS n FROM energy
  WHERE country_id IS NOT NULL AND iso_code IS NOT NULL GROUP BY 1, 2
)
SELECT country_id, CAST(count(*) AS INTEGER) AS n_codes, list(iso_code ORDER BY iso_code) AS codes,
       list(CAST(n AS BIGINT) ORDER BY iso_code) AS n_rows
FROM k GROUP BY country_id HAVING count(*) >= 2"""

ENTITY_YEAR_COVERAGE_SQL = f"""SELECT country_id, iso_code, CAST(min(ano) AS INTEGER) AS first_year,
       CAST(max(ano) AS INTEGER) AS last_year, CAST(count(DISTINCT ano) AS INTEGER) AS n_years,
       CAST(max(ano) - min(ano) + 1 - count(DISTINCT ano) AS INTEGER) AS n_missing_years,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if({' AND '.join(f'{s}_electricity IS NOT NULL AND NOT isnan({s}_electricity)' for s in ('biofuel', 'hydro', 'nuclear', 'solar', 'wind'))}) AS BIGINT)
       AS n_complete_rows
FROM energy WHERE {_KEPT} GROUP BY country_id, iso_code"""

REPEATED_COUNTRY_IDS_SQL = """SELECT id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT country_name) AS BIGINT) AS n_names,
       count(DISTINCT (id, country_name, region, population, area_sq_mi, pop_density, gdp_per_capita, literacy_pct)) = 1
       AS identical
FROM country GROUP BY id HAVING count(*) >= 2"""

COUNTRY_KEY_FROM_NAMES_SQL = """
WITH e AS (SELECT lower(trim(country, ' ')) AS name, list_sort(coalesce(list(DISTINCT country_id) FILTER (country_id IS NOT NULL), [])) AS panel_ids
           FROM energy WHERE country IS NOT NULL GROUP BY 1),
c AS (SELECT lower(trim(country_name, ' ')) AS name, list_sort(coalesce(list(DISTINCT id) FILTER (id IS NOT NULL), [])) AS name_ids
      FROM country GROUP BY 1)
SELECT name, coalesce(name_ids, []) AS name_ids, panel_ids, CASE WHEN len(name_ids) = 1 THEN name_ids[1] END AS derived_id,
       CASE WHEN len(name_ids) = 1 THEN panel_ids = name_ids END AS agrees
FROM e LEFT JOIN c USING (name)"""

MISSPELT_COUNTRY_NAMES_SQL = """
WITH c AS (SELECT DISTINCT lower(trim(country_name, ' ')) AS match, id FROM country),
e AS (SELECT DISTINCT lower(trim(country, ' ')) AS name FROM energy WHERE country IS NOT NULL),
u AS (SELECT name FROM e WHERE name NOT IN (SELECT match FROM c WHERE match IS NOT NULL)),
d AS (SELECT name, match, id, levenshtein(name, match) AS distance FROM u, c WHERE abs(length(name) - length(match)) <= 2),
n AS (SELECT * FROM d WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY name))
SELECT name, CAST(any_value(distance) AS INTEGER) AS distance, list_sort(coalesce(list(DISTINCT match) FILTER (match IS NOT NULL), [])) AS matches,
       CASE WHEN count(DISTINCT id) = 1 THEN any_value(id) END AS suggested_id
FROM u LEFT JOIN n USING (name) GROUP BY name"""

REGION_COVERAGE_SQL = f"""WITH {PROFILE_CTE},
m AS (SELECT su_a3 AS key, count(*) AS n FROM map_regions GROUP BY 1),
q AS (SELECT iso_code AS key, count(*) AS n FROM p GROUP BY 1)
SELECT coalesce(m.key, q.key) AS key, CAST(coalesce(m.n, 0) AS BIGINT) AS map_rows, CAST(coalesce(q.n, 0) AS BIGINT) AS profile_rows
FROM m FULL JOIN q ON m.key = q.key
WHERE m.n IS NULL OR q.n IS NULL"""

_DECIMAL_COMMA = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)') "
    "THEN TRY_CAST(replace(trim({c}), ',', '.') AS DOUBLE) END"
)

COUNTRY_CLEAN_COLUMNS_SQL = f"""SELECT id, country_name, region, population, area_sq_mi,
       {_DECIMAL_COMMA.format(c='pop_density')} AS pop_density, gdp_per_capita,
       {_DECIMAL_COMMA.format(c='literacy_pct')} AS literacy_pct
FROM country"""
