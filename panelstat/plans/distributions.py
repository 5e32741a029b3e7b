"""Distribution summaries of total renewable production, and the map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.functions.columns import nan_to_null
from panelstat.operators.cohorts import running_sums
from panelstat.operators.prepare import PROFILE_KEYS, kept_panel
from panelstat.operators.sampling import population_stddev
from panelstat.operators.summaries import (
    APPROX_ACCURACY,
    box_outliers,
    box_summary,
    histogram,
    region_values,
)
from panelstat.plans.cohorts import box_summary_sql
from panelstat.plans.probabilities import PROFILE_CTE
from panelstat.plans.profile import ENTITY, FLAG, REGION, TOTAL, profile_of, shared_profile
from panelstat.session import new_run_folder
from panelstat.sources.tables import read_table, write_table

BINS = 36
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
DECILE_MEASURES = (
    "biofuel_electricity",
    "hydro_electricity",
    "wind_electricity",
    "solar_electricity",
    "nuclear_electricity",
)


def box_summary_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot statistics of total renewable production per region."""
    return box_summary(shared_profile(spark, folder), TOTAL, by=[REGION])


def approx_box_summary_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics per region from approximate quartiles (bounded rank error)."""
    return box_summary(shared_profile(spark, folder), TOTAL, by=[REGION], exact=False)


def box_outliers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows whose total lies outside their region's box-plot fences."""
    profile = shared_profile(spark, folder).select(REGION, "country_id", "iso_code", ENTITY, TOTAL)
    return box_outliers(profile, TOTAL, by=[REGION])


def renewable_total_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of total renewable production over 36 equal-width classes."""
    return histogram(shared_profile(spark, folder), TOTAL, BINS)


def renewable_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How few entities make most of the renewable electricity.

    Per (country_id, iso_code): its share of the total, and the number and the
    joint share of all groups that make at least as much.  Values are rounded to
    9 decimals; shares are NULL when nothing is made at all.
    """
    groups = profile_of(spark, folder).select(*PROFILE_KEYS, F.round(TOTAL, 9).alias(TOTAL)).distinct()
    groups = write_table(groups, f"{new_run_folder(spark, 'concentration')}/groups")
    values = groups.groupBy(TOTAL).agg(F.count("*").alias("n"), F.sum(TOTAL).alias("made"))
    ranked = groups.join(running_sums(values, TOTAL, ["n", "made"], descending=True), TOTAL)
    return ranked.select(
        *PROFILE_KEYS, TOTAL,
        F.col("n_so_far").alias("n_at_least"),
        F.try_divide(TOTAL, "made_in_all").alias("share"),
        F.try_divide("made_so_far", "made_in_all").alias("cumulative_share"),
    )


def population_stddev_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: rows, mean total and its population standard deviation."""
    return population_stddev(profile_of(spark, folder), TOTAL, by=[REGION])


def renewable_flag_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map layer: each map region's renewable flag, whether it has data, and its class."""
    regions = read_table(spark, folder, "map_regions").select("su_a3", "name")
    out = region_values(regions, shared_profile(spark, folder), "su_a3", "iso_code", FLAG, BINS)
    return out.select("su_a3", "name", F.col(FLAG).cast("int").alias(FLAG), "has_data", "bin")


def renewable_total_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map layer: each map region's mean total, whether it has data, its class and edges."""
    regions = read_table(spark, folder, "map_regions").select("su_a3", "name")
    out = region_values(regions, shared_profile(spark, folder), "su_a3", "iso_code", TOTAL, BINS, with_edges=True)
    return out.select("su_a3", "name", TOTAL, "has_data", "bin", "bin_low", "bin_high")


def approx_renewable_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of total renewable production (rank error at most n / 10000)."""
    profile = profile_of(spark, folder)
    q = F.percentile_approx(F.col(TOTAL), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), APPROX_ACCURACY)
    agg = profile.agg(F.count(F.col(TOTAL)).alias("n"), q.alias("q"))
    return agg.select(
        F.col("n").cast("long").alias("n"),
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def approx_measure_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of each source's yearly production over the kept panel rows,
    all five sketches built in one pass."""
    kept = kept_panel(read_table(spark, folder, "energy"))
    probs = F.array(*[F.lit(p) for p in DECILES])
    aggs = []
    for i, m in enumerate(DECILE_MEASURES):
        v = nan_to_null(m)
        aggs += [F.count(v).alias(f"__n{i}"), F.percentile_approx(v, probs, APPROX_ACCURACY).alias(f"__q{i}")]
    agg = kept.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.lit(p).alias("p"),
                    F.col(f"__n{i}").cast("long").alias("n"),
                    F.col(f"__q{i}")[j].alias("value"),
                )
                for i, m in enumerate(DECILE_MEASURES)
                for j, p in enumerate(DECILES)
            ]
        )
    )
    return agg.select(rows.alias("r")).select("r.*")


def approx_entities_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year of the raw panel: exact row count and a HyperLogLog++ estimate of distinct entities."""
    energy = read_table(spark, folder, "energy")
    return energy.groupBy("ano").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("country_id", 0.01).cast("long").alias("n_entities"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables energy, country and map_regions.
# ---------------------------------------------------------------------------

BOX_SUMMARY_BY_REGION_SQL = f"""WITH {PROFILE_CTE},
vals AS (SELECT region, renewable_electricity AS v FROM p),
{box_summary_sql('vals', 'region')}"""

BOX_OUTLIERS_BY_REGION_SQL = f"""WITH {PROFILE_CTE},
q AS (SELECT region, quantile_cont(renewable_electricity, 0.25) AS q1, quantile_cont(renewable_electricity, 0.75) AS q3
      FROM p GROUP BY region)
SELECT region, country_id, iso_code, country_name, renewable_electricity
FROM p JOIN q USING (region)
WHERE renewable_electricity < q1 - 1.5 * (q3 - q1) OR renewable_electricity > q3 + 1.5 * (q3 - q1)"""

RENEWABLE_TOTAL_HISTOGRAM_SQL = f"""WITH {PROFILE_CTE},
st AS (SELECT min(renewable_electricity) AS lo, max(renewable_electricity) AS hi FROM p),
b AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(36, greatest(1, 1 + floor(36 * (renewable_electricity - lo) / (hi - lo)))) END AS bin
      FROM p, st),
c AS (SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n FROM b GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, lo + (r.bin - 1) * ((hi - lo) / 36) AS bin_low, lo + r.bin * ((hi - lo) / 36) AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM st, range(1, 37) r(bin) LEFT JOIN c ON c.bin = r.bin
WHERE st.lo IS NOT NULL"""

RENEWABLE_CONCENTRATION_SQL = f"""WITH {PROFILE_CTE},
g AS (SELECT DISTINCT country_id, iso_code, round(renewable_electricity, 9) AS v FROM p),
w AS (SELECT *, count(*) OVER (ORDER BY v DESC) AS n, sum(v) OVER (ORDER BY v DESC) AS made, sum(v) OVER () AS total FROM g)
SELECT country_id, iso_code, v AS renewable_electricity, CAST(n AS BIGINT) AS n_at_least,
       v / nullif(total, 0) AS share, made / nullif(total, 0) AS cumulative_share FROM w"""

POPULATION_STDDEV_BY_REGION_SQL = f"""WITH {PROFILE_CTE}
SELECT region, CAST(count(renewable_electricity) AS BIGINT) AS n_rows, avg(renewable_electricity) AS mean_total,
       stddev_pop(renewable_electricity) AS stddev_pop FROM p GROUP BY region"""


def _map_sql(value: str, edges: bool) -> str:
    edge_cols = (
        ", CASE WHEN bin IS NULL THEN NULL WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 36) END AS bin_low"
        ", CASE WHEN bin IS NULL THEN NULL WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 36) END AS bin_high"
        if edges else ""
    )
    return f"""WITH {PROFILE_CTE},
st AS (SELECT CAST(min({value}) AS DOUBLE) AS lo, CAST(max({value}) AS DOUBLE) AS hi FROM p),
k AS (SELECT iso_code, max({value}) AS v FROM p GROUP BY iso_code),
m AS (SELECT r.su_a3, r.name, k.v FROM map_regions r LEFT JOIN k ON r.su_a3 = k.iso_code),
b AS (SELECT m.*, st.*,
             CAST(CASE WHEN v IS NULL OR lo IS NULL THEN NULL WHEN hi = lo THEN 1
                  ELSE least(36, greatest(1, 1 + floor(36 * (v - lo) / (hi - lo)))) END AS INTEGER) AS bin
      FROM m, st)
SELECT su_a3, name, v AS {value}, v IS NOT NULL AS has_data, bin{edge_cols} FROM b"""


RENEWABLE_FLAG_MAP_SQL = _map_sql("FLG_electricity", False)
RENEWABLE_TOTAL_MAP_SQL = _map_sql("renewable_electricity", True)
