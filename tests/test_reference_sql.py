"""Each query against its reference SQL in DuckDB, over the sf0.01 tables and the odd tables."""

import math

import duckdb
import pytest

from panelstat.plans import cohorts, correlations, distributions, interchange, live, panel, probabilities, profile, quality, report, sampling

CASES = {
    "energy_profile_build": (profile.energy_profile_build, profile.ENERGY_PROFILE_SQL),
    "energy_profile_2000_2020": (profile.energy_profile_2000_2020, profile.ENERGY_PROFILE_2000_2020_SQL),
    "source_event_probabilities": (probabilities.source_event_probabilities, probabilities.SOURCE_EVENT_PROBABILITIES_SQL),
    "event_members": (probabilities.event_members, probabilities.EVENT_MEMBERS_SQL),
    "hydro_and_solar_members": (probabilities.hydro_and_solar_members, probabilities.HYDRO_AND_SOLAR_MEMBERS_SQL),
    "entity_event_flags": (probabilities.entity_event_flags, probabilities.ENTITY_EVENT_FLAGS_SQL),
    "conditional_probability_matrix": (probabilities.conditional_probability_matrix, probabilities.CONDITIONAL_PROBABILITY_MATRIX_SQL),
    "union_probability_all_pairs": (probabilities.union_probability_all_pairs, probabilities.UNION_PROBABILITY_ALL_PAIRS_SQL),
    "binomial_pmf_table": (probabilities.binomial_pmf_table, probabilities.BINOMIAL_PMF_TABLE_SQL),
    "event_probabilities_by_region": (probabilities.event_probabilities_by_region, probabilities.EVENT_PROBABILITIES_BY_REGION_SQL),
    "probability_labels": (probabilities.probability_labels, probabilities.PROBABILITY_LABELS_SQL),
    "yearly_source_event_shares": (probabilities.yearly_source_event_shares, probabilities.YEARLY_SOURCE_EVENT_SHARES_SQL),
    "event_probabilities_by_gdp_cohort": (probabilities.event_probabilities_by_gdp_cohort, probabilities.EVENT_PROBABILITIES_BY_GDP_COHORT_SQL),
    "wind_or_hydro_solar_probability": (probabilities.wind_or_hydro_solar_probability, probabilities.WIND_OR_HYDRO_SOLAR_PROBABILITY_SQL),
    "nuclear_given_hydro_probability": (probabilities.nuclear_given_hydro_probability, probabilities.NUCLEAR_GIVEN_HYDRO_PROBABILITY_SQL),
    "nuclear_seven_of_ten_binomial": (probabilities.nuclear_seven_of_ten_binomial, probabilities.NUCLEAR_SEVEN_OF_TEN_BINOMIAL_SQL),
    "event_combination_probabilities": (probabilities.event_combination_probabilities, probabilities.EVENT_COMBINATION_PROBABILITIES_SQL),
    "event_combination_members": (probabilities.event_combination_members, probabilities.EVENT_COMBINATION_MEMBERS_SQL),
    "population_size": (probabilities.population_size, probabilities.POPULATION_SIZE_SQL),
    "distinct_entity_names": (probabilities.distinct_entity_names, probabilities.DISTINCT_ENTITY_NAMES_SQL),
    "gdp_source_correlations": (correlations.gdp_source_correlations, correlations.GDP_SOURCE_CORRELATIONS_SQL),
    "gdp_correlation_by_region": (correlations.gdp_correlation_by_region, correlations.GDP_CORRELATION_BY_REGION_SQL),
    "source_correlation_matrix": (correlations.source_correlation_matrix, correlations.SOURCE_CORRELATION_MATRIX_SQL),
    "gdp_source_scatter_points": (correlations.gdp_source_scatter_points, correlations.GDP_SOURCE_SCATTER_POINTS_SQL),
    "sample_vs_population_correlations": (correlations.sample_vs_population_correlations, correlations.SAMPLE_VS_POPULATION_CORRELATIONS_SQL),
    "top20_gdp_welch_test": (cohorts.top20_gdp_welch_test, cohorts.TOP20_GDP_WELCH_TEST_SQL),
    "top20_welch_test_each_source": (cohorts.top20_welch_test_each_source, cohorts.TOP20_WELCH_TEST_EACH_SOURCE_SQL),
    "top_k_by_region_welch_test": (cohorts.top_k_by_region_welch_test, cohorts.TOP_K_BY_REGION_WELCH_TEST_SQL),
    "statistics_report": (report.statistics_report, report.STATISTICS_REPORT_SQL),
    "gdp_top20_cutoff": (cohorts.gdp_top20_cutoff, cohorts.GDP_TOP20_CUTOFF_SQL),
    "profile_top20_split": (cohorts.profile_top20_split, cohorts.PROFILE_TOP20_SPLIT_SQL),
    "top20_gdp_profiles": (cohorts.top20_gdp_profiles, cohorts.TOP20_GDP_PROFILES_SQL),
    "top20_gdp_mean_ratio": (cohorts.top20_gdp_mean_ratio, cohorts.TOP20_GDP_MEAN_RATIO_SQL),
    "top20_mean_ratio_each_source": (cohorts.top20_mean_ratio_each_source, cohorts.TOP20_MEAN_RATIO_EACH_SOURCE_SQL),
    "cohort_means_by_region": (cohorts.cohort_means_by_region, cohorts.COHORT_MEANS_BY_REGION_SQL),
    "gdp_descending_ranking": (cohorts.gdp_descending_ranking, cohorts.GDP_DESCENDING_RANKING_SQL),
    "top20_renewable_box_summary": (cohorts.top20_renewable_box_summary, cohorts.TOP20_RENEWABLE_BOX_SUMMARY_SQL),
    "top20_renewable_outliers": (cohorts.top20_renewable_outliers, cohorts.TOP20_RENEWABLE_OUTLIERS_SQL),
    "box_summary_by_region": (distributions.box_summary_by_region, distributions.BOX_SUMMARY_BY_REGION_SQL),
    "box_outliers_by_region": (distributions.box_outliers_by_region, distributions.BOX_OUTLIERS_BY_REGION_SQL),
    "renewable_total_histogram": (distributions.renewable_total_histogram, distributions.RENEWABLE_TOTAL_HISTOGRAM_SQL),
    "population_stddev_by_region": (distributions.population_stddev_by_region, distributions.POPULATION_STDDEV_BY_REGION_SQL),
    "renewable_flag_map": (distributions.renewable_flag_map, distributions.RENEWABLE_FLAG_MAP_SQL),
    "renewable_total_map": (distributions.renewable_total_map, distributions.RENEWABLE_TOTAL_MAP_SQL),
    "renewable_sample_size": (sampling.renewable_sample_size, sampling.RENEWABLE_SAMPLE_SIZE_SQL),
    "sample_size_margin_sweep": (sampling.sample_size_margin_sweep, sampling.SAMPLE_SIZE_MARGIN_SWEEP_SQL),
    "sample_size_by_region": (sampling.sample_size_by_region, sampling.SAMPLE_SIZE_BY_REGION_SQL),
    "profile_sample": (sampling.profile_sample, sampling.PROFILE_SAMPLE_SQL),
    "region_stratified_sample": (sampling.region_stratified_sample, sampling.REGION_STRATIFIED_SAMPLE_SQL),
    "sample_event_probabilities": (sampling.sample_event_probabilities, sampling.SAMPLE_EVENT_PROBABILITIES_SQL),
    "sample_vs_population_events": (sampling.sample_vs_population_events, sampling.SAMPLE_VS_POPULATION_EVENTS_SQL),
    "sample_total_summary_vs_population": (sampling.sample_total_summary_vs_population, sampling.SAMPLE_TOTAL_SUMMARY_VS_POPULATION_SQL),
    "repeated_sample_event_spread": (sampling.repeated_sample_event_spread, sampling.REPEATED_SAMPLE_EVENT_SPREAD_SQL),
    "energy_column_checks": (quality.energy_column_checks, quality.ENERGY_COLUMN_CHECKS_SQL),
    "energy_repeated_rows": (quality.energy_repeated_rows, quality.ENERGY_REPEATED_ROWS_SQL),
    "energy_current_reports": (quality.energy_current_reports, quality.ENERGY_CURRENT_REPORTS_SQL),
    "energy_quarantine": (quality.energy_quarantine, quality.ENERGY_QUARANTINE_SQL),
    "unmatched_join_keys": (quality.unmatched_join_keys, quality.UNMATCHED_JOIN_KEYS_SQL),
    "code_variants_per_entity": (quality.code_variants_per_entity, quality.CODE_VARIANTS_PER_ENTITY_SQL),
    "entity_year_coverage": (quality.entity_year_coverage, quality.ENTITY_YEAR_COVERAGE_SQL),
    "repeated_country_ids": (quality.repeated_country_ids, quality.REPEATED_COUNTRY_IDS_SQL),
    "region_coverage": (quality.region_coverage, quality.REGION_COVERAGE_SQL),
    "country_key_from_names": (quality.country_key_from_names, quality.COUNTRY_KEY_FROM_NAMES_SQL),
    "renewable_concentration": (distributions.renewable_concentration, distributions.RENEWABLE_CONCENTRATION_SQL),
    "country_clean_columns": (quality.country_clean_columns, quality.COUNTRY_CLEAN_COLUMNS_SQL),
    "country_csv_roundtrip": (interchange.country_csv_roundtrip, interchange.COUNTRY_CSV_ROUNDTRIP_SQL),
    "misspelt_country_names": (quality.misspelt_country_names, quality.MISSPELT_COUNTRY_NAMES_SQL),
    "yearly_panel_build": (panel.yearly_panel_build, panel.YEARLY_PANEL_BUILD_SQL),
    "regional_generation_by_year": (panel.regional_generation_by_year, panel.REGIONAL_GENERATION_BY_YEAR_SQL),
    "energy_report_history": (live.energy_report_history, live.ENERGY_REPORT_HISTORY_SQL),
    "profile_incremental_merge": (live.profile_incremental_merge, profile.ENERGY_PROFILE_SQL),
    "streaming_energy_profile": (live.streaming_energy_profile, profile.ENERGY_PROFILE_SQL),
    "streaming_event_probabilities": (live.streaming_event_probabilities, probabilities.SOURCE_EVENT_PROBABILITIES_SQL),
    "streaming_current_reports": (live.streaming_current_reports, quality.ENERGY_CURRENT_REPORTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else repr(x))) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


_CONNECTIONS = {}


def duck(folder):
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in ("energy", "country", "map_regions"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(name, dataset, spark, data_root):
    folder = f"{data_root}/{dataset}"
    fn, sql = CASES[name]
    df = fn(spark, folder)
    con = duck(folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_sort_key)
    assert len(got) == len(exp)
    assert len(df.columns) == len(con.execute(sql).description)
    for g, e in zip(got, exp):
        assert _same(g, e), (g, e)
