"""Laws of the sampling and map-layer questions on the sf0.01 tables."""

from pyspark.sql import functions as F

from panelstat.plans import distributions, sampling
from panelstat.plans.profile import profile_of
from panelstat.sources.tables import read_table


def test_stratified_sample_keeps_full_regions_whole(spark, sf001):
    sizes = {r["region"]: r for r in sampling.sample_size_by_region(spark, sf001).collect()}
    kept = sampling.region_stratified_sample(spark, sf001)
    profile = profile_of(spark, sf001)
    kept_by_region = {r["region"]: r["count"] for r in kept.groupBy("region").count().collect()}
    all_by_region = {r["region"]: r["count"] for r in profile.groupBy("region").count().collect()}
    for region, s in sizes.items():
        if s["n_margin_scaled"] is not None and s["n_total"] and s["n_margin_scaled"] >= s["n_total"]:
            assert kept_by_region.get(region, 0) == all_by_region[region]
    assert kept.exceptAll(profile).count() == 0


def test_profile_sample_is_whole_country_ids(spark, sf001):
    kept = sampling.profile_sample(spark, sf001)
    profile = profile_of(spark, sf001)
    ids = kept.select("country_id").distinct()
    assert profile.join(ids, "country_id", "left_semi").count() == kept.count()
    size = sampling.renewable_sample_size(spark, sf001).first()
    assert size["n_required"] <= size["n_total"]


def test_sweep_laws(spark, sf001):
    rows = sampling.sample_size_margin_sweep(spark, sf001).collect()
    assert len(rows) == 15
    by = {(r["z"], r["margin"]): r for r in rows}
    for z in (1.645, 1.96, 2.576):
        needs = [by[(z, m)]["n_required"] for m in (0.25, 0.5, 1.0, 2.0, 5.0)]
        assert needs == sorted(needs, reverse=True)
    base = sampling.renewable_sample_size(spark, sf001).first()
    assert by[(1.96, 2.0)]["n_required"] == base["n_required"]
    assert by[(1.96, 2.0)]["n_margin_scaled"] == base["n_margin_scaled"]


def test_map_layers(spark, sf001):
    regions = read_table(spark, sf001, "map_regions")
    total = distributions.renewable_total_map(spark, sf001)
    flags = distributions.renewable_flag_map(spark, sf001)
    assert total.count() == regions.count() == flags.count()
    assert total.where(F.col("su_a3") == "-99").where(F.col("has_data")).count() == 0
    codes = profile_of(spark, sf001).select(F.col("iso_code").alias("su_a3")).distinct()
    with_data = total.where("has_data").select("su_a3").distinct()
    assert with_data.exceptAll(codes).count() == 0
    assert set(r["bin"] for r in flags.where("has_data").collect()) <= {1, 36}
    hist = distributions.renewable_total_histogram(spark, sf001)
    assert hist.count() == 36
    assert hist.agg(F.sum("n_rows")).first()[0] == profile_of(spark, sf001).count()
