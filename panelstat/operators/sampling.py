"""Sample sizes and repeatable samples.

A keyed sample decides each row from a hash of (seed, key) alone, so the same
rows are chosen however the table is partitioned or ordered, rows sharing a
key are kept or dropped together, and a lost task recomputes the same choice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.functions.columns import clamp
from panelstat.operators.events import Events, event_probabilities

TWO_POW_32 = float(2**32)


def population_size(df: DataFrame, entity: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_total)``: distinct entities; a NULL name counts as one value."""
    return df.groupBy(*by).agg(F.count_distinct(F.struct(F.col(entity))).cast("long").alias("n_total"))


def distinct_entities(df: DataFrame, entity: str) -> DataFrame:
    """The universe of entity names with the number of rows carrying each."""
    return df.groupBy(entity).agg(F.count(F.lit(1)).alias("n_profile_rows"))


def population_stddev(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_rows, mean_total, stddev_pop)`` with the divisor-N standard deviation."""
    return df.groupBy(*by).agg(
        F.count(F.col(value)).cast("long").alias("n_rows"),
        F.avg(value).alias("mean_total"),
        F.stddev_pop(value).alias("stddev_pop"),
    )


def size_formula(n_total: Column, sigma: Column, z: Column, margin: Column) -> tuple[Column, Column]:
    """``(n_required, n_margin_scaled)`` for q = N (z s)^2 / ((N - 1) E^2 + (z s)^2).

    n_required = ceil(q) is the textbook finite-population size; n_margin_scaled =
    ceil(q / E^2) is the value of a formula that divides by the margin twice.
    Both are NULL when N is 0, sigma is NULL or the denominator is 0.
    """
    zs2 = (z * sigma) * (z * sigma)
    q = F.try_divide(n_total * zs2, (n_total - 1) * margin * margin + zs2)
    q = F.when(n_total <= 0, F.lit(None).cast("double")).otherwise(q)
    return F.ceil(q).cast("long"), F.ceil(F.try_divide(q, margin * margin)).cast("long")


def sample_size(df: DataFrame, entity: str, value: str, z: float = 1.96, margin: float = 2.0,
                by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_total, sigma, z, margin, n_required, n_margin_scaled)``, one aggregate pass."""
    agg = df.groupBy(*by).agg(
        F.count_distinct(F.struct(F.col(entity))).cast("long").alias("n_total"),
        F.stddev_pop(value).alias("sigma"),
    )
    zc, mc = F.lit(float(z)), F.lit(float(margin))
    n_req, n_scaled = size_formula(F.col("n_total"), F.col("sigma"), zc, mc)
    return agg.select(
        *by,
        "n_total",
        F.when(F.col("n_total") > 0, F.col("sigma")).alias("sigma"),
        zc.alias("z"),
        mc.alias("margin"),
        n_req.alias("n_required"),
        n_scaled.alias("n_margin_scaled"),
    )


def sample_size_grid(sizes: DataFrame, zs: Sequence[float], margins: Sequence[float]) -> DataFrame:
    """Sample sizes over a grid of z and margins from one ``(n_total, sigma)`` row."""
    grid = F.explode(
        F.array(*[F.struct(F.lit(float(z)).alias("z"), F.lit(float(m)).alias("margin")) for z in zs for m in margins])
    )
    g = sizes.select("n_total", "sigma", grid.alias("g")).select("n_total", "sigma", "g.z", "g.margin")
    n_req, n_scaled = size_formula(F.col("n_total"), F.col("sigma"), F.col("z"), F.col("margin"))
    g = g.select("z", "margin", "n_total", "sigma", n_req.alias("n_required"), n_scaled.alias("n_margin_scaled"))
    return g.withColumn("fraction", sample_fraction(F.col("n_required"), F.col("n_total")))


def sample_fraction(n: Column, n_total: Column) -> Column:
    """min(1, n / N); NULL when n is NULL or N is 0."""
    return clamp(F.try_divide(n, n_total), 0.0, 1.0)


def key_hash_unit(key: Column, seed: Column | int) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('<seed>:<key>'), divided by 2^32."""
    seed_c = seed if isinstance(seed, Column) else F.lit(int(seed))
    text = F.concat(seed_c.cast("string"), F.lit(":"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def keyed_sample(df: DataFrame, key: str, fraction: Column | float, seed: int = 42) -> DataFrame:
    """Rows whose key hash falls below ``fraction`` (a number or a column, e.g. a scalar
    subquery or a joined per-stratum fraction). Empty when the fraction is NULL or 0."""
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return df.where(key_hash_unit(F.col(key), seed) < frac)


def bernoulli_sample(df: DataFrame, fraction: Column | float, seed: int, key: str | None = None) -> DataFrame:
    """Keep each row with probability ``fraction`` (capped at 1). With ``key``, the repeatable
    keyed form, whose fraction may be a column; without, Spark's seeded sample, which depends
    on the partitioning."""
    if key is not None:
        return keyed_sample(df, key, fraction, seed)
    return df.sample(False, min(1.0, float(fraction)), seed)


def sample_probabilities(df: DataFrame, entity: str, events: Events, fraction: Column | float, seed: int,
                         key: str) -> DataFrame:
    """Event probabilities in the keyed sample, divided by its realised number of entities."""
    return event_probabilities(keyed_sample(df, key, fraction, seed), entity, events)


def compare_sample(population: DataFrame, sample: DataFrame, entity: str, events: Events) -> DataFrame:
    """``(event, p_sample, p_population, difference)``: event probabilities side by side."""
    pop = event_probabilities(population, entity, events).select("event", F.col("probability").alias("p_population"))
    smp = event_probabilities(sample, entity, events).select("event", F.col("probability").alias("p_sample"))
    return smp.join(pop, "event", "full").select(
        "event", "p_sample", "p_population", (F.col("p_sample") - F.col("p_population")).alias("difference")
    )
