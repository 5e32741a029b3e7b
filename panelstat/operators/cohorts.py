"""Top-k cutoffs, cohort splits, cohort means and a distributed descending ranking.

The k-th largest value is found with a bounded top-k (``orderBy().limit(k)``,
planned as a per-partition top-k and a k-row merge), then used as a scalar
subquery, so no sort of the whole table reaches one task.  Per-group cutoffs
use a salted two-stage top-k, so a group holding a third of the rows is spread
over many tasks before its final k rows meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

TOP_K_SALT = 64


def join_groups(df: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a table with one row per group to ``df``; a NULL key is a group like any other."""
    renamed = groups.withColumnsRenamed({b: f"__of_{b}" for b in by})
    same = [F.col(b).eqNullSafe(F.col(f"__of_{b}")) for b in by]
    return df.join(renamed, same, how).drop(*[f"__of_{b}" for b in by])


def kth_largest(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """One row ``(k, n_values, cutoff)``: the value at position k of the non-NULL values sorted
    descending, repeats counted; NULL with fewer than k values."""
    top = sort_descending(df.where(F.col(column).isNotNull()).select(column), column).limit(k)
    cutoff = top.agg(F.when(F.count(F.lit(1)) == k, F.min(column))).scalar()
    return df.agg(F.count(F.col(column)).alias("n_values")).select(
        F.lit(k).cast("int").alias("k"),
        F.col("n_values").cast("long").alias("n_values"),
        cutoff.cast(df.schema[column].dataType).alias("cutoff"),
    )


def kth_largest_value(df: DataFrame, column: str, k: int = 20) -> Column:
    """The k-th largest value as a scalar-subquery column (NULL with fewer than k values)."""
    return kth_largest(df, column, k).select("cutoff").scalar()


def kth_largest_by(df: DataFrame, column: str, by: Sequence[str], k: int = 20,
                   salt: int = TOP_K_SALT) -> DataFrame:
    """Per group: ``(by..., n_values, cutoff)`` with the k-th largest non-NULL value of ``column``,
    repeats counted; NULL cutoff with fewer than k values.

    Values are first reduced to (group, value, count) by a partial aggregate, so
    repeated values cost nothing.  Stage one keeps the k largest distinct values
    per (group, hash(value) mod ``salt``) bucket; stage two accumulates counts over
    the at most ``salt * k`` survivors per group and takes the first value whose
    running count reaches k.
    """
    distinct = (
        df.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count(F.lit(1)).alias("__c"))
        .withColumn("__salt", F.pmod(F.xxhash64(F.col(column)), F.lit(salt)))
    )
    w1 = Window.partitionBy(*by, "__salt").orderBy(F.col(column).desc())
    stage1 = distinct.withColumn("__rn", F.row_number().over(w1)).where(F.col("__rn") <= k)
    w2 = Window.partitionBy(*by).orderBy(F.col(column).desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = stage1.withColumn("__cum", F.sum("__c").over(w2))
    kth = (
        running.where(F.col("__cum") >= k)
        .groupBy(*by)
        .agg(F.max(column).alias("cutoff"))
    )
    counts = df.groupBy(*by).agg(F.count(F.col(column)).alias("n_values"))
    return join_groups(counts, kth, by, "left")


def top_k_split(df: DataFrame, column: str, k: int = 20, name: str = "is_top") -> DataFrame:
    """Adds ``name``: true at or above the k-th largest value, false below it, NULL when the
    value or the cutoff is NULL. Ties at the cutoff all join the top cohort."""
    cutoff = kth_largest_value(df, column, k)
    return df.withColumn(name, F.col(column) >= cutoff)


def cohort_means(df: DataFrame, value: str, cohort: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_top, n_rest, mean_top, mean_rest, ratio)`` in one pass; NULL cohort in neither."""
    v, c = F.col(value), F.col(cohort)
    agg = df.groupBy(*by).agg(
        F.count(F.when(c, v)).alias("n_top"),
        F.count(F.when(~c, v)).alias("n_rest"),
        F.avg(F.when(c, v)).alias("mean_top"),
        F.avg(F.when(~c, v)).alias("mean_rest"),
    )
    return agg.select(
        *by,
        F.col("n_top").cast("long").alias("n_top"),
        F.col("n_rest").cast("long").alias("n_rest"),
        "mean_top",
        "mean_rest",
        F.try_divide(F.col("mean_top"), F.col("mean_rest")).alias("ratio"),
    )


def cohort_mean_ratio(df: DataFrame, value: str, cohort: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., mean_top, mean_rest, ratio)``: how many times the top cohort's mean is the rest's."""
    return cohort_means(df, value, cohort, by).select(*by, "mean_top", "mean_rest", "ratio")


def sort_descending(df: DataFrame, column: str) -> DataFrame:
    """Global descending order, NULLs last (a range-partitioned distributed sort)."""
    return df.orderBy(F.col(column).desc_nulls_last())


def ordered_positions(df: DataFrame, order: Sequence[Column], folder: str | None = None,
                      position: str = "position") -> DataFrame:
    """Number rows 1..n in the given global ``order`` without a single-task window.

    A range-partitioned sort spreads the rows over many tasks; rows that are
    equal in ``order`` share one, so ``order`` should end in a column that tells
    rows apart.  Each row gets its index within its partition, and each
    partition an offset from the small table of partition sizes.  The
    sorted, indexed rows are written to the shared folder first, so offsets and
    rows come from the same fixed partitioning even if a task is retried.
    """
    folder = folder or new_run_folder(df.sparkSession, "positions")
    indexed = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    stored = write_table(indexed, f"{folder}/indexed")
    stored = stored.withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33))
    sizes = stored.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    # The offsets table has one row per partition of the sort, a bound known in advance.
    placed = stored.join(F.broadcast(offsets), "__pid").withColumn(
        position, (F.col("__off") + F.col("__local") + 1).cast("long")
    )
    return placed.drop("__pid", "__mid", "__local", "__off")


def descending_positions(df: DataFrame, column: str, tiebreak: Sequence[str], folder: str | None = None,
                         position: str = "position", rank: str = "rank") -> DataFrame:
    """Number rows 1..n in descending ``column`` (NULLs last, ties by ``tiebreak`` ascending) and
    give each non-NULL value its competition rank (1 + rows strictly larger)."""
    order = [F.col(column).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    placed = ordered_positions(df, order, folder, position)
    firsts = placed.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(position).alias(rank))
    return placed.join(firsts, column, "left")


def running_sums(df: DataFrame, order: str, sums: Sequence[str], by: Sequence[str] = (),
                 descending: bool = False, folder: str | None = None) -> DataFrame:
    """Adds, for every column X of ``sums``, its sum in the group up to this row (``X_so_far``) and in all (``X_in_all``).

    ``order`` must not repeat within a group.  The rows are sorted over all
    tasks and stored; each sorted part sums up its own rows, on top of the
    totals of the group's earlier parts, so no group has to fit into one task.
    """
    key = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_first()
    ordered = df.orderBy(*[F.col(b).asc_nulls_first() for b in by], key)
    folder = folder or new_run_folder(df.sparkSession, "running-sums")
    stored = write_table(ordered.select("*", F.spark_partition_id().alias("__part")), f"{folder}/ordered")

    group = Window.partitionBy(*by)
    earlier = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy(*by, "__part").agg(*[F.sum(s).alias(f"__{s}") for s in sums]).select(
        *by, "__part",
        *[F.coalesce(F.sum(f"__{s}").over(earlier), F.lit(0)).alias(f"__{s}_before") for s in sums],
        *[F.sum(f"__{s}").over(group).alias(f"{s}_in_all") for s in sums],
    )
    within = Window.partitionBy(*by, "__part").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    summed = join_groups(stored.withColumns({f"__{s}_here": F.sum(s).over(within) for s in sums}), parts, [*by, "__part"])
    so_far = [(F.col(f"__{s}_before") + F.col(f"__{s}_here")).alias(f"{s}_so_far") for s in sums]
    return summed.select(*df.columns, *so_far, *[f"{s}_in_all" for s in sums])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    folder: str | None = None) -> DataFrame:
    """Per group: ``(by..., n, q0, q1, ...)``, the exact quantiles of ``value`` at ``probs`` by linear
    interpolation between the values at ranks floor(pos) and ceil(pos), pos = 1 + (n - 1) p.

    Rows are first reduced to (group, value, count), so a value shared by many
    rows is one row here; running counts then tell which ranks it holds.  A
    group without values has n = 0 and NULL quantiles.
    """
    v = F.col(value).cast("double")
    counts = df.groupBy(*by, v.alias("__v")).agg(F.count(v).alias("__c"))
    ranked = running_sums(counts, "__v", ["__c"], by, folder=folder)
    n, last = F.col("__c_in_all"), F.col("__c_so_far")

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((rank > last - F.col("__c")) & (rank <= last), F.col("__v")))

    quantiles = []
    for i, p in enumerate(probs):
        place = F.lit(1.0) + (n - 1) * F.lit(float(p))
        low, high = at_rank(F.floor(place)), at_rank(F.ceil(place))
        quantiles.append((low + F.max(place - F.floor(place)) * (high - low)).alias(f"q{i}"))
    return ranked.groupBy(*by).agg(F.coalesce(F.max(n), F.lit(0)).cast("long").alias("n"), *quantiles)
