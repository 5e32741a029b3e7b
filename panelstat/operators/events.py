"""Events over profile rows and the probabilities built from them.

An *event* is a named boolean predicate on a profile row.  An entity (a
distinct name) is a member of an event when any of its rows satisfies it.
Every probability here is computed from one membership row per entity --
built with a partial (map-side) aggregate -- followed by one small aggregate,
so no member list ever leaves the cluster and a name with many rows costs no
more than a name with one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstat.functions.columns import combination_label
from panelstat.functions.distributions import binomial_pmf, binomial_upper_tail, chi_square_tail

# Source events in the order the analysis numbers them (Set1 .. Set5).
SOURCE_EVENT_ORDER = ("biofuel", "hydro", "wind", "solar", "nuclear")
# Every combination of this many events is listed: 2**12 of them.
MAX_COMBINED_EVENTS = 12

Events = Mapping[str, Column]


def source_events(threshold: float = 1.0, prefix: str = "avg_", suffix: str = "_electricity",
                  order: Sequence[str] = SOURCE_EVENT_ORDER) -> dict[str, Column]:
    """The five source events: mean production of the source strictly above ``threshold``."""
    return {s: F.col(f"{prefix}{s}{suffix}") > F.lit(threshold) for s in order}


def _check_events(events: Events) -> list[str]:
    names = list(events)
    if not names:
        raise ValueError("at least one event is needed")
    return names


def _check_combined(events: Events) -> list[str]:
    names = _check_events(events)
    if len(names) > MAX_COMBINED_EVENTS:
        raise ValueError(f"combinations of at most {MAX_COMBINED_EVENTS} events are supported, got {len(names)}")
    return names


def event_mask(names: Sequence[str]) -> Column:
    """Bitmask of the boolean columns ``names``: bit i is set when event i holds.

    An int for up to 31 events; a mask of more has no use and is NULL.
    """
    if len(names) > 31:
        return F.lit(None).cast("int")
    mask = F.lit(0)
    for i, n in enumerate(names):
        mask = mask + F.when(F.col(n), F.lit(1 << i)).otherwise(F.lit(0))
    return mask.cast("int")


def entity_flags(df: DataFrame, entity: str, events: Events, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by..., entity): a boolean column per event (any row qualifies),
    the event ``mask`` and ``n_events``."""
    names = _check_events(events)
    flags = df.groupBy(*by, entity).agg(
        *[F.bool_or(F.coalesce(pred, F.lit(False))).alias(n) for n, pred in events.items()]
    )
    n_events = sum((F.col(n).cast("int") for n in names[1:]), F.col(names[0]).cast("int"))
    return flags.withColumn("mask", event_mask(names)).withColumn("n_events", n_events.cast("int"))


def _rows_of(pairs: Sequence[tuple[str, Column]], name: str, value: str) -> Column:
    """Explode (label, value) pairs into rows of a struct (name, value)."""
    return F.explode(
        F.array(*[F.struct(F.lit(label).alias(name), c.alias(value)) for label, c in pairs])
    )


def event_counts(flags: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """From membership flags: per group ``n_total`` and, per event, ``n_event``; one row per
    (by..., event), all events present."""
    agg = flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count_if(F.col(n)).alias(f"__n_{i}") for i, n in enumerate(names)],
    )
    rows = agg.select(
        *by,
        "n_total",
        _rows_of([(n, F.col(f"__n_{i}")) for i, n in enumerate(names)], "event", "n_event").alias("r"),
    )
    return rows.select(
        *by,
        F.col("r.event").alias("event"),
        F.col("r.n_event").cast("long").alias("n_event"),
        F.col("n_total").cast("long").alias("n_total"),
        F.try_divide(F.col("r.n_event"), F.col("n_total")).cast("double").alias("probability"),
    )


def event_probabilities(df: DataFrame, entity: str, events: Events, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., event, n_event, n_total, probability)``: the share of distinct entities in each event."""
    names = _check_events(events)
    return event_counts(entity_flags(df, entity, events, by), names, by)


def event_members(df: DataFrame, entity: str, events: Events) -> DataFrame:
    """``(event, entity)``: each member of each event, once."""
    names = _check_events(events)
    flags = entity_flags(df, entity, events)
    member_of = F.filter(
        F.array(*[F.when(F.col(n), F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return flags.select(F.explode(member_of).alias("event"), entity)


def event_intersection(df: DataFrame, entity: str, a: Column, b: Column) -> DataFrame:
    """Distinct entities in both events."""
    flags = entity_flags(df, entity, {"a": a, "b": b})
    return flags.where(F.col("a") & F.col("b")).select(entity)


def _combination_masks(width: int, min_size: int) -> Column:
    """Array of every bitmask over ``width`` events with at least ``min_size`` bits."""
    return F.filter(
        F.sequence(F.lit(1), F.lit((1 << width) - 1)), lambda c: F.bit_count(c) >= min_size
    )


def _subsets_of(mask: Column, width: int, min_size: int) -> Column:
    return F.filter(
        _combination_masks(width, min_size), lambda c: c.bitwiseAND(mask) == c
    )


def _first_last(combo: Column, width: int) -> Column:
    """Bitmask of the lowest and the highest event of a combination."""
    low = combo.bitwiseAND(-combo)
    high = F.lit(0)
    for i in range(width):
        high = F.when(combo >= (1 << i), F.lit(1 << i)).otherwise(high)
    return low.bitwiseOR(high)


def joint_probabilities(df: DataFrame, entity: str, events: Events, min_size: int = 2) -> DataFrame:
    """Every combination of ``min_size`` or more events: ``(combination, size, n_joint,
    probability, probability_first_last)``, present even when empty.

    ``probability_first_last`` counts entities in the first and last event of the
    combination only -- the value a loop that never updates its running
    intersection produces; it equals ``probability`` for pairs.

    Entities are first reduced to at most 2^k mask counts; each mask is then
    expanded to the combinations it covers, so the cost after the first
    aggregate is bounded by 4^k whatever the table size.
    """
    names = _check_combined(events)
    width = len(names)
    flags = entity_flags(df, entity, events)
    spark = df.sparkSession
    n_total = flags.agg(F.count(F.lit(1))).scalar()
    mask_counts = flags.groupBy("mask").agg(F.count(F.lit(1)).alias("n"))
    joint = (
        mask_counts.select(F.explode(_subsets_of(F.col("mask"), width, min_size)).alias("combo"), "n")
        .groupBy("combo")
        .agg(F.sum("n").alias("n_joint"))
    )
    combos = spark.range(1).select(F.explode(_combination_masks(width, min_size)).alias("combo"))
    combos = combos.withColumn("first_last", _first_last(F.col("combo"), width))
    fl = joint.select(F.col("combo").alias("fl_combo"), F.col("n_joint").alias("n_first_last"))
    out = (
        combos.join(joint, "combo", "left")
        .join(fl, F.col("first_last") == F.col("fl_combo"), "left")
    )
    return out.select(
        combination_label(F.col("combo"), width).alias("combination"),
        F.bit_count(F.col("combo")).cast("int").alias("size"),
        F.coalesce(F.col("n_joint"), F.lit(0)).cast("long").alias("n_joint"),
        F.try_divide(F.coalesce(F.col("n_joint"), F.lit(0)), n_total).cast("double").alias("probability"),
        F.try_divide(F.coalesce(F.col("n_first_last"), F.lit(0)), n_total)
        .cast("double")
        .alias("probability_first_last"),
    )


def _times_tests(p: Column) -> Column:
    """Each p-value of a small table times the number of those that are no smaller, 1 at most; NULL stays NULL."""
    everything = Window.partitionBy(F.lit(0))
    in_order = everything.orderBy(p.asc_nulls_last())
    factor = F.count(p).over(everything) - F.row_number().over(in_order) + 1
    return F.when(p.isNotNull(), F.least(F.lit(1.0), factor * p))


def independence_tests(df: DataFrame, entity: str, events: Events, min_size: int = 2, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of every combination of events for independence.

    Returns ``(combination, min_expected, chi_square, dof, p_value, p_adjusted,
    reject)``.  The events of a combination divide the entities into cells, and
    independence says how many to expect in each; ``min_expected`` is the
    smallest such number, and a test with much less than 5 there is rough.
    ``p_adjusted`` corrects for the number of combinations (Holm), and
    ``reject`` compares it with ``alpha``.  If an event holds no entity or all,
    there is nothing to test and these are NULL.
    """
    names = _check_combined(events)
    width = len(names)
    counts = entity_flags(df, entity, events).groupBy("mask").agg(F.count("*").alias("n"))
    # At most one row per mask, so all of them fit into one array.
    table = counts.agg(F.collect_list(F.struct("mask", "n")).alias("masks"))

    def entities(holds: Callable[[Column], Column]) -> Column:
        return F.aggregate("masks", F.lit(0).cast("long"), lambda total, m: total + F.when(holds(m["mask"]), m["n"]).otherwise(0))

    totals = table.select("masks", entities(lambda m: F.lit(True)).alias("total"), *[entities(lambda m, i=i: m.bitwiseAND(1 << i) != 0).alias(f"n{i}") for i in range(width)])
    combined = totals.withColumn("combo", F.explode(_combination_masks(width, min_size)))
    cells = (
        combined.select("combo", "total", *[f"n{i}" for i in range(width)], F.explode_outer("masks").alias("m"))
        .withColumn("cell", F.col("m.mask").bitwiseAND(F.col("combo")))
        .groupBy("combo", "cell", "total", *[f"n{i}" for i in range(width)])
        .agg(F.sum("m.n").alias("observed"))
    )

    def over_events(share: Callable[[Column, int], Column]) -> Column:
        """The product of a share per event of the combination, times the number of entities."""
        out = F.col("total").cast("double")
        for i in range(width):
            there = F.col("combo").bitwiseAND(1 << i) != 0
            out = out * F.when(there, share(F.try_divide(f"n{i}", "total"), i)).otherwise(1.0)
        return out

    expected = over_events(lambda p, i: F.when(F.col("cell").bitwiseAND(1 << i) != 0, p).otherwise(1 - p))
    smallest = over_events(lambda p, i: F.least(p, 1 - p))
    size = F.bit_count("combo")
    all_cells = F.pow(F.lit(2), size).cast("int")
    summed = (
        cells.select("combo", "total", "observed", expected.alias("expected"), smallest.alias("smallest"))
        .groupBy("combo", "total", "smallest")
        .agg(
            F.sum(F.try_divide((F.col("observed") - F.col("expected")) ** 2, F.col("expected"))).alias("met"),
            F.sum("expected").alias("expected"),
            F.count("*").alias("cells"),
        )
        # Cells without entities add what is expected in them.
        .withColumn("empty", F.when(F.col("cells") < all_cells, F.col("total") - F.col("expected")).otherwise(0.0))
        .select(
            "combo",
            F.when(F.col("total") > 0, F.col("smallest")).alias("min_expected"),
            F.when(F.col("smallest") > 0, F.col("met") + F.col("empty")).alias("chi_square"),
            (all_cells - size - 1).cast("int").alias("dof"),
        )
    )
    tested = summed.withColumn("p_value", chi_square_tail(F.col("chi_square"), F.col("dof"))).withColumn("raised", _times_tests(F.col("p_value")))
    # No adjusted value falls below that of a smaller p-value.
    up_to = Window.partitionBy(F.lit(0)).orderBy(F.col("p_value").asc_nulls_last())
    adjusted = F.when(F.col("p_value").isNotNull(), F.max("raised").over(up_to))
    return tested.withColumn("p_adjusted", adjusted).select(
        combination_label(F.col("combo"), width).alias("combination"),
        "min_expected", "chi_square", "dof", "p_value", "p_adjusted", (F.col("p_adjusted") <= alpha).alias("reject"),
    )


def event_combinations(df: DataFrame, entity: str, events: Events, min_size: int = 2) -> DataFrame:
    """``(combination, entity)``: members of every combination of ``min_size`` or more events."""
    names = _check_combined(events)
    width = len(names)
    flags = entity_flags(df, entity, events).where(F.col("n_events") >= min_size)
    combos = flags.select(F.explode(_subsets_of(F.col("mask"), width, min_size)).alias("combo"), entity)
    return combos.select(combination_label(F.col("combo"), width).alias("combination"), entity)


def conditional_matrix(df: DataFrame, entity: str, events: Events) -> DataFrame:
    """``(event, given, n_given, n_both, probability)`` for every ordered pair of different events,
    from one aggregate over the membership flags."""
    names = _check_events(events)
    flags = entity_flags(df, entity, events)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = [F.count_if(F.col(n)).alias(f"__n_{n}") for n in names]
    aggs += [F.count_if(F.col(a) & F.col(b)).alias(f"__b_{a}__{b}") for a, b in pairs]
    agg = flags.agg(*aggs)
    rows = []
    for a, b in pairs:
        both = F.col(f"__b_{a}__{b}")
        rows.append(F.struct(F.lit(a).alias("event"), F.lit(b).alias("given"), F.col(f"__n_{b}").alias("n_given"), both.alias("n_both")))
        rows.append(F.struct(F.lit(b).alias("event"), F.lit(a).alias("given"), F.col(f"__n_{a}").alias("n_given"), both.alias("n_both")))
    r = agg.select(F.explode(F.array(*rows)).alias("r"))
    return r.select(
        "r.event",
        "r.given",
        F.col("r.n_given").cast("long").alias("n_given"),
        F.col("r.n_both").cast("long").alias("n_both"),
        F.try_divide(F.col("r.n_both"), F.col("r.n_given")).cast("double").alias("probability"),
    )


def conditional_probability(df: DataFrame, entity: str, event: Column, given: Column,
                            by: Sequence[str] = ()) -> DataFrame:
    """``(by..., n_given, n_both, probability)`` with probability = P(event and given) / P(given)."""
    flags = entity_flags(df, entity, {"event": event, "given": given}, by)
    agg = flags.groupBy(*by).agg(
        F.count_if(F.col("given")).alias("n_given"),
        F.count_if(F.col("event") & F.col("given")).alias("n_both"),
    )
    return agg.select(
        *by,
        F.col("n_given").cast("long").alias("n_given"),
        F.col("n_both").cast("long").alias("n_both"),
        F.try_divide(F.col("n_both"), F.col("n_given")).cast("double").alias("probability"),
    )


def union_probability(df: DataFrame, entity: str, events: Events, a: Column, b: Column,
                      by: Sequence[str] = ()) -> DataFrame:
    """P(a or b) over distinct entities, where ``a`` and ``b`` are boolean expressions over the
    entity-level membership columns named by ``events`` (e.g. ``col("hydro") & col("solar")``:
    an entity in hydro through one row and in solar through another is in both).

    ``p_exact`` counts the union directly; ``p_independent`` is pa + pb - pa * pb,
    which assumes independence."""
    flags = entity_flags(df, entity, events, by).select(*by, a.alias("__a"), b.alias("__b"))
    agg = flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("__a")).alias("n_a"),
        F.count_if(F.col("__b")).alias("n_b"),
        F.count_if(F.col("__a") | F.col("__b")).alias("n_union"),
    )
    pa = F.try_divide(F.col("n_a"), F.col("n_total"))
    pb = F.try_divide(F.col("n_b"), F.col("n_total"))
    return agg.select(
        *by,
        F.col("n_total").cast("long").alias("n_total"),
        F.col("n_union").cast("long").alias("n_union"),
        F.try_divide(F.col("n_union"), F.col("n_total")).cast("double").alias("p_exact"),
        (pa + pb - pa * pb).cast("double").alias("p_independent"),
    )


def binomial_table(probabilities: DataFrame, trials: int = 10, keys: Sequence[str] = ("event",),
                   p: str = "probability") -> DataFrame:
    """For each row's probability: one row per k = 0..trials with ``pmf`` and ``p_at_least``."""
    t = F.lit(trials)
    out = probabilities.select(
        *keys,
        F.col(p).alias("p"),
        t.cast("int").alias("trials"),
        F.explode(F.sequence(F.lit(0), t)).alias("k"),
    )
    return out.select(
        *keys,
        "p",
        "trials",
        F.col("k").cast("int").alias("k"),
        binomial_pmf(F.col("p"), F.col("trials"), F.col("k")).alias("pmf"),
        F.when(F.col("p").isNull(), F.lit(None).cast("double"))
        .otherwise(binomial_upper_tail(F.col("p"), F.col("trials"), F.col("k")))
        .alias("p_at_least"),
    )


def binomial_probability(probabilities: DataFrame, trials: int = 10, successes: Sequence[int] = (7,),
                         keys: Sequence[str] = ("event",), p: str = "probability") -> DataFrame:
    """Chance of exactly k successes in ``trials`` draws with replacement, for each k in ``successes``."""
    out = probabilities.select(
        *keys,
        F.col(p).alias("p"),
        F.lit(trials).cast("int").alias("trials"),
        F.explode(F.array(*[F.lit(int(k)) for k in successes])).alias("successes"),
    )
    return out.withColumn("pmf", binomial_pmf(F.col("p"), F.col("trials"), F.col("successes")))
