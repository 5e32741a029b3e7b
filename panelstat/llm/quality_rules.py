"""Rule-based quality filtering as a cascade that puts the most useful rules first.

All measures and rules are SQL expressions, so texts never leave Spark's own
engine.  On a sample, every rule's cost and the share of texts it rejects are
measured; the cascade then runs them by rejections per second and stops at the
first that rejects a text.  The order changes how long the cascade takes, never
its verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.session import new_run_folder
from panelstat.sources.tables import write_table

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"

#: What makes a text unfit, by name, over its ``text`` and measures.
RULES = {
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 5 and 2 * n_dup_lines > size(split(text, '\n'))",
    "word_length": "word_chars > 25 * n_words or word_chars < 2 * n_words",
    "shouting": "2 * (length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > word_chars",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has more than once."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        def again(window: Column, i: Column) -> Column:
            near = F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            return window["hash"].eqNullSafe(near[0]) | window["hash"].eqNullSafe(near[1])

        return _let(F.sort_array(F.transform(F.filter(windows, again), lambda w: w["at"])), total)

    def total(places: Column) -> Column:
        n = F.size(places)
        # A window adds three words, or as many as lie before the next one starts.
        steps = F.zip_with(F.slice(places, 1, n - 1), F.slice(places, 2, n - 1), lambda a, b: F.least(b - a, F.lit(3)))
        return F.when(n > 0, F.aggregate(steps, F.lit(3).cast("long"), lambda t, s: t + s)).otherwise(F.lit(0).cast("long"))

    def windows(held: Column) -> Column:
        return F.transform(
            F.slice(held, 1, F.size(held) - 2),
            lambda word, i: F.struct(F.xxhash64(word, held[i + 1], held[i + 2]).alias("hash"), i.alias("at")),
        )

    # A window can repeat only where there are four words or more.
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        _let(words, lambda held: _let(F.sort_array(windows(held)), covered))
    )


def measures(text: Column) -> Column:
    """Counts of a text, as a struct of longs; all 0 for a null text.

    Words are what stands between ASCII white space.

    * ``n_words``; ``word_chars``: characters in words
    * ``n_symbols``: characters among ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in runs of three that occur more than once
    """

    def counted(held: Column) -> Column:
        words = F.filter(F.split(held, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
        lines = F.filter(F.split(held, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
        return _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.translate(held, _SPACES, "")).cast("long").alias("word_chars"),
                (F.length(held) - F.length(F.translate(held, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
                _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                _repeated_words(w).alias("n_repeat_words"),
            ),
        )

    return _let(F.coalesce(text, F.lit("")), counted)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each of :func:`measures`; columns with these names are replaced."""
    held = docs.withColumn("measures", measures(F.col("text")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return held.withColumns({name: F.col(f"measures.{name}") for name in names}).drop("measures")


def rule_order(sample: DataFrame, rules: dict[str, str], repeats: int = 25) -> list[str]:
    """Names of ``rules``, by rejected texts per second on ``sample``, best first.

    A rule's cost is the time that it adds to a job over ``repeats`` copies of
    the sample, so that starting a job doesn't count.  The first job, which also
    warms up, is not timed.
    """
    copies = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def timed(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = copies.agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, rejected

    timed("text is null")
    idle = timed("text is null")[0]
    worth = {}
    for name, rule in rules.items():
        seconds, rejected = timed(rule)
        # Less than a millisecond can't be told from none.
        worth[name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda name: -worth[name])


def _some_texts(docs: DataFrame, rows: int, longest: int) -> DataFrame:
    """Up to ``rows`` texts of at most ``longest`` bytes, from as few partitions as have them.

    ``take`` reads one partition after another until it has enough; ``limit``
    would take that many rows from every partition first.
    """
    texts = docs.where(F.octet_length("text") <= longest).select("text").take(rows)
    held = F.lit([row["text"] for row in texts]).cast("array<string>")
    return docs.sparkSession.range(1).select(F.explode(held).alias("text"))


def apply_rules(
    docs: DataFrame, rules: dict[str, str] | None = None, sample_rows: int = 2000, sample_bytes: int = 20_000
) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and those with more than
    half of their words in repeated runs.  ``kept`` is true for texts that pass
    this and every one of ``rules`` (default :data:`RULES`).  Null and empty
    texts fail.  Other columns and repeated rows pass through; columns named
    like the new ones are replaced.  Costs and rejections are measured on
    ``sample_rows`` texts at most, of up to ``sample_bytes`` bytes each.
    """
    rules = RULES if rules is None else rules
    folder = new_run_folder(docs.sparkSession, "quality-rules")
    sample = write_table(measured(_some_texts(docs, sample_rows, sample_bytes)), f"{folder}/sample")
    verdict = F.when(F.col("base_failed"), F.lit(False))
    for name in rule_order(sample, rules):
        verdict = verdict.when(F.expr(rules[name]), F.lit(False))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return measured(docs).withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(F.lit(True)))
