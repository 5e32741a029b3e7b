"""Run one question as a batch job: ``python -m panelstat QUESTION --tables FOLDER --out PATH``.

The result is written as Parquet (or ';'-delimited text with ``--format csv``) to
``PATH``.  ``spark.checkpoint.dir`` must point at a folder every executor can
reach, because several questions store intermediate tables there.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelstat.plans import (
    cohorts,
    correlations,
    distributions,
    generation,
    interchange,
    live,
    panel,
    probabilities,
    profile,
    quality,
    report,
    sampling,
)
from panelstat.sources.delimited import write_delimited

MODULES = (profile, probabilities, correlations, cohorts, distributions, sampling, quality, interchange, report, generation, panel, live)


def questions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every question of the plans: public functions taking ``(spark, folder)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the question and write its result."""
    known = questions()
    parser = argparse.ArgumentParser(prog="panelstat", description=__doc__.splitlines()[0])
    parser.add_argument("question", choices=sorted(known))
    parser.add_argument("--tables", required=True, help="folder holding energy.parquet, country.parquet, map_regions.parquet")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"panelstat-{args.question}").getOrCreate()
    result = known[args.question](spark, args.tables)
    if args.format == "csv":
        write_delimited(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
