"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it wrote, so a failed run can be taken up
at any stage, and a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.llm import decontamination, near_duplicates, packing, queries, repeated_chunks
from panelstat.session import new_run_folder
from panelstat.sources.tables import read_table, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject; it learns from the folder's labels."""
    model, _ = queries.fit_quality(spark, docs, sf_dir)
    return docs.where(model.score(docs["text"]) >= queries.GOOD_QUALITY)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that stand elsewhere before; ``n_chars`` is counted anew where text went."""
    left = repeated_chunks.remove_repeated_chunks(docs)
    if "n_chars" in docs.columns:
        counted = F.when(F.col("removed_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        left = left.withColumn("n_chars", counted.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_near_duplicate),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; every stage's result is written to the shared folder."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
