"""The operators of this package applied to a folder of tables, at their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.llm import (
    decontamination,
    importance,
    licences,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeated_chunks,
    repeated_passages,
    sharding,
    web_archive,
)
from panelstat.operators.cohorts import ordered_positions
from panelstat.session import new_run_folder
from panelstat.sources.tables import read_table

SHARDS = [f"shard-{number:03d}" for number in range(64)]
#: Scores from here on count as good quality.
GOOD_QUALITY = 0.3


def fit_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> tuple[quality_model.Model, object]:
    """The quality model learnt from four fifths of the labels, and the condition that holds for the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality_model.fit(docs, labels), held_out


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = read_table(spark, sf_dir, "documents")
    model, held_out = fit_quality(spark, docs, sf_dir)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a deduplicated web archive, and list the records read back from it."""
    folder = new_run_folder(spark, "web-archive")
    archive = web_archive.write_archive(web_archive.with_revisits(read_table(spark, sf_dir, "pages")), folder)
    return web_archive.read_archive(spark, folder, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document: ``doc_id``, ``class_id``, ``n_links``."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents")).select("doc_id", "class_id", "n_links")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and tags of every document."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", licences.licences(F.col("text")).alias("found")).select("doc_id", "found.*")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    judged = quality_rules.apply_rules(read_table(spark, sf_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has.

    ``first_doc_ids`` are the documents that keep the passages, ``removed_spans``
    their byte ranges in the original text; both are null where nothing went.
    """
    docs = read_table(spark, sf_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs).select("doc_id", "first_doc_ids", "removed_spans", "text")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).select("doc_id", "source", "slot", "shard")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the runs of lines that stand elsewhere before."""
    return repeated_chunks.remove_repeated_chunks(read_table(spark, sf_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return decontamination.benchmark_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources, of which every third weighs 1, 2 and 3.

    Sources are counted off by name, the null one last, and share as many words
    as the corpus has; none is repeated more than three times.
    """
    docs = read_table(spark, sf_dir, "documents")
    named = ordered_positions(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weights = named.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))
    return mixing.mix_sources(docs, weights).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A draw of 5 % of the documents, those that read like the benchmark with the highest chance."""
    return importance.draw_like_target(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
