"""The staged pipeline on documents with planted copies and benchmark passages."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from panelstat.session import new_run_folder
from tests.llm.test_similar_texts import prose


def test_stages_drop_copies_and_leaks_and_keep_the_rest(spark, sf0001):
    rng = random.Random(15)
    folder = new_run_folder(spark, "test-pipeline")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1").join(docs, "doc_id").orderBy("doc_id").first()
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 90").first()
    words = good.text.split()
    own = [" ".join(rng.sample(words, len(words))) for _ in range(3)]
    line = prose(rng, 40)
    # Made up for the test: an exact and a near copy, a leak, shared lines, and a clean document.
    planted = {9000: own[0], 9001: own[0], 9002: own[0] + " end", 9003: f"{own[1]}\n{item.text}", 9004: f"{own[2]}\n{line}\n{line[::-1]}", 9005: f"{own[1][::-1]}\n{line}\n{line[::-1]}"}
    rows = [(k, t, good.lang, good.source, len(t)) for k, t in planted.items()]
    more = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long").alias("n_chars")).union(more).write.parquet(f"{folder}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def kept(stage):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        return {r.doc_id: r for r in left.where("doc_id >= 9000").collect()}

    lines = kept(corpus_pipeline.remove_repeated_lines)
    assert set(lines) == set(planted) and lines[9004].text == planted[9004]
    assert lines[9005].text.strip() == own[1][::-1] and lines[9005].n_chars == len(lines[9005].text)
    assert set(kept(corpus_pipeline.keep_one_near_duplicate)) == set(planted) - {9001, 9002}
    assert set(kept(corpus_pipeline.remove_benchmark_leaks)) == set(planted) - {9003}
    pieces = corpus_pipeline.run(spark, folder)
    packed = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert packed and not packed & {9001, 9002, 9003}
