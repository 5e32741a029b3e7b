"""Every query of the package over empty tables, and over a table with one very long text."""

import pytest

from panelstat.llm import queries
from panelstat.session import new_run_folder

QUERIES = {
    "document_quality": "doc_id",
    "archived_pages": "page_id",
    "similar_documents": "doc_id",
    "packed_sequences": "doc_id",
    "document_licences": "doc_id",
    "rule_verdicts": "doc_id",
    "documents_without_repeats": "doc_id",
    "sharded_documents": "doc_id",
    "documents_without_repeated_lines": "doc_id",
    "leaked_benchmark_items": None,
    "mixed_documents": "doc_id",
    "documents_like_benchmark": "doc_id",
}
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def stored(spark, rows):
    folder = new_run_folder(spark, "whole-tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark):
    return stored(spark, {})


@pytest.fixture(scope="module")
def with_long_text(spark):
    """Three megabytes of text made up for the test, with a benchmark item near its end."""
    words = [f"word{k * k % 99_991}" + (".\n" if k % 17 == 0 else "") for k in range(330_000)]
    item = "which of these seventeen rivers crosses the old border twice before it reaches the northern sea"
    texts = [" ".join([*words, item, *words[:50]]), "a short text", None, ""]
    documents = [(k, text, "en", "web", None if text is None else len(text)) for k, text in enumerate(texts)]
    tables = {"documents": documents, "pages": [(k, f"http://a/{k}", text) for k, text in enumerate(texts)]}
    return stored(spark, tables | {"labels": [(0, 1, 0), (1, 0, 0), (3, 0, 0)], "benchmark": [(1, item)]})


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_rows(spark, empty, name):
    assert getattr(queries, name)(spark, empty).collect() == []


@pytest.mark.parametrize("name", QUERIES)
def test_very_long_text(spark, with_long_text, name):
    rows = getattr(queries, name)(spark, with_long_text).collect()
    if QUERIES[name] is None:
        assert [(r.doc_id, r.item_id) for r in rows] == [(0, 1)]
    else:
        assert {r[QUERIES[name]] for r in rows} == {0, 1, 2, 3}
