"""Stages of the corpus pipeline on small tables with missing ids, copies and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from facetlake.session import scratch_path

ITEM = "The old lighthouse keeper counted seven grey gulls before the evening storm reached the harbour wall"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, copy string, doc string, kept_id long, key long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "r", "c", "d", 5, 6) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark):
    root = scratch_path(spark, "test-pipeline")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_leaks_go_with_and_without_an_id(spark, folder):
    rows = [(1, f"Read: {ITEM}."), (None, f"Again: {ITEM}!"), (2, "Nothing to see"), (None, "Nor here"), (None, None), (3, ""), (2, "Nothing to see")]
    docs = _docs(spark, rows)
    kept = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(str, rows[2:]))
    assert pipeline.drop_benchmark_leaks(spark, docs.limit(0), folder).count() == 0


def test_one_document_of_each_group_stays(spark, folder):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(4, text), (2, text.upper()), (9, text), (2, text.upper()), (None, "alone, without an id"), (7, "alone with one")]
    docs = _docs(spark, rows)
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns and {r["row"] for r in kept.collect()} == {"r"}
    assert {r["doc_id"] for r in kept.collect()} == {2, 7, None} and kept.count() == 3
