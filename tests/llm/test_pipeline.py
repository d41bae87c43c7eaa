"""Tests that each pipeline stage is applied and preserves clean documents. All texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm.tables import checkpoint_table
from tests.llm.corpus import corpus, make_edge_case_rows, generate_text


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": corpus(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture
def stages(spark, tmp_path):
    def run_stages(rows, labels, benchmark_items):
        input_df = docs_df = write_corpus(
            spark, tmp_path, rows, labels, benchmark_items
        )
        results = []
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_df.dtypes
            docs_df = checkpoint_table(stage(spark, docs_df, str(tmp_path)), name)
            results.append(docs_df.collect())
        return results

    return run_stages


def test_stages_filter_and_redact_expected_documents(stages):
    rng = random.Random(7)
    clean = {n: generate_text(rng, 30 + n) for n in range(60)}
    spam = {100 + n: "BUY!! " * (50 + n) for n in range(40)}
    benchmark_text = generate_text(rng, 4)
    injected = {
        200: clean[1],
        201: clean[2] + " One more.",
        202: f"{generate_text(rng, 20)} {benchmark_text} {generate_text(rng, 20)}",
        203: f'{generate_text(rng, 40)} token = "{"0a" * 20}" {generate_text(rng, 20)}',
    }
    labels = [(n, int(n in clean)) for n in [*clean, *spam] if n % 5]
    results = stages(
        list((clean | spam | injected).items()), labels, [(0, benchmark_text)]
    )
    assert [{row.doc_id for row in rows} ^ set(clean) for rows in results] == [
        {200, 201, 202, 203},
        {202, 203},
        {203},
        {203},
        {203},
    ]
    expected = clean | {203: injected[203].replace("0a" * 20, "[REDACTED]")}
    assert {row.doc_id: row.text for row in results[3]} == expected
    assert all(row.n_chars == len(row.text) for row in results[3])


def test_edge_case_rows_without_labels_or_benchmark(stages):
    rows = make_edge_case_rows(300)
    quality_filtered, deduplicated, _, redacted, pieces = stages(rows, [], [])
    assert (len(quality_filtered), len(deduplicated)) == (len(rows), len(rows) - 3)
    assert sorted(map(repr, redacted)) == sorted(map(repr, deduplicated))
    assert sum(piece.start == 0 for piece in pieces) == len(deduplicated)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [(1, 1)], [(1, "An item.")])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
