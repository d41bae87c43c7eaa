"""Tests for boosted tree training, flattened tree traversal and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from orderloom.llm.boosting import BoostingConfig
from orderloom.llm.jobs import score_quality
from orderloom.llm.quality import fit_quality_model, quality_score, statistics
from tests.llm.corpus import (
    apply_to_texts,
    corpus,
    run_duckdb_query,
    make_edge_case_rows,
    generate_text,
)


def test_forest_fits_ring_dataset_and_matches_per_row_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (np.abs(np.hypot(rows[:, 0], rows[:, 1]) - 0.6) < 0.25).astype(float)
    forest = BoostingConfig(trees=300).fit(rows[:3000], labels[:3000])
    probabilities = forest.probabilities(rows[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.93
    for row, probability in zip(rows[3000:3020], probabilities):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_statistics_match_hand_computed_values():
    stats = statistics(b"Go go go now.\nGo go go now.\n\n#1")
    assert (stats.distinct_words, stats.commonest_word, stats.stutter) == (
        4 / 9,
        4 / 9,
        2 / 9,
    )
    assert (stats.finished_lines, stats.distinct_lines) == (2 / 3, 2 / 3)
    assert (stats.upper_case, stats.digits, stats.symbols) == (2 / 31, 1 / 31, 1 / 31)
    assert not any(statistics(b""))


def make_labels_df(spark, rows):
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    return labels_df.selectExpr("*", "'extra' AS text")


def test_model_handles_edge_case_rows_and_respects_max_rows(spark):
    rng = random.Random(6)
    # The spam text is intentional, synthetic test data.
    rows = [
        (100 + n, generate_text(rng, 9) if n % 2 else "BUY!! " * (20 + n))
        for n in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows] * 2
    labels += [(None, 1), (999, 0), (4, None), (5, 7), (1, 0), (8, 1), (8, 0)]
    forest = fit_quality_model(
        corpus(spark, rows + make_edge_case_rows()),
        make_labels_df(spark, labels),
        max_rows=150,
    )
    assert forest.examples == 150
    texts = [generate_text(rng, 9), generate_text(rng, 9) + " BUY!!" * 5000]
    texts += [text for _, text in make_edge_case_rows()]
    scores = apply_to_texts(spark, lambda text: quality_score(text, forest), texts)
    clean_score, spam_score, null_score, empty_score = scores[:4]
    assert clean_score > 0.9 and spam_score < 0.3 and null_score == empty_score
    assert all(0 <= score <= 1 for score in scores)


def test_empty_training_set_returns_neutral_scores(spark):
    forest = fit_quality_model(corpus(spark, []), make_labels_df(spark, []))
    assert apply_to_texts(
        spark, lambda text: quality_score(text, forest), ["Any.", None]
    ) == [0.5, 0.5]


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(run_duckdb_query(sample_dir, "SELECT doc_id, quality FROM labels"))
    rows = sorted(score_quality(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean(
            [labels[doc_id] == predicted for doc_id, predicted in predictions.items()]
        )
        >= 0.97
    )

    flipped_labels = [
        (doc_id, quality ^ (doc_id in predictions))
        for doc_id, quality in labels.items()
    ]
    make_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(score_quality(spark, str(tmp_path)).collect()) == rows
