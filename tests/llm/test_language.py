"""Tests for the forward algorithm's sum over segmentations and for language identification accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.jobs import identify_languages
from orderloom.llm.language import fit_language_model, identify_language
from orderloom.llm.lattice import SegmentationLattice
from tests.llm.corpus import (
    apply_to_texts,
    corpus,
    run_duckdb_query,
    make_edge_case_rows,
)

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"aa",
    b"ab",
    b"aba",
    b"baab",
    "aé".encode(),
]
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T)


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("aabé", max_size=11), min_size=1, max_size=8))
def test_lattice_matches_brute_force_enumeration(words):
    lattice = SegmentationLattice(PIECES)
    weights = np.arange(1, len(words) + 1)
    log_likelihoods = []
    counts = np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        segmentations = list(enumerate_segmentations(word.encode()))
        probs = np.array(
            [np.exp(LOG_PROBS[pieces].sum(axis=0)) for pieces in segmentations]
        )
        log_likelihoods.append(np.log(probs.sum(axis=0)))
        for pieces, posterior in zip(segmentations, probs[:, 0] / probs[:, 0].sum()):
            np.add.at(counts, pieces, weight * posterior)
    assert lattice.log_likelihoods(pa.array(words), LOG_PROBS) == pytest.approx(
        np.array(log_likelihoods)
    )
    actual = lattice.expected_counts(pa.array(words), weights, LOG_PROBS[:, 0])
    assert actual == pytest.approx(counts)


def test_long_word_does_not_underflow():
    (actual,) = SegmentationLattice(PIECES).log_likelihoods(
        pa.array(["x" * 5000]), LOG_PROBS
    )
    assert actual == pytest.approx(5000 * LOG_PROBS[ord("x")])


def predict_languages(spark, training_rows, texts):
    docs = corpus(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(training_rows)]
    )
    labels = F.array(*(F.lit(lang) for lang, _ in training_rows)).cast("array<string>")
    model = fit_language_model(
        docs.withColumn("lang", labels[F.col("doc_id").cast("int")])
    )
    return apply_to_texts(spark, lambda text: identify_language(text, model), texts)


def test_handles_edge_cases_and_scores_full_text(spark):
    english = "the weather is rather nice there "
    greek = "ο καιρός είναι ωραίος "
    training_rows = [
        ("en", english),
        ("en", english),
        ("el", greek),
        ("xx", "123"),
        ("yy", None),
    ]
    training_rows += [(None, text) for _, text in make_edge_case_rows(20)]
    texts = [None, "", "12 + 3 ́", "THE OTHER!", english * 100 + greek * 3000]
    preds = predict_languages(
        spark, training_rows, texts + [text for _, text in make_edge_case_rows()[3:13]]
    )
    assert [lang for lang, _ in preds[:5]] == ["und", "und", "und", "en", "el"]
    assert [score for _, score in preds[:3]] == [0, 0, 0]
    assert all(lang in ("en", "el") and 0.5 <= score <= 1 for lang, score in preds[3:])


def test_breaks_ties_alphabetically(spark):
    assert predict_languages(spark, [("b", "x"), ("a", "x")], ["x"]) == [("a", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(spark, [], ["some words"]) == [("und", 0.0)]


def test_held_out_accuracy(spark, sample_dir):
    true_labels = dict(
        run_duckdb_query(sample_dir, "SELECT doc_id, lang FROM documents")
    )
    rows = identify_languages(spark, sample_dir).collect()
    held_out_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and math.isclose(
        len(held_out_correct), len(rows) / 4, rel_tol=0.2
    )
    assert np.mean(held_out_correct) >= 0.98
