"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from orderloom.llm import near_duplicates
from orderloom.llm.components import connected_components
from orderloom.llm.jobs import SHINGLE_COMPONENTS_SQL, group_near_duplicates
from orderloom.llm.minhash import MinHash
from orderloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import corpus, run_duckdb_query, make_edge_case_rows, words


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[pos : pos + width])
        for pos in range(max(1, len(tokens) - width + 1))
    } - {()}


def brute_force_near_duplicates(rows, minhash):
    docs = [(doc_id, shingles(text, minhash.shingle_words)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    eligible_docs = [
        (doc_id, ngrams) for doc_id, ngrams in docs if doc_id is not None and ngrams
    ]
    threshold = Fraction(str(minhash.threshold))
    for (a, ngrams_a), (b, ngrams_b) in combinations(eligible_docs, 2):
        if b not in groups[a] and len(ngrams_a & ngrams_b) >= threshold * len(
            ngrams_a | ngrams_b
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return Counter(
        (key, len(ngrams), min(groups[key]), key == min(groups[key]))
        for key, ngrams in docs
    )


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = words(rng, 1)[0]
    return edited


def test_edge_cases_clusters_and_chains_match_brute_force(spark):
    rng = random.Random(1)
    minhash = MinHash(shingle_words=3, threshold=0.85)
    cluster_base = words(rng, 120)
    chain_base = words(rng, 400)
    borderline = words(rng, 102)
    texts = [
        apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(150)
    ]
    texts += [chain_base[start : start + 100] for start in range(0, 300, 7)]
    texts += [borderline, borderline[:87], borderline[16:], ["WORD"], ["É"], ["é"]]
    rng.shuffle(texts)
    rows = make_edge_case_rows() + [
        (100 + index, " ".join(text)) for index, text in enumerate(texts)
    ]
    actual = find_near_duplicate_groups(corpus(spark, rows), minhash).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows, minhash)


def test_finds_near_duplicates_among_documents_with_shared_boilerplate(spark):
    rng = random.Random(2)
    minhash = MinHash(shingle_words=1, threshold=0.9)
    boilerplate = words(rng, 100)
    fragments = [words(rng, 3) for _ in range(20)]
    rows = [
        (n, " ".join(sum(rng.sample(fragments, 10), boilerplate))) for n in range(250)
    ]
    with patch.object(near_duplicates, "_FIRST_PARTNERS", 8):
        actual = find_near_duplicate_groups(corpus(spark, rows), minhash).collect()
    assert 1 < sum(row.kept for row in actual) < 200
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows, minhash)


def test_comparison_count_scales_linearly_for_templated_documents(spark):
    rng = random.Random(3)
    duplicate_base = words(rng, 200)
    shared_prefix = words(rng, 200)
    rows = [
        (n, " ".join(apply_random_edits(rng, duplicate_base, 1))) for n in range(1500)
    ]
    rows += [(n, " ".join(shared_prefix + words(rng, 35))) for n in range(1500, 3000)]
    with patch.object(
        near_duplicates, "_confirmed", wraps=near_duplicates._confirmed
    ) as confirm_spy:
        actual = find_near_duplicate_groups(corpus(spark, rows)).collect()
    assert {row.doc_id for row in actual if row.kept} == {0, *range(1500, 3000)}
    assert sum(
        call.args[0].distinct().count() for call in confirm_spy.call_args_list
    ) < 10 * len(rows)


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimates_are_corrected_for_hash_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    vocabulary = [f"w{n}" for n in range(40_000)]
    pairs = [
        (
            overlap / 200,
            " ".join(vocabulary[start : start + 100 + overlap // 2]),
            " ".join(other_tokens),
        )
        for start in range(0, 40_000, 400)
        for overlap in (0, 100, 170, 200)
        for other_tokens in [vocabulary[start + 100 - overlap // 2 : start + 200]]
    ]
    signatures = (minhash.sketch(name)["signature"].alias(name) for name in "ab")
    signatures_df = spark.createDataFrame(pairs, ["truth", "a", "b"]).select(
        "truth", *signatures
    )
    means = signatures_df.groupBy("truth").agg(
        F.avg(minhash.estimate(F.col("a"), F.col("b")))
    )
    for true_jaccard, mean in means.collect():
        assert mean == pytest.approx(true_jaccard, abs=0.02)


def test_long_chain_forms_single_connected_component(spark):
    edges = spark.createDataFrame(
        [(n + 1, n) for n in range(60)] + [(70, 70), (None, 3), (81, 80)]
    )
    components = dict(connected_components(edges).collect())
    assert components == {**dict.fromkeys(range(1, 61), 0), 81: 80}


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = corpus(spark, make_edge_case_rows(20))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [*range(1, 9), 10, None, None, -(2**63), 2**63 - 1]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    actual = map(tuple, group_near_duplicates(spark, sample_dir).collect())
    assert sorted(actual) == sorted(
        run_duckdb_query(sample_dir, SHINGLE_COMPONENTS_SQL)
    )
