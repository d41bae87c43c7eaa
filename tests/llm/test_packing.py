"""Tests that packing preserves all tokens in order and chooses minimum-cost cuts."""

import random
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.jobs import pack_documents
from orderloom.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_pieces,
    pack_sequences,
)
from orderloom.llm.tokenizing import BatchTokenizer, resolve_vocabulary_path
from tests.llm.corpus import (
    corpus,
    run_duckdb_query,
    make_edge_case_rows,
    generate_text,
)

SMALL_PACKING = PackingConfig(window=64, run_bytes=2000, stretch_tokens=500)
ROWS = make_edge_case_rows(500) + [
    (100 + n * n, generate_text(random.Random(n), n % 9)) for n in range(80)
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, "word_bpe_49k.json"))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def pieces(spark):
    return (
        pack_pieces(corpus(spark, ROWS), SMALL_PACKING)
        .orderBy("sequence_id", "offset")
        .collect()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_single_text_encoding(name):
    tokenizer_json = resolve_vocabulary_path(None, name).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    batched = BatchTokenizer(tokenizer_json)
    special = "'s", "<|endoftext|>", "<|ENDOFTEXT|>"
    fragments = st.sampled_from([*" \n\x1fa.=ΣİÉßǅ\u0301\u0338", *special])

    @settings(deadline=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1))
    def assert_ids_match(texts):
        actual = [tokens.ids.tolist() for tokens in batched.encode(pa.array(texts))]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()
    unicode_text = " ".join(
        f"{char} A{char}{char}b{char}." for char in map(chr, range(0x600))
    )
    assert (
        next(batched.encode(pa.array([unicode_text]))).ids.tolist()
        == reference.encode(unicode_text).ids
    )
    (tokens,) = batched.encode(pa.array(["It is 3.5 now. Is it? Yes"]))
    prefixes = "It is 3.5 now.", "It is 3.5 now. Is it?"
    assert tokens.sentence_ends.tolist() == [
        len(reference.encode(prefix).ids) for prefix in prefixes
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_cost(segments):
    positions = np.cumsum([0, *(length for length, _ in segments)]).tolist()
    penalties = dict(zip(positions, [0, *(cost for _, cost in segments)]))

    def compute_cost(cuts):
        lengths = np.diff(cuts)
        return (
            np.inf
            if lengths.max() > 10
            else sum(10 - lengths) + sum(map(penalties.get, cuts))
        )

    candidates = (
        cuts
        for count in range(len(segments))
        for cuts in combinations(positions[1:-1], count)
    )
    min_cost = min(compute_cost([0, *cuts, positions[-1]]) for cuts in candidates)
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), 10))
        == min_cost
    )


def test_pieces_reconstruct_all_documents_in_order(pieces, plain_ids):
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    expected = [
        (doc_id, position, len(ids), token)
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in sorted_rows)
        for position, token in enumerate(ids)
    ]
    assert expected == [
        (piece.doc_id, position, piece.doc_tokens, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4"), piece.start
        )
    ]


def test_sequences_are_contiguous_and_fit_the_window(pieces):
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
        assert 0 < min(lengths) and sum(lengths) <= SMALL_PACKING.window


def test_packing_is_independent_of_row_order_and_partitioning(
    spark, pieces, as_on_a_cluster
):
    repacked_df = pack_pieces(corpus(spark, ROWS[::-1]).repartition(5), SMALL_PACKING)
    assert Counter(map(tuple, repacked_df.collect())) == Counter(map(tuple, pieces))


def test_cuts_align_with_sentence_boundaries(spark, plain_ids):
    sentence = "one two three four five six. "
    actual = pack_pieces(
        corpus(spark, [(1, sentence * 50)]), PackingConfig(window=30)
    ).collect()
    assert {piece.start % (len(plain_ids(sentence)) - 1) for piece in actual} == {0}
    assert len(actual) == 13


def test_sequences_concatenate_and_pad_pieces(spark, pieces):
    sequences = (
        pack_sequences(corpus(spark, ROWS), SMALL_PACKING).orderBy("position").collect()
    )
    assert [row.position for row in sequences] == list(range(len(sequences)))
    grouped = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for row, sequence_pieces in zip(sequences, grouped, strict=True):
        ids = np.frombuffer(
            b"".join(piece.token_ids for piece in sequence_pieces), "<u4"
        ).tolist()
        assert np.frombuffer(row.token_ids, "<u2").tolist() == ids + [65535] * (
            64 - len(ids)
        )
        assert (row.n_tokens, row.doc_ids) == (
            len(ids),
            [piece.doc_id for piece in sequence_pieces],
        )


def test_empty_corpus_returns_no_pieces(spark):
    assert pack_pieces(corpus(spark, [])).collect() == []


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir, plain_ids):
    actual = pack_documents(spark, sample_dir).orderBy("doc_id", "start").collect()
    texts = dict(run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents"))
    for doc_id, doc_pieces in groupby(actual, lambda piece: piece.doc_id):
        doc_pieces, ids = list(doc_pieces), np.array(
            plain_ids(texts.pop(doc_id)), "<u4"
        )
        bounds = pairwise([*(piece.start for piece in doc_pieces), len(ids)])
        assert [piece.ids_crc32 for piece in doc_pieces] == [
            zlib.crc32(ids[a:b]) for a, b in bounds
        ]
    assert not texts
    token_capacity = 2048 * len({piece.sequence_id for piece in actual})
    assert sum(piece.length for piece in actual) > 0.98 * token_capacity
