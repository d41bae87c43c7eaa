"""Tests that fingerprints match a reference implementation and remain similar after edits."""

import random
import zlib
from itertools import count, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.llm.corpus import apply_to_texts, make_edge_case_rows, generate_text

BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def reference_fingerprint(content, block_size):
    boundaries, window, last_boundary_hash = [0], 0, None
    for end, byte in enumerate(content[:-1], 1):
        window = window >> 8 | byte << 48
        window_hash = window * 0x9E3779B97F4A7C15 % 2**64
        if (
            end >= 7
            and window_hash < 2**64 // block_size
            and window_hash != last_boundary_hash
        ):
            boundaries, last_boundary_hash = [*boundaries, end], window_hash
    chunks = (
        content[start:end] for start, end in pairwise([*boundaries, len(content)])
    )
    return "".join(BASE64_ALPHABET[zlib.crc32(chunk) % 64] for chunk in chunks if chunk)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.binary(max_size=80), st.integers(1, 6))), st.integers(2, 64)
)
def test_fingerprint_matches_reference_rolling_hash(parts, max_chunks):
    content = b"".join(part * repeats for part, repeats in parts)
    size = next(
        3 << n
        for n in count()
        if len(reference_fingerprint(content, 3 << n)) <= max_chunks
    )
    expected = f"{size}:{reference_fingerprint(content, size)}:{reference_fingerprint(content, 2 * size)}"
    assert piecewise_hash(content, max_chunks) == expected


def test_compares_only_signatures_with_same_block_size(spark):
    cases = [
        ("6:abcd:xy", "6:abce:zz", 0.75),
        ("6:abcd:xy", "12:xz:q", 0.5),
        ("12:xz:q", "6:abcd:xy", 0.5),
        ("6:abcd:xy", "24:abcd:xy", 0.0),
        ("3::", "3::", 1.0),
        ("3::", "3:a:a", 0.0),
        ("3::", None, None),
    ]
    df = spark.createDataFrame(cases, "a string, b string, expected double")
    for expected, actual in df.select(
        "expected", fingerprint_similarity("a", "b")
    ).collect():
        assert actual == expected


@pytest.mark.parametrize("sentences", [20, 5000])
def test_similarity_stays_high_after_insertion_at_any_position(spark, sentences):
    rng = random.Random(sentences)
    text = generate_text(rng, sentences)
    other_text = generate_text(rng, sentences)
    insertion = other_text[: len(text) // 10]
    middle = len(text) // 2
    variants = [
        insertion + text,
        text[:middle] + insertion + text[middle:],
        text + insertion,
        other_text,
    ]
    pairs = spark.createDataFrame(
        [(text, variant) for variant in variants], "a string, b string"
    )
    *edited, (unrelated,) = pairs.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    ).collect()
    assert all(0.7 < similarity < 1 for (similarity,) in edited) and unrelated < 0.25


def test_handles_edge_case_texts(spark):
    texts = [text for _, text in make_edge_case_rows()]
    fingerprints = apply_to_texts(spark, fingerprint, texts)
    assert fingerprints == [piecewise_hash((text or "").encode()) for text in texts]
    assert fingerprints[:2] == ["3::", "3::"]
    assert apply_to_texts(spark, fingerprint, []) == []
