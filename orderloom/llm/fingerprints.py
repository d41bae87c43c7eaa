"""Context-triggered piecewise hashing (Kornblum, 2006): short, edit-tolerant fingerprints.

A text is split wherever the rolling hash of the last seven bytes falls below a threshold, on
average once per *block size*, and each chunk is hashed to one character. Boundaries depend only on
local context, so an edit changes only the characters of the affected chunks. The fingerprint format
is ``size:fine:coarse``, with signatures at the block size and at twice the block size. Neither
computing nor comparing fingerprints requires a shuffle.
"""

import zlib
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.columns import map_texts
from orderloom.llm.hashing import GOLDEN_GAMMA

_BASE64_ALPHABET = ascii_uppercase + ascii_lowercase + digits + "+/"
_ROLLING_WINDOW_SIZE = 7
_MIN_BLOCK_SIZE = 3


def fingerprint(text: Column | str, max_chunks: int = 64) -> Column:
    """Fingerprint a text using the smallest block size that yields at most ``max_chunks`` chunks.

    Identical texts have identical fingerprints. Null or empty text returns ``3::``. Longer texts
    use larger block sizes; signatures are never truncated.
    """
    if max_chunks < 2:
        raise ValueError("max_chunks must be at least 2")
    return map_texts(
        lambda content: piecewise_hash(content, max_chunks), pa.string(), text
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the normalised Levenshtein similarity of two fingerprints, from 0 to 1.

    Only signatures with the same block size are comparable, and the best-scoring pair is used.
    Returns 0 if the block sizes differ by more than a factor of two, 1 for identical fingerprints,
    and null if either is null.
    """

    def parse_fingerprint(column: Column | str) -> tuple[Column, Column, Column]:
        size, fine, coarse = (
            F.split_part(column, F.lit(":"), F.lit(part)) for part in (1, 2, 3)
        )
        return size.cast("long"), fine, coarse

    def similarity(a: Column, b: Column) -> Column:
        return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))

    (size, fine, coarse), (other_size, other_fine, other_coarse) = parse_fingerprint(
        left
    ), parse_fingerprint(right)
    return (
        F.when(
            size == other_size,
            F.greatest(similarity(fine, other_fine), similarity(coarse, other_coarse)),
        )
        .when(size * 2 == other_size, similarity(coarse, other_fine))
        .when(size == other_size * 2, similarity(fine, other_coarse))
        .when(size != other_size, 0.0)
    )


def piecewise_hash(content: bytes, max_chunks: int = 64) -> str:
    """Compute the fingerprint of a byte string."""
    rolling_hashes = _compute_rolling_hashes(content)
    # Larger blocks yield fewer boundaries, so the search can start near the expected block size.
    block_size = (
        _MIN_BLOCK_SIZE << (len(content) // (_MIN_BLOCK_SIZE * max_chunks)).bit_length()
    )
    while (
        block_size > _MIN_BLOCK_SIZE
        and len(_find_chunk_boundaries(rolling_hashes, block_size // 2)) < max_chunks
    ):
        block_size //= 2
    while (
        len(fine_boundaries := _find_chunk_boundaries(rolling_hashes, block_size))
        >= max_chunks
    ):
        block_size *= 2
    return f"{block_size}:{_compute_signature(content, fine_boundaries)}:{_compute_signature(content, _find_chunk_boundaries(rolling_hashes, 2 * block_size))}"


def _compute_rolling_hashes(content: bytes) -> np.ndarray:
    """Hash every window except the last by multiplying its integer value by an odd constant."""
    windows = np.ndarray(
        max(0, len(content) - _ROLLING_WINDOW_SIZE), "<u8", content, strides=1
    )
    return (windows & (1 << 8 * _ROLLING_WINDOW_SIZE) - 1) * GOLDEN_GAMMA


def _find_chunk_boundaries(rolling_hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return chunk end offsets. A repeated run is split once so it can't dominate the signature."""
    offsets = np.flatnonzero(rolling_hashes < (1 << 64) // block_size)
    hashes = rolling_hashes[offsets]
    return (
        np.concatenate([offsets[:1], offsets[1:][hashes[1:] != hashes[:-1]]])
        + _ROLLING_WINDOW_SIZE
    )


def _compute_signature(content: bytes, boundaries: np.ndarray) -> str:
    chunks = pairwise([0, *boundaries.tolist(), len(content)]) if content else ()
    return "".join(
        [_BASE64_ALPHABET[zlib.crc32(content[start:end]) % 64] for start, end in chunks]
    )
