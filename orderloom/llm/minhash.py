"""Word shingles and their b-bit MinHash signatures, based on Li and König (2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.columns import map_texts
from orderloom.llm.hashing import GOLDEN_GAMMA, mix64

_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.list_(pa.int64()),
        "buckets": pa.list_(pa.int64()),
    }
)
# Shingles hashed per block, sized so their products with all multipliers fit in the CPU cache.
_BLOCK_SIZE = 512
# A true match is underestimated by this many standard deviations once in a million times.
_MARGIN_STDDEVS = 5.5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketches for near-duplicate detection.

    Text is split on ASCII whitespace and ASCII letters are lowercased. The shingle set holds the
    distinct n-grams of ``shingle_words`` words; shorter texts yield one shingle of all their words.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for a near-duplicate pair.
        hashes: Number of MinHash values, a multiple of 64.
        bits: Number of low bits of each MinHash value kept in the signature.
        miss_chance: Maximum probability that a pair exactly at the threshold shares no LSH band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 4
    miss_chance: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(
                "Need shingle_words >= 1, 0 < threshold <= 1 and 1 <= bits <= 32"
            )
        if self.hashes < 64 or self.hashes % 64:
            raise ValueError("hashes must be a positive multiple of 64")

    @property
    def band_rows(self) -> int:
        """Maximum rows per LSH band allowed by ``miss_chance``, which minimises false positives."""
        miss_probs = {
            rows: (1 - self.threshold**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (rows for rows, prob in miss_probs.items() if prob <= self.miss_chance),
            default=1,
        )

    def shingles(self, text: Column | str) -> Column:
        """Return the full shingle set as 64-bit hashes."""
        shingle_size = self.shingle_words

        def hash_text(content: bytes) -> np.ndarray:
            return _hash_shingles(content.lower().split(), shingle_size).view(np.int64)

        return map_texts(hash_text, pa.list_(pa.int64()), text)

    def sketch(self, text: Column | str) -> Column:
        """Return ``n_shingles``, a ``digest`` of the words, ``signature`` and LSH ``buckets``."""
        shingle_size = self.shingle_words
        bits = self.bits
        band_rows = self.band_rows
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
        )

        def compute_sketch(content: bytes) -> tuple:
            words = content.lower().split()
            shingles = _hash_shingles(words, shingle_size)
            min_hashes = _compute_min_hashes(shingles, multipliers.astype(np.uint32))
            bit_planes = min_hashes >> np.arange(bits, dtype=np.uint32)[:, None] & 1
            bands = (min_hashes * multipliers)[
                : len(min_hashes) // band_rows * band_rows
            ].reshape(-1, band_rows)
            return (
                len(shingles),
                xxhash.xxh3_128_digest(b" ".join(words)),
                np.packbits(bit_planes).view(np.int64),
                bands.sum(axis=1).view(np.int64),
            )

        return map_texts(compute_sketch, _SKETCH_TYPE, text)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for random collisions.

        Signatures are stored as bit planes (bit 0 of every MinHash value, then bit 1 and so on), so
        64 values are compared at a time.
        """
        plane_size = self.hashes // 64
        xor_words = [
            left[i].bitwiseXOR(right[i]) for i in range(plane_size * self.bits)
        ]
        mismatch_counts = (
            F.bit_count(reduce(_bitwise_or, xor_words[i::plane_size]))
            for i in range(plane_size)
        )
        return 1 - sum(mismatch_counts) / (self.hashes * (1 - 0.5**self.bits))

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to qualify for exact comparison."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        stddev = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.hashes)
            / no_collision_prob
        )
        return self.threshold - _MARGIN_STDDEVS * stddev

    def reaches_threshold(
        self, intersection_size: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        intersection_size = intersection_size.cast("long")
        total_size = left_size.cast("long") + right_size
        return (
            intersection_size * (ratio.denominator + ratio.numerator)
            >= total_size * ratio.numerator
        )


def _hash_shingles(words: list[bytes], shingle_size: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(1, len(words) - shingle_size + 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(words))):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(mix64(shingles))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _compute_min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute one MinHash value per permutation (multiplication by an odd number)."""
    values = shingles.astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _BLOCK_SIZE):
        products = values[start : start + _BLOCK_SIZE, None] * multipliers
        np.minimum(min_hashes, products.min(axis=0), out=min_hashes)
    # A product's low bits depend only on its factors' low bits; mix to avoid correlated collisions.
    return mix64(min_hashes.astype(np.uint64))


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
