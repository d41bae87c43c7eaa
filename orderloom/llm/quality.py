"""Document quality classifier using boosted trees over language-agnostic text features.

The model is trained on a bounded sample of the labelled documents. Scoring is a single pass over
the corpus with no shuffle.
"""

import math
import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.boosting import BoostingConfig, Forest
from orderloom.llm.columns import (
    deterministic_uniform,
    map_text_batches,
    map_texts,
    to_utf8_bytes,
)
from orderloom.llm.tables import checkpoint_table
from orderloom.operators.joins import semi_join


class TextFeatures(NamedTuple):
    """Model input features for a text. Sizes are log-scaled; most other features are ratios."""

    size: float
    words: float
    word_length: float
    longest_word: float
    short_words: float
    distinct_words: float
    commonest_word: float
    stutter: float
    line_length: float
    finished_lines: float
    distinct_lines: float
    byte_entropy: float
    lower_case: float
    upper_case: float
    digits: float
    white_space: float
    full_stops: float
    commas: float
    exclamations: float
    symbols: float
    non_ascii: float


# Byte classes for the trailing fields of ``TextFeatures``, in field order.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".",
    b",;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)


def statistics(content: bytes) -> TextFeatures:
    """Extract features from a full UTF-8 text. All features are 0 for an empty text."""
    words = content.split()
    lines = [line for line in map(bytes.strip, content.splitlines()) if line]
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_freqs = np.bincount(np.frombuffer(content, np.uint8), minlength=256) / max(
        1, len(content)
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return TextFeatures(
        math.log1p(len(content)),
        math.log1p(len(words)),
        word_lengths.sum() / n_words,
        math.log1p(word_lengths.max(initial=0)),
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        math.log1p(len(content) / n_lines),
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
        len(set(lines)) / n_lines,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        *(_BYTE_CLASS_MATRIX @ byte_freqs).tolist(),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train the model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_rows`` labelled documents are sampled by id hash, which bounds the data that is
    broadcast and collected. Other label values, null ids and labels with no matching document are
    ignored. Rows are deduplicated. With no valid labels, every score is 0.5.
    """
    binary_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    valid_labels = checkpoint_table(
        semi_join(binary_labels, docs, "doc_id").distinct(), "labels"
    )
    # Downsample first to avoid gathering the lowest hashes from every partition.
    downsampled = valid_labels.filter(
        deterministic_uniform("doc_id") * valid_labels.count() < 2 * max_rows
    )
    sample = downsampled.orderBy(deterministic_uniform("doc_id"), "quality").limit(
        max_rows
    )
    features_col = map_texts(statistics, pa.list_(pa.float64()), "text").alias(
        "statistics"
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.select("doc_id", "quality", features_col).distinct()
    table = examples.orderBy(*examples.columns).limit(max_rows).toArrow()
    flat_features = table["statistics"].combine_chunks().flatten().to_numpy()
    features = flat_features.reshape(-1, len(TextFeatures._fields))
    return boosting.fit(features, table["quality"].to_numpy().astype(float))


def quality_score(text: Column | str, model: Forest) -> Column:
    """Predict the probability that the full text is labelled 1. Null is scored as empty text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array([statistics(content) for content in to_utf8_bytes(texts)])
        return pa.array(
            model.probabilities(features.reshape(-1, len(TextFeatures._fields)))
        )

    return map_text_batches(score_batch, pa.float64(), text)
