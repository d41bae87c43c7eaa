"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every piece. A word's probability is summed over all its
segmentations, so no language is penalised by a segmentation that favours another. The probabilities
are fitted by expectation maximisation (EM) on Spark. Prediction is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderloom.llm.columns import (
    deterministic_uniform,
    long_array_literal,
    map_text_batches,
    sanitize_text,
)
from orderloom.llm.lattice import SegmentationLattice
from orderloom.llm.tables import checkpoint_table
from orderloom.llm.tokenizing import resolve_vocabulary_path

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model: ``log_probs`` is (pieces, languages); ``log_priors`` use document counts."""

    languages: tuple[str, ...]
    lattice: SegmentationLattice
    log_probs: np.ndarray
    log_priors: np.ndarray


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Load lowercase SentencePiece pieces (``▁`` becomes a space) plus all single bytes."""
    model = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(path, "piece_bpe_32k.model"))
    )
    special_checks = model.is_control, model.is_unknown, model.is_byte
    piece_ids = (
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    )
    texts = (model.id_to_piece(piece_id).replace("▁", " ") for piece_id in piece_ids)
    pieces = {text.encode() for text in texts if text == text.lower()}
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


def fit_language_model(
    docs_df: DataFrame,
    vocabulary_path: str | None = None,
    *,
    docs_per_language: int = 5_000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns.

    Args:
        docs_df: Training documents. Rows with a null ``lang`` are ignored, and rows are not
            deduplicated. Languages whose texts contain no letters are dropped. To bound the model
            size, more than ``MAX_LANGUAGES`` distinct languages raises an error.
        vocabulary_path: A SentencePiece file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.
        docs_per_language: Languages with more documents are downsampled to about this many, using
            a hash of ``doc_id``.
        iterations: Number of EM iterations over the distinct words.
        smoothing: Fraction of each language's probability mass spread uniformly over all pieces.
    """
    lattice = SegmentationLattice(read_vocabulary(vocabulary_path))
    labelled_df = docs_df.filter(F.isnotnull("lang"))
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    piece_counts = np.ones((lattice.size, len(doc_counts)))
    if doc_counts:
        language_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        ).cast("int")
        doc_count = long_array_literal(doc_counts.values())[language_index]
        sample_df = labelled_df.filter(
            deterministic_uniform("doc_id") * doc_count < docs_per_language
        )
        texts_df = sample_df.select(
            language_index.alias("language"), sanitize_text("text").alias("text")
        )
        word_counts_df = checkpoint_table(_count_words(texts_df), "words")
        for _ in range(iterations):
            piece_counts = _compute_expected_piece_counts(
                word_counts_df, lattice, _compute_log_probs(piece_counts, smoothing)
            )
    has_words = piece_counts.any(axis=0)
    languages = tuple(compress(doc_counts, has_words))
    log_priors = np.log(
        [doc_counts[name] / sum(doc_counts.values()) for name in languages]
    )
    log_probs = _compute_log_probs(piece_counts.compress(has_words, axis=1), smoothing)
    return LanguageModel(languages, lattice, log_probs, log_priors)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict the most likely ``lang`` of the full text, with its posterior as ``score``.

    Ties are broken alphabetically. Returns ``und`` with score 0 if the text is null or has no
    letters, or if the model was fitted on no documents.
    """
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])

    def predict_batch(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if model.languages and has_letters.any():
            log_joint = (
                _compute_log_likelihoods(texts, model)[has_letters] + model.log_priors
            )
            label_indices[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], fields=list(_PREDICTION_TYPE)
        )

    return map_text_batches(predict_batch, _PREDICTION_TYPE, text)


def _compute_log_probs(counts: np.ndarray, smoothing: float) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - smoothing) * probs + smoothing / len(counts))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct words, plus the word index and text index of each occurrence.

    Words are lowercased and prefixed with a space. Internal runs of non-letters become a space, and
    words with no letters become empty strings.
    """
    tokens = pc.ascii_split_whitespace(texts)
    raw_words = tokens.flatten().dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.dictionary), r"[^\pL\pM]+", " "
    )
    prefixed = pc.utf8_replace_slice(pc.ascii_ltrim(normalised, " "), 0, 0, " ")
    words = pc.ascii_rtrim(prefixed, " ").dictionary_encode()
    word_indices = words.indices.take(raw_words.indices).to_numpy()
    return words.dictionary, word_indices, pc.list_parent_indices(tokens).to_numpy()


def _compute_log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    words, word_indices, text_indices = _words(texts)
    word_log_probs = model.lattice.log_likelihoods(words, model.log_probs)
    return np.column_stack(
        [
            np.bincount(text_indices, log_probs[word_indices], len(texts))
            for log_probs in word_log_probs.T
        ]
    )


def _count_words(sample_df: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]):
                language_texts = batch["text"].filter(
                    pc.equal(batch["language"], language)
                )
                words, word_indices, _ = _words(language_texts)
                counts = np.bincount(word_indices, minlength=len(words))
                columns = [pa.repeat(language, len(words)), words, counts]
                yield pa.record_batch(columns, ["language", "word", "count"])

    partial_counts_df = sample_df.mapInArrow(
        count_batch_words, "language int, word string, count long"
    )
    return partial_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )


def _compute_expected_piece_counts(
    word_counts_df: DataFrame, lattice: SegmentationLattice, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step. The result has shape (pieces, languages), regardless of corpus size."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(log_probs)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                language_rows = batch.filter(pc.equal(batch["language"], language))
                weights = language_rows["count"].to_numpy()
                language_log_probs = log_probs[:, language]
                totals[:, language] += lattice.expected_counts(
                    language_rows["word"], weights, language_log_probs
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            [flat_indices, totals.ravel()[flat_indices]], ["cell", "count"]
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "cell long, count double"
    )
    total_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros_like(log_probs)
    counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return counts
