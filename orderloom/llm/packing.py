"""Pack a corpus, in ``doc_id`` order, into training sequences with a fixed context window.

Dynamic programming chooses the sequence boundaries that minimise padding plus the penalties for
splitting documents. Each run of ids (see ``runs``) is tokenised and packed by one task, in chunks
of bounded size, so the corpus is shuffled only once.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.columns import select_id_and_text, long_array_literal
from orderloom.llm.runs import (
    RUN_BYTES,
    repartition_by_fixed_ranges,
    lookup_run_index,
    compute_run_boundaries,
)
from orderloom.llm.tables import checkpoint_table
from orderloom.llm.tokenizing import (
    BatchTokenizer,
    TokenizedText,
    resolve_vocabulary_path,
)

# A sequence id holds the run index in its high bits and its index in the run in this many low bits.
_SEQUENCE_INDEX_BITS = 32

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "token_ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Penalties are measured in padding tokens; cuts between documents have none.

    Attributes:
        window: Maximum number of tokens in a sequence.
        tokenizer_path: A ``tokenizers`` file, by default ``$TOKENIZER_DIR/word_bpe_49k.json``.
        end_id: EOS token id appended to every document.
        document_penalty: Penalty for splitting a document at a sentence boundary.
        sentence_penalty: Penalty for splitting a sentence. Only sentences longer than this, or than
            the window, may be split; a shorter one is cheaper to move to the next sequence.
        sentence_stride: Number of tokens between candidate cut positions in a long sentence.
        run_bytes: Target size in bytes of each independently packed run of text.
        stretch_tokens: Number of tokens a task buffers before packing them as a chunk.
    """

    window: int = 2048
    tokenizer_path: str | None = None
    end_id: int = 1
    document_penalty: int = 16
    sentence_penalty: int = 128
    sentence_stride: int = 16
    run_bytes: int = RUN_BYTES
    stretch_tokens: int = 4 << 20

    def __post_init__(self):
        if (
            min(self.window, self.sentence_stride, self.run_bytes, self.stretch_tokens)
            < 1
        ):
            raise ValueError(
                "The window, stride, run and stretch sizes must be positive"
            )
        if min(self.document_penalty, self.sentence_penalty) < 0:
            raise ValueError("Penalties must not be negative")


class _TokenChunk(NamedTuple):
    """Token ids of consecutive documents. ``doc_bounds`` and ``cuts`` span 0 to ``len(ids)``."""

    doc_ids: pa.Array
    ids: np.ndarray
    doc_bounds: np.ndarray
    cuts: np.ndarray
    first_sequence: int


def pack_pieces(docs: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Pack documents and return one row per piece: the part of a document within one sequence.

    Returns ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (ascending with ``doc_id``, with gaps), ``offset`` (in the sequence) and
    ``token_ids`` (little-endian unsigned 32-bit integers).

    A null or empty text yields only the EOS token; a long one spans multiple sequences. Null ids
    sort first, and rows with the same id are all packed, in text order. Empty input yields no rows.
    """
    return _pack(docs, config, _build_piece_columns, _PIECES_SCHEMA)


def pack_sequences(
    docs: DataFrame, config: PackingConfig = PackingConfig(), token_dtype: str = "<u2"
) -> DataFrame:
    """Return the full sequences of ``pack_pieces``, padded to the window and checkpointed.

    Returns ``position`` (contiguous from 0, in corpus order), ``sequence_id``, ``n_tokens``,
    ``doc_ids`` and ``token_ids``. Token ids use the NumPy dtype ``token_dtype``, whose maximum
    value is reserved for padding; a token id at or above that value raises an error.
    """
    pad_id = np.iinfo(token_dtype).max

    def build_sequence_columns(stretch: _TokenChunk) -> list:
        if stretch.ids.max() >= pad_id:
            raise ValueError(
                f"Token id {stretch.ids.max()} needs a wider type than {token_dtype}"
            )
        lengths = np.diff(stretch.cuts)
        padded_ids = np.full((len(lengths), config.window), pad_id, token_dtype)
        padded_ids[np.arange(config.window) < lengths[:, None]] = stretch.ids
        bounds, doc_indices, _ = _compute_piece_bounds(stretch)
        return [
            stretch.first_sequence + np.arange(len(lengths)),
            lengths,
            pa.ListArray.from_arrays(
                bounds.searchsorted(stretch.cuts), stretch.doc_ids.take(doc_indices)
            ),
            _slice_token_bytes(
                padded_ids.ravel(), np.arange(len(lengths) + 1) * config.window
            ),
        ]

    sequences = checkpoint_table(
        _pack(docs, config, build_sequence_columns, _SEQUENCES_SCHEMA), "sequences"
    )
    run = F.shiftright("sequence_id", _SEQUENCE_INDEX_BITS).cast("int")
    # Safe to collect: there is one count per run, and the number of runs is bounded.
    counts = dict(sequences.groupBy(run).count().collect())
    run_offsets = accumulate(
        (counts.get(run, 0) for run in range(max(counts, default=0))), initial=0
    )
    position = long_array_literal(run_offsets)[run] + F.col("sequence_id") % (
        1 << _SEQUENCE_INDEX_BITS
    )
    return sequences.select(position.alias("position"), "*")


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost cut positions, including the first and last position.

    Positions must be ascending and at most ``window`` apart. Padding is ``window`` per sequence
    minus the fixed token count, so a cut costs ``window`` plus its penalty plus the cheapest cut in
    the preceding window. A monotonic queue tracks that minimum. Ties go to the later cut.
    """
    # Each queue entry is (cost, position, previous cut).
    queue = deque([last_cut := (0, positions[0], None)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while (best_cut := queue[0])[1] < position - window:
            queue.popleft()
        cost = best_cut[0] + window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append(last_cut := (cost, position, best_cut))
    cuts = []
    while last_cut:
        _, position, last_cut = last_cut
        cuts.append(position)
    return cuts[::-1]


def _pack(
    docs: DataFrame,
    config: PackingConfig,
    build_columns: Callable[[_TokenChunk], list],
    schema: pa.Schema,
) -> DataFrame:
    tokenizer_json = resolve_vocabulary_path(
        config.tokenizer_path, "word_bpe_49k.json"
    ).read_text("utf-8")

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_token_chunks(
            batches, BatchTokenizer(tokenizer_json), config
        ):
            yield pa.record_batch(build_columns(chunk), schema=schema)

    texts = select_id_and_text(docs)
    boundaries = compute_run_boundaries(texts, config.run_bytes)
    partitioned = repartition_by_fixed_ranges(
        texts.withColumn("run", lookup_run_index(boundaries)),
        F.col("run"),
        len(boundaries) + 1,
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(pack_runs, from_arrow_schema(schema))


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer, config: PackingConfig
) -> Iterator[_TokenChunk]:
    buffer = []
    buffered_tokens = 0
    current_run = None
    next_sequence_id = 0
    for batch in batches:
        runs = batch["run"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        for run, doc_id, tokens in zip(runs, doc_ids, tokenizer.encode(batch["text"])):
            if buffer and (
                run != current_run or buffered_tokens >= config.stretch_tokens
            ):
                yield (chunk := _build_token_chunk(buffer, next_sequence_id, config))
                buffer = []
                buffered_tokens = 0
                next_sequence_id = next_sequence_id + len(chunk.cuts) - 1
            if run != current_run:
                current_run = run
                next_sequence_id = run << _SEQUENCE_INDEX_BITS
            buffer.append((doc_id, tokens))
            buffered_tokens += len(tokens.ids) + 1
    if buffer:
        yield _build_token_chunk(buffer, next_sequence_id, config)


def _build_token_chunk(
    docs: list[tuple[int, TokenizedText]], first_sequence_id: int, config: PackingConfig
) -> _TokenChunk:
    doc_ids, tokens = zip(*docs)
    eos = np.array([config.end_id], np.uint32)
    token_ids = np.concatenate([part for text in tokens for part in (text.ids, eos)])
    doc_bounds = np.cumsum([0, *(len(text.ids) + 1 for text in tokens)])
    # The EOS token belongs to the last sentence.
    inner_ends = (
        text.sentence_ends[text.sentence_ends < len(text.ids)] for text in tokens
    )
    sentence_ends = np.concatenate(
        [ends + offset for ends, offset in zip(inner_ends, doc_bounds)]
    )
    positions = np.concatenate([doc_bounds, sentence_ends])
    mid_sentence_cuts = _find_long_sentence_cuts(np.sort(positions), config)
    penalties = np.repeat(
        [0, config.document_penalty, config.sentence_penalty],
        [len(doc_bounds), len(sentence_ends), len(mid_sentence_cuts)],
    )
    positions, first_indices = np.unique(
        np.concatenate([positions, mid_sentence_cuts]), return_index=True
    )
    cuts = find_optimal_cuts(
        positions.tolist(), penalties[first_indices].tolist(), config.window
    )
    return _TokenChunk(
        pa.array(doc_ids, pa.int64()),
        token_ids,
        doc_bounds,
        np.array(cuts),
        first_sequence_id,
    )


def _find_long_sentence_cuts(bounds: np.ndarray, config: PackingConfig) -> np.ndarray:
    stride = min(config.sentence_stride, config.window)
    long_sentences = np.flatnonzero(
        np.diff(bounds) > min(config.sentence_penalty, config.window)
    )
    positions = (
        np.arange(bounds[index] + stride, bounds[index + 1], stride)
        for index in long_sentences
    )
    return np.concatenate([np.empty(0, np.int64), *positions])


def _compute_piece_bounds(
    stretch: _TokenChunk,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece boundaries and each piece's document and sequence index in the chunk."""
    bounds = np.union1d(stretch.doc_bounds, stretch.cuts)
    doc_indices = stretch.doc_bounds.searchsorted(bounds[:-1], "right") - 1
    return bounds, doc_indices, stretch.cuts.searchsorted(bounds[:-1], "right") - 1


def _build_piece_columns(stretch: _TokenChunk) -> list:
    bounds, doc_indices, sequence_indices = _compute_piece_bounds(stretch)
    return [
        stretch.doc_ids.take(doc_indices),
        bounds[:-1] - stretch.doc_bounds[doc_indices],
        np.diff(bounds),
        np.diff(stretch.doc_bounds)[doc_indices],
        stretch.first_sequence + sequence_indices,
        bounds[:-1] - stretch.cuts[sequence_indices],
        _slice_token_bytes(stretch.ids.astype("<u4", copy=False), bounds),
    ]


def _slice_token_bytes(token_ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the token ids between consecutive boundaries."""
    offsets = (bounds * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
