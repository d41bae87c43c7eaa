"""Vectorised marginalisation over all segmentations of words into vocabulary pieces."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Batch size in cells (bytes x models), chosen to fit in the CPU cache.
_MAX_BATCH_CELLS = 1 << 16


class SegmentationLattice:
    """Lattice of word segmentations. The vocabulary must include every single byte as a piece."""

    def __init__(self, pieces: Sequence[bytes]):
        # Build a trie in which node 0 is the dead state and node 1 is the root.
        children: dict[int, int] = {}
        self.size, terminal_nodes = len(pieces), []
        for piece in pieces:
            node = 1
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 2)
            terminal_nodes.append(node)
        self._edges = np.fromiter(children, np.int64, len(children))
        self._piece_at = np.full(len(children) + 2, self.size, np.int32)
        self._piece_at[terminal_nodes] = np.arange(self.size)

    def log_likelihoods(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood per model; ``log_probs`` has shape (pieces, models)."""
        padded_log_probs = _append_sentinel_row(log_probs)
        result = np.zeros((len(words), padded_log_probs.shape[1]))
        for rows, lengths, pieces_by_end in self._groups(
            words, padded_log_probs.shape[1]
        ):
            result[rows] = _compute_forward_log_probs(pieces_by_end, padded_log_probs)[
                lengths, np.arange(len(rows))
            ]
        return result

    def expected_counts(
        self, words: pa.Array, weights: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return one model's expected piece counts over all segmentations of the weighted words."""
        padded_log_probs = _append_sentinel_row(log_probs[:, None])
        counts = np.zeros(self.size + 1)
        for rows, lengths, pieces_by_end in self._groups(words, 1):
            forward = _compute_forward_log_probs(pieces_by_end, padded_log_probs)[
                :, :, 0
            ]
            # Total weight of the segmentations that have a boundary at each position.
            boundary_weights = np.zeros_like(forward)
            boundary_weights[lengths, np.arange(len(rows))] = weights[rows]
            for end in range(len(pieces_by_end), 0, -1):
                pieces = pieces_by_end[end - 1, -end:]
                starts = slice(end - len(pieces), end)
                piece_weights = (
                    np.exp(forward[starts] + padded_log_probs[pieces, 0] - forward[end])
                    * boundary_weights[end]
                )
                boundary_weights[starts] += piece_weights
                np.add.at(counts, pieces.ravel(), piece_weights.ravel())
        return counts[:-1]

    def _groups(
        self, words: pa.Array, num_models: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Batch words of similar length; yield row indices, lengths and piece ids by end byte."""
        _, offsets_buffer, content = words.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[words.offset :][
            : len(words) + 1
        ]
        content = np.frombuffer(content or b"", np.uint8)
        lengths = np.diff(offsets)
        transitions = np.zeros(
            len(self._piece_at) << 8, np.min_scalar_type(len(self._piece_at))
        )
        transitions[self._edges] = np.arange(len(self._edges)) + 2
        length_buckets = np.ceil(4 * np.log2(lengths + 1))
        for bucket in np.unique(length_buckets[lengths > 0]):
            bucket_rows = np.flatnonzero(length_buckets == bucket)
            width = lengths[bucket_rows].max()
            batch_size = max(
                1,
                min(64, 4 * _MAX_BATCH_CELLS // width),
                _MAX_BATCH_CELLS // (width * num_models),
            )
            for start in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[start : start + batch_size]
                # Results past the end of a shorter word are never read, so any padding will do.
                word_bytes = content.take(
                    offsets[rows] + np.arange(width)[:, None], mode="clip"
                )
                yield rows, lengths[rows], self._ending(word_bytes, transitions)

    def _ending(self, word_bytes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return piece ids by (end byte, descending length, word); ``size`` means no match."""
        pieces_by_length = []
        nodes = np.ones(word_bytes.shape, np.int64)
        for depth in range(len(word_bytes)):
            nodes = transitions[
                nodes[: len(word_bytes) - depth].astype(np.int64) << 8
                | word_bytes[depth:]
            ]
            if not nodes.any():
                break
            pieces_by_length.append(self._piece_at[nodes])
        pieces_by_end = np.full(
            (len(word_bytes), len(pieces_by_length), word_bytes.shape[1]),
            self.size,
            np.int32,
        )
        for depth, pieces in enumerate(pieces_by_length):
            pieces_by_end[depth:, -1 - depth] = pieces
        return pieces_by_end


def _append_sentinel_row(log_probs: np.ndarray) -> np.ndarray:
    return np.vstack([log_probs, np.full((1, log_probs.shape[1]), -np.inf)])


def _compute_forward_log_probs(
    pieces_by_end: np.ndarray, padded_log_probs: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm; return prefix log probabilities by (length, word, model)."""
    forward = np.zeros(
        (len(pieces_by_end) + 1, pieces_by_end.shape[2], padded_log_probs.shape[1])
    )
    for end in range(1, len(forward)):
        pieces = pieces_by_end[end - 1, -end:]
        terms = padded_log_probs.take(pieces, axis=0) + forward[end - len(pieces) : end]
        max_term = terms.max(axis=0)
        forward[end] = max_term + np.log(np.exp(terms - max_term).sum(axis=0))
    return forward
