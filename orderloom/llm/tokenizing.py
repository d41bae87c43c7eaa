"""Batch tokenization with sentence boundary detection."""

import os
import re
from collections.abc import Iterator
from itertools import pairwise
from operator import attrgetter
from pathlib import Path
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Sentence-ending punctuation, followed by any closing quotes or brackets.
_SENTENCE_END_PATTERN = "[.!?…。！？][\"'”’»)\\]]*"
# Latin, Greek and Cyrillic letters, none of which is a combining character.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_PROBE_TEXT = " One,  twö\tTHREE\n\nit's 4 . " + " ".join(
    f"ab{mark}" for mark in punctuation
)
_GET_ID = attrgetter("id")


class TokenizedText(NamedTuple):
    """A text's token ids and the exclusive end offset, in tokens, of each sentence."""

    ids: np.ndarray
    sentence_ends: np.ndarray


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary like {default_name}, or set TOKENIZER_DIR"
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that ignores whitespace and case encodes a word independently of its context.
    If a probe text shows this behavior, each distinct word in a batch is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._plain_letters()
        (by_word,) = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self._goes_by_word = np.array_equal(
            by_word.ids, self._encode_whole(_PROBE_TEXT).ids
        )

    def encode(self, texts: pa.Array) -> Iterator[TokenizedText]:
        """Tokenize each text. ``texts`` must not contain nulls."""
        if self._goes_by_word:
            return self._encode_by_word(texts)
        return map(self._encode_whole, texts.to_pylist())

    def _plain_letters(self) -> dict[int, str]:
        """Build a normalization table of the case-insensitive letters that do not split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = {}
        for letter in _LETTERS if normalizer and pre_tokenizer else ():
            parts = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            if len(parts) == 1:
                normalized[letter] = parts[0][0][1:-1]
        lowercased = pc.utf8_lower(pa.array(normalized, pa.string())).to_pylist()
        case_insensitive = (
            char
            for char, lower in zip(normalized, lowercased)
            if normalized[char] == normalized.get(lower)
        )
        return {ord(letter): normalized[letter] for letter in case_insensitive}

    def _encode_whole(self, text: str) -> TokenizedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        sentence_ends = [
            match.end()
            for match in re.finditer(rf"{_SENTENCE_END_PATTERN}(?!\S)", text)
        ]
        token_ends = [end for _, end in encoding.offsets]
        return TokenizedText(
            np.array(encoding.ids, np.uint32),
            np.searchsorted(token_ends, sentence_ends, "right"),
        )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[TokenizedText]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ends_sentence = pc.match_substring_regex(
            words.dictionary, f"{_SENTENCE_END_PATTERN}$"
        )
        sentence_end_mask = ends_sentence.to_numpy(zero_copy_only=False)[words.indices]
        tokens = self._word_ids(words.dictionary).take(words.indices)
        ids = tokens.values.to_numpy()
        offsets = tokens.offsets.to_numpy()
        for start, end in pairwise(word_lists.offsets.to_numpy().tolist()):
            sentence_ends = offsets[start + 1 : end + 1][sentence_end_mask[start:end]]
            yield TokenizedText(
                ids[offsets[start] : offsets[end]], sentence_ends - offsets[start]
            )

    def _word_ids(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word.

        Most words are letters with optional trailing punctuation. Those letters are passed directly
        to the model, which is much cheaper than running the full tokenizer pipeline.
        """
        suffixes = pc.utf8_ltrim(words, "".join(map(chr, self._spelling)))
        use_fast_path = pc.equal(pc.ascii_ltrim(suffixes, punctuation), "")
        letters = pc.if_else(use_fast_path, pc.ascii_rtrim(words, punctuation), "")
        stems = pc.utf8_lower(letters).dictionary_encode()
        remainders = pc.if_else(use_fast_path, suffixes, words).dictionary_encode()
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for stem in _decode_words(stems.dictionary):
            ids += map(
                _GET_ID,
                tokenize(stem if stem.isascii() else stem.translate(self._spelling)),
            )
            offsets.append(len(ids))
        for remainder in _decode_words(remainders.dictionary):
            ids += self._tokenizer.encode(remainder, add_special_tokens=False).ids
            offsets.append(len(ids))
        parts = pa.LargeListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
        part_indices = np.column_stack(
            [stems.indices, remainders.indices.to_numpy() + len(stems.dictionary)]
        )
        interleaved = parts.take(part_indices.ravel())
        return pa.LargeListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )


def _decode_words(words: pa.Array) -> list[str]:
    """Convert words to Python strings in a single bulk call. Words must not contain whitespace."""
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string()))
    return pc.binary_join(word_list, " ")[0].as_py().split(" ")[: len(words)]
