"""Tokenization of full texts with a byte-level BPE vocabulary."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from epiledger.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    sizes_to_offsets,
    concat_ranges,
)

_WORDS_PER_RUN = 200
_RUNS_PER_CALL = 100
_CACHE_BYTES = 16 * 1024**2


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


class BatchEncoder:
    """A caching tokenizer wrapper that returns the same ids but encodes each distinct word once.

    A byte-level pre-tokenizer never merges a space with a preceding visible character, or
    punctuation with a preceding letter. Texts can therefore be split at these boundaries, and their
    words encoded in any order and cached. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(self._tokenizer)
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        if self._token_bytes is None:
            ids = self._encode_each(texts)
            return np.concatenate(ids), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = flatten_strings(texts)
        if not len(data):
            return np.zeros(0, "<u4"), offsets
        is_boundary = _word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_strings(data, word_offsets).dictionary_encode()
        cache_indices = self._remembered(words.dictionary)[words.indices.to_numpy()]
        token_counts = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        return ids, sizes_to_offsets(token_counts)[word_offsets.searchsorted(offsets)]

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _remembered(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        if self._words.nbytes > _CACHE_BYTES:
            self._forget_words()
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        if len(new_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            ids, offsets = self._encode_words(new_words)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = np.append(self._ids, ids)
            self._sizes = np.append(self._sizes, np.diff(offsets))
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in runs to save calls, deriving per-word offsets from token byte lengths."""
        data, offsets = flatten_strings(words)
        is_run_boundary = ~_word_boundaries(data)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        ids = np.concatenate(
            self._encode_each(unflatten_strings(data, offsets[is_run_boundary]))
        )
        return ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets)

    def _encode_each(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.cast(pa.large_string())
        return [
            np.array(encoding.ids, "<u4")
            for start in range(0, len(texts), _RUNS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _RUNS_PER_CALL].to_pylist(),
                add_special_tokens=False,
            )
        ]


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if words cannot be encoded independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    added_tokens_safe = all(
        re.fullmatch("[<-~]+", token.content) and not (token.lstrip or token.rstrip)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not splits_words
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
        or not added_tokens_safe
    ):
        return None
    # A byte-level vocabulary represents each byte as one character.
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries no token can span, with one entry per byte plus the end.

    A boundary occurs at a space after U+0021-007F or U+00C0-07FF, and at any ASCII character below
    `<` (such as a digit, comma or line feed) after an ASCII letter.
    """
    after_visible, after_letter = np.zeros((2, len(data)), bool)
    previous = data[:-1]
    after_visible[1:] = (previous > 0x20) & (previous < 0x80)
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    lowercased = previous | 0x20
    after_letter[1:] = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    return np.append(
        after_visible & (data == 0x20) | after_letter & (data < ord("<")), False
    )
