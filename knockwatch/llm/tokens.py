"""Batch tokenization using a Hugging Face `tokenizers` file."""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from knockwatch.llm.arrays import SPACE, flatten_bytes

# Maximum distinct words cached per task, and maximum words concatenated into one tokenizer input.
_WORD_CACHE_SIZE = 1 << 18
_WORDS_PER_TEXT = 128

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BatchTokenizer:
    """Encodes texts without special tokens, treating special-token strings as ordinary text.

    A byte-level tokenizer never merges a word with the whitespace that follows it. For these
    tokenizers, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of non-null `texts` and the offsets delimiting each text."""
        if self._token_bytes is None:
            ids = self._encode_whole(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = flatten_bytes(texts)
        is_boundary = _safe_split_mask(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(_to_string_array(data, word_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_offsets.searchsorted(offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self._encode_words(dict_encoded.dictionary[num_cached:])
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        self._words = dict_encoded.dictionary[:_WORD_CACHE_SIZE]
        self._word_ids = word_ids[:_WORD_CACHE_SIZE]
        return word_ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words where safe, encode them, and split the ids per word by byte length."""
        data, offsets = flatten_bytes(words)
        must_split = ~_safe_split_mask(data, offsets)[offsets]
        must_split[::_WORDS_PER_TEXT] = True
        ids = self._encode_whole(_to_string_array(data, offsets[must_split])).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            token_ends.searchsorted(offsets, "right"), ids
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [np.uint32(encode([text])[0].ids) for text in texts.to_pylist()],
            _TOKEN_IDS_TYPE,
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _safe_split_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces that follow a visible ASCII character, or precede one within the same text."""
    is_visible = np.append((data > SPACE) & (data < 0x7F), [False, False])
    is_visible_non_initial = is_visible.copy()
    is_visible_non_initial[offsets] = False
    return np.append(
        False,
        (np.append(data, 0)[1:] == SPACE)
        & (is_visible[:-2] | is_visible_non_initial[2:]),
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
