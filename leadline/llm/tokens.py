"""Byte-level BPE tokenization that encodes each distinct word only once.

These tokenizers never merge across the boundary between a non-whitespace character and a following space.
Texts can therefore be split into words at those boundaries and encoded by concatenating the words' token ids.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Size limit for each worker's cache of words and their token ids.
_MEMORY_BYTES = 40 << 20
_WORDS_PER_CALL = 256
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def resolve_vocabulary_file(
    path: str | None = None, default_name: str = DEFAULT_VOCABULARY
) -> str:
    """Return ``path`` if given, otherwise the path of the default tokenizer file in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass a tokenizer file or set TOKENIZER_DIR")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


@cache
def encoder_for(path: str) -> Encoder:
    """Return the encoder for a tokenizer file, cached per process. The file must be readable on every executor."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        pre_tokenizer = tokenizer.pre_tokenizer
        is_regex_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_regex_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE without normalizer or prefix space"
            )
        self._tokenizer = tokenizer
        self._token_bytes = np.array(
            [len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, treating nulls as empty strings."""
        data, text_offsets = texts_to_buffers(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_split_boundary(data[:-1], data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = texts_from_buffers(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        # Workers live as long as their executor, and Arrow's pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(text_offsets)), ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        # Look up the cached words in the current batch, rather than the reverse, to build the smaller hash table.
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        cached_ids = self._ids.filter(positions.is_valid())
        new_ids = self._encode_words(words.take(miss_indices))
        if self._words.nbytes + self._ids.nbytes < _MEMORY_BYTES:
            self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        order = np.empty(len(words), np.int64)
        order[np.concatenate((hit_indices, miss_indices))] = np.arange(len(words))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated chunks, then split the ids by word using the tokens' byte lengths."""
        data, offsets = texts_to_buffers(words)
        is_chunk_boundary = np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        is_chunk_boundary[1:-1] |= ~_is_split_boundary(
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        )
        is_chunk_boundary[-1] = True
        chunks = texts_from_buffers(data, offsets[is_chunk_boundary]).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return pa.LargeListArray.from_arrays(
            self._token_bytes[ids].cumsum().searchsorted(offsets, "right"), ids
        )


def _is_split_boundary(prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return (next_bytes == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[prev_bytes]


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
