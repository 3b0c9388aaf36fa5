"""Tokenize texts efficiently by encoding only their distinct words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from markroute.llm.arrays import to_binary_array, iter_text_blocks, to_utf8_buffers

# Sharing a dictionary across more text leaves fewer words to encode. Temporary arrays cover only one block at a time.
_DICTIONARY_BYTES = 32 * 2**20
_BLOCK_BYTES = 2**20
_WORDS_PER_CALL = 256

Encoder = Callable[[pa.Array], pa.ListArray | list[list[int]]]
EncodedBatches = Iterator[tuple[pa.RecordBatch, pa.ListArray]]


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file to ship with the tasks. Defaults to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def find_word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes at which subword tokenizers start a new token.

    Breaks occur at a space or newline after a visible one- or two-byte character, and at a comma or period
    after a lowercase letter.
    """
    breaks = np.zeros(len(data), bool)
    positions = np.flatnonzero(data[2:] <= ord(".")) + 2
    current = data[positions]
    prev = data[positions - 1]
    lead_byte = data[positions - 2]
    after_visible = ((prev > 0x20) & (prev < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(",")) | (current == ord("."))
    breaks[positions] = (is_space & after_visible) | (is_punct & after_letter)
    return breaks


def encode_full_texts(
    batches: Iterable[pa.RecordBatch], encode: Encoder
) -> EncodedBatches:
    """Yield blocks of rows, each paired with the token ids of its ``text`` column."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        yield block, _encode_texts(block["text"], encode)


def encode_by_words(
    batches: Iterable[pa.RecordBatch], encode: Encoder
) -> EncodedBatches:
    """Like :func:`encode_full_texts`, but encode only the distinct words.

    The tokenizer must respect the boundaries from :func:`find_word_breaks`.
    """
    for dictionary_batch in iter_text_blocks(batches, _DICTIONARY_BYTES):
        blocks = list(iter_text_blocks([dictionary_batch], _BLOCK_BYTES))
        words, offsets_by_block = _dictionary_encode_words(blocks)
        ids_by_word = _encode_texts(words.dictionary.cast(pa.string()), encode)
        n_processed = 0
        for block, word_offsets in zip(blocks, offsets_by_block, strict=True):
            ids = ids_by_word.take(words.indices.slice(n_processed, word_offsets[-1]))
            n_processed += len(ids)
            yield block, pa.ListArray.from_arrays(
                ids.offsets.take(word_offsets), ids.values
            )


def _dictionary_encode_words(
    blocks: list[pa.RecordBatch],
) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
    """Return all words as one dictionary-encoded array and, for each block, the word offsets of its texts."""
    words, offsets_by_block = [], []
    for block in blocks:
        data, offsets = to_utf8_buffers(block["text"])
        breaks = np.append(find_word_breaks(data), True)
        breaks[offsets] = True
        bounds = np.flatnonzero(breaks)
        words.append(to_binary_array(data, bounds).cast(pa.binary()))
        offsets_by_block.append(np.searchsorted(bounds, offsets))
    return (
        pa.chunked_array(words).dictionary_encode().combine_chunks(),
        offsets_by_block,
    )


def _encode_texts(texts: pa.Array, encode: Encoder) -> pa.ListArray:
    encoded_batches = (
        encode(texts[i : i + _WORDS_PER_CALL])
        for i in range(0, len(texts), _WORDS_PER_CALL)
    )
    return pa.chunked_array(encoded_batches, pa.list_(pa.int32())).combine_chunks()
