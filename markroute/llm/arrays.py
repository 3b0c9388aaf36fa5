"""Vectorised operations on the UTF-8 buffers of Arrow batches, for use in executor tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Inputs below this size use too little memory to be worth releasing.
_LARGE_BLOCK_BYTES = 2**18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values from ``starts[i]`` in increments of ``step``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window in O(log ``window_size``) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's concatenated bytes and the offsets delimiting its values."""
    has_large_offsets = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`to_utf8_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_row_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose offsets span at most ``max_size``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def release_memory() -> None:
    """Return unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def releasing(work: Callable) -> Callable:
    """Decorate a function to release unused memory after it processes large Arrow inputs."""

    @wraps(work)
    def wrapper(*args):
        result = work(*args)
        if sum(getattr(arg, "nbytes", 0) for arg in args) >= _LARGE_BLOCK_BYTES:
            release_memory()
        return result

    return wrapper


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound a task's working memory."""
    for batch in batches:
        release_memory()
        for row_slice in iter_row_slices(
            to_utf8_buffers(batch["text"])[1], block_bytes
        ):
            yield batch[row_slice]
    release_memory()


class TokenizedTexts:
    """A batch of texts tokenized into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``firsts[t]:firsts[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_utf8_buffers(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processed in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_starts = concat_ranges(self.starts, n_chunks, step=8)
        remaining_bytes = (np.repeat(self.ends, n_chunks) - chunk_starts).view(
            np.uint64
        )
        chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        prefix_sums = np.cumsum(mix64(chunks + remaining_bytes * GOLDEN_RATIO_64))[
            np.cumsum(n_chunks) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))


def rabin_karp(
    hashes: np.ndarray, starts: np.ndarray, window_sizes: np.ndarray | int, base: int
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of the word window at each start index. ``base`` must be odd.

    The rolling hash is computed as a difference of prefix sums, so the cost per window is independent of its size.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * compute_powers(base), out=prefix_sums[1:])
    return (prefix_sums[starts + window_sizes] - prefix_sums[starts]) * compute_powers(
        pow(base, -1, 2**64)
    )[starts]
