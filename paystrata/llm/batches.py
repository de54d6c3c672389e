"""NumPy views over Arrow batches, with slicing helpers that bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_IS_WORD_BYTE = np.ones(256, bool)
_IS_WORD_BYTE[list(b" \t\n\v\f\r")] = False


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `max_size`. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes` without splitting any text, then release unused Arrow memory."""
    yield from slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)
    pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of a text column and any additional columns."""

    def apply_in_slices(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk], *(col[chunk] for col in extra_cols))
                for chunk in slice_texts(texts)
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], change_indices, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and its value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values to distribute them evenly. The mapping is bijective and deterministic across tasks."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


class WordSpans(NamedTuple):
    """Byte spans in `data` of the words in a batch of texts. `firsts` holds the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        """Tokenize the texts on ASCII whitespace."""
        data, offsets = texts_to_buffers(texts)
        in_word = np.append(_IS_WORD_BYTE[data], False)
        prev_in_word = np.roll(in_word, 1)
        continues_word = in_word & prev_in_word
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(prev_in_word & ~continues_word)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def values(self) -> pa.Array:
        """Return the words as binary strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return buffers_to_array(self.data, offsets).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all words, each followed by one space, and the word offsets."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        return texts_to_buffers(
            pc.binary_join_element_wise(self.values(), empty, space)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. Fast, but callers must tolerate collisions."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = uint64_windows[self.starts] << excess_bits >> excess_bits
        tail = (
            uint64_windows[np.maximum(self.ends - 8, self.starts)]
            << excess_bits
            >> excess_bits
        )
        return mix_hash64(
            mix_hash64(mix_hash64(head) + tail) + lengths.astype(np.uint64)
        )
