"""A block of texts stored in one contiguous UTF-8 buffer for vectorised NumPy operations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shardwright.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_set(members: Iterable[int]) -> bytes:
    """Build a byte membership lookup table for `Texts.mask` and `Texts.runs`."""
    members = set(members)
    return bytes(value in members for value in range(256))


def byte_set_excluding(excluded: Iterable[int]) -> bytes:
    return byte_set(set(range(256)) - set(excluded))


NOT_WHITESPACE = byte_set_excluding(WHITESPACE)
UTF8_CONTINUATION_BYTES = byte_set(range(0x80, 0xC0))


class Spans(NamedTuple):
    """Byte ranges in ascending order. The spans of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts:
    """Concatenated texts, where text `i` is `raw[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, raw: bytes, offsets: np.ndarray):
        self.raw, self.offsets = raw, offsets

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from an Arrow string array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def first_bytes(self) -> np.ndarray:
        """The start offset of each non-empty text."""
        return self.offsets[:-1][self.sizes > 0]

    @property
    def last_bytes(self) -> np.ndarray:
        return self.offsets[1:][self.sizes > 0] - 1

    def lower_ascii(self) -> Texts:
        return Texts(self.raw.lower(), self.offsets)

    def mask(self, lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def runs(self, lookup_table: bytes) -> Spans:
        """Return the maximal runs of bytes matching `lookup_table` within each text."""
        is_match = self.mask(lookup_table)
        continues_run = np.zeros(len(is_match) + 1, bool)
        continues_run[1:-1] = is_match[1:] & is_match[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(is_match & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(is_match & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the substring for each byte range. Ranges must be ascending and non-overlapping."""
        bounds = np.append(np.column_stack([starts, ends]), len(self.raw)).astype(
            np.int64
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.raw)]
        slices_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1, buffers
        )
        return slices_and_gaps.take(np.arange(0, len(slices_and_gaps), 2))

    def packed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the first eight bytes of each range into a zero-padded uint64."""
        return (
            self._eight_bytes[np.minimum(starts, ends)]
            & _LOW_BYTE_MASKS[np.clip(ends - starts, 0, 8)]
        )

    def hashes(self, spans: Spans) -> RaggedArray:
        """Compute a 64-bit hash of the full contents of each span."""
        starts, ends, offsets = spans
        hashes = splitmix64(self.packed(starts, ends)) + (ends - starts).astype(
            np.uint64
        )
        long_spans = np.flatnonzero(ends - starts > 8)
        n_tail_chunks = (ends[long_spans] - starts[long_spans] - 1) // 8
        span = long_spans[parent_indices(n_tail_chunks)]
        chunk = concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = splitmix64(
            self.packed(starts[span] + 8 * chunk, ends[span])
            ^ splitmix64(chunk.astype(np.uint64))
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return RaggedArray(splitmix64(hashes), offsets)

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=1)


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of `width` consecutive word hashes. A shorter, non-empty text produces a single shingle."""
    sizes = word_hashes.sizes
    shingle_counts = np.maximum(sizes - width + 1, sizes > 0)
    starts = concat_ranges(word_hashes.offsets[:-1], shingle_counts)
    word_counts = np.repeat(sizes, shingle_counts)
    hashes = word_hashes.values[starts]
    for offset in range(1, width):
        extended_hashes = splitmix64(hashes) + word_hashes.values.take(
            starts + offset, mode="clip"
        )
        hashes = np.where(offset < word_counts, extended_hashes, hashes)
    return RaggedArray(hashes, sizes_to_offsets(shingle_counts))
