"""Many texts as one flat byte array, with their words and hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in slices of about this many bytes, which bounds a task's memory and suits the CPU's cache.
SLICE_BYTES = 1 << 18

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows whose sizes add up to less than ``limit`` plus the last row's."""
    parts = (np.cumsum(sizes) - sizes) // limit
    cuts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)]))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """The bytes that each text takes in a flat array."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_by_size(byte_sizes(batch["text"]), limit)
        )


def iter_grouped_slices(
    batches: Iterable[pa.RecordBatch], key: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like ``text_slices`` for rows sorted by an integer ``key``, but the rows of a key stay in one slice."""
    open_group = []
    for batch in batches:
        batch = pa.concat_batches([*open_group, batch])
        firsts = find_run_starts(batch[key].to_numpy())
        sizes = np.add.reduceat(byte_sizes(batch["text"]), firsts)
        yield from (
            batch[firsts[groups.start] : firsts[groups.stop]]
            for groups in slice_by_size(sizes[:-1], limit)
        )
        open_group = [batch[first:] for first in firsts[-1:]]
    yield from open_group


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row, and each row that differs from the one before it in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]`` on."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a little-endian number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range. Short ranges are hashed together, eight bytes at a time."""
    lengths = ends - starts
    chunks = read_uint64_windows(data)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ^ lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    rest = np.flatnonzero((lengths > 8) & (lengths <= 32))
    for done in (8, 16, 24):
        left = lengths[rest] - done
        hashes[rest] = mix64(
            hashes[rest]
            ^ chunks[starts[rest] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        rest = rest[left > 8]
    long = np.flatnonzero(lengths > 32)
    if len(long):
        raw = data.tobytes()
        bounds = zip(starts[long].tolist(), ends[long].tolist())
        hashes[long] = np.array(
            [xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in bounds],
            np.uint64,
        )
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values, built by doubling the width."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    hashes = values = values.astype(np.uint64, copy=False)
    covered = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * pow(_HASH_MULTIPLIER, covered, 1 << 64)
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * _HASH_MULTIPLIER + values[covered:]
            covered += 1
    return mix64(hashes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets between them."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between consecutive offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextBuffer(NamedTuple):
    """UTF-8 texts end to end, each followed by a line break. A null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """From a column of strings or binaries."""
        nothing, line_break = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = texts.cast(pa.large_binary()).fill_null(nothing)
        return cls(
            *flatten_bytes(pc.binary_join_element_wise(filled, nothing, line_break))
        )

    def lowered(self) -> TextBuffer:
        """With A to Z in lower case."""
        return TextBuffer(
            self.data | (self.data - ord("A") < 26).view(np.uint8) * 32, self.offsets
        )

    def count_marked(self, marked: np.ndarray) -> np.ndarray:
        """The number of marked bytes in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))

    def words(self, inside: np.ndarray | None = None) -> WordSpans:
        """The maximal runs of the bytes marked ``inside``; by default, of all but ASCII white space."""
        if inside is None:
            inside = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def line_offsets(self) -> np.ndarray:
        """Where each line begins, and where the last one ends."""
        return np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])


class WordSpans(NamedTuple):
    """Byte ranges of words. Text ``i`` holds the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> list[np.ndarray]:
        """Per text, the hashes of all runs of ``width`` words. Fewer words make one shingle, and no words none."""
        words = self.hashes()
        windows = hash_windows(words, width)
        return [
            (
                windows[first : last - width + 1]
                if last - first >= width
                else hash_windows(words[first:last], max(last - first, 1))
            )
            for first, last in pairwise(self.offsets.tolist())
        ]
