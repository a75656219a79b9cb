"""NumPy views of Arrow text columns: whole texts as bytes, words and hashes.

Tasks get their rows as Arrow batches. The helpers here read a text column's
own buffer, so no Python string is made per row, and cut a batch into slices of
a few megabytes, so scratch arrays stay small whatever the batch holds. A
longer text is a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SHARD_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


class TextSlice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch. Row i's bytes
    are ``data[offsets[i]:offsets[i + 1]]``; a null text is empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: byte starts and ends, a 64-bit hash each; row i has the
    words ``rows[i]:rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def release_memory() -> None:
    """Return memory that Arrow and the C library hold but don't use."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over a task's batches that releases memory at the end. Worker
    processes outlive their tasks, and later stages need the room."""
    @wraps(run)
    def released(batches: Iterator) -> Iterator:
        yield from run(batches)
        release_memory()
    return released


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of an Arrow string column as byte slices of about ``limit``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def shards(column: pa.Array, limit: int = SHARD_BYTES) -> Iterator[pa.Array]:
    """A text column in parts of about ``limit`` bytes, for work that needs
    memory in proportion to what it takes at once."""
    for part in text_slices(column, limit):
        yield column.slice(part.first, len(part.offsets) - 1)


def byte_table(characters: bytes) -> np.ndarray:
    """A lookup of 256 flags, true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit hashes (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power(kind: str, factor: np.uint64, size: int) -> np.ndarray:
    held = _powers.get(kind)
    if held is None or len(held) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        held = np.cumprod(steps, dtype=np.uint64)
        if size <= SLICE_BYTES + 1:
            _powers[kind] = held
    return held[:size]


def words_of(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Words of each row: maximal runs of bytes flagged in ``in_word``, cut also
    before the bytes numbered in ``cuts``. Equal words have equal hashes wherever
    they stand."""
    inside = in_word[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    edges = np.flatnonzero(edge)
    keep = inside[edges[:-1]] if len(data) else np.zeros(len(edges) - 1, bool)
    starts, ends = edges[:-1][keep], edges[1:][keep]
    if not len(starts):
        none = np.empty(0, np.uint64)
        return Words(starts, ends, none, np.zeros(len(offsets), np.int64))
    terms = _BYTE_VALUES[data]
    terms *= _power("up", _BASE, len(data))
    terms[~inside] = 0
    hashes = np.add.reduceat(terms, starts)
    # reduceat sums up to the next start, so bytes between words count as zero;
    # dividing by the start's power makes the hash independent of its place.
    hashes *= _power("down", _INVERSE, len(data))[starts]
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def _place_salt(k: int) -> np.uint64:
    return np.uint64((k + 1) * int(_BASE) & 0xFFFFFFFFFFFFFFFF)


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of a row and each row's bounds among
    them. A row with fewer words, but not none, has one window of them all."""
    counts = np.diff(words.rows)
    n = len(words.hashes)
    hashes = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        hashes[:n - k] += mix(words.hashes[k:] + _place_salt(k))
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(n) - words.rows[:-1][row]
    keep = place + size <= counts[row]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        first, last = words.rows[i], words.rows[i + 1]
        salts = np.array([_place_salt(k) for k in range(last - first)])
        hashes[first] = mix(words.hashes[first:last] + salts).sum()
        keep[first] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.rows]
    return mix(hashes[keep]), bounds
