"""Maximal repeats of a set of byte strings from an enhanced suffix array.

Suffixes are sorted and compared with their neighbours; one scan with a stack
then walks the tree of common-prefix intervals bottom-up. An interval whose
suffixes follow different bytes can't be extended to the left: it is a maximal
repeat, and its suffixes are all its occurrences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Repeats(NamedTuple):
    """Maximal repeats: lengths, and their occurrences as ``order[low:high]``."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _blocks(data: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next 8 bytes of each suffix as big-endian numbers, zero past its end."""
    words = np.ndarray(len(data) - 7, ">u8", data.data, strides=(1,))[at].astype(np.uint64)
    past = np.clip(8 - left, 0, 8).astype(np.uint64) * np.uint64(8)
    return np.where(past >= 64, np.uint64(0), (words >> np.minimum(past, 63)) << np.minimum(past, 63))


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``data[starts:ends]`` and the common prefix of each
    with its successor. ``data`` must run 8 bytes past the last end. A suffix
    that ends first sorts first."""
    order = np.arange(len(starts))
    common = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))      # places in the order still to be settled
    group = np.zeros(len(starts), np.int64)
    depth = 0
    while len(tied):
        which = order[tied]
        left = ends[which] - starts[which] - depth
        block = _blocks(data, np.minimum(starts[which] + depth, len(data) - 8), left)
        held = np.clip(left, 0, 8)
        by = np.lexsort((held, block, group))
        which, block, held = which[by], block[by], held[by]
        order[tied] = which
        same_group = group[1:] == group[:-1]  # unchanged by the sort within groups
        differ = block[1:] ^ block[:-1]
        equal_bytes = np.where(differ == 0, 8, 0)
        for k in range(8):
            equal_bytes += (differ != 0) & (differ >> np.uint64(8 * (7 - k)) == 0)
        equal_bytes = np.minimum(equal_bytes, np.minimum(held[1:], held[:-1]))
        common[tied[:-1][same_group]] = depth + equal_bytes[same_group]
        joined = same_group & (equal_bytes == 8)
        stay = np.zeros(len(tied), bool)
        stay[1:] |= joined
        stay[:-1] |= joined
        group = np.concatenate([[0], np.cumsum(~joined)])[stay]
        tied = tied[stay]
        depth += 8
    return order, common


def maximal_repeats(common: np.ndarray, before: np.ndarray, shortest: int) -> Repeats:
    """Scan neighbours' common prefixes (``common[i]``: suffix i with i + 1) for
    intervals of at least ``shortest`` bytes whose suffixes follow different
    bytes. ``before`` is the byte before each suffix, -1 where there is none,
    which differs from all."""
    found: list[tuple[int, int, int]] = []
    linked = np.flatnonzero(common >= shortest)
    if not len(linked):
        return Repeats(*np.empty((3, 0), np.int64))
    # only runs of linked neighbours matter; a scan starts anew at each
    breaks = np.flatnonzero(np.diff(linked) > 1) + 1
    for run in np.split(linked, breaks):
        first, last = int(run[0]), int(run[-1]) + 1
        lengths, lefts = common[first:last].tolist(), before[first:last + 1].tolist()
        stack: list[list[int]] = []  # [length, low, byte before or -1]
        for i, left in enumerate(lefts):
            length = lengths[i] if i < len(lengths) else 0
            low = i
            while stack and stack[-1][0] > length:
                held = stack.pop()
                if held[2] != left:
                    held[2] = -1
                if held[2] == -1:
                    found.append((held[0], first + held[1], first + i + 1))
                low, left = held[1], held[2]
            if stack and stack[-1][0] == length:
                if stack[-1][2] != left:
                    stack[-1][2] = -1
            elif length:
                stack.append([length, low, left])
    return Repeats(*np.array(found, np.int64).reshape(-1, 3).T)
