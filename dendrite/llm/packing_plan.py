"""How many sequences to fill with which lengths, from a histogram alone."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

#: Patterns are made of lengths rounded up to whole units, this many a sequence.
UNITS = 256


def patterns(units: int = UNITS) -> np.ndarray:
    """All ways to fill a sequence with one, two or three lengths in units."""
    found = [(units, 0, 0)]
    found += [(a, units - a, 0) for a in range((units + 1) // 2, units)]
    found += [(a, b, units - a - b) for a in range(1, units) for b in range(1, a + 1)
              if 0 < units - a - b <= b]
    return np.array(found)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 that brings ``matrix @ x`` closest to ``target`` (active sets).

    Products of columns are only taken for those in use, at most as many as there are
    rows: for all pairs of columns they would take hundreds of megabytes."""
    moment = matrix.T @ target
    x, free = np.zeros(len(moment)), np.zeros(len(moment), bool)
    limit = 1e-9 * max(1.0, np.abs(moment).max(initial=0))
    for _ in range(3 * matrix.shape[0]):
        slope = moment - matrix.T @ (matrix @ x)
        slope[free] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= limit:
            break
        free[best] = True
        while True:
            at = np.flatnonzero(free)
            part = matrix[:, at].T @ matrix[:, at] + 1e-9 * np.eye(len(at))
            wanted = np.linalg.solve(part, moment[at])
            if (wanted > 0).all():
                x[at] = wanted
                break
            low = wanted <= 0
            reach = x[at][low] / np.maximum(x[at][low] - wanted[low], 1e-12)
            x[at] += reach.min() * (wanted - x[at])
            free[at[x[at] <= 1e-9]] = False
            x[~free] = 0
    return x


def plan(histogram: np.ndarray, size: int) -> np.ndarray:
    """Slots for every piece, as rows (length, first rank, count, first sequence).

    ``histogram[n]`` pieces have n tokens. The rank-th piece of a length goes to
    the row with the largest first rank not above it, and as many sequences on
    as its rank is. Repeat counts of patterns are fitted to the histogram and
    rounded down; what is left is packed by best fit, longest first, into new
    sequences and into the gaps.
    """
    left, used = histogram.astype(np.int64).copy(), np.zeros(len(histogram), np.int64)
    slots: list[tuple[int, int, int, int]] = []
    opened: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, count)
    gaps: list[int] = []
    sequences = 0

    def place(length: int, count: int, first: int) -> None:
        slots.append((length, int(used[length]), count, first))
        used[length] += count
        left[length] -= count

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in opened:
                opened[free] = []
                insort(gaps, free)
            opened[free].append((first, count))

    unit = -(-size // UNITS)
    unit_of = -(-np.arange(len(histogram)) // unit)
    kinds = patterns(-(-size // unit)) if size >= 3 * unit else np.zeros((0, 3), np.int64)
    by_unit = np.bincount(unit_of, weights=left, minlength=-(-size // unit) + 1)
    matrix = np.zeros((len(by_unit), len(kinds)))
    for column in kinds.T:
        np.add.at(matrix, (column, np.arange(len(kinds))), column > 0)
    repeats = np.floor(non_negative_least_squares(matrix, by_unit) + 1e-6).astype(int) if len(kinds) else []
    for kind, wanted in zip(kinds.tolist(), repeats):
        while wanted > 0:
            # the longest lengths left in each unit, as often as all are there
            take: list[int] = []
            for u in filter(None, kind):
                lengths = [n for n in range(min(u * unit, size), (u - 1) * unit, -1) if left[n] > take.count(n)]
                if not lengths:
                    break
                take.append(lengths[0])
            else:
                count = min([wanted, *(int(left[n]) // take.count(n) for n in take)])
                for n in take:
                    place(n, count, sequences)
                leave(size - sum(take), sequences, count)
                sequences, wanted = sequences + count, wanted - count
                continue
            break
    for length in range(size, 0, -1):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = size // length
                count = max(1, int(left[length]) // each)
                each = min(each, int(left[length]))
                for _ in range(each):
                    place(length, count, sequences)
                leave(size - each * length, sequences, count)
                sequences += count
                continue
            free = gaps[at]
            first, count = opened[free].pop()
            if not opened[free]:
                del opened[free], gaps[at]
            taken = min(count, int(left[length]))
            place(length, taken, first)
            leave(free - length, first, taken)
            leave(free, first + taken, count - taken)
    return np.array(slots, np.int64).reshape(-1, 4)
