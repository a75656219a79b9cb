"""Stretches of a text in which the same few words repeat over and over.

A run with period q is a stretch of words that equal the word q places before
them, as long as possible and at least four periods long. Periods are taken in
classes, each up to half longer than the one before. For a class, a text is cut
into overlapping tiles so long that the smallest period of a tile is the only
one a run over it can have, and so dense that every run covers a tile. Tiles are
solved independently: comparing a tile's boundary with the places q later, as a
Z-function does, tells which q it repeats with, and how far that goes on at both
ends. The pieces found are shuffled by document and period and stitched to runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dendrite.llm.texts import byte_table, text_slices, tidy, words_of
from dendrite.session import saved

#: A run is at least so many words and so many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Tiles of a document that are solved together; their pieces are stitched later.
TILES = 1 << 12

PIECES = "array<struct<period:int,start:int,end:int>>"
RUNS = "array<struct<start:int,period:int,length:int>>"
_IN_WORD = byte_table(bytes(set(range(256)) - set(b" \t\n\v\f\r")))
_BASE = 0x9E3779B97F4A7C15


class Scale(NamedTuple):
    """Periods ``low`` to ``high`` and the tiles that find them."""

    low: int
    high: int
    tile: int
    step: int


def scales(words: int) -> Iterator[Scale]:
    """Classes of the periods that a run within so many words can have."""
    low = 1
    while max(LEAST_WORDS, LEAST_PERIODS * low) <= words:
        high = low * 3 // 2
        least = max(LEAST_WORDS, LEAST_PERIODS * low)
        # Any run covers a whole tile, and neighbouring tiles share a period.
        tile = max(2 * high, 3 * low, (least + high) // 2 + 1)
        yield Scale(low, high, tile, least - tile + 1)
        low = high + 1


def _ahead(words: np.ndarray, at: int, period: int, end: int) -> int:
    """How many words from ``at`` on, before ``end``, equal the word a period
    earlier: the value of the boundary's Z-function."""
    size = 16
    first = at
    while at < end:
        differs = words[at:min(at + size, end)] != words[at - period:min(at + size, end) - period]
        if differs.any():
            return at - first + int(differs.argmax())
        at, size = min(at + size, end), size * 4
    return end - first


def repeating_pieces(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pieces with a period: columns row, period, start and end.

    Row i has the words ``rows[i]:rows[i + 1]``, given as hashes. Each run has a
    piece at least; pieces of one run overlap by a period or more. A piece may
    also have a period that is a multiple of its smallest one."""
    lengths = np.diff(rows)
    if not len(words):
        return np.empty((0, 4), np.int64)
    # sums of hashes times powers tell equal stretches in one step
    powers = np.full(len(words) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
    found = []
    for low, high, tile, step in scales(int(lengths.max())):
        tiles = np.maximum((lengths - tile) // step + 1, 0)
        row = np.repeat(np.arange(len(lengths)), tiles)
        number = np.arange(len(row)) - np.repeat(np.cumsum(tiles) - tiles, tiles)
        start = rows[row] + number * step
        open_, period = np.arange(len(start)), np.zeros(len(start), np.int64)
        head, tail = sums[start], sums[start + tile]
        for q in range(low, high + 1):
            same = (sums[start[open_] + tile - q] - head[open_]) * powers[q] == tail[open_] - sums[start[open_] + q]
            if same.any():
                period[open_[same]] = q
                open_ = open_[~same]
        hit = np.flatnonzero(period)
        if not len(hit):
            continue
        # neighbouring tiles with one period are one piece
        breaks = ((np.diff(hit) > 1) | (np.diff(period[hit]) != 0) | (np.diff(row[hit]) != 0)
                  | (np.diff(number[hit] // TILES) != 0))
        firsts = hit[np.concatenate([[True], breaks])]
        lasts = hit[np.concatenate([breaks, [True]])]
        for a, b in zip(firsts.tolist(), lasts.tolist()):
            q, i = int(period[a]), int(row[a])
            begin, end = int(start[a]), int(start[b]) + tile
            if (words[begin + q:end] != words[begin:end - q]).any():
                continue  # equal sums of different words
            end += _ahead(words, end, q, min(int(rows[i + 1]), end + step + tile))
            floor = max(int(rows[i]), begin - step - tile)
            back = words[floor:begin + q][::-1]
            begin -= _ahead(back, q, q, len(back))
            found.append((i, q, begin - int(rows[i]), end - int(rows[i])))
    return np.array(found, np.int64).reshape(-1, 4)


@tidy
def _solve(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Pieces of each text, and the words of a text without any joined by a space."""
    kind = pa.list_(pa.struct([("period", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    for texts in batches:
        found: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        plain: list[bytes | None] = [None] * len(texts)
        for part in text_slices(texts):
            words = words_of(part.data, part.offsets, _IN_WORD)
            for row, *piece in repeating_pieces(words.hashes, words.rows).tolist():
                found[part.first + row].append(dict(zip(("period", "start", "end"), piece)))
            data, bounds = part.data.tobytes(), part.offsets.tolist()
            for i, (first, last) in enumerate(zip(bounds[:-1], bounds[1:]), part.first):
                if not found[i]:
                    plain[i] = b" ".join(data[first:last].split())
        yield pa.StructArray.from_arrays([pa.array(found, kind), pa.array(plain, pa.binary()).cast(pa.string())],
                                         ["pieces", "plain"])


@F.arrow_udf(StringType())
@tidy
def _collapse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Words joined by a space, without those a run repeats."""
    for texts, runs in batches:
        kept = []
        for text, found in zip(texts.cast(pa.large_binary()), runs):
            words = (text.as_py() or b"").split()
            if len(found):
                drop = np.zeros(len(words) + 1, np.int64)
                for run in found.as_py():
                    drop[run["start"] + run["period"]] += 1
                    drop[run["start"] + run["length"]] -= 1
                words = [w for w, d in zip(words, np.cumsum(drop).tolist()) if not d]
            kept.append(b" ".join(words))
        yield pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string())


def _stitched(pieces: DataFrame) -> DataFrame:
    """Runs of rows ``row, period, start, end``: ``row`` and a sorted array ``runs``.

    Pieces of one period that share a period of words belong together. What a
    multiple of the smallest period finds is the same stretch again."""
    before = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    numbered = pieces.select("*", fresh.alias("fresh")).select("*", F.sum("fresh").over(before).alias("run"))
    runs = numbered.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    smallest = runs.groupBy("row", "start", "end").agg(F.min("period").alias("period"))
    length = F.col("end") - F.col("start")
    long = smallest.where(length >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    return long.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", "period", length.alias("length")))).alias("runs"))


def collapse_runs(documents: DataFrame, text: str = "text", into: str = "repeats") -> DataFrame:
    """All rows with a struct ``into`` of ``runs`` (an array of ``start, period,
    length``, in words, sorted) and ``text``: the words joined by a
    space, each run cut down to its first period.

    A null or empty text has no run and becomes an empty one. Equal rows stay. A
    column named ``into`` is replaced. Only texts in which a tile repeats are
    shuffled; the others keep their place."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    # Spark may repeat a deterministic function for a filter on its result.
    solve = F.arrow_udf(_solve, f"pieces {PIECES}, plain string").asNondeterministic()
    solved = documents.select(row.alias("row"), solve(F.col(text)).alias("solved"))
    plain = solved.where("solved.plain is not null").select(
        "row", F.array().cast(RUNS).alias("runs"), F.col("solved.plain").alias("text"))
    held = saved(solved.where("solved.plain is null").select("row", "solved.pieces").withColumn(
        "number", F.monotonically_increasing_id()), "pieces")
    runs = _stitched(held.select(F.col("number").alias("row"), F.explode("pieces").alias("piece")).select(
        "row", "piece.*")).withColumnRenamed("row", "number")
    repeating = held.join(runs, "number", "left").select("row", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    repeating = repeating.withColumn("text", _collapse(F.col(f"row.`{text}`"), "runs"))
    both = plain.union(repeating)
    kept = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c != into]
    return both.select(*kept, F.struct("runs", "text").alias(into))
