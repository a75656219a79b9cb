"""Documents whose SimHash fingerprints differ in few bits.

Different fingerprints are compared exactly in tiles: one exclusive-or and one
bit count for a whole rectangle of pairs. Rows are sorted by their number of set
bits, and tiles in which these numbers differ by more than the radius are skipped.
So that comparisons grow with the input and not with its square, fingerprints are
dealt into groups first: two within the radius must agree in some of the blocks
their bits are cut into, so they meet in the group of those blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from dendrite.llm.components import connected_components
from dendrite.llm.texts import text_slices, tidy
from dendrite.session import saved

SHINGLE_WORDS = 4
HASH_SEED = 42
RADIUS = 4
#: Fingerprints in a group, about; a group that outgrows it is dealt into squares.
GROUP_ROWS = 8192
#: A tile is so many rows against so many columns of pairs.
TILE_ROWS, TILE_COLUMNS = 64, 4096
#: Hashes whose bits are counted at once.
COUNTED = 1 << 14


def simhash(text: bytes) -> int:
    """Fingerprint of a text: a bit is set if it is set in over half the hashes of
    the text's runs of four words (A-Z in lower case, joined by a space; all words
    of a shorter text). Without a word it is zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(SHINGLE_WORDS, len(words))
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[first:first + COUNTED].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
@tidy
def _fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = np.zeros(len(texts), np.uint64)
        for part in text_slices(texts):
            data, bounds = part.data.tobytes(), part.offsets.tolist()
            found[part.first:part.first + len(bounds) - 1] = [
                simhash(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.array(found.view(np.int64))


def block_masks(fingerprints: int, radius: int = RADIUS) -> tuple[list[int], int]:
    """Masks such that two fingerprints within the radius are equal under one of
    them at least, and the bits to deal each mask's groups by.

    With ``radius + k`` blocks, k blocks have no differing bit. k is the smallest
    number whose blocks are long enough to tell the needed groups apart; 0 leaves
    everything in one group."""
    bits = max(0, ceil(log2(max(fingerprints, 1) / GROUP_ROWS)))
    k = 0 if radius else 1
    while k * (64 // (radius + k)) < bits:
        k += 1
    edges = [round(64 * i / (radius + k)) for i in range(radius + k + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, k)], bits


def linked_roots(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints with a partner within the radius, and the smallest one each is
    connected to. Pairs are one of ``left`` and one of ``right``, or two of ``left``."""
    values = left if right is None else np.concatenate([left, right])
    order = np.argsort(np.bitwise_count(values), kind="stable")
    values, from_left = values[order], order < len(left)
    counts = np.bitwise_count(values).astype(np.int64)
    rows = np.arange(len(values)) if right is None else np.flatnonzero(from_left)
    columns = rows if right is None else np.flatnonzero(~from_left)
    sizes = counts[columns]
    root = np.arange(len(values))
    for first in range(0, len(rows), TILE_ROWS):
        a = rows[first:first + TILE_ROWS]
        # of two in one list the later one looks for the earlier one
        low = np.searchsorted(sizes, counts[a[0]] - radius)
        high = first + len(a) if right is None else np.searchsorted(sizes, counts[a[-1]] + radius, side="right")
        for start in range(low, high, TILE_COLUMNS):
            b = columns[start:min(start + TILE_COLUMNS, high)]
            near = np.bitwise_count(values[a][:, None] ^ values[b]) <= radius
            if right is None and start + len(b) > first:
                near &= a[:, None] != b
            if not near.any():
                continue
            i, j = np.nonzero(near)
            i, j = root[a[i]], root[b[j]]
            while (i != j).any():  # hang the larger root under the smaller one
                np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
                while (root != root[root]).any():
                    root = root[root]
                i, j = root[i], root[j]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return values[linked], values[root[linked]]


def _compare(radius: int) -> Callable[[pa.Table], pa.Table]:
    def compare(square: pa.Table) -> pa.Table:
        values = square["fingerprint"].to_numpy().view(np.uint64)
        x, y, chunk = square["x"][0].as_py(), square["y"][0].as_py(), square["chunk"].to_numpy()
        a, b = linked_roots(values[chunk == x], None if x == y else values[chunk == y], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})
    return compare


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (a column of different longs)
    which differ in ``radius`` bits or fewer, directly or over others. A close
    cluster gives a link per member, not one per pair."""
    masks, bits = block_masks(fingerprints.count(), radius)
    which = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.pmod(F.xxhash64(
        F.lit(i), F.col("fingerprint").bitwiseAND(m - (1 << 64) if m >> 63 else m)), F.lit(1 << bits)).alias("bucket"))
        for i, m in enumerate(masks)]))
    dealt = fingerprints.select("fingerprint", which.alias("group"))
    sizes = dealt.groupBy("group").agg(F.ceil(F.count("*") / (2 * GROUP_ROWS)).cast("int").alias("chunks"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    squares = dealt.join(sizes, "group").withColumn(
        "chunk", F.pmod(F.xxhash64("fingerprint"), "chunks").cast("int")).select("*", other.alias("other"))
    squares = squares.select("fingerprint", "chunk", F.col("group.mask").alias("mask"), F.col("group.bucket").alias(
        "bucket"), F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y"))
    return squares.groupBy("mask", "bucket", "x", "y").applyInArrow(_compare(radius), "a long, b long")


def simhash_classes(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint`` (a long) and ``component_id`` of every row: the
    smallest id among the documents it is linked to, directly or over others, itself
    included. Documents are linked if their fingerprints differ in at most ``radius``
    bits. Null, empty and blank texts have the fingerprint 0 and are linked like any
    other. Rows without an id are linked too but name no component, so one that
    only such rows form has the id null."""
    rows = saved(documents.select(F.col(doc_id).cast("long").alias("doc_id"),
                                  _fingerprints(F.col(text)).alias("fingerprint")), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    parts = connected_components(near_fingerprints(prints.select("fingerprint"), radius))
    placed = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    heads = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(heads, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_report(spark, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of every document."""
    found = simhash_classes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
