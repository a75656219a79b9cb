"""Documents whose sets of word shingles have a high Jaccard similarity.

Documents with equal shingle sets form a class, so copies cost one row each.
Classes that share a MinHash band are drawn together into groups; inside a
group, pairs are compared a few MinHash values at a time and dropped once the
posterior probability of reaching the threshold is negligible. What remains is
verified on the full shingle sets. A large group is dealt into squares of
chunks, so no task holds more than two chunks, and only counts and a spanning
star per connected part leave a task, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrite.llm.components import connected_components
from dendrite.llm.texts import byte_table, text_slices, tidy, windows_of, words_of
from dendrite.session import saved

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: A band of 4 values is shared by 41 % of pairs at the threshold, so one such
#: pair in 300,000 shares none of the 24 bands.
BANDS, BAND_ROWS = 24, 4
#: Values compared between two prunings, and the posterior below which a pair goes.
STEP = 16
TOLERANCE = 1e-6
#: Shingles and documents in a chunk, at most one document more.
CHUNK_SHINGLES = 1 << 18
CHUNK_ROWS = 256

_SIZE = BANDS * BAND_ROWS
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = byte_table(bytes(set(range(256)) - set(range(0x30)) - set(range(0x3A, 0x61)) - set(range(0x7B, 0x80))))
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, _SIZE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _SIZE, dtype=np.uint32)


def _shingles(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    for part in text_slices(texts):
        hashes, bounds = windows_of(words_of(_LOWER[part.data], part.offsets, _IN_WORD), SHINGLE_WORDS)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(hashes[first:last])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values under fixed permutations of 32-bit numbers."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SIZE, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(values), 1024):
        part = values[first:first + 1024, None] * _FACTORS
        part ^= part >> np.uint32(15)
        part *= _SHIFTS | np.uint32(1)
        np.minimum(least, part.min(axis=0), out=least)
    return least


@tidy
def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Class of each text (two hashes of its shingle set), its shingle count and
    the keys of its bands; null for a text without words."""
    for texts in batches:
        classes, counts, bands = [], [], []
        for shingles in _shingles(texts):
            n = len(shingles)
            counts.append(n)
            if n:
                total = np.bitwise_xor.reduce(shingles * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(n)
                classes.append(f"{int(shingles.sum(dtype=np.uint64)):016x}{int(total):016x}")
                key = _signature(shingles).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                mixed = np.arange(BANDS, dtype=np.uint64)
                for column in key.T:
                    mixed = (mixed ^ column) * np.uint64(0xD6E8FEB86659FD93)
                    mixed ^= mixed >> np.uint64(32)
                bands.append(mixed.view(np.int64))
            else:
                classes.append(None)
                bands.append(None)
        yield pa.StructArray.from_arrays(
            [pa.array(classes, pa.string()), pa.array(counts, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["class", "n_shingles", "bands"])


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For n = 0 to all compared values: the fewest matches at which a pair may
    still reach the threshold, if similarities are uniform beforehand. The
    posterior is then a Beta distribution, summed here on a fine grid."""
    grid = (np.arange(20000) + 0.5) / 20000
    fewest = np.zeros(_SIZE + 1, np.int64)
    for n in range(1, _SIZE + 1):
        for m in range(fewest[n - 1], n + 1):
            scale = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1)
            density = np.exp(scale + m * np.log(grid) + (n - m) * np.log1p(-grid))
            if density[grid >= threshold].sum() / 20000 >= tolerance:
                fewest[n] = m
                break
    return fewest


def _links(rows: list[np.ndarray], signatures: np.ndarray, first: np.ndarray, second: np.ndarray,
           threshold: float, fewest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one of ``first``, one of ``second``) that reach the threshold."""
    a, b = np.repeat(first, len(second)), np.tile(second, len(first))
    keep = (a < b) if first is second else np.ones(len(a), bool)
    sizes = np.array([len(x) for x in rows])
    # sets of too different sizes can't reach the threshold
    keep &= np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(sizes[a], sizes[b])
    a, b = a[keep], b[keep]
    matches = np.zeros(len(a), np.int64)
    for done in range(0, _SIZE, STEP):
        matches += (signatures[a, done:done + STEP] == signatures[b, done:done + STEP]).sum(axis=1)
        keep = matches >= fewest[done + STEP]
        a, b, matches = a[keep], b[keep], matches[keep]
    if not len(a):
        return a, b
    # exact sizes of the intersections, all partners of a document together
    values, numbers = np.unique(np.concatenate([rows[i] for i in second]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes[second])])
    place = np.zeros(len(rows), np.int64)
    place[second] = np.arange(len(second))
    shared = np.empty(len(a), np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(a)) + 1, [len(a)]])
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        mine = rows[a[low]]
        at = np.minimum(np.searchsorted(values, mine), len(values) - 1)
        flags = np.zeros(len(values), np.int32)
        flags[at[values[at] == mine]] = 1
        partner = place[b[low:high]]
        if high - low > 8:
            shared[low:high] = np.add.reduceat(flags[numbers], bounds[:-1])[partner]
        else:
            shared[low:high] = [flags[numbers[bounds[p]:bounds[p + 1]]].sum() for p in partner]
    keep = shared >= threshold * (sizes[a] + sizes[b] - shared) - 1e-9
    return a[keep], b[keep]


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    fewest = least_matches(threshold, TOLERANCE)

    def compare(square: pa.Table) -> pa.Table:
        """Links of a square of chunks: a count per document, and the smallest
        document each is connected to here."""
        ids, chunk = square["id"].to_numpy(), square["chunk"].to_numpy()
        group = square["component"].to_numpy()
        rows = list(_shingles(square["text"]))
        signatures = np.array([_signature(x) for x in rows])
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        by_group = np.argsort(group, kind="stable")
        for members in np.split(by_group, np.flatnonzero(np.diff(group[by_group])) + 1):
            members = np.sort(members)
            sides = [members[chunk[members] == c] for c in np.unique(chunk[members])]
            x, y = square["x"][int(members[0])].as_py(), square["y"][int(members[0])].as_py()
            if x != y and len(sides) < 2:
                continue
            a, b = _links(rows, signatures, sides[0], sides[-1] if x != y else sides[0], threshold, fewest)
            np.add.at(count, a, 1)
            np.add.at(count, b, 1)
            while True:  # spread the smallest row over linked ones
                before = root.copy()
                np.minimum.at(root, a, root[b])
                np.minimum.at(root, b, root[a])
                root = root[root]
                if (root == before).all():
                    break
        linked = count > 0
        return pa.table({"id": ids[linked], "links": count[linked], "root": ids[root[linked]]})
    return compare


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Documents are linked if the sets of their 5-word shingles (letters A-Z in
    lower case; all words of a shorter text) have a Jaccard similarity of
    ``threshold`` or more. ``class_id`` is the smallest id among the documents a
    document is connected to by links or equality of sets, itself included;
    ``n_links`` counts the different shingle sets it is linked to. ``kept`` is
    true for one row of each class.

    A text that is null or has no word is alone, whatever its id. Ids may
    repeat: rows with one id but different texts are told apart by ``key``, a
    hash of id and text, and equal rows are returned once each with ``kept``
    true for all of them. Rows without an id keep it null.
    """
    sketch = F.arrow_udf(_sketch, "class string, n_shingles long, bands array<long>")
    ids = F.col(doc_id).cast("long")
    rows = saved(documents.select(ids.alias("doc_id"), F.xxhash64(ids, text).alias("key"), sketch(text).alias("s"))
                 .select("doc_id", "key", "s.*"), "sketches")
    # a class is named by its first document's key
    order = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "key")
    classes = rows.where("class is not null").groupBy("class").agg(
        F.min(order).alias("first"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    classes = saved(classes.select("class", F.col("first.key").alias("id"), F.col("first.doc_id").alias("doc_id"),
                                   "bands", "n_shingles"), "classes")
    keys = classes.select("id", F.explode("bands").alias("band"))
    met = keys.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    candidates = connected_components(keys.join(met, "band").select(F.col("id").alias("a"), F.col("low").alias("b")))
    members = candidates.join(classes.select(F.col("id").alias("node"), "doc_id", "n_shingles"), "node")
    links = _verified_links(documents, members, text, ids, threshold)
    parts = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    first = F.struct("doc_id", F.col("id").alias("key")).alias("first")
    classes = classes.select("class", "id", first).join(
        parts.withColumnRenamed("node", "id"), "id", "left").join(totals, "id", "left")
    classes = classes.withColumn("component", F.coalesce("component", "id"))
    heads = classes.groupBy("component").agg(F.min("first").alias("head"))
    classes = classes.join(heads, "component").select("class", "head", "links")
    real = F.when(F.col("head.doc_id") != F.lit((1 << 63) - 1), F.col("head.doc_id"))
    return rows.join(classes, "class", "left").select(
        "doc_id", "key", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(real).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("key") == F.col("head.key"), F.lit(True)).alias("kept"))


def keep_one_of_each(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: of each class its first document
    stays, and of rows equal in id and text any one. Texts without words stay."""
    ids = F.col(doc_id).cast("long")
    same = [F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNull().alias("no_id"), "key"]
    kept = near_duplicates(documents, text, doc_id).where("kept").select(F.col("doc_id").alias("id"), "key").select(*same)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            ids.alias("id"), F.xxhash64(ids, text).alias("key")).select("row", *same)
    # both steps go by one key, so the texts are shuffled once
    names = ["id", "no_id", "key"]
    return rows.join(kept.distinct(), names).dropDuplicates(names).select("row.*")


def _verified_links(documents: DataFrame, members: DataFrame, text: str, ids, threshold: float) -> DataFrame:
    """Compare the members of each candidate group, in squares of chunks."""
    groups = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    chunks = F.greatest(F.ceil(F.col("n") / CHUNK_ROWS), F.ceil(F.col("total") / CHUNK_SHINGLES)).cast("int")
    groups = groups.select("component", chunks.alias("chunks"), "total")
    shares = int((groups.agg(F.sum("total")).first()[0] or 0) // CHUNK_SHINGLES) + 1
    dealt = members.join(groups, "component").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    texts = documents.select(F.xxhash64(ids, text).alias("node"), F.col(text).alias("text"))
    # only the first document of a class travels, once however often its row repeats
    texts = texts.join(dealt.select("node", "component", "chunk", "chunks"), "node").dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    squares = texts.select("*", other.alias("other")).select(
        F.col("node").alias("id"), "component", "text", "chunk",
        F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y"),
        # small groups share a task, a square of a large one has its own
        F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("component"), F.lit(shares)))
        .otherwise(F.col("component")).alias("share"), (F.col("chunks") == 1).alias("small"))
    return saved(squares.groupBy("small", "share", "x", "y").applyInArrow(
        _compare(threshold), "id long, links long, root long"), "links")


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "class_id", "n_links")
