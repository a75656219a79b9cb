"""Find and cut benchmark passages in training documents.

Each shard of documents (a few megabytes of text in a task) gets its own FM-index, in
which all benchmark windows are searched together; nothing is shuffled. Words
that no benchmark item holds can't be part of a match, so the index keeps only
runs of benchmark words that are long enough for a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dendrite.llm.phrase_index import PhraseIndex
from dendrite.llm.texts import byte_table, shards, text_slices, tidy, words_of
from dendrite.session import saved

WINDOW = 10
#: Benchmark text broadcast at once; more text makes more passes over a shard.
BLOCK_BYTES = 16 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Word characters are digits, a-z and everything beyond ASCII.
_IN_WORD = byte_table(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
_RESULT = ("n_words long, n_hit long, spans array<struct<start: long, end: long>>, "
           "item_ids array<string>")


class Phrases(NamedTuple):
    """Windows of a block of benchmark items as word numbers from 1: a matrix
    per window length, and the items that hold each window."""

    vocabulary: np.ndarray
    by_length: list[tuple[np.ndarray, list[list[str]]]]
    shortest: int


def _phrases(items: list[tuple[str, str]], size: int) -> Phrases:
    hashes = []
    for part in text_slices(pa.array([text for _, text in items], pa.string())):
        words = words_of(_LOWER[part.data], part.offsets, _IN_WORD)
        hashes += [words.hashes[a:b] for a, b in zip(words.rows, words.rows[1:])]
    vocabulary = np.unique(np.concatenate([*hashes, np.empty(0, np.uint64)]))
    holders: dict[tuple[int, ...], set[str]] = {}
    for (item, _), row in zip(items, hashes):
        numbers = (np.searchsorted(vocabulary, row) + 1).tolist()
        for first in range(max(1, len(numbers) - size + 1) if numbers else 0):
            holders.setdefault(tuple(numbers[first:first + size]), set()).add(item)
    by_length = []
    for length in sorted({len(window) for window in holders}):
        windows = [window for window in holders if len(window) == length]
        by_length.append((np.array(windows, np.int64), [sorted(holders[w]) for w in windows]))
    return Phrases(vocabulary, by_length, min((len(w) for w in holders), default=0))


def _search_batch(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None) -> pa.Array:
    found, row = [], 0
    for shard in shards(texts):
        found.append(_search(shard, phrases, None if earlier is None else earlier.slice(row, len(shard))))
        row += len(shard)
    return pa.concat_arrays(found) if found else _search(texts, phrases, earlier)


def _search(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None) -> pa.Array:
    """Contamination of each text; ``earlier`` holds the findings of former blocks."""
    vocabulary = phrases.vocabulary
    likely = np.zeros(1 << 16, bool)
    likely[vocabulary & np.uint64(0xFFFF)] = True
    symbols, origins, starts, ends, bounds, total = [], [], [], [], [np.zeros(1, np.int64)], 0
    for part in text_slices(texts):
        words = words_of(_LOWER[part.data], part.offsets, _IN_WORD)
        n = len(words.hashes)
        number = np.zeros(n, np.int64)
        maybe = np.flatnonzero(likely[words.hashes & np.uint64(0xFFFF)])
        if len(maybe):
            place = np.minimum(np.searchsorted(vocabulary, words.hashes[maybe]), len(vocabulary) - 1)
            number[maybe] = np.where(vocabulary[place] == words.hashes[maybe], place + 1, 0)
        # runs of known words inside a row, at least as long as the shortest window
        cut = np.ones(n + 1, bool)
        cut[1:-1] = (number[1:] == 0) != (number[:-1] == 0)
        cut[words.rows] = True
        edges = np.flatnonzero(cut)
        first, last = edges[:-1], edges[1:]
        keep = (number[first] > 0) & (last - first >= phrases.shortest) if n else np.zeros(0, bool)
        for a, b in zip(first[keep].tolist(), last[keep].tolist()):
            symbols += [number[a:b], np.zeros(1, np.int64)]
            origins += [np.arange(total + a, total + b), np.zeros(1, np.int64)]
        shift = np.repeat(part.offsets[:-1], np.diff(words.rows))
        starts.append(words.starts - shift)
        ends.append(words.ends - shift)
        bounds.append(words.rows[1:] + total)
        total += n
    row_bounds = np.concatenate(bounds)
    starts = np.concatenate([*starts, np.empty(0, np.int64)])
    ends = np.concatenate([*ends, np.empty(0, np.int64)])
    row_of = lambda word: np.searchsorted(row_bounds, word, side="right") - 1
    change = np.zeros(total + 1, np.int64)
    found: dict[int, set[str]] = {}
    if symbols:
        index, origin = PhraseIndex(np.concatenate(symbols)), np.concatenate(origins)
        for windows, items in phrases.by_length:
            phrase, position = index.locate(*index.search(windows))
            word = origin[position]
            np.add.at(change, word, 1)
            np.add.at(change, word + windows.shape[1], -1)
            pairs = np.unique(row_of(word) * len(windows) + phrase)
            for row, which in zip((pairs // len(windows)).tolist(), (pairs % len(windows)).tolist()):
                found.setdefault(row, set()).update(items[which])
    hit = np.cumsum(change)[:-1] > 0
    if earlier is not None:
        for row, old in enumerate(earlier.to_pylist()):
            a, b = row_bounds[row], row_bounds[row + 1]
            for span in old["spans"]:
                hit[a:b] |= (starts[a:b] >= span["start"]) & (ends[a:b] <= span["end"])
            if old["item_ids"]:
                found.setdefault(row, set()).update(old["item_ids"])
    # neighbouring hit words of a row form one span
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    opens, closes = edge == 1, edge == -1
    inner = row_bounds[1:-1][(row_bounds[1:-1] > 0) & (row_bounds[1:-1] < total)]
    split = inner[hit[inner - 1] & hit[inner]]
    opens[split] = closes[split] = True
    opened, closed = np.flatnonzero(opens), np.flatnonzero(closes)
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[opened], pa.int64()), pa.array(ends[closed - 1], pa.int64())], ["start", "end"])
    hits = np.concatenate([[0], np.cumsum(hit)])[row_bounds]
    rows = len(texts)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(row_bounds), pa.int64()), pa.array(np.diff(hits), pa.int64()),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(opened, row_bounds), pa.int32()), spans),
         pa.array([sorted(found.get(row, ())) for row in range(rows)], pa.list_(pa.string()))],
        ["n_words", "n_hit", "spans", "item_ids"])


def mark_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES, into: str = "contamination") -> DataFrame:
    """Add a struct column telling which words of each text stand in a benchmark.

    A match is ``window`` consecutive words of an item, letters A-Z in lower
    case; an item with fewer words matches as a whole. The struct holds
    ``n_words``, ``n_hit`` (words inside a match), ``spans`` (merged UTF-8 byte
    ranges of hit words) and ``item_ids`` (sorted strings).

    Null and empty texts have no words. Items with no words match nothing, an
    item without an id counts as ``''``, items that share an id count once, and
    an empty benchmark marks nothing. All rows and columns stay; a column named
    ``into`` is replaced. The benchmark is read in blocks of about
    ``block_bytes``, each broadcast and searched in turn; between two blocks the
    result is written to the shared folder, so no task holds more than one block.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    context, found = documents.sparkSession.sparkContext, None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = context.broadcast(_phrases([(r["id"], r["text"]) for r in rows], window))
        if found is None:
            @F.arrow_udf(_RESULT)
            @tidy
            def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
                for batch in texts:
                    yield _search_batch(batch, shared.value, None)
            found = search(F.col(text))
        else:
            documents = saved(documents.withColumn(into, found), "searched")
            found = _next_block(shared)(F.col(text), F.col(into))
    return documents.withColumn(into, found)


def _next_block(shared):
    @F.arrow_udf(_RESULT)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            yield _search_batch(texts, shared.value, earlier)
    return search


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given byte ranges, which are sorted and apart."""
    data = text.cast("binary")

    def upto(kept: Column, end: Column) -> Column:
        return F.concat(kept["data"], F.substring(data, kept["at"] + 1, end - kept["at"]))

    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("data"))
    kept = F.aggregate(spans, start, lambda kept, cut: F.struct(
        cut["end"].cast("int").alias("at"), upto(kept, cut["start"].cast("int")).alias("data")),
        lambda kept: upto(kept, F.octet_length(data)))
    return F.when(F.size(spans) > 0, kept.cast("string")).otherwise(text)


def contamination_report(spark, folder: str) -> DataFrame:
    """Contamination of every document: words, hit words, and the items found."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = F.col("contamination")
    return marked.select(
        "doc_id", found.n_words.alias("n_words"), found.n_hit.alias("n_hit"),
        F.size(found.item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(found.item_ids, ","), 256).alias("items_sha256"),
        (found.n_hit > 0).alias("contaminated"), found.spans.alias("spans"))
