"""Remove passages that repeat across documents, exact to the byte.

A repeat is any string of ``LENGTH`` bytes or more. Every window of that length
is filed under its smallest inner hash, so equal windows meet under one key
wherever they stand, and neighbouring windows mostly share a key and travel as
one short piece of text. Three passes over the documents, dealt into blocks:

1. Each block names its keys; keys named by one document alone are dropped.
2. Blocks send the distinct pieces under the remaining keys, each with the
   smallest and largest document id that hold it. Per bucket of keys, an
   enhanced suffix array yields the maximal repeats and all their occurrences.
3. Each block learns which parts of its pieces an earlier document holds, and
   cuts them.

A block sends a piece once however many of its documents hold it, so a large
group of copies shrinks before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dendrite.llm.repeat_groups import maximal_repeats, sorted_suffixes
from dendrite.llm.texts import mix, text_slices

LENGTH = 50
#: Bytes hashed for a key. A window has LENGTH - KEY_BYTES + 1 of them.
KEY_BYTES = 20
#: Text per block; a task holds one block at a time.
BLOCK_BYTES = 8 << 20
#: Windows in one piece at most, so that lengths and offsets fit a byte.
_LONGEST = 64
#: Keys travel as 6 bytes.
_KEY_BITS = np.uint64((1 << 48) - 1)
_NAME_BITS = np.uint64((1 << 24) - 1)
_NO_ID = np.iinfo(np.int64).max
_SEEDS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_KEYS = "bucket int, block int, keys binary"
_PIECES = "bucket int, block int, keys binary, lengths binary, low binary, high binary, texts binary"
_CUTS = "block int, cuts binary"
_CUT = np.dtype([("piece", "<u8"), ("at", "u1"), ("length", "u1"), ("doc", "<i8")])


def _numbers(data: np.ndarray, at: int, count: int) -> np.ndarray:
    """Eight bytes from each of ``count`` places on, as numbers."""
    return np.ndarray(count, "<u8", data.data, at, (1,))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, first byte, length and row of each run of windows with one key."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.empty((4, 0), np.int64))
    count = len(data) - KEY_BYTES + 1
    hashes = _numbers(data, 0, count) * _SEEDS[0]
    hashes += _numbers(data, 8, count) * _SEEDS[1]
    hashes ^= hashes >> np.uint64(31)
    hashes += _numbers(data, KEY_BYTES - 8, count) * _SEEDS[2]
    hashes ^= hashes >> np.uint64(29)
    hashes *= _SEEDS[0]
    width, spread = LENGTH - KEY_BYTES + 1, 1
    while spread * 2 <= width:
        hashes = np.minimum(hashes[:-spread], hashes[spread:])
        spread *= 2
    if spread < width:
        hashes = np.minimum(hashes[:spread - width], hashes[width - spread:])
    # windows that would cross into the next row don't count
    fits = np.ones(n + 1, bool)
    fits[n] = False
    change = np.empty(n + 1, bool)
    change[0] = change[n] = True
    np.not_equal(hashes[1:], hashes[:-1], out=change[1:-1])
    for end in offsets[1:-1].tolist():
        fits[max(0, end - LENGTH + 1):end] = False
        change[max(0, min(end - LENGTH + 1, n)):min(end + 1, n)] = True
    cuts = np.flatnonzero(change)
    first, last = cuts[:-1], cuts[1:]
    keep = fits[first]
    first, last = first[keep], last[keep]
    parts = -(-(last - first) // _LONGEST)
    if len(parts) and parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, last = np.repeat(first, parts) + nth * _LONGEST, np.repeat(last, parts)
        last = np.minimum(last, first + _LONGEST)
    return mix(hashes[first]) & _KEY_BITS, first, last - first + LENGTH - 1, np.searchsorted(offsets, first, side="right") - 1


def _piece_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each piece's bytes. ``data`` must run 8 bytes past the last."""
    words = _numbers(data, 0, len(data) - 7)
    hashes = lengths.astype(np.uint64)
    for depth in range(0, int(lengths.max(initial=0)), 8):
        left = lengths - depth
        live = slice(None) if depth + 8 <= LENGTH else np.flatnonzero(left > 0)
        unused = np.clip(8 - left[live], 0, 7).astype(np.uint64) * np.uint64(8)
        hashes[live] = mix(hashes[live] * _SEEDS[1] + (words[starts[live] + depth] << unused))
    return hashes


def _names(keys: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """What a piece is called in replies: its hash, ending in its key's last bits."""
    return (hashed & ~_NAME_BITS) | (keys & _NAME_BITS)


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def _binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _bytes_of(array: pa.Array) -> np.ndarray:
    """The bytes of a binary array's values on end, with 8 zeros behind."""
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return np.concatenate([data, np.zeros(8, np.uint8)])


def _packed(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys, "<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _read_keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    found = []
    for data in column.to_pylist():
        keys = np.zeros((len(data) // 6, 8), np.uint8)
        keys[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
        found.append(keys.view("<u8").ravel())
    return found


def _read(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Flags the values found in the sorted array ``of``."""
    if not len(of):
        return np.zeros(len(values), bool)
    likely = np.zeros(1 << 20, bool)
    likely[of & np.uint64(0xFFFFF)] = True
    flags = likely[values & np.uint64(0xFFFFF)]
    some = values[flags]
    flags[flags] = of[np.minimum(np.searchsorted(of, some), len(of) - 1)] == some
    return flags


def _split(bucket_of: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Slices of an array sorted by bucket."""
    bounds = np.searchsorted(bucket_of, np.arange(buckets + 1))
    for bucket in np.flatnonzero(np.diff(bounds)).tolist():
        yield bucket, slice(bounds[bucket], bounds[bucket + 1])


def _by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and those that stand in several rows."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    same = keys[1:] == keys[:-1]
    shared = np.unique(keys[1:][same & (rows[1:] != rows[:-1])])
    return keys[np.concatenate([[True], ~same])] if len(keys) else keys, shared


def _block_keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    keys, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for part in text_slices(texts):
        key, _, _, row = _pieces(part.data, part.offsets)
        keys.append(key.astype(np.uint64))
        rows.append(row + part.first)
    return _by_key(np.concatenate(keys), np.concatenate(rows))


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    """Ids as numbers; a missing one is later than all others."""
    return column.cast(pa.int64()).fill_null(_NO_ID).to_numpy()


def _name_keys(text: str, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def name(block: pa.Table) -> pa.Table:
        keys, _ = _block_keys(block[text])
        bucket = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        keys, bucket = keys[order], bucket[order]
        sent = [(b, _packed(keys[part])) for b, part in _split(bucket, buckets)]
        return pa.table({"bucket": pa.array([b for b, _ in sent], pa.int32()),
                         "block": pa.array([block["_block"][0].as_py()] * len(sent), pa.int32()),
                         "keys": pa.array([k for _, k in sent], pa.binary())})
    return name


def _shared_keys(named: pa.Table) -> pa.Table:
    """Tell each block which of its keys other blocks hold too."""
    lists = _read_keys(named["keys"])
    keys = np.sort(np.concatenate(lists))
    shared = np.unique(keys[1:][keys[1:] == keys[:-1]])
    return pa.table({"block": named["block"].combine_chunks(),
                     "keys": pa.array([_packed(x[_member(x, shared)]) for x in lists], pa.binary())})


def _send_pieces(text: str, doc_id: str, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(block: pa.Table, shared: pa.Table) -> pa.Table:
        nothing = pa.schema([("bucket", pa.int32()), ("block", pa.int32())] + [
            (name, pa.binary()) for name in ("keys", "lengths", "low", "high", "texts")]).empty_table()
        if not len(block):
            return nothing
        _, own = _block_keys(block[text])
        wanted = np.unique(np.concatenate([own, *_read_keys(shared["keys"])]))
        ids = _ids(block[doc_id])
        found: list[tuple[np.ndarray, ...]] = []
        texts = []
        for part in text_slices(block[text]):
            key, start, length, row = _pieces(part.data, part.offsets)
            keep = _member(key.astype(np.uint64), wanted)
            key, start, length, row = key[keep], start[keep], length[keep], row[keep]
            if len(key):
                padded = np.concatenate([part.data, np.zeros(8, np.uint8)])
                found.append((key, length, _piece_hashes(padded, start, length), ids[row + part.first]))
                texts.append(_binary_array(_gather(part.data, start, length), length))
        if not found:
            return nothing
        key, length, hashed, doc = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashed, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashed[order]) != 0]))
        low, high = np.minimum.reduceat(doc[order], first), np.maximum.reduceat(doc[order], first)
        one = order[first]
        bucket = (key[one] % np.uint64(buckets)).astype(np.int32)
        by = np.argsort(bucket, kind="stable")
        one, low, high, bucket = one[by], low[by], high[by], bucket[by]
        held = pa.chunked_array(texts).take(pa.array(one)).combine_chunks()
        rows = []
        for b, part in _split(bucket, buckets):
            data = _bytes_of(held.slice(part.start, part.stop - part.start))[:-8]
            rows.append((b, _packed(key[one[part]]), length[one[part]].astype(np.uint8).tobytes(),
                         low[part].tobytes(), high[part].tobytes(), data.tobytes()))
        columns = list(zip(*rows))
        return pa.table([pa.array(columns[0], pa.int32()),
                         pa.array([block["_block"][0].as_py()] * len(rows), pa.int32()),
                         *(pa.array(c, pa.binary()) for c in columns[1:])], schema=nothing.schema)
    return send


def _merge_cuts(piece: np.ndarray, at: np.ndarray, length: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping parts of a piece that the same document holds first."""
    order = np.lexsort((at, doc, piece))
    piece, at, end, doc = piece[order], at[order], (at + length)[order], doc[order]
    fresh = np.concatenate([[True], (piece[1:] != piece[:-1]) | (doc[1:] != doc[:-1])])
    group = np.cumsum(fresh)
    reach = np.maximum.accumulate(end + group * 256) - group * 256
    fresh[1:] |= at[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    last = np.concatenate([first[1:], [len(piece)]]) - 1
    return piece[first], at[first], reach[last] - at[first], doc[first]


def _find_repeats(sent: pa.Table) -> pa.Table:
    """Maximal repeats among the pieces of a bucket. Each block gets, for its
    own pieces, the parts that a document before its last holder has."""
    keys, lengths = _read_keys(sent["keys"]), _read(sent["lengths"], np.uint8)
    sizes = [len(x) for x in keys]
    key, length = np.concatenate(keys), np.concatenate(lengths).astype(np.int64)
    low = np.concatenate(_read(sent["low"], np.int64))
    high = np.concatenate(_read(sent["high"], np.int64))
    data = np.frombuffer(b"".join(sent["texts"].to_pylist()) + bytes(8), np.uint8)
    start = np.cumsum(length) - length
    hashed = _piece_hashes(data, start, length)
    _, one, same = np.unique(hashed, return_index=True, return_inverse=True)
    order = np.argsort(same, kind="stable")
    bounds = np.flatnonzero(np.concatenate([[True], np.diff(same[order]) != 0]))
    first_doc, last_doc = np.minimum.reduceat(low[order], bounds), np.maximum.reduceat(high[order], bounds)
    # a piece held by several documents repeats as a whole
    whole = np.flatnonzero(first_doc < last_doc)
    cuts = [(whole, np.zeros(len(whole), np.int64), length[one[whole]], first_doc[whole])]
    # different pieces under one key may share windows
    of_key = np.argsort(key[one], kind="stable")
    equal = np.diff(key[one][of_key].view(np.int64)) == 0
    several = np.zeros(len(one), bool)
    several[of_key[1:][equal]] = several[of_key[:-1][equal]] = True
    mixed = np.flatnonzero(several)
    if len(mixed):
        windows = length[one[mixed]] - LENGTH + 1
        piece = np.repeat(mixed, windows)
        at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = start[one[piece]] + at
        suffix, common = sorted_suffixes(data, starts, start[one[piece]] + length[one[piece]])
        before = np.where(at > 0, data[starts - 1].astype(np.int64), -1)
        repeats = maximal_repeats(common, before[suffix], LENGTH)
        if len(repeats.length):
            pairs = np.stack([repeats.low, repeats.high], 1).ravel()
            docs = np.append(first_doc[piece[suffix]], _NO_ID)
            earliest = np.minimum.reduceat(docs, pairs)[::2]
            count = repeats.high - repeats.low
            member = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - repeats.low, count)
            where, holder = suffix[member], np.repeat(earliest, count)
            keep = holder < last_doc[piece[where]]
            cuts.append((piece[where][keep], at[where][keep],
                         np.repeat(repeats.length, count)[keep], holder[keep]))
    piece, at, size, doc = _merge_cuts(*(np.concatenate(x) for x in zip(*cuts))) if sum(
        len(c[0]) for c in cuts) else (np.empty(0, np.int64),) * 4
    parts = np.searchsorted(piece, np.arange(len(one) + 1))
    block_rows, begin = [], 0
    for block, n in zip(sent["block"].to_pylist(), sizes):
        mine = same[begin:begin + n]
        count = parts[mine + 1] - parts[mine]
        cut = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - parts[mine], count)
        source = np.repeat(np.arange(begin, begin + n), count)
        keep = doc[cut] < high[source]
        cut, source, begin = cut[keep], source[keep], begin + n
        if len(cut):
            packed = np.empty(len(cut), _CUT)
            packed["at"], packed["length"], packed["doc"] = at[cut], size[cut], doc[cut]
            packed["piece"] = _names(key[source], hashed[source])
            block_rows.append((block, packed.tobytes()))
    return pa.table({"block": pa.array([b for b, _ in block_rows], pa.int32()),
                     "cuts": pa.array([c for _, c in block_rows], pa.binary())})


def _cut_texts(text: str, doc_id: str, columns: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(block: pa.Table, told: pa.Table) -> pa.Table:
        cuts = np.concatenate([np.empty(0, _CUT), *_read(told["cuts"], _CUT)])
        cuts = cuts[np.argsort(cuts["piece"], kind="stable")]
        names = np.ascontiguousarray(cuts["piece"])
        wanted = np.unique(names & _NAME_BITS)
        ids = _ids(block[doc_id])
        kept, removed, bounds, begins, ends = [], [], [np.zeros(1, np.int64)], [], []
        for part in text_slices(block[text]):
            change = np.zeros(len(part.data) + 1, np.int32)
            if len(wanted):
                key, start, length, row = _pieces(part.data, part.offsets)
                keep = _member(key.astype(np.uint64) & _NAME_BITS, wanted)
                key, start, length, row = key[keep], start[keep], length[keep], row[keep]
                padded = np.concatenate([part.data, np.zeros(8, np.uint8)])
                piece = _names(key.astype(np.uint64), _piece_hashes(padded, start, length))
                first = np.searchsorted(names, piece)
                count = np.searchsorted(names, piece, side="right") - first
                which = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
                source = np.repeat(np.arange(len(piece)), count)
                later = ids[row[source] + part.first] > cuts["doc"][which]
                which, begin = cuts[which[later]], start[source[later]]
                begin = begin + which["at"]
                np.add.at(change, begin, 1)
                np.add.at(change, begin + which["length"], -1)
            gone = np.cumsum(change[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])[part.offsets]
            removed.append(np.diff(total))
            edge = np.ones(len(gone) + 1, bool)
            edge[1:-1] = gone[1:] != gone[:-1]
            edge[part.offsets] = True
            edges = np.flatnonzero(edge)
            spans = gone[edges[:-1]] if len(gone) else np.zeros(0, bool)
            opened, closed = edges[:-1][spans], edges[1:][spans]
            at = part.offsets[np.searchsorted(part.offsets, opened, side="right") - 1]
            begins.append(opened - at)
            ends.append(closed - at)
            bounds.append(np.searchsorted(opened, part.offsets[1:]) + bounds[-1][-1])
            kept.append(_binary_array(part.data[~gone], np.diff(part.offsets) - removed[-1]))
        join = lambda arrays: np.concatenate([*arrays, np.empty(0, np.int64)]).astype(np.int64)
        spans = pa.StructArray.from_arrays([pa.array(join(begins)), pa.array(join(ends))], ["start", "end"])
        result = pa.StructArray.from_arrays(
            [pa.array(join(removed)), pa.ListArray.from_arrays(pa.array(join(bounds), pa.int32()), spans),
             pa.chunked_array(kept, pa.large_binary()).combine_chunks().cast(pa.binary())],
            ["n_removed", "spans", "kept"])
        return block.select(columns).append_column("_repeats", result)
    return cut


def remove_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   block_bytes: int = BLOCK_BYTES, into: str = "repeats") -> DataFrame:
    """Add a struct column with each text's bytes less those an earlier document has.

    A byte goes if any ``LENGTH``-byte string over it also starts in a document
    with a smaller id; strings are judged on the texts as given. The struct has
    ``n_removed``, ``spans`` (maximal removed byte ranges) and ``kept`` (the
    remaining bytes, which may end inside a character).

    Null and empty texts keep nothing and lose nothing. Rows that share an id
    never cut each other. A row without an id counts as later than all rows
    with one. All rows and columns stay; a column named ``into`` is replaced.
    """
    documents = documents.drop(into)
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(size // block_bytes) + 2 * documents.sparkSession.sparkContext.defaultParallelism
    # hashing the text too spreads rows that share an id; all three passes read
    # the same rows, so Spark deals them into blocks once
    dealt = documents.withColumn("_block", F.pmod(F.xxhash64(doc_id, text), F.lit(blocks)).cast("int"))
    by_block = dealt.groupBy("_block")
    named = by_block.applyInArrow(_name_keys(text, blocks), _KEYS)
    shared = named.groupBy("bucket").applyInArrow(_shared_keys, "block int, keys binary")
    sent = by_block.cogroup(shared.groupBy("block")).applyInArrow(_send_pieces(text, doc_id, blocks), _PIECES)
    told = sent.groupBy("bucket").applyInArrow(_find_repeats, _CUTS)
    result = StructType.fromDDL(
        "_repeats struct<n_removed: long, spans: array<struct<start: long, end: long>>, kept: binary>")
    out = StructType(documents.schema.fields + result.fields)
    cut = by_block.cogroup(told.groupBy("block")).applyInArrow(_cut_texts(text, doc_id, documents.columns), out)
    return cut.withColumnRenamed("_repeats", into)


#: Whole characters of more than one byte, with each byte written as a character.
_CHARACTER = (r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|"
              r"\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|"
              r"\xF4[\x80-\x8F][\x80-\xBF]{2}")


def readable(data: Column) -> Column:
    """Bytes as text, without bytes that don't belong to a whole character. Done by
    built-in functions: a Python step after the cut would double its processes."""
    whole = F.regexp_replace(F.decode(data, "ISO-8859-1"), f"({_CHARACTER})|[\\x80-\\xFF]", "$1")
    return F.when(F.is_valid_utf8(data.cast("string")), data.cast("string")).otherwise(
        F.encode(whole, "ISO-8859-1").cast("string"))


def without_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents with repeated passages cut from their texts. A character
    that lost some of its bytes goes too, and so does a document of which no
    character is left; texts that lose nothing stay as they are."""
    found = remove_repeats(documents, text, doc_id, into="_found")
    cut = F.col("_found.n_removed") > 0
    left = F.when(cut, readable(F.col("_found.kept"))).otherwise(F.col(text))
    return found.withColumn(text, left).where(~cut | (F.length(text) > 0)).select(*documents.columns)


def repeat_report(spark, folder: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are cut."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = F.col("repeats")
    return remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        found.n_removed.alias("n_removed"), F.size(found.spans).cast("long").alias("n_spans"),
        F.sha2(found.kept, 256).alias("kept_sha256"))
