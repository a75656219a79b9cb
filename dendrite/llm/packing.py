"""Pack tokenized documents into training sequences of a fixed size.

Only the histogram of lengths, at most one number per possible length, reaches
the driver. The plan made from it says where the first, second, ... piece of
each length goes; pieces are counted off per task and length to find their rank.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dendrite.llm.packing_plan import plan
from dendrite.llm.texts import text_slices, tidy
from dendrite.llm.word_tokens import forget_when_idle, word_tokenizer
from dendrite.session import saved

SEQUENCE_TOKENS = 4096
#: Closes every document.
END_ID = 1
_PIECE = ("array<struct<piece: int, start: long, length: long, ids_crc32: long, ids: binary, "
          "task: string, nth: long>>")


def tokenize_pieces(documents: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """A row per piece of at most ``size`` tokens, in place of ``text``.

    ``ids`` holds little-endian unsigned 32-bit ids (null without ``with_ids``).
    ``task`` and ``nth`` number the pieces of one length that a task made; they
    are only meaningful once the rows are written down. A null or empty text is
    the closing id alone.
    """
    @F.arrow_udf(_PIECE)
    @tidy
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, task = word_tokenizer(tokenizer), uuid.uuid4().hex
        made = np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch):  # a result each, so none is large
                rows: list[list[dict]] = []
                for ids in words.encode(part):
                    ids, pieces = np.append(ids, end_id).astype("<u4"), []
                    for piece, start in enumerate(range(0, len(ids), size)):
                        data = ids[start:start + size].tobytes()
                        length = len(data) // 4
                        pieces.append({"piece": piece, "start": start, "length": length,
                                       "ids_crc32": zlib.crc32(data), "ids": data if with_ids else None,
                                       "task": task, "nth": int(made[length])})
                        made[length] += 1
                    rows.append(pieces)
                yield pa.array(rows, _ARROW_PIECES)
        forget_when_idle()

    kept = [F.col(c) for c in documents.columns if c != text]
    return documents.select(*kept, F.explode(cut(F.col(text))).alias("_piece")).select(*kept, "_piece.*")


_ARROW_PIECES = pa.list_(pa.struct([
    ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("ids", pa.binary()), ("task", pa.string()), ("nth", pa.int64())]))


def pack_documents(documents: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """Place every piece of every document in a sequence.

    Columns of the documents other than ``text`` stay (those named like a result
    are replaced), and each piece adds ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``ids``, ``sequence_id`` and ``offset``. Sequences have no
    gaps; equal rows are packed once each. An empty table gives no rows.
    """
    names = {"piece", "start", "length", "ids_crc32", "ids", "task", "nth", "sequence_id", "offset", "_piece"}
    documents = documents.drop(*(names - {text}))
    pieces = saved(tokenize_pieces(documents, tokenizer, text, size, with_ids=with_ids), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    slots = plan(histogram, size)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    shared = documents.sparkSession.sparkContext.broadcast(slots)

    @F.arrow_udf("sequence_id long, slot int")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows, each = shared.value, 1 << 48
        length, rank = length.to_numpy(), rank.to_numpy()
        slot = np.searchsorted(rows[:, 0] * each + rows[:, 1], length * each + rank, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(rows[slot, 3] + rank - rows[slot, 1]), pa.array(slot, pa.int32())], ["sequence_id", "slot"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranks = counts.select("task", "length", before.alias("before"))
    placed = pieces.join(ranks, ["task", "length"]).withColumn("_at", place("length", F.col("before") + F.col("nth")))
    in_sequence = Window.partitionBy("sequence_id").orderBy("_slot")
    return placed.withColumns({"sequence_id": F.col("_at.sequence_id"), "_slot": F.col("_at.slot")}).withColumn(
        "offset", F.sum("length").over(in_sequence) - F.col("length")).drop("task", "nth", "before", "_at", "_slot")


def packing_report(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_documents(documents, tokenizer, with_ids=False).drop("ids")
