"""Turn chat conversations into token sequences with a loss mask, reversibly.

A turn is written ``[INST]role[/INST]text</s>``. In a sequence the three markers
are reserved ids that no text can produce; role and text are encoded on their
own and spliced between them. In the written form a marker that stands in a
text gets a backslash after its first character, so it can't be taken for one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "[INST]", "[/INST]", "</s>"
_ESCAPE = r"(\[(?=\\*/?INST\])|<(?=\\*/s>))"
_UNESCAPE = r"(\[(?=\\+/?INST\])|<(?=\\+/s>))\\"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add a backslash to every marker, escaped or not, in a text."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\")


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are text
    return tokenizer


def format_turns(conversations: DataFrame, tokenizer: str, role: str = "role", text: str = "text",
                 learned: str = LEARNED_ROLE) -> DataFrame:
    """Add ``formatted`` (the written turn), ``ids`` (little-endian unsigned
    32-bit) and ``loss_mask`` (a byte per id, 1 where a model should learn: the
    texts of the ``learned`` role) to every turn.

    A conversation is its turns' ids on end. ``tokenizer`` is a byte-level one;
    the markers take the three ids after its last. Null roles and texts are
    empty. All rows stay, columns of these names are replaced.
    """
    @F.arrow_udf("ids binary, loss_mask binary")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = _tokenizer(tokenizer)
        first = model.get_vocab_size()
        for roles, texts in batches:
            names = roles.to_pylist()
            known = {name: model.encode(name, add_special_tokens=False).ids for name in set(names)}
            said = [x.ids for x in model.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            turns = [np.array([first, *known[n], first + 1, *ids, first + 2], "<u4") for n, ids in zip(names, said)]
            # +1 behind a learned text's opening marker, -1 at its end: the sum is the mask
            bounds = np.cumsum([0, *map(len, turns)])
            change = np.zeros(bounds[-1] + 1, np.int32)
            learn = np.array([n == learned for n in names], bool)
            ends = bounds[1:][learn] - 1
            change[ends - np.array([len(x) for x in said], np.int64)[learn]] += 1
            np.add.at(change, ends, -1)
            mask = np.cumsum(change).astype(np.uint8)
            yield pa.StructArray.from_arrays(
                [pa.array([x.tobytes() for x in turns], pa.binary()),
                 pa.array([mask[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["ids", "loss_mask"])

    name, said = (escape(F.coalesce(F.col(c), F.lit(""))) for c in (role, text))
    coded = conversations.withColumns({
        "formatted": F.concat(F.lit(ROLE), name, F.lit(TEXT), said, F.lit(END)), "_coded": encode(name, said)})
    return coded.withColumns({"ids": F.col("_coded.ids"), "loss_mask": F.col("_coded.loss_mask")}).drop("_coded")


def read_conversations(formatted: DataFrame, tokenizer: str, conversation: str = "conv_id",
                       turn: str = "turn") -> DataFrame:
    """Read conversations back from their token ids and digest them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` (text under the mask)
    and ``formatted_chars``. Turns stream through a task in order, so a long
    conversation needs no more memory than a short one. Turns of equal number
    are ordered by what they say; conversations without an id are one.
    """
    import re

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(tokenizer)
        first = model.get_vocab_size()
        plain = lambda texts: [re.sub(_UNESCAPE, r"\1", x) for x in model.decode_batch(texts, skip_special_tokens=False)]
        state, done = None, []
        close = lambda s: done.append((s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]))
        for batch in batches:
            ids = [np.frombuffer(x, "<u4") for x in batch["ids"].to_pylist()]
            masks = [np.frombuffer(x, np.uint8).astype(bool) for x in batch["loss_mask"].to_pylist()]
            seams = [int(np.flatnonzero(x == first + 1)[0]) for x in ids]
            roles = plain([x[1:s].tolist() for x, s in zip(ids, seams)])
            texts = plain([x[s + 1:-1].tolist() for x, s in zip(ids, seams)])
            learned = plain([x[m].tolist() for x, m in zip(ids, masks)])
            for key, role, text, lesson, chars in zip(batch["conv"].to_pylist(), roles, texts, learned,
                                                      batch["chars"].to_pylist()):
                if state is None or state[0] != key:
                    if state is not None:
                        close(state)
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(lesson)
                state[4].update(lesson.encode())
                state[5] += chars
            yield pa.RecordBatch.from_pylist([dict(zip(_DIGEST.names, row)) for row in done], _DIGEST)
            done.clear()
        if state is not None:
            close(state)
            yield pa.RecordBatch.from_pylist([dict(zip(_DIGEST.names, row)) for row in done], _DIGEST)

    rows = formatted.select(F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"), "ids",
                            "loss_mask", F.length("formatted").alias("chars"), "formatted")
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "formatted").drop("formatted")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
