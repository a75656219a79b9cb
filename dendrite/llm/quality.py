"""Quality scores: kernel ridge regression on document statistics, calibrated.

Random Fourier features turn a Gaussian kernel over a few statistics of a text
into a linear model. Its normal equations are sums over rows, so every labelled
document takes part and only sums leave the tasks. An isotonic fit then turns
raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrite.llm.folds import in_fold
from dendrite.llm.texts import byte_table, text_slices, tidy, words_of
from dendrite.session import saved

FEATURES = 256
RIDGE = 0.1
#: Raw scores are counted in this many steps from LOWEST to HIGHEST.
BINS, LOWEST, HIGHEST = 2000, -0.5, 1.5
KEEP_AT = 0.7

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",", b"!?", b"|", b"#*$%&<>",
            b"\"'()-:;/", b"@[]{}\\^_`~+="]
_CLASS_OF = np.zeros(256, np.int64)
for _i, _characters in enumerate(_CLASSES):
    _CLASS_OF[np.frombuffer(_characters, np.uint8)] = _i + 1
_CLASS_OF[128:] = len(_CLASSES) + 1
_KINDS = len(_CLASSES) + 2
_IN_WORD = byte_table(bytes(range(0x21, 0x100)))
STATISTICS = _KINDS + 4


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics per text: square roots of the shares of kinds of
    characters, then log length, word length, distinct words and words a line."""
    found = [np.empty((0, STATISTICS))]
    for part in text_slices(texts):
        rows, sizes = len(part.offsets) - 1, np.diff(part.offsets)
        kind = _CLASS_OF[part.data] + np.repeat(np.arange(rows) * _KINDS, sizes)
        counts = np.bincount(kind, minlength=rows * _KINDS).reshape(rows, _KINDS)
        words = words_of(part.data, part.offsets, _IN_WORD)
        n = np.diff(words.rows)
        order = np.lexsort((words.hashes, np.repeat(np.arange(rows), n)))
        fresh = np.ones(len(order), bool)
        fresh[1:] = words.hashes[order][1:] != words.hashes[order][:-1]
        fresh[words.rows[:-1][n > 0]] = True
        distinct = np.diff(np.concatenate([[0], np.cumsum(fresh)])[words.rows])
        known = np.maximum(n, 1)
        letters = np.diff(np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.rows])
        found.append(np.column_stack([
            np.sqrt(counts / np.maximum(sizes, 1)[:, None]), np.log1p(n), np.log1p(letters / known),
            distinct / known, np.log1p(n / (counts[:, 4] + 1))]))
    return np.concatenate(found)


class Model(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray       # one per Fourier feature, the intercept last
    steps: np.ndarray         # calibrated score of each bin of raw scores
    learned: bool = True      # false if there was no label


def fourier_features(statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Cosines whose inner products approximate a Gaussian kernel, and a one."""
    rng = np.random.default_rng(11)
    directions = rng.normal(0, 1 / np.sqrt(STATISTICS / 4), (STATISTICS, FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    spread = np.clip((statistics - centre) / scale, -6, 6)
    waves = np.sqrt(2 / FEATURES) * np.cos(spread @ directions + phases)
    return np.column_stack([waves, np.ones(len(statistics))])


def isotonic(total: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The rising steps closest to the shares ``good / total`` of neighbouring
    bins; an empty bin gets its lower neighbour's value."""
    pools: list[list[float]] = []  # [good, total, bins]
    for g, n in zip(good.tolist(), total.tolist()):
        pools.append([g, n, 1])
        while len(pools) > 1 and (pools[-1][1] == 0 or pools[-2][1] == 0
                                  or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            g, n, bins = pools.pop()
            pools[-1] = [pools[-1][0] + g, pools[-1][1] + n, pools[-1][2] + bins]
    return np.concatenate([np.full(int(bins), g / n if n else 0.5) for g, n, bins in pools])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _bin(raw: np.ndarray) -> np.ndarray:
    return np.clip((raw - LOWEST) / (HIGHEST - LOWEST) * BINS, 0, BINS - 1).astype(np.int64)


def _sum_vectors(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py()) for x in rows["vector"])
    return pa.table({"row": rows["row"][:1].combine_chunks(), "vector": pa.array([total.tobytes()], pa.binary())})


def learn_quality(labelled: DataFrame) -> Model:
    """Fit a model on rows of ``statistics`` and ``label`` (0 or 1)."""
    labelled = saved(labelled, "labelled")  # read three times
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = labelled.agg(F.avg("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if moments[0] is None or moments[0] in (0, 1):  # nothing to tell apart
        steps = np.full(BINS, 0.5 if moments[0] is None else float(moments[0]))
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), steps,
                     moments[0] is not None)
    centre = np.array(moments[1:STATISTICS + 1], float)
    scale = np.maximum(np.array(moments[STATISTICS + 1:], float), 1e-3)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = fourier_features(_matrix(batch["statistics"]), centre, scale)
            y = batch["label"].to_numpy().astype(float)
            total += x.T @ np.column_stack([x, y])
        yield pa.record_batch({"row": pa.array(range(FEATURES + 1), pa.int32()),
                               "vector": pa.array([row.tobytes() for row in total], pa.binary())})

    summed = labelled.mapInArrow(equations, "row int, vector binary").groupBy("row").applyInArrow(
        _sum_vectors, "row int, vector binary").orderBy("row").collect()
    total = np.array([np.frombuffer(bytes(r["vector"])) for r in summed])
    gram, moment = total[:, :-1], total[:, -1]
    weights = np.linalg.solve(gram + RIDGE * np.eye(FEATURES + 1), moment)

    @F.arrow_udf("int")
    def raw_bin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(_bin(fourier_features(_matrix(batch), centre, scale) @ weights), pa.int32())

    counted = labelled.select(raw_bin("statistics").alias("bin"), "label").groupBy("bin").agg(
        F.count("*").alias("n"), F.sum("label").alias("good")).toPandas()
    bins = np.zeros((2, BINS))
    bins[:, counted["bin"]] = counted[["n", "good"]].T
    return Model(centre, scale, weights, isotonic(*bins))


def with_statistics(documents: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add each text's statistics as an array column."""
    @F.arrow_udf("array<double>")
    @tidy
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = text_statistics(texts)
            yield pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * STATISTICS,
                                           pa.array(found.ravel()))
    return documents.withColumn(into, statistics(F.col(text)))


def score_quality(described: DataFrame, model: Model, statistics: str = "statistics",
                  into: str = "quality") -> DataFrame:
    """Add the probability of good quality, from 0 to 1, to rows with statistics."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            m = shared.value
            yield pa.array(m.steps[_bin(fourier_features(_matrix(batch), m.centre, m.scale) @ m.weights)])

    return described.withColumn(into, score(F.col(statistics)))


def score_texts(documents: DataFrame, model: Model, text: str = "text", into: str = "quality") -> DataFrame:
    """Add each text's probability of good quality in one step, which needs one
    worker process per task where describing and scoring apart need two. A null
    text is scored as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    @tidy
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            m = shared.value
            found = text_statistics(texts)
            yield pa.array(m.steps[_bin(fourier_features(found, m.centre, m.scale) @ m.weights)])

    return documents.withColumn(into, score(F.col(text)))


def labelled_statistics(described: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                        label: str = "quality") -> DataFrame:
    """Statistics of documents with a label of 0 or 1. An id that is labelled
    twice counts once, with its larger label; null ids match nothing."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(doc_id).agg(F.max(label).alias("label"))
    return described.select(doc_id, "statistics").join(known, doc_id).select("statistics", "label")


def labels_to_learn(spark, folder: str) -> DataFrame:
    """The folder's labels without the quarter held out for measuring quality."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 4, 2))


def quality_report(spark, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out. Null and
    empty texts are scored as texts without any character."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    described = saved(with_statistics(documents).select("doc_id", "statistics"), "statistics")
    scored = score_quality(described, learn_quality(labelled_statistics(described, labels_to_learn(spark, folder))))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= KEEP_AT).cast("int").alias("predicted"))
