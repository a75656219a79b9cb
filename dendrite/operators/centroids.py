"""Class centroids and the nearest-centroid baseline classifier."""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrite.operators.kernels import list_matrix
from dendrite.operators.model import MAX_PARAMETERS

# Differences held at once when measuring distances, bounding a task's scratch memory.
DISTANCE_VALUES = 8_000_000


def class_centroids(train: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    """``class_id, n, centroid``: the mean feature vector per class. The mean
    is a vector aggregate with partial sums per task, so a large class is
    merged like any other."""
    return (train.groupBy(F.col(label).cast("int").alias("class_id"))
            .agg(F.count("*").alias("n"),
                 vector_to_array(Summarizer.mean(array_to_vector(features))).alias("centroid")))


def nearest_centroid(test: DataFrame, cents: list[tuple[int, list[float]]],
                     keep: tuple[str, ...] = ("row_id", "label")) -> DataFrame:
    """Assign each row the class whose centroid is nearest in squared
    Euclidean distance; ties go to the lowest class id."""
    cents = sorted(cents)
    ids = np.array([c for c, _ in cents], dtype=np.int32)
    mat = np.array([v for _, v in cents], dtype=np.float64)
    bc = test.sparkSession.sparkContext.broadcast((ids, mat))
    fields = [test.schema[c] for c in keep]
    from pyspark.sql.types import IntegerType, StructField, StructType
    schema = StructType(fields + [StructField("assigned", IntegerType(), True)])
    keep = list(keep)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_ids, centres = bc.value
        d = centres.shape[1]
        rows = max(1, DISTANCE_VALUES // centres.size)
        for batch in batches:
            x = list_matrix(batch.column("features"), d)
            best = np.empty(x.shape[0], dtype=np.int32)
            for s in range(0, x.shape[0], rows):
                diff = x[s:s + rows, None, :] - centres[None, :, :]
                dist = np.einsum("ncd,ncd->nc", diff, diff)
                best[s:s + rows] = class_ids[np.argmin(dist, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(best)],
                                             names=keep + ["assigned"])

    return test.select(*keep, "features").mapInArrow(run, schema)


def nearest_centroid_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per test label: ``class_id, n, correct, accuracy`` of the baseline.

    The centroid table holds a vector per class and is fetched once to be
    broadcast; it may be as large as a network, MAX_PARAMETERS values."""
    # One pass: the small centroid table is cached while it is counted and
    # then fetched.
    centroids = class_centroids(train).persist()
    try:
        values = centroids.agg(F.sum(F.size("centroid"))).first()[0]
        if not values:
            raise ValueError("no training examples to build centroids from")
        if values > MAX_PARAMETERS:
            raise ValueError(f"centroids of {values} values are too large to broadcast")
        cents = [(int(r["class_id"]), list(r["centroid"])) for r in centroids.collect()]
    finally:
        centroids.unpersist()
    assigned = nearest_centroid(test, cents)
    return (assigned.groupBy(F.col("label").cast("int").alias("class_id"))
            .agg(F.count("*").alias("n"),
                 F.count_if(F.col("assigned") == F.col("label")).cast("bigint").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))
