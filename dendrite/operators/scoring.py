"""Scoring a table of examples with a network.

Each operator keeps the table distributed and adds columns. Matrix products
run in the Arrow kernel; element-wise activations and decisions are SQL
expressions evaluated in the JVM.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dendrite.functions.activations import Activation, resolve
from dendrite.functions.columns import first_argmax, has_nan, threshold
from dendrite.operators.kernels import forward_outputs
from dendrite.operators.model import Network


def apply_network(df: DataFrame, net: Network, outputs: Sequence[str],
                  keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """``keep`` columns plus the requested kernel outputs (see
    :data:`dendrite.operators.kernels.FORWARD_OUTPUTS`)."""
    return forward_outputs(df, net, outputs, keep)


def dense_layer(examples: DataFrame, net: Network) -> DataFrame:
    """``row_id, hidden_pre`` with ``hidden_pre = x·w1 + b1``."""
    return apply_network(examples, net, ["hidden_pre"])


def activate(df: DataFrame, kind: str | Activation, col: str = "hidden_pre",
             out: str = "hidden") -> DataFrame:
    """Element-wise activation of an array column, in SQL when the kind has a
    column form. Large magnitudes saturate instead of failing."""
    act = resolve(kind)
    if act.column_fn is None:
        raise ValueError(f"activation {act.name!r} has no column form; use apply_network")
    return df.withColumn(out, F.transform(F.col(col), act.column_fn))


def activation_slope(df: DataFrame, kind: str | Activation, col: str = "hidden_pre",
                     out: str = "slope") -> DataFrame:
    """The activation's slope at each pre-activation value."""
    act = resolve(kind)
    if act.column_slope is None:
        raise ValueError(f"activation {act.name!r} has no column form; use apply_network")
    return df.withColumn(out, F.transform(F.col(col), act.column_slope))


def forward_pass(examples: DataFrame, net: Network) -> DataFrame:
    """``row_id, hidden_pre, hidden, output_pre, scores, target``."""
    return apply_network(examples, net, ["hidden_pre", "hidden", "output_pre", "scores"],
                         keep=["row_id", "target"]).select(
        "row_id", "hidden_pre", "hidden", "output_pre", "scores", "target")


def with_prediction(df: DataFrame, scores: str = "scores") -> DataFrame:
    """Add ``prediction`` (first maximum position) and its ``score``."""
    return (df.withColumn("prediction", first_argmax(F.col(scores)))
              .withColumn("score", F.array_max(F.col(scores))))


def predict(examples: DataFrame, net: Network,
            hidden_activation: str | Activation | None = None,
            keep: Sequence[str] = ("row_id", "split", "label")) -> DataFrame:
    """Score every row: ``keep`` columns, ``scores``, ``prediction`` and
    ``score``. ``hidden_activation`` overrides the network's own."""
    if hidden_activation is not None:
        net = net.with_activation(hidden_activation)
    keep = [c for c in keep if c in examples.columns]
    scored = apply_network(examples, net, ["scores"], keep=keep)
    return with_prediction(scored)


def valid_scores(scores: Column) -> Column:
    """A score array that can be decided on: present, non-empty, no NaN."""
    return scores.isNotNull() & (F.size(scores) > 0) & ~F.coalesce(has_nan(scores), F.lit(True))


def decode_argmax(df: DataFrame, key: str = "score_id", scores: str = "scores") -> DataFrame:
    """``key, prediction, top_score`` for rows with decidable scores."""
    return (df.where(valid_scores(F.col(scores)))
              .select(key, first_argmax(F.col(scores)).alias("prediction"),
                      F.array_max(scores).alias("top_score")))


def threshold_scores(df: DataFrame, key: str = "score_id", scores: str = "scores") -> DataFrame:
    """``key, positives``: each class decided on its own at one half."""
    ok = F.col(scores).isNotNull() & ~F.coalesce(has_nan(F.col(scores)), F.lit(True))
    return df.where(ok).select(key, threshold(F.col(scores)).alias("positives"))


def score_many(examples: DataFrame, networks: dict[int, Network],
               keep: Sequence[str] = ("row_id", "label")) -> DataFrame:
    """Score every row with every given network in one pass over the data:
    ``model_id``, ``keep`` columns and ``scores``, one row per model and
    input row. The networks travel together as one broadcast."""
    import numpy as np
    import pyarrow as pa
    from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

    from dendrite.operators.kernels import forward, list_matrix, matrix_list

    bc = examples.sparkSession.sparkContext.broadcast(
        {m: net.arrays() for m, net in networks.items()})
    activations = {m: net.activation for m, net in networks.items()}
    keep = [c for c in keep if c in examples.columns]
    schema = StructType([StructField("model_id", LongType(), False)]
                        + [examples.schema[c] for c in keep]
                        + [StructField("scores", ArrayType(DoubleType(), False), True)])

    def run(batches):
        nets = {m: Network(*arrays, activations[m]) for m, arrays in bc.value.items()}
        for batch in batches:
            widths = {net.widths[0] for net in nets.values()}
            mats = {d: list_matrix(batch.column("features"), d) for d in widths}
            for model_id, net in sorted(nets.items()):
                p = forward(net, mats[net.widths[0]])[3]
                ids = pa.array(np.full(batch.num_rows, model_id, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids] + [batch.column(c) for c in keep] + [matrix_list(p)],
                    names=["model_id"] + keep + ["scores"])

    return examples.select(*keep, "features").mapInArrow(run, schema)
