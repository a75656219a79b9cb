"""Error signals and gradients.

Per-row signals (``delta2``, ``delta1``) come from the forward kernel. Gradients
of one or many networks are summed in one pass: every task emits its sums, and
a tree merges them. Each node of the tree adds the sums of ``FAN_IN`` tasks (or
nodes) in their order, a block of parameters at a time, until what is left is
small enough for the driver, which adds the rest and keeps the mean.

The tree's shape and the order within it follow from the number of partitions
alone, so the same partitions give the same bits on any number of cores.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrite.operators.kernels import PARTIAL_SCHEMA, Learner, gradient_partials, ship_learners
from dendrite.operators.model import Network, network_to_pandas
from dendrite.operators.scoring import apply_network
from dendrite.session import saved

#: Sums that one node of the tree adds, and parameters in a block: a reduce task
#: holds at most their product, 4 million values, at any number of tasks.
FAN_IN = 16
BLOCK_VALUES = 1 << 18
#: Values that the driver adds at most; models larger than that arrive once. Training
#: sends them every epoch, so 100 epochs bring 400 MB or 100 models, whatever is more.
DRIVER_VALUES = 500_000


class EmptyBatchError(ValueError):
    pass


@dataclass(frozen=True)
class BatchResult:
    n: int
    cost: float
    accuracy: float
    gradient: np.ndarray  # mean gradient, flat in the order w1, b1, w2, b2

    def as_network(self, like: Network) -> Network:
        return like.from_flat(self.gradient)


def output_delta(examples: DataFrame, net: Network) -> DataFrame:
    """``row_id, delta2``: ``(p - y) · p(1 - p)`` per class."""
    return apply_network(examples, net, ["delta2"])


def hidden_delta(examples: DataFrame, net: Network) -> DataFrame:
    """``row_id, delta1``: ``(delta2 · w2ᵀ) · g'(hidden_pre)``."""
    return apply_network(examples, net, ["delta1"])


def _add_in_order(node: pa.Table) -> pa.Table:
    """The rows of a node, which are blocks of the same parameters, as one row."""
    node = node.sort_by("task")
    total = np.zeros(len(node["grad"][0].as_buffer()) // 8)
    loss = 0.0
    for grad, part in zip(node["grad"], node["loss"].to_pylist()):
        total += np.frombuffer(grad.as_buffer())
        loss += part
    return pa.table({
        "learner": node["learner"][:1].combine_chunks(), "block": node["block"][:1].combine_chunks(),
        "task": node["node"][:1].combine_chunks(), "n": pa.array([sum(node["n"].to_pylist())], pa.int64()),
        "loss": pa.array([loss]), "correct": pa.array([sum(node["correct"].to_pylist())], pa.int64()),
        "grad": pa.array([total.tobytes()], pa.binary())})


def merge_partials(partials: DataFrame, tasks: int, values: int) -> DataFrame:
    """Merge the rows of :func:`gradient_partials`, level by level, until the sums
    of ``values`` parameters that are left fit the driver together."""
    while tasks > 1 and tasks * values > DRIVER_VALUES:
        node = F.floor(F.col("task") / FAN_IN).cast("int")
        partials = partials.withColumn("node", node).groupBy("learner", "block", "node").applyInArrow(
            _add_in_order, PARTIAL_SCHEMA)
        tasks = -(-tasks // FAN_IN)
    return partials


def learner_gradients(examples: DataFrame, learners: Sequence[Learner], tasks: int | None = None,
                      draw: tuple[int, int] = (0, 0), label: str = "batch",
                      block_values: int = BLOCK_VALUES) -> list[BatchResult]:
    """Mean gradient, cost, accuracy and rows of every learner from one pass over
    ``examples`` (``features``, ``target``, and ``row_id`` and ``fold`` where a
    learner needs them) or over blocks of them.

    ``tasks`` is the number of partitions. Where the caller doesn't know it, the
    tasks' sums are written down once and counted, so that the examples are never
    computed a second time. ``draw`` (a seed and an epoch) decides which units
    dropout keeps."""
    shipped = ship_learners(examples, learners)
    values = sum(one.size for one in learners)
    try:
        partials = gradient_partials(examples, shipped, block_values, draw)
        if tasks is None:
            partials = saved(partials, "gradient-sums")
            tasks = (partials.agg(F.max("task")).first()[0] or 0) + 1
        left = merge_partials(partials, tasks, values).toArrow()
    finally:
        # The result is already on the driver; no plan refers to these
        # weights any more, so every copy can go.
        shipped[0].destroy()
    totals = [np.zeros(one.size) for one in learners]
    sums = [[0, 0.0, 0] for _ in learners]
    left = left.sort_by([("learner", "ascending"), ("block", "ascending"), ("task", "ascending")])
    grads = left.column("grad")
    for i, row in enumerate(left.drop_columns("grad").to_pylist()):
        part = np.frombuffer(grads[i].as_buffer())
        start = row["block"] * block_values
        totals[row["learner"]][start:start + len(part)] += part
        for j, name in enumerate(("n", "loss", "correct")):
            sums[row["learner"]][j] += row[name]
    results = []
    for total, (n, loss, correct) in zip(totals, sums):
        if n == 0:
            raise EmptyBatchError(f"{label} is empty: no rows to take a gradient over")
        results.append(BatchResult(n, loss / n, correct / n, total / n))
    return results


def batch_gradients(examples: DataFrame, net: Network, label: str = "batch", tasks: int | None = None,
                    block_values: int = BLOCK_VALUES) -> BatchResult:
    """Mean gradient of every parameter with cost, accuracy and row count,
    from one pass over ``examples`` (see :func:`learner_gradients`)."""
    learner = Learner(((net.w1, net.b1), (net.w2, net.b2)), net.activation)
    examples = examples.select("features", "target", *[c for c in ("row_ids", "draw", "share") if c in examples.columns])
    return learner_gradients(examples, [learner], tasks, label=label, block_values=block_values)[0]


def gradient_table(examples: DataFrame, result: BatchResult, like: Network) -> DataFrame:
    """Long form ``param, i, j, value, cost, accuracy, n`` of a batch result."""
    pdf = network_to_pandas(result.as_network(like))
    pdf["cost"] = result.cost
    pdf["accuracy"] = result.accuracy
    pdf["n"] = result.n
    return examples.sparkSession.createDataFrame(
        pdf, "param string, i int, j int, value double, cost double, accuracy double, n bigint")


def weight_gradient(examples: DataFrame, net: Network, param: str) -> DataFrame:
    """``i, j, value``: the mean outer-product gradient of ``w1`` or ``w2``."""
    result = batch_gradients(examples, net, label="input")
    full = gradient_table(examples, result, net)
    return full.where(F.col("param") == param).select("i", "j", "value")
