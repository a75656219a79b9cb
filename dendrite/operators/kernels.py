"""Arrow-batch kernels for the matrix products.

Spark hands each task its rows as Arrow record batches (``mapInArrow``);
a batch's feature lists become one NumPy matrix, so the forward and backward
passes are a handful of matrix products per batch instead of work per row.
The network arrives as a broadcast variable and is fetched once per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructField, StructType

from dendrite.functions.activations import Activation, sigmoid
from dendrite.functions.columns import uniform_hash_values
from dendrite.operators.model import Network

# Names of the per-row vectors the forward kernel can add.
FORWARD_OUTPUTS = ("hidden_pre", "hidden", "output_pre", "scores", "slope", "delta2", "delta1")


def list_matrix(arr, width: int) -> np.ndarray:
    """A list column of equal-width numeric lists as an ``(n, width)`` matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, width))
    if arr.null_count:
        raise ValueError("null vector in kernel input")
    flat = arr.flatten()
    if len(flat) != n * width:
        raise ValueError(f"vectors must all have {width} values")
    values = flat.to_numpy(zero_copy_only=False)
    if values.dtype != np.float64:
        values = values.astype(np.float64)
    return values.reshape(n, width)


#: Rows of a block: as many as make about this many feature values, within a limit.
BLOCK_CELLS, MOST_BLOCK_ROWS = 1 << 20, 1 << 14


def compact(mat: np.ndarray) -> np.ndarray:
    """The same values in the smallest form that holds them exactly: one byte where
    all are grey levels (n / 255 in single precision), else single, else double."""
    single = mat.astype(np.float32)
    if not np.array_equal(single, mat):
        return mat
    if mat.size and 0.0 <= mat.min() and mat.max() <= 1.0 and not np.signbit(mat).any():
        levels = np.rint(mat * 255.0).astype(np.uint8)
        if np.array_equal(expanded(levels), mat):
            return levels
    return single


def grey_features(levels: np.ndarray) -> np.ndarray:
    """Grey levels as the single-precision numbers that features are made of."""
    values = levels.astype(np.float32)
    values /= np.float32(255)
    return values


def expanded(mat: np.ndarray) -> np.ndarray:
    """The doubles that :func:`compact` was given."""
    return (grey_features(mat) if mat.dtype == np.uint8 else mat).astype(np.float64)


def compact_matrix(data, rows: int, width: int) -> np.ndarray:
    """The bytes of a compact matrix as ``(rows, width)`` numbers of its own form."""
    flat = np.frombuffer(data, dtype=np.uint8)
    kind = {1: np.uint8, 4: np.float32, 8: np.float64}[len(flat) // (rows * width)] if len(flat) else np.uint8
    return flat.view(kind).reshape(rows, width)


#: Blocks are kept compressed, since an image is mostly background: a third of the
#: bytes then reach the kernels every epoch, which open them faster than they'd be sent.
BLOCK_CODEC = "lz4_raw"


def closed_block(mat: np.ndarray) -> bytes:
    """A compact matrix compressed, after one byte that says how large its numbers are."""
    return bytes([mat.itemsize]) + pa.compress(mat.tobytes(), codec=BLOCK_CODEC, asbytes=True)


def opened_block(data: pa.Buffer, rows: int, width: int) -> np.ndarray:
    """The compact matrix that :func:`closed_block` was given."""
    size = np.frombuffer(data, np.uint8, 1)[0]
    return compact_matrix(pa.decompress(data.slice(1), rows * width * int(size), BLOCK_CODEC), rows, width)


def _finite_matrix(lists, levels: bool = False) -> np.ndarray | None:
    """A list column as a compact matrix; None unless all lists are as long and hold
    finite numbers only, or grey levels if they should."""
    values = lists.flatten()
    if lists.null_count or values.null_count:
        return None
    sizes = np.diff(lists.offsets.to_numpy())
    if (sizes != sizes[0]).any():
        return None
    if levels:
        grey = values.to_numpy()
        fits = not len(grey) or (grey.min() >= 0 and grey.max() <= 255)
        return grey.astype(np.uint8).reshape(len(lists), -1 if len(grey) else 0) if fits else None
    mat = list_matrix(lists, int(sizes[0]))
    return compact(mat) if np.isfinite(mat).all() else None


def pack_examples(df: DataFrame) -> DataFrame:
    """Replace ``features`` (or grey ``levels``, which stand for them) and ``target`` by
    bytes that hold the same values, and add their widths ``d`` and ``k``. Both are -1,
    and the bytes empty, in a batch with vectors that can't be trained on or differ in width."""
    given = "levels" if "levels" in df.columns else "features"
    names = [c for c in df.columns if c not in (given, "target")]
    schema = StructType([df.schema[c] for c in names] + [
        StructField("d", IntegerType()), StructField("k", IntegerType()),
        StructField("features", BinaryType()), StructField("target", BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            mats = [_finite_matrix(batch.column(given), given == "levels"), _finite_matrix(batch.column("target"))]
            if any(m is None for m in mats):
                mats = [None, None]
            widths = [pa.array(np.full(n, -1 if m is None else m.shape[1], np.int32)) for m in mats]
            packed = [pa.array([b""] * n if m is None else [row.tobytes() for row in m], pa.binary())
                      for m in mats]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *widths, *packed], schema.names)

    return df.mapInArrow(run, schema)


def block_examples(packed: DataFrame, d: int, k: int) -> DataFrame:
    """Rows of :func:`pack_examples` in their order, many to a row: ``row_ids``, the
    ``fold`` that they share where there is one, and their ``features`` and ``target``
    as one closed block each. Training reads its examples every epoch; blocks reach
    the kernels without any work for single rows or values."""
    folds = [c for c in ("fold",) if c in packed.columns]
    schema = StructType([StructField("row_ids", ArrayType(packed.schema["row_id"].dataType)),
                         *[packed.schema[c] for c in folds],
                         StructField("features", BinaryType()), StructField("target", BinaryType())])
    most = max(1, min(MOST_BLOCK_ROWS, BLOCK_CELLS // max(d, 1)))

    def matrix(values, width: int) -> np.ndarray:
        rows = [v.as_buffer() for v in values]
        if all(len(row) == width for row in rows):  # grey levels
            return compact_matrix(b"".join(rows), len(rows), width)
        return compact(np.array([expanded(compact_matrix(row, 1, width))[0] for row in rows]).reshape(-1, width))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            starts = set(range(0, n, most))
            for c in folds:
                starts |= set((np.flatnonzero(np.diff(batch.column(c).to_numpy())) + 1).tolist())
            for a, b in zip(sorted(starts), [*sorted(starts)[1:], n]):
                rows = batch.slice(a, b - a)
                ids = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), rows.column("row_id"))
                yield pa.RecordBatch.from_arrays(
                    [ids, *[rows.column(c)[:1] for c in folds],
                     *[pa.array([closed_block(matrix(rows.column(c), width))], pa.binary())
                       for c, width in (("features", d), ("target", k))]], schema.names)

    return packed.select("row_id", *folds, "features", "target").mapInArrow(run, schema)


def example_matrices(batch: pa.RecordBatch, d: int, k: int):
    """Features, targets, row ids and folds (None where the column is missing) of a
    batch of examples or of blocks; of a block only the sample, if it names one. A
    block's grey levels come in single precision, which holds them exactly."""
    names = batch.schema.names
    if "row_ids" not in names:
        if batch.num_rows:
            ids, fold = (batch.column(c).to_numpy() if c in names else None for c in ("row_id", "fold"))
            yield list_matrix(batch.column("features"), d), list_matrix(batch.column("target"), k), ids, fold
        return
    for i in range(batch.num_rows):
        keys = batch.column("row_ids")[i].values
        ids = keys.to_numpy(zero_copy_only=False)
        x = opened_block(batch.column("features")[i].as_buffer(), len(ids), d)
        y = opened_block(batch.column("target")[i].as_buffer(), len(ids), k)
        if "draw" in names:
            draw, share = batch.column("draw")[i].as_py(), batch.column("share")[i].as_py()
            drawn = uniform_hash_values(draw, keys.to_pylist()) < share
            ids, x, y = ids[drawn], x[drawn], y[drawn]
        if len(ids):
            fold = np.full(len(ids), batch.column("fold")[i].as_py()) if "fold" in names else None
            yield grey_features(x) if x.dtype == np.uint8 else expanded(x), expanded(y), ids, fold


def matrix_list(mat: np.ndarray) -> pa.Array:
    """An ``(n, w)`` matrix as an Arrow list<double> array."""
    n, w = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * w, w, dtype=np.int32) if w else np.zeros(n + 1, np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(mat).ravel(), pa.float64()))


def ship(df: DataFrame, net: Network):
    """Broadcast the network's arrays (plain NumPy) once; the activation
    travels with the kernel's code."""
    return df.sparkSession.sparkContext.broadcast(net.arrays()), net.activation


def unship(shipped) -> Network:
    bc, activation = shipped
    return Network(*bc.value, activation)


def forward(net: Network, x: np.ndarray):
    """Both layers before and after activation for a batch of rows."""
    w1, b1, w2, b2 = net.arrays()
    z1 = x @ w1 + b1
    a = net.activation.fn(z1)
    z2 = a @ w2 + b2
    p = sigmoid(z2)
    return z1, a, z2, p


def forward_outputs(df: DataFrame, net: Network, outputs: Sequence[str], keep: Sequence[str],
                    features: str = "features", target: str = "target") -> DataFrame:
    """Add the requested per-row vectors of :data:`FORWARD_OUTPUTS` to the
    ``keep`` columns. ``delta2`` and ``delta1`` need the target column. Grey ``levels``
    can stand for the features."""
    unknown = set(outputs) - set(FORWARD_OUTPUTS)
    if unknown:
        raise ValueError(f"unknown kernel outputs {sorted(unknown)}")
    needs_target = bool({"delta2", "delta1"} & set(outputs))
    levels = features not in df.columns and "levels" in df.columns
    features = "levels" if levels else features
    inputs = list(dict.fromkeys(list(keep) + [features] + ([target] if needs_target else [])))
    fields = [df.schema[c] for c in keep]
    schema = StructType(fields + [StructField(o, ArrayType(DoubleType(), False), True) for o in outputs])
    outputs = list(outputs)
    keep = list(keep)
    shipped = ship(df, net)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = unship(shipped)
        d, h, k = net.widths
        for batch in batches:
            x = list_matrix(batch.column(features), d)
            z1, a, z2, p = forward(net, expanded(x.astype(np.uint8)) if levels else x)
            vals = {"hidden_pre": z1, "hidden": a, "output_pre": z2, "scores": p}
            if "slope" in outputs or "delta1" in outputs:
                vals["slope"] = net.activation.slope(z1)
            if needs_target:
                y = list_matrix(batch.column(target), k)
                d2 = (p - y) * p * (1.0 - p)
                vals["delta2"] = d2
                if "delta1" in outputs:
                    vals["delta1"] = (d2 @ net.w2.T) * vals["slope"]
            cols = [batch.column(c) for c in keep] + [matrix_list(vals[o]) for o in outputs]
            yield pa.RecordBatch.from_arrays(cols, names=keep + outputs)

    return df.select(*inputs).mapInArrow(run, schema)


@dataclass(frozen=True)
class Learner:
    """A network as the gradient kernel sees it: any number of layers, the last
    one sigmoid. ``dropout`` is the share of hidden activations set to zero while
    training; rows whose ``fold`` is ``skip`` are left out."""

    layers: tuple[tuple[np.ndarray, np.ndarray], ...]
    activation: Activation
    dropout: float = 0.0
    skip: int | None = None

    @property
    def size(self) -> int:
        return sum(w.size + b.size for w, b in self.layers)


def kept_units(row_ids: np.ndarray, width: int, share: float, *purpose: int) -> np.ndarray:
    """An ``(n, width)`` matrix that is true with probability ``1 - share``. Each
    draw is a hash of its row, unit and purpose, so it never depends on how rows
    are batched."""
    def scatter(v: np.ndarray) -> np.ndarray:
        v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return v ^ (v >> np.uint64(31))

    state = row_ids.astype(np.int64).view(np.uint64)
    for part in purpose:
        state = scatter(state + np.uint64((part + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    units = scatter(np.arange(1, width + 1, dtype=np.uint64))
    return scatter(state[:, None] + units) >= np.uint64(min(int(share * 2.0 ** 64), 2 ** 64 - 1))


class _Sums:
    """Loss, hits, rows and parameter gradients of one learner, summed so far."""

    def __init__(self, learner: Learner):
        self.learner = learner
        self.gradients = [(np.zeros(w.shape[::-1]).T, np.zeros_like(b)) for w, b in learner.layers]
        self.n, self.loss, self.correct = 0, 0.0, 0

    def add(self, z: np.ndarray, y: np.ndarray, row_ids: np.ndarray | None, draw: tuple[int, int]) -> np.ndarray:
        """Add a batch, given the products ``z`` of its features and the first weights.
        Returns the first layer's error signals; the gradient of the first weights is
        left to the caller, who can take it for many learners at once."""
        learner, inputs, slopes = self.learner, [], []
        z = z + learner.layers[0][1]
        for depth, (w, b) in enumerate(learner.layers[1:]):
            a, slope = learner.activation.fn(z), learner.activation.slope(z)
            if learner.dropout:
                keep = kept_units(row_ids, a.shape[1], learner.dropout, *draw, depth) / (1.0 - learner.dropout)
                a, slope = a * keep, slope * keep
            inputs.append(a)
            slopes.append(slope)
            z = a @ w + b
        p = sigmoid(z)
        err = p - y
        self.loss += 0.5 * float(np.sum(err * err))
        self.correct += int(np.sum(np.argmax(p, axis=1) == np.argmax(y, axis=1)))
        self.n += len(y)
        delta = err * p * (1.0 - p)
        for depth in reversed(range(1, len(learner.layers))):
            g_w, g_b = self.gradients[depth]
            g_w += inputs[depth - 1].T @ delta
            g_b += delta.sum(axis=0)
            delta = (delta @ learner.layers[depth][0].T) * slopes[depth - 1]
        self.gradients[0][1][:] += delta.sum(axis=0)
        return delta


class _SharedPass:
    """The sums of many learners over the same rows.

    Nearly all work is in the products with the features. They are taken for all
    learners at once, with their first weights side by side, and in the precision of
    the features; everything else, and every sum over batches, is in doubles."""

    def __init__(self, learners: Sequence[Learner]):
        self.sums = [_Sums(one) for one in learners]
        self.first_weights: dict[tuple, np.ndarray] = {}

    def add(self, x: np.ndarray, y: np.ndarray, row_ids: np.ndarray | None, fold: np.ndarray | None,
            draw: tuple[int, int]) -> None:
        skips = {s.learner.skip for s in self.sums}
        if skips == {None}:
            self._add(x, y, row_ids, draw, None)
            return
        for f in np.unique(fold).tolist():
            rows = fold == f
            if rows.all():
                rows = slice(None)
            self._add(x[rows], y[rows], None if row_ids is None else row_ids[rows], draw, f if f in skips else None)

    def _add(self, x, y, row_ids, draw, fold) -> None:
        """Add rows of one fold to all learners that don't skip it."""
        sums = [s for s in self.sums if fold is None or s.learner.skip != fold]
        if not sums:
            return
        key = (fold, x.dtype)
        if key not in self.first_weights:
            self.first_weights[key] = np.hstack([s.learner.layers[0][0] for s in sums]).astype(x.dtype)
        edges = np.cumsum([s.learner.layers[0][0].shape[1] for s in sums])[:-1]
        products = np.hsplit(x @ self.first_weights[key], edges)
        deltas = np.hstack([s.add(z, y, row_ids, draw) for s, z in zip(sums, products)]).astype(x.dtype)
        # This way round the product is faster than features times signals.
        for s, part in zip(sums, np.vsplit(deltas.T @ x, edges)):
            s.gradients[0][0][:] += part.T


PARTIAL_SCHEMA = "learner int, block int, task int, n bigint, loss double, correct bigint, grad binary"


def gradient_partials(df: DataFrame, shipped, block_values: int, draw: tuple[int, int] = (0, 0)) -> DataFrame:
    """One row per task, learner and block of parameters: the task's summed loss,
    hits and rows (with the first block) and summed gradients, flat in the order
    w1, b1, w2, b2, and so on, as packed doubles.

    All learners share one pass over the rows. Gradients are accumulated across
    the task's Arrow batches, so a task holds model-sized sums, never per-row
    outer products. A task without rows for a learner emits nothing for it."""
    bc, kinds = shipped
    columns = ["features", "target", *[c for c in ("row_id", "row_ids", "fold", "draw", "share") if c in df.columns]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = _SharedPass([Learner(layers, kind, dropout, skip) for (layers, dropout, skip), kind in zip(bc.value, kinds)])
        first = bc.value[0][0]
        for batch in batches:
            for x, y, ids, fold in example_matrices(batch, len(first[0][0]), len(first[-1][1])):
                found.add(x, y, ids, fold, draw)
        task = TaskContext.get().partitionId()
        for number, s in enumerate(found.sums):
            if not s.n:
                continue
            flat = np.concatenate([part.ravel() for pair in s.gradients for part in pair])
            for block, start in enumerate(range(0, flat.size, block_values)):
                head = block == 0
                yield pa.RecordBatch.from_pydict({
                    "learner": pa.array([number], pa.int32()), "block": pa.array([block], pa.int32()),
                    "task": pa.array([task], pa.int32()), "n": pa.array([s.n if head else 0], pa.int64()),
                    "loss": pa.array([s.loss if head else 0.0]), "correct": pa.array([s.correct if head else 0], pa.int64()),
                    "grad": pa.array([flat[start:start + block_values].tobytes()], pa.binary())})

    return df.select(*columns).mapInArrow(run, PARTIAL_SCHEMA)


def ship_learners(df: DataFrame, learners: Sequence[Learner]):
    """Broadcast the learners' arrays once; activations travel with the code."""
    plain = [(one.layers, one.dropout, one.skip) for one in learners]
    return df.sparkSession.sparkContext.broadcast(plain), [one.activation for one in learners]


def fold_scores(df: DataFrame, shipped) -> DataFrame:
    """``learner, fold, n, loss, correct`` of every learner on every fold's rows,
    without dropout: one row per task, from one pass."""
    bc, kinds = shipped

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], list] = {}
        for batch in batches:
            first = bc.value[0][0]
            for x, y, _, fold in example_matrices(batch, len(first[0][0]), len(first[-1][1])):
                x = x.astype(np.float64)
                for number, ((layers, _, _), kind) in enumerate(zip(bc.value, kinds)):
                    a = x
                    for w, b in layers[:-1]:
                        a = kind.fn(a @ w + b)
                    p = sigmoid(a @ layers[-1][0] + layers[-1][1])
                    loss = 0.5 * np.sum((p - y) ** 2, axis=1)
                    hit = np.argmax(p, axis=1) == np.argmax(y, axis=1)
                    for f in np.unique(fold).tolist():
                        mine = fold == f
                        total = totals.setdefault((number, f), [0, 0.0, 0])
                        for i, value in enumerate((int(mine.sum()), float(loss[mine].sum()), int(hit[mine].sum()))):
                            total[i] += value
        rows = [(*key, *total) for key, total in sorted(totals.items())]
        if rows:
            kinds_of = [pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds_of)],
                                             names=["learner", "fold", "n", "loss", "correct"])

    columns = ["features", "target", "fold", *[c for c in ("row_ids",) if c in df.columns]]
    return df.select(*columns).mapInArrow(
        run, "learner int, fold int, n bigint, loss double, correct bigint")
