"""The network value and its table form.

A :class:`Network` holds ``w1 (d,h)``, ``b1 (h)``, ``w2 (h,k)``, ``b2 (k)``
and the hidden activation. It is model-sized (d·h + h + h·k + k doubles) and
lives on the driver, reaching executors as a broadcast. Its table form is
``(param string, i int, j int, value double)`` with ``i = 0`` for biases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrite.functions.activations import Activation, resolve
from dendrite.functions.columns import uniform_hash_value

PARAM_ORDER = ("w1", "b1", "w2", "b2")
LONG_SCHEMA = "param string, i int, j int, value double"

# Largest parameter count the library will load onto the driver and broadcast.
MAX_PARAMETERS = 50_000_000


@dataclass(frozen=True)
class Network:
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    activation: Activation = field(default_factory=lambda: resolve("tanh"))

    @property
    def widths(self) -> tuple[int, int, int]:
        d, h = self.w1.shape
        return d, h, self.w2.shape[1]

    @property
    def size(self) -> int:
        d, h, k = self.widths
        return parameter_count(d, h, k)

    def with_activation(self, kind: str | Activation) -> "Network":
        return Network(self.w1, self.b1, self.w2, self.b2, resolve(kind))

    def flat(self) -> np.ndarray:
        """All parameters in the order w1 (row-major), b1, w2, b2."""
        return np.concatenate([self.w1.ravel(), self.b1, self.w2.ravel(), self.b2])

    def from_flat(self, flat: np.ndarray) -> "Network":
        return unflatten_params(flat, *self.widths, self.activation)

    def step(self, gradient: np.ndarray, rate: float) -> "Network":
        """Every parameter moves against its mean gradient, all from the
        same old values."""
        return self.from_flat(self.flat() - rate * gradient)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return self.w1, self.b1, self.w2, self.b2


def parameter_count(d: int, h: int, k: int) -> int:
    return d * h + h + h * k + k


def unflatten_params(flat: np.ndarray, d: int, h: int, k: int,
                     activation: Activation) -> Network:
    flat = np.asarray(flat, dtype=np.float64)
    a = d * h
    b = a + h
    c = b + h * k
    return Network(flat[:a].reshape(d, h).copy(), flat[a:b].copy(),
                   flat[b:c].reshape(h, k).copy(), flat[c:].copy(), activation)


def initial_layers(widths: tuple[int, ...], seed: int) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Weights and biases of layers between the given widths, all uniform on
    [-0.5, 0.5): the cell ``(param, i, j)`` gets ``u(param, seed, i, j) - 0.5``,
    with params w1, b1, w2, b2 and so on, so any engine can rebuild them."""
    def fill(param: str, rows: int, cols: int) -> np.ndarray:
        out = np.empty((rows, cols))
        for i in range(rows):
            for j in range(cols):
                out[i, j] = uniform_hash_value(param, seed, i, j) - 0.5
        return out

    return tuple((fill(f"w{n}", rows, cols), fill(f"b{n}", 1, cols)[0])
                 for n, (rows, cols) in enumerate(zip(widths[:-1], widths[1:]), 1))


def initial_network(d: int, h: int, k: int, seed: int,
                    activation: str | Activation = "tanh") -> Network:
    """A network of :func:`initial_layers`."""
    (w1, b1), (w2, b2) = initial_layers((d, h, k), seed)
    return Network(w1, b1, w2, b2, resolve(activation))


def network_to_pandas(net: Network) -> pd.DataFrame:
    frames = []
    for name, arr in zip(PARAM_ORDER, net.arrays()):
        mat = arr if arr.ndim == 2 else arr.reshape(1, -1)
        ii, jj = np.indices(mat.shape)
        frames.append(pd.DataFrame({"param": name, "i": ii.ravel().astype("int32"),
                                    "j": jj.ravel().astype("int32"), "value": mat.ravel()}))
    return pd.concat(frames, ignore_index=True)


def network_to_table(spark: SparkSession, net: Network) -> DataFrame:
    """The long form ``param, i, j, value`` of a model-sized network."""
    return spark.createDataFrame(network_to_pandas(net), LONG_SCHEMA)


def network_from_pandas(pdf: pd.DataFrame, d: int, h: int, k: int,
                        activation: str | Activation) -> Network:
    shapes = {"w1": (d, h), "b1": (1, h), "w2": (h, k), "b2": (1, k)}
    arrays = {}
    for name, shape in shapes.items():
        part = pdf[pdf["param"] == name]
        mat = np.full(shape, np.nan)
        mat[part["i"].to_numpy(), part["j"].to_numpy()] = part["value"].to_numpy()
        arrays[name] = mat
    return Network(arrays["w1"], arrays["b1"][0], arrays["w2"], arrays["b2"][0],
                   resolve(activation))


def in_range(d, h, k):
    """Column predicate: a weight cell lies inside the declared widths."""
    p, i, j = F.col("param"), F.col("i"), F.col("j")
    return (((p == "w1") & (i >= 0) & (i < d) & (j >= 0) & (j < h))
            | ((p == "b1") & (i == 0) & (j >= 0) & (j < h))
            | ((p == "w2") & (i >= 0) & (i < h) & (j >= 0) & (j < k))
            | ((p == "b2") & (i == 0) & (j >= 0) & (j < k)))


def validate_model_weights(models: DataFrame, weights: DataFrame) -> DataFrame:
    """Per registered model: ``expected`` cells from its widths, distinct
    in-range cells ``present``, ``missing``, out-of-range ``stray`` rows and
    whether it is ``usable`` (ready, nothing missing, nothing stray)."""
    m = models.select("model_id", "status", F.col("input_width").alias("d"),
                      F.col("hidden_width").alias("h"), F.col("output_width").alias("k"))
    w = weights.select("model_id", "param", "i", "j")
    joined = w.join(m.select("model_id", "d", "h", "k"), "model_id")
    ok = in_range(F.col("d"), F.col("h"), F.col("k"))
    cell = F.when(ok, F.struct("param", "i", "j"))
    per_model = joined.groupBy("model_id").agg(
        F.count_distinct(cell).alias("present"),
        F.count_if(~ok).alias("stray"))
    expected = (F.col("d") * F.col("h") + F.col("h") + F.col("h") * F.col("k")
                + F.col("k")).cast("bigint")
    out = m.join(per_model, "model_id", "left").select(
        "model_id", expected.alias("expected"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("stray", F.lit(0)).cast("bigint").alias("stray"), "status")
    out = out.withColumn("missing", F.col("expected") - F.col("present"))
    return out.select("model_id", "expected", "present", "missing", "stray",
                      ((F.col("status") == "ready") & (F.col("missing") == 0)
                       & (F.col("stray") == 0)).alias("usable"))


class UnusableModelError(ValueError):
    pass


def load_network(models: DataFrame, weights: DataFrame, model_id: int,
                 hidden_activation: str | Activation | None = None) -> Network:
    """Fetch one registered model onto the driver.

    The model's declared widths bound its size; the check runs in Spark
    before any cell leaves the executors, and a model that is not ready, has
    missing or stray cells, or exceeds MAX_PARAMETERS is refused."""
    meta = models.where(F.col("model_id") == model_id).collect()
    if not meta:
        raise UnusableModelError(f"model {model_id} is not registered")
    row = meta[0]
    d, h, k = int(row["input_width"]), int(row["hidden_width"]), int(row["output_width"])
    expected = parameter_count(d, h, k)
    if expected > MAX_PARAMETERS:
        raise UnusableModelError(f"model {model_id} declares {expected} parameters")
    if row["status"] != "ready":
        raise UnusableModelError(f"model {model_id} has status {row['status']!r}")
    mine = weights.where(F.col("model_id") == model_id)
    stats = mine.agg(
        F.count_distinct(F.when(in_range(d, h, k), F.struct("param", "i", "j"))).alias("present"),
        F.count_if(~in_range(d, h, k)).alias("stray")).first()
    if stats["present"] != expected or stats["stray"] != 0:
        raise UnusableModelError(
            f"model {model_id} has {expected - stats['present']} missing and "
            f"{stats['stray']} stray parameter cells")
    pdf = mine.select("param", "i", "j", "value").toPandas()
    return network_from_pandas(pdf, d, h, k, hidden_activation or row["hidden_activation"])


def load_networks(models: DataFrame, weights: DataFrame, model_ids: list[int]) -> dict[int, Network]:
    """Several registered models at once: one check of every model's cells
    and one fetch of their weights, each bounded by the declared widths."""
    if not model_ids:
        return {}
    checks = {r["model_id"]: r for r in validate_model_weights(models, weights)
              .where(F.col("model_id").isin(model_ids)).collect()}
    meta = {r["model_id"]: r for r in models.where(F.col("model_id").isin(model_ids)).collect()}
    for m in model_ids:
        if m not in checks or not checks[m]["usable"]:
            raise UnusableModelError(f"model {m} is not usable")
    if sum(checks[m]["expected"] for m in model_ids) > MAX_PARAMETERS:
        raise UnusableModelError("models declare too many parameters to load together")
    pdf = weights.where(F.col("model_id").isin(model_ids)).select("model_id", "param", "i", "j", "value").toPandas()
    out = {}
    for m in model_ids:
        row = meta[m]
        out[m] = network_from_pandas(pdf[pdf["model_id"] == m], int(row["input_width"]),
                                     int(row["hidden_width"]), int(row["output_width"]),
                                     row["hidden_activation"])
    return out
