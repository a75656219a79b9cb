"""Networks of any depth trained side by side, the queries built on them, and
versions of registered models."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from dendrite.functions.activations import TANH
from dendrite.operators.kernels import Learner, _SharedPass, grey_features, kept_units
from dendrite.operators.model import initial_layers
from dendrite.plans import registry

SCHEMA = "row_id bigint, fold int, features array<double>, target array<double>"


def made_up(n, folds=3, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    label = (x[:, 0] + x[:, 1] > 0).astype(int)
    return [(i, i % folds, x[i].tolist(), np.eye(2)[label[i]].tolist()) for i in range(n)]


def plain_cost(layers, activation, rows, dropout=0.0, draw=(0, 0)):
    a = np.array([r[2] for r in rows])
    ids = np.array([r[0] for r in rows])
    for depth, (w, b) in enumerate(layers[:-1]):
        a = activation.fn(a @ w + b)
        if dropout:
            a = a * kept_units(ids, len(b), dropout, *draw, depth) / (1 - dropout)
    p = 1 / (1 + np.exp(-(a @ layers[-1][0] + layers[-1][1])))
    return 0.5 * np.sum((p - np.array([r[3] for r in rows])) ** 2) / len(rows)


def test_dropped_units_depend_only_on_row_unit_and_purpose():
    ids = np.arange(5000)
    kept = kept_units(ids, 8, 0.3, 42, 1, 0)
    assert abs(kept.mean() - 0.7) < 0.01 and abs(kept.mean(axis=0) - 0.7).max() < 0.03
    assert (kept_units(ids[::-1], 8, 0.3, 42, 1, 0)[::-1] == kept).all()
    assert (kept_units(ids, 8, 0.3, 42, 2, 0) != kept).mean() > 0.3


REPEATED = """
import sys
sys.path.insert(0, sys.argv[2])
from dendrite.plans.training import FitResult, TrainConfig, fit
from dendrite.session import build_session
from pyspark.sql import functions as F
spark = build_session(sys.argv[1])
v = lambda i: (F.col("id") * (2 * i + 3) % 101 / 101.0)
rows = spark.range(4000).select(F.col("id").alias("row_id"), F.array(*[v(i) for i in range(20)]).alias("features"),
    F.array((F.col("id") % 2).cast("double"), ((F.col("id") + 1) % 2).cast("double")).alias("target"))
print("HISTORY", fit(rows.repartition(int(sys.argv[1][6]) * 3), TrainConfig(hidden_width=7, epochs=4)).history)
"""


class Counted(np.ndarray):
    """Features that count the matrix products they take part in."""

    products = 0

    def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
        Counted.products += ufunc is np.matmul
        return getattr(ufunc, method)(*[np.asarray(v) for v in inputs], **kwargs)


def test_networks_share_the_products_with_the_features():
    rng = np.random.default_rng(3)
    levels = rng.integers(0, 256, (60, 12)).astype(np.uint8)
    x, y, fold = grey_features(levels), np.eye(3)[rng.integers(0, 3, 60)], np.zeros(60, int)
    learners = [Learner(initial_layers((12, width, 3), width), TANH, skip=skip) for width, skip in ((4, 1), (5, 2), (6, 0), (7, 1))]
    Counted.products = 0
    together = _SharedPass(learners)
    together.add(x.view(Counted), y, np.arange(60), fold, (0, 0))
    assert Counted.products == 2
    assert [s.n for s in together.sums] == [60, 60, 0, 60]
    for one, found in zip(learners, together.sums):
        alone = _SharedPass([one])
        alone.add(x.astype(np.float64), y, np.arange(60), fold, (0, 0))
        for pair, same in zip(found.gradients, alone.sums[0].gradients):
            for got, expected in zip(pair, same):
                assert got == pytest.approx(expected, rel=1e-4, abs=1e-5)


def test_training_repeats_to_the_last_bit_on_another_number_of_cores():
    root = str(Path(__file__).resolve().parents[1])
    found = []
    for master in ("local[2]", "local[4]"):
        out = subprocess.run([sys.executable, "-c", REPEATED, master, root], capture_output=True, text=True,
                             env=os.environ, timeout=300)
        found.append([line for line in out.stdout.splitlines() if line.startswith("HISTORY")])
    assert len(found[0]) == 1 and found[0] == found[1]


def test_a_version_appears_whole_or_not_at_all(spark, sf0001, scratch, monkeypatch):
    from datetime import datetime

    from dendrite.operators.model import initial_network, load_network

    net = initial_network(3, 2, 2, 1)
    entry = {"name": "n", "hidden_activation": "tanh", "input_width": 3, "hidden_width": 2, "output_width": 2,
             "learning_rate": 0.1, "epochs": 3, "status": "ready", "created_at": datetime(2025, 1, 2)}

    def stopped(*_):
        raise RuntimeError("stopped between the two writes")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(registry, "write_bytes", stopped)
        registry.add_version(spark, scratch, net, entry, 9000)
    stored = spark.read.parquet(f"{sf0001}/models.parquet").count()
    assert registry.registered_models(spark, sf0001, scratch)[0].count() == stored
    ids = [registry.add_version(spark, scratch, net, entry, 9000) for _ in range(2)]
    assert ids == [9000, 9001]
    models, weights = registry.registered_models(spark, sf0001, scratch)
    assert models.count() == stored + 2
    assert (load_network(models, weights, 9001).flat() == net.flat()).all()
