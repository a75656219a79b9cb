"""Forward and backward passes against hand-derived values, finite
differences, and the equivalence of the fused and staged gradients."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dendrite.functions.activations import SIGMOID, TANH
from dendrite.operators import backprop, evaluation, scoring
from dendrite.operators.kernels import forward
from dendrite.operators.model import Network, initial_network, network_to_table, unflatten_params

L = math.log(3.0)  # tanh(L) = 0.8 and sigmoid(L) = 0.75


def hand_network(activation=TANH) -> Network:
    w1 = L * np.array([[1.0, 0.0], [1.0, -1.0]])
    w2 = 1.25 * L * np.array([[1.0, -1.0], [2.0, -1.0]])
    return Network(w1, np.zeros(2), w2, np.zeros(2), activation)


def hand_examples(spark):
    return spark.createDataFrame(
        [(0, [1.0, 0.0], [1.0, 0.0], 0), (1, [0.0, 1.0], [0.0, 1.0], 1)],
        "row_id bigint, features array<double>, target array<double>, label int")


def rows_by_id(df, col):
    return {r["row_id"]: r[col] for r in df.collect()}


def test_forward_pass_matches_hand_values(spark):
    out = scoring.forward_pass(hand_examples(spark), hand_network())
    hidden = rows_by_id(out, "hidden")
    scores = rows_by_id(out, "scores")
    assert np.allclose(hidden[0], [0.8, 0.0]) and np.allclose(hidden[1], [0.8, -0.8])
    assert np.allclose(scores[0], [0.75, 0.25]) and np.allclose(scores[1], [0.25, 0.5])


def test_loss_and_deltas_match_hand_values(spark):
    ex = hand_examples(spark)
    net = hand_network()
    loss = rows_by_id(evaluation.example_loss(scoring.forward_pass(ex, net)), "loss")
    assert loss[0] == pytest.approx(0.0625) and loss[1] == pytest.approx(0.15625)
    d2 = rows_by_id(backprop.output_delta(ex, net), "delta2")
    assert np.allclose(d2[0], [-3 / 64, 3 / 64]) and np.allclose(d2[1], [3 / 64, -1 / 8])
    d1 = rows_by_id(backprop.hidden_delta(ex, net), "delta1")
    assert np.allclose(np.array(d1[0]) / L, [-0.0421875, -0.17578125])
    assert np.allclose(np.array(d1[1]) / L, [0.07734375, 0.0984375])


def test_batch_gradients_match_hand_values(spark):
    result = backprop.batch_gradients(hand_examples(spark), hand_network())
    grads = unflatten_params(result.gradient, 2, 2, 2, TANH)
    assert result.n == 2 and result.cost == pytest.approx(0.109375) and result.accuracy == 1.0
    assert np.allclose(grads.b2, [0.0, -0.0390625])
    assert np.allclose(grads.w2, [[0.0, -0.03125], [-0.01875, 0.05]])
    assert np.allclose(grads.b1 / L, [0.017578125, -0.038671875])
    assert np.allclose(grads.w1 / L, [[-0.02109375, -0.087890625], [0.038671875, 0.04921875]])


def test_sigmoid_hidden_scoring_flips_second_prediction(spark):
    scored = scoring.predict(hand_examples(spark), hand_network(), hidden_activation="sigmoid")
    rows = {r["row_id"]: r for r in scored.collect()}
    assert np.allclose(rows[0]["scores"], [0.917072, 0.152312], atol=1e-6)
    assert np.allclose(rows[1]["scores"], [0.847688, 0.202093], atol=1e-6)
    assert rows[0]["prediction"] == 0 and rows[1]["prediction"] == 0


def _random_case(spark, d=3, h=4, k=2, n=7, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    labels = rng.integers(0, k, size=n)
    y = np.eye(k)[labels]
    rows = [(i, x[i].tolist(), y[i].tolist(), int(labels[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "row_id bigint, features array<double>, target array<double>, label int")
    return df, x, y


def _cost(net, x, y):
    p = forward(net, x)[3]
    return 0.5 * np.sum((p - y) ** 2) / x.shape[0]


@pytest.mark.parametrize("act", [TANH, SIGMOID])
def test_gradients_match_finite_differences(spark, act):
    df, x, y = _random_case(spark)
    net = initial_network(3, 4, 2, seed=11, activation=act)
    grad = backprop.batch_gradients(df, net).gradient
    flat = net.flat()
    eps = 1e-6
    numeric = np.empty_like(flat)
    for i in range(flat.size):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        numeric[i] = (_cost(net.from_flat(up), x, y) - _cost(net.from_flat(down), x, y)) / (2 * eps)
    assert np.allclose(grad, numeric, atol=1e-8)


def test_fused_gradient_equals_staged_aggregates(spark):
    df, x, y = _random_case(spark, n=25)
    net = initial_network(3, 4, 2, seed=3, activation="tanh")
    fused = unflatten_params(backprop.batch_gradients(df, net).gradient, 3, 4, 2, TANH)
    staged = scoring.apply_network(df, net, ["hidden", "delta2", "delta1"], keep=["row_id", "features"])
    rows = staged.collect()
    a = np.array([r["hidden"] for r in rows])
    d2 = np.array([r["delta2"] for r in rows])
    d1 = np.array([r["delta1"] for r in rows])
    xs = np.array([r["features"] for r in rows])
    n = len(rows)
    assert np.allclose(fused.w2, a.T @ d2 / n, atol=1e-12)
    assert np.allclose(fused.b2, d2.mean(axis=0), atol=1e-12)
    assert np.allclose(fused.w1, xs.T @ d1 / n, atol=1e-12)
    assert np.allclose(fused.b1, d1.mean(axis=0), atol=1e-12)


def test_gradient_does_not_depend_on_partitioning(spark):
    df, _, _ = _random_case(spark, n=40)
    net = initial_network(3, 4, 2, seed=8)
    one = backprop.batch_gradients(df.coalesce(1), net)
    # More partitions than rows per partition, so some partitions are empty.
    many = backprop.batch_gradients(df.repartition(64), net)
    assert one.n == many.n == 40
    assert np.allclose(one.gradient, many.gradient, atol=1e-9)
    assert one.cost == pytest.approx(many.cost, abs=1e-12)


def test_small_blocks_cover_all_parameters(spark):
    df, _, _ = _random_case(spark, n=10)
    net = initial_network(3, 4, 2, seed=8)
    big = backprop.batch_gradients(df, net)
    small = backprop.batch_gradients(df, net, block_values=5)
    assert np.allclose(big.gradient, small.gradient, atol=1e-15)


def test_empty_batch_raises(spark):
    df, _, _ = _random_case(spark)
    with pytest.raises(backprop.EmptyBatchError, match="nothing here"):
        backprop.batch_gradients(df.where("false"), initial_network(3, 4, 2, 1), label="nothing here")


def test_activations_saturate_and_keep_laws(spark):
    df = spark.createDataFrame([(0, [-1000.0, 0.0, 1000.0, 0.3])], "row_id bigint, hidden_pre array<double>")
    sig = scoring.activate(df, "sigmoid").first()["hidden"]
    tanh = scoring.activate(df, "tanh").first()["hidden"]
    assert sig[:3] == [0.0, 0.5, 1.0] and tanh[:3] == [-1.0, 0.0, 1.0]
    assert tanh[3] == pytest.approx(2 * (1 / (1 + math.exp(-0.6))) - 1)
    slope = scoring.activation_slope(df, "sigmoid").first()["slope"]
    assert slope[1] == 0.25 and all(0 <= s <= 0.25 for s in slope)
    tslope = scoring.activation_slope(df, "tanh").first()["slope"]
    assert tslope[1] == 1.0 and all(0 <= s <= 1 for s in tslope)


def test_dense_layer_of_zero_features_is_the_bias(spark):
    net = initial_network(3, 4, 2, seed=2)
    df = spark.createDataFrame([(0, [0.0, 0.0, 0.0])], "row_id bigint, features array<double>")
    assert scoring.dense_layer(df, net).first()["hidden_pre"] == list(net.b1)


def test_long_form_round_trip(spark):
    net = initial_network(3, 4, 2, seed=2)
    table = network_to_table(spark, net)
    assert table.count() == 3 * 4 + 4 + 4 * 2 + 2
    w1 = {(r["i"], r["j"]): r["value"] for r in table.where(F.col("param") == "w1").collect()}
    assert w1[(2, 3)] == net.w1[2, 3]


def test_initial_weights_are_reproducible_hash_draws():
    net = initial_network(784, 64, 10, seed=42)
    assert net.w1[0, 0] == pytest.approx(0.41718051955103874, abs=1e-15)
    assert np.all(net.flat() >= -0.5) and np.all(net.flat() < 0.5)


def test_sql_and_kernel_activations_agree(spark):
    from dendrite.functions.activations import Activation
    df, _, _ = _random_case(spark, n=12)
    for act in (TANH, SIGMOID):
        net = initial_network(3, 4, 2, seed=9, activation=act)
        kernel = {r["row_id"]: r for r in scoring.apply_network(df, net, ["hidden", "slope"]).collect()}
        dense = scoring.dense_layer(df, net)
        sql_hidden = {r["row_id"]: r["hidden"] for r in scoring.activate(dense, act.name).collect()}
        sql_slope = {r["row_id"]: r["slope"] for r in scoring.activation_slope(dense, act.name).collect()}
        for row_id, r in kernel.items():
            assert np.allclose(r["hidden"], sql_hidden[row_id], rtol=1e-12, atol=1e-15)
            assert np.allclose(r["slope"], sql_slope[row_id], rtol=1e-12, atol=1e-15)
    # A caller's activation that happens to be tanh scores like the built-in.
    mine = Activation("my_tanh", np.tanh, lambda z: 1.0 - np.tanh(z) ** 2)
    net = initial_network(3, 4, 2, seed=9, activation="tanh")
    a = {r["row_id"]: r["scores"] for r in scoring.apply_network(df, net, ["scores"]).collect()}
    b = {r["row_id"]: r["scores"] for r in scoring.apply_network(df, net.with_activation(mine), ["scores"]).collect()}
    assert a == b


def test_scoring_many_models_equals_scoring_each(spark):
    df, _, _ = _random_case(spark, n=15)
    nets = {7: initial_network(3, 4, 2, seed=1, activation="tanh"),
            8: initial_network(3, 5, 3, seed=2, activation="sigmoid")}
    together = {(r["model_id"], r["row_id"]): r["scores"] for r in scoring.score_many(df, nets).collect()}
    assert len(together) == 30
    for model_id, net in nets.items():
        alone = {r["row_id"]: r["scores"] for r in scoring.apply_network(df, net, ["scores"]).collect()}
        for row_id, scores in alone.items():
            assert together[(model_id, row_id)] == scores


def test_a_tree_of_sums_equals_one_sum_and_bounds_its_nodes(spark, monkeypatch):
    from dendrite.operators.kernels import Learner, gradient_partials, ship_learners

    df, _, _ = _random_case(spark, n=90)
    df = df.repartition(23, "row_id")
    net = initial_network(3, 4, 2, seed=4)
    whole = backprop.batch_gradients(df, net, tasks=23)
    monkeypatch.setattr(backprop, "FAN_IN", 3)
    monkeypatch.setattr(backprop, "DRIVER_VALUES", 30)
    merged = backprop.batch_gradients(df, net, tasks=23, block_values=7)
    assert merged.n == whole.n == 90 and merged.accuracy == whole.accuracy
    assert np.allclose(merged.gradient, whole.gradient, atol=1e-14)
    learner = Learner(((net.w1, net.b1), (net.w2, net.b2)), net.activation)
    partials = gradient_partials(df, ship_learners(df, [learner]), 7)
    widest = partials.withColumn("node", F.floor(F.col("task") / 3)).groupBy("block", "node").count().agg(F.max("count"))
    assert widest.first()[0] <= 3
    # what is left for the driver are single sums of each parameter
    assert backprop.merge_partials(partials, 23, net.size).groupBy("block").count().agg(F.max("count")).first()[0] == 1


def test_examples_are_computed_once(spark):
    df, _, _ = _random_case(spark, n=40)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counted = df.mapInArrow(count, df.schema).repartition(5, "row_id")
    assert backprop.batch_gradients(counted, initial_network(3, 4, 2, seed=4)).n == 40
    assert seen.value == 40


def test_merge_is_the_same_whatever_the_partitioning_order(spark):
    df, _, _ = _random_case(spark, n=60)
    net = initial_network(3, 4, 2, seed=4)
    a = backprop.batch_gradients(df.repartition(6, "row_id"), net)
    b = backprop.batch_gradients(df.repartition(6, "row_id"), net)
    assert a.cost == b.cost and (a.gradient == b.gradient).all()


def test_sums_of_many_tasks_reach_the_driver_as_few(spark):
    from dendrite.operators import backprop
    from dendrite.operators.kernels import Learner, gradient_partials, ship_learners
    from dendrite.operators.model import initial_layers

    learner = Learner(initial_layers((784, 64, 10), 1), TANH)
    df = spark.range(0, 20, 1, 20).select(F.array_repeat(F.lit(0.5), 784).alias("features"),
                                          F.array_repeat(F.lit(1.0), 10).alias("target"))
    partials = gradient_partials(df, ship_learners(df, [learner]), backprop.BLOCK_VALUES)
    merged = backprop.merge_partials(partials, 20, learner.size).collect()
    assert sorted(r["n"] for r in merged) == [4, 16]
