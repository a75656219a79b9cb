"""Queries that score the image examples with registered models
(``digit_images``, ``models``, ``model_weights``)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dendrite.functions.activations import Activation
from dendrite.functions.columns import first_argmax
from dendrite.operators import backprop, evaluation, images, model as model_ops, sampling, scoring
from dendrite.operators.model import Network, network_to_table
from dendrite.plans.images import examples, raw_images, split_examples
from dendrite.plans.reports import write_metrics_report
from dendrite.session import fresh_path, require_absent, saved
from dendrite.sources.tables import read_table

DEFAULT_MODEL = 3101


def registered_network(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL,
                       hidden_activation: str | Activation | None = None) -> Network:
    """A usable registered model, checked before any scoring."""
    return model_ops.load_network(read_table(spark, folder, "models"),
                                  read_table(spark, folder, "model_weights"),
                                  model_id, hidden_activation)


def validate_model_weights(spark: SparkSession, folder: str) -> DataFrame:
    return model_ops.validate_model_weights(read_table(spark, folder, "models"),
                                            read_table(spark, folder, "model_weights"))


def score_images_with_model(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL,
                            output: str | None = None) -> DataFrame:
    """Scores of every valid distinct image, written as a Parquet table at
    ``output`` (a fresh folder by default) and returned from there. The model
    is checked for complete parameters before any row is read."""
    net = registered_network(spark, folder, model_id)
    scored = scoring.predict(examples(spark, folder), net).select(
        "row_id", "split", "scores", "prediction", "score", "label")
    path = output or fresh_path(spark, "predictions")
    require_absent(spark, path)
    scored.write.parquet(path)
    return spark.read.parquet(path)


def dense_layer(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return scoring.dense_layer(examples(spark, folder), registered_network(spark, folder, model_id))


def activate_sigmoid(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return scoring.activate(dense_layer(spark, folder, model_id), "sigmoid").select("row_id", "hidden")


def activate_tanh(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return scoring.activate(dense_layer(spark, folder, model_id), "tanh").select("row_id", "hidden")


def sigmoid_grad(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return scoring.activation_slope(dense_layer(spark, folder, model_id), "sigmoid").select("row_id", "slope")


def tanh_grad(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return scoring.activation_slope(dense_layer(spark, folder, model_id), "tanh").select("row_id", "slope")


def forward_pass(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return scoring.forward_pass(examples(spark, folder), registered_network(spark, folder, model_id))


def example_loss(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return evaluation.example_loss(forward_pass(spark, folder, model_id))


def example_correct(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return evaluation.example_correct(forward_pass(spark, folder, model_id))


def output_delta(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return backprop.output_delta(examples(spark, folder), registered_network(spark, folder, model_id))


def hidden_delta(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return backprop.hidden_delta(examples(spark, folder), registered_network(spark, folder, model_id))


def output_weight_gradient(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return backprop.weight_gradient(split_examples(spark, folder, "train"),
                                    registered_network(spark, folder, model_id), "w2")


def hidden_weight_gradient(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return backprop.weight_gradient(split_examples(spark, folder, "train"),
                                    registered_network(spark, folder, model_id), "w1")


def batch_gradients(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    train = split_examples(spark, folder, "train")
    net = registered_network(spark, folder, model_id)
    result = backprop.batch_gradients(train, net, label="train split")
    return backprop.gradient_table(train, result, net)


def train_step(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL,
               rate: float = 0.1) -> DataFrame:
    from dendrite.plans.training import train_step as step
    net = registered_network(spark, folder, model_id)
    return network_to_table(spark, step(split_examples(spark, folder, "train"), net, rate))


def batch_metrics(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    net = registered_network(spark, folder, model_id)
    scored = scoring.apply_network(examples(spark, folder), net, ["scores"], keep=["split", "target"])
    return evaluation.batch_metrics(scored).select("split", "n", "cost", "accuracy")


def predict_sigmoid_hidden(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    net = registered_network(spark, folder, model_id)
    return scoring.predict(examples(spark, folder), net, hidden_activation="sigmoid").select(
        "row_id", "scores", "prediction", "score", "label")


def _softsign(z: np.ndarray) -> np.ndarray:
    return z / (1.0 + np.abs(z))


def _softsign_slope(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.abs(z)) ** 2


# A caller-supplied activation: softsign f(z) = z / (1 + |z|).
SOFTSIGN = Activation("softsign", _softsign, _softsign_slope)


def custom_activation(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL,
                      activation: Activation = SOFTSIGN) -> DataFrame:
    """Scores with a caller's activation and its slope in the kernel."""
    net = registered_network(spark, folder, model_id, hidden_activation=activation)
    return scoring.apply_network(examples(spark, folder), net, ["hidden", "scores", "slope"])


def _test_report(scored: DataFrame, k: int) -> DataFrame:
    return evaluation.class_report(scored, k)


def evaluate_model_on_test(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL,
                           output: str | None = None) -> DataFrame:
    """Per-class counts and metrics on the test split with the model's own
    hidden activation. Also writes ``output/metrics`` (a fresh folder by
    default): one ``(precision, recall, f1)`` line per class in class order."""
    net = registered_network(spark, folder, model_id)
    test = split_examples(spark, folder, "test")
    scored = scoring.predict(test, net, keep=["row_id", "label"])
    report = _test_report(scored, net.widths[2])
    output = output or fresh_path(spark, "test-evaluation")
    require_absent(spark, output)
    # One row per class: kept so the metrics file and the result agree.
    saved = spark.createDataFrame(report.collect(), report.schema)
    write_metrics_report(saved, f"{output}/metrics")
    return saved


def class_confusion_matrix(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Which digits a registered model mistakes for which on the test split:
    ``label, prediction, examples`` for every pair of classes."""
    net = registered_network(spark, folder, model_id)
    scored = scoring.predict(split_examples(spark, folder, "test"), net, keep=["row_id", "label"])
    return evaluation.confusion_matrix(scored, net.widths[2])


def model_registry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registered model: its widths, parameter count, whether
    its stored parameters make it usable, and how many distinct scoring
    events its deployed scorer has logged."""
    models_t = read_table(spark, folder, "models")
    checks = validate_model_weights(spark, folder).select("model_id", "expected", "usable")
    logged = (read_table(spark, folder, "score_log").select("model_id", "score_id")
              .groupBy("model_id").agg(F.count_distinct("score_id").alias("log_rows")))
    return (models_t.join(checks, "model_id").join(logged, "model_id", "left")
            .select("model_id", "name", "status", "hidden_activation", "input_width", "hidden_width",
                    "output_width", F.col("expected").alias("parameters"), "usable",
                    F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows")))


def usable_networks(spark: SparkSession, folder: str,
                    budget: int = model_ops.MAX_PARAMETERS) -> Iterator[dict[int, Network]]:
    """Every usable registered model, in groups of at most ``budget``
    parameters that are fetched one after the other. Unusable models are never
    fetched."""
    groups: list[list[int]] = []
    total = 0
    for row in (validate_model_weights(spark, folder).where("usable").select("model_id", "expected")
                .orderBy("model_id").collect()):
        total += row["expected"]
        if not groups or total > budget:
            groups.append([])
            total = row["expected"]
        groups[-1].append(int(row["model_id"]))
    for group in groups:
        yield model_ops.load_networks(read_table(spark, folder, "models"),
                                      read_table(spark, folder, "model_weights"), group)


def compare_models_on_test(spark: SparkSession, folder: str,
                           budget: int = model_ops.MAX_PARAMETERS) -> DataFrame:
    """Every usable model on the test split, ranked by macro F1 (ties to the
    smaller model id). Two-class models see only labels 0 and 1. Models that fit
    in memory together share one scan, which leaves only counts."""
    test = split_examples(spark, folder, "test")
    parts = []
    for nets in usable_networks(spark, folder, budget):
        scored = scoring.score_many(test, nets).withColumns(
            {"k": F.size("scores"), "hit": first_argmax(F.col("scores")) == F.col("label")})
        parts.append(saved(evaluation.confusion_counts(
            scored.where(F.col("label") < F.col("k")), F.col("k"), group=["model_id", "hit"]), "model-counts"))
    if not parts:
        return spark.createDataFrame([], "model_id bigint, examples bigint, accuracy double, "
                                         "macro_f1 double, rank int")
    counts = reduce(DataFrame.union, parts)
    # Every example counts once in each class, so the first class has them all.
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    hits = counts.where(F.col("class_id") == 0).groupBy("model_id").agg(
        F.sum(rows).alias("examples"),
        (F.sum(F.when(F.col("hit"), rows).otherwise(0)) / F.sum(rows)).alias("accuracy"))
    classes = counts.groupBy("model_id", "class_id").agg(
        *[F.sum(c).alias(c) for c in evaluation.COUNT_COLUMNS])
    macro = evaluation.class_metrics(classes).groupBy("model_id").agg(F.avg("f1").alias("macro_f1"))
    ranked = hits.join(macro, "model_id")
    # One row per usable model: ranking that small table in one task is fine.
    order = Window.orderBy(F.col("macro_f1").desc(), F.col("model_id").asc())
    return ranked.select("model_id", "examples", "accuracy", "macro_f1",
                         F.row_number().over(order).cast("int").alias("rank"))


def per_writer_accuracy(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Argmax accuracy per writer and split; a prolific writer is merged
    through partial aggregates like any other group."""
    net = registered_network(spark, folder, model_id)
    scored = scoring.predict(examples(spark, folder, keep=("writer_id",)), net,
                             keep=["row_id", "split", "label", "writer_id"])
    return (scored.groupBy("writer_id", "split")
            .agg(F.count("*").alias("n"),
                 F.count_if(F.col("prediction") == F.col("label")).cast("bigint").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def writer_skew_report(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """How much of the training data each writer holds, and how well a model reads
    that writer, to see whether it learned one hand at the cost of others.

    ``dominant`` marks the known writer with the most train examples (the smallest
    id on a tie); images of unknown writers form a group that is never dominant. A
    share is null if there is no train example at all."""
    net = registered_network(spark, folder, model_id)
    scored = scoring.predict(examples(spark, folder, keep=("writer_id",)), net,
                             keep=["row_id", "split", "label", "writer_id"])
    writers = saved(scored.groupBy("writer_id").agg(
        F.count_if(F.col("split") == "train").alias("train_examples"), F.count("*").alias("examples"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")), "writers")
    known = F.when(F.col("writer_id").isNotNull() & (F.col("train_examples") > 0),
                   F.struct("train_examples", -F.col("writer_id")))
    total, top = writers.agg(F.sum("train_examples"), F.max(known)).first()
    dominant = F.lit(False) if top is None else F.coalesce(F.col("writer_id") == -top[1], F.lit(False))
    return writers.select("writer_id", "train_examples",
                          (F.col("train_examples") / F.lit(total or None)).alias("train_share"),
                          "examples", "accuracy", dominant.alias("dominant"))


def approx_test_accuracy(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL,
                         fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Accuracy estimated on a seeded Bernoulli sample of the test split;
    only the sample is scored."""
    net = registered_network(spark, folder, model_id)
    test = sampling.sample_fraction(split_examples(spark, folder, "test"), seed, fraction)
    scored = scoring.predict(test, net, keep=["row_id", "label"])
    return scored.agg(
        F.count("*").alias("sampled"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy_estimate"),
    ).select(F.lit(model_id).cast("bigint").alias("model_id"), "sampled", "accuracy_estimate")


def prediction_sample(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL,
                      seed: int = 42, n: int = 15) -> DataFrame:
    """A few random test rows, drawn first and then scored: prediction,
    winning score rounded half-even to 2 decimals, label."""
    net = registered_network(spark, folder, model_id)
    test = raw_images(spark, folder).where(F.col("split") == "test")
    drawn = images.examples_of(test, lambda rows: sampling.sample_n(rows, seed, n))
    scored = scoring.predict(drawn, net, keep=["row_id", "label"])
    return scored.select("row_id", "prediction", F.bround("score", 2).alias("score"), "label")


# DuckDB statements over the raw tables that state what the queries above
# return. Tests compare each query with its statement. Matrix
# products are joins on the shared index followed by sums.

VALIDATE_MODEL_WEIGHTS_SQL = """
with m as (
    select model_id, status, input_width as d, hidden_width as h, output_width as k from models
),
w as (
    select w.model_id, w.param, w.i, w.j,
           (w.param = 'w1' and w.i between 0 and m.d - 1 and w.j between 0 and m.h - 1)
           or (w.param = 'b1' and w.i = 0 and w.j between 0 and m.h - 1)
           or (w.param = 'w2' and w.i between 0 and m.h - 1 and w.j between 0 and m.k - 1)
           or (w.param = 'b2' and w.i = 0 and w.j between 0 and m.k - 1) as ok
    from model_weights w join m using (model_id)
),
g as (
    select model_id,
           count(distinct case when ok then param || ':' || i || ':' || j end) as present,
           count_if(not ok) as stray
    from w group by model_id
),
v as (
    select m.model_id, m.status, cast(m.d * m.h + m.h + m.h * m.k + m.k as bigint) as expected,
           cast(coalesce(g.present, 0) as bigint) as present, cast(coalesce(g.stray, 0) as bigint) as stray
    from m left join g using (model_id)
)
select model_id, expected, present, expected - present as missing, stray,
       status = 'ready' and expected = present and stray = 0 as usable
from v
"""


def _forward_cte(model_id: int = DEFAULT_MODEL, activation: str | None = None) -> str:
    """Examples through a registered model in SQL: ``z1`` (row, j),
    ``hidden`` (row, j), ``z2`` (row, c) and ``scores`` (row, c)."""
    from dendrite.plans.images import EXAMPLES_CTE
    act = activation or "(select hidden_activation from models where model_id = {m})"
    g = (f"case when {act} = 'tanh' then tanh(z1.s + b1.value) "
         f"else 1 / (1 + exp(-(z1.s + b1.value))) end")
    return (EXAMPLES_CTE + f""",
pixels as (
    select row_id, unnest(features) as v, generate_subscripts(features, 1) - 1 as i from examples
),
w1 as (select i, j, value from model_weights where model_id = {{m}} and param = 'w1'),
b1 as (select j, value from model_weights where model_id = {{m}} and param = 'b1'),
w2 as (select i, j, value from model_weights where model_id = {{m}} and param = 'w2'),
b2 as (select j, value from model_weights where model_id = {{m}} and param = 'b2'),
z1 as (
    select p.row_id, w1.j, sum(p.v * w1.value) as s
    from pixels p join w1 on p.i = w1.i where p.v <> 0 group by p.row_id, w1.j
),
zero_rows as (
    select e.row_id, b1.j, 0.0 as s from examples e, b1
    where not exists (select 1 from z1 where z1.row_id = e.row_id)
),
hidden as (
    select z1.row_id, z1.j, z1.s + b1.value as pre, {g} as a
    from (select * from z1 union all select * from zero_rows) z1 join b1 on z1.j = b1.j
),
z2 as (
    select h.row_id, w2.j as c, sum(h.a * w2.value) + any_value(b2.value) as s
    from hidden h join w2 on h.j = w2.i join b2 on b2.j = w2.j group by h.row_id, w2.j
),
scores as (
    select z2.row_id, list(1 / (1 + exp(-z2.s)) order by z2.c) as scores from z2 group by z2.row_id
),
scored as (
    select e.row_id, e.split, e.label, e.target, s.scores,
           cast(list_position(s.scores, list_max(s.scores)) - 1 as int) as prediction,
           list_max(s.scores) as score
    from examples e join scores s using (row_id)
)""").replace("{m}", str(model_id))


DENSE_LAYER_SQL = "with " + _forward_cte() + """
select row_id, list(pre order by j) as hidden_pre from hidden group by row_id
"""

SCORE_IMAGES_WITH_MODEL_SQL = "with " + _forward_cte() + """
select row_id, split, scores, prediction, score, label from scored
"""

PREDICT_SIGMOID_HIDDEN_SQL = "with " + _forward_cte(activation="'sigmoid'") + """
select row_id, scores, prediction, score, label from scored
"""

BATCH_METRICS_SQL = "with " + _forward_cte() + """
select split, count(*) as n,
       avg(0.5 * list_sum(list_transform(range(10), lambda c:
           (scores[c + 1] - target[c + 1]) * (scores[c + 1] - target[c + 1])))) as cost,
       avg(case when prediction = label then 1.0 else 0.0 end) as accuracy
from scored group by split
"""

EVALUATE_MODEL_ON_TEST_SQL = "with " + _forward_cte() + """,
cells as (
    select label, scores, unnest(range(len(scores))) as class_id from scored where split = 'test'
),
counts as (
    select cast(class_id as int) as class_id,
           cast(count_if(scores[class_id + 1] > 0.5 and label = class_id) as bigint) as tp,
           cast(count_if(scores[class_id + 1] > 0.5 and label <> class_id) as bigint) as fp,
           cast(count_if(not scores[class_id + 1] > 0.5 and label = class_id) as bigint) as fn,
           cast(count_if(not scores[class_id + 1] > 0.5 and label <> class_id) as bigint) as tn
    from cells group by class_id
),
metrics as (
    select *, tp / (tp + fp + 1e-6) as precision, tp / (tp + fn + 1e-6) as recall from counts
)
select class_id, tp, fp, fn, tn, precision, recall,
       2.0 * precision * recall / (precision + recall + 1e-6) as f1
from metrics
"""

CLASS_CONFUSION_MATRIX_SQL = "with " + _forward_cte() + """,
grid as (select a.range as label, b.range as prediction from range(10) a, range(10) b),
counts as (select label, prediction, count(*) as examples from scored where split = 'test' group by all)
select cast(g.label as int) as label, cast(g.prediction as int) as prediction,
       cast(coalesce(c.examples, 0) as bigint) as examples
from grid g left join counts c on c.label = g.label and c.prediction = g.prediction
"""

MODEL_REGISTRY_SUMMARY_SQL = """
with v as (""" + VALIDATE_MODEL_WEIGHTS_SQL + """),
logged as (select model_id, count(distinct score_id) as log_rows from score_log group by model_id)
select m.model_id, m.name, m.status, m.hidden_activation, m.input_width, m.hidden_width, m.output_width,
       v.expected as parameters, v.usable, cast(coalesce(l.log_rows, 0) as bigint) as log_rows
from models m join v using (model_id) left join logged l using (model_id)
"""

WRITER_SKEW_REPORT_SQL = "with " + _forward_cte() + """,
writers as (
    select i.writer_id, count_if(s.split = 'train') as train_examples, count(*) as examples,
           avg(case when s.prediction = s.label then 1.0 else 0.0 end) as accuracy
    from scored s join distinct_images i on i.image_id = s.row_id group by i.writer_id
)
select writer_id, train_examples, train_examples / (select sum(train_examples) from writers) as train_share,
       examples, accuracy,
       coalesce(writer_id = (select writer_id from writers where writer_id is not null and train_examples > 0
                             order by train_examples desc, writer_id limit 1), false) as dominant
from writers
"""
