"""End-to-end training jobs.

``run_classifier`` is the whole batch job: train on the train examples,
score the test examples with the trained network's own hidden activation,
report per-class confusion counts and metrics, and optionally write the four
report folders (``cost_history``, ``accuracy_history``, ``metrics``,
``tests``). The output folder is checked before training starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dendrite.operators import evaluation, images, sampling, scoring
from dendrite.plans.images import examples, split_examples
from dendrite.plans.reports import write_history, write_metrics_report, write_tests_report
from dendrite.plans.training import BINARY, MULTICLASS, FitResult, TrainConfig, fit, fit_prepared, training_data, with_config
from dendrite.session import fresh_path, require_absent
from dendrite.sources.tables import read_table
from dendrite.sources import vector_text

REPORT_COLUMNS = ("class_id", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


@dataclass
class JobResult:
    report: DataFrame
    fit: FitResult


def run_classifier(train: DataFrame, test: DataFrame, config: TrainConfig, num_classes: int,
                   output: str | None = None, spot_checks: int = 15,
                   score_activation: str | None = None) -> JobResult:
    """Train, evaluate on ``test`` and report; with ``output`` also write the
    four report folders. ``score_activation`` scores with another hidden
    activation than the one trained with."""
    spark = train.sparkSession
    if output is not None:
        for name in ("cost_history", "accuracy_history", "metrics", "tests"):
            require_absent(spark, f"{output}/{name}")
    result = fit(train, config)
    net = result.network
    if output is None:
        scored = scoring.predict(test, net, hidden_activation=score_activation, keep=["row_id", "label"])
        return JobResult(evaluation.class_report(scored, num_classes).select(*REPORT_COLUMNS), result)
    write_history(result.history_frame(spark), output)
    # The report and the spot checks both read the test rows; keep them once.
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = scoring.predict(test, net, hidden_activation=score_activation, keep=["row_id", "label"])
        report = evaluation.class_report(scored, num_classes).select(*REPORT_COLUMNS)
        # One row per class: the report is kept so the metrics file and the
        # returned table agree without scoring the test rows again.
        saved = spark.createDataFrame(report.collect(), report.schema)
        drawn = sampling.sample_n(test, config.seed, spot_checks)
        spot = scoring.predict(drawn, net, hidden_activation=score_activation, keep=["row_id", "label"])
        write_tests_report(spot, f"{output}/tests")
    finally:
        test.unpersist()
    write_metrics_report(saved, f"{output}/metrics")
    return JobResult(saved, result)


def _job_output(spark: SparkSession, name: str, output: str | None) -> str:
    return output or fresh_path(spark, name)


def train_multiclass_job(spark: SparkSession, folder: str, seed: int = 42,
                         output: str | None = None) -> DataFrame:
    """The ten-class job on the image examples: 784-64-10, tanh, bold driver,
    100 epochs; reports written under ``output``."""
    config = with_config(MULTICLASS, seed=seed)
    job = run_classifier(split_examples(spark, folder, "train", scaled=False), split_examples(spark, folder, "test"),
                         config, 10, _job_output(spark, "multiclass-job", output))
    return job.report


def two_class_examples(spark: SparkSession, folder: str, split: str | None = None, scaled: bool = True) -> DataFrame:
    ex = examples(spark, folder, scaled=scaled) if split is None else split_examples(spark, folder, split, scaled)
    return images.filter_two_classes(ex, 2)


def train_binary_job(spark: SparkSession, folder: str, seed: int = 42,
                     output: str | None = None) -> DataFrame:
    """The two-class job: digits 0 and 1, 784-64-2, sigmoid, fixed rate, 50
    epochs. Also records the train and test row counts after the filter."""
    ex = two_class_examples(spark, folder)
    path = _job_output(spark, "binary-job", output)
    require_absent(spark, f"{path}/sizes")
    images.dataset_sizes(ex, 2).where(F.col("dataset") == "two_class").write.parquet(f"{path}/sizes")
    config = with_config(BINARY, seed=seed)
    job = run_classifier(two_class_examples(spark, folder, "train", scaled=False), two_class_examples(spark, folder, "test"),
                         config, 2, path)
    return job.report


def fit_bold_driver(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Per-epoch history of the ten-class preset on the train examples."""
    result = fit(split_examples(spark, folder, "train", scaled=False), with_config(MULTICLASS, seed=seed))
    return result.history_frame(spark)


def fit_fixed_rate(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Per-epoch history of the two-class preset on digits 0 and 1."""
    result = fit(two_class_examples(spark, folder, "train", scaled=False), with_config(BINARY, seed=seed))
    return result.history_frame(spark)


def resume_training(spark: SparkSession, folder: str, seed: int = 42, stop_after: int = 37,
                    state_path: str | None = None) -> DataFrame:
    """A ten-class run stopped after ``stop_after`` epochs and resumed from
    its saved state; the history equals an uninterrupted run's."""
    path = state_path or fresh_path(spark, "training-state")
    train = split_examples(spark, folder, "train")
    config = with_config(MULTICLASS, seed=seed)
    # Both runs read the same prepared examples; all else comes from the saved state.
    with training_data(train) as data:
        result = fit_prepared(data, config, state_path=path, stop_after=stop_after)
        if not result.completed:
            result = fit_prepared(data, config, state_path=path)
    return result.history_frame(spark)


def embedding_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Examples from the shared embeddings table: features are the embedding
    as doubles, targets the one-hot of the label over ten classes."""
    emb = read_table(spark, folder, "embeddings")
    # Every fifth vector id is held out as the test split; all rows are used.
    return emb.where(F.col("embedding").isNotNull() & F.col("label").between(0, 9)).select(
        F.col("vec_id").alias("row_id"),
        F.when(F.col("vec_id") % 5 == 0, "test").otherwise("train").alias("split"),
        F.col("embedding").cast("array<double>").alias("features"),
        images.one_hot(F.col("label"), 10).alias("target"), "label")


def embedding_classifier_report(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A 64-8-10 sigmoid network, 3 epochs at a fixed rate, on the embeddings
    with every fifth vector held out."""
    ex = embedding_examples(spark, folder)
    config = TrainConfig(hidden_width=8, epochs=3, learning_rate=0.1, sample_fraction=0.7,
                         schedule="fixed", hidden_activation="sigmoid", seed=seed)
    job = run_classifier(ex.where(F.col("split") == "train"), ex.where(F.col("split") == "test"),
                         config, 10)
    return job.report


def lineitem_examples(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Lineitem measures scaled by their largest magnitude, the return flag
    as class (flags in ascending order). The number of flags and the four
    maxima are the only values that reach the driver."""
    li = read_table(spark, folder, "lineitem")
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    ok = li.where(F.col("l_returnflag").isNotNull())
    for c in cols:
        ok = ok.where(F.col(c).isNotNull())
    stats = ok.agg(*[F.max(F.abs(F.col(c).cast("double"))).alias(c) for c in cols],
                   F.count_distinct("l_returnflag").alias("flags")).first()
    # One row per flag: each is an output of the network, so numbering them in one task is fine.
    flags = ok.select("l_returnflag").distinct().withColumn(
        "label", F.row_number().over(Window.orderBy("l_returnflag")) - 1)
    feats = [F.col(c).cast("double") / F.lit(stats[c]) if stats[c] else F.lit(0.0) for c in cols]
    # The key hashes the line key, the used columns and the number of the copy, so
    # samples don't depend on partitioning, each of several equal rows has a draw of
    # its own, and the scan reads only these columns.
    line = ["l_orderkey", "l_linenumber", *cols, "l_returnflag"]
    numbered = ok.groupBy(*line).agg(F.count("*").alias("copies")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    key = F.xxhash64(*line, "copy")
    out = numbered.join(flags, "l_returnflag").select(
        key.alias("row_id"), F.array(*feats).alias("features"), F.col("label").cast("int").alias("label"))
    return out.withColumn("target", images.one_hot(F.col("label"), stats["flags"])), stats["flags"]


def lineitem_flag_classifier(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A 4-8-k tanh network, 10 bold-driver epochs on lineitem measures
    predicting the return flag; returns the per-epoch history."""
    ex, k = lineitem_examples(spark, folder)
    config = TrainConfig(hidden_width=8, epochs=10, learning_rate=0.1, sample_fraction=0.7,
                         schedule="bold_driver", hidden_activation="tanh", seed=seed)
    return fit(ex, config).history_frame(spark)


def vector_file_examples(spark: SparkSession, folder: str, batch: str | None = None) -> DataFrame:
    """Examples of one exported batch (default: the first by name), labelled
    by the first maximum of their target."""
    lines = read_table(spark, folder, "vector_lines")
    if batch is None:
        first = lines.select(vector_text.file_parts(F.col("file_name"))["batch"].alias("b")).agg(F.min("b")).first()[0]
        if first is None:
            raise ValueError("no exported files")
        batch = first
    # Only the chosen batch's lines are parsed.
    batch_of = vector_text.file_parts(F.col("file_name"))["batch"]
    loaded = vector_text.load_vector_files(lines.where(batch_of == batch))
    chosen = loaded.where(F.col("batch") == batch)
    return chosen.select(
        (F.col("line_no")).alias("row_id"), "split", "features", "target",
        vector_text.target_label(F.col("target")).alias("label"))


def train_from_vector_files(spark: SparkSession, folder: str, batch: str | None = None,
                            seed: int = 42, output: str | None = None) -> DataFrame:
    """The whole batch job from exported text: load and pair one batch's four
    files, train the ten-class preset, evaluate and write four reports."""
    path = _job_output(spark, "vector-file-job", output)
    require_absent(spark, f"{path}/metrics")
    ex = vector_file_examples(spark, folder, batch)
    job = run_classifier(ex.where(F.col("split") == "train"), ex.where(F.col("split") == "test"),
                         with_config(MULTICLASS, seed=seed), 10, path)
    return job.report


def train_from_text_files(spark: SparkSession, train_images: str, train_labels: str,
                          test_images: str, test_labels: str, output: str,
                          config: TrainConfig = MULTICLASS) -> DataFrame:
    """The batch job on four vector text files: pair each split's image and
    label files by line number, train the ten-class preset, evaluate, and
    write ``cost_history``, ``accuracy_history``, ``metrics`` and ``tests``
    under ``output`` (refused before training if they exist)."""
    for name in ("cost_history", "accuracy_history", "metrics", "tests"):
        require_absent(spark, f"{output}/{name}")
    train = vector_text.pair_vector_files(spark, train_images, train_labels)
    test = vector_text.pair_vector_files(spark, test_images, test_labels)
    return run_classifier(train, test, config, vector_text.LABEL_WIDTH, output).report
