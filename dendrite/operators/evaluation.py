"""Losses, hits, confusion counts and per-class metrics.

All counts are grouped aggregates with map-side partial aggregation, so a
class or model holding most rows never lands in one task unreduced.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dendrite.functions.columns import (SCORE_THRESHOLD, first_argmax, half_squared_error,
                                        has_nan, smoothed_metrics)

COUNT_COLUMNS = ("tp", "fp", "fn", "tn")


def example_loss(scored: DataFrame, scores: str = "scores", target: str = "target") -> DataFrame:
    """``row_id, loss``: half the squared error summed over classes."""
    return scored.select("row_id", half_squared_error(F.col(scores), F.col(target)).alias("loss"))


def example_correct(scored: DataFrame, scores: str = "scores", target: str = "target") -> DataFrame:
    """``row_id, prediction, truth, correct``."""
    pred = first_argmax(F.col(scores))
    truth = first_argmax(F.col(target))
    return scored.select("row_id", pred.alias("prediction"), truth.alias("truth"),
                         (pred == truth).cast("int").alias("correct"))


def confusion_counts(scored: DataFrame, num_classes: int | Column, group: Sequence[str] = (),
                     scores: str = "scores", label: str = "label",
                     used: Column | None = None) -> DataFrame:
    """One-vs-rest ``tp, fp, fn, tn`` per group and class ``0..k-1``.

    Class ``c`` is predicted when ``scores[c] > 0.5`` (0.5 is negative) and
    actual when ``label = c``. Every class of ``0..k-1`` appears for every
    group that has rows, even when never predicted or seen. Rows for which
    ``used`` is false only make their group's classes appear."""
    k = num_classes if isinstance(num_classes, Column) else F.lit(int(num_classes))
    use = F.lit(True) if used is None else F.coalesce(used, F.lit(False))
    exploded = scored.select(
        *group, F.col(label).alias("_label"), use.alias("_used"),
        F.posexplode(F.transform(F.sequence(F.lit(0), k - 1),
                                 lambda c: F.coalesce(F.try_element_at(F.col(scores), c + 1) > F.lit(SCORE_THRESHOLD),
                                                      F.lit(False)))
                     ).alias("class_id", "_pred"))
    actual = F.col("_label") == F.col("class_id")
    pred = F.col("_pred")
    u = F.col("_used")
    counts = exploded.groupBy(*group, "class_id").agg(
        F.count_if(u & pred & actual).alias("tp"),
        F.count_if(u & pred & ~actual).alias("fp"),
        F.count_if(u & ~pred & actual).alias("fn"),
        F.count_if(u & ~pred & ~actual).alias("tn"))
    return counts.select(*group, F.col("class_id").cast("int").alias("class_id"),
                         *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def class_metrics(counts: DataFrame) -> DataFrame:
    """Adds smoothed ``precision, recall, f1`` to confusion counts."""
    precision, recall, f1 = smoothed_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.select("*", precision.alias("precision"), recall.alias("recall"),
                         f1.alias("f1"))


def class_report(scored: DataFrame, num_classes: int, group: Sequence[str] = ()) -> DataFrame:
    """Confusion counts and metrics: ``class_id, tp, fp, fn, tn, precision,
    recall, f1`` per group."""
    return class_metrics(confusion_counts(scored, num_classes, group)).select(
        *group, "class_id", *COUNT_COLUMNS, "precision", "recall", "f1")


def confusion_matrix(scored: DataFrame, num_classes: int, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """The full ``k × k`` table of true label against argmax prediction:
    ``label, prediction, examples``, zero where a pair never occurs. The
    counts are a partial aggregate; the grid has ``k²`` rows."""
    spark = scored.sparkSession
    k = int(num_classes)
    grid = spark.range(k * k).select((F.col("id") / k).cast("int").alias("label"),
                                     (F.col("id") % k).cast("int").alias("prediction"))
    counts = scored.groupBy(F.col(label).cast("int").alias("label"),
                            F.col(prediction).cast("int").alias("prediction")).agg(
        F.count("*").alias("examples"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("examples", F.lit(0)).cast("bigint").alias("examples"))


def batch_metrics(scored: DataFrame, group: Sequence[str] = ("split",),
                  scores: str = "scores", target: str = "target") -> DataFrame:
    """Per group: ``n``, mean loss ``cost`` and argmax ``accuracy`` (a
    fraction)."""
    loss = half_squared_error(F.col(scores), F.col(target))
    hit = (first_argmax(F.col(scores)) == first_argmax(F.col(target))).cast("double")
    return scored.groupBy(*group).agg(F.count("*").alias("n"), F.avg(loss).alias("cost"),
                                      F.avg(hit).alias("accuracy"))


def log_row_usable(need_label: bool = True) -> Column:
    """A log row can be evaluated: scores present with exactly ``k``
    entries and no NaN, and (when ``need_label``) a label in ``0..k-1``."""
    ok = (F.col("scores").isNotNull() & (F.size("scores") == F.col("k"))
          & ~F.coalesce(has_nan(F.col("scores")), F.lit(True)))
    if need_label:
        ok = ok & F.col("label").isNotNull() & F.col("label").between(F.lit(0), F.col("k") - 1)
    return F.coalesce(ok, F.lit(False))


def logged_rows(log: DataFrame, models: DataFrame) -> DataFrame:
    """One row per ``score_id`` of a registered model, with its width ``k``."""
    widths = models.select("model_id", F.col("output_width").alias("k"))
    return log.dropDuplicates(["score_id"]).join(widths, "model_id")


def usable_log_rows(log: DataFrame, models: DataFrame, need_label: bool = True) -> DataFrame:
    """Scorer log rows that can be evaluated (see :func:`log_row_usable`)."""
    return logged_rows(log, models).where(log_row_usable(need_label))


def score_log_counts(rows: DataFrame) -> DataFrame:
    """Confusion counts per model and class over logged rows with ``k``;
    every class of every logged model appears, counted over usable rows."""
    return confusion_counts(rows, F.col("k"), group=["model_id"], used=log_row_usable())


def score_log_report(log: DataFrame, models: DataFrame) -> DataFrame:
    """Per model and class, counts and metrics over the labelled log."""
    counts = score_log_counts(logged_rows(log, models))
    return class_metrics(counts).select("model_id", "class_id", *COUNT_COLUMNS,
                                        "precision", "recall", "f1")


def score_log_accuracy(log: DataFrame, models: DataFrame, group: Sequence[str] = ("model_id",)) -> DataFrame:
    """Per group: ``n``, mean half squared error against the one-hot label,
    and argmax accuracy."""
    rows = usable_log_rows(log, models)
    target = F.transform(F.sequence(F.lit(0), F.col("k") - 1),
                         lambda c: (c == F.col("label")).cast("double"))
    loss = half_squared_error(F.col("scores"), target)
    hit = (first_argmax(F.col("scores")) == F.col("label")).cast("double")
    return rows.groupBy(*group).agg(F.count("*").alias("n"), F.avg(loss).alias("cost"),
                                    F.avg(hit).alias("accuracy"))


def score_quantiles(log: DataFrame, models: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of every class score per
    model, with exact ``n`` and share above one half. The quantile sketches
    merge across tasks, so a dominant model is fine."""
    rows = usable_log_rows(log, models, need_label=False)
    cells = rows.select("model_id", F.posexplode("scores").alias("class_id", "v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    agg = cells.groupBy("model_id", "class_id").agg(
        F.count("*").alias("n"), q.alias("q"),
        F.avg((F.col("v") > F.lit(SCORE_THRESHOLD)).cast("double")).alias("share_above_half"))
    return agg.select("model_id", F.col("class_id").cast("int").alias("class_id"), "n",
                      F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                      F.col("q")[2].alias("q99"), "share_above_half")
