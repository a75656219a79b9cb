"""From raw labelled images to training examples.

A raw image table has ``image_id, split, label, image array<array<int>>``.
An example table has ``row_id, split, features array<double>,
target array<double>, label``. Every step is a projection or filter of
built-in expressions. Repeated deliveries are exact copies; only they are
shuffled to keep one row per ``image_id``, all other images stay in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dendrite.functions.columns import first_argmax, one_hot, to_single
from dendrite.session import saved

IMAGE_HEIGHT = 28
IMAGE_WIDTH = 28
NUM_CLASSES = 10
GREY_MAX = 255

def distinct_images(raw: DataFrame, **added: Column) -> DataFrame:
    """One row per ``image_id``. Copies are identical, so which one survives
    does not matter. Columns to add are computed before any shuffle, which then
    carries the images only where a later step needs them.

    A first pass over the ids alone finds those that come more than once. Only
    their rows are sorted and shuffled with their images, so a task's memory
    doesn't grow with the images it reads. A stream drops copies by its state."""
    if raw.isStreaming:
        return raw.withColumns(added).dropDuplicates(["image_id"])
    counts = raw.groupBy(F.col("image_id").alias("_repeated")).agg(F.count("*").alias("_copies"))
    repeated = saved(counts.where(F.col("_copies") > 1).select("_repeated"), "repeated-images")
    if repeated.isEmpty():
        return raw.withColumns(added)
    same = F.col("image_id").eqNullSafe(F.col("_repeated"))
    once, more = (raw.join(repeated, same, kind).withColumns(added) for kind in ("left_anti", "left_semi"))
    return once.unionByName(more.dropDuplicates(["image_id"]))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def violation_reasons(height: int = IMAGE_HEIGHT, width: int = IMAGE_WIDTH,
                      num_classes: int = NUM_CLASSES) -> Column:
    """Array of the rule names a raw row breaks; empty for a valid row.
    A null image breaks only ``null_image`` among the image rules."""
    img = F.col("image")
    label = F.col("label")
    present = img.isNotNull()
    shape_ok = _true(F.size(img) == height) & _true(
        F.forall(img, lambda r: _true(F.size(r) == width)))
    # Level rules use built-in array functions on the flattened image, not a
    # function per level: the minimum and maximum ignore nulls, and a search for a
    # level that isn't there gives null if there are nulls. Only images with greater
    # levels, which may hold that one, are compacted to see whether they shrink.
    # A null row breaks the shape rule; the levels of the others still count.
    flat = F.flatten(F.array_compact(img))
    null_level = F.when(F.array_max(flat) > GREY_MAX, F.size(F.array_compact(flat)) != F.size(flat)).otherwise(
        F.array_contains(flat, GREY_MAX + 1).isNull())
    out_of_range = _true((F.array_min(flat) < 0) | (F.array_max(flat) > GREY_MAX))
    checks = [
        F.when(~present, F.lit("null_image")),
        F.when(present & ~shape_ok, F.lit("bad_shape")),
        F.when(present & null_level, F.lit("null_level")),
        F.when(present & out_of_range, F.lit("level_out_of_range")),
        F.when(label.isNull(), F.lit("null_label")),
        F.when(label.isNotNull() & ~label.between(0, num_classes - 1),
               F.lit("label_out_of_range")),
    ]
    # Removing blanks compiles with the checks; a filter would interpret all of them.
    return F.array_remove(F.array(*[F.coalesce(c, F.lit("")) for c in checks]), "")


def validate_images(raw: DataFrame, height: int = IMAGE_HEIGHT, width: int = IMAGE_WIDTH,
                    num_classes: int = NUM_CLASSES) -> DataFrame:
    """One row per distinct ``image_id`` and broken rule:
    ``image_id, split, reason``."""
    return (checked_images(raw, num_classes, height, width)
            .select("image_id", "split", F.explode("_reasons").alias("reason")))


def flatten_images(raw: DataFrame) -> DataFrame:
    """Row-major grey-level vector of every non-null image, unscaled and
    unchecked: ``row_id, pixels``. A null image row adds no levels."""
    return (distinct_images(raw.where(F.col("image").isNotNull()))
            .select(F.col("image_id").alias("row_id"), F.flatten(F.array_compact("image")).alias("pixels")))


def scale_levels(levels: Column, divisor: float = GREY_MAX) -> Column:
    """Each level divided by ``divisor`` and rounded to single precision;
    a null level stays null."""
    return F.transform(levels, lambda v: to_single(v.cast("double") / F.lit(float(divisor))))


def scale_features(flat: DataFrame, divisor: float = GREY_MAX, col: str = "pixels") -> DataFrame:
    """``row_id, features`` from flattened levels; nothing is fitted."""
    return flat.select("row_id", scale_levels(F.col(col), divisor).alias("features"))


def one_hot_labels(raw: DataFrame, num_classes: int | None = None) -> DataFrame:
    """``row_id, label, target`` for every distinct image whose label lies in
    ``0..k-1``. Without ``num_classes``, k is the largest label plus one."""
    labelled = distinct_images(raw.where(F.col("label").isNotNull()))
    if num_classes is None:
        top = labelled.agg(F.max("label")).first()[0]
        if top is None or top < 0:
            raise ValueError("no non-negative label to infer the class count from")
        num_classes = int(top) + 1
    return (labelled.where(F.col("label").between(0, num_classes - 1))
            .select(F.col("image_id").alias("row_id"), "label",
                    one_hot(F.col("label"), num_classes).alias("target")))


def checked_images(raw: DataFrame, num_classes: int = NUM_CLASSES, height: int = IMAGE_HEIGHT,
                   width: int = IMAGE_WIDTH) -> DataFrame:
    """Distinct raw images with the array ``_reasons`` of rules they break."""
    return distinct_images(raw, _reasons=violation_reasons(height, width, num_classes))


def examples_from_checked(checked: DataFrame, num_classes: int = NUM_CLASSES,
                          divisor: float = GREY_MAX, keep: tuple[str, ...] = (), scaled: bool = True) -> DataFrame:
    """The valid rows of :func:`checked_images` as examples. Unless they are to be
    ``scaled``, they have grey ``levels`` in place of features: training packs those,
    and its kernels scale them many at a time."""
    flat = F.flatten("image")
    return (checked.where(F.size("_reasons") == 0)
            .select(F.col("image_id").alias("row_id"), "split",
                    scale_levels(flat, divisor).alias("features") if scaled else flat.alias("levels"),
                    one_hot(F.col("label"), num_classes).alias("target"),
                    "label", *keep))


def quarantine_from_checked(checked: DataFrame) -> DataFrame:
    """The invalid rows of :func:`checked_images`: ``image_id, split,
    reasons`` (comma-separated)."""
    return (checked.where(F.size("_reasons") > 0)
            .select("image_id", "split", F.array_join("_reasons", ",").alias("reasons")))


def prepare_examples(raw: DataFrame, num_classes: int = NUM_CLASSES,
                     divisor: float = GREY_MAX, height: int = IMAGE_HEIGHT,
                     width: int = IMAGE_WIDTH, keep: tuple[str, ...] = (), scaled: bool = True) -> DataFrame:
    """Valid distinct images as examples: ``row_id, split, features, target,
    label`` and any ``keep`` columns. The class count is fixed for every
    split. Examples for training need not be ``scaled`` (see :func:`examples_from_checked`)."""
    return examples_from_checked(checked_images(raw, num_classes, height, width), num_classes, divisor, keep, scaled)


def examples_of(raw: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The examples whose ``row_id`` is among the few that ``choose`` picks from
    ``row_id, label`` of all valid images. Only the picked images are shuffled:
    the choice sees no image, and a second scan fetches what it picked."""
    valid = checked_images(raw).where(F.size("_reasons") == 0)
    picked = choose(valid.select(F.col("image_id").alias("row_id"), "label")).select(
        F.col("row_id").alias("image_id"))
    return prepare_examples(raw.join(picked, "image_id", "left_semi"))


def quarantined_images(raw: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Rows that cannot become examples, with all their reasons joined:
    ``image_id, split, reasons``."""
    return quarantine_from_checked(checked_images(raw, num_classes))


def unflatten(examples: DataFrame, height: int = IMAGE_HEIGHT, width: int = IMAGE_WIDTH,
              col: str = "features") -> DataFrame:
    """``row_id, matrix``: ``height`` rows of ``width`` values each."""
    def cut(vec: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(height - 1)),
                           lambda r: F.slice(vec, r * width + 1, F.lit(width)))

    # The vector is bound as an element of its own: named inside ``cut``, the
    # expression behind it would be computed anew for every row of the matrix.
    return examples.select("row_id", F.transform(F.array(col), cut)[0].alias("matrix"))


def slice_targets(examples: DataFrame, n: int = 2) -> DataFrame:
    """Keep the first ``n`` target entries; other classes become all zeros."""
    return examples.withColumn("target", F.slice("target", 1, n))


def exactly_one_hot(target: Column) -> Column:
    return (F.size(F.filter(target, lambda v: v == 1.0)) == 1) & F.forall(
        target, lambda v: (v == 0.0) | (v == 1.0))


def filter_two_classes(examples: DataFrame, n: int = 2) -> DataFrame:
    """Examples whose target cut to ``n`` entries is still one-hot: the
    classes ``0..n-1`` with ``n``-wide targets."""
    return slice_targets(examples, n).where(exactly_one_hot(F.col("target")))


def label_distribution(raw: DataFrame) -> DataFrame:
    """Distinct images per split and stored label (null label is a group),
    with each group's share of its split."""
    from pyspark.sql import Window
    counts = distinct_images(raw).groupBy("split", "label").agg(F.count("*").alias("images"))
    total = F.sum("images").over(Window.partitionBy("split"))
    return counts.select("split", "label", "images",
                         (F.col("images") / total).alias("share"))


def dataset_sizes(examples: DataFrame, n: int = 2) -> DataFrame:
    """Examples per split for the full and the ``n``-class data sets, in one
    pass: ``dataset, split, examples``; an empty split counts 0."""
    small = F.col("label").between(0, n - 1)
    row = examples.agg(
        F.count_if(F.col("split") == "train").alias("all_train"),
        F.count_if(F.col("split") == "test").alias("all_test"),
        F.count_if((F.col("split") == "train") & small).alias("two_train"),
        F.count_if((F.col("split") == "test") & small).alias("two_test"),
    )
    def entry(dataset: str, split: str, col: str) -> Column:
        return F.struct(F.lit(dataset).alias("dataset"), F.lit(split).alias("split"),
                        F.col(col).alias("examples"))

    stacked = row.select(F.explode(F.array(
        entry("all", "train", "all_train"), entry("all", "test", "all_test"),
        entry("two_class", "train", "two_train"), entry("two_class", "test", "two_test"),
    )).alias("r"))
    return stacked.select(F.col("r.dataset").alias("dataset"), F.col("r.split").alias("split"),
                          F.col("r.examples").cast("bigint").alias("examples"))


def target_label(target: Column) -> Column:
    """Class of a one-hot target: position of its first maximum."""
    return first_argmax(target)
