"""Queries over the raw image table (``digit_images``).

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrite.operators import centroids, images, sampling
from dendrite.session import fresh_path, require_absent
from dendrite.sources.tables import read_table


def raw_images(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "digit_images")


def examples(spark: SparkSession, folder: str, keep: tuple[str, ...] = (), scaled: bool = True) -> DataFrame:
    """Valid distinct images as examples (``row_id, split, features, target,
    label``), optionally keeping more raw columns such as ``writer_id``."""
    return images.prepare_examples(raw_images(spark, folder), keep=tuple(keep), scaled=scaled)


def split_examples(spark: SparkSession, folder: str, split: str, scaled: bool = True) -> DataFrame:
    """Examples of one split. Copies of an image are identical, so the split
    filter runs before de-duplication and reaches the Parquet scan."""
    raw = raw_images(spark, folder).where(F.col("split") == split)
    return images.prepare_examples(raw, scaled=scaled)


def prepare_examples(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the examples as one table per split (``output/examples/
    split=...``) and the quarantined rows with their reasons
    (``output/quarantine``); return the written examples."""
    path = output or fresh_path(spark, "examples")
    require_absent(spark, path)
    # Both outputs come from one de-duplicated, checked pass over the images.
    checked = images.checked_images(raw_images(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        images.examples_from_checked(checked).write.partitionBy("split").parquet(f"{path}/examples")
        images.quarantine_from_checked(checked).write.parquet(f"{path}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{path}/examples").select("row_id", "split", "features", "target", "label")


def validate_images(spark: SparkSession, folder: str) -> DataFrame:
    return images.validate_images(raw_images(spark, folder))


def flatten_images(spark: SparkSession, folder: str) -> DataFrame:
    return images.flatten_images(raw_images(spark, folder))


def scale_features(spark: SparkSession, folder: str, divisor: float = 255) -> DataFrame:
    return images.scale_features(images.flatten_images(raw_images(spark, folder)), divisor)


def one_hot_labels(spark: SparkSession, folder: str, num_classes: int | None = 10) -> DataFrame:
    return images.one_hot_labels(raw_images(spark, folder), num_classes)


def unflatten_vectors(spark: SparkSession, folder: str, height: int = 28, width: int = 28) -> DataFrame:
    return images.unflatten(examples(spark, folder), height, width)


def slice_targets(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return images.slice_targets(examples(spark, folder), n).select("row_id", "label", "target")


def filter_two_classes(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return images.filter_two_classes(examples(spark, folder), n).select(
        "row_id", "split", "label", "features", "target")


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return images.label_distribution(raw_images(spark, folder))


def dataset_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return images.dataset_sizes(examples(spark, folder))


def class_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return centroids.class_centroids(split_examples(spark, folder, "train"))


def nearest_centroid_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return centroids.nearest_centroid_report(split_examples(spark, folder, "train"),
                                             split_examples(spark, folder, "test"))


def sample_batch(spark: SparkSession, folder: str, seed: int = 42, epoch: int = 1,
                 fraction: float = 0.7) -> DataFrame:
    train = split_examples(spark, folder, "train")
    return sampling.sample_batch(train, seed, epoch, fraction).select("row_id")


def sample_n(spark: SparkSession, folder: str, seed: int = 42, n: int = 15) -> DataFrame:
    test = split_examples(spark, folder, "test")
    return sampling.sample_n(test.select("row_id", "label"), seed, n)


def preview_examples(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    train = raw_images(spark, folder).where(F.col("split") == "train")
    return images.examples_of(train, lambda rows: sampling.preview(rows, n)).select("row_id", "features", "target")


# DuckDB statements over the raw tables that state what the queries above
# return. Tests compare each query with its statement.

DISTINCT_IMAGES_CTE = """
distinct_images as (
    select * from digit_images
    qualify row_number() over (partition by image_id order by ingested_at) = 1
)"""

IMAGE_REASONS_CTE = DISTINCT_IMAGES_CTE + """,
checked as (
    select *, list_filter([
        case when image is null then 'null_image' end,
        case when image is not null and not (len(image) = 28 and coalesce(list_bool_and(
            list_transform(image, lambda r: coalesce(len(r) = 28, false))), false)) then 'bad_shape' end,
        case when image is not null and coalesce(list_bool_or(list_transform(image, lambda r:
            coalesce(list_bool_or(list_transform(r, lambda v: v is null)), false))), false) then 'null_level' end,
        case when image is not null and coalesce(list_bool_or(list_transform(image, lambda r:
            coalesce(list_bool_or(list_transform(r, lambda v: coalesce(v < 0 or v > 255, false))), false))),
            false) then 'level_out_of_range' end,
        case when label is null then 'null_label' end,
        case when label is not null and label not between 0 and 9 then 'label_out_of_range' end
    ], lambda x: x is not null) as reasons
    from distinct_images
)"""

VALIDATE_IMAGES_SQL = "with " + IMAGE_REASONS_CTE + """
select image_id, split, unnest(reasons) as reason from checked where len(reasons) > 0
"""

EXAMPLES_CTE = IMAGE_REASONS_CTE + """,
examples as (
    select image_id as row_id, split,
           list_transform(flatten(image), lambda v: cast(cast(v / 255.0 as float) as double)) as features,
           list_transform(range(10), lambda c: case when c = label then 1.0 else 0.0 end) as target,
           label
    from checked where len(reasons) = 0
)"""

PREPARE_EXAMPLES_SQL = "with " + EXAMPLES_CTE + """
select row_id, split, features, target, label from examples
"""

FLATTEN_IMAGES_SQL = "with " + DISTINCT_IMAGES_CTE + """
select image_id as row_id, flatten(image) as pixels from distinct_images where image is not null
"""

ONE_HOT_LABELS_SQL = "with " + DISTINCT_IMAGES_CTE + """
select image_id as row_id, label,
       list_transform(range(10), lambda c: case when c = label then 1.0 else 0.0 end) as target
from distinct_images where label between 0 and 9
"""

SLICE_TARGETS_SQL = "with " + EXAMPLES_CTE + """
select row_id, label, target[1:2] as target from examples
"""

FILTER_TWO_CLASSES_SQL = "with " + EXAMPLES_CTE + """
select row_id, split, label, features, target[1:2] as target
from examples where list_sum(target[1:2]) = 1.0
"""

LABEL_DISTRIBUTION_SQL = """
with g as (
    select split, label, count(distinct image_id) as images from digit_images group by split, label
)
select split, label, images, images / sum(images) over (partition by split) as share from g
"""

DATASET_SIZES_SQL = "with " + EXAMPLES_CTE + """,
sets as (select * from (values ('all', 'train'), ('all', 'test'), ('two_class', 'train'),
                               ('two_class', 'test')) as t(dataset, split))
select s.dataset, s.split, cast(count(e.row_id) as bigint) as examples
from sets s left join examples e
  on e.split = s.split and (s.dataset = 'all' or e.label in (0, 1))
group by s.dataset, s.split
"""

SAMPLE_BATCH_SQL = "with " + EXAMPLES_CTE + """
select row_id from examples
where split = 'train'
  and ('0x' || substr(md5(concat_ws(':', 'batch', 42, 1, row_id)), 1, 8))::bigint / 4294967296.0 < 0.7
"""

SAMPLE_N_SQL = "with " + EXAMPLES_CTE + """
select row_id, label from examples where split = 'test'
order by ('0x' || substr(md5(concat_ws(':', 'pick', 42, row_id)), 1, 8))::bigint, row_id
limit 15
"""

PREVIEW_EXAMPLES_SQL = "with " + EXAMPLES_CTE + """
select row_id, features, target from examples where split = 'train' order by row_id limit 1
"""
