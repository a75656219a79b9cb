"""Preparing raw images: validity rules, scaling, one-hot targets, the
two-class subset and the counts over them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dendrite.operators import images

F32 = 0.20000000298023224  # 51 / 255 rounded to single precision

RAW_SCHEMA = "image_id bigint, split string, writer_id bigint, label int, image array<array<int>>"


def tiny_raw(spark):
    # Made-up 2x2 images of three classes, with one repeated delivery.
    rows = [
        (0, "train", 1, 0, [[0, 255], [51, 0]]),
        (1, "train", 1, 1, [[255, 0], [0, 51]]),
        (2, "test", 2, 2, [[0, 0], [255, 255]]),
        (2, "test", 2, 2, [[0, 0], [255, 255]]),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_small_images_become_examples(spark):
    ex = images.prepare_examples(tiny_raw(spark), num_classes=3, height=2, width=2)
    rows = {r["row_id"]: r for r in ex.collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[0]["features"] == [0.0, 1.0, F32, 0.0]
    assert rows[1]["features"] == [1.0, 0.0, 0.0, F32]
    assert rows[2]["target"] == [0.0, 0.0, 1.0]
    two = {r["row_id"]: r["target"] for r in images.filter_two_classes(ex, 2).collect()}
    assert two == {0: [1.0, 0.0], 1: [0.0, 1.0]}


def odd_raw(spark):
    # Made-up raw rows, each breaking the validity rules in its own way.
    good = [[0] * 28 for _ in range(28)]
    short_row = [list(r) for r in good]
    short_row[5] = [0] * 27
    null_level = [list(r) for r in good]
    null_level[3][4] = None
    too_bright = [list(r) for r in good]
    too_bright[0][0] = 300
    both = [list(r) for r in null_level]
    both[1][1] = -1
    rows = [
        (10, "train", None, 3, good), (11, "train", 5, 3, None), (12, "test", 5, 3, good[:27]),
        (13, "test", 5, 3, short_row), (14, "train", 5, 3, null_level), (15, "train", 5, 3, too_bright),
        (16, "train", 5, None, good), (17, "test", 5, 11, good), (18, "train", 5, None, None),
        (19, "train", 6, 4, both), (10, "train", None, 3, good),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_validity_rules_name_every_broken_rule(spark):
    reasons = {}
    for r in images.validate_images(odd_raw(spark)).collect():
        reasons.setdefault(r["image_id"], set()).add(r["reason"])
    assert reasons == {
        11: {"null_image"}, 12: {"bad_shape"}, 13: {"bad_shape"}, 14: {"null_level"},
        15: {"level_out_of_range"}, 16: {"null_label"}, 17: {"label_out_of_range"},
        18: {"null_image", "null_label"}, 19: {"null_level", "level_out_of_range"},
    }
    kept = [r["row_id"] for r in images.prepare_examples(odd_raw(spark)).collect()]
    assert kept == [10]


def test_scaling_is_single_precision_for_every_level(spark):
    levels = list(range(256))
    df = spark.createDataFrame([(0, levels)], "row_id bigint, pixels array<int>")
    got = images.scale_features(df).first()["features"]
    want = (np.array(levels, dtype=np.float32) / np.float32(255)).astype(np.float64)
    assert got == want.tolist()


def test_flatten_keeps_irregular_shapes_and_null_levels(spark):
    flat = {r["row_id"]: r["pixels"] for r in images.flatten_images(odd_raw(spark)).collect()}
    assert 11 not in flat and 18 not in flat
    assert len(flat[12]) == 27 * 28 and len(flat[13]) == 28 * 28 - 1
    assert flat[14][3 * 28 + 4] is None


def test_one_hot_infers_width_and_drops_bad_labels(spark):
    out = images.one_hot_labels(odd_raw(spark)).collect()
    assert {len(r["target"]) for r in out} == {12}
    limited = images.one_hot_labels(odd_raw(spark), 10).collect()
    assert 17 not in {r["row_id"] for r in limited}
    assert all(sum(r["target"]) == 1.0 and r["target"][r["label"]] == 1.0 for r in limited)


def test_unflatten_restores_the_matrix(spark):
    ex = images.prepare_examples(tiny_raw(spark), num_classes=3, height=2, width=2)
    m = {r["row_id"]: r["matrix"] for r in images.unflatten(ex, 2, 2).collect()}
    assert m[0] == [[0.0, 1.0], [F32, 0.0]]


def test_label_distribution_counts_distinct_images(spark):
    dist = {(r["split"], r["label"]): r for r in images.label_distribution(odd_raw(spark)).collect()}
    assert dist[("train", 3)]["images"] == 4
    train_share = sum(r["share"] for (s, _), r in dist.items() if s == "train")
    assert train_share == pytest.approx(1.0)
    assert ("train", None) in dist


def test_dataset_sizes_report_empty_splits_as_zero(spark):
    ex = images.prepare_examples(tiny_raw(spark), num_classes=3, height=2, width=2)
    sizes = {(r["dataset"], r["split"]): r["examples"] for r in images.dataset_sizes(ex).collect()}
    assert sizes == {("all", "train"): 2, ("all", "test"): 1, ("two_class", "train"): 2,
                     ("two_class", "test"): 0}


def test_prepared_examples_from_tables_keep_their_laws(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/digit_images.parquet")
    ex = images.prepare_examples(raw)
    bad = ex.where(~F.forall("features", lambda v: (v >= 0) & (v <= 1))
                   | (F.aggregate("target", F.lit(0.0), lambda a, v: a + v) != 1.0)).count()
    assert bad == 0
    assert ex.count() == ex.select("row_id").distinct().count()
    invalid = images.validate_images(raw).select("image_id").distinct().count()
    distinct = raw.select("image_id").distinct().count()
    assert ex.count() + invalid == distinct


def test_only_repeated_images_are_sorted(spark):
    """Made-up 1 x 1 images: two have no id and are copies, two more share id 1."""
    def plan(frame):
        return frame._jdf.queryExecution().executedPlan().toString()

    schema = "image_id bigint, split string, label int, image array<array<int>>"
    rows = [(1, "train", 0, [[5]]), (2, "train", 1, [[6]]), (None, "test", 2, [[7]])]
    once = images.distinct_images(spark.createDataFrame(rows, schema))
    assert "Sort" not in plan(once) and once.count() == 3
    twice = images.distinct_images(spark.createDataFrame(rows + [rows[0], rows[2]], schema))
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(rows, key=str)
    assert "LeftSemi" in plan(twice)


def test_a_matrix_does_not_compute_its_vector_anew_for_each_row(spark):
    raw = tiny_raw(spark)
    matrix = images.unflatten(images.prepare_examples(raw, num_classes=3, height=2, width=2), 2, 2)
    assert "slice(transform(" not in matrix._jdf.queryExecution().optimizedPlan().toString()


def test_null_levels_are_found_beside_any_other_level(spark):
    """Made-up images of two rows; a level of 256 is what the search for nulls looks for."""
    made = {"": [[0, 255], [1, 2]], "null_level": [[0, None], [1, 2]], "level_out_of_range": [[0, 256], [1, 2]],
            "null_level,level_out_of_range": [[None, 256], [300, -1]], "bad_shape": [[], []], "null_image": None,
            "bad_shape,null_level": [None, [None, None]]}
    raw = spark.createDataFrame([(i, 1, image, why) for i, (why, image) in enumerate(made.items())],
                                "image_id bigint, label int, image array<array<int>>, why string")
    got = raw.select("why", F.array_join(images.violation_reasons(2, 2), ",").alias("found")).collect()
    assert {r["why"]: r["found"] for r in got} == {why: why for why in made}
