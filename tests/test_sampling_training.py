"""Seeded sampling, the bold-driver rule, training, resuming, and learning
on synthetic digits that a network can separate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dendrite.functions.columns import uniform_hash, uniform_hash_value, uniform_hash_values
from dendrite.operators import  sampling
from dendrite.operators.backprop import EmptyBatchError


def test_hash_draws_agree_between_spark_and_python(spark):
    df = spark.range(50).select(uniform_hash("batch", 42, 1, F.col("id")).alias("u"), "id")
    for r in df.collect():
        assert r["u"] == uniform_hash_value("batch", 42, 1, r["id"])


def test_hash_draws_of_many_keys_agree_with_spark(spark):
    keys = [*range(-3, 40), 2 ** 62, None]
    df = spark.createDataFrame([(i, key) for i, key in enumerate(keys)], "at int, id long")
    drawn = df.select("at", uniform_hash("batch", 42, 1, F.col("id")).alias("u")).orderBy("at").collect()
    assert [r["u"] for r in drawn] == uniform_hash_values("batch:42:1", keys).tolist()
    assert uniform_hash_values("batch:42:1", []).tolist() == []


def test_sample_batch_ignores_partitioning(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").withColumnRenamed("vec_id", "row_id")
    a = {r[0] for r in sampling.sample_batch(emb.coalesce(1), 42, 1).select("row_id").collect()}
    b = {r[0] for r in sampling.sample_batch(emb.repartition(13), 42, 1).select("row_id").collect()}
    assert a == b and len(a) == 355
    assert sorted(a)[:8] == [1, 2, 3, 4, 5, 6, 7, 9]
    other = {r[0] for r in sampling.sample_batch(emb, 42, 2).select("row_id").collect()}
    assert other != a
    assert sampling.sample_batch(emb, 42, 1, fraction=1.0).count() == emb.count()


def test_sample_n_is_exact(spark):
    df = spark.range(4).withColumnRenamed("id", "row_id")
    assert sampling.sample_n(df, 42, 15).count() == 4
    big = spark.range(1000).withColumnRenamed("id", "row_id")
    one = [r[0] for r in sampling.sample_n(big.repartition(7), 1, 15).collect()]
    two = [r[0] for r in sampling.sample_n(big.coalesce(1), 1, 15).collect()]
    assert len(set(one)) == 15 and sorted(one) == sorted(two)


def test_preview_takes_smallest_keys(spark):
    df = spark.range(10, 20).withColumnRenamed("id", "row_id")
    assert [r[0] for r in sampling.preview(df, 3).collect()] == [10, 11, 12]


def learnable_images(spark, rows, start=0):
    """Synthetic digits: hashed noise plus a bright stripe at every tenth
    pixel offset by the label, so classes are separable."""
    px = F.sequence(F.lit(0), F.lit(783))
    noise = lambda i: (F.conv(F.substring(F.md5(F.concat_ws(":", F.lit("px"), F.col("id"), i)), 1, 8), 16, 10)
                       .cast("bigint") % 160)
    label = (F.col("id") % 10).cast("int")
    flat = F.transform(px, lambda i: (noise(i) + F.when(i % 10 == label, 96).otherwise(0)).cast("int"))
    matrix = F.transform(F.sequence(F.lit(0), F.lit(27)), lambda r: F.slice(flat, r * 28 + 1, 28))
    return spark.range(start, start + rows).select(
        F.col("id").alias("image_id"), F.lit("train").alias("split"), F.lit(None).cast("bigint").alias("writer_id"),
        label.alias("label"), matrix.alias("image"))


def test_synthetic_digits_match_their_definition(spark):
    first = learnable_images(spark, 1).first()["image"][0][:4]
    assert first == [175, 133, 12, 84]
