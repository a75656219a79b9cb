"""Repeatable sampling.

Every draw is a hash of the row key, the seed and the purpose, so a sample
depends only on its inputs and never on how rows are partitioned. A
Bernoulli sample is a plain filter that runs in the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrite.functions.columns import uniform_hash


def sample_batch(df: DataFrame, seed: int, epoch: int, fraction: float = 0.7,
                 key: str = "row_id") -> DataFrame:
    """Each row kept independently with probability ``fraction``; a fresh
    independent draw for every epoch."""
    if fraction >= 1.0:
        return df
    return df.where(uniform_hash("batch", seed, epoch, F.col(key)) < F.lit(float(fraction)))


def sample_blocks(blocks: DataFrame, seed: int, epoch: int, fraction: float = 0.7) -> DataFrame:
    """The sample that :func:`sample_batch` draws, for rows kept many to a block. The
    blocks only carry what to draw; the kernel that opens them leaves out the others."""
    if fraction >= 1.0:
        return blocks
    return blocks.withColumns({"draw": F.lit(f"batch:{seed}:{epoch}"), "share": F.lit(float(fraction))})


def sample_fraction(df: DataFrame, seed: int, fraction: float, purpose: str = "estimate",
                    key: str = "row_id") -> DataFrame:
    """A Bernoulli sample for purposes other than training batches."""
    if fraction >= 1.0:
        return df
    return df.where(uniform_hash(purpose, seed, F.col(key)) < F.lit(float(fraction)))


def sample_n(df: DataFrame, seed: int, n: int = 15, key: str = "row_id") -> DataFrame:
    """Exactly ``min(n, count)`` rows, each subset equally likely: the rows
    with the ``n`` smallest hash draws. Planned as a per-task top-n and a
    merge of those, so no task sees more than ``n`` rows per partition."""
    draw = uniform_hash("pick", seed, F.col(key))
    return df.withColumn("_draw", draw).orderBy("_draw", key).limit(n).drop("_draw")


def preview(df: DataFrame, n: int = 1, key: str = "row_id") -> DataFrame:
    """The ``n`` rows with the smallest keys."""
    return df.orderBy(key).limit(n)
