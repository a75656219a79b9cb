"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# Smoothing constant of the per-class precision, recall and F1 formulas.
METRIC_EPSILON = 1e-6

# Decision threshold of an independent class score; exactly 0.5 is negative.
SCORE_THRESHOLD = 0.5


def _as_col(part) -> Column:
    return part if isinstance(part, Column) else F.lit(str(part))


def uniform_hash(*parts) -> Column:
    """A repeatable draw in [0, 1): the first 8 hex digits of the md5 of the
    parts joined by ':' divided by 2^32. It depends only on the parts, never
    on partitioning, so samples and initial weights are reproducible."""
    text = F.concat_ws(":", *[_as_col(p).cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(TWO_POW_32)


def uniform_hash_value(*parts) -> float:
    """The plain Python twin of :func:`uniform_hash`."""
    text = ":".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / TWO_POW_32


def uniform_hash_values(start: str, keys: Iterable) -> np.ndarray:
    """:func:`uniform_hash_value` of ``start`` and each key; a null key adds no part."""
    texts = (start if key is None else f"{start}:{key}" for key in keys)
    heads = b"".join([hashlib.md5(text.encode()).digest()[:4] for text in texts])
    return np.frombuffer(heads, ">u4") / TWO_POW_32


def first_argmax(vec: Column) -> Column:
    """Zero-based position of the first maximum; ties go to the lowest."""
    return (F.array_position(vec, F.array_max(vec)) - 1).cast("int")


def one_hot(label: Column, num_classes: int) -> Column:
    """``num_classes`` doubles with 1.0 at ``label``."""
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda c: (c == label).cast("double"))


def threshold(scores: Column) -> Column:
    """1 where a class score exceeds one half, else 0."""
    return F.transform(scores, lambda p: (p > F.lit(SCORE_THRESHOLD)).cast("int"))


def half_squared_error(scores: Column, target: Column) -> Column:
    """0.5 times the squared error summed (not averaged) over classes."""
    squares = F.zip_with(scores, target, lambda p, y: (p - y) * (p - y))
    return F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v) * F.lit(0.5)


def has_nan(vec: Column) -> Column:
    return F.exists(vec, lambda v: F.isnan(v))


def to_single(v: Column) -> Column:
    """Round a double to the nearest single-precision float, held as double."""
    return v.cast("float").cast("double")


def smoothed_metrics(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    """Precision, recall and F1, each smoothed by METRIC_EPSILON so that an
    unseen class scores 0 instead of dividing by zero."""
    eps = F.lit(METRIC_EPSILON)
    precision = tp.cast("double") / (tp + fp + eps)
    recall = tp.cast("double") / (tp + fn + eps)
    f1 = F.lit(2.0) * precision * recall / (precision + recall + eps)
    return precision, recall, f1


def parse_double(text: Column) -> Column:
    """Text to double after trimming white space and carriage returns; 'nan'
    reads as NaN and anything unparseable as null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return trimmed.try_cast("double")
