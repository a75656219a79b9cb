"""Hidden-layer activations.

An :class:`Activation` carries a vectorised NumPy function and its slope, used
inside the Arrow kernels, and optionally the same function as a Spark column
lambda, used when an activation is applied on its own as a SQL expression.
Callers may pass their own activation to training and scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _sigmoid(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def _sigmoid_slope(z: np.ndarray) -> np.ndarray:
    s = _sigmoid(z)
    return s * (1.0 - s)


def _tanh_slope(z: np.ndarray) -> np.ndarray:
    t = np.tanh(z)
    return 1.0 - t * t


@dataclass(frozen=True)
class Activation:
    """An element-wise activation ``fn`` with derivative ``slope``, both taken
    at the pre-activation value."""

    name: str
    fn: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray]
    column_fn: Callable[[Column], Column] | None = None
    column_slope: Callable[[Column], Column] | None = None


def _sigmoid_col(v: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-v))


def _sigmoid_slope_col(v: Column) -> Column:
    s = _sigmoid_col(v)
    return s * (F.lit(1.0) - s)


def _tanh_slope_col(v: Column) -> Column:
    t = F.tanh(v)
    return F.lit(1.0) - t * t


SIGMOID = Activation("sigmoid", _sigmoid, _sigmoid_slope, _sigmoid_col, _sigmoid_slope_col)
TANH = Activation("tanh", np.tanh, _tanh_slope, F.tanh, _tanh_slope_col)

BUILT_IN = {"sigmoid": SIGMOID, "tanh": TANH}


def resolve(kind: str | Activation) -> Activation:
    """An activation from its name ('sigmoid' or 'tanh') or as given."""
    if isinstance(kind, Activation):
        return kind
    try:
        return BUILT_IN[kind]
    except KeyError:
        raise ValueError(f"unknown activation {kind!r}; use one of {sorted(BUILT_IN)}") from None


def sigmoid(z: np.ndarray) -> np.ndarray:
    """The output-layer activation, always a logistic sigmoid."""
    return _sigmoid(z)
