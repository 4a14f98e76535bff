"""Activation functions as array-column expressions, evaluated inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def softmax(arr: Column) -> Column:
    """e^(x_i − max x) ÷ Σ e^(x_j − max x) over the whole array."""
    top = F.array_max(arr)
    shifted = F.transform(arr, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


ELEMENTWISE = {
    "sigmoid": lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)),
    "tanh": lambda x: F.tanh(x),
    # ln(1 + e^x), written so that large inputs do not overflow.
    "softplus": lambda x: F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x))),
    "linear": lambda x: x.cast("double"),
    "relu": lambda x: F.greatest(x, F.lit(0.0)),
}

NAMES = ["sigmoid", "tanh", "softplus", "linear", "relu", "softmax"]


def activate(arr: Column, fn: str) -> Column:
    """Apply ``fn`` (one of ``NAMES``) to an array of doubles."""
    if fn == "softmax":
        return softmax(arr)
    return F.transform(arr, ELEMENTWISE[fn])
