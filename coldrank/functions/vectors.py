"""Vector expressions on array<double> columns, evaluated inside the JVM.

Spark has no built-in dot product or norm for arrays, so these are higher-order
expressions (zip_with, aggregate, transform). Element-wise sums and means over
groups use MLlib's Summarizer, a partial aggregate: each task folds its rows
before the shuffle, so a user with millions of rows sends one vector per task.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_doubles(v) -> Column:
    """array<float> (or any numeric array) as array<double>."""
    return _c(v).cast("array<double>")


def dot(a, b) -> Column:
    """Sum of element-wise products of two equal-length arrays."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(v) -> Column:
    """Euclidean length of an array."""
    return F.sqrt(F.aggregate(_c(v), F.lit(0.0), lambda acc, x: acc + x * x))


def scale(v, s) -> Column:
    """Every element times s."""
    s = _c(s) if not isinstance(s, (int, float)) else F.lit(float(s))
    return F.transform(_c(v), lambda x: x * s)


def unit(v) -> Column:
    """v divided by its L2 norm, or v unchanged when the norm is 0."""
    n = l2_norm(v)
    return F.when(n > 0, F.transform(_c(v), lambda x: x / n)).otherwise(_c(v))


def zeros(d: int) -> Column:
    """An array of d zeros."""
    return F.array_repeat(F.lit(0.0), F.lit(int(d)))


def vector_sum(v) -> Column:
    """Aggregate: element-wise sum of array<double> values of a group (partial aggregation)."""
    return vector_to_array(Summarizer.sum(array_to_vector(_c(v))))


def running_vector_sum(v, window: WindowSpec) -> Column:
    """Element-wise sum of array<double> values over a window."""
    return vector_to_array(Summarizer.metrics("sum").summary(array_to_vector(_c(v))).over(window)["sum"])


def vector_mean(v) -> Column:
    """Aggregate: element-wise mean of array<double> values of a group (partial aggregation)."""
    return vector_to_array(Summarizer.mean(array_to_vector(_c(v))))
