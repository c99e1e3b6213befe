"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it in branches or lambdas."""
    return F.transform(F.array(value), func)[0]


def has_no_nulls(array: Column) -> Column:
    """Return whether every element is non-null, or null if the array is null."""
    return F.forall(array, lambda element: element.isNotNull())
