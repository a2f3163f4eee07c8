"""Helpers that prevent Catalyst from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return get(transform(F.array(value), func), 0)


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array. Avoids appending, which would copy the result per element."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x))
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return evaluate_once(values, scan)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a value in a generator to block filter pushdown, which would re-evaluate it in each downstream filter."""
    return explode(F.array(value))
