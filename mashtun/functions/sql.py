"""Helpers for writing column functions in SQL.

Each Column API operation is a call into the JVM, and a large expression needs thousands. The equivalent SQL string
needs only one.
"""

from collections.abc import Callable
from functools import update_wrapper
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr

_variable_counter = count()


class SqlFunction:
    """Decorator that turns a SQL builder into a column function. The builder's first argument names the input."""

    def __init__(self, sql: Callable[..., str]):
        self.sql = sql
        update_wrapper(self, sql)

    def __call__(self, value: Column, *options: object) -> Column:
        return call_function(
            "transform", array(value), expr(f"given -> {self.sql('given', *options)}")
        )[0]


def let(value: str, func: Callable[[str], str]) -> str:
    """Build SQL for `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    name = f"value_{next(_variable_counter)}"
    return f"transform(array({value}), {name} -> {func(name)})[0]"


def raw_literal(text: str) -> str:
    """Build a raw SQL string literal for a constant such as a regex. The text must not contain single quotes."""
    return f"r'{text}'"


def literal(text: str) -> str:
    """Build a SQL string literal that is safe for any text, including untrusted input."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def cumulative_sums(values: str, size: str) -> str:
    """Build SQL for the prefix sums of a `size`-element array. Avoids appending, which copies the result each time."""
    return f"""aggregate(sequence(0, CAST(log2(greatest({size}, 1)) AS INT)), {values}, (sums, step) ->
        transform(sums, (own, i) -> if(i < shiftleft(1, step), own, sums[i - shiftleft(1, step)] + own)))"""
