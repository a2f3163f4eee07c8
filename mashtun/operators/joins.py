"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe, many-to-one join of `df` to `lookup`, which must have one row per key.

    Adaptive query execution splits a skewed key only if the join has its own shuffles. The lookup typically comes
    from an aggregation on the same columns, whose shuffle the join would reuse, so the join key is wrapped in
    a struct. A lookup that turns out to be small is still broadcast.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")


def with_ids_in(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter a large table to the ids in `batch` with a left semi join.

    An outer or anti join would shuffle the whole table to look up a few ids. Applying this first lets Spark
    filter the table without a shuffle whenever the batch is small enough to broadcast.
    """
    return table.join(batch.select("id").distinct(), "id", "left_semi")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Followed by a single aggregation, this combines metrics per key without a chain of outer joins.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
