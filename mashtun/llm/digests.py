"""Compute digests of lists that may be too large to fit in a single row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, lit, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

_RANGE_BITS = 12
_ROWS_PER_BATCH = 10_000


def sha256_of_sorted(
    df: DataFrame, keys: Sequence[str], value_col: str, digest_col: str
) -> DataFrame:
    """Return the SHA-256 hex digest of each group's distinct integers, sorted ascending and joined by commas.

    The integers are bucketed into ranges, which are sorted and serialized in parallel. SHA-256 is sequential, so a
    group's ranges are then streamed through a single task, which holds one batch in memory at a time.
    """
    serialized = array_join(
        sort_array(collect_set(value_col)).cast("array<string>"), ","
    ).cast("binary")
    ranges_df = df.groupBy(
        *keys, shiftright(value_col, _RANGE_BITS).alias("_range")
    ).agg(serialized.alias("_spelt"))
    schema = df.select(*keys, lit(None).cast("string").alias(digest_col)).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_group_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for group_key, group_rows in groupby(rows, lambda row: row[:-1]):
            hasher = hashlib.sha256(next(group_rows)[-1])
            for row in group_rows:
                hasher.update(b"," + row[-1])
            yield *group_key, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_rows in batched(iter_group_digests(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*digest_rows))), schema=arrow_schema
            )

    sorted_df = ranges_df.repartition(*keys).sortWithinPartitions(*keys, "_range")
    return sorted_df.drop("_range").mapInArrow(hash_partition, schema)
