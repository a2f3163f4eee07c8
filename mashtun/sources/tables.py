"""Helpers for reading and overwriting plain file-based tables."""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from mashtun.sources import filesystem

Schema = StructType | str

_SUCCESS = "_SUCCESS"
_PYTHON_BATCH_BYTES = 2 << 20
_OPEN_FILES_PER_TASK = 8


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the input table stored at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return spark.createDataFrame([], schema).limit(0)


def constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from literal rows without starting a Python worker."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last `replace_table` at this path completed, based on its `_SUCCESS` marker."""
    return filesystem.exists(spark, f"{path}/{_SUCCESS}")


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table. With a schema, partition values keep their type and a missing table reads as empty."""
    if schema is not None and not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    with listing_in_few_tasks(spark):
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(
            filesystem.literal(path)
        )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: Schema,
    column: str,
    values: Iterable[str],
    **options: str,
) -> DataFrame:
    """Read the given partitions without listing the rest of the table. Missing partitions are ignored."""
    folders = (
        filesystem.partition_folder(path, column, value)
        for value in sorted(set(values))
    )
    return read_folders(spark, path, schema, folders, **options)


def read_folders(
    spark: SparkSession,
    path: str,
    schema: Schema,
    folders: Iterable[str],
    **options: str,
) -> DataFrame:
    """Read the given directories with `scan`, skipping any that do not exist."""
    existing_folders = [
        folder for folder in folders if filesystem.exists(spark, folder)
    ]
    return (
        scan(spark, path, schema, existing_folders, **options)
        if existing_folders
        else empty_table(spark, schema)
    )


def scan(
    spark: SparkSession,
    path: str,
    schema: Schema,
    folders: Sequence[str],
    **options: str,
) -> DataFrame:
    """Read the given directories of a table. The `format` option defaults to Parquet."""
    with listing_in_few_tasks(spark):
        escaped_paths = list(map(filesystem.literal, folders))
        return spark.read.load(
            escaped_paths,
            schema=schema,
            basePath=path,
            **{"format": "parquet"} | options,
        )


def write_and_measure(
    rows: DataFrame, path: str, *metrics: Column, partition_by: Sequence[str] = ()
) -> dict:
    """Write a new Parquet table and return named aggregate metrics for its rows, without a second pass.

    The metrics are observed in the write tasks, so task retries are not double-counted.
    """
    observation = Observation()
    observed_df = _rebalance_by_partition(rows, partition_by).observe(
        observation, *metrics
    )
    _save(observed_df, observed_df.write.format("parquet"), path, partition_by)
    return observation.get


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire Parquet table at `path`, dropping any partitions not present in `rows`."""
    _overwrite(
        _rebalance_by_partition(rows, partition_by),
        path,
        partition_by,
        "static",
        "parquet",
    )


def replace_and_measure(
    rows: DataFrame, path: str, *metrics: Column, split_by: str
) -> dict:
    """Overwrite a table, partitioned by a low-cardinality column, and return metrics like `write_and_measure`.

    Each task keeps one file open per partition value, which avoids a shuffle and a sort.
    """
    observation = Observation()
    with _temporary_default_conf(
        rows.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_OPEN_FILES_PER_TASK),
    ):
        _overwrite(
            rows.observe(observation, *metrics), path, [split_by], "static", "parquet"
        )
    return observation.get


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    cluster: bool = True,
) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

    Each job writes to its own hidden staging directory, so files left by a failed job are never read or
    committed by a later job. This makes writing to a new partition the safe way to append.
    Pass `cluster=False` to skip the rebalance if the rows are already distributed for writing.
    """
    _overwrite(
        _rebalance_by_partition(rows, partition_by) if cluster else rows,
        path,
        partition_by,
        "dynamic",
        file_format,
    )


def _rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    scope: str,
    file_format: str,
) -> None:
    writer = (
        rows.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", scope)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
    _save(rows, writer, path, partition_by)


def _save(
    rows: DataFrame, writer: DataFrameWriter, path: str, partition_by: Sequence[str]
) -> None:
    if not partition_by:
        writer.save(path)
        return
    # Creating many partition directories is slow regardless of data size, so keep small writes parallel too.
    with _temporary_default_conf(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "8k",
    ):
        writer.partitionBy(*partition_by).save(path)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core instead of one task per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with _temporary_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        yield


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at a few megabytes, because Python workers retain the memory used by their largest batches.

    An existing session limit takes precedence if it is lower.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session_limit = spark.conf.get(conf_key, None)
    has_lower_limit = (
        session_limit is not None
        and _parse_byte_size(session_limit) < _PYTHON_BATCH_BYTES
    )
    with _temporary_conf(
        spark, conf_key, session_limit if has_lower_limit else str(_PYTHON_BATCH_BYTES)
    ):
        yield


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as `512k` or `1GB`, to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, conf_key: str, value: str
) -> Iterator[None]:
    """Set a Spark config for the duration of the block, unless the session already sets it."""
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    with _temporary_conf(spark, conf_key, value):
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, conf_key: str, value: str) -> Iterator[None]:
    """Set a Spark config for the duration of the block, then restore its previous state."""
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)
