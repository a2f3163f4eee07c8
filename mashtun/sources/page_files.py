"""Read and write page files: one JSON document per fetched page, in a folder tree of any depth."""

import re
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from mashtun.sources import filesystem
from mashtun.sources.listing import (
    FileLedger,
    arrow_uri,
    list_files,
    estimate_read_cost,
    with_contents,
    write_files,
)
from mashtun.sources.scratch import Scratch
from mashtun.sources.tables import empty_table, small_python_batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns that uniquely identify a page file.
FILE_KEY = ["path", "written_at"]

# Approximate micro-batch size when a stream processes a backlog of page files.
BATCH_BYTES = 64 << 30

# Matches the files that ingestion lands under the same root, which `bronze` reads. Never matches a restored file.
LANDED_FILE_PATTERN = (
    r"(?:\A|/)ingest_date=[0-9]{8}/load=[^/]+/part-[0-9]+-[0-9a-f-]{36}\.c[0-9]+\.txt\z"
)

_LISTED_SCHEMA = (
    "key string, file string, bytes long, path string, written_at timestamp"
)
_LISTS_PER_BATCH = 16

# Object stores cannot set a modification time, so a restored file encodes it in the file name.
_TIMESTAMP_MARKER = "@written="
_TIMESTAMP_SUFFIX_PATTERN = rf"{_TIMESTAMP_MARKER}(-?[0-9]+)((?:\.json)?)\z"

# Names that exceed the file system's length limit are split into nested folders with this marker.
_CONTINUATION_MARKER = "@/@"
_MAX_NAME_BYTES = 200

# Characters that would hide a restored file from Spark, allow path traversal, or be parsed as a glob or partition.
_UNSAFE_CHAR_PATTERN = re.compile(
    r"[%:@=\\*?\[\]{}\x00-\x1f]|(?<![^/])[/._]|\.(?=_COPYING_)"
)


def read_page_files(
    spark: SparkSession, root: str, exclude: DataFrame | None = None
) -> DataFrame:
    """Read each page file under `root`, even if empty, as a row of relative `path`, `written_at` and `content`.

    Files whose `path` and `written_at` are in `exclude` are not opened. Files are listed eagerly, at call time.
    """
    files, cost = list_page_files(spark, root, Scratch(spark, "listing"))
    files_to_read = (
        files if exclude is None else files.join(exclude, FILE_KEY, "left_anti")
    )
    return open_page_files(files_to_read, root, cost).drop("file")


def list_page_files(
    spark: SparkSession, root: str, scratch: Scratch
) -> tuple[DataFrame, int]:
    """List page files under a root without opening them. Return the `with_file_metadata` rows and their read cost."""
    files, cost = list_files(
        spark, root, scratch, ~col("file").rlike(LANDED_FILE_PATTERN)
    )
    return with_file_metadata(files, lit(True)), cost


def with_file_metadata(files: DataFrame, is_page_file: Column) -> DataFrame:
    """Add a change detection `key` to listed files, plus `path` and `written_at` for page files."""
    name = col("file")
    encoded_micros = regexp_extract(name, _TIMESTAMP_SUFFIX_PATTERN, 1).try_cast("long")
    escaped = replace(
        regexp_replace(name, _TIMESTAMP_SUFFIX_PATTERN, "$2"),
        lit(_CONTINUATION_MARKER),
        lit(""),
    )
    path = coalesce(when(encoded_micros.isNotNull(), percent_decode(escaped)), name)
    written_micros = when(
        is_page_file, coalesce(encoded_micros, col("modified_ms") * 1000)
    )
    return files.select(
        concat_ws(":", "bytes", written_micros, name).alias("key"),
        "file",
        "bytes",
        when(is_page_file, path).alias("path"),
        timestamp_micros(written_micros).alias("written_at"),
    )


def percent_decode(name: Column) -> Column:
    """Decode the percent escapes in a name, returning null if they are malformed."""
    return try_url_decode(replace(name, lit("+"), lit("%2B")))


def open_page_files(
    files: DataFrame,
    root: str,
    cost: int | None = None,
    skip_retired: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read files from `with_file_metadata`, returning `file`, `path`, `written_at`, the `carry` columns and `content`.

    A `cost` of 0 means there are no files to read.
    """
    columns = "file", *FILE_KEY, *carry
    if cost == 0:
        return empty_table(
            files.sparkSession,
            files.select(*columns).schema.toNullable().add("content", "string"),
        )
    loaded_files = with_contents(
        files.select("bytes", *columns), root, cost or 0, skip_retired
    )
    return loaded_files.select(*columns, col("content").cast("string").alias("content"))


def register_new_files(
    spark: SparkSession,
    root: str,
    ledger_path: str,
    max_bytes_per_batch: int = BATCH_BYTES,
) -> None:
    """Add new page files under a root to the ledger, split into listings that each cover part of a micro-batch."""
    ledger = FileLedger(spark, ledger_path)
    with Scratch(spark, "arrivals") as scratch:
        files, cost = list_page_files(spark, root, scratch)
        if not ledger.is_empty():
            files, metrics = scratch.stage_and_measure(
                ledger.unseen(files), estimate_read_cost(lit(True)).alias("cost")
            )
            cost = metrics["cost"]
        if cost:
            ledger.add(
                files.repartition(
                    1 + cost * _LISTS_PER_BATCH // max_bytes_per_batch, "key"
                )
            )


def stream_page_files(spark: SparkSession, root: str, ledger_path: str) -> DataFrame:
    """Stream `read_page_files` rows for the files found by `register_new_files`.

    The checkpoint tracks the listings rather than individual page files. A file deleted before it is processed is
    skipped, because its batch would otherwise fail on every restart.
    """
    reader = (
        file_stream(spark)
        .schema(_LISTED_SCHEMA)
        .option("maxFilesPerTrigger", _LISTS_PER_BATCH)
    )
    return open_page_files(
        reader.parquet(FileLedger(spark, ledger_path).entries), root, skip_retired=True
    ).drop("file")


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age."""
    return spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )


def restore_page_files(files: DataFrame, root: str) -> None:
    """Restore page files from an archive table to a folder tree that `read_page_files` reads as the same rows.

    The executors write the files. Each write is atomic and idempotent.
    """
    _write_page_files(
        files.withColumn("file", lit("")),
        root,
        lambda _, name, content: [(name, content)],
    )


def rewrite_page_files(files: DataFrame, root: str) -> None:
    """Overwrite loaded page files with their new `content`, preserving version order.

    A file versioned by its modification time would become the latest if overwritten. Its content is instead written
    to a file with the original timestamp in its name, and the original is replaced with an empty JSON array.
    """

    def get_outputs(
        original_name: str, encoded_name: str, content: bytes
    ) -> list[tuple[str, bytes]]:
        return [(encoded_name, content)] + [(original_name, b"[]")] * (
            original_name != encoded_name
        )

    _write_page_files(files, root, get_outputs)


def _write_page_files(
    files: DataFrame,
    root: str,
    get_outputs: Callable[[str, str, bytes], list[tuple[str, bytes]]],
) -> None:
    filesystem.make_folder(files.sparkSession, root)
    uri = arrow_uri(files.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            original_names, paths, timestamps = (
                column.to_pylist() for column in batch.columns[:3]
            )
            contents = (content.as_py() for content in batch.columns[3])
            outputs_per_file = map(
                get_outputs,
                original_names,
                map(_encode_file_name, paths, timestamps),
                contents,
            )
            write_files(
                uri, (output for outputs in outputs_per_file for output in outputs)
            )
            yield pa.record_batch({"files": [batch.num_rows]})

    rows = files.select(
        "file", "path", unix_micros("written_at"), col("content").cast("binary")
    )
    with small_python_batches(files.sparkSession):
        rows.mapInArrow(write_batches, "files long").write.format("noop").mode(
            "append"
        ).save()


def _encode_file_name(path: str, micros: int) -> str:
    escaped = _UNSAFE_CHAR_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", path)
    stem = escaped.removesuffix(".json")
    return f"{'/'.join(map(_split_long_name, stem.split('/')))}{_TIMESTAMP_MARKER}{micros}{escaped[len(stem):]}"


def _split_long_name(name: str) -> str:
    """Split a name into segments within file system length limits. A UTF-8 character is at most four bytes."""
    step = len(name) if len(name.encode()) <= _MAX_NAME_BYTES else _MAX_NAME_BYTES // 4
    return _CONTINUATION_MARKER.join(
        name[start : start + step] for start in range(0, len(name), max(step, 1))
    )
