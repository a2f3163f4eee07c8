"""Distributed file listing as a DataFrame. Executors both list and read the files, so unlike with Spark's built-in
file sources, the full listing is never held on one machine.

Tasks access the files through PyArrow, which supports local folders, HDFS and the common object stores.
"""

import os
import re
import sys
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from mashtun.functions.numbers import total
from mashtun.sources import filesystem, tables
from mashtun.sources.scratch import Scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum folders a task lists per input folder before it returns the rest to be redistributed.
FOLDERS_PER_WALK = 1024

# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10
_TASK_BYTES = 256 << 20
_BATCH_BYTES = 2 << 20
_THREADS = 8
_ENTRIES_PER_BATCH = 1_000
# A null `bytes` marks a folder that has not been listed yet.
_ENTRY_SCHEMA = pa.schema(
    [("file", pa.string()), ("bytes", pa.int64()), ("modified_ms", pa.int64())]
)


def list_files(
    spark: SparkSession,
    root: str,
    scratch: Scratch,
    predicate: Column,
    start: Sequence[str] = ("",),
) -> tuple[DataFrame, int]:
    """Recursively list files matching `predicate` in a root's `start` folders, with their estimated read cost.

    Each row has the relative path as `file`, plus `bytes` and `modified_ms`. Names that Spark treats as hidden, such
    as those starting with `.` or `_`, are skipped. A missing folder is treated as empty.
    """
    walk = partial(_walk, uri=arrow_uri(spark, root), budget=FOLDERS_PER_WALK)
    is_folder, listings = col("bytes").isNull(), []
    pending = tables.constant_table(
        spark, [{"file": folder} for folder in start], "file string"
    )
    cost = 0
    while True:
        entries, metrics = scratch.stage_and_measure(
            pending.mapInArrow(walk, from_arrow_schema(_ENTRY_SCHEMA)).where(
                is_folder | predicate
            ),
            count_if(is_folder).alias("folders"),
            estimate_read_cost(~is_folder).alias("cost"),
        )
        listings.append(entries.where(~is_folder))
        cost += metrics["cost"]
        if not metrics["folders"]:
            return reduce(DataFrame.union, listings), cost
        num_partitions = min(
            metrics["folders"], 4 * spark.sparkContext.defaultParallelism
        )
        pending = (
            entries.where(is_folder).select("file").repartition(num_partitions, "file")
        )


def estimate_read_cost(counts: Column) -> Column:
    """Sum the read cost, in bytes, of the listed files matching the `counts` predicate; 0 if none match."""
    return total(when(counts, col("bytes") + _OPEN_COST_BYTES))


def with_contents(
    files: DataFrame, root: str, cost: int = 0, skip_retired: bool = False
) -> DataFrame:
    """Add binary `content` to a batch or streaming file listing. Only the listing is shuffled, not the content.

    A file deleted since it was listed fails the job unless `skip_retired` is set. A missing root always fails the
    job, because it may indicate a missing mount.
    """
    spark = files.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, cost // _TASK_BYTES)
    schema = files.withColumn("content", lit(b"")).schema
    read = partial(_read, uri=arrow_uri(spark, root), skip_retired=skip_retired)
    return files.repartition(num_partitions, "file").mapInArrow(read, schema)


def write_files(uri: str, files: Iterable[tuple[str, bytes]]) -> None:
    """Write files under a root from within a task. Each file is written atomically."""
    fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
    for name, content in files:
        folder = f"{base_path}/{name}".rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, f"{base_path}/{name}")


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI for PyArrow, which supports neither ViewFS mounts nor the s3a and s3n schemes."""
    return re.sub(r"^s3[an]:", "s3:", filesystem.physical_uri(spark, path))


class FileLedger:
    """Append-only log of the files a job has processed and their metadata, identified by `key`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.entries = f"{filesystem.literal(path)}/entry=*"

    def is_empty(self) -> bool:
        """Return whether the ledger has no entries."""
        return not filesystem.has_partitions(self._spark, self._path, "entry")

    def read(self, schema: str) -> DataFrame:
        """Read the columns in `schema` from all ledger entries."""
        return tables.read_table(
            self._spark, self._path, f"{schema}, entry string"
        ).drop("entry")

    def unseen(self, files: DataFrame) -> DataFrame:
        """Return the files that are not in the ledger."""
        return files.join(self.read("key string"), "key", "left_anti")

    def with_seen(self, files: DataFrame) -> DataFrame:
        """Add a `seen` column that flags the files already in the ledger."""
        seen_keys = self.read("key string").distinct().withColumn("seen", lit(True))
        return files.join(seen_keys, "key", "left").fillna(False, ["seen"])

    def add(self, rows: DataFrame) -> None:
        """Append files to the ledger. Partial output from a failed call is never read."""
        entry = rows.withColumn("entry", lit(uuid.uuid4().hex))
        tables.replace_partitions(entry, self._path, ["entry"], cluster=False)


def _walk(
    batches: Iterator[pa.RecordBatch], uri: str, budget: int
) -> Iterator[pa.RecordBatch]:
    fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)

    def walk_folder(root: str) -> Iterator[dict]:
        queue = deque([root])
        remaining_budget = budget - 1
        while queue:
            folder = queue.popleft()
            for entry in _iter_entries(fs, f"{base_path}/{folder}"):
                if _is_hidden(entry.base_name):
                    continue
                name = f"{folder}/{entry.base_name}" if folder else entry.base_name
                if entry.is_file:
                    yield {
                        "file": name,
                        "bytes": entry.size,
                        "modified_ms": entry.mtime_ns // 1_000_000,
                    }
                elif entry.type == pyarrow.fs.FileType.Directory and remaining_budget:
                    queue.append(name)
                    remaining_budget -= 1
                elif entry.type == pyarrow.fs.FileType.Directory:
                    yield {"file": name}

    entries = (
        entry
        for batch in batches
        for root in batch["file"].to_pylist()
        for entry in walk_folder(root)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)


def _iter_entries(
    fs: pyarrow.fs.FileSystem, folder: str
) -> Iterator[pyarrow.fs.FileInfo]:
    """Yield a folder's direct children. PyArrow only lists eagerly, so local or mounted folders use `os.scandir`."""
    if (
        fs.type_name == "local"
        and fs.get_file_info(folder).type == pyarrow.fs.FileType.Directory
    ):
        with suppress(FileNotFoundError), os.scandir(folder.encode()) as entries:
            for chunk in batched(entries, _ENTRIES_PER_BATCH):
                yield from fs.get_file_info([entry.path.decode() for entry in chunk])
    else:
        yield from fs.get_file_info(
            pyarrow.fs.FileSelector(folder, allow_not_found=True)
        )


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _read(
    batches: Iterator[pa.RecordBatch], uri: str, skip_retired: bool
) -> Iterator[pa.RecordBatch]:
    fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)

    def read_file(name: str, buffer: bytearray) -> bytes | bytearray | None:
        try:
            with fs.open_input_file(f"{base_path}/{name}") as file:
                # The file may have been replaced since it was listed.
                fully_read = 0 < len(buffer) == file.size() and file.readinto(
                    buffer
                ) == len(buffer)
                return buffer if fully_read else file.read_at(file.size(), 0)
        except FileNotFoundError:
            if (
                skip_retired
                and fs.get_file_info(base_path).type == pyarrow.fs.FileType.Directory
            ):
                return None
            raise

    # Small file reads are dominated by I/O latency, so run them concurrently.
    with ThreadPoolExecutor(_THREADS) as pool:
        for chunk in (chunk for batch in batches for chunk in _split_by_size(batch)):
            # Each thread retains its peak memory allocation, so preallocate the buffers here for the workers to fill.
            buffers = map(bytearray, chunk["bytes"].to_pylist())
            contents = pa.array(
                list(pool.map(read_file, chunk["file"].to_pylist(), buffers)),
                pa.binary(),
            )
            result = chunk.append_column("content", contents)
            yield result.filter(contents.is_valid()) if contents.null_count else result


def _split_by_size(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start, chunk_bytes = 0, 0
    for end, size in enumerate(files["bytes"].to_pylist(), start=1):
        chunk_bytes += size
        if (
            chunk_bytes >= _BATCH_BYTES
            or end - start == _ENTRIES_PER_BATCH
            or end == len(files)
        ):
            yield files[start:end]
            start, chunk_bytes = end, 0
