"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage and, unlike caching, survives executor loss.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from mashtun.errors import MashtunError
from mashtun.sources import filesystem
from mashtun.sources.tables import read_table, write_and_measure


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise MashtunError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mashtun-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique scratch directory under the shared checkpoint directory, or under `parent`.

    As a context manager, it is deleted on exit. Otherwise it is retained so that results can be read lazily.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self._spark = spark
        self.name = f"mashtun-{purpose}-{uuid.uuid4().hex}"
        self._folder = filesystem.qualify_path(
            spark, f"{parent or shared_folder(spark)}/{self.name}"
        )
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def path(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return f"{self._folder}/{name}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back to truncate its lineage."""
        path = self._next_table()
        df.write.parquet(path)
        return read_table(self._spark, path, df.schema)

    def stage_and_measure(
        self, df: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize `df` like `stage`, and also return the named metrics observed during the write."""
        path = self._next_table()
        metric_values = write_and_measure(df, path, *metrics)
        return read_table(self._spark, path, df.schema), metric_values

    def discard(self) -> None:
        """Delete this scratch directory and its contents."""
        fs, hadoop_path = filesystem.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def _next_table(self) -> str:
        self._tables += 1
        return self.path(f"table-{self._tables}")
