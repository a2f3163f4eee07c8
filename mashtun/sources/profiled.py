"""Schema profiles of bronze files that a job has already read, stored so the quality gate need not rescan them."""

from pyspark.sql import DataFrame, SparkSession

from mashtun.lake import Lake
from mashtun.sources.listing import FileLedger

_SCHEMA = "key string, file string, path string, written_at timestamp, names array<string>, corrupt boolean, records long"


class FileProfileLedger(FileLedger):
    """Ledger of a lake's profiled files. Each file is recorded only by the first job that reads it."""

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, f"{lake.state}/profiled_files")

    def note(self, files_df: DataFrame, profiles_df: DataFrame) -> None:
        """Record the listed files with all their schema profiles, including files that have no profile."""
        self.add(files_df.select("key", "file").join(profiles_df, "file", "left"))

    def shapes(self) -> DataFrame:
        """Return all recorded schema profiles, each with the `key` of its file."""
        return self.read(_SCHEMA)
