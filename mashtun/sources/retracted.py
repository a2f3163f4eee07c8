"""Archive of records from retracted runs. It is stored next to the silver table and survives table rebuilds.

    <silver>_retracted/run=<microseconds>/part-*.parquet

The original records remain in bronze. Every silver rebuild and merge excludes the runs archived here.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros

from mashtun.functions.dates import epoch_micros
from mashtun.operators.pages import run_timestamp
from mashtun.sources import filesystem, tables


def archive_run_records(
    records_df: DataFrame, silver_path: str, run_ts: datetime
) -> DataFrame:
    """Archive a run's raw or parsed records unchanged, unless already archived, and return the archived records."""
    spark = records_df.sparkSession
    run_micros = epoch_micros(run_ts)
    archive_path = filesystem.partition_folder(
        _root(silver_path), "run", str(run_micros)
    )
    if not tables.is_complete(spark, archive_path):
        tables.replace_table(
            records_df.filter(_belongs_to_runs(records_df, run_micros)), archive_path
        )
    return tables.read_table(spark, archive_path, records_df.schema)


def exclude_retracted(records_df: DataFrame, silver_path: str) -> DataFrame:
    """Filter out raw or parsed records whose run was retracted from the silver table."""
    retracted_runs = list_retracted_runs(records_df.sparkSession, silver_path)
    if not retracted_runs:
        return records_df
    return records_df.filter(
        ~_belongs_to_runs(records_df, *retracted_runs)
        | run_timestamp(records_df).isNull()
    )


def list_retracted_runs(spark: SparkSession, silver_path: str) -> list[int]:
    """Return the sorted timestamps of retracted runs, in epoch microseconds."""
    return sorted(
        map(int, filesystem.partition_values(spark, _root(silver_path), "run"))
    )


def list_archived_run_folders(spark: SparkSession, silver_path: str) -> list[str]:
    """Return the archive directories of retracted runs."""
    return filesystem.entries(spark, _root(silver_path), "run=*")


def _belongs_to_runs(records_df: DataFrame, *run_micros: int) -> Column:
    """Match records by run timestamp. The column is not cast, so Parquet can skip row groups using their statistics."""
    return run_timestamp(records_df).isin(
        *(timestamp_micros(lit(micros)) for micros in run_micros)
    )


def _root(silver_path: str) -> str:
    return f"{silver_path.rstrip('/')}_retracted"
