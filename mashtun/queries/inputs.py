"""Helpers that load the input tables and create temporary lakes seeded from them."""

from pyspark.sql import DataFrame, SparkSession

from mashtun.lake import Lake
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.paged import RecordedSource
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import write_silver
from mashtun.sources.tables import load_table


def bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed bronze records: `seq`, `run_ts`, `landed_at` and the source fields."""
    return load_table(spark, data_dir, "bronze_records")


def bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived page files: `path`, `written_at` and `content`."""
    return load_table(spark, data_dir, "bronze_files")


def silver_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver table written by a previous run."""
    return load_table(spark, data_dir, "silver_stored")


def api_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extraction runs: `run_id`, `feed`, `run_ts`, `per_page` and `meta_body`."""
    return load_table(spark, data_dir, "api_runs")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API response log, which records every attempt of every page request."""
    return load_table(spark, data_dir, "api_responses")


def recorded_source(spark: SparkSession, data_dir: str) -> RecordedSource:
    """Create a source that replays the feeds from the API response log."""
    return RecordedSource(api_runs(spark, data_dir), api_responses(spark, data_dir))


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake.under(Scratch(spark, "lake").path("lake"))


def lake_with_page_files(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with the archived page files restored to their original bronze directories."""
    lake = new_lake(spark)
    restore_page_files(bronze_files(spark, data_dir), lake.bronze)
    return lake


def lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake seeded with the stored silver table, partitioned by location."""
    lake = new_lake(spark)
    write_silver(silver_stored(spark, data_dir), lake.silver)
    return lake
