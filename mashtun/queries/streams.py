"""Streaming queries. Each replays a full table in several batches, restarting the job after every batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from mashtun.fields import LOCATION, RUN_ORDER, SUMMARY_FIELDS
from mashtun.queries.inputs import (
    api_responses,
    api_runs,
    bronze_files,
    bronze_records,
    new_lake,
    silver_stored,
)
from mashtun.sources.bronze import read_landed_pages
from mashtun.sources.gold import read_gold
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import BASE_SCHEMA, read_silver
from mashtun.streaming import landing, layers, monitors
from mashtun.streaming.replay import replay_page_files, replay_table


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid, non-empty response exactly once as it arrives, and return the resulting bronze pages."""
    lake = new_lake(spark)
    replay_table(
        api_responses(spark, data_dir),
        lambda stream: landing.start_landing(stream, lake.bronze, lake.state),
    )
    return read_landed_pages(spark, lake.bronze).select(
        "run_id",
        "page",
        "attempt",
        "ingest_date",
        size("records").cast("long").alias("records"),
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track run progress as pages arrive, possibly out of order, and return the final status of every run."""
    runs_df = api_runs(spark, data_dir)
    output_dir = Scratch(spark, "progress")
    table_path = output_dir.path("progress")
    checkpoint = output_dir.path("checkpoint")
    replay_table(
        api_responses(spark, data_dir),
        lambda stream: landing.start_run_progress(
            stream, runs_df, table_path, checkpoint
        ),
    )
    return landing.read_run_progress(spark, table_path)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records into silver as page files arrive, and return the final table."""
    lake = new_lake(spark)
    replay_page_files(
        bronze_files(spark, data_dir),
        lambda stream: layers.start_silver_upserts(stream, lake.silver, lake.state),
    )
    return read_silver(spark, lake.silver, BASE_SCHEMA).select(
        *SUMMARY_FIELDS, "phone", "website_url", LOCATION
    )


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold counts from the record stream, and return the final table."""
    lake = new_lake(spark)
    replay_table(
        _records(spark, data_dir),
        lambda stream: layers.start_gold_counts(stream, lake.gold, lake.state),
    )
    return read_gold(spark, lake.gold)


def stream_new_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one announcement per brewery missing from the stored silver table, and return all announcements."""
    silver_df = silver_stored(spark, data_dir)
    output_dir = Scratch(spark, "announcements")
    table_path = output_dir.path("announcements")
    checkpoint = output_dir.path("checkpoint")
    replay_table(
        _records(spark, data_dir),
        lambda stream: monitors.start_announcing(
            stream, silver_df, table_path, checkpoint
        ),
    )
    return monitors.read_announcements(spark, table_path)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume, redeliveries, validity and lateness in 15-minute windows, and return the final metrics."""
    output_dir = Scratch(spark, "windows")
    table_path = output_dir.path("figures")
    checkpoint = output_dir.path("checkpoint")
    # Each replayed batch spans the full history, so shorter periods would only create more partition folders.
    start_query = partial(
        monitors.start_quality_windows,
        figures_path=table_path,
        checkpoint=checkpoint,
        period_hours=24,
    )
    replay_table(_records(spark, data_dir), start_query)
    return monitors.read_quality_windows(spark, table_path)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed records with only the columns that the streaming jobs use."""
    return bronze_records(spark, data_dir).select(
        *RUN_ORDER, "landed_at", *SUMMARY_FIELDS
    )
