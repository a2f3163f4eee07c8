"""Queries that track changes to the brewery directory across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from mashtun.operators import history
from mashtun.plans import history_tables, housekeeping
from mashtun.queries.inputs import bronze_records
from mashtun.sources.scratch import Scratch


def brewery_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each brewery's versions with their validity periods (SCD Type 2), and read them back."""
    path = Scratch(spark, "history").path("versions")
    return history_tables.write_version_history(bronze_records(spark, data_dir), path)


def gold_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold as of the end of each past day, partitioned by day, and read it back."""
    return history_tables.backfill_gold(
        bronze_records(spark, data_dir), Scratch(spark, "history").path("gold")
    )


def bronze_expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three-day retention to bronze, keeping older records that silver needs, and report on each run date."""
    return housekeeping.expire_history(
        bronze_records(spark, data_dir), Scratch(spark, "history").path("trimmed")
    )


def approx_running_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's ids, and estimate silver's growth from the sketches."""
    path = Scratch(spark, "history").path("sketches")
    history_tables.store_id_sketches(bronze_records(spark, data_dir), path)
    return history_tables.estimate_silver_growth(spark, path)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breweries added, removed or changed between consecutive daily snapshots."""
    return history.snapshot_diff(bronze_records(spark, data_dir))


def vanished_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breweries that are still in silver but missing from the latest snapshot."""
    return history.vanished_breweries(bronze_records(spark, data_dir))


def stale_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breweries whose silver row is stale because all their newer records are invalid."""
    return history.stale_survivors(bronze_records(spark, data_dir))


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return openings, closures and other brewery type changes by country."""
    return history.type_transitions(bronze_records(spark, data_dir))


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report and retention rate as of each run."""
    return history.quality_report_history(bronze_records(spark, data_dir))


def snapshot_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose snapshot is missing or much smaller than recent snapshots."""
    return history.volume_alerts(bronze_records(spark, data_dir))
