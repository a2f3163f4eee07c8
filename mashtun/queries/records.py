"""Queries that filter, deduplicate, count and audit the parsed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from mashtun.fields import GOLD_DIMENSIONS, SOURCE_FIELDS, SUMMARY_FIELDS
from mashtun.operators import cleaning, counting, dedup, quality, sketches
from mashtun.plans import housekeeping
from mashtun.queries.inputs import bronze_records
from mashtun.sources.scratch import Scratch
from mashtun.sources.tables import read_table


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose id, name, city, state and country are all non-null and non-blank."""
    return cleaning.filter_valid_records(bronze_records(spark, data_dir)).select(
        "seq", *SOURCE_FIELDS
    )


def preview_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five arbitrary valid records. The scan stops as soon as they are found."""
    return cleaning.preview(bronze_records(spark, data_dir)).select(
        "seq", *SOURCE_FIELDS
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested valid records."""
    return cleaning.preview(
        bronze_records(spark, data_dir), order_by=[desc("seq")]
    ).select("seq", *SOURCE_FIELDS)


def dedup_any_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid records by id, keeping one arbitrary record intact."""
    return dedup.deduplicate(
        cleaning.filter_valid_records(bronze_records(spark, data_dir)).select(
            *SOURCE_FIELDS, "seq"
        )
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each id."""
    return dedup.latest_valid_records(bronze_records(spark, data_dir)).select(
        *SOURCE_FIELDS, "seq"
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct valid breweries by type, state and country."""
    return counting.count_by(
        dedup.latest_valid_records(bronze_records(spark, data_dir), GOLD_DIMENSIONS)
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze records."""
    return counting.row_count(bronze_records(spark, data_dir))


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of bronze records retained in silver."""
    layer_counts_df = quality.with_validation_result(
        quality.layer_sizes(bronze_records(spark, data_dir))
    )
    return layer_counts_df.select("bronze_records", "silver_records", "retention_pct")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records before and after the required-field filter, along with failures per field."""
    return quality.filter_audit(bronze_records(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records before and after deduplication, along with ids that have conflicting duplicates."""
    return quality.dedup_audit(bronze_records(spark, data_dir))


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records into valid and quarantine tables, and return the quarantined records."""
    output_dir = Scratch(spark, "quarantine")
    housekeeping.quarantine(
        bronze_records(spark, data_dir),
        output_dir.path("valid"),
        output_dir.path("rejected"),
    )
    return read_table(spark, output_dir.path("rejected")).select(
        "seq", "run_ts", *SUMMARY_FIELDS, "failed_fields"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source field by run date: nulls, blanks, padding, distinct values and maximum length."""
    return quality.column_profile(bronze_records(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per location across bronze, the required-field filter, silver and gold."""
    return quality.layer_reconciliation(bronze_records(spark, data_dir))


def gold_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds for each gold count when deduplication may keep any version of an id."""
    return quality.count_bounds(bronze_records(spark, data_dir))


def approx_distinct_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct breweries ever listed in each location, without deduplicating."""
    return sketches.distinct_ids_by_place(bronze_records(spark, data_dir))


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's hot location keys, which will produce the largest partitions."""
    return sketches.hot_locations(bronze_records(spark, data_dir))
