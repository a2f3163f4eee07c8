"""Queries that inspect, audit and compact the bronze page files."""

from pyspark.sql import DataFrame, SparkSession

from mashtun.fields import SUMMARY_FIELDS, VERSION
from mashtun.operators import feed_health, pages, schemas
from mashtun.plans.housekeeping import compact_page_files
from mashtun.queries.inputs import bronze_files, lake_with_page_files
from mashtun.sources.page_files import read_page_files
from mashtun.sources.scratch import Scratch


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records under the bronze root with source metadata; each corrupt file yields one flagged row."""
    root = lake_with_page_files(spark, data_dir).bronze
    return pages.scan_files(read_page_files(spark, root), SUMMARY_FIELDS)


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's data type across the full history and count how often the field is present."""
    return schemas.infer_field_types(bronze_files(spark, data_dir))


def schema_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingest dates on which fields first appeared or changed JSON type."""
    return schemas.schema_drift(bronze_files(spark, data_dir))


def page_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate, empty and invalid page files in each feed's daily folder."""
    return feed_health.audit_page_files(bronze_files(spark, data_dir))


def salvage_corrupt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete leading records from truncated or corrupt files, which all other jobs skip."""
    salvaged_df = pages.raw_records(pages.salvage_pages(bronze_files(spark, data_dir)))
    origin_columns = (f"{VERSION}.{name}" for name in ("path", "position"))
    return pages.with_text_fields(salvaged_df, SUMMARY_FIELDS).select(
        *origin_columns, *SUMMARY_FIELDS
    )


def bronze_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the page files into a few large files per ingest date and return statistics for each date."""
    output_dir = Scratch(spark, "compacted")
    return compact_page_files(
        bronze_files(spark, data_dir),
        output_dir.path("records"),
        output_dir.path("corrupt"),
    )
