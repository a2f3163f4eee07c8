"""Queries that read the paginated feeds, ingest them into bronze and report on ingestion health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, size

from mashtun.fields import SUMMARY_FIELDS, VERSION
from mashtun.functions.json_text import text_fields
from mashtun.operators import feed_health, sketches
from mashtun.operators.pages import with_text_fields
from mashtun.plans.ingest import ingest, refetch_gaps
from mashtun.queries.inputs import api_responses, api_runs, new_lake, recorded_source
from mashtun.sources import bronze


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feeds as a table of records. Each run stops at its first empty or failed page."""
    return recorded_source(spark, data_dir).records()


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page request's final status, attempt count and backoff seconds under the retry policy."""
    return recorded_source(spark, data_dir).outcomes()


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every run into bronze and report the expected and ingested counts per run."""
    return ingest(recorded_source(spark, data_dir), new_lake(spark).bronze)


def bronze_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every run into bronze and read each record back with its run, page and position."""
    bronze_path = new_lake(spark).bronze
    ingest(recorded_source(spark, data_dir), bronze_path)
    lineage_columns = (f"{VERSION}.{field}" for field in ("run_id", "page", "position"))
    return with_text_fields(
        bronze.read_records(spark, bronze_path), SUMMARY_FIELDS
    ).select(*lineage_columns, *SUMMARY_FIELDS)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion after each run's first page, resume it, and list the resulting bronze pages."""
    source = recorded_source(spark, data_dir)
    bronze_path = new_lake(spark).bronze
    ingest(source, bronze_path, stop_after_page=1)
    ingest(source, bronze_path)
    first_id, last_id = (
        text_fields(element_at("records", index), ["id"])["id"] for index in (1, -1)
    )
    return bronze.read_landed_pages(spark, bronze_path).select(
        "run_id",
        "page",
        size("records").cast("long").alias("records"),
        first_id.alias("first_id"),
        last_id.alias("last_id"),
    )


def ingest_refetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every run, refetch missing pages in a second pass, and report the remaining gaps."""
    source = recorded_source(spark, data_dir)
    bronze_path = new_lake(spark).bronze
    ingest(source, bronze_path)
    return refetch_gaps(source, bronze_path)


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's expected total against the number of distinct breweries received."""
    source = recorded_source(spark, data_dir)
    return feed_health.reconcile_runs(source.runs, source.records(["id"]))


def quality_gate_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gate to each run's records separately."""
    source = recorded_source(spark, data_dir)
    return feed_health.check_quality_per_run(source.runs, source.records())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each feed last delivered a complete snapshot. A partial run still has a success status."""
    return feed_health.freshness(recorded_source(spark, data_dir).progress())


def source_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeouts, dropped connections and HTTP errors per feed."""
    return feed_health.error_rates(
        api_runs(spark, data_dir), api_responses(spark, data_dir)
    )


def approx_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily request latency percentiles for comparison with the timeout."""
    return sketches.request_latency(api_responses(spark, data_dir))
