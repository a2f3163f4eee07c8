"""Ingest a paginated source into the bronze layer."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit, min_by, when

from mashtun.errors import IngestError
from mashtun.functions.dates import date_stamp
from mashtun.functions.numbers import total
from mashtun.operators.feed_health import join_run_counts
from mashtun.operators.joins import join_null_safe
from mashtun.operators.paging import PAGE_KEY, next_ranges
from mashtun.sources import bronze, filesystem
from mashtun.sources.paged import PagedSource
from mashtun.sources.scratch import Scratch
from mashtun.sources.tables import empty_table

log = logging.getLogger(__name__)


def ingest(
    source: PagedSource, bronze_root: str, stop_after_page: int | None = None
) -> DataFrame:
    """Ingest the source pages that are not yet in bronze and return a per-run report.

    Progress is tracked only by the contents of bronze, so rerunning resumes a job that failed or was stopped by
    `stop_after_page`. Live feeds are written one page range at a time, so a failure loses at most one range per
    feed. The report is computed from the data written to bronze.
    """
    target_runs = source.runs
    if stop_after_page is not None:
        target_runs = target_runs.withColumn(
            "total_pages", least("total_pages", lit(stop_after_page))
        )
    existing_pages, new_pages = _land_pages(
        source, target_runs, bronze_root, past_gaps=False, last_page=stop_after_page
    )
    return _build_report(
        source.runs.withColumn("ingest_date", date_stamp("run_ts")),
        existing_pages.union(new_pages),
    )


def refetch_gaps(source: PagedSource, bronze_root: str) -> DataFrame:
    """Refetch the planned pages missing from bronze, write those that succeed, and return a per-run report.

    Unlike `ingest`, this continues after a failed or empty page. The report is computed from bronze:
    `first_pass_pages` already existed, `refetched_pages` are new, and `missing_pages` are still missing.
    """
    existing_pages, new_pages = _land_pages(
        source, source.runs, bronze_root, past_gaps=True
    )
    is_new = col("is_new")
    planned_runs = source.runs.select("run_id", "total_pages")
    landed = existing_pages.withColumn("is_new", lit(False)).union(
        new_pages.withColumn("is_new", lit(True))
    )
    counts = (
        join_null_safe(landed, planned_runs, ["run_id"])
        .groupBy("run_id")
        .agg(
            count_if(~is_new).alias("first_pass_pages"),
            count_if(is_new).alias("refetched_pages"),
            count_if(col("page") <= col("total_pages")).alias("as_planned"),
            total(when(is_new, col("records"))).alias("refetched_records"),
            total("records").alias("landed_records"),
        )
    )
    missing = col("total_pages") - col("as_planned")
    return join_run_counts(planned_runs, counts).select(
        "run_id",
        col("total_pages").alias("planned_pages"),
        "first_pass_pages",
        "refetched_pages",
        missing.alias("missing_pages"),
        "refetched_records",
        "landed_records",
        ((col("total_pages") > 0) & (missing == 0)).alias("complete"),
    )


def _land_pages(
    source: PagedSource,
    runs: DataFrame,
    bronze_root: str,
    past_gaps: bool,
    last_page: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the pages missing from bronze. Return per-page record counts for the existing and the new pages."""
    spark = runs.sparkSession
    scratch = Scratch(runs.sparkSession, "landed")
    has_loads = filesystem.has_partitions(spark, bronze_root, "ingest_date")
    # Run dates are only used for partition pruning, which an empty bronze layer does not need.
    dates = (
        [row[0] for row in runs.select(date_stamp("run_ts")).distinct().collect()]
        if has_loads
        else None
    )
    fetch = (
        source.missing_pages
        if past_gaps
        else partial(source.pages, last_page=last_page, used_once=True)
    )

    def ingest_batch(pending: DataFrame, landed: DataFrame) -> DataFrame:
        load_id = uuid.uuid4().hex
        bronze.land_pages(
            fetch(pending, landed).withColumnRenamed("attempts", "attempt"),
            bronze_root,
            load_id,
        )
        return _page_counts(bronze.read_load(spark, bronze_root, dates, load_id))

    existing_pages = new_pages = empty_table(
        spark, "run_id long, page int, records int"
    )
    if has_loads:
        # Stage the existing loads so that planning and reporting share a single read.
        existing_pages = scratch.stage(
            _page_counts(bronze.read_landed_pages(spark, bronze_root, dates))
        )
    if not source.answers_cost_requests:
        return existing_pages, ingest_batch(runs, existing_pages.select(*PAGE_KEY))
    pending, metrics = runs.withColumn("to_page", lit(0).cast("long")), {
        "unfinished": 1
    }
    while metrics["unfinished"]:
        landed = existing_pages.union(new_pages).select(*PAGE_KEY)
        pending, metrics = scratch.stage_and_measure(
            next_ranges(pending, landed, source.policy.pages_per_range, past_gaps),
            count("*").alias("runs"),
            count_if(col("to_page") < col("total_pages")).alias("unfinished"),
        )
        if metrics["runs"]:
            new_pages = scratch.stage(
                new_pages.union(
                    ingest_batch(
                        pending.withColumn("total_pages", col("to_page")), landed
                    )
                )
            )
    return existing_pages, new_pages


def _page_counts(pages: DataFrame) -> DataFrame:
    return pages.groupBy(*PAGE_KEY).agg(
        min_by("record_count", "attempt").alias("records")
    )


def _build_report(runs: DataFrame, landed: DataFrame) -> DataFrame:
    counts = landed.groupBy("run_id").agg(
        count("*").alias("landed_pages"), total("records").alias("landed_records")
    )
    expects_pages = col("total_pages") > 0
    return join_run_counts(runs, counts).select(
        "run_id",
        "ingest_date",
        when(expects_pages, "success").otherwise("failed").alias("status"),
        col("total").alias("total_breweries"),
        "total_pages",
        "landed_pages",
        "landed_records",
        (expects_pages & (col("landed_pages") >= col("total_pages"))).alias("complete"),
    )


def check_ingest(report: DataFrame, require_complete: bool = False) -> None:
    """Raise if no run reported any records. Incomplete runs raise with `require_complete` and warn otherwise."""
    metrics = report.agg(
        count_if(col("status") == "success").alias("succeeded"),
        count_if(~col("complete")).alias("short"),
    ).first()
    if metrics.succeeded == 0:
        raise IngestError("no feed announced any records")
    if metrics.short:
        message = f"{metrics.short} runs did not land all their pages"
        if require_complete:
            raise IngestError(message)
        log.warning(message)
