"""The daily pipeline: ingest, silver, gold and the quality gate, resumable by stage."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mashtun.errors import EmptySilverError
from mashtun.lake import Lake
from mashtun.plans.incremental import merge_new_files
from mashtun.plans.ingest import check_ingest, ingest
from mashtun.plans.transform import (
    build_gold,
    build_silver_from_records,
    rebuild_silver,
)
from mashtun.plans.validate import enforce_gate, profile_layers, quality_report
from mashtun.sources import filesystem
from mashtun.sources.paged import PagedSource

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], object]]


@dataclass(frozen=True)
class RetryPolicy:
    """The retry count and the delay between attempts for a failed stage."""

    retries: int = 3
    wait_seconds: float = 300
    sleep: Callable[[float], None] = time.sleep


def refresh(
    spark: SparkSession,
    lake: Lake,
    open_source: Callable[[], PagedSource],
    refresh_id: str,
    retry: RetryPolicy = RetryPolicy(),
    strict: bool = True,
    merge: bool = False,
) -> DataFrame:
    """Ingest the source's runs into bronze, fully rebuild silver and gold, and return the quality report.

    Rerunning with the same `refresh_id` resumes after the last completed stage. All stages, including the quality
    gate, are retried on failure. If `strict`, raise when no feed reports any records or the gate fails; otherwise
    failures only show up in the report.

    With `merge`, silver is updated incrementally without rereading history, and the result matches a full rebuild.
    In both modes, silver and the gate share a single read of each new page file or load.
    """

    def ingest_bronze() -> None:
        report = ingest(open_source(), lake.bronze)
        if strict:
            check_ingest(report)

    stages = {
        "bronze": ingest_bronze,
        "silver": lambda: (merge_new_files if merge else rebuild_silver)(spark, lake),
        "gold": lambda: build_gold(spark, lake.silver, lake.gold),
    }
    run_stages(spark, lake, stages, refresh_id, retry)
    return _with_retries("gate", lambda: run_quality_gate(spark, lake, strict), retry)


def record_stages(records: DataFrame, lake: Lake, allow_empty: bool = False) -> Stages:
    """Return the silver and gold stages for a refresh whose bronze layer is a table of parsed records."""
    return {
        "silver": lambda: build_silver_from_records(
            records, lake.silver, allow_empty=allow_empty
        ),
        "gold": lambda: build_gold(records.sparkSession, lake.silver, lake.gold),
    }


def run_stages(
    spark: SparkSession, lake: Lake, stages: Stages, refresh_id: str, retry: RetryPolicy
) -> None:
    """Run this refresh's pending stages in order. A stage that exhausts its retries aborts the rest."""
    for name, stage in stages.items():
        marker_path = f"{lake.state}/refreshes/{refresh_id}/{name}"
        if filesystem.exists(spark, marker_path):
            log.info("stage %s of %s is already done", name, refresh_id)
            continue
        _with_retries(name, stage, retry)
        filesystem.write_metadata_file(spark, marker_path, "done")


def run_quality_gate(
    spark: SparkSession,
    lake: Lake,
    strict: bool = True,
    count_bronze: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run the final stage and return the quality report for the stored layers. If `strict`, raise when the gate fails.

    The report is always logged, along with the bronze column count and the bronze-to-silver retention rate. See
    `profile_layers` for `count_bronze`.
    """
    profile = profile_layers(spark, lake, count_bronze)
    report = quality_report(profile)
    metrics = report.first()
    log.info("quality report: %s", metrics.asDict())
    log.info(
        "bronze has %s columns; silver retains %s%% of its records",
        metrics.bronze_columns,
        metrics.retention_pct,
    )
    if strict:
        enforce_gate(profile)
    return report.drop("bronze_columns", "retention_pct")


def _with_retries[Result](
    name: str, stage: Callable[[], Result], retry: RetryPolicy
) -> Result:
    for retries_left in range(retry.retries, -1, -1):
        try:
            return stage()
        except Exception as error:
            # EmptySilverError is not transient: bronze would still have no valid records on a retry.
            if retries_left == 0 or isinstance(error, EmptySilverError):
                raise
            log.warning(
                "stage %s failed, %d retries left: %s", name, retries_left, error
            )
            retry.sleep(retry.wait_seconds)
