"""Roll back a bad run, leaving silver and gold as if it had never been ingested.

An interrupted retraction resumes when rerun, and must be completed before the next merge.
Rerunning a completed retraction is a no-op.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StringType, StructField, StructType

from mashtun.errors import MashtunError
from mashtun.fields import SOURCE_FIELDS, VERSION, VERSION_TYPE
from mashtun.functions.dates import epoch_micros
from mashtun.lake import Lake
from mashtun.operators.cleaning import filter_valid_records
from mashtun.operators.joins import with_ids_in
from mashtun.operators.merge import merged_rows, retraction_changes
from mashtun.operators.pages import run_timestamp
from mashtun.operators.schemas import (
    OTHER_FIELDS,
    added_fields_of,
    silver_rows,
    deduplicate_raw_with_counts,
)
from mashtun.plans import transform
from mashtun.sources import bronze, filesystem, tables
from mashtun.sources.retracted import (
    list_retracted_runs,
    archive_run_records,
    exclude_retracted,
)
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import SilverTable, change_metrics

_ROW_TYPE = StructType(
    [StructField(name, StringType()) for name in SOURCE_FIELDS if name != "id"]
)
_CHANGES_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("action", StringType()),
        StructField("before", _ROW_TYPE),
        StructField("after", _ROW_TYPE),
        StructField("new_version", VERSION_TYPE),
    ]
)


def latest_merged_run(records: DataFrame, lake: Lake) -> int | None:
    """Return the latest run timestamp, in microseconds, among silver's parsed input records, including invalid ones.

    The silver manifest stores the latest run the table was built from, so only records from later runs are read.
    """
    watermark = SilverTable(records.sparkSession, lake.silver).built_up_to
    new_records = (
        records
        if watermark is None
        else records.filter(col("run_ts") > timestamp_micros(lit(watermark)))
    )
    latest = new_records.agg(unix_micros(F.max("run_ts"))).first()[0]
    return watermark if latest is None else latest


def retract_merged_run(
    records: DataFrame, baseline: DataFrame, lake: Lake, run_ts: datetime
) -> DataFrame:
    """Retract any single run from a silver table built by merging or syncing the parsed `records` into `baseline`.

    Only ids that the run contains or deleted are recomputed, and only location partitions with changes are rewritten.
    Returns the change set, with each id marked 'removed', 'restored', 'reverted' or 'unchanged'.
    """
    spark = records.sparkSession
    state_path = _retraction_state_path(lake, run_ts)
    table = SilverTable(spark, lake.silver)
    changes_path = f"{state_path}/changes"
    metrics = None
    if not tables.is_complete(spark, changes_path):
        if OTHER_FIELDS in table.schema.names:
            raise MashtunError(
                f"{lake.silver} was made from raw records; retract the run from bronze instead"
            )
        ids_in_run = filter_valid_records(
            archive_run_records(records, lake.silver, run_ts)
        ).select("id")
        ids_at_version = (
            table.versions()
            .filter(unix_micros(col(VERSION)["at"]) == epoch_micros(run_ts))
            .select("id")
        )
        affected_ids = ids_in_run.union(ids_at_version).distinct()
        synced_runs = sorted(
            set(table.synced_runs).difference(list_retracted_runs(spark, lake.silver))
        )
        history = with_ids_in(exclude_retracted(records, lake.silver), affected_ids)
        recomputed = merged_rows(
            with_ids_in(baseline, affected_ids), history, synced_runs
        )
        changes = retraction_changes(
            affected_ids,
            with_ids_in(table.rows(), affected_ids),
            recomputed,
            max(synced_runs, default=None),
        )
        # Most ids in a snapshot are unchanged. Partition by action so that reading the changed rows skips them.
        metrics = tables.replace_and_measure(
            changes, changes_path, *change_metrics(), split_by="action"
        )
    changes = tables.read_table(spark, changes_path, _CHANGES_SCHEMA).select(
        *_CHANGES_SCHEMA.names
    )
    if not filesystem.exists(spark, f"{state_path}/done"):
        table.apply(changes, figures=metrics)
        _finish_retraction(spark, lake, state_path)
    return changes.filter(isnotnull("before") | isnotnull("after"))


def retract_landed_run(spark: SparkSession, lake: Lake, run_ts: datetime) -> None:
    """Retract any single run from a lake built from its bronze layer.

    Only ids whose latest version came from the run are recomputed, and only location partitions with changes are
    rewritten; retracting a fully superseded run leaves silver unchanged. If silver is missing or was not built from
    raw records, it is rebuilt without the run.

    Raises if `run_ts` matches no run, so that a wrong timestamp or path cannot empty silver.
    """
    state_path = _retraction_state_path(lake, run_ts)
    records = bronze.read_records(spark, lake.bronze)
    if filesystem.exists(spark, f"{state_path}/done"):
        return
    if records.filter(
        unix_micros(run_timestamp(records)) == epoch_micros(run_ts)
    ).isEmpty():
        raise MashtunError(f"{lake.bronze} holds no run of {run_ts.isoformat()}")
    archive_run_records(records, lake.silver, run_ts)
    table = SilverTable(spark, lake.silver)
    if table.exists and OTHER_FIELDS in table.schema.names:
        _revert_run(table, exclude_retracted(records, lake.silver), run_ts)
    else:
        transform.build_silver(records, lake.silver, allow_empty=True)
    _finish_retraction(spark, lake, state_path)


def stored_change_sets(spark: SparkSession, lake: Lake) -> list[str]:
    """List the directories that hold retraction change sets."""
    return filesystem.entries(spark, lake.state, "retractions/*/changes")


def _revert_run(table: SilverTable, history: DataFrame, run_ts: datetime) -> None:
    """Revert each id at the run's version to its latest valid record in the raw `history`, or delete it if none exists."""
    current = table.with_newest_versions(table.rows().select("id", VERSION))
    affected_ids = current.filter(
        unix_micros(run_timestamp(current)) == epoch_micros(run_ts)
    ).select("id")
    with Scratch(table.spark, "retraction") as scratch:
        ids, metrics = scratch.stage_and_measure(affected_ids, count("*").alias("ids"))
        if metrics["ids"]:
            latest_records = scratch.stage(
                with_ids_in(deduplicate_raw_with_counts(history), ids)
            )
            restored = silver_rows(latest_records, added_fields_of(table.schema))
            table.apply(
                scratch.stage(
                    retraction_changes(
                        ids, with_ids_in(table.rows(), ids), restored, None
                    )
                )
            )


def _finish_retraction(spark: SparkSession, lake: Lake, state_path: str) -> None:
    transform.build_gold(spark, lake.silver, lake.gold)
    filesystem.write_metadata_file(spark, f"{state_path}/done", "done")


def _retraction_state_path(lake: Lake, run_ts: datetime) -> str:
    return f"{lake.state}/retractions/{epoch_micros(run_ts)}"
