"""Incremental updates to silver and gold. Each table supports only one writer at a time.

Runs that were retracted from a table are excluded from its updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from mashtun.errors import MashtunError
from mashtun.fields import GOLD_DIMENSIONS
from mashtun.lake import Lake
from mashtun.operators.merge import (
    gold_changes,
    newer_version_changes,
    sync_changes,
    upsert_changes,
)
from mashtun.operators.schemas import (
    added_fields_of,
    silver_rows,
    deduplicate_raw_with_counts,
)
from mashtun.plans.transform import scan_bronze
from mashtun.sources import bronze, filesystem, gold, tables
from mashtun.sources.listing import FileLedger
from mashtun.sources.retracted import exclude_retracted
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import SilverTable


def upsert_silver(records: DataFrame, silver_path: str, scratch: Scratch) -> DataFrame:
    """Upsert the latest valid record for each id into silver and return the change set, staged in `scratch`."""
    table = SilverTable(records.sparkSession, silver_path)
    changes, _ = _stage_changes(records, table, scratch, delete_missing=False)
    table.apply(changes)
    return changes


def sync_silver(records: DataFrame, silver_path: str, scratch: Scratch) -> DataFrame:
    """Upsert like `upsert_silver` and delete ids missing from the latest run, which is assumed to be complete."""
    table = SilverTable(records.sparkSession, silver_path)
    changes, synced_run = _stage_changes(records, table, scratch, delete_missing=True)
    table.apply(changes, synced_run=synced_run)
    return changes


def merge_raw_records(records: DataFrame, silver_path: str) -> None:
    """Merge raw records into a silver table with versioned rows.

    A row is replaced only by a newer record, so the merge is idempotent and order-independent, and the result matches
    a full rebuild. Only changed rows are written, as a delta when there are few of them.
    """
    deduplicated = deduplicate_raw_with_counts(
        exclude_retracted(records, silver_path)
    ).filter(col("id").isNotNull())
    with Scratch(records.sparkSession, "merge") as scratch:
        _merge_deduplicated(scratch.stage(deduplicated), silver_path, scratch)


def merge_new_files(spark: SparkSession, lake: Lake) -> None:
    """Merge all unprocessed bronze files into silver in a single batch. No other files are opened.

    Files are added to the ledger after the merge, so those from a failed call are merged again, which is idempotent.
    """
    ledger = FileLedger(spark, f"{lake.state}/merged_files")
    # Do not recreate a table that goes missing later: it would lack the data from all previously merged files.
    if ledger.is_empty():
        SilverTable(spark, lake.silver).create()
    with Scratch(spark, "new-files") as scratch:
        new_files = ledger.unseen(bronze.list_bronze(spark, lake.bronze, scratch))
        if scan := scan_bronze(new_files, lake, scratch):
            _merge_deduplicated(scan.survivors, lake.silver, scratch)
            ledger.add(scan.files.select("key"))


def apply_to_gold(changes: DataFrame, lake: Lake, batch_id: str) -> DataFrame:
    """Apply a change set to the gold counts, once per `batch_id`, and return each group's counts before and after.

    The new counts are persisted before gold is modified, so a partially failed batch can be retried.
    It must be retried before the next batch is applied.
    """
    spark = changes.sparkSession
    state_path = _batch_state_path(lake, batch_id)
    if not tables.is_complete(spark, f"{state_path}/counts"):
        tables.replace_table(
            gold_changes(gold.read_gold(spark, lake.gold), changes),
            f"{state_path}/counts",
        )
    counts = tables.read_table(spark, f"{state_path}/counts")
    if not filesystem.exists(spark, f"{state_path}/gold"):
        gold.write_gold(
            counts.filter(col("count") > 0).select(*GOLD_DIMENSIONS, "count"), lake.gold
        )
        filesystem.write_metadata_file(spark, f"{state_path}/gold", "done")
    return counts


def update_layers(
    records: DataFrame, lake: Lake, batch_id: str, delete_missing: bool = False
) -> DataFrame:
    """Merge a batch of records into silver and gold, once per `batch_id`, and return the gold count changes."""
    spark = records.sparkSession
    state_path = _batch_state_path(lake, batch_id)
    if not filesystem.exists(spark, f"{state_path}/silver"):
        table = SilverTable(spark, lake.silver)
        with Scratch(spark, "update") as scratch:
            changes, synced_run = _stage_changes(
                records, table, scratch, delete_missing
            )
            # Update gold first: once silver is merged, the change set can no longer be recomputed.
            apply_to_gold(changes, lake, batch_id)
            table.apply(changes, synced_run=synced_run)
        filesystem.write_metadata_file(spark, f"{state_path}/silver", "done")
    return tables.read_table(spark, f"{state_path}/counts")


def _merge_deduplicated(
    deduplicated: DataFrame, silver_path: str, scratch: Scratch
) -> None:
    """Merge deduplicated records into silver. They must be materialized because their ids are read more than once."""
    table = SilverTable(deduplicated.sparkSession, silver_path)
    added_fields = added_fields_of(table.schema)
    if not table.parts("rows") and not table.parts("versions"):
        table.replace(silver_rows(deduplicated, added_fields))
        return
    changes, metrics = scratch.stage_and_measure(
        newer_version_changes(
            table.rows(), deduplicated, added_fields, table.versions(deduplicated)
        ),
        count_if(col("action").isNull()).alias("undecided"),
    )
    if metrics["undecided"]:
        raise MashtunError(
            f"{metrics['undecided']} rows of {silver_path} have no version; rebuild it from bronze"
        )
    table.apply(changes, may_defer=True)


def _stage_changes(
    records: DataFrame, table: SilverTable, scratch: Scratch, delete_missing: bool
) -> tuple[DataFrame, int | None]:
    """Return the staged change set for parsed records and, if `delete_missing`, the timestamp of the run synced to."""
    records = exclude_retracted(records, table.path)
    if not delete_missing:
        return (
            scratch.stage(
                upsert_changes(table.rows(), records, versions=table.versions(records))
            ),
            None,
        )
    latest_run = records.agg(unix_micros(F.max("run_ts"))).first()[0]
    return (
        scratch.stage(sync_changes(table.rows(), records, table.versions())),
        latest_run,
    )


def _batch_state_path(lake: Lake, batch_id: str) -> str:
    return f"{lake.state}/batches/{batch_id}"
