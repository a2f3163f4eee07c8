"""Queries that build, merge, read and validate the bronze, silver and gold layers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.types import StructType

from mashtun.fields import (
    ADDED_FIELDS,
    GOLD_DIMENSIONS,
    LOCATION,
    SOURCE_FIELDS,
    SUMMARY_FIELDS,
    VERSION,
)
from mashtun.functions.dates import EPOCH
from mashtun.functions.numbers import total
from mashtun.lake import Lake
from mashtun.operators.cleaning import rejected_records
from mashtun.operators.counting import count_by
from mashtun.operators.dedup import deduplicate, latest_valid_records
from mashtun.operators.joins import join_null_safe, union_by_name
from mashtun.operators.merge import merged_rows, upsert_changes
from mashtun.operators.pages import parse_records, with_text_fields
from mashtun.operators.schemas import undeclared_fields
from mashtun.operators.shapes import profile_runs
from mashtun.plans import (
    erasure,
    housekeeping,
    incremental,
    readmission,
    releases,
    retraction,
    transform,
    validate,
)
from mashtun.plans.change_feed import read_changes
from mashtun.plans.ingest import ingest
from mashtun.plans.promotion import promote_fields
from mashtun.plans.refresh import (
    RetryPolicy,
    record_stages,
    refresh,
    run_quality_gate,
    run_stages,
)
from mashtun.queries.inputs import (
    bronze_files,
    bronze_records,
    lake_with_page_files,
    lake_with_silver,
    new_lake,
    recorded_source,
    silver_stored,
)
from mashtun.sources import bronze, tables
from mashtun.sources.gold import read_gold, write_gold
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import (
    BASE_SCHEMA,
    read_locations,
    read_silver,
    write_silver,
)

# Default partition keys for `location_lookup`.
WATCHED_LOCATIONS = (
    "Veldmoria_Calvessa",
    "Ardu_Vel_Kesh",
    "Ühlenmark_Höllwach/Süd",
    "Sant Ivrel_Zone=3",
    "Nowhere_None",
)

# The inputs are static tables, so backoff would not help; retry a failed stage immediately.
_IMMEDIATE_RETRY = RetryPolicy(wait_seconds=0)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all page files: the latest valid record per id, partitioned by location."""
    lake = lake_with_page_files(spark, data_dir)
    transform.build_silver(bronze.read_records(spark, lake.bronze), lake.silver)
    return read_silver(spark, lake.silver, BASE_SCHEMA)


def build_silver_from_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the page files and build silver from the compacted layer. The result matches `build_silver`."""
    lake = new_lake(spark)
    housekeeping.compact_page_files(
        bronze_files(spark, data_dir), *bronze.compaction_folders(lake.bronze)
    )
    transform.build_silver(bronze.read_records(spark, lake.bronze), lake.silver)
    return read_silver(spark, lake.silver, BASE_SCHEMA)


def silver_passthrough_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return the fields that the feeds added later as typed columns."""
    lake = lake_with_page_files(spark, data_dir)
    transform.build_silver(bronze.read_records(spark, lake.bronze), lake.silver)
    return _read_added_fields(spark, lake)


def silver_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with only the source fields declared, and count its undeclared fields by name and JSON type."""
    return undeclared_fields(
        read_silver(spark, _lake_without_added_columns(spark, data_dir).silver)
    )


def silver_promote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the fields that the feeds added later to columns of an existing silver table without rereading bronze."""
    lake = _lake_without_added_columns(spark, data_dir)
    promote_fields(spark, lake.silver, ADDED_FIELDS)
    return _read_added_fields(spark, lake)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored silver rows by type, state and country, and overwrite gold."""
    lake = lake_with_silver(spark, data_dir)
    transform.build_gold(spark, lake.silver, lake.gold)
    return read_gold(spark, lake.gold)


def build_silver_and_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the page files in one run, and return gold."""
    lake = lake_with_page_files(spark, data_dir)
    transform.build_silver_and_gold(spark, lake)
    return read_gold(spark, lake.gold)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline on an empty lake and return the quality report, even if validation fails."""
    return refresh(
        spark,
        new_lake(spark),
        lambda: recorded_source(spark, data_dir),
        "first",
        _IMMEDIATE_RETRY,
        strict=False,
    )


def refresh_on_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline on a lake with existing page files, and return gold."""
    lake = lake_with_page_files(spark, data_dir)
    refresh(
        spark,
        lake,
        lambda: recorded_source(spark, data_dir),
        "next",
        _IMMEDIATE_RETRY,
        strict=False,
    )
    return read_gold(spark, lake.gold)


def refresh_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the page files, then refresh without rereading them. The result matches `refresh_on_history`."""
    lake = lake_with_page_files(spark, data_dir)
    incremental.merge_new_files(spark, lake)
    refresh(
        spark,
        lake,
        lambda: recorded_source(spark, data_dir),
        "next",
        _IMMEDIATE_RETRY,
        strict=False,
        merge=True,
    )
    return read_gold(spark, lake.gold)


def bronze_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse page files and ingested runs into one table of records with run timestamps, for the history reports."""
    lake = lake_with_page_files(spark, data_dir)
    ingest(recorded_source(spark, data_dir), lake.bronze)
    return parse_records(bronze.read_records(spark, lake.bronze)).drop("seq")


def bronze_run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, corrupt files, fields and new fields per run, using the quality gate's bronze statistics."""
    lake = lake_with_page_files(spark, data_dir)
    ingest(recorded_source(spark, data_dir), lake.bronze)
    return profile_runs(validate.bronze_shapes(spark, lake, Scratch(spark, "profile")))


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each layer and whether it is non-empty."""
    return validate.profile_layers(spark, _lake_with_all_layers(spark, data_dir))


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer sizes, retention percentage and quality gate result in one row."""
    return validate.quality_report(layer_profile(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the parsed records and return the quality gate report."""
    records = bronze_records(spark, data_dir)
    lake = new_lake(spark)
    run_stages(spark, lake, record_stages(records, lake), "first", _IMMEDIATE_RETRY)
    return run_quality_gate(
        spark, lake, strict=False, count_bronze=lambda: validate.table_size(records)
    )


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by location and read the full table back."""
    return read_silver(spark, lake_with_silver(spark, data_dir).silver)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `id` from silver, along with the location partition column derived from the directory names."""
    return partitioned_sink(spark, data_dir).select("id", LOCATION)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing gold table with counts from the parsed records and read it back."""
    lake = new_lake(spark)
    write_gold(count_by(silver_stored(spark, data_dir)), lake.gold)
    write_gold(
        count_by(
            latest_valid_records(bronze_records(spark, data_dir), GOLD_DIMENSIONS)
        ),
        lake.gold,
    )
    return read_gold(spark, lake.gold)


def location_lookup(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = WATCHED_LOCATIONS
) -> DataFrame:
    """Return the breweries in the given locations, reading only those partitions."""
    return read_locations(spark, lake_with_silver(spark, data_dir).silver, keys)


def silver_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver partition sizes and flag partition key collisions between different locations."""
    return validate.check_partitions(spark, lake_with_silver(spark, data_dir).silver)


def silver_full_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stored silver with a full rebuild and report which partitions were created, replaced or removed."""
    lake = lake_with_silver(spark, data_dir)

    def count_partition_rows(count_column: str) -> DataFrame:
        return count_by(
            read_silver(spark, lake.silver, BASE_SCHEMA), [LOCATION]
        ).withColumnRenamed("count", count_column)

    counts_before = Scratch(spark, "sizes").stage(count_partition_rows("rows_before"))
    transform.build_silver_from_records(
        bronze_records(spark, data_dir), lake.silver, allow_empty=True
    )
    outcome = when(col("rows_before") == 0, "created").when(
        col("rows_after") == 0, "removed"
    )
    return (
        union_by_name(counts_before, count_partition_rows("rows_after"))
        .groupBy(LOCATION)
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
        )
        .withColumn("outcome", outcome.otherwise("replaced"))
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed records into stored silver and return the table with the merge action for each id."""
    lake = lake_with_silver(spark, data_dir)
    changes = incremental.upsert_silver(
        bronze_records(spark, data_dir), lake.silver, Scratch(spark, "changes")
    )
    merged = read_silver(spark, lake.silver, BASE_SCHEMA).join(
        changes.select("id", "action"), "id", "left"
    )
    return merged.select(
        *SOURCE_FIELDS, LOCATION, coalesce("action", lit("kept")).alias("action")
    )


def silver_sync_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync stored silver with the latest snapshot, including deletes, and return the merge action for each id."""
    lake = lake_with_silver(spark, data_dir)
    changes = incremental.sync_silver(
        bronze_records(spark, data_dir), lake.silver, Scratch(spark, "changes")
    )
    row = coalesce("after", "before")
    return changes.select(
        "id",
        *(row[field].alias(field) for field in SUMMARY_FIELDS if field != "id"),
        "action",
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync stored silver, then derive from the table alone the inserts, updates and deletes a replica must apply."""
    lake = lake_with_silver(spark, data_dir)
    with Scratch(spark, "changes") as scratch:
        incremental.sync_silver(bronze_records(spark, data_dir), lake.silver, scratch)
    changes = read_changes(spark, lake.silver, since=1).changes.withColumn(
        "row", coalesce("after", "before")
    )
    return changes.select("id", "row.*", "action").select(*SUMMARY_FIELDS, "action")


def gold_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold incrementally for ids that the parsed records insert or regroup, without reaggregating silver."""
    stored_silver = silver_stored(spark, data_dir)
    lake = new_lake(spark)
    write_gold(count_by(stored_silver), lake.gold)
    changes = upsert_changes(
        stored_silver, bronze_records(spark, data_dir), GOLD_DIMENSIONS
    )
    return incremental.apply_to_gold(changes, lake, batch_id="first")


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parsed records into both stored silver and gold without a full rebuild, and return gold."""
    lake = lake_with_silver(spark, data_dir)
    transform.build_gold(spark, lake.silver, lake.gold)
    incremental.update_layers(bronze_records(spark, data_dir), lake, batch_id="first")
    return read_gold(spark, lake.gold)


def publish_checked_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot and publish its silver and gold tables together, unless it is empty or truncated."""
    releases_path = Scratch(spark, "lake").path("releases")
    releases.start_releases(silver_stored(spark, data_dir), releases_path)
    return releases.publish_snapshots(bronze_records(spark, data_dir), releases_path)


def retract_bad_run(
    spark: SparkSession, data_dir: str, run_ts: datetime | None = None
) -> DataFrame:
    """Roll back a run (the latest by default) from merged silver and gold, and return the action for each id."""
    records = bronze_records(spark, data_dir)
    baseline = silver_stored(spark, data_dir)
    lake = new_lake(spark)
    write_silver(merged_rows(baseline, records), lake.silver)
    transform.build_gold(spark, lake.silver, lake.gold)
    if run_ts is None:
        # With no records, the fallback timestamp matches no run, so the rollback is a no-op.
        run_ts = EPOCH + timedelta(
            microseconds=retraction.latest_merged_run(records, lake) or 0
        )
    changes = retraction.retract_merged_run(records, baseline, lake, run_ts)
    silver_with_actions = _silver_with_gold_counts(spark, lake).join(
        changes.select("id", "action"), "id", "full"
    )
    return silver_with_actions.select(
        *SOURCE_FIELDS,
        coalesce("action", lit("unchanged")).alias("action"),
        "gold_count",
    )


def erase_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the listings marked closed in stored silver from all layers, and report the remaining data per id."""
    lake = lake_with_page_files(spark, data_dir)
    transform.build_silver_and_gold(spark, lake)

    def count_records_per_id(count_column: str) -> DataFrame:
        records_with_id = with_text_fields(
            bronze.read_records(spark, lake.bronze), ["id"]
        ).filter(isnotnull("id"))
        return count_by(records_with_id, ["id"]).withColumnRenamed(
            "count", count_column
        )

    counts_before = Scratch(spark, "sizes").stage(
        count_records_per_id("records_before")
    )
    closed_ids = (
        silver_stored(spark, data_dir)
        .filter(col("brewery_type") == "closed")
        .select("id")
        .distinct()
    )
    erasure.erase_listings(closed_ids, lake)
    return (
        counts_before.join(closed_ids.withColumn("named", lit(True)), "id", "left")
        .join(count_records_per_id("records_after"), "id", "left")
        .join(_silver_with_gold_counts(spark, lake), "id", "left")
        .select(
            "id",
            isnotnull("named").alias("erased"),
            "records_before",
            coalesce("records_after", lit(0)).alias("records_after"),
            isnotnull(LOCATION).alias("in_silver"),
            "gold_count",
        )
    )


def readmit_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill quarantined records from their listing's last valid version, merge them, and report each outcome."""
    records = bronze_records(spark, data_dir)
    lake = new_lake(spark)
    quarantine_path = f"{lake.state}/quarantine"
    readmitted_path = f"{lake.state}/readmitted"
    tables.replace_table(rejected_records(records), quarantine_path)
    run_stages(spark, lake, record_stages(records, lake), "first", _IMMEDIATE_RETRY)
    backfilled = readmission.readmit(records, quarantine_path, readmitted_path, lake)
    all_rejected = union_by_name(
        backfilled, deduplicate(tables.read_table(spark, quarantine_path), ["seq"])
    )
    gold_counts_by_seq = _silver_with_gold_counts(spark, lake).select(
        col(VERSION)["run_id"].alias("seq"), "gold_count"
    )
    return all_rejected.join(gold_counts_by_seq, "seq", "left").select(
        "seq", *SOURCE_FIELDS, "donor_seq", "gold_count"
    )


def _read_added_fields(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_silver(
        spark, lake.silver, StructType([*BASE_SCHEMA, *ADDED_FIELDS])
    ).select(
        "id",
        "has_taproom",
        "founded",
        "rating",
        "tags",
        col("hours.open").alias("hours_open"),
        col("hours.days").alias("hours_days"),
    )


def _lake_without_added_columns(spark: SparkSession, data_dir: str) -> Lake:
    lake = lake_with_page_files(spark, data_dir)
    transform.build_silver(
        bronze.read_records(spark, lake.bronze), lake.silver, added=StructType()
    )
    return lake


def _silver_with_gold_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    gold_counts = read_gold(spark, lake.gold).withColumnRenamed("count", "gold_count")
    return join_null_safe(
        read_silver(spark, lake.silver), gold_counts, GOLD_DIMENSIONS, "left"
    )


def _lake_with_all_layers(spark: SparkSession, data_dir: str) -> Lake:
    lake = lake_with_page_files(spark, data_dir)
    write_silver(silver_stored(spark, data_dir), lake.silver)
    transform.build_gold(spark, lake.silver, lake.gold)
    return lake
