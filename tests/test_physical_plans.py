"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, when

from mashtun.fields import LOCATION, SOURCE_FIELDS
from mashtun.operators.counting import count_by
from mashtun.operators.joins import join_null_safe
from mashtun.operators.merge import upsert_changes
from mashtun.operators.schemas import deduplicate_raw_with_counts
from mashtun.plans import housekeeping
from mashtun.plans.ingest import ingest
from mashtun.queries import history, ingestion, inputs, page_files, records, reports
from mashtun.sources import bronze, silver
from mashtun.sources.page_files import restore_page_files
from tests.support import (
    day,
    executed_plan,
    listing,
    live_files,
    page_file,
    record,
    settings,
    table,
)

# Lower the size thresholds so that AQE treats kilobytes of test data like gigabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

LAZY_QUERIES = [
    ingestion.paged_scan,
    ingestion.page_fetch_outcomes,
    ingestion.run_reconciliation,
    ingestion.quality_gate_per_run,
    ingestion.feed_freshness,
    page_files.json_schema_inference,
    page_files.schema_drift_by_day,
    page_files.page_file_audit,
    records.count_by,
    records.gold_count_bounds,
    records.layer_reconciliation,
    history.vanished_breweries,
    history.stale_survivors,
    history.quality_report_history,
    history.snapshot_volume_alerts,
    reports.gold_normalized_counts,
    reports.type_share_by_state,
    reports.location_spelling_variants,
    reports.id_spelling_collisions,
]


def shuffles_only_file_names(plan: str) -> bool:
    """Return True if the plan has no shuffle after the file contents are read."""
    return "Exchange" not in plan[: plan.index("MapInArrow")]


def create_skewed_listings(spark, row_count: int = 90_000):
    """Create listings with a third of the rows in one hot state and the rest spread evenly over other states."""
    state = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 30).cast("string"))
    columns = {name: sha1(col("id").cast("string")) for name in SOURCE_FIELDS}
    return spark.range(0, row_count, numPartitions=8).withColumns(
        columns | {"state": state, "country": lit("US")}
    )


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, awkward_dir, query
):
    with settings(spark, LARGE_DATA_CONF):
        assert not re.search(
            "Python|InArrow|InPandas|Cartesian|Broadcast",
            executed_plan(query(spark, awkward_dir)),
        )


def test_deduplication_partially_aggregates_before_single_shuffle(spark, awkward_dir):
    plan = executed_plan(records.dedup_by_key(spark, awkward_dir))
    assert plan.count("Exchange ") == 1 and plan.index("Exchange ") < plan.index(
        "partial_max"
    )
    assert "PushedFilters: [IsNotNull(id)" in plan


@pytest.mark.parametrize("query", [reports.top_cities_per_state, reports.review_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(query(spark, awkward_dir))
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    listings_df = create_skewed_listings(spark).select("state", "name")
    joined_df = (
        join_null_safe(listings_df, listings_df.groupBy("state").count(), ["state"])
        .groupBy("state")
        .agg(F.max("name"), F.sum("count"))
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in executed_plan(joined_df)


def test_small_batch_is_merged_without_shuffling_silver(spark, lake):
    silver.write_silver(create_skewed_listings(spark, 9000), lake.silver)
    batch_df = table(
        spark, "bronze_records", [record(1, day(1), hashlib.sha1(b"1").hexdigest())]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = executed_plan(
            upsert_changes(silver.read_silver(spark, lake.silver), batch_df)
        )
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)
    assert (
        "Exchange" not in plan[plan.index("LeftSemi") : plan.index("FileScan parquet")]
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    with settings(spark, LARGE_DATA_CONF):
        silver.write_silver(create_skewed_listings(spark, 9000), lake.silver)
    assert (
        sum(
            name.startswith(f"{LOCATION}=US_hot/")
            for name in live_files(spark, lake.silver)
        )
        > 1
    )


def test_gold_prunes_columns_and_location_filter_prunes_partitions(spark, lake):
    silver.write_silver(create_skewed_listings(spark, 90), lake.silver)
    silver_df = silver.read_silver(spark, lake.silver)
    assert (
        "ReadSchema: struct<brewery_type:string,state:string,country:string>"
        in executed_plan(count_by(silver_df))
    )
    assert re.search(
        rf"PartitionFilters: \[[^\]]*{LOCATION}",
        executed_plan(silver_df.where(col(LOCATION) == "US_hot")),
    )


def test_overlong_partition_key_preserves_pruning_for_lookups_and_merges(
    spark, lake, scratch
):
    states = ["Texas", "Ohio", "y" * 300]
    silver.write_silver(
        table(
            spark, "silver_stored", (listing(state, state=state) for state in states)
        ),
        lake.silver,
    )
    silver_df = silver.read_silver(spark, lake.silver)
    assert "PartitionFilters: []" not in executed_plan(
        silver_df.where(col(LOCATION) == "US_Texas")
    )
    relocated_df = table(
        spark, "bronze_records", [record(1, day(1), "Texas", state=states[2])]
    )
    changes_df = scratch.stage(upsert_changes(silver_df, relocated_df))
    # Corrupt an unrelated partition so that any read that does not prune it fails.
    next(Path(lake.silver).rglob(f"{LOCATION}=US_Ohio/*.parquet")).write_text(
        "damaged" * 1000
    )
    assert [
        row.id for row in silver_df.where(col(LOCATION) == f"US_{states[2]}").collect()
    ] == states[2:]
    silver.SilverTable(spark, lake.silver).apply(changes_df)
    assert silver.read_locations(spark, lake.silver, [f"US_{states[2]}"]).count() == 2


def test_pages_are_split_once_for_reads_and_never_for_counts(spark, awkward_dir):
    root = inputs.lake_with_page_files(spark, awkward_dir).bronze
    object_boundary_pattern = r"\}\s*+,\s*+\{"
    assert (
        executed_plan(
            deduplicate_raw_with_counts(bronze.read_records(spark, root))
        ).count(object_boundary_pattern)
        == 1
    )
    ingest(inputs.recorded_source(spark, awkward_dir), root)
    assert "regexp_" not in executed_plan(
        bronze.read_landed_pages(spark, root).select("record_count")
    )


def test_compacted_page_files_are_filtered_out_before_reading_content(spark, lake):
    def write_page_file(name: str) -> None:
        restore_page_files(
            table(spark, "bronze_files", [page_file(name, day(1), [listing(name)])]),
            lake.bronze,
        )

    write_page_file("old.json")
    housekeeping.compact_bronze(spark, lake.bronze)
    write_page_file("new [1].json")
    with settings(spark, LARGE_DATA_CONF):
        records_df = bronze.read_records(spark, lake.bronze)
        # Delete the original file so that any attempt to open it fails.
        next(Path(lake.bronze).glob("old*")).unlink()
        assert shuffles_only_file_names(executed_plan(records_df))
    assert records_df.count() == 2


def test_page_files_are_not_shuffled_when_none_are_compacted(spark, awkward_dir):
    root = inputs.lake_with_page_files(spark, awkward_dir).bronze
    assert shuffles_only_file_names(executed_plan(bronze.read_records(spark, root)))


def test_page_bodies_are_scanned_and_shuffled_once(spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = executed_plan(inputs.recorded_source(spark, awkward_dir).pages())
    assert (
        plan.count("partial_min_by(body")
        == len(re.findall(r"FileScan parquet \[[^\]]*\bbody#", plan))
        == 1
    )
    assert "ShuffledHashJoin" not in plan
    assert not re.search(r"Project \[[^\n]*\bbody#[^\n]*_key", plan)
