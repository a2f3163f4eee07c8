"""Tests that the silver build and the quality gate share a single scan of bronze."""

import dataclasses
import json
from pathlib import Path

import pytest

from mashtun import cli
from mashtun.errors import EmptySilverError
from mashtun.operators.schemas import deduplicate_raw_with_counts
from mashtun.operators.shapes import SHAPE, records_and_shapes
from mashtun.plans.housekeeping import compact_bronze
from mashtun.plans.incremental import merge_new_files
from mashtun.plans.ingest import ingest
from mashtun.plans.transform import SilverCounts, build_silver, rebuild_silver
from mashtun.plans.validate import profile_bronze
from mashtun.sources import bronze
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.paged import RecordedSource
from mashtun.sources.retracted import archive_run_records
from mashtun.sources.silver import read_silver, write_silver
from tests.support import (
    to_multiset,
    day,
    executed_plan,
    listing,
    page_file,
    response,
    run,
    table,
)

# Five records (one representing a deliberately corrupted file) and seven distinct field names.
PAGE_CONTENTS = [
    [listing("1"), listing("2", seats=1), {}],
    listing("3"),
    " ",
    "[]",
    json.dumps([listing("4")])[:-5],
]


def deliver(spark, lake, day_number: int, *contents) -> None:
    files = (
        page_file(
            f"ingested_at_202510{day_number:02}/{i}.json", day(day_number), content
        )
        for i, content in enumerate(contents)
    )
    restore_page_files(table(spark, "bronze_files", files), lake.bronze)


def ingest_pages(spark, lake, day_number: int, *pages: list[dict]) -> None:
    runs_df = table(
        spark, "api_runs", [run(day_number, 2 * len(pages), run_ts=day(day_number))]
    )
    responses = (
        response(day_number, page_number, page)
        for page_number, page in enumerate(pages, start=1)
    )
    ingest(
        RecordedSource(runs_df, table(spark, "api_responses", responses)), lake.bronze
    )


def corrupt_bronze_files(lake) -> None:
    # Corrupt every file so that any subsequent read is detectable.
    for path in filter(Path.is_file, Path(lake.bronze).rglob("*")):
        path.write_bytes(b"?" * path.stat().st_size)


@pytest.mark.parametrize("job", [rebuild_silver, merge_new_files])
def test_quality_gate_does_not_reread_files_loaded_into_silver(
    spark, lake, scratch, tmp_path, job
):
    deliver(spark, lake, 1, *PAGE_CONTENTS)
    ingest_pages(spark, lake, 16, *[[listing("1", owner="x"), listing(None)]] * 3)
    build_silver(
        bronze.read_records(spark, lake.bronze),
        expected_path := str(tmp_path / "plain"),
    )
    job(spark, lake)
    assert to_multiset(read_silver(spark, lake.silver)) == to_multiset(
        read_silver(spark, expected_path)
    )
    corrupt_bronze_files(lake)
    assert tuple(profile_bronze(spark, lake, scratch).first()) == (11, 9)


def test_profiled_new_and_compacted_files_are_counted_once(
    spark, lake, scratch, tmp_path
):
    deliver(spark, lake, 1, *PAGE_CONTENTS)
    ingest_pages(spark, lake, 16, [listing("5")])
    profile_bronze(spark, lake, scratch)
    deliver(spark, lake, 2, [listing("6", owner="x")])
    compact_bronze(spark, lake.bronze)
    deliver(spark, lake, 3, [listing("1", state="Ohio")])
    ingest_pages(spark, lake, 17, [listing("5", rating=4), listing("7")])
    expected_counts = build_silver(
        bronze.read_records(spark, lake.bronze),
        expected_path := str(tmp_path / "plain"),
    )
    assert rebuild_silver(spark, lake) == expected_counts == SilverCounts(10, 8, 6)
    assert to_multiset(read_silver(spark, lake.silver)) == to_multiset(
        read_silver(spark, expected_path)
    )
    lake_without_state = dataclasses.replace(lake, state=str(tmp_path / "no notes"))
    assert [
        tuple(profile_bronze(spark, target_lake, scratch).first())
        for target_lake in (lake, lake_without_state)
    ] == [(10, 10)] * 2


def test_retracted_run_is_excluded_from_silver_but_counted_in_bronze(
    spark, lake, scratch
):
    ingest_pages(spark, lake, 16, [listing("good")])
    ingest_pages(spark, lake, 17, [listing("bad", seats=1)])
    archive_run_records(bronze.read_records(spark, lake.bronze), lake.silver, day(17))
    assert rebuild_silver(spark, lake) == SilverCounts(1, 1, 1)
    assert tuple(profile_bronze(spark, lake, scratch).first()) == (2, 7)


def test_rebuild_failing_after_scan_does_not_double_count(spark, lake, scratch):
    write_silver(table(spark, "silver_stored", [listing("old")]), lake.silver)
    deliver(spark, lake, 1, [listing(None), listing(" ")])
    for _ in range(2):
        with pytest.raises(EmptySilverError, match="none of 2 records"):
            rebuild_silver(spark, lake)
    assert tuple(profile_bronze(spark, lake, scratch).first()) == (2, 6)


def test_each_page_is_read_and_split_once_for_records_and_shapes(spark, lake, scratch):
    ingest_pages(spark, lake, 16, [listing("1"), listing("2")])
    batch = bronze.read_batch(
        bronze.list_bronze(spark, lake.bronze, scratch), lake.bronze, scratch
    )
    plan = executed_plan(
        deduplicate_raw_with_counts(records_and_shapes(batch.pages), within=[SHAPE])
    )
    object_separator_pattern = r"\}\s*+,\s*+\{"
    assert [
        plan.count(step) for step in ("FileScan", object_separator_pattern, "Exchange")
    ] == [1, 1, 1]


def test_runs_are_profiled_from_stored_metadata_only(spark, lake, tmp_path):
    deliver(spark, lake, 1, *PAGE_CONTENTS)
    ingest_pages(spark, lake, 16, *[[listing("1", owner="x"), listing(None)]] * 3)
    rebuild_silver(spark, lake)
    corrupt_bronze_files(lake)
    assert (
        cli.main(
            [
                "runs",
                "--lake",
                str(tmp_path / "lake"),
                "--output",
                str(tmp_path / "runs"),
            ]
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "runs"))) == to_multiset(
        [(day(1), 5, 1, 7, 7), (day(16), 6, 0, 7, 1)]
    )
