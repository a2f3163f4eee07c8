import json
import shutil

import pytest
from pyspark.sql.functions import col, raise_error, when

from mashtun.errors import MashtunError
from mashtun.fields import LOCATION, VERSION
from mashtun.operators import schemas
from mashtun.operators.counting import count_by
from mashtun.plans import incremental
from mashtun.plans.transform import build_gold, build_silver, build_silver_from_records
from mashtun.plans.validate import check_partitions
from mashtun.sources import filesystem, gold
from mashtun.sources.silver import read_silver, write_silver
from tests.support import (
    to_multiset,
    data_files,
    day,
    make_raw_records,
    listing,
    live_files,
    read_silver_as_parquet,
    record,
    table,
)

STORED = [
    listing("stays"),
    listing("moves", state="Ohio"),
    listing("same", state="Utah"),
    listing("renamed", state="Iowa"),
    listing("neighbour", state="Iowa"),
]
RECORDS = [
    record(1, day(1), "moves", state="New/Place"),
    record(2, day(1), "same", state="Utah"),
    record(3, day(1), "renamed", state="Iowa", name="Beta"),
    record(4, day(1), "new", state="Iowa", brewery_type=None),
]
MERGED = [
    ("stays", "Alpha", "US_Texas"),
    ("moves", "Alpha", "US_New/Place"),
    ("same", "Alpha", "US_Utah"),
    ("renamed", "Beta", "US_Iowa"),
    ("neighbour", "Alpha", "US_Iowa"),
    ("new", "Alpha", "US_Iowa"),
]


@pytest.fixture
def records(spark, lake):
    write_silver(table(spark, "silver_stored", STORED), lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    return table(spark, "bronze_records", RECORDS)


def read_parquet_rows(spark, lake):
    return to_multiset(
        read_silver_as_parquet(spark, lake.silver).select("id", "name", LOCATION)
    )


def test_upsert_rewrites_only_changed_partitions(spark, lake, scratch, records):
    before = live_files(spark, lake.silver)
    incremental.upsert_silver(records, lake.silver, scratch)
    after = data_files(lake.silver)
    assert read_parquet_rows(spark, lake) == to_multiset(MERGED)
    unchanged_partitions = {
        name.split("/")[0]
        for name, _ in before.items() & live_files(spark, lake.silver).items()
    }
    assert unchanged_partitions == {f"{LOCATION}=US_Texas", f"{LOCATION}=US_Utah"}
    rerun_changes = incremental.upsert_silver(records, lake.silver, scratch)
    assert {row.action for row in rerun_changes.collect()} == {"unchanged"}
    assert data_files(lake.silver) == after


def test_sync_deletes_rows_missing_from_latest_run(spark, lake, scratch, records):
    incremental.sync_silver(records, lake.silver, scratch)
    assert read_parquet_rows(spark, lake) == to_multiset(
        row for row in MERGED if row[0] not in ("stays", "neighbour")
    )
    after = data_files(lake.silver)
    incremental.sync_silver(records, lake.silver, scratch)
    assert data_files(lake.silver) == after


def test_sync_with_empty_input_deletes_nothing(spark, lake, scratch, records):
    changes = incremental.sync_silver(records.limit(0), lake.silver, scratch)
    assert [row.action for row in changes.collect()] == ["unchanged"] * len(STORED)


def test_uncommitted_merge_is_not_visible_to_readers(
    spark, lake, scratch, records, monkeypatch
):
    def fail_commit(*_) -> None:
        raise OSError("made-up failure")

    before = read_parquet_rows(spark, lake)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "publish_note", fail_commit)
        incremental.upsert_silver(records, lake.silver, scratch)
    assert read_parquet_rows(spark, lake) == before
    incremental.upsert_silver(records, lake.silver, scratch)
    assert read_parquet_rows(spark, lake) == to_multiset(MERGED)


def test_merged_table_directory_is_self_contained(
    spark, lake, scratch, records, tmp_path
):
    incremental.upsert_silver(records, lake.silver, scratch)
    scratch.discard()
    copied_df = read_silver(spark, shutil.copytree(lake.silver, str(tmp_path / "copy")))
    assert to_multiset(copied_df.select("id", "name", LOCATION)) == to_multiset(MERGED)
    assert all("/copy/" in name for name in copied_df.inputFiles())


def test_upsert_ignores_stale_record_after_rebuild_from_parsed_records(
    spark, lake, scratch
):
    build_silver_from_records(
        table(spark, "bronze_records", [record(1, day(9), "a", name="New")]),
        lake.silver,
    )
    incremental.upsert_silver(
        table(spark, "bronze_records", [record(2, day(1), "a")]), lake.silver, scratch
    )
    assert read_silver(spark, lake.silver).first().name == "New"


def test_upsert_merge_and_sync_keep_latest_version(spark, lake, scratch):
    def make_parsed_records(day_number: int, **states: str):
        return table(
            spark,
            "bronze_records",
            (
                record(1, day(day_number), key, state=state)
                for key, state in states.items()
            ),
        )

    def assert_states(**expected: str) -> None:
        assert to_multiset(
            read_silver(spark, lake.silver).select("id", "state")
        ) == to_multiset(expected.items())
        assert check_partitions(spark, lake.silver).count() == len(
            set(expected.values())
        )

    build_silver(
        make_raw_records(
            spark, 5, listing("a", state="Five"), listing("b", founded=3), listing("c")
        ),
        lake.silver,
    )
    incremental.upsert_silver(
        make_parsed_records(9, a="Nine", b="Texas"), lake.silver, scratch
    )
    assert read_silver(spark, lake.silver).filter("id = 'b'").first().founded == 3
    incremental.upsert_silver(make_parsed_records(3, c="Three"), lake.silver, scratch)
    incremental.merge_raw_records(
        make_raw_records(spark, 7, *(listing(key, state="Five") for key in "abc")),
        lake.silver,
    )
    assert_states(a="Nine", b="Texas", c="Five")
    incremental.sync_silver(
        make_parsed_records(8, a="Eight", d="Eight"), lake.silver, scratch
    )
    incremental.merge_raw_records(
        make_raw_records(spark, 1, listing("a"), listing("c"), listing("d")),
        lake.silver,
    )
    assert_states(a="Nine", b="Texas", d="Eight")
    incremental.merge_raw_records(
        make_raw_records(spark, 10, listing("a", state="Ten")), lake.silver
    )
    assert_states(a="Ten", b="Texas", d="Eight")


def test_merge_rejects_target_row_with_null_version(spark, lake, tmp_path):
    build_silver(make_raw_records(spark, 5, listing("a")), str(tmp_path / "versioned"))
    silver_df = read_silver(spark, str(tmp_path / "versioned"))
    write_silver(
        silver_df.withColumn(VERSION, when(col("id") != "a", col(VERSION))), lake.silver
    )
    with pytest.raises(MashtunError, match="no version"):
        incremental.merge_raw_records(
            make_raw_records(spark, 1, listing("a")), lake.silver
        )


def test_unchanged_rows_keep_columns_missing_from_source(spark, lake, scratch, records):
    write_silver(
        table(spark, "silver_stored", STORED).selectExpr("*", "1988 AS `since.when`"),
        lake.silver,
    )
    incremental.upsert_silver(records, lake.silver, scratch)
    unchanged_df = read_silver(spark, lake.silver).filter("`since.when` = 1988")
    assert {row.id for row in unchanged_df.collect()} == {"stays", "same", "neighbour"}


def test_merge_stores_schema_mismatches_in_other_fields(spark, lake):
    build_silver(
        make_raw_records(spark, 1, listing("1", seats=10, owner={"age": 40})),
        lake.silver,
        infer=2,
    )
    mismatched_fields = {
        "seats": 1.5,
        "owner": {"age": 41, "name": "Kim"},
        "founded": "1988",
    }
    incoming_df = make_raw_records(
        spark,
        2,
        listing("2", **mismatched_fields),
        listing("3", seats=30, owner={"age": None}, founded=None),
    )
    incremental.merge_raw_records(incoming_df, lake.silver)
    rows_by_id = {row.id: row for row in read_silver(spark, lake.silver).collect()}
    assert {key: row.seats for key, row in rows_by_id.items()} == {
        "1": 10,
        "2": None,
        "3": 30,
    }
    assert json.loads(rows_by_id["2"].other_fields) == mismatched_fields
    assert rows_by_id["1"].other_fields is rows_by_id["3"].other_fields is None


@pytest.mark.parametrize("delete_missing", [False, True])
def test_gold_matches_silver_and_batches_are_applied_exactly_once(
    spark, lake, records, delete_missing
):
    first_result = to_multiset(
        incremental.update_layers(records, lake, "first", delete_missing)
    )
    assert ("micro", "Ohio", "US", 1, 0, 1, 0) in first_result
    second_batch_df = table(
        spark, "bronze_records", [record(5, day(2), "same", brewery_type="closed")]
    )
    incremental.update_layers(second_batch_df, lake, "second", delete_missing)
    incremental.update_layers(second_batch_df, lake, "second", delete_missing)
    # Replaying an older batch also leaves both layers unchanged.
    assert (
        to_multiset(incremental.update_layers(records, lake, "first", delete_missing))
        == first_result
    )
    silver_df = read_silver(spark, lake.silver)
    assert silver_df.filter("id = 'same'").first().brewery_type == "closed"
    assert to_multiset(gold.read_gold(spark, lake.gold)) == to_multiset(
        count_by(silver_df)
    )


def test_batch_can_be_retried_after_gold_write_failure(
    spark, lake, records, monkeypatch
):
    def delete_gold_and_fail(*_) -> None:
        shutil.rmtree(lake.gold)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gold, "write_gold", delete_gold_and_fail)
        incremental.update_layers(records, lake, "first")
    incremental.update_layers(records, lake, "first")
    assert read_parquet_rows(spark, lake) == to_multiset(MERGED)
    assert to_multiset(gold.read_gold(spark, lake.gold)) == to_multiset(
        count_by(read_silver(spark, lake.silver))
    )


def test_merge_skips_full_parsing_of_stale_records(spark, lake, monkeypatch):
    def parse_or_fail_if_stale(text, members=schemas.members):
        return members(
            when(text.contains("Outdated"), raise_error("parsed in vain")).otherwise(
                text
            )
        )

    build_silver(
        make_raw_records(spark, 2, listing("a", name="Current"), listing("b")),
        lake.silver,
    )
    monkeypatch.setattr(schemas, "members", parse_or_fail_if_stale)
    late_df = make_raw_records(
        spark, 1, listing("a", name="Outdated"), listing("c", name="Late")
    )
    incremental.merge_raw_records(
        late_df.union(make_raw_records(spark, 3, listing("b", name="Newer"))),
        lake.silver,
    )
    merged_df = read_silver(spark, lake.silver).select("id", "name")
    assert to_multiset(merged_df) == to_multiset(
        [("a", "Current"), ("b", "Newer"), ("c", "Late")]
    )
