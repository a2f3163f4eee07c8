"""Tests for manifest commits, silver deltas and merge write amplification."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from mashtun import cli
from mashtun.errors import MashtunError
from mashtun.fields import LOCATION
from mashtun.operators.cleaning import with_location
from mashtun.plans.incremental import merge_raw_records, upsert_silver
from mashtun.plans.transform import build_silver
from mashtun.plans.validate import check_partitions
from mashtun.sources.manifests import MAX_PARTS, ManifestTable, get_latest_rows
from mashtun.sources.silver import (
    SilverTable,
    read_locations,
    read_silver,
    write_silver,
)
from tests.support import (
    to_multiset,
    day,
    executed_plan,
    make_raw_records,
    listing,
    live_files,
    read_silver_as_parquet,
    record,
    table,
)

STATES = ["Texas", "Ohio", "Utah", "y" * 300]
SNAPSHOT = [
    listing(str(i), state=STATES[i % 4], tags=["a"], seats=i) for i in range(200)
]


def rows_per_part(spark, lake, kind: str) -> list[int]:
    return [part["rows"] for part in SilverTable(spark, lake.silver).parts(kind)]


def test_writes_are_atomic_and_readers_keep_their_snapshot(spark, lake):
    old_df, new_df = (
        table(spark, "silver_stored", [listing(key)]) for key in ("old", "new")
    )
    write_silver(old_df, lake.silver)
    with pytest.raises(Exception, match="made-up failure"):
        write_silver(
            new_df.withColumn("name", raise_error("made-up failure").cast("string")),
            lake.silver,
        )
    snapshot_df = read_silver(spark, lake.silver).select("id")
    write_silver(new_df, lake.silver)
    assert (
        to_multiset(snapshot_df),
        to_multiset(read_silver(spark, lake.silver).select("id")),
    ) == (to_multiset([["old"]]), to_multiset([["new"]]))


def test_second_concurrent_writer_is_rejected(spark, lake):
    first_writer = SilverTable(spark, lake.silver)
    second_writer = SilverTable(spark, lake.silver)
    first_writer.replace(table(spark, "silver_stored", [listing("first")]))
    with pytest.raises(MashtunError, match="another job"):
        second_writer.replace(table(spark, "silver_stored", [listing("second")]))
    assert read_silver(spark, lake.silver).first().id == "first"


def test_plain_parquet_table_is_migrated_in_place(spark, lake, scratch):
    listings_df = table(
        spark, "silver_stored", [listing("stays"), listing("moves", state="Ohio")]
    )
    with_location(listings_df).write.partitionBy(LOCATION).parquet(lake.silver)
    files_before = live_files(spark, lake.silver)
    upsert_silver(
        table(spark, "bronze_records", [record(1, day(1), "moves", state="Utah")]),
        lake.silver,
        scratch,
    )
    assert to_multiset(
        read_silver_as_parquet(spark, lake.silver).select("id", "state")
    ) == to_multiset([("stays", "Texas"), ("moves", "Utah")])
    assert len(files_before.items() & live_files(spark, lake.silver).items()) == 1


def test_unchanged_snapshot_writes_only_versions_and_blocks_stale_updates(spark, lake):
    build_silver(make_raw_records(spark, 1, *SNAPSHOT), lake.silver)
    files_before = live_files(spark, lake.silver)
    merge_raw_records(make_raw_records(spark, 3, *SNAPSHOT), lake.silver)
    assert live_files(spark, lake.silver) == files_before and rows_per_part(
        spark, lake, "versions"
    ) == [200]
    merge_raw_records(
        make_raw_records(spark, 2, listing("0", name="Late")), lake.silver
    )
    silver_df = read_silver(spark, lake.silver)
    assert SilverTable(spark, lake.silver).commits == 2
    assert to_multiset(
        silver_df.select("name", "_version.at").distinct()
    ) == to_multiset([("Alpha", day(3))])
    assert "Join" not in executed_plan(silver_df.select("id", "name"))


def test_small_merges_write_deltas_and_match_rebuild_before_and_after_compaction(
    spark, lake, tmp_path, capsys
):
    rng = random.Random(1)
    history_df = make_raw_records(spark, 1, *SNAPSHOT, listing("alone", state="Iowa"))
    build_silver(history_df, lake.silver)
    for day_number in (4, 2, 3):
        updates = [
            listing(key, state=rng.choice(STATES), name=f"Day {day_number}")
            for key in ("0", "alone", f"{day_number}")
        ]
        batch_df = make_raw_records(
            spark,
            day_number,
            *updates,
            listing(f"new {day_number}"),
            listing("9", state=STATES[day_number % 4]),
        )
        merge_raw_records(batch_df, lake.silver)
        history_df = history_df.union(batch_df)
    merge_raw_records(
        reverted_df := make_raw_records(spark, 5, SNAPSHOT[9]), lake.silver
    )
    assert (
        rows_per_part(spark, lake, "rows") == [201]
        and len(rows_per_part(spark, lake, "deltas")) == 4
    )
    build_silver(
        history_df.union(reverted_df), rebuilt_path := str(tmp_path / "rebuilt")
    )
    expected = to_multiset(read_silver(spark, rebuilt_path))
    partition_keys = ["US_Iowa", "US_Ohio", f"US_{STATES[3]}"]
    assert (
        to_multiset(read_silver(spark, lake.silver)) == expected
        and check_partitions(spark, lake.silver).count() == 4
    )
    assert to_multiset(
        read_locations(spark, lake.silver, partition_keys)
    ) == to_multiset(read_locations(spark, rebuilt_path, partition_keys))

    assert cli.main(["tidy", "--lake", str(Path(lake.silver).parent)]) == 0
    assert (
        to_multiset(read_silver(spark, lake.silver)) == expected
        and rows_per_part(spark, lake, "deltas") == []
    )
    assert capsys.readouterr().out.count("live\t") == 4


def test_large_merge_writes_once_directly_to_location_partitions(spark, lake):
    build_silver(make_raw_records(spark, 1, *SNAPSHOT), lake.silver)
    merge_raw_records(
        make_raw_records(spark, 2, *(row | {"name": "Beta"} for row in SNAPSHOT[::4])),
        lake.silver,
    )
    row_counts = [
        spark.read.parquet(directory).count()
        for directory in SilverTable(spark, lake.silver).stored_folders()
    ]
    assert rows_per_part(spark, lake, "rows") == [200, 50] and sorted(row_counts) == [
        50,
        50,
        200,
    ]
    assert read_silver(spark, lake.silver).filter("name = 'Beta'").count() == 50


def test_merge_preserves_row_with_null_location(spark, lake, scratch):
    write_silver(
        table(spark, "silver_stored", [listing("nowhere", state=None), listing("1")]),
        lake.silver,
    )
    upsert_silver(
        table(spark, "bronze_records", [record(1, day(1), "1", name="Beta")]),
        lake.silver,
        scratch,
    )
    assert to_multiset(
        read_silver(spark, lake.silver).select("id", LOCATION)
    ) == to_multiset([("nowhere", None), ("1", "US_Texas")])


def test_small_appends_are_compacted_without_rewriting_large_part(spark, tmp_path):
    log = ManifestTable(spark, str(tmp_path))
    expected = {}
    for commit_index, keys in enumerate(
        [range(1000), *(range(start, start + 3) for start in range(MAX_PARTS + 2))]
    ):
        batch_df = spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
            "value", lit(commit_index)
        )
        log.commit({"log": log.appended(log.parts("log"), batch_df, ["id"])})
        expected |= dict.fromkeys(keys, commit_index)
        assert (
            ManifestTable(spark, str(tmp_path)).commits == commit_index + 1
            and len(log.parts("log")) <= MAX_PARTS
        )
    assert to_multiset(
        get_latest_rows(log.read(log.parts("log"), batch_df.schema), ["id"]).select(
            "id", "value"
        )
    ) == to_multiset(expected.items())
    assert (
        log.parts("log")[:1]
        == json.loads((tmp_path / "manifests" / f"{0:010}").read_text())["parts"]["log"]
    )
    assert log.superseded() == []


def test_superseded_parts_are_listed_but_not_deleted(spark, lake):
    for key in "abc":
        write_silver(table(spark, "silver_stored", [listing(key)]), lake.silver)
    (oldest_part_path,) = SilverTable(spark, lake.silver).superseded()
    assert spark.read.parquet(oldest_part_path).first().id == "a"
