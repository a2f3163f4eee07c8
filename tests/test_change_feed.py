"""Tests for the silver change feed, checked against a full snapshot diff."""

import pytest

from mashtun import cli
from mashtun.errors import MashtunError
from mashtun.fields import LOCATION, VERSION
from mashtun.plans.change_feed import read_changes
from mashtun.plans.incremental import merge_raw_records, sync_silver
from mashtun.plans.transform import build_silver
from mashtun.sources.silver import SilverTable, read_silver, write_silver
from tests.support import (
    to_multiset,
    day,
    collect_dicts,
    make_raw_records,
    listing,
    record,
    table,
)

STATES = ["Texas", "Ohio", "Utah", "y" * 300]
SNAPSHOT = [listing(str(number), state=STATES[number % 4]) for number in range(80)]


def reference_changes(old: dict, new: dict) -> list[tuple]:
    get_action = lambda key: (
        "inserted" if key not in old else "updated" if key in new else "deleted"
    )
    return [
        (key, get_action(key), old.get(key), new.get(key))
        for key in old | new
        if old.get(key) != new.get(key)
    ]


def test_change_feed_matches_snapshot_diff_across_deltas_compaction_and_rebuilds(
    spark, lake
):
    updates = (
        listing("0", state=STATES[3]),
        SNAPSHOT[1] | {"seats": 1},
        SNAPSHOT[2],
        listing("new", tags=["a"]),
    )
    jobs = [
        lambda: build_silver(make_raw_records(spark, 1, *SNAPSHOT), lake.silver),
        lambda: merge_raw_records(make_raw_records(spark, 2, *updates), lake.silver),
        lambda: merge_raw_records(
            make_raw_records(spark, 3, SNAPSHOT[0], listing("2", state="Iowa")),
            lake.silver,
        ),
        lambda: SilverTable(spark, lake.silver).compact(),
        lambda: build_silver(make_raw_records(spark, 4, *SNAPSHOT[5:]), lake.silver),
    ]
    snapshots = [{}]
    for job in jobs:
        job()
        snapshots.append(
            {
                row.pop("id"): row
                for row in collect_dicts(
                    read_silver(spark, lake.silver).drop(VERSION, LOCATION)
                )
            }
        )
    assert len(SilverTable(spark, lake.silver, 3).parts("deltas")) == 2
    for since, until in [(0, 2), (1, 2), (2, 3), (1, 3), (3, 4), (2, 5), (5, 5)]:
        feed = read_changes(spark, lake.silver, since, until)
        assert (
            to_multiset(feed.changes)
            == to_multiset(reference_changes(snapshots[since], snapshots[until]))
            and feed.commit == until
        )


def test_change_feed_skips_unchanged_partitions(spark, lake, scratch, tmp_path, capsys):
    write_silver(table(spark, "silver_stored", SNAPSHOT), lake.silver)
    source_records = (
        record(seq, day(1), row["id"], state=row["state"])
        for seq, row in enumerate(SNAPSHOT[1:])
    )
    sync_silver(table(spark, "bronze_records", source_records), lake.silver, scratch)
    assert {
        name.split("/")[-2]
        for name in read_changes(spark, lake.silver, 1).changes.inputFiles()
    } == {f"{LOCATION}=US_Texas"}
    output = str(tmp_path / "changes")
    assert (
        cli.main(
            [
                "changes",
                "--lake",
                str(tmp_path / "lake"),
                "--since",
                "1",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert to_multiset(
        spark.read.parquet(output).select("id", "action")
    ) == to_multiset([("0", "deleted")])
    assert capsys.readouterr().out == "commit\t2\n"


def test_added_column_is_null_in_before_image_and_unknown_commit_is_rejected(
    spark, lake
):
    write_silver(
        table(spark, "silver_stored", [listing("1"), listing("2")]), lake.silver
    )
    build_silver(
        make_raw_records(spark, 1, listing("1"), listing("2", rating=4)), lake.silver
    )
    changes = read_changes(spark, lake.silver, 1).changes
    assert to_multiset(
        changes.select("id", "before.rating", changes.after.rating.alias("now"))
    ) == to_multiset([("2", None, 4.0)])
    for since in (-1, 3):
        with pytest.raises(MashtunError, match="has had 2 commits"):
            read_changes(spark, lake.silver, since)
