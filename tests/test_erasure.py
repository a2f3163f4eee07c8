"""Tests for erasing listings from every file type in the data lake."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mashtun import cli
from mashtun.fields import SOURCE_FIELDS, VERSION
from mashtun.plans import housekeeping, transform
from mashtun.plans.erasure import erase_listings
from mashtun.plans.incremental import merge_new_files, merge_raw_records
from mashtun.plans.ingest import ingest
from mashtun.sources import bronze, tables
from mashtun.sources.gold import read_gold
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.paged import RecordedSource
from mashtun.sources.retracted import archive_run_records
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import read_silver
from tests.support import (
    to_multiset,
    data_files,
    day,
    collect_dicts,
    executed_plan,
    make_raw_records,
    listing,
    live_files,
    page_file,
    response,
    run,
    settings,
    table,
)

ERASED_LISTING = listing("to-be-erased", name="Forget Me", state="Ohio")


def deliver(spark, lake, *files: dict) -> None:
    restore_page_files(table(spark, "bronze_files", files), lake.bronze)


def records_in_order(spark, lake) -> list[str]:
    return [
        row["record"]
        for row in collect_dicts(
            bronze.read_records(spark, lake.bronze).orderBy(VERSION)
        )
    ]


def find_files_with_erased_data(lake) -> list[str]:
    def read_content(path: Path) -> str:
        return str(
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )

    files = (path for path in Path(lake.bronze).parent.rglob("*") if path.is_file())
    return [
        path.name
        for path in files
        if any(
            value in read_content(path)
            for value in (ERASED_LISTING["id"], ERASED_LISTING["name"])
        )
    ]


def test_erasure_removes_listing_from_all_files_and_preserves_other_records(
    spark, lake, tmp_path
):
    deliver(
        spark,
        lake,
        page_file(
            "ingested_at_20251001/1.json",
            day(1),
            [ERASED_LISTING, listing("a", rating=1.10), {}],
        ),
    )
    housekeeping.compact_bronze(spark, lake.bronze)
    deliver(
        spark,
        lake,
        page_file("lone.json", day(2), ERASED_LISTING),
        page_file("other.json", day(4), [listing("b")]),
    )
    manual_file = Path(lake.bronze, "by hand.json")
    manual_file.write_text(
        json.dumps([listing("b", name="Older"), ERASED_LISTING | {"city": ""}])
    )
    os.utime(manual_file, (0, day(3).timestamp()))
    transform.build_silver_and_gold(spark, lake)
    pages = [
        response(1, 1, [ERASED_LISTING]),
        response(1, 2, [listing("c"), ERASED_LISTING]),
        response(1, 3, [listing("d")]),
    ]
    ingest(
        RecordedSource(
            table(spark, "api_runs", [run(1, 6)]), table(spark, "api_responses", pages)
        ),
        lake.bronze,
    )
    merge_new_files(spark, lake)
    archive_run_records(bronze.read_records(spark, lake.bronze), lake.silver, day(2))
    records_before, files_before = records_in_order(spark, lake), data_files(
        lake.bronze
    )

    table(
        spark,
        "silver_stored",
        [ERASED_LISTING, ERASED_LISTING, listing(None), listing("unknown")],
    ).write.parquet(f"{tmp_path}/ids")
    command = [
        "erase",
        "--lake",
        str(Path(lake.bronze).parent),
        "--ids",
        f"{tmp_path}/ids",
    ]
    assert cli.main(command) == 0
    assert find_files_with_erased_data(lake) == []
    assert records_in_order(spark, lake) == [
        record for record in records_before if ERASED_LISTING["id"] not in record
    ]
    assert [
        name[:5] for name, _ in files_before.items() & data_files(lake.bronze).items()
    ] == ["other"]
    assert bronze.read_landed_pages(spark, lake.bronze).count() == 3
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [("micro", "Texas", "US", 4)]
    )
    transform.build_silver(
        bronze.read_records(spark, lake.bronze), f"{tmp_path}/rebuilt"
    )
    silver_df, rebuilt_df = (
        read_silver(spark, path).select(*SOURCE_FIELDS)
        for path in (lake.silver, f"{tmp_path}/rebuilt")
    )
    assert to_multiset(silver_df) == to_multiset(rebuilt_df)
    files_before = data_files(str(Path(lake.bronze).parent))
    assert (
        cli.main(command) == 0
        and data_files(str(Path(lake.bronze).parent)) == files_before
    )


def test_erasure_reports_corrupt_files_and_recovers_from_failed_overwrite(
    spark, lake, monkeypatch
):
    def truncate_and_fail(df, path, write=tables.replace_table):
        write(df.limit(0), path)
        raise OSError("made-up failure")

    deliver(
        spark, lake, page_file("whole.json", day(1), [ERASED_LISTING, listing("a")])
    )
    housekeeping.compact_bronze(spark, lake.bronze)
    # Simulate a corrupt file by truncating its JSON.
    deliver(
        spark, lake, page_file("cut.json", day(2), json.dumps([ERASED_LISTING])[:-3])
    )
    ids = table(spark, "silver_stored", [ERASED_LISTING])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "replace_table", truncate_and_fail)
        erase_listings(ids, lake)
    assert to_multiset(erase_listings(ids, lake)) == to_multiset([("cut.json", day(2))])
    assert records_in_order(spark, lake) == [json.dumps(listing("a")), None]
    assert [name[:3] for name in find_files_with_erased_data(lake)] == ["cut"]


@pytest.mark.parametrize("moved", [False, True])
def test_erasure_rewrites_only_partitions_that_ever_contained_erased_id(
    spark, lake, moved
):
    other_listings = [
        listing(str(number), state=("Texas", "Zone=3/Süd", "Utah")[number % 3])
        for number in range(60)
    ]
    transform.build_silver(
        make_raw_records(
            spark, 1, ERASED_LISTING | {"state": "Zone=3/Süd"}, *other_listings
        ),
        lake.silver,
    )
    before = live_files(spark, lake.silver)
    if moved:
        merge_raw_records(
            make_raw_records(spark, 2, ERASED_LISTING | {"state": "Utah"}), lake.silver
        )
    erase_listings(table(spark, "silver_stored", [ERASED_LISTING]), lake)
    unchanged_files = before.items() & live_files(spark, lake.silver).items()
    unchanged_states = {
        name.split("/")[0].split("_")[-1] for name, _ in unchanged_files
    }
    assert (
        unchanged_states == ({"Texas"} if moved else {"Texas", "Utah"})
        and find_files_with_erased_data(lake) == []
    )
    silver_df = read_silver(spark, lake.silver).select("id", "state")
    assert to_multiset(silver_df) == to_multiset(
        (row["id"], row["state"]) for row in other_listings
    )


def test_erasure_rewrites_page_files_without_shuffling_records(
    spark, lake, monkeypatch
):
    def capture_plan_and_stage(scratch, df, stage=Scratch.stage):
        if "content" in df.columns:
            plans.append(executed_plan(df))
        return stage(scratch, df)

    plans = []
    deliver(
        spark,
        lake,
        page_file(
            "1.json",
            day(1),
            [
                ERASED_LISTING,
                listing("a"),
                ERASED_LISTING,
                listing("b"),
                ERASED_LISTING,
            ],
        ),
    )
    monkeypatch.setattr(Scratch, "stage", capture_plan_and_stage)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        erase_listings(table(spark, "silver_stored", [ERASED_LISTING]), lake)
    (plan,) = plans
    assert "MapInArrow" in plan and "Exchange" not in plan.partition("MapInArrow")[0]
    assert records_in_order(spark, lake) == [
        json.dumps(listing(listing_id)) for listing_id in "ab"
    ]
