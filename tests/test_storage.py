import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from mashtun.errors import IncompleteTableError, MashtunError, VerificationError
from mashtun.fields import LOCATION
from mashtun.plans.validate import check_partitions
from mashtun.sources import silver, tables
from mashtun.sources.page_files import read_page_files, restore_page_files
from mashtun.sources.scratch import Scratch, shared_folder
from tests.awkward_tables import BRONZE_FILES, EDGE_CASE_LOCATIONS
from tests.support import (
    to_multiset,
    data_files,
    day,
    collect_dicts,
    listing,
    page_file,
    table,
)

# State names that cover every ASCII character, eight per name.
ASCII_LOCATIONS = [
    {"country": "X", "state": bytes(range(start, start + 8)).decode()}
    for start in range(0, 128, 8)
]


def get_live_part_path(spark, lake) -> Path:
    silver_table = silver.SilverTable(spark, lake.silver)
    (part,) = silver_table.parts("rows")
    return Path(silver_table.folder(part))


def test_restored_page_files_round_trip(spark, tmp_path):
    paths = [
        "/rooted.json",
        "a",
        "a/b",
        "dir/",
        "..",
        "é 🍺/+.json",
        "x@written=5.json",
        "%2F",
        "a\nb.json",
    ]
    paths += [
        "feed._COPYING_/1.json",
        "ingest_date=20251011/load=x/1.json",
        "n" * 235 + ".json",
        "a@/@b",
    ]
    paths += [
        f"ingest_date=20251011/load=x/part-00000-{'0' * 36}.c000.txt",
        f"{'🍺' * 63}/{'_.' * 200}",
    ]
    files = [
        *BRONZE_FILES,
        *(page_file(path, day(-20_400, microseconds=7), "[]") for path in paths),
    ]
    root = str(tmp_path / "odd root [1]")
    for _ in range(2):
        restore_page_files(table(spark, "bronze_files", files), root)
    assert to_multiset(read_page_files(spark, root)) == to_multiset(
        file.values() for file in files
    )
    assert os.listdir(tmp_path) == ["odd root [1]"]


def test_external_page_files_use_file_modification_time(spark, tmp_path):
    file = tmp_path / "feed 100%" / "ingested_at_20251011" / "000102-3.json"
    file.parent.mkdir(parents=True)
    file.write_text("[]")
    os.utime(file, (0, day(11).timestamp()))
    assert collect_dicts(read_page_files(spark, str(tmp_path))) == [
        page_file(str(file.relative_to(tmp_path)), day(11), "[]")
    ]


def test_file_listing_includes_zero_byte_files(spark, tmp_path):
    paths = ["a b/100%+é.json", "plain.json", "x" * 300]
    files = [
        page_file(f"{i}/{path}", day(1), content)
        for path in paths
        for i, content in enumerate(["", "[]"])
    ]
    restore_page_files(table(spark, "bronze_files", files), str(tmp_path / "odd root"))
    assert to_multiset(
        read_page_files(spark, str(tmp_path / "odd root"))
    ) == to_multiset(file.values() for file in files)


def test_location_keys_round_trip_and_reads_prune_partitions(spark, lake):
    long_name_locations = [
        {"country": "X", "state": state}
        for state in ("y" * 234, "y" * 235, "%" * 78, "%" * 79)
    ]
    locations = [*EDGE_CASE_LOCATIONS, *ASCII_LOCATIONS, *long_name_locations]
    listings = (listing(str(i), **location) for i, location in enumerate(locations))
    silver.write_silver(table(spark, "silver_stored", listings), lake.silver)
    keys = [f"{location['country']}_{location['state']}" for location in locations]
    assert silver.SilverTable(spark, lake.silver).folder_names() == set(
        map(silver.folder_name, keys)
    )
    actual_df = silver.read_locations(spark, lake.silver, [*keys, "Nowhere_None"])
    assert to_multiset(actual_df.select("id", LOCATION)) == to_multiset(
        (str(i), key) for i, key in enumerate(keys)
    )
    assert len(silver.read_locations(spark, lake.silver, ["A_B_C"]).inputFiles()) == 1


def test_overwrite_removes_stale_partitions(spark, lake):
    silver.write_silver(
        table(spark, "silver_stored", [listing("1"), listing("2", state="Ohio")]),
        lake.silver,
    )
    silver.write_silver(
        table(spark, "silver_stored", [listing("1", state="Utah")]), lake.silver
    )
    assert [
        path.name for path in get_live_part_path(spark, lake).iterdir() if path.is_dir()
    ] == [f"{LOCATION}=US_Utah"]


def test_reading_table_without_manifest_raises(spark, lake):
    silver.write_silver(table(spark, "silver_stored", [listing("1")]), lake.silver)
    Path(lake.silver, "manifests", f"{0:010}").unlink()
    with pytest.raises(IncompleteTableError):
        silver.read_silver(spark, lake.silver)


@pytest.mark.parametrize("keeps_rows", [True, False])
def test_check_partitions_detects_unexpected_partition(spark, lake, keeps_rows):
    df = table(spark, "silver_stored", [listing("1")])
    silver.write_silver(df, lake.silver)
    df.limit(int(keeps_rows)).write.parquet(
        f"{get_live_part_path(spark, lake)}/{LOCATION}=US_Ohio"
    )
    with pytest.raises(VerificationError, match="US_Ohio"):
        check_partitions(spark, lake.silver)


def test_write_preserves_session_config(spark, lake):
    conf_before = dict(spark.conf.getAll)
    tables.replace_table(
        table(spark, "silver_stored", [listing("1")]), lake.silver, ["state"]
    )
    tables.read_table(spark, lake.silver)
    assert spark.conf.getAll == conf_before


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    with Scratch(spark, "test") as outer_scratch:
        staged_df = outer_scratch.stage(spark.range(3))
        with Scratch(spark, "test") as inner_scratch:
            inner_scratch.stage(spark.range(3))
            inner_dir = inner_scratch.path("").removeprefix("file:")
            assert inner_dir.startswith(
                shared_folder(spark).removeprefix("file:")
            ) and data_files(inner_dir)
        assert not os.path.exists(inner_dir)
        assert staged_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MashtunError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_partition_values_reserved_by_spark_round_trip(spark, lake):
    locations = [
        ("__HIVE", "DEFAULT_PARTITION__"),
        ("US", "a._COPYING_"),
        ("US", "a._COPYING_\r"),
    ]
    rows = [
        listing(str(i), country=country, state=state)
        for i, (country, state) in enumerate(locations)
    ]
    silver.write_silver(table(spark, "silver_stored", rows), lake.silver)
    keys = ["_".join(location) for location in locations]
    for silver_df in (
        silver.read_silver(spark, lake.silver),
        silver.read_locations(spark, lake.silver, keys),
    ):
        assert to_multiset(silver_df.select(LOCATION)) == to_multiset(
            [key] for key in keys
        )
