"""Tests for distributed file listing and reading, and the quality gate's cached file profiles."""

import json
import os
import tracemalloc
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    md5,
    raise_error,
    rpad,
    timestamp_seconds,
    unix_micros,
)

from mashtun.lake import Lake
from mashtun.plans import housekeeping, transform, validate
from mashtun.plans.ingest import ingest
from mashtun.sources import listing as file_listing
from mashtun.sources import page_files
from mashtun.sources.page_files import read_page_files, restore_page_files
from mashtun.sources.paged import RecordedSource
from tests.support import (
    to_multiset,
    data_files,
    day,
    listing,
    page_file,
    response,
    run,
    table,
)


def test_large_directory_tree_is_fully_listed_across_multiple_walks(
    spark, tmp_path, scratch, monkeypatch
):
    visible_files = [
        f"{feed}/{date}/{page}.json"
        for feed in "abc"
        for date in range(4)
        for page in range(3)
    ]
    visible_files += ["top.json", "_key=1/x", "a/" * 7 + "deep"]
    for name in [
        *visible_files,
        ".hidden/1.json",
        "_notes/1.json",
        "a/_SUCCESS",
        "a/1.json._COPYING_",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    monkeypatch.setattr(file_listing, "FOLDERS_PER_WALK", 3)
    files_df, cost = file_listing.list_files(spark, str(tmp_path), scratch, lit(True))
    contents_df = file_listing.with_contents(files_df, str(tmp_path), cost).select(
        "file", "bytes", "content"
    )
    assert to_multiset(contents_df) == to_multiset(
        (name, len(name), name.encode()) for name in visible_files
    )
    assert len({Path(name).parent for name in files_df.inputFiles()}) > 2


def test_scan_does_not_track_page_files_as_input_files(spark, tmp_path):
    files = [page_file(f"feed/page-{i}.json", day(1), "[]") for i in range(50)]
    restore_page_files(table(spark, "bronze_files", files), str(tmp_path))
    pages_df = read_page_files(spark, str(tmp_path))
    assert pages_df.count() == 50 and not any(
        "page-" in name for name in pages_df.inputFiles()
    )
    assert read_page_files(spark, str(tmp_path / "missing")).count() == 0


def test_viewfs_lake_resolves_to_underlying_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lakes.link./mounted", tmp_path.as_uri()
    )
    lake = Lake.under("viewfs://lakes/mounted/new lake")
    assert read_page_files(spark, lake.bronze).count() == 0
    restore_page_files(
        table(
            spark, "bronze_files", [page_file("feed/1.json", day(1), [listing("1")])]
        ),
        lake.bronze,
    )
    assert transform.rebuild_silver(spark, lake).silver_records == 1
    assert len(data_files(str(tmp_path / "new lake" / "bronze"))) == 1


def test_missing_file_is_skipped_only_on_request_and_missing_root_always_raises(
    spark, tmp_path, scratch
):
    for name in ("stays", "goes"):
        (tmp_path / name).write_text(name)
    files_df, _ = file_listing.list_files(spark, str(tmp_path), scratch, lit(True))
    (tmp_path / "goes").unlink()
    assert to_multiset(
        file_listing.with_contents(files_df, str(tmp_path), skip_retired=True).select(
            "file"
        )
    ) == to_multiset([["stays"]])
    for root, skip_retired in ((tmp_path, False), (tmp_path / "unmounted", True)):
        with pytest.raises(Exception, match="FileNotFoundError"):
            file_listing.with_contents(
                files_df, str(root), skip_retired=skip_retired
            ).collect()


def test_bronze_profile_reads_each_file_once_and_excludes_deleted_files(
    spark, lake, scratch
):
    def write_page_file(name: str, content) -> None:
        restore_page_files(
            table(spark, "bronze_files", [page_file(name, day(1), content)]),
            lake.bronze,
        )

    def get_profile() -> tuple[int, int]:
        return tuple(validate.profile_bronze(spark, lake, scratch).first())

    write_page_file("first.json", [listing("1"), listing("2", seats=1)])
    write_page_file("blank.json", " ")
    responses_df = table(
        spark, "api_responses", [response(1, 1, [listing("3", owner="x")])]
    )
    ingest(
        RecordedSource(table(spark, "api_runs", [run(1, 1)]), responses_df), lake.bronze
    )
    assert get_profile() == (3, 8)
    housekeeping.compact_bronze(spark, lake.bronze)
    assert get_profile() == (3, 8)
    # Corrupt every file so that the test fails if any of them is read again.
    for path in (path for path in Path(lake.bronze).rglob("*") if path.is_file()):
        path.write_bytes(b"?" * path.stat().st_size)
    write_page_file("cut.json", json.dumps([listing("4")])[:-5])
    assert get_profile() == (4, 9)
    for name in data_files(lake.bronze):
        os.unlink(f"{lake.bronze}/{name}")
    assert get_profile() == (2, 7)


def test_job_failure_is_not_treated_as_empty_layer(spark, lake):
    failing_count = lambda: spark.range(2).agg(
        F.max(raise_error("made-up failure").cast("long")).alias("records")
    )
    with pytest.raises(Exception, match="made-up failure"):
        validate.profile_layers(spark, lake, count_bronze=failing_count)


def test_archive_restore_uses_bounded_memory_per_task(spark, tmp_path, monkeypatch):
    def write_with_size_limit(uri, files, write=file_listing.write_files):
        batch = list(files)
        if sum(len(content) for _, content in batch) > 4 << 20:
            raise MemoryError(f"{len(batch)} files were held at once")
        write(uri, batch)

    monkeypatch.setattr(page_files, "write_files", write_with_size_limit)
    content = rpad(col("id").cast("string"), 256 << 10, "x").alias("content")
    metadata_columns = format_string("feed/%d.json", "id").alias(
        "path"
    ), timestamp_seconds("id").alias("written_at")
    archive_df = spark.range(0, 64, numPartitions=1).select(*metadata_columns, content)
    restore_page_files(archive_df, str(tmp_path))
    collect_checksums = lambda df: to_multiset(
        df.select("path", unix_micros("written_at"), md5("content"))
    )
    assert collect_checksums(
        read_page_files(spark, str(tmp_path))
    ) == collect_checksums(archive_df)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def walk_from_root(root: Path) -> Iterator[pa.RecordBatch]:
    """Return the listing batches from a single task's walk starting at `root`."""
    return file_listing._walk(
        iter([pa.record_batch({"file": [""]})]), root.as_uri(), budget=10
    )


def rows_and_peak_bytes(batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
    tracemalloc.start()
    try:
        return sum(map(len, batches)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "make, opened", [(Path.touch, 0), (Path.mkdir, 9)], ids=["files", "folders"]
)
def test_listing_large_directory_uses_bounded_memory(
    tmp_path, monkeypatch, make, opened
):
    monkeypatch.setattr(file_listing, "_ENTRIES_PER_BATCH", 100)
    peaks = []
    for entry_count in (500, 5000):
        (directory := tmp_path / str(entry_count)).mkdir()
        for i in range(entry_count):
            make(directory / f"{i:04}")
        row_count, peak_bytes = rows_and_peak_bytes(walk_from_root(directory))
        assert row_count == entry_count - opened
        peaks.append(peak_bytes)
    assert peaks[1] < 1.5 * peaks[0]


def test_listing_follows_symlinks_and_skips_broken_ones(tmp_path):
    (tmp_path / "Süd").mkdir()
    (tmp_path / "Süd" / "東.json").write_text("[]")
    for name, target in (
        ("folder", "Süd"),
        ("file", "Süd/東.json"),
        ("broken", "nowhere"),
    ):
        (tmp_path / name).symlink_to(tmp_path / target)
    listed_files = (
        pa.Table.from_batches(walk_from_root(tmp_path))
        .select(["file", "bytes"])
        .to_pylist()
    )
    assert to_multiset(row.values() for row in listed_files) == to_multiset(
        [("Süd/東.json", 2), ("folder/東.json", 2), ("file", 2)]
    )


def test_reading_many_small_files_uses_bounded_memory(tmp_path):
    (tmp_path / "page").write_text("[]")
    peaks = []
    for file_count in (1000, 10_000):
        files = pa.record_batch(
            {"file": ["page"] * file_count, "bytes": [2] * file_count}
        )
        row_count, peak_bytes = rows_and_peak_bytes(
            file_listing._read(iter([files]), tmp_path.as_uri(), skip_retired=False)
        )
        assert row_count == file_count
        peaks.append(peak_bytes)
    assert peaks[1] < 2 * peaks[0]


def test_file_overwritten_after_listing_is_read_in_full(spark, tmp_path, scratch):
    old_contents = {
        "grows": b"[]",
        "shrinks": b"[{}]",
        "fills": b"",
        "empties": b"[]",
        "changes": b"[]",
        "blank": b"",
    }
    new_contents = {
        "grows": b"[{}]",
        "shrinks": b"[]",
        "fills": b"[]",
        "empties": b"",
        "changes": b"{}",
        "blank": b"",
    }
    file_listing.write_files(tmp_path.as_uri(), old_contents.items())
    files_df, _ = file_listing.list_files(spark, str(tmp_path), scratch, lit(True))
    file_listing.write_files(tmp_path.as_uri(), new_contents.items())
    assert to_multiset(
        file_listing.with_contents(files_df, str(tmp_path)).select("file", "content")
    ) == to_multiset(new_contents.items())
