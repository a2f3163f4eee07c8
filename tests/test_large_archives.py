"""Queries that start from an archive of page files hold little of it in Python at any time."""

import pytest
from pyspark import SparkContext

from mashtun.queries import layers, layers_sql, page_files, page_files_sql
from mashtun.sources import listing as file_listing
from mashtun.sources import page_files as stored_pages
from tests import awkward_tables
from tests.support import assert_matches_sql, day, listing, page_file, write_tables

QUERIES = [
    layers.layer_profile,
    layers.bronze_run_profile,
    layers.refresh_on_history,
    page_files.json_scan,
    layers.silver_undeclared_fields,
]

STATEMENTS = {
    layers.bronze_run_profile: layers_sql.RUN_PROFILE,
    layers.refresh_on_history: layers_sql.GOLD_FROM_FILES_AND_RUNS,
    page_files.json_scan: page_files_sql.FILE_SCAN,
    layers.silver_undeclared_fields: layers_sql.UNDECLARED_FIELDS,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_no_task_holds_its_whole_share_of_the_archive(
    spark, tmp_path, monkeypatch, query
):
    def write_if_few(uri, files, write=stored_pages.write_files):
        held = list(files)
        if sum(len(content) for _, content in held) > 4 << 20:
            raise MemoryError(f"{len(held)} files were held at once")
        write(uri, held)

    # Made-up notes, which only make the pages large.
    pages = [
        page_file(f"{number}.json", day(1), [listing(str(number), note="x" * 200_000)])
        for number in range(32)
    ]
    data_dir = write_tables(tmp_path, awkward_tables.TABLES | {"bronze_files": pages})
    monkeypatch.setattr(stored_pages, "write_files", write_if_few)
    assert query(spark, data_dir).collect()


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_a_task_reads_all_of_its_share_a_little_at_a_time(
    spark, tmp_path, monkeypatch, query
):
    def read_if_few(batches, read=file_listing._read, **options):
        for opened in read(batches, **options):
            if opened.nbytes > 3 << 20:
                raise MemoryError(f"{opened.num_rows} files were held at once")
            yield opened

    # Made-up notes, which only make the pages large.
    paths = (f"feed/ingested_at_20240101/000000-{number}.json" for number in range(32))
    pages = [
        page_file(path, day(1), [listing(path, note="x" * 200_000)]) for path in paths
    ]
    data_dir = write_tables(tmp_path, awkward_tables.TABLES | {"bronze_files": pages})
    # One task gets the whole archive, however many cores there are.
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(file_listing, "_read", read_if_few)
    assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[query])


@pytest.mark.parametrize(
    "limit, most", [("256m", 3 << 20), ("1GB", 3 << 20), ("512k", 1 << 20)]
)
def test_a_sessions_own_limit_can_only_make_the_batches_of_an_archive_smaller(
    spark, tmp_path, monkeypatch, limit, most
):
    def write_if_few(uri, files, write=stored_pages.write_files):
        held = list(files)
        if sum(len(content) for _, content in held) > most:
            raise MemoryError(f"{len(held)} files were held at once")
        write(uri, held)

    # Made-up notes, which only make the pages large.
    pages = [
        page_file(f"{number}.json", day(1), [listing(str(number), note="x" * 200_000)])
        for number in range(32)
    ]
    data_dir = write_tables(tmp_path, awkward_tables.TABLES | {"bronze_files": pages})
    monkeypatch.setattr(stored_pages, "write_files", write_if_few)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(setting, limit)
    try:
        assert_matches_sql(
            layers.silver_undeclared_fields(spark, data_dir),
            data_dir,
            layers_sql.UNDECLARED_FIELDS,
        )
        assert spark.conf.get(setting) == limit
    finally:
        spark.conf.unset(setting)


@pytest.mark.parametrize(
    "query",
    [
        layers.refresh_on_history,
        page_files.json_scan,
        layers.silver_undeclared_fields,
    ],
    ids=lambda query: query.__name__,
)
def test_a_wide_folder_of_tiny_pages_is_listed_and_read_whole_a_part_at_a_time(
    spark, tmp_path, monkeypatch, query
):
    def if_few(step):
        def watched(batches, **options):
            for files in step(batches, **options):
                if files.num_rows > 1000:
                    raise MemoryError(f"{files.num_rows} files were held at once")
                yield files

        return watched

    # Made-up pages, so small that their bytes alone would never end a batch.
    paths = (
        f"feed/ingested_at_20240101/000000-{number}.json" for number in range(2100)
    )
    pages = [page_file(path, day(1), [listing(path, seats=1)]) for path in paths]
    data_dir = write_tables(tmp_path, awkward_tables.TABLES | {"bronze_files": pages})
    # One task gets the whole archive, however many cores there are.
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(file_listing, "_walk", if_few(file_listing._walk))
    monkeypatch.setattr(file_listing, "_read", if_few(file_listing._read))
    assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[query])
