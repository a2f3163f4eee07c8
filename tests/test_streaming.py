"""Streaming tests for late data, redeliveries and replayed batches, with a controlled arrival order."""

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from mashtun.fields import LOCATION
from mashtun.plans.housekeeping import compact_bronze
from mashtun.plans.transform import build_silver
from mashtun.queries import inputs, records, streams
from mashtun.sources import bronze, tables
from mashtun.sources.gold import read_gold
from mashtun.sources.page_files import register_new_files, restore_page_files
from mashtun.sources.silver import read_silver
from mashtun.streaming import batches, landing, layers, monitors
from tests import fake_feed
from tests.support import (
    to_multiset,
    data_files,
    day,
    listing,
    page_file,
    read_silver_as_parquet,
    record,
    response,
    run,
    table,
)


class Feed:
    """Delivers rows of one input table to a streaming job, which is restarted for each delivery."""

    def __init__(self, spark, folder: Path, name: str, job):
        self._spark = spark
        self._name = name
        self._job = job
        self._inbox = str(folder / "inbox")
        self._checkpoint = folder / "checkpoint"

    def deliver(self, *rows: dict) -> None:
        input_df = table(self._spark, self._name, rows)
        if self._name == "bronze_files":
            restore_page_files(input_df, self._inbox)
        else:
            input_df.write.mode("append").parquet(self._inbox)
        self._run()

    def replay_last_batch(self) -> None:
        """Rerun the last batch, simulating a crash after it was processed but before it was committed."""
        last_commit = max(
            (self._checkpoint / "query" / "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        self._run()
        assert last_commit.exists()

    def _run(self) -> None:
        if self._name == "bronze_files":
            stream_df = bronze.stream_file_records(
                self._spark, self._inbox, str(self._checkpoint / "arrivals")
            )
        else:
            stream_df = self._spark.readStream.schema(
                table(self._spark, self._name, []).schema
            ).parquet(self._inbox)
        self._job(stream_df, str(self._checkpoint)).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name, job, folder="stream": Feed(spark, tmp_path / folder, name, job)


def test_each_response_lands_exactly_once(spark, lake, feed):
    def start_job(stream_df, checkpoint):
        return landing.start_landing(stream_df, lake.bronze, checkpoint)

    first = response(1, 1, [listing("1")])
    second = response(1, 2, [{}, {}], requested_at=day(2))
    source = feed("api_responses", start_job)
    source.deliver(first, first, response(1, 3, "[]"))
    source.deliver(first, second)
    source.replay_last_batch()
    # A second stream's batch IDs also start at zero; it must not overwrite the first stream's batches.
    feed("api_responses", start_job, "other").deliver(response(2, 1, [{}]))
    pages_df = bronze.read_landed_pages(spark, lake.bronze).select(
        "run_id", "page", "ingest_date", "record_count"
    )
    assert to_multiset(pages_df) == to_multiset(
        [(1, 1, "20251016", 1), (1, 2, "20251002", 2), (2, 1, "20251016", 1)]
    )


def test_run_progress_is_updated_after_each_batch(spark, tmp_path, feed):
    path = str(tmp_path / "progress")
    runs_df = table(spark, "api_runs", [run(1, 4), run(2, 2, run_ts=day(17))])
    source = feed(
        "api_responses",
        lambda df, checkpoint: landing.start_run_progress(
            df, runs_df, path, checkpoint
        ),
    )
    pending_run = (2, 1, 0, 1, False)
    source.deliver(response(1, 2, [{}], attempt=2))
    assert to_multiset(landing.read_run_progress(spark, path)) == to_multiset(
        [(1, 2, 1, 1, False), pending_run]
    )
    source.deliver(response(1, 1, [{}]))
    source.replay_last_batch()
    assert to_multiset(landing.read_run_progress(spark, path)) == to_multiset(
        [(1, 2, 2, None, True), pending_run]
    )
    source.deliver(response(1, 2, None, status=500))
    assert to_multiset(landing.read_run_progress(spark, path)) == to_multiset(
        [(1, 2, 1, 2, False), pending_run]
    )


def test_silver_upserts_only_newer_versions(spark, lake, feed):
    source = feed(
        "bronze_files",
        lambda df, checkpoint: layers.start_silver_upserts(df, lake.silver, checkpoint),
    )
    # Deliberately truncated JSON.
    corrupt_file = page_file("x.json", day(2), "[{")
    source.deliver(
        page_file("b.json", day(2), [listing("1", state="Ohio"), listing("2")]),
        corrupt_file,
    )
    source.deliver(
        page_file("c.json", day(3), [listing("1", state="Utah", founded=1988)])
    )
    files_before = data_files(lake.silver)
    source.replay_last_batch()
    source.deliver(
        page_file(
            "a.json", day(1), [listing("1", state="Iowa"), listing("2", name="Older")]
        )
    )
    assert data_files(lake.silver) == files_before
    silver_df = read_silver_as_parquet(spark, lake.silver).select(
        "id", "name", "founded", LOCATION
    )
    assert to_multiset(silver_df) == to_multiset(
        [("1", "Alpha", 1988, "US_Utah"), ("2", "Alpha", None, "US_Texas")]
    )


def test_stream_upserts_into_rebuilt_silver(spark, lake, feed):
    initial_file = page_file(
        "b.json", day(2), [listing("1", seats=10), listing("2", seats=20)]
    )
    restore_page_files(table(spark, "bronze_files", [initial_file]), lake.bronze)
    build_silver(bronze.read_records(spark, lake.bronze), lake.silver, infer=1)
    source = feed(
        "bronze_files",
        lambda df, checkpoint: layers.start_silver_upserts(df, lake.silver, checkpoint),
    )
    late_file = page_file("a.json", day(1), [listing("1")])
    source.deliver(
        late_file, page_file("c.json", day(3), [listing("2", seats=21, new=1)])
    )
    silver_df = read_silver(spark, lake.silver).select("id", "seats", "other_fields")
    assert to_multiset(silver_df) == to_multiset(
        [("1", 10, None), ("2", 21, '{"new":1}')]
    )


def test_gold_counts_update_when_brewery_changes_group(spark, lake, feed):
    source = feed(
        "bronze_records",
        lambda df, checkpoint: layers.start_gold_counts(df, lake.gold, checkpoint),
    )
    source.deliver(record(1, day(2), "1", state="Ohio"), record(2, day(2), "2"))
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [("micro", "Ohio", "US", 1), ("micro", "Texas", "US", 1)]
    )
    source.deliver(
        record(3, day(3), "1"),
        record(4, day(1), "2", state="Late"),
        record(5, day(4), "1", name=None),
    )
    source.replay_last_batch()
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [("micro", "Texas", "US", 2)]
    )


@pytest.mark.parametrize("job", ["gold", "announcements", "progress"])
def test_small_batch_reads_only_a_fraction_of_existing_state(
    spark, tmp_path, feed, monkeypatch, job
):
    path = str(tmp_path / "output")
    known_df = table(spark, "silver_stored", map(listing, map(str, range(200))))
    runs_df = table(spark, "api_runs", (run(run_id, 2) for run_id in range(400)))
    jobs = {
        "gold": lambda df, checkpoint: layers.start_gold_counts(df, path, checkpoint),
        "announcements": lambda df, checkpoint: monitors.start_announcing(
            df, known_df, path, checkpoint
        ),
        "progress": lambda df, checkpoint: landing.start_run_progress(
            df, runs_df, path, checkpoint, parts_per_day=16
        ),
    }
    source = feed("api_responses" if job == "progress" else "bronze_records", jobs[job])
    make_row = lambda i: (
        response(i, 1, [{}]) if job == "progress" else record(i, day(1), str(i))
    )
    source.deliver(*map(make_row, range(399)))
    row_counts = []
    read_partitions = tables.read_partitions

    def spy_read_partitions(*args):
        df = read_partitions(*args)
        row_counts.append(df.count())
        return df

    def spy_with_ids_in(state_df, batch_df, join=batches.with_ids_in):
        row_counts.append(state_df.count())
        return join(state_df, batch_df)

    monkeypatch.setattr(tables, "read_partitions", spy_read_partitions)
    monkeypatch.setattr(batches, "with_ids_in", spy_with_ids_in)
    source.deliver(make_row(399), *[make_row(0)] * (job != "progress"))
    assert 0 < max(row_counts) < 50
    result_df = spark.read.parquet(path)
    total_checks = {
        "gold": "sum(count) = 400",
        "announcements": "count(*) = 200",
        "progress": "count_if(complete) = 400",
    }
    assert result_df.selectExpr(total_checks[job]).first()[0]


def test_announcements_are_emitted_once_and_never_updated(spark, tmp_path, feed):
    path = str(tmp_path / "announcements")
    known_df = table(spark, "silver_stored", [listing("known")])
    source = feed(
        "bronze_records",
        lambda df, checkpoint: monitors.start_announcing(
            df, known_df, path, checkpoint
        ),
    )
    source.deliver(
        record(1, day(1), "known"),
        record(2, day(1), "new"),
        record(3, day(1), "later", city=""),
    )
    files_before = data_files(path)
    source.deliver(record(4, day(2), "new", name="Beta"), record(5, day(2), "later"))
    source.replay_last_batch()
    assert to_multiset(
        monitors.read_announcements(spark, path).select("id", "seq")
    ) == to_multiset([("new", 2), ("later", 5)])
    assert files_before.items() < data_files(path).items()


def test_announcements_contain_one_complete_row_per_new_id(spark, data_dir):
    announcements_df = streams.stream_new_breweries(spark, data_dir)
    valid_rows = set(
        to_multiset(
            records.require_fields(spark, data_dir).select(*announcements_df.columns)
        )
    )
    known_ids = {row.id for row in inputs.silver_stored(spark, data_dir).collect()}
    rows = list(to_multiset(announcements_df).elements())
    assert set(rows) <= valid_rows
    assert sorted(row[0] for row in rows) == sorted(
        {row[0] for row in valid_rows} - known_ids
    )


def test_quality_windows_count_redeliveries_but_not_replayed_batches(
    spark, tmp_path, feed
):
    path = str(tmp_path / "windows")
    source = feed(
        "bronze_records",
        lambda df, checkpoint: monitors.start_quality_windows(df, path, checkpoint),
    )
    redelivered_record = record(1, day(1), "1")
    source.deliver(
        redelivered_record, record(2, day(1), None) | {"landed_at": day(9, minutes=20)}
    )
    source.deliver(redelivered_record, redelivered_record, record(3, day(1), None))
    source.replay_last_batch()
    expected = [(day(1), 4, 2, 1, 0, 0.5), (day(9, minutes=15), 1, 1, 0, 1, 0.0)]
    assert to_multiset(monitors.read_quality_windows(spark, path)) == to_multiset(
        expected
    )


def test_batch_rewrites_only_affected_hourly_partitions(spark, tmp_path, feed):
    path = str(tmp_path / "windows")
    source = feed(
        "bronze_records",
        lambda df, checkpoint: monitors.start_quality_windows(df, path, checkpoint),
    )
    source.deliver(record(1, day(1, hours=6), "1"), record(2, day(1, hours=23), "2"))
    files_before = data_files(path)
    source.deliver(record(3, day(1, hours=23, minutes=30), "3"))
    assert {
        name.split("/")[0]
        for name, _ in files_before.items() & data_files(path).items()
    } == {"period=2025100106"}


def test_small_batch_appends_its_ids_without_rewriting_large_state(
    spark, lake, tmp_path
):
    def run_batch(num_ids: int, seq: int, state: str) -> None:
        fields = record(seq, day(seq), col("id").cast("string"), state=state)
        input_df = spark.range(num_ids).withColumns(
            {name: lit(value) for name, value in fields.items()}
        )
        input_df.write.parquet(input_path, "append")
        stream_df = spark.readStream.schema(input_df.schema).parquet(input_path)
        layers.start_gold_counts(stream_df, lake.gold, lake.state).awaitTermination()

    input_path = str(tmp_path / "inbox")
    run_batch(1_000_000, 1, "Texas")
    files_before = data_files(f"{lake.state}/ids")
    run_batch(1000, 2, "Ohio")
    assert [
        part["rows"] for part in batches.IdState(spark, lake.state).table.parts("ids")
    ] == [1_000_000, 1000]
    assert files_before.items() < data_files(f"{lake.state}/ids").items()
    assert to_multiset(
        read_gold(spark, lake.gold).select("state", "count")
    ) == to_multiset([("Texas", 999_000), ("Ohio", 1000)])


def test_page_file_backlog_is_batched_without_checkpointing_file_names(spark, lake):
    files = [page_file(f"page-{i}.json", day(1), [listing(str(i))]) for i in range(80)]
    restore_page_files(table(spark, "bronze_files", files), lake.bronze)
    stream_df = bronze.stream_file_records(
        spark, lake.bronze, f"{lake.state}/arrivals", 4 << 20
    )
    batch_sizes = []
    batches.start(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        lake.state,
        None,
    ).awaitTermination()
    source_log = "".join(
        path.read_text() for path in Path(lake.state).glob("query/sources/*/[0-9]*")
    )
    assert (
        len(batch_sizes) > 1
        and sum(batch_sizes) == 80
        and "entry=" in source_log
        and "page-" not in source_log
    )


def test_pending_file_deleted_after_compaction_is_read_from_compacted_copy(spark, lake):
    def write_page_file(listing_id: str) -> None:
        file = page_file(
            f"ingested_at_20251001/{listing_id}.json", day(1), [listing(listing_id)]
        )
        restore_page_files(table(spark, "bronze_files", [file]), lake.bronze)

    arrivals_path = f"{lake.state}/arrivals"
    write_page_file("retired")
    register_new_files(spark, lake.bronze, arrivals_path)
    compact_bronze(spark, lake.bronze)
    (original_file,) = data_files(lake.bronze)
    Path(lake.bronze, original_file).unlink()
    write_page_file("later")
    stream_df = bronze.stream_file_records(spark, lake.bronze, arrivals_path)
    layers.start_silver_upserts(stream_df, lake.silver, lake.state).awaitTermination()
    assert to_multiset(read_silver(spark, lake.silver).select("id")) == to_multiset(
        [["retired"], ["later"]]
    )


def test_running_stream_discovers_new_page_files_via_watcher(spark, lake):
    arrivals_path = f"{lake.state}/arrivals"
    received_rows = []
    stream_df = bronze.stream_file_records(spark, lake.bronze, arrivals_path).select(
        "_version.path"
    )
    queries = [
        batches.start(
            stream_df,
            lambda batch_df, _: received_rows.extend(batch_df.collect()),
            f"{lake.state}/reader",
            "1 second",
        ),
        landing.start_file_watcher(
            spark, lake.bronze, arrivals_path, f"{lake.state}/watcher", "1 second"
        ),
    ]
    try:
        restore_page_files(
            table(spark, "bronze_files", [page_file("new.json", day(1), [{}])]),
            lake.bronze,
        )
        deadline = time.monotonic() + 180
        while not received_rows and time.monotonic() < deadline:
            for query in queries:
                query.awaitTermination(0.2)
    finally:
        for query in queries:
            query.stop()
    assert to_multiset(received_rows) == to_multiset([["new.json"]])


def test_feed_restart_refetches_only_failed_page_range(spark, lake, tmp_path):
    request_log = tmp_path / "log"
    options = {
        "per_page": 2,
        "pages_per_range": 2,
        "pages_per_second": 1000,
        "transport": "tests.fake_feed:transport",
    }

    def run_landing_query() -> None:
        url = fake_feed.fake_feed_url(request_log, total=100, crash=4, fail=6)
        query = landing.start_feed_landing(
            spark, url, day(16), lake.bronze, lake.state, **options
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    with pytest.raises(Exception, match="made-up crash"):
        run_landing_query()
    run_landing_query()
    assert to_multiset(
        bronze.read_landed_pages(spark, lake.bronze).select("page")
    ) == to_multiset(zip(range(1, 6)))
    assert fake_feed.requested_pages(request_log) == [1, 2, 3, 3, 4, 4, 5, 6]
