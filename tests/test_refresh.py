import json
import shutil
from functools import partial
from pathlib import Path

import pytest

from mashtun import cli
from mashtun.errors import IncompleteTableError, IngestError, QualityGateError
from mashtun.plans.incremental import merge_new_files
from mashtun.plans.ingest import ingest
from mashtun.plans.refresh import RetryPolicy, record_stages, refresh, run_stages
from mashtun.plans.transform import build_gold, build_silver
from mashtun.sources import bronze, client
from mashtun.sources.gold import read_gold
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.paged import RecordedSource
from mashtun.sources.silver import SilverTable, read_silver, write_silver
from tests import fake_feed
from tests.support import (
    to_multiset,
    data_files,
    day,
    listing,
    page_file,
    record,
    response,
    run,
    table,
)

NO_WAIT_RETRY_POLICY = RetryPolicy(wait_seconds=0)


def make_source_factory(spark, total: int, page: list[dict], date: int = 16):
    runs_df = table(spark, "api_runs", [run(date, total, run_ts=day(date))])
    return lambda: RecordedSource(
        runs_df, table(spark, "api_responses", [response(date, 1, page)])
    )


def make_flaky_stage(failure_count: int, calls: list, name: str):
    def stage() -> None:
        calls.append(name)
        if calls.count(name) <= failure_count:
            raise OSError("made-up failure")

    return stage


def test_stage_is_retried_three_times_with_five_minute_delay(spark, lake):
    calls, delays = [], []
    stages = {
        "one": make_flaky_stage(3, calls, "one"),
        "two": make_flaky_stage(0, calls, "two"),
    }
    run_stages(spark, lake, stages, "day", RetryPolicy(sleep=delays.append))
    assert (calls, delays) == (["one"] * 4 + ["two"], [300] * 3)


def test_failed_stage_stops_pipeline_and_restart_skips_completed_stages(spark, lake):
    calls = []
    stages = {
        name: make_flaky_stage(failure_count, calls, name)
        for name, failure_count in (("one", 0), ("two", 4), ("three", 0))
    }
    with pytest.raises(OSError):
        run_stages(spark, lake, stages, "day", NO_WAIT_RETRY_POLICY)
    assert calls == ["one"] + ["two"] * 4
    run_stages(spark, lake, stages, "day", NO_WAIT_RETRY_POLICY)
    assert calls[5:] == ["two", "three"]
    run_stages(spark, lake, stages, "next day", NO_WAIT_RETRY_POLICY)
    assert calls[7:] == ["one", "two", "three"]


def test_gold_is_not_built_from_partially_written_silver(spark, lake):
    old_df = table(spark, "silver_stored", [listing("old", state="Ohio")])
    write_silver(old_df, lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(9).selectExpr(
            "assert_true(id < 8, 'made-up failure') IS NULL"
        )
        failing_df.write.parquet(lake.silver, mode="overwrite")
    with pytest.raises(IncompleteTableError):
        build_gold(spark, lake.silver, lake.gold)
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [("micro", "Ohio", "US", 1)]
    )
    records_df = table(spark, "bronze_records", [record(1, day(1), "new")])
    run_stages(
        spark, lake, record_stages(records_df, lake), "day", NO_WAIT_RETRY_POLICY
    )
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [("micro", "Texas", "US", 1)]
    )


def test_refresh_appends_without_modifying_existing_page_files(spark, lake):
    existing_file = page_file(
        "ingested_at_20251030/000000-1.json",
        day(30),
        [listing("1", state="Ohio"), listing("2")],
    )
    restore_page_files(table(spark, "bronze_files", [existing_file]), lake.bronze)
    files_before = data_files(lake.bronze)
    report_df = refresh(
        spark,
        lake,
        make_source_factory(spark, 1, [listing("1")]),
        "day",
        NO_WAIT_RETRY_POLICY,
    )
    assert tuple(report_df.first()) == (3, 2, 1, 1, True)
    assert files_before.items() < data_files(lake.bronze).items()


def test_refresh_fails_when_source_reports_zero_records(spark, lake):
    with pytest.raises(IngestError):
        refresh(
            spark,
            lake,
            make_source_factory(spark, 0, []),
            "day",
            RetryPolicy(retries=0),
        )
    assert data_files(lake.silver) == data_files(lake.gold) == {}


def test_refresh_warns_and_continues_after_incomplete_ingest(spark, lake, caplog):
    report_df = refresh(
        spark,
        lake,
        make_source_factory(spark, 5, [listing("1")]),
        "day",
        NO_WAIT_RETRY_POLICY,
    )
    assert (
        report_df.first().validation_passed
        and "1 runs did not land all their pages" in caplog.messages
    )


def test_refresh_retries_quality_gate_and_logs_report_before_failing(
    spark, lake, caplog
):
    delays = []
    with caplog.at_level("INFO", "mashtun"), pytest.raises(
        QualityGateError, match="silver, gold"
    ):
        refresh(
            spark,
            lake,
            make_source_factory(spark, 1, [listing(None)]),
            "day",
            RetryPolicy(sleep=delays.append),
        )
    assert delays == [300] * 3 and "'validation_passed': False" in caplog.text


def test_incremental_silver_matches_rebuild_after_ingest_only_day(
    spark, lake, tmp_path
):
    refresh(
        spark,
        lake,
        make_source_factory(spark, 2, [listing("1"), listing("2")]),
        "first",
        NO_WAIT_RETRY_POLICY,
        merge=True,
    )
    ingest(
        make_source_factory(
            spark, 2, [listing("1", state="Ohio"), listing("3", rating=4)], date=17
        )(),
        lake.bronze,
    )
    late_file = page_file(
        "ingested_at_20251001/000000-1.json",
        day(1),
        [listing("2", name="Old"), listing("4")],
    )
    restore_page_files(table(spark, "bronze_files", [late_file]), lake.bronze)
    report_df = refresh(
        spark,
        lake,
        make_source_factory(spark, 1, [listing("3", city="")], date=18),
        "third",
        NO_WAIT_RETRY_POLICY,
        merge=True,
    )
    assert tuple(report_df.first()) == (7, 4, 2, 2, True)
    build_silver(bronze.read_records(spark, lake.bronze), str(tmp_path / "rebuilt"))
    assert to_multiset(read_silver(spark, lake.silver)) == to_multiset(
        read_silver(spark, str(tmp_path / "rebuilt"))
    )


def test_merge_skips_already_processed_files(spark, lake):
    refresh(
        spark,
        lake,
        make_source_factory(spark, 1, [listing("1")]),
        "first",
        NO_WAIT_RETRY_POLICY,
        merge=True,
    )
    (processed_file,) = data_files(lake.bronze)
    path = Path(lake.bronze, processed_file)
    # Modify the processed file so that re-reading it would add a new id to silver.
    path.write_text(path.read_text().replace('"id": "1"', '"id": "9"'))
    path.with_name(f".{path.name}.crc").unlink()
    refresh(
        spark,
        lake,
        make_source_factory(spark, 1, [listing("2")], date=17),
        "second",
        NO_WAIT_RETRY_POLICY,
        merge=True,
    )
    assert to_multiset(read_silver(spark, lake.silver).select("id")) == to_multiset(
        [["1"], ["2"]]
    )


def test_backlog_of_page_files_and_loads_is_merged_in_one_commit(spark, lake):
    files = [
        page_file(f"{name}/1.json", day(1), [listing(name)])
        for name in ("feed", "i", "ingested_at_20251001")
    ]
    restore_page_files(table(spark, "bronze_files", files), lake.bronze)
    untracked_file = Path(lake.bronze, "ingest_date=20251011", "load=x", "1.json")
    untracked_file.parent.mkdir(parents=True)
    untracked_file.write_text(json.dumps([listing("stray")]))
    report_df = refresh(
        spark,
        lake,
        make_source_factory(spark, 1, [listing("landed")]),
        "first",
        NO_WAIT_RETRY_POLICY,
        merge=True,
    )
    assert tuple(report_df.first())[:2] == (5, 5)
    new_files = [page_file(f"{i}.json", day(2), [listing(str(i))]) for i in range(3)]
    restore_page_files(table(spark, "bronze_files", new_files), lake.bronze)
    for date in (17, 18):
        ingest(make_source_factory(spark, 1, [listing(str(date))], date)(), lake.bronze)
    commits_before = SilverTable(spark, lake.silver).commits
    for _ in range(2):
        merge_new_files(spark, lake)
    assert SilverTable(spark, lake.silver).commits == commits_before + 1
    assert read_silver(spark, lake.silver).count() == 10


def test_quality_gate_logs_bronze_column_count_and_retention_rate(spark, lake, caplog):
    with caplog.at_level("INFO", "mashtun"):
        refresh(
            spark,
            lake,
            make_source_factory(spark, 2, [listing("1"), listing("1")]),
            "day",
            NO_WAIT_RETRY_POLICY,
        )
    assert "bronze has 6 columns; silver retains 50.0% of its records" in caplog.text


def test_merge_fails_when_target_table_was_deleted(spark, lake):
    refresh(
        spark,
        lake,
        make_source_factory(spark, 1, [listing("1")]),
        "first",
        NO_WAIT_RETRY_POLICY,
        merge=True,
    )
    shutil.rmtree(lake.silver)
    ingest(make_source_factory(spark, 1, [listing("2")], date=17)(), lake.bronze)
    with pytest.raises(IncompleteTableError, match="no completely written silver"):
        merge_new_files(spark, lake)


@pytest.fixture
def offline(monkeypatch):
    stubs = {"transport": fake_feed.transport, "sleep": fake_feed.no_wait}
    monkeypatch.setattr(cli, "FeedClient", partial(client.FeedClient, **stubs))


def test_cli_runs_daily_refresh(spark, tmp_path, offline, capsys):
    request_log = tmp_path / "log"
    url = fake_feed.fake_feed_url(request_log, total=450)
    command = [
        "refresh",
        "--lake",
        str(tmp_path),
        "--url",
        url,
        "--run-ts",
        "2025-10-16T01:00",
    ]
    assert cli.main(command) == 0
    assert "|450|450|1|1|true|" in capsys.readouterr().out.replace(" ", "")
    assert cli.main(command) == 0
    assert fake_feed.requested_pages(request_log) == [1, 2, 3]


def test_cli_runs_individual_stages(spark, tmp_path, offline):
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--gold",
        str(tmp_path / "elsewhere"),
    ]
    feed_args = [
        "--url",
        fake_feed.fake_feed_url(tmp_path / "log", total=5, fail=2),
        "--per-page",
        "2",
    ]
    assert cli.main(["ingest", *lake_args, *feed_args, "--require-complete"]) == 1
    assert cli.main(["gold", *lake_args]) == 1
    assert cli.main(["silver", *lake_args]) == 0
    assert cli.main(["validate", *lake_args]) == 1
    assert cli.main(["merge", *lake_args]) == 0
    assert cli.main(["transform", *lake_args]) == 0
    assert cli.main(["validate", *lake_args]) == 0
    assert (
        cli.main(
            ["report", "dedup_audit", *lake_args, "--output", str(tmp_path / "audit")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "audit")).first().after_count == 2
    assert to_multiset(read_gold(spark, str(tmp_path / "elsewhere"))) == to_multiset(
        [("micro", "Texas", "US", 2)]
    )


def test_cli_runs_compaction_and_query(spark, tmp_path, awkward_dir):
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze" / "page.json").write_text(json.dumps([listing("1")]))
    assert cli.main(["compact", "--lake", str(tmp_path)]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "bronze" / "_compacted" / "records")).count()
        == 1
    )
    assert (
        cli.main(
            [
                "query",
                "filter_audit",
                "--data-dir",
                awkward_dir,
                "--output",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "audit")).first().dropped > 0
