from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mashtun import cli
from mashtun.errors import MashtunError
from mashtun.functions.dates import epoch_micros
from mashtun.operators.merge import merged_rows
from mashtun.plans import incremental, transform
from mashtun.plans.erasure import erase_listings
from mashtun.plans.ingest import ingest
from mashtun.plans.retraction import (
    latest_merged_run,
    retract_landed_run,
    retract_merged_run,
)
from mashtun.sources import bronze, filesystem, silver
from mashtun.sources.gold import read_gold
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.paged import RecordedSource
from mashtun.sources.retracted import archive_run_records, exclude_retracted
from tests.support import (
    SCHEMAS,
    to_multiset,
    data_files,
    day,
    executed_plan,
    make_raw_records,
    listing,
    live_files,
    page_file,
    record,
    response,
    run,
    table,
)

BASELINE = [listing("old"), listing("untouched")]
RECORDS = [
    record(1, day(1), "moved", state="Ohio"),
    record(2, day(2), "moved", state="Utah"),
    record(3, day(2), "old", name="Wrong"),
    record(4, day(2), "invented", state="Utah"),
    record(5, day(2), "mended", name="Wrong"),
    record(6, day(2), None),
    record(7, day(3), "mended", name="Right"),
]
ROWS_WITHOUT_SECOND_RUN = [
    ("mended", "Right", "Texas"),
    ("moved", "Alpha", "Ohio"),
    ("old", "Alpha", "Texas"),
    ("untouched", "Alpha", "Texas"),
]


def read_silver_rows(spark, lake) -> list[tuple]:
    return sorted(
        map(
            tuple,
            silver.read_silver(spark, lake.silver)
            .select("id", "name", "state")
            .collect(),
        )
    )


def read_gold_counts(spark, lake) -> dict[str, int]:
    return {row.state: row["count"] for row in read_gold(spark, lake.gold).collect()}


@pytest.fixture
def inputs(spark, lake) -> tuple:
    records_df = table(spark, "bronze_records", RECORDS)
    baseline_df = table(spark, "silver_stored", BASELINE)
    silver.write_silver(merged_rows(baseline_df, records_df), lake.silver)
    transform.build_gold(spark, lake.silver, lake.gold)
    return records_df, baseline_df


def test_retracting_middle_run_is_idempotent_and_drops_empty_partitions_and_groups(
    spark, lake, inputs
):
    expected_actions = to_multiset(
        [
            ("moved", "reverted"),
            ("old", "reverted"),
            ("invented", "removed"),
            ("mended", "unchanged"),
        ]
    )
    assert (
        to_multiset(retract_merged_run(*inputs, lake, day(2)).select("id", "action"))
        == expected_actions
    )
    assert read_silver_rows(spark, lake) == ROWS_WITHOUT_SECOND_RUN
    assert read_gold_counts(spark, lake) == {"Ohio": 1, "Texas": 3}
    assert silver.SilverTable(spark, lake.silver).folder_names() == {
        "US_Ohio",
        "US_Texas",
    }
    files_before = data_files(str(Path(lake.silver).parent))
    assert (
        to_multiset(retract_merged_run(*inputs, lake, day(2)).select("id", "action"))
        == expected_actions
    )
    assert to_multiset(
        archive_run_records(inputs[0], lake.silver, day(2))
    ) == to_multiset(table(spark, "bronze_records", RECORDS[1:6]))
    assert data_files(str(Path(lake.silver).parent)) == files_before


def test_retracted_run_stays_excluded_after_upsert_retraction_and_rebuild(
    spark, lake, inputs, scratch
):
    retract_merged_run(*inputs, lake, day(2))
    incremental.upsert_silver(inputs[0], lake.silver, scratch)
    assert read_silver_rows(spark, lake) == ROWS_WITHOUT_SECOND_RUN
    retract_merged_run(*inputs, lake, day(3))
    assert read_silver_rows(spark, lake) == ROWS_WITHOUT_SECOND_RUN[1:]
    transform.build_silver_from_records(inputs[0], lake.silver)
    assert read_silver_rows(spark, lake) == [("moved", "Alpha", "Ohio")]


@pytest.mark.parametrize(
    ("module", "step"), [(filesystem, "publish_note"), (transform, "build_gold")]
)
def test_partially_failed_retraction_completes_on_retry(
    spark, lake, inputs, monkeypatch, module, step
):
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(module, step, fail)
        retract_merged_run(*inputs, lake, day(2))
    retract_merged_run(*inputs, lake, day(2))
    assert read_silver_rows(spark, lake) == ROWS_WITHOUT_SECOND_RUN
    assert read_gold_counts(spark, lake) == {"Ohio": 1, "Texas": 3}


def test_retraction_after_upserts_and_syncs_matches_silver_built_without_run(
    spark, lake, scratch, tmp_path
):
    ids_by_run = {1: "abcdex", 2: "bf", 3: "abcdf", 4: "aeg", 5: "bh"}
    records_by_run = {
        run_id: [
            record(10 * run_id + i, day(run_id), key, name=str(run_id), state=key)
            for i, key in enumerate(ids)
        ]
        for run_id, ids in ids_by_run.items()
    }
    merge_fns = {
        2: incremental.upsert_silver,
        3: incremental.sync_silver,
        4: incremental.sync_silver,
    }

    def apply_runs(path: str, run_ids: list[int]) -> None:
        transform.build_silver_from_records(
            table(spark, "bronze_records", records_by_run[1]), path
        )
        for run_id in run_ids:
            merge_fns.get(run_id, incremental.upsert_silver)(
                table(spark, "bronze_records", records_by_run[run_id]), path, scratch
            )

    apply_runs(lake.silver, [2, 3, 4, 5])
    apply_runs(expected_path := str(tmp_path / "spared"), [2, 3, 5])
    live_files_before = live_files(spark, lake.silver)
    records_df = table(spark, "bronze_records", sum(records_by_run.values(), []))
    changes_df = retract_merged_run(
        records_df, table(spark, "silver_stored", []), lake, day(4)
    )
    assert to_multiset(silver.read_silver(spark, lake.silver)) == to_multiset(
        silver.read_silver(spark, expected_path)
    )
    assert to_multiset(
        changes_df.filter("action = 'restored'").select("id")
    ) == to_multiset("cdf")
    unchanged_files = live_files_before.items() & live_files(spark, lake.silver).items()
    assert {Path(name).parent.name[-1] for name, _ in unchanged_files} == {"b", "h"}


def test_landed_run_retracted_via_cli_is_excluded_from_merges(spark, lake):
    runs_df = table(
        spark, "api_runs", [run(1, 1, run_ts=day(16)), run(2, 2, run_ts=day(17))]
    )
    pages = [
        response(1, 1, [listing("a")]),
        response(2, 1, [listing("a", name="Wrong"), listing("b", state="Utah")]),
    ]
    ingest(RecordedSource(runs_df, table(spark, "api_responses", pages)), lake.bronze)
    transform.build_silver_and_gold(spark, lake)
    with pytest.raises(MashtunError):
        retract_merged_run(
            table(spark, "bronze_records", []),
            table(spark, "silver_stored", []),
            lake,
            day(17),
        )
    command = ["retract", "--lake", str(Path(lake.silver).parent), "--run-ts"]
    assert [
        cli.main([*command, run_ts]) for run_ts in ("2025-10-18", "2025-10-17")
    ] == [1, 0]
    incremental.merge_raw_records(bronze.read_records(spark, lake.bronze), lake.silver)
    assert read_silver_rows(spark, lake) == [("a", "Alpha", "Texas")]
    assert read_gold_counts(spark, lake) == {"Texas": 1}


def test_retracting_landed_run_rewrites_only_affected_partitions(spark, lake, tmp_path):
    unchanged_listing = listing("steady", state="Iowa", tags=["a"], seats=3)
    listings_by_run = {
        1: [unchanged_listing, listing("moved", state="Ohio", rating=4, owner="x")],
        2: [listing("mended", name="Early", state="Maine")],
        3: [
            unchanged_listing,
            listing("moved", rating=1),
            listing("invented", state="Utah"),
            listing("mended", name="Wrong"),
        ],
        4: [listing("mended", name="Right", state="Maine")],
    }
    for run_id, listings in listings_by_run.items():
        file = page_file(f"{run_id}.json", day(run_id, hours=6), listings)
        restore_page_files(table(spark, "bronze_files", [file]), lake.bronze)
        if run_id % 2 == 0:
            incremental.merge_new_files(spark, lake)
    files_before = data_files(lake.silver)
    live_files_before = live_files(spark, lake.silver)
    retract_landed_run(spark, lake, day(2))
    assert data_files(lake.silver) == files_before

    retract_landed_run(spark, lake, day(3))
    other_runs_df = bronze.read_records(spark, lake.bronze).filter(
        "_version.path IN ('1.json', '4.json')"
    )
    transform.build_silver(other_runs_df, f"{tmp_path}/new")
    assert to_multiset(silver.read_silver(spark, lake.silver)) == to_multiset(
        silver.read_silver(spark, f"{tmp_path}/new")
    )
    assert read_gold_counts(spark, lake) == {"Iowa": 1, "Ohio": 1, "Maine": 1}
    unchanged_files = live_files_before.items() & live_files(spark, lake.silver).items()
    assert {Path(name).parent.name.split("_")[-1] for name, _ in unchanged_files} == {
        "Iowa",
        "Maine",
    }
    incremental.merge_raw_records(
        make_raw_records(spark, 1, listing("invented", name="Late")), lake.silver
    )
    assert ("invented", "Late", "Texas") in read_silver_rows(spark, lake)


def write_records_with_corrupt_run(spark, output_dir: Path, corrupt_run_id: int):
    """`RECORDS` as one file per run. One has made-up damage before its footer, on which any read of its rows fails."""
    output_dir.mkdir()
    for run_id in (1, 2, 3):
        rows = [row for row in RECORDS if row["run_ts"] == day(run_id)]
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS["bronze_records"]),
            output_dir / f"{run_id}.parquet",
        )
    corrupt_file = output_dir / f"{corrupt_run_id}.parquet"
    footer = corrupt_file.read_bytes()[
        -pq.read_metadata(corrupt_file).serialized_size - 8 :
    ]
    corrupt_file.write_bytes(footer.rjust(corrupt_file.stat().st_size, b"\0"))
    return spark.read.parquet(str(output_dir))


def test_latest_run_is_found_and_archived_without_scanning_earlier_runs(
    spark, lake, inputs, tmp_path
):
    records_df = write_records_with_corrupt_run(spark, tmp_path / "records", 1)
    assert to_multiset(
        archive_run_records(records_df, lake.silver, day(3)).select("seq")
    ) == to_multiset([(7,)])
    assert latest_merged_run(records_df, lake) == epoch_micros(day(3))


def test_retracted_runs_are_excluded_without_being_scanned(
    spark, lake, inputs, tmp_path
):
    records_df = write_records_with_corrupt_run(spark, tmp_path / "records", 2)
    for run_id, expected in ((2, [(1,), (7,)]), (3, [(1,)])):
        archive_run_records(inputs[0], lake.silver, day(run_id))
        assert to_multiset(
            exclude_retracted(records_df, lake.silver).select("seq")
        ) == to_multiset(expected)


def test_change_log_prunes_unchanged_ids_and_persists_after_erasure(
    spark, lake, inputs
):
    changes_df = retract_merged_run(*inputs, lake, day(2))
    assert changes_df.columns == ["id", "action", "before", "after", "new_version"]
    assert "PartitionFilters: []" not in executed_plan(
        changes_df.filter("action != 'unchanged'")
    )
    erase_listings(table(spark, "silver_stored", [listing("moved")]).select("id"), lake)
    expected_actions = to_multiset(
        [("old", "reverted"), ("invented", "removed"), ("mended", "unchanged")]
    )
    assert (
        to_multiset(retract_merged_run(*inputs, lake, day(2)).select("id", "action"))
        == expected_actions
    )


def test_retraction_handles_all_invalid_runs_duplicates_and_null_run_ts(spark, lake):
    edge_cases = [
        record(8, day(4), None),
        record(9, day(4), "old", name=None),
        record(10, day(1), "stray") | {"run_ts": None},
    ]
    records_df = table(spark, "bronze_records", (RECORDS + edge_cases) * 2)
    baseline_df = table(spark, "silver_stored", BASELINE)
    silver.write_silver(baseline_df, lake.silver)
    assert [
        latest_merged_run(df, lake) for df in (records_df, records_df.limit(0))
    ] == [epoch_micros(day(4)), None]
    silver.write_silver(merged_rows(baseline_df, records_df), lake.silver)
    assert latest_merged_run(records_df, lake) == epoch_micros(day(4))
    for _ in range(2):
        assert retract_merged_run(records_df, baseline_df, lake, day(4)).isEmpty()
    retract_merged_run(records_df, baseline_df, lake, day(2))
    assert read_silver_rows(spark, lake) == sorted(
        [*ROWS_WITHOUT_SECOND_RUN, ("stray", "Alpha", "Texas")]
    )
    assert to_multiset(
        exclude_retracted(records_df, lake.silver).select("seq")
    ) == to_multiset([(1,), (7,), (10,)] * 2)
