import pytest

from mashtun.errors import IncompleteTableError
from mashtun.plans import releases
from mashtun.sources import filesystem
from mashtun.sources.gold import read_gold
from mashtun.sources.silver import read_silver
from tests.support import to_multiset, data_files, day, listing, record, table


def make_snapshot_records(day_number: int, ids: str, **fields) -> list[dict]:
    return [
        record(100 * day_number + seq, day(day_number), key, **fields)
        for seq, key in enumerate(ids)
    ]


def publish(spark, root: str, *snapshots: list[dict]):
    return releases.publish_snapshots(
        table(spark, "bronze_records", sum(snapshots, [])), root
    )


def read_live_release(spark, root: str) -> tuple[str, list[tuple]]:
    lake = releases.live_lake(spark, root)
    ids = "".join(sorted(row.id for row in read_silver(spark, lake.silver).collect()))
    return ids, sorted(
        (row.state, row["count"]) for row in read_gold(spark, lake.gold).collect()
    )


@pytest.fixture
def root(spark, tmp_path) -> str:
    releases.start_releases(
        table(spark, "silver_stored", map(listing, "abcde")), str(tmp_path)
    )
    return str(tmp_path)


def test_live_lake_raises_before_first_release(spark, tmp_path):
    with pytest.raises(IncompleteTableError):
        releases.live_lake(spark, str(tmp_path))


def test_publish_requires_80_percent_of_live_row_count_and_is_idempotent(spark, root):
    at_threshold = make_snapshot_records(2, "abccx", state="Ohio")
    all_invalid = make_snapshot_records(3, "abcd", name=" ")
    snapshots = (
        make_snapshot_records(1, "abc"),
        at_threshold,
        all_invalid,
        make_snapshot_records(4, "abc"),
    )
    expected = [
        (day(1), 3, 3, 1, False, None, 5, 1),
        (day(2), 5, 4, 1, True, day(2), 4, 1),
        (day(3), 4, 0, 0, False, day(2), 4, 1),
        (day(4), 3, 3, 1, False, day(2), 4, 1),
    ]
    assert to_multiset(publish(spark, root, *snapshots)) == to_multiset(expected)
    assert read_live_release(spark, root) == ("abcx", [("Ohio", 4)])
    files_before = data_files(root)
    releases.start_releases(table(spark, "silver_stored", []), root)
    assert to_multiset(publish(spark, root, *snapshots)) == to_multiset(expected)
    assert data_files(root) == files_before


def test_late_arriving_snapshot_does_not_replace_newer_release(spark, root):
    publish(spark, root, make_snapshot_records(2, "vwxyz"))
    assert (day(1), 5, 5, 1, False, day(2), 5, 1) in to_multiset(
        publish(spark, root, make_snapshot_records(1, "abcde"))
    )
    assert read_live_release(spark, root) == ("vwxyz", [("Texas", 5)])


@pytest.mark.parametrize(
    ("module", "step"), [(releases, "build_gold"), (filesystem, "publish_note")]
)
def test_failed_publish_keeps_previous_release_live(
    spark, root, monkeypatch, module, step
):
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(module, step, fail)
        publish(spark, root, make_snapshot_records(1, "wxyz", state="Ohio"))
    assert read_live_release(spark, root) == ("abcde", [("Texas", 5)])
    assert (
        publish(spark, root, make_snapshot_records(1, "wxyz", state="Ohio")).count()
        == 1
    )
    assert read_live_release(spark, root) == ("wxyz", [("Ohio", 4)])
