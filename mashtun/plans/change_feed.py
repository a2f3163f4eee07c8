"""Change data feed for silver, for consumers that maintain a replica or a derived table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mashtun.fields import LOCATION, VERSION
from mashtun.operators.joins import union_by_name
from mashtun.operators.merge import changes_between
from mashtun.sources.silver import SilverTable
from mashtun.sources.tables import empty_table


class ChangeFeed(NamedTuple):
    """The `changes` up to `commit`, which is where the next read should resume."""

    changes: DataFrame
    commit: int


def read_changes(
    spark: SparkSession, silver_path: str, since: int, until: int | None = None
) -> ChangeFeed:
    """Return the net changes between two commits as `id`, `action`, `before` and `after`.

    `until` defaults to the latest commit, and commit 0 is the table before its first write. Changes are computed from
    the two manifests, regardless of which jobs wrote them, and only the location partitions that differ are read.
    Rows that were re-ingested unchanged, or changed and then reverted, are omitted. So are erased rows, which no commit
    retains. The schema is that of the later commit; a column that is missing from the earlier commit, or has a
    different type there, is null in `before`.

    The read fails if the earlier commit's folders have been removed.
    """
    start_snapshot = SilverTable(spark, silver_path, since)
    end_snapshot = SilverTable(spark, silver_path, until)
    schema = StructType(
        [
            field
            for field in end_snapshot.schema
            if field.name not in (VERSION, LOCATION)
        ]
    )
    before = empty_table(spark, schema)
    if start_snapshot.exists:
        start_fields = {field.simpleString() for field in start_snapshot.schema}
        common_schema = StructType(
            [field for field in schema if field.simpleString() in start_fields]
        )
        before = union_by_name(
            before, start_snapshot.rows_not_shared_with(end_snapshot, common_schema)
        )
    return ChangeFeed(
        changes_between(
            before, end_snapshot.rows_not_shared_with(start_snapshot, schema)
        ),
        end_snapshot.commits,
    )
