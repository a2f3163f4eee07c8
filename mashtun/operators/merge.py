"""Compute change sets for merging new records into silver and gold.

A change set has one row per id: its `action`, and the non-key columns as `before` and `after` structs, which are
null where the row does not exist. Both sides are unique by id before they are joined, so the joins cannot be skewed.

A record is ignored if its id already has the same or a newer version, taken from the stored row or, if given, from
`versions`. An id takes the change set's `new_version` even if it is 'unchanged' or deleted, so a late-arriving older
record cannot undo that result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from mashtun.fields import (
    GOLD_DIMENSIONS,
    LOCATION_FIELDS,
    RUN_ORDER,
    SOURCE_FIELDS,
    VERSION,
    VERSION_TYPE,
)
from mashtun.functions.numbers import total
from mashtun.functions.text import as_column
from mashtun.operators.cleaning import is_valid
from mashtun.operators.dedup import latest_valid_records
from mashtun.operators.joins import union_by_name, with_ids_in
from mashtun.operators.pages import is_newer, parsed_version, version_before
from mashtun.operators.schemas import OTHER_FIELDS, silver_rows


def upsert_changes(
    stored: DataFrame,
    records: DataFrame,
    fields: Sequence[str] = SOURCE_FIELDS,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Return the upsert change set for ids with a valid record: 'inserted', or 'updated' or 'unchanged' based on `fields`."""
    incoming = latest_valid_records(records, fields).select(
        "id", _values(fields).alias("after"), parsed_version()
    )
    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "inserted")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    changes = incoming.join(
        _stored_with_versions(with_ids_in(stored, records), _values(fields), versions),
        "id",
        "left",
    )
    return _revert_stale_changes(changes.withColumn("action", action))


def newer_version_changes(
    stored: DataFrame,
    deduplicated: DataFrame,
    added_schema: StructType,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Return the change set for the deduplicated raw records that are newer than the stored version.

    Only those records are parsed, and only changed rows have an `after`. Stored rows are compared by hash, so their
    location fields are the only attributes shuffled. The action is null if the stored row has no version, since
    the newer of the two cannot be determined.
    """
    columns = [*SOURCE_FIELDS, *added_schema.names, OTHER_FIELDS]

    def hash_row(df: DataFrame) -> Column:
        return unhex(
            sha2(
                to_json(_values([name for name in columns if name in df.columns])), 256
            )
        )

    existing = _stored_with_versions(
        with_ids_in(stored, deduplicated),
        struct(*LOCATION_FIELDS, hash_row(stored).alias("digest")),
        versions,
    )
    before = col("before")
    old_version = col("old_version")
    newer_records = deduplicated.join(existing, "id", "left").filter(
        old_version.isNull() | is_newer(col(VERSION), old_version)
    )
    incoming = silver_rows(
        newer_records.withColumn("_known", struct(before, old_version)),
        added_schema,
        carry=["_known"],
    )
    after_columns = _values(columns).alias("after"), hash_row(incoming).alias("digest")
    has_changed = ~col("digest").eqNullSafe(before["digest"])
    action = (
        when(before.isNull(), "inserted")
        .when(old_version.isNull(), None)
        .when(has_changed, "updated")
    )
    return incoming.select("id", *after_columns, VERSION, "_known.*").select(
        "id",
        action.otherwise("unchanged").alias("action"),
        when(has_changed, before.dropFields("digest")).alias("before"),
        when(has_changed, col("after")).alias("after"),
        col(VERSION).alias("new_version"),
    )


def sync_changes(
    stored: DataFrame, records: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """Return the change set that syncs silver to the ids in the latest run. An invalid record still counts as present.

    The result covers every stored id. If there are no runs, no id is known to be missing and nothing is deleted.
    Ids whose version is newer than the latest run are also left unchanged.
    """
    latest_valid = F.max(
        when(is_valid(), struct(*RUN_ORDER, _values(SOURCE_FIELDS).alias("row")))
    )
    latest_by_id = records.groupBy("id").agg(
        F.max("run_ts").alias("last_seen"), latest_valid.alias("newest")
    )
    latest_by_id = latest_by_id.select("id", "last_seen", "newest.*").withColumn(
        VERSION, parsed_version()
    )
    before = col("before")
    incoming = col("row")
    latest_run = col("latest_run")
    action = col("action")
    action_expr = (
        when(
            col("old_version")["at"] > latest_run, when(before.isNotNull(), "unchanged")
        )
        .when(
            ~col("last_seen").eqNullSafe(latest_run),
            when(before.isNotNull(), "deleted"),
        )
        .when(before.isNull(), when(incoming.isNotNull(), "inserted"))
        .when(incoming != before, "updated")
        .otherwise("unchanged")
    )
    derived_columns = {
        "after": when(action != "deleted", coalesce(incoming, before)),
        VERSION: when(action == "deleted", version_before(latest_run)).when(
            incoming.isNotNull(), col(VERSION)
        ),
        # A deleted id that reappears is reinserted, even if its last valid record predates the deletion.
        "old_version": when(before.isNotNull(), col("old_version")),
    }
    changes = (
        latest_by_id.join(
            _stored_with_versions(stored, _values(SOURCE_FIELDS), versions),
            "id",
            "full",
        )
        .withColumn("latest_run", records.agg(F.max("run_ts")).scalar())
        .withColumn("action", action_expr)
        .filter(action.isNotNull())
    )
    return _revert_stale_changes(changes.withColumns(derived_columns))


def merged_rows(
    baseline: DataFrame, records: DataFrame, sync_timestamps: Sequence[int] = ()
) -> DataFrame:
    """Return the source fields and version of each id's latest valid record, falling back to its `baseline` row.

    `sync_timestamps` identifies the full-sync runs, in epoch microseconds. Each deleted the ids it did not contain.
    """
    latest = latest_valid_records(records).select(
        "id", _values(SOURCE_FIELDS).alias("newest"), parsed_version()
    )
    joined = latest.join(
        _pack_columns(baseline, SOURCE_FIELDS, "baseline"), "id", "full"
    )
    if sync_timestamps:
        run_micros = unix_micros("run_ts")
        last_sync = max(sync_timestamps)
        sync_aggs = count_distinct(run_micros).alias("syncs"), F.max(run_micros).alias(
            "last_listed"
        )
        is_current = (col("last_listed") == last_sync) | (
            unix_micros(col(VERSION)["at"]) > last_sync
        )
        is_retained = when(isnotnull("newest"), is_current).otherwise(
            col("syncs") == len(sync_timestamps)
        )
        joined = joined.join(
            records.filter(run_micros.isin(*sync_timestamps))
            .groupBy("id")
            .agg(*sync_aggs),
            "id",
            "left",
        ).filter(is_retained)
    version = coalesce(VERSION, version_before(lit(None))).alias(VERSION)
    return joined.select(
        "id", coalesce("newest", "baseline").alias("row"), version
    ).select("id", "row.*", VERSION)


def retraction_changes(
    ids: DataFrame, stored: DataFrame, restored: DataFrame, last_sync: int | None
) -> DataFrame:
    """Return the change set that replaces the stored rows and versions of `ids` with the `restored` ones.

    The action is 'removed', 'restored' (after a deletion), 'reverted' or 'unchanged'. An id without a restored row
    gets the version it would have if the `last_sync` run had deleted it.
    """
    before, after = col("before"), col("after")
    action = when(before.eqNullSafe(after), "unchanged").when(after.isNull(), "removed")
    fields = [name for name in restored.columns if name != VERSION]
    joined = ids.join(_pack_columns(stored, fields, "before"), "id", "left").join(
        restored.select("id", _values(fields).alias("after"), VERSION), "id", "left"
    )
    return joined.select(
        "id",
        action.when(before.isNull(), "restored").otherwise("reverted").alias("action"),
        "before",
        "after",
        coalesce(
            VERSION, version_before(timestamp_micros(lit(last_sync).cast("long")))
        ).alias("new_version"),
    )


def changes_between(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two tables with the same columns, marking each changed row 'inserted', 'deleted' or 'updated'."""
    before, after = col("before"), col("after")
    joined = _pack_columns(old_df, new_df.columns, "before").join(
        _pack_columns(new_df, new_df.columns, "after"), "id", "full"
    )
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "id", action.alias("action"), "before", "after"
    )


def _stored_with_versions(
    stored: DataFrame, before: Column, versions: DataFrame | None
) -> DataFrame:
    """Return `before` and `old_version` for every id in `stored` or `versions`."""
    row_version = (
        col(VERSION) if VERSION in stored.columns else lit(None).cast(VERSION_TYPE)
    )
    stored_rows = stored.select(
        "id", before.alias("before"), row_version.alias("old_version")
    )
    if versions is None:
        return stored_rows
    joined = stored_rows.join(versions, "id", "full")
    return joined.select(
        "id", "before", coalesce(VERSION, "old_version").alias("old_version")
    )


def _revert_stale_changes(changes: DataFrame) -> DataFrame:
    """Reset non-delete changes to 'unchanged' if the record is no newer than the id's existing version, if any."""
    is_stale = ~is_newer(col(VERSION), col("old_version")) & (
        col("action") != "deleted"
    )
    return changes.select(
        "id",
        when(is_stale, "unchanged").otherwise(col("action")).alias("action"),
        "before",
        when(is_stale, col("before")).otherwise(col("after")).alias("after"),
        when(is_stale, None).otherwise(col(VERSION)).alias("new_version"),
    )


def gold_changes(gold: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set to gold, returning per group `count_before`, the `entered` and `departed` id counts, and `count`."""

    def build_group_key(side: str) -> Column:
        return when(
            col(side).isNotNull(),
            struct(*(col(side)[name].alias(name) for name in GOLD_DIMENSIONS)),
        )

    def build_delta(side: str, entered: int) -> Column:
        counts = lit(entered).alias("entered"), lit(1 - entered).alias("departed")
        return struct(build_group_key(side).alias("group"), *counts)

    deltas = (
        changes.filter(~build_group_key("before").eqNullSafe(build_group_key("after")))
        .select(inline(array(build_delta("before", 0), build_delta("after", 1))))
        .filter(col("group").isNotNull())
        .select("group.*", "entered", "departed")
    )
    return (
        union_by_name(gold.withColumnRenamed("count", "count_before"), deltas)
        .groupBy(*GOLD_DIMENSIONS)
        .agg(
            *(
                total(name).alias(name)
                for name in ("count_before", "entered", "departed")
            )
        )
        .withColumn("count", col("count_before") + col("entered") - col("departed"))
    )


def _values(columns: Sequence[str]) -> Column:
    return struct(*(as_column(name) for name in columns if name != "id"))


def _pack_columns(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    return df.select("id", _values(columns).alias(output_col))
