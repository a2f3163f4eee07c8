"""The silver layer: cleaned Parquet data with one row per id, partitioned by location and committed via manifests.

A manifest lists three kinds of parts:

    rows      base data, partitioned by location; the manifest tracks which partitions of each part are still live
    deltas    merge-on-read changes too small to justify a partition rewrite; they supersede base rows with the same id
    versions  the latest version of each id seen by a merge, so that unchanged rows need not be rewritten

Partitions are named after their location key. A key that is not a valid directory name (too long, for example) is
replaced by its SHA-256 digest, so that a malformed record neither fails the job nor gets dropped.
"""

import hashlib
import re
from collections.abc import Callable, Iterable
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    regexp_count,
    sha2,
    sort_array,
    unix_micros,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from mashtun.errors import IncompleteTableError, MashtunError
from mashtun.fields import LOCATION, SOURCE_FIELDS, VERSION, VERSION_TYPE
from mashtun.functions.text import as_column, location_key
from mashtun.operators.joins import union_by_name, with_ids_in
from mashtun.sources import filesystem, tables
from mashtun.sources.manifests import (
    COMMIT,
    MAX_PARTS,
    ManifestTable,
    Part,
    get_latest_rows,
)

# Columns common to all silver tables.
BASE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*SOURCE_FIELDS, LOCATION)]
)

# Deltas are compacted into their partitions once they would exceed this fraction of the base rows.
DELTA_SHARE = 0.1

_MAX_KEY_BYTES = 255 - len(f"{LOCATION}=")
# Matches a NUL character, Spark's null partition name, or the suffix that marks an in-progress copy.
_INVALID_KEY_PATTERN = r"\x00|(?:\A__HIVE_DEFAULT_PARTITION__|\._COPYING_)(?![\s\S])"
# Digests contain no underscore, so they cannot collide with location keys.
_DIGEST_PREFIX = "sha256-"

# Flags a delta row that deletes an id from a partition.
_TOMBSTONE = "_gone"
_DELTA_KEY = [LOCATION, "id"]
_VERSIONS_SCHEMA = StructType(
    [StructField("id", StringType()), StructField(VERSION, VERSION_TYPE)]
)


def write_silver(rows: DataFrame, path: str) -> None:
    """Overwrite the table atomically. Readers see the previous snapshot until the write succeeds."""
    SilverTable(rows.sparkSession, path).replace(rows)


def read_silver(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current snapshot, optionally projected to `schema`. Later writes do not affect the result."""
    table = SilverTable(spark, path)
    return table.with_newest_versions(table.rows(schema))


def read_locations(
    spark: SparkSession,
    path: str,
    keys: Iterable[str],
    schema: StructType = BASE_SCHEMA,
) -> DataFrame:
    """Read the rows for the given location keys without listing any other partitions."""
    table = SilverTable(spark, path)
    return table.with_newest_versions(table.rows(schema, set(map(folder_name, keys))))


def folder_name(key: str) -> str:
    """Return the partition name for a location key: the key itself if valid, otherwise its digest."""
    is_valid = len(filesystem.escape(key).encode()) <= _MAX_KEY_BYTES and not re.search(
        _INVALID_KEY_PATTERN, key
    )
    return (
        key if is_valid else _DIGEST_PREFIX + hashlib.sha256(key.encode()).hexdigest()
    )


def change_metrics() -> list[Column]:
    """Return the aggregates that `SilverTable.apply` needs. They can be observed while writing the change set."""
    # Safe to collect: these sets are no larger than the manifest's own list of locations.
    changed_partitions = array_union(
        collect_set(_changed_partition_name("before")),
        collect_set(_changed_partition_name("after")),
    )
    return [
        count_if(_is_changed()).alias("edits"),
        count("new_version").alias("stamps"),
        changed_partitions.alias("locations"),
    ]


class SilverTable(ManifestTable):
    """A silver table. An existing plain partitioned Parquet table at the path is adopted in place as its first part."""

    def __init__(self, spark: SparkSession, path: str, commits: int | None = None):
        super().__init__(spark, path, commits)
        if not self.commits and tables.is_complete(spark, path):
            partitions = sorted(filesystem.partition_values(spark, path, LOCATION))
            existing_df = tables.read_table(
                spark, path, None if partitions else BASE_SCHEMA
            )
            parts = (
                [{"folder": "", "rows": existing_df.count(), "locations": partitions}]
                if partitions
                else []
            )
            self.manifest = {
                "schema": existing_df.schema.jsonValue(),
                "parts": {"rows": parts},
            }

    @property
    def exists(self) -> bool:
        """Whether at least one write has completed."""
        return "schema" in self.manifest

    @property
    def schema(self) -> StructType:
        """The full table schema. Like every read, raises `IncompleteTableError` if the table does not exist."""
        if not self.exists:
            raise IncompleteTableError(
                f"no completely written silver table at {self.path}"
            )
        return StructType.fromJson(self.manifest["schema"])

    @property
    def synced_runs(self) -> list[int]:
        """Timestamps, in epoch microseconds, of full-sync runs (which delete missing ids) since the last rebuild."""
        return self.manifest.get("synced_runs", [])

    @property
    def built_up_to(self) -> int | None:
        """Timestamp, in epoch microseconds, of the latest version written by the last rebuild, if recorded."""
        return self.manifest.get("built_up_to")

    def locations(self, *kinds: str) -> set[str]:
        """Return the names of the live partitions in the given kinds of parts (rows or deltas)."""
        return {
            name
            for kind in kinds
            for part in self.parts(kind)
            for name in part["locations"]
        }

    def folder_names(self) -> set[str]:
        """Return the names of the partitions that a read would scan, excluding those with deltas."""
        list_partitions = lambda part: filesystem.partition_values(
            self.spark, self.folder(part), LOCATION
        )
        discovered_partitions = (
            list_partitions(part) for part in self.parts("rows") if part.get("whole")
        )
        return self.locations("rows").union(*discovered_partitions) - self.locations(
            "deltas"
        )

    def live_folders(self) -> list[str]:
        """Return the live partition directories, readable as plain Parquet. Raises if the table has deltas."""
        if self.parts("deltas"):
            raise MashtunError(f"{self.path} has deltas; compact it first")
        return [
            folder
            for part in self.parts("rows")
            for folder in self._folders(part, part["locations"])
        ]

    def rows(
        self, schema: StructType | None = None, partitions: set[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default). Each row carries the version at which it last changed."""
        output_schema = self.schema if schema is None else schema
        df = self._filed_rows(_merge_schemas(output_schema, self.schema), partitions)
        if any(
            name.startswith(_DIGEST_PREFIX)
            for name in (
                self.locations("rows", "deltas") if partitions is None else partitions
            )
        ):
            # Recompute the location only for hashed partitions, so partition pruning still works for the rest.
            is_location_key = col(LOCATION).contains("_")
            df = df.filter(is_location_key).unionByName(
                df.filter(~is_location_key).withColumn(LOCATION, location_key())
            )
        return df.select(*map(as_column, output_schema.names))

    def rows_not_shared_with(self, other: Self, schema: StructType) -> DataFrame:
        """Return rows that may differ from another snapshot: those in rewritten partitions or referenced by a delta.

        Partitions with the same parts in both manifests are skipped without listing their files.
        """
        rewritten_partitions = {
            name for _, name in self._filings("rows") ^ other._filings("rows")
        }
        delta_diff = self._filings("deltas") ^ other._filings("deltas")
        delta_ids_df = self.read(
            [{"folder": folder} for folder in dict(delta_diff)], _VERSIONS_SCHEMA[:1]
        )
        patched_df = with_ids_in(
            self.rows(schema, {name for _, name in delta_diff} - rewritten_partitions),
            delta_ids_df,
        )
        return self.rows(schema, rewritten_partitions).unionByName(patched_df)

    def versions(self, batch_df: DataFrame | None = None) -> DataFrame:
        """Return the latest version of each merged id, including deleted ids, optionally limited to a batch's ids."""
        versions_df = self.read(self.parts("versions"), _VERSIONS_SCHEMA)
        return get_latest_rows(
            versions_df if batch_df is None else with_ids_in(versions_df, batch_df),
            ["id"],
        ).drop(COMMIT)

    def with_newest_versions(self, rows: DataFrame) -> DataFrame:
        """Set each row's version to the latest seen for its id. The join is optimized away if the version is unused."""
        if not {"id", VERSION} <= set(rows.columns) or not self.parts("versions"):
            return rows
        joined_df = rows.join(
            self.versions().withColumnRenamed(VERSION, "_confirmed"), "id", "left"
        )
        return joined_df.withColumn(VERSION, coalesce("_confirmed", VERSION)).select(
            *map(as_column, rows.columns)
        )

    def create(self) -> None:
        """Create an empty table if none exists."""
        if not self.exists:
            self.commit({}, schema=BASE_SCHEMA.jsonValue())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        partitioned_df = _with_partition_column(rows.drop(LOCATION))
        version_micros = (
            unix_micros(col(VERSION)["at"])
            if VERSION in partitioned_df.columns
            else lit(None).cast("long")
        )
        part = self._write_locations(
            partitioned_df, F.max(version_micros).alias("newest")
        )
        latest_micros = part.pop("newest")
        parts = {"rows": [part], "deltas": [], "versions": []}
        self.commit(
            parts,
            schema=partitioned_df.schema.jsonValue(),
            synced_runs=[],
            built_up_to=latest_micros,
        )

    def reshape(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Migrate all rows to a new schema. Unlike `replace`, this keeps the versions of unchanged and deleted ids."""
        partitioned_df = _with_partition_column(transform(self.rows()).drop(LOCATION))
        self.commit(
            {"rows": [self._write_locations(partitioned_df)], "deltas": []},
            schema=partitioned_df.schema.jsonValue(),
        )

    def apply(
        self,
        changes_df: DataFrame,
        may_defer: bool = False,
        synced_run: int | None = None,
        figures: dict | None = None,
    ) -> None:
        """Apply a materialized change set in a single commit, writing each row at most once.

        Only affected partitions are rewritten. With `may_defer`, changes are written as a delta instead while they
        stay within `DELTA_SHARE`. Rows marked 'unchanged' only update their version entry.
        Pass precomputed `change_metrics` as `figures` to avoid an extra scan.
        """
        changed_df = changes_df.filter(_is_changed())
        old_partition = _changed_partition_name("before")
        new_partition = _changed_partition_name("after")
        figures = figures or changes_df.agg(*change_metrics()).first().asDict()
        change_count = figures["edits"]
        version_count = figures["stamps"]
        changed_partitions = figures["locations"]
        parts, metadata = {}, {}
        if synced_run not in (None, *self.synced_runs):
            metadata["synced_runs"] = [*self.synced_runs, synced_run]
        version = col("new_version").alias(VERSION)
        if version_count:
            versions_df = changes_df.filter(col("new_version").isNotNull()).select(
                "id", version
            )
            parts["versions"] = self.appended(
                self.parts("versions"), versions_df, ["id"]
            )
        if change_count:
            upserts_df = _with_partition_column(
                changed_df.filter(new_partition.isNotNull()).select(
                    "id", "after.*", version
                )
            )
            upserts_df = (
                upserts_df if VERSION in self.schema.names else upserts_df.drop(VERSION)
            )
            schema = _merge_schemas(self.schema, upserts_df.schema)
            metadata["schema"] = schema.jsonValue()
            if may_defer and self._has_room_for(change_count):
                deletes_df = changed_df.filter(
                    old_partition.isNotNull() & ~old_partition.eqNullSafe(new_partition)
                ).select("id", old_partition.alias(LOCATION))
                parts |= self._with_delta(
                    union_by_name(tables.empty_table(self.spark, schema), upserts_df),
                    deletes_df,
                )
            else:
                partitions = set(changed_partitions) | self._untidy_locations(
                    MAX_PARTS if may_defer else None
                )
                unchanged_df = self._filed_rows(schema, partitions).join(
                    changed_df.select("id"), "id", "left_anti"
                )
                parts |= self._rewritten(
                    union_by_name(unchanged_df, upserts_df), partitions
                )
        if parts or metadata:
            self.commit(parts, **metadata)

    def compact(self) -> None:
        """Merge all deltas into their partitions and combine the smaller parts into one. The data is unchanged."""
        if partitions := self._untidy_locations(2):
            self.commit(
                self._rewritten(self._filed_rows(self.schema, partitions), partitions)
            )

    def rewrite_without(self, ids_df: DataFrame) -> None:
        """Purge the given ids from all live files. Only partitions with those ids or with deltas are rewritten."""
        matched_df = self._filed_rows(self.schema, None).join(ids_df, "id", "left_semi")
        parts = {}
        if partitions := self.locations("deltas").union(
            matched_df.agg(_collect_locations()).first().locations
        ):
            parts = self._rewritten(
                self._filed_rows(self.schema, partitions).join(
                    ids_df, "id", "left_anti"
                ),
                partitions,
            )
        if self.parts("versions"):
            parts["versions"] = self.appended(
                [], self.versions().join(ids_df, "id", "left_anti"), ["id"]
            )
        self.commit(parts)

    def _filings(self, kind: str) -> set[tuple[str, str]]:
        return {
            (part["folder"], name)
            for part in self.parts(kind)
            for name in part["locations"]
        }

    def _has_room_for(self, change_count: int) -> bool:
        largest_part_rows = max(
            (part["rows"] for part in self.parts("rows")), default=0
        )
        return (
            change_count + sum(part["rows"] for part in self.parts("deltas"))
            <= DELTA_SHARE * largest_part_rows
        )

    def _untidy_locations(self, max_parts: int | None) -> set[str]:
        """Return partitions to compact: those with deltas and, above `max_parts`, those in the smallest parts."""
        partitions_by_part = sorted(
            (part["locations"] for part in self.parts("rows")), key=len, reverse=True
        )
        excess = (
            partitions_by_part[max_parts - 1 :]
            if max_parts and len(partitions_by_part) > max_parts
            else []
        )
        return self.locations("deltas").union(*excess)

    def _with_delta(
        self, upserts_df: DataFrame, deletes_df: DataFrame
    ) -> dict[str, list[Part]]:
        delta_df = union_by_name(
            upserts_df.withColumn(_TOMBSTONE, lit(False)),
            deletes_df.withColumn(_TOMBSTONE, lit(True)),
        )
        return {
            "deltas": self.appended(
                self.parts("deltas"),
                delta_df.hint("rebalance"),
                _DELTA_KEY,
                _collect_locations(),
            )
        }

    def _rewritten(
        self, partitioned_df: DataFrame, partitions: set[str]
    ) -> dict[str, list[Part]]:
        """Rewrite `partitions`, which must include every partition with deltas, and return the parts to commit."""

        def drop_rewritten_partitions(part: Part) -> Part:
            remaining = [name for name in part["locations"] if name not in partitions]
            return (
                part
                if remaining == part["locations"]
                else part | {"locations": remaining, "whole": False}
            )

        retained_parts = [
            part
            for part in map(drop_rewritten_partitions, self.parts("rows"))
            if part["locations"]
        ]
        return {
            "rows": [*retained_parts, self._write_locations(partitioned_df)],
            "deltas": [],
        }

    def _write_locations(self, partitioned_df: DataFrame, *metrics: Column) -> Part:
        return self.write(
            partitioned_df, _collect_locations(), *metrics, partition_by=[LOCATION]
        ) | {"whole": True}

    def _folders(self, part: Part, partitions: Iterable[str]) -> list[str]:
        return [
            filesystem.partition_folder(self.folder(part), LOCATION, name)
            for name in partitions
        ]

    def _filed_rows(self, schema: StructType, partitions: set[str] | None) -> DataFrame:
        """Read the live rows of the given partitions (all if None), with the partition name in the location column."""
        scans = []
        for part in self.parts("rows"):
            selected_partitions = [
                name
                for name in part["locations"]
                if partitions is None or name in partitions
            ]
            if part.get("whole") and selected_partitions == part["locations"]:
                scans.append(
                    tables.scan(
                        self.spark, self.folder(part), schema, [self.folder(part)]
                    )
                )
            elif selected_partitions:
                scans.append(
                    tables.scan(
                        self.spark,
                        self.folder(part),
                        schema,
                        self._folders(part, selected_partitions),
                    )
                )
        base_df = (
            union_by_name(*scans) if scans else tables.empty_table(self.spark, schema)
        )
        delta_parts = [
            part
            for part in self.parts("deltas")
            if partitions is None or partitions.intersection(part["locations"])
        ]
        if not delta_parts:
            return base_df
        deltas_df = self.read(
            delta_parts, StructType([*schema, StructField(_TOMBSTONE, BooleanType())])
        )
        deltas_df = (
            deltas_df
            if partitions is None
            else deltas_df.filter(col(LOCATION).isin(*partitions))
        )
        upserts_df = (
            (get_latest_rows(deltas_df, _DELTA_KEY) if delta_parts[1:] else deltas_df)
            .filter(~col(_TOMBSTONE))
            .drop(_TOMBSTONE, COMMIT)
        )
        return base_df.join(deltas_df.select("id"), "id", "left_anti").unionByName(
            upserts_df
        )


def _merge_schemas(schema: StructType, other_schema: StructType) -> StructType:
    return StructType(
        [*schema, *(field for field in other_schema if field.name not in schema.names)]
    )


def _collect_locations() -> Column:
    return sort_array(collect_set(LOCATION)).alias("locations")


def _is_changed() -> Column:
    return col("action") != "unchanged"


def _changed_partition_name(side: str) -> Column:
    """Return the partition name of a change's 'before' or 'after' row, or null if it is absent or unchanged."""
    row = col(side)
    return when(_is_changed() & row.isNotNull(), _name(row["country"], row["state"]))


def _with_partition_column(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LOCATION, _name(col("country"), col("state")))


def _name(country: Column, state: Column) -> Column:
    """Compute `folder_name` as a column expression. A missing country or state yields the bare digest prefix."""
    key = location_key(country, state)
    escaped_bytes = octet_length(key) + 2 * regexp_count(
        key, lit(filesystem.PARTITION_ESCAPE_PATTERN)
    )
    is_valid = (escaped_bytes <= _MAX_KEY_BYTES) & ~key.rlike(_INVALID_KEY_PATTERN)
    return when(is_valid, key).otherwise(
        concat_ws("", lit(_DIGEST_PREFIX), sha2(key, 256))
    )
