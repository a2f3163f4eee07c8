"""Parquet tables with atomic commits, where a manifest lists the live data files.

    <table>/data/<name>/        a part: the files written by one Spark job
    <table>/manifests/<number>  the table's parts, grouped by kind; the highest number is the current version

Manifests are published atomically, so a write that fails before its commit is invisible to readers. If two writers
start from the same manifest, the second commit is rejected (optimistic concurrency control).
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, max_by, struct
from pyspark.sql.types import LongType, StructType

from mashtun.errors import MashtunError
from mashtun.functions.text import as_column
from mashtun.sources import filesystem, tables
from mashtun.sources.scratch import Scratch

# Appended rows store their manifest version, so that a later row supersedes an earlier one with the same key.
COMMIT = "_commit"
# An append compacts earlier parts into the new one once there are this many.
MAX_PARTS = 8

# Part metadata: `folder` relative to the table, the `rows` count, and any other metrics collected during the write.
Part = dict


class ManifestTable:
    """A snapshot of a table at its latest manifest when loaded, plus any commits made through this instance.

    Pass `commits` to time travel to the state after that many commits, readable as long as its folders are retained.
    """

    def __init__(self, spark: SparkSession, path: str, commits: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        commit_count = self._count_commits()
        self.commits = commit_count if commits is None else commits
        if not 0 <= self.commits <= commit_count:
            raise MashtunError(f"{path} has had {commit_count} commits, not {commits}")
        self.manifest = self._read_manifest(self.commits - 1)
        self._made: dict[str, Scratch] = {}

    def parts(self, kind: str) -> list[Part]:
        """Return the live parts of one kind, oldest first."""
        return self.manifest["parts"].get(kind, [])

    def folder(self, part: Part) -> str:
        """Return the path of a part's folder."""
        return f"{self.path}/{part['folder']}".rstrip("/")

    def read(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Read unpartitioned parts with their COMMIT column, including superseded rows."""
        schema = StructType(list(schema)).add(COMMIT, LongType())
        if not parts:
            return tables.empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(filesystem.literal(self.folder(part)) for part in parts)
        )

    def write(
        self, rows: DataFrame, *metrics: Column, partition_by: Sequence[str] = ()
    ) -> Part:
        """Write rows as a new part, which is invisible to readers until it is committed."""
        scratch = Scratch(self.spark, "part", parent=f"{self.path}/data")
        part = {"folder": f"data/{scratch.name}"}
        self._made[part["folder"]] = scratch
        all_metrics = count("*").alias("rows"), *metrics
        return part | tables.write_and_measure(
            rows, self.folder(part), *all_metrics, partition_by=partition_by
        )

    def appended(
        self,
        parts: Sequence[Part],
        rows: DataFrame,
        keys: Sequence[str],
        *metrics: Column,
    ) -> list[Part]:
        """Write `rows`, which must be unique by `keys`, as a new part sorted by them, and return the updated parts.

        At MAX_PARTS, parts are compacted from the newest backwards, stopping at one that is over twice as large as
        all later ones combined. A large part is therefore rewritten only after a comparable number of rows is added.
        """
        retained, to_compact = list(parts), []
        if len(retained) >= MAX_PARTS:
            while retained and (
                not to_compact
                or retained[-1]["rows"] <= 2 * sum(part["rows"] for part in to_compact)
            ):
                to_compact.append(retained.pop())
        versioned_rows = rows.withColumn(COMMIT, lit(self.commits).cast("long"))
        if to_compact:
            versioned_rows = get_latest_rows(
                versioned_rows.unionByName(self.read(to_compact, rows.schema)), keys
            )
        return [
            *retained,
            self.write(versioned_rows.sortWithinPartitions(*keys), *metrics),
        ]

    def commit(self, parts: dict[str, list[Part]], **properties) -> None:
        """Publish a manifest that replaces the given part kinds and properties, leaving the rest unchanged.

        Parts written by this instance are deleted once neither of the last two manifests references them.
        """
        non_empty = {
            kind: [part for part in kind_parts if part["rows"]]
            for kind, kind_parts in parts.items()
        }
        previous = self.manifest
        manifest = (
            self.manifest | properties | {"parts": self.manifest["parts"] | non_empty}
        )
        filesystem.publish_note(
            self.spark, self._note(self.commits), json.dumps(manifest)
        )
        self.commits, self.manifest = self.commits + 1, manifest
        for folder in self._made.keys() - _folders(previous) - _folders(manifest):
            self._made.pop(folder).discard()

    def stored_folders(self) -> list[str]:
        """List all part folders, whether live, superseded or orphaned by a failed write."""
        return filesystem.entries(self.spark, f"{self.path}/data", "*")

    def superseded(self) -> list[str]:
        """List folders that neither of the last two manifests references. Their owner may delete them between jobs."""
        referenced = _folders(self.manifest) | _folders(
            self._read_manifest(self.commits - 2)
        )
        return [
            folder
            for folder in self.stored_folders()
            if f"data/{basename(folder)}" not in referenced
        ]

    def _note(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010}"

    def _read_manifest(self, version: int) -> dict:
        return (
            json.loads(filesystem.read_metadata_file(self.spark, self._note(version)))
            if version >= 0
            else {"parts": {}}
        )

    def _count_commits(self) -> int:
        """Count commits by exponential search. Manifest versions are contiguous, so no listing is needed."""
        is_missing = lambda version: not filesystem.exists(
            self.spark, self._note(version)
        )
        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )


def get_latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate appended rows by key, keeping the row from the latest commit."""
    non_key_columns = struct(
        *(as_column(name) for name in rows.columns if name not in keys)
    )
    return (
        rows.groupBy(*keys)
        .agg(max_by(non_key_columns, COMMIT).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def _folders(manifest: dict) -> set[str]:
    return {part["folder"] for parts in manifest["parts"].values() for part in parts}
