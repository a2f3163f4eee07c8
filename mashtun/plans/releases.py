"""Publish snapshots atomically so that readers only see a validated silver table and its matching gold table.

    <root>/tables/<release>/silver, gold    one immutable table pair per published snapshot
    <root>/ledger/<number>                  one entry per snapshot: metrics, validation result and the live release

Ledger entries are written atomically, and the latest one points to the live release. A single write therefore records
the result and switches both layers, and a failure before that write does not affect readers. Previous releases are
retained for in-flight reads. Concurrent writers are not supported.
"""

import json
import uuid
from dataclasses import asdict, dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, timestamp_micros, unix_micros

from mashtun.errors import IncompleteTableError, VerificationError
from mashtun.fields import GOLD_DIMENSIONS, SOURCE_FIELDS
from mashtun.functions.numbers import total
from mashtun.lake import Lake
from mashtun.operators.dedup import deduplicate_with_counts
from mashtun.plans.transform import build_gold
from mashtun.sources import filesystem, tables
from mashtun.sources.gold import read_gold
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import write_silver

# A snapshot with less than this fraction of the live silver row count is treated as truncated.
MIN_SHARE = Fraction(4, 5)

_LEDGER_ENTRY_SCHEMA = (
    "run long, bronze_records long, silver_records long, gold_records long, published boolean,"
    " live struct<run long, silver_records long, gold_records long>"
)


@dataclass(frozen=True)
class Release:
    """A silver/gold table pair and its written row counts. `run` is in microseconds, or None for the first release."""

    name: str
    run: int | None
    silver_records: int
    gold_records: int

    def lake(self, root: str) -> Lake:
        """Return the table paths for this release."""
        return Lake.under(f"{root}/tables/{self.name}")


def start_releases(silver: DataFrame, root: str) -> None:
    """Publish existing silver rows and their gold table as the first release, unless a release already exists."""
    if not _list_ledger_entries(silver.sparkSession, root):
        _append_ledger_entry(
            silver.sparkSession,
            root,
            0,
            {"live": asdict(_write_release(silver, root, run=None))},
        )


def live_lake(spark: SparkSession, root: str) -> Lake:
    """Return the live silver and gold paths. For a consistent read, take both paths from the same call."""
    return _live_release(spark, root).lake(root)


def publish_snapshots(
    records: DataFrame, root: str, min_share: Fraction = MIN_SHARE
) -> DataFrame:
    """Validate the runs of parsed records not yet in the ledger, oldest first, and publish those that pass.

    A run's silver table holds the latest valid record per id within that run. It passes if it is non-empty, has at
    least `min_share` of the live silver row count, and is newer than the live run. Returns `release_history`.
    """
    spark = records.sparkSession
    live = _live_release(records.sparkSession, root)
    processed_runs = [
        json.loads(filesystem.read_metadata_file(spark, path)).get("run")
        for path in _list_ledger_entries(spark, root)
    ]
    pending = records.withColumn("run", unix_micros("run_ts")).filter(
        col("run").isNotNull()
    )
    if processed_runs[1:]:
        pending = pending.filter(~col("run").isin(*processed_runs[1:]))
    with Scratch(spark, "candidates") as scratch:
        candidates = _stage_candidates(pending, scratch.path("by-run"))
        for entry_number, metrics in enumerate(
            _collect_layer_counts(candidates), start=len(processed_runs)
        ):
            run, row_count = metrics["run"], metrics["silver_records"]
            passed = (
                row_count > 0
                and row_count >= min_share * live.silver_records
                and (live.run is None or run > live.run)
            )
            if passed:
                silver = candidates.filter(
                    (col("run") == run) & col("id").isNotNull()
                ).select(*SOURCE_FIELDS)
                live = _write_release(silver, root, run)
                if (live.silver_records, live.gold_records) != (
                    row_count,
                    metrics["gold_records"],
                ):
                    raise VerificationError(
                        f"{live} differs from its candidate {metrics}, and was not published"
                    )
            _append_ledger_entry(
                spark,
                root,
                entry_number,
                metrics | {"published": passed, "live": asdict(live)},
            )
    return release_history(spark, root)


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per processed run: its metrics, whether it was `published`, and the resulting live release."""
    ledger = tables.read_folders(
        spark, f"{root}/ledger", _LEDGER_ENTRY_SCHEMA, [f"{root}/ledger"], format="json"
    )
    return ledger.filter(col("run").isNotNull()).select(
        timestamp_micros("run").alias("run_ts"),
        "bronze_records",
        "silver_records",
        "gold_records",
        "published",
        timestamp_micros("live.run").alias("live_run_ts"),
        col("live.silver_records").alias("live_silver_records"),
        col("live.gold_records").alias("live_gold_records"),
    )


def _stage_candidates(records: DataFrame, path: str) -> DataFrame:
    """Deduplicate and count each run's records in a single pass, and stage the result partitioned by run."""
    deduplicated = deduplicate_with_counts(
        records, SOURCE_FIELDS[1:], ["seq"], within=["run"]
    )
    tables.replace_partitions(deduplicated, path, ["run"], cluster=False)
    return tables.read_table(records.sparkSession, path, deduplicated.schema)


def _collect_layer_counts(candidates: DataFrame) -> list[dict]:
    """Return the bronze, silver and gold row counts for each run, oldest first."""
    groups = candidates.groupBy("run", *GOLD_DIMENSIONS)
    counts = groups.agg(total("copies").alias("copies"), count("id").alias("ids"))
    run_counts = counts.groupBy("run").agg(
        total("copies").alias("bronze_records"),
        total("ids").alias("silver_records"),
        count_if(col("ids") > 0).alias("gold_records"),
    )
    return sorted(
        (row.asDict() for row in run_counts.collect()),
        key=lambda metrics: metrics["run"],
    )


def _write_release(silver: DataFrame, root: str, run: int | None) -> Release:
    """Write an unpublished release. Gold is aggregated from the written silver, so it provides both row counts."""
    spark = silver.sparkSession
    release = Release(uuid.uuid4().hex, run, 0, 0)
    lake = release.lake(root)
    write_silver(silver, lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    counts = read_gold(spark, lake.gold).agg(
        total("count").alias("silver_records"), count("*").alias("gold_records")
    )
    return replace(release, **counts.first().asDict())


def _live_release(spark: SparkSession, root: str) -> Release:
    entry_paths = _list_ledger_entries(spark, root)
    if not entry_paths:
        raise IncompleteTableError(f"nothing has been published under {root}")
    return Release(
        **json.loads(filesystem.read_metadata_file(spark, entry_paths[-1]))["live"]
    )


def _list_ledger_entries(spark: SparkSession, root: str) -> list[str]:
    return sorted(filesystem.entries(spark, f"{root}/ledger", "[0-9]*"))


def _append_ledger_entry(
    spark: SparkSession, root: str, entry_number: int, note: dict
) -> None:
    filesystem.publish_note(
        spark, f"{root}/ledger/{entry_number:010}", json.dumps(note)
    )
