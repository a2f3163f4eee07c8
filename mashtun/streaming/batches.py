"""Shared streaming helpers for starting queries and persisting state across micro-batches."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from mashtun.errors import IncompleteTableError
from mashtun.operators.joins import with_ids_in
from mashtun.sources import filesystem, tables
from mashtun.sources.manifests import ManifestTable, Part, get_latest_rows
from mashtun.sources.scratch import Scratch

_ID_BUCKETS = 1024


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query. `on_batch` must be idempotent, as the last batch is replayed after a failure."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{checkpoint}/query").start()


def has_run(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a query has already been started with this checkpoint."""
    return filesystem.exists(spark, f"{checkpoint}/query")


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """Return a unique name persisted with the checkpoint, so that a new stream cannot reuse an earlier load name."""
    return _get_or_init_setting(spark, f"{checkpoint}/name", uuid.uuid4().hex)


def assign_bucket(
    spark: SparkSession, checkpoint: str, key: str, num_buckets: int
) -> Column:
    """Return the hash bucket of a key as a string. The bucket count is fixed when the checkpoint is first used."""
    stored_num_buckets = int(
        _get_or_init_setting(spark, f"{checkpoint}/buckets", str(num_buckets))
    )
    return pmod(xxhash64(key), lit(stored_num_buckets)).cast("string")


def _get_or_init_setting(spark: SparkSession, note: str, initial_value: str) -> str:
    if not (stored_value := filesystem.read_metadata_file(spark, note)):
        filesystem.write_metadata_file(spark, note, initial_value)
    return stored_value or initial_value


class Ledger:
    """File-backed state stored alongside the checkpoint, partitioned by time period and batch.

    Unlike operator state without a watermark, it uses no memory as it grows, and each batch reads only the
    periods it touches. `period` is the name of the string partition column. Replaying a batch overwrites its rows.
    """

    def __init__(self, checkpoint: str, period: str):
        self._path = f"{checkpoint}/ledger"
        self._period = period

    def record(self, rows: DataFrame, batch_id: int) -> list[str]:
        """Write a batch's rows to the ledger and return their distinct periods."""
        observation = Observation()
        partitioned_df = rows.withColumn("batch", lit(batch_id)).hint(
            "rebalance", self._period
        )
        observed_df = partitioned_df.observe(
            observation, collect_set(self._period).alias("periods")
        )
        tables.replace_partitions(
            observed_df, self._path, [self._period, "batch"], cluster=False
        )
        return list(observation.get["periods"])

    def read(self, template_df: DataFrame, periods: Iterable[str]) -> DataFrame:
        """Read the rows for the given periods, using the schema of `template_df` plus the `batch` column."""
        schema = StructType(list(template_df.schema)).add("batch", LongType())
        return tables.read_partitions(
            template_df.sparkSession, self._path, schema, self._period, periods
        )


class IdState:
    """Keyed state (one narrow row per id) and other small tables, stored alongside the checkpoint.

    Each batch appends only changed rows and commits atomically, so a replayed batch sees either its original input
    state or its own completed commit. Rows are sorted by id bucket, which lets small batches skip most of the data.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.table = ManifestTable(spark, f"{checkpoint}/ids")

    def has_committed(self, batch_id: int) -> bool:
        """Return whether this batch is committed. Raises if earlier batches are missing (state/checkpoint mismatch)."""
        if self.table.commits < batch_id:
            raise IncompleteTableError(
                f"{self.table.path} lacks earlier batches; start from a new checkpoint"
            )
        return self.table.commits > batch_id

    def look_up(
        self, rows: DataFrame, schema: StructType, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize `rows` and return them along with the latest state for their ids, projected to `schema`."""
        staged_df, metrics = scratch.stage_and_measure(
            rows, collect_set(_id_bucket()).alias("buckets")
        )
        state_df = self.table.read(
            self.table.parts("ids"), StructType(list(schema)).add("bucket", LongType())
        )
        pruned_df = state_df.filter(
            expr(f"bucket IN ({', '.join(map(str, metrics['buckets'])) or 'NULL'})")
        )
        return staged_df, get_latest_rows(
            with_ids_in(pruned_df, staged_df), ["id"]
        ).select(schema.names)

    def appended(self, rows: DataFrame) -> list[Part]:
        """Upsert `rows` by id and return the resulting state parts, without committing them."""
        return self.table.appended(
            self.table.parts("ids"),
            rows.withColumn("bucket", _id_bucket()),
            ["bucket", "id"],
        )


def _id_bucket() -> Column:
    return pmod(xxhash64("id"), lit(_ID_BUCKETS))
