"""Streaming queries that incrementally update the silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mashtun.fields import GOLD_DIMENSIONS, RUN_ORDER
from mashtun.operators.dedup import latest_valid_records
from mashtun.operators.merge import gold_changes
from mashtun.plans.incremental import merge_raw_records
from mashtun.sources import gold
from mashtun.sources.manifests import COMMIT
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import SilverTable
from mashtun.streaming.batches import IdState, has_run, start


def start_silver_upserts(
    raw_records_df: DataFrame,
    silver_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of raw records into silver. Late-arriving files and replayed batches are handled safely.

    A new stream creates the table if it is missing. A resumed stream does not, as it would lack all earlier batches.
    """
    spark = raw_records_df.sparkSession
    if not has_run(spark, checkpoint):
        SilverTable(spark, silver_path).create()
    return start(
        raw_records_df,
        lambda batch_df, _: merge_raw_records(batch_df, silver_path),
        checkpoint,
        every,
    )


def start_gold_counts(
    records_df: DataFrame, gold_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain gold counts from a stream of parsed records, counting each id in the group of its latest valid record.

    Each batch updates the state of ids with a newer record and adjusts the counts for ids that change group. State
    and counts are committed atomically, so a replayed batch is never double-counted.
    """
    state = IdState(records_df.sparkSession, checkpoint)
    read_counts = lambda: state.table.read(
        state.table.parts("counts"), StructType.fromDDL(gold.GOLD_SCHEMA)
    ).drop(COMMIT)

    def update_state(batch_df: DataFrame, scratch: Scratch) -> None:
        after = col("after")
        before = col("before")
        state_struct = struct(*RUN_ORDER, *GOLD_DIMENSIONS)
        latest_df = latest_valid_records(batch_df, GOLD_DIMENSIONS).select(
            "id", state_struct.alias("after")
        )
        incoming_df, existing_df = state.look_up(latest_df, latest_df.schema, scratch)
        upserts_df = incoming_df.join(
            existing_df.toDF("id", "before"), "id", "left"
        ).filter(before.isNull() | (after > before))
        id_parts = state.appended(upserts_df)
        changes_df = state.table.read(id_parts[-1:], upserts_df.schema).filter(
            col(COMMIT) == state.table.commits
        )
        updated_counts_df = (
            gold_changes(read_counts(), changes_df)
            .filter(col("count") > 0)
            .select(*GOLD_DIMENSIONS, "count")
        )
        state.table.commit(
            {"ids": id_parts, "counts": [state.table.write(updated_counts_df)]}
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not state.has_committed(batch_id):
            with Scratch(records_df.sparkSession, "groups") as scratch:
                update_state(batch_df, scratch)
        gold.write_gold(read_counts(), gold_path)

    return start(records_df, process_batch, checkpoint, every)
