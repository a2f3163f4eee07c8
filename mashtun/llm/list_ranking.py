"""Distributed list ranking: prefix sums over a linked list stored as unordered DataFrame rows.

The list is contracted level by level. Adjacent elements in the same task are merged into one element of the next
level, and each records its prefix sums within that chain. Once one element remains, the sums are propagated back
down. Each level shrinks by a constant factor, so the total cost is a small multiple of the first level's cost.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, least, lit, struct, xxhash64

from mashtun.llm.arrays import rebatch_by_rows
from mashtun.sources.scratch import Scratch

CHUNK_ROWS = 1 << 18

# A level merges nothing with probability at most 2/3. This many consecutive stalls indicate a malformed list.
_MAX_STALLED_LEVELS = 64


def exclusive_prefix_sums(
    elements: DataFrame,
    weights: Sequence[str],
    locality_key: Column,
    scratch: Scratch,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Replace each long-typed column in `weights` with its exclusive prefix sum along a single linked list.

    Each element has a unique `id` and a `next` pointer, which is null for the tail and is dropped from the output. A
    constant weight of 1 gives the ranks. Elements are first partitioned by `locality_key`; the more adjacent elements
    share a key, the fewer levels are needed. Each task holds at most about `chunk_rows` elements at a time.
    """
    if chunk_rows < 2:
        raise ValueError("a chunk must have room for two elements")
    levels = []
    sizes = []
    partition_key = locality_key
    is_head = col("id") == col("_head")
    while not sizes or sizes[-1] > 1:
        level_df, metrics = scratch.stage_and_measure(
            _contract(elements, weights, partition_key, chunk_rows),
            count_if(is_head).alias("chains"),
        )
        if sizes.count(metrics["chains"]) >= (
            1 if metrics["chains"] <= chunk_rows else _MAX_STALLED_LEVELS
        ):
            raise ValueError("the elements do not form one list")
        levels.append(level_df.drop("next", *map(_total_column_name, weights)))
        sizes.append(metrics["chains"])
        elements = level_df.filter(is_head).select(
            "id",
            "next",
            *(col(_total_column_name(name)).alias(name) for name in weights),
        )
        # Partition by the smaller hash of `id` and `next` to co-locate a third of adjacent pairs without a join.
        min_hash = least(
            *(xxhash64(endpoint, lit(len(levels))) for endpoint in ("id", "next"))
        )
        partition_key = lit(0) if sizes[-1] <= chunk_rows else min_hash
    ranked_df = levels.pop().drop("_head")
    while levels:
        heads_df = ranked_df.select(
            col("id").alias("_head"), struct(*weights).alias("_before")
        )
        global_sums = {name: col(name) + col("_before")[name] for name in weights}
        ranked_df = (
            levels.pop()
            .join(heads_df, "_head")
            .withColumns(global_sums)
            .drop("_head", "_before")
        )
        ranked_df = scratch.stage(ranked_df) if levels else ranked_df
    return ranked_df


def _total_column_name(weight: str) -> str:
    return f"_total_{weight}"


def _contract(
    elements: DataFrame, weights: Sequence[str], partition_key: Column, chunk_rows: int
) -> DataFrame:
    """Annotate each element with its chain's `_head`, totals and `next`, and its exclusive prefix sums in the chain."""
    added_columns = {"_head": col("id")} | {
        _total_column_name(name): col(name) for name in weights
    }
    partitioned_df = (
        elements.withColumn("_place", partition_key)
        .repartition("_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )
    contract_fn = partial(_contract_partition, weights=weights, chunk_rows=chunk_rows)
    return partitioned_df.mapInArrow(
        contract_fn, elements.withColumns(added_columns).schema
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], weights: Sequence[str], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_rows(batches, chunk_rows):
        columns = dict(zip(chunk.schema.names, chunk.columns))
        successor = pc.index_in(columns["next"], columns["id"]).fill_null(-1).to_numpy()
        row_weights = np.column_stack([columns[name].to_numpy() for name in weights])
        head, prefix_sums = _jump_to_heads(successor, row_weights)
        tail_indices = np.flatnonzero(successor < 0)
        tail = np.empty_like(head)
        tail[head[tail_indices]] = tail_indices
        tail = tail[head]
        columns |= dict(zip(weights, prefix_sums.T))
        columns |= {
            "next": columns["next"].take(tail),
            "_head": columns["id"].take(head),
        }
        yield pa.record_batch(
            columns
            | dict(
                zip(
                    map(_total_column_name, weights),
                    (prefix_sums + row_weights)[tail].T,
                )
            )
        )


def _jump_to_heads(
    successor: np.ndarray, row_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping to find each element's chain head within the chunk and its exclusive prefix sums from there."""
    head = np.arange(len(successor))
    prefix_sums = np.zeros_like(row_weights)
    predecessors = np.flatnonzero(successor >= 0)
    head[successor[predecessors]], prefix_sums[successor[predecessors]] = (
        predecessors,
        row_weights[predecessors],
    )
    for _ in range(len(head).bit_length()):
        prefix_sums += prefix_sums[head]
        head = head[head]
    return head, prefix_sums
