"""Find near-duplicate embeddings with the epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors whose cosine similarity meets the threshold are within a distance epsilon, as are their projections onto
the leading principal axes. Vectors are sorted by the epsilon-wide grid cell that contains their projection. The
sorted sequence is then self-joined recursively, pruning interval pairs whose bounding boxes are more than epsilon
apart. Spark recurses down to block pairs using only the bounding boxes, and each pair is then joined within a task.
There are no false negatives.

Pruning effectiveness depends on the data. If vectors are spread uniformly in all directions, few boxes can be pruned
and the work per label approaches quadratic in its distinct vectors, though task size stays bounded and nearly all
pairs are rejected on their projections alone. Intervals entirely within epsilon are linked without computing cosines.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    spark_partition_id,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from mashtun.llm.arrays import to_list_array
from mashtun.llm.columns import quoted_col
from mashtun.llm.grid_order import BlockJoin, to_unit_vectors, max_squared_distance
from mashtun.operators.components import connected_components
from mashtun.operators.joins import join_null_safe
from mashtun.sources.scratch import Scratch

THRESHOLD = 0.98
GRID_AXES = 16
# Number of vector elements per block. A task holds two blocks.
BLOCK_VALUES = 1 << 20

# PCA uses at most this many dimensions to bound the matrix collected to the driver. Cosines use all dimensions.
_AXIS_WIDTH = 1024
_FAN_OUT = 16
_ROWS_PER_BATCH = 2048


def similar_vector_groups(
    df: DataFrame,
    threshold: float = THRESHOLD,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each row's `key`, `n_links`, `component_id` (the smallest key in its connected component) and `kept`.

    Two rows are linked if they have the same non-null label, their vectors have the same length, and their
    double-precision cosine similarity is at least `threshold`. Without a `label` column, all rows are compared. Vectors
    that are null, empty or zero, or contain a null or non-finite element, are never linked. Duplicate rows each get a
    result and are linked to each other, but a shared key alone does not link rows. A row is kept if its key equals its
    `component_id`, so rows with a null key are never kept. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine cannot be {threshold}")
    prepared_df = _prepare_vectors(
        df, quoted_col(key), quoted_col(vector), quoted_col(label) if label else lit(0)
    )
    with Scratch(df.sparkSession, "grid-order") as scratch:
        # Exact duplicates are aggregated before the shuffle, so frequent vectors do not cause skew.
        grouped = prepared_df.filter(col("digest").isNotNull()).groupBy(
            "digest", "family", "vector"
        )
        distinct_df, metrics = scratch.stage_and_measure(
            grouped.agg(F.min("id").alias("first"), count("*").alias("copies")),
            F.max("family.length").alias("width"),
        )
        axes = principal_axes(
            distinct_df.select("vector"), min(metrics["width"] or 1, _AXIS_WIDTH)
        )
        vectors_df = _assign_grid_blocks(
            distinct_df, axes, threshold, block_values, scratch
        )
        links_df = scratch.stage(
            _join_blocks(
                vectors_df,
                candidate_block_pairs(vectors_df, threshold, scratch),
                axes,
                threshold,
            )
        )
        groups_df = Scratch(df.sparkSession, "similar-vectors").stage(
            _resolve_components(vectors_df, links_df, scratch)
        )
    component_id = coalesce("first", "id")
    return join_null_safe(
        prepared_df.select("id", "digest"), groups_df, ["digest"], "left"
    ).select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).eqNullSafe(True).alias("kept"),
    )


def principal_axes(vectors_df: DataFrame, width: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as orthonormal columns. Vectors must be valid."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend a 1 to each vector so that one matrix product gives the count, the sums and the sums of products.
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            for unit_vectors in _iter_unit_vector_batches(batch.column(0), width):
                augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
                moments += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": moments.ravel()[nonzero_indices]}
        )

    totals = (
        vectors_df.mapInArrow(compute_moments, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :GRID_AXES].copy()


def candidate_block_pairs(
    vectors_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return the block pairs (`left` <= `right`) in each `family` whose bounding boxes are within epsilon.

    Each family starts as one interval paired with itself. Only pairs within epsilon are split further.
    """
    corners = {
        name: array(
            *(
                agg_func(coalesce(get("point", axis), lit(0.0)))
                for axis in range(GRID_AXES)
            )
        )
        for name, agg_func in (("low", F.min), ("high", F.max))
    }
    box = struct(*(corner.alias(name) for name, corner in corners.items())).alias("box")
    boxes_df, metrics = scratch.stage_and_measure(
        vectors_df.groupBy("family", "block").agg(box), F.max("block").alias("last")
    )
    interval_sizes = [1]
    while interval_sizes[-1] * _FAN_OUT <= (metrics["last"] or 0):
        interval_sizes.append(interval_sizes[-1] * _FAN_OUT)
    corners_df = boxes_df.select(
        "family", "block", explode(array("box.low", "box.high")).alias("point")
    )
    pairs_df = boxes_df.filter(col("block") == 0).selectExpr(
        "family", "block AS left", "block AS right"
    )
    for interval_size in reversed(interval_sizes):
        intervals_df = corners_df.groupBy(
            "family", expr(f"block div {interval_size}").alias("interval")
        ).agg(box)
        for side in ("left", "right"):
            subintervals = explode(
                sequence(col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1)
            )
            pairs_df = pairs_df.withColumn(side, subintervals).join(
                intervals_df.toDF("family", side, f"{side}_box"), ["family", side]
            )
        within_epsilon = _squared_box_distance(
            col("left_box"), col("right_box")
        ) <= max_squared_distance(threshold)
        pairs_df = scratch.stage(
            pairs_df.filter((col("left") <= col("right")) & within_epsilon).drop(
                "left_box", "right_box"
            )
        )
    return pairs_df


def _prepare_vectors(
    df: DataFrame, key: Column, vector: Column, label: Column
) -> DataFrame:
    """Select `id`, `vector`, `family` (the blocking key) and, for valid rows, a `digest` of the label and vector."""
    is_finite = lambda value: (F.abs(value.cast("double")) < float("inf")).eqNullSafe(
        True
    )
    is_valid = (
        label.isNotNull()
        & forall(vector, is_finite)
        & exists(vector, lambda value: value != 0)
    )
    digest = unhex(
        sha2(to_json(struct(label.alias("label"), vector.alias("vector"))), 256)
    )
    return df.select(
        key.alias("id"),
        vector.alias("vector"),
        struct(label.alias("label"), size(vector).alias("length")).alias("family"),
        when(is_valid, digest).alias("digest"),
    )


def _iter_unit_vector_batches(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        yield to_unit_vectors(vectors[start : start + _ROWS_PER_BATCH], width)


def _project_vectors(vectors: pa.Array, axes: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            axes[:0],
            *(
                unit_vectors @ axes
                for unit_vectors in _iter_unit_vector_batches(vectors, len(axes))
            ),
        ]
    )


def _assign_grid_blocks(
    distinct_df: DataFrame,
    axes: np.ndarray,
    threshold: float,
    block_values: int,
    scratch: Scratch,
) -> DataFrame:
    """Add each vector's projection as `point`, a `node` id increasing in grid order, and its `block` in the family."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            _project_vectors(vectors, axes).ravel(),
            np.arange(len(vectors) + 1) * axes.shape[1],
        )

    cells = transform(
        "point",
        lambda coordinate: floor(coordinate / max_squared_distance(threshold) ** 0.5),
    )
    grid_df = distinct_df.withColumn("point", project("vector")).withColumn(
        "cells", cells
    )
    id_columns = {"node": monotonically_increasing_id(), "part": spark_partition_id()}
    grid_df = scratch.stage(
        grid_df.orderBy("family", "cells", "digest")
        .drop("cells")
        .withColumns(id_columns)
    )
    # Node ids are consecutive within a partition, so one offset per family and partition gives every row's position.
    partitions_df = grid_df.groupBy("family", "part").agg(
        F.min("node").alias("start"), count("*").alias("size")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("family").orderBy("part")
    ) - col("size")
    offsets_df = scratch.stage(
        partitions_df.select(
            "family", "part", (preceding_rows - col("start")).alias("shift")
        )
    )
    block = expr(
        f"(node + shift) div greatest({block_values} div (family.length + {GRID_AXES}), 1)"
    )
    return (
        grid_df.join(offsets_df, ["family", "part"])
        .withColumn("block", block)
        .drop("part", "shift")
    )


def _squared_box_distance(left_box: Column, right_box: Column) -> Column:
    def sum_squared_gaps(upper: Column, lower: Column) -> Column:
        gaps = zip_with(
            upper["low"],
            lower["high"],
            lambda low, high: greatest(low - high, lit(0.0)),
        )
        return aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap)

    return sum_squared_gaps(left_box, right_box) + sum_squared_gaps(right_box, left_box)


def _join_blocks(
    vectors_df: DataFrame, pairs_df: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """For each block pair, return every linked `node`, its linked row count and its smallest connected node as `parent`."""
    pair_blocks_df = pairs_df.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    members_df = vectors_df.select("family", "block", "node", "copies", "vector").join(
        pair_blocks_df, ["family", "block"]
    )
    return members_df.groupBy("family", "left", "right").applyInArrow(
        lambda members: _join_block_pair(members, axes, threshold),
        "node long, links long, parent long",
    )


def _join_block_pair(members: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    members = members.sort_by("node")
    nodes, blocks, row_counts = (
        members[name].to_numpy() for name in ("node", "block", "copies")
    )
    vectors = members["vector"].combine_chunks()
    block_join = BlockJoin(
        vectors, _project_vectors(vectors, axes), row_counts, threshold
    )
    block_join.join(np.count_nonzero(blocks == blocks[0]))
    return pa.table(
        {"node": nodes, "links": block_join.links, "parent": nodes[block_join.roots]}
    ).filter(block_join.links > 0)


def _resolve_components(
    vectors_df: DataFrame, links_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each linked vector's `digest`, `n_links` and the smallest key in its component as `first`."""
    roots_df = connected_components(
        links_df.filter(col("parent") < col("node")), scratch
    )
    link_counts_df = (
        links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots_df, "node", "left")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked_vectors_df = (
        vectors_df.select("node", "digest", "first", "copies")
        .join(link_counts_df, "node", "left")
        .filter(n_links > 0)
    )
    components_df = scratch.stage(
        linked_vectors_df.select(
            "digest",
            "first",
            n_links.alias("n_links"),
            coalesce("parent", "node").alias("root"),
        )
    )
    min_keys_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    return join_null_safe(components_df.drop("first"), min_keys_df, ["root"]).drop(
        "root"
    )
