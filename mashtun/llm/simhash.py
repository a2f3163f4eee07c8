"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016).

Each distinct fingerprint is assigned to one bucket per mask in a covering family. Any two fingerprints within the
Hamming radius match under at least one mask, so there are no false negatives. Oversized buckets are subdivided
with a covering family over the bits outside their mask, which preserves that guarantee.
Each bucket emits a spanning forest instead of all matching pairs, and the forests are merged with joins.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    from_json,
    lit,
    struct,
    when,
    xxhash64,
)

from mashtun.llm.arrays import balanced_slices, sizes_to_offsets, union_components
from mashtun.llm.columns import quoted_col, unique_column_name
from mashtun.operators.components import connected_components
from mashtun.operators.joins import join_null_safe
from mashtun.sources.scratch import Scratch

BITS = 64
SEED = 42
BUCKET_SIZE = 1024
# A covering family has 2 ** (radius + 1) - 1 masks, which makes larger radii impractical.
MAX_RADIUS = 7

_SHINGLES_PER_BATCH = 1 << 16
_MEMBERS_PER_BATCH = 1 << 18


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A shingle is `shingle_words` words joined by
    spaces, counted once per occurrence. Shorter texts form a single shingle; null or blank texts return 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _fingerprint(content.as_py(), shingle_words) for content in texts
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    return simhash(coalesce(text, lit("")).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id`, the smallest key in its connected component.

    Rows are connected if their fingerprints differ in at most `radius` bits. Null and empty texts have fingerprint
    0 and are matched like any other. Duplicate rows each produce a result, and a shared key does not connect rows.
    A component with only null keys has a null id. Texts are never truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    fingerprints = scratch.stage(
        docs.select(
            quoted_col(key).alias("id"),
            fingerprint(quoted_col(text), shingle_words).alias("print"),
        )
    )
    groups = _resolve_components(
        fingerprints.groupBy("print").agg(F.min("id").alias("first")),
        radius,
        bucket_size,
        scratch,
    )
    return join_null_safe(fingerprints, groups, ["print"]).select(
        col("id").alias(key),
        col("print").alias("fingerprint"),
        col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key (nulls last) from each `near_duplicate_groups` group, unchanged.

    Ties on the key are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    row_key_col = unique_column_name(docs, "row")
    row_key = struct(
        quoted_col(key).isNull().alias("no_id"),
        quoted_col(key).alias("id"),
        xxhash64(quoted_col(text)).alias("hash"),
    )
    with Scratch(docs.sparkSession, "prints") as temp_dir:
        fingerprinted = docs.select(
            row_key.alias("row"),
            fingerprint(quoted_col(text), shingle_words).alias("print"),
        )
        fingerprints = temp_dir.stage(fingerprinted.groupBy("row", "print").count())
        groups = _resolve_components(
            fingerprints.groupBy("print").agg(F.min("row").alias("first")),
            radius,
            BUCKET_SIZE,
            temp_dir,
        )
        flagged = join_null_safe(fingerprints, groups, ["print"]).withColumn(
            "stays", col("row") == col("first")
        )
        # Stage only the keys of dropped or repeated rows. If they are few, Spark can avoid shuffling the texts.
        duplicate_keys, metrics = scratch.stage_and_measure(
            flagged.filter(~col("stays") | (col("count") > 1)).select(
                col("row").alias(row_key_col), "stays"
            ),
            count_if("stays").alias("repeated"),
        )
    keyed = docs.withColumn(
        row_key_col, row_key.cast(duplicate_keys.schema[row_key_col].dataType)
    )
    deduped = keyed.join(duplicate_keys, row_key_col, "left_anti")
    if metrics["repeated"]:
        deduped = deduped.union(
            keyed.join(
                duplicate_keys.filter("stays"), row_key_col, "left_semi"
            ).dropDuplicates([row_key_col])
        )
    return deduped.drop(row_key_col)


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return supersets of `base_mask` such that any `radius` remaining bits are all excluded from at least one.

    Each free bit is assigned a binary vector of length `radius + 1`. Each nonzero vector defines a mask of the bits
    whose dot product with it is odd. Coverage holds because any `radius` vectors share a nonzero orthogonal vector.
    """
    basis = [1 << dim for dim in range(radius + 1)]
    vectors = basis + [
        vector for vector in range(1, 2 << radius) if vector not in basis
    ]
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    bit_vectors = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        base_mask
        | sum(
            1 << bit for bit in free_bits if (bit_vectors[bit] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`node` to a smaller `parent`) spanning the graph of distinct `print`s within Hamming `radius`."""
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2 << radius:
        raise ValueError(
            f"the radius must be 0 to {MAX_RADIUS}, and the bucket size at least 2 ** (radius + 1)"
        )
    bucket_cols, forests = ["mask", "shared_bits"], []
    pending = fingerprints.select("print", lit(0).cast("long").alias("agreed"))
    masks = [0]
    while masks:
        members = _assign_buckets(pending, masks, radius)
        sizes = members.groupBy(*bucket_cols).count().filter(col("count") > 1)
        is_oversized = col("count") > bucket_size
        sizes, metrics = scratch.stage_and_measure(
            sizes, collect_set(when(is_oversized, col("mask"))).alias("masks")
        )
        candidates = join_null_safe(members, sizes.filter(~is_oversized), bucket_cols)
        buckets = (
            candidates.groupBy(*bucket_cols)
            .agg(collect_list("print").alias("prints"))
            .select("prints")
        )
        forests.append(
            buckets.mapInArrow(
                partial(_iter_spanning_forests, radius=radius), "node long, parent long"
            )
        )
        masks = metrics["masks"]
        if masks:
            oversized = join_null_safe(members, sizes.filter(is_oversized), bucket_cols)
            pending = scratch.stage(
                oversized.select("print", col("mask").alias("agreed"))
            )
    return reduce(DataFrame.union, forests)


def _assign_buckets(
    fingerprints: DataFrame, base_masks: list[int], radius: int
) -> DataFrame:
    """Explode each fingerprint into one row per mask that refines its `agreed` mask."""
    # The number of masks is bounded by the radius and fingerprint width, regardless of data volume.
    families = {
        base: list(map(_to_signed, covering_masks(base % (1 << BITS), radius)))
        for base in base_masks
    }
    family = from_json(lit(json.dumps(families)), "map<string,array<long>>")[
        col("agreed").cast("string")
    ]
    members = fingerprints.select("print", explode(family).alias("mask"))
    masks = [mask for refined_masks in families.values() for mask in refined_masks]
    if len(set(masks)) < len(masks):
        members = members.distinct()
    return members.withColumn("shared_bits", col("print").bitwiseAND(col("mask")))


def _resolve_components(
    min_keys: DataFrame, radius: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Map each distinct `print` to the minimum `first` in its connected component, staging the result in `scratch`."""
    with Scratch(min_keys.sparkSession, "buckets") as temp_dir:
        min_keys = temp_dir.stage(min_keys)
        roots = connected_components(
            link_fingerprints(min_keys, radius, bucket_size, temp_dir), temp_dir
        )
        joined = min_keys.join(
            roots.withColumnRenamed("node", "print"), "print", "left"
        )
        with_roots = joined.select(
            "print", "first", coalesce("parent", "print").alias("root")
        )
        component_keys = with_roots.groupBy("root").agg(F.min("first").alias("first"))
        return scratch.stage(
            join_null_safe(with_roots.drop("first"), component_keys, ["root"]).drop(
                "root"
            )
        )


def _fingerprint(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0]


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch.column(0)
        for bucket_slice in balanced_slices(
            pc.list_value_length(buckets).to_numpy(), _MEMBERS_PER_BATCH
        ):
            yield _near_duplicate_edges(buckets[bucket_slice], radius)


def _near_duplicate_edges(buckets: pa.Array, radius: int) -> pa.RecordBatch:
    """Build spanning forest edges by comparing bucket members at lags 1, 2, ..., vectorized across buckets."""
    members = buckets.flatten().to_numpy()
    sizes = pc.list_value_length(buckets).to_numpy()
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(members))
    bucket_end = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    for lag in count(1):
        left = left[left + lag < bucket_end[left]]
        if len(left) == 0:
            break
        matches = left[np.bitwise_count(bits[left] ^ bits[left + lag]) <= radius]
        roots = union_components(roots, node_ids[matches], node_ids[matches + lag])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"node": fingerprints[has_parent], "parent": fingerprints[roots[has_parent]]}
    )


def _to_signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask
