"""Exact deduplication using radix tries over the full text bytes to select one canonical row per distinct text.

Each task first deduplicates its own input to limit skew: even a text that makes up a third of the corpus is shuffled
once per trie rather than once per row. The remaining rows are then partitioned and sorted by length and content hash,
and a second trie selects among them. Hashes only route rows; texts are equal if they end at the same trie node.

A trie that exceeds its memory budget spills by subtree. Keys are prefixed with length and hash, so after the sort all
subtrees but the current one are complete and can be emitted as final. Spark's sort holds the remaining rows on disk.
Duplicates are evicted immediately, so a trie holds one row per text regardless of the number of duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    length,
    lit,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from mashtun.llm.columns import quoted_col
from mashtun.llm.radix_trie import RadixTrie
from mashtun.operators.joins import join_null_safe
from mashtun.sources.scratch import Scratch

Keep = Literal["smallest", "largest"]

TRIE_BYTES = 32 << 20
# Per-row trie overhead excluding the text, and the number of rows converted between Arrow and Python at a time.
_ROW_BYTES = 1000
_STEP_ROWS = 256


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest in lowercase hex. This is the default content hash."""
    return sha2(content, 256)


def exact_duplicate_groups(
    docs: DataFrame,
    keep: Keep = "smallest",
    key: str = "doc_id",
    text: str = "text",
    trie_bytes: int = TRIE_BYTES,
    content_hash: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's integer `key`, `keep_id`, `group_size`, `kept` and `content_hash`.

    Among rows with byte-identical text, the one with the smallest or largest key is kept. Null text is treated as
    empty, and null keys rank last. Rows with the same key and text are all counted, and exactly one of them is
    kept. Texts are always compared in full, even if larger than `trie_bytes`. Other columns are ignored, and
    empty input returns no rows.
    """
    # Within a trie, rows with the same text use the first row's id as a join key from duplicates to the canonical row.
    group_columns = dict.fromkeys(["local_group", "group"], col("id"))
    prepared_df = _prepare_dedup_rows(docs, keep, key, text, content_hash).withColumns(
        group_columns | {"size": lit(1).cast("long"), "role": lit("kept")}
    )
    labelled_df = _deduplicate_with_tries(prepared_df, trie_bytes, labels=True)
    staged_df = Scratch(docs.sparkSession, "copies").stage(
        labelled_df.drop("length", "rank", "content")
    )
    role = col("role")
    canonical_df = staged_df.where(role == "kept").withColumn("keep_id", col("id"))

    def resolve_duplicates(
        resolved_df: DataFrame, duplicate_role: str, group_col: str
    ) -> DataFrame:
        join_keys = ["hash", group_col]
        lookup_df = (
            resolved_df.where(col("size") > 1)
            .select(*join_keys, "keep_id", "size")
            .dropDuplicates(join_keys)
        )
        return join_null_safe(
            staged_df.where(role == duplicate_role).drop("size"), lookup_df, join_keys
        )

    local_canonical_df = canonical_df.unionByName(
        resolve_duplicates(canonical_df, "outranked", "group")
    )
    return local_canonical_df.unionByName(
        resolve_duplicates(local_canonical_df, "folded", "local_group")
    ).select(
        col("id").alias(key),
        "keep_id",
        col("size").alias("group_size"),
        (role == "kept").alias("kept"),
        col("hash").alias("content_hash"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    key: str = "doc_id",
    text: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return the rows that `exact_duplicate_groups` keeps, with all columns unchanged, using a single shuffle.

    Ties between rows with the same key and text are broken by a hash of their other columns.
    """
    payload_aliases = {
        name: f"column_{i}" for i, name in enumerate(docs.columns) if name != text
    }
    payload = struct(
        quoted_col(text).isNull().alias("no_text"),
        *(quoted_col(name).alias(alias) for name, alias in payload_aliases.items()),
    )
    prepared_df = _prepare_dedup_rows(docs, keep, key, text, sha256, payload)
    canonical_df = _deduplicate_with_tries(prepared_df, trie_bytes, labels=False)
    restored_text = when(~col("payload.no_text"), col("content").cast("string"))
    return canonical_df.select(
        *(
            (
                col("payload")[payload_aliases[name]]
                if name in payload_aliases
                else restored_text
            ).alias(name)
            for name in docs.columns
        )
    )


def _prepare_dedup_rows(
    docs: DataFrame,
    keep: Keep,
    key: str,
    text: str,
    content_hash: Callable[[Column], Column],
    payload: Column | None = None,
) -> DataFrame:
    """Select each text as bytes with its length, its hash and a rank that is lowest for the row to keep."""
    content = coalesce(quoted_col(text), lit("")).cast("binary")
    doc_id = quoted_col(key).cast("long")
    sort_key = {"smallest": doc_id, "largest": bitwise_not(doc_id)}[keep]
    tie_breaker = lit(0) if payload is None else xxhash64(to_json(payload))
    return docs.select(
        doc_id.alias("id"),
        array(
            doc_id.isNull().cast("long"), coalesce(sort_key, lit(0)), tie_breaker
        ).alias("rank"),
        length(content).alias("length"),
        content_hash(content).alias("hash"),
        content.alias("content"),
        *([] if payload is None else [payload.alias("payload")]),
    )


def _deduplicate_with_tries(df: DataFrame, trie_bytes: int, labels: bool) -> DataFrame:
    """Return the canonical row for each text or, if `labels` is set, all rows labelled and with null content."""
    schema = df.schema.toNullable()
    deduplicate = partial(
        _deduplicate_partition,
        schema=to_arrow_schema(schema),
        budget=trie_bytes,
        labels=labels,
    )
    local_dedup_df = df.mapInArrow(partial(deduplicate, is_sorted=False), schema)
    # Rows already marked as duplicates have no text left to compare, so salt them to balance the partitions.
    salt = when(col("content").isNull(), xxhash64("id", spark_partition_id()))
    partitioned_df = (
        local_dedup_df.withColumn("spread", salt)
        .repartition("length", "hash", "spread")
        .drop("spread")
    )
    sorted_df = partitioned_df.sortWithinPartitions("length", "hash")
    return sorted_df.mapInArrow(partial(deduplicate, is_sorted=True), schema)


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    budget: int,
    labels: bool,
    is_sorted: bool,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _STEP_ROWS)
        for batch in batches
        for start in range(0, len(batch), _STEP_ROWS)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for results in batched(
        _iter_dedup_results(rows, budget, labels, is_sorted), _STEP_ROWS
    ):
        yield pa.RecordBatch.from_pylist(list(results), schema)


def _iter_dedup_results(
    rows: Iterator[dict], budget: int, labels: bool, is_sorted: bool
) -> Iterator[dict]:
    trie, used_bytes = RadixTrie(), 0
    group_col, duplicate_role = (
        ("group", "outranked") if is_sorted else ("local_group", "folded")
    )
    output_overrides = {"content": None} if labels and is_sorted else {}
    for row in rows:
        if row["content"] is None:
            yield row
            continue
        key_prefix = row["length"].to_bytes(4) + row["hash"].encode()
        if used_bytes > budget:
            yield from (
                terminal.owner | output_overrides
                for terminal in trie.spill(keep=key_prefix if is_sorted else None)
            )
            used_bytes = 0
        canonical, duplicate = trie.insert(
            key_prefix + row["content"], row["rank"], row
        )
        if duplicate is None:
            used_bytes += row["length"] + _ROW_BYTES
        elif labels:
            row[group_col] = (duplicate if canonical is row else canonical)[group_col]
            canonical["size"] += duplicate["size"]
            yield duplicate | {"content": None, "role": duplicate_role}
    yield from (terminal.owner | output_overrides for terminal in trie.spill())
