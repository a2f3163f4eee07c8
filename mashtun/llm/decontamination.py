"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are hashed into a broadcast index. Tasks look up every document window in
the index and verify each match word by word, so the documents are never shuffled. The benchmark is measured first.
If it is too large to broadcast, it is split into chunks that fit and the documents are scanned once per chunk.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from mashtun.llm.arrays import (
    BATCH_BYTES,
    Words,
    balanced_slices,
    sizes_to_offsets,
    byte_lengths,
    utf8_char_offsets,
    distinct,
    flat_bytes,
    to_list_array,
    parent_indices,
    concat_ranges,
    split_words,
    segment_sums,
    build_translation_table,
)
from mashtun.llm.columns import (
    quoted_col,
    replace_spans,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from mashtun.sources.scratch import Scratch

WINDOW_WORDS = 10
# Maximum bytes of benchmark text per broadcast. The hash index is about five times this size.
BROADCAST_BYTES = 32 << 20

# Words consist of ASCII letters, digits and any non-ASCII characters.
_ALPHABET = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEM_OVERHEAD_BYTES = 64
_FINDINGS_SCHEMA = (
    "struct<n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word long, end_word long, start int, end int>>>"
)


class _WindowSet(NamedTuple):
    """Distinct windows of one length, sorted by hash, with their start offsets and the items that contain them."""

    hashes: np.ndarray
    starts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Benchmark words encoded as indices into `vocabulary`, plus the `_WindowSet` fields for each window length."""

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    windows: dict[int, tuple]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to every row, given a benchmark with `item_id` and `text`.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of a benchmark item, or the whole item if it is shorter. A document word is a
    hit if it falls inside a matching window. `item_ids` lists the matched items as sorted strings, and `spans`
    gives the runs of hits, both by word index and as `start` and exclusive `end` offsets in code points.

    Null texts have no words. Benchmark rows with the same id count as one item; rows with a null id are matched
    but omitted from `item_ids`. Duplicate documents each get a result, an empty benchmark matches nothing, and empty
    input returns no rows. Other columns are preserved unless they share a name with an output column.
    """
    scanned_df, findings_col = _scan_documents(
        docs, benchmark, window_words, text, broadcast_bytes
    )
    return with_struct_fields(
        scanned_df, col(findings_col), "n_words", "n_hit", "item_ids", "spans"
    ).drop(findings_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, unchanged."""
    scanned_df, findings_col = _scan_documents(
        docs, benchmark, window_words, text, broadcast_bytes
    )
    return scanned_df.filter(col(findings_col)["n_hit"] == 0).drop(findings_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows with the spans from `find_contamination` removed from their text. Null texts stay null."""
    scanned_df, findings_col = _scan_documents(
        docs, benchmark, window_words, text, broadcast_bytes
    )
    cleaned_text = replace_spans(
        sanitize_text(text), col(findings_col)["spans"], lambda _: lit("")
    )
    return scanned_df.withColumn(
        text, when(quoted_col(text).isNotNull(), cleaned_text)
    ).drop(findings_col)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    text: str,
    broadcast_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with a findings struct column added, and the name of that column."""
    findings_col = unique_column_name(docs, "findings")
    docs = docs.withColumn(findings_col, lit(None).cast(_FINDINGS_SCHEMA))
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        sanitize_text("text").alias("text"),
    )
    scratch = Scratch(docs.sparkSession, "contamination")
    for chunk_idx, chunk_df in enumerate(
        _split_benchmark(items_df.distinct(), broadcast_bytes)
    ):
        if chunk_idx > 0:
            # Delete each staged copy of the corpus once the next one has been written from it.
            with scratch:
                scratch = Scratch(docs.sparkSession, "contamination")
                docs = scratch.stage(docs)
        index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_index(chunk_df.toArrow(), window_words))
        )
        docs = docs.withColumn(
            findings_col,
            _findings_column(index, sanitize_text(text), col(findings_col)),
        )
    return docs, findings_col


def _split_benchmark(items_df: DataFrame, limit: int) -> list[DataFrame]:
    """Hash-partition the items into chunks of at most `limit` bytes. Only a single-item chunk can be larger."""
    item_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
    num_chunks = -(-(items_df.agg(F.sum(item_bytes)).first()[0] or 0) // limit)
    while num_chunks > 1:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(num_chunks))
        size_check_df = items_df.groupBy(chunk_id.alias("part")).agg(
            ((F.sum(item_bytes) <= limit) | (count("*") == 1)).alias("fits")
        )
        chunks = size_check_df.orderBy("part").collect()
        if all(row.fits for row in chunks):
            return [items_df.filter(chunk_id == row.part) for row in chunks]
        num_chunks *= 2
    return [items_df]


def _build_index(items: pa.Table, window_words: int) -> _BenchmarkIndex:
    words = split_words(items["text"].combine_chunks(), _ALPHABET)
    vocabulary, word_ids = distinct(words.values)
    item_indices = parent_indices(words.bounds)
    lengths = np.minimum(np.diff(words.bounds), window_words)[item_indices]
    is_window_start = (
        np.arange(len(word_ids)) + lengths <= words.bounds[1:][item_indices]
    )
    windows = {
        length: tuple(
            _build_window_set(
                word_ids,
                np.flatnonzero(is_window_start & (lengths == length)),
                length,
                item_indices,
            )
        )
        for length in np.unique(lengths).tolist()
    }
    return _BenchmarkIndex(
        vocabulary, word_ids, items["item_id"].combine_chunks(), windows
    )


def _build_window_set(
    word_ids: np.ndarray, starts: np.ndarray, length: int, item_indices: np.ndarray
) -> _WindowSet:
    hashes = _hash_windows(word_ids, starts, length)
    order = np.argsort(hashes, kind="stable")
    hashes, starts = hashes[order], starts[order]
    first_indices = np.flatnonzero(
        np.append(
            True, ~_windows_equal(word_ids, starts[1:], word_ids, starts[:-1], length)
        )
    )
    bounds = np.append(first_indices, len(starts))
    return _WindowSet(
        hashes[first_indices],
        *(
            field.astype(np.int32)
            for field in (starts[first_indices], bounds, item_indices[starts])
        ),
    )


def _hash_windows(word_ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + word_ids[starts + offset].astype(np.uint64)) * _MULTIPLIER
    return hashes


def _windows_equal(
    word_ids: np.ndarray,
    starts: np.ndarray,
    other_word_ids: np.ndarray,
    other_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(starts), bool)
    for offset in range(length):
        is_equal &= word_ids[starts + offset] == other_word_ids[other_starts + offset]
    return is_equal


def _findings_column(index: Broadcast, text: Column, earlier: Column) -> Column:
    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier_findings in batches:
            for row_slice in balanced_slices(byte_lengths(texts), BATCH_BYTES):
                yield _scan_batch(
                    _BenchmarkIndex(*index.value),
                    texts[row_slice],
                    earlier_findings[row_slice],
                )

    return scan(text, earlier)


def _scan_batch(index: _BenchmarkIndex, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    """Return the findings for a batch, merged with those from earlier benchmark chunks."""
    words = split_words(texts, _ALPHABET)
    doc_indices = parent_indices(words.bounds)
    coverage_deltas = np.zeros(len(doc_indices) + 1, np.int32)
    starts, ends = _previous_span_bounds(earlier, words)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, ends, -1)
    item_ids = [
        set(ids or ()) for ids in pc.struct_field(earlier, "item_ids").to_pylist()
    ]
    for length, windows, starts, entries in _find_window_matches(
        index, words, doc_indices
    ):
        np.add.at(coverage_deltas, starts, 1)
        np.add.at(coverage_deltas, starts + length, -1)
        rows, entries = np.divmod(
            np.unique(doc_indices[starts] * len(windows.hashes) + entries),
            len(windows.hashes),
        )
        item_offsets = windows.item_bounds[entries]
        item_counts = windows.item_bounds[entries + 1] - windows.item_bounds[entries]
        for match_slice in balanced_slices(item_counts, BATCH_BYTES // 8):
            items = windows.items[
                concat_ranges(item_offsets[match_slice], item_counts[match_slice])
            ]
            pairs = np.unique(
                np.repeat(rows[match_slice], item_counts[match_slice])
                * len(index.item_ids)
                + items
            )
            hit_rows, hit_items = np.divmod(pairs, len(index.item_ids))
            for row, item_id in zip(
                hit_rows.tolist(), index.item_ids.take(hit_items).to_pylist()
            ):
                item_ids[row].add(item_id)
    is_hit = np.cumsum(coverage_deltas[:-1]) > 0
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(words.bounds)),
            pa.array(segment_sums(is_hit.astype(np.int64), words.bounds)),
            pa.array([sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())),
            _build_spans(texts, words, doc_indices, is_hit),
        ],
        ["n_words", "n_hit", "item_ids", "spans"],
    )


def _previous_span_bounds(
    earlier: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    spans = pc.struct_field(earlier, "spans")
    doc_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    return (
        doc_offsets + flat_spans.field("first_word").to_numpy(),
        doc_offsets + flat_spans.field("end_word").to_numpy(),
    )


def _find_window_matches(
    index: _BenchmarkIndex, words: Words, doc_indices: np.ndarray
) -> Iterator[tuple[int, _WindowSet, np.ndarray, np.ndarray]]:
    """Yield verified matches as (window length, window set, start word positions, entry indices in the set)."""
    word_ids = pc.index_in(words.values, index.vocabulary).fill_null(-1).to_numpy()
    positions = np.arange(len(word_ids))
    # A window must end before the next out-of-vocabulary word and cannot cross a document boundary.
    stops = np.where(word_ids < 0, positions, words.bounds[1:][doc_indices])
    max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions
    for length, fields in index.windows.items():
        windows = _WindowSet(*fields)
        starts = np.flatnonzero(max_lengths >= length)
        hashes = _hash_windows(word_ids, starts, length)
        entries = np.searchsorted(windows.hashes, hashes)
        while (
            hash_matches := (entries < len(windows.hashes))
            & (windows.hashes.take(entries, mode="clip") == hashes)
        ).any():
            starts = starts[hash_matches]
            hashes = hashes[hash_matches]
            entries = entries[hash_matches]
            is_verified = _windows_equal(
                word_ids, starts, index.words, windows.starts[entries], length
            )
            yield length, windows, starts[is_verified], entries[is_verified]
            entries = entries + 1


def _build_spans(
    texts: pa.Array, words: Words, doc_indices: np.ndarray, is_hit: np.ndarray
) -> pa.Array:
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[:-1] & is_hit[1:]
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(is_hit & ~continues_span[:-1])
    last_words = np.flatnonzero(is_hit & ~continues_span[1:])
    data, text_bounds = flat_bytes(texts)
    char_offsets = utf8_char_offsets(data)
    span_rows = doc_indices[first_words]
    doc_word_offsets = words.bounds[span_rows]
    doc_char_offsets = char_offsets[text_bounds[span_rows]]
    fields = {
        "first_word": first_words - doc_word_offsets,
        "end_word": last_words + 1 - doc_word_offsets,
        "start": (char_offsets[words.starts[first_words]] - doc_char_offsets).astype(
            np.int32
        ),
        "end": (char_offsets[words.ends[last_words]] - doc_char_offsets).astype(
            np.int32
        ),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        spans, sizes_to_offsets(np.bincount(span_rows, minlength=len(texts)))
    )
