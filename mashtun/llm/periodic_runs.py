"""Detection of periodic runs: consecutively repeated word sequences, typical of looping generators and broken scrapers.

Runs are found using a suffix automaton with link-cut access. A prefilter skips words that cannot be part of a run:
a run overlaps its own shifted copy by at least half its length, so each of its words belongs to an n-gram of that
size that occurs at least twice in the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, arrow_udf, struct, transform

from mashtun.llm.arrays import (
    rebatch_by_bytes,
    sizes_to_offsets,
    distinct,
    to_list_array,
    parent_indices,
)
from mashtun.llm.columns import sanitize_text, with_struct_fields
from mashtun.llm.suffix_automaton import PeriodicRun, runs_of

MIN_WORDS = 12

_RESULT_SCHEMA = (
    "runs array<struct<start:long,length:long,period:long>>, collapsed string"
)
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_periodic_runs(
    docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Add each text's periodic `runs` and its `collapsed` form, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a `start`, a `length` of at
    least `min_words` and at least two periods, and its smallest `period`. Runs are maximal, may overlap, and are
    sorted by start, then period. `collapsed` drops the words in each run after its first period and joins the
    remaining words with single spaces.

    Null, empty and blank texts have no runs and collapse to an empty string. Texts of any length are searched in
    full, using memory linear in the word count. Duplicate rows are processed independently, and empty input produces
    empty output. Other columns are preserved, but existing columns with the output names are overwritten.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")

    @arrow_udf(_RESULT_SCHEMA)
    def periodic_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches):
            yield _find_runs_in_batch(texts, min_words)

    return with_struct_fields(
        docs, periodic_runs_udf(sanitize_text(text)), "runs", "collapsed"
    )


def longest_run(runs: Column) -> Column:
    """Return the longest run, breaking ties by smallest start, then smallest period. Return null if there are no runs."""
    ranked = transform(
        runs, lambda run: struct((-run["length"]).alias("shortness"), run.alias("run"))
    )
    return array_min(ranked)["run"]


def _find_runs_in_batch(texts: pa.Array, min_words: int) -> pa.Array:
    words, offsets = _extract_words(texts)
    word_ids = distinct(words)[1]
    text_ids = parent_indices(offsets)
    keep_mask = np.ones(len(words), bool)
    found_runs = []
    for span_start, span_end in _find_candidate_spans(word_ids, text_ids, min_words):
        for start, length, period in runs_of(word_ids[span_start:span_end].tolist()):
            if length >= min_words:
                found_runs.append((span_start + start, length, period))
                keep_mask[span_start + start + period : span_start + start + length] = (
                    False
                )
    starts, lengths, periods = (
        np.array(sorted(found_runs, key=lambda run: run[::2]), np.int64)
        .reshape(-1, 3)
        .T
    )
    runs = pa.StructArray.from_arrays(
        [starts - offsets[text_ids[starts]], lengths, periods], PeriodicRun._fields
    )
    collapsed = pc.binary_join(
        to_list_array(words.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]),
        " ",
    )
    return pa.StructArray.from_arrays(
        [to_list_array(runs, np.searchsorted(starts, offsets)), collapsed],
        ["runs", "collapsed"],
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _find_candidate_spans(
    word_ids: np.ndarray, text_ids: np.ndarray, min_words: int
) -> list[list[int]]:
    """Return the start and end of each span of at least `min_words` words covered by n-grams repeated in its text.

    N-grams are compared by hash. Collisions only add candidate words and do not change the runs the automaton finds.
    """
    ngram_size = (min_words + 1) // 2
    num_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    hashes = text_ids[:num_ngrams].astype(np.uint64) * _HASH_MULTIPLIER
    for offset in range(ngram_size):
        hashes = (
            hashes + word_ids[offset : offset + num_ngrams].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeat_starts = order[np.concatenate([duplicates, duplicates + 1])]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(ngram_size):
        covered[repeat_starts + offset] = True
    continues_span = np.zeros(len(word_ids) + 1, bool)
    continues_span[1:-1] = covered[:-1] & covered[1:] & (text_ids[:-1] == text_ids[1:])
    starts = np.flatnonzero(covered & ~continues_span[:-1])
    ends = np.flatnonzero(covered & ~continues_span[1:]) + 1
    return np.column_stack([starts, ends])[ends - starts >= min_words].tolist()
