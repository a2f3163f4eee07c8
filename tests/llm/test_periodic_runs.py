"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mashtun.llm.periodic_runs import find_periodic_runs
from mashtun.llm.queries import periodic_run_report
from mashtun.llm.suffix_automaton import find_repeated_suffixes, runs_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_physical_plan,
    random_prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset


def reference_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Find runs by trying every period, reporting each span once with its smallest period."""
    word_ids, period_by_span = {}, {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, len(words) // 2 + 1):
        match_mask = (symbols[period:] == symbols[:-period]).tobytes()
        min_match = b"\x01" * max(min_words - period, period)
        end = 0
        while (start := match_mask.find(min_match, end)) >= 0:
            end = (match_mask + b"\x00").index(0, start)
            period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_report(doc_id: int | None, words: list[bytes]) -> tuple:
    runs = reference_runs(words, 12)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    collapsed_text = b" ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed_text).hexdigest(),
    )


def random_repetitive_text(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randrange(6)):
        pattern = (
            words[-rng.randint(1, 30) :]
            if rng.random() < 0.3
            else random_prose(rng, rng.randint(1, 9), "a é").split()
        )
        words += (pattern * 7)[: rng.randrange(5 * len(pattern) + 9)]
    return "".join(
        word + rng.choice([" ", " ", "\n", "\t\x0b", "\x0c\r "]) for word in words
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_automaton_matches_reference_on_all_short_binary_sequences():
    for symbols in (
        list(bits) for length in range(12) for bits in product((0, 1), repeat=length)
    ):
        assert sorted(runs_of(symbols)) == sorted(reference_runs(symbols, 2))


def test_automaton_matches_reference_on_fibonacci_word():
    assert sorted(runs_of(fibonacci_word(700))) == sorted(
        reference_runs(fibonacci_word(700), 2)
    )


@given(st.lists(st.integers(0, 3), max_size=40))
def test_repeated_suffixes_report_end_of_previous_occurrence(symbols):
    expected = {}
    for position, length in product(range(len(symbols)), range(1, len(symbols))):
        suffix = symbols[position + 1 - length : position + 1]
        ends = [
            end
            for end in range(length - 1, position)
            if symbols[end + 1 - length : end + 1] == suffix
        ]
        if ends:
            expected[position, ends[-1]] = length
    assert sorted(find_repeated_suffixes(symbols)) == sorted(
        (*positions, length) for positions, length in expected.items()
    )


def test_report_matches_reference_in_every_column(spark):
    rng = random.Random(3)
    texts = [
        *(random_repetitive_text(rng) for _ in range(400)),
        *EDGE_CASE_TEXTS[:-1],
        "a\x00b " * 12,
        "x\xa0" * 30,
        "a " * 11,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (1, texts[2]), (None, "ha " * 12)]
    report_df = periodic_run_report(
        with_clashing_columns(table(spark, "documents", rows))
    )
    assert to_multiset(report_df) == to_multiset(
        reference_report(doc_id, (text or "").encode().split()) for doc_id, text in rows
    )
    assert report_df.filter("n_runs > 1").count() > 50
    assert {dtype for name, dtype in report_df.dtypes if "sha256" not in name} == {
        "bigint"
    }


@pytest.mark.parametrize("min_words", [2, 3, 7])
def test_finds_all_runs_with_custom_min_words(spark, min_words):
    rng = random.Random(min_words)
    texts = [random_repetitive_text(rng) for _ in range(100)]
    rows = collect_sorted(
        find_periodic_runs(documents(spark, texts), min_words=min_words)
    )
    assert [[tuple(run.values()) for run in row["runs"]] for row in rows] == [
        reference_runs(text.split(), min_words) for text in texts
    ]


def test_long_text_is_scanned_without_truncation(spark):
    prefix = random_prose(random.Random(1), 50_000)
    pattern = " ".join(f"w{i}" for i in range(40_000))
    (row,) = collect_sorted(
        find_periodic_runs(
            documents(
                spark, [f"{prefix} {pattern} {pattern} {pattern}" + " no" * 100_000]
            )
        )
    )
    assert [tuple(run.values()) for run in row["runs"]] == [
        (50_000, 120_000, 40_000),
        (170_000, 100_000, 1),
    ]
    assert row["collapsed"] == f"{prefix} {pattern} no"


def test_preserves_input_columns_and_does_not_shuffle(spark):
    docs_df = with_clashing_columns(documents(spark, [])).selectExpr("*", "1 AS runs")
    result_df = find_periodic_runs(docs_df)
    assert (
        result_df.columns == [*docs_df.columns, "collapsed"]
        and result_df.collect() == []
    )
    plan = get_physical_plan(periodic_run_report(documents(spark, ["a"])))
    assert "Exchange" not in plan and plan.count("periodic_runs(") == 1
