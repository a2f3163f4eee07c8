import re

import numpy as np
import pytest

from mashtun.llm import decontamination
from mashtun.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_physical_plan,
    random_texts,
    table,
    with_clashing_columns,
)

PARTS = ["a ", "B-", "b\n", "é, ", "É ", "1 ", "🍺 ", "a", "_"]
TEXTS = EDGE_CASE_TEXTS[:-1] + random_texts(400, PARTS, 40)
ITEMS = [(i % 11, text) for i, text in enumerate(random_texts(14, PARTS, 14, seed=1))]
ITEMS += [(None, "1 1 1"), (12, None)]


def find_words(text: str | None) -> list[re.Match]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_findings(text: str | None, ngram_size: int) -> tuple:
    word_matches = find_words(text)
    words = [match[0] for match in word_matches]
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = [match[0] for match in find_words(item_text)]
        for ngram in (
            item_words[i : i + ngram_size]
            for i in range(max(len(item_words) - ngram_size + 1, 1))
            if item_words
        ):
            for start in (
                i for i in range(len(words)) if words[i : i + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                matched_item_ids.update([] if item_id is None else [str(item_id)])
    starts, ends = (
        sorted(i for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (first, last + 1, word_matches[first].start(), word_matches[last].end())
        for first, last in zip(starts, ends)
    ]
    return len(words), len(hit_positions), sorted(matched_item_ids), spans


@pytest.mark.parametrize(
    ("broadcast_bytes", "multiplier"),
    [
        (10**6, decontamination._MULTIPLIER),
        (600, decontamination._MULTIPLIER),
        (10**6, np.uint64(0)),
    ],
    ids=["one part", "several parts", "all hashes collide"],
)
def test_findings_match_brute_force_search(
    spark, monkeypatch, broadcast_bytes, multiplier
):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", multiplier)
    docs_df = with_clashing_columns(documents(spark, TEXTS))
    benchmark_df = table(spark, "benchmark", ITEMS)
    rows = collect_sorted(
        find_contamination(docs_df, benchmark_df, 4, broadcast_bytes=broadcast_bytes)
    )
    actual = [
        (
            r["n_words"],
            r["n_hit"],
            r["item_ids"],
            [tuple(span.values()) for span in r["spans"]],
        )
        for r in rows
    ]
    assert actual == [reference_findings(text, 4) for text in TEXTS]
    assert 0 < sum(row["n_hit"] for row in rows) < sum(row["n_words"] for row in rows)


def test_removes_contaminated_spans_or_documents(spark):
    texts = [
        "🍺 One, TWO three! Keep: one two three",
        "one two, then three",
        None,
        "one",
        "two three",
    ]
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, "benchmark", [(1, "one two three")])
    cleaned_texts = [
        row["text"]
        for row in collect_sorted(remove_contaminated_spans(docs_df, benchmark_df))
    ]
    assert cleaned_texts == [
        "🍺 ! Keep: ",
        "one two, then three",
        None,
        "one",
        "two three",
    ]
    uncontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert [row["doc_id"] for row in collect_sorted(uncontaminated_df)] == [1, 2, 3, 4]
    assert "Exchange" not in get_physical_plan(uncontaminated_df)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 5
