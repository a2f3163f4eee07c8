import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from mashtun.llm.exact_dedup import (
    _iter_dedup_results,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from mashtun.llm.radix_trie import RadixTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_physical_plan,
    random_texts,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset

KEYS = st.lists(st.sampled_from([b"a", b"b", b"aaaa", b"\x00"]), max_size=5).map(
    b"".join
)
TEXTS = (
    random_texts(600, ["a", "b", "é", "A", " "], 4)
    + ["one third of all rows"] * 300
    + EDGE_CASE_TEXTS * 2
)


@given(st.lists(st.tuples(KEYS, st.integers(0, 9))), KEYS)
def test_trie_keeps_min_rank_per_key_and_spills_all_but_one_subtree(
    entries, retained_prefix
):
    trie, ranks_by_key = RadixTrie(), {}
    for key, rank in entries:
        trie.insert(key, rank, key)
        ranks_by_key.setdefault(key, []).append(rank)
    spilled = list(trie.spill(retained_prefix))
    retained = list(trie.spill())
    assert {entry.owner for entry in retained} == {
        key for key in ranks_by_key if key.startswith(retained_prefix)
    }
    actual = sorted(
        (entry.owner, entry.rank, entry.count) for entry in spilled + retained
    )
    assert actual == sorted(
        (key, min(ranks), len(ranks)) for key, ranks in ranks_by_key.items()
    )
    assert list(trie.spill()) == []


@pytest.mark.parametrize(
    ("keep", "options"),
    [
        ("smallest", {}),
        ("largest", {"trie_bytes": 1}),
        (
            "largest",
            {"trie_bytes": 20_000, "content_hash": lambda _: lit("all texts collide")},
        ),
    ],
)
def test_duplicate_groups_match_reference(spark, keep, options):
    ids_by_text = {}
    for doc_id, text in enumerate(TEXTS):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    groups_df = exact_duplicate_groups(
        with_clashing_columns(documents(spark, TEXTS)).repartition(3), keep, **options
    )
    for row, text in zip(collect_sorted(groups_df), TEXTS, strict=True):
        keep_id = {"smallest": min, "largest": max}[keep](ids_by_text[text or ""])
        assert (row["keep_id"], row["group_size"]) == (
            keep_id,
            len(ids_by_text[text or ""]),
        )
        assert row["kept"] == (row["doc_id"] == keep_id)


def test_keeps_one_full_row_per_distinct_text(spark):
    rows = [(7, "x", "de")] * 2 + [
        (7, "y", "en"),
        (None, "x", "fr"),
        (None, "z", "es"),
        (1, "", "a"),
        (2, None, "b"),
    ]
    rows += [(-(2**63), "least", "c"), (None, "least", "d")]
    deduplicated_df = drop_exact_duplicates(
        table(spark, "documents", rows).repartition(4), "largest"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [rows[0], rows[2], rows[4], rows[6], rows[7]]
    )


def test_deduplication_uses_one_shuffle_and_no_join(spark):
    plan = get_physical_plan(drop_exact_duplicates(documents(spark, ["a"])))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_merging_many_partial_results_for_one_text_stays_within_memory_budget():
    common_fields = {
        "length": 1,
        "hash": "h",
        "content": b"x",
        "size": 2,
        "role": "kept",
    }
    partial_results = (
        common_fields | {"id": i, "group": i, "rank": [-i]} for i in range(200_000)
    )
    tracemalloc.start()
    (kept_row,) = (
        row
        for row in _iter_dedup_results(
            partial_results, 1 << 20, labels=True, is_sorted=True
        )
        if row["role"] == "kept"
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (kept_row["id"], kept_row["size"]) == (
        199_999,
        400_000,
    ) and peak_bytes < 1 << 20
