"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import hashlib
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import coalesce, col, lit

from mashtun.llm.pii import BootstrapSettings, find_pii, redact
from mashtun.llm.pii_rules import KINDS, rule_spans
from mashtun.llm.queries import personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_physical_plan,
    random_texts,
    read_rows,
    with_clashing_columns,
)


def _digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(_digits(text)[::-1])
    )
    return 12 <= len(_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    (r"[0-9]([\x20-]?[0-9])+", _is_card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(_digits(text)) <= 15),
]


def plain_spans(text: str | None) -> list[tuple]:
    matches = (
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [
        (KINDS[rule_index], start, end) for start, rule_index, end in sorted(matches)
    ]


def found_values(rows: list[dict]) -> dict[str, str]:
    return {
        row["text"][span["start"] : span["end"]]: span["kind"]
        for row in rows
        for span in row["spans"]
    }


def test_rule_spans_match_reference_regexes(spark):
    fragments = [*"0129.. -+@a_(🍺", "255", "256", "007.", "1.2.", "a@b.c", "+1 (555) "]
    fragments += ["4111 1111 ", "1111-1111", "0000"]
    texts = EDGE_CASE_TEXTS + random_texts(4000, fragments, 14)
    rows = collect_sorted(
        documents(spark, texts).withColumn(
            "spans", rule_spans(coalesce("text", lit("")))
        )
    )
    assert [[tuple(span.values()) for span in row["spans"]] for row in rows] == list(
        map(plain_spans, texts)
    )
    assert {span["kind"] for row in rows for span in row["spans"]} == set(KINDS)


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "+1" + " 2" * 100_000,
    ]
    texts.append("1.2.3.4, " * 20_000)
    rows = collect_sorted(find_pii(documents(spark, texts)))
    assert [len(row["spans"]) for row in rows] == [0, 0, 1, 0, 20_000]


def test_bootstrapping_iteratively_learns_new_identifiers_and_contexts(spark):
    local_numbers = [f"555-01{number:02}" for number in range(40)]
    texts = [
        f"Please ring us on +1 555 010 {4400 + number} today." for number in range(200)
    ]
    texts += [f"Or ring us on {number}, thanks." for number in local_numbers]
    texts += [f"Fax: {number}" for number in [*local_numbers, "555-7777"]] + [
        "As said, 555-7777 is ours."
    ]
    texts += [f"The order {90_000_000 + number} has left." for number in range(50)] + [
        "The order a@b.example is odd."
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    single_pass, multi_pass = (
        found_values(
            collect_sorted(
                find_pii(
                    docs_df,
                    ["doc_id", "text"],
                    settings=BootstrapSettings(iterations=iterations),
                )
            )
        )
        for iterations in (1, 3)
    )
    assert (
        all(single_pass[number] == "phone" for number in local_numbers)
        and "555-7777" not in single_pass
    )
    assert multi_pass == single_pass | {"555-7777": "phone"}
    assert not any(value.startswith("9") for value in multi_pass)


def test_custom_seeds_add_a_pii_kind_and_spans_are_redacted(spark):
    texts = [f"🍺 Staff number E{10_000 + number}." for number in range(30)]
    texts += [None, "+4111111111111111 or +1.2.3.4 56789!"]
    seed_rows = [(f"E{10_000 + number}", "staff") for number in range(25)]
    seeds_df = spark.createDataFrame(seed_rows, "value string, kind string")
    pii_df = find_pii(documents(spark, texts), ["doc_id", "text"], seeds=seeds_df)
    redacted = [
        row["text"]
        for row in collect_sorted(
            pii_df.withColumn("text", redact(col("text"), col("spans")))
        )
    ]
    assert redacted == ["🍺 Staff number <STAFF>."] * 30 + [None, "+<CARD> or <PHONE>!"]


def test_sample_query_returns_rule_spans_without_false_positives(spark, sample_dir):
    result_df = personal_data(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    format_spans = lambda text: ",".join(
        ":".join(map(str, span)) for span in plain_spans(text)
    )
    expected = {
        row["doc_id"]: format_spans(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    rows = result_df.collect()
    assert {row.doc_id: row.spans for row in rows} == expected
    for row in rows:
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            expected[row.doc_id].count(kind) for kind in KINDS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(expected[row.doc_id].encode()).hexdigest()
        )


def test_pii_does_not_leak_into_shared_scratch_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "mashtun.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    assert find_pii(documents(spark, ["Write to kim@b.example today."])).first().spans
    assert not any(
        "kim@" in str(pq.read_table(path).to_pylist())
        for path in tmp_path.rglob("*.parquet")
    )
