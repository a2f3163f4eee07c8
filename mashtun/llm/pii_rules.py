"""Regex rules for fixed-format PII: email addresses, IPv4 addresses, card numbers and phone numbers.

The patterns avoid backtracking and are tried only at valid start positions, so they run in linear time and
constant stack space on texts of any length.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    exists,
    forall,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from mashtun.functions.evaluation import evaluate_once, cumulative_scan

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"


class Rule(NamedTuple):
    """Assigns `kind` to matches of `pattern` that pass `is_valid`. Texts are prefiltered with the `hint` regex."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


RULES = (
    Rule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    Rule(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    Rule("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
KINDS = tuple(rule.kind for rule in RULES)


def find_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost non-overlapping matches, each with `value`, `start`, `end`, `before` and `after`.

    Offsets are zero-based code points, and `end` is exclusive. `before` and `after` hold the surrounding text up to
    the adjacent matches.
    """

    def add_offsets(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            cumulative_scan(segment_lengths, add),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    return evaluate_once(
        struct(values.alias("values"), split(text, pattern).alias("gaps")), add_offsets
    )


def rule_spans(text: Column) -> Column:
    """Return the `kind`, `start` and `end` of every valid rule match. Spans of different kinds may overlap."""

    def find_spans(rule: Rule) -> Column:
        valid_matches = F.filter(
            find_matches(text, rule.pattern),
            lambda match: rule.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: struct(lit(rule.kind), match["start"], match["end"]),
        )
        return when(text.rlike(rule.hint), spans.cast(SPANS_SCHEMA)).otherwise(array())

    return sort_spans(concat(*map(find_spans, RULES)))


def rule_kind(value: Column) -> Column:
    """Return the kind of the first rule with a valid match in a short string, or null if there is none."""

    def has_valid_match(rule: Rule) -> Column:
        return exists(regexp_extract_all(value, lit(rule.pattern), 0), rule.is_valid)

    return coalesce(*(when(has_valid_match(rule), rule.kind) for rule in RULES))


def sort_spans(spans: Column) -> Column:
    """Sort spans by start, then by kind in rule order, with any other kinds last."""

    def with_sort_key(span: Column) -> Column:
        rank = nullif(array_position(lit(list(KINDS)), span["kind"]), lit(0))
        return struct(
            span["start"].alias("start"),
            coalesce(rank, lit(len(KINDS) + 1)),
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_key))["span"]
