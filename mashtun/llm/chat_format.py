"""Conversations as training text with a loss mask, and back again, with built-in functions only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from mashtun.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from mashtun.llm.columns import extract_spans, quoted_col


@dataclass(frozen=True)
class Template:
    """A turn is `start`, its role, `separator`, its text and `end`.

    Within roles and texts, a backslash is put after the first character of these three and of the `reserved`
    strings, and every backslash is doubled. No text can then open or close a turn, and nothing is lost.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = (self.start, self.separator, self.end)
        if len(set(markers)) < 3 or any(
            other[0] in marker[1:] for marker in markers for other in markers
        ):
            raise ValueError(
                "the three markers must differ, and none may contain the first character of one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        openings = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Add to canonical turns their `segment` of formatted text and, for trained roles, the `loss_span` within it.

    No row is shuffled, so this is the form for conversations that are too long to be one row.
    """
    opening, segment = _opening_and_segment(template)
    span = struct(
        length(opening).alias("start"),
        (length("segment") - len(template.end)).alias("end"),
    )
    is_trained = col("role").isin(*template.trained_roles)
    return turns.withColumn("segment", segment).withColumn(
        "loss_span", when(is_trained, span)
    )


def format_conversations(
    records: DataFrame,
    template: Template = Template(),
    layouts: Sequence[Layout] = LAYOUTS,
    key: str = "conv_id",
    record: str = "record",
) -> DataFrame:
    """One row per `key`: the `formatted` text, its `loss_spans` in code points, and `n_unmapped` records or parts.

    Records are read by `canonical_turns`. Turns follow the order of their records, null last, then their position,
    role and text. The spans cover the texts of the trained roles, without markers. Null roles and texts are empty,
    repeated records repeat their turns, and null keys form one conversation. Other columns are ignored, and an
    empty table gives no rows. As a conversation becomes one row, it has to fit in one; else see `format_turns`.
    """
    in_order = Window.partitionBy(quoted_col(key)).orderBy(
        col("order").asc_nulls_last(), "position", "role", "text"
    )
    _, segment = _opening_and_segment(template)
    before = F.sum(length(segment)).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = normalize_turns(records, layouts, key, record).withColumn(
        "offset", coalesce(before, lit(0))
    )
    span = struct(
        *(
            (col("offset") + col("loss_span")[edge]).alias(edge)
            for edge in ("start", "end")
        )
    )
    segments = collect_list(
        when(col("segment").isNotNull(), struct("offset", "segment"))
    )
    spans = collect_list(when(col("loss_span").isNotNull(), span))
    conversations = format_turns(placed, template).groupBy(quoted_col(key))
    return conversations.agg(
        array_join(sort_array(segments)["segment"], "").alias("formatted"),
        sort_array(spans).alias("loss_spans"),
        count_if(col("position").isNull()).alias("n_unmapped"),
    )


def parse_turns(formatted: Column, template: Template = Template()) -> Column:
    """The `role` and `text` of each turn in a formatted conversation, as they were before formatting."""

    def read(turn: Column) -> Column:
        content = substring_index(turn, template.end, 1)
        role, text = (
            template.unescape(substring_index(content, template.separator, side))
            for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        F.filter(split(formatted, re.escape(template.start)), lambda turn: turn != ""),
        read,
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: Template = Template()
) -> Column:
    """All text under the loss mask, unescaped and with nothing in between."""
    return array_join(
        transform(
            extract_spans(formatted, loss_spans), lambda part: template.unescape(part)
        ),
        "",
    )


def conversation_digests(
    conversations: DataFrame, template: Template = Template(), key: str = "conv_id"
) -> DataFrame:
    """Counts and SHA-256 digests of what can be read back from formatted conversations, to hold against a source."""
    read_back = conversations.select(
        quoted_col(key),
        parse_turns(col("formatted"), template).alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans"), template).alias(
            "loss_text"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return read_back.select(
        quoted_col(key),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _opening_and_segment(template: Template) -> tuple[Column, Column]:
    opening = concat(
        lit(template.start), template.escape(col("role")), lit(template.separator)
    )
    return opening, concat(opening, template.escape(col("text")), lit(template.end))
