"""Canonical turns from chat records of many layouts, with built-in functions only.

The nested field paths of each record are hashed. The hash selects a `Layout`, which declares where the roles and
texts are, so a new source needs a new declaration and no new code.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    nullif,
    posexplode_outer,
    schema_of_variant,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, VariantType

from mashtun.functions.evaluation import evaluate_once
from mashtun.llm.columns import quoted_col

_TURNS_SCHEMA = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed role. Its text is the filled ones of these fields, parted by an empty line."""

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def read(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n", *(nullif(_get_text(record, path), lit("")) for path in self.fields)
        )
        turns = array(struct(lit(self.role).alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """One turn for each element of the list at `within`, or for the record itself, with the role in a field.

    A text may be a list of parts, each a string or an object with a `text`, which are joined by line breaks. A null
    stands for each part that is neither, such as an image, and for each element that has neither role nor text.
    """

    role: str
    text: str
    within: str | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        messages = (
            array(record)
            if self.within is None
            else _as_variant_array(_get_path(record, self.within, "variant"))
        )
        return flatten(transform(messages, self._turns))

    def _turns(self, message: Column) -> Column:
        role = _get_text(message, self.role)
        canonical = coalesce(
            *(when(role == old, new) for old, new in self.renamed.items()), role
        )

        def with_parts(parts: Column) -> Column:
            text = coalesce(array_join(parts, "\n"), _get_text(message, self.text))
            is_mapped = lit(self.within is None) | role.isNotNull() | text.isNotNull()
            turn = when(is_mapped, struct(canonical.alias("role"), text.alias("text")))
            others = coalesce(array_size(F.filter(parts, isnull)), lit(0))
            return concat(array(turn), array_repeat(lit(None), others))

        return evaluate_once(
            transform(_get_path(message, self.text, "array<variant>"), _get_part_text),
            with_parts,
        )


@dataclass(frozen=True)
class Layout:
    """The field paths that identify a layout, its turns, and the field that orders records of one conversation."""

    name: str
    paths: tuple[str, ...]
    turns: tuple[Turn | Messages, ...]
    order: str | None = None


_SYSTEM_TURN = Turn("system", ("system",), optional=True)

LAYOUTS = (
    Layout(
        "messages",
        ("messages.role", "messages.content"),
        (_SYSTEM_TURN, Messages("role", "content", "messages")),
    ),
    Layout(
        "speakers",
        ("conversations.from", "conversations.value"),
        (
            _SYSTEM_TURN,
            Messages(
                "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout("turn_rows", ("role", "text"), (Messages("role", "text"),), order="turn"),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "completion",
        ("prompt", "completion"),
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "response",
        ("prompt", "response"),
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
    ),
    Layout(
        "question",
        ("question", "answer"),
        (
            _SYSTEM_TURN,
            Turn("user", ("context", "question")),
            Turn("assistant", ("answer",)),
        ),
    ),
)


def as_records(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """A typed table as `key` and a `record` of all its other columns, so that tables of any layout can be united."""
    fields = struct(*(quoted_col(name) for name in rows.columns if name != key))
    return rows.select(quoted_col(key), to_variant_object(fields).alias("record"))


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    key: str = "conv_id",
    record: str = "record",
) -> DataFrame:
    """One row per turn: `key`, `fingerprint`, `layout`, `order` of the record, `position` in it, `role` and `text`.

    A record is a variant or JSON text. Its fingerprint hashes all its field paths, as deep as any layout looks.
    Its layout is the first whose paths hash like its own, leaving aside fields that the layout does not name; one
    whose fields are filled goes before one whose fields are null. A null role or text becomes the empty string.
    A record that is null, broken or of no layout gives one row without layout, position, role and text. An
    element or part that its layout cannot map gives one without the last three.
    """
    kind = records.schema[record].dataType
    if not isinstance(kind, StringType | VariantType):
        raise TypeError(
            f"{record} must hold JSON text or variants; see as_records for typed tables"
        )
    parsed = (
        try_parse_json(quoted_col(record))
        if isinstance(kind, StringType)
        else quoted_col(record)
    )
    depth = max(path.count(".") + 1 for layout in layouts for path in layout.paths)
    content, fields = col("record"), col("fields")

    described = records.select(
        quoted_col(key).alias("key"), parsed.alias("record")
    ).withColumn("fields", _fields(content, depth))
    filled = F.filter(fields, lambda found: found["filled"])["path"]
    recognised = described.select(
        "key",
        "record",
        _fingerprint(fields["path"]).alias("fingerprint"),
        coalesce(
            _detect_layout(filled, layouts), _detect_layout(fields["path"], layouts)
        ).alias("layout"),
    )

    def by_layout(mapped: Mapping[str, Column]) -> Column:
        return coalesce(
            *(when(col("layout") == name, value) for name, value in mapped.items()),
            lit(None),
        )

    turns = {
        layout.name: concat(
            *(part.read(content).cast(_TURNS_SCHEMA) for part in layout.turns)
        )
        for layout in layouts
    }
    orders = {
        layout.name: _get_path(content, layout.order, "long")
        for layout in layouts
        if layout.order
    }
    exploded = recognised.select(
        "key",
        "fingerprint",
        "layout",
        by_layout(orders).cast("long").alias("order"),
        posexplode_outer(by_layout(turns)).alias("position", "turn"),
    )
    is_turn = col("turn").isNotNull()
    said = (
        when(is_turn, coalesce(col("turn")[name], lit(""))).alias(name)
        for name in ("role", "text")
    )
    position = when(is_turn, col("position")).alias("position")
    return exploded.select(
        col("key").alias(key), "fingerprint", "layout", "order", position, *said
    )


def _detect_layout(paths: Column, layouts: Sequence[Layout]) -> Column:
    def select(own: Column) -> Column:
        declared = {layout.name: lit(list(layout.paths)) for layout in layouts}
        hashed = {
            name: _fingerprint(array_intersect(own, wanted))
            for name, wanted in declared.items()
        }
        return coalesce(
            *(
                when(hashed[name] == _fingerprint(wanted), name)
                for name, wanted in declared.items()
            )
        )

    return evaluate_once(paths, select)


def _fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(array_distinct(paths)))


def _fields(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """The dotted `path` of every field and whether it is `filled`. Lists pass on the fields of their elements."""

    def with_nested(entry: Column) -> Column:
        path = entry["key"] if prefix is None else concat_ws(".", prefix, entry["key"])
        is_filled = entry["value"].isNotNull() & ~is_variant_null(entry["value"])
        own = array(struct(path.alias("path"), is_filled.alias("filled")))
        if depth == 1:
            return own
        nested = transform(
            _as_variant_array(entry["value"]),
            lambda element: _fields(element, depth - 1, path),
        )
        return concat(own, array_distinct(flatten(nested)))

    entries = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    return coalesce(flatten(transform(entries, with_nested)), array())


def _as_variant_array(value: Column) -> Column:
    return coalesce(try_variant_get(value, "$", "array<variant>"), array(value))


def _get_path(value: Column, path: str, kind: str) -> Column:
    return try_variant_get(
        value, "$" + "".join(f"['{name}']" for name in path.split(".")), kind
    )


def _get_text(value: Column, path: str) -> Column:
    return _get_path(value, path, "string")


def _get_part_text(part: Column) -> Column:
    return when(schema_of_variant(part) == "STRING", part.cast("string")).otherwise(
        _get_text(part, "text")
    )
