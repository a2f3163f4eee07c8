"""Column expressions that the text operators share. All are built-in functions, and none is quadratic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from mashtun.functions.evaluation import evaluate_once, cumulative_scan


def quoted_col(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that no column of `rows` has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def sanitize_text(name: str) -> Column:
    """A text column with null as the empty text, and U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(quoted_col(name).cast("string"), lit("")))


def with_struct_fields(rows: DataFrame, result: Column, *names: str) -> DataFrame:
    """Add fields of a struct as columns, in place of any columns that have their names."""
    return rows.withColumns({name: result[name] for name in names})


def extract_spans(text: Column, spans: Column) -> Column:
    """The parts of a text that spans name by `start` and exclusive `end`, counted in code points from 0."""

    def cut(wide: Column) -> Column:
        part = lambda span: substring(
            wide, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return transform(spans, lambda span: decode(concat(mark, part(span)), "UTF-32"))

    # With four bytes to a code point, a span is found without walking through the text. The decoder takes the
    # first byte order mark for its own, so each part is given one.
    mark = lit(b"\x00\x00\xfe\xff")
    return evaluate_once(encode(text, "UTF-32"), cut)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """A text with `replacement(span)` for each span. Spans are sorted by start; overlapping ones count as the first."""

    def rewrite(reached: Column) -> Column:
        before = lambda i: coalesce(get(reached, i - 1), lit(0))
        gap = lambda start, end: struct(
            start.alias("start"), greatest(start, end).alias("end")
        )
        gaps = transform(spans, lambda span, i: gap(before(i), span["start"]))
        kept = extract_spans(
            text, concat(gaps, array(gap(before(size(spans)), length(text))))
        )
        marks = transform(
            spans, lambda span, i: when(span["start"] >= before(i), replacement(span))
        )
        return array_join(
            zip_with(kept, marks, lambda part, mark: concat_ws("", part, mark)), ""
        )

    ends = transform(spans, lambda span: span["end"])
    return when(
        size(spans) > 0, evaluate_once(cumulative_scan(ends, greatest), rewrite)
    ).otherwise(text)


def sha256_of_list(values: Column) -> Column:
    """The digest of an array's elements joined by commas, in lowercase hex."""
    return sha2(array_join(values.cast("array<string>"), ","), 256)
