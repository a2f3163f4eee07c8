"""Strict JSON parsing that preserves values verbatim, regardless of nesting depth or length.

Plain `from_json` ignores trailing content after the first value and normalizes values read as strings: `1.10`
becomes `1.1`. That would accept malformed pages and merge distinct ids, so this module prevents both.
"""

import re
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from mashtun.functions.sql import (
    SqlFunction,
    let,
    literal,
    raw_literal,
    cumulative_sums,
)

# Without these options, the parser rejects valid JSON with long or deeply nested values as malformed.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)
# The parser's 50,000-character field name limit is not configurable, so it gets a copy with names truncated to this.
_MAX_FIELD_NAME_LENGTH = 4096
# A field name over the parser's limit spans at least one full block of this many bytes.
_PROBED_BYTES = 16384
# A single regex matches values up to this depth. Deeper values fall back to bracket counting.
_TYPICAL_NESTING_DEPTH = 4

# A control character, which never appears unescaped in valid JSON.
_MARKER = "\x01"
# A random field name, so input data cannot forge it.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_UNESCAPED_QUOTE = r'[^\\]"'
_NUMBER = r"-?\d[\d.eE+-]*+"
_WHITESPACE = " \t\r\n"


@SqlFunction
def count_objects(text: str) -> str:
    """Return the length of a JSON array of objects, or null for any other input."""

    def size_if_valid(parsed: str) -> str:
        return f"""CASE WHEN size({parsed}) = 2 AND get(get({parsed}, 1), 0).{_END_SENTINEL}
            AND NOT exists(get({parsed}, 0), item -> item IS NULL) THEN size(get({parsed}, 0)) END"""

    # Wrap the text in an array ending with a sentinel, so trailing content after the first value fails validation.
    wrapped = truncate_field_names(
        f"""concat('[', {text}, ',[{{"{_END_SENTINEL}":true}}]]')"""
    )
    schema = f"array<array<struct<{_END_SENTINEL}:boolean>>>"
    return let(
        from_json_sql(
            wrapped, schema, allowSingleQuotes="false", allowNonNumericNumbers="false"
        ),
        size_if_valid,
    )


def starts_object(text: Column) -> Column:
    """Check whether the text starts like a JSON object."""
    return text.rlike(r"\A\s*+\{")


def wrap_in_array(text: Column) -> Column:
    """Wrap the text in square brackets."""
    return concat(lit("["), text, lit("]"))


def split_objects(array_text: Column, count: Column) -> Column:
    """Split a valid JSON array into the raw text of its `count` objects.

    Splitting at every comma between two braces finds all object boundaries. If that yields exactly `count` chunks,
    there were no false matches; otherwise fall back to bracket counting.
    """

    @SqlFunction
    def split_page(page: str) -> str:
        delimited = rf"regexp_replace({page}.text, r'\}}\s*+,\s*+\{{', '}}{_MARKER}{{')"
        # Trimming scans the whole string, so only trim the first and last chunks, which contain the outer brackets.
        strip_brackets = f"(piece, i) -> if(i = 0 OR i = {page}.count - 1, btrim(piece, '[]{_WHITESPACE}'), piece)"
        fallback = _extract_objects(f"{page}.text")
        trim_or_fall_back = (
            lambda chunks: f"if(size({chunks}) = {page}.count, transform({chunks}, {strip_brackets}), {fallback})"
        )
        return let(f"split({delimited}, '{_MARKER}')", trim_or_fall_back)

    return split_page(struct(array_text.alias("text"), count.alias("count")))


@SqlFunction
def leading_objects(text: str) -> str:
    """Recover the raw text of the valid objects at the start of a malformed JSON array."""

    def take_while_valid(candidates: str) -> str:
        invalid_flags = (
            f"array_append(transform({candidates}, item -> item IS NULL), true)"
        )
        return f"slice({candidates}, 1, CAST(array_position({invalid_flags}, true) AS INT) - 1)"

    item = f"btrim(piece, '[,{_WHITESPACE}')"
    has_delimiters = r"if(i = 0, piece RLIKE r'\A\s*+\[\s*+\{', piece RLIKE r'\A\s*+,\s*+\{') AND endswith(piece, '}')"
    is_valid = count_objects.sql(f"concat('[', {item}, ']')") + " = 1"
    items = f"transform({_split_after_containers(text)}, (piece, i) -> if({has_delimiters} AND {is_valid}, {item}, NULL))"
    return let(items, take_while_valid)


@SqlFunction
def text_fields(object_text: str, fields: Sequence[str]) -> str:
    """Extract fields of a valid JSON object into a struct, decoding strings and keeping other values verbatim."""
    prepared = truncate_field_names(
        _with_quoted_values(object_text, fields, _quote_all_values(object_text))
    )
    parsed = from_json_sql(
        prepared, _string_schema(fields).json(), allowUnquotedControlChars="true"
    )
    return (
        _extract_string_field(object_text, *fields, parsed)
        if len(fields) == 1 and fields[0].isidentifier()
        else parsed
    )


@SqlFunction
def text_fields_of_each(array_text: str, fields: Sequence[str]) -> str:
    """Apply `text_fields` to every object of a valid JSON array in a single parse."""
    quoted_objects = f"transform({_extract_objects(array_text)}, item -> {_quote_all_values('item')})"
    prepared = truncate_field_names(
        _with_quoted_values(
            array_text, fields, f"concat('[', array_join({quoted_objects}, ','), ']')"
        )
    )
    return from_json_sql(
        prepared,
        ArrayType(_string_schema(fields)).json(),
        allowUnquotedControlChars="true",
    )


def container_pattern(depth: int) -> str:
    """Build a regex that matches an array or object nested up to `depth` levels in valid JSON."""
    inner = f"|{container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}{inner})*+[\]}}]'


def from_json_sql(text: str, schema: str, **options: str) -> str:
    """Build a SQL `from_json` call with no limits on value length or nesting depth."""
    option_entries = ", ".join(
        f"'{name}', '{value}'"
        for name, value in (_UNLIMITED_PARSER_OPTIONS | options).items()
    )
    return f"from_json({text}, {literal(schema)}, map({option_entries}))"


def truncate_field_names(text: str) -> str:
    """Build SQL that truncates overlong field names without changing whether the JSON is valid.

    Field names cannot contain unescaped quotes, so the replacement is skipped if every block contains one.
    """
    pattern = rf'("{_VALID_CHARACTER}{{{_MAX_FIELD_NAME_LENGTH}}}+){_VALID_CHARACTER}++("\s*+:)|({_STRING}?)'

    def truncate_if_needed(data: str) -> str:
        return f"""CASE WHEN length({data}) < {_PROBED_BYTES} THEN CAST({data} AS STRING)
            WHEN forall(sequence(1, length({data}) - {_PROBED_BYTES - 1}, {_PROBED_BYTES}),
                        place -> CAST(substring({data}, place, {_PROBED_BYTES}) AS STRING) RLIKE {raw_literal(_UNESCAPED_QUOTE)})
            THEN CAST({data} AS STRING) ELSE regexp_replace(CAST({data} AS STRING), {raw_literal(pattern)}, '$1$2$3') END"""

    return let(f"CAST({text} AS BINARY)", truncate_if_needed)


def split_members(object_text: str) -> str:
    """Build SQL that splits a valid JSON object into a struct of unquoted `names` and raw `values`."""
    # A value too deep for the regex consumes the remaining text, which is correct once the text is split after it.
    value_pattern = (
        rf"{_STRING}|[\w.+-]++|{container_pattern(_TYPICAL_NESTING_DEPTH)}|(?s:.++)"
    )
    member_pattern = raw_literal(
        rf'\G[\s,{{]*+"((?:[^"\\]++|\\.)*+)"\s*+:\s*+({value_pattern})'
    )

    def build_struct(extract: Callable[[int], str]) -> str:
        return f"named_struct('names', {extract(1)}, 'values', {extract(2)})"

    def extract_from_chunks(chunks: str) -> str:
        return build_struct(
            lambda group: f"flatten(transform({chunks}, part -> regexp_extract_all(part, {member_pattern}, {group})))"
        )

    def fall_back_if_too_deep(matches: str) -> str:
        consumed_marker = f"endswith(try_element_at({matches}.values, -1), '{_MARKER}')"
        return f"if({consumed_marker}, {let(_split_after_containers(object_text), extract_from_chunks)}, {matches})"

    single_pass = build_struct(
        lambda group: f"regexp_extract_all({object_text} || '{_MARKER}', {member_pattern}, {group})"
    )
    return let(single_pass, fall_back_if_too_deep)


def truncate_nesting(text: str, depth: int) -> str:
    """Build SQL that empties arrays and objects nested deeper than `depth` in a valid JSON value."""

    def drop_deep_tokens(tokens: str) -> str:
        depth_deltas = f"transform({tokens}, token -> if(token IN ('[', '{{'), 1, if(token IN (']', '}}'), -1, 0)))"
        within_depth = f"level <= {depth} + if(token IN ('[', '{{'), 1, 0)"
        levels = cumulative_sums(depth_deltas, f"size({tokens})")
        return f"array_join(zip_with({tokens}, {levels}, (token, level) -> if({within_depth}, token, NULL)), '')"

    token_pattern = rf'[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++'
    return let(
        f"regexp_extract_all({text}, {raw_literal(token_pattern)}, 0)", drop_deep_tokens
    )


def _string_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields])


def _extract_string_field(object_text: str, field: str, fallback: str) -> str:
    """Extract a single string field into a struct by regex where possible, otherwise use `fallback`.

    The fast path requires a key that occurs once, with no escape or nested container before the end of its value.
    Initializing the parser for each record costs several times as much as this regex match.
    """
    key = f'"{field}"'
    pattern = (
        rf'\A\s*+\{{(?:[^"\[{{]++|(?!{key})"[^"\\]*+")*+{key}\s*+:\s*+"([^"\\]++)"'
    )
    is_unique_key = f"substring_index({object_text}, {raw_literal(key)}, 2) = {object_text} AND NOT {_has_escaped_name(object_text)}"
    wrap_or_fall_back = (
        lambda value: f"if({value} != '' AND {is_unique_key}, named_struct({raw_literal(field)}, {value}), {fallback})"
    )
    return let(
        f"regexp_extract({object_text}, {raw_literal(pattern)}, 1)", wrap_or_fall_back
    )


def _has_escaped_name(text: str) -> str:
    pattern = r'\\[^"\\]*+"\s*+:'
    return rf"(contains({text}, r'\') AND {text} RLIKE {raw_literal(pattern)})"


def _split_after_containers(text: str) -> str:
    """Split an array or object after each direct child array or object. The last chunk is the remainder.

    The text is tokenized into segments ending in a closing bracket, and a cumulative sum gives the depth after each.
    """
    segment_pattern = rf'\G(?:{_STRING}|[^"\]}}]++)*+[\]}}]'
    non_opening_pattern = rf'{_STRING}|[^"\[{{]++'

    def mark_boundaries(segments: str) -> str:
        depth_deltas = f"transform({segments}, part -> length(regexp_replace(part, {raw_literal(non_opening_pattern)}, '')) - 1)"
        levels = cumulative_sums(depth_deltas, f"size({segments})")
        return f"zip_with({segments}, {levels}, (part, level) -> if(level = 1, part || '{_MARKER}', part))"

    return f"split(array_join({let(f'regexp_extract_all({text}, {raw_literal(segment_pattern)}, 0)', mark_boundaries)}, ''), '{_MARKER}')"


def _extract_objects(array_text: str) -> str:
    return f"array_remove(transform({_split_after_containers(array_text)}, part -> btrim(part, '[],{_WHITESPACE}')), '')"


def _with_quoted_values(text: str, fields: Sequence[str], all_quoted: str) -> str:
    """Quote the values of `fields` that the parser would otherwise normalize.

    Strings, integers and booleans parse unchanged, so most inputs need no rewrite, and a regex replacement handles
    other numbers. Only arrays, objects and escaped field names require splitting the text into members.
    """
    key_pattern = '"(?:' + "|".join(map(re.escape, fields)) + ')"'
    key_lookbehind = rf"(?<=\s:|{key_pattern}:)"
    has_escaped_name = _has_escaped_name(text)
    nested_pattern, needs_quoting_pattern = (
        rf":(?=\s*+(?:[\[{{]{alternatives})){key_lookbehind}"
        for alternatives in ("", r"|-0|-?\d++[.eE]")
    )
    number_pattern = rf"({key_pattern}\s*+:\s*+)({_NUMBER})"
    return rf"""CASE WHEN NOT ({text} RLIKE {literal(needs_quoting_pattern)} OR {has_escaped_name}) THEN {text}
        WHEN {text} RLIKE {literal(nested_pattern)} OR {has_escaped_name} THEN {all_quoted}
        ELSE regexp_replace({text}, {literal(number_pattern)}, '$1"$2"') END"""


def _quote_all_values(object_text: str) -> str:
    """Convert every non-string, non-null value of an object to a JSON string containing its raw text."""
    quoted_member = r"""concat('"', name, '":', if(startswith(value, '"') OR value = 'null', value,
        concat('"', regexp_replace(value, r'["\\]', r'\\$0'), '"')))"""
    quote_members = (
        lambda members: f"zip_with({members}.names, {members}.values, (name, value) -> {quoted_member})"
    )
    return f"concat('{{', array_join({let(split_members(object_text), quote_members)}, ','), '}}')"
