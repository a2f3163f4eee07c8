"""Type-aware handling of JSON values. Values remain raw text until they are converted to a typed column."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from mashtun.functions.json_text import (
    container_pattern,
    truncate_nesting,
    from_json_sql,
    split_members,
    truncate_field_names,
)
from mashtun.functions.sql import SqlFunction, let, literal, raw_literal

# Spark processes column types recursively, so nesting depth is capped.
MAX_COLUMN_DEPTH = 32

# The `schema_of_variant` prefixes accepted by each column type.
_COMPATIBLE_VARIANT_TYPES = {
    BooleanType: "BOOLEAN",
    LongType: "BIGINT",
    DoubleType: "BIGINT|DECIMAL|DOUBLE",
    StringType: "STRING",
    ArrayType: "ARRAY",
    StructType: "OBJECT",
}


@SqlFunction
def members(object_text: str) -> str:
    """Map each top-level key of a valid JSON object to the raw text of its value, preserving key order.

    Duplicate keys keep their last value, as in `text_fields`.
    """

    def to_map(raw_members: str) -> str:
        def build_map(names: str) -> str:
            return f"""if(size(array_distinct({names})) = size({names}), map_from_arrays({names}, {raw_members}.values),
                {_deduplicate_members(names, f"{raw_members}.values")})"""

        decoded_names = from_json_sql(
            f"""concat('["', array_join({raw_members}.names, '","'), '"]')""",
            "array<string>",
        )
        return let(
            rf"if(contains({object_text}, r'\'), {decoded_names}, {raw_members}.names)",
            build_map,
        )

    return let(split_members(object_text), to_map)


@SqlFunction
def object_of(member_map: str) -> str:
    """Serialize a `members` map as a JSON object, or return null if it is empty."""
    entries = f"transform(map_entries({member_map}), entry -> btrim(to_json(array(entry.key)), '[]') || ':' || entry.value)"
    return f"if(size({member_map}) > 0, concat('{{', array_join({entries}, ','), '}}'), NULL)"


@SqlFunction
def json_kind(value: str) -> str:
    """Return the JSON type of a value: 'null', 'string', 'number', 'boolean', 'array' or 'object'."""
    return f"""CASE left({value}, 1) WHEN 'n' THEN 'null' WHEN '"' THEN 'string' WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' ELSE 'number' END"""


def is_integer(value: Column) -> Column:
    """Check whether the value is a 64-bit integer with no fraction or exponent."""
    return when(value.rlike(r"\A-?[0-9]{1,19}\z"), value.try_cast("long")).isNotNull()


@SqlFunction
def is_shallow(value: str) -> str:
    """Check whether the value's nesting depth is at most `MAX_COLUMN_DEPTH`."""
    return f"{value} RLIKE " + raw_literal(
        rf"\A(?:[^\[{{]|{container_pattern(MAX_COLUMN_DEPTH)})"
    )


@SqlFunction
def as_variant(value: str) -> str:
    """Parse the value as a variant, truncated to `MAX_COLUMN_DEPTH`. Returns null if it contains duplicate keys."""
    truncated = f"if({is_shallow.sql(value)}, {value}, {truncate_nesting(value, MAX_COLUMN_DEPTH)})"
    wrapped = truncate_field_names(f"concat('[', {truncated}, ']')")
    return f"get({from_json_sql(wrapped, 'array<variant>')}, 0)"


@SqlFunction
def value_if_kind(variant: str, data_type: DataType) -> str:
    """Cast the variant to `data_type`, or return null on a JSON type mismatch: `"1"` is not coerced to a number."""
    if isinstance(data_type, StructType):
        field_exprs = (
            f"{literal(f.name)}, {value_if_kind.sql(_field(variant, f.name), f.dataType)}"
            for f in data_type
        )
        return f"if({_matches_type(variant, data_type)}, named_struct({', '.join(field_exprs)}), NULL)"
    if isinstance(data_type, ArrayType):
        items = f"try_cast({variant} AS array<variant>)"
        item_type = data_type.elementType
        all_match = f"forall({items}, item -> {_is_null_variant('item')} OR {_matches_type('item', item_type)})"
        return f"if({all_match}, transform({items}, item -> {value_if_kind.sql('item', item_type)}), NULL)"
    return f"if({_matches_type(variant, data_type)}, try_cast({variant} AS {data_type.simpleString()}), NULL)"


@SqlFunction
def fits_whole(variant: str, data_type: DataType, allow_any_as_string: bool) -> str:
    """Check whether the variant casts losslessly to `data_type`. With `allow_any_as_string`, strings accept any type."""
    if isinstance(data_type, StructType):
        names = ", ".join(map(literal, data_type.names))
        field_checks = (
            fits_whole.sql(
                _field(variant, field.name), field.dataType, allow_any_as_string
            )
            for field in data_type
        )
        is_lossless = " AND ".join(
            [
                f"forall(map_keys({_fields(variant)}), name -> name IN ({names}))",
                *field_checks,
            ]
        )
    elif isinstance(data_type, ArrayType):
        item_check = fits_whole.sql("item", data_type.elementType, allow_any_as_string)
        is_lossless = (
            f"forall(try_cast({variant} AS array<variant>), item -> {item_check})"
        )
    else:
        is_lossless = (
            "true"
            if isinstance(data_type, StringType) and allow_any_as_string
            else _matches_type(variant, data_type)
        )
    return f"({_is_null_variant(variant)} OR ({is_lossless}) <=> true)"


def _fields(variant: str) -> str:
    return f"try_cast({variant} AS map<string,variant>)"


def _field(variant: str, name: str) -> str:
    return f"{_fields(variant)}[{literal(name)}]"


def _is_null_variant(variant: str) -> str:
    return f"{variant} IS NULL OR is_variant_null({variant})"


def _matches_type(variant: str, data_type: DataType) -> str:
    """Check whether the variant's JSON type matches `data_type` or, for types such as date, can be cast to it."""
    if type(data_type) not in _COMPATIBLE_VARIANT_TYPES:
        return f"try_cast({variant} AS {data_type.simpleString()}) IS NOT NULL"
    return f"schema_of_variant({variant}) RLIKE '^({_COMPATIBLE_VARIANT_TYPES[type(data_type)]})'"


def _deduplicate_members(names: str, values: str) -> str:
    """Keep the last value per key. Sorting groups duplicate keys, so each member is compared only with the next."""
    sort_expr = f"sort_array(transform({names}, (name, place) -> named_struct('name', name, 'place', place)))"
    last_occurrences = let(
        sort_expr,
        lambda entries: f"filter({entries}, (member, i) -> NOT member.name <=> get({entries}, i + 1).name)",
    )
    return f"map_from_entries(transform(sort_array({last_occurrences}.place), i -> struct(get({names}, i), get({values}, i))))"
