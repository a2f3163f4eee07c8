"""Schema inference and drift detection for source feeds, and mapping of their fields to silver columns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    desc,
    every,
    explode_outer,
    isnotnull,
    length,
    lit,
    lower,
    map_filter,
    schema_of_variant_agg,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from mashtun.fields import (
    ADDED_FIELDS,
    LOCATION,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
    VERSION,
)
from mashtun.functions.evaluation import evaluate_once
from mashtun.functions.json_text import split_objects, text_fields
from mashtun.functions.json_values import (
    as_variant,
    fits_whole,
    is_integer,
    is_shallow,
    json_kind,
    members,
    object_of,
    value_if_kind,
)
from mashtun.functions.text import as_column
from mashtun.operators.dedup import deduplicate_with_counts
from mashtun.operators.pages import (
    array_text,
    ingest_date,
    inspect_files,
    with_text_fields,
)

# Silver column for fields with no compatible typed column, stored as one JSON object with the original values.
OTHER_FIELDS = "other_fields"

_FIXED_COLUMNS = (*SOURCE_FIELDS, OTHER_FIELDS, VERSION, LOCATION)

# Length limit for inference: fields with longer names are skipped, and longer type definitions fall back to string.
_MAX_TYPE_CHARS = 10_000

# Replacements for variant types that are unsupported or unsuitable as Parquet column types.
_COLUMN_TYPES = {
    "OBJECT": "STRUCT",
    "VOID": "STRING",
    "VARIANT": "STRING",
    "DECIMAL": "DOUBLE",
}
_NAME_OR_TYPE = re.compile(r"`(?:[^`]|``)*`|\w+:|(\w+)(?:\(\d+,\d+\))?")


def _field_kinds(files: DataFrame, *keys: Column) -> DataFrame:
    """Count `records` per top-level `field` and JSON type (`kind`), flagging whether all values are `integers`."""
    exploded_record = explode_outer(split_objects(array_text(), col("objects")))
    records = inspect_files(files).select(*keys, exploded_record.alias("record"))
    group_cols = records.columns[:-1]
    value = col("value")
    return (
        records.select(
            *group_cols, explode_outer(members(col("record"))).alias("field", "value")
        )
        .filter(col("field").isNotNull())
        .groupBy(*group_cols, "field", json_kind(value).alias("kind"))
        .agg(count("*").alias("records"), every(is_integer(value)).alias("integers"))
    )


def infer_field_types(files: DataFrame) -> DataFrame:
    """Infer a common data type for each field in the page files, with its occurrence and non-null counts."""
    has_value = col("kind") != "null"
    kinds = collect_set(when(has_value, col("kind")))

    def is_only_kind(kind: str) -> Column:
        return kinds == array(lit(kind))

    data_type = (
        when(
            is_only_kind("number"),
            when(every(col("integers") | ~has_value), "bigint").otherwise("double"),
        )
        .when(is_only_kind("boolean"), "boolean")
        .when(is_only_kind("array"), "array")
        .when(is_only_kind("object"), "struct")
        .otherwise("string")
    )
    return (
        _field_kinds(files)
        .groupBy("field")
        .agg(
            data_type.alias("data_type"),
            F.sum("records").alias("present"),
            F.sum(when(has_value, col("records")).otherwise(0)).alias("non_null"),
        )
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Return each field's JSON types per ingest date, flagging first appearances after the initial date as drift."""
    by_day = _field_kinds(
        files.filter(ingest_date().isNotNull()), ingest_date().alias("ingest_date")
    ).drop("integers")
    date = col("ingest_date")
    # Referencing the record counts keeps both `by_day` subplans identical, so they share one scan.
    baseline_date = by_day.agg(F.min(when(col("records") > 0, date))).scalar()
    return by_day.withColumn(
        "first_date", F.min(date).over(Window.partitionBy("field", "kind"))
    ).withColumn("is_drift", (date == col("first_date")) & (date != baseline_date))


def deduplicate_raw_with_counts(
    records: DataFrame,
    required: Sequence[str] = REQUIRED_FIELDS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply `deduplicate_with_counts` to raw records.

    Only `id` and the required fields are parsed; parsing the rest is deferred until after deduplication.
    """
    parsed = with_text_fields(records, list(dict.fromkeys(["id", *required])))
    return deduplicate_with_counts(parsed, ["record"], [VERSION], within, required)


def infer_added_fields(
    records: DataFrame, max_new_fields: int, known: StructType = ADDED_FIELDS
) -> StructType:
    """Extend the `known` schema with up to `max_new_fields` of the most frequent new fields in the raw records.

    Mixed integers and decimals become double; other mixed types and all-null fields become string. Values that
    no column type can store are excluded from inference and end up in OTHER_FIELDS.
    """
    existing_names = {name.lower() for name in (*_FIXED_COLUMNS, *known.names)}
    value = col("value")
    schema = schema_of_variant_agg(when(is_shallow(value), try_parse_json(value)))
    bounded_schema = when(length(schema) <= _MAX_TYPE_CHARS, schema).otherwise("STRING")
    top_fields = (
        records.select(explode_outer(members(col("record"))).alias("field", "value"))
        .filter(
            ~lower("field").isin(*existing_names, "")
            & (length("field") <= _MAX_TYPE_CHARS)
        )
        .groupBy("field")
        .agg(count("*").alias("records"), bounded_schema.alias("schema"))
        .orderBy(desc("records"), "field")
        .take(max_new_fields)
    )
    # Column names are case-insensitive, so keep the most frequent casing of each name.
    by_name = {row.field.lower(): row for row in reversed(top_fields)}
    inferred = (
        StructField(row.field, _column_type(row.schema))
        for _, row in sorted(by_name.items())
    )
    return StructType([*known, *inferred])


def added_fields_of(silver: StructType) -> StructType:
    """Return the added fields of an existing silver table, or ADDED_FIELDS if it has never held raw records."""
    added = StructType([field for field in silver if field.name not in _FIXED_COLUMNS])
    return added if added.fields or OTHER_FIELDS in silver.names else ADDED_FIELDS


def silver_rows(
    records: DataFrame, added: StructType = ADDED_FIELDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Convert deduplicated raw records to silver rows: string source fields, typed `added` fields and OTHER_FIELDS.

    A column is null on a JSON type mismatch. Any value that no column can store losslessly is preserved in
    OTHER_FIELDS. Each record is converted independently. The `carry` columns are passed through and come first.
    """
    record = col("record")
    extra_fields = map_filter(
        members(record), lambda name, _: ~name.isin(*SOURCE_FIELDS)
    )
    parsed = records.withColumn("_details", text_fields(record, SOURCE_FIELDS[1:]))
    return _with_typed_fields(parsed, [*carry, "id", "_details.*"], extra_fields, added)


def with_promoted_fields(silver: DataFrame, promoted: StructType) -> DataFrame:
    """Move `promoted` fields from OTHER_FIELDS to typed columns, as if `silver_rows` had received them in `added`."""
    leading_cols = [
        as_column(name)
        for name in silver.columns
        if name not in (OTHER_FIELDS, VERSION, LOCATION)
    ]
    return _with_typed_fields(
        silver, leading_cols, members(col(OTHER_FIELDS)), promoted
    )


def undeclared_fields(silver: DataFrame) -> DataFrame:
    """Count silver `records` for each `field` in OTHER_FIELDS, grouped by JSON type (`kind`)."""
    exploded = silver.select(
        explode_outer(members(col(OTHER_FIELDS))).alias("field", "value")
    )
    by_kind = exploded.filter(isnotnull("field")).groupBy(
        "field", json_kind(col("value")).alias("kind")
    )
    return by_kind.agg(count("*").alias("records"))


def other_values() -> Column:
    """Parse OTHER_FIELDS into a map of variants, so that values can be queried with their original types.

    A value that exceeds the variant limits is null in the map but remains intact in OTHER_FIELDS.
    """
    return transform_values(
        members(col(OTHER_FIELDS)), lambda _, value: try_parse_json(value)
    )


def _with_typed_fields(
    rows: DataFrame,
    leading_cols: Sequence[Column | str],
    extra_fields: Column,
    added: StructType,
) -> DataFrame:
    """Select `leading_cols`, a typed column per `added` field, OTHER_FIELDS and the version.

    Typed columns are read from the `extra_fields` map, and its remaining entries go to OTHER_FIELDS.
    """
    raw_values = col("_members")
    variants = col("_variants")

    def is_lossless(field: StructField) -> Column:
        is_fully_parsed = variants[field.name].isNotNull() & is_shallow(
            raw_values[field.name]
        )
        return is_fully_parsed & fits_whole(
            variants[field.name], field.dataType, field not in ADDED_FIELDS
        )

    def cast_field(field: StructField) -> Column:
        if field in ADDED_FIELDS:
            return value_if_kind(variants[field.name], field.dataType)
        return when(is_lossless(field), variants[field.name].try_cast(field.dataType))

    def drop_keys(names: Column) -> Column:
        return map_filter(
            raw_values, lambda name, _: ~array_contains(names, name).eqNullSafe(True)
        )

    declared_variants = transform_values(
        raw_values, lambda name, value: when(name.isin(added.names), as_variant(value))
    )
    extracted_names = array(
        lit("id"), *(when(is_lossless(field), field.name) for field in added)
    )
    parsed = rows.withColumn("_members", extra_fields).withColumn(
        "_variants", declared_variants
    )
    return parsed.select(
        *leading_cols,
        *(cast_field(field).alias(field.name) for field in added),
        object_of(evaluate_once(extracted_names, drop_keys)).alias(OTHER_FIELDS),
        VERSION,
    )


def _column_type(variant_schema: str) -> DataType:
    ddl = _NAME_OR_TYPE.sub(
        lambda match: _COLUMN_TYPES.get(match[1], match[0]), variant_schema
    )
    data_type = DataType.fromDDL(ddl)
    return data_type if _is_storable(data_type) else StringType()


def _is_storable(data_type: DataType) -> bool:
    """Return whether Parquet can store the type: no empty structs and no field names that differ only in case."""
    if isinstance(data_type, ArrayType):
        return _is_storable(data_type.elementType)
    if isinstance(data_type, StructType):
        names = {name.lower() for name in data_type.names}
        return 0 < len(names) == len(data_type) and all(
            _is_storable(field.dataType) for field in data_type
        )
    return True
