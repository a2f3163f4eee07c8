"""Promote undeclared fields to typed columns. Only silver is read, as the bronze data may have expired."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mashtun.errors import MashtunError
from mashtun.operators.schemas import (
    OTHER_FIELDS,
    infer_added_fields,
    with_promoted_fields,
)
from mashtun.sources.silver import SilverTable


def promote_fields(
    spark: SparkSession,
    silver_path: str,
    fields: StructType = StructType(),
    infer: int = 0,
) -> StructType:
    """Promote `fields` and the `infer` most frequent other undeclared fields to typed columns. Return the new fields.

    The result matches a full rebuild with those columns, so a value that does not fit its column's type stays in
    `OTHER_FIELDS`. Later merges and rebuilds of the lake also populate the new columns.

    Each row is written once, in a single commit. Fields that already have a column are skipped, so the job is
    idempotent. Raises if a name conflicts with an existing column of a different case or type.
    """
    table = SilverTable(spark, silver_path)
    if OTHER_FIELDS not in table.schema.names:
        raise MashtunError(
            f"{silver_path} was not made from raw records, so it keeps no undeclared fields"
        )
    promoted = _fields_not_in_schema(fields, table.schema)
    if infer:
        declared_schema = StructType([*table.schema, *promoted])
        undeclared_df = table.rows().select(col(OTHER_FIELDS).alias("record"))
        promoted = infer_added_fields(undeclared_df, infer, declared_schema)[
            len(table.schema) :
        ]
    if promoted.fields:
        table.reshape(lambda df: with_promoted_fields(df, promoted))
    return promoted


def _fields_not_in_schema(fields: StructType, schema: StructType) -> StructType:
    columns_by_name = {field.name.lower(): field.simpleString() for field in schema}
    new_fields = StructType()
    for field in fields:
        if field.name.lower() not in columns_by_name:
            new_fields.add(field.name, field.dataType)
        if (
            column := columns_by_name.setdefault(
                field.name.lower(), field.simpleString()
            )
        ) != field.simpleString():
            raise MashtunError(f"cannot add {field.simpleString()} beside {column}")
    return new_fields
