"""Row-level transformations from bronze to silver. None of them requires a shuffle."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, when

from mashtun.fields import LOCATION, REQUIRED_FIELDS
from mashtun.functions.text import is_filled, location_key


def is_valid(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return whether all required fields are populated. The result is never null."""
    return reduce(operator.and_, map(is_filled, required))


def failed_fields(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return the names of the required fields that are not populated, in the order given."""
    return array_compact(array(*(when(~is_filled(name), name) for name in required)))


def filter_valid_records(
    records: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return the valid records unchanged. Validation accounts for padding, but the output is never trimmed."""
    return records.filter(is_valid(required))


def rejected_records(
    records: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return the records that `filter_valid_records` drops, with their `failed_fields`."""
    return records.filter(~is_valid(required)).withColumn(
        "failed_fields", failed_fields(required)
    )


def with_location(records: DataFrame) -> DataFrame:
    """Add the location column, the partition key of the silver table."""
    return records.withColumn(LOCATION, location_key())


def preview(
    records: DataFrame, num_rows: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return up to `num_rows` valid records. The selection is nondeterministic unless `order_by` is given."""
    valid_records = filter_valid_records(records)
    return (valid_records.orderBy(*order_by) if order_by else valid_records).limit(
        num_rows
    )
