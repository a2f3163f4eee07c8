"""Deduplicate records by key.

Every operator here is an aggregation, so duplicates are combined before the shuffle and a hot id with a third of
all rows costs no more than any other. Prune unused columns first: every input column is carried through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from mashtun.fields import REQUIRED_FIELDS, RUN_ORDER, SOURCE_FIELDS
from mashtun.functions.text import as_column
from mashtun.operators.cleaning import is_valid, filter_valid_records


def deduplicate(records: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return one arbitrary row per key, with all its columns."""
    return records.dropDuplicates(list(keys))


def keep_latest(
    records: DataFrame, keys: Sequence[str] = ("id",), order: Sequence[str] = RUN_ORDER
) -> DataFrame:
    """Return the latest row per key by `order`. Ties are broken by row content, so task retries are deterministic."""
    latest = records.groupBy(*keys).agg(
        F.max(_ordered_row(records.columns, keys, order)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*map(as_column, records.columns))


def latest_valid_records(
    records: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Select the parsed records for silver: `fields` of the latest valid record per id, with its run and seq.

    Filtering happens before deduplication, so a newer invalid version never replaces an older valid one.
    """
    return keep_latest(
        filter_valid_records(records).select(
            *dict.fromkeys(["id", *fields, *RUN_ORDER])
        )
    )


def deduplicate_with_counts(
    records: DataFrame,
    value_columns: Sequence[str],
    order: Sequence[str],
    within: Sequence[str] = (),
    required: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Filter and deduplicate in one pass while preserving input row counts.

    For each valid id in each `within` group, return the `value_columns` of its latest record and the number of
    valid records as `copies`. An extra row with a null id counts the group's invalid records.
    """
    valid = is_valid(required)
    return (
        records.groupBy(when(valid, col("id")).alias("id"), *within)
        .agg(
            count("*").alias("copies"),
            F.max(when(valid, _ordered_row(value_columns, (), order))).alias("_newest"),
        )
        .select(*within, "id", "copies", "_newest.*")
    )


def _ordered_row(
    columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> Column:
    value_columns = [name for name in columns if name not in keys and name not in order]
    return struct(*map(as_column, [*order, *value_columns]))
