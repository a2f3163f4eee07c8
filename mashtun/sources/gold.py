"""The reporting layer: one small, unpartitioned Parquet table of counts."""

from pyspark.sql import DataFrame, SparkSession

from mashtun.errors import IncompleteTableError
from mashtun.sources import tables

GOLD_SCHEMA = "brewery_type string, state string, country string, count long"


def write_gold(counts: DataFrame, path: str) -> None:
    """Overwrite the gold table."""
    tables.replace_table(counts, path)


def read_gold(
    spark: SparkSession, path: str, schema: str | None = GOLD_SCHEMA
) -> DataFrame:
    """Read the gold table, raising if it is incomplete. Pass `schema=None` if it is grouped by other dimensions."""
    if not tables.is_complete(spark, path):
        raise IncompleteTableError(f"no completely written gold table at {path}")
    return tables.read_table(spark, path, schema)
