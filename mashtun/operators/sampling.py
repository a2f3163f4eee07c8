"""Sampling for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, sha2

from mashtun.operators.joins import join_null_safe


def stratified_sample(df: DataFrame, strata: Sequence[str], size: int) -> DataFrame:
    """Return the `size` rows with the lowest id hashes in each stratum, with their sampling `weight`.

    Selection depends only on the ids, so the sample is deterministic and stays largely stable as the table grows.
    """
    # Filtering on the row number lets each task keep only its local top rows before the shuffle.
    hash_rank = row_number().over(Window.partitionBy(*strata).orderBy(sha2("id", 256)))
    sample = (
        df.withColumn("_draw", hash_rank).filter(col("_draw") <= size).drop("_draw")
    )
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return join_null_safe(sample, stratum_sizes, strata).withColumn("weight", weight)
