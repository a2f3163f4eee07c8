"""Detect values that silver treats as distinct but that differ only in case, padding or Unicode form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from mashtun.fields import LOCATION_FIELDS
from mashtun.functions.text import normalize_text
from mashtun.operators.joins import join_null_safe


def location_variants(silver: DataFrame) -> DataFrame:
    """Return all variants of each location with multiple spellings, using the most frequent as the canonical one."""
    variants = (
        silver.groupBy(*LOCATION_FIELDS)
        .agg(count("*").alias("records"))
        .withColumn(
            "place",
            struct(*(normalize_text(name).alias(name) for name in LOCATION_FIELDS)),
        )
    )
    most_frequent = F.min(struct(-col("records"), *LOCATION_FIELDS))
    locations = (
        variants.groupBy("place")
        .agg(
            F.sum("records").alias("place_records"),
            *(most_frequent[name].alias(f"usual_{name}") for name in LOCATION_FIELDS),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return join_null_safe(variants, locations, ["place"]).drop("place", "spellings")


def id_collisions(silver: DataFrame) -> DataFrame:
    """Return listings whose normalized ids collide, flagging whether their normalized names all match too."""
    normalized = silver.select("id", "name", normalize_text("id").alias("folded_id"))
    collisions = (
        normalized.withColumn("folded_name", normalize_text("name"))
        .groupBy("folded_id")
        .agg(
            count("*").alias("spellings"),
            (F.min("folded_name") == F.max("folded_name")).alias("same_name"),
        )
        .filter(col("spellings") > 1)
    )
    return join_null_safe(normalized, collisions, ["folded_id"])
