"""Entity resolution for venues listed under multiple ids, matched on a shared phone number or website."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from mashtun.fields import GOLD_DIMENSIONS, LOCATION_FIELDS, SOURCE_FIELDS
from mashtun.functions.text import is_filled, phone_key, site_key
from mashtun.operators.cleaning import is_valid
from mashtun.operators.components import connected_components
from mashtun.operators.joins import join_null_safe
from mashtun.sources.scratch import Scratch

# A phone or website shared by more listings than this is treated as a placeholder or head office and not matched on.
MAX_LISTINGS_PER_CONTACT = 10

_POSITION = ("longitude", "latitude")


def contact_links(
    silver: DataFrame, max_listings: int = MAX_LISTINGS_PER_CONTACT
) -> DataFrame:
    """Build edges from each listing (`node`) to the minimum id (`parent`) sharing its phone or website in its city."""
    keys = array(concat(lit("phone:"), phone_key()), concat(lit("site:"), site_key()))
    contacts = silver.select(
        "id", *LOCATION_FIELDS, "city", explode(keys).alias("contact")
    ).filter(isnotnull("contact"))
    shared_contacts = (
        contacts.groupBy("contact")
        .count()
        .filter(col("count").between(2, max_listings))
        .select("contact")
    )
    # With placeholders filtered out, each collected list has at most `max_listings` ids.
    ids_by_contact = (
        join_null_safe(contacts, shared_contacts, ["contact"], "left_semi")
        .groupBy("contact", *LOCATION_FIELDS, "city")
        .agg(collect_list("id").alias("ids"))
    )
    edges = ids_by_contact.select(
        explode("ids").alias("node"), array_min("ids").alias("parent")
    )
    return edges.filter(col("node") != col("parent"))


def merged_listings(silver: DataFrame) -> DataFrame:
    """Map each non-canonical `id` to its canonical `venue_id`, the minimum id of its venue."""
    spark = silver.sparkSession
    with Scratch(spark, "components") as scratch:
        parents = connected_components(contact_links(silver), scratch)
        return Scratch(spark, "venues").stage(
            parents.withColumnsRenamed({"node": "id", "parent": "venue_id"})
        )


def _venue_sizes(venue_mapping: DataFrame) -> DataFrame:
    """Count the listings of each venue that has more than one."""
    return venue_mapping.groupBy("venue_id").agg((count("*") + 1).alias("venue_size"))


def _with_venue_id(listings: DataFrame, venue_mapping: DataFrame) -> DataFrame:
    return listings.join(venue_mapping, "id", "left").withColumn(
        "venue_id", coalesce("venue_id", "id")
    )


def assign_venues(silver: DataFrame) -> DataFrame:
    """Return every listing id with its venue's minimum id and listing count."""
    venue_mapping = merged_listings(silver)
    assigned = _with_venue_id(silver.select("id"), venue_mapping)
    return join_null_safe(
        assigned, _venue_sizes(venue_mapping), ["venue_id"], "left"
    ).fillna(1, ["venue_size"])


def combine_listings(silver: DataFrame) -> DataFrame:
    """Merge listings into one row per venue, taking each field from the lowest id where it is populated.

    Longitude and latitude come from the same listing, since a mixed pair would match neither location.
    """

    def first_populated(name: str) -> Column:
        is_populated = is_valid(_POSITION) if name in _POSITION else is_filled(name)
        return F.min(when(is_populated, struct("id", name)))[name].alias(name)

    non_key_fields = [name for name in SOURCE_FIELDS if name != "id"]
    listings = _with_venue_id(silver.select(*SOURCE_FIELDS), merged_listings(silver))
    return listings.groupBy("venue_id").agg(
        *map(first_populated, non_key_fields), count("*").alias("listings")
    )


def count_venues(silver: DataFrame) -> DataFrame:
    """Compute gold counts of venues instead of ids. A venue takes its type and location from its minimum id."""
    venue_mapping = merged_listings(silver)
    return (
        silver.select("id", *GOLD_DIMENSIONS)
        .join(venue_mapping, "id", "left_anti")
        .join(
            _venue_sizes(venue_mapping).withColumnRenamed("venue_id", "id"),
            "id",
            "left",
        )
        .groupBy(*GOLD_DIMENSIONS)
        .agg(
            count("*").alias("venues"),
            F.sum(coalesce("venue_size", lit(1))).alias("listings"),
        )
    )
