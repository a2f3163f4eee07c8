"""Reports on the stored silver table."""

from pyspark.sql import DataFrame, SparkSession

from mashtun.fields import GOLD_DIMENSIONS, LOCATION, LOCATION_FIELDS, SUMMARY_FIELDS
from mashtun.operators import cleaning, coordinates, counting, spelling
from mashtun.operators.sampling import stratified_sample
from mashtun.operators.neighbours import nearest_neighbours
from mashtun.queries.inputs import silver_stored


def location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the location partition key for each brewery."""
    return cleaning.with_location(silver_stored(spark, data_dir)).select(
        "id", *LOCATION_FIELDS, LOCATION
    )


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three gold dimension columns; all others are pruned from the scan."""
    return silver_stored(spark, data_dir).select(*GOLD_DIMENSIONS)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the location partitions in silver."""
    return counting.distinct_count(
        location_key(spark, data_dir), [LOCATION], "silver_partitions"
    )


def gold_normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold counts after normalizing case, padding and Unicode form."""
    return counting.normalized_counts(silver_stored(spark, data_dir))


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by type within state, by state, by country, by type, and in total."""
    return counting.rollup(silver_stored(spark, data_dir))


def gold_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot gold counts to one row per state and one column per main brewery type."""
    return counting.type_pivot(silver_stored(spark, data_dir))


def type_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type's share of a state's breweries and its lift over the country-level share."""
    return counting.type_shares(silver_stored(spark, data_dir))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities by brewery count in each state."""
    return counting.top_cities(silver_stored(spark, data_dir))


def typed_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates as numbers, with a failure reason for each invalid pair."""
    return coordinates.typed_coordinates(silver_stored(spark, data_dir))


def repaired_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates as numbers, correcting decimal commas and swapped longitude and latitude."""
    return coordinates.repair_coordinates(silver_stored(spark, data_dir))


def nearest_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours of each brewery with valid coordinates, regardless of state or country."""
    return nearest_neighbours(silver_stored(spark, data_dir), neighbours=3)


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose spelling variants span multiple silver partitions, with their most common spelling."""
    return spelling.location_variants(silver_stored(spark, data_dir))


def id_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that were not deduplicated because they differ only in padding or case."""
    return spelling.id_collisions(silver_stored(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five breweries per country and type for manual review."""
    breweries_df = silver_stored(spark, data_dir).select(*SUMMARY_FIELDS)
    return stratified_sample(breweries_df, ["country", "brewery_type"], size=5)
