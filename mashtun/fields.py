"""Field groups and schemas for brewery listings."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields provided by every feed. All twelve are stored verbatim as strings.
SOURCE_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "street",
    "city",
    "state",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)

# Subset of listing fields used by scans and reports.
SUMMARY_FIELDS = ("id", "name", "brewery_type", "city", "state", "country")

# A record is loaded into silver only if none of these is null or blank.
REQUIRED_FIELDS = ("id", "name", "city", "state", "country")

# Grouping columns for the silver row counts in gold.
GOLD_DIMENSIONS = ("brewery_type", "state", "country")

# Silver is partitioned by location: these two fields joined with an underscore.
LOCATION_FIELDS = ("country", "state")
LOCATION = "location_partition"

# Recency order of parsed records: by run, then by ingestion order within the run.
RUN_ORDER = ("run_ts", "seq")

# Sortable lineage struct on raw records and the silver rows derived from them.
VERSION = "_version"
VERSION_TYPE = StructType(
    [
        StructField("landed", BooleanType()),
        StructField("at", TimestampType()),
        StructField("run_id", LongType()),
        StructField("path", StringType()),
        StructField("page", IntegerType()),
        StructField("position", IntegerType()),
    ]
)

# Fields that the feeds added over time, with their known types.
ADDED_FIELDS = StructType(
    [
        StructField("has_taproom", BooleanType()),
        StructField("founded", LongType()),
        StructField("rating", DoubleType()),
        StructField("tags", ArrayType(StringType())),
        StructField(
            "hours",
            StructType(
                [StructField("open", StringType()), StructField("days", LongType())]
            ),
        ),
    ]
)
