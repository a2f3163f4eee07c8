"""Run audits and reports against the layers of a lake."""

from pyspark.sql import DataFrame, SparkSession

from mashtun.lake import Lake
from mashtun.operators import (
    coordinates,
    counting,
    feed_health,
    history,
    quality,
    schemas,
    spelling,
    venues,
)
from mashtun.operators.neighbours import nearest_neighbours
from mashtun.operators.pages import parse_records
from mashtun.operators.similar_names import similar_name_pairs
from mashtun.sources import bronze, silver
from mashtun.sources.page_files import read_page_files
from mashtun.sources.scratch import Scratch

_ON_PAGE_FILES = (
    feed_health.audit_page_files,
    schemas.infer_field_types,
    schemas.schema_drift,
)

_ON_RECORDS = (
    quality.filter_audit,
    quality.dedup_audit,
    quality.column_profile,
    quality.count_bounds,
    quality.layer_reconciliation,
    history.version_history,
    history.snapshot_diff,
    history.daily_gold,
    history.type_transitions,
    history.vanished_breweries,
    history.stale_survivors,
    history.quality_report_history,
    history.volume_alerts,
)

_ON_SILVER = (
    quality.partition_sizes,
    counting.normalized_counts,
    counting.rollup,
    counting.type_pivot,
    counting.type_shares,
    counting.top_cities,
    coordinates.typed_coordinates,
    coordinates.repair_coordinates,
    nearest_neighbours,
    spelling.location_variants,
    spelling.id_collisions,
    similar_name_pairs,
    venues.assign_venues,
    venues.count_venues,
    venues.combine_listings,
)

REPORTS = {
    report.__name__: report for report in (*_ON_PAGE_FILES, *_ON_RECORDS, *_ON_SILVER)
}


def run_report(
    spark: SparkSession, lake: Lake, name: str, scratch: Scratch
) -> DataFrame:
    """Run the named report from `REPORTS` on its input layer, without modifying the lake.

    Most record-level reports scan their input more than once, so parsed bronze is staged in `scratch` first.
    """
    report = REPORTS[name]
    if report in _ON_PAGE_FILES:
        return report(read_page_files(spark, lake.bronze))
    if report in _ON_RECORDS:
        return report(
            scratch.stage(parse_records(bronze.read_records(spark, lake.bronze)))
        )
    return report(silver.read_silver(spark, lake.silver, silver.BASE_SCHEMA))
