"""Entity resolution for duplicates that deduplication by id misses, and imputation of missing values.

Each model writes a one-row `metrics` table alongside the `predictions` table that its query returns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mashtun.models import brewery_type, duplicate_match, missing_state
from mashtun.models.results import write_with_metrics
from mashtun.operators import similar_names, venues
from mashtun.queries.inputs import bronze_records, silver_stored
from mashtun.sources.scratch import Scratch
from mashtun.sources.tables import load_table


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of ids in the same city whose names have an edit distance of at most two."""
    return similar_names.similar_name_pairs(silver_stored(spark, data_dir))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each id to a venue: a connected component of listings linked by shared phone numbers or websites."""
    return venues.assign_venues(silver_stored(spark, data_dir))


def gold_distinct_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold counts of distinct venues, counting listings that share a phone number or website once."""
    return venues.count_venues(silver_stored(spark, data_dir))


def venue_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per venue by coalescing the fields of its listings."""
    return venues.combine_listings(silver_stored(spark, data_dir))


def impute_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every brewery, and store the holdout accuracy alongside the baseline."""
    with Scratch(spark, "listings") as scratch:
        features = scratch.stage(
            brewery_type.extract_features(silver_stored(spark, data_dir))
        )
        return _store_and_evaluate(
            "brewery-type", brewery_type.predict_types(features), brewery_type.accuracy
        )


def recover_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a state for every id so that missing states can be imputed, and store the holdout accuracy."""
    with Scratch(spark, "listings") as scratch:
        listings = scratch.stage(
            missing_state.latest_with_split(bronze_records(spark, data_dir))
        )
        return _store_and_evaluate(
            "state", missing_state.predict_states(listings), missing_state.accuracy
        )


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a match score for every manually labeled pair, and store the holdout ROC AUC."""
    labeled_pairs = load_table(spark, data_dir, "reviewed_pairs")
    with Scratch(spark, "pairs") as scratch:
        pair_features = scratch.stage(
            duplicate_match.compare_pairs(
                labeled_pairs, bronze_records(spark, data_dir)
            )
        )
        return _store_and_evaluate(
            "match",
            duplicate_match.score_pairs(pair_features),
            duplicate_match.area_under_curve,
        )


def _store_and_evaluate(
    model_name: str, predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return write_with_metrics(
        predictions,
        evaluate,
        Scratch(predictions.sparkSession, "model").path(model_name),
    )
