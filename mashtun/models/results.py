"""Write model predictions together with their evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from mashtun.sources import tables

log = logging.getLogger(__name__)


def write_with_metrics(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Write the `predictions` table and the one-row `metrics` table from `evaluate`. Return the stored predictions."""
    spark = predictions.sparkSession
    tables.replace_table(predictions, f"{output_dir}/predictions")
    stored_predictions = tables.read_table(
        spark, f"{output_dir}/predictions", predictions.schema
    )
    tables.replace_table(evaluate(stored_predictions), f"{output_dir}/metrics")
    log.info(
        "%s/metrics: %s",
        output_dir,
        tables.read_table(spark, f"{output_dir}/metrics").first().asDict(),
    )
    return stored_predictions
