"""Reprocess quarantined records so that an update is not lost because of one missing field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from mashtun.errors import IncompleteTableError
from mashtun.lake import Lake
from mashtun.operators.cleaning import filter_valid_records
from mashtun.operators.readmission import backfill_rejected_records
from mashtun.plans.incremental import update_layers
from mashtun.sources import tables
from mashtun.sources.retracted import exclude_retracted
from mashtun.sources.scratch import Scratch


def readmit(
    records: DataFrame, quarantine_path: str, readmitted_path: str, lake: Lake
) -> DataFrame:
    """Backfill quarantined records from the parsed `records` where possible, and merge them into silver and gold.

    Backfilled records move to the table at `readmitted_path`, which is returned; include it in a rebuild's input to
    preserve their updates. Other quarantined records and `records` are unchanged. The job is idempotent and resumes
    after a failure. A partially written quarantine table raises an error and must be regenerated.
    """
    spark = records.sparkSession
    if not tables.is_complete(spark, quarantine_path):
        raise IncompleteTableError(
            f"no completely written quarantine at {quarantine_path}"
        )
    rejected = tables.read_table(spark, quarantine_path)
    valid_records = filter_valid_records(exclude_retracted(records, lake.silver))
    with Scratch(spark, "readmission") as scratch:
        backfilled, metrics = scratch.stage_and_measure(
            backfill_rejected_records(
                exclude_retracted(rejected, lake.silver).drop("failed_fields"),
                valid_records,
            ),
            count("*").alias("records"),
            F.hex(bit_xor(xxhash64("seq", "donor_seq"))).alias("digest"),
        )
        # Derive the batch id from the content so that a retry recognises the batch and does not double-count it in gold.
        batch = backfilled.withColumn(
            "batch", lit(batch_id := "readmitted-{records}-{digest}".format(**metrics))
        )
        if metrics["records"]:
            tables.replace_partitions(batch, readmitted_path, ["batch"], cluster=False)
            update_layers(backfilled, lake, batch_id)
            still_rejected = rejected.join(backfilled, "seq", "left_anti").select(
                rejected.columns
            )
            tables.replace_table(scratch.stage(still_rejected), quarantine_path)
    return tables.read_table(spark, readmitted_path, batch.schema).drop("batch")
