"""Backfill rejected records from the previous valid version of the same listing."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, last, shiftright, struct

from mashtun.fields import REQUIRED_FIELDS, RUN_ORDER
from mashtun.functions.text import is_filled
from mashtun.operators.dedup import deduplicate
from mashtun.operators.joins import union_by_name, with_ids_in

# Each id's records are sorted in blocks. A block holds records of one run whose `seq` differs only in these low bits.
_BLOCK_BITS = 16


def backfill_rejected_records(rejected: DataFrame, valid: DataFrame) -> DataFrame:
    """Return each recoverable rejected record once, with missing required fields backfilled and `donor_seq` added.

    The donor is the latest preceding `valid` record with the same id. It must match every required field populated
    in the rejected record, since a mismatch may mean the listing has moved or changed ownership.
    """
    rejected = deduplicate(rejected.filter(is_filled("id")), ["seq"])
    donor = col("_donor")
    matches_donor = reduce(
        operator.and_,
        (~is_filled(name) | (col(name) == donor[name]) for name in REQUIRED_FIELDS),
    )
    matched = rejected.join(_find_donors(rejected, valid), "seq").filter(matches_donor)
    backfill_cols = {name: donor[name] for name in REQUIRED_FIELDS}
    return matched.withColumns(backfill_cols | {"donor_seq": donor["seq"]}).drop(
        "_donor"
    )


def _find_donors(rejected: DataFrame, valid: DataFrame) -> DataFrame:
    """Find each rejected record's donor with an as-of join.

    The join runs in two stages so that a skewed id (e.g. a third of all records) is not sorted by a single task.
    """
    candidates = with_ids_in(valid, rejected).select(
        "id", *RUN_ORDER, struct("seq", *REQUIRED_FIELDS).alias("offer")
    )
    combined = union_by_name(candidates, rejected.select("id", *RUN_ORDER)).withColumn(
        "block", shiftright("seq", _BLOCK_BITS)
    )
    block_key = ["id", "run_ts", "block"]
    last_candidate = last("offer", ignorenulls=True)
    block_window = Window.partitionBy(*block_key).orderBy("seq")
    prior_blocks_window = (
        Window.partitionBy("id")
        .orderBy(*block_key[1:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_block = combined.groupBy(*block_key).agg(F.max("offer").alias("offer"))
    prior_block_donors = latest_per_block.select(
        *block_key, last_candidate.over(prior_blocks_window).alias("inherited")
    )
    same_block_donors = combined.withColumn(
        "near", last_candidate.over(block_window)
    ).filter(isnull("offer"))
    return same_block_donors.join(prior_block_donors, block_key).select(
        "seq", coalesce("near", "inherited").alias("_donor")
    )
