"""The paging protocol as set operations.

A run announces a total, plans pages 1 to ceil(total / per_page) and delivers them in order until the first
that is not good. Nothing here lists a run's planned pages or sorts its fetched ones, so neither an absurd
total nor one huge run does any harm.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    regexp_extract,
    struct,
    when,
)

from mashtun.functions.json_text import (
    count_objects,
    wrap_in_array,
    starts_object,
    text_fields,
)
from mashtun.functions.numbers import ceil_div, total
from mashtun.operators.joins import join_null_safe, union_by_name

PAGE_KEY = ["run_id", "page"]


def plan_runs(runs: DataFrame) -> DataFrame:
    """Replace each run's `meta_body` by its `total` and `total_pages`; both are 0 if it names no usable total."""
    body = col("meta_body")
    per_page = col("per_page")
    written = when(
        starts_object(body) & (count_objects(wrap_in_array(body)) == 1),
        text_fields(body, ["total"])["total"],
    )
    digits = regexp_extract(written, r"\A[0-9]{1,18}\z", 0)
    return (
        runs.withColumn("total", coalesce(digits.try_cast("long"), lit(0)))
        .withColumn(
            "total_pages",
            when(per_page > 0, ceil_div(col("total"), per_page)).otherwise(0),
        )
        .drop("meta_body")
    )


def response_record_count() -> Column:
    """The records in a response: 0 for an empty page, null for a failed one."""
    return when(col("http_status") < 400, count_objects(col("body")))


def usable_attempts(responses: DataFrame, max_attempts: int) -> DataFrame:
    """The responses that a client with this attempt limit could receive, with their `objects`."""
    usable = (
        ~col("timed_out") & col("attempt").between(1, max_attempts) & (col("page") >= 1)
    )
    # Joins add this test to their own inputs. Made here, it leaves all uses alike, so that they share a scan.
    return responses.filter(usable & col("run_id").isNotNull()).withColumn(
        "objects", response_record_count()
    )


def first_responses(attempts: DataFrame) -> DataFrame:
    """One row per page, from its lowest attempt, whose number becomes `attempts`.

    Every column is aggregated on its own, so a consumer that needs no body shuffles none.
    """
    details = [
        name for name in ("http_status", "objects", "body") if name in attempts.columns
    ]
    return attempts.groupBy(*PAGE_KEY).agg(
        F.min("attempt").alias("attempts"),
        *(min_by(name, "attempt").alias(name) for name in details),
    )


def non_empty_page_keys(answers: DataFrame) -> DataFrame:
    """The keys of the answers that hold records."""
    return answers.filter(col("objects") > 0).select(*PAGE_KEY)


def _range_boundaries(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """The pages at which a run changes between present (`step` 1) and absent (`step` -1).

    Each page steps up at its own number and down at the next, so all steps inside a stretch cancel out.
    """
    page = col("page").cast("long")
    steps = array(
        struct(page.alias("page"), lit(1).alias("step")),
        struct((page + 1).alias("page"), lit(-1).alias("step")),
    )
    before_first = runs.select(
        "run_id", lit(1).cast("long").alias("page"), lit(-1).alias("step")
    )
    return (
        pages.select("run_id", inline(steps))
        .unionByName(before_first)
        .groupBy(*PAGE_KEY)
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )


def with_first_gap(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """The runs with `first_gap`: their least planned page that is not among the distinct `pages`, or null."""
    gaps = (
        _range_boundaries(runs, pages)
        .filter(col("step") < 0)
        .groupBy("run_id")
        .agg(F.min("page").alias("gap"))
    )
    planned_gap = when(col("gap") <= col("total_pages"), col("gap"))
    return runs.join(gaps, "run_id").withColumn("first_gap", planned_gap).drop("gap")


def missing_ranges(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per run and stretch of planned pages, `first_page` to `last_page`, that `pages` lacks."""
    # The window spans a run's gaps, not its pages.
    next_present = lead("page").over(Window.partitionBy("run_id").orderBy("page"))
    gaps = (
        _range_boundaries(runs, pages)
        .withColumn("next_present", next_present)
        .filter(col("step") < 0)
    )
    return (
        runs.join(gaps, "run_id")
        .filter(col("page") <= col("total_pages"))
        .select(
            *runs.columns,
            col("page").alias("first_page"),
            least(col("next_present") - 1, "total_pages").alias("last_page"),
        )
    )


def ranges_from(ranges: DataFrame, page: Column) -> DataFrame:
    """What is left of some `missing_ranges` from a page on."""
    return ranges.filter(col("last_page") >= page).withColumn(
        "first_page", greatest("first_page", page)
    )


def next_ranges(
    runs: DataFrame, pages: DataFrame, size: int, past_gaps: bool
) -> DataFrame:
    """The runs that go on after their pages up to `to_page` were asked for, with the next `from_page` and `to_page`.

    A run that still lacks one of those pages has ended, unless it is to go `past_gaps`.
    """
    asked = col("to_page")
    gaps = missing_ranges(runs.drop("from_page"), pages)
    gaps = ranges_from(gaps, asked + 1) if past_gaps else gaps
    going_on = gaps.groupBy(*gaps.columns[:-2]).agg(
        F.min("first_page").alias("from_page")
    )
    last = least("total_pages", col("from_page") + (size - 1))
    return going_on.filter(col("from_page") > asked).withColumn("to_page", last)


def delivered_pages(
    runs: DataFrame, verdicts: DataFrame, landed: DataFrame
) -> DataFrame:
    """The good pages before each run's first gap, with the run's `run_ts`. Pages that have `landed` leave no gap.

    `verdicts` are answers without their bodies, and are read twice.
    """
    reach = with_first_gap(
        runs, non_empty_page_keys(verdicts).unionByName(landed)
    ).select(
        "run_id", "run_ts", coalesce(col("first_gap") - 1, "total_pages").alias("reach")
    )
    good = join_null_safe(verdicts.filter(col("objects") > 0), reach, ["run_id"])
    return good.filter(col("page") <= col("reach")).drop("reach")


def fetch_outcomes(runs: DataFrame, answers: DataFrame, waits: list[int]) -> DataFrame:
    """How each request of a client that waits `waits` between attempts ended, up to the one that stopped it."""
    stops = with_first_gap(runs, non_empty_page_keys(answers)).select(
        "run_id", "first_gap", "total_pages"
    )
    answered = join_null_safe(answers.drop("body"), stops, ["run_id"]).filter(
        col("page") <= coalesce("first_gap", "total_pages")
    )
    stopped_at = stops.select(
        "run_id", col("first_gap").cast("int").alias("page")
    ).filter(isnotnull("page"))
    attempts = coalesce(F.max("attempts"), lit(len(waits) + 1))
    waited = array(*(lit(sum(waits[:retries])) for retries in range(len(waits) + 1)))
    objects = F.max("objects")
    return (
        union_by_name(answered, stopped_at)
        .groupBy(*PAGE_KEY)
        .agg(
            when(objects > 0, "ok")
            .when(objects == 0, "empty")
            .otherwise("failed")
            .alias("status"),
            attempts.alias("attempts"),
            element_at(waited, attempts).alias("backoff_seconds"),
            F.max("http_status").alias("http_status"),
            total("objects").alias("records"),
        )
    )


def run_progress(runs: DataFrame, answers: DataFrame) -> DataFrame:
    """The runs with how many planned pages are good, the first that is not, and whether they are complete."""
    good = non_empty_page_keys(answers)
    counts = (
        join_null_safe(good, runs.select("run_id", "total_pages"), ["run_id"])
        .filter(col("page") <= col("total_pages"))
        .groupBy("run_id")
        .agg(count("*").alias("good_pages"))
    )
    return (
        with_first_gap(runs, good)
        .join(counts, "run_id", "left")
        .fillna(0, ["good_pages"])
        .withColumn("complete", (col("total_pages") > 0) & col("first_gap").isNull())
        .withColumnRenamed("total_pages", "planned_pages")
    )
