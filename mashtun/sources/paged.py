"""Paginated JSON feeds as DataFrames, either fetched live or replayed from recorded responses."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mashtun.fields import SUMMARY_FIELDS
from mashtun.functions.evaluation import prevent_filter_pushdown
from mashtun.functions.json_text import text_fields_of_each
from mashtun.functions.numbers import total
from mashtun.operators import paging
from mashtun.operators.joins import join_null_safe
from mashtun.sources.client import FeedClient, FetchPolicy
from mashtun.sources.scratch import Scratch
from mashtun.sources.tables import constant_table, empty_table

_PAGES_PER_BATCH = 32
_METADATA_SCHEMA = pa.schema([("run_id", pa.int64()), ("meta_body", pa.string())])
_FETCH_RESULT_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("page", pa.int32()),
        ("attempts", pa.int32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)


class PagedSource(ABC):
    """Base class for sources of extraction runs and their page responses.

    `runs` has one row per run, with at least `run_id`, `run_ts`, `total` and `total_pages`. A source that sets
    `answers_cost_requests` is landed one page range at a time, and receives each run's start page as `from_page`.
    """

    answers_cost_requests = False

    def __init__(self, runs: DataFrame, policy: FetchPolicy):
        self.runs = runs
        self.policy = policy

    @abstractmethod
    def answers(self, runs: DataFrame, landed_pages: DataFrame) -> DataFrame:
        """Return at most one response per page not in `landed_pages`: `attempts`, `http_status`, `objects`, `body`.

        Pages without a response may be omitted, and pages past the end of a run may be included.
        """

    @abstractmethod
    def second_answers(self, runs: DataFrame, landed_pages: DataFrame) -> DataFrame:
        """Like `answers`, but retry every planned page not in `landed_pages`, even if other pages fail."""

    def missing_pages(self, runs: DataFrame, landed_pages: DataFrame) -> DataFrame:
        """Return planned pages that have not landed and are now available, with `run_ts`. Continues past gaps."""
        valid_responses = self.second_answers(runs, landed_pages).where(
            col("objects") > 0
        )
        run_pages = join_null_safe(
            valid_responses, runs.select("run_id", "run_ts", "total_pages"), ["run_id"]
        )
        return run_pages.where(col("page").between(1, col("total_pages"))).drop(
            "total_pages"
        )

    def pages(
        self,
        runs: DataFrame | None = None,
        landed_pages: DataFrame | None = None,
        last_page: int | None = None,
        used_once: bool = False,
    ) -> DataFrame:
        """Return the pages delivered by the runs up to `last_page`, excluding `landed_pages`.

        Per-page record counts are staged for later actions unless `used_once` is set. Within a single action, both
        uses of the counts read the same columns and so share a shuffle.
        """
        runs = self.runs if runs is None else runs
        landed_pages = self._no_pages() if landed_pages is None else landed_pages
        responses = self.answers(runs, landed_pages)
        if last_page is not None:
            responses = responses.where(col("page") <= last_page)
        # Validate each body once and derive the cutoff from the record counts. Bodies then only go through a join
        # on (run, page), so a large run cannot cause skew.
        record_counts = responses.select(*paging.PAGE_KEY, "objects")
        if not used_once:
            record_counts = Scratch(runs.sparkSession, "verdicts").stage(record_counts)
        delivered = paging.delivered_pages(runs, record_counts, landed_pages)
        return responses.select(
            *paging.PAGE_KEY, "body", "attempts", "http_status"
        ).join(delivered, paging.PAGE_KEY)

    def records(self, fields: Sequence[str] = SUMMARY_FIELDS) -> DataFrame:
        """Return one row per delivered record: `run_id`, `page`, 1-based `position`, and `fields` as strings."""
        exploded_fields = posexplode(text_fields_of_each(col("body"), fields)).alias(
            "index", "fields"
        )
        indexed_records = self.pages().select(*paging.PAGE_KEY, exploded_fields)
        return indexed_records.select(
            *paging.PAGE_KEY, (col("index") + 1).alias("position"), "fields.*"
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of each page request, up to the one that stopped its run."""
        return paging.fetch_outcomes(
            self.runs, self.answers(self.runs, self._no_pages()), self.policy.waits()
        )

    def progress(self) -> DataFrame:
        """Return each run with its successful pages, first gap and completion status."""
        return paging.run_progress(self.runs, self.answers(self.runs, self._no_pages()))

    def _no_pages(self) -> DataFrame:
        return empty_table(self.runs.sparkSession, "run_id long, page int")


class RecordedSource(PagedSource):
    """Replays feeds from a response log. The retry policy is applied as an aggregation over the log.

    `runs`: run_id, run_ts, per_page, meta_body. `responses`: run_id, page, attempt, timed_out, http_status, body.
    """

    def __init__(
        self, runs: DataFrame, responses: DataFrame, policy: FetchPolicy = FetchPolicy()
    ):
        super().__init__(paging.plan_runs(runs), policy)
        self._responses = responses

    def answers(self, runs: DataFrame, landed_pages: DataFrame) -> DataFrame:
        attempts = paging.usable_attempts(self._responses, self.policy.max_attempts)
        return paging.first_responses(attempts).join(
            landed_pages, paging.PAGE_KEY, "left_anti"
        )

    def second_answers(self, runs: DataFrame, landed_pages: DataFrame) -> DataFrame:
        # Filter out landed pages first, so that only the remaining bodies are parsed.
        responses = self._responses.where(~col("timed_out")).join(
            landed_pages, paging.PAGE_KEY, "left_anti"
        )
        with_counts = responses.withColumn(
            "objects", prevent_filter_pushdown(paging.response_record_count())
        )
        return paging.first_responses(with_counts.where(col("objects") > 0))


def build_feed_runs(
    spark: SparkSession, urls: Sequence[str], run_ts: datetime, per_page: int
) -> DataFrame:
    """Build one `LiveSource` run per URL. The same URL and timestamp give the same `run_id`, so runs can resume."""
    feeds = constant_table(
        spark, [{"url": url} for url in dict.fromkeys(urls)], "url string"
    )
    runs = feeds.withColumns({"run_ts": lit(run_ts), "per_page": lit(per_page)})
    return runs.withColumn("run_id", derive_run_id(col("url"), col("run_ts")))


def derive_run_id(url: Column, run_ts: Column) -> Column:
    """Hash a live run's URL and timestamp into a deterministic, non-negative ID."""
    return shiftrightunsigned(xxhash64(url, run_ts), 1)


class LiveSource(PagedSource):
    """Fetches feeds over HTTP on the executors.

    `runs`: run_id, run_ts, per_page, url. Totals are fetched eagerly. All responses are staged in `scratch` before
    use, so a later action or a lost executor does not repeat the requests.
    """

    answers_cost_requests = True

    def __init__(
        self, runs: DataFrame, scratch: Scratch, client: FeedClient = FeedClient()
    ):
        self._scratch = scratch
        self._client = client
        self._tasks = runs.sparkSession.sparkContext.defaultParallelism

        def fetch_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bodies = [client.metadata(url) for url in batch["url"].to_pylist()]
                yield pa.record_batch(
                    [batch["run_id"].to_pylist(), bodies], schema=_METADATA_SCHEMA
                )

        urls = runs.select("run_id", "url").repartition(self._tasks, "url")
        metadata = urls.mapInArrow(fetch_metadata, from_arrow_schema(_METADATA_SCHEMA))
        runs_with_metadata = runs.select("run_id", "run_ts", "per_page", "url").join(
            scratch.stage(metadata), "run_id"
        )
        super().__init__(paging.plan_runs(runs_with_metadata), client.policy)

    def answers(self, runs: DataFrame, landed_pages: DataFrame) -> DataFrame:
        return self._fetch(runs, landed_pages, past_gaps=False)

    def second_answers(self, runs: DataFrame, landed_pages: DataFrame) -> DataFrame:
        return self._fetch(runs, landed_pages, past_gaps=True)

    def _fetch(
        self, runs: DataFrame, landed_pages: DataFrame, past_gaps: bool
    ) -> DataFrame:
        client = self._client

        def fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            stopped_key = None
            for gap in (row for batch in batches for row in batch.to_pylist()):
                if stopped_key == (gap["run_id"], gap["connection"]):
                    continue
                pages = client.share(
                    gap["connection"], gap["first_page"], gap["last_page"]
                )
                response = None
                for page, response in client.walk(
                    gap["url"], gap["per_page"], pages, past_gaps
                ):
                    yield {"run_id": gap["run_id"], "page": page, **response._asdict()}
                if not (past_gaps or response is None or response.has_records()):
                    stopped_key = (gap["run_id"], gap["connection"])

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(fetch_ranges(batches), _PAGES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    list(rows), schema=_FETCH_RESULT_SCHEMA
                )

        gaps = paging.missing_ranges(runs, landed_pages)
        range_size = self.policy.pages_per_range
        if "from_page" in runs.columns:
            gaps = paging.ranges_from(gaps, col("from_page"))
        page_count = total(
            least(col("last_page") - col("first_page") + 1, lit(range_size))
        )
        gaps, metrics = self._scratch.stage_and_measure(gaps, page_count.alias("pages"))
        # Partition by (url, connection) so that each connection runs in a single task, which enforces the rate limit.
        # Use enough partitions for about one range per task, whether from one feed or several small ones.
        work_items = (
            gaps.withColumn(
                "connection",
                explode(sequence(lit(0), lit(self.policy.connections - 1))),
            )
            .select(
                "url", "connection", "run_id", "per_page", "first_page", "last_page"
            )
            .repartition(
                max(
                    self._tasks,
                    (metrics["pages"] // range_size + 1) * self.policy.connections,
                ),
                "url",
                "connection",
            )
            .sortWithinPartitions("url", "connection", "run_id", "first_page")
        )
        responses = work_items.mapInArrow(
            fetch_batches, from_arrow_schema(_FETCH_RESULT_SCHEMA)
        )
        return self._scratch.stage(
            responses.withColumn("objects", paging.response_record_count())
        )
