"""The `paged_json` data source: reads a live feed's raw pages in batch, or as a stream with page numbers as offsets."""

import json
import pkgutil
import sys
from collections.abc import Iterator, Mapping

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from mashtun.sources.client import (
    DEFAULT_PAGE_SIZE,
    FetchResult,
    FeedClient,
    FetchPolicy,
    http_get,
)
from mashtun.sources.listing import write_files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROGRESS_FILE = "fetched"


class PagedJsonFormat(DataSource):
    """Data source with one row per page request. Register it with `spark.dataSource.register(PagedJsonFormat)`.

    Options: `url`; `per_page`; `total`, which skips the metadata request; `pages_per_second`; and `transport`,
    the `module:function` that makes the requests. Pages are requested in order, up to the first without records.
    Every action refetches the pages. For multiple feeds or concurrent connections, use `LiveSource`.

    Streaming reads fetch `pages_per_range` pages per micro-batch. They require `progress`, the URI of a directory with
    the same lifetime as the checkpoint, where the task that fetched a range records whether more pages may follow.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return "page int, attempts int, http_status int, body string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(_Feed(self.options))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _PageStreamReader(_Feed(self.options), self.options["progress"])


class _Feed:
    def __init__(self, options: Mapping[str, str]):
        self.policy = FetchPolicy(
            pages_per_second=float(
                options.get("pages_per_second", FetchPolicy.pages_per_second)
            ),
            pages_per_range=int(
                options.get("pages_per_range", FetchPolicy.pages_per_range)
            ),
        )
        transport = (
            pkgutil.resolve_name(options["transport"])
            if "transport" in options
            else http_get
        )
        self._client = FeedClient(self.policy, transport)
        self._url = options["url"]
        self._per_page = int(options.get("per_page", DEFAULT_PAGE_SIZE))
        total = (
            int(options["total"])
            if "total" in options
            else self._client.total(self._url)
        )
        self.last_page = (total + self._per_page - 1) // self._per_page

    def walk(self, after_page: int, to_page: int) -> Iterator[tuple[int, FetchResult]]:
        return self._client.walk(
            self._url, self._per_page, range(after_page + 1, to_page + 1)
        )


class _PageReader(DataSourceReader):
    def __init__(self, feed: _Feed):
        self._feed = feed

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for page, response in self._feed.walk(0, self._feed.last_page):
            yield page, *response


class _PageStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the last page of a range. It advances only after that range has been fetched."""

    def __init__(self, feed: _Feed, progress: str):
        self._feed, self._progress = feed, progress

    def initialOffset(self) -> dict:
        return {"page": 0}

    def latestOffset(self) -> dict:
        fs, progress_dir = pyarrow.fs.FileSystem.from_uri(self._progress)
        try:
            with fs.open_input_file(
                f"{progress_dir}/{_PROGRESS_FILE}"
            ) as progress_file:
                page, has_more = json.loads(progress_file.read())
        except FileNotFoundError:
            page, has_more = 0, True
        end_page = (
            min(page + self._feed.policy.pages_per_range, self._feed.last_page)
            if has_more
            else page
        )
        return {"page": max(page, end_page)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["page"], end["page"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        response = None
        for page, response in self._feed.walk(*partition.value):
            yield page, *response
        progress_state = partition.value[1], response is None or response.has_records()
        write_files(
            self._progress, [(_PROGRESS_FILE, json.dumps(progress_state).encode())]
        )
