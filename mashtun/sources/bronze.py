"""The bronze (raw) layer. It is append-only, except when listings are erased.

Ingestion writes JSON Lines, one page per line with its records exactly as the feed sent them:

    <root>/ingest_date=YYYYMMDD/load=<name>/part-*.txt

These files are large and splittable, and each page is either read in full or not at all. Legacy page files,
one per page, may be stored anywhere else under the same root and are read along with them. After
compaction, a page file is read from its compacted copy, and the original may be removed:

    <root>/_compacted/records/ingest_date=YYYYMMDD/part-*.parquet
"""

from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    input_file_name,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    when,
)

from mashtun.functions.dates import date_stamp
from mashtun.functions.json_text import split_objects
from mashtun.operators.joins import union_by_name
from mashtun.operators.pages import (
    file_origin,
    files_as_pages,
    landed_origin,
    raw_records,
    record_version,
)
from mashtun.sources import filesystem, page_files
from mashtun.sources.listing import list_files, estimate_read_cost
from mashtun.sources.page_files import BATCH_BYTES, FILE_KEY, LANDED_FILE_PATTERN
from mashtun.sources.scratch import Scratch
from mashtun.sources.tables import read_folders, read_table, replace_partitions

_COMPACTED_RECORDS_DIR = "_compacted/records"
_LINE_PREFIX = '{"records":'
_ORIGIN_PREFIX = ',"run_id":'
_ORIGIN_SCHEMA = (
    "run_id long, run_ts timestamp, page int, attempt int, record_count int"
)
_COMPACTED_SCHEMA = "path string, written_at timestamp, position int, record string"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Batch(NamedTuple):
    """A subset of `files` from `list_bronze`, with their raw `records` and `pages` tagged by source `file`.

    Each compacted record is represented as a single-record page.
    """

    files: DataFrame
    records: DataFrame
    pages: DataFrame


def compaction_folders(root: str) -> tuple[str, str]:
    """Return the paths under `root` for compacted records and quarantined corrupt files."""
    return f"{root}/{_COMPACTED_RECORDS_DIR}", f"{root}/_compacted/corrupt"


def land_pages(pages_df: DataFrame, root: str, load: str) -> None:
    """Write valid, non-empty pages (run_id, run_ts, page, attempt, objects, body) under the given load name.

    A new load name appends to bronze. Rewriting the same pages under the same name is idempotent.
    """
    lines_df = pages_df.select(
        serialize_page(),
        date_stamp("run_ts").alias("ingest_date"),
        lit(load).alias("load"),
    )
    # Pages are evenly distributed and span few dates, so clustering would add an unnecessary shuffle.
    replace_partitions(lines_df, root, ["ingest_date", "load"], "text", cluster=False)


def overwrite_load(lines_df: DataFrame, load_folder: str) -> None:
    """Overwrite a single load partition with `lines_df`, which must not be empty."""
    date_folder, _, load = load_folder.rpartition("/load=")
    replace_partitions(
        lines_df.withColumn("load", lit(unquote(load))),
        date_folder,
        ["load"],
        "text",
        cluster=False,
    )


def serialize_page() -> Column:
    """Serialize a page as a single JSON line for `land_pages`."""
    origin_json = to_json(
        struct(
            "run_id", "run_ts", "page", "attempt", col("objects").alias("record_count")
        ),
        _TIMESTAMP_OPTIONS,
    )
    # Line breaks in valid JSON can only be whitespace. Origin metadata goes last, so a truncated line has none.
    single_line_body = replace(
        replace("body", lit("\n"), lit(" ")), lit("\r"), lit(" ")
    )
    return concat(
        lit(_LINE_PREFIX), single_line_body, lit(","), substr(origin_json, lit(2))
    ).alias("line")


def read_landed_pages(
    spark: SparkSession, root: str, dates: Iterable[str] | None = None
) -> DataFrame:
    """Read the complete landed pages for the given ingest dates (all dates by default)."""
    dates = (
        filesystem.partition_values(spark, root, "ingest_date")
        if dates is None
        else set(dates)
    )
    return read_pages_from_folders(
        spark,
        root,
        [
            filesystem.partition_folder(root, "ingest_date", date)
            for date in sorted(dates)
        ],
    )


def read_load(
    spark: SparkSession, root: str, dates: Iterable[str] | None, load: str
) -> DataFrame:
    """Read the complete pages of one load for the given ingest dates, or for all dates if `dates` is None."""
    dates = (
        filesystem.partition_values(spark, root, "ingest_date")
        if dates is None
        else dates
    )
    date_folders = (
        filesystem.partition_folder(root, "ingest_date", date) for date in dates
    )
    return read_pages_from_folders(
        spark,
        root,
        [filesystem.partition_folder(folder, "load", load) for folder in date_folders],
    )


def read_pages_from_folders(
    spark: SparkSession, root: str, folders: Iterable[str]
) -> DataFrame:
    """Read the complete pages from date or load partition folders. Page bodies are parsed only if `records` is used."""
    lines_df = read_folders(
        spark,
        root,
        "line string, ingest_date string, load string",
        folders,
        format="text",
    )
    line = col("line")
    suffix = substring_index("line", _ORIGIN_PREFIX, -1)
    origin_json = when(
        suffix.rlike(r"\A[^\[\]{}]*+\}\z"),
        concat(lit("{" + _ORIGIN_PREFIX[1:]), suffix),
    )
    with_origin_df = lines_df.select(
        "*", inline(array(from_json(origin_json, _ORIGIN_SCHEMA)))
    )
    body_length = (
        octet_length(line) - octet_length(suffix) - len(_LINE_PREFIX + _ORIGIN_PREFIX)
    )
    body = substring(line.cast("binary"), len(_LINE_PREFIX) + 1, body_length).cast(
        "string"
    )
    complete_df = with_origin_df.filter(
        isnotnull("run_id") & isnotnull("page") & isnotnull("record_count")
    )
    return complete_df.withColumn(
        "records", split_objects(body, col("record_count"))
    ).drop("line")


def read_compacted(spark: SparkSession, records_path: str) -> DataFrame:
    """Read compacted page files: each `record` with its `position`, source file key and `ingest_date`."""
    return read_table(spark, records_path, f"{_COMPACTED_SCHEMA}, ingest_date string")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Read all raw records under `root` with their versions. The originals of compacted page files are not opened."""
    record_dfs = []
    compacted_path = compaction_folders(root)[0]
    files_df, read_cost = page_files.list_page_files(
        spark, root, Scratch(spark, "listing")
    )
    if filesystem.exists(spark, compacted_path):
        record_dfs.append(
            _select_compacted_records(read_compacted(spark, compacted_path))
        )
    if read_cost:
        contents_df = page_files.open_page_files(
            exclude_compacted(files_df, root), root, read_cost
        )
        record_dfs.append(raw_records(files_as_pages(contents_df)))
    if not record_dfs or filesystem.has_partitions(spark, root, "ingest_date"):
        record_dfs.append(
            raw_records(
                read_landed_pages(spark, root).withColumn("origin", landed_origin())
            )
        )
    return union_by_name(*record_dfs)


def list_bronze(spark: SparkSession, root: str, scratch: Scratch) -> DataFrame:
    """List landed, compacted and page files without opening them: `key`, `file`, `bytes` and, for page files, `FILE_KEY`."""
    file_path = col("file")
    is_landed = file_path.rlike(LANDED_FILE_PATTERN)
    should_read = ~is_landed | (size(split(file_path, "/")) == 3)
    files_df, _ = list_files(
        spark, root, scratch, should_read, start=("", _COMPACTED_RECORDS_DIR)
    )
    return page_files.with_file_metadata(files_df, ~is_landed & ~is_compacted_file())


def is_compacted_file() -> Column:
    """Check whether a listed `file` contains compacted records."""
    return col("file").startswith(f"{_COMPACTED_RECORDS_DIR}/")


def folder_of_file() -> Column:
    """Return the partition folder (load or compacted date) of a Spark-written `file`, or null for a page file."""
    return when(col("path").isNull(), regexp_replace("file", r"/[^/]*\z", ""))


def exclude_compacted(files_df: DataFrame, root: str) -> DataFrame:
    """Filter already compacted page files out of a file listing."""
    spark = files_df.sparkSession
    compacted_path = compaction_folders(root)[0]
    if not filesystem.exists(spark, compacted_path):
        return files_df
    return files_df.join(
        read_compacted(spark, compacted_path).select(FILE_KEY).distinct(),
        FILE_KEY,
        "left_anti",
    )


def read_batch(files_df: DataFrame, root: str, scratch: Scratch) -> Batch | None:
    """Stage a subset of the `list_bronze` listing in `scratch` and read it as a batch. Return None if it is empty."""
    return read_batches(files_df, root, scratch, lit(True))[0]


def read_batches(
    files_df: DataFrame, root: str, scratch: Scratch, *predicates: Column
) -> list[Batch | None]:
    """Read one batch per predicate, as in `read_batch`. No predicate may split a load or compacted date partition.

    These partitions appear atomically and are few in number, so they are read by folder path.
    """

    def build_read_plan(predicate: Column) -> Column:
        return struct(
            estimate_read_cost(predicate & isnotnull("path")).alias("cost"),
            collect_set(when(predicate & ~is_compacted_file(), folder_of_file())).alias(
                "loads"
            ),
            collect_set(when(predicate & is_compacted_file(), folder_of_file())).alias(
                "dates"
            ),
        )

    files_df, metrics = scratch.stage_and_measure(
        files_df, array(*map(build_read_plan, predicates)).alias("extents")
    )
    return [
        _build_batch(files_df.filter(predicate), root, *plan)
        for predicate, plan in zip(predicates, metrics["extents"])
    ]


def stream_file_records(
    spark: SparkSession,
    root: str,
    arrivals_path: str,
    max_bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Stream raw records from page files as they arrive. A file's records are emitted again when it is compacted.

    Keep `arrivals_path` with the stream's checkpoint. This call registers the new files discovered so far there;
    a long-running stream discovers later files through `streaming.landing.start_file_watcher`.
    """
    page_files.register_new_files(spark, root, arrivals_path, max_bytes_per_batch)
    files_df = page_files.stream_page_files(spark, root, arrivals_path)
    reader = (
        page_files.file_stream(spark)
        .schema(_COMPACTED_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
    )
    compacted_df = reader.parquet(
        f"{filesystem.literal(compaction_folders(root)[0])}/ingest_date=*"
    )
    return raw_records(files_as_pages(files_df)).unionByName(
        _select_compacted_records(compacted_df)
    )


def _build_batch(
    files_df: DataFrame,
    root: str,
    read_cost: int,
    load_folders: list[str],
    date_folders: list[str],
) -> Batch | None:
    spark, page_dfs = files_df.sparkSession, []
    load_folders, date_folders = (
        [f"{root}/{folder}" for folder in folders]
        for folders in (load_folders, date_folders)
    )
    if read_cost:
        page_dfs.append(
            files_as_pages(
                page_files.open_page_files(
                    files_df.filter(isnotnull("path")), root, read_cost
                ),
                "file",
            )
        )
    if load_folders:
        landed_df = read_pages_from_folders(spark, root, load_folders)
        page_dfs.append(
            landed_df.select(
                landed_origin().alias("origin"),
                "records",
                _relative_input_file(3).alias("file"),
            )
        )
    record_dfs = [raw_records(pages_df, "file") for pages_df in page_dfs]
    if date_folders:
        compacted_df = read_folders(
            spark,
            compaction_folders(root)[0],
            f"{_COMPACTED_SCHEMA}, ingest_date string",
            date_folders,
        )
        compacted_df = compacted_df.withColumn("file", _relative_input_file(4))
        record_dfs.append(_select_compacted_records(compacted_df, "file"))
        page_dfs.append(
            compacted_df.select(
                file_origin().alias("origin"), array("record").alias("records"), "file"
            )
        )
    return (
        Batch(files_df, union_by_name(*record_dfs), union_by_name(*page_dfs))
        if page_dfs
        else None
    )


def _relative_input_file(depth: int) -> Column:
    """Return the root-relative path of a row's input file, which is `depth` levels below the root."""
    return page_files.percent_decode(substring_index(input_file_name(), "/", -depth))


def _select_compacted_records(
    compacted_df: DataFrame, *extra_columns: str
) -> DataFrame:
    return compacted_df.select(
        record_version(file_origin(), col("position")), "record", *extra_columns
    )
