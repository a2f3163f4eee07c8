"""Parse page files into records.

Each page file is a row of `path`, `written_at` and `content`. A JSON array of objects yields one record per
element, a single object yields one record and a blank file yields none. Any other content is corrupt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    struct,
    try_to_date,
    when,
)

from mashtun.fields import SOURCE_FIELDS, VERSION
from mashtun.functions.dates import start_of_day, utc_date
from mashtun.functions.evaluation import prevent_filter_pushdown
from mashtun.functions.json_text import (
    count_objects,
    wrap_in_array,
    leading_objects,
    split_objects,
    starts_object,
    text_fields,
    text_fields_of_each,
)
from mashtun.functions.text import null_if_empty

# Page file paths encode the run date in the folder name, and the write time and page number in the file name.
PAGE_FILE_NAME = r"ingested_at_([0-9]{8})/([0-9]{6})-([0-9]{1,9})\.json"


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's `kind` ('array', 'object', 'blank' or 'corrupt') and its count of JSON `objects`."""
    content = col("content")
    object_count = col("_counted")
    kind = (
        when(
            object_count.isNull(),
            when(content.rlike(r"\A\s*+\z"), "blank").otherwise("corrupt"),
        )
        .when(~col("_lone"), "array")
        .when(object_count == 1, "object")
        .otherwise("corrupt")
    )
    count_expr = count_objects(
        when(col("_lone"), wrap_in_array(content)).otherwise(content)
    )
    return (
        files.withColumn("_lone", starts_object(content))
        .withColumn("_counted", prevent_filter_pushdown(count_expr))
        .withColumn("kind", kind)
        .withColumn(
            "objects",
            when(col("kind").isin("array", "object"), object_count).otherwise(0),
        )
        .drop("_lone", "_counted")
    )


def is_corrupt() -> Column:
    """Return whether an inspected file is corrupt."""
    return col("kind") == "corrupt"


def array_text() -> Column:
    """Return an inspected file's records as a JSON array string, or null if the file is blank or corrupt."""
    kind, content = col("kind"), col("content")
    return when(kind == "array", content).when(kind == "object", wrap_in_array(content))


def ingest_date(path: Column | str = "path") -> Column:
    """Extract the date string from the last `ingested_at_YYYYMMDD` folder in a path, or null if there is none."""
    return null_if_empty(
        regexp_extract(path, r"(?s)\A(?:.*/)?ingested_at_([0-9]{8})/", 1)
    )


def scan_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per record with its file metadata and `fields` as strings.

    A corrupt file yields one row with null fields.
    """

    def extract_path_part(group: int) -> Column:
        return null_if_empty(regexp_extract("path", PAGE_FILE_NAME + r"\z", group))

    files_with_metadata = inspect_files(files).withColumns(
        {
            "ingest_date": extract_path_part(1),
            "file_time": extract_path_part(2),
            "page": extract_path_part(3).cast("int"),
        }
    )
    records = text_fields_of_each(
        when(is_corrupt(), "[{}]").otherwise(array_text()), fields
    )
    return files_with_metadata.select(
        "*", posexplode(records).alias("index", "fields")
    ).select(
        "path",
        (col("index") + 1).alias("position"),
        "ingest_date",
        "file_time",
        "page",
        is_corrupt().alias("corrupt"),
        "fields.*",
    )


def file_origin() -> Column:
    """Build a page file's origin struct, which sorts before all landed pages, then by write time and path."""
    return _origin_struct(False, col("written_at"), lit(None), col("path"), lit(None))


def landed_origin() -> Column:
    """Build a landed page's origin struct, which sorts by run timestamp, run id and page number."""
    return _origin_struct(True, col("run_ts"), col("run_id"), lit(None), col("page"))


def _origin_struct(
    is_landed: bool, timestamp: Column, run_id: Column, path: Column, page: Column
) -> Column:
    return struct(
        lit(is_landed).alias("landed"),
        timestamp.alias("at"),
        run_id.cast("long").alias("run_id"),
        path.cast("string").alias("path"),
        page.cast("int").alias("page"),
    )


def record_version(origin: Column, position: Column) -> Column:
    """Build a version struct that identifies a record's source and sorts from oldest to newest."""
    return origin.withField("position", position).alias(VERSION)


def parsed_version() -> Column:
    """Build the version of a parsed record, which is identified only by its `run_ts` and `seq`."""
    origin = _origin_struct(True, col("run_ts"), col("seq"), lit(None), lit(None))
    return record_version(origin, lit(None).cast("int"))


def version_before(run_ts: Column) -> Column:
    """Build a version that sorts after all earlier runs and before this one. A null `run_ts` sorts first."""
    origin = _origin_struct(
        True, run_ts.cast("timestamp"), lit(None), lit(None), lit(None)
    )
    return record_version(
        origin.withField("landed", run_ts.isNotNull()), lit(None).cast("int")
    )


def is_newer(version: Column, other: Column) -> Column:
    """Return whether `version` is newer than `other`. A parsed and a raw record are compared by timestamp first."""
    formats_differ = version["position"].isNull() != other["position"].isNull()
    compare_by_time = formats_differ & (version["at"] != other["at"])
    return when(compare_by_time, version["at"] > other["at"]).otherwise(version > other)


def files_as_pages(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert page files to `origin`, `records` and `passthrough_cols`. A corrupt file yields one null record."""
    records = when(is_corrupt(), array(lit(None))).otherwise(
        split_objects(array_text(), col("objects"))
    )
    return inspect_files(files).select(
        file_origin().alias("origin"), records.alias("records"), *passthrough_cols
    )


def salvage_pages(files: DataFrame) -> DataFrame:
    """Recover pages from corrupt (e.g. truncated) files, keeping the complete records before the corruption."""
    corrupt_files = inspect_files(files).filter(is_corrupt())
    return corrupt_files.select(
        file_origin().alias("origin"), leading_objects(col("content")).alias("records")
    )


def raw_records(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode pages into one row per record with its version, its JSON string as `record` and `passthrough_cols`."""
    # With a non-outer explode, Spark would add an empty-array filter that splits every page a second time.
    exploded = pages.select(
        "origin",
        *passthrough_cols,
        posexplode_outer("records").alias("index", "record")
    )
    version = record_version(col("origin"), col("index") + 1)
    return exploded.filter(col("index").isNotNull()).select(
        version, "record", *passthrough_cols
    )


def with_text_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `fields` to raw records as string columns, parsing each record once regardless of downstream use."""
    return records.select("*", inline(array(text_fields(col("record"), fields))))


def run_timestamp(records: DataFrame) -> Column:
    """Return the timestamp that identifies the run of each parsed or raw record.

    Page files have no run identifier, so files with the same ingest date count as one run at midnight on that
    date. Files outside a dated folder fall back to their UTC write date.
    """
    if "run_ts" in records.columns:
        return col("run_ts")
    version = col(VERSION)
    folder_date = try_to_date(ingest_date(version["path"]), "yyyyMMdd")
    file_run_ts = start_of_day(coalesce(folder_date, utc_date(version["at"])))
    return when(version["landed"], version["at"]).otherwise(file_run_ts)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse raw records into `run_ts`, `seq` (the version) and the source fields for audits and history reports."""
    order_cols = run_timestamp(records).alias("run_ts"), col(VERSION).alias("seq")
    return with_text_fields(records, SOURCE_FIELDS).select(*order_cols, *SOURCE_FIELDS)
