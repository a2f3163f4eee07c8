"""Hard-delete listings from a lake so that rebuilding from its history cannot restore them."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from mashtun.fields import LOCATION, VERSION
from mashtun.functions.json_text import wrap_in_array, text_fields
from mashtun.functions.text import as_column
from mashtun.lake import Lake
from mashtun.operators.joins import join_null_safe
from mashtun.operators.pages import files_as_pages, with_text_fields
from mashtun.plans.retraction import stored_change_sets
from mashtun.plans.transform import build_gold
from mashtun.sources import bronze, filesystem, page_files, retracted, tables
from mashtun.sources.listing import estimate_read_cost
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import SilverTable

log = logging.getLogger(__name__)


def erase_listings(ids: DataFrame, lake: Lake) -> DataFrame:
    """Delete every record whose `id` is in `ids` from bronze, silver and gold. `ids` can be of any size.

    This includes compacted copies, retracted runs and earlier silver snapshots. All other records keep their
    text and order, and page files, loads and folders with no matching id are not rewritten. Corrupt page files may
    still contain a matching id; they are left unchanged, and their `path` and `written_at` are returned. Tables outside
    the lake, such as releases, a quarantine or the shared checkpoint folder, are not modified, and an id that is
    still in the source feed will be ingested again.

    An interrupted erasure must be rerun to completion before any other job runs.
    Rerunning a completed erasure is a no-op.
    """
    spark = ids.sparkSession
    _finish_replacement(spark, lake)
    with Scratch(spark, "erasure") as scratch:
        ids = scratch.stage(ids.select(col("id").cast("string")).dropna().distinct())
        corrupt_files, metrics = Scratch(spark, "report").stage_and_measure(
            _erase_from_bronze(ids, lake, scratch).distinct(), count("*").alias("files")
        )
        _erase_from_silver(ids, lake)
    if metrics["files"]:
        log.warning(
            "%d corrupt page files were left unchanged and may still hold an erased id",
            metrics["files"],
        )
    return corrupt_files


def _erase_from_bronze(ids: DataFrame, lake: Lake, scratch: Scratch) -> DataFrame:
    """Rewrite the bronze data that contains any of the ids, and return the corrupt files."""
    spark, root = ids.sparkSession, lake.bronze
    quarantined_files = tables.read_table(
        spark, bronze.compaction_folders(root)[1], "path string, written_at timestamp"
    )
    quarantined_files = quarantined_files.select(page_files.FILE_KEY)
    if not (
        batch := bronze.read_batch(
            bronze.list_bronze(spark, root, scratch), root, scratch
        )
    ):
        return quarantined_files
    lineage_columns = "file", *(
        col(VERSION)[name].alias(name) for name in ("run_id", "page", "position")
    )
    record_ids = with_text_fields(batch.records, ["id"]).select(
        *lineage_columns, "id", isnull("record").alias("corrupt")
    )
    flagged = record_ids.join(ids.withColumn("named", lit(True)), "id", "left").filter(
        col("named") | col("corrupt")
    )
    # The collected sets are bounded by the number of records in a page.
    aggregations = collect_set("id").alias("erased"), collect_set("position").alias(
        "positions"
    )
    flagged_pages = scratch.stage(
        flagged.groupBy("file", "run_id", "page", "corrupt").agg(*aggregations)
    )
    matched_pages = flagged_pages.filter(~col("corrupt"))
    files, metrics = scratch.stage_and_measure(
        batch.files.join(matched_pages, "file", "left_semi"),
        estimate_read_cost(isnotnull("path")).alias("cost"),
        collect_set(when(bronze.is_compacted_file(), bronze.folder_of_file())).alias(
            "dates"
        ),
        collect_set(when(~bronze.is_compacted_file(), bronze.folder_of_file())).alias(
            "loads"
        ),
    )
    if metrics["cost"]:
        cleaned = _cleaned_page_files(
            files.filter(isnotnull("path")), matched_pages, root, metrics["cost"]
        )
        # Materialize first so that a retried task does not read a file it has already rewritten.
        page_files.rewrite_page_files(scratch.stage(cleaned), root)
    for load in metrics["loads"]:
        _erase_from_load(
            matched_pages.filter(col("file").startswith(f"{load}/")),
            f"{root}/{load}",
            lake,
        )
    for date in metrics["dates"]:
        _erase_from_table(ids, f"{root}/{date}", lake)
    return (
        batch.files.join(flagged_pages.filter("corrupt"), "file", "left_semi")
        .select(page_files.FILE_KEY)
        .union(quarantined_files)
    )


def _cleaned_page_files(
    files: DataFrame, matched_pages: DataFrame, root: str, read_cost: int
) -> DataFrame:
    """Return page files without their erased records. Joining before opening the files avoids shuffling content."""
    match_columns = "erased", "positions"
    opened_files = page_files.open_page_files(
        files.join(matched_pages.select("file", *match_columns), "file"),
        root,
        read_cost,
        carry=match_columns,
    )
    pages = files_as_pages(opened_files, "file", *page_files.FILE_KEY, *match_columns)
    # Re-parse only the matched positions. Rechecking the id preserves any other record that has since moved there.
    retained = F.filter(
        "records",
        lambda record, i: ~(array_contains("positions", i + 1) & _is_erased(record)),
    )
    return pages.select(
        "file", *page_files.FILE_KEY, _to_json_array(retained).alias("content")
    )


def _is_erased(record: Column) -> Column:
    return array_contains("erased", text_fields(record, ["id"])["id"]).eqNullSafe(True)


def _to_json_array(records: Column) -> Column:
    return wrap_in_array(array_join(records, ","))


def _erase_from_load(matched_pages: DataFrame, folder: str, lake: Lake) -> None:
    """Rewrite a load without its erased records. Emptied pages are kept so that ingestion does not refetch them."""
    join_keys = ["run_id", "page"]
    erased_ids = matched_pages.groupBy(*join_keys).agg(
        flatten(collect_list("erased")).alias("erased")
    )
    pages = join_null_safe(
        bronze.read_pages_from_folders(
            matched_pages.sparkSession, lake.bronze, [folder]
        ),
        erased_ids,
        join_keys,
        "left",
    )
    retained = pages.withColumn(
        "records", F.filter("records", lambda record: ~_is_erased(record))
    )
    cleaned = retained.withColumns(
        {"body": _to_json_array(col("records")), "objects": size("records")}
    )
    _replace(cleaned.select(bronze.serialize_page()), folder, lake, "text")


def _erase_from_silver(ids: DataFrame, lake: Lake) -> None:
    spark = ids.sparkSession
    table = SilverTable(ids.sparkSession, lake.silver)
    root_partitions = filesystem.entries(spark, lake.silver, f"{LOCATION}=*")
    affected_folders = [
        folder
        for folder in [*table.stored_folders(), *root_partitions]
        if _contains_any_id(ids, folder)
    ]
    if affected_folders and table.exists:
        # Switch readers to a clean snapshot before rewriting any folder in place.
        table.rewrite_without(ids)
        build_gold(spark, lake.silver, lake.gold)
    auxiliary_folders = retracted.list_archived_run_folders(
        spark, lake.silver
    ) + stored_change_sets(spark, lake)
    for folder in [
        *affected_folders,
        *(folder for folder in auxiliary_folders if _contains_any_id(ids, folder)),
    ]:
        _erase_from_table(ids, folder, lake)


def _with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet table of parsed rows or raw records, adding each one's id as `_id`."""
    df = tables.read_table(spark, folder)
    return df.withColumn(
        "_id",
        col("id") if "id" in df.columns else text_fields(col("record"), ["id"])["id"],
    )


def _contains_any_id(ids: DataFrame, folder: str) -> bool:
    df = tables.read_table(ids.sparkSession, folder, "id string")
    if df.isEmpty():
        return False
    return (
        not _with_ids(ids.sparkSession, folder)
        .join(ids.toDF("_id"), "_id", "left_semi")
        .isEmpty()
    )


def _erase_from_table(ids: DataFrame, folder: str, lake: Lake) -> None:
    """Delete the ids from a table. If it is partitioned by location, rewrite only the affected partitions."""
    df = _with_ids(ids.sparkSession, folder)
    erased_ids = ids.toDF("_id")
    locations = []
    if filesystem.has_partitions(ids.sparkSession, folder, LOCATION):
        locations = _collect_locations(df.join(erased_ids, "_id", "left_semi"))
        df = df.filter(col(LOCATION).isin(locations))
    retained = df.join(erased_ids, "_id", "left_anti").select(
        *map(as_column, df.columns[:-1])
    )
    _replace(retained, folder, lake, "parquet", locations)


def _collect_locations(df: DataFrame) -> list[str]:
    """Collect the distinct locations to the driver. There are no more than a single silver manifest lists."""
    return df.agg(collect_set(LOCATION)).first()[0]


def _replace(
    df: DataFrame,
    folder: str,
    lake: Lake,
    file_format: str,
    locations: Sequence[str] = (),
) -> None:
    """Overwrite a folder, or some of its location partitions, with rows read from that folder.

    A recovery marker points to a staged copy of the rows until the overwrite completes.
    """
    spark = df.sparkSession
    staging = Scratch(df.sparkSession, "cleaned")
    df.write.parquet(staging.path("rows"))
    marker = {
        "copy": staging.path("rows"),
        "folder": folder,
        "format": file_format,
        "locations": locations,
    }
    filesystem.write_metadata_file(
        spark, _replacement_marker_path(lake), json.dumps(marker)
    )
    _finish_replacement(spark, lake)
    staging.discard()


def _finish_replacement(spark: SparkSession, lake: Lake) -> None:
    try:
        marker = json.loads(
            filesystem.read_metadata_file(spark, _replacement_marker_path(lake))
        )
    except ValueError:
        # An empty marker means the replacement completed; a truncated one means it never modified its folder.
        return
    df = tables.read_table(spark, marker["copy"])
    if marker["format"] == "text":
        bronze.overwrite_load(df, marker["folder"])
    elif marker["locations"]:
        tables.replace_partitions(df, marker["folder"], [LOCATION])
        for empty_location in set(marker["locations"]).difference(
            _collect_locations(df)
        ):
            folder = filesystem.partition_folder(
                marker["folder"], LOCATION, empty_location
            )
            tables.replace_table(df.drop(LOCATION).limit(0), folder)
    else:
        tables.replace_table(df, marker["folder"])
    filesystem.write_metadata_file(spark, _replacement_marker_path(lake), "")


def _replacement_marker_path(lake: Lake) -> str:
    return f"{lake.state}/erasure"
