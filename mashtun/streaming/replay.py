"""Replay stored data through a streaming job to test it before running it on a live stream."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import rand
from pyspark.sql.streaming import StreamingQuery

from mashtun.sources import bronze, filesystem, tables
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.scratch import Scratch

DELIVERIES = 3

Job = Callable[[DataFrame], StreamingQuery]


def replay_table(df: DataFrame, job: Job, num_deliveries: int = DELIVERIES) -> None:
    """Deliver all rows to a file stream in several parts and in no particular order.

    `job` is started on the stream after each delivery, so it stops and resumes from its checkpoint in between.
    """
    spark = df.sparkSession
    with Scratch(spark, "replay") as scratch, tables.listing_in_few_tasks(spark):
        fs, inbox_path = filesystem.resolve_hadoop_path(spark, scratch.path("inbox"))
        fs.mkdirs(inbox_path)
        for index, delivery_dir in enumerate(
            _split_into_deliveries(df, scratch, num_deliveries)
        ):
            if not fs.rename(
                filesystem.resolve_hadoop_path(spark, delivery_dir)[1],
                inbox_path.suffix(f"/{index}"),
            ):
                raise OSError(f"could not deliver {delivery_dir}")
            reader = spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            job(reader.parquet(scratch.path("inbox"))).awaitTermination()


def replay_page_files(
    files_df: DataFrame, job: Job, num_deliveries: int = DELIVERIES
) -> None:
    """Like `replay_table`, but restore archived pages as individual files and stream them as raw records."""
    spark = files_df.sparkSession
    with Scratch(spark, "replay") as scratch, tables.listing_in_few_tasks(spark):
        for delivery_dir in _split_into_deliveries(files_df, scratch, num_deliveries):
            restore_page_files(
                tables.read_table(spark, delivery_dir, files_df.schema),
                scratch.path("inbox"),
            )
            job(
                bronze.stream_file_records(
                    spark, scratch.path("inbox"), scratch.path("arrivals")
                )
            ).awaitTermination()


def _split_into_deliveries(
    df: DataFrame, scratch: Scratch, num_deliveries: int
) -> Iterator[str]:
    """Randomly partition the rows into directories and yield their paths. Always yields at least one path."""
    staging_dir = scratch.path("dealt")
    df.withColumn(
        "delivery", (rand(seed=0) * num_deliveries).cast("int")
    ).write.partitionBy("delivery").parquet(staging_dir)
    delivery_ids = sorted(
        filesystem.partition_values(df.sparkSession, staging_dir, "delivery")
    )
    if not delivery_ids:
        df.limit(0).write.parquet(scratch.path("nothing"))
        yield scratch.path("nothing")
    for delivery_id in delivery_ids:
        yield filesystem.partition_folder(staging_dir, "delivery", delivery_id)
