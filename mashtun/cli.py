"""Turn paged brewery feeds into bronze, silver and gold tables."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mashtun.errors import MashtunError
from mashtun.fields import ADDED_FIELDS
from mashtun.lake import Lake
from mashtun.operators.schemas import undeclared_fields
from mashtun.operators.shapes import profile_runs
from mashtun.plans import housekeeping, transform, validate
from mashtun.plans.change_feed import read_changes
from mashtun.plans.erasure import erase_listings
from mashtun.plans.incremental import merge_new_files
from mashtun.plans.ingest import check_ingest, ingest, refetch_gaps
from mashtun.plans.lake_reports import REPORTS, run_report
from mashtun.plans.promotion import promote_fields
from mashtun.plans.refresh import RetryPolicy, refresh
from mashtun.plans.retraction import retract_landed_run
from mashtun.queries import (
    history,
    ingestion,
    layers,
    matching,
    page_files,
    records,
    reports,
    streams,
)
from mashtun.sources import bronze
from mashtun.sources.client import DEFAULT_PAGE_SIZE, FeedClient, FetchPolicy
from mashtun.sources.paged import LiveSource, build_feed_runs
from mashtun.sources.scratch import Scratch
from mashtun.sources.silver import SilverTable, read_silver

log = logging.getLogger(__name__)

_LAYERS = ("bronze", "silver", "gold")
_SHOWN_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active Spark session, or a new one. Returns the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mashtun").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(f"mashtun {args.command}").getOrCreate()
    )
    try:
        args.run(spark, args)
    except MashtunError as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules."""
    return {
        name: function
        for module in (
            ingestion,
            page_files,
            layers,
            records,
            history,
            reports,
            matching,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, rebuild silver and gold, and apply the quality gate. Give the same --run-ts again to resume."""
    retry = RetryPolicy(args.retries, args.retry_wait)
    with Scratch(spark, "fetched") as scratch:
        open_source = partial(_live_source, spark, args, scratch)
        _show(
            refresh(
                spark,
                _build_lake(args),
                open_source,
                f"{args.run_ts:%Y%m%dT%H%M%S}",
                retry,
                merge=args.merge,
            )
        )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the feeds' pages in bronze. Give the same --run-ts again to fetch only what is still missing."""
    with Scratch(spark, "fetched") as scratch:
        report = ingest(
            _live_source(spark, args, scratch),
            _build_lake(args).bronze,
            args.stop_after_page,
        )
        _show(report)
        check_ingest(report, args.require_complete)


def _refetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask again for every page of the run of --run-ts that bronze lacks, going on past those that fail."""
    with Scratch(spark, "fetched") as scratch:
        _show(
            refetch_gaps(_live_source(spark, args, scratch), _build_lake(args).bronze)
        )


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set the records of a bad run aside for good, and rebuild silver and gold without them."""
    retract_landed_run(spark, _build_lake(args), args.run_ts)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase listings from all layers for good, and show the corrupt files that may still hold one."""
    _write_or_show(
        erase_listings(spark.read.parquet(args.ids), _build_lake(args)), args.output
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver from all of bronze."""
    lake = _build_lake(args)
    added = transform.declared_fields(spark, lake.silver)
    # Columns that were added before count, or a daily --infer would widen the table every day.
    room = max(args.infer + len(ADDED_FIELDS) - len(added), 0)
    transform.build_silver(
        bronze.read_records(spark, lake.bronze), lake.silver, added, infer=room
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge bronze's new files into silver without reading the earlier ones again."""
    merge_new_files(spark, _build_lake(args))


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give undeclared fields of silver their own columns without reading bronze, and show those that remain."""
    silver = _build_lake(args).silver
    fields = StructType.fromDDL(args.fields) if args.fields else StructType()
    log.info(
        "new columns: %s",
        promote_fields(spark, silver, fields, args.infer).simpleString(),
    )
    _write_or_show(
        undeclared_fields(read_silver(spark, silver)).orderBy(
            "records", ascending=False
        ),
        args.output,
    )


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the rows of silver that were inserted, updated or deleted since a commit. Prints the one to go on from."""
    feed = read_changes(spark, _build_lake(args).silver, args.since)
    _write_or_show(feed.changes, args.output)
    print("commit", feed.commit, sep="\t")


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild gold from silver."""
    lake = _build_lake(args)
    transform.build_gold(spark, lake.silver, lake.gold)


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver and then gold."""
    transform.build_silver_and_gold(spark, _build_lake(args))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure the three layers, and fail unless each has rows."""
    profile = validate.profile_layers(spark, _build_lake(args))
    _show(profile)
    _show(validate.quality_report(profile))
    validate.enforce_gate(profile)


def _runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the records, corrupt files and fields of each run in bronze, opening only files that no job has seen."""
    with Scratch(spark, "profile") as scratch:
        runs = profile_runs(validate.bronze_shapes(spark, _build_lake(args), scratch))
        _write_or_show(runs.orderBy("run_ts", ascending=False), args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy bronze's small page files into a few large files per ingest date, after which they may be retired."""
    _show(housekeeping.compact_bronze(spark, _build_lake(args).bronze))


def _tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work silver's deltas into their locations. Prints its live folders, and the superseded ones that may go."""
    table = SilverTable(spark, _build_lake(args).silver)
    table.compact()
    for state, folders in (
        ("live", table.live_folders()),
        ("superseded", table.superseded()),
    ):
        for folder in folders:
            print(state, folder, sep="\t")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an audit or report on the lake."""
    with Scratch(spark, "report") as scratch:
        _write_or_show(
            run_report(spark, _build_lake(args), args.name, scratch), args.output
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.output)


def _build_lake(args: argparse.Namespace) -> Lake:
    elsewhere = {
        layer: getattr(args, layer) for layer in _LAYERS if getattr(args, layer)
    }
    return dataclasses.replace(Lake.under(args.lake), **elsewhere)


def _live_source(
    spark: SparkSession, args: argparse.Namespace, scratch: Scratch
) -> LiveSource:
    log.info("fetching the run of %s", args.run_ts.isoformat())
    policy = FetchPolicy(
        pages_per_second=args.pages_per_second,
        connections=args.connections,
        pages_per_range=args.pages_per_range,
    )
    return LiveSource(
        build_feed_runs(spark, args.url, args.run_ts, args.per_page),
        scratch,
        FeedClient(policy),
    )


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(_SHOWN_ROWS, truncate=40)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument(
        "--lake",
        required=True,
        help="the folder that holds bronze, silver, gold and state",
    )
    for layer in _LAYERS:
        lake.add_argument(
            f"--{layer}", help=f"where {layer} is, if not in the lake's folder"
        )

    feeds = argparse.ArgumentParser(add_help=False)
    feeds.add_argument(
        "--url",
        required=True,
        action="append",
        help="a feed's address; may be given many times",
    )
    now = datetime.now(UTC).replace(microsecond=0)
    feeds.add_argument(
        "--run-ts",
        type=_utc_time,
        default=now,
        help="the ISO time that names this run (default: now)",
    )
    feeds.add_argument("--per-page", type=_positive, default=DEFAULT_PAGE_SIZE)
    feeds.add_argument(
        "--pages-per-second",
        type=float,
        default=FetchPolicy.pages_per_second,
        help="per feed",
    )
    feeds.add_argument(
        "--connections",
        type=_positive,
        default=FetchPolicy.connections,
        help="per feed",
    )
    feeds.add_argument(
        "--pages-per-range",
        type=_positive,
        default=FetchPolicy.pages_per_range,
        help="landed at once",
    )

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )

    parser = argparse.ArgumentParser(prog="mashtun", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added

    daily = command(_refresh, lake, feeds)
    daily.add_argument(
        "--retries", type=int, default=RetryPolicy.retries, help="of each stage"
    )
    daily.add_argument(
        "--retry-wait", type=float, default=RetryPolicy.wait_seconds, help="in seconds"
    )
    daily.add_argument(
        "--merge",
        action="store_true",
        help="merge the new files into silver instead of rebuilding it",
    )
    landing = command(_ingest, lake, feeds)
    landing.add_argument(
        "--stop-after-page", type=_positive, help="land a long run in instalments"
    )
    landing.add_argument(
        "--require-complete", action="store_true", help="fail if any run stopped early"
    )
    command(_refetch, lake, feeds)
    command(_retract, lake).add_argument(
        "--run-ts", type=_utc_time, required=True, help="the ISO time of the bad run"
    )
    command(_erase, lake, result).add_argument(
        "--ids", required=True, help="a Parquet table with the column id"
    )
    command(_silver, lake).add_argument(
        "--infer", type=int, default=0, help="how many undeclared fields get columns"
    )
    promotion = command(_promote, lake, result)
    promotion.add_argument(
        "--fields", help="names and types, such as 'seats long, owner string'"
    )
    promotion.add_argument(
        "--infer",
        type=int,
        default=0,
        help="how many of the commonest others get columns too",
    )
    command(_changes, lake, result).add_argument(
        "--since", type=int, required=True, help="a commit; 0 gives all rows"
    )
    command(_runs, lake, result)
    for run in (_merge, _gold, _transform, _validate, _compact, _tidy):
        command(run, lake)
    report = command(_report, lake, result)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    query = command(_query, result)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--data-dir", required=True, help="the folder that holds <table>.parquet"
    )
    return parser
