"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import REPORT_HOURS
from tickloom.operators.grid import Grid
from tickloom.plans.archive import SnapshotArchive
from tickloom.plans.both_jobs import Folders, run_jobs
from tickloom.plans.conversion_job import (
    CONVERTED_PRICES,
    ConversionFiles,
    run_conversion,
)
from tickloom.plans.daily_conversion import load_deliveries
from tickloom.plans.deviation_job import (
    SNAPSHOT_FILE,
    publish_one_hour,
    read_history,
    run_deviations,
)
from tickloom.plans.drop_folder import run_from_drop_folder
from tickloom.plans.hourly_schedule import HourlyScheduler
from tickloom.plans.input_files import load_and_audit_files
from tickloom.plans.landing import account_for, feed_files, land_delivery, land_feed
from tickloom.plans.reconciliation import reconcile
from tickloom.plans.results import was_valid
from tickloom.quality.gate import run_input_checks
from tickloom.quality.keys import RepeatedRules
from tickloom.session import build_session
from tickloom.sources import schemas
from tickloom.sources.deliveries import IncompleteFiles, require_input
from tickloom.sources.readers import (
    is_standard,
    read_delivery,
    read_rules,
    read_table,
    read_unchecked,
    require_standard_schema,
    stream_table,
    table_path,
)
from tickloom.sources.store import TableStore
from tickloom.streaming.conversion import StreamingConversion
from tickloom.streaming.deviations import StreamingDeviations
from tickloom.streaming.gaps import GapAlerts
from tickloom.streaming.ingest import SnapshotIngest
from tickloom.streaming.replay import replay
from tickloom.streaming.spots import LatestSpots, SlidingSpotStats, SpotCoverage
from tickloom.volatility.snapshots import WINDOW_ROWS

log = logging.getLogger(__name__)

FAILED, INVALID = 1, 3
_REPORT_MODULES = (
    "fx.queries",
    "fx.steps",
    "volatility.queries",
    "volatility.steps",
    "quality.queries",
    "models.queries",
    "plans.queries",
)
_STREAMING_JOBS = {
    "conversion": StreamingConversion,
    "deviations": StreamingDeviations,
    "ingest": SnapshotIngest,
    "gap-alerts": GapAlerts,
    "latest-spots": LatestSpots,
    "spot-stats": SlidingSpotStats,
    "spot-coverage": SpotCoverage,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 if the job fails, or 3 if its result is invalid."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except RepeatedRules as error:
        for row in error.violations.toLocalIterator():
            log.error("The pair %r has %d rules", row.ccy_pair, row.row_count)
        return FAILED
    except IncompleteFiles as error:
        for message in error.complaints():
            log.error("%s", message)
        return FAILED
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return FAILED


def _convert(spark: SparkSession, options: argparse.Namespace) -> int:
    """Convert all prices and publish them as CSV."""
    files = _get_conversion_files(options)
    result = run_conversion(
        spark, options.input, options.output, files, for_analysts=options.analysts
    )
    return 0 if result.is_valid else INVALID


def _deviations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish hourly standard deviations for a time range as CSV."""
    hours = Grid(options.start, options.end)
    run_deviations(
        spark, options.input, options.output, hours, options.window, options.snapshots
    )


def _both(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the conversion and standard deviation jobs in order, and summarise their output."""
    conversion_paths = Folders(options.input, options.output)
    stdev_paths = Folders(
        options.stdev_input or options.input, options.stdev_output or options.output
    )
    files = _get_conversion_files(options)
    hours = Grid(options.start, options.end)
    run_jobs(
        spark, conversion_paths, stdev_paths, hours, files, options.snapshots
    ).show(truncate=False)
    return (
        0
        if was_valid(spark, f"{conversion_paths.output}/{CONVERTED_PRICES}")
        else INVALID
    )


def _at_hour(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish every security's standard deviations for a single hour as CSV."""
    snaps = read_history(
        spark, options.input, options.hour, options.window, options.snapshots
    )
    publish_one_hour(snaps, options.output, options.hour, options.window)


def _drop(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest new data from a drop folder and publish both jobs' results from all stored rows."""
    folders = options.input, options.tables, options.output
    hours = Grid(options.start, options.end)
    result = run_from_drop_folder(
        spark, *folders, hours, _get_conversion_files(options), options.snapshots
    )
    result.account().show()
    return 0 if result.conversion.is_valid else INVALID


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reconcile a published conversion CSV against recomputed prices and export the mismatches."""
    result = reconcile(
        spark,
        options.input,
        options.published,
        options.output,
        _get_conversion_files(options),
    )
    for kind, groups in result.findings.items():
        print(kind, groups, sep="\t")
    return 0 if result.is_valid else INVALID


def _check_files(spark: SparkSession, options: argparse.Namespace) -> int:
    """List each feed file's row count, missing columns and number of loadable rows."""
    exit_code = 0
    for table, name in feed_files(
        _get_conversion_files(options), options.snapshots
    ).items():
        audit_df = load_and_audit_files(spark, f"{options.input}/{name}", table)
        for row in audit_df.orderBy("file").toLocalIterator():
            print(*row, sep="\t")
            exit_code = INVALID if row.missing_columns else exit_code
    return exit_code


def _get_conversion_files(options: argparse.Namespace) -> ConversionFiles:
    return ConversionFiles(options.prices, options.rules, options.spots)


def _land(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest a vendor delivery into typed tables and summarise their contents."""
    files = _get_conversion_files(options)
    folders = options.input, options.output
    rejected_files = land_delivery(
        spark, *folders, files, options.snapshots, options.append_only
    )
    for row in (
        account_for(spark, options.output).orderBy("table_name", "event_date").collect()
    ):
        print(*row, sep="\t")
    return INVALID if rejected_files else 0


def _gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate both jobs' inputs, failing on a missing column or any failed quality check."""
    rules = read_rules(spark, f"{options.input}/{options.rules}")
    prices, spots, snaps = (
        read_delivery(spark, f"{options.input}/{name}", schemas.BY_TABLE[table])
        for table, name in feed_files(
            _get_conversion_files(options), options.snapshots
        ).items()
    )
    run_input_checks(prices, rules, spots, snaps, strict=True)


def _schedule(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the unpublished hours in a time range to the standard deviation table."""
    scheduler = HourlyScheduler(TableStore(spark, options.output), options.window)
    snaps = _load_incremental_feed(spark, options, options.snapshots, "price_snaps")
    scheduler.publish(snaps, Grid(options.start, options.end))


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load pending daily deliveries into the converted prices table."""
    rules = read_rules(spark, f"{options.input}/{options.rules}")
    prices = _load_incremental_feed(spark, options, options.prices, "fx_prices")
    spots = _load_incremental_feed(spark, options, options.spots, "fx_spots")
    load_deliveries(
        TableStore(spark, options.output), prices, rules, spots, options.through
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add new snapshots to the live table and archive those not needed from the cutoff onwards."""
    archive = SnapshotArchive(TableStore(spark, options.output), options.window)
    archive.add(
        _load_incremental_feed(spark, options, options.snapshots, "price_snaps")
    )
    archive.archive_before(options.cutoff)


def _load_incremental_feed(
    spark: SparkSession, options: argparse.Namespace, file_name: str, table: str
) -> DataFrame:
    """Load a feed for an incremental job, landing vendor files first so row IDs stay stable.

    A file with missing columns fails the job, which would otherwise close a period without its rows.
    """
    folder = options.input
    path = f"{options.input}/{file_name}"
    require_input(spark, path)
    if path != table_path(folder, table) or not is_standard(spark, folder, table):
        folder = f"{options.output}/landed"
        if rejected_files := land_feed(spark, path, folder, table, options.append_only):
            raise IncompleteFiles(rejected_files)
    return read_unchecked(spark, folder, table, with_days=True)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the live feeds."""
    job_class = _STREAMING_JOBS[options.job]
    job_args = []
    if job_class is StreamingConversion:
        job_args = [read_table(spark, options.input, "fx_rules")]
    elif job_class is StreamingDeviations:
        job_args = [Grid(options.start, options.end), options.window]
    job = job_class(
        spark, options.output, *job_args, keep_versions=options.keep_versions
    )
    if options.until == "replayed":
        replay(job, options.input)
        return
    for table in job.feeds:
        require_standard_schema(spark, options.input, table)
    feeds = [
        stream_table(spark, options.input, t, options.files_per_batch)
        for t in job.feeds
    ]
    if options.until == "stopped":
        job.start(*feeds).awaitTermination()
    elif options.until == "caught-up":
        job.catch_up(*feeds)
    else:
        job.run_to_end(*feeds)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a stopped job's tables, and list the folders that can then be removed."""
    store = TableStore(spark, options.tables)
    store.compact()
    print(*store.unused_folders(), sep="\n")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the result of a predefined query to a new Parquet folder."""
    _discover_reports()[options.name](spark, options.input).write.parquet(
        options.output
    )


def _discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"tickloom.{name}") for name in _REPORT_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _format_report_catalogue() -> str:
    return "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in _discover_reports().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    files = ConversionFiles()
    parse_datetime = datetime.fromisoformat
    arg_specs = {
        "name": dict(
            choices=sorted(_discover_reports()),
            metavar="name",
            help="one of those below",
        ),
        "job": dict(choices=_STREAMING_JOBS),
        "hour": dict(type=parse_datetime, help="such as 2021-11-24T06:00"),
        "input": dict(help="folder with the input tables"),
        "output": dict(help="folder to write to"),
        "tables": dict(help="folder in which a job keeps its tables"),
        "published": dict(
            help="headed CSV with timestamp, ccy_pair, price and new_price"
        ),
        "cutoff": dict(
            type=parse_datetime, help="first hour that the live table must still serve"
        ),
        "--stdev-input": dict(help="input folder of the second job, if it differs"),
        "--stdev-output": dict(help="output folder of the second job, if it differs"),
        "--prices": dict(default=files.prices, help="name of the price file"),
        "--rules": dict(
            default=files.rules, help="name of the rule file, Parquet or .csv"
        ),
        "--spots": dict(default=files.spots, help="name of the spot file"),
        "--snapshots": dict(default=SNAPSHOT_FILE, help="name of the snapshot file"),
        "--analysts": dict(
            action="store_true", help="also show when each spot was quoted"
        ),
        "--start": dict(
            type=parse_datetime, default=REPORT_HOURS.start, help="first hour"
        ),
        "--end": dict(type=parse_datetime, default=REPORT_HOURS.end, help="last hour"),
        "--window": dict(type=int, default=WINDOW_ROWS, help="snapshots in a window"),
        "--through": dict(
            type=date.fromisoformat, help="last complete delivery, if known"
        ),
        "--until": dict(
            choices=("stopped", "caught-up", "ended", "replayed"), default="stopped"
        ),
        "--files-per-batch": dict(
            type=int, help="best for files that lie in order of arrival"
        ),
        "--keep-versions": dict(
            type=int, help="remove this run's older table versions"
        ),
        "--append-only": dict(
            action="store_true", help="files never change, so skip known names"
        ),
    }
    folder_args = ["input", "output"]
    range_args = ["--start", "--end"]
    fx_args = ["--prices", "--rules", "--spots"]
    batch_args = ["--files-per-batch", "--keep-versions"]
    commands = {
        _convert: [*folder_args, *fx_args, "--analysts"],
        _deviations: [*folder_args, *range_args, "--window", "--snapshots"],
        _both: [
            *folder_args,
            "--stdev-input",
            "--stdev-output",
            *range_args,
            *fx_args,
            "--snapshots",
        ],
        _at_hour: ["hour", *folder_args, "--window", "--snapshots"],
        _drop: ["input", "tables", "output", *range_args, *fx_args, "--snapshots"],
        _reconcile: ["published", *folder_args, *fx_args],
        _land: [*folder_args, *fx_args, "--snapshots", "--append-only"],
        _check_files: ["input", *fx_args, "--snapshots"],
        _gate: ["input", *fx_args, "--snapshots"],
        _schedule: [
            *folder_args,
            *range_args,
            "--window",
            "--snapshots",
            "--append-only",
        ],
        _daily: [*folder_args, *fx_args, "--through", "--append-only"],
        _archive: ["cutoff", *folder_args, "--window", "--snapshots", "--append-only"],
        _stream: ["job", *folder_args, *range_args, "--window", "--until", *batch_args],
        _compact: ["tables"],
        _report: ["name", *folder_args],
    }
    parser = argparse.ArgumentParser(prog="tickloom", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True)
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_report_catalogue() if handler is _report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser
