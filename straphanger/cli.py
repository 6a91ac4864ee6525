"""Passenger load analytics for public transport. Folders may be on any Hadoop file system."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from straphanger.days import (
    ALL_DAYS,
    ALL_TRIPS,
    DateRange,
    DateRangesByMode,
    TripChoice,
    parse_day,
)
from straphanger.jobs import viewer, warehouse
from straphanger.jobs.build import BuildReport, TripBuild
from straphanger.jobs.extract_files import prefilter_rail_extracts
from straphanger.jobs.publish import publish_export, publish_landed_days
from straphanger.landing_layout import LandingLayout
from straphanger.operators.quality import find_missing_days
from straphanger.plans.catalog import all_queries
from straphanger.scratch import released_afterwards
from straphanger.session import build_session
from straphanger.settings import TOTAL_CARD_TYPE, MODES, RAIL, CleaningRules
from straphanger.sinks.trip_store import TripStore
from straphanger.sources.extracts import RawExtractSource
from straphanger.sources.lookups import Lookups
from straphanger.sources.published import Exports
from straphanger.sources.tables import Tables
from straphanger.streaming.arrivals import RawStreamSource, TableStreamSource
from straphanger.streaming.bus import BusCallDedupe, CrowdingAlerts
from straphanger.streaming.light_rail import LateCallMerge
from straphanger.streaming.rail import RailTripHeaders, StationLoadWindows

Arguments = argparse.Namespace

_STREAMS = {
    "rail-trips": RailTripHeaders,
    "station-loads": StationLoadWindows,
    "late-calls": LateCallMerge,
    "bus-calls": BusCallDedupe,
    "crowding-alerts": CrowdingAlerts,
}

_DIR_ARG_HELP = {
    "input": "folder of landed extracts",
    "store": "folder of the trip store",
    "tables": "folder of Parquet tables",
    "exports": "folder of published exports",
    "output": "folder to write to",
}


def _feed_name(text: str) -> tuple[str, str]:
    mode, _, name = text.partition("=")
    if mode not in MODES or not name:
        raise argparse.ArgumentTypeError(
            f"expected MODE=NAME with a mode of {', '.join(MODES)}"
        )
    return mode, name


def _parse_date_ranges(args: Arguments) -> DateRangesByMode:
    return {
        mode: DateRange(*getattr(args, mode)) for mode in MODES if getattr(args, mode)
    }


def _layout(args: Arguments) -> LandingLayout:
    return LandingLayout(dict(args.feed), args.flat)


def _create_trip_build(spark: SparkSession, args: Arguments) -> TripBuild:
    rules = CleaningRules(
        None if args.totals_only else TOTAL_CARD_TYPE, args.totals_in_any_field
    )
    folders = args.input, args.store, args.lookups
    options = {"may_empty_days": args.may_empty_days, "keeps_stops": True}
    return TripBuild.from_folders(spark, *folders, _layout(args), rules, **options)


def _print_report(verb: str, report: BuildReport) -> None:
    print(verb, *[dataset.name for dataset in report.built])
    if report.missing:
        print("no extract for", *[dataset.name for dataset in report.missing])
    for dataset, names in report.absent_columns.items():
        print(f"{dataset.name} lacks {', '.join(names)}")


def _save_or_show(result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _day(spark: SparkSession, args: Arguments) -> None:
    """Build and store one day's trips."""
    _print_report(
        "built", _create_trip_build(spark, args).process_day(args.day, args.modes)
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Build and store the trips of a date range per mode."""
    job = _create_trip_build(spark, args)
    periods = _parse_date_ranges(args)
    built = job.resume(periods) if args.resume else job.backfill(periods).built
    print(f"built {len(built)} datasets")


def _prefilter(spark: SparkSession, args: Arguments) -> None:
    """Reduce rail extracts to their header and all-card lines."""
    feed = LandingLayout(dict(args.feed)).feed(RAIL)
    print(
        f"wrote {len(prefilter_rail_extracts(spark, args.input, args.output, feed=feed))} files"
    )


def _missing(spark: SparkSession, args: Arguments) -> None:
    """List the extracts that each sender owes."""
    feeds = [LandingLayout(dict(args.feed)).feed(mode) for mode in MODES]
    files = RawExtractSource(spark, args.input).file_paths()
    _save_or_show(
        find_missing_days(files, DateRange(args.start, args.end), feeds), args
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Load landed extracts, all of them unless ranges are given, into the tables."""
    tables = Tables(spark, args.tables)
    extracts = RawExtractSource(spark, args.input, _layout(args))
    warehouse.archive_extracts(extracts, _parse_date_ranges(args) or ALL_DAYS, tables)
    if args.lookups:
        warehouse.archive_lookups(Lookups(spark, args.lookups), tables)


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Load the trips of a store into the tables, all of them unless days are given."""
    warehouse.snapshot_store(
        TripStore(spark, args.store), Tables(spark, args.tables), args.day
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the JSON datasets, lookups and catalog that the web viewer loads."""
    tables = Tables(spark, args.tables, TripChoice(args.mode, args.day))
    publish_export(tables, args.output, dict(args.feed))


def _publish_days(spark: SparkSession, args: Arguments) -> None:
    """Publish some days straight from their raw extracts."""
    days = DateRange(args.start, args.end)
    folders = (args.input, args.output, args.lookups)
    published = publish_landed_days(spark, args.modes, days, *folders, _layout(args))
    _print_report("published", published.report)


def _board(spark: SparkSession, args: Arguments) -> None:
    """Open and sort the station and route boards of published datasets."""
    request = viewer.BoardRequest(
        args.mode, args.day, args.name, args.sort_by, args.ascending
    )
    boards = viewer.load_boards(
        Exports(spark, args.exports, dict(args.feed)), {"board": request}
    )
    _save_or_show(
        boards.rows.drop("request").orderBy("file_path", "board", "row_no"), args
    )
    for path, reason in boards.rejects.toLocalIterator():
        print(f"passed over {path}: {reason}")


def _trip(spark: SparkSession, args: Arguments) -> None:
    """Show stored trips stop by stop."""
    choice = TripChoice(args.mode, args.day, args.trip)
    view = viewer.show_trips(TripStore(spark, args.store), choice)
    _save_or_show(view.orderBy("mode", "service_date", "trip_name", "position"), args)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """List what would break the web viewer in each export."""
    _save_or_show(
        viewer.audit_exports(Exports(spark, args.exports, dict(args.feed))), args
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current as extracts arrive."""
    job = _STREAMS[args.job]
    lookups = Lookups(spark, args.lookups or args.input)
    needs = [lookups.line_codes] if job is RailTripHeaders else []
    arrivals = (
        TableStreamSource(args.input)
        if args.parquet
        else RawStreamSource(args.input, _layout(args))
    )
    job(spark, args.output, *needs).start(arrivals, args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over the tables."""
    query = all_queries()[args.name].run
    names = ("station", "route", "search", "hub", "sort_by", "ascending", "page")
    given = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    if (choice := TripChoice(args.mode, args.day, args.trip)) != ALL_TRIPS:
        given["choice"] = choice
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    _save_or_show(query(spark, args.tables, **given), args)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="straphanger", description=__doc__)
    commands = parser.add_subparsers(title="commands", dest="command", required=True)

    feeds = argparse.ArgumentParser(add_help=False)
    feeds.add_argument(
        "--feed",
        type=_feed_name,
        action="append",
        default=[],
        metavar="MODE=NAME",
        help="what a mode is called in folder and file names",
    )
    landing = argparse.ArgumentParser(add_help=False, parents=[feeds])
    landing.add_argument("--lookups", help="folder with line_codes.csv and routes.txt")
    landing.add_argument(
        "--flat", action="store_true", help="extracts lie in the folder itself"
    )
    building = argparse.ArgumentParser(add_help=False, parents=[landing])
    totals = building.add_mutually_exclusive_group()
    totals.add_argument(
        "--totals-only",
        action="store_true",
        help="rail files hold nothing but all-card rows",
    )
    totals.add_argument(
        "--totals-in-any-field",
        action="store_true",
        help="know all-card rows by their whole line",
    )
    building.add_argument(
        "--may-empty-days",
        action="store_true",
        help="replace a stored day even from a file that lacks an essential column",
    )
    choosing = argparse.ArgumentParser(add_help=False)
    choosing.add_argument("--mode", choices=MODES, help="only this mode")
    choosing.add_argument("--day", type=parse_day, help="only this day, as yyyyMMdd")
    ranges = argparse.ArgumentParser(add_help=False)
    for mode in MODES:
        flag = f"--{mode.replace('_', '-')}"
        ranges.add_argument(flag, nargs=2, type=parse_day, metavar=("START", "END"))
    results = argparse.ArgumentParser(add_help=False)
    results.add_argument(
        "--save", help="write the whole result to this new folder, as Parquet"
    )
    results.add_argument(
        "--rows", type=int, default=50, help="rows to print when not saving"
    )

    def command(
        run: Callable, folders: Sequence[str], *parents
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        summary = run.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, help=_DIR_ARG_HELP[folder])
        added.set_defaults(run=run)
        return added

    day = command(_day, ["input", "store"], building)
    day.add_argument("day", type=parse_day, help="yyyyMMdd")
    day.add_argument("modes", nargs="+", choices=MODES)

    backfill = command(_backfill, ["input", "store"], building, ranges)
    backfill.add_argument(
        "--resume", action="store_true", help="record and skip finished days"
    )

    command(_prefilter, ["input", "output"], feeds)

    missing = command(_missing, ["input"], feeds, results)
    missing.add_argument("start", type=parse_day, help="yyyyMMdd")
    missing.add_argument("end", type=parse_day, help="yyyyMMdd")

    command(_archive, ["input", "tables"], landing, ranges)
    snapshot = command(_snapshot, ["store", "tables"])
    snapshot.add_argument("--day", type=parse_day, action="append", help="yyyyMMdd")
    command(_publish, ["tables", "output"], feeds, choosing)

    publish_days = command(_publish_days, ["input", "output"], landing)
    publish_days.add_argument("start", type=parse_day, help="yyyyMMdd")
    publish_days.add_argument("end", type=parse_day, help="yyyyMMdd")
    publish_days.add_argument("modes", nargs="+", choices=MODES)

    board = command(_board, ["exports"], feeds, choosing, results)
    board.add_argument("name", nargs="?", help="only this station or bus route")
    board.add_argument("--sort-by", default="at_label", help="a column of the board")
    board.add_argument("--descending", dest="ascending", action="store_false")
    trip = command(_trip, ["store"], choosing, results)
    trip.add_argument("trip", nargs="?", help="only trips of this name")
    command(_audit, ["exports"], feeds, results)

    stream = command(_stream, ["input", "output"], landing)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--parquet", action="store_true", help="typed rows, not raw extracts"
    )
    stream.add_argument(
        "--every", help="keep running, and look for files at this interval"
    )

    queries = all_queries()
    query = command(_query, ["tables"], choosing, results)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {entry.summary}" for name, entry in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    for option in ("--station", "--route", "--search", "--trip", "--hub", "--sort-by"):
        query.add_argument(option, help="for the queries that take one")
    query.add_argument("--page", type=int, help="for the queries that take one")
    query.add_argument(
        "--descending", dest="ascending", action="store_false", default=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark's settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with released_afterwards(spark):
            args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))
