"""Command-line interface to list and run queries and run fetch, rebuild, update and stream jobs."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date

from quintal.errors import InputError, QuintalError
from quintal.outputs import Output
from quintal.plans.daily_update import run_daily_update
from quintal.plans.fetch import FetchOptions, run_fetch
from quintal.plans.rebuild import Sources, run_full_rebuild
from quintal.queries.catalog import discover_queries
from quintal.rules import LIVE_PREFIX, CleaningRules
from quintal.session import build_session
from quintal.sources import tables
from quintal.sources.drop_folder import DropFolder
from quintal.sources.price_service import PriceService
from quintal.streaming.file_landing import ingest_new_files
from quintal.streaming.monthly_prices import maintain_monthly_prices
from quintal.streaming.quote_dedup import store_unseen_quotes
from quintal.streaming.volatility_alerts import raise_alerts

API_KEY_VARIABLE = "QUINTAL_API_KEY"
STREAMS = {
    "files": lambda input_dir, output: ingest_new_files(DropFolder(input_dir), output),
    "quotes": store_unseen_quotes,
    "monthly-prices": maintain_monthly_prices,
    "alerts": raise_alerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quintal").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except QuintalError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a query against a data directory and show the first rows."""
    query = discover_queries()[arguments.name]
    spark = build_session()
    if "output_dir" in inspect.signature(query).parameters:
        result_df = query(spark, arguments.data_dir, arguments.output)
    else:
        result_df = query(spark, arguments.data_dir)
        if arguments.output:
            result_df = Output(spark, arguments.output).publish(
                arguments.name, result_df
            )
    result_df.show(arguments.rows, truncate=False)


def _run_fetch(arguments: argparse.Namespace) -> None:
    """Fetch pages from the price service into the fetch log."""
    if API_KEY_VARIABLE not in os.environ:
        raise InputError(f"Set {API_KEY_VARIABLE} to the key for the price service.")
    service = PriceService(arguments.url, os.environ[API_KEY_VARIABLE])
    options = FetchOptions(
        arguments.feed, arguments.date, arguments.days_back, arguments.full
    )
    watermarks = Output(build_session(), arguments.output).child("watermarks")
    print(f"Logged run {run_fetch(service, options, arguments.fetch_log, watermarks)}.")


def _run_rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild the master dataset, analyses, reports, forecasts and dashboard tables."""
    drop_folder = DropFolder(arguments.drop_folder) if arguments.drop_folder else None
    sources = Sources(
        arguments.shapes, arguments.raw_table, drop_folder, arguments.fetch_log
    )
    rules = CleaningRules(day_first_prefixes=tuple(arguments.day_first))
    run_full_rebuild(sources, Output(build_session(), arguments.output), rules).show(
        truncate=False
    )


def _run_update(arguments: argparse.Namespace) -> None:
    """Merge newly fetched pages into the existing master dataset and refresh all outputs."""
    output = Output(build_session(), arguments.output)
    log_df = (
        tables.fetch_log(output.spark, arguments.fetch_log)
        if arguments.fetch_log
        else None
    )
    run_daily_update(output, log_df, arguments.shapes)
    print(f"The master holds {output.child('master').read('quotes').count():,} quotes.")


def _run_stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on the files added to a directory since its last run."""
    output = Output(build_session(), arguments.output)
    STREAMS[arguments.job](arguments.inbox, output)
    if arguments.compact:
        output.compact()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quintal", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    add_command("list", _list_queries)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the command list"
    )
    query.add_argument("data_dir", help="folder with the input tables")
    query.add_argument("--output", help="folder in which to keep the result")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    fetch = add_command("fetch", _run_fetch)
    fetch.add_argument(
        "--url", required=True, help=f"the service; its key is ${API_KEY_VARIABLE}"
    )
    fetch.add_argument(
        "--feed", type=int, default=1, help="the feed whose watermark applies"
    )
    fetch.add_argument("--date", type=date.fromisoformat, help="only this day")
    fetch.add_argument(
        "--days-back", type=int, help="today and this many days before it"
    )
    fetch.add_argument(
        "--full", action="store_true", help="today and the 365 days before it"
    )

    rebuild = add_command("rebuild", _run_rebuild)
    rebuild.add_argument(
        "--shapes", required=True, help="Parquet table of map features"
    )
    rebuild.add_argument("--drop-folder", help="folder of raw CSV files")
    rebuild.add_argument("--raw-table", help="Parquet table of raw rows")
    rebuild.add_argument(
        "--day-first",
        nargs="*",
        default=[LIVE_PREFIX],
        metavar="PREFIX",
        help="day-first files",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help="folder of CSV files, raw rows or price records")
    stream.add_argument(
        "--output", required=True, help="folder of the job's tables and checkpoint"
    )
    stream.add_argument(
        "--compact", action="store_true", help="then rewrite all batches as one"
    )

    update = add_command("update", _run_update)
    update.add_argument(
        "--shapes", help="the map; without it, stop after the anomaly report"
    )
    for subparser in (fetch, rebuild, update):
        subparser.add_argument(
            "--output", required=True, help="folder of the published results"
        )
        subparser.add_argument(
            "--fetch-log", required=subparser is fetch, help="folder of the fetch log"
        )
    return parser
