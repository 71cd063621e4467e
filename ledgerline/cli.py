"""Command-line interface: run `python -m ledgerline <command>`, or `--help` to list commands."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from ledgerline import schemas
from ledgerline.errors import MissingInputError, StageFailedError
from ledgerline.jobs.handover import convert_from_csv, load_from_csv
from ledgerline.jobs.publish import ORDERS_CLEAN
from ledgerline.jobs.refresh import INPUT_FORMATS, Input, Refresh
from ledgerline.jobs.results import log
from ledgerline.jobs.scripts import run_scripts
from ledgerline.queries.catalog import all_queries
from ledgerline.rules import CleaningRules, ConversionRules
from ledgerline.session import build_session
from ledgerline.sources.tables import read_parquet
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import cleaning, ingestion, totals
from ledgerline.streaming.job import read_landing_stream

# Streaming jobs whose only input is a landing directory, each paired with its input schema.
_STREAMS = {
    "distinct-lines": (ingestion.ingest_distinct_lines, schemas.ORDER_PAYLOAD_SCHEMA),
    "missing-values": (ingestion.watch_missing_values, schemas.ORDER_PAYLOAD_SCHEMA),
    "clean-lines": (cleaning.clean_arriving_lines, schemas.RAW_LINE_SCHEMA),
    "customer-spend": (totals.keep_customer_spend, schemas.CONVERTED_LINE_SCHEMA),
    "daily-revenue": (totals.keep_daily_revenue, schemas.CONVERTED_LINE_SCHEMA),
    "country-ranking": (totals.keep_country_ranking, schemas.CONVERTED_LINE_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (StageFailedError, MissingInputError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _refresh(arguments: argparse.Namespace) -> None:
    refresh = Refresh(
        orders=Input(arguments.orders, arguments.orders_form),
        rates=Input(arguments.rates, arguments.rates_form),
        warehouse=Warehouse(build_session(), arguments.out, arguments.database),
        conversion=ConversionRules(arguments.today),
        cleaning=CleaningRules(free_form_times=arguments.free_form_times),
        order_fields=(*schemas.ORDER_COLUMNS, *arguments.extra_field),
        strict=arguments.strict,
    )
    runs = refresh.run(arguments.resume, arguments.stop_after)
    stages = {name: asdict(run) for name, run in runs.items()}
    total_seconds = sum(run.seconds for run in runs.values())
    print(json.dumps({"stages": stages, "seconds": total_seconds}, indent=2))


def _convert(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.out)
    rates = read_parquet(
        warehouse.spark, arguments.rates, schemas.PUBLISHED_RATE_SCHEMA
    )
    rules = ConversionRules(arguments.today)
    result = convert_from_csv(
        arguments.lines, rates, warehouse, rules, arguments.strict
    )
    print(json.dumps(result.report, indent=2, default=str))


def _load(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.out)
    raw_lines = read_parquet(warehouse.spark, arguments.raw, schemas.RAW_LINE_SCHEMA)
    print(json.dumps(load_from_csv(arguments.lines, raw_lines, warehouse).report))


def _report(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.out)
    row_counts = run_scripts(
        arguments.scripts, warehouse, arguments.table or [ORDERS_CLEAN]
    )
    print(json.dumps({"row_counts": row_counts}))


def _stream(arguments: argparse.Namespace) -> None:
    spark = build_session()
    build_job, schema = _STREAMS[arguments.job]
    input_stream = read_landing_stream(spark, arguments.landing, schema)
    job = build_job(input_stream, Warehouse(spark, arguments.out))
    job.catch_up()
    print(json.dumps({"rows": job.read().count()}))


def _query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](build_session(), arguments.data)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerline", description="Order lines to EUR reports."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh = subparsers.add_parser("refresh", help="rebuild all tables and exports")
    refresh.set_defaults(command=_refresh)
    add_option = refresh.add_argument
    for name in ("orders", "rates"):
        add_option(f"--{name}", required=True, help=f"where the {name} lie")
        add_option(f"--{name}-form", choices=INPUT_FORMATS, default="responses")
    add_option("--out", required=True, help="the warehouse folder")
    add_option("--today", type=date.fromisoformat, default=datetime.now(UTC).date())
    add_option("--database", help="also register the tables in this catalog database")
    add_option(
        "--extra-field",
        action="append",
        default=[],
        help="a further JSON field to keep",
    )
    add_option(
        "--free-form-times",
        action="store_true",
        help="also read month names, AM and PM",
    )
    add_option(
        "--strict", action="store_true", help="stop at bad input; do not quarantine it"
    )
    add_option(
        "--resume", action="store_true", help="skip the stages that are up to date"
    )
    add_option("--stop-after", metavar="STAGE", help="end the run after this stage")

    convert = subparsers.add_parser(
        "convert", help="convert clean lines handed over as CSV"
    )
    convert.set_defaults(command=_convert)
    convert.add_argument(
        "--lines", required=True, help="the CSV file or folder of clean lines"
    )
    convert.add_argument(
        "--rates", required=True, help="the Parquet table of published rates"
    )
    convert.add_argument("--out", required=True, help="the warehouse folder")
    convert.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    convert.add_argument(
        "--strict", action="store_true", help="stop at unconvertible lines"
    )

    load = subparsers.add_parser(
        "load", help="publish converted lines handed over as CSV"
    )
    load.set_defaults(command=_load)
    load.add_argument(
        "--lines", required=True, help="the CSV file or folder of converted lines"
    )
    load.add_argument("--raw", required=True, help="the Parquet table of raw lines")
    load.add_argument("--out", required=True, help="the warehouse folder")

    report = subparsers.add_parser(
        "report", help="rebuild report tables from SQL files"
    )
    report.set_defaults(command=_report)
    report.add_argument("--scripts", required=True, help="the folder of .sql files")
    report.add_argument(
        "--table", action="append", help=f"one they read; else {ORDERS_CLEAN}"
    )
    report.add_argument("--out", required=True, help="the warehouse folder")

    stream = subparsers.add_parser(
        "stream", help="work off the files landed since the last run"
    )
    stream.set_defaults(command=_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="the folder where Parquet files land"
    )
    stream.add_argument("--out", required=True, help="the warehouse folder")

    query = subparsers.add_parser("query", help="run one query over a data folder")
    query.set_defaults(command=_query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="the folder with the input tables")
    query.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list
    )
    return parser
