"""Command-line interface. See `python -m spendloom --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import BUSINESS_ZONE
from spendloom.operators.model import master_review
from spendloom.operators.sourcing import match_review
from spendloom.plans import price_lists
from spendloom.plans.checked_load import load_and_test, load_log
from spendloom.plans.gate import gate_log
from spendloom.plans.line_load import announce_load, announcement_folder, load_lines
from spendloom.plans.model import Model, open_model
from spendloom.plans.nightly_checks import check_new_rows
from spendloom.plans.rebuild import rebuild, serve_reports, served_stamps
from spendloom.plans.refresh import refresh_model, restate
from spendloom.plans.release_audit import audit_release
from spendloom.queries import delivery, loads, model, quality, sourcing, spend, streams
from spendloom.queries.output import (
    MAILED_PRICE_LISTS_JOB,
    NIGHTLY_MODEL_JOB,
    get_job_warehouse,
)
from spendloom.session import build_session
from spendloom.settings import DEFAULT_SETTINGS, Settings
from spendloom.sources.csv_files import read_decisions
from spendloom.sources.messages import stream_from_files, stream_from_kafka
from spendloom.sources.parquet import read_table
from spendloom.sources.spreadsheets import read_cells
from spendloom.sources.warehouse import Release, Warehouse
from spendloom.streaming import intake, live_mart, live_model, orphans, runner
from spendloom.streaming.events import CURRENT_TOPIC, LEGACY_TOPIC

QUERIES: dict[str, Callable[[SparkSession, str, Settings], DataFrame]] = {
    name: function
    for module in (model, delivery, spend, quality, sourcing, loads, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def _rebuild(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Rebuild the model from the seven CSV extracts and export six reports."""
    for name, path in rebuild(spark, args.input, args.output, settings).exports.items():
        print(name, path)
    return _report_rejected_rows(
        get_job_warehouse(spark, settings, "raw").current(), "malformed_records"
    )


def _source_at(
    spark: SparkSession, folder: str, settings: Settings, run_at: datetime
) -> Model:
    """Open the current input tables, with exchange rates up to the load date."""
    return open_model(
        spark, folder, replace(settings, as_of=max(settings.as_of, run_at.date()))
    )


def _refresh(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Apply the nightly changes to the stored model, and publish it if its quality checks pass."""
    warehouse = get_job_warehouse(spark, settings, NIGHTLY_MODEL_JOB)
    source = _source_at(spark, args.input, settings, args.run_at)
    if refresh_model(
        warehouse, source, args.run_at, reconcile=args.reconcile
    ).published:
        return 0
    for failure in (
        gate_log(warehouse).current()["results"].filter("NOT passed").collect()
    ):
        print(
            f"Failed {failure.test}: {failure.measured}, allowed {failure.allowed}",
            file=sys.stderr,
        )
    return 1


def _get_release_load_time(release: Release) -> datetime:
    """Return the time of the order load that a release of the nightly model is based on."""
    if not release.number:
        raise LookupError(f"No model has been published in {release.folder.path}")
    return datetime.fromisoformat(release.position["run_at"])


def _restate(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Apply late-arriving master data and rates, or supplier decisions, to the published model."""
    warehouse = get_job_warehouse(spark, settings, NIGHTLY_MODEL_JOB)
    previous_release = warehouse.current()
    source = _source_at(
        spark, args.input, settings, _get_release_load_time(previous_release)
    )
    schema = master_review.DECISION_SCHEMA
    decisions = (
        read_decisions(spark, args.suppliers, schema) if args.suppliers else None
    )
    release = restate(warehouse, source, decisions)
    restated_count = (
        release["restated_lines"].count()
        if release.number > previous_release.number
        else 0
    )
    print(f"{restated_count} lines were restated")
    return (
        _report_rejected_rows(release, "invalid_supplier_decisions")
        if args.suppliers
        else 0
    )


def _report_rejected_rows(release: Release, table: str) -> int:
    """Print the row count of a reject table and return exit status 1, or return 0 if it is empty."""
    if rejected_count := release[table].count():
        print(f"{rejected_count} rows were set aside in {table}", file=sys.stderr)
    return int(rejected_count > 0)


def _report(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Export the five management reports from the published model, with their data freshness."""
    model_release = get_job_warehouse(spark, settings, NIGHTLY_MODEL_JOB).current()
    report_warehouse = get_job_warehouse(spark, settings, "management_reports")
    report_release = serve_reports(
        report_warehouse, model_release, args.now or _business_now(), settings
    )
    for name, path in report_release.exports.items():
        print(name, report_release.position["as_of"], path)
    for (warning,) in (
        served_stamps(report_release).select("warning").dropna().distinct().collect()
    ):
        print(warning, file=sys.stderr)
    return 0


def _audit(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Reconcile all published order lines against the source; fail on any mismatch."""
    release = get_job_warehouse(spark, settings, NIGHTLY_MODEL_JOB).current()
    run_at = _get_release_load_time(release)
    source = _source_at(spark, args.input, settings, run_at).seen_at(run_at)
    audit = audit_release(
        get_job_warehouse(spark, settings, "release_audit"), release, source
    )
    mismatch_count = audit["differing_lines"].count()
    print(f"{mismatch_count} lines of release {release.number} differ from the source")
    return int(mismatch_count > 0)


def _check(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Run data quality checks on the order lines and receipts added since the last run."""
    warehouse = get_job_warehouse(spark, settings, "nightly_checks")
    check_new_rows(warehouse, open_model(spark, args.input, settings), args.run_at)
    return 0


def _load_lines(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> int:
    """Upsert one night's order lines into their stored history, and publish a load notification."""
    warehouse = get_job_warehouse(spark, settings, "order_lines")
    load_lines(warehouse, read_table(spark, args.input, "po_lines"), args.run_at)
    announce_load(warehouse, args.run_at)
    return 0


def _load_checked(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> int:
    """Load nightly changes into the line fact, and publish it if turnover matches the source."""
    warehouse = get_job_warehouse(spark, settings, "checked_lines")
    source = _source_at(spark, args.input, settings, args.run_at)
    if load_and_test(warehouse, source, args.run_at, args.reconcile):
        return 0
    alerts = load_log(warehouse).current()["alerts"]
    print(
        alerts.filter(alerts.run_date == args.run_at.date()).first().message,
        file=sys.stderr,
    )
    return 1


def _read_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return stream_from_kafka(spark, args.kafka, [LEGACY_TOPIC, CURRENT_TOPIC])
    return stream_from_files(spark, args.input)


def _run_streaming_query(
    stream: DataFrame,
    warehouse: Warehouse,
    job: runner.StreamJob,
    trigger_interval: str | None,
) -> int:
    if trigger_interval:
        runner.start(
            stream, warehouse, job, processingTime=trigger_interval
        ).awaitTermination()
    else:
        runner.catch_up(stream, warehouse, job)
    return 0


def _live(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Run the order and receipt loads that are due; fail if the last one was not published."""
    warehouse = get_job_warehouse(spark, settings, NIGHTLY_MODEL_JOB)
    read_source = partial(_source_at, spark, args.input, settings)
    messages = _read_message_stream(spark, args)
    while True:
        now = args.now or _business_now()
        run_log = live_model.run_due(warehouse, read_source, messages, now)
        if not args.follow:
            return int(not run_log.position["published"])
        time.sleep(
            max(0, (next(live_model.runs_after(now)) - _business_now()).total_seconds())
        )


def _park(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Forward receipt events, buffering each until `load-lines` reports its line as loaded."""
    notification_dir = announcement_folder(
        get_job_warehouse(spark, settings, "order_lines")
    )
    stream = orphans.build_event_and_load_stream(
        _read_message_stream(spark, args), notification_dir
    )
    warehouse = get_job_warehouse(spark, settings, "parked_events")
    return _run_streaming_query(stream, warehouse, orphans.park_and_release, args.every)


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Load the latest orders into the live OTIF mart, then consume the receipt stream."""
    warehouse = get_job_warehouse(spark, settings, "live_otif_mart")
    source = open_model(spark, args.input, settings)
    live_mart.load_orders(
        warehouse, source.lines, source.receipts, settings.as_of, settings.otif_rule
    )
    events = intake.first_arrivals(
        _read_message_stream(spark, args), intake.CURRENT, landing=True
    )
    return _run_streaming_query(events, warehouse, live_mart.apply_receipts, args.every)


def _load_price_lists(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> int:
    """Read suppliers' price lists from spreadsheets and match them to the catalogue."""
    warehouse = get_job_warehouse(spark, settings, "price_lists")
    source = open_model(spark, args.input, settings)
    price_lists.load_price_lists(warehouse, read_cells(spark, args.sheets), source)
    return 0


def _review(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Apply review decisions to the mailed offers, check prices, and export open review items."""
    warehouse = get_job_warehouse(spark, settings, MAILED_PRICE_LISTS_JOB)
    source = open_model(spark, args.input, settings)
    if "offers" not in warehouse.current():
        price_lists.load_mailed_sheets(warehouse, source)
    if args.decisions:
        decisions = read_decisions(spark, args.decisions, match_review.DECISION_SCHEMA)
        price_lists.record_decisions(warehouse, decisions)
    release = price_lists.check_list_prices(warehouse, source)
    with warehouse.draft() as draft:
        draft.export("open_questions", release["open_questions"])
        print(draft.publish().exports["open_questions"])
    _report_rejected_rows(release, "invalid_decisions")
    return 0


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    """Run one of the queries that `list` shows, and export its result as CSV."""
    with get_job_warehouse(spark, settings, "results").draft() as draft:
        draft.export(args.query, QUERIES[args.query](spark, args.input, settings))
        print(draft.publish().exports[args.query])
    return 0


def _business_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(ZoneInfo(BUSINESS_ZONE))
    return timestamp.replace(tzinfo=None, microsecond=0)


def _business_now() -> datetime:
    return datetime.now(ZoneInfo(BUSINESS_ZONE)).replace(tzinfo=None, microsecond=0)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendloom", description="Procurement analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the available queries.")

    def add_command(
        name: str, action: Callable[..., int], needs_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        if needs_input:
            subparser.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
        subparser.add_argument(
            "--output", required=True, help="folder for tables and exports"
        )
        subparser.add_argument(
            "--settings",
            type=Settings.from_toml,
            default=DEFAULT_SETTINGS,
            help="TOML file of parameters",
        )
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, help="day of the extract"
        )
        subparser.set_defaults(action=action)
        return subparser

    timestamp_kwargs = {
        "type": _business_time,
        "help": "in Moscow time or with an offset",
    }
    validated_parsers = [
        add_command("refresh", _refresh),
        add_command("load-checked", _load_checked),
    ]
    for nightly_parser in (
        *validated_parsers,
        add_command("load-lines", _load_lines),
        add_command("check", _check),
    ):
        nightly_parser.add_argument("--run-at", required=True, **timestamp_kwargs)
    for nightly_parser in validated_parsers:
        nightly_parser.add_argument(
            "--reconcile", action="store_true", help="read the whole source again"
        )
    add_command("rebuild", _rebuild)
    add_command("restate", _restate).add_argument(
        "--suppliers", help=f"CSV file of {master_review.DECISION_SCHEMA}"
    )
    add_command("review", _review).add_argument(
        "--decisions", help=f"CSV file of {match_review.DECISION_SCHEMA}"
    )
    add_command("report", _report, needs_input=False).add_argument(
        "--now", **timestamp_kwargs
    )
    add_command("audit", _audit)
    live_parser = add_command("live", _live)
    stream_parsers = [add_command("stream", _stream), add_command("park", _park)]
    schedule_group = live_parser.add_mutually_exclusive_group()
    schedule_group.add_argument("--now", **timestamp_kwargs)
    schedule_group.add_argument(
        "--follow", action="store_true", help="keep running, by the clock"
    )
    for stream_parser in (live_parser, *stream_parsers):
        stream_parser.add_argument(
            "--kafka", help="bootstrap servers; by default, files in the input"
        )
    for stream_parser in stream_parsers:
        stream_parser.add_argument(
            "--every", help='such as "1 hour"; by default, stop once caught up'
        )
    add_command("load-price-lists", _load_price_lists).add_argument(
        "--sheets", required=True, help="folder of .xlsx files"
    )
    add_command("run", _run).add_argument("query", choices=QUERIES, metavar="query")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Exceptions from failed steps propagate."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    as_of = args.as_of or args.settings.as_of
    settings = replace(args.settings, as_of=as_of, output_dir=args.output)
    return args.action(
        SparkSession.getActiveSession() or build_session(), args, settings
    )
