"""The command line. It exits with 1 if a data test ends in an error, and 2 on a bad request."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from inspect import getdoc, getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from girolake.incremental.current_payments import CurrentPayments
from girolake.incremental.defects import DefectMonitor
from girolake.incremental.finance import FinanceMart
from girolake.incremental.refresh import WarehouseRefresh
from girolake.incremental.snapshots import PayoutStatusHistory, SenderSegmentHistory
from girolake.incremental.transfers import TransferFact
from girolake.kpis.queries import kpi_freshness
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.lake.store import TableStore
from girolake.metrics import METRICS, allowed_group_bys, query_metrics, validate_metrics
from girolake.models.calendar import OBSERVED, Calendar
from girolake.plans.build import TEST_RESULTS, CalendarChoice, build
from girolake.plans.dictionary import publish_dictionary
from girolake.plans.selection import EVERYTHING, select_models
from girolake.quality.checks import get_overall_status, run_checks
from girolake.quality.suite import ALL_CHECKS, get_checks_for_models
from girolake.scoring import training
from girolake.scoring.tasks import DISPUTE, PAYOUT_FAILURE
from girolake.session import create_session
from girolake.sources import landing
from girolake.sources.catalog import SOURCES
from girolake.sources.extracts import RawInput
from girolake.streaming.alerts import MissingPayouts, StuckPayouts
from girolake.streaming.conversion import ConversionStream
from girolake.streaming.landing import LandingStream
from girolake.warehouse import Warehouse

INCREMENTAL_JOBS = {
    "warehouse": WarehouseRefresh,
    "defects": DefectMonitor,
    "payments": CurrentPayments,
    "transfers": TransferFact,
    "finance": FinanceMart,
    "payout-history": PayoutStatusHistory,
    "sender-history": SenderSegmentHistory,
}
STREAMS = {
    "landing": LandingStream,
    "conversion": ConversionStream,
    "missing-payouts": MissingPayouts,
    "stuck-payouts": StuckPayouts,
}
TASKS = {"payout-failure": PAYOUT_FAILURE, "dispute": DISPUTE}
REPORT_PACKAGES = ("models", "metrics", "kpis", "quality")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("girolake").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (ValueError, FileNotFoundError) as refusal:
        print(f"girolake: {refusal}", file=sys.stderr)
        return 2


def _land(options: Namespace) -> None:
    """Load CSV exports into raw tables."""
    exports = options.input[0]
    if options.input[1:]:
        exports = dict(zip(SOURCES, options.input, strict=True))
    store = landing.land(_spark(), exports, options.output, options.strict)
    _write_or_show(store.read(landing.LINE_COUNTS), options)


def _build(options: Namespace) -> int:
    """Build and test the warehouse."""
    result = build(
        _spark(),
        RawInput(options.input, options.through),
        options.output,
        options.select,
        calendar=options.calendar,
        gated=options.gated,
        resume=not options.restart,
    )
    _write_or_show(result.summary().orderBy("layer", "model"), options)
    return _summarize_test_results(result.warehouse[TEST_RESULTS])


def _dictionary(options: Namespace) -> None:
    """Publish the data dictionary of a built warehouse."""
    _write_or_show(publish_dictionary(_spark(), options.input), options)


def _test(options: Namespace) -> int:
    """Run data tests without building anything."""
    everything = options.select == EVERYTHING
    checks = (
        ALL_CHECKS
        if everything
        else get_checks_for_models(select_models(options.select))
    )
    results = checkpoint_to_parquet(
        run_checks(Warehouse.open(_spark(), options.input, latest=True), checks)
    )
    if options.save:
        results.write.parquet(options.save)
    return _summarize_test_results(results)


def _metrics(options: Namespace) -> None:
    """Compute metrics by dimensions."""
    warehouse = Warehouse.open(_spark(), options.input)
    request = (
        options.metrics,
        options.group_by,
        options.where,
        options.order,
        options.limit,
    )
    _write_or_show(query_metrics(warehouse, *request, options.period), options)


def _validate_metrics(options: Namespace) -> None:
    """Check that every metric and dimension resolves against a warehouse."""
    validate_metrics(Warehouse.open(_spark(), options.input))
    print(f"{len(METRICS)} metrics resolve")


def _list_metrics(_: Namespace) -> None:
    """List the metrics and their definitions."""
    for name, metric in METRICS.items():
        print(f"{name} = {metric}")


def _list_dimensions(options: Namespace) -> None:
    """List the dimensions by which some metrics can be grouped together."""
    print(*allowed_group_bys(options.metrics), sep="\n")


def _report(options: Namespace) -> None:
    """Compute a model, KPI report, profile or standing metric request."""
    if options.name not in _discover_reports():
        raise ValueError(f"no report is called {options.name}; see list-reports")
    _write_or_show(_discover_reports()[options.name](_spark(), options.input), options)


def _sql(options: Namespace) -> None:
    """Run a Spark SQL query on the raw tables and models."""
    _write_or_show(Warehouse.open(_spark(), options.input).sql(options.query), options)


def _list_reports(_: Namespace) -> None:
    """List the reports."""
    for name, query in _discover_reports().items():
        print(f"{name}: {getdoc(query)}")


def _freshness(options: Namespace) -> None:
    """Tell how old the newest record of each source is."""
    _write_or_show(kpi_freshness(_spark(), options.input, options.as_of), options)


def _refresh(options: Namespace) -> None:
    """Apply outstanding extracts to a stored table."""
    job = INCREMENTAL_JOBS[options.job](_spark(), options.state)
    _write_or_show(job.catch_up(options.input), options)


def _stream(options: Namespace) -> None:
    """Follow a folder as a stream."""
    job = STREAMS[options.job](_spark(), options.state)
    if options.every:
        job.start(options.input, options.every).awaitTermination()
    else:
        _write_or_show(job.catch_up(options.input), options)


def _train(options: Namespace) -> None:
    """Fit a risk model and evaluate it on later records."""
    warehouse = Warehouse.open(_spark(), options.input)
    store = training.train(
        TASKS[options.task], warehouse, options.model, options.cutoff
    )
    _write_or_show(store.read(training.REPORT).orderBy("figure"), options)


def _score(options: Namespace) -> None:
    """Score all records with a stored risk model."""
    task = TASKS[options.task]
    model = training.load_model(TableStore(_spark(), options.model))
    scored = model.score(task.examples(Warehouse.open(_spark(), options.input)))
    _write_or_show(scored.select(*task.identity, "probability"), options)


def _unused(options: Namespace) -> None:
    """List the folders of an output that no current table uses."""
    for folder in TableStore(_spark(), options.output).unused_folders():
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="girolake", description="Remittance analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *operands: str, rows: bool = True, **choices: dict
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=getdoc(run), description=getdoc(run))
        command.set_defaults(command=run)
        for argument in (*choices, *operands):
            command.add_argument(argument, choices=choices.get(argument))
        if rows:
            command.add_argument(
                "--show", type=int, default=50, help="how many rows to print"
            )
            command.add_argument(
                "--save", help="write all rows to this new Parquet folder instead"
            )
        return command

    def names(text: str) -> list[str]:
        return text.split(",")

    def calendar(text: str) -> CalendarChoice:
        return text if text == OBSERVED else Calendar.parse(text)

    selection = {
        "default": EVERYTHING,
        "help": "all, a layer, a model, or +model with ancestors",
    }

    command = add(_land)
    command.add_argument(
        "input", nargs="+", help=f"a landing folder, or {' '.join(SOURCES)}"
    )
    command.add_argument("output")
    command.add_argument(
        "--strict", action="store_true", help="fail on any rejected line"
    )

    command = add(_build)
    command.add_argument(
        "input", nargs="+", help="folders of extracts or landed tables"
    )
    command.add_argument("output")
    command.add_argument(
        "--through", type=date.fromisoformat, help="add extracts up to this day"
    )
    command.add_argument("--select", **selection)
    command.add_argument(
        "--calendar", type=calendar, help=f"FIRST/LAST day, or {OBSERVED}"
    )
    command.add_argument(
        "--gated", action="store_true", help="let staging errors stop models"
    )
    command.add_argument(
        "--restart", action="store_true", help="ignore an unfinished build"
    )

    add(_test, "input").add_argument("--select", **selection)

    command = add(_metrics, "input")
    command.add_argument("metrics", type=names)
    command.add_argument("--group-by", type=names, default=[])
    command.add_argument("--where", help="a SQL condition on dimensions")
    command.add_argument(
        "--order", type=names, default=[], help="descending: --order=-tpv_usd"
    )
    command.add_argument("--limit", type=int)
    command.add_argument("--period", type=Calendar.parse, help="FIRST/LAST day")

    add(_validate_metrics, "input", rows=False)
    add(_list_metrics, rows=False)
    add(_list_dimensions, rows=False).add_argument("metrics", type=names)
    add(_report, "name", "input")
    add(_sql, "input", "query")
    add(_dictionary, "input")
    add(_list_reports, rows=False)
    add(_freshness, "input").add_argument("as_of", type=date.fromisoformat)
    add(_refresh, "input", "state", job=INCREMENTAL_JOBS)

    command = add(_stream, "input", "state", job=STREAMS)
    command.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )

    command = add(_train, "input", "model", task=TASKS)
    command.add_argument(
        "--cutoff", type=date.fromisoformat, default=training.DEFAULT_CUTOFF
    )

    add(_score, "input", "model", task=TASKS)
    add(_unused, "output", rows=False)
    return parser


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (
        import_module(f"girolake.{package}.queries") for package in REPORT_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(options.show, truncate=False)


def _summarize_test_results(results: DataFrame) -> int:
    failed = results.filter("status != 'PASS'").orderBy("status", "model", "test_name")
    failed.show(len(ALL_CHECKS), truncate=False)
    outcome = get_overall_status(results)
    print(f"data tests: {outcome}")
    return int(outcome == "ERROR")
