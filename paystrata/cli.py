"""Command-line interface for running pipeline stages and streaming jobs, and for querying a lake or data folder."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.analyses import ANALYSES, LakeDateRange, analyse, store_analysis
from paystrata.plans.adoption import import_exported_tables
from paystrata.plans.bronze import (
    BronzeWriteError,
    file_outcomes,
    requeue_modified_files,
)
from paystrata.plans.chain import STAGES, reports_to_dataframe, run_pipeline
from paystrata.plans.gate import enforce_gate
from paystrata.plans.gold import run_gold
from paystrata.plans.lake import Lake
from paystrata.plans.recall import LOAD_KEYS, roll_back_and_report
from paystrata.plans.release import release_repaired_rows
from paystrata.plans.runlog import run_history
from paystrata.plans.silver import merge_corrections
from paystrata.registry import describe_queries, named_queries
from paystrata.reports import analyst, dashboard
from paystrata.reports.catalog import register_lake, run_sql
from paystrata.schemas import BRONZE, SUCCESS, select_fields
from paystrata.session import build_session
from paystrata.settings import Settings, load_settings
from paystrata.sources.export import export_csv
from paystrata.sources.records import from_records
from paystrata.streaming.launch import (
    MONITORS,
    STREAMS,
    backtest,
    open_job,
    start_stream,
)

REPORTS = {
    "daily-kpis": analyst.daily_kpis,
    "fraud-trend": analyst.fraud_trend,
    "high-risk": analyst.high_risk_payments,
    "top-senders": analyst.top_senders,
    "types": analyst.type_totals,
}
PANELS = {
    "days": dashboard.day_options,
    "table": dashboard.data_table,
    "cards": dashboard.kpi_cards,
    "split": dashboard.fraud_split,
    "charts": dashboard.chart_series,
}

# Executes a command and returns either a DataFrame to output or an exit code.
Handler = Callable[[Lake, Namespace], DataFrame | int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 for a failed gate or load, 2 for invalid arguments or settings."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("paystrata").setLevel(options.log_level)

    if options.command == "query":
        return _output_result(
            named_queries()[options.name](
                build_session(options.master), options.data_dir
            ),
            options,
        )
    try:
        settings = _resolve_settings(options)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"unusable settings: {error}")
    result = options.handler(
        Lake(build_session(options.master, settings.spark), settings), options
    )
    return _output_result(result, options) if isinstance(result, DataFrame) else result


def _resolve_settings(options: Namespace) -> Settings:
    settings = load_settings(options.settings)
    threshold = getattr(options, "threshold", None)
    return (
        settings
        if threshold is None
        else replace(settings, failure_threshold=threshold)
    )


def _output_result(df: DataFrame, options: Namespace) -> int:
    if options.csv:
        export_csv(df, options.csv)
    elif options.parquet:
        df.write.parquet(options.parquet)
    else:
        df.show(options.show, truncate=False)
    return 0


def _run_pipeline(lake: Lake, options: Namespace) -> int:
    """Run the stages in order; exit with status 1 if Bronze cannot be written or the quality gate fails."""
    try:
        reports = run_pipeline(lake, options.first, options.last)
    except BronzeWriteError as error:
        logging.getLogger(__name__).error(
            "%s; the next run tries the files again", error
        )
        return 1
    reports_to_dataframe(lake.spark, reports).show()
    return 0 if all(report.status == SUCCESS for report in reports) else 1


def _import_tables(lake: Lake, options: Namespace) -> int:
    """Import Silver and the control tables from a data folder."""
    print("Adopted", ", ".join(import_exported_tables(lake, options.data_dir)))
    return 0


def _mark_files_for_reload(lake: Lake, options: Namespace) -> DataFrame:
    """Mark files modified since ingestion for reloading on the next run."""
    return requeue_modified_files(lake)


def _rebuild_gold(lake: Lake, options: Namespace) -> DataFrame:
    """Fully rebuild Gold from Silver if the quality gate passes."""
    enforce_gate(lake)
    return reports_to_dataframe(lake.spark, [run_gold(lake, rebuild=True)])


def _merge_corrections(lake: Lake, options: Namespace) -> int:
    """Merge Parquet corrections with the Bronze schema into Silver."""
    merge_corrections(lake, lake.spark.read.parquet(options.path))
    return 0


def _release_quarantined(lake: Lake, options: Namespace) -> DataFrame:
    """Release quarantined rows to Bronze if repairing their transaction type makes them valid."""
    return release_repaired_rows(lake).groupBy("released", "remaining_reason").count()


def _roll_back_loads(lake: Lake, options: Namespace) -> DataFrame:
    """Roll back loads in every layer and restore the payments they overwrote."""
    loads = [
        {"source_file": path, "ingestion_timestamp": datetime.fromisoformat(time)}
        for path, time in options.load
    ]
    return roll_back_and_report(
        lake, from_records(lake.spark, loads, select_fields(BRONZE, *LOAD_KEYS))
    )


def _publish_tables(lake: Lake, options: Namespace) -> int:
    """Publish the three layers to the configured namespace; later runs keep them up to date."""
    lake.publish()
    return 0


def _compact_tables(lake: Lake, options: Namespace) -> int:
    """Compact small files by rewriting the tables of the lake or of one stream."""
    tables = open_job(lake, options.stream).tables if options.stream else lake.tables()
    for table in tables:
        df = table.read()
        if len(df.inputFiles()) > len(table.partitions()):
            # `overwrite` already rebalances partitioned tables.
            table.overwrite(df if table.partition_by else df.hint("rebalance"))
    return 0


def _run_stream(lake: Lake, options: Namespace) -> int:
    """Run a streaming job once over the available data, or on a trigger interval until stopped."""
    start_stream(
        lake, options.name, options.source, options.interval
    ).awaitTermination()
    return 0


def _show_monitor(lake: Lake, options: Namespace) -> DataFrame:
    """Show the stored results of a streaming monitor."""
    return open_job(lake, options.name).result()


def _run_backtest(lake: Lake, options: Namespace) -> DataFrame:
    """Replay historical data through a streaming monitor, isolated from the live job."""
    return backtest(lake, options.name, options.instalments)


def _show_file_status(lake: Lake, options: Namespace) -> DataFrame:
    """Show the latest load status of each landing file."""
    return file_outcomes(lake).orderBy(F.desc("modification_time"))


def _show_audit_history(lake: Lake, options: Namespace) -> DataFrame:
    """Show the audit events with their metrics, newest first."""
    return run_history(lake).orderBy(F.desc("audit_timestamp"))


def _show_report(lake: Lake, options: Namespace) -> DataFrame:
    """Show a predefined report."""
    register_lake(lake)
    return REPORTS[options.name](lake.spark)


def _show_dashboard(lake: Lake, options: Namespace) -> DataFrame:
    """Show the data for a dashboard panel."""
    register_lake(lake)
    return PANELS[options.name](lake.spark, options.days)


def _run_sql(lake: Lake, options: Namespace) -> DataFrame:
    """Run SQL over bronze_transactions, silver_transactions and gold_fraud_daily_summary."""
    register_lake(lake)
    return run_sql(lake.spark, options.text)


def _run_analysis(lake: Lake, options: Namespace) -> DataFrame:
    """Run a quality check, fraud detector or estimate on the lake's tables."""
    period = LakeDateRange(lake, options.first_day, options.last_day)
    return (
        store_analysis(period, options.name)
        if options.store
        else analyse(period, options.name)
    )


class _SubcommandRegistry:
    """Registers subcommands, using each handler's docstring as the default help text."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self, name: str, handler: Handler | None, summary: str | None = None
    ) -> ArgumentParser:
        summary = summary or handler.__doc__
        subparser = self._subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        return subparser

    def add_with_rows(
        self, name: str, handler: Handler | None, summary: str | None = None
    ) -> ArgumentParser:
        subparser = self.add(name, handler, summary)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--csv", metavar="FOLDER", help="export all rows to this new folder as CSV"
        )
        output_group.add_argument(
            "--parquet",
            metavar="FOLDER",
            help="export all rows to this new folder as Parquet",
        )
        output_group.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="how many rows to print",
        )
        return subparser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="paystrata", description=__doc__)
    parser.add_argument(
        "--settings", default="paystrata.toml", help="the installation's TOML file"
    )
    parser.add_argument(
        "--master", help="such as local[8]; by default, what spark-submit was given"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = _SubcommandRegistry(parser)
    _add_stage_commands(commands)
    _add_stream_commands(commands)
    _add_query_commands(commands)
    return parser


def _add_stage_commands(commands: _SubcommandRegistry) -> None:
    run_parser = commands.add("run", _run_pipeline)
    run_parser.add_argument("--from", dest="first", choices=STAGES, default="bronze")
    run_parser.add_argument("--to", dest="last", choices=STAGES, default="gold")
    stage_parsers = {
        name: commands.add(name, _run_pipeline, summary=f"Run the {name} stage alone.")
        for name in STAGES
    }
    for name, stage_parser in stage_parsers.items():
        stage_parser.set_defaults(first=name, last=name)
    for subparser in (run_parser, stage_parsers["gate"]):
        subparser.add_argument(
            "--threshold",
            type=float,
            help="failure threshold in place of the configured one",
        )

    commands.add("adopt", _import_tables).add_argument("data_dir")
    commands.add("correct", _merge_corrections).add_argument("path")
    commands.add_with_rows("release", _release_quarantined)
    commands.add_with_rows("recall", _roll_back_loads).add_argument(
        "--load",
        nargs=2,
        action="append",
        required=True,
        metavar=("FILE", "TIME"),
        help="load time in ISO form, UTC",
    )
    commands.add("publish", _publish_tables)
    commands.add_with_rows("reload", _mark_files_for_reload)
    commands.add_with_rows("rebuild-gold", _rebuild_gold)
    commands.add("compact", _compact_tables).add_argument(
        "--stream", choices=STREAMS, help="a stream that is not running"
    )


def _add_stream_commands(commands: _SubcommandRegistry) -> None:
    stream_parser = commands.add("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--source",
        metavar="FOLDER",
        help="where Parquet files arrive, if not the usual input",
    )
    stream_parser.add_argument("--interval", help="such as '1 minute'")
    commands.add_with_rows("monitor", _show_monitor).add_argument(
        "name", choices=MONITORS
    )
    backtest_parser = commands.add_with_rows("backtest", _run_backtest)
    backtest_parser.add_argument("name", choices=MONITORS)
    backtest_parser.add_argument(
        "--instalments",
        type=int,
        default=2,
        help="into how many batches the history is cut",
    )


def _add_query_commands(commands: _SubcommandRegistry) -> None:
    commands.add_with_rows("files", _show_file_status)
    commands.add_with_rows("history", _show_audit_history)
    commands.add_with_rows("report", _show_report).add_argument("name", choices=REPORTS)
    dashboard_parser = commands.add_with_rows("dashboard", _show_dashboard)
    dashboard_parser.add_argument("name", choices=PANELS)
    dashboard_parser.add_argument(
        "--days", nargs="+", metavar="YYYY-MM-DD", help="by default all"
    )
    commands.add_with_rows("sql", _run_sql).add_argument("text")

    analysis_parser = commands.add_with_rows("analyse", _run_analysis)
    analysis_parser.epilog = describe_queries(ANALYSES)
    analysis_parser.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of those listed below"
    )
    analysis_parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="by default the earliest",
    )
    analysis_parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="by default the latest",
    )
    analysis_parser.add_argument(
        "--store",
        action="store_true",
        help="keep the result as the table <root>/analyses/<name>",
    )

    query_parser = commands.add_with_rows(
        "query",
        None,
        "Run a named query over a data folder; this needs no settings file.",
    )
    query_parser.epilog = describe_queries(named_queries())
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="one of those listed below",
    )
    query_parser.add_argument("data_dir")
