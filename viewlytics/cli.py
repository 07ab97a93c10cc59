"""Command-line interface with one subcommand per job, for manual or scheduled runs.

Load commands print their report as JSON. Exceptions propagate, so failures exit with a non-zero
status.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewlytics.analytics import estimates
from viewlytics.functions.times import AM_PM_FORMAT, EXPORT_FORMATS
from viewlytics.operators.summaries import SUMMARY_TABLES
from viewlytics.operators.views import clean_views
from viewlytics.plans import erasure, history, incremental, loads, publishing, rollback
from viewlytics.plans.reconciliation import load_and_reconcile
from viewlytics.plans.star_schema import add_to_star
from viewlytics.plans.strict_load import load_whole_files
from viewlytics.queries.registry import get_all_queries
from viewlytics.session import JOB_SETTINGS, build_session
from viewlytics.sinks.database import CONNECTION_VARIABLES, Database
from viewlytics.sinks.staging import query_temp_view
from viewlytics.sinks.store import TableStore, table_scan
from viewlytics.streaming import ingest, reports, tracking
from viewlytics.streaming.runtime import Stream, await_all

Arguments = argparse.Namespace

# Full loads from CSV files.
FILE_LOADS = {
    "audience-report": loads.load_audience_report,
    "latest-views": loads.load_latest_views,
    "first-views": loads.load_first_views,
    "damaged-export": loads.load_damaged_export,
}
# Full loads from a Parquet table of previously ingested rows.
TABLE_LOADS = {
    "audience-fact": loads.load_audience_fact,
    "damaged-rows": loads.load_damaged_rows,
}
# Boolean load flags. Each command exposes only those that its function accepts.
LOAD_OPTIONS = {
    "loose_headers": "accept headers that differ only in case, spacing or punctuation",
    "line_breaks": "allow line breaks inside quoted fields",
    "recover": "restore records that landed whole in the first field",
    "summarize": "store both summaries too",
}
# Jobs that update a target from a Parquet table of events or feed rows.
TABLE_JOBS = {
    "store-latest": incremental.store_latest_views,
    "merge-latest": incremental.merge_latest_views,
    "store-summary": incremental.store_province_summary,
    "refresh-summary": incremental.refresh_province_summary,
    "store-deliveries": rollback.store_deliveries,
    "store-audience": erasure.store_audience,
    "merge-by-day": history.merge_by_day,
    "daily-audience": estimates.add_to_daily_audience,
    "user-panel": estimates.store_user_panel,
}
STREAM_JOBS = {
    "damaged-files": ingest.ingest_damaged_files,
    "drop-repeats": ingest.drop_repeats,
    "latest-views": tracking.track_latest_views,
    "sessions": tracking.track_sessions,
    "new-viewers": tracking.track_new_viewers,
    "users-by-province": reports.report_users_by_province,
    "hourly-audience": reports.report_hourly_audience,
    "hourly-quality": reports.report_hourly_quality,
}

_JDBC_HELP = (
    f"a JDBC URL; {', '.join(CONNECTION_VARIABLES.values())} complete the connection"
)


def _run_load(job: Callable, spark: SparkSession, args: Arguments) -> None:
    options = {
        key: getattr(args, key)
        for key in (*LOAD_OPTIONS, "time_formats")
        if key in args
    }
    source_args = (
        (spark, args.source)
        if job in FILE_LOADS.values()
        else (_read_source_table(spark, args),)
    )
    report = asdict(job(*source_args, args.target, **options))
    if args.jdbc_url:
        snapshot = TableStore(spark, args.target).snapshot()
        table_names = {loads.FACT: args.table} | {
            t: t for t in SUMMARY_TABLES if snapshot.has(t)
        }
        database = Database.from_environment(args.jdbc_url)
        report["database_rows"] = publishing.publish_tables(
            spark, args.target, table_names, database
        )
    print(json.dumps(report))


def _run_whole_files(spark: SparkSession, args: Arguments) -> None:
    file_statuses = load_whole_files(spark, args.source, args.target)
    print(json.dumps(dict(file_statuses.groupBy("status").count().collect())))


def _run_daily(spark: SparkSession, args: Arguments) -> None:
    days = history.load_open_deliveries(
        _read_source_table(spark, args), args.target, args.up_to
    )
    print(json.dumps({"loaded_days": [day.isoformat() for day in days]}))


def _run_reconciled(spark: SparkSession, args: Arguments) -> None:
    file_counts = load_and_reconcile(spark, args.source, args.target).drop("file_id")
    print(
        json.dumps(dict(zip(file_counts.columns, file_counts.groupBy().sum().first())))
    )


def _run_star_load(spark: SparkSession, args: Arguments) -> None:
    loaded = add_to_star(
        _read_source_table(spark, args), args.target, args.name or args.source
    )
    print(json.dumps({"loaded": loaded}))


def _run_withdrawal(spark: SparkSession, args: Arguments) -> None:
    withdrawn = rollback.withdraw_delivery(
        spark, args.target, date.fromisoformat(args.day)
    )
    print(json.dumps({"withdrawn": withdrawn}))


def _run_erasure(spark: SparkSession, args: Arguments) -> None:
    print(
        json.dumps(
            asdict(erasure.erase_accounts(_read_source_table(spark, args), args.target))
        )
    )


def _run_database_fact(spark: SparkSession, args: Arguments) -> None:
    database = Database.from_environment(args.jdbc_url)
    job = publishing.load_fact_into_database
    print(
        json.dumps(asdict(job(spark, args.source, database, args.table, args.target)))
    )


def _run_database_load(spark: SparkSession, args: Arguments) -> None:
    source_df = _read_source_table(spark, args)
    database = Database.from_environment(args.jdbc_url)
    report = publishing.load_into_database(source_df, database, args.table, args.target)
    print(json.dumps(asdict(report)))


def _run_publish_summaries(spark: SparkSession, args: Arguments) -> None:
    database = Database.from_environment(args.jdbc_url)
    publishing.publish_summaries(_read_source_table(spark, args), database)


def _run_table_job(job: Callable, spark: SparkSession, args: Arguments) -> None:
    job(_read_source_table(spark, args), args.target)


def _run_stream(job: Callable, spark: SparkSession, args: Arguments) -> None:
    stream = Stream(
        spark, args.source, args.target, args.interval, args.files_per_batch
    )
    options = {"history": spark.read.parquet(args.history)} if "history" in args else {}
    await_all(job(stream, **options))


def _run_query(spark: SparkSession, args: Arguments) -> None:
    _write_or_show(get_all_queries()[args.name](spark, args.data_dir), args)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    _write_or_show(
        query_temp_view(
            clean_views(_read_source_table(spark, args)), "views", args.statement
        ),
        args,
    )


def _show_table(spark: SparkSession, args: Arguments) -> None:
    _write_or_show(table_scan(spark, args.target, args.table), args)


def _list_unused(spark: SparkSession, args: Arguments) -> None:
    for folder in TableStore(spark, args.target).unused_folders(args.table):
        print(folder)


def _read_source_table(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.parquet(args.source)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_command(
    subparsers, name: str, summary: str, run: Callable, **positionals: str
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=summary, description=summary)
    for argument, help_text in positionals.items():
        parser.add_argument(argument, help=help_text)
    parser.set_defaults(run=run)
    return parser


def _add_job(
    subparsers, name: str, job: Callable, run: Callable
) -> argparse.ArgumentParser:
    path_args = {
        "source": "the file or folder to read",
        "target": "the folder of the job's tables",
    }
    return _add_command(subparsers, name, _get_doc_summary(job), run, **path_args)


def _add_batch_jobs(subparsers) -> None:
    for name, job in (FILE_LOADS | TABLE_LOADS).items():
        load_parser = _add_job(subparsers, name, job, partial(_run_load, job))
        for option, help_text in LOAD_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                flag = "--" + option.replace("_", "-")
                load_parser.add_argument(flag, action="store_true", help=help_text)
        if "time_formats" in inspect.signature(job).parameters:
            load_parser.add_argument(
                "--time-format",
                dest="time_formats",
                action="append",
                default=list(EXPORT_FORMATS),
                metavar="PATTERN",
                help=f"also accept times like this, e.g. '{AM_PM_FORMAT}'; may be repeated",
            )
        load_parser.add_argument(
            "--jdbc-url", help=f"publish the tables there too: {_JDBC_HELP}"
        )
        load_parser.add_argument(
            "--table", default=loads.FACT, help="the fact table's name there"
        )
    _add_job(subparsers, "whole-files", load_whole_files, _run_whole_files)
    daily_parser = _add_job(
        subparsers, "daily-load", history.load_open_deliveries, _run_daily
    )
    daily_parser.add_argument(
        "--up-to", type=date.fromisoformat, required=True, help="last complete day"
    )
    _add_job(subparsers, "reconciled-load", load_and_reconcile, _run_reconciled)
    star_parser = _add_job(subparsers, "star-load", add_to_star, _run_star_load)
    star_parser.add_argument(
        "--name", help="what tells this delivery from others; by default its path"
    )
    _add_command(
        subparsers,
        "withdraw-delivery",
        "Take one day's delivery out of the tables of store-deliveries.",
        _run_withdrawal,
        target="the folder of those tables",
        day="the day of arrival, as YYYY-MM-DD",
    )
    _add_command(
        subparsers,
        "erase-accounts",
        "Erase accounts from the tables of store-audience, and list the folders left to delete.",
        _run_erasure,
        source="a Parquet table of requests, with their user_id",
        target="the folder of those tables",
    )
    for name, job in TABLE_JOBS.items():
        _add_job(subparsers, name, job, partial(_run_table_job, job))


def _add_database_jobs(subparsers) -> None:
    load_parser = _add_job(
        subparsers, "database-load", publishing.load_into_database, _run_database_load
    )
    job = publishing.load_fact_into_database
    fact_parser = _add_job(subparsers, "database-fact", job, _run_database_fact)
    for parser in (load_parser, fact_parser):
        parser.add_argument(
            "--table", default=loads.FACT, help="the database table to replace"
        )
    publish_parser = _add_command(
        subparsers,
        "publish-summaries",
        "Replace both audience summaries in a database.",
        _run_publish_summaries,
        source="a Parquet table of events",
    )
    for parser in (load_parser, fact_parser, publish_parser):
        parser.add_argument("--jdbc-url", required=True, help=_JDBC_HELP)


def _add_stream_jobs(subparsers) -> None:
    stream_parser = subparsers.add_parser(
        "stream", help="Run a streaming job on a landing folder."
    )
    job_subparsers = stream_parser.add_subparsers(metavar="JOB", required=True)
    for name, job in STREAM_JOBS.items():
        parser = _add_job(job_subparsers, name, job, partial(_run_stream, job))
        parser.add_argument(
            "--interval", help="keep running at this pace, e.g. '1 minute'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
        if job is tracking.track_new_viewers:
            parser.add_argument(
                "--history", required=True, help="Parquet table of known events"
            )


def _add_read_commands(subparsers) -> None:
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = _add_command(
        subparsers, "query", "Run a ready-made query on a data folder.", _run_query
    )
    query_parser.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query_parser.add_argument("data_dir", help="the folder of the raw Parquet tables")
    sql_parser = _add_command(
        subparsers,
        "sql",
        "Run Spark SQL on cleaned events.",
        _run_sql,
        source="a Parquet table of events",
        statement="the SQL text, which sees the cleaned events as 'views'",
    )
    table_args = {
        "target": "the folder of a job's tables",
        "table": "the name of one of them",
    }
    show_parser = _add_command(
        subparsers, "show", "Print or export a stored table.", _show_table, **table_args
    )
    for parser in (query_parser, sql_parser, show_parser):
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="rows to print otherwise"
        )
    summary = "List the folders that a stored table no longer uses."
    _add_command(subparsers, "unused", summary, _list_unused, **table_args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommands set ``run`` to their handler function."""
    parser = argparse.ArgumentParser(
        "viewlytics", description="Load and analyse viewing events."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    _add_batch_jobs(subparsers)
    _add_database_jobs(subparsers)
    _add_stream_jobs(subparsers)
    _add_read_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name:30} {_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewlytics").setLevel(logging.INFO)
    args.run(build_session(settings=JOB_SETTINGS), args)
