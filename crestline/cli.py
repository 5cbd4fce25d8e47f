"""Command-line interface. Each job is a subcommand with its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crestline.functions.fields import checked_utc_offset
from crestline.functions.times import SECOND, duration_ms, format_duration
from crestline.operators.windows import SlidingWindow
from crestline.plans.catalog import JOBS, QUERIES, Job
from crestline.plans.models.outcome import ModelResult
from crestline.session import build_session
from crestline.sources.feeds import SERVER_UTC_OFFSET, AccessFeed, BehaviorFeed
from crestline.sources.folders import output_path
from crestline.sources.lines import read_lines, stream_lines
from crestline.sources.tables import (
    LINE_SCHEMA,
    read_folder,
    stream_folder,
    write_table,
)
from crestline.streaming.job import StreamJob


def utc_time_ms(text: str) -> int:
    """Parse an ISO timestamp into epoch milliseconds, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return int(
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).timestamp() * SECOND
    )


def positive_int(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


# Maps each job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "format": (
        "--format",
        {"choices": ["text", "parquet"], "help": "how the lines are stored"},
    ),
    "delivery": (
        "--delivery",
        {"type": int, "help": "number for rows that state none"},
    ),
    "replace": (
        "--replace",
        {"action": "store_true", "help": "overwrite changed deliveries"},
    ),
    "table": ("--table", {"help": "output folder of the job that stored the rows"}),
    "archive": ("--archive", {"help": "folder for the counts of expired rows"}),
    "cutoff": (
        "--cutoff",
        {"type": date.fromisoformat, "help": "first UTC date to keep"},
    ),
    "fold_after": (
        "--fold-after",
        {"type": positive_int, "help": "deliveries to fold at once"},
    ),
    "wait_ms": (
        "--wait",
        {"type": duration_ms, "help": "time that a cart gets to be bought"},
    ),
    "feed": (
        "--feed",
        {"choices": ["behavior", "access"], "help": "what the lines hold"},
    ),
    "size": ("--size", {"type": duration_ms, "help": "length of a window"}),
    "slide": (
        "--slide",
        {"type": duration_ms, "help": "time from one window to the next"},
    ),
    "n": ("--top", {"type": positive_int, "help": "places on each list"}),
    "delay_ms": ("--delay", {"type": duration_ms, "help": "disorder to wait for"}),
    "strict": ("--strict", {"action": "store_true", "help": "fail on a bad line"}),
    "echo": ("--print", {"action": "store_true", "help": "also print the results"}),
    "utc_offset": (
        "--utc-offset",
        {"type": checked_utc_offset, "help": "zone of the log times"},
    ),
    "trust_line_offset": (
        "--own-offset",
        {"action": "store_true", "help": "use each line's zone"},
    ),
    "asset_endings": (
        "--asset-endings",
        {"nargs": "*", "help": "URL endings that are not pages"},
    ),
    "where": ("--where", {"help": "SQL condition for the rows that count"}),
    "time_column": ("--time-column", {"help": "column with the event time"}),
    "key": ("--key", {"help": "column to rank"}),
    "delays": (
        "--delays",
        {"type": int, "nargs": "+", "help": "candidates, in seconds"},
    ),
    "tolerance_ms": (
        "--tolerance",
        {"type": duration_ms, "help": "lead that is still normal"},
    ),
    "gap_ms": ("--gap", {"type": duration_ms, "help": "longest pause within a visit"}),
    "lookback_ms": (
        "--lookback",
        {"type": duration_ms, "help": "time before a purchase"},
    ),
    "views_per_minute": (
        "--views-per-minute",
        {"type": positive_int, "help": "more is a flood"},
    ),
    "min_views": (
        "--min-views",
        {"type": positive_int, "help": "fewest views to consider"},
    ),
    "growth": ("--growth", {"type": float, "help": "factor that makes a spike"}),
    "share": (
        "--share",
        {"type": float, "help": "share of requests that is always listed"},
    ),
    "error": (
        "--error",
        {"type": float, "help": "allowed error, as a share of the window"},
    ),
    "cutoff_ms": (
        "--cutoff",
        {"type": utc_time_ms, "help": "end of the training data, ISO time"},
    ),
    "hours": (
        "--hours",
        {"type": positive_int, "help": "hours to predict from the cutoff"},
    ),
    "clusters": ("--clusters", {"type": positive_int, "help": "number of groups"}),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crestline", description="Find what is trending."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; not with spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job.run).replace("``", "'")
        summary = description.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(job_parser, job)

    query = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query.add_argument(
        "--output", help="folder for the table 'result'; without it, show some rows"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job or query selected by the parsed arguments."""
    if args.command == "query":
        _deliver(QUERIES[args.name](spark, args.data), args.output)
        return
    job = JOBS[args.command]
    options = _job_options(job.run, args)
    if job.folders:
        job.run(spark, *(getattr(args, name) for name in job.folders), **options)
        return
    input_df = _read_input(spark, job, args)
    if "output" not in inspect.signature(job.run).parameters:
        _deliver(job.run(input_df, **options), args.output)
        return
    result = job.run(input_df, args.output, **options)
    if isinstance(result, ModelResult):
        result.report.show()
    elif isinstance(result, StreamJob):
        _run_stream(result, args)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "size" in args and not 0 < args.slide <= args.size:
        parser.error("--slide must be positive and no longer than --size")
    with build_session(f"crestline {args.command}", args.master) as spark:
        try:
            run(spark, args)
        except FileExistsError as exc:
            parser.error(str(exc))


def _keyword_only_parameters(func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name in job.folders:
        _add_option(parser, name, inspect.Parameter.empty)
    if not job.folders:
        parser.add_argument("--input", required=True, help="folder to read")
        parser.add_argument(
            "--output", required=True, help="folder that holds the job's tables"
        )
    if job.schema and not job.streaming:
        _add_option(parser, "delivery", 0)
    if job.schema == LINE_SCHEMA:
        _add_option(parser, "format", "text")
    if job.streaming:
        mode = parser.add_mutually_exclusive_group()
        mode.add_argument(
            "--follow", metavar="INTERVAL", help="keep running, as '10 seconds'"
        )
        mode.add_argument("--finish", action="store_true", help="the input is complete")
        parser.add_argument(
            "--max-files", type=positive_int, help="files per micro-batch"
        )
    for parameter in _keyword_only_parameters(job.run):
        if parameter.name == "window":
            _add_option(parser, "size", parameter.default.size_ms)
            _add_option(parser, "slide", parameter.default.slide_ms)
        else:
            _add_option(parser, parameter.name, parameter.default)
        if parameter.name == "feed":
            _add_option(parser, "utc_offset", SERVER_UTC_OFFSET)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag, kwargs = _OPTIONS[name]
    option = parser.add_argument(flag, dest=name, **kwargs)
    if default is inspect.Parameter.empty:
        option.required = True
    elif not isinstance(default, bool):
        option.default = default
        if option.type is duration_ms:
            option.default, option.metavar = format_duration(default), "DURATION"
        option.help += " (default: %(default)s)"


def _job_options(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    options = dict(vars(args))
    if "size" in options:
        options["window"] = SlidingWindow(args.size, args.slide)
    if "feed" in options:
        is_access = args.feed == AccessFeed.name
        options["feed"] = AccessFeed(args.utc_offset) if is_access else BehaviorFeed()
    return {
        parameter.name: options[parameter.name]
        for parameter in _keyword_only_parameters(func)
    }


def _read_input(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    is_text = job.schema == LINE_SCHEMA and args.format == "text"
    if job.streaming:
        if is_text:
            return stream_lines(spark, args.input, args.max_files)
        return stream_folder(spark, args.input, job.schema, args.max_files)
    if is_text:
        return read_lines(spark, args.input, job.needs_line_ids, args.delivery)
    if job.schema:
        return read_folder(spark, args.input, job.schema, args.delivery)
    return spark.read.parquet(args.input)


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    if args.follow:
        job.follow(args.follow)
    elif args.finish:
        job.finish()
    else:
        job.catch_up()


def _deliver(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        write_table(df, output_path(df, output_dir, "result"))
    else:
        df.show(truncate=80)
