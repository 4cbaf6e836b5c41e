"""The ``footfall`` CLI: one subcommand per job, and ``query`` for the named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any, get_args

from pyspark.sql import SparkSession

from footfall.functions.time import SlidingWindow
from footfall.jobs import backfill, exports, summaries
from footfall.plans.catalog import QUERIES
from footfall.session import get_session
from footfall.sources.logs import LOG_FORMATS
from footfall.streaming import bitmaps, hot_items, ingest, traffic, users
from footfall.streaming.job import StreamJob, StopCondition

STREAM_JOBS = {
    "hot-items": hot_items.report,
    "hot-items-table": hot_items.counts_and_ranking,
    "hot-items-sql": hot_items.sql_ranking,
    "hot-items-topic": hot_items.topic_ranking,
    "hot-items-arrivals": hot_items.arrival_ranking,
    "hot-items-live": hot_items.live_board,
    "page-views": traffic.page_views,
    "unique-visitors": traffic.unique_visitors,
    "bitmap-visitors": bitmaps.running_visitors,
    "latest-visitors": bitmaps.latest_visitors,
    "new-visitors": traffic.new_visitors,
    "running-traffic": traffic.running_traffic,
    "dashboard": traffic.dashboard,
    "burst-alerts": users.burst_alerts,
    "sessions": users.sessions,
    "abandoned-carts": users.abandoned_carts,
    "ingest": ingest.load_log,
    "ingest-strict": ingest.load_clean_files,
    "ingest-fail-fast": ingest.load_or_fail,
    "quarantine": ingest.quarantine,
    "publish": ingest.publish_log,
    "consume": ingest.consume_topic,
    "dedupe": ingest.dedupe_events,
}

BATCH_JOBS = {
    "merge-uploads": backfill.merge_uploads,
    "restate-traffic": backfill.restate_traffic,
    "revise-ranking": backfill.revise_ranking,
    "export-lines": exports.export_lines,
    "export-traffic": exports.export_traffic,
    "export-item-counts": exports.export_item_counts,
    "export-rankings": exports.export_rankings,
    "roll-up-bitmaps": summaries.roll_up_bitmaps,
    "roll-up-sketches": summaries.roll_up_sketches,
}

# Help text for the CLI options, which take their names and defaults from each job's signature.
HELP = {
    "input": "file, folder or glob to read; for topic jobs also kafka://host:port",
    "output": "folder for the results",
    "events": "Parquet table of typed events",
    "uploads": "Parquet table of events that were uploaded late",
    "log_format": "how raw logs are stored",
    "until": "end: close all windows for good; caught-up: leave them open; stopped: keep running",
    "delay": "seconds of event time to wait for out-of-order events",
    "horizon": "seconds of event time that jobs without closing windows remember; 0 is forever",
    "batch_limit": "most files, or Kafka messages, to read at a time; 0 takes all",
    "slice_bytes": "about how much of a backlog, in whole days, reaches the windows at a time",
    "strict": "fail at a malformed line or message instead of setting it aside",
    "trigger_seconds": "time between micro-batches with --until stopped",
    "console": "also print the results, if the job has a text form for them",
    "size": "window length in seconds",
    "slide": "seconds from one window to the next",
    "n": "places in each ranking",
    "view": "name of the SQL view",
    "shards": "parts in which a window's items are ranked; 0 chooses by the input",
    "buckets": "parts in which the users' first visits are stored",
    "size_log2": "the bitmap has 2^SIZE_LOG2 bits",
    "initial": "Parquet table of window_end and cnt to start from",
    "topic": "name of the topic",
    "servers": "Kafka brokers; without them a table in the output stands in for the topic",
    "burst_views": "views in one minute that raise an alert",
    "gap": "seconds of silence that end a visit",
    "patience": "seconds within which a purchase settles a cart",
    "check_every": "seconds of event time between checks for abandoned carts",
}
CHOICES = {"log_format": LOG_FORMATS, "until": get_args(StopCondition)}
TABLE_PARAMETERS = ("events", "uploads")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<29}{query.summary}")
        return

    spark = get_session()
    if "slide" in options:
        options["window"] = SlidingWindow(options.pop("size"), options.pop("slide"))
    if command in STREAM_JOBS:
        job_config = {
            f.name: options.pop(f.name) for f in fields(StreamJob) if f.name in options
        }
        STREAM_JOBS[command](StreamJob(spark, **job_config), **options)
    elif command in BATCH_JOBS:
        for name in options.keys() & TABLE_PARAMETERS:
            options[name] = spark.read.parquet(options[name])
        result = BATCH_JOBS[command](**options)
        if result is not None:
            result.show(truncate=False)
    else:
        _run_named_query(spark, **options)


def _run_named_query(
    spark: SparkSession, name: str, tables: str, output: str | None, cutoff: int | None
) -> None:
    run_query = QUERIES[name].run
    if cutoff is None:
        result = run_query(spark, tables)
    elif "cutoff" in inspect.signature(run_query).parameters:
        result = run_query(spark, tables, cutoff=cutoff)
    else:
        raise SystemExit(f"{name} has no cut-off")
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Click-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    query = subparsers.add_parser(
        "query", help="Run a named query over a folder of tables."
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    query.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )
    query.add_argument(
        "--cutoff", type=int, help="epoch second before which a model learns"
    )

    for name, job in (STREAM_JOBS | BATCH_JOBS).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        if name in STREAM_JOBS:
            _add_parameters(subparser, StreamJob)
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name == "window":
            _add_option(parser, "size", parameter.default.size)
            _add_option(parser, "slide", parameter.default.slide)
        elif name not in ("spark", "job"):
            _add_option(parser, name, parameter.default)


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, help=HELP[name])
    elif default is False:
        parser.add_argument(flag, action="store_true", help=HELP[name])
    else:
        help_text = (
            HELP[name] if default == "" else f"{HELP[name]} (default: {default})"
        )
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            choices=CHOICES.get(name),
            help=help_text,
        )
