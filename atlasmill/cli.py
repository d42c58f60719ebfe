"""The command line: ``python -m atlasmill --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from atlasmill.model import COUNTRIES
from atlasmill.operators.integrity import validate_star
from atlasmill.plans import dashboard, maintenance, refresh
from atlasmill.plans.audit import diff_star_tables
from atlasmill.plans.responses import get_fetched_pages
from atlasmill.queries import all_queries
from atlasmill.session import get_session
from atlasmill.sources.jdbc import Database
from atlasmill.sources.scratch import scratch_scope
from atlasmill.sources.store import NotPublishedError, Store
from atlasmill.sources.tables import read_with_schema
from atlasmill.spec import StarSpec
from atlasmill.streaming import deletes, feed, monitor, responses
from atlasmill.streaming.dashboard import ANSWERS, open_session, start_answers
from atlasmill.streaming.intake import read_stream

_MERGE_FUNCTIONS = {
    "entities": maintenance.upsert_entities,
    "dimensions": maintenance.merge_dimensions,
    "links": maintenance.sync_links,
}

# The input table of each streaming job, and the functions that start it and read its result.
_STREAMING_JOBS = {
    "refresh": ("country_feed", feed.start_refresh, feed.current_snapshot),
    "upsert": ("country_feed", feed.start_upsert, feed.last_known_states),
    "quarantine": ("country_feed", feed.start_quarantine, feed.snapshot_quality),
    "responses": ("fetch_responses", responses.start_intake, responses.page_records),
    "deletes": ("delete_requests", deletes.start_deletes, deletes.delete_audit),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a refresh did not publish or a check failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or get_session(options.master)
    try:
        return options.command(spark, options) or 0
    except NotPublishedError as missing:
        print(missing, file=sys.stderr)
        return 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Replace the target's tables with one snapshot, if it passes every check."""
    store = Store(spark, options.target)
    store.register_view(options.spec, options.view_database)

    def attempt(try_no: int) -> refresh.RefreshResult:
        if options.format == "json":
            return refresh.refresh_from_files(options.source, store, options.spec)
        if options.format == "feed":
            records = read_with_schema(spark, options.source, "country_feed")
            return refresh.refresh_latest(records, store, options.spec)
        with scratch_scope(spark):
            pages = get_fetched_pages(
                read_with_schema(spark, options.source, "fetch_responses")
            )
            return refresh.full_refresh(pages, store, options.spec)

    for try_no, result in refresh.refresh_with_retry(
        attempt, options.retries, options.retry_wait
    ):
        print(f"try {try_no}: {result.outcome}")
    return 0 if result.published else 1


def _rejects(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the records that the last refresh refused, and show the first of each status."""
    rejects = refresh.get_rejects_store(Store(spark, options.target)).table("rejects")
    first = min_by("record", "ord").alias("first_record")
    report = rejects.groupBy("status").agg(F.count("*").alias("record_count"), first)
    report.orderBy("status").show(truncate=100)


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Count the violations of every constraint in the target."""
    tables = refresh.read_live_star(Store(spark, options.target), options.spec)
    report = validate_star(tables, options.spec).collect()
    for row in sorted(report):
        print(f"{row.table_name}.{row.rule_name}: {row.violations}")
    return 0 if report[0].all_passed else 1


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the target's offending rows to its quarantine table."""
    store = Store(spark, options.target)
    maintenance.repair_star(
        refresh.read_live_star(store, options.spec), store, options.spec
    )


def _delete(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the parent rows that a table of requests names, with their links."""
    store = Store(spark, options.target)
    maintenance.apply_delete_requests(
        spark.read.parquet(options.source), store, options.spec
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a feed into one part of the target, in place of reloading all of it."""
    records = read_with_schema(spark, options.source, "country_feed")
    _MERGE_FUNCTIONS[options.part](records, Store(spark, options.target), options.spec)


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the target's versions, newest first, with the notes of the runs that made them."""
    store = Store(spark, options.target)
    for number in range(store.live().number, 0, -1):
        print(f"{number}: {json.dumps(store.version(number).notes)}")


def _diff(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the keys that were inserted, deleted or updated since an earlier version."""
    store = Store(spark, options.target)
    old = refresh.read_live_star(store, options.spec, store.version(options.version))
    changes = diff_star_tables(
        old, refresh.read_live_star(store, options.spec), options.spec
    )
    for table, action, count in sorted(
        changes.groupBy("table_name", "action").count().collect()
    ):
        print(f"{table}: {count} {action}")


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make the tables of an earlier version live again."""
    Store(spark, options.target).restore(options.version)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the target's folders that its newest versions do not need. Nothing is removed."""
    store = Store(spark, options.target)
    for each in (store, refresh.get_rejects_store(store)):
        for folder in each.unused_folders(options.keep):
            print(folder)


def _regions(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the choices that browse has for --region, as JSON text; null is --no-region."""
    choices = dashboard.Dashboard.open(Store(spark, options.target)).region_options()
    for row in choices.orderBy("option_no").toLocalIterator():
        print(json.dumps(row.value, ensure_ascii=False))


def _browse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one page of the country summary, and the flag panel of a selected row."""
    request = dashboard.Request(
        region_filter=None if options.no_region else options.region,
        sort_column=options.sort,
        sort_desc=options.descending,
        page_index=options.page,
        selected_rows=() if options.select is None else (options.select,),
        collation=options.collation,
    )
    opened = dashboard.Dashboard.open(Store(spark, options.target))
    opened.browse(request).orderBy("row_index").show(truncate=40)
    if request.selected_rows:
        opened.select_flag(request).show(truncate=False)


def _answer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume answering the dashboard requests that arrive in a folder."""
    answers = Store(spark, options.answers)
    session = open_session(Store(spark, options.target), answers)
    arrivals = read_stream(
        spark, options.source, "browse_requests", options.files_per_batch
    )
    start_answers(arrivals, session, answers, options.interval).awaitTermination()
    ANSWERS.read(answers).show(truncate=40)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the target's tables to a database, with keys, checks, indexes and the summary view."""
    tables = refresh.read_live_star(Store(spark, options.target), options.spec)
    database = Database(spark, options.url, options.properties, options.connections)
    database.load_star(tables, options.spec, constraints=True, widen=options.widen)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    table, start, read_result = _STREAMING_JOBS[options.job]
    store = Store(spark, options.target)
    arrivals = read_stream(spark, options.source, table, options.files_per_batch)
    sizing = {} if options.buckets is None else {"buckets": options.buckets}
    if sizing and "buckets" not in inspect.signature(start).parameters:
        sys.exit(f"the {options.job} job has no buckets")
    start(arrivals, store, interval=options.interval, **sizing).awaitTermination()
    read_result(store).show(truncate=40)


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume counting, by the hour, the feed records that arrive in a folder."""
    store = Store(spark, options.target)
    arrivals = read_stream(
        spark, options.source, "country_feed", options.files_per_batch
    )
    schedule = read_with_schema(spark, options.schedule, "snapshot_schedule")
    monitor.start_monitor(
        arrivals, schedule, store, options.interval
    ).awaitTermination()
    monitor.read_hourly_landing_metrics(store).orderBy(
        "hour_start", ascending=False
    ).show()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a folder of input tables."""
    result: DataFrame = all_queries()[options.name](spark, options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="atlasmill")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True)
    shared = {
        "version": {"type": int, "help": "a number that the history command lists"},
        "--source": {"required": True, "help": "path of the input"},
        "--target": {"required": True, "help": "folder of the published tables"},
        "--interval": {"help": "such as '1 minute'; by default stop when caught up"},
        "--files-per-batch": {"type": int},
        "--spec": {
            "type": _spec_file,
            "default": COUNTRIES,
            "help": "JSON file declaring a star",
        },
    }

    def add(command: Callable, *names: str, **settings) -> argparse.ArgumentParser:
        about = command.__doc__
        added = commands.add_parser(
            command.__name__[1:], help=about, description=about, **settings
        )
        added.set_defaults(command=command)
        for name in names:
            added.add_argument(name, **shared[name])
        return added

    command = add(_refresh, "--source", "--target", "--spec")
    command.add_argument(
        "--format",
        choices=("responses", "feed", "json"),
        default="responses",
        help="a table of fetched responses, a feed of snapshots, or files of one JSON array each",
    )
    command.add_argument(
        "--view-database", help="catalog database for a permanent summary view"
    )
    command.add_argument("--retries", type=int, default=refresh.MAX_RETRIES)
    command.add_argument("--retry-wait", type=float, default=refresh.RETRY_WAIT_SECONDS)

    add(_rejects, "--target")
    add(_validate, "--target", "--spec")
    add(_repair, "--target", "--spec")
    add(_delete, "--source", "--target", "--spec")
    add(_merge, "--source", "--target", "--spec").add_argument(
        "part", choices=_MERGE_FUNCTIONS
    )
    add(_history, "--target")
    add(_diff, "version", "--target", "--spec")
    add(_restore, "version", "--target")
    add(_unused, "--target").add_argument(
        "--keep", type=int, default=2, help="versions to keep"
    )

    add(_regions, "--target")
    command = add(_browse, "--target")
    command.add_argument("--region", default="all")
    command.add_argument(
        "--no-region", action="store_true", help="countries without a region"
    )
    command.add_argument("--sort", choices=dashboard.COLUMN_BY_LABEL)
    command.add_argument("--descending", action="store_true")
    command.add_argument("--page", type=int, default=0, help="counted from 0")
    command.add_argument(
        "--select", type=int, help="row_index of the row whose flag to show"
    )
    command.add_argument(
        "--collation", help="a locale such as de; by default code-point order"
    )

    command = add(_export, "--target", "--spec")
    command.add_argument("--url", required=True, help="JDBC address of the database")
    command.add_argument(
        "--properties", type=_json_file, help="JSON file of JDBC properties"
    )
    command.add_argument("--connections", type=int, default=8)
    command.add_argument(
        "--widen", action="store_true", help="widen columns that are too narrow"
    )

    streaming = ("--source", "--target", "--interval", "--files-per-batch")
    command = add(_stream, *streaming)
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument(
        "--buckets", type=int, help="key partitions; the same in every run"
    )
    add(_answer, *streaming).add_argument(
        "--answers", required=True, help="folder for the answers"
    )
    add(_monitor, *streaming).add_argument(
        "--schedule", required=True, help="table of the runs"
    )

    queries = all_queries()
    listing = (
        f"  {name}: {inspect.getdoc(q).splitlines()[0]}" for name, q in queries.items()
    )
    raw = argparse.RawDescriptionHelpFormatter
    command = add(
        _query,
        "--source",
        epilog="\n".join(["queries:", *listing]),
        formatter_class=raw,
    )
    command.add_argument("name", choices=queries, metavar="name")
    command.add_argument(
        "--output", help="new folder for the result; by default show a few rows"
    )
    return parser


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _spec_file(path: str) -> StarSpec:
    try:
        return StarSpec.from_dict(_json_file(path))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error!r}") from error
