"""The command line. It exits with 1 if a job fails, so that a scheduler can retry it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.config import JobFile
from keelsync.cursor import Cursor
from keelsync.defaults import CONTACT_GROUPS, GROUP_COUNT, POLL_INTERVAL
from keelsync.jobs.bulk import Backfill
from keelsync.jobs.campaign import CallLists
from keelsync.jobs.fleet import run_jobs
from keelsync.jobs.loads import load_export
from keelsync.jobs.maintenance import mirror_table, repair_table
from keelsync.jobs.setup import inspect_tables, ensure_destination
from keelsync.jobs.sync import SyncJob
from keelsync.layout import CLIENTS, EVENTS
from keelsync.operators.conform import project
from keelsync.operators.reconcile import diff_rows
from keelsync.operators.run_metrics import summarize_runs
from keelsync.operators.split import SplitRule, build_split_report
from keelsync.plans.catalog import discover_plans
from keelsync.session import build_session, materialize, scratch_folder
from keelsync.sources.exports import read_plain_files
from keelsync.sources.folders import Folder
from keelsync.sources.jdbc import DatabaseTable
from keelsync.sources.landing import Landing
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import AppendTable, KeyedTable, SnapshotTable
from keelsync.streaming.replication import follow_source

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keelsync").setLevel(logging.INFO)
    try:
        return options.command(build_session(), options) or 0
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1


def sync(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run jobs once: load the next batch, check the destination, save the cursor."""
    file = JobFile(spark, options.file)
    jobs = [file.job(name) for name in options.jobs or file.job_names]
    outcomes = run_jobs(
        jobs, options.until_caught_up, options.run_ts, options.try_number
    )
    for outcome in outcomes:
        print(
            f"{outcome.job.name}: {outcome.status}, {outcome.loaded_rows} rows committed"
        )
    return int(any(outcome.error for outcome in outcomes))


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a job's whole source by date, resuming where it stopped, and set its cursor."""
    job = Backfill(JobFile(spark, options.file).job(options.job))
    while not job.run(options.dates_per_write):
        log.info("%d dates are left", len(job.progress.pending))
    print(f"{options.job}: {len(job.progress.finished)} dates are stored")


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a job's destination current from the Parquet files that land in a folder."""
    job = JobFile(spark, options.file).job(options.job)
    landing = Landing(
        Folder(spark, options.landing), job.layout.schema, options.bytes_per_batch
    )
    follower = follow_source(
        job.name, landing.stream(), job.destination, job.layout, job.state
    )
    if options.drain:
        follower.drain()
    else:
        follower.poll(timedelta(minutes=options.poll_minutes)).awaitTermination()


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a job's destination for repeated keys, and then for null keys or watermarks."""
    job = JobFile(spark, options.file).job(options.job)
    print(f"{job.name}: {job.destination.check(job.layout).total_rows} rows passed")


def setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a job's destination, with its namespace, unless it exists."""
    created = ensure_destination(JobFile(spark, options.file).job(options.job))
    print(f"{options.job}: the destination {'was created' if created else 'exists'}")


def readback(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a job's source and destination in cursor order, with its saved cursor."""
    _write_or_show(
        inspect_tables(JobFile(spark, options.file).job(options.job)), options.output
    )


def reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the keys on which a job's source and destination disagree."""
    job = JobFile(spark, options.file).job(options.job)
    sides = job.source.read(), job.destination.read()
    _write_or_show(diff_rows(*sides, job.layout, job.saved_cursor()), options.output)


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cut a destination that fails its check down to one complete, newest row per key."""
    job, table = _load_keyed_job(spark, options)
    repair_table(
        table.read(), table, job.layout, AppendTable(Folder(spark, options.quarantine))
    )


def mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a destination fully in line with its source, marking the rows deleted there."""
    job, table = _load_keyed_job(spark, options)
    mirror_table(table, materialize(project(job.source.read(), job.layout)), job.layout)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a destination, and list the folders that its job no longer needs. Deletes nothing."""
    job, table = _load_keyed_job(spark, options)
    table.compact()
    for path in table.unused_folders() + job.staging.unused_folders():
        print(path)


def cursor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a job's cursor, or set it: to rewind the job, or to take over from another tool."""
    job = JobFile(spark, options.file).job(options.job)
    if options.set is not None:
        job.cursors.save(job.name, Cursor.from_json(options.set, job.layout))
    print(job.saved_cursor().to_json())


def runs(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a job's runs, newest first, with their status, loaded rows and duration."""
    job = JobFile(spark, options.file).job(options.job)
    attempts = job.run_log.history().filter(F.col("job_name") == job.name)
    _write_or_show(summarize_runs(attempts).orderBy(F.desc("run_ts")), options.output)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge JSON-lines exports of events into a keyed table, and quarantine the bad lines."""
    load_export(
        read_plain_files(spark, options.exports),
        KeyedTable(Folder(spark, options.table), EVENTS.key),
        EVENTS,
        StagingArea(scratch_folder(spark, "ingest")),
        SnapshotTable(Folder(spark, options.quarantine)),
    )


def split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank clients by score, deal them into groups and flag the contact groups."""
    rule = SplitRule(options.groups, options.contact)
    if options.database:
        file, name = options.database
        table = DatabaseTable(
            JobFile(spark, file).database(name), options.clients, CLIENTS
        )
        clients = materialize(table.read())
    else:
        clients = project(spark.read.parquet(options.clients), CLIENTS)
    if options.call_lists:
        CallLists(Folder(spark, options.call_lists)).export(clients, rule)
    _write_or_show(build_split_report(clients, rule), options.output)


def plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job or report over a folder of the standard tables."""
    _write_or_show(
        discover_plans()[options.name](spark, options.data_dir), options.output
    )


def _load_keyed_job(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[SyncJob, KeyedTable]:
    job = JobFile(spark, options.file).job(options.job)
    if not isinstance(job.destination, KeyedTable) or not job.destination.exists():
        raise ValueError(
            f"job {job.name!r} has no keyed Parquet table as its destination"
        )
    return job, job.destination


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keelsync", description="Table sync on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, for_job: bool = False, gives_rows: bool = False):
        sub = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command)
        if for_job:
            sub.add_argument("file", help="the TOML file that defines the job")
            sub.add_argument("job", help="the job's name")
        if gives_rows:
            sub.add_argument(
                "--output", help="a new Parquet folder; without it, 20 rows are shown"
            )
        return sub

    sub = add(sync)
    sub.add_argument("file", help="the TOML file that defines the jobs")
    sub.add_argument("jobs", nargs="*", help="the jobs to run; by default all")
    sub.add_argument(
        "--until-caught-up", action="store_true", help="repeat until nothing is new"
    )
    sub.add_argument(
        "--run-ts", type=datetime.fromisoformat, help="the slot, for the run log"
    )
    sub.add_argument(
        "--try-number", type=int, default=1, help="the try, for the run log"
    )

    sub = add(backfill, for_job=True)
    sub.add_argument(
        "--dates-per-write", type=_positive, default=30, help="dates per commit"
    )

    sub = add(stream, for_job=True)
    sub.add_argument("landing", help="the folder in which files land, in cursor order")
    sub.add_argument(
        "--drain", action="store_true", help="take what has landed, then stop"
    )
    sub.add_argument(
        "--bytes-per-batch", type=_positive, help="by default, all that has landed"
    )
    sub.add_argument(
        "--poll-minutes", type=float, default=POLL_INTERVAL / timedelta(minutes=1)
    )

    add(setup, for_job=True)
    add(check, for_job=True)
    add(readback, for_job=True, gives_rows=True)
    sub = add(repair, for_job=True)
    sub.add_argument(
        "quarantine", help="the folder of the table for the rows taken out"
    )
    add(mirror, for_job=True)
    add(compact, for_job=True)
    add(reconcile, for_job=True, gives_rows=True)
    add(runs, for_job=True, gives_rows=True)
    sub = add(cursor, for_job=True)
    sub.add_argument(
        "--set", metavar="JSON", help="an object with last_watermark and last_key"
    )

    sub = add(ingest)
    sub.add_argument("exports", help="a file, folder or pattern of JSON-lines files")
    sub.add_argument("table", help="the folder of the keyed table")
    sub.add_argument("quarantine", help="the folder of the table for bad lines")

    sub = add(split, gives_rows=True)
    sub.add_argument(
        "clients", help="a Parquet path, or with --database the name of a table"
    )
    sub.add_argument(
        "--database", nargs=2, metavar=("FILE", "NAME"), help="one from a job file"
    )
    sub.add_argument("--groups", type=int, default=GROUP_COUNT)
    sub.add_argument(
        "--contact", type=int, nargs="*", default=CONTACT_GROUPS, metavar="GROUP"
    )
    sub.add_argument(
        "--call-lists", metavar="FOLDER", help="also export CSV lists per time zone"
    )

    plans = discover_plans()
    sub = add(plan, gives_rows=True)
    sub.add_argument(
        "name", choices=sorted(plans), metavar="name", help="one of the plans below"
    )
    sub.add_argument("data_dir", help="the folder that holds <table>.parquet")
    sub.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(plans[name]).splitlines()[0]}"
        for name in sorted(plans)
    )
    return parser
