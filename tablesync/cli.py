"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options, UnknownDatasetError
from tablesync.jobs import JOBS
from tablesync.plans.run_control import RunInProgressError, release_datasets
from tablesync.session import build_session
from tablesync.storage.scratch import temporary_steps

EXIT_DATASET_FAILED = 1
EXIT_REJECTED = 2

ABANDON_COMMAND = "abandon_run"

# Per-job predicates for result rows that must be reported to the scheduler as a failure.
FAILURE_CONDITIONS = {
    "prepublish_checks": "error IS NOT NULL",
    "publication_run": "startswith(state, 'failed')",
    "catalog_publication_run": "startswith(state, 'failed')",
    "single_dataset_run": "state = 'failed'",
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_dataset(text: str) -> tuple[str, str]:
    owner, _, table = text.rpartition(".")
    if not owner:
        raise argparse.ArgumentTypeError("expected OWNER.TABLE")
    return owner, table


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    add = parent_parser.add_argument
    add("data_dir", help="folder of the input tables")
    add(
        "--output",
        dest="output_dir",
        help="folder of the published store, the tracker and all other written tables",
    )
    add(
        "--configs",
        dest="config_dir",
        help="folder of config files, read in place of the table config_files",
    )
    add(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="time of the run in ISO form (default: the present)",
    )
    add(
        "--run-id",
        help="name of the run; repeat it to resume the run (default: made from the time)",
    )
    add(
        "--gdb-version",
        default=DEFAULT_OPTIONS.gdb_version,
        help="version of the geodatabase (default: %(default)s)",
    )
    add(
        "--dataset",
        type=_parse_dataset,
        metavar="OWNER.TABLE",
        help="work on this dataset only",
    )
    add(
        "--use-index-fields",
        action="store_true",
        help="sort every full copy by its dataset's index fields",
    )
    add(
        "--stamp-catalog",
        action="store_true",
        help="let a run also stamp the catalogue records of changed datasets",
    )
    add("--dry-run", action="store_true", help="put no stamps in the outboxes")
    add(
        "--retries",
        type=int,
        default=DEFAULT_OPTIONS.retries,
        help="further tries of a failed step (default: %(default)s)",
    )
    add(
        "--result",
        metavar="FOLDER",
        help="write the whole result there as Parquet instead of showing its start",
    )
    add(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting; overrides the library's",
    )
    add("--master", help="Spark master, unless spark-submit names one")

    parser = argparse.ArgumentParser(
        prog="tablesync", description="Check, publish and reconcile a fleet of tables."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[parent_parser],
            help=description.splitlines()[0],
            description=description,
        )
    subparsers.add_parser(
        ABANDON_COMMAND,
        parents=[parent_parser],
        help="Give up a stopped run, so that others may take its datasets.",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. If any dataset failed, return exit code 1 after all output has been saved."""
    args = _build_parser().parse_args(argv)
    options = Options(
        **{field.name: getattr(args, field.name) for field in fields(Options)}
    )
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    if args.command == ABANDON_COMMAND:
        release_datasets(Fleet(spark, args.data_dir, options))
        return 0
    with temporary_steps(spark):
        return _run_job(spark, args, options)


def _run_job(spark: SparkSession, args: argparse.Namespace, options: Options) -> int:
    try:
        result_df = JOBS[args.command](spark, args.data_dir, options)
    except (RunInProgressError, UnknownDatasetError) as exc:
        print(exc, file=sys.stderr)
        return EXIT_REJECTED
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
    failure_condition = FAILURE_CONDITIONS.get(args.command)
    return (
        EXIT_DATASET_FAILED
        if failure_condition and not result_df.filter(failure_condition).isEmpty()
        else 0
    )
