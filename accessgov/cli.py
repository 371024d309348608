"""Audit which applications use which identity products, as a full pipeline, a single batch job or a streaming job."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from accessgov.errors import GovernanceError
from accessgov.plans.catalog import BATCH_JOBS, STREAM_JOBS
from accessgov.plans.run import run_audit
from accessgov.policy import STALE_AFTER_DAYS
from accessgov.session import build_session
from accessgov.sources.folder import FileNames
from accessgov.sources.workspace import save

# Job parameters annotated with these types are exposed as CLI options.
_OPTION_PARSERS = {date: date.fromisoformat, time: time.fromisoformat, int: int}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.annotation in _OPTION_PARSERS
    ]


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    output = run_audit(
        spark,
        args.input,
        args.output,
        args.run_time,
        names=FileNames(*(getattr(args, field.name) for field in fields(FileNames))),
        stale_after=args.stale_after,
        dashboard=not args.no_dashboard,
        on_published=lambda name: print(f"published {name}"),
    )
    output.read()["governance_kpis"].show(vertical=True)


def _run_job(spark: SparkSession, args: Namespace) -> None:
    job = BATCH_JOBS[args.name]
    job_kwargs = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, output_dir=args.output, **job_kwargs)
    else:
        result_df = job(spark, args.input, **job_kwargs)
        if args.output:
            result_df = save(result_df, f"{args.output}/{args.name}")
    result_df.show(truncate=40)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job = STREAM_JOBS[args.name](spark, args.input, args.state)
    if args.every:
        job.follow(args.feeds, args.every, args.files_per_batch)
    else:
        job.catch_up(args.feeds, args.files_per_batch)
        job.result().show(truncate=40)


def _add_subcommand(
    subparsers,
    name: str,
    description: str,
    action: Callable[[SparkSession, Namespace], None],
) -> ArgumentParser:
    command = subparsers.add_parser(
        name,
        help=description.partition("\n")[0],
        description=description.replace("``", ""),
    )
    command.add_argument("--input", required=True, help="the folder of sources")
    command.set_defaults(action=action, name=name)
    return command


def _build_parser() -> ArgumentParser:
    now = datetime.now().replace(microsecond=0)
    parser = ArgumentParser(prog="accessgov", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = _add_subcommand(
        subparsers, "run", "Publish all reports and log the run.", _run_pipeline
    )
    run.add_argument("--output", required=True, help="the folder of reports")
    run.add_argument(
        "--run-time", type=datetime.fromisoformat, default=now, help="default: now"
    )
    run.add_argument(
        "--stale-after",
        type=int,
        default=STALE_AFTER_DAYS,
        metavar="DAYS",
        help="default: %(default)s",
    )
    run.add_argument(
        "--no-dashboard", action="store_true", help="leave out the HTML pages"
    )
    for field in fields(FileNames):
        run.add_argument(
            f"--{field.name}",
            default=field.default,
            metavar="FILE",
            help="default: %(default)s",
        )

    jobs = subparsers.add_parser("job", help="Run one batch job.").add_subparsers(
        required=True, metavar="NAME"
    )
    for name, job in BATCH_JOBS.items():
        command = _add_subcommand(jobs, name, job.__doc__, _run_job)
        command.add_argument(
            "--output",
            help="the folder to write to; without it, the first rows are only shown",
        )
        for option in _get_job_options(job):
            # The jobs' default dates are specific to one export, so default as_of to today and require other dates.
            default = (
                {"as_of": now.date()}.get(option.name)
                if option.annotation is date
                else option.default
            )
            kwargs = (
                {"required": True}
                if default is None
                else {"default": default, "help": "default: %(default)s"}
            )
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_OPTION_PARSERS[option.annotation],
                **kwargs,
            )

    streams = subparsers.add_parser("stream", help="Follow the feeds.").add_subparsers(
        required=True, metavar="NAME"
    )
    for name, job in STREAM_JOBS.items():
        command = _add_subcommand(streams, name, job.__doc__, _run_stream)
        command.add_argument(
            "--feeds",
            required=True,
            help="holds a folder of arriving Parquet files per feed",
        )
        command.add_argument(
            "--state",
            required=True,
            help="the job's own folder, for its progress and its tables",
        )
        command.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running; default: catch up and stop",
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="default: all that have arrived",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return its exit code. Creates a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(spark or build_session(), args)
    except GovernanceError as error:
        print(f"accessgov: {error}", file=sys.stderr)
        return 1
    return 0
