"""Run one of the corpus jobs over a folder of Parquet tables."""

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from accessgov.errors import GovernanceError
from accessgov.llm.jobs import JOBS
from accessgov.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return its exit code. Creates a Spark session if none is given."""
    parser = ArgumentParser(prog="accessgov.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        command.add_argument("--input", required=True, help="the folder of tables")
        command.add_argument(
            "--output",
            required=True,
            help="the folder to write to; nothing in it is ever replaced",
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)

    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(args.job).parameters
        else {}
    )
    spark = spark or build_session()
    output_path = f"{args.output}/{args.job.__name__}"
    try:
        args.job(spark, args.input, **job_kwargs).write.parquet(output_path)
    except GovernanceError as error:
        print(f"accessgov.llm: {error}", file=sys.stderr)
        return 1
    spark.read.parquet(output_path).show(truncate=40)
    return 0


if __name__ == "__main__":
    sys.exit(main())
