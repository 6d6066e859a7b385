"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from typing import get_args, get_origin

from trialweave.jobs import Job, all_jobs
from trialweave.schema import MissingColumnError
from trialweave.session import build_session

_FLAGS = {"data_dir": "--input", "output_dir": "--output"}
_HELP = {
    "data_dir": "the folder of input tables",
    "output_dir": "where to write; default: a new folder below spark.checkpoint.dir",
    "landing_dir": "a folder of raw files; default: those archived in the input folder",
    "feed_dir": "a folder of feed downloads; default: those archived in the input folder",
    "sheet_dir": "a folder of sheet exports; default: those archived in the input folder",
    "ignore_dir": "a folder of ignore lists; default: those archived in the input folder",
    "catalog_dir": "the output folder of a refresh; default: publish a catalog from the input folder first",
    "copy_dir": "where the catalog's reading copies are kept; default: beside its runs",
    "files_per_batch": "limit micro-batches by their number of files instead of by size",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the catalog job named in ``argv`` and return the exit status."""
    return run_command(
        "trialweave",
        "Reconcile a trial feed with a compound catalog.",
        all_jobs(),
        argv,
    )


def run_command(
    program: str,
    summary: str,
    jobs: Mapping[str, Job],
    argv: Sequence[str] | None = None,
) -> int:
    """Run the job that ``argv`` selects from ``jobs``, show or save its result, and return the exit status."""
    options = vars(_build_parser(program, summary, jobs).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("trialweave").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **options)
    except MissingColumnError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)
    return 0


def _build_parser(
    program: str, summary: str, jobs: Mapping[str, Job]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "`")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save",
            help="write the returned table to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = _FLAGS.get(parameter.name, "--" + parameter.name.replace("_", "-"))
        parser.add_argument(
            flag,
            dest=parameter.name,
            default=argparse.SUPPRESS,
            **_get_argument_kwargs(parameter),
        )


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    required = parameter.default is parameter.empty
    return {
        "type": (get_args(parameter.annotation) or [parameter.annotation])[0],
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
        "required": required,
        "help": _HELP.get(parameter.name, f"default: {parameter.default}"),
    }
