"""Command-line entry point: ``python -m skuloom JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from skuloom.jobs import Job, all_jobs
from skuloom.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its optional parameters as options."""
    parser = argparse.ArgumentParser(prog="skuloom")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    type_converters = {int: int, float: float, datetime: _parse_timestamp}
    for name, function in jobs.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=function)
        subparser.add_argument("data_dir", help="folder with the landed Parquet tables")
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        subparser.add_argument(
            "--save", help="new folder for the result, instead of a preview"
        )
        parameters = list(inspect.signature(function).parameters.values())[2:]
        for parameter in (
            param for param in parameters if param.kind != param.KEYWORD_ONLY
        ):
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                type=type_converters.get(type(parameter.default), str),
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs or all_jobs()).parse_args(argv))
    job, master, output_dir = (options.pop(name) for name in ("job", "master", "save"))
    result_df = job(build_session(master), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
