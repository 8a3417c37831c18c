"""CLI with one subcommand per job and one option per str, int or bool job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from spinney.session import build_session
from spinney.sources.output import OutputWriter

_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "bool": {"action": "store_true"},
}


def run_command(
    program: str,
    description: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Run the job selected by ``argv`` and write its output to ``result`` in the output directory."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in jobs.items():
        job_doc = inspect.getdoc(function).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument(
            "--input", required=True, dest="data_dir", help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            dest="output_dir",
            help="folder for all that is written",
        )
        for parameter in inspect.signature(function).parameters.values():
            _add_option(subparser, parameter)
    options = vars(parser.parse_args(argv))

    name = options["job"]
    spark = build_session(f"{program} {name}")
    job_kwargs = {
        key: value
        for key, value in options.items()
        if key in inspect.signature(jobs[name]).parameters
    }
    OutputWriter(spark, options["output_dir"], name).table(
        "result", jobs[name](spark, **job_kwargs)
    ).show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_kwargs = _OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
    if type_kwargs is None or parameter.name in ("data_dir", "output_dir"):
        return
    default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    option_kwargs = (
        {"required": True} if parameter.default is parameter.empty else default_kwargs
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_kwargs, **option_kwargs
    )
