"""Command-line entry point: ``python -m spinney JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

from collections.abc import Sequence

from spinney.command_line import run_command
from spinney.jobs import get_registered_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        "spinney",
        "Binary classification of large tables on Spark.",
        get_registered_jobs(),
        argv,
    )


if __name__ == "__main__":
    main()
