"""Command-line entry point for corpus jobs: ``python -m spinney.llm JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

from collections.abc import Sequence

from spinney.command_line import run_command
from spinney.llm import queries

JOBS = (
    queries.page_main_text,
    queries.warc_round_trip,
    queries.repetition_report,
    queries.near_duplicate_groups,
    queries.repeated_passage_report,
    queries.contamination_report,
    queries.personal_data_report,
    queries.language_model_scores,
    queries.token_length_histogram,
    queries.piece_encodings,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        "spinney.llm",
        "Preparing text corpora on Spark.",
        {job.__name__: job for job in JOBS},
        argv,
    )


if __name__ == "__main__":
    main()
