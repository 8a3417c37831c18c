import os

import pandas as pd

from spinney.llm.__main__ import main
from tests.helpers import read_pandas_table


def test_cli_passes_job_options_and_writes_result(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("spinney.command_line.build_session", lambda name: spark)
    ranks_path = os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )
    monkeypatch.delenv("TOKENIZER_DIR")
    main(
        [
            "token_length_histogram",
            "--input",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--ranks-path",
            ranks_path,
        ]
    )
    assert pd.read_parquet(tmp_path / "result").n_docs.sum() == len(
        read_pandas_table(tiny_dir, "documents")
    )
