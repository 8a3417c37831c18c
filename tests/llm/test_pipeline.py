import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spinney.llm.segmentation import decode_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sorted_tuples, text

BENCHMARK_ITEM = text(30, "item")


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows):
        docs_df = documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars", "string(null) AS lang"
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        stage_outputs = [
            pq.read_table(tmp_path / "out" / name)
            for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
        ]
        assert all(output.column_names == docs_df.columns for output in stage_outputs)
        return result_df, [output.to_pylist() for output in stage_outputs]

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run_on):
    clean = [
        (1, text(100, 1)),
        (2, text(100_000, 2)),
        (None, text(100, 3)),
        (5, text(50, 5)),
    ]
    too_short = (4, text(49, 5))
    repetitive = (6, f"{text(40, 6)} {text(40, 6)}")
    near_duplicate = (7, f"{text(100, 1)} more")
    contaminated = (8, f"{text(100, 8)} {BENCHMARK_ITEM}")
    # The email address is synthetic test data.
    with_pii = (9, f"{text(100, 9)} ann@example.com")
    rows = [
        *clean,
        clean[0],
        too_short,
        repetitive,
        near_duplicate,
        contaminated,
        with_pii,
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]

    result_df, stage_outputs = run_on(rows)
    ids_per_stage = [
        sorted(row["doc_id"] or 0 for row in output) for output in stage_outputs
    ]
    assert ids_per_stage == [
        [0, 1, 1, 2, 5, 7, 8, 9],
        [0, 1, 2, 5, 8, 9],
        [0, 1, 2, 5, 9],
        [0, 1, 2, 5, 9],
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[-1])
    expected = [*clean, (9, f"{text(100, 9)} [EMAIL]")]
    assert sorted_tuples(
        decode_pieces(result_df).select("doc_id", "text").collect()
    ) == sorted_tuples(expected)


def test_handles_empty_input(run_on):
    result_df, stage_outputs = run_on([])
    assert result_df.collect() == [] and not any(stage_outputs)


def test_only_quality_filter_drops_null_and_empty_texts(spark, tiny_dir):
    docs_df = documents(spark, [(1, None), (2, ""), (None, None)])
    assert [
        len(stage(spark, docs_df, tiny_dir).collect())
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ] == [0, 3, 3, 3, 3]
