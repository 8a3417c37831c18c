"""Test that streaming output is independent of arrival order and recovers from a crash between write and commit."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from spinney.streaming import backfills, sinks, sql
from tests.helpers import assert_same_rows, collect_records, copy_tables, run_sql


def split_table_into_files(data_dir, table_name, target_dir):
    """Copy the tables, randomly splitting one into four files. Write three and return a callback to write the last."""
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    table_dir = target_dir / f"{table_name}.parquet"
    shuffled_indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    table_dir.mkdir()
    for part in range(3):
        pq.write_table(
            table.take(shuffled_indices[part::4]), table_dir / f"part-{part}.parquet"
        )

    def write_late_file():
        pq.write_table(table.take(shuffled_indices[3::4]), table_dir / "late.parquet")
        os.utime(table_dir / "late.parquet", (10**9, 10**9))

    return write_late_file


def crash_before_second_batch_commit(job, *args):
    """Fail the job after its second micro-batch is written but before the commit, so a restart replays that batch."""
    original_drain = sinks.drain

    def failing_drain(stream, output, store, *mode, **options):
        def write_then_fail(batch_df, batch_id):
            store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

        original_drain(stream, output, write_then_fail, *mode, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(sinks, "drain", failing_drain)
        job(*args)


@pytest.mark.parametrize(
    "job, table",
    [
        (backfills.stream_play_csv_ingest, "play_csv"),
        (backfills.stream_track_upsert, "track_responses"),
        (backfills.stream_play_frequencies, "plays"),
        (backfills.stream_play_label_balance, "plays"),
        (backfills.stream_loan_confusion_matrix, "loans"),
        (backfills.stream_play_features, "plays_to_score"),
    ],
)
def test_stream_matches_reference_sql_after_crash_and_late_file(
    spark, odd_dir, tmp_path, job, table
):
    write_late_file = split_table_into_files(odd_dir, table, tmp_path / "in")
    args = (spark, tmp_path / "in", tmp_path)
    crash_before_second_batch_commit(job, *args)
    job(*args)
    write_late_file()
    expected = run_sql(odd_dir, getattr(sql, f"{job.__name__.upper()}_SQL"))
    assert_same_rows(collect_records(job(*args)), expected.to_pylist())
    assert not (tmp_path / "landing").exists()
    if table == "play_csv":
        quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
            "record_id"
        )
        assert quarantine_df.count() == quarantine_df.distinct().count() > 0


def test_single_file_source_is_split_into_batches_and_must_be_append_only(
    spark, tiny_dir, tmp_path
):
    def count_streamed_plays(start, stop):
        data_dir = copy_tables(
            tiny_dir, tmp_path / "in", plays=lambda rows: rows[start:stop]
        )
        return sum(
            row.n_plays
            for row in backfills.stream_play_label_balance(
                spark, data_dir, tmp_path
            ).collect()
        )

    assert (
        count_streamed_plays(0, 700) == 700
        and len(list((tmp_path / "days").iterdir())) == 3
    )
    assert count_streamed_plays(0, 1_400) == count_streamed_plays(0, 1_400) == 1_400
    with pytest.raises(ValueError, match="changed or gone"):
        count_streamed_plays(1, 1_400)
