"""Test lookups against a fake service that logs each call to a file, since calls run on executors."""

import json
import uuid

import pandas as pd

from spinney.plans.tracks import lookups
from tests.helpers import assert_same_rows, collect_records


def test_track_upsert_is_idempotent_and_independent_of_batch_count(
    spark, odd_dir, tiny_dir, tmp_path
):
    expected = collect_records(lookups.track_dimension_upsert(spark, odd_dir))
    lookups.track_dimension_upsert(spark, tiny_dir, tmp_path)
    for n_batches in (4, 4, 1):
        assert_same_rows(
            collect_records(
                lookups.track_dimension_upsert(spark, odd_dir, tmp_path, n_batches)
            ),
            expected,
        )
