from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest

from spinney.plans.plays.reports import play_zoned_timestamps
from tests.helpers import copy_tables

VALID_TIMESTAMPS = [
    "2023-03-25 22:30:00.5-03:00",
    "2023-03-26T00:59:59Z",
    "2023-10-29T01:00",
    "2024-02-29",
    "2023-12-31T23:59:59.999999999+0000",
    "1969-12-31 23:59:59.9",
    "2023-06-01T00:00+18",
    "2023-06-01T00:00:01-0030",
    "2023-09-24T02:30:00+17:59",
    "1582-10-10T12:00Z",
    "0001-01-02",
]
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "03/04/2023 10:00",
        "2023-02-29",
        "0000-01-01",
        "2023-1-01",
        "2023-01-01Z",
        "2023-01-01+01",
        "2023",
    ],
    *[
        "2023-01-01T24:00",
        "2023-01-01T10",
        "2023-01-01T10:00:60",
        "2023-01-01T10:00.5",
        "2023-01-01t10:00",
    ],
    *[
        "2023-01-01T10:00+18:01",
        "2023-01-01T10:00+1",
        "2023-01-01T10:00:00.1234567890",
        "2023-01-01T10:00:00.",
    ],
    *[" 2023-01-01", "2023-01-01\n", "2023-01-01  10:00", "٢٠٢٣-01-01"],
]


def expected(ts, zone):
    parsed_dt = datetime.fromisoformat(ts).replace(microsecond=0)
    aware_dt = parsed_dt if parsed_dt.tzinfo else parsed_dt.replace(tzinfo=UTC)
    local_dt = aware_dt.astimezone(ZoneInfo(zone))
    return (
        int(aware_dt.timestamp()),
        parsed_dt.hour,
        local_dt.hour,
        local_dt.weekday(),
        local_dt.month,
    )


@pytest.mark.parametrize("zone", ["Europe/Madrid", "Asia/Kathmandu"])
def test_zoned_timestamps_match_standard_library(spark, tiny_dir, tmp_path, zone):
    timestamps = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, "9999-12-31T23:59:59-18:00"]
    overrides = {
        "plays": lambda rows: [
            rows[0] | {"id": row_id, "ts": ts} for row_id, ts in enumerate(timestamps)
        ]
    }
    actual = play_zoned_timestamps(
        spark, copy_tables(tiny_dir, tmp_path, **overrides), zone
    ).filter("source = 'plays'")
    *actual, max_ts_row = [row[2:] for row in actual.sort("id").collect()]
    assert actual == [expected(ts, zone) for ts in VALID_TIMESTAMPS] + [
        (None,) * 5
    ] * len(INVALID_TIMESTAMPS)
    assert (max_ts_row[0], max_ts_row[-1]) == (253_402_365_599, 1)


def test_unknown_time_zone_raises(spark, tiny_dir):
    with pytest.raises(Exception, match="Europe/Nowhere"):
        play_zoned_timestamps(spark, tiny_dir, "Europe/Nowhere")
