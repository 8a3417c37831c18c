"""Build a copy of the smallest dataset with edge-case rows added. All added rows are synthetic test data."""

import itertools
from datetime import datetime

from tests.helpers import copy_tables

TIMESTAMPS = [
    *[
        "2024-02-29T23:59:59Z",
        "2023-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "0001-01-01T00:00:00Z",
    ],
    *[
        "1582-10-10T12:00:00Z",
        "9999-12-31T23:59:59Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
    ],
    *[
        "2024-01-01T10:00:00Z\n",
        " 2024-01-01T10:00:00Z",
        "2024-01-01t10:00:00z",
        "٢٠٢٤-01-01T10:00:00Z",
    ],
    *["2023-09-24T02:30:00Z", "2024-01-01T10:00:00+02:00", "", None],
]
TEXTS = [
    *[
        "",
        " ",
        "NA",
        "None",
        "nan",
        "NaN",
        "missing",
        "Missing",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
    ],
    *[
        "cr\r\nlf",
        " edge ",
        "caf\u00e9",
        "cafe\u0301",
        "\U0001f3b5",
        "\uffee",
        "#hash",
        "dot.ted",
        "tick`s",
        "start",
    ],
    *["kiosk", "IOS", "iOS_9½ x", "(web)", "x" * 5000, None],
]
PLAY_LINES = [
    '7,"",NA,"NA",null,None,"a ""b"", c",back\\,"end\\", x ,N/A,TRUE,fAlSe',
    "007,t,u,p,c,a,n,r,l,k,s,true,true",
    '"8","t","u","p","c","a","""","""""",",","#","s","true","false"',
    "9223372036854775807,t,u,p,c,a,n,r,l,k,s,true,true",
    "9223372036854775808,t,u,p,c,a,n,r,l,k,s,true,true",
    "-1,t,u,p,c,a,n,r,l,k,s,true,true",
    "+1,t,u,p,c,a,n,r,l,k,s,maybe,true",
    " 1,t,u,p,c,a,n,r,l,k,s,true,true",
    "١,t,u,p,c,a,n,r,l,k,s,true,true",
    "#1,t,u,p,c,a,n,r,l,k,s,true,true",
    "9,t,u,p,c,a,n,r,l,k,s,true,1",
    "9,t,u,p,c,a,n,r,l,k,s,true ,true",
    "9,t,u,p,c,a,n,r,l,k,s,NA,true",
    '9,t,u,p,c,a,"open,r,l,k,s,true,true',
    '9,t,u,p,c,a,mid"dle,r,l,k,s,true,true',
    '9,t,u,p,c,a,"after"x,r,l,k,s,true,true',
    "9,t,u,p,c,a,n,r,l,k,s,true,true,",
    '10,t,u,p,c,a,"' + 'long "", ' * 4000 + '",r,l,k,s,true,true',
    "," * 12,
    "," * 20_000,
    "",
]
LOAN_NUMERIC_STRINGS = [
    *["27", "27.", ".5", "-2e+04", "+1E3", '"3"', '"NA"', ""],
    *["1e999", "NaN", "Infinity", '"1,5"', "0x1F", "1d", " 1"],
]
RESPONSE_BODIES = [
    '{"tracks": [{"uri": "k1", "popularity": 1}, null, {"uri": "k1", "duration_ms": 2}, {}]}',
    ' {"x": {"tracks": []}, "tracks": [{"album": {"uri": "inner"}, "uri": "\\u006b2", "popularity": null}]}\n',
    '{"tracks": [{"uri": "k1", "duration_ms": 9007199254740993}, {"uri": ""}]}',
    '{"tracks": [{"uri": "cut"}]',
    '{"tracks": [{"uri": "cut"}, {"uri": "cu',
    '{"tracks": [{"uri": "trailing"}]} x',
    '{"tracks": [{"uri": "twice"}]}{"tracks": []}',
    "{'tracks': [{'uri': 'single'}]}",
    '[{"tracks": [{"uri": "listed"}]}]',
    *[
        '{"Tracks": [{"uri": "case"}]}',
        '{"tracks": []}',
        '{"tracks": null}',
        "{}",
        "null",
        "",
        " ",
        None,
    ],
]


def build_edge_case_tables(data_dir, output_dir):
    return copy_tables(
        data_dir,
        output_dir,
        plays=lambda rows: _add_edge_case_plays(rows, TEXTS[:-4] + [None]),
        plays_to_score=lambda rows: _add_edge_case_plays(rows, TEXTS[3:]),
        tracks=lambda rows: [*rows, {"uri": "", "duration_ms": 5}, {"uri": "NA"}],
        play_csv=lambda rows: _add_edge_case_files(rows, PLAY_LINES),
        loan_csv=lambda rows: _add_edge_case_files(rows, _make_loan_csv_lines()),
        track_responses=_add_edge_case_responses,
        loans=_add_edge_case_loans,
        saved_trees=_add_edge_case_trees,
        firm_features=_add_edge_case_firms,
        firm_targets=lambda rows: [
            *rows[5:],
            {"firm_id": -1, "bankrupt": 1},
            {**rows[0], "bankrupt": None},
        ],
        firm_variables=lambda rows: [
            {"variable_name": "F00"},
            *({**row, "declared_type": "binary"} for row in rows[::2]),
        ],
    )


def _add_edge_case_plays(rows, texts):
    """Skew the data by duplicating one play to a third of all rows, then append one row per edge-case value."""
    text_columns = [
        name
        for name, value in rows[0].items()
        if name not in ("id", "ts", "shuffle", "target")
    ]
    extra_rows = [
        {**rows[1], "ts": ts, **dict.fromkeys(text_columns, text)}
        for ts, text in zip(itertools.cycle(TIMESTAMPS), texts)
    ]
    return rows + [
        {**row, "id": -index}
        for index, row in enumerate([rows[0]] * (len(rows) // 2) + extra_rows, 1)
    ]


def _add_edge_case_files(rows, lines):
    header = rows[0]["line"]
    files = {
        "Odd.csv": [header, *lines, header],
        "only_header.csv": [header],
        "types.csv": ["a,b,c,d", "1,1,TRUE,", "+2,1e3,false,NA"],
    }
    extra_rows = [
        (name, line_number, line)
        for name, content in files.items()
        for line_number, line in enumerate(content, 1)
    ]
    return rows + [
        dict(zip(rows[0], (10**9 + index, *entry)))
        for index, entry in enumerate(extra_rows)
    ]


def _make_loan_csv_lines():
    label_lines = [
        f"1,f,e,1,1,h,1,i,1,1,1,1,No,{label}"
        for label in ("", "NA", '"1"', "2", "1.0", "01")
    ]
    return label_lines + [
        f"{number},None, e ,1,1,h,1,i,1,1,1,1,No,0" for number in LOAN_NUMERIC_STRINGS
    ]


def _add_edge_case_responses(rows):
    fetched_at = datetime(2023, 1, 31, 23, 30)
    extra_rows = [
        {
            "response_id": -index,
            "fetched_at": fetched_at,
            "requested": ["k1", "NA", "NA"],
            "http_status": status,
            "body": body,
        }
        for index, (status, body) in enumerate(
            [
                *((200, body) for body in RESPONSE_BODIES),
                (500, RESPONSE_BODIES[0]),
                (None, RESPONSE_BODIES[0]),
            ]
        )
    ]
    return extra_rows[:3] + rows + extra_rows + rows[:4]


def _add_edge_case_loans(rows):
    nan = float("nan")
    extra_rows = [
        {},
        {"loan_status": 1},
        *(
            {**row, "person_age": nan, "loan_percent_income": nan, "credit_score": None}
            for row in rows[:20]
        ),
        *(
            {**row, "previous_loan_defaults_on_file": None, "loan_int_rate": None}
            for row in rows[20:50]
        ),
        *(
            {**row, "loan_intent": text, "person_gender": text}
            for row, text in zip(rows[50:], TEXTS)
        ),
        *(
            {**rows[0], "person_emp_exp": zero, "person_income": 1e12}
            for zero in (0.0, -0.0)
        ),
        *[rows[3]] * (len(rows) // 2),
    ]
    return rows + [
        {**row, "loan_id": -index} for index, row in enumerate(extra_rows, 1)
    ]


def _add_edge_case_trees(rows):
    stump = [{"node": 1, "probability": 0.5}]
    rule = {"feature": "person_age", "missing_left": False, "surrogates": []}
    split_nodes = [
        {"node": 2 ** (d + 1) - 1, "probability": d / 32, "threshold": 15.0 + d, **rule}
        for d in range(30)
    ]
    leaves = [
        {"node": node, "probability": 0.75}
        for node in [*(2 * split["node"] for split in split_nodes), 2**31 - 1]
    ]
    return [
        *rows,
        {"tree_id": -1, "model": "stump", "nodes": stump},
        {"tree_id": 2**40, "model": "a/b c", "nodes": leaves + split_nodes},
    ]


def _add_edge_case_firms(rows):
    for index, row in enumerate(rows):
        row["f01"] = [0.0, -0.0, 1.0][index % 3]
        row["f02"] = float("nan") if index % 7 == 0 else row["f03"]
    return rows
