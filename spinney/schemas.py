"""Declared schemas for the input tables, and the model formulas that select their feature and label columns."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from spinney.formula import ModelFormula

_TEXT = StringType()
_FLAG = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_REAL = DoubleType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PLAYS = _struct(
    id=_LONG,
    ts=_TEXT,
    username=_TEXT,
    platform=_TEXT,
    conn_country=_TEXT,
    user_agent_decrypted=_TEXT,
    master_metadata_track_name=_TEXT,
    master_metadata_album_artist_name=_TEXT,
    master_metadata_album_album_name=_TEXT,
    track_uri=_TEXT,
    reason_start=_TEXT,
    shuffle=_FLAG,
    target=_FLAG,
)
PLAYS_TO_SCORE = PLAYS[:-1]
NAME_COLUMNS = {
    "track": "master_metadata_track_name",
    "artist": "master_metadata_album_artist_name",
    "album": "master_metadata_album_album_name",
}

TRACKS = _struct(uri=_TEXT, duration_ms=_LONG, popularity=_INT)
TRACK_RESPONSES = _struct(
    response_id=_LONG,
    fetched_at=TimestampNTZType(),
    requested=ArrayType(_TEXT),
    http_status=_INT,
    body=_TEXT,
)

CSV_LINES = _struct(record_id=_LONG, file_name=_TEXT, line_no=_INT, line=_TEXT)

LOANS = _struct(
    loan_id=_LONG,
    person_age=_REAL,
    person_gender=_TEXT,
    person_education=_TEXT,
    person_income=_REAL,
    person_emp_exp=_REAL,
    person_home_ownership=_TEXT,
    loan_amnt=_REAL,
    loan_intent=_TEXT,
    loan_int_rate=_REAL,
    loan_percent_income=_REAL,
    cb_person_cred_hist_length=_REAL,
    credit_score=_REAL,
    previous_loan_defaults_on_file=_TEXT,
    loan_status=_INT,
)
LOAN_FORMULA = ModelFormula("loan_id", tuple(LOANS.names[1:-1]), "loan_status")

FIRM_FORMULA = ModelFormula("firm_id", tuple(f"f{i:02}" for i in range(64)), "bankrupt")
FIRM_FEATURES = _struct(firm_id=_LONG, **dict.fromkeys(FIRM_FORMULA.features, _REAL))
FIRM_TARGETS = _struct(firm_id=_LONG, bankrupt=_INT)
FIRM_VARIABLES = _struct(
    variable_name=_TEXT, variable_role=_TEXT, declared_type=_TEXT, allows_missing=_FLAG
)

_RULE_FIELDS = {"feature": _TEXT, "threshold": _REAL, "left_levels": ArrayType(_TEXT)}
_SURROGATE_SCHEMA = _struct(**_RULE_FIELDS, flip=_FLAG)
_NODE_SCHEMA = _struct(
    node=_LONG,
    probability=_REAL,
    **_RULE_FIELDS,
    missing_left=_FLAG,
    surrogates=ArrayType(_SURROGATE_SCHEMA),
)
SAVED_TREES = _struct(tree_id=_LONG, model=_TEXT, nodes=ArrayType(_NODE_SCHEMA))

TABLE_SCHEMAS = {
    "plays": PLAYS,
    "plays_to_score": PLAYS_TO_SCORE,
    "play_csv": CSV_LINES,
    "tracks": TRACKS,
    "track_responses": TRACK_RESPONSES,
    "loans": LOANS,
    "loan_csv": CSV_LINES,
    "saved_trees": SAVED_TREES,
    "firm_features": FIRM_FEATURES,
    "firm_targets": FIRM_TARGETS,
    "firm_variables": FIRM_VARIABLES,
}
