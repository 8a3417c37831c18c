"""Label validation for binary classification."""

from __future__ import annotations

from spinney.operators.columns import quoted


def validated_label_sql(column: str) -> str:
    """Return SQL that casts a 0/1 or boolean label to boolean. Null and NaN yield null; other values raise an error."""
    label = quoted(column)
    numeric_label = f"try_cast({label} AS double)"
    return f"""CASE
        WHEN {numeric_label} IN (0, 1) THEN {numeric_label} = 1
        WHEN {label} IS NULL OR isnan({numeric_label}) THEN NULL
        ELSE raise_error(format_string('a label must be 0 or 1, not %s', {label}))
    END"""
