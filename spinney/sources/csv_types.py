"""Type inference for CSV columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bool_and, coalesce, count, lit, when

DIGITS_PATTERN = r"\A[0-9]++\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def narrowest_type(text: Column, without_values: str = "string") -> Column:
    """Aggregate to the first of 'boolean', 'bigint', 'double' and 'string' that matches every non-null value."""
    type_checks = {
        "boolean": text.rlike(BOOLEAN_PATTERN),
        "bigint": text.rlike(INTEGER_PATTERN)
        & (text.isNull() | text.try_cast("bigint").isNotNull()),
        "double": text.rlike(DECIMAL_PATTERN),
    }
    candidates = (
        when(bool_and(check), type_name) for type_name, check in type_checks.items()
    )
    return when(count(text) == 0, without_values).otherwise(
        coalesce(*candidates, lit("string"))
    )
