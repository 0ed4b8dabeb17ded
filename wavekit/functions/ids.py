"""Respondent id checks against the non-null 32-bit integer contract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# An optional minus sign followed by ASCII digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_violation(c: Column | str) -> Column:
    """Predicate: a numeric id that is NULL or outside the signed 32-bit range.

    Written as plain comparisons so Parquet can skip row groups by min/max.
    """
    c = _col(c)
    return c.isNull() | (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX))


def id_text_reason(c: Column | str) -> Column:
    """Why an id field read as text breaks the contract, or NULL when it is valid.

    'missing' for NULL (an empty field), 'not_integer' unless it is an optional
    minus sign and ASCII digits, 'out_of_range' outside -2^31 .. 2^31-1.
    """
    c = _col(c)
    as_long = c.try_cast("bigint")  # NULL when the digits overflow 64 bits
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(~c.rlike(INTEGER_TEXT), F.lit("not_integer"))
        .when(as_long.isNull() | ~as_long.between(INT32_MIN, INT32_MAX), F.lit("out_of_range"))
    )


def checked_int32(c: Column | str, what: str) -> Column:
    """The id cast to int, failing the task on a NULL or out-of-range value.

    ``what`` names the wave and column in the error.  This guard makes any
    action that computes the column stop before a sink commits.
    """
    c = _col(c)
    return F.when(~int32_violation(c), c.cast("int")).otherwise(
        F.raise_error(F.lit(f"ResponseId contract violated: {what} is NULL or not a 32-bit integer"))
    )
