"""Column expressions that parse survey answers and bin them.

All of them are built-in Spark expressions (``CASE``, ``RLIKE``, ``TRY_CAST``),
so they stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text made of ASCII digits and dots only, e.g. "7", "10.5", ".5", "1.2.3".
# \z anchors at the very end, so a trailing line break does not slip through.
DIGITS_AND_DOTS = r"^[0-9.]+\z"
# Digits with an optional decimal part, e.g. "31", "24.5"; no sign, no
# leading dot.
DECIMAL_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: Column | str, tokens: Iterable[str] = ("NA",)) -> Column:
    """The value, or NULL when it is exactly one of the missing-answer tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def parse_experience(
    c: Column | str,
    phrases: Mapping[str, float],
    tokens: Iterable[str] = ("NA",),
) -> Column:
    """Years-of-coding text to a number (double), or NULL.

    Missing tokens and the empty string give NULL; the given phrases map to
    their number; digits-and-dots text is read as a 32-bit float when it
    parses ("1.2.3" does not); anything else is NULL.
    """
    c = _col(c)
    expr = F.when(c.isin(*tokens, ""), F.lit(None).cast("double"))
    for phrase, value in phrases.items():
        expr = expr.when(c == phrase, F.lit(float(value)))
    return expr.when(c.rlike(DIGITS_AND_DOTS), c.try_cast("float").cast("double"))


def parse_decimal(c: Column | str) -> Column:
    """Digits with an optional decimal part read as a 32-bit float; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("float").cast("double"))


def bin_ranges(n: Column, bins, default: Column | str | None) -> Column:
    """Label a number by ordered ranges; the first matching range wins.

    ``bins`` holds ``(low, high, label)``.  Both ends are inclusive; a ``None``
    low means "below high" and a ``None`` high means "at least low".  NULL
    stays NULL; a number in no range gets ``default`` (a literal label or a
    column).
    """
    expr = F.when(n.isNull(), F.lit(None).cast("string"))
    for low, high, label in bins:
        if low is None:
            cond = n < F.lit(float(high))
        elif high is None:
            cond = n >= F.lit(float(low))
        else:
            cond = n.between(F.lit(float(low)), F.lit(float(high)))
        expr = expr.when(cond, F.lit(label))
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def experience_band(c: Column | str, spec) -> Column:
    """Raw years-of-coding text to its experience band (or NULL)."""
    n = parse_experience(c, spec.experience_phrases, spec.na_tokens)
    return bin_ranges(n, spec.experience_bins, spec.experience_default)


def age_band(age: Column | str, wave: Column | str, spec) -> Column:
    """Cleaned age: waves that stored years get banded, others keep the text.

    In a numeric-age wave, text that is not a decimal number becomes NULL and
    a number that falls between bands keeps its raw text.
    """
    age = _col(age)
    return age_band_of(parse_decimal(age), age, wave, spec)


def age_band_of(number: Column, age: Column | str, wave: Column | str, spec) -> Column:
    """``age_band`` given the already parsed number of the age text."""
    age, wave = _col(age), _col(wave)
    binned = bin_ranges(number, spec.age_bins, age)
    return F.when(wave.isin(*spec.numeric_age_waves), binned).otherwise(age)
