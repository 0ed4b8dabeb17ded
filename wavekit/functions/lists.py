"""Column expressions for ';'-separated multi-select answers.

Items are kept exactly as stored: no trimming, no de-duplication, and empty
items (from "a;;b" or a trailing ";") are items too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_items(c: Column | str, sep: str = ";") -> Column:
    """The list as an array of items; NULL stays NULL; trailing empties kept."""
    return F.split(_col(c), re.escape(sep), -1)


def first_item(c: Column | str, sep: str = ";") -> Column:
    """Text before the first separator; the whole value if there is none."""
    return F.substring_index(_col(c), sep, 1)


def item_count(c: Column | str, sep: str = ";") -> Column:
    """Number of separated parts, counting empty and repeated parts.

    Computed from string lengths, so no array is materialised.  NULL stays NULL.
    """
    c = _col(c)
    removed = F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit("")))
    return (removed / F.lit(len(sep))).cast("bigint") + F.lit(1).cast("bigint")


def listed_items(c: Column | str, sep: str = ";", tokens=("NA",)) -> Column:
    """Items of a raw list, with NULL and whole-value missing tokens giving none."""
    c = _col(c)
    return F.when(c.isNotNull() & ~c.isin(*tokens), split_items(c, sep))
