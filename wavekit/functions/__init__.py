"""Column -> Column building blocks: parsing, binning, lists and id checks."""

from wavekit.functions.ids import checked_int32, id_text_reason, int32_violation
from wavekit.functions.lists import first_item, item_count, listed_items, split_items
from wavekit.functions.parsing import (
    age_band,
    bin_ranges,
    experience_band,
    nullify,
    parse_decimal,
    parse_experience,
)

__all__ = [
    "age_band",
    "bin_ranges",
    "checked_int32",
    "experience_band",
    "first_item",
    "id_text_reason",
    "int32_violation",
    "item_count",
    "listed_items",
    "nullify",
    "parse_decimal",
    "parse_experience",
    "split_items",
]
