"""Column-level cleansing rules; each takes and returns a ``Column``."""

from strata.functions.cleanse import (
    category_id,
    fill_null,
    int_to_date,
    map_codes,
    normalize_country,
    null_if_after,
    product_suffix,
    remove_chars,
    repair_amount,
    repair_price,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "category_id",
    "fill_null",
    "int_to_date",
    "map_codes",
    "normalize_country",
    "null_if_after",
    "product_suffix",
    "remove_chars",
    "repair_amount",
    "repair_price",
    "strip_prefix",
    "trim_spaces",
]
