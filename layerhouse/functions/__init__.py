"""Column rules: pure ``Column -> Column`` cleansing expressions."""

from layerhouse.functions.cleanse import (
    UNKNOWN,
    category_id,
    decode,
    derive_price,
    fill_default,
    first_known,
    int_to_date,
    key_tail,
    null_if_not_past,
    remove_separator,
    repair_amount,
    space_trim,
    standardize,
    strip_prefix,
    trim_columns,
)

__all__ = [
    "UNKNOWN",
    "category_id",
    "decode",
    "derive_price",
    "fill_default",
    "first_known",
    "int_to_date",
    "key_tail",
    "null_if_not_past",
    "remove_separator",
    "repair_amount",
    "space_trim",
    "standardize",
    "strip_prefix",
    "trim_columns",
]
