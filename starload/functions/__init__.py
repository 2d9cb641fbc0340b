"""Native Column expressions for key and date text rules."""

from starload.functions.dates import (
    DATE_ORDERS,
    date_order,
    is_date,
    normalize_date_text,
    parse_date,
    two_digit_year,
)
from starload.functions.keys import (
    KEY_BAD,
    KEY_NULL,
    KEY_OK,
    clean_positional_key,
    clean_token_key,
    digits_to_int,
    drop_prefix,
    id_shape,
    key_state,
    strip_token,
    text_length,
)

__all__ = [
    "DATE_ORDERS",
    "KEY_BAD",
    "KEY_NULL",
    "KEY_OK",
    "clean_positional_key",
    "clean_token_key",
    "date_order",
    "digits_to_int",
    "drop_prefix",
    "id_shape",
    "is_date",
    "key_state",
    "normalize_date_text",
    "parse_date",
    "strip_token",
    "text_length",
    "two_digit_year",
]
