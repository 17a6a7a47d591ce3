"""Column expressions shared by the operators: text cleaning and numbers."""

from macrospark.functions.numeric import parse_number, round_half_even, safe_ratio
from macrospark.functions.text import (
    NULL_TOKENS,
    clean_label,
    null_if_token,
    strip_ws,
    unicode_lower,
)

__all__ = [
    "NULL_TOKENS", "clean_label", "null_if_token", "strip_ws", "unicode_lower",
    "parse_number", "round_half_even", "safe_ratio",
]
