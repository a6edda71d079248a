"""Column expressions: number parsing, name keys, rounding and flags."""

from panelkit.functions.numbers import (
    guarded_ratio,
    is_decimal_numeral,
    is_whole_number,
    parse_decimal,
    round_half_up,
    flag_greater,
)
from panelkit.functions.text import contains_any, fold_accents, name_key, period_key, quote

__all__ = [
    "contains_any",
    "flag_greater",
    "fold_accents",
    "guarded_ratio",
    "is_decimal_numeral",
    "is_whole_number",
    "name_key",
    "parse_decimal",
    "period_key",
    "quote",
    "round_half_up",
]
