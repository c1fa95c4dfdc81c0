"""Column expressions shared by the cleaning, modelling and report code."""

from vitrine.functions.casts import safe_decimal, safe_long, whole_number
from vitrine.functions.keys import surrogate_key
from vitrine.functions.rules import all_true, band, flag
from vitrine.functions.text import last_chars_trimmed, title_case

__all__ = [
    "all_true", "band", "flag", "last_chars_trimmed", "safe_decimal",
    "safe_long", "surrogate_key", "title_case", "whole_number",
]
