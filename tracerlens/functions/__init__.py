"""Column expressions: text parsing, recoding, scoring and formatting."""

from .format import decimal_label, percent_label, round_half_even, rupiah_millions_label, share
from .places import known_place
from .recode import (
    allowlist_recode, band_position, band_to_amount, campus_of, classify_employer, code_to_label,
    normalize_province, normalize_regency, relabel, strip_code_prefix, strip_digits, wait_band,
)
from .scores import (
    competency_text_score, dimension_category, emphasis_score, score_category,
)
from .text import (
    four_digit_year, parse_number, parse_timestamp, split_program,
    strip, typed_count, typed_months,
)

__all__ = [
    "allowlist_recode", "band_position", "band_to_amount", "campus_of",
    "classify_employer", "code_to_label", "competency_text_score",
    "decimal_label", "dimension_category", "emphasis_score", "four_digit_year", "known_place",
    "normalize_province", "normalize_regency", "parse_number", "parse_timestamp", "percent_label",
    "relabel", "round_half_even", "rupiah_millions_label", "score_category", "share",
    "split_program", "strip", "strip_code_prefix", "strip_digits", "typed_count", "typed_months", "wait_band",
]
