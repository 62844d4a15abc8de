"""Column expressions: blanks, codes, safe division, labels and points."""

from stockwright.functions.expressions import (
    band_label, blank_to_null, date_lit, finite, int_year, norm_lower, norm_upper,
    pct_change, points, prev_month_end, round_half_up, safe_div, trimmed_or_null,
    url_for, years_before, yes_no,
)

__all__ = [
    "band_label", "blank_to_null", "date_lit", "finite", "int_year", "norm_lower",
    "norm_upper", "pct_change", "points", "prev_month_end", "round_half_up", "safe_div",
    "trimmed_or_null", "url_for", "years_before", "yes_no",
]
