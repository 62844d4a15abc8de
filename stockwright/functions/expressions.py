"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. Division goes through ``try_divide`` plus a zero guard so that no
output holds NaN or infinity under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.config import Band


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-whitespace text becomes NULL; other text is kept as is."""
    c = col_(c)
    return F.when(~c.rlike(r"^\s*$"), c)


def norm_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased code (exchange codes, currencies); blank is NULL."""
    return blank_to_null(F.upper(F.trim(col_(c))))


def norm_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased code (types, sector keys); blank is NULL."""
    return blank_to_null(F.lower(F.trim(col_(c))))


def trimmed_or_null(c: Column | str) -> Column:
    """Trimmed text, with empty results as NULL."""
    return blank_to_null(F.trim(col_(c)))


def int_year(c: Column | str) -> Column:
    """A year held as text (e.g. '2024') as an integer; bad text is NULL."""
    return F.trim(col_(c)).try_cast("int")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den as double, NULL when den is 0 or NULL (never inf or NaN)."""
    n = col_(num).cast("double")
    d = col_(den).cast("double")
    return F.when(d != 0, F.try_divide(n, d))


def pct_change(new: Column | str, old: Column | str) -> Column:
    """(new - old) / old * 100, NULL for a 0 or NULL base."""
    n = col_(new).cast("double")
    o = col_(old).cast("double")
    return safe_div(n - o, o) * 100.0


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals.

    The value first passes through a decimal of 10 places, so a mean whose
    exact value is a tie (say -67.495, held as -67.49499999999999) rounds
    the way decimal arithmetic would; values beyond that decimal's range
    fall back to rounding the double.
    """
    c = col_(c)
    exact = F.round(c.try_cast("decimal(38,10)"), places).cast("double")
    return F.coalesce(exact, F.round(c, places))


def finite(c: Column | str) -> Column:
    """NULL for NaN or infinite values, else the value."""
    c = col_(c)
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def band_label(c: Column | str, band: Band) -> Column:
    """'good', 'fair' or 'poor' by the band's limits; NULL input gives NULL."""
    c = col_(c)
    if band.higher:
        lab = (F.when(c >= band.good, "good").when(c >= band.fair, "fair").otherwise("poor"))
    else:
        lab = (F.when(c <= band.good, "good").when(c <= band.fair, "fair").otherwise("poor"))
        if band.negative_poor:
            lab = F.when(c < 0, "poor").otherwise(lab)
    return F.when(c.isNotNull(), lab)


def points(c: Column | str) -> Column:
    """Score points of a label: good or Y 2, fair 1, anything else 0."""
    c = col_(c)
    return (F.when(c.isin("good", "Y"), 2).when(c == "fair", 1).otherwise(0)).cast("int")


def yes_no(cond: Column) -> Column:
    """'Y' when the condition holds, 'N' otherwise (NULL counts as N)."""
    return F.when(cond, "Y").otherwise("N")


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def years_before(d: dt.date, n: int) -> dt.date:
    """The same calendar day n years earlier (29 February falls back to the 28th)."""
    try:
        return d.replace(year=d.year - n)
    except ValueError:
        return d.replace(year=d.year - n, day=28)


def prev_month_end(c: Column | str) -> Column:
    """Last day of the month before the date, as 'yyyy-MM-dd' text."""
    return F.date_format(F.last_day(F.add_months(col_(c), -1)), "yyyy-MM-dd")


def url_for(template: str, symbol: Column | str) -> Column:
    """Puts the URL-encoded symbol into the ``{symbol}`` slot of a request URL."""
    return F.replace(F.lit(template), F.lit("{symbol}"), F.url_encode(col_(symbol)))
