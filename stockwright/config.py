"""Parameters of the analytics: dates, exchanges, bands, label limits, seeds.

Every constant that shapes a result is a field here so that callers can pass
their own. Limits marked as defaults are illustrative finance rules of thumb
(Graham, CAPM, Gordon growth), not recovered vendor logic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_AS_OF = dt.date(2026, 12, 31)

# Exchanges that the per-symbol refresh covers.
DEFAULT_EXCHANGES: tuple[str, ...] = ("NYSE", "NASDAQ", "NSE", "BSE")

# Market index used as the benchmark for beta and portfolio comparisons.
DEFAULT_INDEX_SYMBOL = "^QMX"

# Home (reporting) currency of each exchange.
HOME_CURRENCY: dict[str, str] = {"NYSE": "USD", "NASDAQ": "USD", "NSE": "INR", "BSE": "INR"}


def as_date(value: dt.date | str | None) -> dt.date:
    """Normalise an as-of value (date, ISO text or None) to a date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class CapBands:
    """Market-cap size bands: lower limits of large, mid and small."""

    large: float = 10e9
    mid: float = 2e9
    small: float = 3e8


@dataclass(frozen=True)
class Band:
    """A good/fair/poor rule on one input.

    ``higher`` says whether a higher input is better. ``negative_poor`` makes
    any negative input poor (used where lower is better).
    """

    good: float
    fair: float
    higher: bool = True
    negative_poor: bool = False


@dataclass(frozen=True)
class LabelRules:
    """Limits of every label, keyed by the label column name."""

    # fundamental labels
    debt_to_equity_analysis: Band = Band(0.5, 1.0, higher=False, negative_poor=True)
    current_ratio_analysis: Band = Band(2.0, 1.5)
    inventory_analysis: Band = Band(6.0, 3.0)
    roe_analysis: Band = Band(0.15, 0.10)
    roic_analysis: Band = Band(0.15, 0.08)
    # value labels (lower is better, a negative input is poor)
    pe_ratio_analysis: Band = Band(15.0, 25.0, higher=False, negative_poor=True)
    pe_and_sector_pe_analysis: Band = Band(0.8, 1.0, higher=False, negative_poor=True)
    pb_ratio_analysis: Band = Band(1.5, 3.0, higher=False, negative_poor=True)
    pepb_ratio_analysis: Band = Band(22.5, 50.0, higher=False, negative_poor=True)
    price_to_sales_analysis: Band = Band(1.5, 3.0, higher=False, negative_poor=True)
    price_ocf_analysis: Band = Band(10.0, 20.0, higher=False, negative_poor=True)
    # growth labels
    ebitda_growth: Band = Band(15.0, 5.0)
    netincome_growth: Band = Band(15.0, 5.0)
    sales_growth: Band = Band(15.0, 5.0)
    roe_growth: Band = Band(0.20, 0.12)
    shareholder_equity_growth: Band = Band(0.5, 0.0)
    operating_cash_flow_growth: Band = Band(0.5, 0.0)
    divident_growth: Band = Band(0.5, 0.0)
    rdexpense_growth: Band = Band(0.1, 0.0)
    capex_growth_ofc: Band = Band(0.3, 0.6, higher=False, negative_poor=True)
    capex_growth_revenue: Band = Band(0.05, 0.1, higher=False, negative_poor=True)


@dataclass(frozen=True)
class ScoreRules:
    """Score scaling and pass limits.

    fundamental_score = f_base + (f_scale * F + f_round) div f_div, and the
    same shape for growth; signals pass at the given minimums.
    """

    f_base: int = 22
    f_scale: int = 49
    f_round: int = 12
    f_div: int = 24
    g_base: int = 28
    g_scale: int = 40
    g_round: int = 11
    g_div: int = 22
    fundamental_pass: int = 53
    growth_pass: int = 47
    main_pass: int = 8


@dataclass(frozen=True)
class Probabilities:
    """Scenario weights of the expected return: mean, mean+sd, mean-sd."""

    true: float = 0.6
    positive: float = 0.2
    negative: float = 0.2


@dataclass(frozen=True)
class SeedRates:
    """Risk-free rates and GDP growth per exchange, in percent.

    Values: risk-free (treasury bill) rate on 2022-12-31 of 5.3 for NYSE and
    NASDAQ and 7.4 for NSE and BSE; GDP growth of 1.5 for the USA (2023) and
    5.5 for India (2021). They are constants, not filtered by the as-of date.
    """

    rate_date: dt.date = dt.date(2022, 12, 31)
    risk_free: tuple[tuple[str, float], ...] = (
        ("NYSE", 5.3), ("NASDAQ", 5.3), ("NSE", 7.4), ("BSE", 7.4))
    country: tuple[tuple[str, str], ...] = (
        ("NYSE", "USA"), ("NASDAQ", "USA"), ("NSE", "India"), ("BSE", "India"))
    gdp: tuple[tuple[str, int, float], ...] = (("USA", 2023, 1.5), ("India", 2021, 5.5))


@dataclass(frozen=True)
class Settings:
    """Everything a run needs besides its input tables."""

    as_of: dt.date = DEFAULT_AS_OF
    exchanges: tuple[str, ...] = DEFAULT_EXCHANGES
    cap_bands: CapBands = CapBands()
    cap_bands_by_exchange: tuple[tuple[str, CapBands], ...] = ()
    labels: LabelRules = LabelRules()
    scores: ScoreRules = ScoreRules()
    probabilities: Probabilities = Probabilities()
    seeds: SeedRates = SeedRates()
    index_symbol: str = DEFAULT_INDEX_SYMBOL
    market_return: float | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def with_as_of(self, as_of) -> "Settings":
        from dataclasses import replace
        return replace(self, as_of=as_date(as_of))
