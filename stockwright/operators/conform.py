"""Conformed tables: raw appended vendor loads reduced to one row per key.

Every vendor table is appended by monthly loads, so a key (a symbol, a symbol
and day, a symbol and fiscal year) can have many rows. The reduction used
everywhere is *latest load wins*: group by the key and keep the greatest
``struct(date_added, <preferences>, <payload>)``. That is one aggregate with a
partial (map-side) step, so repeated copies of a hot key collapse before the
shuffle instead of landing in one task, and the result does not depend on row
order or partitioning. Where the number of loads per key is also needed, a
first aggregate on ``(key, date_added)`` feeds a second on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.config import DEFAULT_EXCHANGES, as_date
from stockwright.functions import blank_to_null, int_year, norm_lower, norm_upper, trimmed_or_null


def _named(order: Sequence[Column | str]) -> list[Column]:
    out = []
    for i, c in enumerate(order):
        out.append((F.col(c) if isinstance(c, str) else c).alias(f"_k{i}"))
    return out


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    prefer: Sequence[Column | str] = (),
    load: str | None = "date_added",
    copies: str | None = None,
    loads: str | None = None,
) -> DataFrame:
    """One row per key: the row of the latest ``load``, then the greatest
    ``prefer`` expressions, then the greatest payload values (so exact repeats
    are one row and the pick is deterministic).

    ``copies`` names an output column counting the key's raw rows and
    ``loads`` one counting its distinct load dates.
    """
    payload = [c for c in payload if c not in keys]
    if load is not None and load not in payload:
        payload = [load, *payload]
    pref = _named(prefer)
    if loads is None:
        lead = [F.col(load).alias("_load")] if load is not None else []
        best = F.max(F.struct(*lead, *pref, *[F.col(c) for c in payload])).alias("_m")
        aggs = [best]
        if copies:
            aggs.append(F.count(F.lit(1)).alias(copies))
        out = df.groupBy(*keys).agg(*aggs)
        extra = [copies] if copies else []
        return out.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in payload], *extra)
    # Two steps: per (key, load) first, then per key, to count distinct loads
    # exactly without a distinct aggregate.
    inner = df.groupBy(*keys, load).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*pref, *[F.col(c) for c in payload if c != load])).alias("_m"))
    outer = inner.groupBy(*keys).agg(
        F.sum("_n").alias("_copies"),
        F.count(F.lit(1)).alias(loads),
        F.max(F.struct(F.col(load).alias("_load"), F.col("_m"))).alias("_b"))
    cols = [F.col("_b._load").alias(load)] + [
        F.col(f"_b._m.{c}").alias(c) for c in payload if c != load]
    extra = [F.col("_copies").alias(copies)] if copies else []
    picked = outer.select(*keys, *cols, *extra, loads)
    return picked.select(*keys, *payload, *([copies] if copies else []), loads)


# ---------------------------------------------------------------- symbols

def symbol_master(symbols: DataFrame) -> DataFrame:
    """The instrument master as a typed table.

    symbol trimmed; exchangeShortName trimmed and upper-cased; type trimmed
    and lower-cased; blank name and exchange become NULL; ``is_stock`` marks
    type 'stock'. Vendor-only ``source`` and ``cik`` fields are dropped.
    """
    s = symbols.drop("source", "cik")
    return s.select(
        F.trim("symbol").alias("symbol"),
        blank_to_null("name").alias("name"),
        F.col("price").cast("double").alias("price"),
        blank_to_null("exchange").alias("exchange"),
        norm_upper("exchangeShortName").alias("exchangeShortName"),
        norm_lower("type").alias("type"),
        (norm_lower("type") == "stock").alias("is_stock").cast("boolean"),
        F.col("date_added").cast("date").alias("date_added"),
    ).withColumn("is_stock", F.coalesce(F.col("is_stock"), F.lit(False)))


def exchange_scope(symbols: DataFrame, exchanges: Sequence[str] = DEFAULT_EXCHANGES) -> DataFrame:
    """(symbol, exchangeShortName) of listed symbols on the chosen exchanges.

    The exchange code is trimmed and upper-cased before the test; the type is
    not tested. One row per symbol even if the master repeated one.
    """
    ex = [e.strip().upper() for e in exchanges]
    return (symbols
            .select(F.trim("symbol").alias("symbol"),
                    norm_upper("exchangeShortName").alias("exchangeShortName"))
            .where(F.col("exchangeShortName").isin(ex) & F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.min("exchangeShortName").alias("exchangeShortName")))


def exchange_universe(symbols: DataFrame, exchanges: Sequence[str] = DEFAULT_EXCHANGES) -> DataFrame:
    """Stocks of the chosen exchanges: the universe that fetches and refreshes run over."""
    ex = [e.strip().upper() for e in exchanges]
    return (symbols
            .select("symbol", norm_upper("exchangeShortName").alias("exchangeShortName"),
                    "name", norm_lower("type").alias("_type"))
            .where(F.col("exchangeShortName").isin(ex) & (F.col("_type") == "stock"))
            .drop("_type"))


# ---------------------------------------------------------------- prices

PRICE_VALUES = ("open", "high", "low", "close", "adjClose", "volume", "vwap")


def valid_close(c: Column | str = "close") -> Column:
    """A usable close: not NULL and not 0 (negative closes are kept)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != 0)


def clean_prices(raw: DataFrame, values: Sequence[str] = ("close",),
                 with_counts: bool = False) -> DataFrame:
    """One row per (symbol, date) from appended price loads.

    The row of the latest load wins; within it a non-NULL close is preferred,
    then the greatest close. ``valid`` flags a usable close. With
    ``with_counts`` the raw ``copies`` and distinct ``loads`` are counted too.

    After this step a symbol has at most one row per calendar day, which is
    what bounds every per-symbol window downstream.
    """
    # The close comes first in the payload, whose greatest values win (NULL is the least), so it needs no preference, which
    # would be one more copy of it in every shuffled row.
    values = list(dict.fromkeys(["close", *values]))
    if with_counts:
        out = latest_per_key(raw, ["symbol", "date"], values, copies="copies", loads="loads")
    else:
        out = latest_per_key(raw, ["symbol", "date"], values)
    return out.withColumn("valid", valid_close("close"))


def price_history(raw: DataFrame) -> DataFrame:
    """The clean daily price table, with copies and loads counted per key."""
    out = clean_prices(raw, values=PRICE_VALUES, with_counts=True)
    return out.select("symbol", "date", *PRICE_VALUES, "date_added", "valid", "copies", "loads")


def valid_prices(clean: DataFrame, as_of=None) -> DataFrame:
    """(symbol, date, close) of valid closes, up to ``as_of`` when given."""
    out = clean.where(F.col("valid"))
    if as_of is not None:
        out = out.where(F.col("date") <= F.lit(as_date(as_of)))
    return out.select("symbol", "date", "close")


# ---------------------------------------------------------------- statements

def statements(raw: DataFrame, values: Sequence[str], as_of=None,
               with_restated: bool = False) -> DataFrame:
    """Annual statements, one row per (symbol, integer calendarYear).

    The latest load wins (a restatement replaces earlier figures); within one
    load the greatest ``acceptedDate`` wins and equal rows are one.
    reportedCurrency blanks become NULL. Rows dated after ``as_of`` are
    dropped when it is given. ``restated`` marks keys seen in several loads.
    """
    df = raw.drop("source", "cik").withColumn("calendarYear", int_year("calendarYear"))
    df = df.where(F.col("calendarYear").isNotNull())
    vals = [v for v in values if v not in ("symbol", "calendarYear")]
    has_acc = "acceptedDate" in raw.columns
    prefer = [F.col("acceptedDate")] if has_acc else []
    if with_restated:
        out = latest_per_key(df, ["symbol", "calendarYear"], vals, prefer=prefer, loads="_loads")
        out = out.withColumn("restated", F.col("_loads") > 1).drop("_loads")
    else:
        out = latest_per_key(df, ["symbol", "calendarYear"], vals, prefer=prefer)
    if "reportedCurrency" in out.columns:
        out = out.withColumn("reportedCurrency", blank_to_null("reportedCurrency"))
    if as_of is not None and "date" in out.columns:
        d = F.lit(as_date(as_of))
        out = out.where(F.col("date").isNull() | (F.col("date") <= d))
    return out


def latest_year(df: DataFrame, key: str = "symbol", year: str = "calendarYear") -> DataFrame:
    """Each symbol's row of its greatest year (input already one row per year)."""
    cols = [c for c in df.columns if c != key]
    best = F.max(F.struct(F.col(year).alias("_y"), *[F.col(c) for c in cols])).alias("_m")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_m.{c}").alias(c) for c in cols])


INCOME_COLUMNS = ("date", "reportedCurrency", "revenue", "ebitda", "depreciationAndAmortization",
                  "interestExpense", "incomeBeforeTax", "incomeTaxExpense", "netIncome", "eps",
                  "weightedAverageShsOut", "date_added")
BALANCE_COLUMNS = ("date", "reportedCurrency", "cashAndCashEquivalents", "totalCurrentAssets",
                   "totalLiabilities", "totalDebt", "totalStockholdersEquity", "date_added")
CASH_FLOW_COLUMNS = ("date", "reportedCurrency", "operatingCashFlow", "capitalExpenditure",
                     "freeCashFlow", "dividendsPaid", "date_added")


def income_statements(raw: DataFrame) -> DataFrame:
    """Conformed income statements with a ``restated`` flag."""
    out = statements(raw, INCOME_COLUMNS, with_restated=True)
    return out.select("symbol", "calendarYear", *INCOME_COLUMNS, "restated")


def balance_sheets(raw: DataFrame) -> DataFrame:
    """Conformed balance sheets with a ``restated`` flag."""
    out = statements(raw, BALANCE_COLUMNS, with_restated=True)
    return out.select("symbol", "calendarYear", *BALANCE_COLUMNS, "restated")


def cash_flow_statements(raw: DataFrame) -> DataFrame:
    """Conformed cash-flow statements with a ``restated`` flag."""
    out = statements(raw, CASH_FLOW_COLUMNS, with_restated=True)
    return out.select("symbol", "calendarYear", *CASH_FLOW_COLUMNS, "restated")


# ---------------------------------------------------------------- vendor metrics

KEY_METRIC_COLUMNS = ("bookValuePerShare", "priceToSalesRatio", "debtToEquity", "currentRatio",
                      "inventoryTurnover", "roe", "roic", "capexToOperatingCashFlow",
                      "capexToRevenue", "grahamNumber", "grahamNetNet")
GROWTH_COLUMNS = ("fiveYShareholdersEquityGrowthPerShare", "fiveYOperatingCFGrowthPerShare",
                  "fiveYDividendperShareGrowthPerShare", "rdexpenseGrowth")


def vendor_years(raw: DataFrame, values: Sequence[str]) -> DataFrame:
    """Vendor ratios, one row per (symbol, integer calendarYear), latest load."""
    df = raw.withColumn("calendarYear", int_year("calendarYear")).where(
        F.col("calendarYear").isNotNull())
    return latest_per_key(df, ["symbol", "calendarYear"], ["date", *values])


def latest_vendor_year(raw: DataFrame, values: Sequence[str], as_of=None) -> DataFrame:
    """Each symbol's vendor row of its latest fiscal year up to ``as_of``."""
    d = as_date(as_of)
    yrs = vendor_years(raw, values).where(
        (F.col("calendarYear") <= d.year) & (F.col("date") <= F.lit(d)))
    return latest_year(yrs).select("symbol", "calendarYear", *values)


def vendor_metrics(key_metrics: DataFrame, growth: DataFrame) -> DataFrame:
    """Key metrics and growth rates per (symbol, year), full outer joined."""
    km = vendor_years(key_metrics, KEY_METRIC_COLUMNS).drop("date", "date_added")
    fg = vendor_years(growth, GROWTH_COLUMNS).drop("date", "date_added")
    return (km.join(fg, ["symbol", "calendarYear"], "full")
            .select("symbol", "calendarYear", *KEY_METRIC_COLUMNS, *GROWTH_COLUMNS))


# ---------------------------------------------------------------- snapshots

SCREENER_COLUMNS = ("companyName", "exchangeShortName", "sector", "industry", "marketCap", "beta",
                    "price", "isEtf", "isActivelyTrading", "date_added")


def screener_snapshots(raw: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Latest screener snapshot per symbol, with the number of snapshots and the vendor columns named in ``more``.

    Within the latest load a non-NULL marketCap is preferred, then the
    greater one. Codes and text are normalised after the pick.
    """
    df = raw.withColumn("symbol", F.trim("symbol"))
    out = latest_per_key(df, ["symbol"], [*[c for c in SCREENER_COLUMNS if c != "date_added"], *more],
                         prefer=[F.col("marketCap").isNotNull(), F.col("marketCap")],
                         loads="snapshot_count")
    return out.select(
        "symbol",
        blank_to_null("companyName").alias("companyName"),
        norm_upper("exchangeShortName").alias("exchangeShortName"),
        trimmed_or_null("sector").alias("sector"),
        trimmed_or_null("industry").alias("industry"),
        F.col("marketCap").cast("bigint").alias("marketCap"),
        F.col("beta").cast("double").alias("beta"),
        F.col("price").cast("double").alias("price"),
        F.col("isEtf").cast("boolean").alias("isEtf"),
        F.col("isActivelyTrading").cast("boolean").alias("isActivelyTrading"),
        F.col("date_added"),
        F.col("snapshot_count").cast("bigint").alias("snapshot_count"),
        *more,
    )


def screener_beta(raw: DataFrame) -> DataFrame:
    """Beta of each symbol's latest screener load, preferring a non-NULL beta."""
    df = raw.withColumn("symbol", F.trim("symbol"))
    return latest_per_key(df, ["symbol"], ["beta"],
                          prefer=[F.col("beta").isNotNull(), F.col("beta")]).select("symbol", "beta")


def sector_pe_latest(raw: DataFrame) -> DataFrame:
    """Latest usable sector P/E per (sector_key, exchange).

    sector_key is the trimmed, lower-cased sector; blank and missing ones are
    keys too. Rows with NULL pe are ignored; ties in the latest load take the
    greatest pe.
    """
    df = (raw.where(F.col("pe").isNotNull())
          .select(F.lower(F.trim("sector")).alias("sector_key"), F.upper(F.trim("exchange")).alias("exchange"),
                  "pe", F.col("date").alias("as_of_date"), "date_added"))
    out = latest_per_key(df, ["sector_key", "exchange"], ["pe", "as_of_date"], prefer=["pe"])
    return out.select("sector_key", "exchange", "pe", "as_of_date", "date_added")


def shares_latest(raw: DataFrame) -> DataFrame:
    """Latest non-NULL share count per symbol (latest load, then date, then greatest)."""
    df = raw.where(F.col("outstandingShares").isNotNull())
    out = latest_per_key(df, ["symbol"], ["outstandingShares", "floatShares", "freeFloat", "date"],
                         prefer=["date", "outstandingShares"])
    return out.select("symbol", "outstandingShares", "floatShares", "freeFloat", "date", "date_added")


def ratings_latest(raw: DataFrame) -> DataFrame:
    """Latest vendor rating per symbol (latest load, then date, then best score)."""
    out = latest_per_key(raw, ["symbol"], ["rating", "ratingScore", "ratingRecommendation", "date"],
                         prefer=["date", "ratingScore"])
    return out.select("symbol", "rating", "ratingScore", "ratingRecommendation", "date", "date_added")
