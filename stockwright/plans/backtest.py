"""The stock-picking strategies on the past: what they would have picked at the end of each year, and what came of it.

All years are replayed in one run. Every replayed year gets its own copy of
the rows that were known then, under symbols of its own, with dates moved by whole
years, so that all copies end on the same day (29 February may become the 28th). The usual computation then scores each
copy as a stock of that day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.config import as_date
from stockwright.functions import int_year
from stockwright.operators import conform as C
from stockwright.operators import portfolio as PF
from stockwright.operators import prices as P
from stockwright.plans.market import Market

STRATEGIES = ("fundamental", "growth", "value")
FISCAL_TABLES = ("income_statement", "balance_sheet", "cash_flow_statement", "key_metrics", "financial_growth")


def _copies(df: DataFrame, years: Sequence[int], end: int, known: Column | None = None, trim: bool = False) -> DataFrame:
    """A copy of the rows for each replayed year in which they were ``known``, with the dates that they have there;
    ``cut`` in that condition is the last day before the year. Without a condition all rows are copied as they are."""
    cuts = F.explode(F.array(*[F.struct(F.lit(y).alias("year"), F.lit(dt.date(y - 1, 12, 31)).alias("cut"),
                                        F.lit(end - y + 1).alias("later")) for y in years]))
    out = df.withColumn("_c", cuts).select("*", "_c.*").drop("_c")
    out = out if known is None else out.where(known)
    symbol = F.trim("symbol") if trim else F.col("symbol")
    moved = {} if known is None else {"date": F.add_months("date", 12 * F.col("later"))}
    if "calendarYear" in df.columns:
        moved["calendarYear"] = (int_year("calendarYear") + F.col("later")).cast("string")
    return out.withColumns({"symbol": F.concat_ws("|", "year", symbol), **moved}).select(df.columns)


def past_market(spark: SparkSession, root: str, years: Sequence[int], end: int) -> Market:
    """The market as it was known before each of ``years``, as one market at the end of the year ``end``.

    Known are prices up to the last day before the year and the fiscal years with an income statement filed by
    then. The symbol list, screener, share counts and sector P/E are taken as they are, since only recent ones exist.
    """
    now = Market(spark, root, materialize=False)
    filed = (now.raw("income_statement").where(F.col("fillingDate").isNotNull())
             .groupBy("symbol", int_year("calendarYear").alias("fiscal")).agg(F.min("fillingDate").alias("filed")))
    tables = {"sector_pe": now.raw("sector_pe")}
    for name in ("symbol_list", "stock_screener"):
        tables[name] = _copies(now.raw(name), years, end, trim=True)
    tables["shares_float"] = _copies(now.raw("shares_float"), years, end)
    for name in FISCAL_TABLES:
        raw = now.raw(name)
        dated = raw.withColumn("fiscal", int_year("calendarYear")).join(filed, ["symbol", "fiscal"])
        tables[name] = _copies(dated, years, end, F.col("filed") <= F.col("cut")).select(raw.columns)
    past = Market(spark, root, as_of=dt.date(end, 12, 31), tables=tables)
    # Repeated loads are reduced first, on the real dates.
    past.adopt({"clean_prices": _copies(now.clean_prices, years, end, F.col("date") <= F.col("cut"))})
    return past


def past_picks(past: Market, n: int) -> DataFrame:
    """(strategy, exchange, year, symbol) of the ``n`` best-scored stocks of each strategy, exchange and replayed year."""
    past.reduce_prices_once()
    parts = [PF.strategy_scores(past.score, past.analysis, s).withColumn("strategy", F.lit(s)) for s in STRATEGIES]
    scores = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("score").isNotNull())
    own = F.split("symbol", r"\|", 2)
    found = (scores.join(past.view.select("symbol", F.col("exchangeShortName").alias("exchange")), "symbol")
             .select("strategy", "exchange", own[0].cast("int").alias("year"), own[1].alias("symbol"), "score"))
    best = Window.partitionBy("strategy", "exchange", "year").orderBy(F.desc("score"), "symbol")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).drop("place", "score")


def returns_of(now: Market, stocks: DataFrame) -> DataFrame:
    """Annual returns of the ``stocks``; the prices of all others are left out before repeated loads are reduced.

    These are the picks of a few years, as few for any number of listed stocks, so they are broadcast."""
    prices = now.raw("historical_prices").join(F.broadcast(stocks.select("symbol").distinct()), "symbol", "left_semi")
    tables = {"historical_prices": prices, "symbol_list": now.raw("symbol_list")}
    return Market(now.spark, settings=now.settings, tables=tables, materialize=False).annual_returns


def strategy_backtest(spark: SparkSession, root: str, as_of=None, n: int = 10, index_symbol: str | None = None) -> DataFrame:
    """Per strategy, exchange and year: the mean return in that year of the stocks picked from what was known before
    it, and the index's return. Covers the five years before the as-of year. Picks without a return that year count in
    ``picks`` only."""
    now = Market(spark, root, as_of=as_date(as_of), materialize=False)
    end = now.as_of.year
    past = past_market(spark, root, range(end - 5, end), end)
    picks = past.keep("picks", lambda: past_picks(past, n))
    returns = returns_of(now, picks).select("symbol", "year", "rate_of_return").where(F.col("rate_of_return").isNotNull())
    index = index_symbol or now.settings.index_symbol
    indexed = P.annual_returns(C.valid_prices(C.clean_prices(now.raw("historical_prices").where(F.col("symbol") == index))),
                               now.as_of).select("year", F.col("rate_of_return").alias("index_return"))
    found = picks.join(returns, ["symbol", "year"], "left").groupBy("strategy", "exchange", "year").agg(
        F.count("*").alias("picks"), F.count("rate_of_return").alias("priced_picks"),
        F.avg("rate_of_return").alias("portfolio_return"))
    return found.join(indexed, "year", "left").select(
        "strategy", "exchange", "year", "picks", "priced_picks", "portfolio_return", "index_return",
        (F.col("portfolio_return") - F.col("index_return")).alias("excess_return"))
