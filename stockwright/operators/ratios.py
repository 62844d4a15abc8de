"""Valuation ratios per symbol: P/E, P/B, price to cash flow, Graham values
and market-cap size bands.

All inputs are one row per symbol, hash-partitioned by symbol after their
own aggregates, so the joins here are co-partitioned and add no shuffle of
the large tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.config import CapBands
from stockwright.functions import safe_div

METRIC_COLUMNS = ("debtToEquity", "currentRatio", "inventoryTurnover", "roe", "roic",
                  "capexToOperatingCashFlow", "capexToRevenue", "bookValuePerShare",
                  "priceToSalesRatio", "grahamNetNet", "grahamNumber")


def mean_of_present(cols: Sequence[Column]) -> Column:
    """Mean of the non-NULL values among ``cols``; NULL if all are NULL."""
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return F.when(n > 0, total / n)


def pe_pb_ratios(eps: DataFrame, averages: DataFrame, metrics: DataFrame) -> DataFrame:
    """P/E on the 50-day, 200-day and five-year means, their mean as the
    final P/E, P/B on the 50-day mean and P/E times P/B.

    ``eps`` is eps_summary, ``averages`` the combined price averages (a row
    needs both), ``metrics`` latest_key_metrics for bookValuePerShare.
    """
    a = averages.select("symbol", "latest_price_date", "latest_close_price", "_50day_avg_price",
                        "_200day_avg_price", "_5yr_avg_price")
    df = (eps.select("symbol", "exchangeShortName", "calendarYear", "ttm_eps", "_5yr_avg_eps")
          .join(a, "symbol")
          .join(metrics.select("symbol", "bookValuePerShare"), "symbol", "left"))
    cur = safe_div("_50day_avg_price", "ttm_eps")
    d200 = safe_div("_200day_avg_price", "ttm_eps")
    y5 = safe_div("_5yr_avg_price", "_5yr_avg_eps")
    df = (df.withColumn("current_pe_ratio", cur)
          .withColumn("_200day_pe_ratio", d200)
          .withColumn("_5year_pe_ratio", y5))
    final = mean_of_present([F.col("current_pe_ratio"), F.col("_200day_pe_ratio"),
                             F.col("_5year_pe_ratio")])
    df = df.withColumn("final_pe_ratio", final)
    df = df.withColumn("pbratio", safe_div("_50day_avg_price", "bookValuePerShare"))
    df = df.withColumn("ratio_pe_into_pb", F.col("final_pe_ratio") * F.col("pbratio"))
    return df.select("symbol", "exchangeShortName", "calendarYear", "ttm_eps", "_5yr_avg_eps",
                     "latest_price_date", "latest_close_price", "_50day_avg_price",
                     "_200day_avg_price", "_5yr_avg_price", "current_pe_ratio", "_200day_pe_ratio",
                     "_5year_pe_ratio", "final_pe_ratio", "bookValuePerShare", "pbratio",
                     "ratio_pe_into_pb")


def price_cashflow_ratios(cash_flow_latest: DataFrame, avg50: DataFrame, shares: DataFrame) -> DataFrame:
    """Market value at the 50-day mean price over the latest free and
    operating cash flow. A row needs a cash-flow year, prices and shares."""
    cf = cash_flow_latest.select("symbol", F.col("date").alias("latest_cash_flow_date"),
                                 "calendarYear", "freeCashFlow", "operatingCashFlow")
    df = (cf.join(avg50.select("symbol", "_50day_avg_price", "latest_price_date"), "symbol")
          .join(shares.select("symbol", "outstandingShares"), "symbol"))
    total = F.col("_50day_avg_price") * F.col("outstandingShares").cast("double")
    df = df.withColumn("outstanding_share_total_price", total)
    return df.select(
        "symbol", "latest_cash_flow_date", "calendarYear", "freeCashFlow", "operatingCashFlow",
        "_50day_avg_price", "latest_price_date", "outstandingShares", "outstanding_share_total_price",
        safe_div("outstanding_share_total_price", "freeCashFlow").alias("price_fcf_ratio"),
        safe_div("outstanding_share_total_price", "operatingCashFlow").alias("price_ocf_ratio"))


def graham_values(metrics: DataFrame, income_latest: DataFrame, balance_latest: DataFrame,
                  shares: DataFrame, multiplier: float = 22.5) -> DataFrame:
    """Graham number and net-net value per share.

    The vendor's value is used when present. Otherwise the Graham number is
    sqrt(22.5 * EPS * book value per share) when both are positive, and the
    net-net value is (current assets - total liabilities) / shares.
    """
    df = (metrics.select("symbol", "bookValuePerShare", "grahamNumber", "grahamNetNet")
          .join(income_latest.select("symbol", "eps"), "symbol", "left")
          .join(balance_latest.select("symbol", "totalCurrentAssets", "totalLiabilities"), "symbol", "left")
          .join(shares.select("symbol", "outstandingShares"), "symbol", "left"))
    eps, bv = F.col("eps"), F.col("bookValuePerShare")
    computed = F.when((eps > 0) & (bv > 0), F.sqrt(F.lit(multiplier) * eps * bv))
    netnet = safe_div(F.col("totalCurrentAssets") - F.col("totalLiabilities"), "outstandingShares")
    return df.select("symbol",
                     F.coalesce(F.col("grahamNumber"), computed).alias("grahamNumber"),
                     F.coalesce(F.col("grahamNetNet"), netnet).alias("grahamNetNet"))


def cap_label(cap: Column, bands: CapBands) -> Column:
    return (F.when(cap.isNull(), "unknown").when(cap >= bands.large, "large")
            .when(cap >= bands.mid, "mid").when(cap >= bands.small, "small").otherwise("micro"))


def market_cap_band(snapshots: DataFrame, bands: CapBands = CapBands(),
                    by_exchange: Sequence[tuple[str, CapBands]] = ()) -> DataFrame:
    """Size label per screened company; bands may differ by exchange since
    currencies differ (``by_exchange`` overrides the default bands)."""
    cap = F.col("marketCap")
    label = cap_label(cap, bands)
    for ex, b in reversed(list(by_exchange)):
        label = F.when(F.col("exchangeShortName") == ex.strip().upper(), cap_label(cap, b)).otherwise(label)
    return snapshots.select("symbol", "exchangeShortName", "marketCap", label.alias("company_cap"))


def dividend_summary(cash_flow_latest: DataFrame, income: DataFrame, shares: DataFrame,
                     averages: DataFrame, scope: DataFrame) -> DataFrame:
    """Per symbol in scope, from its latest cash-flow year: dividends paid
    (as a positive amount), the payout ratio over that year's net income
    (NULL without a profit), dividend per share and the yield in percent at
    the latest valid close. Amounts stay in the statement's currency."""
    paid = (-F.col("dividendsPaid")).cast("bigint")
    df = (cash_flow_latest.select("symbol", "calendarYear", paid.alias("dividends_paid"))
          .join(scope.select("symbol", "exchangeShortName"), "symbol")
          .join(income.select("symbol", "calendarYear", F.col("netIncome").alias("net_income")),
                ["symbol", "calendarYear"], "left")
          .join(shares.select("symbol", "outstandingShares"), "symbol", "left")
          .join(averages.select("symbol", "latest_close_price"), "symbol", "left"))
    ni = F.col("net_income")
    dps = safe_div("dividends_paid", "outstandingShares")
    return df.select(
        "symbol", "exchangeShortName", F.col("calendarYear").cast("int").alias("calendarYear"),
        "dividends_paid", "net_income",
        F.when(ni > 0, safe_div("dividends_paid", ni)).alias("payout_ratio"),
        "outstandingShares", dps.alias("dividend_per_share"), "latest_close_price",
        (safe_div(dps, F.col("latest_close_price")) * 100.0).alias("dividend_yield"))
