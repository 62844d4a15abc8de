"""Cost of capital per symbol: expected return, CAPM cost of equity, cost of
debt, book capital structure and WACC. Rates are in percent.

The formulas follow textbook practice (Sharpe 1964 for CAPM; Modigliani and
Miller for the weighted cost of capital); every constant is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.config import Probabilities
from stockwright.functions import safe_div


def expected_return(volatility: DataFrame, p: Probabilities = Probabilities()) -> DataFrame:
    """Probability-weighted return over three scenarios: the mean, the mean
    plus one deviation and the mean minus one deviation."""
    avg, sd = F.col("avg_return"), F.col("volatility")
    exp = (F.lit(p.true) * avg + F.lit(p.positive) * (avg + sd) + F.lit(p.negative) * (avg - sd))
    return volatility.select(
        "symbol", "latest_price_date", avg.alias("true_avg_return"), sd.alias("std_dev"),
        F.lit(p.true).cast("double").alias("probability_true"),
        F.lit(p.positive).cast("double").alias("probability_positive"),
        F.lit(p.negative).cast("double").alias("probability_negative"),
        exp.alias("expected_rate_of_return"))


def cost_of_equity(expected: DataFrame, scope: DataFrame, rates: DataFrame, beta: DataFrame,
                   market_return: float | None = None) -> DataFrame:
    """CAPM: risk_free + beta * (expected - risk_free).

    ``rates`` is (exchangeShortName, risk_free_rate); ``beta`` is the latest
    screener beta per symbol. By default the symbol's own expected return is
    the premium's base; ``market_return`` replaces it when given.
    """
    df = (expected.select("symbol", "expected_rate_of_return")
          .join(scope.select("symbol", "exchangeShortName"), "symbol")
          .join(rates.select("exchangeShortName", "risk_free_rate"), "exchangeShortName")
          .join(beta.select("symbol", "beta"), "symbol", "left"))
    base = F.lit(float(market_return)) if market_return is not None else F.col("expected_rate_of_return")
    prem = base - F.col("risk_free_rate")
    return df.select(
        "symbol", "expected_rate_of_return", "risk_free_rate", prem.alias("equity_risk_premium"),
        "beta", F.when(F.col("beta").isNotNull(), F.col("risk_free_rate") + F.col("beta") * prem)
        .alias("cost_of_equity"))


def cost_of_debt(income: DataFrame, balance: DataFrame) -> DataFrame:
    """EBIT, effective tax rate (clamped to 0..1, 0 without a pre-tax
    profit, NULL when the tax expense is) and after-tax cost of debt in percent (0 without debt) for each
    symbol's latest year present in both statements."""
    inc = income.select("symbol", "calendarYear", "date", "ebitda", "depreciationAndAmortization",
                        "incomeBeforeTax", "incomeTaxExpense", "interestExpense")
    bal = balance.select("symbol", "calendarYear", "totalDebt")
    joined = inc.join(bal, ["symbol", "calendarYear"])
    cols = [c for c in joined.columns if c != "symbol"]
    latest = joined.groupBy("symbol").agg(
        F.max_by(F.struct(*cols), "calendarYear").alias("_m")).select("symbol", "_m.*")
    ibt = F.col("incomeBeforeTax")
    raw_tax = safe_div("incomeTaxExpense", "incomeBeforeTax")
    tax = F.when(ibt.isNull() | (ibt <= 0), F.lit(0.0)).when(
        raw_tax.isNotNull(), F.least(F.greatest(raw_tax, F.lit(0.0)), F.lit(1.0)))
    debt = F.col("totalDebt")
    atcd = F.when(debt.isNull() | (debt <= 0), F.lit(0.0)).otherwise(
        100.0 * safe_div("interestExpense", "totalDebt") * (1.0 - F.col("effective_tax_rate")))
    return (latest.withColumn("effective_tax_rate", tax)
            .select("symbol", F.col("calendarYear").cast("int").alias("calendarYear"), "date",
                    (F.col("ebitda") - F.col("depreciationAndAmortization")).cast("bigint").alias("ebit"),
                    "effective_tax_rate", atcd.alias("after_tax_cost_of_debt")))


def capital_structure(balance_latest: DataFrame) -> DataFrame:
    """Book debt and equity weights of capital and debt to equity for each
    symbol's latest year; NULL when equity is not positive or debt is NULL."""
    d = F.col("totalDebt").cast("double")
    e = F.col("totalStockholdersEquity").cast("double")
    ok = d.isNotNull() & e.isNotNull() & (e > 0)
    return balance_latest.select(
        "symbol", F.col("calendarYear").cast("int").alias("calendarYear"), "date",
        F.when(ok, safe_div(d, d + e)).alias("debt_to_capitalization"),
        F.when(ok, safe_div(e, d + e)).alias("equity_to_capitalization"),
        F.when(ok, safe_div(d, e)).alias("debt_to_equity_ratio"))


def wacc(structure: DataFrame, equity: DataFrame, debt: DataFrame) -> DataFrame:
    """Weighted average cost of capital in percent from book weights."""
    df = (structure.select("symbol", "date", "debt_to_capitalization", "equity_to_capitalization")
          .join(equity.select("symbol", "cost_of_equity"), "symbol")
          .join(debt.select("symbol", "after_tax_cost_of_debt"), "symbol"))
    w = (F.col("equity_to_capitalization") * F.col("cost_of_equity")
         + F.col("debt_to_capitalization") * F.col("after_tax_cost_of_debt"))
    return df.select("symbol", "date", "debt_to_capitalization", "equity_to_capitalization",
                     "cost_of_equity", "after_tax_cost_of_debt", w.alias("wacc"))
