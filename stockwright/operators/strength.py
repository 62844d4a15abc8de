"""Financial strength and quality screens: the Piotroski F-score per stock
and fiscal year, and the earnings-yield and return-on-capital rank per
exchange (``magic_formula``).

The F-score is nine yes/no tests of profitability, funding and operating
efficiency, each fiscal year read against the fiscal year just before it:

- profitability: return on assets above 0, operating cash flow above 0,
  return on assets up, operating cash flow above net income;
- funding: debt to assets down, current ratio up, no new shares;
- efficiency: gross margin up, asset turnover up.

Returns on assets and turnover use year-end total assets, and leverage is
total debt over year-end total assets. A test whose inputs are missing (or
divide by zero) is NULL and scores 0; ``signals_known`` counts the tests
that could be decided.

Inputs are conformed statements, one row per (symbol, calendarYear), each
already hash-partitioned by that key from its own aggregate, so their join
adds no shuffle. The prior year is read with a lag over each symbol's
years: one shuffle by symbol, and every window group holds one symbol's
fiscal years (bounded by the history length, not by raw rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import safe_div
from stockwright.operators.conform import latest_year

KEY = ("symbol", "calendarYear")

# Statement columns the tests read; "date" limits rows to the as-of date.
INCOME_COLUMNS = ("date", "revenue", "grossProfit", "netIncome", "weightedAverageShsOut")
BALANCE_COLUMNS = ("date", "totalAssets", "totalCurrentAssets", "totalCurrentLiabilities", "totalDebt")
CASH_FLOW_COLUMNS = ("date", "operatingCashFlow")

SIGNALS = ("positive_roa", "positive_cfo", "roa_up", "cfo_above_income", "leverage_down",
           "current_ratio_up", "no_new_shares", "gross_margin_up", "asset_turnover_up")

# Ratios compared with the prior year.
_RATIOS = ("roa", "leverage", "current_ratio", "gross_margin", "asset_turnover", "shares")


def yearly_facts(income: DataFrame, balance: DataFrame, cash_flow: DataFrame, scope: DataFrame) -> DataFrame:
    """Per in-scope symbol and fiscal year present in all three statements:
    the ratios the tests compare."""
    years = (income.select(*KEY, "revenue", "grossProfit", "netIncome", "weightedAverageShsOut")
             .join(balance.select(*KEY, "totalAssets", "totalCurrentAssets", "totalCurrentLiabilities",
                                  "totalDebt"), list(KEY))
             .join(cash_flow.select(*KEY, "operatingCashFlow"), list(KEY))
             .join(scope.select("symbol", "exchangeShortName"), "symbol"))
    shares = F.col("weightedAverageShsOut")
    return years.select(
        *KEY, "exchangeShortName", "netIncome", "operatingCashFlow",
        safe_div("netIncome", "totalAssets").alias("roa"),
        safe_div("totalDebt", "totalAssets").alias("leverage"),
        safe_div("totalCurrentAssets", "totalCurrentLiabilities").alias("current_ratio"),
        safe_div("grossProfit", "revenue").alias("gross_margin"),
        safe_div("revenue", "totalAssets").alias("asset_turnover"),
        # A share count of 0 is a missing count, not a buyback of every share.
        F.when(shares > 0, shares).alias("shares"))


def fscore(income: DataFrame, balance: DataFrame, cash_flow: DataFrame, scope: DataFrame) -> DataFrame:
    """Per in-scope stock and fiscal year that follows a fiscal year with all
    three statements: the nine tests, how many could be decided, and the
    score (number passed, 0 to 9)."""
    facts = yearly_facts(income, balance, cash_flow, scope)
    w = Window.partitionBy("symbol").orderBy("calendarYear")
    with_prior = facts.select(
        "*", F.lag("calendarYear").over(w).alias("_prior_year"),
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in _RATIOS])
    paired = with_prior.where(F.col("_prior_year") == F.col("calendarYear") - 1)

    def up(c: str):
        return F.col(c) > F.col(f"_p_{c}")

    tests = {
        "positive_roa": F.col("roa") > 0,
        "positive_cfo": F.col("operatingCashFlow") > 0,
        "roa_up": up("roa"),
        "cfo_above_income": F.col("operatingCashFlow") > F.col("netIncome"),
        "leverage_down": F.col("leverage") < F.col("_p_leverage"),
        "current_ratio_up": up("current_ratio"),
        "no_new_shares": F.col("shares") <= F.col("_p_shares"),
        "gross_margin_up": up("gross_margin"),
        "asset_turnover_up": up("asset_turnover"),
    }
    scored = paired.select(*KEY, "exchangeShortName", *[e.alias(n) for n, e in tests.items()])
    known = sum((F.col(n).isNotNull().cast("int") for n in SIGNALS), F.lit(0))
    score = sum((F.coalesce(F.col(n), F.lit(False)).cast("int") for n in SIGNALS), F.lit(0))
    return scored.select("symbol", "exchangeShortName", "calendarYear", *SIGNALS,
                         known.alias("signals_known"), score.alias("f_score"))


# Statement columns the earnings-yield screen reads.
EBIT_COLUMNS = ("date", "operatingIncome")
NET_DEBT_COLUMNS = ("date", "netDebt")


def magic_formula(income: DataFrame, balance: DataFrame, metrics: DataFrame, snapshots: DataFrame,
                  scope: DataFrame) -> DataFrame:
    """Greenblatt's earnings-yield and return-on-capital screen, ranked
    within each exchange.

    Per in-scope non-ETF stock with a positive market cap in its latest
    snapshot: operating income of its latest fiscal year (EBIT), enterprise
    value (market cap plus that year's net debt), earnings yield (EBIT over
    enterprise value) and the vendor ROIC of its latest metrics year. Only
    stocks with positive EBIT and enterprise value and a known ROIC are
    ranked. Ranks are competition ranks within the exchange (ties share a
    rank): earnings yield and ROIC, highest first, then their sum, lowest
    first, as ``magic_rank``.

    ``income`` and ``balance`` are conformed statements with the columns
    above; ``metrics`` is each symbol's latest vendor year. The rank window
    holds one exchange's eligible stocks, bounded by its listings.
    """
    latest = latest_year(income.select(*KEY, "operatingIncome"))
    debt = balance.select(*KEY, "netDebt")
    universe = (scope.select("symbol", "exchangeShortName")
                .join(snapshots.where(~F.col("isEtf") & (F.col("marketCap") > 0)).select("symbol", "marketCap"),
                      "symbol"))
    df = (universe.join(latest, "symbol").join(debt, list(KEY), "left")
          .join(metrics.select("symbol", "roic"), "symbol", "left"))
    ev = F.col("marketCap") + F.col("netDebt")
    df = df.select("symbol", "exchangeShortName", "calendarYear", F.col("operatingIncome").alias("ebit"),
                   ev.alias("enterprise_value"), safe_div("operatingIncome", ev).alias("earnings_yield"),
                   F.col("roic").cast("double").alias("roic"))
    ok = df.where((F.col("ebit") > 0) & (F.col("enterprise_value") > 0) & F.col("roic").isNotNull())
    by_ex = Window.partitionBy("exchangeShortName")
    ranked = ok.select(
        "*", F.rank().over(by_ex.orderBy(F.col("earnings_yield").desc())).alias("earnings_yield_rank"),
        F.rank().over(by_ex.orderBy(F.col("roic").desc())).alias("roic_rank"))
    combined = F.col("earnings_yield_rank") + F.col("roic_rank")
    return ranked.select("*", combined.alias("combined_rank"),
                         F.rank().over(by_ex.orderBy(combined)).alias("magic_rank"))


# Weights of Altman's five ratios, and the scores that part distress, grey zone and safety.
Z_WEIGHTS = (1.2, 1.4, 3.3, 0.6, 1.0)
Z_DISTRESS, Z_SAFE = 1.81, 2.99


def altman_z_score(income: DataFrame, balance: DataFrame, detail: DataFrame, valid: DataFrame,
                   mismatches: DataFrame) -> DataFrame:
    """Altman's Z-score of bankruptcy risk per symbol and fiscal year that all three statements cover.

    The ratios are working capital, retained earnings, EBIT, market value (over liabilities) and revenue, each over
    total assets. The market value takes the last valid close up to the balance sheet's date; it is NULL for
    ``mismatches`` (symbol, calendarYear), whose figures are in another currency than the price. A missing ratio leaves the
    score NULL.

    Prices and balance-sheet dates of a symbol go through one window in order of their dates, so each
    date finds its close without a range join.
    """
    dated = balance.where(F.col("date").isNotNull()).select("symbol", "date", "calendarYear", F.lit(None).cast("double").alias("close"))
    order = Window.partitionBy("symbol").orderBy("date", F.col("calendarYear").isNotNull())
    closes = (valid.select("symbol", "date", F.lit(None).cast("int").alias("calendarYear"), "close").unionByName(dated)
              .withColumn("close", F.last("close", True).over(order)).where(F.col("calendarYear").isNotNull())
              .select(*KEY, "close"))
    other = mismatches.select(*KEY, F.lit(True).alias("foreign"))
    df = (income.select(*KEY, "revenue", (F.col("ebitda") - F.col("depreciationAndAmortization")).alias("ebit"),
                        F.expr("nullif(weightedAverageShsOut, 0)").alias("shares"))
          .join(balance.drop("date", "date_added"), list(KEY)).join(detail.select(*KEY, "retainedEarnings"), list(KEY))
          .join(closes, list(KEY), "left").join(other, list(KEY), "left"))
    value = F.when(F.col("foreign").isNull(), F.col("shares") * F.col("close"))
    parts = {"x1": safe_div(F.col("totalCurrentAssets") - F.col("totalCurrentLiabilities"), "totalAssets"),
             "x2": safe_div("retainedEarnings", "totalAssets"), "x3": safe_div("ebit", "totalAssets"),
             "x4": safe_div(value, "totalLiabilities"), "x5": safe_div("revenue", "totalAssets")}
    score = sum((w * F.col(x) for w, x in zip(Z_WEIGHTS, parts)), F.lit(0.0))
    z = F.col("z_score")
    zone = F.when(z > Z_SAFE, "safe").when(z < Z_DISTRESS, "distress").when(z.isNotNull(), "grey")
    return (df.select(*KEY, *[c.alias(x) for x, c in parts.items()]).withColumn("z_score", score).withColumn("zone", zone))
