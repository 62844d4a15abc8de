"""Discounted cash flow: five-year projection, terminal value (Gordon
growth), present values, fair value per share, the implied growth rate at
the live price, and the blended fair price.

Rates arrive in percent and are divided by 100 here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import int_year, safe_div

YEARS = (1, 2, 3, 4, 5)


def fcf_projection(fcf: DataFrame, wacc_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Free cash flow grown at its CAGR for five years and a terminal value
    yr5 * (1 + t) / (r - t), NULL unless the WACC r exceeds GDP growth t."""
    df = (fcf.select("symbol", "exchangeShortName", "calendarYear",
                     F.col("recent_free_cash_flow").alias("current_fcf"), "fcf_cagr")
          .join(wacc_df.select("symbol", "wacc"), "symbol")
          .join(rates.select("exchangeShortName", "gdp"), "exchangeShortName", "left"))
    g = F.col("fcf_cagr") / 100.0
    r = F.col("wacc") / 100.0
    t = F.col("gdp") / 100.0
    for n in YEARS:
        df = df.withColumn(f"yr{n}_prog_fcf", F.col("current_fcf").cast("double") * F.pow(1.0 + g, float(n)))
    tv = F.when(r > t, F.col("yr5_prog_fcf") * (1.0 + t) / (r - t))
    return df.select("symbol", "exchangeShortName", "calendarYear", "current_fcf", "fcf_cagr",
                     *[f"yr{n}_prog_fcf" for n in YEARS], "wacc", tv.alias("terminal_value"))


def dcf_valuation(projection: DataFrame, shares: DataFrame) -> DataFrame:
    """Present values of the projected flows and terminal value at the
    WACC, their sum, and that sum per outstanding share. No net debt is
    subtracted."""
    df = projection.join(shares.select("symbol", "outstandingShares"), "symbol", "left")
    r = F.col("wacc") / 100.0
    for n in YEARS:
        df = df.withColumn(f"pv_fcf_yr{n}", F.col(f"yr{n}_prog_fcf") / F.pow(1.0 + r, float(n)))
    df = df.withColumn("pv_fcf_terminal_value", F.col("terminal_value") / F.pow(1.0 + r, 5.0))
    parts = [F.col(f"pv_fcf_yr{n}") for n in YEARS] + [F.col("pv_fcf_terminal_value")]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    df = df.withColumn("todays_value", total)
    return df.select("symbol", "exchangeShortName", "calendarYear", "current_fcf", "wacc",
                     *[f"pv_fcf_yr{n}" for n in YEARS], "pv_fcf_terminal_value", "todays_value",
                     "outstandingShares",
                     safe_div("todays_value", "outstandingShares").alias("dcf_fair_value"))


def dcf_value_at(g: Column, fcf: Column, r: Column, t: Column, shares: Column) -> Column:
    """Fair value per share for growth fraction g, WACC r and GDP growth t."""
    pv = F.lit(0.0)
    for n in YEARS:
        pv = pv + fcf * F.pow(1.0 + g, float(n)) / F.pow(1.0 + r, float(n))
    tv = fcf * F.pow(1.0 + g, 5.0) * (1.0 + t) / (r - t) / F.pow(1.0 + r, 5.0)
    return (pv + tv) / shares


def implied_growth_rate(dcf: DataFrame, rates: DataFrame, prices: DataFrame,
                        lo: float = -0.5, hi: float = 1.0, steps: int = 80,
                        tolerance: float = 1e-6) -> DataFrame:
    """Growth fraction g in [lo, hi] at which the DCF fair value equals the
    live price, found by bisection inside one higher-order ``aggregate``
    expression (so it runs per row in the JVM). The value rises with g when
    the current free cash flow is positive, so the root is unique; NULL when
    the flow is not positive, WACC does not exceed GDP growth, an input is
    missing or the price is out of reach within the range.
    """
    df = (dcf.select("symbol", "exchangeShortName", "current_fcf", "wacc", "outstandingShares")
          .join(rates.select("exchangeShortName", "gdp"), "exchangeShortName", "left")
          .join(prices.select("symbol", F.col("latest_close_price").alias("live_price")), "symbol"))
    fcf = F.col("current_fcf").cast("double")
    r = F.col("wacc") / 100.0
    t = F.col("gdp") / 100.0
    sh = F.col("outstandingShares").cast("double")
    price = F.col("live_price")

    def value(g):
        return dcf_value_at(g, fcf, r, t, sh)

    ok = (fcf > 0) & (r > t) & (sh > 0) & price.isNotNull()
    in_range = (value(F.lit(lo)) <= price) & (value(F.lit(hi)) >= price)
    start = F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = value(mid) < price
        return F.struct(F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(below, acc["hi"]).otherwise(mid).alias("hi"))

    root = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)
    df = df.withColumn("_g", F.when(ok & in_range, (root["lo"] + root["hi"]) / 2.0))
    close = F.abs(value(F.col("_g")) - price) <= F.lit(tolerance) * F.abs(price)
    return df.select("symbol", "live_price", F.when(close, F.col("_g")).alias("implied_growth"))


def fair_price(view: DataFrame, dcf: DataFrame) -> DataFrame:
    """DCF fair value, its mean with the Graham number (skipping NULLs), and
    that mean over the live price."""
    df = view.select("symbol", "grahamNumber", F.col("latest_close_price").alias("live_price")).join(
        dcf.select("symbol", F.col("dcf_fair_value").alias("fair_value")), "symbol", "left")
    fv, gn = F.col("fair_value"), F.col("grahamNumber")
    avg = (F.when(fv.isNotNull() & gn.isNotNull(), (fv + gn) / 2.0)
           .when(fv.isNotNull(), fv).when(gn.isNotNull(), gn))
    df = df.withColumn("avg_fair_price", avg)
    return df.select("symbol", "fair_value", "grahamNumber", "avg_fair_price", "live_price",
                     safe_div("avg_fair_price", "live_price").alias("fair_price_over_live_price"))


def valuation_history(valid: DataFrame, income_raw: DataFrame, mismatches: DataFrame) -> DataFrame:
    """P/E and price to sales of every symbol and day, on the annual result that was published before that day.

    Of the results filed before a day the one of the latest fiscal year counts, and of those the one filed last, so
    a restatement counts from its own filing on. Results filed later never change a day's row. Days before
    the first filing have none. ``mismatches`` (symbol, calendarYear) names results in another currency than the
    price, which give no ratio. A loss gives a negative P/E.

    A symbol's filings, one per fiscal year and filing day, travel as one short list next to its prices, so the
    prices are shuffled once and each day looks its result up in the list.
    """
    order = ["date_added", "acceptedDate", "eps", "revenue", "weightedAverageShsOut"]
    filings = (income_raw.where(F.col("fillingDate").isNotNull())
               .groupBy("symbol", int_year("calendarYear").alias("fiscal_year"), F.col("fillingDate").alias("filed"))
               .agg(F.max(F.struct(*order)).alias("r")))
    other = mismatches.select("symbol", F.col("calendarYear").alias("fiscal_year"), F.lit(True).alias("foreign"))
    lists = (filings.join(other, ["symbol", "fiscal_year"], "left").groupBy("symbol")
             .agg(F.collect_list(F.struct("fiscal_year", "filed", "r", "foreign")).alias("results")))
    known = F.array_max(F.filter("results", lambda r: r["filed"] < F.col("date")))
    days = (valid.join(lists, "symbol").select("symbol", "date", "close", known.alias("k")).where(F.col("k").isNotNull()))
    own = F.col("k.foreign").isNull()
    sales = F.when(F.col("k.r.weightedAverageShsOut") != 0, F.col("close") * F.col("k.r.weightedAverageShsOut"))
    return days.select("symbol", "date", "close", "k.fiscal_year", "k.filed",
                       F.when(own, safe_div("close", "k.r.eps")).alias("pe_ratio"),
                       F.when(own, safe_div(sales, "k.r.revenue")).alias("price_to_sales"))
