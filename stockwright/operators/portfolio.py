"""Holdings: valuation, return against a benchmark index, and strategy
rebalancing.

Amounts stay in each exchange's own currency, so every total is per
exchange; nothing is summed across exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.config import as_date
from stockwright.functions import norm_upper, points, safe_div, years_before
from stockwright.operators.analysis import VALUE_LABELS


def holding_lots(raw: DataFrame) -> DataFrame:
    """Holding lots with a trimmed join key and an ``active`` flag.

    A lot is active when latest_price is neither NULL nor 0 (sold or
    delisted lots are priced 0 or NULL).
    """
    lp = F.col("latest_price")
    return raw.select(
        "stock", "symbol", "exchange", "quantity", "investment_price", "latest_price",
        F.trim("symbol").alias("_symbol"), norm_upper("exchange").alias("_exchange"),
        (lp.isNotNull() & (lp != 0)).alias("active"))


def active_positions(lots: DataFrame) -> DataFrame:
    """Active lots with a symbol, combined per symbol: exchange, quantity,
    cost (quantity * buy price) and market value (quantity * latest price)."""
    act = lots.where(F.col("active") & F.col("_symbol").isNotNull())
    return act.groupBy(F.col("_symbol").alias("symbol")).agg(
        F.min("_exchange").alias("exchange"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("quantity") * F.col("investment_price")).alias("cost"),
        F.sum(F.col("quantity") * F.col("latest_price")).alias("market_value"))


def holdings_valuation(lots: DataFrame) -> DataFrame:
    """Per active holding: cost, market value, gain, gain percent and weight
    within its exchange (weights of an exchange sum to 1)."""
    pos = active_positions(lots)
    totals = pos.groupBy("exchange").agg(F.sum("market_value").alias("_total"))
    df = pos.join(totals, "exchange", "left")
    gain = F.col("market_value") - F.col("cost")
    return df.select("symbol", "exchange", "quantity", "cost", "market_value", gain.alias("gain"),
                     (safe_div(gain, "cost") * 100.0).alias("gain_pct"),
                     safe_div("market_value", "_total").alias("weight"))


def portfolio_vs_benchmark(lots: DataFrame, returns: DataFrame, index_symbol: str) -> DataFrame:
    """Cost-weighted annual return of active holdings per exchange and year
    against the index's annual return that year.

    ``returns`` is annual returns (symbol, year, rate_of_return) of any
    symbol with prices.
    """
    pos = active_positions(lots).select("symbol", "exchange", "cost")
    r = returns.select("symbol", "year", "rate_of_return").where(F.col("rate_of_return").isNotNull())
    df = pos.join(r, "symbol")
    out = df.groupBy("exchange", "year").agg(
        safe_div(F.sum(F.col("cost") * F.col("rate_of_return")), F.sum("cost")).alias("portfolio_return"),
        F.count(F.lit(1)).cast("bigint").alias("holdings_used"))
    idx = r.where(F.col("symbol") == index_symbol).select("year", F.col("rate_of_return").alias("index_return"))
    out = out.join(idx, "year", "left")
    return out.select("exchange", "year", "portfolio_return", "index_return",
                      (F.col("portfolio_return") - F.col("index_return")).alias("excess_return"),
                      "holdings_used")



def portfolio_risk(lots: DataFrame, valid: DataFrame, index_symbol: str, as_of, years: int = 5,
                   periods: int = 252) -> DataFrame:
    """Daily risk of the active holdings of each exchange against the index,
    over the ``years`` up to ``as_of``.

    Each day's portfolio return is the cost-weighted mean of the daily
    returns of the holdings that have one that day (weights renormalised
    over them). Days on which the index has no return are left out. Per
    exchange: days used, annualised return and volatility (in percent) of
    the portfolio and of the index, beta (sample covariance over the
    index's sample variance), correlation, tracking error (annualised
    deviation of the daily excess) and information ratio (annualised mean
    excess over the tracking error).

    ``valid`` is (symbol, date, close) of valid closes of any symbol. A
    return needs the previous valid close in the span to be positive. The
    daily returns come from one window per symbol; the holdings join is on
    symbol, the daily portfolio return is one aggregate by exchange and day
    (partial before the shuffle), and the index side is at most one row per
    day.
    """
    d = as_date(as_of)
    span = valid.where((F.col("date") > F.lit(years_before(d, years))) & (F.col("date") <= F.lit(d)))
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    rets = (span.select("symbol", "date", F.when(prev > 0, F.col("close") / prev - 1.0).alias("r"))
            .where(F.col("r").isNotNull()))
    pos = active_positions(lots).select("symbol", "exchange", "cost")
    daily = rets.join(pos, "symbol").groupBy("exchange", "date").agg(
        safe_div(F.sum(F.col("cost") * F.col("r")), F.sum("cost")).alias("p"))
    idx = rets.where(F.col("symbol") == index_symbol).select("date", F.col("r").alias("i"))
    both = daily.join(idx, "date").where(F.col("p").isNotNull())
    excess = F.col("p") - F.col("i")
    stats = both.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("p").alias("_mp"), F.stddev_samp("p").alias("_sp"),
        F.avg("i").alias("_mi"), F.stddev_samp("i").alias("_si"),
        F.covar_samp("p", "i").alias("_cov"), F.var_samp("i").alias("_vi"), F.corr("p", "i").alias("correlation"),
        F.avg(excess).alias("_me"), F.stddev_samp(excess).alias("_se"))
    root_n = float(periods) ** 0.5
    return stats.select(
        "exchange", "days",
        (F.col("_mp") * periods * 100.0).alias("annual_return_pct"),
        (F.col("_sp") * root_n * 100.0).alias("annual_volatility_pct"),
        (F.col("_mi") * periods * 100.0).alias("index_annual_return_pct"),
        (F.col("_si") * root_n * 100.0).alias("index_annual_volatility_pct"),
        safe_div("_cov", "_vi").alias("beta"), "correlation",
        (F.col("_se") * root_n * 100.0).alias("tracking_error_pct"),
        (safe_div("_me", "_se") * root_n).alias("information_ratio"))


def strategy_scores(score: DataFrame, analysis: DataFrame, strategy: str) -> DataFrame:
    """(symbol, score) for a strategy: fundamental_score, growth_score, or
    the points of the six value labels."""
    if strategy == "fundamental":
        return score.select("symbol", F.col("fundamental_score").cast("int").alias("score"))
    if strategy == "growth":
        return score.select("symbol", F.col("growth_score").cast("int").alias("score"))
    if strategy == "value":
        total = F.lit(0)
        for c in VALUE_LABELS:
            total = total + points(c)
        return analysis.select("symbol", total.cast("int").alias("score"))
    raise ValueError(f"unknown strategy {strategy!r}: use fundamental, growth or value")


def strategy_rebalance(scores: DataFrame, view: DataFrame, lots: DataFrame, prices: DataFrame,
                       n: int = 10) -> DataFrame:
    """Equal-weight whole-share targets for the ``n`` best-scored stocks per
    exchange, sized from the exchange's current holding value, and the
    trades that reach them.

    The top-n window is a group limit, which Spark applies partially before
    the shuffle, so a large exchange does not pile all candidates into one
    task. ``prices`` supplies latest_close_price per symbol.
    """
    cand = (scores.where(F.col("score").isNotNull())
            .join(view.select("symbol", F.col("exchangeShortName").alias("exchange")), "symbol"))
    w = Window.partitionBy("exchange").orderBy(F.col("score").desc(), F.col("symbol"))
    top = cand.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
    pos = active_positions(lots).where(F.col("exchange").isNotNull())
    value = pos.groupBy("exchange").agg(F.sum("market_value").alias("_value"))
    px = prices.select("symbol", "latest_close_price")
    top = top.join(value, "exchange", "left").join(px, "symbol", "left")
    p = F.col("latest_close_price")
    target = F.when(p.isNull() | (p <= 0), F.lit(0)).otherwise(
        F.floor(F.coalesce(F.col("_value"), F.lit(0.0)) / F.lit(float(n)) / p))
    top = top.select("exchange", "symbol", target.cast("bigint").alias("target_quantity"))
    held = pos.select("exchange", "symbol", F.col("quantity").alias("current_quantity"))
    df = top.join(held, ["exchange", "symbol"], "full")
    df = df.join(scores.select("symbol", "score"), "symbol", "left")
    cur = F.coalesce(F.col("current_quantity"), F.lit(0)).cast("bigint")
    tgt = F.coalesce(F.col("target_quantity"), F.lit(0)).cast("bigint")
    return df.select("exchange", "symbol", F.col("score").cast("int").alias("score"),
                     cur.alias("current_quantity"), tgt.alias("target_quantity"),
                     (tgt - cur).alias("trade"))


def holdings_attribution(lots: DataFrame, returns: DataFrame, index_symbol: str) -> DataFrame:
    """Per active holding and year: its cost weight among the exchange's
    holdings with a return that year, its annual return, its contribution
    (weight times return; contributions of an exchange and year sum to the
    portfolio return) and its contribution to the excess over the index."""
    pos = active_positions(lots).select("symbol", "exchange", "cost")
    r = returns.select("symbol", "year", "rate_of_return").where(F.col("rate_of_return").isNotNull())
    df = pos.join(r, "symbol")
    totals = df.groupBy("exchange", "year").agg(F.sum("cost").alias("_total"))
    idx = r.where(F.col("symbol") == index_symbol).select("year", F.col("rate_of_return").alias("_index"))
    df = df.join(totals, ["exchange", "year"]).join(idx, "year", "left")
    weight = safe_div("cost", "_total")
    return df.select(
        "exchange", "year", "symbol", weight.alias("weight"), "rate_of_return",
        (weight * F.col("rate_of_return")).alias("contribution"),
        (weight * (F.col("rate_of_return") - F.col("_index"))).alias("excess_contribution"))


SIGNALS = ("fundamental_signal", "growth_signal", "main_param_signal")


def signal_changes(before: DataFrame, after: DataFrame, lots: DataFrame) -> DataFrame:
    """Company scores of two dates side by side, one row per stock scored at either: 'new', 'gone', 'changed' if a
    signal differs, else 'same'; and whether the stock is held."""
    sides = [df.select("symbol", F.lit(True).alias(f"in_{when}"), *[F.col(c).alias(f"{c}_{when}") for c in (*SIGNALS, "total_score")])
             for df, when in ((before, "before"), (after, "after"))]
    held = active_positions(lots).select("symbol", F.lit(True).alias("held"))
    differs = F.lit(False)
    for c in SIGNALS:
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    change = (F.when(F.col("in_before").isNull(), "new").when(F.col("in_after").isNull(), "gone")
              .when(differs, "changed").otherwise("same"))
    return sides[0].join(sides[1], "symbol", "full").join(held, "symbol", "left").select(
        "symbol", change.alias("change"), F.coalesce("held", F.lit(False)).alias("held"),
        *[f"{c}_{when}" for c in (*SIGNALS, "total_score") for when in ("before", "after")],
        (F.col("total_score_after") - F.col("total_score_before")).alias("score_change"))
