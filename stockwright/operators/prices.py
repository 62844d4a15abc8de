"""Per-symbol price facts: moving averages, crosses, returns and risk.

Inputs are clean daily prices (one row per symbol and day, see
``conform.clean_prices``). Because a symbol has at most one row per calendar
day, every per-symbol window here is bounded by the length of its history,
not by how many copies the raw loads held.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.config import DEFAULT_INDEX_SYMBOL, as_date
from stockwright.functions import safe_div, years_before


def mean_close(cond) -> Column:
    """Mean close over the rows meeting ``cond``. A flat run of closes gives
    that close exactly (not a sum-and-divide approximation of it), so two
    windows over a constant price compare equal."""
    c = F.when(cond, F.col("close"))
    lo, hi = F.min(c), F.max(c)
    return F.when(lo == hi, lo).otherwise(F.avg(c))


def year_ends(as_of=None, years: int = 5) -> Column:
    """Aggregate of a symbol's closes: the first and last (date, close) of each year that ``annual_returns`` covers, NULL
    for a year without one. Its annual returns over these rows are those over all."""
    lo, hi = return_years(as_of, years)
    day = F.struct("date", "close")
    return F.array(*[end(F.when(F.year("date") == y, day)) for y in range(lo, hi + 1) for end in (F.min, F.max)])


def price_averages(valid: DataFrame, as_of=None, short: int = 50, long: int = 200, with_year_ends: bool = False) -> DataFrame:
    """Latest close and the 50-day, 200-day and five-year mean closes with
    the days used, in one pass: one window numbering days newest first, then
    one aggregate with conditional means. ``valid`` holds valid closes up to
    ``as_of`` (symbol, date, close, plus any carried columns such as
    exchangeShortName). ``with_year_ends`` adds the column ``year_ends``, for annual returns from the same pass.
    """
    d = as_date(as_of)
    start5 = years_before(d, 5)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    ranked = valid.withColumn("_rn", F.row_number().over(w))
    in5 = F.col("date") > F.lit(start5)
    carry = [c for c in valid.columns if c not in ("symbol", "date", "close")]
    aggs = [F.first(c).alias(c) for c in carry]
    aggs += [F.max_by(F.struct("date", "close"), "date").alias("_last")]
    more = ["year_ends"] if with_year_ends else []
    aggs += [year_ends(d).alias(c) for c in more]
    for name, days, cond in (("_50day_avg_price", "days_50", F.col("_rn") <= short),
                             ("_200day_avg_price", "days_200", F.col("_rn") <= long),
                             ("_5yr_avg_price", "days_5y", in5)):
        aggs += [mean_close(cond).alias(name), F.count(F.when(cond, 1)).alias(days)]
    out = ranked.groupBy("symbol").agg(*aggs)
    return out.select(
        "symbol", *carry,
        F.col("_last.date").alias("latest_price_date"),
        F.col("_last.close").alias("latest_close_price"),
        "_50day_avg_price", F.col("days_50").cast("bigint").alias("days_50"),
        "_200day_avg_price", F.col("days_200").cast("bigint").alias("days_200"),
        "_5yr_avg_price", F.col("days_5y").cast("bigint").alias("days_5y"), *more)


def avg_price(averages: DataFrame, which: str) -> DataFrame:
    """One of the three average tables from ``price_averages``."""
    col, days = {"50d": ("_50day_avg_price", "days_50"),
                 "200d": ("_200day_avg_price", "days_200"),
                 "5y": ("_5yr_avg_price", "days_5y")}[which]
    return averages.select("symbol", "exchangeShortName", "latest_price_date",
                           "latest_close_price", col, F.col(days).alias("days_considered"))


def golden_death_cross(averages: DataFrame, band: float = 0.10) -> DataFrame:
    """Gap between the 50-day and 200-day means, a near-cross flag when the
    50-day mean lies within ``band`` of the 200-day mean (ends included) and
    the direction: golden (50 above 200), death (below) or level."""
    a50, a200 = F.col("_50day_avg_price"), F.col("_200day_avg_price")
    down, up = a200 * (1 - band), a200 * (1 + band)
    diff = a50 - a200
    return averages.where(a50.isNotNull() & a200.isNotNull()).select(
        "symbol", "exchangeShortName", "latest_price_date",
        F.col("days_50").alias("days_consider_50"), "_50day_avg_price",
        F.col("days_200").alias("days_consider_200"), "_200day_avg_price",
        down.alias("_10percentDownOf_200day"), up.alias("_10percentUpOf_200day"),
        F.when((a50 >= down) & (a50 <= up), "Y").otherwise("N").alias("near_to_golden_death_cross"),
        diff.alias("price_difference"),
        (safe_div(diff, a200) * 100.0).alias("percent_diff_in_50_200_price"),
        F.when(diff > 0, "golden").when(diff < 0, "death").otherwise("level").alias("note"))


def return_years(as_of=None, years: int = 5) -> tuple[int, int]:
    """First and last calendar year of the returns: the ``years`` before year(as_of)."""
    d = as_date(as_of)
    return d.year - years, d.year - 1


def annual_returns(valid: DataFrame, as_of=None, years: int | None = 5) -> DataFrame:
    """Percent return per symbol and calendar year, from the year's first
    valid close to its last (not from the prior year's close).

    With ``years`` set, only the ``years`` calendar years before year(as_of);
    the filter is a date range so it reaches the Parquet scan.
    """
    df = valid
    if years is not None:
        lo, hi = return_years(as_of, years)
        df = df.where((F.col("date") >= F.lit(dt.date(lo, 1, 1)))
                      & (F.col("date") <= F.lit(dt.date(hi, 12, 31))))
    carry = [c for c in valid.columns if c not in ("symbol", "date", "close")]
    out = df.groupBy("symbol", F.year("date").alias("year")).agg(
        *[F.first(c).alias(c) for c in carry],
        F.max("date").alias("latest_date"),
        F.min_by("close", "date").alias("_first"),
        F.max_by("close", "date").alias("_last"))
    ror = safe_div(F.col("_last") - F.col("_first"), F.col("_first")) * 100.0
    return out.select("symbol", *carry, F.col("year").cast("int").alias("year"), "latest_date",
                      ror.alias("rate_of_return"))


def ytd_running_return(valid: DataFrame, as_of=None, years: int = 5) -> DataFrame:
    """Per symbol and trading day, the running percent return since the
    year's first valid close, over the ``years`` calendar years before year(as_of)."""
    lo, hi = return_years(as_of, years)
    df = valid.where((F.col("date") >= F.lit(dt.date(lo, 1, 1)))
                     & (F.col("date") <= F.lit(dt.date(hi, 12, 31))))
    df = df.withColumn("year", F.year("date").cast("int"))
    w = Window.partitionBy("symbol", "year").orderBy("date")
    first = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ret = safe_div(F.col("close") - first, first) * 100.0
    carry = [c for c in valid.columns if c not in ("symbol", "date", "close")]
    return df.select("symbol", *carry, "year", "date", "close", ret.alias("ytd_return"))


def return_volatility(returns: DataFrame) -> DataFrame:
    """Mean and population standard deviation of annual returns per symbol."""
    return returns.groupBy("symbol").agg(
        F.max("latest_date").alias("latest_price_date"),
        F.avg("rate_of_return").alias("avg_return"),
        F.stddev_pop("rate_of_return").alias("volatility"),
        F.count("rate_of_return").cast("bigint").alias("count_of_years_considered"))


def daily_returns(valid: DataFrame) -> DataFrame:
    """Percent change from the previous valid close; a symbol's first valid
    day gives no row, and missing days are skipped, not filled."""
    w = Window.partitionBy("symbol").orderBy("date")
    prev_close = F.lag("close").over(w)
    prev_date = F.lag("date").over(w)
    out = valid.select("symbol", "date", "close", prev_date.alias("prev_date"),
                       prev_close.alias("_prev"))
    return out.where(F.col("prev_date").isNotNull()).select(
        "symbol", "date", "prev_date", "close",
        ((safe_div("close", "_prev") - 1.0) * 100.0).alias("daily_return"))


def max_drawdown(valid: DataFrame, as_of=None, years: int = 5) -> DataFrame:
    """Largest peak-to-trough fall of the close per symbol over the
    ``years`` up to ``as_of``, with the trough and its peak.

    One running window per symbol carries the running peak (highest close
    so far, earliest day on ties); one aggregate keeps the deepest fall
    (earliest day on ties).
    """
    d = as_date(as_of)
    df = valid.where((F.col("date") > F.lit(years_before(d, years))) & (F.col("date") <= F.lit(d))
                     & (F.col("close") > 0))
    w = (Window.partitionBy("symbol").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Highest close so far; among equal highs the earliest day (greatest -days).
    peak = F.max(F.struct(F.col("close").alias("c"),
                          (-F.unix_date("date")).alias("nd"), F.col("date").alias("d"))).over(w)
    df = df.withColumn("_p", peak)
    dd = (1.0 - F.col("close") / F.col("_p.c")) * 100.0
    df = df.withColumn("_dd", dd)
    best = F.max(F.struct(F.col("_dd").alias("dd"), (-F.unix_date("date")).alias("nd"),
                          F.col("date").alias("trough"), F.col("_p.d").alias("peak")))
    out = df.groupBy("symbol").agg(best.alias("_b"))
    return out.select("symbol", F.col("_b.dd").alias("max_drawdown_pct"),
                      F.col("_b.peak").alias("peak_date"), F.col("_b.trough").alias("trough_date"))


def returns_in_window(valid: DataFrame, as_of=None, years: int = 5) -> DataFrame:
    """Daily returns dated in the ``years`` up to ``as_of``. Of the closes before that only each symbol's last is kept,
    from which its first return is counted. ``valid`` is (symbol, date, close) of valid closes."""
    d = as_date(as_of)
    start = F.lit(years_before(d, years))
    last = (valid.where(F.col("date") <= start).groupBy("symbol").agg(F.max(F.struct("date", "close")).alias("p"))
            .select("symbol", "p.date", "p.close"))
    span = valid.where((F.col("date") > start) & (F.col("date") <= F.lit(d))).select("symbol", "date", "close")
    return daily_returns(span.unionByName(last)).where(F.col("date") > start)


def index_pairs(returns: DataFrame, index_symbol: str) -> DataFrame:
    """(symbol, date, _r, _m): each symbol's daily return and the index's on equal days.

    The index side holds one row per day of the window (at most 366 per
    year), a fixed bound, so it is broadcast; the other side streams."""
    idx = F.broadcast(returns.where(F.col("symbol") == index_symbol)
                      .select("date", F.col("daily_return").alias("_m")))
    return (returns.where(F.col("symbol") != index_symbol)
            .select("symbol", "date", F.col("daily_return").alias("_r")).join(idx, "date"))


def betas(pairs: DataFrame, min_days: int = 60) -> DataFrame:
    """Beta per symbol with at least ``min_days`` pairs."""
    out = pairs.groupBy("symbol").agg(
        F.covar_pop("_r", "_m").alias("_cov"), F.var_pop("_m").alias("_var"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"))
    return out.where((F.col("n_days") >= min_days) & (F.col("_var") != 0)).select(
        "symbol", safe_div("_cov", "_var").alias("beta"), "n_days")


def market_beta(valid: DataFrame, as_of=None, index_symbol: str = DEFAULT_INDEX_SYMBOL,
                years: int = 5, min_days: int = 60) -> DataFrame:
    """Beta of each symbol's daily returns against the index's on equal days."""
    return betas(index_pairs(returns_in_window(valid, as_of, years), index_symbol), min_days)


def momentum_signal(valid: DataFrame, as_of=None, lookback_months: int = 12, skip_months: int = 1) -> DataFrame:
    """Price momentum per symbol: the percent change from the latest valid
    close on or before as_of minus ``lookback_months`` to the latest on or
    before as_of minus ``skip_months`` (the last month is skipped, as is
    usual for momentum), and its rank within the exchange (1 = strongest).

    Both closes come from one conditional aggregate per symbol; the dates
    used are returned so stale histories are visible. NULL without both
    closes or with a start close that is not positive; NULL is not ranked.
    ``valid`` is (symbol, exchangeShortName, date, close) of valid closes.
    """
    d = as_date(as_of)
    end = F.add_months(F.lit(d), -skip_months)
    start = F.add_months(F.lit(d), -lookback_months)
    out = valid.groupBy("symbol").agg(
        F.first("exchangeShortName").alias("exchangeShortName"),
        F.max(F.when(F.col("date") <= start, F.struct("date", "close"))).alias("_s"),
        F.max(F.when(F.col("date") <= end, F.struct("date", "close"))).alias("_e"))
    s0, e0 = F.col("_s.close"), F.col("_e.close")
    mom = F.when(s0 > 0, (safe_div(e0, s0) - 1.0) * 100.0)
    out = out.select("symbol", "exchangeShortName", F.col("_s.date").alias("start_date"), s0.alias("start_close"),
                     F.col("_e.date").alias("end_date"), e0.alias("end_close"), mom.alias("momentum_pct"))
    w = (Window.partitionBy("exchangeShortName", F.col("momentum_pct").isNull())
         .orderBy(F.col("momentum_pct").desc(), "symbol"))
    rank = F.when(F.col("momentum_pct").isNotNull(), F.row_number().over(w)).cast("int")
    return out.select("*", rank.alias("momentum_rank"))


def market_breadth(valid: DataFrame, days: int = 50) -> DataFrame:
    """Daily breadth per exchange: of the symbols with a valid close that
    day, how many closed above the mean of their last ``days`` valid closes
    (counting only symbols with that many), and how many rose or fell from
    their previous valid close.

    One window per symbol over its days (a sliding frame of ``days`` rows
    and a lag), then one aggregate by exchange and day whose partial
    aggregate runs before the shuffle. The comparison with the mean is
    exact: closes are summed as decimals and the close is compared with
    sum / n as close * n > sum, so it does not depend on summation order.
    ``valid`` is (symbol, exchangeShortName, date, close) of valid closes.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    frame = w.rowsBetween(-(days - 1), 0)
    px = F.col("close").cast("decimal(24,6)")
    per_day = valid.select(
        "exchangeShortName", "date", "close",
        F.count(F.lit(1)).over(frame).alias("_n"),
        F.sum(px).over(frame).alias("_sum"),
        F.lag("close").over(w).alias("_prev"))
    full = F.col("_n") == days
    above = full & (px * F.col("_n") > F.col("_sum"))
    out = per_day.groupBy("exchangeShortName", "date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(full, True)).alias("with_full_window"),
        F.count(F.when(above, True)).alias("above_mean"),
        F.count(F.when(F.col("close") > F.col("_prev"), True)).alias("advancers"),
        F.count(F.when(F.col("close") < F.col("_prev"), True)).alias("decliners"))
    return out.select("*", (safe_div("above_mean", "with_full_window") * 100.0).alias("pct_above_mean"))


def risk_adjusted_returns(valid: DataFrame, rates: DataFrame, as_of=None, years: int = 5,
                          periods: int = 252) -> DataFrame:
    """Per symbol, over its valid closes in the ``years`` up to ``as_of``:
    daily returns annualised (mean times ``periods``, in percent), their
    annualised sample deviation, and the Sharpe and Sortino ratios against
    the exchange's annual risk-free rate (spread evenly over ``periods``).
    The Sortino ratio's downside deviation is the root mean square of the
    shortfalls below that daily rate, over all days.

    A return needs the previous valid close in the span to be positive; a
    symbol without a return gives no row.
    Ratios are NULL without a spread (fewer than two returns, or no
    variation or shortfall). One window per symbol gives the previous close,
    and the aggregate by symbol reuses that partitioning; ``rates`` holds one
    row per exchange, so it is broadcast. ``valid`` is (symbol,
    exchangeShortName, date, close) of valid closes.
    """
    d = as_date(as_of)
    span = valid.where((F.col("date") > F.lit(years_before(d, years))) & (F.col("date") <= F.lit(d)))
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    rets = (span.select("symbol", "exchangeShortName", F.when(prev > 0, F.col("close") / prev - 1.0).alias("r"))
            .where(F.col("r").isNotNull()))
    rf = rates.select("exchangeShortName", "risk_free_rate")
    daily_rf = F.col("risk_free_rate") / 100.0 / periods
    joined = rets.join(F.broadcast(rf), "exchangeShortName", "left")
    shortfall = F.least(F.col("r") - daily_rf, F.lit(0.0))
    stats = joined.groupBy("symbol").agg(
        F.first("exchangeShortName").alias("exchangeShortName"),
        F.first("risk_free_rate").alias("risk_free_rate"),
        F.count(F.lit(1)).alias("returns"),
        F.avg("r").alias("_mean"),
        F.stddev_samp("r").alias("_sd"),
        F.sqrt(F.avg(shortfall * shortfall)).alias("_down"))
    root_n = float(periods) ** 0.5
    excess = F.col("_mean") - daily_rf
    return stats.select(
        "symbol", "exchangeShortName", "returns",
        (F.col("_mean") * periods * 100.0).alias("annual_return_pct"),
        (F.col("_sd") * root_n * 100.0).alias("annual_volatility_pct"),
        "risk_free_rate",
        (safe_div(excess, "_sd") * root_n).alias("sharpe_ratio"),
        (safe_div(excess, "_down") * root_n).alias("sortino_ratio"))


def price_range_52w(valid: DataFrame, as_of=None) -> DataFrame:
    """Per symbol, over its valid closes in the year up to ``as_of``: the
    latest close, the highest and lowest close with the latest day each was
    reached, how far the latest close sits below the high and above the low
    (percent; NULL for a high or low that is not positive), and whether it
    is at the high.

    One aggregate per symbol; every part of it combines partially before
    the shuffle. ``valid`` is (symbol, exchangeShortName, date, close).
    """
    d = as_date(as_of)
    span = valid.where((F.col("date") > F.lit(years_before(d, 1))) & (F.col("date") <= F.lit(d)))
    out = span.groupBy("symbol").agg(
        F.first("exchangeShortName").alias("exchangeShortName"),
        F.max(F.struct("date", "close")).alias("_last"),
        F.max(F.struct("close", "date")).alias("_hi"),
        # The lowest close, and the latest day on a tie, via the greatest negated close.
        F.max(F.struct((-F.col("close")).alias("neg"), "date")).alias("_lo"))
    last, hi, lo = F.col("_last.close"), F.col("_hi.close"), -F.col("_lo.neg")
    return out.select(
        "symbol", "exchangeShortName", F.col("_last.date").alias("latest_date"), last.alias("latest_close"),
        hi.alias("high_52w"), F.col("_hi.date").alias("high_date"),
        lo.alias("low_52w"), F.col("_lo.date").alias("low_date"),
        F.when(hi > 0, (hi - last) / hi * 100.0).alias("pct_below_high"),
        F.when(lo > 0, (last - lo) / lo * 100.0).alias("pct_above_low"),
        (last >= hi).alias("at_high"))


def liquidity(clean: DataFrame, scope: DataFrame, as_of=None) -> DataFrame:
    """Per in-scope symbol, over its valid closes in the year up to
    ``as_of``: trading days, days with a known volume, days with zero
    volume, the mean traded value (close times volume, on days with a known
    volume) and the Amihud illiquidity: the mean of the absolute daily return
    over that day's traded value, per million traded, on days with a return
    and a positive traded value.

    ``clean`` is the clean daily price table with ``volume``. One window per
    symbol gives the previous close; the aggregate reuses its partitioning.
    """
    d = as_date(as_of)
    span = (clean.where(F.col("valid") & (F.col("date") > F.lit(years_before(d, 1))) & (F.col("date") <= F.lit(d)))
            .select("symbol", "date", "close", "volume")
            .join(scope.select("symbol", "exchangeShortName"), "symbol"))
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    value = F.col("close") * F.col("volume")
    days = span.select("symbol", "exchangeShortName", "volume", value.alias("_value"),
                       F.when(prev > 0, F.abs(F.col("close") / prev - 1.0)).alias("_abs_r"))
    impact = F.when(F.col("_value") > 0, F.col("_abs_r") / F.col("_value") * 1e6)
    return days.groupBy("symbol").agg(
        F.first("exchangeShortName").alias("exchangeShortName"),
        F.count(F.lit(1)).alias("trading_days"),
        F.count("volume").alias("volume_days"),
        F.count(F.when(F.col("volume") == 0, True)).alias("zero_volume_days"),
        F.avg("_value").alias("avg_traded_value"),
        F.avg(impact).alias("amihud_illiquidity"))
