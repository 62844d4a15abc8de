"""How stocks move together: the nearest peers of each stock by daily returns, and the weights at which holdings carry
the least risk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.operators.portfolio import active_positions, holdings_valuation
from stockwright.operators.prices import betas, index_pairs

BLOCK = 256  # stocks; two blocks of five years of returns take some 20 MB
FLAT = 1e-9  # percent: returns that differ by less are constant but for rounding


def _matrix(stocks: pd.DataFrame, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns by stock and day, less the stock's mean, and where there is one."""
    values, there = np.zeros((len(stocks), days)), np.zeros((len(stocks), days))
    for i, (at, returns) in enumerate(zip(stocks["days"], stocks["returns"])):
        values[i, at], there[i, at] = returns - np.mean(returns), 1.0
    return values, there


def correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of every row of ``x`` with every row of ``y`` over their common days, and the number of those.

    NaN where fewer than ``least`` days are common or one side is constant over them. Sums give nearly all of them;
    pairs whose variance would be lost in rounding are computed from their days.
    """
    n = has_x @ has_y.T
    count = np.maximum(n, 1)
    mean_x, mean_y = x @ has_y.T / count, has_x @ y.T / count
    square_x, square_y = (x * x) @ has_y.T / count, has_x @ (y * y).T / count
    var_x, var_y = square_x - mean_x ** 2, square_y - mean_y ** 2
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (x @ y.T / count - mean_x * mean_y) / np.sqrt(var_x * var_y)
    found[(n < least) | (square_x < FLAT ** 2) | (square_y < FLAT ** 2)] = np.nan
    for i, j in np.argwhere((n >= least) & ((var_x < 1e-5 * square_x) | (var_y < 1e-5 * square_y))):
        both = (has_x[i] * has_y[j]) > 0
        a, b = x[i, both], y[j, both]
        found[i, j] = np.nan if min(np.ptp(a), np.ptp(b)) <= FLAT else np.corrcoef(a, b)[0, 1]
    return np.round(found, 8), n.astype("int64")


def _nearest(names: np.ndarray, peers: np.ndarray, found: np.ndarray, common: np.ndarray, most: int) -> Iterator[tuple]:
    """The ``most`` best peers of each stock; ``peers`` are in order, so the first of equal ones comes first."""
    order = np.argsort(np.where(np.isnan(found), np.inf, -found), axis=1, kind="stable")[:, :most]
    for i, best in enumerate(order):
        yield from ((names[i], peers[j], found[i, j], common[i, j]) for j in best if not np.isnan(found[i, j]))


def return_peers(returns: DataFrame, stocks: DataFrame, lots: DataFrame, most: int = 5, least_days: int = 250) -> DataFrame:
    """Per stock, the ``most`` stocks of its exchange whose daily returns correlate best with its own.

    All pairs of an exchange count. Stocks are dealt into blocks, and every two blocks meet in one task, which
    multiplies their returns as matrices and keeps the best peers of each stock. ``returns`` is (symbol, date,
    daily_return) with one row per day, ``stocks`` is (symbol, exchangeShortName).
    """
    day = F.unix_date("date")
    series = (returns.join(stocks.select("symbol", F.col("exchangeShortName").alias("exchange")), "symbol")
              .groupBy("exchange", "symbol").agg(F.sort_array(F.collect_list(F.struct(day.alias("day"), "daily_return"))).alias("s"))
              .select("exchange", "symbol", F.col("s.day").alias("days"), F.col("s.daily_return").alias("returns"))
              .where(F.size("days") >= least_days))
    blocks = stocks.groupBy(F.col("exchangeShortName").alias("exchange")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = series.join(blocks, "exchange").withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks"))
    sent = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        first = min(d[0] for d in rows["days"])
        rows["days"] = [d - first for d in rows["days"]]
        length = 1 + max(d[-1] for d in rows["days"])
        low = rows[rows["block"] == rows["low"]]
        x = _matrix(low, length)
        names, out = low["symbol"].to_numpy(), []
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            found, common = correlations(*x, *x, least_days)
            found = np.triu(found, 1) + np.triu(found, 1).T  # the same from either side
            np.fill_diagonal(found, np.nan)
            out.extend(_nearest(names, names, found, common, most))
        else:
            high = rows[rows["block"] == rows["high"]]
            others = high["symbol"].to_numpy()
            found, common = correlations(*x, *_matrix(high, length), least_days)
            out.extend(_nearest(names, others, found, common, most))
            out.extend(_nearest(others, names, found.T, common.T, most))
        table = pd.DataFrame(out, columns=["symbol", "peer", "correlation", "common_days"])
        table.insert(0, "exchange", rows["exchange"].iloc[0])
        return table

    near = (sent.select("exchange", "low", "high", "block", "symbol", "days", "returns").groupBy("exchange", "low", "high")
            .applyInPandas(meet, "exchange string, symbol string, peer string, correlation double, common_days bigint"))
    best = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    held = active_positions(lots).select("symbol")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(held.withColumn("own", F.lit(True)), "symbol", "left")
            .join(held.select(F.col("symbol").alias("peer"), F.lit(True).alias("theirs")), "peer", "left")
            .select("symbol", "exchange", "rank", "peer", "correlation", "common_days",
                    (F.col("own").isNotNull() & F.col("theirs").isNotNull()).alias("both_held")))


def minimum_risk_weights(lots: DataFrame, returns: DataFrame, index_symbol: str, min_days: int = 60) -> DataFrame:
    """Per exchange, the weights (none below 0) at which the active holdings carry the least risk, next to today's.

    In Sharpe's single-index model a holding's risk is its beta times the index's, plus a residual risk of its own.
    The best weights are proportional to (1 - t * beta) / residual variance for one number t per exchange. Holdings
    for which that is negative get none: taken by rising beta, they begin where the running sums show it, so the
    solution is exact and takes no search. ``returns`` holds daily returns of the holdings and the index.
    """
    pairs = index_pairs(returns, index_symbol)
    beta = betas(pairs, min_days).select("symbol", "beta")
    rest = (pairs.join(beta, "symbol").groupBy("symbol", "beta")
            .agg(F.var_pop(F.col("_r") - F.col("beta") * F.col("_m")).alias("own")))
    market = returns.where(F.col("symbol") == index_symbol).agg(F.var_pop("daily_return")).scalar()
    exchange = Window.partitionBy("exchange")
    e, b, takes = F.col("e"), F.col("b"), F.col("e").isNotNull()
    # Hedging against a mostly negative beta is the same problem with all signs turned.
    sign = F.when(F.sum(F.col("beta") / e).over(exchange) < 0, -1.0).otherwise(1.0)
    df = (holdings_valuation(lots).select("symbol", "exchange", F.col("weight").alias("current_weight"))
          .join(rest, "symbol", "left").withColumns({"e": F.when(F.col("own") > 1e-9, F.col("own")), "market": market})
          .withColumn("b", sign * F.col("beta")))
    before = exchange.orderBy("b", "symbol").rowsBetween(Window.unboundedPreceding, -1)

    def sums(over, where):
        return [F.col("market") * F.coalesce(F.sum(F.when(where, v)).over(over), F.lit(0.0)) for v in (b / e, b * b / e)]

    first, second = sums(before, takes)
    df = df.withColumn("kept", takes & ((b <= 0) | (1 + second > b * first)))
    first, second = sums(exchange, F.col("kept"))
    df = df.withColumn("t", first / (1 + second))
    df = df.withColumn("share", F.when(F.col("kept"), F.greatest(F.lit(0.0), 1 - b * F.col("t")) / e).when(takes, 0.0))
    return df.select("symbol", "exchange", "beta", F.sqrt("own").alias("residual_risk"), "current_weight",
                     (F.col("share") / F.sum("share").over(exchange)).alias("target_weight"))
