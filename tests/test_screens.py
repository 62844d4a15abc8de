"""Screens, factors, peers and weights on small made-up histories."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from stockwright.operators import comovement as CM
from stockwright.operators import factors as FA
from stockwright.operators import models as ML
from stockwright.operators.portfolio import holding_lots

DAY = dt.date(2025, 1, 1)
RETURNS = "symbol string, date date, daily_return double"


def lots(spark, rows):
    return holding_lots(spark.createDataFrame([(s, s, e, q, 1.0, 1.0) for s, e, q in rows],
                        "stock string, symbol string, exchange string, quantity bigint, investment_price double, latest_price double"))


def least_risk(beta, own, market):
    """The best of the solutions over all sets of holdings with a weight."""
    best = None
    for n in range(1, len(beta) + 1):
        for chosen in map(list, itertools.combinations(range(len(beta)), n)):
            risk = market * np.outer(beta[chosen], beta[chosen]) + np.diag(own[chosen])
            w = np.linalg.solve(risk, np.ones(n))
            w /= w.sum()
            if (w >= 0).all() and (best is None or w @ risk @ w < best[0]):
                best = w @ risk @ w, dict(zip(chosen, w))
    return [best[1].get(i, 0.0) for i in range(len(beta))]


@pytest.mark.parametrize("betas", [(0.4, 0.9, 1.6, 2.5, 1.6), (-0.5, -1.2, -2.0, 0.1, -0.9), (0.0, 1.0, -1.0, 3.0, 0.5)])
def test_weights_carry_the_least_risk(spark, betas):
    draw = np.random.default_rng(7)
    index = draw.normal(0, 1, 80)
    series = {f"S{i}": b * index + draw.normal(0, 0.3 + 0.2 * i, 80) for i, b in enumerate(betas)}
    series |= {"twin": 2 * index, "new": index[:20], "^I": index}
    rows = [(s, DAY + dt.timedelta(d), float(x)) for s, xs in series.items() for d, x in enumerate(xs)]
    held = lots(spark, [(s, "NYSE", 1) for s in series if s != "^I"] + [("alone", "NSE", 1)])
    got = {r.symbol: r for r in CM.minimum_risk_weights(held, spark.createDataFrame(rows, RETURNS), "^I").collect()}
    beta = np.array([np.cov(series[f"S{i}"], index, ddof=0)[0, 1] / index.var() for i in range(5)])
    own = np.array([np.var(series[f"S{i}"] - b * index) for i, b in enumerate(beta)])
    want = least_risk(beta, own, index.var())
    assert [got[f"S{i}"].target_weight for i in range(5)] == pytest.approx(want, rel=1e-6, abs=0)
    assert got["twin"].beta == pytest.approx(2) and got["twin"].target_weight is None  # no risk of its own
    assert (got["new"].beta, got["new"].residual_risk, got["alone"].target_weight) == (None, None, None)
    assert got["S0"].current_weight == pytest.approx(1 / 7)


def test_peers_across_blocks(spark, monkeypatch):
    """Small blocks, so that stocks meet within and across them; one stock is flat, one flat but for a day of its own."""
    monkeypatch.setattr(CM, "BLOCK", 4)
    draw = random.Random(3)
    common = [draw.gauss(0, 1) for _ in range(40)]
    series = {f"A{i:02}": {d: common[d] * i / 5 + draw.gauss(0, 1) for d in range(40) if draw.random() < 0.9} for i in range(14)}
    series["copy"] = dict(series["A03"])
    series["flat"] = {d: 0.25 for d in range(40)}
    series["jump"] = {d: 0.0 for d in range(40)} | {90: 50.0}
    series["short"] = {d: common[d] for d in range(10)}
    rows = [(s, DAY + dt.timedelta(d), x) for s, xs in series.items() for d, x in xs.items()]
    stocks = spark.createDataFrame([(s, "NYSE") for s in series] + [("none", "NSE")], "symbol string, exchangeShortName string")
    found = CM.return_peers(spark.createDataFrame(rows, RETURNS), stocks, lots(spark, [("A03", "NYSE", 1), ("copy", "NYSE", 1)]),
                            most=3, least_days=25).collect()
    want = []
    for s, xs in series.items():
        pairs = []
        for p, ys in series.items():
            both = sorted(xs.keys() & ys.keys())
            a, b = [xs[d] for d in both], [ys[d] for d in both]
            if p != s and len(both) >= 25 and len(set(a)) > 1 and len(set(b)) > 1:
                pairs.append((-round(float(np.corrcoef(a, b)[0, 1]), 8), p, len(both)))
        want += [(s, "NYSE", i, p, -c, n, {s, p} == {"A03", "copy"}) for i, (c, p, n) in enumerate(sorted(pairs)[:3], 1)]
    assert sorted(map(tuple, found)) == sorted(want) and {w[0] for w in want} == series.keys() - {"flat", "jump", "short"}


def test_factors_use_what_was_filed_before_the_year(spark):
    columns = "symbol string, calendarYear int, " + ", ".join(f"{f} double" for f in FA.FACTORS)
    metrics = [(f"S{i}", 2022, float(i - 1), None, float("nan"), *[None] * 7) for i in range(7)]
    metrics += [("S6", 2023, -50.0, *[None] * 9), ("old", 2020, 3.0, *[None] * 9)]
    filings = [(s, y, dt.date(2024, 1, 1) if y == 2023 else dt.date(y + 1, 12, 31)) for s, y, *_ in metrics]
    returns = [(f"S{i}", "NYSE", 2024, float(i)) for i in range(7)] + [("old", "NYSE", 2024, 9.0)]
    got = FA.factor_returns(spark.createDataFrame(metrics, columns),
                            spark.createDataFrame(filings, "symbol string, calendarYear int, filed date"),
                            spark.createDataFrame(returns, "symbol string, exchangeShortName string, year int, rate_of_return double"))
    # S0's P/E is negative; the other six fall into fifths of 2, 1, 1, 1 and 1.
    assert sorted(map(tuple, got.collect())) == [
        ("NYSE", 2024, "peRatio", 1, 2, 0.0, 1.0, 1.5, 1.5), ("NYSE", 2024, "peRatio", 2, 1, 2.0, 2.0, 3.0, 3.0),
        ("NYSE", 2024, "peRatio", 3, 1, 3.0, 3.0, 4.0, 4.0), ("NYSE", 2024, "peRatio", 4, 1, 4.0, 4.0, 5.0, 5.0),
        ("NYSE", 2024, "peRatio", 5, 1, 5.0, 5.0, 6.0, 6.0)]


def test_forecast_learns_from_earlier_years_only(spark):
    draw = random.Random(5)
    columns = ", ".join(f"{f} double" for f in ML.FEATURES)
    def metrics(year, stocks):
        return [(f"S{i}", year, *[None if draw.random() < 0.1 else draw.random() for _ in ML.FEATURES[1:]], draw.random()) for i in range(stocks)]
    past = [m for y in (2021, 2022, 2023) for m in metrics(y, 400)]
    labelled = [(*m, int(m[-1] > 0.4)) for m in past] + [(*m, int(m[-1] <= 0.4)) for m in metrics(2024, 400)]
    examples = spark.createDataFrame(labelled, f"symbol string, year int, {columns}, label int")
    now = metrics(2023, 300)
    current = spark.createDataFrame(now, f"symbol string, calendarYear int, {columns}")
    got = ML.outperformance_forecast(examples, current, 2024).collect()
    limit = {m[0]: m[-1] > 0.4 for m in now}
    assert sum((r.probability > 0.5) == limit[r.symbol] for r in got) >= 0.9 * len(got) and len(got) == 300
    assert [r["rank"] for r in sorted(got, key=lambda r: (-r.probability, r.symbol))] == list(range(1, 301))
    again = ML.outperformance_forecast(examples.where("year < 2023").repartition(7), current, 2024).collect()
    assert sorted(again) == sorted(got)
    assert {r.probability for r in ML.outperformance_forecast(examples.where("year > 2023"), current, 2024).collect()} == {None}
