"""Results about the past: they use what was known at the time and nothing later."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from stockwright.functions import int_year
from stockwright.operators.portfolio import holding_lots, signal_changes
from stockwright.operators.strength import altman_z_score
from stockwright.operators.valuation import valuation_history
from stockwright.plans import backtest as B
from stockwright.plans import jobs
from stockwright.plans.market import Market, market_after_load

DAY = dt.date


@pytest.mark.parametrize("year", [2022, 2025])
def test_picks_equal_those_of_a_run_on_the_day(spark, sf001, year):
    """One year at a time, with everything that came later taken out of the tables."""
    cut, raw = DAY(year - 1, 12, 31), lambda t: spark.read.parquet(f"{sf001}/{t}.parquet")
    filed = raw("income_statement").where(F.col("fillingDate") <= F.lit(cut)).select("symbol", int_year("calendarYear").alias("y"))
    tables = {t: raw(t).withColumn("y", int_year("calendarYear")).join(filed.distinct(), ["symbol", "y"], "left_semi").drop("y")
              for t in B.FISCAL_TABLES}
    tables["historical_prices"] = raw("historical_prices").where(F.col("date") <= F.lit(cut))
    m = Market(spark, sf001, as_of=cut, tables=tables)
    want = []
    for strategy in B.STRATEGIES:
        rows = (B.PF.strategy_scores(m.score, m.analysis, strategy).join(m.view.select("symbol", "exchangeShortName"), "symbol")
                .where("score IS NOT NULL").collect())
        for exchange in {r.exchangeShortName for r in rows}:
            own = sorted((-r.score, r.symbol) for r in rows if r.exchangeShortName == exchange)
            want += [(strategy, exchange, year, symbol) for _, symbol in own[:2]]
    past = B.past_market(spark, sf001, [2022, 2024, 2025], 2026)
    got = B.past_picks(past, 2).where(F.col("year") == year).select("strategy", "exchange", "year", "symbol").collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_backtest_means(spark, sf001):
    found = B.strategy_backtest(spark, sf001).collect()
    assert len({(r.strategy, r.exchange, r.year) for r in found}) == len(found) > 0
    for r in found:
        assert 2021 <= r.year <= 2025 and 1 <= r.picks <= 10 and r.priced_picks <= r.picks
        assert (r.portfolio_return is None) == (r.priced_picks == 0)


def test_returns_of_picks_reduce_their_prices_only(spark):
    """A is picked twice and has a repeated load, B has no close in one year, D isn't picked."""
    old, new = DAY(2024, 1, 5), DAY(2024, 2, 5)
    rows = [("A", DAY(2023, 1, 2), 10.0, old), ("A", DAY(2023, 12, 29), 12.0, old), ("A", DAY(2023, 12, 29), 15.0, new),
            ("B", DAY(2022, 5, 2), 4.0, old), ("B", DAY(2023, 5, 2), None, old), ("D", DAY(2023, 5, 2), 1.0, old)]
    tables = {"historical_prices": spark.createDataFrame(rows, "symbol string, date date, close double, date_added date"),
              "symbol_list": spark.createDataFrame([(s, "NYSE") for s in "ABD"], "symbol string, exchangeShortName string")}
    now = Market(spark, as_of=DAY(2024, 12, 31), tables=tables, materialize=False)
    picks = spark.createDataFrame([("A", 2022), ("A", 2023), ("B", 2023), ("C", 2023)], "symbol string, year int")
    found = B.returns_of(now, picks)
    assert sorted((r.symbol, r.year, r.rate_of_return) for r in found.collect()) == [("A", 2023, 50.0), ("B", 2022, 0.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()  # a node's input stands below it
    assert re.search(r"Aggregate \[symbol#\d+, date#\d+\].*rightHint=\(strategy=broadcast\)", plan, re.DOTALL)


def test_valuation_uses_published_results(spark):
    prices = spark.createDataFrame([("A", DAY(2024, 1, d), 10.0) for d in (1, 2, 3, 5, 6)] + [("B", DAY(2024, 1, 2), 5.0)],
                                   "symbol string, date date, close double")
    row = "symbol string, calendarYear string, fillingDate date, date_added date, acceptedDate timestamp, eps double, " \
          "revenue bigint, weightedAverageShsOut bigint"
    filings = [("A", "2023", DAY(2024, 1, 2), 2.0), ("A", "2022", DAY(2024, 1, 3), 9.0),  # an old year restated changes nothing
               ("A", "2023", DAY(2024, 1, 5), -1.0), ("A", "2024", None, 7.0), ("B", "2023", DAY(2024, 1, 1), 0.0)]
    income = spark.createDataFrame([(s, y, f, DAY(2025, 1, 5), None, eps, 100, 20) for s, y, f, eps in filings], row)
    foreign = spark.createDataFrame([("B", 2023)], "symbol string, calendarYear int")
    got = sorted(map(tuple, valuation_history(prices, income, foreign).collect()))
    first, second = DAY(2024, 1, 2), DAY(2024, 1, 5)
    assert got == [("A", DAY(2024, 1, 3), 10.0, 2023, first, 5.0, 2.0), ("A", DAY(2024, 1, 5), 10.0, 2023, first, 5.0, 2.0),
                   ("A", DAY(2024, 1, 6), 10.0, 2023, second, -10.0, 2.0), ("B", DAY(2024, 1, 2), 5.0, 2023, DAY(2024, 1, 1), None, None)]
    # Without the last filing, the days before it stay as they were.
    earlier = valuation_history(prices, income.where("eps <> -1"), foreign)
    assert not diff_rows([r for r in got if r[1] < DAY(2024, 1, 6)], [r for r in spark_rows(earlier) if r[1] < DAY(2024, 1, 6)])[0]


def test_signals_after_a_load_ignore_later_rows(spark, sf001):
    first, last = DAY(2025, 12, 5), DAY(2026, 6, 5)
    rows = jobs.signal_changes(spark, sf001, first, last).collect()
    scored = {r.symbol: r for r in market_after_load(spark, sf001, last).score.collect()}
    assert {r.symbol for r in rows if r.change != "gone"} == set(scored) and len({r.symbol for r in rows}) == len(rows)
    assert all(r.total_score_after == scored[r.symbol].total_score for r in rows if r.change != "gone")
    assert not market_after_load(spark, sf001, last).raw("income_statement").where(F.col("date_added") > F.lit(last)).count()


def test_kinds_of_signal_changes(spark):
    score = "symbol string, fundamental_signal string, growth_signal string, main_param_signal string, total_score int"
    before = spark.createDataFrame([("A", "pass", "pass", "pass", 9), ("B", "pass", "fail", "pass", 5), ("C", "pass", "pass", "pass", 4)], score)
    after = spark.createDataFrame([("A", "pass", "pass", "pass", 7), ("B", "pass", "pass", "pass", 5), ("D", "fail", "fail", "fail", None)], score)
    lots = holding_lots(spark.createDataFrame([("a", " B", "NYSE", 1, 1.0, 2.0), ("b", "B ", "NYSE", 1, 1.0, 2.0), ("c", "A", "NYSE", 1, 1.0, 0.0)],
                                              "stock string, symbol string, exchange string, quantity bigint, investment_price double, latest_price double"))
    got = {r.symbol: (r.change, r.held, r.score_change) for r in signal_changes(before, after, lots).collect()}
    assert got == {"A": ("same", False, -2), "B": ("changed", True, 0), "C": ("gone", False, None), "D": ("new", False, None)}


def test_z_score_takes_the_close_of_its_day(spark):
    keys = "symbol string, calendarYear int, "
    income = spark.createDataFrame([("A", 2023, 100, 30, 10, 5), ("B", 2023, 100, 30, 10, 0)],
                                   keys + "revenue bigint, ebitda bigint, depreciationAndAmortization bigint, weightedAverageShsOut bigint")
    balance = spark.createDataFrame([(s, 2023, DAY(2023, 12, 31), 100, 40, 20, 50) for s in "AB"],
                                    keys + "date date, totalAssets bigint, totalCurrentAssets bigint, totalCurrentLiabilities bigint, totalLiabilities bigint")
    detail = spark.createDataFrame([("A", 2023, 10), ("B", 2023, 10)], keys + "retainedEarnings bigint")
    prices = spark.createDataFrame([(s, DAY(2023, 12, 29), 20.0) for s in "AB"] + [("A", DAY(2024, 1, 2), 99.0)],
                                   "symbol string, date date, close double")
    got = {r.symbol: tuple(r)[2:] for r in altman_z_score(income, balance, detail, prices, income.limit(0)).collect()}
    assert got["A"] == pytest.approx((.2, .1, .2, 2., 1., .24 + .14 + .66 + 1.2 + 1, "safe"))
    assert got["B"] == (.2, .1, .2, None, 1., None, None)
