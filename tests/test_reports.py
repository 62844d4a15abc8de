"""Reports and trades on hand-made holdings."""

import pytest

from stockwright.operators import portfolio as PF
from stockwright.operators import ratios as R
from stockwright.operators import reports as RP


def lots(spark, *rows):
    return PF.holding_lots(spark.createDataFrame([(s, s, e, q, cost, now) for s, e, q, cost, now in rows],
                           "stock string, symbol string, exchange string, quantity bigint, investment_price double, latest_price double"))


def test_rebalance_sells_what_is_not_picked(spark):
    """Holdings are worth 1,000, so each of two picks gets 500. B has no price, and the NSE holds nothing."""
    held = lots(spark, ("A", " nyse", 4, 1.0, 100.0), ("X", "NYSE", 6, 1.0, 100.0), ("sold", "NYSE", 9, 1.0, 0.0))
    scores = spark.createDataFrame([("A", 9), ("B", 9), ("C", 8), ("N", 7), ("X", None)], "symbol string, score int")
    view = spark.createDataFrame([(s, "NSE" if s == "N" else "NYSE") for s in "ABCNX"], "symbol string, exchangeShortName string")
    prices = spark.createDataFrame([("A", 70.0), ("B", None), ("C", 1.0), ("N", 5.0)], "symbol string, latest_close_price double")
    got = sorted(map(tuple, PF.strategy_rebalance(scores, view, held, prices, n=2).collect()))
    assert got == [("NSE", "N", 7, 0, 0, 0), ("NYSE", "A", 9, 4, 7, 3), ("NYSE", "B", 9, 0, 0, 0), ("NYSE", "X", None, 6, 0, -6)]


def test_portfolio_return_is_weighted_by_cost(spark):
    """B has no return in 2025, and the index none in 2024."""
    held = lots(spark, ("A", "NYSE", 1, 300.0, 1.0), ("B", "NYSE", 1, 100.0, 1.0), ("sold", "NYSE", 1, 900.0, None))
    returns = spark.createDataFrame([("A", 2024, 10.0), ("B", 2024, -10.0), ("A", 2025, 4.0), ("B", 2025, None), ("sold", 2025, 99.0),
                                     ("^I", 2025, 1.0)], "symbol string, year int, rate_of_return double")
    got = sorted(map(tuple, PF.portfolio_vs_benchmark(held, returns, "^I").collect()))
    assert got == [("NYSE", 2024, 5.0, None, None, 2), ("NYSE", 2025, 4.0, 1.0, 3.0, 1)]


def test_sector_leaders(spark):
    """Ties go by symbol; stocks without a score or a sector don't rank."""
    stocks = [("D", 5, "Tech"), ("C", 7, " Tech"), ("B", 5, "Tech"), ("A", 5, "Tech"), ("E", None, "Tech"), ("F", 9, " "), ("G", 9, None)]
    score = spark.createDataFrame([(s, n) for s, n, _ in stocks], "symbol string, total_score int")
    view = spark.createDataFrame([(s, "NYSE", x) for s, _, x in stocks], "symbol string, exchangeShortName string, sector string")
    got = sorted(map(tuple, RP.sector_leaders(score, view).collect()))
    assert got == [("NYSE", "Tech", i, s, n) for i, (s, n) in enumerate((("C", 7), ("A", 5), ("B", 5)), 1)]


def test_near_cross_holdings_combine_lots(spark):
    held = lots(spark, ("A", "NYSE", 2, 1.0, 1.0), ("A", "NYSE", 3, 1.0, 1.0), ("B", "NYSE", 1, 1.0, 1.0), ("C", "NYSE", 1, 1.0, 0.0))
    cross = spark.createDataFrame([(s, 10.0, 9.5, 5.0, "golden", near) for s, near in (("A", "Y"), ("B", "N"), ("C", "Y"), ("D", "Y"))],
                                  "symbol string, _50day_avg_price double, _200day_avg_price double, percent_diff_in_50_200_price double, "
                                  "note string, near_to_golden_death_cross string")
    assert [tuple(r) for r in RP.near_cross_holdings(held, cross).collect()] == [("A", 5, 10.0, 9.5, 5.0, "golden", 50.0)]


@pytest.mark.parametrize("cap, label", [(None, "unknown"), (10 ** 10, "large"), (10 ** 10 - 1, "mid"), (2 * 10 ** 9, "mid"),
                                        (3 * 10 ** 8, "small"), (3 * 10 ** 8 - 1, "micro")])
def test_size_bands(spark, cap, label):
    row = spark.createDataFrame([("A", "NYSE", cap)], "symbol string, exchangeShortName string, marketCap bigint")
    assert R.market_cap_band(row).first().company_cap == label


def test_price_to_cash_flow(spark):
    flows = spark.createDataFrame([("A", None, 2025, 0, -50), ("B", None, 2025, 1, 1)],
                                  "symbol string, date date, calendarYear int, freeCashFlow bigint, operatingCashFlow bigint")
    prices = spark.createDataFrame([(s, 5.0, None) for s in "AB"], "symbol string, _50day_avg_price double, latest_price_date date")
    shares = spark.createDataFrame([("A", 100)], "symbol string, outstandingShares bigint")
    rows = R.price_cashflow_ratios(flows, prices, shares).collect()
    assert [(r.symbol, r.outstanding_share_total_price, r.price_fcf_ratio, r.price_ocf_ratio) for r in rows] == [("A", 500.0, None, -10.0)]
