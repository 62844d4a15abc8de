"""Hand-computed cases for the operators, on small frames built here."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from stockwright.config import Probabilities
from stockwright.operators import analysis as A
from stockwright.operators import capital as K
from stockwright.operators import conform as C
from stockwright.operators import growth as G
from stockwright.operators import prices as P
from stockwright.operators import ratios as R
from stockwright.operators import valuation as V
from stockwright.plans.market import Market

D = dt.date


def scope(spark, *symbols, ex="NYSE"):
    return spark.createDataFrame([(s, ex) for s in symbols], "symbol string, exchangeShortName string")


def test_eps_summary_case(spark):
    rows = [("A", y, float(e), D(y, 12, 31)) for y, e in zip(range(2019, 2025), [9, 1, 2, 3, 4, 5])]
    stm = spark.createDataFrame(rows, "symbol string, calendarYear int, eps double, date date")
    r = G.eps_summary(stm, scope(spark, "A"), D(2024, 12, 31)).collect()[0]
    assert (r.ttm_eps, r.recent_eps_growth, r.positive_eps_growth_3yrs, r._5yr_avg_eps) == (5.0, 1, 1, 3.0)
    assert r.calendarYear == 2024


def test_eps_growth_flags_on_ties_and_nulls(spark):
    rows = [("A", 2022, 1.0), ("A", 2023, None), ("A", 2024, 2.0), ("B", 2023, 2.0), ("B", 2024, 2.0)]
    stm = spark.createDataFrame(rows, "symbol string, calendarYear int, eps double")
    out = {r.symbol: r for r in G.eps_summary(stm, scope(spark, "A", "B"), D(2024, 12, 31)).collect()}
    assert out["A"].recent_eps_growth == 0 and out["A"]._5yr_avg_eps == 1.5
    assert out["B"].recent_eps_growth == 0


def test_rounding_is_half_up_on_decimal_ties(spark):
    rows = [("A", 2023, -67.49), ("A", 2024, -67.5)]
    stm = spark.createDataFrame(rows, "symbol string, calendarYear int, eps double")
    r = G.eps_summary(stm, scope(spark, "A"), D(2024, 12, 31)).collect()[0]
    assert r._5yr_avg_eps == -67.5


def test_cagr_case(spark):
    rows = [("A", 2020, 10000), ("A", 2022, -5), ("A", 2024, 14641)]
    stm = spark.createDataFrame(rows, "symbol string, calendarYear int, ebitda bigint")
    r = G.ebitda_growth(stm, scope(spark, "A"), D(2024, 12, 31)).collect()[0]
    assert r.ebitda_cagr == pytest.approx(10.0)
    assert (r.number_of_yrs, r.recent_ebitda, r.recent_ebitda_growth) == (3, 14641, "Y")


def test_cagr_null_for_non_positive_ends(spark):
    rows = [("A", 2020, -100), ("A", 2024, 100), ("B", 2024, 100)]
    stm = spark.createDataFrame(rows, "symbol string, calendarYear int, ebitda bigint")
    out = {r.symbol: r.ebitda_cagr for r in G.ebitda_growth(stm, scope(spark, "A", "B"), D(2024, 12, 31)).collect()}
    assert out == {"A": None, "B": None}


def closes(spark, values, start=D(2024, 1, 1), symbol="A"):
    rows = [(symbol, "NYSE", start + dt.timedelta(days=i), float(v) if v is not None else None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, exchangeShortName string, date date, close double")


def test_price_averages_and_cross_case(spark):
    avg = P.price_averages(closes(spark, range(1, 201)), D(2026, 12, 31))
    r = avg.collect()[0]
    assert (r._50day_avg_price, r._200day_avg_price, r.days_50, r.days_200) == (175.5, 100.5, 50, 200)
    assert r.latest_close_price == 200.0
    c = P.golden_death_cross(avg).collect()[0]
    assert (c.near_to_golden_death_cross, c.note) == ("N", "golden")


def test_flat_prices_give_a_level_cross(spark):
    avg = P.price_averages(closes(spark, [0.05] * 300), D(2026, 12, 31))
    c = P.golden_death_cross(avg).collect()[0]
    assert (c.price_difference, c.note, c.near_to_golden_death_cross) == (0.0, "level", "Y")


def test_annual_returns_case(spark):
    rows = [("A", "NYSE", D(2018, 5, 1), 10.0), ("A", "NYSE", D(2019, 1, 2), 10.0),
            ("A", "NYSE", D(2019, 12, 30), 12.0), ("A", "NYSE", D(2024, 3, 1), 20.0)]
    v = spark.createDataFrame(rows, "symbol string, exchangeShortName string, date date, close double")
    out = P.annual_returns(v, D(2024, 12, 31)).collect()
    assert [(r.year, r.rate_of_return) for r in out] == [(2019, pytest.approx(20.0))]


def test_one_price_pass_gives_the_same_averages_and_returns(spark):
    """A has a repeated load, unusable closes at both ends of a year and one close in another; B has old closes only."""
    old, new = D(2026, 1, 5), D(2026, 2, 5)
    rows = [("A", D(2021, 1, 4), None, old), ("A", D(2021, 1, 5), 10.0, old), ("A", D(2021, 7, 1), -3.0, old), ("A", D(2021, 12, 30), 12.0, old),
            ("A", D(2021, 12, 30), 15.0, new), ("A", D(2021, 12, 31), 0.0, old), ("A", D(2023, 3, 1), 7.0, old), ("A", D(2026, 3, 2), 9.0, old),
            ("A", None, 5.0, old), ("B", D(2019, 1, 2), 4.0, old), ("B", D(2020, 1, 2), 5.0, old), (None, D(2023, 1, 2), 5.0, old)]
    tables = {"historical_prices": spark.createDataFrame(rows, "symbol string, date date, close double, date_added date"),
              "symbol_list": spark.createDataFrame([("A", "NYSE"), ("B", "NSE")], "symbol string, exchangeShortName string")}
    apart, once = (Market(spark, as_of=D(2026, 12, 31), tables=tables, materialize=False) for _ in range(2))
    once.reduce_prices_once()
    for name in ("averages", "annual_returns"):
        want, got = getattr(apart, name), getattr(once, name)
        assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert [(r.year, r.rate_of_return) for r in once.annual_returns.orderBy("year").collect()] == [(2021, 50.0), (2023, 0.0)]
    # The returns are taken from what the averages leave of the prices.
    assert "inline(year_ends" in once.annual_returns._jdf.queryExecution().optimizedPlan().toString()


def test_clean_prices_shuffle_the_close_once(spark):
    """Within the latest load a close beats none, and the greatest wins."""
    day, old, new = D(2024, 1, 2), D(2024, 1, 5), D(2024, 2, 5)
    rows = [("A", day, 9.0, old), ("A", day, None, new), ("A", day, -2.0, new), ("A", day, -3.0, new), ("B", day, 9.0, old), ("B", day, None, new)]
    raw = spark.createDataFrame(rows, "symbol string, date date, close double, date_added date")
    clean = C.clean_prices(raw)
    assert sorted((r.symbol, r.close, r.valid) for r in clean.collect()) == [("A", -2.0, True), ("B", None, False)]
    best = re.search(r"max\(struct\((.*?)\)\)", clean._jdf.queryExecution().optimizedPlan().toString())[1]
    assert len(re.findall(r"close#\d+", best)) == 1


def test_ytd_running_return_case(spark):
    v = closes(spark, [0, 100, None, 110, 90], start=D(2023, 3, 1)).where("close IS NOT NULL AND close != 0")
    out = P.ytd_running_return(v, D(2024, 6, 30)).orderBy("date").collect()
    assert [r.ytd_return for r in out] == [0.0, pytest.approx(10.0), pytest.approx(-10.0)]


def test_volatility_and_expected_return_case(spark):
    rets = spark.createDataFrame([("A", 2020, D(2020, 12, 31), 20.0), ("A", 2021, D(2021, 12, 31), -10.0)],
                                 "symbol string, year int, latest_date date, rate_of_return double")
    vol = P.return_volatility(rets)
    r = vol.collect()[0]
    assert (r.avg_return, r.volatility, r.count_of_years_considered) == (5.0, 15.0, 2)
    e = K.expected_return(vol, Probabilities(0.5, 0.3, 0.2)).collect()[0]
    assert e.expected_rate_of_return == pytest.approx(6.5)


def test_cost_of_equity_and_wacc_cases(spark):
    exp = spark.createDataFrame([("A", 10.3)], "symbol string, expected_rate_of_return double")
    rates = spark.createDataFrame([("NYSE", 5.3)], "exchangeShortName string, risk_free_rate double")
    beta = spark.createDataFrame([("A", 1.2)], "symbol string, beta double")
    coe = K.cost_of_equity(exp, scope(spark, "A"), rates, beta)
    assert coe.collect()[0].cost_of_equity == pytest.approx(11.3)
    structure = spark.createDataFrame([("A", D(2024, 12, 31), 0.4, 0.6)],
                                      "symbol string, date date, debt_to_capitalization double, "
                                      "equity_to_capitalization double")
    debt = spark.createDataFrame([("A", 6.0)], "symbol string, after_tax_cost_of_debt double")
    w = K.wacc(structure, coe, debt).collect()[0]
    assert w.wacc == pytest.approx(9.18)


def test_capital_weights_sum_to_one(spark):
    bal = spark.createDataFrame([("A", 2024, D(2024, 12, 31), 40, 60), ("B", 2024, D(2024, 12, 31), 10, -5),
                                 ("C", 2024, D(2024, 12, 31), None, 5)],
                                "symbol string, calendarYear int, date date, totalDebt bigint, "
                                "totalStockholdersEquity bigint")
    out = {r.symbol: r for r in K.capital_structure(bal).collect()}
    a = out["A"]
    assert a.debt_to_capitalization + a.equity_to_capitalization == pytest.approx(1.0)
    assert a.debt_to_equity_ratio == pytest.approx(40 / 60)
    assert out["B"].debt_to_capitalization is None and out["C"].equity_to_capitalization is None


def test_cost_of_debt_rules(spark):
    inc = spark.createDataFrame([("A", 2024, D(2024, 12, 31), 500, 100, 200, 50, 30),
                                 ("B", 2024, D(2024, 12, 31), 10, 1, -5, 2, 3)],
                                "symbol string, calendarYear int, date date, ebitda bigint, "
                                "depreciationAndAmortization bigint, incomeBeforeTax bigint, "
                                "incomeTaxExpense bigint, interestExpense bigint")
    bal = spark.createDataFrame([("A", 2024, 600), ("B", 2024, 0)], "symbol string, calendarYear int, totalDebt bigint")
    out = {r.symbol: r for r in K.cost_of_debt(inc, bal).collect()}
    assert out["A"].ebit == 400 and out["A"].effective_tax_rate == pytest.approx(0.25)
    assert out["A"].after_tax_cost_of_debt == pytest.approx(100 * 30 / 600 * 0.75)
    assert (out["B"].effective_tax_rate, out["B"].after_tax_cost_of_debt) == (0.0, 0.0)


def dcf_inputs(spark, wacc=10.0):
    fcf = spark.createDataFrame([("A", "NYSE", 2024, 100, 10.0)],
                                "symbol string, exchangeShortName string, calendarYear int, "
                                "recent_free_cash_flow bigint, fcf_cagr double")
    w = spark.createDataFrame([("A", wacc)], "symbol string, wacc double")
    rates = spark.createDataFrame([("NYSE", 1.5)], "exchangeShortName string, gdp double")
    shares = spark.createDataFrame([("A", 10)], "symbol string, outstandingShares bigint")
    return fcf, w, rates, shares


def test_dcf_case(spark):
    fcf, w, rates, shares = dcf_inputs(spark)
    proj = V.fcf_projection(fcf, w, rates)
    p = proj.collect()[0]
    assert p.terminal_value == pytest.approx(1923.1384, abs=1e-4)
    d = V.dcf_valuation(proj, shares).collect()[0]
    for n in range(1, 6):
        assert getattr(d, f"pv_fcf_yr{n}") == pytest.approx(100.0)
    assert d.dcf_fair_value == pytest.approx(169.4118, abs=1e-4)


def test_terminal_value_falls_as_wacc_rises(spark):
    values = []
    for wacc in (4.0, 6.0, 9.0, 12.0):
        fcf, w, rates, _ = dcf_inputs(spark, wacc)
        values.append(V.fcf_projection(fcf, w, rates).collect()[0].terminal_value)
    assert values == sorted(values, reverse=True)
    fcf, w, rates, _ = dcf_inputs(spark, 1.0)
    assert V.fcf_projection(fcf, w, rates).collect()[0].terminal_value is None


def test_implied_growth_reproduces_price(spark):
    fcf, w, rates, shares = dcf_inputs(spark)
    dcf = V.dcf_valuation(V.fcf_projection(fcf, w, rates), shares)
    price = spark.createDataFrame([("A", 169.4118)], "symbol string, latest_close_price double")
    r = V.implied_growth_rate(dcf, rates, price).collect()[0]
    assert r.implied_growth == pytest.approx(0.10, abs=1e-5)
    far = spark.createDataFrame([("A", 1e9)], "symbol string, latest_close_price double")
    assert V.implied_growth_rate(dcf, rates, far).collect()[0].implied_growth is None


def test_graham_number_case(spark):
    km = spark.createDataFrame([("A", 20.0, None, None), ("B", 20.0, 7.0, 3.0)],
                               "symbol string, bookValuePerShare double, grahamNumber double, grahamNetNet double")
    inc = spark.createDataFrame([("A", 2.0), ("B", 2.0)], "symbol string, eps double")
    bal = spark.createDataFrame([("A", 500, 300)], "symbol string, totalCurrentAssets bigint, totalLiabilities bigint")
    sh = spark.createDataFrame([("A", 0)], "symbol string, outstandingShares bigint")
    out = {r.symbol: r for r in R.graham_values(km, inc, bal, sh).collect()}
    assert out["A"].grahamNumber == pytest.approx(30.0) and out["A"].grahamNetNet is None
    assert (out["B"].grahamNumber, out["B"].grahamNetNet) == (7.0, 3.0)


@pytest.mark.parametrize("good,fair,expected", [(0, 0, 28), (5, 0, 46), (5, 1, 48), (11, 0, 68)])
def test_growth_score_case(spark, good, fair, expected):
    labels = ["good"] * good + ["fair"] * fair
    labels += ["poor"] * (len(A.G_GROUP) - len(labels))
    row = {c: None for c in A.ALL_LABELS}
    row.update(dict(zip(A.G_GROUP, labels)))
    cols = ", ".join(f"{c} string" for c in A.ALL_LABELS)
    df = spark.createDataFrame([tuple(["A", 2024] + [row[c] for c in A.ALL_LABELS])],
                               f"symbol string, calendarYear int, {cols}")
    r = A.company_score(df).collect()[0]
    assert r.growth_score == expected
    assert r.fundamental_score == 22 and r.total_score == 22 + expected


def test_no_nan_in_ratios(spark):
    eps = spark.createDataFrame([("A", "NYSE", 2024, 0.0, 0.0)],
                                "symbol string, exchangeShortName string, calendarYear int, ttm_eps double, "
                                "_5yr_avg_eps double")
    avg = spark.createDataFrame([("A", D(2024, 1, 2), 10.0, 10.0, 10.0, 10.0)],
                                "symbol string, latest_price_date date, latest_close_price double, "
                                "_50day_avg_price double, _200day_avg_price double, _5yr_avg_price double")
    km = spark.createDataFrame([("A", 0.0)], "symbol string, bookValuePerShare double")
    r = R.pe_pb_ratios(eps, avg, km).collect()[0]
    for v in (r.current_pe_ratio, r.final_pe_ratio, r.pbratio, r.ratio_pe_into_pb):
        assert v is None or math.isfinite(v)
    assert r.final_pe_ratio is None


def test_max_drawdown_case(spark):
    v = closes(spark, [10, 12, 6, 12, 9, 3, 15], start=D(2024, 1, 1))
    r = P.max_drawdown(v, D(2024, 12, 31)).collect()[0]
    assert r.max_drawdown_pct == pytest.approx(75.0)
    assert (r.peak_date, r.trough_date) == (D(2024, 1, 2), D(2024, 1, 6))


def test_label_bands(spark):
    from stockwright.config import Band
    from stockwright.functions import band_label
    df = spark.createDataFrame([(x,) for x in (-1.0, 0.3, 0.8, 2.0, None)], "x double")
    got = [r[0] for r in df.select(band_label("x", Band(0.5, 1.0, higher=False, negative_poor=True))).collect()]
    assert got == ["poor", "good", "fair", "poor", None]
    got = [r[0] for r in df.select(band_label(F.col("x"), Band(0.5, 0.0))).collect()]
    assert got == ["poor", "fair", "good", "good", None]


def test_dividend_summary_case(spark):
    cf = spark.createDataFrame([("A", 2024, -50), ("B", 2024, 0)], "symbol string, calendarYear int, dividendsPaid bigint")
    inc = spark.createDataFrame([("A", 2024, 200), ("B", 2024, -10)], "symbol string, calendarYear int, netIncome bigint")
    sh = spark.createDataFrame([("A", 10), ("B", 0)], "symbol string, outstandingShares bigint")
    px = spark.createDataFrame([("A", 25.0), ("B", 3.0)], "symbol string, latest_close_price double")
    out = {r.symbol: r for r in R.dividend_summary(cf, inc, sh, px, scope(spark, "A", "B")).collect()}
    a = out["A"]
    assert (a.dividends_paid, a.payout_ratio, a.dividend_per_share, a.dividend_yield) == (50, 0.25, 5.0, 20.0)
    b = out["B"]
    assert (b.payout_ratio, b.dividend_per_share, b.dividend_yield) == (None, None, None)


def test_sector_relative_valuation_case(spark):
    from stockwright.operators.reports import sector_relative_valuation
    rows = [("A", "NYSE", "Tech ", 10.0, 1.0), ("B", "NYSE", "Tech", 20.0, 2.0), ("C", "NYSE", "Tech", 30.0, 3.0),
            ("D", "NYSE", "Tech", -5.0, None), ("E", "NYSE", " ", 9.0, 1.0)]
    view = spark.createDataFrame(rows, "symbol string, exchangeShortName string, sector string, "
                                       "final_pe_ratio double, pbratio double")
    out = {r.symbol: r for r in sector_relative_valuation(view).collect()}
    assert set(out) == {"A", "B", "C", "D"}
    assert out["B"].sector_median_pe == 20.0 and out["A"].pe_vs_sector == 0.5 and out["C"].pb_vs_sector == 1.5
    assert [out[s].cheapness_rank for s in "ABCD"] == [1, 2, 3, None]
    assert out["A"].peers == 4


def test_rating_vs_score_case(spark):
    from stockwright.operators.reports import rating_vs_score
    score = spark.createDataFrame([("A", 80), ("B", 60), ("C", 60), ("D", 40)], "symbol string, total_score int")
    view = spark.createDataFrame([(s, "NYSE") for s in "ABCD"], "symbol string, exchangeShortName string")
    ratings = spark.createDataFrame([("A", 5), ("B", 3), ("C", 3), ("D", 1)], "symbol string, ratingScore int")
    r = rating_vs_score(score, view, ratings).collect()[0]
    assert (r.n, r.spearman_rho, r.mean_score_high_rating, r.mean_score_low_rating) == (4, 1.0, 80.0, 40.0)


def test_momentum_signal_case(spark):
    rows = [("A", "NYSE", D(2025, 12, 1), 50.0), ("A", "NYSE", D(2026, 11, 2), 75.0),
            ("A", "NYSE", D(2026, 12, 20), 999.0), ("B", "NYSE", D(2025, 6, 1), 10.0),
            ("B", "NYSE", D(2026, 10, 1), 11.0), ("C", "NYSE", D(2026, 6, 1), 5.0)]
    v = spark.createDataFrame(rows, "symbol string, exchangeShortName string, date date, close double")
    out = {r.symbol: r for r in P.momentum_signal(v, D(2026, 12, 31)).collect()}
    assert out["A"].momentum_pct == pytest.approx(50.0) and out["A"].end_date == D(2026, 11, 2)
    assert out["B"].momentum_pct == pytest.approx(10.0)
    assert (out["A"].momentum_rank, out["B"].momentum_rank) == (1, 2)
    assert out["C"].momentum_pct is None and out["C"].momentum_rank is None


def test_piotroski_score_case(spark):
    from stockwright.operators import strength as ST
    inc = spark.createDataFrame(
        [("A", 2023, 100, 40, 10, 1000), ("A", 2024, 150, 66, 12, 1000),
         ("B", 2020, 100, 40, 10, 10), ("B", 2022, 100, 40, 10, 10),
         ("C", 2023, 100, 50, -5, 10), ("C", 2024, 100, 50, -5, 0),
         ("D", 2023, 100, 40, 10, 10), ("D", 2024, 100, 40, 10, 10)],
        "symbol string, calendarYear int, revenue bigint, grossProfit bigint, netIncome bigint, "
        "weightedAverageShsOut bigint")
    bal = spark.createDataFrame(
        [("A", 2023, 200, 50, 25, 80), ("A", 2024, 200, 60, 20, 60),
         ("B", 2020, 100, 10, 10, 1), ("B", 2022, 100, 10, 10, 1),
         ("C", 2023, 100, 10, 10, None), ("C", 2024, 0, 10, 0, 5),
         ("D", 2023, 100, 10, 10, 1), ("D", 2024, 100, 10, 10, 1)],
        "symbol string, calendarYear int, totalAssets bigint, totalCurrentAssets bigint, "
        "totalCurrentLiabilities bigint, totalDebt bigint")
    cf = spark.createDataFrame(
        [("A", 2023, 15), ("A", 2024, 9), ("B", 2020, 1), ("B", 2022, 1), ("C", 2023, -1), ("C", 2024, -2),
         ("D", 2023, 1), ("D", 2024, 1)],
        "symbol string, calendarYear int, operatingCashFlow bigint")
    out = {(r.symbol, r.calendarYear): r for r in ST.fscore(inc, bal, cf, scope(spark, "A", "B", "C")).collect()}
    # Only years that follow a fiscal year on file, for symbols in scope.
    assert set(out) == {("A", 2024), ("C", 2024)}
    a = out[("A", 2024)]
    assert [a[n] for n in ST.SIGNALS] == [True, True, True, False, True, True, True, True, True]
    assert (a.signals_known, a.f_score) == (9, 8)
    c = out[("C", 2024)]
    # Zero assets, zero current liabilities and a zero share count leave those tests undecided.
    assert [c[n] for n in ST.SIGNALS] == [None, False, None, True, None, None, None, False, None]
    assert (c.signals_known, c.f_score) == (3, 1)


def test_market_breadth_case(spark):
    v = closes(spark, [1, 2, 3, 4]).unionByName(closes(spark, [5, 5, 5, 4], symbol="B"))
    got = sorted(tuple(r) for r in P.market_breadth(v, days=3).collect())
    d = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(4)]
    # (exchange, day, symbols, with full window, above mean, advancers, decliners, percent above)
    assert got == [
        ("NYSE", d[0], 2, 0, 0, 0, 0, None),
        ("NYSE", d[1], 2, 0, 0, 1, 0, None),
        # A: 3 over a mean of 2; B: 5 equals its flat mean, so it is not above.
        ("NYSE", d[2], 2, 2, 1, 1, 0, 50.0),
        ("NYSE", d[3], 2, 2, 1, 1, 1, 50.0),
    ]


def test_risk_adjusted_returns_case(spark):
    v = (closes(spark, [100, 110, 121, 108.9]).unionByName(closes(spark, [7], symbol="B"))
         .unionByName(closes(spark, [0, 5, 5], symbol="C")))
    rates = spark.createDataFrame([("NYSE", 0.0)], "exchangeShortName string, risk_free_rate double")
    out = {r.symbol: r for r in P.risk_adjusted_returns(v, rates, D(2024, 12, 31), periods=1).collect()}
    # B has one close and so no return.
    assert set(out) == {"A", "C"}
    a = out["A"]
    # Returns +10%, +10%, -10%: mean 1/30, sample deviation sqrt(0.04/3), shortfall root mean square sqrt(0.01/3).
    assert a.returns == 3
    assert a.annual_return_pct == pytest.approx(10 / 3)
    assert a.annual_volatility_pct == pytest.approx(100 * math.sqrt(0.04 / 3))
    assert a.sharpe_ratio == pytest.approx(1 / (2 * math.sqrt(3)))
    assert a.sortino_ratio == pytest.approx(1 / math.sqrt(3))
    c = out["C"]
    # The day after a zero close gives no return; one flat return leaves both ratios undefined.
    assert (c.returns, c.annual_return_pct, c.sharpe_ratio, c.sortino_ratio) == (1, 0.0, None, None)


def test_dividend_growth_case(spark):
    rows = ([("A", y, -p) for y, p in zip(range(2019, 2025), [10, 12, 12, 15, 18, 20])]
            + [("B", 2021, 0), ("B", 2022, -5), ("B", 2024, -6), ("C", 2024, None), ("D", 2024, 0)])
    cf = spark.createDataFrame(rows, "symbol string, calendarYear int, dividendsPaid bigint")
    out = {r.symbol: r for r in G.dividend_growth(cf, scope(spark, "A", "B", "C", "D")).collect()}
    # C has no dividend figure at all.
    assert set(out) == {"A", "B", "D"}
    a = out["A"]
    # The flat 2021 ends the first run; 2022, 2023 and 2024 rose.
    assert (a.calendarYear, a.dividends_paid, a.years_paid, a.increase_streak) == (2024, 20, 6, 3)
    assert a.dividend_cagr == pytest.approx((2 ** (1 / 5) - 1) * 100)
    b = out["B"]
    # A first payment after 0 is not a rise, and the missing 2023 breaks the run.
    assert (b.dividends_paid, b.years_paid, b.increase_streak) == (6, 2, 0)
    assert b.dividend_cagr == pytest.approx(((6 / 5) ** 0.5 - 1) * 100)
    d = out["D"]
    assert (d.dividends_paid, d.years_paid, d.increase_streak, d.dividend_cagr) == (0, 0, 0, None)


def test_portfolio_risk_case(spark):
    import statistics as st
    from stockwright.operators import portfolio as PF
    lots = spark.createDataFrame(
        [("a", "A", "nyse", 1, 100.0, 1.0), ("b", "B ", "NYSE", 3, 100.0, 1.0), ("c", "C", "NYSE", 5, 10.0, 0.0)],
        "stock string, symbol string, exchange string, quantity bigint, investment_price double, latest_price double")
    px = {"A": [100, 110, 110, 121], "B": [100, 100, 90, None], "C": [1, 2, 4, 8], "^IX": [100, 105, 105, 105]}
    rows = [(s, D(2024, 1, 1) + dt.timedelta(days=k), float(c)) for s, cs in px.items()
            for k, c in enumerate(cs) if c is not None]
    valid = spark.createDataFrame(rows, "symbol string, date date, close double")
    r = PF.portfolio_risk(PF.holding_lots(lots), valid, "^IX", D(2024, 12, 31), periods=1).collect()
    assert len(r) == 1 and r[0].exchange == "NYSE"
    r = r[0]
    # Cost weights 100 (A) and 300 (B); the sold lot C is left out; on the last day only A has a return.
    p, i = [0.025, -0.075, 0.1], [0.05, 0.0, 0.0]
    e = [a - b for a, b in zip(p, i)]
    assert r.days == 3
    assert r.annual_return_pct == pytest.approx(st.mean(p) * 100)
    assert r.annual_volatility_pct == pytest.approx(st.stdev(p) * 100)
    assert r.index_annual_return_pct == pytest.approx(st.mean(i) * 100)
    assert r.beta == pytest.approx(st.covariance(p, i) / st.variance(i))
    assert r.correlation == pytest.approx(st.correlation(p, i))
    assert r.tracking_error_pct == pytest.approx(st.stdev(e) * 100)
    assert r.information_ratio == pytest.approx(st.mean(e) / st.stdev(e))


def test_magic_formula_case(spark):
    from stockwright.operators import strength as ST
    inc = spark.createDataFrame(
        [("A", 2023, 1), ("A", 2024, 100), ("B", 2024, 50), ("C", 2024, 30), ("E", 2024, -5), ("F", 2024, 10),
         ("G", 2024, 10), ("H", 2024, 10)], "symbol string, calendarYear int, operatingIncome bigint")
    bal = spark.createDataFrame(
        [("A", 2023, 0), ("A", 2024, 100), ("B", 2024, 100), ("C", 2024, 0), ("E", 2024, 0), ("F", 2024, 0),
         ("G", 2024, 0), ("H", 2024, 0)], "symbol string, calendarYear int, netDebt bigint")
    met = spark.createDataFrame(
        [("A", 0.2), ("B", 0.3), ("C", 0.5), ("E", 0.9), ("F", 0.9), ("G", None), ("H", 0.1)],
        "symbol string, roic double")
    snap = spark.createDataFrame(
        [("A", False, 900), ("B", False, 400), ("C", False, 1000), ("E", False, 100), ("F", True, 100),
         ("G", False, 100), ("H", False, 100)], "symbol string, isEtf boolean, marketCap bigint")
    sc = scope(spark, "A", "B", "C", "E", "F", "G").unionByName(scope(spark, "H", ex="NASDAQ"))
    out = {r.symbol: r for r in ST.magic_formula(inc, bal, met, snap, sc).collect()}
    # E has a loss, F is an ETF and G has no ROIC, so none of them is ranked.
    assert set(out) == {"A", "B", "C", "H"}
    a = out["A"]
    assert (a.calendarYear, a.ebit, a.enterprise_value, a.earnings_yield) == (2024, 100, 1000, 0.1)
    # A and B tie on earnings yield (0.1); ROIC ranks C, B, A; sums 4, 3, 4.
    got = {s: (r.earnings_yield_rank, r.roic_rank, r.combined_rank, r.magic_rank) for s, r in out.items()}
    assert got == {"A": (1, 3, 4, 2), "B": (1, 2, 3, 1), "C": (3, 1, 4, 2), "H": (1, 1, 2, 1)}


def test_sector_performance_case(spark):
    from stockwright.operators.reports import sector_performance
    rets = spark.createDataFrame(
        [("A", "NYSE", 2024, 10.0), ("B", "NYSE", 2024, -5.0), ("C", "NYSE", 2024, 10.0), ("D", "NYSE", 2024, None),
         ("E", "NYSE", 2024, 20.0), ("F", "NYSE", 2024, 3.0), ("G", "NASDAQ", 2024, 1.0)],
        "symbol string, exchangeShortName string, year int, rate_of_return double")
    snap = spark.createDataFrame(
        [("A", "Tech", False), ("B", "Tech", False), ("C", "Tech", False), ("D", "Tech", False), ("E", "Tech", True),
         ("F", None, False), ("G", "Tech", False)], "symbol string, sector string, isEtf boolean")
    got = sorted(tuple(r) for r in sector_performance(rets, snap).collect())
    # D has no return, E is an ETF and F has no sector; A and C tie for best, so the greater symbol wins.
    assert got[0] == ("NASDAQ", "Tech", 2024, 1, 1.0, 1.0, 1.0, 100.0, "G")
    assert got[1][:7] == ("NYSE", "Tech", 2024, 3, 5.0, -5.0, 10.0) and got[1][8] == "C"
    assert got[1][7] == pytest.approx(200 / 3)


def test_price_range_52w_case(spark):
    v = (closes(spark, [5, 9, 3, 9, 3, 4]).unionByName(closes(spark, [50], start=D(2023, 12, 31), symbol="B"))
         .unionByName(closes(spark, [10], start=D(2024, 6, 1), symbol="B")))
    out = {r.symbol: r for r in P.price_range_52w(v, D(2024, 12, 31)).collect()}
    a = out["A"]
    # High 9 and low 3 are each reached twice; the later day is reported.
    assert (a.latest_date, a.latest_close, a.high_52w, a.high_date, a.low_52w, a.low_date) == (
        D(2024, 1, 6), 4.0, 9.0, D(2024, 1, 4), 3.0, D(2024, 1, 5))
    assert (a.pct_below_high, a.pct_above_low, a.at_high) == (pytest.approx(500 / 9), pytest.approx(100 / 3), False)
    b = out["B"]
    # The close of 2023-12-31 is a year before the as-of date, so it is outside the span.
    assert (b.high_52w, b.low_52w, b.pct_below_high, b.pct_above_low, b.at_high) == (10.0, 10.0, 0.0, 0.0, True)


def test_liquidity_case(spark):
    day = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    rows = [("A", day[0], 10.0, 100, True), ("A", day[1], 11.0, 0, True), ("A", day[2], 11.0, None, True),
            ("A", day[3], 12.1, 1000, True), ("A", day[4], 0.0, 5, False), ("Z", day[0], 1.0, 1, True)]
    clean = spark.createDataFrame(rows, "symbol string, date date, close double, volume bigint, valid boolean")
    out = P.liquidity(clean, scope(spark, "A"), D(2024, 12, 31)).collect()
    # Z is not in scope; A's zero close is not a valid day.
    assert len(out) == 1
    a = out[0]
    assert (a.trading_days, a.volume_days, a.zero_volume_days) == (4, 3, 1)
    assert a.avg_traded_value == pytest.approx((1000 + 0 + 12100) / 3)
    # Only the last day has both a return (+10%) and a positive traded value (12100).
    assert a.amihud_illiquidity == pytest.approx(0.1 / 12100 * 1e6)
