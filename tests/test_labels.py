"""The decision view and its labels on hand-made stocks at, above and below the limits."""

import datetime as dt

from stockwright.operators import analysis as A


def table(spark, columns, *rows):
    """``columns`` are doubles after the symbol, unless a type follows a colon."""
    typed = ", ".join(c.replace(":", " ") if ":" in c else f"{c} double" for c in columns.split())
    return spark.createDataFrame(list(rows), f"symbol string, {typed}")


def test_decision_view_rows_and_sector_pe(spark):
    """ETFs, stocks without a P/E row, stocks that may be ETFs and unlisted ones have no row."""
    snapshots = table(spark, "companyName:string industry:string sector:string marketCap:bigint beta isEtf:boolean",
                      *[(s, s, "i", " Energy ", 5, 1.0, etf) for s, etf in
                        (("A", False), ("etf", True), ("maybe", None), ("nope", False), ("unlisted", False))])
    scope = table(spark, "exchangeShortName:string", *[(s, "NYSE") for s in ("A", "etf", "maybe", "nope")])
    pepb = table(spark, "calendarYear:int _5yr_avg_eps _50day_avg_price _200day_avg_price latest_close_price final_pe_ratio pbratio "
                 "ratio_pe_into_pb", *[(s, 2025, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 30.0) for s in ("A", "etf", "maybe", "unlisted")])
    one = lambda c, *v: table(spark, c, ("A", *v))
    sectors = spark.createDataFrame([("energy", "NYSE", 9.0), ("energy", "NSE", 8.0)], "sector_key string, exchange string, pe double")
    rows = A.decision_view(snapshots, scope, pepb, one("ebitda_cagr", 1.0), one("netincome_cagr", 2.0), one("revenue_cagr", 3.0),
                           one("price_ocf_ratio", 4.0), one("grahamNetNet grahamNumber", 5.0, 6.0), one("company_cap:string", "mid"),
                           sectors).collect()
    assert [r.symbol for r in rows] == ["A"]
    assert (rows[0].sector_pe_ratio, rows[0].revenue_cagr, rows[0].grahamNumber, rows[0].company_cap) == (9.0, 3.0, 6.0, "mid")


def test_fundamental_labels_at_their_limits(spark):
    view = table(spark, "industry:string sector:string calendarYear:int", *[(s, None, None, 2025) for s in "ABCD"])
    eps = table(spark, "positive_eps_growth_3yrs:int recent_eps_growth:int", ("A", 1, 1), ("B", 0, 1), ("C", 0, 0))
    metrics = table(spark, "debtToEquity currentRatio inventoryTurnover roe roic", ("A", 0.5, 2.0, 6.0, 0.15, 0.15),
                    ("B", 1.0, 1.5, 3.0, 0.10, 0.08), ("C", -0.1, 1.49, 2.9, 0.09, 0.07))
    got = {r.symbol: set(r.asDict()[c] for c in A.FUNDAMENTAL_LABELS) for r in A.fundamental_labels(view, eps, metrics).collect()}
    assert got == {"A": {"good"}, "B": {"fair"}, "C": {"poor"}, "D": {None}}


def test_value_labels_at_their_limits(spark):
    """A loss-maker is poor on all that rests on P/E, however low that is."""
    view = table(spark, "latest_close_price final_pe_ratio pbratio ratio_pe_into_pb sector_pe_ratio price_ocf_ratio",
                 ("A", 30.0, 15.0, 1.5, 22.5, 18.75, 10.0), ("B", 30.0, 25.0, 3.0, 50.0, 25.0, 20.0),
                 ("C", 30.0, 25.1, 3.1, 50.1, 25.0, -1.0), ("loss", 30.0, 1.0, 1.0, 1.0, 9.0, 1.0), ("none", *[None] * 6))
    pepb = table(spark, "latest_price_date:date ttm_eps", *[(s, dt.date(2026, 1, 2), e) for s, e in (("A", 2.0), ("B", 1.0), ("C", 1.0), ("loss", 0.0))])
    metrics = table(spark, "bookValuePerShare priceToSalesRatio", ("A", 20.0, 1.5), ("B", 0.0, 3.0), ("C", 1.0, 3.1), ("loss", 1.0, 1.0))
    rows = {r.symbol: r.asDict() for r in A.value_labels(view, pepb, table(spark, "price_fcf_ratio", ("A", 7.0)), metrics).collect()}
    labels = {s: {r[c] for c in A.VALUE_LABELS} for s, r in rows.items()}
    assert (labels["A"], labels["B"], labels["C"], labels["none"]) == ({"good"}, {"fair"}, {"poor"}, {None})
    on_pe = ("pe_ratio_analysis", "pe_and_sector_pe_analysis", "pepb_ratio_analysis")
    assert all(rows["loss"][c] == ("poor" if c in on_pe else "good") for c in A.VALUE_LABELS)
    assert (rows["A"]["live_peratio"], rows["A"]["live_pbratio"], rows["B"]["live_pbratio"], rows["loss"]["live_peratio"]) == (15.0, 1.5, None, None)


def test_growth_labels_and_all_labels_together(spark):
    view = table(spark, "industry:string", *[(s, None) for s in "ABCD"])
    rates = [("A", 15.0), ("B", 5.0), ("C", 4.9)]
    cagr = [table(spark, f"{c}_cagr", *rates) for c in ("ebitda", "netincome", "revenue")]
    metrics = table(spark, "roe roic capexToOperatingCashFlow capexToRevenue", ("A", 0.20, 0.11, 0.3, 0.05),
                    ("B", 0.12, 0.10, 0.6, 0.1), ("C", 0.11, None, 0.7, -0.1))
    growth = table(spark, "fiveYShareholdersEquityGrowthPerShare fiveYOperatingCFGrowthPerShare fiveYDividendperShareGrowthPerShare "
                   "rdexpenseGrowth", ("A", 0.5, 0.5, 0.5, 0.1), ("B", 0.0, 0.0, 0.0, 0.0), ("C", -0.1, -0.1, -0.1, -0.1))
    labelled = A.growth_labels(view, *cagr, metrics, growth, table(spark, "wacc", ("A", 10.0), ("B", 10.0), ("C", 10.0)))
    rows = {r.symbol: r.asDict() for r in labelled.collect()}
    beats = "is_roic_greater_wacc"
    assert {s: r[beats] for s, r in rows.items()} == {"A": "Y", "B": "N", "C": None, "D": None}
    assert {s: {r[c] for c in A.GROWTH_LABELS if c != beats} for s, r in rows.items()} == {"A": {"good"}, "B": {"fair"}, "C": {"poor"}, "D": {None}}

    def same(names, value):
        return table(spark, "calendarYear:int " + " ".join(f"{c}:string" for c in names), ("A", 2025, *[value] * len(names)))
    whole = A.company_analysis(same(A.FUNDAMENTAL_LABELS, "poor"), same(A.VALUE_LABELS, "fair"), labelled).collect()
    assert len(whole) == 1 and len(A.ALL_LABELS) == 23 and whole[0][2:] == tuple(whole[0][c] for c in A.ALL_LABELS)
    assert (whole[0].roe_analysis, whole[0].pb_ratio_analysis, whole[0].roe_growth) == ("poor", "fair", "good")
