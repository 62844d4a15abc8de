"""Results without reference SQL, checked by recomputing them another way."""

import pandas as pd
import pytest
from stockwright.plans import jobs


def dcf_value(g, fcf, r, t, shares):
    pv = sum(fcf * (1 + g) ** n / (1 + r) ** n for n in range(1, 6))
    tv = fcf * (1 + g) ** 5 * (1 + t) / (r - t) / (1 + r) ** 5
    return (pv + tv) / shares


def test_implied_growth_reproduces_live_price(spark, sf001):
    dcf = {r.symbol: r for r in jobs.dcf_valuation(spark, sf001).collect()}
    gdp = {"NYSE": 1.5, "NASDAQ": 1.5, "NSE": 5.5, "BSE": 5.5}
    rows = jobs.implied_growth_rate(spark, sf001).collect()
    assert rows
    for r in rows:
        d = dcf[r.symbol]
        if r.implied_growth is None:
            continue
        v = dcf_value(r.implied_growth, d.current_fcf, d.wacc / 100, gdp[d.exchangeShortName] / 100,
                      d.outstandingShares)
        assert -0.5 <= r.implied_growth <= 1.0
        assert v == pytest.approx(r.live_price, rel=1e-6)


def test_sector_pe_quantiles_are_ranks_within_bound(spark, sf001):
    view = jobs.decision_view(spark, sf001).collect()
    for r in jobs.sector_pe_quantiles(spark, sf001).collect():
        vals = sorted(v.final_pe_ratio for v in view if v.exchangeShortName == r.exchangeShortName
                      and v.sector and v.sector.strip() == r.sector and v.final_pe_ratio and v.final_pe_ratio > 0)
        assert r.n == len(vals)
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for v in vals if v < x) + 1
            hi = sum(1 for v in vals if v <= x)
            tol = max(1.0, 0.01 * len(vals))
            assert lo - tol <= q * len(vals) <= hi + tol


@pytest.fixture(scope="module")
def tiny():
    from conftest import data_dir
    return f"{data_dir()}/sf0.001"


def test_refresh_exchange_rewrites_only_that_exchange(spark, tiny):
    rows = jobs.refresh_exchange(spark, tiny, exchange="NASDAQ").collect()
    assert rows
    assert all(r.rewritten == (r.exchangeShortName == "NASDAQ") for r in rows)


def test_audit_log_has_a_row_per_stage_and_exchange(spark, tiny):
    log = jobs.refresh_audit_log(spark, tiny).collect()
    keys = {(r.proc_name, r.exchange) for r in log}
    assert len(log) == len(keys) == 12 * 4 + 1
    view_rows = {}
    for r in jobs.decision_view(spark, tiny).collect():
        view_rows[r.exchangeShortName] = view_rows.get(r.exchangeShortName, 0) + 1
    for r in log:
        if r.proc_name == "decision_view_info":
            assert r.row_count == view_rows.get(r.exchange, 0)


def test_reset_empties_derived_tables_and_keeps_log(spark, tiny):
    rows = jobs.reset_derived_layer(spark, tiny).collect()
    assert len(rows) == 26
    assert all(r.rows_after_truncate == 0 for r in rows)
    assert any(r.rows_refreshed > 0 for r in rows)
    assert all(r.run_log_rows == 49 for r in rows)


def test_monthly_run_stores_conformed_derived_and_report(spark, tiny):
    out = {(r.table_name, r.exchangeShortName): r.rows for r in jobs.full_refresh(spark, tiny).collect()}
    assert out[("conformed/clean_prices", None)] == jobs.load_price_history(spark, tiny).count()
    assert out[("conformed/symbol_master", None)] == jobs.load_symbol_master(spark, tiny).count()
    assert out[("holdings_report", "2026-12-31")] == jobs.holdings_report(spark, tiny).count()
    per_ex = {ex: n for (t, ex), n in out.items() if t == "decision_view"}
    assert sum(per_ex.values()) == jobs.decision_view(spark, tiny).count()
