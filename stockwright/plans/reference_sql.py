"""Reference SQL of the jobs, for checking them against an independent engine.

``sql/`` holds one SELECT per relation, written for DuckDB over the raw
tables registered as views under their own names, with the default as-of
date (2026-12-31) and parameters. A relation may read other relations by
name; ``statement(name)`` inlines them as common table expressions in
dependency order, giving one self-contained statement per job.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose full result the reference SQL states.
CHECKED_JOBS = (
    "load_symbol_master", "exchange_universe", "load_exchange_snapshots", "load_sector_pe",
    "load_price_history", "load_income_statement", "load_balance_sheet", "load_cash_flow_statement",
    "load_vendor_metrics", "load_shares_float", "load_ratings", "history_coverage", "latest_key_metrics",
    "graham_values", "market_cap_band", "eps_summary", "ebitda_growth", "netincome_growth",
    "revenue_growth", "fcf_growth", "avg_price_50d", "avg_price_200d", "avg_price_5y",
    "golden_death_cross", "annual_returns", "ytd_running_return", "return_volatility", "daily_returns",
    "max_drawdown", "market_beta", "pe_pb_ratios", "price_cashflow_ratios", "expected_return",
    "cost_of_equity", "cost_of_debt", "capital_structure", "wacc", "fcf_projection", "dcf_valuation",
    "decision_view", "fundamental_labels", "value_labels", "growth_labels", "company_analysis",
    "company_score", "fair_price", "holdings_report", "growth_screen", "near_cross_holdings",
    "sector_leaders", "holdings_valuation", "portfolio_vs_benchmark", "strategy_rebalance",
    "price_quality_report", "statement_restatements", "snapshot_changes", "currency_mismatch_report",
    "upsert_price_load", "upsert_statements", "stream_price_ingest", "stream_latest_close",
    "dividend_summary", "sector_relative_valuation", "rating_vs_score", "momentum_signal",
    "holdings_attribution", "piotroski_score", "market_breadth", "risk_adjusted_returns",
    "dividend_growth", "portfolio_risk", "magic_formula", "sector_performance", "price_range_52w",
    "liquidity", "altman_z_score", "price_gaps", "statement_reconciliation", "valuation_history",
    "graham_defensive_screen", "lynch_growth_value", "factor_returns", "return_peers",
)


@cache
def relation_names() -> frozenset[str]:
    return frozenset(p.stem for p in SQL_DIR.glob("*.sql"))


@cache
def body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _code(text: str) -> str:
    return "\n".join(line.split("--", 1)[0] for line in text.splitlines())


def dependencies(name: str) -> list[str]:
    """Relations that ``name`` reads, directly or not, in dependency order."""
    names = relation_names()
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", _code(body(n))))
        for dep in sorted((words & names) - {n}):
            visit(dep)
        order.append(n)

    visit(name)
    return order[:-1]


def statement(name: str) -> str:
    """One self-contained SQL statement computing relation ``name``."""
    deps = dependencies(name)
    main = body(name)
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{body(d)}\n)" for d in deps)
    if re.match(r"(?is)^\s*(--[^\n]*\n\s*)*with\s", main):
        main = re.sub(r"(?is)^\s*((--[^\n]*\n\s*)*)with\s", "", main, count=1)
        return f"WITH {ctes},\n{main}"
    return f"WITH {ctes}\n{main}"


def statements() -> dict[str, str]:
    return {name: statement(name) for name in CHECKED_JOBS}
