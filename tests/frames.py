"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("symbol_list", "stock_screener", "sector_pe", "historical_prices", "income_statement", "balance_sheet_detail",
              "balance_sheet", "cash_flow_statement", "key_metrics", "financial_growth", "shares_float",
              "api_rating", "portfolio_stocks")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables under ``root`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return ("bad-float", str(v))
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, places - 1 - mag)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return _norm(float(v), places)
    return v


def _key(row, places):
    return tuple((x is None, str(type(x)), x) for x in (_norm(v, places) for v in row))


def diff_rows(got: list[tuple], want: list[tuple], places: int = 9) -> tuple[list, list]:
    """Rows only in ``got`` and only in ``want``, comparing floats to
    ``places`` significant digits."""
    g = sorted((_key(r, places) for r in got), key=repr)
    w = sorted((_key(r, places) for r in want), key=repr)
    from collections import Counter
    cg, cw = Counter(g), Counter(w)
    return list((cg - cw).elements()), list((cw - cg).elements())


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
