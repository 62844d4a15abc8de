"""Reading the raw vendor tables.

A warehouse root holds one Parquet dataset per table, named
``<root>/<table>.parquet`` (a file or a directory of part files). Reads are
lazy: Spark prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("symbol_list", "stock_screener", "sector_pe", "historical_prices", "income_statement", "balance_sheet_detail",
              "balance_sheet", "cash_flow_statement", "key_metrics", "financial_growth",
              "shares_float", "api_rating", "portfolio_stocks")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``root``."""
    if root is None:
        raise ValueError(f"no warehouse root given to read {name}")
    return spark.read.parquet(table_path(root, name))
