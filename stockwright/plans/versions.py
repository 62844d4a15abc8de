"""Derived tables in versions: each is built apart from what readers see and then published whole, or not at all.

Under a warehouse folder, ``versions/<name>/<table>`` holds a version and ``published/<n>`` the name of the one
published ``n``-th. Readers follow the last of these that is complete, so a publication is one commit, whatever the number of
tables. One job publishes at a time. Earlier versions stay until the folder's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.config import DEFAULT_EXCHANGES, as_date
from stockwright.operators.conform import exchange_scope, screener_snapshots, sector_pe_latest
from stockwright.plans.market import Market, market_after_load
from stockwright.plans.refresh import STAGES
from stockwright.sources import store

TABLES: tuple[tuple[str, str], ...] = tuple(t for stage in STAGES for t in stage.tables)
# Tables whose stocks are counted before a version is published.
CHECKED = ("eps_summary", "ebitda_growth", "golden_death_cross", "pe_pb_ratios", "price_cashflow_ratios", "decision_view",
           "fundamental_labels", "value_labels", "wacc", "growth_labels", "dcf_valuation", "company_score")
# Loads of these change the scores of the stocks they name.
SCORED_INPUTS = ("income_statement", "balance_sheet", "cash_flow_statement", "historical_prices", "stock_screener",
                 "key_metrics", "financial_growth", "shares_float")


def published_count(spark: SparkSession, warehouse: str) -> int:
    n = 0
    while store.exists(spark, f"{warehouse}/published/{n + 1}/_SUCCESS"):
        n += 1
    return n


def published(spark: SparkSession, warehouse: str) -> str | None:
    """The name of the version that readers see."""
    n = published_count(spark, warehouse)
    return spark.read.parquet(f"{warehouse}/published/{n}").first()[0] if n else None


def publish(spark: SparkSession, warehouse: str, version: str) -> None:
    marker = spark.range(1).select(F.lit(version).alias("version"))
    marker.write.mode("overwrite").parquet(f"{warehouse}/published/{published_count(spark, warehouse) + 1}")


def read_table(spark: SparkSession, warehouse: str, version: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse}/versions/{version}/{name}")


def build_version(m: Market, warehouse: str, kept: str | None = None, touched: DataFrame | None = None) -> str:
    """Writes all derived tables of ``m`` as a new version and returns its name.

    With ``kept``, ``m`` holds the ``touched`` stocks only, and the rows of all others are taken from that version.
    """
    spark, version = m.spark, uuid.uuid4().hex
    m.reduce_prices_once()
    for name, attribute in TABLES:
        rows = getattr(m, attribute)
        if kept is not None:
            others = read_table(spark, warehouse, kept, name).join(touched, "symbol", "left_anti")
            rows = others.unionByName(rows)
        rows.write.parquet(f"{warehouse}/versions/{version}/{name}")
    return version


# ------------------------------------------------------------ checked publication

def _stocks(spark: SparkSession, warehouse: str, version: str | None) -> DataFrame:
    """(table_name, symbol) of the stocks that the checked tables of a version hold."""
    if version is None:
        return spark.createDataFrame([], "table_name string, symbol string")
    tables = [read_table(spark, warehouse, version, t).select(F.lit(t).alias("table_name"), "symbol") for t in CHECKED]
    return reduce(DataFrame.unionByName, tables).distinct()


def check_version(spark: SparkSession, warehouse: str, version: str, scope: DataFrame, max_lost: float = 5.0,
                  exchanges: Sequence[str] = DEFAULT_EXCHANGES) -> DataFrame:
    """Compares the stocks of ``version`` with those of the published one, per checked table and exchange.

    A table passes where it has lost ``max_lost`` percent of its stocks at most. The lost stocks are stored in the
    version as ``lost_stocks``. ``scope`` is (symbol, exchangeShortName).
    """
    old = _stocks(spark, warehouse, published(spark, warehouse)).withColumn("old", F.lit(1))
    new = _stocks(spark, warehouse, version).withColumn("new", F.lit(1))
    both = (old.join(new, ["table_name", "symbol"], "full")
            .join(scope.select("symbol", F.col("exchangeShortName").alias("exchange")), "symbol"))
    gone = F.col("new").isNull()
    both.where(gone).select("table_name", "exchange", "symbol").write.parquet(f"{warehouse}/versions/{version}/lost_stocks")
    counts = both.groupBy("table_name", "exchange").agg(
        F.count("old").alias("stocks_before"), F.count("new").alias("stocks_after"),
        F.count(F.when(gone, 1)).alias("lost"), F.count(F.when(F.col("old").isNull(), 1)).alias("gained"))
    every = spark.createDataFrame([(t, e) for t in CHECKED for e in exchanges], "table_name string, exchange string")
    return (every.join(counts, ["table_name", "exchange"], "left").na.fill(0)
            .withColumn("passed", 100 * F.col("lost") <= max_lost * F.col("stocks_before")))


def publish_if_sound(spark: SparkSession, warehouse: str, version: str, scope: DataFrame, max_lost: float = 5.0) -> DataFrame:
    """Publishes all tables of ``version`` if every check passes, else none; returns the checks, which are stored with it."""
    path = f"{warehouse}/versions/{version}/checks"
    check_version(spark, warehouse, version, scope, max_lost).write.parquet(path)
    checks = spark.read.parquet(path)
    sound = checks.where(~F.col("passed")).isEmpty()
    if sound:
        publish(spark, warehouse, version)
    return checks.withColumn("published", F.lit(sound))


# ------------------------------------------------------------ incremental refresh

def touched_stocks(spark: SparkSession, root: str, day) -> DataFrame:
    """The stocks whose scores the load of ``day`` can change: those it has rows of, and those of a sector and exchange
    whose P/E it changes."""
    now = Market(spark, root, materialize=False)
    loaded = F.col("date_added") == F.lit(as_date(day))
    named = [now.raw(t).where(loaded).select(F.trim("symbol").alias("symbol")) for t in SCORED_INPUTS]
    known, earlier = (sector_pe_latest(now.raw("sector_pe").where(c)).select("sector_key", F.col("exchange").alias("exchangeShortName"), "pe")
                      for c in (F.col("date_added") <= F.lit(as_date(day)), F.col("date_added") < F.lit(as_date(day))))
    sectors = known.subtract(earlier)
    screened = screener_snapshots(now.raw("stock_screener").where(F.col("date_added") <= F.lit(as_date(day))))
    peers = (screened.select("symbol", F.lower(F.trim("sector")).alias("sector_key"))
             .join(exchange_scope(now.raw("symbol_list")), "symbol").join(sectors, ["sector_key", "exchangeShortName"], "left_semi"))
    return reduce(DataFrame.unionByName, [*named, peers.select("symbol")]).where(F.col("symbol").isNotNull()).distinct()


def apply_load(spark: SparkSession, root: str, warehouse: str, day, as_of=None) -> str:
    """Brings the published tables up to date with the load of ``day``, computing only the stocks that it touches, and
    publishes the result. Loads are applied in the order of their days."""
    before = published(spark, warehouse)
    path = f"{warehouse}/touched/{uuid.uuid4().hex}"
    touched_stocks(spark, root, day).write.parquet(path)
    touched = spark.read.parquet(path)
    version = build_version(market_after_load(spark, root, day, as_date(as_of), touched), warehouse, before, touched)
    publish(spark, warehouse, version)
    return version


def score_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The scores ``after`` a load with what it did to each: 'new', 'updated' or 'kept'."""
    values = [c for c in after.columns if c != "symbol"]
    old = before.select("symbol", F.struct(*values).alias("old"))
    same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"old.{c}")), values, F.lit(True))
    action = F.when(F.col("old").isNull(), "new").when(same, "kept").otherwise("updated")
    return after.join(old, "symbol", "left").select(*after.columns, action.alias("action"))
