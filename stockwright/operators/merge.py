"""Merges of new loads into stored clean tables.

A load is reduced to one row per key and stored as a change (see
``sources.changes``), so a merge writes about as much as the load brings and
reads nothing. What a key's row is follows when the table is read: the one of the latest load. Every merge
is idempotent: applying a load that is already in the table changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.conform import INCOME_COLUMNS, PRICE_VALUES, clean_prices, statements
from stockwright.sources.changes import ChangedTable

PRICE_KEYS, STATEMENT_KEYS = ("symbol", "date"), ("symbol", "calendarYear")
STATEMENT_VALUES = ("revenue", "ebitda", "netIncome", "eps")


def latest_load(keys: tuple[str, ...]):
    """Combines rows with ``best`` (a struct that begins with the load date) and ``load_set`` (the loads that held
    the key): the greatest struct wins and the sets unite."""
    return lambda rows: rows.groupBy(*keys).agg(
        F.max("best").alias("best"), F.array_distinct(F.flatten(F.collect_list("load_set"))).alias("load_set"))


def price_rows(raw: DataFrame) -> DataFrame:
    """Raw price rows of one or more loads as rows of the price table's state."""
    clean = clean_prices(raw, values=PRICE_VALUES)
    loads = raw.groupBy(*PRICE_KEYS).agg(F.collect_set("date_added").alias("load_set"))
    return clean.join(loads, list(PRICE_KEYS)).select(
        *PRICE_KEYS, F.struct("date_added", "close", "adjClose", "valid").alias("best"), "load_set")


def price_table(spark: SparkSession, path: str) -> ChangedTable:
    return ChangedTable(spark, path, latest_load(PRICE_KEYS))


def merge_price_load(spark: SparkSession, path: str, batch_raw: DataFrame, name: str) -> None:
    """Merges the raw price rows of one load, which ``name`` tells from others."""
    price_table(spark, path).apply(price_rows(batch_raw), name)


def merged_prices(spark: SparkSession, path: str) -> DataFrame:
    """The clean price table, with the first load that held each key."""
    return price_table(spark, path).read().select(*PRICE_KEYS, "best.close", "best.adjClose", "best.date_added", "best.valid",
                                                  F.array_min("load_set").alias("first_added"))


def price_actions(table: DataFrame, batch_keys: DataFrame, load_date) -> DataFrame:
    """The table with ``action``: 'new' for keys first seen in the load,
    'updated' for earlier keys the load held, 'kept' for the rest."""
    keys = batch_keys.select("symbol", "date").distinct().withColumn("_in_batch", F.lit(True))
    d = F.lit(load_date).cast("date")
    action = (F.when(F.col("_in_batch").isNull(), "kept")
              .when(F.col("first_added") >= d, "new").otherwise("updated"))
    return (table.join(keys, ["symbol", "date"], "left")
            .select("symbol", "date", "close", "adjClose", "date_added", "valid", action.alias("action")))


def statement_table(spark: SparkSession, path: str) -> ChangedTable:
    return ChangedTable(spark, path, latest_load(STATEMENT_KEYS))


def merge_statement_load(spark: SparkSession, path: str, raw_load: DataFrame, name: str) -> None:
    """Merges the income statements of one load, which ``name`` tells from others."""
    rows = statements(raw_load, INCOME_COLUMNS).select(
        *STATEMENT_KEYS, F.struct("date_added", *STATEMENT_VALUES).alias("best"), F.array("date_added").alias("load_set"))
    statement_table(spark, path).apply(rows, name)


def merged_statements(spark: SparkSession, path: str) -> DataFrame:
    """The latest figures of each symbol and year, and how many loads have reported it."""
    return statement_table(spark, path).read().select(
        *STATEMENT_KEYS, *[f"best.{c}" for c in STATEMENT_VALUES], "best.date_added",
        F.size("load_set").cast("bigint").alias("versions"))
