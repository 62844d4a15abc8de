"""Vendor loads carried from payload to stored raw tables, so that a load can be applied again at any time.

Each table of a load is parsed once and written once. Its rows land in one of
three places under ``<warehouse>/<table>``, each partitioned by load date:

- ``outcome=stored``: the raw table, one row per key and load;
- ``outcome=quarantined``: further rows of a key within the same load;
- ``outcome=payload``: payloads without rows, with the reason.

A ledger with one row per payload follows. Applying a load replaces what an
earlier attempt at it left, so neither a repeated nor an interrupted load leaves copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwright.functions import int_year
from stockwright.operators import conform as C
from stockwright.sources import files, store
from stockwright.sources import payloads as P

LEDGER = "load_ledger"
OUTCOMES = ("stored", "quarantined", "payload")
LEDGER_SCHEMA = ("table_name string, date_added date, symbol string, status string, parsed_rows bigint, "
                 "appended_rows bigint, quarantined_rows bigint")


@dataclass(frozen=True)
class Feed:
    """How a table arrives: the row format of its payloads, the key of a row within a symbol's load,
    and which of several rows with one key is the right one (greatest first)."""

    row: T.StructType
    key: tuple[str, ...]
    prefer: tuple[str, ...]
    within: str | None = None  # the payload's field that holds the rows, where it isn't an array of rows itself


FEEDS: dict[str, Feed] = {
    "historical_prices": Feed(P.PRICE_BAR, ("date",), ("close", *C.PRICE_VALUES), within="historical"),
    "income_statement": Feed(P.INCOME_ROW, ("calendarYear",), ("acceptedDate", *C.INCOME_COLUMNS)),
    "balance_sheet": Feed(P.BALANCE_ROW, ("calendarYear",), ("acceptedDate", *C.BALANCE_COLUMNS)),
    "cash_flow_statement": Feed(P.CASH_FLOW_ROW, ("calendarYear",), ("acceptedDate", *C.CASH_FLOW_COLUMNS)),
    "shares_float": Feed(P.SHARES_ROW, (), ("has_shares", "date", "outstandingShares", "floatShares", "freeFloat")),
}


def parse(payloads: DataFrame, feed: Feed) -> DataFrame:
    """A row for each record of the payloads (symbol, date_added, body), and for each payload without records
    a row with the ``reason`` instead: 'empty' or what is wrong with it."""
    body, rows = F.col("body"), T.ArrayType(feed.row)
    kind = T.StructType([T.StructField(feed.within, rows)]) if feed.within else rows
    read = F.from_json(body, kind)
    records = read[feed.within] if feed.within else read
    array = F.ltrim(body).startswith("[")
    reason = (F.when(body.isNull() | F.try_parse_json(body).isNull(), "not json")
              .when(body.rlike(r"^\s*\[\s*\]\s*$"), "empty")
              .when(array if feed.within else ~array, "not an object" if feed.within else "not an array")
              .when(F.col("records").isNull(), f"no {feed.within or 'rows'}")
              .when(F.size("records") == 0, "empty"))
    found = (payloads.select("symbol", "date_added", "body", records.alias("records"))
             .select("symbol", "date_added", reason.alias("reason"), "records"))
    return (found.select("symbol", "date_added", "reason", F.explode_outer(F.when(F.col("reason").isNull(), F.col("records")))
                         .alias("r"))
            .select("symbol", "date_added", "reason", *[F.col(f"r.{f}").alias(f) for f in feed.row.names if f != "symbol"]))


def judge(rows: DataFrame, feed: Feed) -> DataFrame:
    """Adds where each parsed row belongs (``outcome``), and to quarantined ones the reason. A row whose key
    has a missing part is not compared with others, as a unique index doesn't either."""
    keys = [int_year(k) if k == "calendarYear" else F.col(k) for k in feed.key]
    whole = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys], F.lit(True))
    lead = {"has_shares": F.col("outstandingShares").isNotNull()} if "has_shares" in feed.prefer else {}
    rest = [f for f in feed.row.names if f not in (*feed.prefer, "symbol")]
    order = [F.desc_nulls_last(lead.get(c, F.col(c))) for c in dict.fromkeys((*feed.prefer, *rest)) if c != "date_added"]
    place = F.row_number().over(Window.partitionBy("symbol", "date_added", *keys).orderBy(*order))
    repeated = F.col("reason").isNull() & whole & (place > 1)
    return (rows.withColumn("repeated", repeated)
            .withColumn("outcome", F.when(F.col("reason").isNotNull(), "payload").when(F.col("repeated"), "quarantined")
                        .otherwise("stored"))
            .withColumn("reason", F.when(F.col("repeated"), "repeated key").otherwise(F.col("reason"))).drop("repeated"))


def apply_loads(spark: SparkSession, warehouse: str, table: str, payloads: DataFrame, feed: Feed | None = None) -> None:
    """Applies the payloads (symbol, date_added, body) of one or more loads to a stored table and its ledger.

    Only the loads that occur in ``payloads`` are written, each as a whole. Payloads of the same load that
    arrived earlier, for other symbols, stay. Loads don't depend on each other: a key that
    another load holds too is a revision, not a repetition.
    """
    feed = feed or FEEDS[table]
    path, book = store.table_path(warehouse, table), store.table_path(warehouse, f"{LEDGER}/table_name={table}")
    new = judge(parse(payloads, feed), feed)
    loads = [r.date_added for r in payloads.select("date_added").distinct().collect()]
    if store.has_data(spark, book):
        # The ledger is written last, so what it doesn't know is left from an interrupted attempt.
        others = (spark.read.parquet(book).where(F.col("date_added").isin(loads)).select("date_added", "symbol")
                  .join(payloads.select("date_added", "symbol"), ["date_added", "symbol"], "left_anti"))
        if not others.isEmpty():
            old = spark.read.schema(new.schema).parquet(path).where(F.col("date_added").isin(loads))
            new = new.unionByName(old.join(others, ["date_added", "symbol"], "left_semi"))
    store.refresh_folders(new, path, ("outcome", "date_added"),
                          [f"outcome={o}/date_added={load}" for o in OUTCOMES for load in loads])
    written = spark.read.schema(new.schema).parquet(path).where(F.col("date_added").isin(loads))
    count = lambda outcome: F.count_if(F.col("outcome") == outcome)
    entries = written.groupBy("date_added", "symbol").agg(
        F.max(F.when(F.col("outcome") == "payload", F.col("reason"))).alias("reason"),
        (count("stored") + count("quarantined")).alias("parsed_rows"), count("stored").alias("appended_rows"),
        count("quarantined").alias("quarantined_rows"))
    status = F.when(F.col("parsed_rows") > 0, "loaded").when(F.col("reason") == "empty", "empty").otherwise("rejected")
    store.write_partitions(entries.withColumn("status", status).drop("reason"), book, ("date_added",))


def _outcome(spark: SparkSession, warehouse: str, table: str, outcome: str) -> DataFrame:
    # No load may have had this outcome yet; then its folder doesn't exist.
    every = spark.read.parquet(store.table_path(warehouse, table))
    return every.where(F.col("outcome") == outcome).drop("outcome")


def stored_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The raw table as the loads have left it, stamped with the load date."""
    return _outcome(spark, warehouse, table, "stored").drop("reason")


def quarantine(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Rows that repeat a key of their load, with the reason."""
    return _outcome(spark, warehouse, table, "quarantined")


def rejected_payloads(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """(symbol, date_added, reason) of the payloads that gave no rows."""
    return _outcome(spark, warehouse, table, "payload").select("symbol", "date_added", "reason")


def ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per payload ever applied: its status and where its rows went."""
    path, empty = store.table_path(warehouse, LEDGER), spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.parquet(path).select(empty.columns) if store.has_data(spark, path) else empty


def ingest_loads(spark: SparkSession, warehouse: str, payloads: Mapping[str, DataFrame],
                 tables: Sequence[str] | None = None) -> DataFrame:
    """Applies the loads of several tables and returns the ledger."""
    for table in tables or payloads:
        apply_loads(spark, warehouse, table, payloads[table])
    return ledger(spark, warehouse)


SYMBOL_FIELDS = T.StructType([T.StructField(c, T.DoubleType() if c == "price" else T.StringType()) for c in (
    "symbol", "name", "price", "exchange", "exchangeShortName", "type")])
SCREENER_FIELDS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("companyName", T.StringType()),
    T.StructField("marketCap", T.LongType()), T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()), T.StructField("beta", T.DoubleType()),
    T.StructField("price", T.DoubleType()), T.StructField("lastAnnualDividend", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("exchange", T.StringType()),
    T.StructField("exchangeShortName", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("isEtf", T.BooleanType()), T.StructField("isActivelyTrading", T.BooleanType())])
SECTOR_FIELDS = T.StructType([T.StructField("date", T.DateType()), T.StructField("sector", T.StringType()),
                              T.StructField("exchange", T.StringType()), T.StructField("pe", T.DoubleType())])


def load_snapshots(spark: SparkSession, folder: str, warehouse: str,
                   exchanges: Sequence[str] = ("NYSE", "NASDAQ", "NSE")) -> dict[str, DataFrame]:
    """Loads the snapshot files under ``folder`` (see ``sources.files``) into typed raw tables and returns these.

    The symbol master is replaced by its latest load. The screener and sector P/E loads of the chosen exchanges
    are added; one that is there already is replaced, so a load can be repeated, also with fewer rows.
    Values are stored exactly as sent.
    """
    master, loads = files.read_snapshots(spark, folder, "symbol_list", SYMBOL_FIELDS)
    store.replace(master.where(F.col("date_added") == F.lit(loads[-1][0]).cast("date")),
                  store.table_path(warehouse, "symbol_list"))
    found = {"symbol_list": spark.read.parquet(store.table_path(warehouse, "symbol_list"))}
    for table, fields in (("stock_screener", SCREENER_FIELDS), ("sector_pe", SECTOR_FIELDS)):
        rows, parts = files.read_snapshots(spark, folder, table, fields, exchanges)
        path = store.table_path(warehouse, table)
        store.refresh_folders(rows, path, ("date_added", files.MARKET),
                              [f"date_added={load}/{files.MARKET}={code}" for load, code in parts])
        found[table] = store.read(spark, path, rows.schema).select(*fields.names, "date_added")
    return found
