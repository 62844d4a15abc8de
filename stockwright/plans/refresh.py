"""The monthly refresh: every derived table for all exchanges in one run.

Stages run in dependency order. Each stage computes its tables for every
exchange at once (exchange is a column, not a loop), writes them
partitioned by exchange with dynamic partition overwrite, and appends one
run-log row per exchange with the stage's row count. A rerun replaces the
same partitions, so writes are idempotent; a resumed run (same ``run_id``)
skips every (stage, exchange) the log already records as finished.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwright.config import DEFAULT_EXCHANGES, as_date
from stockwright.plans.market import Market
from stockwright.sources import store

RUN_LOG = "proc_exec_history"
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("proc_name", T.StringType(), False),
    T.StructField("exchange", T.StringType(), True),
    T.StructField("executed_at", T.TimestampType(), False),
    T.StructField("row_count", T.LongType(), True),
])


@dataclass(frozen=True)
class Stage:
    """One refresh step: its name in the run log and the tables it writes (name and attribute of ``Market``),
    of which the last is the one whose rows it reports."""

    proc_name: str
    tables: tuple[tuple[str, str], ...]

    @property
    def counted(self) -> str:
        return self.tables[-1][0]


STAGES: tuple[Stage, ...] = (
    Stage("eps_info", (("eps_summary", "eps"),)),
    Stage("cagr_info", (("ebitda_growth", "ebitda"), ("netincome_growth", "netincome"),
                        ("revenue_growth", "revenue"), ("fcf_growth", "fcf"))),
    Stage("golden_death_cross_info", (("avg_price_50d", "avg_price_50d"), ("avg_price_200d", "avg_price_200d"),
                                      ("avg_price_5y", "avg_price_5y"), ("golden_death_cross", "cross"))),
    Stage("pepb_info", (("pe_pb_ratios", "pepb"),)),
    Stage("price_cash_flow_info", (("price_cashflow_ratios", "price_cashflow"),)),
    Stage("decision_view_info", (("decision_view", "view"),)),
    Stage("fundamental_analysis_info", (("fundamental_labels", "fundamental"),)),
    Stage("value_analysis_info", (("value_labels", "value"),)),
    Stage("capm_wacc", (("annual_returns", "annual_returns"), ("return_volatility", "volatility"),
                        ("expected_return", "expected"), ("cost_of_equity", "equity_cost"),
                        ("cost_of_debt", "debt_cost"), ("capital_structure", "structure"), ("wacc", "wacc"))),
    Stage("growth_analysis_info", (("growth_labels", "growth"),)),
    Stage("dcf_info", (("fcf_projection", "projection"), ("dcf_valuation", "dcf"))),
    Stage("company_analysis_score_info", (("company_score", "score"), ("company_analysis", "analysis"))),
)
# Tables whose frames have no exchange of their own; they get it as their partition.
WITHOUT_EXCHANGE = frozenset((
    "price_cashflow_ratios", "fundamental_labels", "value_labels", "return_volatility", "expected_return", "cost_of_equity",
    "cost_of_debt", "capital_structure", "wacc", "growth_labels", "company_score", "company_analysis"))

DERIVED_TABLES: tuple[str, ...] = tuple(name for s in STAGES for name, _ in s.tables)


class RefreshStopped(RuntimeError):
    """Raised when a run is told to stop after a number of stages."""


def with_exchange(m: Market, df: DataFrame) -> DataFrame:
    """The frame with its symbol's exchange, for partitioning by exchange."""
    if store.EXCHANGE in df.columns:
        return df
    return df.join(m.scope, "symbol")


def read_log(spark: SparkSession, warehouse: str) -> DataFrame:
    return store.read(spark, store.table_path(warehouse, RUN_LOG), RUN_LOG_SCHEMA)


def log_rows(spark: SparkSession, warehouse: str, run_id: str, proc_name: str,
             counts: dict[str | None, int]) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(run_id, proc_name, ex, now, int(n)) for ex, n in counts.items()]
    store.append(spark.createDataFrame(rows, RUN_LOG_SCHEMA), store.table_path(warehouse, RUN_LOG))


def finished(spark: SparkSession, warehouse: str, run_id: str) -> set[tuple[str, str | None]]:
    """(stage, exchange) pairs the log records for ``run_id``; a few dozen rows."""
    log = read_log(spark, warehouse).where(F.col("run_id") == run_id)
    return {(r.proc_name, r.exchange) for r in log.select("proc_name", "exchange").distinct().collect()}


def stored_stage(spark: SparkSession, warehouse: str, stage: Stage, exchanges: Sequence[str]) -> dict[str, DataFrame]:
    """The tables of a finished stage by attribute, as the stages after it read them."""
    found = {}
    for name, attribute in stage.tables:
        path = store.table_path(warehouse, name)
        if store.has_data(spark, path):
            df = spark.read.parquet(path).where(F.col(store.EXCHANGE).isin(list(exchanges)))
            found[attribute] = df.drop(store.EXCHANGE) if name in WITHOUT_EXCHANGE else df
    return found


def run_market(spark: SparkSession, root: str, warehouse: str, exchanges: Sequence[str], as_of, run_id: str,
               tables: dict[str, DataFrame] | None = None, conformed: bool = False) -> Market:
    """The frames of a stored run: finished stages and, with ``conformed``, the conformed tables are read back,
    and what several stages share is written once to the run's folder."""
    day = as_date(as_of)
    m = Market(spark, root, as_of=day, exchanges=tuple(exchanges), tables=tables,
               folder=store.table_path(warehouse, f"run_frames/{run_id}/{day}-{'-'.join(sorted(exchanges))}"))
    if conformed:
        m.adopt(conformed_frames(spark, warehouse, day))
    done = finished(spark, warehouse, run_id)
    for stage in STAGES:
        if all((stage.proc_name, e) in done for e in exchanges):
            m.adopt(stored_stage(spark, warehouse, stage, exchanges))
    return m


def refresh(spark: SparkSession, root: str, warehouse: str, exchanges: Sequence[str] = DEFAULT_EXCHANGES,
            as_of=None, run_id: str | None = None, stop_after: int | None = None,
            tables: dict[str, DataFrame] | None = None, conformed: bool = False) -> str:
    """Rebuild the derived tables of ``exchanges`` under ``warehouse``.

    Returns the run id; pass it again to resume a stopped run. Every stage reads
    the stored tables of those before it, so nothing is computed twice, not by a resumed run either. With
    ``stop_after`` the run stops (raising ``RefreshStopped``) after that
    many stages have been written, which is how a lost run is rehearsed.
    """
    exchanges = tuple(e.strip().upper() for e in exchanges)
    run_id = run_id or uuid.uuid4().hex
    m = run_market(spark, root, warehouse, exchanges, as_of, run_id, tables, conformed)
    done = finished(spark, warehouse, run_id)
    if ("clean_master_data", None) not in done:
        store.replace(m.rates, store.table_path(warehouse, "reference_rates"))
        log_rows(spark, warehouse, run_id, "clean_master_data", {None: m.rates.count()})
    written = 0
    for stage in STAGES:
        pending = [e for e in exchanges if (stage.proc_name, e) not in done]
        if not pending:
            continue
        if stop_after is not None and written >= stop_after:
            raise RefreshStopped(f"stopped before {stage.proc_name}; resume with run_id={run_id}")
        for name, attribute in stage.tables:
            df = with_exchange(m, getattr(m, attribute)).where(F.col(store.EXCHANGE).isin(pending))
            store.refresh_partitions(df, store.table_path(warehouse, name), store.EXCHANGE, pending)
        m.adopt(stored_stage(spark, warehouse, stage, exchanges))
        counted_path = store.table_path(warehouse, stage.counted)
        per_ex = {}
        if store.has_data(spark, counted_path):
            counted = spark.read.parquet(counted_path)
            per_ex = {r[0]: r[1] for r in counted.where(F.col(store.EXCHANGE).isin(pending))
                      .groupBy(store.EXCHANGE).count().collect()}
        log_rows(spark, warehouse, run_id, stage.proc_name, {e: per_ex.get(e, 0) for e in pending})
        written += 1
    return run_id


def stored_summary(spark: SparkSession, warehouse: str, names: Sequence[str] = DERIVED_TABLES) -> DataFrame:
    """(table_name, exchangeShortName, rows, written_at) of the stored derived tables."""
    parts = []
    for name in names:
        path = store.table_path(warehouse, name)
        if not store.has_data(spark, path):
            continue
        df = spark.read.parquet(path).select(store.EXCHANGE, F.col("_metadata.file_modification_time").alias("t"))
        parts.append(df.groupBy(store.EXCHANGE).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                                     F.max("t").alias("written_at"))
                     .select(F.lit(name).alias("table_name"), store.EXCHANGE, "rows", "written_at"))
    if not parts:
        return spark.createDataFrame([], "table_name string, exchangeShortName string, rows bigint, "
                                         "written_at timestamp")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reset_derived_layer(spark: SparkSession, root: str, warehouse: str, mode: str = "truncate") -> list[str]:
    """Create the derived tables empty (``create``) or empty existing ones
    (``truncate``) before a rebuild. The run log is never touched. Schemas
    come from the lazy plans of the stages, so nothing is computed."""
    if mode not in ("create", "truncate"):
        raise ValueError("mode is 'create' or 'truncate'")
    lazy = Market(spark, root, materialize=False)
    done = []
    for stage in STAGES:
        for name, attribute in stage.tables:
            path = store.table_path(warehouse, name)
            if mode == "truncate" and not store.exists(spark, path):
                continue
            schema = with_exchange(lazy, getattr(lazy, attribute)).schema
            empty = spark.createDataFrame([], schema)
            (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(store.EXCHANGE).parquet(path))
            done.append(name)
    return done


# ------------------------------------------------------------ conformed tables

LOAD_LOG = "load_history"
LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("executed_at", T.TimestampType(), False),
    T.StructField("row_count", T.LongType(), True),
])
BUCKETS = 64


def load_conformed(spark: SparkSession, root: str, warehouse: str, buckets: int = BUCKETS,
                   tables: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Writes the conformed tables of one load under ``warehouse``:

    - the symbol master (replaced whole) and the latest screener snapshot,
      sector P/E, share count, rating and vendor-metric tables;
    - the screener loads, one partition per load date, so appending the
      same load again replaces it;
    - the clean daily prices and the three statements, partitioned by a
      symbol bucket and sorted by symbol and date (or year) within files;
    - rows whose chosen close is unusable, in ``price_rejects``;
    - collisions of the vendor's unique keys, in ``key_collisions``.

    Each table's row count goes to the load log; the counts are returned.
    """
    from stockwright.operators import conform as C
    from stockwright.operators import quality as Q
    m = Market(spark, root, tables=tables, materialize=False)
    bucket = store.symbol_bucket(buckets).alias("bucket")
    prices = m.price_history.select("*", bucket)
    outputs: dict[str, tuple[DataFrame, tuple[str, ...] | None]] = {
        "symbol_master": (m.symbols, None),
        "exchange_snapshots": (m.snapshots, None),
        "screener_loads": (m.raw("stock_screener"), ("date_added",)),
        "sector_pe_latest": (m.sector_pe, None),
        "shares_latest": (m.shares, None),
        "ratings_latest": (m.ratings, None),
        "vendor_metrics": (C.vendor_metrics(m.raw("key_metrics"), m.raw("financial_growth")), None),
        "clean_prices": (prices.sortWithinPartitions("symbol", "date"), ("bucket",)),
        "income_statement": (C.income_statements(m.raw("income_statement")).select("*", bucket)
                             .sortWithinPartitions("symbol", "calendarYear"), ("bucket",)),
        "balance_sheet": (C.balance_sheets(m.raw("balance_sheet")).select("*", bucket)
                          .sortWithinPartitions("symbol", "calendarYear"), ("bucket",)),
        "cash_flow_statement": (C.cash_flow_statements(m.raw("cash_flow_statement")).select("*", bucket)
                                .sortWithinPartitions("symbol", "calendarYear"), ("bucket",)),
        "key_collisions": (Q.check_unique_keys({t: m.raw(t) for t in Q.SOURCE_KEYS}), None),
    }
    counts = {}

    def write(name: str, df: DataFrame, parts: tuple[str, ...] | None) -> None:
        path = store.table_path(warehouse, f"conformed/{name}")
        if parts is None:
            store.replace(df, path)
        else:
            store.write_partitions(df, path, parts)
        counts[name] = store.read(spark, path, df.schema).count()

    for name, (df, parts) in outputs.items():
        write(name, df, parts)
    # Rejects come from the stored clean table, not a second pass over raw prices.
    stored = spark.read.parquet(store.table_path(warehouse, "conformed/clean_prices"))
    rejects = store.table_path(warehouse, "conformed/price_rejects")
    store.refresh_partitions(stored.where(~F.col("valid")), rejects, "bucket", range(buckets))
    counts["price_rejects"] = store.read(spark, rejects, stored.schema).count()
    now = dt.datetime.now(dt.timezone.utc)
    log = spark.createDataFrame([(n, now, int(c)) for n, c in counts.items()], LOAD_LOG_SCHEMA)
    store.append(log, store.table_path(warehouse, LOAD_LOG))
    return counts


def read_load_log(spark: SparkSession, warehouse: str) -> DataFrame:
    return store.read(spark, store.table_path(warehouse, LOAD_LOG), LOAD_LOG_SCHEMA)


def conformed_frames(spark: SparkSession, warehouse: str, as_of) -> dict[str, DataFrame]:
    """The conformed tables that ``load_conformed`` has stored, by attribute of ``Market``."""
    read = lambda name: spark.read.parquet(store.table_path(warehouse, f"conformed/{name}"))
    known = F.col("date").isNull() | (F.col("date") <= F.lit(as_date(as_of)))
    statements = {a: read(t).where(known).drop("restated", "bucket") for a, t in (
        ("income", "income_statement"), ("balance", "balance_sheet"), ("cash_flow", "cash_flow_statement"))}
    return {"clean_prices": read("clean_prices").select("symbol", "date", "close", "valid"), **statements,
            "snapshots": read("exchange_snapshots"), "sector_pe": read("sector_pe_latest"),
            "shares": read("shares_latest"), "ratings": read("ratings_latest")}


def publish_reports(m: Market, warehouse: str) -> int:
    """Stores the holdings report as a table partitioned by snapshot date,
    replacing only that date's snapshot; returns its row count."""
    from stockwright.operators.reports import holdings_report
    report = holdings_report(m.holdings, m.analysis, m.score, m.ratings, m.view, m.fair_price, m.as_of)
    path = store.table_path(warehouse, "holdings_report")
    store.publish_snapshot(report, path)
    return m.spark.read.parquet(path).where(F.col("snapshot_dt") == F.lit(m.as_of)).count()


def monthly_run(spark: SparkSession, root: str, warehouse: str, exchanges: Sequence[str] = DEFAULT_EXCHANGES,
                as_of=None, run_id: str | None = None) -> str:
    """The whole monthly run in dependency order: conformed tables, every
    derived table for all exchanges, then the dated holdings report. Raw
    prices are read by the first step only; all others read what is stored."""
    if run_id is None or not finished(spark, warehouse, run_id):
        load_conformed(spark, root, warehouse)
    run_id = refresh(spark, root, warehouse, exchanges, as_of, run_id, conformed=True)
    publish_reports(run_market(spark, root, warehouse, exchanges, as_of, run_id, conformed=True), warehouse)
    return run_id
