"""Runnable jobs: one function per published result, each taking a Spark
session and the warehouse root that holds the raw tables, and returning a
DataFrame with a fixed column order.

Every job builds a fresh ``Market`` (lazy derived frames over the raw
tables) and selects its result from it, so a job's plan covers exactly the
inputs it needs and Catalyst prunes the rest. Keyword arguments set the
as-of date and the other parameters; defaults match ``config.Settings``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.config import DEFAULT_EXCHANGES, Probabilities, as_date
from stockwright.operators import conform as C
from stockwright.operators import portfolio as PF
from stockwright.operators import prices as P
from stockwright.operators import quality as Q
from stockwright.operators import reports as RP
from stockwright.operators import valuation as V
from stockwright.plans import backtest as BT
from stockwright.plans import refresh as RF
from stockwright.plans import versions as VS
from stockwright.plans.market import Market, market_after_load
from stockwright.sources import store
from stockwright.session import checkpoint_dir, work_dir


def market(spark: SparkSession, root: str, **settings) -> Market:
    return Market(spark, root, **settings)


# ------------------------------------------------------------ loads

def load_symbol_master(spark: SparkSession, root: str) -> DataFrame:
    """The instrument master, typed and normalised."""
    return market(spark, root).symbols


def exchange_universe(spark: SparkSession, root: str, exchanges=DEFAULT_EXCHANGES) -> DataFrame:
    """Stocks of the chosen exchanges: what per-symbol fetches and refreshes run over."""
    return C.exchange_universe(market(spark, root).raw("symbol_list"), exchanges)


def load_exchange_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Latest screener snapshot per symbol, with the number of snapshots."""
    return market(spark, root).snapshots


def load_sector_pe(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable sector P/E per sector and exchange."""
    return market(spark, root).sector_pe


def load_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily price table: one row per symbol and day, latest load wins."""
    return market(spark, root).price_history


def load_income_statement(spark: SparkSession, root: str) -> DataFrame:
    return C.income_statements(market(spark, root).raw("income_statement"))


def load_balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    return C.balance_sheets(market(spark, root).raw("balance_sheet"))


def load_cash_flow_statement(spark: SparkSession, root: str) -> DataFrame:
    return C.cash_flow_statements(market(spark, root).raw("cash_flow_statement"))


def load_vendor_metrics(spark: SparkSession, root: str) -> DataFrame:
    m = market(spark, root)
    return C.vendor_metrics(m.raw("key_metrics"), m.raw("financial_growth"))


def load_shares_float(spark: SparkSession, root: str) -> DataFrame:
    return market(spark, root).shares


def load_ratings(spark: SparkSession, root: str) -> DataFrame:
    return market(spark, root).ratings


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Collisions of the vendor's declared unique keys in four raw tables."""
    m = market(spark, root)
    return Q.check_unique_keys({t: m.raw(t) for t in Q.SOURCE_KEYS})


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = market(spark, root)
    return Q.history_coverage(m.clean_prices, m.raw("income_statement"))


def latest_key_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).key_metrics


def graham_values(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).graham


def market_cap_band(spark: SparkSession, root: str) -> DataFrame:
    return market(spark, root).caps


# ------------------------------------------------------------ growth

def eps_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).eps


def ebitda_growth(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).ebitda


def netincome_growth(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).netincome


def revenue_growth(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).revenue


def fcf_growth(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).fcf


# ------------------------------------------------------------ prices

def avg_price_50d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).avg_price("50d")


def avg_price_200d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).avg_price("200d")


def avg_price_5y(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).avg_price("5y")


def golden_death_cross(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).cross


def annual_returns(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).annual_returns.select(
        "symbol", "exchangeShortName", "year", "latest_date", "rate_of_return")


def ytd_running_return(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return P.ytd_running_return(m.valid_prices, m.as_of).select(
        "symbol", "year", "date", "close", "ytd_return")


def return_volatility(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).volatility


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return market(spark, root).daily_returns


def max_drawdown(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return P.max_drawdown(m.valid_prices_all, m.as_of)


def market_beta(spark: SparkSession, root: str, as_of=None, index_symbol: str | None = None) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return P.market_beta(m.valid_prices_all, m.as_of, index_symbol or m.settings.index_symbol)


# ------------------------------------------------------------ ratios and capital

def pe_pb_ratios(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).pepb


def price_cashflow_ratios(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).price_cashflow


def expected_return(spark: SparkSession, root: str, as_of=None,
                    probabilities: Probabilities = Probabilities()) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of), probabilities=probabilities).expected


def cost_of_equity(spark: SparkSession, root: str, as_of=None, market_return: float | None = None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of), market_return=market_return).equity_cost


def cost_of_debt(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).debt_cost


def capital_structure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).structure


def wacc(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).wacc


def fcf_projection(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).projection


def dcf_valuation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).dcf


def fair_price(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).fair_price


def implied_growth_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).implied_growth


# ------------------------------------------------------------ analysis

def decision_view(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).view


def fundamental_labels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).fundamental


def value_labels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).value


def growth_labels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).growth


def company_analysis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).analysis


def company_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market(spark, root, as_of=as_date(as_of)).score


# ------------------------------------------------------------ reports

def holdings_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return RP.holdings_report(m.holdings, m.analysis, m.score, m.ratings, m.view, m.fair_price, m.as_of)


def growth_screen(spark: SparkSession, root: str, as_of=None, min_score: int = 47) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return RP.growth_screen(spark, m.analysis, m.score, m.ratings, m.view, m.fair_price, m.snapshots,
                            m.holdings, min_score)


def near_cross_holdings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return RP.near_cross_holdings(m.holdings, m.cross)


def sector_leaders(spark: SparkSession, root: str, as_of=None, top: int = 3) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return RP.sector_leaders(m.score, m.view, top)


def score_distribution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return RP.score_distribution(m.score, m.view)


def sector_pe_quantiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return RP.sector_pe_quantiles(market(spark, root, as_of=as_date(as_of)).view)


def holdings_valuation(spark: SparkSession, root: str) -> DataFrame:
    return PF.holdings_valuation(market(spark, root).holdings)


def _held_prices(m: Market, index_symbol: str) -> DataFrame:
    """Valid closes of the held symbols and the index; all others are left out before repeated loads are reduced."""
    wanted = PF.active_positions(m.holdings).select("symbol").unionByName(
        m.spark.range(1).select(F.lit(index_symbol).alias("symbol"))).distinct()
    return C.valid_prices(C.clean_prices(m.raw("historical_prices").join(wanted, "symbol", "left_semi")), m.as_of)


def portfolio_vs_benchmark(spark: SparkSession, root: str, as_of=None,
                           index_symbol: str | None = None) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    index = index_symbol or m.settings.index_symbol
    return PF.portfolio_vs_benchmark(m.holdings, P.annual_returns(_held_prices(m, index), m.as_of), index)


def strategy_rebalance(spark: SparkSession, root: str, as_of=None, strategy: str = "fundamental",
                       n: int = 10) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    scores = PF.strategy_scores(m.score, m.analysis, strategy)
    return PF.strategy_rebalance(scores, m.view, m.holdings, m.avg_price("50d"), n)


def _price_loads(m: Market) -> list:
    """The days of the price loads in order: one a month, a short list."""
    return sorted(r[0] for r in m.raw("historical_prices").select("date_added").distinct().collect())


def signal_changes(spark: SparkSession, root: str, before=None, after=None) -> DataFrame:
    """How each stock's scores and signals after one load differ from those after an earlier one; by default
    the two latest loads of prices."""
    m = market(spark, root)
    if before is None or after is None:
        loads = _price_loads(m)
        before, after = before or loads[-2], after or loads[-1]
    return PF.signal_changes(market_after_load(spark, root, before).score, market_after_load(spark, root, after).score, m.holdings)


def strategy_backtest(spark: SparkSession, root: str, as_of=None, n: int = 10) -> DataFrame:
    """Mean yearly return of the stocks that each strategy would have picked, against the index."""
    return BT.strategy_backtest(spark, root, as_of, n)


# ------------------------------------------------------------ data quality

def price_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.price_quality_report(market(spark, root).raw("historical_prices"))


def statement_restatements(spark: SparkSession, root: str) -> DataFrame:
    return Q.statement_restatements(market(spark, root).raw("income_statement"))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return Q.snapshot_changes(market(spark, root).raw("stock_screener"))


def currency_mismatch_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    m = market(spark, root, as_of=as_date(as_of))
    return Q.currency_mismatch_report(m.raw("income_statement"), m.raw("symbol_list"), m.as_of)


def statement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Figures in the annual statements that don't add up."""
    m = market(spark, root)
    return Q.statement_reconciliation(m.raw("income_statement"), m.raw("balance_sheet"), m.raw("cash_flow_statement"))


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of trading days that a symbol's price history lacks."""
    m = market(spark, root)
    return Q.price_gaps(m.clean_prices, m.raw("symbol_list"))


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    """P/E and price to sales per symbol and day, on results published before that day."""
    m = market(spark, root)
    return V.valuation_history(m.valid_prices_all, m.raw("income_statement"), currency_mismatch_report(spark, root))


def distinct_symbols_approx(spark: SparkSession, root: str) -> DataFrame:
    m = market(spark, root)
    return Q.distinct_symbols_approx(C.valid_prices(m.clean_prices), m.raw("symbol_list"))


def price_sample_by_exchange(spark: SparkSession, root: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    m = market(spark, root)
    return Q.price_sample_by_exchange(m.clean_prices, m.raw("symbol_list"), fraction, seed)


# ------------------------------------------------------------ stored refresh

def full_refresh(spark: SparkSession, root: str, as_of=None, exchanges=DEFAULT_EXCHANGES) -> DataFrame:
    """The whole monthly run into a fresh warehouse folder: conformed tables,
    every derived table for all exchanges and the dated holdings report.
    Returns what was stored: rows per table and exchange (conformed tables
    have no exchange; the report is keyed by its snapshot date)."""
    warehouse = work_dir(spark, "warehouse")
    RF.monthly_run(spark, root, warehouse, exchanges, as_of)
    loads = RF.read_load_log(spark, warehouse).select(
        F.concat(F.lit("conformed/"), "table_name").alias("table_name"),
        F.lit(None).cast("string").alias("exchangeShortName"), F.col("row_count").alias("rows"))
    report = spark.read.parquet(f"{warehouse}/holdings_report").groupBy("snapshot_dt").count().select(
        F.lit("holdings_report").alias("table_name"), F.col("snapshot_dt").cast("string").alias("exchangeShortName"),
        F.col("count").cast("bigint").alias("rows"))
    derived = RF.stored_summary(spark, warehouse).select("table_name", "exchangeShortName", "rows")
    return loads.unionByName(derived).unionByName(report)


def refresh_audit_log(spark: SparkSession, root: str, as_of=None, exchanges=DEFAULT_EXCHANGES) -> DataFrame:
    """The run log of one full refresh: a row per finished stage and exchange."""
    warehouse = work_dir(spark, "warehouse")
    RF.refresh(spark, root, warehouse, exchanges, as_of)
    return RF.read_log(spark, warehouse).select("proc_name", "exchange", "executed_at", "row_count")


def refresh_exchange(spark: SparkSession, root: str, exchange: str = "NASDAQ", as_of=None) -> DataFrame:
    """A full refresh, then a refresh of one exchange only. Per stored table
    and exchange: rows, and whether the second run rewrote the partition
    (only the chosen exchange's partitions are rewritten)."""
    warehouse = work_dir(spark, "warehouse")
    RF.refresh(spark, root, warehouse, DEFAULT_EXCHANGES, as_of)
    # One row per stored table and exchange: small enough to hold as rows.
    before = RF.stored_summary(spark, warehouse).select(
        "table_name", "exchangeShortName", F.col("written_at").alias("_before"))
    before = spark.createDataFrame(before.collect(), before.schema)
    RF.refresh(spark, root, warehouse, [exchange], as_of)
    after = RF.stored_summary(spark, warehouse)
    return after.join(before, ["table_name", "exchangeShortName"], "left").select(
        "table_name", "exchangeShortName", "rows",
        (F.col("_before").isNull() | (F.col("written_at") > F.col("_before"))).alias("rewritten"))


def resume_refresh_after_stop(spark: SparkSession, root: str, stop_after: int = 5, as_of=None) -> DataFrame:
    """A refresh stopped after ``stop_after`` stages, then resumed with the
    same run id. Per stage and exchange: its row count and how many times it
    finished (each exactly once), and whether the resumed part redid it."""
    warehouse = work_dir(spark, "warehouse")
    run_id = None
    try:
        run_id = RF.refresh(spark, root, warehouse, DEFAULT_EXCHANGES, as_of, stop_after=stop_after,
                            run_id="stopped-run")
    except RF.RefreshStopped:
        run_id = "stopped-run"
    first = {(r.proc_name, r.exchange) for r in RF.read_log(spark, warehouse).collect()}
    RF.refresh(spark, root, warehouse, DEFAULT_EXCHANGES, as_of, run_id=run_id)
    log = RF.read_log(spark, warehouse)
    out = log.groupBy("proc_name", "exchange").agg(
        F.max("row_count").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("finishes"))
    done_first = spark.createDataFrame([(p, e) for p, e in first], "proc_name string, exchange string") \
        .withColumn("_first", F.lit(True)).alias("f")
    same = (F.col("o.proc_name") == F.col("f.proc_name")) & F.col("o.exchange").eqNullSafe(F.col("f.exchange"))
    return out.alias("o").join(done_first, same, "left").select(
        "o.proc_name", "o.exchange", "o.row_count", "o.finishes",
        F.col("f._first").isNull().alias("done_after_resume"))


def reset_derived_layer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Creates the derived tables empty, fills them with a refresh, then
    truncates them before a rebuild. Per table: rows after the refresh and
    after the truncation, and the run-log rows that survived."""
    warehouse = work_dir(spark, "warehouse")
    RF.reset_derived_layer(spark, root, warehouse, "create")
    RF.refresh(spark, root, warehouse, DEFAULT_EXCHANGES, as_of)
    filled = RF.stored_summary(spark, warehouse).groupBy("table_name").agg(F.sum("rows").alias("rows_refreshed"))
    filled = spark.createDataFrame(filled.collect(), filled.schema)
    RF.reset_derived_layer(spark, root, warehouse, "truncate")
    after = {name: store.read(spark, store.table_path(warehouse, name), filled.schema).count()
             for name in RF.DERIVED_TABLES}
    log_rows = RF.read_log(spark, warehouse).count()
    kept = spark.createDataFrame([(n, c) for n, c in after.items()], "table_name string, rows_after_truncate bigint")
    return filled.join(kept, "table_name", "right").select(
        "table_name", F.coalesce("rows_refreshed", F.lit(0)).cast("bigint").alias("rows_refreshed"),
        "rows_after_truncate", F.lit(log_rows).cast("bigint").alias("run_log_rows"))


def publish_refresh(spark: SparkSession, root: str, before=None, after=None, max_lost: float = 5.0) -> DataFrame:
    """Publishes the refresh after one load of prices (default: the latest) over that after an earlier one, if no derived
    table has lost more than ``max_lost`` percent of an exchange's stocks. Returns the checks."""
    m = market(spark, root)
    loads = _price_loads(m)
    after = as_date(after) if after is not None else loads[-1]
    before = as_date(before) if before is not None else max((d for d in loads if d < after), default=None)
    warehouse = work_dir(spark, "published")
    if before is not None:
        VS.publish(spark, warehouse, VS.build_version(market_after_load(spark, root, before), warehouse))
    version = VS.build_version(market_after_load(spark, root, after), warehouse)
    return VS.publish_if_sound(spark, warehouse, version, m.scope, max_lost)


def incremental_refresh(spark: SparkSession, root: str, load_date=None, as_of=None) -> DataFrame:
    """Stores the derived tables of every load before ``load_date`` (default: the latest load of prices), applies that
    load to the stocks it touches, and returns the stored scores with what became of each."""
    day = as_date(load_date) if load_date is not None else _price_loads(market(spark, root))[-1]
    warehouse = work_dir(spark, "incremental")
    earlier = market_after_load(spark, root, day - dt.timedelta(days=1), as_date(as_of))
    before = VS.build_version(earlier, warehouse)
    VS.publish(spark, warehouse, before)
    after = VS.apply_load(spark, root, warehouse, day, as_of)
    return VS.score_actions(*[VS.read_table(spark, warehouse, v, "company_score") for v in (before, after)])


# ------------------------------------------------------------ merges

def upsert_price_load(spark: SparkSession, root: str, load_date=None) -> DataFrame:
    """Stores the clean price table of every load before ``load_date`` (default:
    the latest load), merges that load into it, and returns the merged table
    with what the merge did to each key (new, updated or kept)."""
    from stockwright.operators import merge as MG
    raw = market(spark, root).raw("historical_prices")
    d = as_date(load_date) if load_date is not None else raw.agg(F.max("date_added")).first()[0]
    path = f"{work_dir(spark, 'prices')}/clean_prices"
    MG.price_table(spark, path).rebase(MG.price_rows(raw.where(F.col("date_added") < F.lit(d))))
    batch = raw.where(F.col("date_added") == F.lit(d))
    MG.merge_price_load(spark, path, batch, str(d))
    return MG.price_actions(MG.merged_prices(spark, path), batch, d)


def upsert_statements(spark: SparkSession, root: str) -> DataFrame:
    """Applies the income-statement loads one at a time, oldest first, as
    merges by symbol and year, and returns the merged table."""
    from stockwright.operators import merge as MG
    raw = market(spark, root).raw("income_statement")
    # One date per monthly load: a short list.
    loads = sorted(r[0] for r in raw.select("date_added").distinct().collect())
    path = f"{work_dir(spark, 'statements')}/income_statement"
    for d in loads:
        MG.merge_statement_load(spark, path, raw.where(F.col("date_added") == F.lit(d)), str(d))
    return MG.merged_statements(spark, path)


# ------------------------------------------------------------ streams

def _streamed_prices(spark: SparkSession, root: str, files_per_batch: int, stop_after: int | None) -> str:
    """Lands every raw price load, streams the landing folder into the
    clean tables, stopping once after ``stop_after`` batches and restarting
    from the checkpoint; returns the store folder."""
    from stockwright.streaming import prices as S
    base = work_dir(spark, "price-stream")
    raw = market(spark, root).raw("historical_prices")
    landing, store_dir, ckpt = f"{base}/landing", f"{base}/store", f"{base}/checkpoint"
    S.land_loads(raw, landing)
    schema = spark.read.parquet(landing).schema
    if stop_after is not None:
        S.run_price_stream(spark, landing, schema, store_dir, ckpt, files_per_batch, stop_after)
    S.run_price_stream(spark, landing, schema, store_dir, ckpt, files_per_batch)
    return store_dir


def stream_price_ingest(spark: SparkSession, root: str, files_per_batch: int = 16,
                        stop_after: int | None = 2) -> DataFrame:
    """The clean price table built by the price stream, after a stop and a
    restart part-way through."""
    from stockwright.streaming import prices as S
    return S.clean_table(spark, _streamed_prices(spark, root, files_per_batch, stop_after))


def stream_latest_close(spark: SparkSession, root: str, files_per_batch: int = 16,
                        stop_after: int | None = 2) -> DataFrame:
    """Each symbol's latest valid close as maintained by the price stream."""
    from stockwright.streaming import prices as S
    return S.latest_close_table(spark, _streamed_prices(spark, root, files_per_batch, stop_after))


# ------------------------------------------------------------ models

def _model_examples(spark: SparkSession, root: str) -> DataFrame:
    from stockwright.operators import models as ML
    checkpoint_dir(spark)
    m = market(spark, root)
    metrics = C.vendor_metrics(m.raw("key_metrics"), m.raw("financial_growth"))
    returns = P.annual_returns(m.valid_prices_all, years=None)
    return ML.next_year_examples(metrics, returns).checkpoint(eager=True)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest ranking of yearly metrics as predictors of beating the
    next year's median return."""
    from stockwright.operators import models as ML
    return ML.feature_importance(_model_examples(spark, root))


def pca_classifier(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Held-out accuracy of a neural network on principal components of
    yearly metrics, against the majority-label baseline."""
    from stockwright.operators import models as ML
    return ML.pca_classifier(_model_examples(spark, root), k=k)


def dividend_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest dividends, payout ratio, dividend per share and yield per stock."""
    from stockwright.operators import ratios as R
    m = market(spark, root, as_of=as_date(as_of))
    return R.dividend_summary(m.cash_flow_latest, m.income, m.shares, m.averages, m.scope)


def sector_relative_valuation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """P/E and P/B of each stock against its exchange and sector medians."""
    return RP.sector_relative_valuation(market(spark, root, as_of=as_date(as_of)).view)


def rating_vs_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Agreement between the vendor rating and the computed total score, per exchange."""
    m = market(spark, root, as_of=as_date(as_of))
    return RP.rating_vs_score(m.score, m.view, m.ratings)


def momentum_signal(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Twelve-month price momentum, skipping the latest month, ranked per exchange."""
    m = market(spark, root, as_of=as_date(as_of))
    return P.momentum_signal(m.valid_prices, m.as_of)


def holdings_attribution(spark: SparkSession, root: str, as_of=None, index_symbol: str | None = None) -> DataFrame:
    """Each active holding's share of the portfolio's annual and excess return."""
    m = market(spark, root, as_of=as_date(as_of))
    index = index_symbol or m.settings.index_symbol
    return PF.holdings_attribution(m.holdings, P.annual_returns(_held_prices(m, index), m.as_of), index)


def piotroski_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Piotroski F-score per stock and fiscal year: nine tests of each year's
    statements against the year before."""
    from stockwright.operators import strength as ST
    m = market(spark, root, as_of=as_date(as_of))
    income, balance, cash_flow = (
        C.statements(m.raw(name), cols, m.as_of)
        for name, cols in (("income_statement", ST.INCOME_COLUMNS), ("balance_sheet", ST.BALANCE_COLUMNS),
                           ("cash_flow_statement", ST.CASH_FLOW_COLUMNS)))
    return ST.fscore(income, balance, cash_flow, m.scope)


def market_breadth(spark: SparkSession, root: str, as_of=None, days: int = 50) -> DataFrame:
    """Per exchange and trading day, how many symbols closed above their
    ``days``-day mean close, and how many rose or fell."""
    m = market(spark, root, as_of=as_date(as_of))
    return P.market_breadth(m.valid_prices, days)


def risk_adjusted_returns(spark: SparkSession, root: str, as_of=None, years: int = 5) -> DataFrame:
    """Annualised return and volatility of daily returns, with Sharpe and
    Sortino ratios against the exchange's risk-free rate, per symbol."""
    m = market(spark, root, as_of=as_date(as_of))
    return P.risk_adjusted_returns(m.valid_prices, m.rates, m.as_of, years)


def dividend_growth(spark: SparkSession, root: str, as_of=None, span: int = 5) -> DataFrame:
    """Per stock, its run of yearly dividend increases, years with a dividend
    and the dividend's compound growth rate."""
    from stockwright.operators import growth as G
    m = market(spark, root, as_of=as_date(as_of))
    return G.dividend_growth(m.cash_flow, m.scope, span)


def portfolio_risk(spark: SparkSession, root: str, as_of=None, index_symbol: str | None = None,
                   years: int = 5) -> DataFrame:
    """Per exchange, daily risk of the active holdings against the index:
    volatility, beta, correlation, tracking error and information ratio."""
    m = market(spark, root, as_of=as_date(as_of))
    index = index_symbol or m.settings.index_symbol
    return PF.portfolio_risk(m.holdings, _held_prices(m, index), index, m.as_of, years)


def altman_z_score(spark: SparkSession, root: str) -> DataFrame:
    """Altman's Z-score of bankruptcy risk per stock and fiscal year."""
    from stockwright.operators import strength as ST
    m = market(spark, root)
    balance = C.statements(m.raw("balance_sheet"), (*C.BALANCE_COLUMNS, "totalAssets", "totalCurrentLiabilities"))
    detail = C.statements(m.raw("balance_sheet_detail"), ("retainedEarnings",))
    return ST.altman_z_score(C.statements(m.raw("income_statement"), C.INCOME_COLUMNS), balance, detail,
                             m.valid_prices_all, currency_mismatch_report(spark, root))


def magic_formula(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stocks ranked within each exchange by earnings yield and return on
    capital together (Greenblatt's screen)."""
    from stockwright.operators import strength as ST
    m = market(spark, root, as_of=as_date(as_of))
    income = C.statements(m.raw("income_statement"), ST.EBIT_COLUMNS, m.as_of)
    balance = C.statements(m.raw("balance_sheet"), ST.NET_DEBT_COLUMNS, m.as_of)
    return ST.magic_formula(income, balance, m.key_metrics, m.snapshots, m.scope)


def sector_performance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per exchange, sector and year: the spread of its stocks' annual
    returns and its best stock."""
    m = market(spark, root, as_of=as_date(as_of))
    return RP.sector_performance(m.annual_returns, m.snapshots)


def price_range_52w(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per symbol, its 52-week high and low closes and where the latest close
    sits between them."""
    m = market(spark, root, as_of=as_date(as_of))
    return P.price_range_52w(m.valid_prices, m.as_of)


def liquidity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per symbol, traded value, zero-volume days and Amihud illiquidity over
    the year up to the as-of date."""
    m = market(spark, root, as_of=as_date(as_of))
    return P.liquidity(C.clean_prices(m.raw("historical_prices"), ("volume",)), m.scope, m.as_of)


# ------------------------------------------------------------ screens, factors and co-movement

def graham_defensive_screen(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Graham's seven tests for the defensive investor, per stock over ten fiscal years."""
    from stockwright.operators import investors as IV
    m = market(spark, root, as_of=as_date(as_of))
    balance = C.statements(m.raw("balance_sheet"), (*C.BALANCE_COLUMNS, "totalCurrentLiabilities"), m.as_of)
    return IV.graham_defensive_screen(C.exchange_universe(m.raw("symbol_list")), m.income, balance, m.cash_flow, m.caps,
                                      m.averages, m.pepb)


def lynch_growth_value(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """P/E against earnings growth and dividend yield, per analysed stock."""
    from stockwright.operators import investors as IV
    m = market(spark, root, as_of=as_date(as_of))
    dividends = C.screener_snapshots(m.raw("stock_screener"), ("lastAnnualDividend",))
    return IV.lynch_growth_value(m.view, m.income, dividends, m.as_of)


def factor_returns(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Returns of stocks sorted into fifths by ten metrics that were known before each year."""
    from stockwright.operators import factors as FA
    m = market(spark, root, as_of=as_date(as_of))
    return FA.factor_returns(FA.factor_metrics(m.raw("key_metrics"), m.raw("financial_growth")),
                             FA.first_filings(m.raw("income_statement")), m.annual_returns)


def return_peers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The five stocks of its exchange that move most like each stock."""
    from stockwright.operators import comovement as CM
    m = market(spark, root, as_of=as_date(as_of))
    stocks = C.exchange_universe(m.raw("symbol_list"))
    prices = C.clean_prices(m.raw("historical_prices").join(stocks.select("symbol"), "symbol", "left_semi"))
    return CM.return_peers(P.returns_in_window(C.valid_prices(prices), m.as_of), stocks, m.holdings)


def minimum_risk_weights(spark: SparkSession, root: str, as_of=None, index_symbol: str | None = None) -> DataFrame:
    """The weights at which each exchange's holdings carry the least risk, next to today's."""
    from stockwright.operators import comovement as CM
    m = market(spark, root, as_of=as_date(as_of))
    index = index_symbol or m.settings.index_symbol
    return CM.minimum_risk_weights(m.holdings, P.returns_in_window(_held_prices(m, index), m.as_of), index)


def outperformance_forecast(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Per stock, the probability that its return in ``year`` beats the median, learned from earlier years."""
    from stockwright.operators import models as ML
    m = market(spark, root)
    metrics = C.vendor_metrics(m.raw("key_metrics"), m.raw("financial_growth"))
    return ML.outperformance_forecast(_model_examples(spark, root), metrics, year)
