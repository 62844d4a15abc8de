"""A run over one warehouse of raw tables: every derived table as a lazy
DataFrame, wired in dependency order.

``Market`` reads each raw table once (column pruning and filters still reach
the Parquet scan, since nothing is materialised eagerly) and builds each
derived frame at most once per instance, so a report that needs the
decision view, the labels and the scores shares one plan for the common
parts and Spark reuses the common exchanges. For a stored monthly rebuild,
see ``plans.refresh``, whose stages read what the earlier ones have stored.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.config import Settings, as_date
from stockwright.operators import analysis as A
from stockwright.operators import capital as K
from stockwright.operators import conform as C
from stockwright.operators import growth as G
from stockwright.operators import prices as P
from stockwright.operators import ratios as R
from stockwright.operators import valuation as V
from stockwright.session import checkpoint_dir
from stockwright.sources import store
from stockwright.sources.seeds import reference_rates
from stockwright.sources.tables import RAW_TABLES, read_table


class Market:
    """Lazy derived tables over the raw tables found under ``root``.

    ``tables`` may supply DataFrames in place of stored tables (by name),
    e.g. for tests or for a stream's micro-batch.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, settings: Settings | None = None,
                 tables: dict[str, DataFrame] | None = None, materialize: bool = True,
                 folder: str | None = None, **overrides):
        self.spark = spark
        self.root = root
        self.materialize = materialize
        self.folder = folder
        s = settings or Settings()
        if overrides:
            from dataclasses import replace
            if "as_of" in overrides:
                overrides["as_of"] = as_date(overrides["as_of"])
            s = replace(s, **overrides)
        self.settings = s
        self._tables = dict(tables or {})

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A frame that several results read, computed once.

        In a stored run it is written to the run's folder, where a resumed run finds it. Otherwise it goes to
        the shared checkpoint folder (a reliable checkpoint, so it survives lost
        executors and cuts the lineage that later plans would repeat).
        Only per-symbol or per-symbol-and-year frames are kept this way."""
        if self.folder:
            return store.written_once(self.spark, f"{self.folder}/{name}", build)
        if not self.materialize:
            return build()
        checkpoint_dir(self.spark)
        return build().checkpoint(eager=True)

    def adopt(self, frames: dict[str, DataFrame]) -> None:
        """Takes frames that are stored already, by attribute, in place of computing them."""
        self.__dict__.update(frames)

    # ------------------------------------------------------------ raw inputs
    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    @property
    def as_of(self):
        return self.settings.as_of

    # ------------------------------------------------------------ conformed
    @functools.cached_property
    def symbols(self) -> DataFrame:
        return C.symbol_master(self.raw("symbol_list"))

    @functools.cached_property
    def scope(self) -> DataFrame:
        return self.keep("scope", lambda: C.exchange_scope(self.raw("symbol_list"), self.settings.exchanges))

    @functools.cached_property
    def stocks(self) -> DataFrame:
        return self.symbols.where(F.col("is_stock")).select("symbol", "exchangeShortName")

    @functools.cached_property
    def rates(self) -> DataFrame:
        return reference_rates(self.spark, self.settings.seeds)

    @functools.cached_property
    def clean_prices(self) -> DataFrame:
        return C.clean_prices(self.raw("historical_prices"))

    @functools.cached_property
    def price_history(self) -> DataFrame:
        return C.price_history(self.raw("historical_prices"))

    @functools.cached_property
    def valid_prices(self) -> DataFrame:
        """Valid closes up to as_of of symbols in scope, with their exchange. A stored run reads the raw
        prices for them once, and only those of its exchanges."""
        def build() -> DataFrame:
            clean = self.__dict__.get("clean_prices")
            if clean is None:
                raw = self.raw("historical_prices").join(self.scope.select("symbol"), "symbol", "left_semi")
                clean = C.clean_prices(raw)
            return C.valid_prices(clean, self.as_of).join(self.scope, "symbol")

        return self.keep("valid_prices", build) if self.folder else build()

    @functools.cached_property
    def valid_prices_all(self) -> DataFrame:
        """Valid closes of every symbol with prices, at any date."""
        return C.valid_prices(self.clean_prices)

    @functools.cached_property
    def income(self) -> DataFrame:
        return self.keep("income", lambda: C.statements(self.raw("income_statement"), C.INCOME_COLUMNS, self.as_of))

    @functools.cached_property
    def balance(self) -> DataFrame:
        return self.keep("balance", lambda: C.statements(self.raw("balance_sheet"), C.BALANCE_COLUMNS, self.as_of))

    @functools.cached_property
    def cash_flow(self) -> DataFrame:
        return self.keep("cash_flow", lambda: C.statements(self.raw("cash_flow_statement"), C.CASH_FLOW_COLUMNS, self.as_of))

    @functools.cached_property
    def income_latest(self) -> DataFrame:
        return C.latest_year(self.income)

    @functools.cached_property
    def balance_latest(self) -> DataFrame:
        return C.latest_year(self.balance)

    @functools.cached_property
    def cash_flow_latest(self) -> DataFrame:
        return C.latest_year(self.cash_flow)

    @functools.cached_property
    def snapshots(self) -> DataFrame:
        return self.keep("snapshots", lambda: C.screener_snapshots(self.raw("stock_screener")))

    @functools.cached_property
    def sector_pe(self) -> DataFrame:
        return C.sector_pe_latest(self.raw("sector_pe"))

    @functools.cached_property
    def shares(self) -> DataFrame:
        return self.keep("shares", lambda: C.shares_latest(self.raw("shares_float")))

    @functools.cached_property
    def ratings(self) -> DataFrame:
        return C.ratings_latest(self.raw("api_rating"))

    @functools.cached_property
    def key_metrics(self) -> DataFrame:
        """latest_key_metrics: each symbol's latest vendor year up to as_of."""
        return self.keep("key_metrics", lambda: C.latest_vendor_year(self.raw("key_metrics"), R.METRIC_COLUMNS, self.as_of))

    @functools.cached_property
    def growth_metrics(self) -> DataFrame:
        return C.latest_vendor_year(self.raw("financial_growth"), C.GROWTH_COLUMNS, self.as_of)

    # ------------------------------------------------------------ growth
    @functools.cached_property
    def eps(self) -> DataFrame:
        return self.keep("eps", lambda: G.eps_summary(self.income, self.scope, self.as_of))

    @functools.cached_property
    def ebitda(self) -> DataFrame:
        return G.ebitda_growth(self.income, self.scope, self.as_of)

    @functools.cached_property
    def netincome(self) -> DataFrame:
        return G.netincome_growth(self.income, self.scope, self.as_of)

    @functools.cached_property
    def revenue(self) -> DataFrame:
        return G.revenue_growth(self.income, self.scope, self.as_of)

    @functools.cached_property
    def fcf(self) -> DataFrame:
        return G.fcf_growth(self.cash_flow, self.scope, self.as_of)

    # ------------------------------------------------------------ prices
    @functools.cached_property
    def averages(self) -> DataFrame:
        return self.keep("averages", lambda: P.price_averages(self.valid_prices, self.as_of))

    def reduce_prices_once(self) -> None:
        """Takes the price averages and the annual returns from one pass over the prices. For runs that need both; either
        alone is cheaper without."""
        if self.folder or {"averages", "annual_returns"} & self.__dict__.keys():
            return
        found = self.keep("averages", lambda: P.price_averages(self.valid_prices, self.as_of, with_year_ends=True))
        closes = found.select("symbol", "exchangeShortName", F.inline("year_ends"))
        self.adopt({"averages": found.drop("year_ends"),
                    "annual_returns": self.keep("annual_returns", lambda: P.annual_returns(closes, self.as_of))})

    def avg_price(self, which: str) -> DataFrame:
        return P.avg_price(self.averages, which)

    avg_price_50d = property(lambda self: self.avg_price("50d"))
    avg_price_200d = property(lambda self: self.avg_price("200d"))
    avg_price_5y = property(lambda self: self.avg_price("5y"))

    @functools.cached_property
    def cross(self) -> DataFrame:
        return P.golden_death_cross(self.averages)

    @functools.cached_property
    def annual_returns(self) -> DataFrame:
        return self.keep("annual_returns", lambda: P.annual_returns(self.valid_prices, self.as_of))

    @functools.cached_property
    def volatility(self) -> DataFrame:
        return P.return_volatility(self.annual_returns)

    @functools.cached_property
    def daily_returns(self) -> DataFrame:
        return P.daily_returns(self.valid_prices_all)

    # ------------------------------------------------------------ ratios
    @functools.cached_property
    def pepb(self) -> DataFrame:
        return self.keep("pepb", lambda: R.pe_pb_ratios(self.eps, self.averages, self.key_metrics))

    @functools.cached_property
    def price_cashflow(self) -> DataFrame:
        return R.price_cashflow_ratios(self.cash_flow_latest, self.avg_price("50d"), self.shares)

    @functools.cached_property
    def graham(self) -> DataFrame:
        return R.graham_values(self.key_metrics, self.income_latest, self.balance_latest, self.shares)

    @functools.cached_property
    def caps(self) -> DataFrame:
        s = self.settings
        return R.market_cap_band(self.snapshots, s.cap_bands, s.cap_bands_by_exchange)

    # ------------------------------------------------------------ capital
    @functools.cached_property
    def expected(self) -> DataFrame:
        return K.expected_return(self.volatility, self.settings.probabilities)

    @functools.cached_property
    def equity_cost(self) -> DataFrame:
        beta = C.screener_beta(self.raw("stock_screener"))
        return K.cost_of_equity(self.expected, self.scope, self.rates, beta, self.settings.market_return)

    @functools.cached_property
    def debt_cost(self) -> DataFrame:
        return K.cost_of_debt(self.income, self.balance)

    @functools.cached_property
    def structure(self) -> DataFrame:
        return K.capital_structure(self.balance_latest)

    @functools.cached_property
    def wacc(self) -> DataFrame:
        return self.keep("wacc", lambda: K.wacc(self.structure, self.equity_cost, self.debt_cost))

    # ------------------------------------------------------------ valuation
    @functools.cached_property
    def projection(self) -> DataFrame:
        return V.fcf_projection(self.fcf, self.wacc, self.rates)

    @functools.cached_property
    def dcf(self) -> DataFrame:
        return self.keep("dcf", lambda: V.dcf_valuation(self.projection, self.shares))

    @functools.cached_property
    def fair_price(self) -> DataFrame:
        return V.fair_price(self.view, self.dcf)

    @functools.cached_property
    def implied_growth(self) -> DataFrame:
        return V.implied_growth_rate(self.dcf, self.rates, self.view)

    # ------------------------------------------------------------ analysis
    @functools.cached_property
    def view(self) -> DataFrame:
        return self.keep("view", lambda: A.decision_view(self.snapshots, self.scope, self.pepb, self.ebitda, self.netincome,
                                         self.revenue, self.price_cashflow, self.graham, self.caps,
                                         self.sector_pe))

    @functools.cached_property
    def fundamental(self) -> DataFrame:
        return A.fundamental_labels(self.view, self.eps, self.key_metrics, self.settings.labels)

    @functools.cached_property
    def value(self) -> DataFrame:
        return A.value_labels(self.view, self.pepb, self.price_cashflow, self.key_metrics,
                              self.settings.labels)

    @functools.cached_property
    def growth(self) -> DataFrame:
        return A.growth_labels(self.view, self.ebitda, self.netincome, self.revenue, self.key_metrics,
                               self.growth_metrics, self.wacc, self.settings.labels)

    @functools.cached_property
    def analysis(self) -> DataFrame:
        return self.keep("analysis", lambda: A.company_analysis(self.fundamental, self.value, self.growth))

    @functools.cached_property
    def score(self) -> DataFrame:
        return self.keep("score", lambda: A.company_score(self.analysis, self.settings.scores))

    # ------------------------------------------------------------ holdings
    @functools.cached_property
    def holdings(self) -> DataFrame:
        from stockwright.operators.portfolio import holding_lots
        return holding_lots(self.raw("portfolio_stocks"))


def market_after_load(spark: SparkSession, root: str, day, as_of=None, symbols: DataFrame | None = None) -> Market:
    """The market as it stood after the load of ``day``: rows that arrived later are left out of every appended
    table. The symbol list is replaced by each load, so it is taken as it is. ``as_of`` is that day unless given.
    With ``symbols``, only rows of those are read."""
    now = Market(spark, root)

    def table(name: str) -> DataFrame:
        rows = now.raw(name)
        if name != "symbol_list":
            rows = rows.where(F.col("date_added") <= F.lit(as_date(day)))
        if symbols is None or "symbol" not in rows.columns:
            return rows
        wanted = symbols.select(F.col("symbol").alias("wanted"))
        return rows.join(wanted, F.trim("symbol") == F.col("wanted"), "left_semi")

    return Market(spark, root, as_of=as_of or day, tables={t: table(t) for t in RAW_TABLES if t != "portfolio_stocks"})
