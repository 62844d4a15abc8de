"""Per-symbol growth summaries of annual statement lines.

``eps_summary`` and the four CAGR summaries share one shape: conformed
statements scoped to the chosen exchanges, the last five fiscal years up to
the as-of year, then one window per symbol (ordered by year) feeding one
aggregate per symbol. The window and the aggregate share the symbol
partitioning, so the plan has a single shuffle after the statement reduction.
A symbol has at most one row per fiscal year, so each window is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.config import as_date
from stockwright.functions import round_half_up


def recent_years(stmts: DataFrame, as_of=None, span: int = 5) -> DataFrame:
    """Rows with calendarYear >= year(as_of) - (span - 1)."""
    d = as_date(as_of)
    return stmts.where(F.col("calendarYear") >= d.year - (span - 1))


def _growth_rows(scoped: DataFrame, value: str) -> DataFrame:
    """Adds ``_grew`` (value above the previous kept row's) and ``_streak``
    (growth flags summed over the last three rows)."""
    w = Window.partitionBy("symbol").orderBy("calendarYear")
    prev = F.lag(value).over(w)
    grew = F.coalesce(F.col(value) > prev, F.lit(False)).cast("int")
    return (scoped.select("symbol", "exchangeShortName", "calendarYear", value)
            .withColumn("_grew", grew)
            .withColumn("_streak", F.sum("_grew").over(w.rowsBetween(-2, 0))))


def eps_summary(stmts: DataFrame, scope: DataFrame, as_of=None) -> DataFrame:
    """Latest annual EPS per symbol, its growth flag, a three-year growth
    streak and the mean EPS of the kept years (rounded half up to 2 places).

    ``stmts`` is conformed income statements (one row per symbol and year,
    already limited to ``as_of``); ``scope`` is (symbol, exchangeShortName).
    """
    kept = recent_years(stmts, as_of).join(scope, "symbol")
    rows = _growth_rows(kept, "eps")
    last = F.max_by(F.struct("calendarYear", "eps", "_grew", "_streak"), "calendarYear")
    out = rows.groupBy("symbol").agg(
        F.first("exchangeShortName").alias("exchangeShortName"),
        last.alias("_l"),
        F.avg("eps").alias("_avg"))
    return out.select(
        "symbol", "exchangeShortName",
        F.col("_l.calendarYear").cast("int").alias("calendarYear"),
        F.col("_l.eps").cast("double").alias("ttm_eps"),
        F.col("_l._grew").cast("int").alias("recent_eps_growth"),
        (F.col("_l._streak") == 3).cast("int").alias("positive_eps_growth_3yrs"),
        round_half_up("_avg", 2).alias("_5yr_avg_eps"))


def cagr(last: str, first: str, last_year: str, first_year: str):
    """((last / first) ^ (1 / years) - 1) * 100; NULL unless both ends are
    positive and the years differ (so no NaN from a negative base)."""
    ok = (F.col(last) > 0) & (F.col(first) > 0) & (F.col(last_year) != F.col(first_year))
    ratio = F.col(last).cast("double") / F.col(first).cast("double")
    years = (F.col(last_year) - F.col(first_year)).cast("double")
    return F.when(ok, (F.pow(ratio, F.lit(1.0) / years) - 1.0) * 100.0)


def growth_summary(stmts: DataFrame, scope: DataFrame, value: str, names: dict,
                   as_of=None) -> DataFrame:
    """Latest value, Y/N growth flag, rounded mean, years observed and CAGR
    per symbol over the kept years.

    ``names`` maps 'recent', 'growth', 'avg' and 'cagr' to output columns.
    """
    kept = recent_years(stmts, as_of).join(scope, "symbol")
    rows = _growth_rows(kept, value)
    out = rows.groupBy("symbol").agg(
        F.first("exchangeShortName").alias("exchangeShortName"),
        F.max_by(F.struct("calendarYear", value, "_grew"), "calendarYear").alias("_l"),
        F.min_by(F.struct("calendarYear", value), "calendarYear").alias("_f"),
        F.avg(value).alias("_avg"),
        F.count(F.lit(1)).alias("number_of_yrs"))
    out = out.select(
        "symbol", "exchangeShortName",
        F.col("_l.calendarYear").cast("int").alias("calendarYear"),
        F.col(f"_l.{value}").cast("bigint").alias(names["recent"]),
        F.when(F.col("_l._grew") == 1, "Y").otherwise("N").alias(names["growth"]),
        round_half_up("_avg", 2).alias(names["avg"]),
        F.col("number_of_yrs").cast("bigint").alias("number_of_yrs"),
        F.col(f"_f.{value}").alias("_first"), F.col("_f.calendarYear").alias("_fy"))
    out = out.withColumn(names["cagr"], cagr(names["recent"], "_first", "calendarYear", "_fy"))
    return out.drop("_first", "_fy")


def ebitda_growth(income: DataFrame, scope: DataFrame, as_of=None) -> DataFrame:
    return growth_summary(income, scope, "ebitda", {
        "recent": "recent_ebitda", "growth": "recent_ebitda_growth",
        "avg": "avg_ebitda", "cagr": "ebitda_cagr"}, as_of)


def netincome_growth(income: DataFrame, scope: DataFrame, as_of=None) -> DataFrame:
    return growth_summary(income, scope, "netIncome", {
        "recent": "recent_netincome", "growth": "recent_netincome_growth",
        "avg": "avg_netincome", "cagr": "netincome_cagr"}, as_of)


def revenue_growth(income: DataFrame, scope: DataFrame, as_of=None) -> DataFrame:
    return growth_summary(income, scope, "revenue", {
        "recent": "recent_revenue", "growth": "recent_revenue_growth",
        "avg": "avg_revenue", "cagr": "revenue_cagr"}, as_of)


def fcf_growth(cash_flow: DataFrame, scope: DataFrame, as_of=None) -> DataFrame:
    return growth_summary(cash_flow, scope, "freeCashFlow", {
        "recent": "recent_free_cash_flow", "growth": "recent_fcf_growth",
        "avg": "avg_fcf", "cagr": "fcf_cagr"}, as_of)


def dividend_growth(cash_flow: DataFrame, scope: DataFrame, span: int = 5) -> DataFrame:
    """Dividend record per in-scope symbol, from its fiscal years with a
    dividend figure (``cash_flow`` is conformed and limited to the as-of
    date; dividends paid are negative there and reported here as positive):

    - the latest fiscal year and its dividend;
    - ``years_paid``: fiscal years with a dividend above 0;
    - ``increase_streak``: consecutive fiscal years, ending with the latest,
      whose dividend rose from a positive dividend in the fiscal year just
      before (a gap in the years or a first payment ends the run);
    - ``dividend_cagr``: compound growth in percent from the earliest year
      with a positive dividend at most ``span`` years before the latest.

    One window per symbol over its fiscal years, then one aggregate that
    reuses the symbol partitioning.
    """
    paid = (-F.col("dividendsPaid")).cast("bigint")
    rows = (cash_flow.where(F.col("dividendsPaid").isNotNull())
            .select("symbol", "calendarYear", paid.alias("paid"))
            .join(scope.select("symbol", "exchangeShortName"), "symbol"))
    w = Window.partitionBy("symbol").orderBy("calendarYear")
    prev_year, prev_paid = F.lag("calendarYear").over(w), F.lag("paid").over(w)
    rise = (prev_year == F.col("calendarYear") - 1) & (prev_paid > 0) & (F.col("paid") > prev_paid)
    latest_year = F.max("calendarYear").over(Window.partitionBy("symbol"))
    marked = rows.select(
        "symbol", "exchangeShortName", "calendarYear", "paid",
        F.when(F.coalesce(rise, F.lit(False)), F.lit(None)).otherwise(F.col("calendarYear")).alias("_break"),
        ((F.col("calendarYear") >= latest_year - span) & (F.col("paid") > 0)).alias("_base_ok"))
    out = marked.groupBy("symbol").agg(
        F.first("exchangeShortName").alias("exchangeShortName"),
        F.max_by(F.struct("calendarYear", "paid"), "calendarYear").alias("_l"),
        F.count(F.when(F.col("paid") > 0, True)).alias("years_paid"),
        F.max("_break").alias("_last_break"),
        F.min(F.when(F.col("_base_ok"), F.struct("calendarYear", "paid"))).alias("_b"))
    out = out.select(
        "symbol", "exchangeShortName", F.col("_l.calendarYear").alias("calendarYear"),
        F.col("_l.paid").alias("dividends_paid"), "years_paid",
        (F.col("_l.calendarYear") - F.col("_last_break")).cast("int").alias("increase_streak"),
        F.col("_b.calendarYear").alias("_by"), F.col("_b.paid").alias("_bp"))
    return (out.withColumn("dividend_cagr", cagr("dividends_paid", "_bp", "calendarYear", "_by"))
            .drop("_by", "_bp"))
