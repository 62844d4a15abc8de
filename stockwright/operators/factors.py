"""Do value, quality and growth metrics pay? Stocks sorted by what was known before a year, and their returns in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import int_year
from stockwright.operators.conform import GROWTH_COLUMNS, KEY_METRIC_COLUMNS, vendor_years

FACTORS = ("peRatio", "pbRatio", "priceToSalesRatio", "debtToEquity", "currentRatio", "inventoryTurnover", "roe", "roic",
           "revenueGrowth", "netIncomeGrowth")
# Below 0 these say that earnings or equity are negative, not that the stock is cheap or free of debt.
POSITIVE_FACTORS = ("peRatio", "pbRatio", "debtToEquity")


def factor_metrics(key_metrics: DataFrame, growth: DataFrame) -> DataFrame:
    """The factors per symbol and fiscal year, from the rows that the vendor metrics take."""
    keys = ["symbol", "calendarYear"]
    values = vendor_years(key_metrics, (*KEY_METRIC_COLUMNS, "peRatio", "pbRatio"))
    rates = vendor_years(growth, (*GROWTH_COLUMNS, "revenueGrowth", "netIncomeGrowth"))
    return (values.select(*keys, *FACTORS[:8]).join(rates.select(*keys, *FACTORS[8:]), keys, "full"))


def first_filings(income: DataFrame) -> DataFrame:
    """The day on which each fiscal year's results were first filed, from raw income statements."""
    return (income.where(F.col("fillingDate").isNotNull())
            .groupBy("symbol", int_year("calendarYear").alias("calendarYear")).agg(F.min("fillingDate").alias("filed")))


def factor_returns(metrics: DataFrame, filings: DataFrame, returns: DataFrame, oldest: int = 2) -> DataFrame:
    """Per exchange, year and metric: the returns of stocks sorted into fifths, lowest metric first.

    A stock counts with the latest fiscal year filed before the year began, unless that lies more than ``oldest``
    years back. ``returns`` is (symbol, exchangeShortName, year, rate_of_return). The sort of an exchange's stocks
    in one year runs in one task, on one short row per stock.
    """
    known = metrics.join(filings, ["symbol", "calendarYear"])
    latest = (returns.where(F.col("rate_of_return").isNotNull()).join(known, "symbol")
              .where(F.col("filed") < F.make_date("year", F.lit(1), F.lit(1)))
              .groupBy("symbol", F.col("exchangeShortName").alias("exchange"), "year", "rate_of_return")
              .agg(F.max_by(F.struct("calendarYear", *FACTORS), "calendarYear").alias("m"))
              .where(F.col("m.calendarYear") >= F.col("year") - oldest))
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("metric"), F.col(f"m.{f}").cast("double").alias("value"))
                               for f in FACTORS]))
    values = latest.select("symbol", "exchange", "year", "rate_of_return", each.alias("v")).select("*", "v.*").drop("v")
    usable = values.where(F.col("value").isNotNull() & ~F.isnan("value")
                          & ((F.col("value") >= 0) | ~F.col("metric").isin(*POSITIVE_FACTORS)))
    group = Window.partitionBy("exchange", "year", "metric")
    place = F.row_number().over(group.orderBy("value", "symbol"))
    fifth = 1 + F.floor(5 * (place - 1) / F.count("*").over(group))
    return (usable.withColumn("fifth", fifth.cast("int")).groupBy("exchange", "year", "metric", "fifth")
            .agg(F.count("*").alias("stocks"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
                 F.avg("rate_of_return").alias("mean_return"), F.percentile("rate_of_return", 0.5).alias("median_return")))
