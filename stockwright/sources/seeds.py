"""Seed reference rates: risk-free rate and GDP growth per exchange.

They are a small parameter relation (one row per exchange), built from
``SeedRates`` so callers can replace them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockwright.config import SeedRates

RATES_SCHEMA = T.StructType([
    T.StructField("exchangeShortName", T.StringType(), False),
    T.StructField("latest_date", T.DateType(), True),
    T.StructField("risk_free_rate", T.DoubleType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("gdp_year", T.IntegerType(), True),
    T.StructField("gdp", T.DoubleType(), True),
])


def reference_rates(spark: SparkSession, seeds: SeedRates = SeedRates()) -> DataFrame:
    """(exchangeShortName, latest_date, risk_free_rate, country, gdp_year, gdp)."""
    country = dict(seeds.country)
    gdp = {c: (y, g) for c, y, g in seeds.gdp}
    rows = []
    for ex, rate in seeds.risk_free:
        c = country.get(ex)
        y, g = gdp.get(c, (None, None))
        rows.append((ex, seeds.rate_date, float(rate), c, y, None if g is None else float(g)))
    return spark.createDataFrame(rows, RATES_SCHEMA)
