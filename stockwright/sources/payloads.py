"""Vendor payloads to typed rows.

A fetch leaves one JSON text per (symbol, load): for prices an object
``{"symbol": ..., "historical": [...]}``, for statements an array of flat
objects. Parsing uses declared schemas (``from_json``, JVM-side), puts the
requested symbol first, stamps the load date and splits off payloads that
cannot be used, with a reason, so that one bad symbol never stops a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwright.functions import blank_to_null

PRICE_BAR = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("adjClose", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("unadjustedVolume", T.LongType()),
    T.StructField("change", T.DoubleType()), T.StructField("changePercent", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()), T.StructField("label", T.StringType()),
    T.StructField("changeOverTime", T.DoubleType()),
])
PRICE_PAYLOAD = T.StructType([T.StructField("symbol", T.StringType()),
                              T.StructField("historical", T.ArrayType(PRICE_BAR))])

# Income-statement fields kept from a payload; vendor-only fields (cik,
# source) are not declared, so parsing drops them.
INCOME_ROW = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("reportedCurrency", T.StringType()), T.StructField("fillingDate", T.DateType()),
    T.StructField("acceptedDate", T.TimestampNTZType()), T.StructField("calendarYear", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("revenue", T.LongType()),
    T.StructField("costOfRevenue", T.LongType()), T.StructField("grossProfit", T.LongType()),
    T.StructField("researchAndDevelopmentExpenses", T.LongType()), T.StructField("ebitda", T.LongType()),
    T.StructField("depreciationAndAmortization", T.LongType()), T.StructField("operatingIncome", T.LongType()),
    T.StructField("interestExpense", T.LongType()), T.StructField("incomeBeforeTax", T.LongType()),
    T.StructField("incomeTaxExpense", T.LongType()), T.StructField("netIncome", T.LongType()),
    T.StructField("eps", T.DoubleType()), T.StructField("epsdiluted", T.DoubleType()),
    T.StructField("weightedAverageShsOut", T.LongType()), T.StructField("link", T.StringType()),
    T.StructField("finalLink", T.StringType()),
])



def _statement(*amounts: str) -> T.StructType:
    """The fields that every annual statement has, and whole amounts."""
    head = [f for f in INCOME_ROW if f.name in ("symbol", "date", "reportedCurrency", "fillingDate", "acceptedDate",
                                                "calendarYear", "period")]
    return T.StructType([*head, *[T.StructField(a, T.LongType()) for a in amounts]])


BALANCE_ROW = _statement("cashAndCashEquivalents", "inventory", "totalCurrentAssets", "totalAssets",
                         "totalCurrentLiabilities", "totalLiabilities", "totalDebt", "netDebt", "totalStockholdersEquity")
CASH_FLOW_ROW = _statement("netIncome", "depreciationAndAmortization", "operatingCashFlow", "capitalExpenditure",
                           "freeCashFlow", "dividendsPaid")
SHARES_ROW = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.TimestampNTZType()),
    T.StructField("freeFloat", T.DoubleType()), T.StructField("floatShares", T.LongType()),
    T.StructField("outstandingShares", T.LongType()),
])

PRICE_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "adjClose", "volume", "date_added")
STATEMENT_COLUMNS = ("symbol", "date", "reportedCurrency", "calendarYear", "revenue", "netIncome", "eps",
                     "date_added")


def _not_json(body):
    return F.try_parse_json(body).isNull()


def parse_price_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) from (symbol, date_added, body) price payloads.

    A payload is rejected when it is not JSON, is not an object, or has no
    (or an empty) ``historical`` array; rejects keep symbol, load and reason.
    """
    body = F.col("body")
    p = payloads.select("symbol", "date_added", "body", F.from_json(body, PRICE_PAYLOAD).alias("_p"))
    trimmed = F.ltrim(body)
    reason = (F.when(body.isNull() | _not_json(body), "not json")
              .when(trimmed.startswith("["), "not an object")
              .when(F.col("_p.historical").isNull(), "no historical")
              .when(F.size("_p.historical") == 0, "empty historical"))
    p = p.withColumn("reason", reason)
    rows = (p.where(F.col("reason").isNull())
            .select("symbol", "date_added", F.explode("_p.historical").alias("_b"))
            .select("symbol", *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS[1:-1]], "date_added"))
    rejects = p.where(F.col("reason").isNotNull()).select("symbol", "date_added", "reason")
    return rows, rejects


def parse_statement_payloads(payloads: DataFrame, schema: T.StructType = INCOME_ROW,
                             columns=STATEMENT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) from (symbol, date_added, body) statement payloads.

    An empty array gives no rows and is not an error; text that is not a
    JSON array is rejected. reportedCurrency that is empty or all
    whitespace becomes NULL; other text is kept as sent.
    """
    body = F.col("body")
    p = payloads.select("symbol", "date_added", "body",
                        F.from_json(body, T.ArrayType(schema)).alias("_rows"))
    reason = (F.when(body.isNull() | _not_json(body), "not json")
              .when(~F.ltrim(body).startswith("["), "not an array"))
    p = p.withColumn("reason", reason)
    rows = (p.where(F.col("reason").isNull())
            .select("date_added", F.explode("_rows").alias("_r"))
            .select("_r.*", "date_added"))
    if "reportedCurrency" in rows.columns:
        rows = rows.withColumn("reportedCurrency", blank_to_null("reportedCurrency"))
    rejects = p.where(F.col("reason").isNotNull()).select("symbol", "date_added", "reason")
    return rows.select(*columns), rejects
