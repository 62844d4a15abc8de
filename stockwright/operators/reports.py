"""Reports on the analysed universe: the holdings snapshot, the growth
screen, near-cross holdings, sector leaders and distributions of scores and
P/E ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.config import as_date
from stockwright.functions import safe_div
from stockwright.operators.analysis import ALL_LABELS, GROWTH_LABELS
from stockwright.operators.portfolio import active_positions

SCORE_COLUMNS = ("fundamental_score", "fundamental_signal", "growth_score", "growth_signal",
                 "inventory_score", "main_param_signal", "main_score", "roic_wacc_score", "total_score")
RATING_COLUMNS = ("rating", "ratingScore", "ratingRecommendation")


def holdings_report(lots: DataFrame, analysis: DataFrame, score: DataFrame, ratings: DataFrame,
                    view: DataFrame, fair: DataFrame, as_of=None) -> DataFrame:
    """Every active lot with its labels, scores, vendor rating and valuation,
    stamped with ``snapshot_dt`` and ordered best fundamental score first.
    A holding without analysis stays, with NULLs."""
    act = lots.where(F.col("active"))

    def keyed(df, cols):
        return df.select(F.col("symbol").alias("_symbol"), *cols)

    df = (act.join(keyed(analysis, ["calendarYear", *ALL_LABELS]), "_symbol", "left")
          .join(keyed(score, SCORE_COLUMNS), "_symbol", "left")
          .join(keyed(ratings, RATING_COLUMNS), "_symbol", "left")
          .join(keyed(view, ["company_cap", "industry", "sector", "beta", "_5yr_avg_eps",
                             "_50day_avg_price", "_200day_avg_price"]), "_symbol", "left")
          .join(keyed(fair, ["fair_value", "grahamNumber", "avg_fair_price",
                             "fair_price_over_live_price"]), "_symbol", "left"))
    df = df.withColumn("snapshot_dt", F.lit(as_date(as_of)))
    cols = ["stock", "symbol", "exchange", "latest_price", "quantity", "investment_price", "company_cap",
            "industry", "sector", "beta", "_5yr_avg_eps", "fair_value", "grahamNumber", "avg_fair_price",
            "fair_price_over_live_price", "_50day_avg_price", "_200day_avg_price", "calendarYear",
            *ALL_LABELS, *SCORE_COLUMNS, *RATING_COLUMNS, "snapshot_dt"]
    return df.select(*cols).orderBy(F.col("fundamental_score").desc_nulls_last(), F.col("symbol"))


GROWTH_SCREEN_COLUMNS = ("symbol", "price", "company_cap", "industry", "sector", "beta", "_5yr_avg_eps",
                         "fair_value", "avg_fair_price", "_50day_avg_price", "_200day_avg_price",
                         "calendarYear", *[c for c in GROWTH_LABELS if c != "is_roic_greater_wacc"],
                         "eps_growth_analysis", *RATING_COLUMNS)


def growth_screen(spark: SparkSession, analysis: DataFrame, score: DataFrame, ratings: DataFrame,
                  view: DataFrame, fair: DataFrame, snapshots: DataFrame, lots: DataFrame,
                  min_score: int = 47) -> DataFrame:
    """Analysed stocks not currently held whose growth score reaches
    ``min_score``, best growth score first.

    "Not held" has SQL ``NOT IN`` semantics: one active holding with a NULL
    symbol empties the result. That is tested apart, as Spark always
    broadcasts the whole list of a ``NOT IN``.
    """
    cand = (analysis.join(score.select("symbol", "growth_score"), "symbol")
            .where(F.col("growth_score") >= min_score))
    held = lots.where(F.col("active")).select(F.col("_symbol").alias("symbol"))
    cand = spark.sql("SELECT * FROM {c} WHERE NOT EXISTS (SELECT 1 FROM {h} WHERE symbol IS NULL)", c=cand, h=held)
    cand = cand.join(held, "symbol", "left_anti")
    df = (cand.join(ratings.select("symbol", *RATING_COLUMNS), "symbol", "left")
          .join(view.select("symbol", "company_cap", "industry", "sector", "beta", "_5yr_avg_eps",
                            "_50day_avg_price", "_200day_avg_price"), "symbol", "left")
          .join(fair.select("symbol", "fair_value", "avg_fair_price"), "symbol", "left")
          .join(snapshots.select("symbol", "price"), "symbol", "left"))
    return (df.orderBy(F.col("growth_score").desc(), F.col("symbol"))
            .select(*GROWTH_SCREEN_COLUMNS))


def near_cross_holdings(lots: DataFrame, cross: DataFrame) -> DataFrame:
    """Active holdings whose 50-day mean lies within the band of the 200-day
    mean, with direction, held quantity and market value at the 50-day mean."""
    pos = active_positions(lots).select("symbol", "quantity")
    near = cross.where(F.col("near_to_golden_death_cross") == "Y").select(
        "symbol", "_50day_avg_price", "_200day_avg_price", "percent_diff_in_50_200_price", "note")
    df = pos.join(near, "symbol")
    return df.select("symbol", "quantity", "_50day_avg_price", "_200day_avg_price",
                     "percent_diff_in_50_200_price", "note",
                     (F.col("quantity") * F.col("_50day_avg_price")).alias("market_value"))


def sector_leaders(score: DataFrame, view: DataFrame, top: int = 3) -> DataFrame:
    """Top stocks by total score per (exchange, sector), ties by symbol.

    The rank filter is a group limit that Spark applies before the shuffle."""
    df = (score.select("symbol", "total_score").where(F.col("total_score").isNotNull())
          .join(view.select("symbol", "exchangeShortName", F.trim("sector").alias("sector")), "symbol")
          .where(F.col("sector").isNotNull() & (F.col("sector") != "")))
    w = Window.partitionBy("exchangeShortName", "sector").orderBy(F.col("total_score").desc(), "symbol")
    df = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return df.select("exchangeShortName", "sector", F.col("rank").cast("int").alias("rank"), "symbol",
                     F.col("total_score").cast("int").alias("total_score"))


def score_distribution(score: DataFrame, view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per exchange: approximate quartiles of total score (a mergeable sketch,
    so no group is sorted whole) and exact pass counts of the signals."""
    df = score.join(view.select("symbol", "exchangeShortName"), "symbol")

    def passes(c):
        return F.count(F.when(F.col(c) == "pass", 1)).cast("bigint")

    out = df.groupBy("exchangeShortName").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        passes("fundamental_signal").alias("fundamental_pass"),
        passes("growth_signal").alias("growth_pass"),
        passes("main_param_signal").alias("main_pass"),
        F.percentile_approx("total_score", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return out.select("exchangeShortName", "n", "fundamental_pass", "growth_pass", "main_pass",
                      F.col("_q")[0].cast("int").alias("q1"), F.col("_q")[1].cast("int").alias("q2"),
                      F.col("_q")[2].cast("int").alias("q3"))


def sector_pe_quantiles(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive final P/E per
    (exchange, sector), with the exact count."""
    df = (view.select("exchangeShortName", F.trim("sector").alias("sector"), "final_pe_ratio")
          .where((F.col("final_pe_ratio") > 0) & F.col("sector").isNotNull() & (F.col("sector") != "")))
    out = df.groupBy("exchangeShortName", "sector").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("final_pe_ratio", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("exchangeShortName", "sector", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


def sector_relative_valuation(view: DataFrame) -> DataFrame:
    """Each stock's P/E and P/B over the median of its exchange and sector
    (medians of positive values only), the number of peers, and a rank by
    relative P/E within the sector (1 = cheapest; stocks without a relative
    P/E are not ranked). Medians are exact; a group holds one sector's
    stocks, so it is bounded by the listings, not by rows."""
    df = (view.select("symbol", "exchangeShortName", F.trim("sector").alias("sector"), "final_pe_ratio",
                      "pbratio")
          .where(F.col("sector").isNotNull() & (F.col("sector") != "")))
    pe, pb = F.col("final_pe_ratio"), F.col("pbratio")
    med = df.groupBy("exchangeShortName", "sector").agg(
        F.percentile(F.when(pe > 0, pe), 0.5).alias("sector_median_pe"),
        F.percentile(F.when(pb > 0, pb), 0.5).alias("sector_median_pb"),
        F.count(F.lit(1)).cast("bigint").alias("peers"))
    df = df.join(med, ["exchangeShortName", "sector"])
    rel_pe = F.when(pe > 0, safe_div(pe, "sector_median_pe"))
    rel_pb = F.when(pb > 0, safe_div(pb, "sector_median_pb"))
    df = df.withColumn("pe_vs_sector", rel_pe).withColumn("pb_vs_sector", rel_pb)
    w = Window.partitionBy("exchangeShortName", "sector", F.col("pe_vs_sector").isNull()) \
        .orderBy("pe_vs_sector", "symbol")
    rank = F.when(F.col("pe_vs_sector").isNotNull(), F.row_number().over(w)).cast("int")
    return df.select("symbol", "exchangeShortName", "sector", "final_pe_ratio", "sector_median_pe", "pe_vs_sector",
                     "pbratio", "sector_median_pb", "pb_vs_sector", "peers", rank.alias("cheapness_rank"))


def _average_rank(col: str, part: str):
    """Rank of ``col`` within ``part``, ties sharing their average rank."""
    w = Window.partitionBy(part).orderBy(col)
    ties = Window.partitionBy(part, col)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def rating_vs_score(score: DataFrame, view: DataFrame, ratings: DataFrame,
                    high: int = 4, low: int = 2) -> DataFrame:
    """Per exchange, how the vendor's rating score agrees with the computed
    total score over stocks that have both: Spearman's rank correlation
    (Pearson correlation of average ranks) and the mean total score of
    highly and poorly rated stocks. A rank window holds one exchange's rated
    stocks, bounded by its listings."""
    df = (score.select("symbol", "total_score").where(F.col("total_score").isNotNull())
          .join(view.select("symbol", "exchangeShortName"), "symbol")
          .join(ratings.select("symbol", "ratingScore").where(F.col("ratingScore").isNotNull()), "symbol"))
    df = (df.withColumn("_rs", _average_rank("total_score", "exchangeShortName"))
          .withColumn("_rr", _average_rank("ratingScore", "exchangeShortName")))
    out = df.groupBy("exchangeShortName").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.corr("_rs", "_rr").alias("spearman_rho"),
        F.avg(F.when(F.col("ratingScore") >= high, F.col("total_score"))).alias("mean_score_high_rating"),
        F.avg(F.when(F.col("ratingScore") <= low, F.col("total_score"))).alias("mean_score_low_rating"))
    # Rounded to 12 places: a coefficient is not meaningful beyond that, and
    # it keeps an exact zero from showing as summation noise.
    rho = F.round(F.col("spearman_rho"), 12)
    return out.select("exchangeShortName", "n", F.when(~F.isnan(rho), rho).alias("spearman_rho"),
                      "mean_score_high_rating", "mean_score_low_rating")


def sector_performance(returns: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per exchange, sector (from each stock's latest snapshot) and calendar
    year: how many non-ETF stocks have an annual return, their mean, lowest
    and highest return, the percent of them above 0, and the best stock
    (the greater symbol on a tie).

    ``returns`` is (symbol, exchangeShortName, year, rate_of_return). Every
    aggregate here combines partially before the shuffle, so a sector that
    holds a large share of the stocks does not load one task with its rows.
    """
    r = (returns.where(F.col("rate_of_return").isNotNull())
         .select("symbol", "exchangeShortName", "year", "rate_of_return")
         .join(snapshots.where(~F.col("isEtf") & F.col("sector").isNotNull()).select("symbol", "sector"),
               "symbol"))
    ret = F.col("rate_of_return")
    out = r.groupBy("exchangeShortName", "sector", "year").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.avg(ret).alias("mean_return"),
        F.min(ret).alias("lowest_return"),
        F.max(ret).alias("highest_return"),
        F.count(F.when(ret > 0, True)).alias("_up"),
        F.max(F.struct(ret.alias("r"), F.col("symbol").alias("s"))).alias("_best"))
    return out.select("exchangeShortName", "sector", "year", "stocks", "mean_return", "lowest_return",
                      "highest_return", (safe_div("_up", "stocks") * 100.0).alias("pct_positive"),
                      F.col("_best.s").alias("best_symbol"))
