"""Decision view, fundamental / value / growth labels, company analysis and
scores.

The decision view is the wide per-symbol row that every label reads. Labels
are one projection of ``when`` chains over it; scores are integer sums of
label points. Every input is one row per symbol, so all joins are on an
already-partitioned key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.config import LabelRules, ScoreRules
from stockwright.functions import band_label, norm_lower, points, safe_div

VIEW_COLUMNS = ("symbol", "companyName", "exchangeShortName", "industry", "sector", "sector_pe_ratio",
                "marketCap", "company_cap", "beta", "calendarYear", "_5yr_avg_eps",
                "_50day_avg_price", "_200day_avg_price", "latest_close_price", "final_pe_ratio",
                "pbratio", "ratio_pe_into_pb", "price_ocf_ratio", "ebitda_cagr", "netincome_cagr",
                "revenue_cagr", "grahamNetNet", "grahamNumber")

FUNDAMENTAL_LABELS = ("eps_growth_analysis", "debt_to_equity_analysis", "current_ratio_analysis",
                      "inventory_analysis", "roe_analysis", "roic_analysis")
VALUE_LABELS = ("pe_ratio_analysis", "pe_and_sector_pe_analysis", "pb_ratio_analysis",
                "pepb_ratio_analysis", "price_to_sales_analysis", "price_ocf_analysis")
GROWTH_LABELS = ("ebitda_growth", "netincome_growth", "sales_growth", "roe_growth",
                 "shareholder_equity_growth", "operating_cash_flow_growth", "divident_growth",
                 "rdexpense_growth", "capex_growth_ofc", "capex_growth_revenue", "is_roic_greater_wacc")
ALL_LABELS = FUNDAMENTAL_LABELS + VALUE_LABELS + GROWTH_LABELS

# Labels counted in each score group.
F_GROUP = ("debt_to_equity_analysis", "current_ratio_analysis", "inventory_analysis", "roe_analysis",
           "roic_analysis", "pe_ratio_analysis", "pe_and_sector_pe_analysis", "pb_ratio_analysis",
           "pepb_ratio_analysis", "price_to_sales_analysis", "price_ocf_analysis", "is_roic_greater_wacc")
G_GROUP = ("eps_growth_analysis", "ebitda_growth", "netincome_growth", "sales_growth", "roe_growth",
           "shareholder_equity_growth", "operating_cash_flow_growth", "divident_growth",
           "rdexpense_growth", "capex_growth_ofc", "capex_growth_revenue")
MAIN_GROUP = ("debt_to_equity_analysis", "current_ratio_analysis", "roe_analysis", "pe_ratio_analysis",
              "pb_ratio_analysis", "eps_growth_analysis")


def decision_view(snapshots: DataFrame, scope: DataFrame, pepb: DataFrame, ebitda: DataFrame,
                  netincome: DataFrame, revenue: DataFrame, pcf: DataFrame, graham: DataFrame,
                  caps: DataFrame, sector_pe: DataFrame) -> DataFrame:
    """One wide row per listed non-ETF stock with a P/E row.

    Driving rows are the latest screener snapshots of symbols on the chosen
    exchanges; facts are left-joined by symbol and the sector P/E by
    (lower-cased sector, exchange). A NULL isEtf is dropped.
    """
    base = (snapshots.select("symbol", "companyName", "industry", "sector", "marketCap", "beta", "isEtf")
            .join(scope.select("symbol", "exchangeShortName"), "symbol"))
    base = base.where(F.col("isEtf") == F.lit(False))
    pe = pepb.select("symbol", "calendarYear", "_5yr_avg_eps", "_50day_avg_price", "_200day_avg_price",
                     "latest_close_price", "final_pe_ratio", "pbratio", "ratio_pe_into_pb")
    df = base.join(pe, "symbol")
    df = (df.join(ebitda.select("symbol", "ebitda_cagr"), "symbol", "left")
          .join(netincome.select("symbol", "netincome_cagr"), "symbol", "left")
          .join(revenue.select("symbol", "revenue_cagr"), "symbol", "left")
          .join(pcf.select("symbol", "price_ocf_ratio"), "symbol", "left")
          .join(graham.select("symbol", "grahamNetNet", "grahamNumber"), "symbol", "left")
          .join(caps.select("symbol", "company_cap"), "symbol", "left"))
    sp = sector_pe.select(F.col("sector_key").alias("_sector_key"),
                          F.col("exchange").alias("exchangeShortName"),
                          F.col("pe").alias("sector_pe_ratio"))
    df = (df.withColumn("_sector_key", norm_lower("sector"))
          .join(sp, ["_sector_key", "exchangeShortName"], "left"))
    return df.select(*VIEW_COLUMNS)


def fundamental_labels(view: DataFrame, eps: DataFrame, metrics: DataFrame,
                       rules: LabelRules = LabelRules()) -> DataFrame:
    """EPS growth, leverage, liquidity, inventory turnover, ROE and ROIC labels."""
    df = (view.select("symbol", "industry", "sector", "calendarYear")
          .join(eps.select("symbol", "positive_eps_growth_3yrs", "recent_eps_growth"), "symbol", "left")
          .join(metrics.select("symbol", "debtToEquity", "currentRatio", "inventoryTurnover", "roe", "roic"),
                "symbol", "left"))
    eps_lab = F.when(F.col("positive_eps_growth_3yrs").isNull() & F.col("recent_eps_growth").isNull(),
                     F.lit(None).cast("string")) \
        .when(F.col("positive_eps_growth_3yrs") == 1, "good") \
        .when(F.col("recent_eps_growth") == 1, "fair").otherwise("poor")
    return df.select(
        "symbol", "industry", "sector", "calendarYear", "positive_eps_growth_3yrs", "recent_eps_growth",
        "debtToEquity", "currentRatio", "inventoryTurnover", "roe", "roic",
        eps_lab.alias("eps_growth_analysis"),
        band_label("debtToEquity", rules.debt_to_equity_analysis).alias("debt_to_equity_analysis"),
        band_label("currentRatio", rules.current_ratio_analysis).alias("current_ratio_analysis"),
        band_label("inventoryTurnover", rules.inventory_analysis).alias("inventory_analysis"),
        band_label("roe", rules.roe_analysis).alias("roe_analysis"),
        band_label("roic", rules.roic_analysis).alias("roic_analysis"))


def value_labels(view: DataFrame, pepb: DataFrame, pcf: DataFrame, metrics: DataFrame,
                 rules: LabelRules = LabelRules()) -> DataFrame:
    """P/E, P/E against sector, P/B, P/E times P/B, price to sales and price
    to operating cash flow labels, with live P/E and P/B on the latest close.
    A loss-maker (ttm_eps <= 0) gets 'poor' on the three P/E-based labels."""
    df = (view.select("symbol", "latest_close_price", "final_pe_ratio", "pbratio", "ratio_pe_into_pb",
                      "sector_pe_ratio", "price_ocf_ratio")
          .join(pepb.select("symbol", "latest_price_date", "ttm_eps"), "symbol", "left")
          .join(pcf.select("symbol", "price_fcf_ratio"), "symbol", "left")
          .join(metrics.select("symbol", "bookValuePerShare", "priceToSalesRatio"), "symbol", "left"))
    loss = F.col("ttm_eps") <= 0

    def pe_based(c, band):
        return F.when(loss, "poor").otherwise(band_label(c, band))

    return df.select(
        "symbol", "latest_price_date", "latest_close_price", "final_pe_ratio",
        safe_div("latest_close_price", "ttm_eps").alias("live_peratio"),
        "pbratio", safe_div("latest_close_price", "bookValuePerShare").alias("live_pbratio"),
        "ratio_pe_into_pb", "price_fcf_ratio", "price_ocf_ratio", "priceToSalesRatio",
        pe_based(F.col("final_pe_ratio"), rules.pe_ratio_analysis).alias("pe_ratio_analysis"),
        pe_based(safe_div("final_pe_ratio", "sector_pe_ratio"),
                 rules.pe_and_sector_pe_analysis).alias("pe_and_sector_pe_analysis"),
        band_label("pbratio", rules.pb_ratio_analysis).alias("pb_ratio_analysis"),
        pe_based(F.col("ratio_pe_into_pb"), rules.pepb_ratio_analysis).alias("pepb_ratio_analysis"),
        band_label("priceToSalesRatio", rules.price_to_sales_analysis).alias("price_to_sales_analysis"),
        band_label("price_ocf_ratio", rules.price_ocf_analysis).alias("price_ocf_analysis"))


def growth_labels(view: DataFrame, ebitda: DataFrame, netincome: DataFrame, revenue: DataFrame,
                  metrics: DataFrame, growth: DataFrame, wacc_df: DataFrame,
                  rules: LabelRules = LabelRules()) -> DataFrame:
    """Ten growth labels and whether ROIC (a fraction) beats WACC (percent)."""
    df = (view.select("symbol")
          .join(ebitda.select("symbol", "ebitda_cagr"), "symbol", "left")
          .join(netincome.select("symbol", "netincome_cagr"), "symbol", "left")
          .join(revenue.select("symbol", "revenue_cagr"), "symbol", "left")
          .join(metrics.select("symbol", "roe", "roic", "capexToOperatingCashFlow", "capexToRevenue"),
                "symbol", "left")
          .join(growth.select("symbol", "fiveYShareholdersEquityGrowthPerShare",
                              "fiveYOperatingCFGrowthPerShare", "fiveYDividendperShareGrowthPerShare",
                              "rdexpenseGrowth"), "symbol", "left")
          .join(wacc_df.select("symbol", "wacc"), "symbol", "left"))
    roic_w = F.when(F.col("roic").isNotNull() & F.col("wacc").isNotNull(),
                    F.when(100.0 * F.col("roic") > F.col("wacc"), "Y").otherwise("N"))
    return df.select(
        "symbol", "ebitda_cagr", "netincome_cagr", "revenue_cagr", "roe", "roic", "wacc",
        band_label("ebitda_cagr", rules.ebitda_growth).alias("ebitda_growth"),
        band_label("netincome_cagr", rules.netincome_growth).alias("netincome_growth"),
        band_label("revenue_cagr", rules.sales_growth).alias("sales_growth"),
        band_label("roe", rules.roe_growth).alias("roe_growth"),
        band_label("fiveYShareholdersEquityGrowthPerShare",
                   rules.shareholder_equity_growth).alias("shareholder_equity_growth"),
        band_label("fiveYOperatingCFGrowthPerShare",
                   rules.operating_cash_flow_growth).alias("operating_cash_flow_growth"),
        band_label("fiveYDividendperShareGrowthPerShare", rules.divident_growth).alias("divident_growth"),
        band_label("rdexpenseGrowth", rules.rdexpense_growth).alias("rdexpense_growth"),
        band_label("capexToOperatingCashFlow", rules.capex_growth_ofc).alias("capex_growth_ofc"),
        band_label("capexToRevenue", rules.capex_growth_revenue).alias("capex_growth_revenue"),
        roic_w.alias("is_roic_greater_wacc"))


def company_analysis(fundamental: DataFrame, value: DataFrame, growth: DataFrame) -> DataFrame:
    """All 23 labels in one row per analysed stock."""
    df = (fundamental.select("symbol", "calendarYear", *FUNDAMENTAL_LABELS)
          .join(value.select("symbol", *VALUE_LABELS), "symbol", "left")
          .join(growth.select("symbol", *GROWTH_LABELS), "symbol", "left"))
    return df.select("symbol", "calendarYear", *ALL_LABELS)


def _sum_points(cols) -> F.Column:
    total = F.lit(0)
    for c in cols:
        total = total + points(c)
    return total


def company_score(analysis: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Fundamental, growth, main, inventory and ROIC-over-WACC scores and
    pass/fail signals from label points (good or Y 2, fair 1, else 0)."""
    f_pts, g_pts = _sum_points(F_GROUP), _sum_points(G_GROUP)
    fs = (F.lit(rules.f_base) + F.floor((rules.f_scale * f_pts + rules.f_round) / rules.f_div)).cast("int")
    gs = (F.lit(rules.g_base) + F.floor((rules.g_scale * g_pts + rules.g_round) / rules.g_div)).cast("int")
    main = _sum_points(MAIN_GROUP).cast("int")
    df = analysis.select("symbol", fs.alias("fundamental_score"), gs.alias("growth_score"),
                         main.alias("main_score"),
                         points("inventory_analysis").alias("inventory_score"),
                         points("is_roic_greater_wacc").alias("roic_wacc_score"))

    def signal(c, limit):
        return F.when(F.col(c) >= limit, "pass").otherwise("fail")

    return df.select(
        "symbol", "fundamental_score", signal("fundamental_score", rules.fundamental_pass).alias("fundamental_signal"),
        "growth_score", signal("growth_score", rules.growth_pass).alias("growth_signal"),
        "inventory_score", signal("main_score", rules.main_pass).alias("main_param_signal"),
        "main_score", "roic_wacc_score",
        (F.col("fundamental_score") + F.col("growth_score")).cast("int").alias("total_score"))
