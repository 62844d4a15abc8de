"""Properties of the approximate, sampled, model, merge and stored results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import duck
from stockwright.operators import merge as MG
from stockwright.operators import models as ML
from stockwright.plans import jobs
from stockwright.session import work_dir


def test_price_sample_is_reproducible_and_stratified(spark, sf001):
    a = jobs.price_sample_by_exchange(spark, sf001, fraction=0.2, seed=7)
    b = jobs.price_sample_by_exchange(spark, sf001, fraction=0.2, seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    pop = duck(sf001).execute("""
        SELECT upper(trim(s.exchangeShortName)) AS ex, count(*) AS n
        FROM (SELECT * FROM historical_prices QUALIFY row_number() OVER (PARTITION BY symbol, date
              ORDER BY date_added DESC, (close IS NOT NULL) DESC, close DESC) = 1) p
        JOIN symbol_list s ON p.symbol = trim(s.symbol)
        WHERE p.close IS NOT NULL AND p.close <> 0 GROUP BY 1""").fetchall()
    got = {r[0]: r[1] for r in a.groupBy("exchangeShortName").count().collect()}
    for ex, n in pop:
        mean, sd = 0.2 * n, (n * 0.2 * 0.8) ** 0.5
        assert abs(got.get(ex, 0) - mean) <= 4 * sd + 1e-9, ex


def test_distinct_symbols_within_five_percent(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.distinct_symbols_approx(spark, sf001).collect()}
    want = duck(sf001).execute("""
        SELECT upper(trim(s.exchangeShortName)), year(p.date), count(DISTINCT p.symbol)
        FROM (SELECT * FROM historical_prices QUALIFY row_number() OVER (PARTITION BY symbol, date
              ORDER BY date_added DESC, (close IS NOT NULL) DESC, close DESC) = 1) p
        JOIN symbol_list s ON p.symbol = trim(s.symbol)
        WHERE p.close IS NOT NULL AND p.close <> 0 GROUP BY 1, 2""").fetchall()
    assert len(got) == len(want)
    for ex, y, n in want:
        assert abs(got[(ex, y)] - n) <= 0.05 * n


def _rank_within(values, v, q):
    s = sorted(values)
    n = len(s)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    tol = max(1.0, 0.01 * n)
    return lo - tol <= q * n <= hi + tol


def test_score_quartiles_are_ranks_within_bound(spark, sf001):
    score = jobs.company_score(spark, sf001)
    view = jobs.decision_view(spark, sf001)
    joined = score.join(view.select("symbol", "exchangeShortName"), "symbol").collect()
    dist = jobs.score_distribution(spark, sf001).collect()
    for r in dist:
        vals = [x.total_score for x in joined if x.exchangeShortName == r.exchangeShortName]
        assert r.n == len(vals)
        assert r.fundamental_pass == sum(1 for x in joined if x.exchangeShortName == r.exchangeShortName
                                         and x.fundamental_signal == "pass")
        for q, v in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert _rank_within(vals, v, q)


def test_holdings_weights_sum_to_one(spark, sf001):
    rows = jobs.holdings_valuation(spark, sf001).collect()
    by_ex = {}
    for r in rows:
        by_ex[r.exchange] = by_ex.get(r.exchange, 0.0) + r.weight
    for total in by_ex.values():
        assert total == pytest.approx(1.0)


def planted(spark, n=400, seed=3):
    import random
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        year = 2010 + i % 10
        x = rnd.uniform(-1, 1)
        # Made-up examples: the label follows the first feature, the rest is noise.
        feats = [x] + [rnd.uniform(-1, 1) for _ in ML.FEATURES[1:]]
        rows.append((f"S{i}", year, *feats, int(x > 0)))
    cols = ", ".join(f"{c} double" for c in ML.FEATURES)
    return spark.createDataFrame(rows, f"symbol string, year int, {cols}, label int")


def test_feature_importance_finds_planted_signal(spark):
    out = ML.feature_importance(planted(spark)).orderBy("rank").collect()
    assert out[0].feature == ML.FEATURES[0]
    assert sum(r.importance for r in out) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in out)


def test_pca_classifier_beats_baseline_on_planted_signal(spark):
    r = ML.pca_classifier(planted(spark), k=len(ML.FEATURES)).collect()[0]
    assert r.n_train == 320 and r.n_test == 80
    assert r.accuracy > r.baseline


def test_model_jobs_follow_their_laws(spark, sf001):
    fi = jobs.feature_importance(spark, sf001).collect()
    assert sum(r.importance for r in fi) == pytest.approx(1.0)
    assert sorted(r.rank for r in fi) == list(range(1, len(fi) + 1))
    pc = jobs.pca_classifier(spark, sf001).collect()[0]
    assert pc.k == 5 and (pc.accuracy is None or 0 <= pc.accuracy <= 1)


def test_price_merge_is_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/historical_prices.parquet")
    d = raw.agg(F.max("date_added")).first()[0]
    path = f"{work_dir(spark, 'merge-test')}/clean"
    MG.merge_price_load(spark, path, raw.where(F.col("date_added") < d), "earlier")
    MG.merge_price_load(spark, path, raw.where(F.col("date_added") == d), str(d))
    once = sorted(map(tuple, MG.merged_prices(spark, path).collect()))
    MG.merge_price_load(spark, path, raw.where(F.col("date_added") == d), str(d))
    twice = sorted(map(tuple, MG.merged_prices(spark, path).collect()))
    assert once == twice


def test_refresh_resume_finishes_each_stage_once(spark, sf001):
    rows = jobs.resume_refresh_after_stop(spark, sf001, stop_after=3).collect()
    assert len(rows) == 12 * 4 + 1
    assert all(r.finishes == 1 for r in rows)
    assert any(r.done_after_resume for r in rows) and not all(r.done_after_resume for r in rows)


def test_growth_screen_not_in_semantics(spark):
    from stockwright.operators.portfolio import holding_lots
    from stockwright.operators.reports import growth_screen
    schema = "stock string, symbol string, exchange string, quantity bigint, investment_price double, " \
             "latest_price double"
    labels = ", ".join(f"{c} string" for c in ("ebitda_growth", "netincome_growth", "sales_growth", "roe_growth",
                                                "shareholder_equity_growth", "operating_cash_flow_growth",
                                                "divident_growth", "rdexpense_growth", "capex_growth_ofc",
                                                "capex_growth_revenue", "eps_growth_analysis"))
    analysis = spark.createDataFrame([(s, 2024) + (None,) * 11 for s in ("A", "B", "C", "D")],
                                     f"symbol string, calendarYear int, {labels}")
    score = spark.createDataFrame([("A", 46), ("B", 47), ("C", None), ("D", 50)], "symbol string, growth_score int")
    empty = {
        "ratings": spark.createDataFrame([], "symbol string, rating string, ratingScore int, "
                                              "ratingRecommendation string"),
        "view": spark.createDataFrame([], "symbol string, company_cap string, industry string, sector string, "
                                          "beta double, _5yr_avg_eps double, _50day_avg_price double, "
                                          "_200day_avg_price double"),
        "fair": spark.createDataFrame([], "symbol string, fair_value double, avg_fair_price double"),
        "snaps": spark.createDataFrame([], "symbol string, price double"),
    }
    held = holding_lots(spark.createDataFrame([("d", "D", "NYSE", 1, 1.0, 2.0), ("x", None, None, 1, 1.0, 0.0)],
                                              schema))
    out = growth_screen(spark, analysis, score, empty["ratings"], empty["view"], empty["fair"], empty["snaps"], held)
    assert [r.symbol for r in out.collect()] == ["B"]
    held_null = holding_lots(spark.createDataFrame([("x", None, None, 1, 1.0, 5.0)], schema))
    out = growth_screen(spark, analysis, score, empty["ratings"], empty["view"], empty["fair"], empty["snaps"],
                        held_null)
    assert out.count() == 0


def test_stream_restart_matches_clean_table(spark, sf001):
    got = sorted(map(tuple, jobs.stream_price_ingest(spark, sf001, files_per_batch=8, stop_after=1).collect()))
    want = sorted(map(tuple, jobs.load_price_history(spark, sf001).select(
        "symbol", "date", "close", "adjClose", "date_added", "valid", "copies", "loads").collect()))
    assert got == want


def test_as_of_excludes_later_data(spark, sf001):
    early = jobs.eps_summary(spark, sf001, as_of=dt.date(2023, 12, 31)).collect()
    assert all(r.calendarYear <= 2023 for r in early)


def test_attribution_sums_to_portfolio_return(spark, sf001):
    parts = {}
    for r in jobs.holdings_attribution(spark, sf001).collect():
        key = (r.exchange, r.year)
        parts[key] = parts.get(key, 0.0) + r.contribution
    whole = {(r.exchange, r.year): r.portfolio_return for r in jobs.portfolio_vs_benchmark(spark, sf001).collect()}
    assert parts.keys() == whole.keys()
    for k, v in whole.items():
        assert parts[k] == pytest.approx(v)
