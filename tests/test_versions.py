"""Versions of the derived tables: loads applied to the stocks they touch, and publication of all tables or none."""

import datetime as dt

from pyspark.sql import functions as F

from stockwright.plans import versions as VS
from stockwright.plans.market import market_after_load
from stockwright.session import work_dir

AS_OF = "2026-12-31"


def scores(spark, warehouse):
    return sorted(map(tuple, VS.read_table(spark, warehouse, VS.published(spark, warehouse), "company_score").collect()), key=repr)


def test_loads_applied_in_turn_equal_a_rebuild(spark, sf001):
    """The last load is applied twice."""
    warehouse = work_dir(spark, "versions")
    first, *loads = dt.date(2026, 5, 5), dt.date(2026, 6, 5), dt.date(2026, 7, 5)
    VS.publish(spark, warehouse, VS.build_version(market_after_load(spark, sf001, first, AS_OF), warehouse))
    before = scores(spark, warehouse)
    for day in loads:
        VS.apply_load(spark, sf001, warehouse, day, AS_OF)
    after = scores(spark, warehouse)
    assert after == sorted(map(tuple, market_after_load(spark, sf001, loads[-1], AS_OF).score.collect()), key=repr)
    assert after != before
    VS.apply_load(spark, sf001, warehouse, loads[-1], AS_OF)
    assert scores(spark, warehouse) == after


def test_untouched_stocks_stay_as_stored(spark, sf001):
    """The stored scores are marked, so that a recomputed one would show."""
    day = spark.read.parquet(f"{sf001}/income_statement.parquet").agg(F.max("date_added")).first()[0]
    touched = {r[0] for r in VS.touched_stocks(spark, sf001, day).collect()}
    warehouse = work_dir(spark, "versions")
    m = market_after_load(spark, sf001, day - dt.timedelta(days=1), AS_OF)
    m.adopt({"score": m.score.withColumn("total_score", F.lit(-1))})
    VS.publish(spark, warehouse, VS.build_version(m, warehouse))
    VS.apply_load(spark, sf001, warehouse, day, AS_OF)
    found = VS.read_table(spark, warehouse, VS.published(spark, warehouse), "company_score").collect()
    assert found and all((r.total_score == -1) == (r.symbol not in touched) for r in found)


def test_changed_sector_pe_touches_its_sector(spark, tmp_path):
    """The P/E of tech is loaded again with the same value."""
    day, old = dt.date(2025, 2, 1), dt.date(2025, 1, 1)
    def put(name, columns, rows):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in VS.SCORED_INPUTS:
        if name != "stock_screener":
            put(name, "symbol string, date_added date", [(" late ", day), ("old", old)] if name == "shares_float" else [("old", old)])
    put("symbol_list", "symbol string, exchangeShortName string", [("A", "NYSE"), ("B", "NYSE"), ("C", "NSE"), ("D", "NYSE")])
    put("sector_pe", "sector string, exchange string, pe double, date date, date_added date",
        [(" Energy", "nyse", 9.0, day, day), ("Tech", "NYSE", 7.0, old, old), ("tech", "NYSE", 7.0, day, day), ("Energy", "NSE", 9.0, old, old)])
    put("stock_screener", "symbol string, companyName string, exchangeShortName string, sector string, industry string, marketCap bigint, "
        "beta double, price double, isEtf boolean, isActivelyTrading boolean, date_added date",
        [(s, None, None, sector, None, 1, 1.0, 1.0, False, True, old) for s, sector in (("A", "energy"), ("B", "Tech"), ("C", "Energy"), ("D", None))])
    assert {r[0] for r in VS.touched_stocks(spark, str(tmp_path), day).collect()} == {"late", "A"}


def made_version(spark, warehouse, name, stocks, missing=()):
    for table in VS.CHECKED:
        rows = [(s,) for s in stocks if (table, s) not in missing]
        spark.createDataFrame(rows, "symbol string").write.parquet(f"{warehouse}/versions/{name}/{table}")


def test_all_tables_are_published_or_none(spark):
    warehouse, stocks = work_dir(spark, "versions"), [f"S{i:02}" for i in range(40)]
    scope = spark.createDataFrame([(s, "NYSE" if s < "S20" else "NSE") for s in [*stocks, "new"]], "symbol string, exchangeShortName string")
    assert VS.published(spark, warehouse) is None
    made_version(spark, warehouse, "first", stocks)
    rows = VS.publish_if_sound(spark, warehouse, "first", scope).collect()
    assert len(rows) == 48 and all(r.passed and r.published and r.stocks_before == 0 for r in rows)

    made_version(spark, warehouse, "bad", stocks, {("wacc", "S01"), ("wacc", "S02"), ("wacc", "S30")})
    rows = {(r.table_name, r.exchange): tuple(r)[2:] for r in VS.publish_if_sound(spark, warehouse, "bad", scope).collect()}
    assert rows["wacc", "NYSE"] == (20, 18, 2, 0, False, False) and rows["wacc", "NSE"] == (20, 19, 1, 0, True, False)
    assert VS.published(spark, warehouse) == "first" and not any(r[-1] for r in rows.values())
    lost = VS.read_table(spark, warehouse, "bad", "lost_stocks").collect()
    assert sorted(map(tuple, lost)) == [("wacc", "NSE", "S30"), ("wacc", "NYSE", "S01"), ("wacc", "NYSE", "S02")]

    made_version(spark, warehouse, "good", [*stocks[1:], "new"])
    moved = {"NYSE": (1, 0), "NSE": (0, 1)}
    assert all(r.published and (r.lost, r.gained) == moved.get(r.exchange, (0, 0))
               for r in VS.publish_if_sound(spark, warehouse, "good", scope).collect())
    assert VS.published(spark, warehouse) == "good"


def test_actions_of_a_load(spark):
    columns = "symbol string, total_score int, main_param_signal string"
    before = spark.createDataFrame([("A", 1, None), ("B", 1, "pass"), ("gone", 1, "pass")], columns)
    after = spark.createDataFrame([("A", 1, None), ("B", None, "pass"), ("C", 3, "fail")], columns)
    assert {r.symbol: r.action for r in VS.score_actions(before, after).collect()} == {"A": "kept", "B": "updated", "C": "new"}
