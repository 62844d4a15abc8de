"""Fetching with retries, and payload parsing with rejects."""

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from stockwright.sources.fetch import fetch_one, fetch_payloads
from stockwright.sources.payloads import parse_price_payloads, parse_statement_payloads


# The fake transport below runs inside tasks, so it travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyTransport:
    """Answers 429 (with Retry-After 0) until a URL has been asked twice; made up for the test."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url):
        n = self.calls.get(url, 0) + 1
        self.calls[url] = n
        if "missing" in url:
            return 404, {}, ""
        if "broken" in url:
            return 500, {}, ""
        if n < 3:
            return 429, {"Retry-After": "0"}, ""
        return 200, {}, f'{{"url": "{url}"}}'


def test_fetch_one_waits_on_rate_limit_and_bounds_attempts():
    waits = []
    t = FlakyTransport()
    assert fetch_one("u/ok", t, 5, 10.0, waits.append) == (200, 3, '{"url": "u/ok"}')
    assert waits == [0.0, 0.0]
    status, attempts, body = fetch_one("u/broken", t, 4, 0.0, waits.append)
    assert (status, attempts, body) == (500, 4, None)
    assert fetch_one("u/missing", t, 4, 0.0, waits.append)[:2] == (404, 1)


def test_fetch_payloads_gives_one_row_per_symbol(spark):
    uni = spark.createDataFrame([("AAA",), ("BB.NS",), ("missing",), ("broken",)], "symbol string")
    out = {r.symbol: r for r in fetch_payloads(uni, "mem://{symbol}", FlakyTransport(), tasks=2,
                                                max_attempts=3, max_wait=0.0).collect()}
    assert out["AAA"].status == 200 and out["AAA"].attempts == 3
    assert out["BB.NS"].url == "mem://BB.NS"
    assert out["missing"].status == 404 and out["broken"].status == 500


def test_long_payloads_come_in_parts(spark, tmp_path):
    """Neither a long payload nor many short ones are held in one piece."""
    texts = {"LONG": ["é" * 3_000_000 + "\n", "b" * 6_000_000], "SHORT": ["one\n", "two\n"], "EMPTY": [""]}
    for symbol, files in texts.items():
        (tmp_path / symbol).mkdir()
        for i, text in enumerate(files):
            (tmp_path / symbol / f"{i}.json").write_text(text, encoding="utf-8")
    uni = spark.createDataFrame([(s,) for s in [*texts, "NONE"]], "symbol string")
    got = fetch_payloads(uni, f"file://{tmp_path}/{{symbol}}", tasks=1).orderBy("symbol", "part").collect()
    assert [(r.symbol, r.status, r.part) for r in got] == [
        ("EMPTY", 200, 0), ("LONG", 200, 0), ("LONG", 200, 1), ("LONG", 200, 2), ("NONE", 404, 0), ("SHORT", 200, 0)]
    assert max(len(r.body or "") for r in got) <= 4 << 20
    assert {s: "".join(r.body for r in got if r.symbol == s) for s in texts} == {s: "".join(t) for s, t in texts.items()}


def test_price_payload_rejects(spark):
    d = dt.date(2026, 1, 5)
    # Made-up payloads: one good, three unusable.
    rows = [("A", d, '{"symbol": "A", "historical": [{"date": "2025-01-02", "close": 1.5, "volume": 7}]}'),
            ("B", d, "[]"), ("C", d, '{"symbol": "C"}'), ("D", d, "<html>oops</html>")]
    good, bad = parse_price_payloads(spark.createDataFrame(rows, "symbol string, date_added date, body string"))
    g = good.collect()
    assert [(r.symbol, r.date, r.close, r.volume, r.date_added) for r in g] == [("A", dt.date(2025, 1, 2), 1.5, 7, d)]
    assert {r.symbol: r.reason for r in bad.collect()} == {"B": "not an object", "C": "no historical",
                                                           "D": "not json"}


def test_statement_payload_blanks_and_vendor_fields(spark):
    d = dt.date(2026, 1, 5)
    body = ('[{"symbol": "A", "date": "2024-12-31", "reportedCurrency": "  ", "calendarYear": "2024",'
            ' "revenue": 10, "netIncome": 2, "eps": 0.5, "cik": "0001", "source": "x"},'
            ' {"symbol": "A", "date": "2023-12-31", "reportedCurrency": " a ", "calendarYear": "2023"}]')
    rows = [("A", d, body), ("E", d, "[]"), ("T", d, "timeout")]
    good, bad = parse_statement_payloads(spark.createDataFrame(rows, "symbol string, date_added date, body string"))
    got = {r.calendarYear: r for r in good.collect()}
    assert got["2024"].reportedCurrency is None and got["2023"].reportedCurrency == " a "
    assert "cik" not in good.columns and "source" not in good.columns
    assert [r.symbol for r in bad.collect()] == ["T"]
    assert good.where(F.col("date_added") != F.lit(d)).count() == 0


def test_publish_snapshot_replaces_only_its_date(spark, tmp_path):
    from stockwright.sources.store import publish_snapshot
    path = str(tmp_path / "report")
    d1, d2 = dt.date(2026, 1, 31), dt.date(2026, 2, 28)
    publish_snapshot(spark.createDataFrame([("A", d1), ("B", d2)], "symbol string, snapshot_dt date"), path)
    publish_snapshot(spark.createDataFrame([("C", d1)], "symbol string, snapshot_dt date"), path)
    got = sorted((r.symbol, r.snapshot_dt) for r in spark.read.parquet(path).collect())
    assert got == [("B", d2), ("C", d1)]


def test_refreshed_partition_without_rows_becomes_empty(spark, tmp_path):
    from stockwright.sources.store import refresh_partitions
    path, schema = str(tmp_path / "t"), "symbol string, ex string"
    refresh_partitions(spark.createDataFrame([("A", "NYSE"), ("B", "NSE"), ("C", "BSE")], schema), path, "ex",
                       ["NYSE", "NSE", "BSE"])
    refresh_partitions(spark.createDataFrame([("D", "NYSE")], schema), path, "ex", ["NYSE", "NSE", "AMEX"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("C", "BSE"), ("D", "NYSE")]
    refresh_partitions(spark.createDataFrame([], schema), path, "ex", ["NYSE", "BSE"])
    assert spark.read.parquet(path).count() == 0


def test_sector_pe_keeps_blank_and_missing_sectors(spark):
    from stockwright.operators.conform import sector_pe_latest
    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 2, 5)
    rows = [(" Energy", "nyse", 9.0, d1, d1), ("energy ", "NYSE", 8.0, d2, d2), ("ENERGY", "NYSE", None, d2, d2),
            (" ", "NYSE", 7.0, d1, d1), (None, "NYSE", -6.0, d1, d1), ("Gold", "NYSE", None, d1, d1)]
    got = sector_pe_latest(spark.createDataFrame(
        rows, "sector string, exchange string, pe double, date date, date_added date")).collect()
    assert {(r.sector_key, r.exchange, r.pe, r.as_of_date) for r in got} == {
        ("energy", "NYSE", 8.0, d2), ("", "NYSE", 7.0, d1), (None, "NYSE", -6.0, d1)}


def test_price_stream_refuses_a_new_checkpoint_over_a_filled_store(spark, tmp_path):
    from stockwright.streaming import prices as S
    d = dt.date(2026, 1, 5)
    schema = ("symbol string, date date, open double, high double, low double, close double, adjClose double, "
              "volume bigint, vwap double, date_added date")

    def land(close, load):
        S.land_loads(spark.createDataFrame([("A", d, 1.0, 1.0, 1.0, close, close, 1, 1.0, load)], schema), landing)

    def run(checkpoint):
        return S.run_price_stream(spark, landing, spark.read.parquet(landing).schema, store_dir, str(tmp_path / checkpoint))

    landing, store_dir = str(tmp_path / "landing"), str(tmp_path / "store")
    land(1.0, d)
    assert run("first")
    land(2.0, dt.date(2026, 2, 5))
    with pytest.raises(ValueError, match="another checkpoint"):
        run("second")
    assert run("first")
    assert [r.close for r in S.clean_table(spark, store_dir).collect()] == [2.0]


def test_rate_limits_are_waited_out_in_full():
    # Made-up answers: three long limits, then the payload.
    answers = iter([(429, {"Retry-After": "90"}, ""), (429, {"Retry-After": "Thu, 01 Jan 1970 00:00:00 GMT"}, ""),
                    (429, {"Retry-After": "3600"}, ""), (200, {}, "[]")])
    waits = []
    assert fetch_one("u", lambda url: next(answers), 1, 10.0, waits.append) == (200, 4, "[]")
    assert waits == [90.0, 0.0, 3600.0]
