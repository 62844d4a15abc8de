"""Vendor loads from payload to stored tables. All payloads are made up for the tests."""

import datetime as dt
import json

import pytest

from stockwright.plans import ingest

MAY, JUNE = dt.date(2025, 5, 5), dt.date(2025, 6, 5)
PAYLOAD = "symbol string, date_added date, body string"


def prices(*rows) -> str:
    return json.dumps({"symbol": "?", "historical": [{"date": d, "close": c, "volume": 7, "cik": "x"} for d, c in rows]})


def state(spark, warehouse, table="historical_prices") -> dict:
    read = lambda df, *columns: sorted(map(tuple, df.select(*columns).collect()), key=str)
    return {"stored": read(ingest.stored_table(spark, warehouse, table), "symbol", "date_added", "close"),
            "quarantine": read(ingest.quarantine(spark, warehouse, table), "symbol", "close", "reason"),
            "rejected": read(ingest.rejected_payloads(spark, warehouse, table), "symbol", "reason"),
            "ledger": read(ingest.ledger(spark, warehouse), "symbol", "date_added", "status", "parsed_rows",
                           "appended_rows", "quarantined_rows")}


@pytest.fixture
def loads(spark):
    return {
        MAY: spark.createDataFrame([
            ("A", MAY, prices(("2025-01-02", 1.0), ("2025-01-02", 3.0), ("2025-01-02", None), ("2025-01-03", 4.0))),
            ("B", MAY, "[]"), ("C", MAY, "<html>"), ("D", MAY, "{}"), ("E", MAY, None)], PAYLOAD),
        JUNE: spark.createDataFrame([("A", JUNE, prices(("2025-01-02", 2.0)))], PAYLOAD)}


def test_every_payload_has_its_entry(spark, loads, tmp_path):
    for load in loads.values():
        ingest.apply_loads(spark, str(tmp_path), "historical_prices", load)
    once = state(spark, str(tmp_path))
    assert once == {
        "stored": [("A", MAY, 3.0), ("A", MAY, 4.0), ("A", JUNE, 2.0)],
        "quarantine": [("A", 1.0, "repeated key"), ("A", None, "repeated key")],
        "rejected": [("B", "empty"), ("C", "not json"), ("D", "no historical"), ("E", "not json")],
        "ledger": [("A", MAY, "loaded", 4, 2, 2), ("A", JUNE, "loaded", 1, 1, 0), ("B", MAY, "empty", 0, 0, 0),
                   ("C", MAY, "rejected", 0, 0, 0), ("D", MAY, "rejected", 0, 0, 0), ("E", MAY, "rejected", 0, 0, 0)]}
    both = loads[JUNE].unionByName(loads[MAY])
    ingest.apply_loads(spark, str(tmp_path), "historical_prices", both)
    assert state(spark, str(tmp_path)) == once


def test_part_of_a_load_arrives_later(spark, loads, tmp_path):
    """A payload that failed is sent again: it replaces its own entry and leaves the others."""
    ingest.apply_loads(spark, str(tmp_path), "historical_prices", loads[MAY])
    again = spark.createDataFrame([(s, MAY, prices(("2025-01-02", 9.0))) for s in "BCDE"], PAYLOAD)
    ingest.apply_loads(spark, str(tmp_path), "historical_prices", again)
    now = state(spark, str(tmp_path))
    assert now["stored"] == [("A", MAY, 3.0), ("A", MAY, 4.0)] + [(s, MAY, 9.0) for s in "BCDE"]
    assert len(now["quarantine"]) == 2 and not now["rejected"] and len(now["ledger"]) == 5


def test_rows_of_an_interrupted_load_are_replaced(spark, loads, tmp_path):
    ingest.apply_loads(spark, str(tmp_path), "historical_prices", loads[MAY])
    once = state(spark, str(tmp_path))
    # Rows without a ledger entry, as an attempt leaves them that stopped before its last step.
    stray = ingest.judge(ingest.parse(spark.createDataFrame([("Z", MAY, prices(("2025-01-02", 5.0)))], PAYLOAD),
                                      ingest.FEEDS["historical_prices"]), ingest.FEEDS["historical_prices"])
    stray.write.mode("append").partitionBy("outcome", "date_added").parquet(f"{tmp_path}/historical_prices")
    ingest.apply_loads(spark, str(tmp_path), "historical_prices", loads[MAY])
    assert state(spark, str(tmp_path)) == once


def test_statements_keep_the_row_accepted_last(spark, tmp_path):
    row = lambda year, accepted, assets, **more: {"calendarYear": year, "acceptedDate": accepted, "totalAssets": assets, **more}
    body = json.dumps([row("2024", "2025-02-01T10:00:00", 1), row(" 2024", "2025-03-01T10:00:00", 2, cik="1"),
                       row("soon", None, 3), row("soon", None, 4)])
    ingest.apply_loads(spark, str(tmp_path), "balance_sheet", spark.createDataFrame([("A", MAY, body)], PAYLOAD))
    kept = ingest.stored_table(spark, str(tmp_path), "balance_sheet")
    assert sorted(r.totalAssets for r in kept.collect()) == [2, 3, 4] and "cik" not in kept.columns


def write_files(root, table, files: dict) -> None:
    for place, records in files.items():
        (root / table / place).mkdir(parents=True, exist_ok=True)
        (root / table / place / "data.json").write_text(records if isinstance(records, str) else json.dumps(records))


def test_snapshot_files(spark, tmp_path):
    files, warehouse = tmp_path / "files", str(tmp_path / "stored")
    big = 2 ** 60 + 1
    write_files(files, "symbol_list", {"load=2025-05-05": [{"symbol": "OLD"}],
                                       "load=2025-06-05": [{"symbol": "A ", "name": ""}, {"symbol": "é", "name": None}]})
    write_files(files, "stock_screener", {
        "load=2025-05-05/market=NYSE": [{"symbol": "A", "marketCap": big, "exchange": " New York "}] * 2,
        "load=2025-05-05/market=NSE": [{"symbol": "B"}], "load=2025-05-05/market=LSE": "not read"})
    write_files(files, "sector_pe", {"load=2025-06-05/market=NSE": [{"date": "2025-06-01", "sector": " ", "pe": 1.5}]})
    found = ingest.load_snapshots(spark, str(files), warehouse)
    assert sorted(map(tuple, found["symbol_list"].select("symbol", "name", "date_added").collect())) == [
        ("A ", "", JUNE), ("é", None, JUNE)]
    assert [tuple(r) for r in found["sector_pe"].collect()] == [(dt.date(2025, 6, 1), " ", None, 1.5, JUNE)]
    read = lambda: sorted(map(tuple, ingest.load_snapshots(spark, str(files), warehouse)["stock_screener"]
                              .select("symbol", "marketCap", "exchange", "date_added").collect()))
    assert read() == [("A", big, " New York ", MAY)] * 2 + [("B", None, None, MAY)]
    write_files(files, "stock_screener", {"load=2025-05-05/market=NYSE": [{"symbol": "C"}], "load=2025-05-05/market=NSE": []})
    assert read() == [("C", None, None, MAY)]
    write_files(files, "stock_screener", {"load=2025-05-05/market=NSE": "[{"})
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read()
