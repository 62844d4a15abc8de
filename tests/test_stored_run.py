"""A stored run computes each stage once: later stages and resumed runs read what is stored."""

import pytest

from frames import diff_rows, spark_rows
from stockwright.plans import refresh


def test_resumed_run_does_not_need_the_input_of_finished_stages(spark, sf001, tmp_path):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    refresh.refresh(spark, sf001, whole)
    with pytest.raises(refresh.RefreshStopped):
        refresh.refresh(spark, sf001, stopped, run_id="r", stop_after=4)
    gone = {t: spark.read.parquet(f"{sf001}/{t}.parquet").limit(0)
            for t in ("historical_prices", "income_statement", "cash_flow_statement")}
    refresh.refresh(spark, sf001, stopped, run_id="r", tables=gone)
    for name in refresh.DERIVED_TABLES:
        want, got = (spark_rows(spark.read.parquet(f"{w}/{name}")) for w in (whole, stopped))
        only_want, only_got = diff_rows(want, got)
        assert want and not only_want and not only_got, name


def test_exchange_column_of_stored_frames(spark, sf001):
    lazy = refresh.Market(spark, sf001, materialize=False)
    bare = {name for stage in refresh.STAGES for name, attribute in stage.tables
            if refresh.store.EXCHANGE not in getattr(lazy, attribute).columns}
    assert bare == refresh.WITHOUT_EXCHANGE
