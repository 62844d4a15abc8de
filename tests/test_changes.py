"""Tables kept as a base and changes."""

from pyspark.sql import functions as F

from stockwright.sources import store
from stockwright.sources.changes import ChangedTable


def test_loads_write_their_own_size_and_are_folded_in(spark, tmp_path):
    table = ChangedTable(spark, str(tmp_path), lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))
    load = lambda first, size: spark.range(first, first + size).select(F.col("id").alias("key"), F.lit(1).alias("n"))
    count = lambda: (table.read().count(), table.read().agg(F.sum("n")).first()[0])
    table.rebase(load(0, 20_000))
    base = store.size(spark, f"{tmp_path}/1/base")
    table.apply(load(0, 100), "a")
    assert store.size(spark, f"{tmp_path}/1/changes") < base / 5
    table.apply(load(0, 100), "a")
    assert count() == (20_000, 20_100)
    table.apply(load(20_000, 30_000), "b")
    assert table.generation() == 1 and count() == (50_000, 50_100)
    table.apply(load(20_000, 30_000), "b")  # replayed while the changes are folded in: it must not count twice
    assert table.generation() == 2 and count() == (50_000, 50_100)
    spark.range(5).write.parquet(f"{tmp_path}/3/base")
    (tmp_path / "3" / "base" / "_SUCCESS").unlink()  # a base whose writing was interrupted
    assert table.generation() == 2 and count() == (50_000, 50_100)
