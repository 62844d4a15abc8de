"""Documents dealt to shards by a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring. A text's hash leads to the next
point clockwise; if that shard is full, the text goes on to the next one that
isn't. So all shards end up near the same size, copies of a text stay together,
and when a shard is added most documents stay where they are.

The ring has a fixed number of slices. Whole slices are placed, which takes a
table of bounded size however many documents there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.llm.storage import stored

SLICES = 1 << 16
POINTS = 128  # of each shard


def clockwise(spark: SparkSession, shards: int, full: list[int]) -> DataFrame:
    """For every slice of the ring, the next shard clockwise that isn't full."""
    points = (spark.range(shards * POINTS).select(F.floor(F.col("id") / POINTS).cast("int").alias("shard"),
                                                  F.pmod(F.xxhash64("id"), F.lit(SLICES)).alias("slice"))
              .where(~F.col("shard").isin(full)).groupBy("slice").agg(F.min("shard").alias("shard")))
    ring = spark.range(SLICES).withColumnRenamed("id", "slice").join(points, "slice", "left")
    back = Window.orderBy(F.desc("slice"))
    after = F.last("shard", True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    around = F.last("after").over(back.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ring.select("slice", after.alias("after")).select("slice", F.coalesce("after", around).alias("shard"))


def place(units: DataFrame, shards: int, even: float) -> DataFrame:
    """Adds the shard of every unit, a part of a slice with its size in ``load``.

    In each round the units go to the next open shard. It takes the largest ones first, as long as that brings
    it nearer to the size ``even``; then it is full and the others go on. Each round but the last fills a shard.
    If all are full, those that are still below ``even`` open once more.
    """
    spark, waiting, placed, full, over = units.sparkSession, units, [], [], .5
    while True:
        if len(full) == shards:
            full, over = [], 0.
        tried = waiting.join(F.broadcast(clockwise(spark, shards, full)), "slice")
        held = Window.partitionBy("shard").orderBy(F.desc("load"), "slice", "part")
        before = F.coalesce(F.sum("load").over(held.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        if placed:
            sums = reduce(DataFrame.unionByName, placed).groupBy("shard").agg(F.sum("load").alias("has"))
            tried = tried.join(F.broadcast(sums), "shard", "left")
            before += F.coalesce("has", F.lit(0))
        tried = stored(tried.select(*units.columns, "shard", (before + over * F.col("load") < even).alias("fits")), "placed-slices")
        placed.append(tried.where("fits").drop("fits"))
        waiting = tried.where("NOT fits").select(*units.columns)
        filled = [r.shard for r in tried.where("NOT fits").select("shard").distinct().collect()]
        if not filled:
            return reduce(DataFrame.unionByName, placed)
        full += filled


def shard_documents(docs: DataFrame, shards: int, size: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text", unit: float = .01) -> DataFrame:
    """Deals all documents to the shards 0 to ``shards`` - 1, with near equal sums of ``size``.

    Returns ``id_col``, size, text_crc32, shard and slot, the document's place in its shard, without gaps from 0.
    The size is by default the number of the text's UTF-8 bytes and 8 more. No shard exceeds the mean by
    more than ``unit`` of it or one document, whichever is larger.

    Equal texts share a shard. Only groups larger than ``unit`` of a shard, or copies in the slice where a
    shard becomes full, may be parted. A NULL text counts as empty. Rows with equal or NULL ids each get a slot.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = F.octet_length(text) + 8 if size is None else size
    rows = stored(docs.select(
        F.col(id_col).alias("id"), size.cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(SLICES)).alias("slice"), F.monotonically_increasing_id().alias("row")), "sized-rows")
    loads = stored(rows.groupBy("slice").agg(F.sum("size").alias("load")), "slice-loads")
    even = (loads.agg(F.sum("load")).first()[0] or 0) / shards
    # Slices that are too large for one unit; there are at most shards / unit of them.
    large = loads.where(F.col("load") > unit * even).select("slice", F.ceil(F.col("load") / (unit * even)).alias("parts"))
    rows = (rows.join(F.broadcast(large), "slice", "left")
            .withColumn("part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("row"), "parts")).otherwise(0)).drop("parts"))
    units = stored(rows.groupBy("slice", "part").agg(F.sum("size").alias("load"), F.count("*").alias("rows")), "slice-loads")
    earlier = Window.partitionBy("shard").orderBy("slice", "part").rowsBetween(Window.unboundedPreceding, -1)
    plan = place(units, shards, even).select("slice", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0))
                                             .alias("first"))
    own = Window.partitionBy("slice", "part").orderBy("id", "row")
    return rows.join(plan, ["slice", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("first") + F.row_number().over(own) - 1).alias("slot"))
