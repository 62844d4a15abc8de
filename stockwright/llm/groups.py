"""Connected groups of linked rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.storage import stored

LINKS_IN_FILE = 1 << 19


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links a-b between the positions 0 to n-1: the smallest position each is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to.

    ``links`` has the columns a and b (long); the result id and component, for
    ids with a link to another id. Alternates between linking every id's larger neighbours and
    its smaller ones to the smallest of them, which leaves stars after a
    number of steps that grows with the logarithm of the longest chain. An id with very
    many links is a hot join key, which adaptive execution splits. Each step writes as many files as
    its links need, however many partitions shuffles have: every file costs an executor a few processes
    where Hadoop's native library is missing.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen = mark
        files = math.ceil(mark[0] / LINKS_IN_FILE)  # a step leaves twice as many links at most
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large.coalesce(files), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(small.select("a", F.col("m").alias("b"))
                     .unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
                     .where("a <> b").distinct().coalesce(files), "links")
