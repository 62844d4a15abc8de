"""Mixing sources to target weights.

Each source's documents are dealt into blocks by hash. As many whole blocks
are drawn as a source's target holds, the rest of the target is filled with
documents of other blocks that are small enough, and a splitting tree deals the drawn blocks to the output
shards: at each node the blocks of all sources that go left are one draw from
the multivariate hypergeometric distribution, so every shard gets its share of
every source and no block goes out twice in an epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.storage import stored

MOST_BLOCKS = 4096
DRAWN = "of string, at long, epoch int, shard int, most long, budget long"


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, with no share above ``most`` times its size;
    what is cut off goes to the others by weight, until none is above."""
    shares, left = [0.0] * len(sizes), set(range(len(sizes)))
    while left:
        rest = total - sum(shares[i] for i in range(len(sizes)) if i not in left)
        whole = sum(weights[i] for i in left)
        wanted = {i: rest * weights[i] / whole if whole else 0.0 for i in left}
        full = {i for i in left if wanted[i] > most * sizes[i]}
        for i in full or left:
            shares[i] = most * sizes[i] if i in full else wanted[i]
        left = left - full if full else set()
    return shares


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source each shard gets: an array of sources by shards."""
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    blocks = int(quotas.sum())
    taken = rng.multivariate_hypergeometric(quotas, blocks * left // shards, method="marginals")
    return np.hstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def _take(sizes: dict, order: list, left: int, epoch: int, most: int | None = None) -> list[tuple]:
    """Blocks in order until the budget ``left`` is spent, each with epoch, largest document and, if it is used in part, budget."""
    taken = []
    for b in order:
        if not left:
            break
        taken.append((b, epoch, most, None if sizes[b] <= left else left))
        if sizes[b] > left:
            break
        left -= sizes[b]
    return taken


def _fill(table: pa.Table) -> pa.Table:
    """Of a block used in part: the documents, in hashed order, that still fit the budget."""
    table = table.sort_by([("place", "ascending"), ("id", "ascending"), ("size", "ascending")])
    left, keep = table["budget"][0].as_py(), []
    for size in table["size"].to_pylist():
        keep.append(size <= left)
        left -= size if size <= left else 0
    return table.filter(pa.array(keep, pa.bool_()))


def _of_blocks(dealt: DataFrame, rows: list[tuple]) -> DataFrame:
    """The documents of drawn blocks, without those that are too large."""
    # One row per drawn block: at most a few times MOST_BLOCKS a source.
    drawn = F.broadcast(dealt.sparkSession.createDataFrame(rows, DRAWN))
    return dealt.join(drawn, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
                      & (F.col("most").isNull() | (F.col("size") <= F.col("most")))).drop("of", "at", "most")


def _filled(rows: DataFrame) -> DataFrame:
    return rows.where("budget IS NOT NULL").groupBy("source", "block", "epoch").applyInArrow(_fill, rows.schema)


def _draw(dealt: DataFrame, blocks: dict, targets: dict, rng: np.random.Generator) -> dict[str | None, list[tuple]]:
    """The drawn blocks of each source. Where a block used in part leaves some of its budget, the blocks not
    touched yet give their documents that are small enough, until none is."""
    picked, orders, part = {}, {}, {}
    for s, own in blocks.items():
        epoch, left, size = 0, round(targets[s]), sum(own.values())
        picked[s] = []
        while size and left >= size:
            picked[s] += [(b, epoch, None, None) for b in own]
            epoch, left = epoch + 1, left - size
        orders[s] = rng.permutation(sorted(own)).tolist()
        part[s] = _take(own, orders[s], left, epoch)
        picked[s] += part[s]
    while part := {s: p for s, p in part.items() if p and p[-1][3]}:
        last = {s: p[-1] for s, p in part.items()}
        rows = [(s, b, epoch, 0, most, budget) for s, (b, epoch, most, budget) in last.items()]
        used = {r.source: r.n for r in _filled(_of_blocks(dealt.select("source", "block", "id", "size", "place"), rows))
                .groupBy("source").agg(F.sum("size").alias("n")).collect()}
        left = {s: budget - used.get(s, 0) for s, (_, _, _, budget) in last.items()}
        rest = [(s, b, last[s][1], 0, left[s], None) for s in part if left[s]
                for b in set(orders[s]) - {x[0] for x in picked[s] if x[1] == last[s][1]}]
        fits: dict = {s: {} for s in part}
        if rest:
            for r in (_of_blocks(dealt.select("source", "block", "size"), rest).groupBy("source", "block")
                      .agg(F.sum("size").alias("n")).where("n > 0").toLocalIterator()):
                fits[r.source][r.block] = r.n
        for s in part:
            part[s] = _take(fits[s], [b for b in orders[s] if b in fits[s]], left[s], last[s][1], left[s])
            picked[s] += part[s]
    return picked


def mix(docs: DataFrame, size: F.Column, weigh: Callable[[list], list[float]], share: float = 1.5,
        most: float = 2, shards: int = 16, block_size: int = 100_000, seed: int = 7, id_col: str = "doc_id",
        source_col: str = "source", carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Draws a mix of ``share`` times the summed size of ``docs``.

    ``weigh`` gives the weights of the sources, which it gets by code point with
    NULL last. Returns the draws (id, source, size, epoch, shard, place; a
    document drawn twice has two rows; ``place`` orders a shard; columns in ``carry`` come along as the fields of ``rest``) and the
    sources (source, source_size, target). Whole documents are drawn, never
    parts, so a source misses its target by less than the smallest document
    that was left out. Documents of size 0 go with their block. Documents
    without an id share one block. The driver holds one row per block, at most
    4,096 a source, whatever the size of the data: blocks grow instead.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              size.cast("long").alias("size"), *([F.struct(*carry).alias("rest")] if carry else [])),
                  "document-sizes")
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(sources, share_out([sizes[s] for s in sources], weigh(sources),
                                          share * sum(sizes.values()), most)))
    table = spark.createDataFrame(
        [(s, sizes[s], float(targets[s]), min(MOST_BLOCKS, math.ceil(sizes[s] / block_size) or 1)) for s in sources],
        "source string, source_size long, target double, blocks int")
    # One row per source: a size that the number of sources bounds.
    few = F.broadcast(table.select(F.col("source").alias("of"), "blocks"))
    place = F.xxhash64("id", F.lit(seed))
    dealt = (rows.join(few, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("place", place).withColumn("block", F.pmod("place", F.col("blocks").cast("long"))))
    blocks: dict = {s: {} for s in sources}
    for r in dealt.groupBy("source", "block").agg(F.sum("size").alias("size")).toLocalIterator():
        blocks[r.source][r.block] = r.size
    rng = np.random.default_rng(seed)
    picked = _draw(dealt, blocks, targets, rng)
    shuffled = [[picked[x][i] for i in rng.permutation(len(picked[x]))] for x in sources]
    counts = split_quotas(np.array([len(x) for x in shuffled], np.int64), shards, rng)
    rows = [(x, b, epoch, int(shard), largest, budget) for x, own, per in zip(sources, shuffled, counts)
            for (b, epoch, largest, budget), shard in zip(own, np.repeat(np.arange(shards), per))]
    out = _of_blocks(dealt, rows)
    return (out.where("budget IS NULL").unionByName(_filled(out))
            .select("id", "source", "size", "epoch", "shard", F.xxhash64("place", "epoch").alias("place"),
                    *(["rest"] if carry else [])), table.drop("blocks"))
