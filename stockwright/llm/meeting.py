"""Items with a common signature meet and are compared."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.exchange import by_shard
from stockwright.llm.storage import release_memory, stored

Compare = Callable[[pa.Array, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _deal_signatures(shards: int):
    """The signatures of a partition by shard, each with the item of its item."""
    def deal(batches):
        for batch in batches:
            keys = [np.frombuffer(k.as_buffer(), "<u8") for k in batch.column("signatures")]
            if keys:
                key, item = np.concatenate(keys), np.repeat(batch.column("item").to_numpy(), [len(k) for k in keys])
                parts = by_shard(key, shards)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for s, _ in parts], pa.int32()), pa.array([key[p].tobytes() for _, p in parts], pa.binary()),
                     pa.array([item[p].tobytes() for _, p in parts], pa.binary())], ["shard", "keys", "items"])
    return deal


def _meet(table: pa.Table) -> pa.Table:
    """Where the items of each signature meet: the smallest among them."""
    key = np.concatenate([np.frombuffer(k.as_buffer(), "<u8") for k in table["keys"]])
    item = np.concatenate([np.frombuffer(k.as_buffer(), "<i8") for k in table["items"]])
    order = np.lexsort((item, key))
    key, item = key[order], item[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    hub = np.repeat(item[first], np.diff(np.append(first, len(key))))
    pairs = np.unique(np.stack([hub, item], axis=1)[hub != item], axis=0)
    return pa.table({"hub": pairs[:, 0], "item": pairs[:, 1]})


def connect(alike: np.ndarray, left: np.ndarray, right: np.ndarray, total: int,
            same: Callable[[int, int], bool], rows: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all items which any links connect.

    ``alike`` rates the pairs of ``left`` and ``right`` items, with -inf for those that can't be
    linked; ``same`` decides. The pairs of a few ``rows`` are listed at a time, since a list of all takes many times the memory of
    ``alike``. The likeliest of them are compared first, and those connected already not at all."""
    a, b, root = [], [], np.arange(total)
    for first in range(0, len(left), rows):
        own = alike[first:first + rows]
        i, j = np.nonzero((own > -np.inf) & (root[left[first:first + rows]][:, None] != root[right]))
        order = np.argsort(-own[i, j], kind="stable")
        i, j = left[first + i[order]], right[j[order]]
        for at in range(0, len(i), 4096):
            x, y = i[at:at + 4096], j[at:at + 4096]
            apart = root[x] != root[y]
            for p, q in zip(x[apart].tolist(), y[apart].tolist()):
                if root[p] != root[q] and same(p, q):
                    a.append(p)
                    b.append(q)
                    root[root == max(root[p], root[q])] = min(root[p], root[q])
    return np.array(a, np.int64), np.array(b, np.int64)


def connect_pairs(i: list[int], j: list[int], same: Callable[[int, int], bool]) -> tuple[np.ndarray, np.ndarray]:
    """What ``connect`` gives, for the pairs ``i`` and ``j`` of many small meetings."""
    a, b, root = [], [], {}

    def find(x: int) -> int:
        while (above := root.get(x, x)) != x:
            x = above
        return x

    for x, y in zip(i, j):
        p, q = find(x), find(y)
        if p != q and same(x, y):
            a.append(x)
            b.append(y)
            root[max(p, q)] = min(p, q)
    return np.array(a, np.int64), np.array(b, np.int64)


def sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items to compare with each other: all with all, or those of side 1 with those of side 2."""
    everything = np.arange(len(side))
    return (np.flatnonzero(side == 1), np.flatnonzero(side == 2)) if side.any() else (everything, everything)


def one_by_one(compare: Callable[[list, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Compare:
    """Compares the items of one meeting after the other: ``compare`` gets their contents and sides."""
    def run(contents: pa.Array, side: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(side)]):
            if last - first > 1:
                x, y = compare(contents[first:last].to_pylist(), side[first:last])
                a.append(first + x)
                b.append(first + y)
        return np.concatenate(a), np.concatenate(b)
    return run


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of whole meetings and where each begins. Rows arrive sorted by hub and part."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        hub, part = held["hub"].to_numpy(), held["part"].to_numpy()
        starts = np.append(0, np.flatnonzero((hub[1:] != hub[:-1]) | (part[1:] != part[:-1])) + 1)
        if len(starts) > 1:
            yield held[:starts[-1]], starts[:-1]
            held = held[starts[-1]:]
    if held is not None and held.num_rows:
        yield held, np.zeros(1, np.int64)


def _linker(compare: Compare):
    def run(batches):
        for table, starts in _whole_meetings(batches):
            contents = table["content"].combine_chunks()
            a, b = compare(contents, table["side"].to_numpy(), starts)
            item = table["item"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(item[a]), pa.array(item[b])], ["a", "b"])
        release_memory()
    return run


def links(items: DataFrame, shards: int, compare: Compare, most_in_part: int = 2048) -> DataFrame:
    """Links (a, b) between items that have a signature in common.

    ``items`` has item (long), signatures (packed unsigned 64-bit numbers) and content (binary). All items
    with a signature in common meet at the smallest of them. ``compare`` gets the contents and
    sides of many meetings in a row and where each begins, and returns the places of linked items. Where more than ``most_in_part`` meet they are dealt into
    parts, and every two parts are compared in a task of their own."""
    cells = stored(items.select("item", "signatures")
                   .mapInArrow(_deal_signatures(shards), "shard int, keys binary, items binary")
                   .groupBy("shard").applyInArrow(_meet, "hub long, item long").distinct(), "meetings")
    parts = cells.groupBy("hub").agg(F.ceil((F.count("*") + 1) / most_in_part).alias("parts"))
    members = cells.unionByName(parts.select("hub", F.col("hub").alias("item")))
    dealt = (members.join(parts, "hub").withColumn("own", F.pmod("item", "parts"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("hub", (F.least("own", "with") * F.col("parts") + F.greatest("own", "with")).alias("part"), "item",
                     F.expr("CASE WHEN own = with THEN 0 WHEN own < with THEN 1 ELSE 2 END").alias("side")))
    contents = items.select("item", "content").dropDuplicates(["item"])
    return (dealt.join(contents, "item").select("hub", "part", "item", "side", "content").repartition("hub", "part")
            .sortWithinPartitions("hub", "part").mapInArrow(_linker(compare), "a long, b long"))
