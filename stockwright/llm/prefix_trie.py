"""Which conversations begin with the same turns: a trie of their prefixes.

Every prefix gets a digest. Most prefixes stand in one conversation only, and a
count-min sketch proves that of nearly all of them: its estimates are never too
low, so an estimate of one is exact. From the first such prefix on, a
conversation shares nothing any more, and the rest of its branch is written
where it stands. Only prefixes that may be shared are shuffled and grouped by
their digest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.hot_keys import join_groups
from stockwright.llm.storage import stored

ROOT = bytes(16)
SEGMENT_BITS = 20
ROWS = 2  # of the sketch, one for each half of a digest
_PREFIX = pa.schema({"id": pa.int64(), "depth": pa.int64(), "prefix": pa.binary(), "words": pa.int64(),
                     "left": pa.int32()})


def _chained(batches):
    """A row per prefix of each conversation, the empty one included; left says how many turns follow: 0, 1, or 2 for more."""
    conv, waiting = None, []
    last = lambda: [(*row, len(waiting) - 1 - i) for i, row in enumerate(waiting)]
    for batch in batches:
        out = []
        for of, turn, words in zip(*(c.to_pylist() for c in batch.columns)):
            if of != conv:
                out += last()
                conv, waiting = of, [(of, 0, ROOT, 0)]
            if turn is not None:
                _, depth, prefix, _ = waiting[-1]
                waiting.append((of, depth + 1, hashlib.blake2b(prefix + turn, digest_size=16).digest(), words))
                if len(waiting) > 2:
                    out.append((*waiting.pop(0), 2))
        yield _rows(out)
    yield _rows(last())


def _rows(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, _PREFIX.types)],
                                      schema=_PREFIX)


def prefixes(turns: DataFrame, members: DataFrame | None, id_col: str, ranges: int) -> DataFrame:
    """The digests of all prefixes, stored apart by ranges of the digest."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select(F.col(id_col).cast("long").alias("id"), "turn", digest.alias("digest"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(id_col).cast("long").alias("id")).distinct(), True)
    ordered = (rows.where("id IS NOT NULL").repartition("id").sortWithinPartitions("id", "turn", "digest")
               .select("id", "digest", "words"))
    chained = ordered.mapInArrow(_chained, "id long, depth long, prefix binary, words long, left int")
    return stored(chained.withColumn("part", F.pmod(F.xxhash64("prefix"), F.lit(ranges)).cast("int")), "prefixes",
                  by=("part",))


def _cells(column: pa.Array, width: int) -> np.ndarray:
    """For every digest, its cell in each row of the sketch."""
    data = b"".join(column.to_pylist())
    return (np.frombuffer(data, "<u8").reshape(-1, ROWS) % np.uint64(width)).astype(np.int64)


def count_min_sketch(digests: DataFrame, width: int) -> np.ndarray:
    """For each row and cell of a count-min sketch, a bit that tells whether it counts more than one."""
    def count(batches):
        for batch in batches:
            for row, cells in enumerate(_cells(batch.column(0), width).T):
                at, counts = np.unique(cells, return_counts=True)
                cuts = np.flatnonzero(np.diff(at >> SEGMENT_BITS, prepend=-1))
                packed = ((at & ((1 << SEGMENT_BITS) - 1)) << 1 | (counts > 1)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), row), pa.int32()), pa.array(at[cuts] >> SEGMENT_BITS, pa.int32()),
                     pa.array([p.tobytes() for p in np.split(packed, cuts[1:])] if len(cuts) else [], pa.binary())],
                    ["row", "segment", "cells"])

    def add(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << SEGMENT_BITS, "u1")
        for part in table["cells"]:
            packed = np.frombuffer(part.as_buffer(), "<u4")
            counts[packed >> 1] = np.minimum(counts[packed >> 1] + 1 + (packed & 1), 2)
        return pa.table({"row": table["row"][:1], "segment": table["segment"][:1],
                         "several": [np.packbits(counts > 1).tobytes()]})

    found = (digests.mapInArrow(count, "row int, segment int, cells binary")
             .groupBy("row", "segment").applyInArrow(add, "row int, segment int, several binary"))
    sketch = np.zeros((ROWS, width // 8), "u1")
    for r in found.toLocalIterator():
        at = r.segment << SEGMENT_BITS - 3
        sketch[r.row, at:at + len(r.several)] = np.frombuffer(r.several, "u1")
    return sketch


def _maybe_shared(rows: DataFrame, width: int) -> DataFrame:
    """Adds whether a prefix may stand in several conversations; if not, it is proven to stand in one."""
    sketch = rows.sparkSession.sparkContext.broadcast(count_min_sketch(rows.select("prefix"), width))

    @F.arrow_udf("boolean")
    def several(digests: pa.Array) -> pa.Array:
        cells, out = _cells(digests, width), np.ones(len(digests), bool)
        for row, at in zip(sketch.value, cells.T):
            out &= (row[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
        return pa.array(out)

    return rows.withColumn("shared", several("prefix") | (F.col("depth") == 0))


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per prefix, the SHA-256 of its ids in order, joined by commas. Ids that share one prefix are spread over
    tasks, which join them in pieces; the last step only reads the pieces of a prefix one after the other."""
    def join(batches):
        for batch in batches:
            digests, ids = (c.to_pylist() for c in batch.columns)
            cuts = [i for i in range(len(ids)) if not i or digests[i] != digests[i - 1]] + [len(ids)]
            spans = list(zip(cuts, cuts[1:])) if ids else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([digests[a] for a, _ in spans], pa.binary()), pa.array([ids[a] for a, _ in spans], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b])) for a, b in spans], pa.string())], ["prefix", "first", "ids"])

    def digest(batches):
        now, sha = None, None
        for batch in batches:
            done = []
            for prefix, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if prefix != now:
                    if sha:
                        done.append((now, sha.hexdigest()))
                    now, sha = prefix, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield out(done)
        yield out([(now, sha.hexdigest())] if sha else [])

    def out(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.string())], ["prefix", "ends_sha256"])

    pieces = (ends.repartitionByRange("prefix", "id").sortWithinPartitions("prefix", "id")
              .mapInArrow(join, "prefix binary, first long, ids string"))
    return (pieces.repartition("prefix").sortWithinPartitions("prefix", "first").select("prefix", "ids")
            .mapInArrow(digest, "prefix binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id",
                most_prefixes: int = 1 << 25) -> DataFrame:
    """The trie of all conversations: one node for each distinct sequence of first turns.

    ``turns`` has ``id_col``, turn, role and text. ``members`` may name further
    conversations, which have no turns. Returns for every node ``id_col``, the
    smallest id among the conversations that start with it, which together with depth (its number
    of turns) names the node; parent_conv_id, the same of its parent (NULL for the root);
    n_convs, how many conversations start with it; n_children; n_leaves, the
    childless nodes below it or itself; saved_tokens, the words that needn't be
    processed again below it and in it if every node is processed once; and ends_sha256, a
    checksum of the ids of the conversations that end with it, joined by commas.

    Turns stand in the order of turn, NULL first; those with the same number in an order that their content fixes.
    A NULL role or text counts as empty. Rows without an id belong to no conversation and are left out.
    Without any conversation there is no node. One task reads the digests of a conversation's turns one after the
    other. The sketch covers ``most_prefixes`` prefixes at a time; more are handled in several ranges of their digests.
    """
    rows = turns.count() + (turns.select(id_col) if members is None else members).distinct().count()
    ranges = -(-rows // most_prefixes) or 1
    width = 1 << max(SEGMENT_BITS, (4 * rows // ranges).bit_length())
    every = prefixes(turns, members, id_col, ranges)
    marked = None
    for part in range(ranges):
        one = _maybe_shared(every.where(F.col("part") == part).drop("part"), width)
        marked = one if marked is None else marked.unionByName(one)

    nothing = F.sha2(F.lit(""), 256)

    def next_node(parent: str):
        """The node after a prefix's own, which no other conversation has."""
        ends = F.when(F.col("left") == 1, F.sha2(F.col("id").cast("string"), 256)).otherwise(nothing)
        return ("id", (F.col("depth") + 1).alias("depth"), F.col(parent).alias("parent"), F.lit(1).cast("long").alias("n_convs"),
                (F.col("left") > 1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                F.lit(0).cast("long").alias("saved"), ends.alias("ends_sha256"))

    tails = marked.where("NOT shared AND left > 0").select(*next_node("id"))
    shared = stored(marked.where("shared").drop("shared"), "shared-prefixes")
    groups = stored(shared.groupBy("prefix").agg(F.min("id").alias("least"), F.count("*").alias("n_convs"),
                                                 F.max(F.col("left") > 0).alias("goes_on")), "shared-prefix-groups")

    # The conversation with the smallest id stands for its node, so nodes are counted by counting conversations.
    path = Window.partitionBy("id").orderBy("depth")
    below = Window.partitionBy("id").orderBy(F.desc("depth"))
    own = F.col("least") == F.col("id")
    steps = (join_groups(shared, groups, "prefix", "n_convs")
             .withColumn("above", F.lag(F.struct("depth", "least")).over(path))
             .withColumn("next", F.lead(F.struct("depth", own.alias("own"))).over(path))
             .withColumn("has_next", F.coalesce(F.col("next.depth") == F.col("depth") + 1, F.lit(False)))
             .withColumn("saved", F.sum(F.when(own, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)).over(below))
             .withColumn("leaf", F.coalesce(F.max(F.when(F.col("left") == 0, own & ~F.col("goes_on")))
                                            .over(Window.partitionBy("id")), F.lit(True))))
    steps = stored(steps, "prefix-steps")
    heads = steps.where("left > 0 AND NOT has_next").select(*next_node("least"))
    # A prefix that only seemed shared has been written by the one above it, if that was proven to be alone.
    known = steps.where("depth = 0 OR above.depth = depth - 1")
    child = (F.col("left") > 0) & (~F.col("has_next") | F.col("next.own"))
    nodes = known.groupBy("prefix").agg(
        F.min("least").alias("id"), F.min("depth").alias("depth"), F.min("above.least").alias("parent"),
        F.min("n_convs").alias("n_convs"), F.sum(child.cast("long")).alias("n_children"),
        F.sum(F.col("leaf").cast("long")).alias("n_leaves"), F.sum("saved").alias("saved"))
    ends = _end_digests(known.where("left = 0").select("prefix", "id"))
    nodes = nodes.join(ends, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop("prefix")
    return nodes.unionByName(heads).unionByName(tails).select(
        F.col("id").alias(id_col), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), "ends_sha256")
