"""Questions from blocks of documents to shards of keys.

Documents are dealt into blocks of a few megabytes. A block sends each of its
distinct keys once to the key's shard, which sees the keys of all blocks and
answers every block. So neither a key that is in very many documents nor a
large group of copies gives a task more than one entry per block, and only
packed arrays are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.storage import release_memory
from stockwright.llm.text_arrays import lookup, sorted_set

BLOCK_BYTES = 4 << 20
KEYS = "shard int, block int, keys binary, several binary"


def total_size(text_col: str) -> Column:
    """The bytes of all texts, and some for each row."""
    return F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 100)


def blocks_of(docs: DataFrame, id_col: str, text_col: str, carry: tuple[str, ...] = (),
              block_bytes: int = BLOCK_BYTES, size: int | None = None) -> tuple[DataFrame, int]:
    """The documents (id, text, block), partitioned by block, and the number of
    blocks. NULL texts are empty. Columns in ``carry`` come along as the fields
    of ``rest``. Every later use reads the same shuffle. Without their ``total_size`` in ``size`` the texts are read for it."""
    if size is None:
        size = docs.agg(total_size(text_col)).first()[0]
    blocks = max(1, math.ceil((size or 0) / block_bytes))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"),
                       *([F.struct(*carry).alias("rest")] if carry else []))
    return rows.repartition(math.ceil(blocks / 3), "block"), blocks


def by_id(table: pa.Table) -> pa.Table:
    """A block's documents in the order of their ids, those without one last."""
    release_memory()  # what the block before has left
    return table.sort_by("id")


def distinct(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the position of the first of each, and whether it is in several documents."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else order
    if not len(keys):
        return keys, order, np.zeros(0, bool)
    own = doc[order]
    return ranked[first], order[first], np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first)


def with_several(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and whether each is in several documents; sorts no positions, so it is quicker than ``distinct``."""
    ranked = np.sort(keys)
    again = np.append(False, ranked[1:] == ranked[:-1]) if len(ranked) else np.zeros(0, bool)
    ranked, repeated = ranked[~again], sorted_set(ranked[again])
    at = lookup(keys, repeated)
    known = np.flatnonzero(at >= 0)
    least, most = np.full(len(repeated), ~np.uint64(0)), np.zeros(len(repeated), np.uint64)
    np.minimum.at(least, at[known], doc[known].astype(np.uint64))
    np.maximum.at(most, at[known], doc[known].astype(np.uint64))
    several = np.zeros(len(ranked), bool)
    several[np.searchsorted(ranked, repeated)] = least != most
    return ranked, several


def by_shard(keys: np.ndarray, shards: int):
    """Each shard with the positions of its keys, which stay in order."""
    shard = (keys % np.uint64(shards)).astype(np.min_scalar_type(shards))  # short numbers are sorted faster
    order = np.argsort(shard, kind="stable")
    ranked = shard[order]
    cuts = np.flatnonzero(ranked[1:] != ranked[:-1]) + 1
    return [(int(shard[own[0]]), own) for own in np.split(order, cuts)] if len(order) else []


def _short(keys: np.ndarray, shards: int) -> np.ndarray:
    """Keys cut so that 32 bits remain beside the shard."""
    return keys % np.uint64(shards << 32)


def shared_keys(blocks: DataFrame, shards: int,
                find: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], together: bool = False) -> DataFrame:
    """Which of the keys that ``find`` gives (with the number of their document)
    are in more than one document: rows of block, shard and keys. With ``together`` the rows of a block
    stand next to each other, as a stored table has them, and aren't shuffled; a block that is cut in two asks twice.

    Keys are compared by 32 bits beside their shard, so a few that are in one
    document only are also returned; ``is_shared`` reads the answer."""
    def ask(table: pa.Table) -> pa.Table:
        keys, doc = find(by_id(table))
        keys, several = with_several(_short(keys, shards), doc)
        parts = by_shard(keys, shards)
        return pa.table({
            "shard": pa.array([s for s, _ in parts], pa.int32()),
            "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int32()),
            "keys": pa.array([(keys[own] // np.uint64(shards)).astype("<u4").tobytes() for _, own in parts],
                             pa.binary()),
            "several": pa.array([np.packbits(several[own]).tobytes() for _, own in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_buffer(), "<u4") for k in table["keys"]]
        several = [np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8), count=len(k)).astype(bool)
                   for b, k in zip(table["several"], keys)]
        everything = np.sort(np.concatenate(keys))
        twice = np.unique(np.concatenate([everything[1:][everything[1:] == everything[:-1]],
                                          *(k[s] for k, s in zip(keys, several))]))
        found = [np.intersect1d(k, twice, assume_unique=True) for k in keys]
        return pa.table({"shard": table["shard"], "block": table["block"],
                         "keys": pa.array([k.tobytes() for k in found], pa.binary())}).filter(
                             pa.array([len(k) > 0 for k in found], pa.bool_()))

    def ask_in_turn(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for block in pc.unique(table["block"]):
                yield from ask(table.filter(pc.equal(table["block"], block))).to_batches()

    asked = blocks.mapInArrow(ask_in_turn, KEYS) if together else blocks.groupBy("block").applyInArrow(ask, KEYS)
    return (asked.groupBy("shard").applyInArrow(answer, "shard int, block int, keys binary"))


def is_shared(answers: pa.Table, shards: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test for keys against the answers of ``shared_keys`` for their block."""
    found = [np.frombuffer(k.as_buffer(), "<u4").astype(np.uint64) * np.uint64(shards) + np.uint64(s)
             for s, k in zip(answers["shard"].to_pylist(), answers["keys"])]
    table = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    return lambda keys: lookup(_short(keys, shards), table) >= 0
