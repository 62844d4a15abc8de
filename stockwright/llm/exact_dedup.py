"""Exact deduplication that shuffles only rows which may be repeated.

A first pass marks each text's hash in a bit table and finds the bits that
were hit twice. A second pass looks every row up in that table: rows whose
bits were hit once are unique and pass straight through, the others are
grouped by their digest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.storage import stored

SEGMENT_BITS = 20


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; NULL counts as empty."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _segments(batches):
    """Per partition and segment of the bit table: its bits, each once, and whether it was hit twice."""
    for batch in batches:
        hashes = np.concatenate([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)])
        slots, hits = np.unique(hashes, return_counts=True)
        segments = slots >> SEGMENT_BITS
        cuts = np.flatnonzero(np.diff(segments, prepend=-1))
        packed = ((slots & ((1 << SEGMENT_BITS) - 1)) << 1 | (hits > 1)).astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [pa.array(segments[cuts], pa.int32()),
             pa.array([p.tobytes() for p in np.split(packed, cuts[1:])] if len(cuts) else [], pa.binary())],
            ["segment", "bits"])


def _hit_twice(table: pa.Table) -> pa.Table:
    hits = np.zeros(1 << SEGMENT_BITS, "u1")
    for bits in table.column("bits"):
        packed = np.frombuffer(bits.as_buffer(), "<u4")
        at = packed >> 1
        hits[at] = np.minimum(hits[at] + 1 + (packed & 1), 2)
    return pa.table({"segment": table.column("segment")[:1], "twice": [np.packbits(hits == 2).tobytes()]})


def repeated_hash_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of ``bits`` bits (packed) in which a bit is set when two of the
    positions in the columns of ``hashes`` hit it."""
    found = (hashes.mapInArrow(_segments, "segment int, bits binary")
             .groupBy("segment").applyInArrow(_hit_twice, "segment int, twice binary"))
    table = np.zeros(bits // 8, "u1")
    for row in found.toLocalIterator():
        at = row.segment << SEGMENT_BITS - 3
        table[at:at + len(row.twice)] = np.frombuffer(row.twice, "u1")
    return table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bits_per_row: int = 16, max_bits: int = 1 << 28) -> DataFrame:
    """For every row: the smallest id among rows with the same normalised text.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256. NULL and
    empty texts are equal. Rows that repeat an id with the same text count
    each in group_size and share the result. A NULL id is kept only if no row of its group has an
    id. The bit table is broadcast; it has ``bits_per_row`` bits a row and
    ``max_bits`` (32 MB) at most. Beyond that more unique rows take part in
    the shuffle, and the result stays the same.
    """
    rows = docs.count()
    bits = 1 << max(SEGMENT_BITS, math.ceil(math.log2(max(1, min(rows * bits_per_row, max_bits)))))
    text = normalised(text_col)
    hashed = F.xxhash64("text_sha256")
    marks = stored(docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"))
                   .withColumn("a", F.pmod(hashed, F.lit(bits)))
                   .withColumn("b", F.pmod(F.shiftright(hashed, 32), F.lit(bits))), "text-digests")
    table = docs.sparkSession.sparkContext.broadcast(repeated_hash_filter(marks.select("a", "b"), bits))

    @F.pandas_udf("boolean")
    def repeated(a, b):
        import pandas as pd
        bit = lambda x: table.value[x >> 3] >> (7 - (x & 7)) & 1
        return pd.Series((bit(a.to_numpy()) & bit(b.to_numpy())).astype(bool))

    marks = marks.select("id", "text_sha256", repeated("a", "b").alias("repeated"))
    alone = marks.where(~F.col("repeated")).select("id", "text_sha256", F.col("id").alias("keep_id"),
                                                   F.lit(1).cast("long").alias("group_size"))
    several = marks.where("repeated").drop("repeated")
    # Stored, so that adaptive execution can split the rows of a very large group in the join.
    groups = stored(several.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "copies")
    found = several.join(groups, "text_sha256").select(alone.columns).unionByName(alone)
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
