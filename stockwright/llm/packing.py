"""Packing tokenised documents into sequences of a fixed length.

Each partition keeps a fixed number of open sequences. A document's last part
goes where it leaves the least room; when it fits nowhere, the fullest
sequence is finished and a new one opened. What is open at the end of the
partitions is merged in small groups, cutting documents so that the sequences
fill up.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.storage import batches_of, release_memory, stored

# The published split pattern of the byte-level vocabulary without its look-ahead, which only matters where several
# white-space characters stand before a word: there the last one begins a part of its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
END_OF_TEXT = "<|endoftext|>"
BATCH_BYTES = 4 << 20

PIECES = "array<struct<doc_id:bigint,start:bigint,length:bigint,offset:bigint,doc_tokens:bigint>>"
SEQUENCES = f"sequence_id bigint, ids binary, pieces {PIECES}, open boolean"
_PIECE = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "offset", "doc_tokens")])
_ARROW = pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE)),
                    ("open", pa.bool_())])


def encoder(ranks: bytes):
    """A function from text to token ids, for the content of a ``.tiktoken`` rank file."""
    import tiktoken
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    own = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    runs = re.compile(WHITE + "{2}")
    several = re.compile(f"(?<={WHITE})(?={WHITE}[^{WHITE[1:]})")

    def encode(text: str) -> list[int]:
        if END_OF_TEXT in text:
            parts = text.split(END_OF_TEXT)
            return [i for n, part in enumerate(parts) for i in ([len(table)] if n else []) + encode(part)]
        if not runs.search(text):
            return own.encode_ordinary(text)
        return [i for part in several.split(text) for i in own.encode_ordinary(part)]

    return encode


class _Open:
    """A sequence being filled."""

    def __init__(self, key: int):
        self.key, self.parts, self.pieces, self.length = key, [], [], 0

    def put(self, ids: np.ndarray, doc_id, start: int, doc_tokens: int) -> None:
        self.parts.append(ids)
        self.pieces.append((doc_id, start, len(ids), self.length, doc_tokens))
        self.length += len(ids)

    def row(self, is_open: bool) -> tuple:
        return self.key, np.concatenate(self.parts).tobytes(), self.pieces, is_open


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    names = [f.name for f in _PIECE]
    pieces = [[dict(zip(names, p)) for p in own] for own in columns[2]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((*columns[:2], pieces, columns[3]), _ARROW)],
                                      schema=_ARROW)


def _pack(documents, length: int, slots: int, first_key: int):
    """Rows of finished sequences, then of the open ones. ``documents`` yields ids and token arrays."""
    key, windows = first_key, []
    for doc_id, ids in documents:
        whole = len(ids) // length * length
        for start in range(0, whole, length):
            full = _Open(key)
            full.put(ids[start:start + length], doc_id, start, len(ids))
            key += 1
            yield full.row(False)
        rest = ids[whole:]
        if not len(rest):
            continue
        fits = [w for w in windows if w.length + len(rest) <= length]
        if fits:
            best = max(fits, key=lambda w: w.length)
        else:
            if len(windows) == slots:
                fullest = max(windows, key=lambda w: w.length)
                windows.remove(fullest)
                yield fullest.row(False)
            best = _Open(key)
            key += 1
            windows.append(best)
        best.put(rest, doc_id, whole, len(ids))
        if best.length == length:
            windows.remove(best)
            yield best.row(False)
    for w in windows:
        yield w.row(True)


def _merge(length: int):
    def merge(table: pa.Table) -> pa.Table:
        """Joins the open sequences of a group, cutting pieces at sequence ends."""
        rows = sorted(zip(table["sequence_id"].to_pylist(), table["ids"].to_pylist(), table["pieces"].to_pylist()),
                      key=lambda r: r[0])
        keys = iter([r[0] for r in rows])
        out, now = [], None
        for _, data, pieces in rows:
            ids = np.frombuffer(data, "<u4")
            for p in pieces:
                own, at = ids[p["offset"]:p["offset"] + p["length"]], 0
                while at < len(own):
                    now = now or _Open(next(keys))
                    part = own[at:at + length - now.length]
                    now.put(part, p["doc_id"], p["start"] + at, p["doc_tokens"])
                    at += len(part)
                    if now.length == length:
                        out.append(now.row(False))
                        now = None
        return pa.Table.from_batches([_batch(out + ([now.row(False)] if now else []))])
    return merge


def pack(docs: DataFrame, ranks: bytes, length: int = 2048, slots: int = 64, end_id: int = 1, group: int = 64,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs the token ids of every text, each closed by ``end_id``.

    Returns sequence_id, ids (little-endian unsigned 32-bit, ``length`` of them
    or fewer) and pieces (doc_id, start in the document, length, offset in the
    sequence, doc_tokens). A NULL or empty text is the end id alone. A NULL id stays NULL.
    Repeated rows are packed each. A partition holds ``slots`` sequences besides the batch it reads. The
    open sequences of ``group`` partitions are merged, which leaves one sequence per group that may not be full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        release_memory()
        encode = encoder(shared.value)
        end = np.array([end_id], "<u4")

        def documents():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield doc_id, np.concatenate([np.array(encode(text.as_py() or ""), "<u4"), end])

        rows = []
        for row in _pack(documents(), length, slots, TaskContext.get().partitionId() << 36):
            rows.append(row)
            if len(rows) == 256:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    with batches_of(docs.sparkSession, BATCH_BYTES):
        packed = stored(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, SEQUENCES),
                        "packed-sequences")
    merged = (packed.where("open").withColumn("of", F.shiftright("sequence_id", 36) / group)
              .groupBy(F.floor("of")).applyInArrow(_merge(length), SEQUENCES))
    return packed.where("NOT open").unionByName(merged).drop("open")
