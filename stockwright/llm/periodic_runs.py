"""Stretches of words that repeat themselves, such as a phrase generated over and over.

The words of a run of texts are recompressed into a run-length grammar: each
round replaces blocks of one repeated symbol, then pairs of neighbours, by new
symbols, until little is left. Equal stretches get equal symbols wherever they
stand, so the grammar tells how far two places agree in a logarithmic number of
steps. A run with period q contains a point of a grid whose step grows with q,
where the words at the point and q later agree; asking the grammar how far they agree in both
directions gives the run's exact ends.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwright.llm.storage import release_memory
from stockwright.llm.text_arrays import slices, texts, words

SLICE = 1 << 21
_FEW = 16
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SPAN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
_RESULT = T.StructType().add("n_words", "long").add("runs", T.ArrayType(_SPAN)).add("kept", "string")


class Way(NamedTuple):
    """What reading a level forwards or backwards needs, for each symbol."""
    step: int
    reach: np.ndarray  # how many equal symbols follow in a row, itself included
    edge: np.ndarray   # whether it is the first one that its parent covers
    down: np.ndarray   # the first symbol that it covers one level below


class Level(NamedTuple):
    symbols: np.ndarray
    parent: np.ndarray
    ways: tuple[Way, Way]


class Grammar:
    """A run-length grammar of a sequence whose first and last symbols stand nowhere else."""

    def __init__(self, symbols: np.ndarray):
        rng = np.random.default_rng(7)
        self.levels, fresh = [], int(symbols.max()) + 1
        down = (np.zeros(0, np.int64),) * 2
        while True:
            n = len(symbols)
            begin = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            size = np.diff(np.append(begin, n))
            block, at = np.repeat(np.arange(len(begin)), size), np.arange(n)
            # Blocks of one symbol become a symbol of their own.
            letters, many = symbols[begin], np.flatnonzero(size > 1)
            kinds, kind = np.unique(letters[many] * (n + 1) + size[many], return_inverse=True)
            letters[many] = fresh + kind
            fresh += len(kinds)
            # A random half of the symbols opens pairs and the other half closes them.
            opens = letters * int(rng.integers(1 << 62) * 2 + 1) < 0
            pair = np.flatnonzero(opens[:-1] & ~opens[1:]) if n > _FEW else np.zeros(0, np.int64)
            kinds, kind = np.unique(letters[pair] * fresh + letters[pair + 1], return_inverse=True)
            letters[pair] = fresh + kind
            fresh += len(kinds)
            heads, tails = np.ones(len(begin), bool), np.ones(len(begin), bool)
            heads[pair + 1] = tails[pair] = False
            first, last = begin[heads], (begin + size - 1)[tails]
            edges = np.zeros((2, n), bool)
            edges[0, first] = edges[1, last] = True
            self.levels.append(Level(symbols, (np.cumsum(heads) - 1)[block], (
                Way(1, (begin + size)[block] - at, edges[0], down[0]),
                Way(-1, at - begin[block] + 1, edges[1], down[1]))))
            if n <= _FEW:
                return
            symbols, down = letters[heads], (first, last)

    def agree(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many symbols are equal from the places a and b on, forwards (way 0) or backwards (1), where a <> b."""
        x, y = a.copy(), b.copy()
        top = np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        # Up, as long as both places begin a symbol of the next level.
        for r, level in enumerate(self.levels[:-1]):
            step, reach, edge, _ = level.ways[way]
            i, j = x[live], y[live]
            for _ in range(2):
                equal = (level.symbols[i] == level.symbols[j]) & ~(edge[i] & edge[j])
                jump = step * np.where(equal, np.minimum(reach[i], reach[j]), 0)
                i, j = i + jump, j + jump
            up = edge[i] & edge[j] & (level.symbols[i] == level.symbols[j])
            x[live], y[live] = np.where(up, level.parent[i], i), np.where(up, level.parent[j], j)
            live = live[up]
            top[live] = r + 1
            if not len(live):
                break
        # Down again, over what still agrees on each level.
        for r in range(int(top.max(initial=0)), -1, -1):
            level = self.levels[r]
            step, reach, _, down = level.ways[way]
            here = moving = np.flatnonzero(top >= r)
            while len(moving):
                i, j = x[moving], y[moving]
                equal = level.symbols[i] == level.symbols[j]
                moving, i, j = moving[equal], i[equal], j[equal]
                jump = step * np.minimum(reach[i], reach[j])
                x[moving], y[moving] = i + jump, j + jump
            if r:
                x[here], y[here] = down[x[here]], down[y[here]]
        return np.abs(x - a)


def find_runs(items: np.ndarray, doc: np.ndarray, docs: int, shortest: int, times: int) -> np.ndarray:
    """The runs in sequences of numbers: rows of sequence, start, length and period, in this order.

    ``items`` holds the sequences one after the other and ``doc`` the number of each item's sequence.
    A run has ``shortest`` items and ``times`` periods at least.
    """
    sizes = np.bincount(doc, minlength=docs)
    order = np.argsort(-sizes, kind="stable")  # longest first: those long enough for a period stand together
    sizes = sizes[order]
    begin = np.cumsum(sizes + 1) - sizes       # one separator before each sequence
    place = np.empty(docs, np.int64)
    place[order] = begin
    first = np.searchsorted(doc, np.arange(docs))
    line = int(items.max(initial=0)) + 1 + np.arange(len(items) + docs + 1)
    line[np.arange(len(items)) + (place - first)[doc]] = items
    found = [np.zeros((2, 0), np.int64)]
    for q in range(1, int(sizes.max(initial=0)) // times + 1):
        least = max(shortest, times * q)
        longer = int(np.searchsorted(-sizes, -least, "right"))
        if not longer:
            break
        end, grid = int(begin[longer - 1] + sizes[longer - 1]), least - q
        at = np.flatnonzero(line[:end - q:grid] == line[q:end:grid]) * grid
        found.append(np.stack([at, np.full(len(at), q)]))
    at, q = np.concatenate(found, axis=1)
    if not len(at):
        return np.zeros((0, 4), np.int64)
    grammar = Grammar(line)
    start = at + 1 - grammar.agree(at, at + q, 1)
    length = at + grammar.agree(at, at + q, 0) - start + q
    runs = np.stack([start, length, q])[:, length >= np.maximum(shortest, times * q)]
    # The same stretch is also found by multiples of its period.
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    runs = runs[:, np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(0))] if runs.size else runs
    rank = np.searchsorted(begin, runs[0], "right") - 1
    runs = np.stack([order[rank], runs[0] - begin[rank], runs[1], runs[2]], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _word_numbers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The same number for equal words."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    offsets = np.append(0, np.cumsum(end - start))
    own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)])])
    return own.dictionary_encode().indices.to_numpy().astype(np.int64)


def _joined(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> pa.Array:
    """Per text, the given words with one space between them."""
    between = np.append(doc[1:] == doc[:-1], False)[:len(doc)]
    out = data.copy()
    out[end[between]] = ord(" ")
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end + between] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    sizes = np.append(0, np.cumsum(inside))[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes), pa.py_buffer(out[inside]))


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 24,
                           times: int = 3) -> DataFrame:
    """Finds every periodic run of words and keeps its first period only.

    A run is a stretch of words in which words one period apart are equal, with
    ``shortest`` words and ``times`` periods at least, that can't be extended.
    Returns ``id_col``, n_words, runs (start, length and smallest period in words,
    by start, then period) and kept: the words that no run covers after its first
    period, joined by one space.

    Words are parted by ASCII white space and compared byte by byte. NULL counts
    as a text without words. Rows with equal or NULL ids are treated each for itself.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def collapse(batches):
        for batch in batches:
            data, offsets = texts(batch.column(1).fill_null(""))
            for first, last, own, bounds in slices(data, offsets, SLICE):
                start, end, doc = words(own, bounds)
                runs = find_runs(_word_numbers(own, start, end), doc, last - first, shortest, times)
                begin = np.searchsorted(doc, np.arange(last - first + 1))
                covered = np.zeros(len(doc) + 1, np.int64)
                np.add.at(covered, begin[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
                np.add.at(covered, begin[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
                kept = np.cumsum(covered[:-1]) == 0
                cuts = np.searchsorted(runs[:, 0], np.arange(last - first + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, i])) for i in (1, 2, 3)],
                                                   fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.diff(begin)), pa.ListArray.from_arrays(cuts, spans),
                     _joined(own, bounds, start[kept], end[kept], doc[kept]).cast(pa.string())],
                    ["id", "n_words", "runs", "kept"])
        release_memory()

    schema = T.StructType([given.schema["id"], *_RESULT])
    return given.mapInArrow(collapse, schema).withColumnRenamed("id", id_col)
