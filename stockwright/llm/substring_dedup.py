"""Removal of byte strings that repeat an earlier document, with suffix arrays.

Every window of ``length`` bytes is filed under the smallest hash of the short
strings inside it. Windows in a row that share it form a piece of text.
Pieces whose hash is in one document only can't repeat; the others go to
shards by that hash, so that equal windows meet. A shard sorts the suffixes of
its distinct pieces; where neighbours have a common prefix of ``length``
bytes, the smallest document among them is the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.llm.exchange import blocks_of, by_id, by_shard, distinct, is_shared, shared_keys
from stockwright.llm.suffix_array import loads, same_as_previous, suffix_array
from stockwright.llm.text_arrays import lookup, mixed, prefix_hashes, range_hashes, slices, sliding_min, texts

INNER = 24
LONGEST_PIECE = 64
PIECES = "shard int, block int, pieces binary, windows binary, docs binary, text binary, several binary"
FIRSTS = "block int, pieces binary, windows binary, ends binary, docs binary"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows that share the smallest hash inside: first window, number of windows, hash and text number."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty.astype(np.uint64), empty
    eight, grams = loads(data), len(data) - INNER + 1
    low = np.zeros(grams, np.uint64)
    for step, odd in ((0, 0x9FB21C651E98DF25), (8, 0xD6E8FEB86659FD93), (16, 0xA0761D6478BD642F)):
        low += eight[step:step + grams] * np.uint64(odd)
    low = sliding_min(mixed(low), length - INNER + 1)
    # Windows that cross into the next text don't count.
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, offsets[:-1], 1)
    np.add.at(inside, np.maximum(offsets[:-1], offsets[1:] - length + 1), -1)
    at = np.flatnonzero(np.cumsum(inside)[:len(low)])
    low = low[at]
    new = np.ones(len(at), bool)
    new[1:] = (low[1:] != low[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    parts = -(-count // LONGEST_PIECE)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(at[first], parts) + number * LONGEST_PIECE
    count = np.minimum(np.repeat(count, parts) - number * LONGEST_PIECE, LONGEST_PIECE)
    return start, count, np.repeat(low[first], parts), np.searchsorted(offsets, start, "right") - 1


def _ask_inner(length: int):
    def find(table: pa.Table):
        keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, data, offsets in slices(*texts(table["text"])):
            _, _, low, doc = _runs(data, offsets, length)
            keys.append(low)
            docs.append(doc + first)
        return np.concatenate(keys), np.concatenate(docs)
    return find


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1 and so on, ``count`` numbers for each start."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _ask_pieces(length: int, shards: int):
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, test = by_id(table), is_shared(answers, shards)
        data, offsets = texts(table["text"])
        found = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3]
        for first, _, own, own_offsets in slices(data, offsets) if answers.num_rows else ():
            start, count, low, doc = _runs(own, own_offsets, length)
            keep = test(low)
            start, count, low, doc = start[keep], count[keep], low[keep], doc[keep]
            piece = range_hashes(prefix_hashes(own), start, start + count + length - 1)
            found.append((piece, low, start + offsets[first], count, doc + first))
        piece, low, start, count, doc = map(np.concatenate, zip(*found))
        piece, at, several = distinct(piece, doc)
        low, start, count, doc = low[at], start[at], count[at], doc[at]
        ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()[doc] if len(doc) else doc
        parts = by_shard(low, shards)
        block = table["block"][0].as_py() if table.num_rows else 0
        binary = lambda values: pa.array([v.tobytes() for v in values], pa.binary())
        return pa.table({
            "shard": pa.array([s for s, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
            "pieces": binary(piece[own] for _, own in parts),
            "windows": binary(count[own].astype(np.uint8) for _, own in parts),
            "docs": binary(ids[own] for _, own in parts),
            "text": binary(data[_spread(start[own], count[own] + length - 1)] for _, own in parts),
            "several": binary(np.packbits(several[own]) for _, own in parts)})
    return ask


def first_documents(text: np.ndarray, windows: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For every window of every piece: the smallest document with the same window.

    ``text`` holds the pieces one after the other, ``windows`` how many each has, ``docs`` their documents."""
    starts = np.cumsum(windows + length - 1) - windows - length + 1
    window = np.full(len(text), -1)
    at = _spread(starts, windows)
    window[at] = np.arange(len(at))
    order = suffix_array(text, length)
    order = order[window[order] >= 0]
    new = np.flatnonzero(~same_as_previous(text, order, length))
    ranked = window[order]
    low = np.minimum.reduceat(np.repeat(docs, windows)[ranked], new) if len(new) else docs[:0]
    out = np.empty(len(at), np.int64)
    out[ranked] = np.repeat(low, np.diff(np.append(new, len(order))))
    return out


def _find_first(length: int):
    def find(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
        pieces, docs, text = read("pieces", "<u8"), read("docs", "<i8"), read("text", np.uint8)
        windows = [w.astype(np.int64) for w in read("windows", np.uint8)]
        several = [np.unpackbits(b, count=len(p)).astype(bool) for b, p in zip(read("several", np.uint8), pieces)]
        cuts = np.cumsum([len(p) for p in pieces])[:-1]
        all_docs, all_windows, all_text = map(np.concatenate, (docs, windows, text))
        # Copies of a piece are sorted once, for the smallest document that has it.
        _, one, group = np.unique(np.concatenate(pieces), return_index=True, return_inverse=True)
        low = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(low, group, all_docs)
        begin = np.cumsum(all_windows + length - 1) - all_windows - length + 1
        count = all_windows[one]
        first = first_documents(all_text[_spread(begin[one], count + length - 1)], count, low, length)
        at = np.cumsum(count) - count
        earliest = np.minimum.reduceat(first, at) if len(at) else low
        out = {name: [] for name in ("block", "pieces", "windows", "ends", "docs")}
        for block, p, d, s, g in zip(table["block"].to_pylist(), pieces, docs, several, np.split(group, cuts)):
            keep = s | (earliest[g] < d)
            if keep.any():
                own = first[_spread(at[g[keep]], count[g[keep]])]
                end = np.flatnonzero(np.append(own[1:] != own[:-1], True))
                out["block"].append(block)
                for name, v in (("pieces", p[keep]), ("windows", count[g[keep]].astype(np.uint8)),
                                ("ends", end.astype("<u4")), ("docs", own[end])):
                    out[name].append(v.tobytes())
        return pa.table({"block": pa.array(out.pop("block"), pa.int32()),
                         **{name: pa.array(v, pa.binary()) for name, v in out.items()}})
    return find


def _remove(length: int):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = by_id(table)
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in answers[name]]
        ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        pieces = np.concatenate([np.zeros(0, np.uint64), *read("pieces", "<u8")])
        windows = np.concatenate([np.zeros(0, np.int64), *read("windows", np.uint8)]).astype(np.int64)
        firsts = np.concatenate([np.zeros(0, np.int64), *(
            np.repeat(d, np.diff(e.astype(np.int64), prepend=-1))
            for e, d in zip(read("ends", "<u4"), read("docs", "<i8")))])
        begin, order = np.cumsum(windows) - windows, np.argsort(pieces)
        pieces, begin = pieces[order], begin[order]
        kept, spans, sizes = [], [], []
        for first, last, data, offsets in slices(*texts(table["text"])):
            start, count, _, doc = _runs(data, offsets, length)
            hit = lookup(range_hashes(prefix_hashes(data), start, start + count + length - 1), pieces) \
                if len(pieces) else np.full(len(start), -1)
            there = hit >= 0
            start, count, doc, hit = start[there], count[there], doc[there], hit[there]
            at = _spread(start, count)
            at = at[firsts[_spread(begin[hit], count)] < np.repeat(ids[doc + first], count)]
            cover = np.zeros(len(data) + 1, np.int64)
            cover[at] += 1
            cover[at + length] -= 1
            gone = np.cumsum(cover)[:-1] > 0
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            text = data[~gone].tobytes()
            kept += [text[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())]
            # Removed runs, cut where a text ends.
            cut = np.zeros(len(data) + 1, bool)
            cut[offsets] = True
            begins = np.flatnonzero(gone & (cut[:-1] | ~np.concatenate([[False], gone[:-1]])))
            ends = np.flatnonzero(gone & (cut[1:] | ~np.append(gone[1:], False))) + 1
            of = np.searchsorted(offsets, begins, "right") - 1
            own = [[] for _ in range(last - first)]
            for d, a, b in zip(of.tolist(), (begins - offsets[of]).tolist(), (ends - offsets[of]).tolist()):
                own[d].append({"start": a, "end": b})
            spans += own
            sizes.append(np.diff(offsets))
        return pa.table({"id": table["id"], "n_bytes": pa.array(np.concatenate(sizes), pa.int64()),
                         "kept": pa.array(kept, pa.binary()), "spans": pa.array(spans, pa.list_(_SPAN))})
    return remove


def remove_repeated_substrings(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                               text_col: str = "text") -> DataFrame:
    """Removes every byte that a string of ``length`` bytes covers which also starts in a document with a smaller id.

    Returns ``id_col``, n_bytes, kept (the other bytes; they may cut a character) and spans, the removed
    runs of bytes. Strings never cross documents and are judged on the input, not on what is left. A NULL
    text is empty. Documents without an id come after all others and are not compared with each other. Of rows with
    the same id none is earlier, so copies among them stay. ``length`` must be 32 or more.
    """
    if length < INNER + 8:
        raise ValueError(f"length must be at least {INNER + 8}")
    blocks, count = blocks_of(docs, id_col, text_col)
    asked = blocks.groupBy("block").cogroup(shared_keys(blocks, count, _ask_inner(length)).groupBy("block"))
    firsts = asked.applyInArrow(_ask_pieces(length, count), PIECES).groupBy("shard").applyInArrow(
        _find_first(length), FIRSTS)
    return (blocks.groupBy("block").cogroup(firsts.groupBy("block"))
            .applyInArrow(_remove(length), "id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
            .withColumnRenamed("id", id_col))
