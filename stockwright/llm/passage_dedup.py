"""Removal of passages that repeat an earlier document, by compacting a De Bruijn graph.

Every ``n`` words in a row are an edge of the graph. Edges that are in one
document only are ruled out by a sample of the words inside them. A join finds
the earliest document and position of each of the others: its source. Along
an unbranched path the source positions advance in step with the document, so
each document's edges compact to a few spans, each with the place it was
copied from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.exchange import blocks_of, by_id, by_shard, distinct, is_shared, shared_keys
from stockwright.llm.text_arrays import IS_SPACE, Words, gram_hashes, lookup, slices, sliding_min, texts

ANCHOR = 5
EDGES = "shard int, block int, edges binary, docs binary, places binary, several binary"
SPANS = "array<struct<start:bigint,length:bigint,source_id:bigint,source_start:bigint>>"
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source_id", pa.int64()),
                   ("source_start", pa.int64())])


def _anchors(w: Words, n: int, at: np.ndarray) -> np.ndarray:
    """For the windows that begin at ``at``: the smallest hash of a few words inside, equal for equal windows."""
    k = min(ANCHOR, n)
    return sliding_min(gram_hashes(w.hashes, k), n - k + 1)[at]


def _ask_anchors(n: int):
    def find(table: pa.Table):
        keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, data, offsets in slices(*texts(table["text"])):
            w = Words(data, offsets)
            at = w.windows(n)
            own, doc = _anchors(w, n, at), w.doc[at]
            new = np.ones(len(own), bool)
            new[1:] = (own[1:] != own[:-1]) | (doc[1:] != doc[:-1])
            keys.append(own[new])
            docs.append(doc[new] + first)
        return np.concatenate(keys), np.concatenate(docs)
    return find


def _ask_edges(n: int, shards: int):
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, test = by_id(table), is_shared(answers, shards)
        edges, docs, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if answers.num_rows:
            for first, _, data, offsets in slices(*texts(table["text"])):
                w = Words(data, offsets)
                at = w.windows(n)
                at = at[test(_anchors(w, n, at))]
                edges.append(gram_hashes(w.hashes, n)[at])
                docs.append(w.doc[at] + first)
                places.append(at - w.first[w.doc[at]])
        edges, docs, places = map(np.concatenate, (edges, docs, places))
        edges, first, several = distinct(edges, docs)
        ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()[docs[first]] if len(edges) else docs
        parts = by_shard(edges, shards)
        block = table["block"][0].as_py() if table.num_rows else 0
        return pa.table({
            "shard": pa.array([s for s, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
            "edges": pa.array([edges[own].tobytes() for _, own in parts], pa.binary()),
            "docs": pa.array([ids[own].tobytes() for _, own in parts], pa.binary()),
            "places": pa.array([places[first[own]].astype("<u4").tobytes() for _, own in parts], pa.binary()),
            "several": pa.array([np.packbits(several[own]).tobytes() for _, own in parts], pa.binary())})
    return ask


def _find_sources(table: pa.Table) -> pa.Table:
    """Of the edges of one shard that are in several documents: the first document and position, for every block."""
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
    edges, docs, places = read("edges", "<u8"), read("docs", "<i8"), read("places", "<u4")
    several = [np.unpackbits(b, count=len(e)).astype(bool) for b, e in zip(read("several", np.uint8), edges)]
    cuts = np.cumsum([len(e) for e in edges])[:-1]
    edge, doc, place, more = map(np.concatenate, (edges, docs, places, several))
    order = np.lexsort((doc, edge))
    ranked = edge[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    group = np.empty(len(edge), np.int64)
    group[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(edge))))
    source = order[first]
    repeated = (np.bincount(group) > 1) | np.logical_or.reduceat(more[order], first)
    keep = np.split(repeated[group], cuts)
    pick = [g[k] for g, k in zip(np.split(group, cuts), keep)]
    return pa.table({"block": table["block"],
                     "edges": pa.array([e[k].tobytes() for e, k in zip(edges, keep)], pa.binary()),
                     "docs": pa.array([doc[source[g]].tobytes() for g in pick], pa.binary()),
                     "places": pa.array([place[source[g]].tobytes() for g in pick], pa.binary())}).filter(
                         pa.array([bool(k.any()) for k in keep], pa.bool_()))


def _spans(at, doc, place, source, source_place, n):
    """Compacts edges in order to spans: runs in which positions and source positions advance together."""
    new = np.ones(len(at), bool)
    new[1:] = ((at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1]) | (source[1:] != source[:-1])
               | (source_place[1:] != source_place[:-1] + 1))
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(at))) + n - 1
    return doc[first], place[first], length, source[first], source_place[first]


def _remove(n: int):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = by_id(table)
        read = lambda name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind)
                                                                       for x in answers[name])])
        edges, sources, places = read("edges", "<u8"), read("docs", "<i8"), read("places", "<u4").astype(np.int64)
        order = np.argsort(edges)
        edges, sources, places = edges[order], sources[order], places[order]
        ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        counts, removed, kept, spans = [], [], [], []
        for first, last, data, offsets in slices(*texts(table["text"])):
            w = Words(data, offsets)
            at = w.windows(n)
            hit = lookup(gram_hashes(w.hashes, n)[at], edges)
            later = hit >= 0
            later[later] = sources[hit[later]] < ids[w.doc[at[later]] + first]
            at, hit = at[later], hit[later]
            cover = np.zeros(len(w.doc) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + n, -1)
            gone = np.cumsum(cover)[:-1] > 0
            # Kept words with the byte of white space after each, which becomes a space.
            keep = np.zeros(len(data) + 1, np.int8)
            keep[w.start[~gone]] += 1
            keep[(w.end + ~np.isin(w.end, offsets))[~gone]] -= 1
            keep = np.cumsum(keep, dtype=np.int8)[:-1] > 0
            clean = np.where(IS_SPACE[data], np.uint8(32), data)
            sizes = np.concatenate([[0], np.cumsum(keep)])[offsets]
            text = clean[keep].tobytes()
            for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist()):
                kept.append(text[a:b].removesuffix(b" "))
            counts.append(np.diff(w.first))
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first]))
            doc, start, length, source, source_start = _spans(at, w.doc[at], at - w.first[w.doc[at]], sources[hit],
                                                              places[hit], n)
            own = [[] for _ in range(last - first)]
            for d, *span in zip(*(x.tolist() for x in (doc, start, length, source, source_start))):
                own[d].append(dict(zip(("start", "length", "source_id", "source_start"), span)))
            spans += own
        return pa.table({"id": table["id"], "n_words": pa.array(np.concatenate(counts), pa.int64()),
                         "n_removed": pa.array(np.concatenate(removed), pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                         "spans": pa.array(spans, pa.list_(_SPAN))})
    return remove


def remove_repeated_passages(docs: DataFrame, n: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Removes every word that ``n`` words in a row cover which also stand in a document with a smaller id.

    Returns ``id_col``, n_words, n_removed, kept (the other words, joined by one space) and spans: the repeated
    passages with the document and word position they were first seen at; spans may overlap. Passages
    are judged on the input, not on what is left. Words are separated by ASCII white space. A NULL text
    has no words. Documents without an id come after all others and are not compared with each other. Of rows
    with the same id none is earlier, so copies among them stay.
    """
    blocks, count = blocks_of(docs, id_col, text_col)
    asked = blocks.groupBy("block").cogroup(shared_keys(blocks, count, _ask_anchors(n)).groupBy("block"))
    sources = asked.applyInArrow(_ask_edges(n, count), EDGES).groupBy("shard").applyInArrow(
        _find_sources, "block int, edges binary, docs binary, places binary")
    return (blocks.groupBy("block").cogroup(sources.groupBy("block"))
            .applyInArrow(_remove(n), f"id long, n_words long, n_removed long, kept string, spans {SPANS}")
            .withColumnRenamed("id", id_col))
