"""Near-duplicate documents: word shingles, PartEnum signatures, exact Jaccard similarity.

Sets are filed in bands of sizes. Within a band, sets that are similar enough
differ in at most k elements. The elements' hashes are partitioned into groups,
and each group into three parts. In some group such sets differ in one element at most, so
they agree on one of the subsets that leave out one part: each subset gives a
signature. Sets with a common signature meet at the smallest of them, where their similarity is computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.exchange import blocks_of, by_id, is_shared, shared_keys
from stockwright.llm.groups import components
from stockwright.llm.meeting import connect, links, one_by_one, sides
from stockwright.llm.storage import stored
from stockwright.llm.text_arrays import Words, gram_hashes, lower, mixed, slices, sorted_set, texts

PARTS = 3
SETS = "id long, n_shingles long, digest long, shingles binary, signatures binary, block int"


def bands(largest: int) -> np.ndarray:
    """The largest set size of each band: a set of 5/4 the size is in the next band at most."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 5 // 4))
    return np.array(ends)


def shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``n`` words of every text, as text numbers and 48-bit hashes, in order.
    A text of fewer words has one shingle of all its words."""
    w = Words(lower(data), offsets)
    at = w.windows(n)
    keys, docs = [gram_hashes(w.hashes, n)[at]], [w.doc[at]]
    count = np.diff(w.first)
    for few in range(1, n):
        own = np.flatnonzero(count == few)
        whole = np.full(len(own), few, np.uint64)
        for i in range(few):
            whole = mixed(whole + w.hashes[w.first[own] + i])
        keys.append(whole)
        docs.append(own)
    both = sorted_set(np.concatenate(docs).astype(np.uint64) << np.uint64(48) | np.concatenate(keys) >> np.uint64(16))
    return (both >> np.uint64(48)).astype(np.int64), mixed(both & np.uint64((1 << 48) - 1))


def signatures(doc: np.ndarray, hashes: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets of at least 4/5 Jaccard similarity: set numbers and 64-bit keys.

    ``doc`` and ``hashes`` list the elements, ``size`` has the number of each set."""
    ends = bands(int(size.max(initial=1)))
    own_band = np.searchsorted(ends, size)
    out_doc, out_key = [], []
    for lower in (0, 1):
        band = own_band - lower
        use = (band >= 0) & (size > 0)
        differ = ends[np.maximum(band, 0)] // 4  # elements by which similar sets differ at most
        spare = np.where(differ > 0, 1 + differ // 16, 0)
        clean = 1 + spare  # so many groups at least hold one difference or none
        groups = np.where(use, differ // 2 + clean, 0)
        begin = np.cumsum(groups) - groups
        mine = use[doc]
        d, h = doc[mine], hashes[mine]
        group = begin[d] + ((h >> np.uint64(32)) * groups[d].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros((groups.sum(), PARTS), np.uint64)
        np.add.at(sums.reshape(-1), group * PARTS + (h % np.uint64(PARTS)).astype(np.int64), mixed(h))
        subsets = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums
        of = np.repeat(np.arange(len(size)), groups)
        number = np.arange(len(of)) - begin[of]
        # Sets without any difference allowed have one group, which counts whole.
        exact = differ[of] == 0
        subsets[exact] = sums[exact].sum(axis=1, dtype=np.uint64)[:, None]
        empty = subsets == 0
        # Empty subsets only count for sets with so many that two such sets may agree on nothing else.
        hollow = np.bincount(of[empty.any(axis=1)], minlength=len(size)) >= clean
        keep = ~empty | hollow[of][:, None]
        keep[exact, 1:] = False
        place = (band[of] * 4096 + number).astype(np.uint64)[:, None] * np.uint64(PARTS) + np.arange(PARTS, dtype=np.uint64)
        out_doc.append(np.broadcast_to(of[:, None], keep.shape)[keep])
        out_key.append(mixed(subsets ^ mixed(place + np.uint64(1)))[keep])
    return np.concatenate(out_doc), np.concatenate(out_key)


def _sets(table: pa.Table, n: int):
    """Per run of texts: first text, size of each set, its digest, text numbers and hashes of the elements."""
    for first, last, data, offsets in slices(*texts(table["text"])):
        doc, hashes = shingles(data, offsets, n)
        size = np.bincount(doc, minlength=last - first)
        digest = np.zeros(last - first, np.uint64)
        np.add.at(digest, doc, mixed(hashes + np.uint64(7)))
        yield first, size, mixed(digest + size.astype(np.uint64)), doc, hashes


def _ask_signatures(n: int):
    def find(table: pa.Table):
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for _, size, digest, doc, hashes in _sets(table, n):
            # Copies are one set.
            first = np.zeros(len(size), bool)
            first[np.unique(digest, return_index=True)[1]] = True
            own = first[doc]
            of, key = signatures(doc[own], hashes[own], np.where(first, size, 0))
            keys.append(key)
            owners.append(digest[of])
        return np.concatenate(keys), np.concatenate(owners)
    return find


def _describe(n: int, shards: int):
    """Every document with its set; sets that share a signature also have their elements and those signatures."""
    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, test = by_id(table), is_shared(answers, shards)
        sizes, digests, elements, shared, seen = [], [], [], [], set()
        for _, size, digest, doc, hashes in _sets(table, n):
            first = np.zeros(len(size), bool)
            first[np.unique(digest, return_index=True)[1]] = True
            first &= np.array([d not in seen for d in digest.tolist()], bool)
            seen.update(digest.tolist())
            own = first[doc]
            of, key = signatures(doc[own], hashes[own], np.where(first, size, 0))
            keep = test(key)
            of, key = of[keep], key[keep]
            order = np.argsort(of, kind="stable")
            cut = np.searchsorted(of[order], np.arange(len(size) + 1))
            at = np.searchsorted(doc, np.arange(len(size) + 1))
            for i in range(len(size)):
                there = cut[i] < cut[i + 1]
                shared.append(key[order[cut[i]:cut[i + 1]]].tobytes() if there else None)
                elements.append(np.sort(hashes[at[i]:at[i + 1]].astype("<u4")).tobytes() if there else None)
            sizes.append(size)
            digests.append(digest)
        return pa.table({"id": table["id"], "n_shingles": pa.array(np.concatenate(sizes), pa.int64()),
                         "digest": pa.array(np.concatenate(digests).view(np.int64)),
                         "shingles": pa.array(elements, pa.binary()), "signatures": pa.array(shared, pa.binary()),
                         "block": table["block"]})
    return describe


def similar_pairs(contents: list[bytes], side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of at least 4/5 Jaccard similarity that connect all sets which such links connect.

    A matrix product of parity bits gives a lower bound on the differences of every pair and rules out
    most. ``contents`` has the sorted elements of each set, as unsigned 32-bit numbers."""
    sets = [np.frombuffer(c, "<u4") for c in contents]
    size = np.array([len(s) for s in sets])
    width = 1 << min(14, max(9, int(3 * size.max()).bit_length()))
    left, right = sides(side)
    bits = np.zeros((len(sets), width), np.float32)
    for i, s in enumerate(sets):
        bits[i] = 1 - 2 * (np.bincount(s % width, minlength=width) & 1)
    alike = bits[left] @ bits[right].T
    limit = (size[left][:, None] + size[right][None, :]) // 9
    alike[(width - alike) / 2 > limit] = -np.inf
    del bits, limit
    if not side.any():
        alike[np.tril_indices(len(sets))] = -np.inf

    def same(i: int, j: int) -> bool:
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common)

    return connect(alike, left, right, len(sets), same)


def similar_documents(docs: DataFrame, n: int = 5, most_in_part: int = 2048, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Groups of documents whose sets of ``n``-word shingles have a Jaccard similarity of 4/5 or more.

    Returns ``id_col``, n_shingles and component_id, the smallest id reachable by links. Words are
    separated by ASCII white space, and A to Z count as lower case. A text with fewer words is one
    shingle; NULL texts and texts without words are linked with nothing. Copies are compared once. Where more than
    ``most_in_part`` sets meet they are dealt into parts, and every two parts are compared in a task of their own.
    Rows that repeat an id are one document with both texts' links; rows without an id have a NULL component or, if
    they are copies of others, theirs.
    """
    blocks, count = blocks_of(docs, id_col, text_col)
    asked = blocks.groupBy("block").cogroup(shared_keys(blocks, count, _ask_signatures(n)).groupBy("block"))
    sets = stored(asked.applyInArrow(_describe(n, count), SETS), "shingle-sets")
    some = sets.where("signatures IS NOT NULL").select(F.col("digest").alias("item"), "signatures",
                                                        F.col("shingles").alias("content"))
    groups = components(links(some, max(1, count // 8), one_by_one(similar_pairs), most_in_part))
    full = sets.where("n_shingles > 0").select("id", "digest")
    found = full.join(groups.withColumnRenamed("id", "digest"), "digest", "left").select(
        "id", F.coalesce("component", "digest").alias("component"))
    least = found.groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(least, "component").groupBy("id").agg(F.min("component_id").alias("component_id"))
    return (sets.select("id", "n_shingles").join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
