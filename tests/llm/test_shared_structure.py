"""Periodic runs, tries of conversation prefixes and shards, against plain versions over small made-up rows."""

import hashlib
import random
import re
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))

import rows
from stockwright.llm import prefix_trie as tries
from stockwright.llm.periodic_runs import collapse_periodic_runs, find_runs
from stockwright.llm.sharding import shard_documents


def plain_runs(x: list, shortest: int, times: int) -> list[tuple]:
    """Start, length and period of every run, by comparing every word with those after it."""
    found = {}
    for q in range(1, len(x) // times + 1):
        i = 0
        while i < len(x) - q:
            end = i
            while end < len(x) - q and x[end] == x[end + q]:
                end += 1
            if end - i + q >= max(shortest, times * q) and end > i:
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, n: int, kinds: int) -> list[int]:
    x = [rng.randrange(kinds) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n > 4 else 0):
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 3))
        for i in range(a, rng.randint(a, n)):
            x[i] = x[a + (i - a) % p]
    return x


@pytest.mark.parametrize("shortest, times", [(24, 3), (6, 2)])
def test_runs_in_sequences(shortest, times):
    rng = random.Random(3)
    for _ in range(60):
        docs = [repetitive(rng, rng.choice([0, 1, 5, 30, 60, 150]), rng.choice([1, 2, 3, 50])) for _ in range(5)]
        items = np.array([v for d in docs for v in d], np.int64)
        number = np.array([i for i, d in enumerate(docs) for _ in d], np.int64)
        found = [tuple(map(int, r)) for r in find_runs(items, number, len(docs), shortest, times)]
        assert found == [(i, *r) for i, d in enumerate(docs) for r in plain_runs(d, shortest, times)]


def test_runs_in_documents(spark):
    rng = random.Random(5)
    extra = [" ".join(str(v) for v in repetitive(rng, 400, 9)) for _ in range(20)] + ["a " * 5000, " a\tb\n" * 12]
    data = rows.documents() + [(1000 + i, t, None, None, None, None, None, None) for i, t in enumerate(extra)] * 2
    frame = spark.createDataFrame(data, rows.SCHEMA).repartition(3)
    want = []
    for doc_id, text, *_ in data:
        words = rows.words(text)
        runs = plain_runs(words, 24, 3)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        want.append((doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.kept) for r in collapse_periodic_runs(frame).collect()]
    assert Counter(got) == Counter(want) and sum(len(w[2]) for w in want) > 20
    assert not collapse_periodic_runs(frame.limit(0)).collect()


def plain_trie(turns: list[tuple], members: set) -> list[tuple]:
    talks, starting, ending, below = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, _, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[conv].append((role or "", text or ""))
    for conv in members | set(talks):
        talk = tuple(talks[conv])
        ending[talk].append(conv)
        for depth in range(len(talk) + 1):
            starting[talk[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(starting, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[n] for n in below[node]) + (len(starting[node]) - 1) * words
        if node:
            below[node[:-1]].append(node)
    return [(min(c), len(n), min(starting[n[:-1]]) if n else None, len(c), len(below[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, sorted(ending[n]))).encode()).hexdigest()) for n, c in starting.items()]


@pytest.mark.parametrize("segment_bits, most", [(20, 1 << 25), (3, 100)])
def test_prefix_trie(spark, monkeypatch, segment_bits, most):
    """The second case has a sketch so small that many lone prefixes seem shared, in several ranges."""
    monkeypatch.setattr(tries, "SEGMENT_BITS", segment_bits)
    rng = random.Random(2)
    # Made-up turns; few kinds of them, so that many conversations begin alike.
    turns = [(conv, None if turn == 0 else turn, rng.choice(["user", None, ""]), rng.choice(["a b", "c", None]))
             for conv in range(-20, 150) for turn in range(rng.choice([1, 2, 3, 9]))]
    turns += [(500 + i, t, "user", "the same again") for i in range(60) for t in range(4)] + [(None, 1, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    frame = frame.withColumns({c: F.lit(1) for c in ("id", "prefix", "depth", "words", "digest")})
    extra = {900, 901, 3}
    members = spark.createDataFrame([(i,) for i in extra], "conv_id long")
    found = tries.prefix_trie(frame, members, most_prefixes=most).collect()
    assert Counter(map(tuple, found)) == Counter(plain_trie(turns, extra))


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert not tries.prefix_trie(none).collect()
    root, = tries.prefix_trie(none, spark.createDataFrame([(4,), (7,)], "conv_id long")).collect()
    assert tuple(root)[:-1] == (4, 0, None, 2, 0, 1, 0)


def shards_of(frame, n: int) -> dict:
    """Checks what holds for every dealing, and returns each document's shard."""
    got = shard_documents(frame, n).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    mean = sum(sizes.values()) / n
    largest = max(r.size for r in got)
    assert max(sizes.values()) <= mean + max(.01 * mean, largest) and min(sizes.values()) >= mean - largest
    assert set(sizes) == set(range(n)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    return {r.doc_id: (r.shard, r.size, r.text_crc32) for r in got}


def test_shards(spark):
    rng = random.Random(4)
    texts = [rows.sentence(rng, rng.randint(0, 60)) for _ in range(3000)] + [None, "", "é日本"] + ["a hot copy"] * 3000
    texts += [t for t in texts[:300] for _ in range(2)]
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, slice int, id int")
    eight, nine = shards_of(frame, 8), shards_of(frame, 9)
    assert all(eight[i][1:] == (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in enumerate(t or "" for t in texts))
    assert sum(eight[i][0] != nine[i][0] for i in eight) < .3 * len(eight)
    together = defaultdict(set)
    for i, t in enumerate(texts[:3000] + [None] * 3003 + texts[6003:]):
        together[t].add(eight[i][0])
    assert sum(len(s) > 1 for t, s in together.items() if t) < 8


def test_shards_of_few_rows(spark):
    data = [(None, "x"), (None, "x"), (1, None), (1, None)]
    frame = spark.createDataFrame(data, "doc_id long, text string")
    assert len({(r.shard, r.slot) for r in shard_documents(frame, 3).collect()}) == 4
    assert not shard_documents(frame.limit(0), 3).collect()
