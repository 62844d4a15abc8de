"""Language identification, mixing, packing and chat formatting over small made-up rows."""

import os
import random
import sys
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))

import rows
from stockwright.llm import chat, language_id
from stockwright.llm.mixing import mix, share_out
from stockwright.llm.packing import pack
from stockwright.llm.queries import mixed_words, predicted_languages, repeating_weights, tokenizer_ranks, word_count


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(rows.documents(), rows.SCHEMA).repartition(3).cache()


def test_packing_keeps_every_token(frame):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, filled = defaultdict(list), 0
    packed = pack(frame, tokenizer_ranks(), length=256, slots=4).collect()
    for r in packed:
        ids, at = np.frombuffer(bytes(r.ids), "<u4"), 0
        for p in r.pieces:
            assert p.offset == at
            docs[p.doc_id].append((p.start, ids[at:at + p.length].tolist()))
            at += p.length
        assert at == len(ids) <= 256
        filled += at
    for d in rows.documents():
        want = tokenizer.encode(d[1] or "", add_special_tokens=False).ids + [1]
        assert [i for _, part in sorted(docs[d[0]]) for i in part] == want
    assert len({r.sequence_id for r in packed}) == len(packed) and filled > .95 * 256 * len(packed)


def test_mix_meets_targets(frame):
    sizes = {r.doc_id: (r.source, r.n) for r in frame.select("doc_id", "source", word_count().alias("n")).collect()}
    for block_size in (100_000, 500):
        drawn, sources = mix(frame, word_count(), repeating_weights, block_size=block_size)
        first = sorted(map(tuple, drawn.collect()))
        times = defaultdict(int)
        for r in first:
            times[r[0]] += 1
        assert max(times.values()) <= 2
        for s in sources.collect():
            own = {i: n for i, (source, n) in sizes.items() if source == s.source and n}
            missed = round(s.target) - sum(n * times[i] for i, n in own.items())
            fewest = min(times[i] for i in own)
            # With one block, every document that was left out is too large for what is missing.
            left_out = min(n for i, n in own.items() if times[i] == fewest)
            assert 0 <= missed < (left_out if block_size > 500 else max(own.values())) or missed == 0
    again, _ = mix(frame, word_count(), repeating_weights, block_size=500)
    assert sorted(map(tuple, again.collect())) == first


def test_mix_goes_on_after_a_long_document(spark):
    """One document has half of all words; the small ones alone can fill the target."""
    data = [(0, 5000, "a")] + [(i, 10, "a") for i in range(1, 501)]
    frame = spark.createDataFrame(data, "doc_id long, n long, source string")
    for seed in range(3):
        drawn, _ = mix(frame, F.col("n"), lambda s: [1.0], share=.5, block_size=1000, seed=seed)
        assert 4990 < drawn.agg(F.sum("size")).first()[0] <= 5000


def test_shares_stop_at_the_most():
    assert share_out([10, 100, 100], [3, 1, 2], 150, 2) == pytest.approx([20, 130 / 3, 260 / 3])


def test_language_of_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.1"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    found = predicted_languages(spark, folder).where("held_out").join(known, "doc_id")
    right, total = found.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert total > 1000 and right / total > .98


def test_texts_without_letters_have_no_language(spark):
    data = spark.createDataFrame([(None,), ("",), ("12 !?",), ("abc",)], "text string")
    got = [r.p for r in data.select("text", language_id.language("text", {"x": b"abc abc", "y": b"def"}).alias("p")).collect()]
    assert [p.lang_pred for p in got] == ["und"] * 3 + ["x"] and not any(p.accepted for p in got[:3])
    none = data.select(language_id.language("text", {}).alias("p")).collect()
    assert {r.p.lang_pred for r in none} == {"und"}


def test_long_texts_have_as_clear_a_language(spark):
    rng = random.Random(2)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(2000)]
             for lang, letters in (("x", "abcdefghij"), ("y", "efghijklmn"))}
    models = {lang: " ".join(rng.choices(own, k=15_000)).encode() for lang, own in words.items()}
    text = " ".join(rng.choices(words["x"], k=300_000))
    data = spark.createDataFrame([(text[:9_000],), (text,)], "text string")
    short, long = (r.p for r in data.coalesce(1).select(language_id.language("text", models).alias("p")).collect())
    assert long.lang_pred == "x" and long.accepted and long.margin > short.margin / 2


def test_chat_round_trip(spark):
    # Made-up turns full of control strings.
    rng = random.Random(1)
    parts = ["<|im_end|>", "<|im_start|>", "\\", "<", "|", "\n", "assistant", "<\\|", "é"]
    for _ in range(200):
        turns = [(rng.choice(["user", "assistant", "a\nb\\"]), "".join(rng.choices(parts, k=6))) for _ in range(3)]
        text, spans = chat.render(turns)
        assert chat.read_back(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    log = [(1, 1, "start", 1, "user", "h"), (1, 2, "delta", 1, None, "i"), (1, 3, "start", 2, "assistant", "no"),
           (1, 4, "regenerate", 2, None, None), (1, 5, "delta", 2, None, "yes"), (1, 6, "edit", 1, None, "hello"),
           (None, None, None, None, None, None)]
    frame = spark.createDataFrame(log, "conv_id long, seq long, kind string, message long, role string, text string")
    got = {r.conv_id: chat.read_back(r.formatted) for r in chat.format_conversations(frame).collect()}
    assert got == {1: [("user", "hello"), ("assistant", "yes")], None: [("", "")]}
