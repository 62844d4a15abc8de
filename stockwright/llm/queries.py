"""The corpus operators applied to the tables of a warehouse folder."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm import chat, language_id
from stockwright.llm.embedding_dedup import near_duplicate_vectors
from stockwright.llm.exact_dedup import exact_duplicates
from stockwright.llm.mixing import mix
from stockwright.llm.packing import pack
from stockwright.llm.passage_dedup import remove_repeated_passages
from stockwright.llm.periodic_runs import collapse_periodic_runs
from stockwright.llm.sharding import shard_documents
from stockwright.llm.similar_sets import similar_documents
from stockwright.llm.storage import stored
from stockwright.llm.substring_dedup import remove_repeated_substrings

WORD = r"[^\x20\x09-\x0D]+"


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the first document with the same text up to white space, and how many share it."""
    return exact_duplicates(_read(spark, root, "documents"))


def tokenizer_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document, its place in the packed sequences and a checksum of its token ids."""
    packed = pack(_read(spark, root, "documents"), tokenizer_ranks())
    marked = F.expr("transform(pieces, p -> struct(p AS at, crc32(substring("
                    "ids, int(4 * p.offset + 1), int(4 * p.length))) AS ids_crc32))")
    return packed.select("sequence_id", F.explode(marked).alias("p")).select(
        "p.at.doc_id", "p.at.start", "p.at.length", "p.ids_crc32", "p.at.doc_tokens", "sequence_id", "p.at.offset")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its predicted language, learned from three quarters of the labelled documents."""
    docs = _read(spark, root, "documents")
    models = language_id.dictionaries(docs.where(~language_id.held_out()))
    return (docs.select("doc_id", language_id.held_out().alias("held_out"), language_id.language("text", models).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def repeating_weights(sources: list) -> list[float]:
    """Weights 3, 1, 2, 3, 1, 2 and so on."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def word_count(text: str = "text") -> Column:
    """How many words a text has; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words a mix of 150% of all words takes, beside its source's target."""
    # Ids can be missing or repeated, so each row gets a number.
    docs = stored(_read(spark, root, "documents").select("doc_id", "source", word_count().alias("size"),
                                                         F.monotonically_increasing_id().alias("row")), "document-words")
    drawn, sources = mix(docs, F.col("size"), repeating_weights, carry=("row",))
    taken = drawn.groupBy(F.col("rest.row").alias("row")).agg(F.sum("size").alias("taken"))
    few = F.broadcast(sources.withColumnRenamed("source", "of"))
    return (docs.join(taken, "row", "left")
            .join(few, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per vector, how many others of its label are close to it, and the group they form."""
    return near_duplicate_vectors(_read(spark, root, "embeddings"))


def chat_digests(log: DataFrame) -> DataFrame:
    """Per conversation of an event log, what its rendered form gives when it is read back."""
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def digest(batches):
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                turns = chat.read_back(text)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                learnt = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in loss)
                rows.append((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chat.format_conversations(log).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs of words: how many, the one with most periods, and checksums of all runs and
    of the text without the repetitions."""
    most = F.expr("array_max(transform(runs, r -> struct(r.length / r.period AS times, -r.start AS start, "
                  "-r.period AS period, r.length AS length)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (collapse_periodic_runs(docs).withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"),
                    "most.length", (-F.col("most.period")).alias("period"),
                    F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its shard of 24 with near equal bytes, and its place there."""
    return shard_documents(_read(spark, root, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words it repeats from earlier documents in passages of 13 or more."""
    found = remove_repeated_passages(_read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many bytes it repeats from earlier documents in strings of 50 or more."""
    found = remove_repeated_substrings(_read(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the first document of the group of near copies that it belongs to."""
    return similar_documents(_read(spark, root, "documents"))
