"""Language identification by compression.

Each language has a dictionary of raw text. A text, in lower case, is compressed
with every dictionary; the language whose dictionary gives the fewest bytes wins.
Long texts are compressed in pieces: else they would soon be a better dictionary of themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PIECE = 10_000  # bytes
RESULT = "lang_pred string, score double, margin double, accepted boolean"


def dictionaries(docs: DataFrame, rows: int = 200, size: int = 100_000, id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw text of each language, from the ``rows`` labelled documents a
    language with the smallest hashed ids. Each gives an equal part of ``size`` bytes."""
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    # The rank limit is applied in each partition before the shuffle.
    chosen = (known.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id")).distinct()
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows))
    texts = (known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                          F.substring(text_col, 1, 4 * size // rows).alias("text"))
             .join(F.broadcast(chosen), ["id", "lang"]).collect())
    found: dict[str, list[bytes]] = {}
    for r in sorted(texts, key=lambda r: (r.lang, r.rank, r.text)):
        found.setdefault(r.lang, []).append(r.text.lower().encode())
    out = {}
    for lang, own in found.items():
        part = max(1, size // len(own))
        out[lang] = b"\n".join(t[:part] for t in own)
    return out


def language(text: str | Column, models: dict[str, bytes], level: int = 6, least_margin: float = 0.001) -> Column:
    """The language of a whole text, as a struct.

    lang_pred is the language, score (0 to 1) how much of the weight 2^-bits it
    has, margin how many times larger the second best is, less 1, and accepted
    whether the margin is ``least_margin`` or more. lang_pred is ``und``, with score 0 and not
    accepted, when the text is NULL, has no letter, or nothing was learned. Ties go to the
    language that comes first in the alphabet.
    """
    held = sorted(models.items())

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import zstandard as zstd
        names, tools = [], []
        for lang, sample in held:
            raw = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=level)
            names.append(lang)
            tools.append(zstd.ZstdCompressor(level=level, dict_data=raw, write_content_size=False,
                                             write_dict_id=False))
        for batch, letters in batches:
            out = []
            for own, there in zip(batch, letters):
                if not there or not names:
                    out.append((UNDETERMINED, 0.0, 0.0, False))
                    continue
                data = own.lower().encode()
                pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
                sizes = [sum(len(t.compress(p)) for p in pieces) for t in tools]
                least = min(sizes)
                score = 1 / sum(2.0 ** max(-1000, 8 * (least - s)) for s in sizes)
                margin = (sorted(sizes)[1] if len(sizes) > 1 else 2 * least) / least - 1
                out.append((names[sizes.index(least)], score, margin, margin >= least_margin))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "margin", "accepted"])

    c = F.col(text) if isinstance(text, str) else text
    return predict(c, F.coalesce(c.rlike(r"\p{L}"), F.lit(False)))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
