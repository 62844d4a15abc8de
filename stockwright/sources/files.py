"""Vendor files on shared storage: JSON arrays of records, read with declared
schemas (no inference pass). A file that isn't JSON, or holds a value of another type, stops its load.

Each load has its own folders: ``<root>/<dataset>/load=<date>/`` and below it,
for datasets that come per exchange, ``market=<code>/``. The files themselves
don't say when they were loaded; the folder does.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD, MARKET = "load", "market"


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, base: str | None = None) -> DataFrame:
    """A file or folder of files that each hold a JSON array of objects, as a table of ``schema``. Fields
    that no object has are NULL. ``base`` is the folder below which folder names give columns."""
    reader = spark.read.schema(schema).options(multiLine=True, mode="FAILFAST")
    return (reader.option("basePath", base) if base else reader).json(path)


def read_snapshots(spark: SparkSession, root: str, dataset: str, schema: T.StructType,
                   exchanges: Sequence[str] | None = None) -> tuple[DataFrame, list[tuple[str, ...]]]:
    """All loads of a dataset, stamped with ``date_added``, and the loads (and markets) that have files.

    With ``exchanges`` only their folders are read, and the result has their code in ``market``.
    """
    keys = {LOAD: T.DateType(), **({MARKET: T.StringType()} if exchanges else {})}
    full = T.StructType([*[f for f in schema if f.name != "date_added"], *[T.StructField(k, t) for k, t in keys.items()]])
    folder = f"{root.rstrip('/')}/{dataset}"
    rows = read_json_records(spark, folder, full, folder)
    place = re.compile("/".join(f"{k}=([^/]+)" for k in keys) + "/")
    parts = {m.groups() for m in map(place.search, rows.inputFiles()) if m}
    if exchanges:
        codes = {e.strip().upper() for e in exchanges}
        rows, parts = rows.where(F.col(MARKET).isin(sorted(codes))), {p for p in parts if p[1] in codes}
    return rows.withColumnRenamed(LOAD, "date_added"), sorted(parts)
