"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockwright.session import work_dir


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def stored(df: DataFrame, name: str, by: tuple[str, ...] = (), **options: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it
    back: later steps don't compute it again, and lost executors don't lose it.
    What was shuffled for it is removed as soon as it is written.
    Rows with different values in the columns ``by`` get folders of their own.
    ``options`` are those of the Parquet writer."""
    path = work_dir(df.sparkSession, name)
    with _setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        # Row groups are held in memory while they are written and read.
        df.write.option("parquet.block.size", 16 << 20).options(**options).partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batches_of(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Jobs that run inside hand Python about ``size`` bytes of rows at a time, however long their texts are."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def release_memory() -> None:
    """Gives memory that a Python worker has freed back to the system; else workers keep it between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
