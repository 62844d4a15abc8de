"""Stored tables: Parquet datasets under a warehouse folder.

Derived tables are partitioned by exchange and written with dynamic
partition overwrite, so a rerun replaces exactly the partitions it
produces (idempotent) and leaves the other exchanges as they were. Merged
tables are partitioned by a hash bucket of the symbol so that a merge
rewrites only the buckets its batch touches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXCHANGE = "exchangeShortName"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset (a file system lookup, no scan)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _summary(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p)


def size(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``; 0 when it doesn't exist."""
    return _summary(spark, path).getLength() if exists(spark, path) else 0


def count_folders(spark: SparkSession, path: str) -> int:
    """How many folders ``path`` holds."""
    return _summary(spark, path).getDirectoryCount() - 1 if exists(spark, path) else 0


def data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """The Parquet data files under ``path``; none when it doesn't exist."""
    if not exists(spark, path):
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    it = p.getFileSystem(conf).listFiles(p, True)
    while it.hasNext():
        file = it.next().getPath().toString()
        if file.endswith(".parquet"):
            yield file


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one Parquet data file (an emptied
    table keeps its folder but no files)."""
    return next(data_files(spark, path), None) is not None


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The dataset at ``path``; an empty frame of ``schema`` when it holds no data."""
    if has_data(spark, path):
        return spark.read.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def written_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The dataset at ``path``, which ``build`` gives unless an earlier attempt has finished writing it."""
    if not exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str] = (EXCHANGE,)) -> None:
    """Replace the partitions that ``df`` holds; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def refresh_folders(df: DataFrame, path: str, columns: Sequence[str], folders: Iterable[str]) -> None:
    """Replace the partitions in ``folders`` (such as ``year=2024/month=5``) by the rows of ``df``.

    A partition for which ``df`` has no rows becomes empty: a partition overwrite leaves it
    as it was, so it is known by its old files and overwritten with an empty one."""
    spark = df.sparkSession
    folders = [f"{path}/{f}" for f in folders]
    old = {f: set(data_files(spark, f)) for f in folders}
    write_partitions(df, path, columns)
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name not in columns]))
    for folder, files in old.items():
        if files & set(data_files(spark, folder)):
            nothing.write.mode("overwrite").parquet(folder)


def refresh_partitions(df: DataFrame, path: str, column: str, values: Iterable[str | int]) -> None:
    """``refresh_folders`` for the partitions of one column with ``values`` (plain codes or numbers)."""
    refresh_folders(df, path, (column,), [f"{column}={v}" for v in values])


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Replace the whole table (for single-load tables such as the master list)."""
    df.write.mode("overwrite").parquet(path)


def symbol_bucket(buckets: int, symbol: str | Column = "symbol") -> Column:
    """A stable hash bucket of the symbol, the partition key of merged tables."""
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def publish_snapshot(df: DataFrame, path: str, column: str = "snapshot_dt") -> None:
    """Stores a dated report, replacing only the snapshot of its date."""
    write_partitions(df, path, (column,))
