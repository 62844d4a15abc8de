"""Tables kept as a base and the changes since.

Applying a load writes its own rows and nothing else, under the load's name,
so applying it again replaces them. Readers combine the rows of each key. Once the
changes have grown as large as the base, they are folded into a new base; over
time that rewrites about as much as the loads have brought.

Under the table's folder, generation ``n`` has ``<n>/base`` and ``<n>/changes/name=<load>``. A new
base begins the next generation. It counts from the moment that it is complete, so a run that is stopped while
writing one loses nothing. Earlier generations stay until the folder's owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.sources import store


class ChangedTable:
    """``combine`` reduces the rows of each key to one. The order in which it sees them must not matter,
    nor whether it has combined some of them before."""

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.combine = spark, path.rstrip("/"), combine

    def generation(self) -> int:
        n = 0
        while store.exists(self.spark, f"{self.path}/{n + 1}/base/_SUCCESS"):
            n += 1
        return n

    def parts(self, without: str | None = None) -> list[DataFrame]:
        """The base and the changes, as they are stored; the changes named ``without`` are left out."""
        now = f"{self.path}/{self.generation()}"
        found = []
        if store.has_data(self.spark, f"{now}/base"):
            found.append(self.spark.read.parquet(f"{now}/base"))
        if store.has_data(self.spark, f"{now}/changes"):
            changes = self.spark.read.parquet(f"{now}/changes").withColumn("name", F.col("name").cast("string"))
            found.append((changes if without is None else changes.where(F.col("name") != without)).drop("name"))
        return found

    def read(self) -> DataFrame:
        """One row per key."""
        found = self.parts()
        if not found:
            raise FileNotFoundError(self.path)
        return self.combine(found[0] if len(found) == 1 else found[0].unionByName(found[1]))

    def rebase(self, rows: DataFrame) -> None:
        """Makes ``rows``, one per key, the base of a new generation."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{self.generation() + 1}/base")

    def apply(self, rows: DataFrame, name: str) -> None:
        """Stores the rows of one load, in place of what an earlier attempt at it has left."""
        now = f"{self.path}/{self.generation()}"
        base, changes = (store.size(self.spark, f"{now}/{p}") for p in ("base", "changes"))
        if changes > base > 0 or changes and store.count_folders(self.spark, f"{now}/changes") >= 100:
            # What this load has left earlier is about to be written again, and must not count twice.
            found = self.parts(without=name)
            self.rebase(self.combine(found[0] if len(found) == 1 else found[0].unionByName(found[1])))
            now = f"{self.path}/{self.generation()}"
        rows.write.mode("overwrite").parquet(f"{now}/changes/name={name}")
