"""Price loads as a stream: the clean price table and each symbol's latest
close, kept current as loads arrive, restartable after a stop.

Raw loads land in a folder partitioned by load date; a file stream reads
it. Each micro-batch is reduced to one row per (symbol, date): its best row (by
load date, then a non-NULL close, then the greatest values, the same
order as the batch conformer), its copies and the set of its loads. These rows
are stored as a change of the clean table (see ``sources.changes``), so a batch writes about its own size.

A change bears the number of its batch. A batch replayed after a restart replaces its own change, so nothing is
counted twice. Late rows (older days in a later load) and revisions simply combine with the others, so
nothing is dropped. The stream's checkpoint records which files each batch
read, so a restart resumes with the first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwright.operators.conform import valid_close
from stockwright.session import checkpoint_dir
from stockwright.sources import store
from stockwright.sources.changes import ChangedTable

CLEAN_COLUMNS = ("symbol", "date", "close", "adjClose", "date_added", "valid", "copies", "loads")
LATEST_COLUMNS = ("symbol", "date", "close", "date_added")
# Values after the preference keys, in the conformer's order.
ORDERED_VALUES = ("close", "open", "high", "low", "adjClose", "volume", "vwap")


def best_row():
    """The ordering struct of a raw price row: the greatest one wins."""
    inner = F.struct(F.col("close").isNotNull().alias("_k0"), F.col("close").alias("_k1"),
                     *[F.col(c) for c in ORDERED_VALUES])
    return F.struct(F.col("date_added").alias("_load"), inner.alias("_m"))


def flatten(state: DataFrame) -> DataFrame:
    """Clean rows from stored state."""
    return state.select("symbol", "date", F.col("best._m.close").alias("close"),
                        F.col("best._m.adjClose").alias("adjClose"), F.col("best._load").alias("date_added"),
                        valid_close(F.col("best._m.close")).alias("valid"), "copies",
                        F.size("load_set").cast("bigint").alias("loads"))


class StreamStopped(RuntimeError):
    """Raised by the sink to end a run early (a restart drill)."""


def land_loads(raw: DataFrame, landing: str) -> None:
    """Writes raw price rows into a landing folder, one partition per load
    date, appending, as a vendor load arrives."""
    raw.write.mode("append").partitionBy("date_added").parquet(landing)


def combined(rows: DataFrame) -> DataFrame:
    """One row per symbol and day: the better row wins, copies add up, load sets unite."""
    return rows.groupBy("symbol", "date").agg(
        F.max("best").alias("best"), F.sum("copies").cast("bigint").alias("copies"),
        F.array_distinct(F.flatten(F.collect_list("load_set"))).alias("load_set"))


def state_table(spark: SparkSession, store_dir: str) -> ChangedTable:
    return ChangedTable(spark, f"{store_dir.rstrip('/')}/clean_prices", combined)


class PriceStreamSink:
    """The ``foreachBatch`` function of the price stream.

    ``stop_after`` makes a run raise ``StreamStopped`` after that many
    batches have been fully applied, when the rows of the next one are stored but the stream doesn't know yet: the
    hardest point to restart from.
    """

    def __init__(self, store_dir: str, stop_after: int | None = None):
        self.store_dir = store_dir.rstrip("/")
        self.stop_after = stop_after
        self.applied = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = (batch.groupBy("symbol", "date")
               .agg(F.max(best_row()).alias("best"), F.count(F.lit(1)).cast("bigint").alias("copies"),
                    F.collect_set("date_added").alias("load_set")))
        state_table(batch.sparkSession, self.store_dir).apply(new, str(batch_id))
        if self.stop_after is not None and self.applied >= self.stop_after:
            raise StreamStopped(f"stopped in batch {batch_id}")
        self.applied += 1


def start_price_stream(spark: SparkSession, landing: str, schema, sink: PriceStreamSink, checkpoint: str,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Starts the stream over the landing folder; it processes what is
    there (``availableNow``) in batches of ``files_per_batch`` files.

    Stored changes bear the numbers of their batches, and a new checkpoint
    counts batches from 0 again. So a store that holds rows can't be continued
    with a new checkpoint: its batches would replace earlier ones."""
    if store.has_data(spark, f"{sink.store_dir}/clean_prices") and not store.exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise ValueError(f"{sink.store_dir} was filled with another checkpoint than {checkpoint}; "
                         "resume with that one, or start with an empty store")
    src = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
           .parquet(landing))
    return (src.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_price_stream(spark: SparkSession, landing: str, schema, store_dir: str, checkpoint: str,
                     files_per_batch: int = 1, stop_after: int | None = None) -> bool:
    """Runs the stream until the landing folder is consumed. Returns False
    when the run was stopped early by ``stop_after``; run again with the
    same checkpoint to resume."""
    checkpoint_dir(spark)
    sink = PriceStreamSink(store_dir, stop_after=stop_after)
    q = start_price_stream(spark, landing, schema, sink, checkpoint, files_per_batch)
    try:
        q.awaitTermination()
    except Exception as exc:
        if stop_after is not None and "stopped in batch" in str(exc):
            return False
        raise
    return True


def clean_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return flatten(state_table(spark, store_dir).read()).select(*CLEAN_COLUMNS)


def latest_close_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each symbol's latest valid close, as of the last batch applied."""
    last = F.max(F.struct("date", "close", "date_added")).alias("l")
    return (clean_table(spark, store_dir).where("valid").groupBy("symbol").agg(last)
            .select("symbol", "l.date", "l.close", "l.date_added").select(*LATEST_COLUMNS))
