"""Sinks for streaming aggregates and a helper that drains a stream.

``LatestValueSink`` keeps an update-mode aggregate as per-epoch change
sets (``epoch=<n>`` folders written with dynamic partition overwrite, so a
replayed micro-batch replaces its own output).  Readers take, per key, the
row of the newest epoch.  Only changed keys are written each trigger, so
the sink cost follows the batch, not the whole result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class LatestValueSink:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, df: DataFrame, epoch_id: int) -> None:
        (
            df.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(self.path)
        )

    @property
    def base_path(self) -> str:
        return f"{self.path}-base"

    def _newest_base(self, spark: SparkSession):
        try:
            bases = spark.read.parquet(self.base_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None, None
            raise
        through = bases.agg(F.max("through")).first()[0]
        return through, bases.filter(F.col("through") == through).drop("through")

    def read(self, spark: SparkSession) -> DataFrame:
        """Per key, the newest value: from the newest base or any later change set."""
        changes = spark.read.parquet(self.path)
        through, base = self._newest_base(spark)
        if base is not None:
            changes = changes.filter(F.col("epoch") > through).unionByName(
                base.withColumn("epoch", F.lit(int(through)).cast("long"))
            )
        values = [c for c in changes.columns if c not in self.keys and c != "epoch"]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int | None:
        """Fold all change sets into a new base named for the newest epoch it covers.

        Readers then merge only later change sets.  The base goes to a new
        folder, so a reader of the previous base is never disturbed; running
        it again without new epochs writes nothing.  Returns the epoch covered.
        """
        through = spark.read.parquet(self.path).agg(F.max("epoch")).first()[0]
        if through is None:
            return None
        current, _ = self._newest_base(spark)
        if current is not None and current >= through:
            return current
        snapshot = self.read(spark)
        snapshot.write.mode("errorifexists").parquet(f"{self.base_path}/through={int(through)}")
        return int(through)


class SnapshotSink:
    """Complete-mode results (small, e.g. a top-k) written whole per epoch; readers take the newest."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        snaps = spark.read.parquet(self.path)
        newest = snaps.agg(F.max("epoch")).first()[0]
        return snaps.filter(F.col("epoch") == newest).drop("epoch")


def start(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a sink's ``write_batch`` with a checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: a
    processing-time trigger of 2 seconds).
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "2 seconds"}))
    return writer.start()


def drain(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> DataFrame:
    """Process everything available now, stop, and return the sink's final view."""
    query = start(stream, sink, checkpoint, output_mode, {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return sink.read(stream.sparkSession)
