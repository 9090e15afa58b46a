"""Continuous collection of container logs into the day-partitioned log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowtide.plans.log_jobs import read_logs, store_logs


def start_log_collection(
    raw_logs: DataFrame, log_root: str, checkpoint: str, as_of=None, hours: int = 168, collection: str = "stream", trigger: dict | None = None
) -> StreamingQuery:
    """Label lines as they arrive and add them to the log table.

    The checkpoint keeps the read position between runs.  Each micro-batch is a piece
    of the log of its own, named after ``collection`` and its number, so it replaces
    itself when it is repeated after a crash, and a late line joins its day.  Give
    each checkpoint that writes to the table another ``collection``.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        store_logs(batch, log_root, as_of, hours, f"{collection}-{epoch_id}")

    writer = raw_logs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def collect_available_logs(spark: SparkSession, raw_logs: DataFrame, log_root: str, checkpoint: str, as_of=None, hours: int = 168) -> DataFrame:
    """Collect what has arrived since the last run, stop, and return the stored table within retention."""
    query = start_log_collection(raw_logs, log_root, checkpoint, as_of, hours, trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_logs(spark, log_root, as_of, hours)
