"""Continuous ingest of the message topic into the flow store.

The stream is decoded and validated like the batch job; each micro-batch
is written by ``foreachBatch`` under its own batch id (a base fixed when
the checkpoint is first used, plus the epoch id), with dynamic partition
overwrite.  A micro-batch replayed after a failure therefore overwrites
exactly its own raw rows, rejects and rollup deltas.  ``ingested_at`` is
stamped before ``foreachBatch`` with ``current_timestamp()``, which a
streaming query evaluates as the micro-batch's recorded time, so a replay
stamps the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowtide import schemas
from flowtide.operators.messages import classify, decode_messages, stamp_ingest_time
from flowtide.session import use_utc
from flowtide.sources.store import FlowStore


def read_message_stream(spark: SparkSession, source: str, max_per_trigger: int | None = None, **options) -> DataFrame:
    """The message topic as a stream from the earliest offset.

    ``source`` 'kafka' uses Spark's Kafka source (``kafka.bootstrap.servers``,
    ``subscribe`` and any ``kafka.*`` TLS/SASL options are passed through;
    ``max_per_trigger`` becomes ``maxOffsetsPerTrigger``).  Any other value
    is a folder of Parquet files with Kafka's columns, read in file order
    (``max_per_trigger`` becomes ``maxFilesPerTrigger``).
    """
    use_utc(spark)
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
    else:
        reader = spark.readStream.schema(schemas.MESSAGE)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load() if source == "kafka" else reader.parquet(source)


def _batch_base(spark: SparkSession, store: FlowStore, checkpoint: str) -> int:
    """First batch id of this checkpoint: saved beside the offsets on first use."""
    path = f"{checkpoint.rstrip('/')}/flowtide_batch_base"
    try:
        return int(spark.read.parquet(path).first()["base"])
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    top = store.max_batch_id()
    base = 1 if top is None else int(top) + 1
    spark.createDataFrame([(base,)], "base long").coalesce(1).write.mode("errorifexists").parquet(path)
    return base


def start_ingest_stream(
    spark: SparkSession,
    messages: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start continuous ingest of a message stream into the store at ``store_root``.

    ``trigger`` defaults to a 2-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain what is available and stop.
    """
    store = FlowStore(spark, store_root)
    base = _batch_base(spark, store, checkpoint)
    stamped = stamp_ingest_time(messages)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        FlowStore(batch.sparkSession, store_root).ingest(
            classify(decode_messages(batch)), base + int(epoch_id), ["topic", "partition", "offset"]
        )

    return (
        stamped.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )


def run_ingest_until_drained(spark: SparkSession, messages: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Ingest everything available (resuming from ``checkpoint``), stop, return the raw table."""
    query = start_ingest_stream(spark, messages, store_root, checkpoint, {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    cols = [f.name for f in schemas.STORED_FLOW.fields]
    return FlowStore(spark, store_root).flows().select(*cols)
