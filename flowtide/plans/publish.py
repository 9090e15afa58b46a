"""Sinks for encoded messages and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.operators.messages import export_json_lines


def publish_messages(messages: DataFrame, target: str, topic: str = "flow-telemetry", partitions: int = 16, **options) -> None:
    """Write (key, value) messages to a Kafka topic or to a folder partitioned by key hash.

    ``target`` 'kafka' sends to ``topic`` through Spark's Kafka sink (pass
    ``kafka.bootstrap.servers`` and any ``kafka.*`` options; the connector
    must be on the classpath).  Any other target is a folder whose
    ``partition=<n>`` sub-folders follow pmod(hash(key), partitions), the
    same spread a keyed producer gives.  Spark splits large partitions among
    several tasks, so their number does not limit the write.
    """
    if target == "kafka":
        writer = messages.select("key", "value").write.format("kafka").option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    part = F.pmod(F.hash("key"), F.lit(int(partitions)))
    (
        messages.select("key", "value", F.lit(topic).alias("topic"), part.alias("partition"))
        .hint("rebalance", "partition")
        .write.mode("errorifexists")
        .partitionBy("partition")
        .parquet(target)
    )


def export_json(flows: DataFrame, target: str, topic: str | None = None) -> None:
    """Write one compact JSON line per flow (optionally topic-prefixed) as text files."""
    export_json_lines(flows, topic).write.mode("errorifexists").option("lineSep", "\n").text(target)
