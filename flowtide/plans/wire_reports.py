"""Message decoding, validation and encoding reports ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.operators import messages
from flowtide.session import work_folder
from flowtide.sources.tables import read_table


def decode_flow_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = messages.decode_messages(read_table(spark, tables_dir, "flow_messages"))
    return decoded.select(
        "topic", "partition", "offset", "schema_id", "ts_text", "src_ip", "dst_ip",
        "src_port", "dst_port", "protocol", "bytes", "packets", "error",
    )


def flow_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.flow_rejects(read_table(spark, tables_dir, "flow_messages"))


def accepted_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.accepted_flows(read_table(spark, tables_dir, "flow_messages"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.reject_summary(read_table(spark, tables_dir, "flow_messages"))


def agent_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.agent_line_rejects(read_table(spark, tables_dir, "agent_lines"))


def publish_flow_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every stored flow, write it to a folder partitioned by key hash, read it back."""
    from flowtide.plans.publish import publish_messages

    encoded = messages.encode_messages(read_table(spark, tables_dir, "network_metrics"), schema_id=1)
    target = work_folder(spark, "published")
    publish_messages(encoded, target, topic="flow-telemetry", partitions=16)
    return spark.read.parquet(target).select("key", "value")


def export_flow_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored flow as a JSON text line with a topic prefix, read the lines back."""
    from flowtide.plans.publish import export_json

    target = work_folder(spark, "exported")
    export_json(read_table(spark, tables_dir, "network_metrics"), target, topic="flow-telemetry")
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))
