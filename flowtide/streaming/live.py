"""Live views over flow, packet, log and message streams.

Each function turns a streaming DataFrame into a streaming aggregate (or a
filtered stream).  No watermark is set, so late rows always count; the
price is state that grows with the number of keys, which is why the stored
rollups are maintained per batch instead (see ``ingest``).  Pass
``watermark`` to bound state when dropping very late rows is acceptable.

A streaming aggregate's state is split into ``spark.sql.shuffle.partitions``
parts when its checkpoint is first used and keeps that split afterwards, so
size it for the cluster before the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.functions.timestamps import interval_seconds
from flowtide.operators import logs as log_ops
from flowtide.operators import messages as msg_ops
from flowtide.operators.rollups import checked_sum


def _watermarked(df: DataFrame, column: str, watermark: str | None) -> DataFrame:
    return df.withWatermark(column, watermark) if watermark else df


def stream_bandwidth(flows: DataFrame, watermark: str | None = None) -> DataFrame:
    """One-minute tumbling event-time totals of bytes and packets (key: window_start)."""
    return (
        _watermarked(flows, "ts", watermark)
        .groupBy(F.window("ts", "1 minute"))
        .agg(checked_sum("bytes").alias("total_bytes"), checked_sum("packets").alias("total_packets"))
        .select(F.col("window.start").alias("window_start"), "total_bytes", "total_packets")
    )


def stream_minute_bytes(flows: DataFrame) -> DataFrame:
    """Running merged bytes per UTC minute (key: minute)."""
    return flows.groupBy(F.date_trunc("minute", "ts").alias("minute")).agg(checked_sum("bytes").alias("total_bytes"))


def stream_talkers(flows: DataFrame) -> DataFrame:
    """Running per-source totals, never expired (key: src_ip)."""
    return flows.groupBy("src_ip").agg(
        checked_sum("bytes").alias("total_bytes"),
        checked_sum("packets").alias("total_packets"),
        F.max("ts").alias("last_seen"),
    )


def stream_top_talkers(flows: DataFrame, limit: int = 20) -> DataFrame:
    """Top sources by bytes, recomputed each trigger (complete output mode)."""
    return stream_talkers(flows).orderBy(F.desc("total_bytes"), F.asc("src_ip")).limit(limit)


def stream_ingest_rate(flows: DataFrame) -> DataFrame:
    """Ingested flows per write-time minute and per second (key: window_start)."""
    return (
        flows.groupBy(F.window("ingested_at", "1 minute"))
        .agg(F.count(F.lit(1)).alias("flows"))
        .select(F.col("window.start").alias("window_start"), "flows", (F.col("flows") / 60).alias("flows_per_second"))
    )


def stream_packet_flows(packets: DataFrame, interval: str = "1 second", watermark: str | None = None) -> DataFrame:
    """Packets aggregated to per-window 5-tuple flow records."""
    interval_seconds(interval)
    return (
        _watermarked(packets, "ts", watermark)
        .groupBy(F.window("ts", interval), "src_ip", "dst_ip", "src_port", "dst_port", "protocol")
        .agg(checked_sum("packet_bytes").alias("bytes"), F.count(F.lit(1)).alias("packets"))
        .select(
            F.col("window.start").alias("window_start"),
            "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "bytes", "packets",
        )
    )


def stream_log_search(raw_logs: DataFrame, contains=(), pattern: str | None = None) -> DataFrame:
    """Matching labelled log lines, emitted once each as they arrive (append mode)."""
    return log_ops.search_logs(log_ops.label_logs(raw_logs), contains, pattern)


def stream_reject_counts(messages: DataFrame) -> DataFrame:
    """Running count of rejected messages per first reason (key: reason)."""
    return (
        msg_ops.flow_rejects(messages)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
