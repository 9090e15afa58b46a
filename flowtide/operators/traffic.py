"""Traffic questions over raw flows and the two rollups.

Every function takes and returns DataFrames; nothing is collected.  Top-k
questions keep ``orderBy`` next to ``limit`` so Spark plans them as a
bounded top-k (TakeOrderedAndProject) after a partial/final aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtide.functions.timestamps import floor_time, interval_seconds
from flowtide.operators.rollups import checked_sum, merge_minute_partials, merge_talker_partials, talker_partials

MAX_LIMIT = 500
MAX_MINUTES = 1440


def check_limit(limit: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer in 1..{MAX_LIMIT}, got {limit!r}")
    return limit


def check_minutes(minutes: int) -> int:
    if isinstance(minutes, bool) or not isinstance(minutes, int) or not 1 <= minutes <= MAX_MINUTES:
        raise ValueError(f"minutes must be an integer in 1..{MAX_MINUTES}, got {minutes!r}")
    return minutes


def as_of_seconds(as_of: dt.datetime | str | None) -> dt.datetime:
    """The query clock: a given instant (naive means UTC) or now, cut to whole seconds."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    elif isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc).replace(microsecond=0)


def ts_literal(value: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal (independent of the Python zone)."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def top_by_bytes(totals: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` sources with the most bytes; ties by src_ip ascending as text."""
    return totals.orderBy(F.desc("total_bytes"), F.asc("src_ip")).limit(limit)


def top_talkers(talker_rollup: DataFrame, limit: int = 10) -> DataFrame:
    """All-time top sources by bytes sent, merged from the per-source rollup."""
    check_limit(limit)
    merged = merge_talker_partials(talker_rollup)
    return top_by_bytes(merged, limit).select("src_ip", "total_bytes", "total_packets", "last_seen")


def top_talkers_panel(talker_rollup: DataFrame) -> DataFrame:
    """Dashboard panel: top talkers with the limit fixed at 20."""
    return top_talkers(talker_rollup, 20)


def recent_minutes(minute_rollup: DataFrame, minutes: int = 15, as_of=None) -> DataFrame:
    """Unmerged minute-rollup rows whose bucket starts at or after as_of minus N minutes.

    The cutoff is not floored to a minute, and there is no upper bound, so
    future buckets stay.  The cutoff is a literal, so it reaches the scan.
    """
    check_minutes(minutes)
    cutoff = as_of_seconds(as_of) - dt.timedelta(minutes=minutes)
    return minute_rollup.filter(F.col("minute") >= ts_literal(cutoff))


def bandwidth_per_minute(minute_rollup: DataFrame, minutes: int = 15, as_of=None) -> DataFrame:
    """Recent per-minute bytes and packets, oldest first, no gap filling."""
    recent = recent_minutes(minute_rollup, minutes, as_of)
    return merge_minute_partials(recent).orderBy("minute")


def bandwidth_bits(minute_rollup: DataFrame) -> DataFrame:
    """Whole-history series of bits per minute (8 x merged bytes), oldest first."""
    merged = merge_minute_partials(minute_rollup)
    return merged.select("minute", (F.col("total_bytes") * 8).alias("total_bits")).orderBy("minute")


def time_range(flows: DataFrame, start=None, end=None, column: str = "ts") -> DataFrame:
    """Rows with start <= ts < end; an absent bound leaves that side open."""
    out = flows
    if start is not None:
        out = out.filter(F.col(column) >= ts_literal(as_of_any(start)))
    if end is not None:
        out = out.filter(F.col(column) < ts_literal(as_of_any(end)))
    return out


def as_of_any(value) -> dt.datetime:
    """A datetime or ISO text as an aware UTC datetime (sub-seconds kept)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def top_talkers_between(flows: DataFrame, start, end, limit: int = 10) -> DataFrame:
    """Top sources by bytes sent within [start, end), computed from raw flows."""
    check_limit(limit)
    totals = talker_partials(time_range(flows, start, end))
    return top_by_bytes(totals, limit).select("src_ip", "total_bytes", "total_packets", "last_seen")


def throughput(flows: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """True bits and packets per second per epoch-aligned window of event time."""
    seconds = interval_seconds(interval)
    return (
        flows.groupBy(floor_time(F.col("ts"), seconds).alias("window_start"))
        .agg(checked_sum("bytes").alias("b"), checked_sum("packets").alias("p"))
        .select(
            "window_start",
            (F.col("b").cast("double") * 8 / seconds).alias("bits_per_second"),
            (F.col("p").cast("double") / seconds).alias("packets_per_second"),
        )
        .orderBy("window_start")
    )


def lookup_flows(flows: DataFrame, src_ip: str | None = None, dst_ip: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw rows for a source and/or destination address, and their total as a one-row DataFrame."""
    out = flows
    if src_ip is not None:
        out = out.filter(F.col("src_ip") == F.lit(src_ip))
    if dst_ip is not None:
        out = out.filter(F.col("dst_ip") == F.lit(dst_ip))
    return out, out.agg(F.count(F.lit(1)).alias("total"))


def aggregate_packets(packets: DataFrame, interval: str = "1 second") -> DataFrame:
    """Packets to flow records: bytes and packet count per 5-tuple per window."""
    seconds = interval_seconds(interval)
    return packets.groupBy(
        floor_time(F.col("ts"), seconds).alias("window_start"),
        "src_ip",
        "dst_ip",
        "src_port",
        "dst_port",
        "protocol",
    ).agg(checked_sum("packet_bytes").alias("bytes"), F.count(F.lit(1)).alias("packets"))


def throughput_from_packets(packets: DataFrame) -> DataFrame:
    """Per-minute bits and packets per second straight from packet captures."""
    return packets.groupBy(F.date_trunc("minute", "ts").alias("minute")).agg(
        (checked_sum("packet_bytes").cast("double") * 8 / 60).alias("bits_per_second"),
        (F.count(F.lit(1)).cast("double") / 60).alias("packets_per_second"),
    )


def delay_millis(flows: DataFrame) -> Column:
    return F.unix_millis("ingested_at") - F.unix_millis("ts")


def latency_heatmap(flows: DataFrame, interval: str = "1 hour", bucket_ms: int = 1000) -> DataFrame:
    """Flow counts per write-time window and collection-to-storage delay bucket."""
    seconds = interval_seconds(interval)
    if bucket_ms <= 0:
        raise ValueError("bucket_ms must be positive")
    delay = delay_millis(flows)
    bucket = delay - F.pmod(delay, F.lit(int(bucket_ms)))
    return flows.groupBy(
        floor_time(F.col("ingested_at"), seconds).alias("window_start"), bucket.alias("bucket_ms_start")
    ).agg(F.count(F.lit(1)).alias("flows"))


def ingest_rate(flows: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Ingested flows per write-time window and per second."""
    seconds = interval_seconds(interval)
    return flows.groupBy(floor_time(F.col("ingested_at"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("flows"), (F.count(F.lit(1)) / seconds).alias("flows_per_second")
    )


def backlog_alerts(flows: DataFrame, interval: str = "1 minute", threshold: int = 50000) -> DataFrame:
    """Buckets whose running produced-minus-stored count exceeds ``threshold``.

    arrivals(b) counts rows whose event time falls in bucket b, inserts(b)
    rows whose write time does.  Both are aggregated per bucket first; the
    running sum then runs over the bucket series (one row per bucket, not
    per flow).  The series is split by UTC day: each day adds the carried
    total of all earlier days, computed from per-day totals, so no single
    task orders the whole history.
    """
    seconds = interval_seconds(interval)
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    arrival = F.struct(floor_time(F.col("ts"), seconds).alias("bucket_start"), one.alias("a"), zero.alias("i"))
    insert = F.struct(floor_time(F.col("ingested_at"), seconds).alias("bucket_start"), zero.alias("a"), one.alias("i"))
    buckets = (
        flows.select(F.inline(F.array(arrival, insert)))
        .groupBy("bucket_start")
        .agg(F.sum("a").alias("arrivals"), F.sum("i").alias("inserts"))
        .withColumn("net", F.col("arrivals") - F.col("inserts"))
    )
    backlog = running_total(buckets, "bucket_start", "net", seconds)
    return backlog.filter(F.col("backlog") > threshold).select("bucket_start", "arrivals", "inserts", "backlog")


def running_total(series: DataFrame, order_col: str, value_col: str, step_seconds: int) -> DataFrame:
    """Add ``backlog`` = running sum of ``value_col`` in ``order_col`` order.

    Rows are grouped into blocks (UTC days, or whole multiples of the step
    when it exceeds a day).  Within a block a window partitioned by block
    runs in parallel; each block adds the sum of all earlier blocks, found
    by a log-depth doubling scan over the per-block totals, so no task
    orders the whole series.  The series is checkpointed, so what it is made
    from is read once.
    """
    from flowtide.operators.scans import prefix_compose

    block_seconds = max(86400, step_seconds)
    blocked = series.withColumn("_block", F.floor(F.unix_seconds(F.col(order_col)) / block_seconds)).checkpoint()
    within = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumn("_local", F.sum(value_col).over(within))
    totals = blocked.groupBy("_block").agg(F.sum(value_col).alias("_total"))
    bounds = totals.agg(F.min("_block").alias("lo"), F.max("_block").alias("hi")).first()
    if bounds["lo"] is None:
        return local.withColumn("backlog", F.col("_local").cast("bigint")).drop("_block", "_local")
    blocks = totals.select(F.col("_block").alias("block"), F.lit(1.0).alias("a"), F.col("_total").cast("double").alias("b"))
    scanned = prefix_compose(series.sparkSession, blocks, int(bounds["lo"]), int(bounds["hi"]))
    carried = scanned.select((F.col("block") + 1).alias("_block"), F.col("b").cast("bigint").alias("_carry"))
    return (
        local.join(carried, "_block", "left")
        .withColumn("backlog", (F.col("_local") + F.coalesce("_carry", F.lit(0))).cast("bigint"))
        .drop("_block", "_local", "_carry")
    )


def late_flow_report(flows: DataFrame, late_after: str = "1 day") -> DataFrame:
    """Per written batch: rows, rows later than ``late_after``, rows from the future, and the worst lateness.

    Lateness is write time minus event time in whole milliseconds; a row is
    late when it exceeds the interval and from the future when negative.
    Late rows are what make a batch touch many day partitions.
    """
    limit_ms = interval_seconds(late_after) * 1000
    delay = F.unix_millis("ingested_at") - F.unix_millis("ts")
    return flows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > limit_ms, 1)).alias("late_rows"),
        F.count(F.when(delay < 0, 1)).alias("future_rows"),
        F.max(delay).alias("max_lateness_ms"),
        F.min("ts").alias("oldest_ts"),
    )


def batch_audit(flows: DataFrame) -> DataFrame:
    """Per written batch: rows, bytes and the span of write and event times."""
    return flows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        checked_sum("bytes").alias("total_bytes"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def count_flows(flows: DataFrame) -> DataFrame:
    """One row: the number of raw flow rows, duplicates counted."""
    return flows.agg(F.count(F.lit(1)).alias("flows"))
