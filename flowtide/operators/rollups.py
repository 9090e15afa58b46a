"""Partial aggregates of flows and their final merge.

The per-source, per-minute and per-day rollups are stored as partial rows (one per
key per written batch).  A sum of partial sums is the sum, and a max of
partial maxima is the max, so any split of the rows merges to the same
answer.  Sums go through decimal(20,0) and back to bigint with an ANSI cast,
so a total past 2^63-1 raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_sum(col: str | Column) -> Column:
    """Sum that fails on bigint overflow rather than wrapping or going null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(20,0)")).cast("bigint")


def talker_partials(flows: DataFrame, by_batch: bool = False) -> DataFrame:
    """Per src_ip: total_bytes, total_packets and last_seen (latest ts).

    With ``by_batch`` the grouping also keeps ``batch_id``, giving the
    per-batch deltas the store keeps.
    """
    keys = ["batch_id", "src_ip"] if by_batch else ["src_ip"]
    return flows.groupBy(*keys).agg(
        checked_sum("bytes").alias("total_bytes"),
        checked_sum("packets").alias("total_packets"),
        F.max("ts").alias("last_seen"),
    )


def minute_partials(flows: DataFrame, by_batch: bool = False) -> DataFrame:
    """Per UTC minute of ts: total_bytes and total_packets (no gap filling)."""
    keys = [F.col("batch_id")] if by_batch else []
    return flows.groupBy(*keys, F.date_trunc("minute", "ts").alias("minute")).agg(
        checked_sum("bytes").alias("total_bytes"),
        checked_sum("packets").alias("total_packets"),
    )


def daily_partials(flows: DataFrame, by_batch: bool = False) -> DataFrame:
    """Per UTC day of ts and src_ip: total_bytes, total_packets and last_seen."""
    keys = [F.col("batch_id")] if by_batch else []
    return flows.groupBy(*keys, F.to_date("ts").alias("day"), "src_ip").agg(
        checked_sum("bytes").alias("total_bytes"),
        checked_sum("packets").alias("total_packets"),
        F.max("ts").alias("last_seen"),
    )


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Collapse partial per-day rows into one row per day and src_ip."""
    return partials.groupBy("day", "src_ip").agg(
        checked_sum("total_bytes").alias("total_bytes"),
        checked_sum("total_packets").alias("total_packets"),
        F.max("last_seen").alias("last_seen"),
    )


def merge_talker_partials(partials: DataFrame) -> DataFrame:
    """Collapse partial per-source rows into one row per src_ip."""
    return partials.groupBy("src_ip").agg(
        checked_sum("total_bytes").alias("total_bytes"),
        checked_sum("total_packets").alias("total_packets"),
        F.max("last_seen").alias("last_seen"),
    )


def merge_minute_partials(partials: DataFrame) -> DataFrame:
    """Collapse partial per-minute rows into one row per minute."""
    return partials.groupBy("minute").agg(
        checked_sum("total_bytes").alias("total_bytes"),
        checked_sum("total_packets").alias("total_packets"),
    )


def _batch_filter(df: DataFrame, batch_ids) -> DataFrame:
    if batch_ids is None:
        return df
    if isinstance(batch_ids, DataFrame):
        return df.join(batch_ids.select("batch_id").distinct(), "batch_id", "left_semi")
    return df.filter(F.col("batch_id").isin([int(b) for b in batch_ids]))


def reconcile_talker_rollup(flows: DataFrame, rollup: DataFrame, batch_ids=None) -> DataFrame:
    """Per-source differences between the rollup and a recomputation from raw rows.

    ``batch_ids`` limits both sides to those batches: a list, a DataFrame with
    a ``batch_id`` column, or None for every batch present in ``flows``.  The
    comparison is only meaningful while the raw rows of those batches are
    unexpired.  Sources that agree give no row.
    """
    raw_rows = flows if batch_ids is None else _batch_filter(flows, batch_ids)
    if batch_ids is None:
        batch_ids = flows.select("batch_id")
    raw = talker_partials(raw_rows).select(
        "src_ip",
        F.col("total_bytes").alias("raw_bytes"),
        F.col("total_packets").alias("raw_packets"),
        F.col("last_seen").alias("raw_last_seen"),
    )
    rolled = merge_talker_partials(_batch_filter(rollup, batch_ids)).select(
        "src_ip",
        F.col("total_bytes").alias("rollup_bytes"),
        F.col("total_packets").alias("rollup_packets"),
        F.col("last_seen").alias("rollup_last_seen"),
    )
    joined = raw.join(rolled, "src_ip", "full")
    same = (
        F.col("raw_bytes").eqNullSafe(F.col("rollup_bytes"))
        & F.col("raw_packets").eqNullSafe(F.col("rollup_packets"))
        & F.col("raw_last_seen").eqNullSafe(F.col("rollup_last_seen"))
    )
    return joined.filter(~same).select(
        "src_ip",
        "raw_bytes",
        "rollup_bytes",
        "raw_packets",
        "rollup_packets",
        "raw_last_seen",
        "rollup_last_seen",
        (F.coalesce("rollup_bytes", F.lit(0)) - F.coalesce("raw_bytes", F.lit(0))).alias("bytes_diff"),
    )


def reconcile_minute_rollup(flows: DataFrame, rollup: DataFrame, batch_ids=None) -> DataFrame:
    """Per-minute differences between the minute rollup and a recomputation from raw rows."""
    raw_rows = flows if batch_ids is None else _batch_filter(flows, batch_ids)
    if batch_ids is None:
        batch_ids = flows.select("batch_id")
    raw = minute_partials(raw_rows).select(
        "minute", F.col("total_bytes").alias("raw_bytes"), F.col("total_packets").alias("raw_packets")
    )
    rolled = merge_minute_partials(_batch_filter(rollup, batch_ids)).select(
        "minute", F.col("total_bytes").alias("rollup_bytes"), F.col("total_packets").alias("rollup_packets")
    )
    joined = raw.join(rolled, "minute", "full")
    same = F.col("raw_bytes").eqNullSafe(F.col("rollup_bytes")) & F.col("raw_packets").eqNullSafe(
        F.col("rollup_packets")
    )
    return joined.filter(~same).select(
        "minute",
        "raw_bytes",
        "rollup_bytes",
        "raw_packets",
        "rollup_packets",
        (F.coalesce("rollup_bytes", F.lit(0)) - F.coalesce("raw_bytes", F.lit(0))).alias("bytes_diff"),
    )
