"""Matching source addresses to disjoint address ranges (a Geo-IP view)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtide.functions.ipv4 import ipv4_to_long
from flowtide.operators.grouped import top_k_per_group
from flowtide.operators.rollups import checked_sum, merge_talker_partials

# Ranges are exploded to their /16 prefixes.  Disjoint ranges yield at most
# (#ranges + 65,536) prefix rows; below this many rows the table is
# broadcast, above it the join shuffles on the prefix instead.
BROADCAST_MAX_ROWS = 2_000_000


def range_prefixes(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 prefix it overlaps)."""
    return ranges.select(
        "*",
        F.explode(F.sequence(F.shiftright("ip_from", 16), F.shiftright("ip_to", 16))).alias("prefix"),
    )


def match_ranges(df: DataFrame, ranges: DataFrame, ip_col: str = "src_ip", keep: list[str] = ("region",), how: str = "left") -> DataFrame:
    """Attach the columns ``keep`` of the range holding each address (null when none).

    The equi-join on the /16 prefix keeps the join a hash join; the
    ``between`` check then picks the one disjoint range that holds the
    address.  The big side is never shuffled when the prefix table is
    broadcast, so a hot source cannot skew the join.
    """
    prefixes = range_prefixes(ranges).select("prefix", "ip_from", "ip_to", *keep)
    rows = prefixes.count()
    right = F.broadcast(prefixes) if rows <= BROADCAST_MAX_ROWS else prefixes
    numbered = df.withColumn("_ipnum", ipv4_to_long(F.col(ip_col))).withColumn("_prefix", F.shiftright("_ipnum", 16))
    cond = (F.col("_prefix") == right["prefix"]) & F.col("_ipnum").between(right["ip_from"], right["ip_to"])
    return numbered.join(right, cond, how).drop("_ipnum", "_prefix", "prefix", "ip_from", "ip_to")


def geo_heatmap(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Flows, bytes and distinct sources per region; unmatched flows under region null.

    Flows are summed per source first, so each source is matched once however
    many flows it has.
    """
    sources = flows.groupBy("src_ip").agg(F.count(F.lit(1)).alias("flows"), checked_sum("bytes").alias("bytes"))
    return match_ranges(sources, ranges, keep=["region"]).groupBy("region").agg(
        F.sum("flows").alias("flows"),
        checked_sum("bytes").alias("total_bytes"),
        F.count("src_ip").alias("sources"),
    )


def geo_top_talkers(talker_rollup: DataFrame, ranges: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` sources by merged bytes within each (region, country) of the ranges."""
    merged = merge_talker_partials(talker_rollup).select("src_ip", "total_bytes")
    matched = match_ranges(merged, ranges, keep=["region", "country"], how="inner")
    ranked = top_k_per_group(
        matched, ["region", "country"], [F.desc("total_bytes"), F.asc("src_ip")], k, tiebreak="src_ip"
    )
    return ranked.select("region", "country", F.col("rank").cast("int").alias("rank"), "src_ip", "total_bytes")


WINDOW_SECONDS = 300


def region_capacity(flows: DataFrame, ranges: DataFrame, left_out_percent: int = 5) -> DataFrame:
    """Per region and month of its sources' flows: the peak rate in bits a second, and the highest after the busiest 5 %.

    Rates hold for windows of five minutes, and all windows of the month count.  Those
    without flows are not created: they rank after all others, so a rank beyond the
    windows with flows means a rate of 0.  A region has at most 8,928 windows a month
    to rank, however many flows.  Unmatched sources form the region null.
    """
    window = F.floor(F.unix_seconds("ts") / WINDOW_SECONDS)
    rates = (
        match_ranges(flows.select("src_ip", "bytes", window.alias("window")), ranges, keep=["region"])
        .groupBy("region", "window")
        .agg((checked_sum("bytes") * F.lit(8.0) / WINDOW_SECONDS).alias("bps"))
        .withColumn("month", F.trunc(F.timestamp_seconds(F.col("window") * WINDOW_SECONDS), "month"))
    )
    rank = F.row_number().over(Window.partitionBy("region", "month").orderBy(F.desc("bps")))
    windows = F.dayofmonth(F.last_day("month")) * (86400 // WINDOW_SECONDS)
    is_next = F.col("rank") == F.floor(windows * left_out_percent / 100) + 1
    return rates.withColumn("rank", rank).groupBy("region", "month").agg(
        F.coalesce(F.max(F.when(is_next, F.col("bps"))), F.lit(0.0)).alias("p95_bps"), F.max("bps").alias("peak_bps")
    )
