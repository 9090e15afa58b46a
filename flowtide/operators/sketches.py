"""Approximate and bounded-memory summaries of flows.

All of these are mergeable aggregates: Spark computes partial states on
the map side and merges them after the shuffle, so a hot source or a spike
minute never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.functions import heavy_sums
from flowtide.functions.shipping import ship_by_value

# HLL sketch size: 2^14 registers give ~0.8% relative standard error, so a
# 5% bound holds with a wide margin; small counts stay exact in list mode.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_distinct_sources_per_minute(flows: DataFrame) -> DataFrame:
    return flows.groupBy(F.date_trunc("minute", "ts").alias("minute")).agg(
        distinct_estimate("src_ip").alias("sources_estimate")
    )


def approx_distinct_peers_per_source(flows: DataFrame) -> DataFrame:
    return flows.groupBy("src_ip").agg(distinct_estimate("dst_ip").alias("peers_estimate"))


def approx_flow_size_quantiles(flows: DataFrame) -> DataFrame:
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        flows.groupBy("protocol")
        .agg(q.alias("q"))
        .select("protocol", F.col("q")[0].alias("p50_bytes"), F.col("q")[1].alias("p95_bytes"), F.col("q")[2].alias("p99_bytes"))
    )


def approx_heavy_hitters(flows: DataFrame, phi: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Sources carrying at least ``phi`` of all bytes, with their share, in one pass of bounded memory.

    Every task keeps the ``1 / error`` largest sums of what it reads, and what it
    drops on the way makes each of them at most ``error`` of the task's bytes too
    small.  The summaries add up, with at most that error in the shares.  So no source
    that reaches ``phi`` is missing, and none under ``phi - error`` is returned.
    """
    if not 0 < error < phi <= 1:
        raise ValueError("phi must be in (0, 1], and error between 0 and phi")
    ship_by_value(heavy_sums)
    summaries = flows.select("src_ip", "bytes").mapInArrow(heavy_sums.summarise(int(1 / error) + 1), "src_ip string, bytes double, total double")
    sums = summaries.groupBy("src_ip").agg(F.sum("bytes").alias("bytes"), F.sum("total").alias("total"))
    all_bytes = sums.agg(F.sum("total")).scalar()
    share = F.try_divide("bytes", all_bytes).alias("est_share")
    return sums.filter("total IS NULL").select("src_ip", share).filter(F.col("est_share") >= phi - error)
