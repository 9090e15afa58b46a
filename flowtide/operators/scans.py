"""Prefix scans over numbered blocks without ordering everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefix_compose(spark, blocks: DataFrame, first: int, last: int) -> DataFrame:
    """Prefix-compose affine maps s -> a*s + b over consecutive block numbers.

    ``blocks`` has (block, a, b) for present blocks; absent blocks are the
    identity.  Hillis-Steele doubling: after round r each block holds the
    composition of the 2^r blocks ending at it, so ceil(log2(span)) rounds
    of equi-joins suffice.  Each round is checkpointed to keep the plan flat.
    """
    all_blocks = spark.range(first, last + 1).select(F.col("id").alias("block"))
    cur = (
        all_blocks.join(blocks, "block", "left")
        .select("block", F.coalesce("a", F.lit(1.0)).alias("a"), F.coalesce("b", F.lit(0.0)).alias("b"))
        .checkpoint()
    )
    step = 1
    while step <= last - first:
        prev = cur.select((F.col("block") + step).alias("block"), F.col("a").alias("pa"), F.col("b").alias("pb"))
        cur = (
            cur.join(prev, "block", "left")
            .select(
                "block",
                (F.col("a") * F.coalesce("pa", F.lit(1.0))).alias("a"),
                (F.col("a") * F.coalesce("pb", F.lit(0.0)) + F.col("b")).alias("b"),
            )
            .checkpoint()
        )
        step *= 2
    return cur
