"""Per-group ranking helpers that stay balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, groups: list[str], order: list, k: int, tiebreak: str, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..k.

    Two stages: rows are first ranked within (group, hash bucket of
    ``tiebreak``), keeping k per bucket, so a group holding a third of all
    rows is spread over ``salt_buckets`` tasks; the final ranking then sees
    at most k x buckets candidates per group.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
