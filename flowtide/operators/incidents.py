"""Error lines of all containers grouped into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtide.operators.logs import error_lines

SLOTS_PER_BLOCK = 4096


def error_incidents(logs: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """One row per incident: error lines of any container, each at most ``gap_minutes`` after the one before.

    The lines form one series over all containers, which no task has to order: time
    is cut into slots as long as the gap, and lines of one slot always belong
    together.  So a slot begins an incident exactly if its first line comes later than
    the gap after the last of the slot before.  Slots find the last such beginning
    within their block of slots, or else that of an earlier block.
    """
    gap = int(gap_minutes) * 60_000_000
    if gap <= 0:
        raise ValueError("the gap must be positive")
    at = F.unix_micros("ts")
    lines = error_lines(logs).groupBy(F.floor(at / gap).alias("slot"), "container").agg(
        F.count(F.lit(1)).alias("errors"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    slots = lines.groupBy("slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = slots.select((F.col("slot") + 1).alias("slot"), F.col("last").alias("before"))
    follows = F.coalesce(F.unix_micros("first") - F.unix_micros("before") <= gap, F.lit(False))
    starts = slots.join(before, "slot", "left").select(
        "slot", F.floor(F.col("slot") / SLOTS_PER_BLOCK).alias("block"), F.when(~follows, F.col("first")).alias("start")
    )
    carried = starts.groupBy("block").agg(F.max("start").alias("start")).select(
        "block", F.max("start").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("carried")
    )
    within = F.max("start").over(Window.partitionBy("block").orderBy("slot"))
    incident = starts.withColumn("within", within).join(carried, "block").select("slot", F.coalesce("within", "carried").alias("started"))
    first = F.min(F.struct("first", F.isnull("container").alias("unnamed"), "container"))
    return lines.join(incident, "slot").groupBy("started").agg(
        F.max("last").alias("ended"),
        F.sum("errors").alias("errors"),
        F.count_distinct("container").alias("containers"),
        first["container"].alias("first_container"),
    )
