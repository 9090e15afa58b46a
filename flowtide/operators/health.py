"""One line per day on what was stored, rejected and failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtide.operators.logs import is_error_line
from flowtide.operators.messages import classify, decode_messages
from flowtide.operators.rollups import checked_sum

DELAYS_PER_BLOCK = 60_000
COUNTS = ["stored_flows", "stored_bytes", "messages", "rejected", "error_lines", "requests", "server_errors"]


def _running_pick(df: DataFrame, groups: list[str], order: str, before: Column, needed: Column) -> DataFrame:
    """The first row of each group, in ``order``, at which the running count reaches ``needed``; ``before`` counts earlier rows."""
    upto = before + F.sum("flows").over(Window.partitionBy(*groups).orderBy(order))
    return df.withColumn("needed", needed).withColumn("upto", upto).filter(
        (F.col("upto") >= F.col("needed")) & (F.col("upto") - F.col("flows") < F.col("needed"))
    )


def delay_percentile(delays: DataFrame, percent: int = 95) -> DataFrame:
    """Per day, the smallest delay that at least ``percent`` % of its flows do not exceed: day and delay_ms.

    ``delays`` has day, delay_ms and flows (how many had that delay).  A day's delays
    are first counted in blocks of a minute, and only the block that holds the result is
    put in order, so no task sorts a whole day.
    """
    known = delays.dropna(subset=["delay_ms"]).withColumn("block", F.floor(F.col("delay_ms") / DELAYS_PER_BLOCK))
    blocks = known.groupBy("day", "block").agg(F.sum("flows").alias("flows"))
    of_day = F.sum("flows").over(Window.partitionBy("day"))
    holding = _running_pick(blocks, ["day"], "block", F.lit(0), F.ceil(of_day * percent / 100)).select(
        F.col("day").alias("at_day"), F.col("block").alias("at_block"), (F.col("upto") - F.col("flows")).alias("before"), F.col("needed").alias("sought")
    )
    inside = known.join(holding, F.col("day").eqNullSafe(F.col("at_day")) & (F.col("block") == F.col("at_block")))
    return _running_pick(inside, ["day"], "delay_ms", F.col("before"), F.col("sought")).select("day", "delay_ms")


def daily_health(flows: DataFrame, messages: DataFrame, logs: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per UTC day on which any of the tables has a row, with 0 for what it lacks.

    ``flows`` are stored flows, counted on the day they were stored; their delay is the
    time from the flow to its storage in milliseconds.  ``logs`` are labelled log lines.
    Rows without a time form a line of their own with a null day, so every count adds up to
    that of its table.
    """
    one = F.count(F.lit(1))
    stored = flows.groupBy(F.to_date("ingested_at").alias("day"), (F.unix_millis("ingested_at") - F.unix_millis("ts")).alias("delay_ms")).agg(
        one.alias("flows"), checked_sum("bytes").alias("bytes")
    )
    received = classify(decode_messages(messages)).select(F.to_date("timestamp").alias("day"), "reason")
    parts = [
        stored.groupBy("day").agg(F.sum("flows").alias("stored_flows"), checked_sum("bytes").alias("stored_bytes")),
        delay_percentile(stored).withColumnRenamed("delay_ms", "delay_p95_ms"),
        received.groupBy("day").agg(one.alias("messages"), F.count("reason").alias("rejected")),
        logs.groupBy(F.to_date("ts").alias("day")).agg(F.count_if(is_error_line(F.col("line"))).alias("error_lines")),
        requests.groupBy(F.to_date("ts").alias("day")).agg(
            one.alias("requests"), F.count(F.when(F.col("status_code").between(500, 599), 1)).alias("server_errors")
        ),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    counts = {name: F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS}
    return together.groupBy("day").agg(
        counts["stored_flows"], counts["stored_bytes"], F.max("delay_p95_ms").alias("delay_p95_ms"), *[counts[name] for name in COUNTS[2:]]
    )
