"""Spike detection, smoothing, forecasting and per-source anomaly scores.

Series operators run on merged minute totals (one row per minute, however
many flows), and ordered computations are split into UTC-day blocks so no
single task orders the whole history:

* ``detect_spikes`` copies the last ``lookback`` of each block into the
  next one as context rows, then runs a range window per block.
* ``ewma_bandwidth_baseline`` smooths each block independently from a zero
  state and adds the state carried in from earlier blocks, found with a
  log-depth doubling scan over the per-block summaries.
"""

from __future__ import annotations

import datetime as dt


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from flowtide.functions import ewma_blocks
from flowtide.functions.shipping import ship_by_value
from flowtide.operators.rollups import checked_sum, merge_minute_partials, minute_partials
from flowtide.operators.scans import prefix_compose
from flowtide.operators.traffic import as_of_seconds, ts_literal

DAY = 86400


def minute_bytes(minute_rollup: DataFrame) -> DataFrame:
    """Merged bytes per minute."""
    return merge_minute_partials(minute_rollup).select("minute", "total_bytes")


def with_context_blocks(series: DataFrame, time_col: str, lookback_seconds: int) -> DataFrame:
    """Assign rows to time blocks and copy each block's tail into the next block.

    Adds ``_block`` and ``_ctx`` (true for copied context rows).  A block is
    one day or, for longer look-backs, a whole multiple of the look-back.
    """
    block_seconds = max(DAY, int(lookback_seconds))
    secs = F.unix_seconds(F.col(time_col))
    own = series.withColumn("_block", F.floor(secs / block_seconds)).withColumn("_ctx", F.lit(False))
    next_start = (F.col("_block") + 1) * block_seconds
    tail = own.filter(F.unix_seconds(F.col(time_col)) >= next_start - lookback_seconds).withColumn(
        "_block", F.col("_block") + 1
    ).withColumn("_ctx", F.lit(True))
    return own.unionByName(tail)


def detect_spikes(minute_rollup: DataFrame, lookback_minutes: int = 60, z: float = 3.0) -> DataFrame:
    """Minutes whose bytes are at least ``z`` sample deviations above the preceding minutes.

    The baseline of minute m is every present minute in [m - lookback, m);
    it needs at least two minutes and a positive deviation.
    """
    return spikes_from_totals(minute_bytes(minute_rollup), lookback_minutes, z)


def spikes_from_totals(totals: DataFrame, lookback_minutes: int = 60, z: float = 3.0) -> DataFrame:
    lookback = int(lookback_minutes) * 60
    if lookback <= 0:
        raise ValueError("lookback must be positive")
    blocked = with_context_blocks(totals, "minute", lookback).withColumn("_s", F.unix_seconds("minute"))
    w = Window.partitionBy("_block").orderBy("_s").rangeBetween(-lookback, -1)
    scored = (
        blocked.withColumn("baseline_n", F.count("total_bytes").over(w))
        .withColumn("baseline_mean", F.avg(F.col("total_bytes").cast("double")).over(w))
        .withColumn("baseline_stddev", F.stddev_samp(F.col("total_bytes").cast("double")).over(w))
        .filter(~F.col("_ctx"))
        .withColumn("zscore", (F.col("total_bytes") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    )
    return scored.filter(
        (F.col("baseline_n") >= 2) & (F.col("baseline_stddev") > 0) & (F.col("zscore") >= float(z))
    ).select("minute", "total_bytes", "baseline_mean", "baseline_stddev", "zscore")


def spike_causes(flows: DataFrame, lookback_minutes: int = 60, z: float = 3.0) -> DataFrame:
    """For each spike minute of the raw flows: its sources, the busiest source, and the destination that received most.

    Flows of other minutes drop out before any grouping, and those of a spike minute
    are summed per source and destination first, so a minute under attack is spread
    over tasks.  Ties go to the smaller address.
    """
    spikes = spikes_from_totals(minute_bytes(minute_partials(flows)), lookback_minutes, z).select("minute", "total_bytes")
    busy = flows.select(F.date_trunc("minute", "ts").alias("minute"), "src_ip", "dst_ip", "bytes").join(spikes.select("minute"), "minute", "left_semi")
    pairs = busy.groupBy("minute", "src_ip", "dst_ip").agg(checked_sum("bytes").alias("bytes"))
    most = lambda ip, *more: F.min(F.struct((-F.col("bytes")).alias("less"), ip, *more))
    sources = pairs.groupBy("minute", "src_ip").agg(checked_sum("bytes").alias("bytes")).groupBy("minute").agg(
        F.count(F.lit(1)).alias("sources"), most("src_ip").alias("source")
    )
    targets = pairs.groupBy("minute", "dst_ip").agg(checked_sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("senders")).groupBy("minute").agg(
        most("dst_ip", "senders").alias("target")
    )
    return spikes.join(sources, "minute").join(targets, "minute").select(
        "minute", "total_bytes", "sources",
        F.col("source.src_ip").alias("top_src_ip"), (-F.col("source.less")).alias("top_src_bytes"),
        F.col("target.dst_ip").alias("top_dst_ip"), (-F.col("target.less")).alias("top_dst_bytes"),
        F.col("target.senders").alias("top_dst_sources"),
    )


def ewma_bandwidth_baseline(minute_rollup: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially smoothed merged bytes per present minute, in minute order.

    ewma(first) = its bytes; ewma(t) = alpha*bytes(t) + (1-alpha)*ewma(t-1).
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    spark = minute_rollup.sparkSession
    ship_by_value(ewma_blocks)
    totals = minute_bytes(minute_rollup).withColumn("block", F.floor(F.unix_seconds("minute") / DAY))
    out_schema = StructType(
        [
            StructField("minute", TimestampType()),
            StructField("total_bytes", LongType()),
            StructField("block", LongType()),
            StructField("pos", LongType()),
            StructField("local", DoubleType()),
        ]
    )
    local = totals.groupBy("block").applyInPandas(ewma_blocks.local_ewma(alpha), out_schema).checkpoint()
    decay = 1.0 - alpha
    summary = local.groupBy("block").agg(
        F.max("pos").alias("n"), F.max_by("local", "pos").alias("b")
    ).select("block", F.pow(F.lit(decay), F.col("n")).alias("a"), "b")
    bounds = local.agg(F.min("block").alias("lo"), F.max("block").alias("hi"), F.min_by("total_bytes", "minute").alias("x0")).first()
    if bounds["lo"] is None:
        return local.select("minute", "total_bytes", F.col("local").alias("ewma_bytes"))
    lo, hi, x0 = int(bounds["lo"]), int(bounds["hi"]), float(bounds["x0"])
    scanned = prefix_compose(spark, summary, lo, hi)
    # State entering block k is the composition through block k-1 applied to x0.
    carry = scanned.select(
        (F.col("block") + 1).alias("block"), (F.col("a") * F.lit(x0) + F.col("b")).alias("carry")
    )
    return (
        local.join(carry, "block", "left")
        .select(
            "minute",
            "total_bytes",
            (F.col("local") + F.pow(F.lit(decay), F.col("pos")) * F.coalesce("carry", F.lit(x0))).alias("ewma_bytes"),
        )
        .orderBy("minute")
    )


def bandwidth_forecast(minute_rollup: DataFrame, as_of=None, hours: int = 6, history_days: int | None = None) -> DataFrame:
    """Per-minute bytes forecast for the ``hours`` after ``as_of``.

    Seasonal profile: for each minute of the day, the mean and sample
    deviation of merged bytes at that minute over the ``history_days``
    before ``as_of``, or all history without it (minutes without traffic count as zero).  A future
    minute gets the profile of its minute of day; ``samples`` says how many
    days had traffic then.
    """
    if hours <= 0 or (history_days is not None and history_days <= 0):
        raise ValueError("hours and history_days must be positive")
    start = as_of_seconds(as_of).replace(second=0)
    if history_days is None:
        span = F.timestamp_diff("MINUTE", F.min("minute"), ts_literal(start))
        minutes = minute_rollup.filter(F.col("minute") < ts_literal(start)).agg(span).first()[0] or 1
        history_days = -(-minutes // 1440)
    hist_from = start - dt.timedelta(days=history_days)
    totals = minute_bytes(
        minute_rollup.filter((F.col("minute") >= ts_literal(hist_from)) & (F.col("minute") < ts_literal(start)))
    )
    mod = F.pmod(F.floor(F.unix_seconds("minute") / 60), F.lit(1440))
    profile = totals.groupBy(mod.alias("minute_of_day")).agg(
        F.sum(F.col("total_bytes").cast("double")).alias("s"),
        F.sum(F.col("total_bytes").cast("double") ** 2).alias("ss"),
        F.count(F.lit(1)).alias("samples"),
    )
    spark = minute_rollup.sparkSession
    future = spark.range(int(hours) * 60).select(
        (ts_literal(start) + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id"))).alias("minute")
    )
    n = float(history_days)
    mean = F.coalesce(F.col("s"), F.lit(0.0)) / n
    var = (F.coalesce(F.col("ss"), F.lit(0.0)) - n * mean * mean) / (n - 1) if history_days > 1 else F.lit(0.0)
    return (
        future.withColumn("minute_of_day", mod)
        .join(profile, "minute_of_day", "left")
        .select(
            "minute",
            mean.alias("forecast_bytes"),
            F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev_bytes"),
            F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        )
        .orderBy("minute")
    )


def source_anomaly_scores(flows: DataFrame, as_of=None, recent_hours: int = 24, history_days: int | None = None) -> DataFrame:
    """Score each source's last ``recent_hours`` against its own hourly history.

    Model: per source, the mean and sample deviation of log(1 + bytes per
    hour) over its active hours before the recent window (of the last
    ``history_days``, if given).  Score: how many deviations the recent hourly mean of
    log(1 + bytes) lies above the source's mean.  Sources new in the recent
    window get no score (null) but are listed.
    """
    end = as_of_seconds(as_of)
    recent_from = end - dt.timedelta(hours=recent_hours)
    window = flows.filter(F.col("ts") < ts_literal(end))
    if history_days is not None:
        window = window.filter(F.col("ts") >= ts_literal(recent_from - dt.timedelta(days=history_days)))
    hourly = window.groupBy("src_ip", F.date_trunc("hour", "ts").alias("hour")).agg(checked_sum("bytes").alias("b"))
    is_recent = F.col("hour") >= ts_literal(recent_from)
    logb = F.log1p(F.col("b").cast("double"))
    per_source = hourly.groupBy("src_ip").agg(
        F.sum(F.when(is_recent, F.col("b"))).alias("recent_bytes"),
        F.count(F.when(is_recent, 1)).alias("recent_hours"),
        F.avg(F.when(is_recent, logb)).alias("recent_log_mean"),
        F.count(F.when(~is_recent, 1)).alias("history_hours"),
        F.avg(F.when(~is_recent, logb)).alias("baseline_log_mean"),
        F.stddev_samp(F.when(~is_recent, logb)).alias("baseline_log_stddev"),
    )
    score = F.when(
        (F.col("history_hours") >= 2) & (F.col("baseline_log_stddev") > 0),
        (F.col("recent_log_mean") - F.col("baseline_log_mean")) / F.col("baseline_log_stddev"),
    )
    return per_source.filter(F.col("recent_hours") > 0).select(
        "src_ip",
        F.col("recent_bytes").cast("bigint").alias("recent_bytes"),
        "recent_hours",
        "history_hours",
        "baseline_log_mean",
        "baseline_log_stddev",
        score.alias("score"),
    )


