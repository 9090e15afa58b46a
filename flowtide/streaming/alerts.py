"""Traffic spikes judged while flows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.operators.anomaly import spikes_from_totals
from flowtide.streaming.sinks import LatestValueSink


class SpikeAlertSink:
    """Takes running totals per minute (``live.stream_minute_bytes``, update mode) and keeps the spikes among them.

    A total that changes, be it by a late flow, may make or unmake spikes in its own
    minute and in all those whose look-back holds it.  After each micro-batch just
    these minutes are judged again.  A micro-batch replayed after a failure replaces
    its own totals and verdicts.
    """

    def __init__(self, path: str, lookback_minutes: int = 60, z: float = 3.0) -> None:
        self.totals = LatestValueSink(f"{path.rstrip('/')}/totals", ["minute"])
        self.verdicts = LatestValueSink(f"{path.rstrip('/')}/verdicts", ["minute"])
        self.lookback, self.z = int(lookback_minutes), float(z)

    def _around(self, minutes: DataFrame, before: int, after: int) -> DataFrame:
        near = F.explode(F.sequence(F.lit(-60 * before), F.lit(60 * after), F.lit(60)))
        shifted = minutes.select(F.unix_seconds("minute").alias("at"), near.alias("shift"))
        return shifted.select(F.timestamp_seconds(F.col("at") + F.col("shift")).alias("minute")).distinct()

    def write_batch(self, changed: DataFrame, epoch_id: int) -> None:
        changed = changed.persist()
        try:
            self.totals.write_batch(changed, epoch_id)
            near = self.totals.read(changed.sparkSession).join(self._around(changed, self.lookback, self.lookback), "minute", "left_semi")
            spikes = spikes_from_totals(near, self.lookback, self.z).drop("total_bytes")
            judged = near.join(self._around(changed, 0, self.lookback), "minute", "left_semi").join(spikes, "minute", "left")
            self.verdicts.write_batch(judged, epoch_id)
        finally:
            changed.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The minutes that are spikes by all flows seen so far."""
        columns = ["minute", "total_bytes", "baseline_mean", "baseline_stddev", "zscore"]
        return self.verdicts.read(spark).filter("zscore IS NOT NULL").select(*columns)
