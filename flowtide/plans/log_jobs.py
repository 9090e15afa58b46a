"""The day-partitioned container log table and its retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.operators.logs import expire_logs, label_logs
from flowtide.operators.traffic import as_of_seconds, ts_literal
from flowtide.session import use_utc


def store_logs(raw_logs: DataFrame, log_root: str, as_of=None, hours: int = 168, collection: str = "all") -> None:
    """Add the last ``hours`` of raw container lines to their days in the log table, in place of the piece ``collection``."""
    use_utc(raw_logs.sparkSession)
    kept = label_logs(expire_logs(raw_logs, as_of, hours))
    (
        kept.withColumns({"day": F.to_date("ts"), "collection": F.lit(collection)})
        .repartitionByRange("day", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "collection")
        .parquet(log_root)
    )


def collect_service_logs(spark: SparkSession, raw_logs: DataFrame, log_root: str, as_of=None, hours: int = 168, collection: str = "all") -> DataFrame:
    """Label raw container lines and store the last ``hours`` of them by UTC day.

    Rows older than the cutoff are never written.  ``collection`` names the
    piece of the log that ``raw_logs`` holds: a new name adds lines to their
    days, and the same name again replaces that piece only.  Returns the stored table as readers see it.
    """
    store_logs(raw_logs, log_root, as_of, hours, collection)
    return read_logs(spark, log_root, as_of, hours)


def read_logs(spark: SparkSession, log_root: str, as_of=None, hours: int = 168) -> DataFrame:
    """The stored log table within retention; older days are pruned as partitions."""
    cutoff = as_of_seconds(as_of) - dt.timedelta(hours=hours)
    logs = spark.read.schema("ts timestamp, container string, stream string, line string, day date, collection string").parquet(log_root)
    return logs.filter((F.col("day") >= F.lit(cutoff.date().isoformat()).cast("date")) & (F.col("ts") >= ts_literal(cutoff))).drop("day", "collection")
