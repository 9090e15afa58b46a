"""Streams give the batch answer, whatever the split into micro-batches."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from flowtide.operators import rollups
from flowtide.operators.messages import encode_messages
from flowtide.plans import store_jobs
from flowtide.sources.tables import stream_table
from flowtide.streaming import ingest, live, sinks

UTC = dt.timezone.utc
SCHEMA = "ts timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint, ingested_at timestamp, batch_id bigint"


def _flows(spark, n=400):
    rng = random.Random(1)
    base = dt.datetime(2026, 4, 9, tzinfo=UTC)
    rows = []
    for i in range(n):
        ts = base + dt.timedelta(seconds=rng.randint(0, 7200))
        if i % 17 == 0:
            ts -= dt.timedelta(days=40)  # late row
        rows.append((ts, f"192.0.2.{rng.randint(1, 9)}", "198.51.100.9", 51514, 8443, "UDP", rng.randint(0, 5000), 1, ts, i // 50))
    rows += rows[:10]  # exact duplicates
    return spark.createDataFrame(rows, SCHEMA)


def _as_files(df, folder, files=6):
    df.repartition(files).write.parquet(folder)
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_talkers_equal_batch(spark, scratch):
    flows = _flows(spark)
    stream = stream_table(spark, _as_files(flows, os.path.join(scratch, "in")), "network_metrics", 1)
    sink = sinks.LatestValueSink(os.path.join(scratch, "out"), ["src_ip"])
    got = sinks.drain(live.stream_talkers(stream), sink, os.path.join(scratch, "ckpt"))
    assert _rows(got) == _rows(rollups.talker_partials(flows))


def test_stream_bandwidth_keeps_late_rows(spark, scratch):
    flows = _flows(spark)
    stream = stream_table(spark, _as_files(flows, os.path.join(scratch, "in")), "network_metrics", 2)
    sink = sinks.LatestValueSink(os.path.join(scratch, "out"), ["window_start"])
    got = sinks.drain(live.stream_bandwidth(stream), sink, os.path.join(scratch, "ckpt"))
    want = rollups.minute_partials(flows).withColumnRenamed("minute", "window_start")
    assert _rows(got) == _rows(want)


def test_stream_ingest_equals_batch_ingest_and_survives_a_replay(spark, scratch):
    flows = _flows(spark)
    msgs = encode_messages(flows).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    ).cache()
    folder = os.path.join(scratch, "topic")
    msgs.filter(F.col("offset") % 2 == 0).repartition(3).write.parquet(folder)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    ingest.run_ingest_until_drained(spark, ingest.read_message_stream(spark, folder, 1), store, ckpt)
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    os.remove(os.path.join(ckpt, "commits", str(commits[-1])))
    crc = os.path.join(ckpt, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    msgs.filter(F.col("offset") % 2 == 1).repartition(3).write.mode("append").parquet(folder)
    streamed = ingest.run_ingest_until_drained(spark, ingest.read_message_stream(spark, folder, 1), store, ckpt)
    batch = store_jobs.ingest_messages(spark, msgs, os.path.join(scratch, "batch-store"), 1, dt.datetime(2026, 4, 10, tzinfo=UTC))
    assert _rows(streamed.drop("ingested_at")) == _rows(batch.drop("ingested_at"))
    from flowtide.sources.store import FlowStore

    merged = rollups.merge_talker_partials(FlowStore(spark, store).talker_rollup())
    assert _rows(merged) == _rows(rollups.talker_partials(flows))


def test_live_sink_compaction_keeps_the_latest_values(spark, scratch):
    flows = _flows(spark)
    folder = _as_files(flows, os.path.join(scratch, "in"))
    sink = sinks.LatestValueSink(os.path.join(scratch, "out"), ["src_ip"])
    ckpt = os.path.join(scratch, "ckpt")
    half = flows.filter(F.col("batch_id") < 3)
    query = sinks.start(live.stream_talkers(stream_table(spark, folder, "network_metrics", 1)), sink, ckpt, trigger={"availableNow": True})
    query.awaitTermination()
    before = _rows(sink.read(spark))
    covered = sink.compact(spark)
    assert covered is not None and sink.compact(spark) == covered
    assert _rows(sink.read(spark)) == before == _rows(rollups.talker_partials(flows))
    half.write.mode("append").parquet(folder)
    query = sinks.start(live.stream_talkers(stream_table(spark, folder, "network_metrics", 1)), sink, ckpt, trigger={"availableNow": True})
    query.awaitTermination()
    assert _rows(sink.read(spark)) == _rows(rollups.talker_partials(flows.unionByName(half)))
