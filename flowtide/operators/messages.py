"""Message topic to typed flows: decode, validate, split off rejects, encode back.

``decode_messages`` is the only Python stage of ingest (Arrow batches on the
executors).  Everything after it -- UTF-8 checks, timestamp and address
validation, the reject reason -- is a native column expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from flowtide.operators.logs import json_object
from flowtide.functions import avro_wire
from flowtide.functions.ipv4 import is_ipv4
from flowtide.functions.shipping import ship_by_value
from flowtide.functions.timestamps import iso_utc_text, parse_event_time

REASONS = ["undecodable", "missing_field", "bad_ts", "bad_ip", "bad_port", "bad_counter"]

_DECODED_TYPES = {"string": StringType(), "int": IntegerType(), "long": LongType()}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message value into schema_id, the eight fields and ``error``.

    All message columns except ``value`` are kept.  ``error`` is
    'undecodable' (and the eight fields null) for a null, empty, truncated or
    otherwise corrupt value, including invalid UTF-8 in any string.  Text
    fields are returned exactly as decoded.
    """
    ship_by_value(avro_wire)
    passthrough = [c for c in messages.columns if c != "value"]
    keep = [messages.schema[c] for c in passthrough]
    decoded_fields = [StructField("schema_id", LongType())]
    decoded_fields += [StructField(n, _DECODED_TYPES[k]) for n, k in avro_wire.BODY_FIELDS]
    decoded_fields += [StructField("undecodable", BooleanType())]
    out_schema = StructType(keep + decoded_fields)
    decode = avro_wire.decode_batches
    raw = messages.mapInArrow(lambda it: decode(it, passthrough), out_schema)
    return raw.select(
        *passthrough,
        "schema_id",
        *[name for name, _ in avro_wire.BODY_FIELDS],
        F.when(F.col("undecodable"), F.lit("undecodable")).alias("error"),
    )


def _integer_text(value: Column) -> Column:
    """Whole number from an int column or from text of an optional sign and digits; else null."""
    text = value.cast("string")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def _typed(df: DataFrame) -> DataFrame:
    """Add the parsed values each check needs, computed once per record."""
    return df.select(
        "*",
        parse_event_time(F.col("ts_text")).alias("_ts"),
        _integer_text(F.col("src_port")).alias("_sp"),
        _integer_text(F.col("dst_port")).alias("_dp"),
        _integer_text(F.col("bytes")).alias("_b"),
        _integer_text(F.col("packets")).alias("_p"),
    )


def reject_reason() -> Column:
    """First failing reason of a typed record (see ``_typed``), or null when it becomes a flow.

    Order: undecodable, missing_field, bad_ts, bad_ip, bad_port, bad_counter.
    Ports and counters may arrive as numbers or as text.
    """
    missing = F.lit(False)
    for name in ["ts_text", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "bytes", "packets"]:
        missing = missing | F.col(name).isNull()
    port_bad = F.coalesce(~F.col("_sp").between(0, 65535), F.lit(True)) | F.coalesce(
        ~F.col("_dp").between(0, 65535), F.lit(True)
    )
    counter_bad = F.coalesce(F.col("_b") < 0, F.lit(True)) | F.coalesce(F.col("_p") < 0, F.lit(True))
    ip_bad = ~F.coalesce(is_ipv4(F.col("src_ip")) & is_ipv4(F.col("dst_ip")), F.lit(False))
    return (
        F.when(F.col("error").isNotNull(), "undecodable")
        .when(missing, "missing_field")
        .when(F.col("_ts").isNull(), "bad_ts")
        .when(ip_bad, "bad_ip")
        .when(port_bad, "bad_port")
        .when(counter_bad, "bad_counter")
    )


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``reason`` (null for an acceptable record) and the typed values to decoded records."""
    return _typed(decoded).withColumn("reason", reject_reason())


def accepted(classified: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Typed, normalised flows of records without a reject reason.

    ``ts`` is the text parsed as a UTC instant cut to milliseconds; text
    fields are unchanged; ports become int and counters bigint.
    """
    return classified.filter(F.col("reason").isNull()).select(
        *keep,
        F.col("_ts").alias("ts"),
        "src_ip",
        "dst_ip",
        F.col("_sp").cast("int").alias("src_port"),
        F.col("_dp").cast("int").alias("dst_port"),
        F.col("protocol").cast("string").alias("protocol"),
        F.col("_b").alias("bytes"),
        F.col("_p").alias("packets"),
    )


def split_rejects(classified: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """(typed flows, rejects with ``reason``) of classified records; ``keep`` columns ride along."""
    return accepted(classified, keep), rejected(classified, keep)


def stamp_ingest_time(df: DataFrame, at=None) -> DataFrame:
    """Add ``ingested_at``: the given instant, or the query clock, cut to milliseconds.

    In a streaming query the clock is the micro-batch's recorded time, so a
    replayed batch gets the same stamp.
    """
    if at is None:
        value = F.current_timestamp()
    else:
        if isinstance(at, str):
            at = dt.datetime.fromisoformat(at)
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.timezone.utc)
        value = F.lit(at.astimezone(dt.timezone.utc))
    return df.withColumn("ingested_at", F.date_trunc("millisecond", value))


def rejected(classified: DataFrame, keep: list[str]) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def flow_rejects(messages: DataFrame) -> DataFrame:
    """Every message that cannot become a stored flow, with its first reason."""
    return rejected(classify(decode_messages(messages)), ["topic", "partition", "offset"])


def accepted_flows(messages: DataFrame) -> DataFrame:
    """Typed flow of every message that passes validation, tied to its offset."""
    return accepted(classify(decode_messages(messages)), ["topic", "partition", "offset"])


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason per UTC day of broker time, with the day's share.

    One pass: each message is classified once; per-day message counts and
    per-(day, reason) reject counts come from the same aggregate.
    """
    classified = classify(decode_messages(messages)).select(F.to_date("timestamp").alias("day"), "reason")
    per = classified.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))
    days = per.groupBy("day").agg(F.sum("n").alias("messages"))
    return (
        per.filter(F.col("reason").isNotNull())
        .join(days, "day")
        .select(
            "day",
            "reason",
            F.col("n").alias("rejects"),
            F.col("messages").cast("bigint").alias("messages"),
            (F.col("n") / F.col("messages")).alias("share"),
        )
    )


def encode_messages(flows: DataFrame, schema_id: int = 1) -> DataFrame:
    """Flows to (key, value): key 'src-dst' as UTF-8, value a framed Avro record.

    ``ts`` is written as ISO text with milliseconds and 'Z'.  Built only from
    native expressions, so no row passes through Python.
    """
    header = avro_wire.frame_header(schema_id)
    body = avro_wire.encode_body(
        iso_utc_text(F.col("ts")),
        F.col("src_ip"),
        F.col("dst_ip"),
        F.col("src_port"),
        F.col("dst_port"),
        F.col("protocol"),
        F.col("bytes"),
        F.col("packets"),
    )
    return flows.select(
        F.encode(F.concat_ws("-", "src_ip", "dst_ip"), "UTF-8").alias("key"),
        F.concat(header, body).alias("value"),
    )


def export_json_lines(flows: DataFrame, topic: str | None = None) -> DataFrame:
    """One compact JSON object per flow in field order, optionally prefixed with the topic."""
    obj = F.to_json(
        F.struct(
            iso_utc_text(F.col("ts")).alias("ts"),
            "src_ip",
            "dst_ip",
            "src_port",
            "dst_port",
            "protocol",
            "bytes",
            "packets",
        )
    )
    line = obj if topic is None else F.concat(F.lit(f"[flow-agent] topic={topic} payload="), obj)
    return flows.select(line.alias("line"))


_AGENT_FIELDS = StructType(
    [StructField(n, StringType()) for n in ["ts", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "bytes", "packets"]]
)

AGENT_PREFIX = r"^\[flow-agent\] topic=\S+ payload="


def parse_agent_lines(lines: DataFrame) -> DataFrame:
    """Agent text lines to decoded-record columns (plus ``error``) ready for ``classify``.

    Surrounding white space is stripped and an optional
    '[flow-agent] topic=<topic> payload=' prefix removed; the rest must be
    one JSON object.  Fields are read by name as text, so numbers and digit
    strings both survive to the integer checks.
    """
    body = F.regexp_replace(F.trim(F.col("line"), F.lit(" \t\r\n\f\u000b")), AGENT_PREFIX, "")
    is_object = json_object(body).isNotNull()
    parsed = F.from_json(body, _AGENT_FIELDS)
    return lines.select(
        "*",
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("undecodable")).alias("error"),
        parsed.alias("_p"),
    ).select(
        *lines.columns,
        "error",
        F.col("_p.ts").alias("ts_text"),
        *[F.col(f"_p.{n}").alias(n) for n in ["src_ip", "dst_ip", "src_port", "dst_port", "protocol", "bytes", "packets"]],
    )


def agent_line_rejects(lines: DataFrame) -> DataFrame:
    """Agent lines that cannot become flows, with the first failing reason."""
    return rejected(classify(parse_agent_lines(lines)), ["agent", "line"])
