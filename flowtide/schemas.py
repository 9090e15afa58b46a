"""Fixed schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    DateType,
    StructType,
    TimestampType,
)

# The eight fields of a flow record, in wire order.
FLOW_FIELDS = ["ts", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "bytes", "packets"]

FLOW = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("src_ip", StringType()),
        StructField("dst_ip", StringType()),
        StructField("src_port", IntegerType()),
        StructField("dst_port", IntegerType()),
        StructField("protocol", StringType()),
        StructField("bytes", LongType()),
        StructField("packets", LongType()),
    ]
)

STORED_FLOW = StructType(FLOW.fields + [StructField("ingested_at", TimestampType())])

RAW_FLOW = StructType(STORED_FLOW.fields + [StructField("batch_id", LongType())])

MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

TALKER_ROLLUP = StructType(
    [
        StructField("src_ip", StringType()),
        StructField("total_bytes", LongType()),
        StructField("total_packets", LongType()),
        StructField("last_seen", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)

MINUTE_ROLLUP = StructType(
    [
        StructField("minute", TimestampType()),
        StructField("total_bytes", LongType()),
        StructField("total_packets", LongType()),
        StructField("batch_id", LongType()),
    ]
)

DAILY_ROLLUP = StructType([StructField("day", DateType()), *TALKER_ROLLUP.fields])

AGENT_LINE = StructType([StructField("agent", StringType()), StructField("line", StringType())])

SERVICE_LOG = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("container_name", StringType()),
        StructField("log_stream", StringType()),
        StructField("line", StringType()),
    ]
)

API_REQUEST = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("method", StringType()),
        StructField("path", StringType()),
        StructField("query_string", StringType()),
        StructField("status_code", IntegerType()),
        StructField("latency_s", DoubleType()),
    ]
)

PACKET = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("src_ip", StringType()),
        StructField("dst_ip", StringType()),
        StructField("src_port", IntegerType()),
        StructField("dst_port", IntegerType()),
        StructField("protocol", StringType()),
        StructField("packet_bytes", IntegerType()),
    ]
)

GEO_RANGE = StructType(
    [
        StructField("range_id", LongType()),
        StructField("ip_from", LongType()),
        StructField("ip_to", LongType()),
        StructField("cidr", StringType()),
        StructField("region", StringType()),
        StructField("country", StringType()),
    ]
)

REJECT = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("reason", StringType()),
    ]
)

TABLES = {
    "network_metrics": RAW_FLOW,
    "flow_messages": MESSAGE,
    "agent_lines": AGENT_LINE,
    "talker_rollup": TALKER_ROLLUP,
    "minute_rollup": MINUTE_ROLLUP,
    "service_logs": SERVICE_LOG,
    "api_requests": API_REQUEST,
    "packet_captures": PACKET,
    "geo_ranges": GEO_RANGE,
}
