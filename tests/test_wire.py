"""Wire format: frame header, Avro body, golden bytes, corrupt input."""

import datetime as dt

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowtide.functions import avro_wire
from flowtide.operators import messages

# Body of the record (2026-03-17T08:41:12Z, 192.0.2.44, 198.51.100.9, 51514, 8443, UDP, 73512, 61)
# as the Apache Avro Java library writes it, with ts passed as text.
GOLDEN_BODY = bytes.fromhex(
    "28323032362d30332d31375430383a34313a31325a143139322e302e322e3434183139382e35312e3130302e39f4a406f6830106554450d0fc087a"
)
GOLDEN_FIELDS = ("2026-03-17T08:41:12Z", "192.0.2.44", "198.51.100.9", 51514, 8443, "UDP", 73512, 61)

MSG_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _messages(spark, values):
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 4, 10), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def _decode(spark, values):
    return {r["offset"]: r for r in messages.decode_messages(_messages(spark, values)).collect()}


def _fields(row):
    return (row["ts_text"], row["src_ip"], row["dst_ip"], row["src_port"], row["dst_port"], row["protocol"], row["bytes"], row["packets"])


def test_golden_body_encodes_byte_for_byte(spark):
    df = spark.createDataFrame([GOLDEN_FIELDS], "ts string, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint")
    body = df.select(avro_wire.encode_body(*[F.col(c) for c in df.columns]).alias("b")).first()["b"]
    assert bytes(body) == GOLDEN_BODY


def test_framed_and_bare_forms_decode_alike(spark):
    framed = {sid: b"\x00" + sid.to_bytes(4, "big") + GOLDEN_BODY for sid in (0, 1, 7, 4294967295)}
    values = [GOLDEN_BODY] + list(framed.values())
    out = _decode(spark, values)
    assert out[0]["schema_id"] is None
    assert [out[i]["schema_id"] for i in range(1, 5)] == [0, 1, 7, 4294967295]
    for row in out.values():
        assert row["error"] is None
        assert _fields(row) == GOLDEN_FIELDS


def test_every_proper_prefix_is_undecodable(spark):
    prefixes = [GOLDEN_BODY[:n] for n in range(len(GOLDEN_BODY))]
    out = _decode(spark, prefixes + [None])
    assert all(r["error"] == "undecodable" for r in out.values())
    assert all(_fields(r) == (None,) * 8 for r in out.values())


def test_corrupt_bodies_are_undecodable(spark):
    # Deliberately corrupted bodies, made up for this test.
    negative_len = b"\x01" + GOLDEN_BODY[1:]
    overlong = b"\x7e" + GOLDEN_BODY[1:]
    bad_utf8 = b"\x04\xc3\x28" + GOLDEN_BODY[21:]
    big_port = GOLDEN_BODY[:45] + b"\xff\xff\xff\xff\x7f" + GOLDEN_BODY[48:]
    out = _decode(spark, [b"", negative_len, overlong, bad_utf8, big_port, b"\x05" * 3])
    assert [out[i]["error"] for i in range(6)] == ["undecodable"] * 6


def test_trailing_bytes_after_packets_are_ignored(spark):
    out = _decode(spark, [GOLDEN_BODY + b"\x99\x98"])
    assert out[0]["error"] is None and _fields(out[0]) == GOLDEN_FIELDS


def test_empty_ts_bare_record_is_read_as_framed(spark):
    body = b"\x00" + GOLDEN_BODY[21:]
    out = _decode(spark, [body])
    assert out[0]["schema_id"] is not None


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(text, text, text, st.integers(-(2**31), 2**31 - 1), st.integers(-(2**31), 2**31 - 1), text,
                  st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1)),
        min_size=1,
        max_size=8,
    )
)
def test_encode_then_decode_round_trips(spark, records):
    schema = "ts string, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint"
    df = spark.createDataFrame(records, schema)
    framed = df.select(F.concat(avro_wire.frame_header(9), avro_wire.encode_body(*[F.col(c) for c in df.columns])).alias("value"))
    values = [bytes(r["value"]) for r in framed.collect()]
    out = _decode(spark, values)
    assert [(_fields(out[i]), out[i]["schema_id"]) for i in range(len(records))] == [(tuple(r), 9) for r in records]


def test_decode_batch_handles_sliced_arrays():
    arr = pa.array([b"junk", GOLDEN_BODY, None, GOLDEN_BODY], type=pa.binary()).slice(1)
    out = avro_wire.decode_batch(arr)
    assert out["undecodable"].to_pylist() == [False, True, False]
    assert out["src_ip"].to_pylist() == ["192.0.2.44", None, "192.0.2.44"]


def test_publish_key_and_value(spark):
    flows = spark.createDataFrame(
        [(dt.datetime(2026, 3, 17, 8, 41, 12, tzinfo=dt.timezone.utc), "192.0.2.44", "198.51.100.9", 51514, 8443, "UDP", 73512, 61)],
        "ts timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint",
    )
    row = messages.encode_messages(flows, schema_id=1).first()
    assert bytes(row["key"]) == b"192.0.2.44-198.51.100.9"
    value = bytes(row["value"])
    assert value[:5] == b"\x00\x00\x00\x00\x01"
    decoded = _decode(spark, [value])[0]
    assert decoded["ts_text"] == "2026-03-17T08:41:12.000Z"
    assert _fields(decoded)[1:] == GOLDEN_FIELDS[1:]


def test_frame_header_rejects_out_of_range_ids():
    with pytest.raises(ValueError):
        avro_wire.frame_header(2**32)


def _decode_one(value):
    """Plain per-record reading of a framed or bare body, for comparison only."""
    if not value:
        return None, None
    schema_id, pos = None, 0
    if len(value) >= 5 and value[0] == 0:
        schema_id, pos = int.from_bytes(value[1:5], "big"), 5

    def varint(p):
        acc = 0
        for k in range(10):
            if p + k >= len(value):
                raise ValueError("truncated")
            b = value[p + k]
            if k == 9 and b > 1:
                raise ValueError("too long")
            acc |= (b & 0x7F) << (7 * k)
            if not b & 0x80:
                return (acc >> 1) ^ -(acc & 1), p + k + 1
        raise ValueError("too long")

    out = []
    try:
        for _, kind in avro_wire.BODY_FIELDS:
            v, pos = varint(pos)
            if kind == "string":
                if v < 0 or pos + v > len(value):
                    raise ValueError("length")
                out.append(value[pos:pos + v].decode("utf-8"))
                pos += v
            else:
                if kind == "int" and not -(2**31) <= v < 2**31:
                    raise ValueError("int range")
                out.append(v)
    except (ValueError, UnicodeDecodeError):
        return schema_id, None
    return schema_id, tuple(out)


def test_every_bundled_message_decodes_like_a_plain_reader(spark, sf01):
    from flowtide.sources.tables import read_table

    msgs = read_table(spark, sf01, "flow_messages")
    got = {(r["partition"], r["offset"]): r for r in messages.decode_messages(msgs).collect()}
    raw = {(r["partition"], r["offset"]): r["value"] for r in msgs.select("partition", "offset", "value").collect()}
    assert len(got) == len(raw)
    for key, value in raw.items():
        schema_id, fields = _decode_one(bytes(value) if value is not None else None)
        row = got[key]
        assert row["schema_id"] == schema_id, key
        if fields is None:
            assert row["error"] == "undecodable" and _fields(row) == (None,) * 8, key
        else:
            assert row["error"] is None and _fields(row) == fields, key
