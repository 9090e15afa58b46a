"""The flow record's wire format: an optional 5-byte frame and an Avro binary body.

Decoding runs on executors over whole Arrow record batches with numpy: each
of the eight fields is read for every row of the batch at once, so the
Python cost is per field, not per row.  Every length is bounds-checked and a
corrupt message only sets its own ``error``; a task never fails on bad
input.

Encoding needs no Python at all: zigzag varints and the frame header are
built from native column expressions (see ``encode_value``).

Body layout (Avro binary, fields in order): ts, src_ip, dst_ip as strings;
src_port, dst_port as int; protocol as string; bytes, packets as long.
Integers are zigzag varints; a string is a varint byte length then UTF-8.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, kind) of the body fields in wire order.
BODY_FIELDS = [
    ("ts_text", "string"),
    ("src_ip", "string"),
    ("dst_ip", "string"),
    ("src_port", "int"),
    ("dst_port", "int"),
    ("protocol", "string"),
    ("bytes", "long"),
    ("packets", "long"),
]
STRING_FIELDS = [n for n, k in BODY_FIELDS if k == "string"]

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _read_varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Read one zigzag varint per row at ``pos``; returns (value int64, new pos, ok)."""
    n = pos.shape[0]
    acc = np.zeros(n, dtype=np.uint64)
    done = np.zeros(n, dtype=bool)
    used = np.zeros(n, dtype=np.int64)
    ok = ok.copy()
    last = max(data.shape[0] - 1, 0)
    for k in range(10):
        p = pos + k
        active = ok & ~done
        inside = p < end
        ok &= ~(active & ~inside)  # ran past the end: truncated
        active &= inside
        if not active.any():
            break
        byte = data[np.minimum(p, last)].astype(np.uint64) if data.shape[0] else np.zeros(n, np.uint64)
        if k == 9:
            ok &= ~(active & (byte > 1))  # more than 64 bits
        acc = np.where(active, acc | ((byte & np.uint64(0x7F)) << np.uint64(7 * k)), acc)
        finished = active & ((byte & np.uint64(0x80)) == 0)
        used = np.where(finished, k + 1, used)
        done |= finished
    ok &= done
    zig = (acc >> np.uint64(1)) ^ (np.uint64(0) - (acc & np.uint64(1)))
    return zig.view(np.int64), pos + used, ok


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Binary array of data[start:start+length] per row, null where not ``keep``."""
    n = start.shape[0]
    lens = np.where(keep, length, 0).astype(np.int64)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        idx = np.arange(total, dtype=np.int64) + np.repeat(np.where(keep, start, 0) - offsets[:-1], lens)
        body = data[idx]
    else:
        body = np.zeros(0, dtype=np.uint8)
    validity = pa.py_buffer(np.packbits(keep, bitorder="little"))
    return pa.Array.from_buffers(
        pa.large_binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(body)], null_count=int(n - keep.sum())
    )


def _utf8_ok(data: np.ndarray, start: np.ndarray, length: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Rows whose string bytes are valid UTF-8 (rows not kept count as valid).

    One array-level cast checks the whole batch; only where it fails, the rows
    with bytes beyond ASCII are checked one by one.
    """
    good = np.ones(len(keep), dtype=bool)
    try:
        _gather(data, start, length, keep).cast(pa.large_string())
        return good
    except (pa.ArrowInvalid, UnicodeDecodeError):
        pass
    beyond = np.concatenate(([0], np.cumsum(data > 127)))
    start = np.where(keep, start, 0)
    end = start + np.where(keep, length, 0)
    for i in np.flatnonzero(beyond[start] != beyond[end]):
        try:
            data[start[i] : end[i]].tobytes().decode("utf-8")
        except UnicodeDecodeError:
            good[i] = False
    return good


def decode_batch(values: pa.Array) -> dict[str, pa.Array]:
    """Decode a batch of message values into schema_id, the eight fields and ``undecodable``.

    A value is framed when it has at least 5 bytes and starts with byte 0:
    bytes 2-5 are the big-endian unsigned schema id.  Invalid UTF-8 in any
    string makes the message undecodable, and all eight fields of an
    undecodable message are null.
    """
    values = values.cast(pa.large_binary())
    n = len(values)
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64, count=n + 1, offset=values.offset * 8)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = values.is_valid().to_numpy(zero_copy_only=False)
    start = offsets[:-1].astype(np.int64)
    end = offsets[1:].astype(np.int64)
    size = end - start
    last = max(data.shape[0] - 1, 0)

    def at(i):
        return data[np.minimum(i, last)].astype(np.int64) if data.shape[0] else np.zeros(n, np.int64)

    framed = valid & (size >= 5) & (at(start) == 0)
    schema_id = (at(start + 1) << 24) | (at(start + 2) << 16) | (at(start + 3) << 8) | at(start + 4)
    ok = valid & (size > 0)
    pos = start + np.where(framed, 5, 0)

    out: dict[str, pa.Array] = {}
    spans = {}
    numbers = {}
    for name, kind in BODY_FIELDS:
        value, pos, ok = _read_varints(data, pos, end, ok)
        if kind == "string":
            ok &= (value >= 0) & (value <= end - pos)
            spans[name] = (pos.copy(), np.where(ok, value, 0))
            pos = pos + np.where(ok, value, 0)
        else:
            if kind == "int":
                ok &= (value >= INT32_MIN) & (value <= INT32_MAX)
            numbers[name] = (value, kind)
    for name in STRING_FIELDS:
        s, length = spans[name]
        ok &= _utf8_ok(data, s, length, ok)
    for name in STRING_FIELDS:
        s, length = spans[name]
        out[name] = _gather(data, s, length, ok).cast(pa.large_string())
    for name, (value, kind) in numbers.items():
        arr_type = pa.int32() if kind == "int" else pa.int64()
        out[name] = pa.array(value.astype(np.int32 if kind == "int" else np.int64), type=arr_type, mask=~ok)
    out["schema_id"] = pa.array(schema_id, type=pa.int64(), mask=~framed)
    out["undecodable"] = pa.array(~ok, type=pa.bool_())
    return out


def decode_batches(batches, passthrough: list[str]):
    """mapInArrow body: decode ``value`` and carry the ``passthrough`` columns along."""
    for batch in batches:
        decoded = decode_batch(batch.column("value"))
        columns = [batch.column(c) for c in passthrough]
        names = list(passthrough)
        for name in ["schema_id"] + [f for f, _ in BODY_FIELDS] + ["undecodable"]:
            columns.append(decoded[name])
            names.append(name)
        yield pa.RecordBatch.from_arrays(columns, names=names)


# ---------------------------------------------------------------- encoding


def varint_hex(value: Column) -> Column:
    """Hex text of the zigzag varint encoding of a long (1 to 10 bytes).

    The lambda names the number, so it is computed and planned once and not for every byte.
    """
    v = value.cast("long")
    parts = []
    for k in range(10):
        more = f"if(shiftrightunsigned(z, {7 * k + 7}) != 0, 128, 0)" if k < 9 else "0"  # shifts are taken mod 64
        byte = f"lpad(hex(shiftrightunsigned(z, {7 * k}) & 127 | {more}), 2, '0')"
        parts.append(f"if(shiftrightunsigned(z, {7 * k}) != 0, {byte}, '')" if k else byte)
    zigzag = F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))
    return F.call_function("transform", F.array(zigzag), F.expr(f"z -> concat({', '.join(parts)})"))[0]


def avro_string(text: Column) -> Column:
    """Avro binary string: varint byte length then UTF-8 bytes."""
    raw = F.encode(text, "UTF-8")
    return F.concat(F.unhex(varint_hex(F.octet_length(raw))), raw)


def avro_long(value: Column) -> Column:
    return F.unhex(varint_hex(value))


def frame_header(schema_id: int) -> Column:
    """Byte 0 then the schema id as 4-byte big-endian unsigned."""
    if not 0 <= int(schema_id) <= 0xFFFFFFFF:
        raise ValueError("schema id must fit in 32 unsigned bits")
    return F.unhex(F.lit("00" + format(int(schema_id), "08x")))


def encode_body(ts_text: Column, src_ip: Column, dst_ip: Column, src_port: Column, dst_port: Column,
                protocol: Column, bytes_: Column, packets: Column) -> Column:
    return F.concat(
        avro_string(ts_text),
        avro_string(src_ip),
        avro_string(dst_ip),
        avro_long(src_port),
        avro_long(dst_port),
        avro_string(protocol),
        avro_long(bytes_),
        avro_long(packets),
    )
