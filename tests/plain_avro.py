"""Reference byte-by-byte Avro writer and reader that follow the specification, used to verify the vectorised ones."""

import io
import struct

TRANSACTION_SCHEMA = {
    "type": "record",
    "name": "Transaction",
    "fields": [
        {"name": "transaction_id", "type": "string"},
        {"name": "customer_id", "type": "int"},
        {"name": "amount", "type": "double"},
        {"name": "currency", "type": "string"},
        {"name": "timestamp", "type": "long"},
    ],
}

_STRUCT_FORMATS = {"float": "<f", "double": "<d"}


def make_record_schema(**fields: object) -> dict:
    return {
        "type": "record",
        "name": "Test",
        "fields": [
            {"name": name, "type": avro_type} for name, avro_type in fields.items()
        ],
    }


def encode_varint(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        encoded.append(zigzag % 128 + 128)
        zigzag //= 128
    return bytes([*encoded, zigzag])


def write(avro_type: object, value: object) -> bytes:
    """Encode a value as Avro. Records are tuples. Unions use the null branch for None, else the first non-null one."""
    if isinstance(avro_type, dict):
        return b"".join(
            write(field["type"], item)
            for field, item in zip(avro_type["fields"], value, strict=True)
        )
    if isinstance(avro_type, list):
        branch = next(
            index
            for index, name in enumerate(avro_type)
            if (name == "null") == (value is None)
        )
        return encode_varint(branch) + write(avro_type[branch], value)
    if avro_type in ("string", "bytes"):
        raw = value.encode() if isinstance(value, str) else value
        return encode_varint(len(raw)) + raw
    if avro_type in _STRUCT_FORMATS:
        return struct.pack(_STRUCT_FORMATS[avro_type], value)
    if avro_type == "boolean":
        return bytes([value])
    return b"" if avro_type == "null" else encode_varint(value)


def encode_framed(
    record: tuple, schema: dict = TRANSACTION_SCHEMA, schema_id: int = 1
) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + write(schema, record)


def read(schema: dict, body: bytes | None) -> dict | None:
    """Decode one record, ignoring trailing bytes. Return None if the body is missing or malformed."""
    try:
        return None if body is None else _read(schema, io.BytesIO(body))
    except (ValueError, OverflowError):
        return None


def _read(avro_type: object, stream: io.BytesIO) -> object:
    if isinstance(avro_type, dict):
        return {
            field["name"]: _read(field["type"], stream) for field in avro_type["fields"]
        }
    if isinstance(avro_type, list):
        return _read(
            avro_type[range(len(avro_type)).index(_read("long", stream))], stream
        )
    if avro_type in ("string", "bytes"):
        raw = _read_exact(stream, _read("long", stream))
        return raw.decode() if avro_type == "string" else raw
    if avro_type in _STRUCT_FORMATS:
        return struct.unpack(
            _STRUCT_FORMATS[avro_type],
            _read_exact(stream, struct.calcsize(_STRUCT_FORMATS[avro_type])),
        )[0]
    if avro_type == "boolean":
        return bool([b"\x00", b"\x01"].index(_read_exact(stream, 1)))
    return (
        None
        if avro_type == "null"
        else _read_varint(stream, 32 if avro_type == "int" else 64)
    )


def _read_varint(stream: io.BytesIO, bits: int) -> int:
    zigzag = 0
    for shift in range(0, bits, 7):
        (byte,) = _read_exact(stream, 1)
        zigzag += (byte % 128) << shift
        if byte < 128 and zigzag < 2**bits:
            return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
    raise ValueError("the varint overflows")


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    raw = stream.read(max(size, 0))
    if len(raw) != size:
        raise ValueError("the bytes run out, or a length is negative")
    return raw
