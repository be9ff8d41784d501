"""Message wire format: magic byte 0, a 4-byte unsigned big-endian schema id, then an Avro body."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, length, lit, substr, substring, when

MAGIC = b"\x00"
HEADER_BYTES = 5


def encode_frame(avro_body: Column, writer_schema_id: int) -> Column:
    """Build a message value by prepending the header for ``writer_schema_id`` to the body."""
    return concat(lit(MAGIC + writer_schema_id.to_bytes(4, "big")), avro_body)


def body(value: Column) -> Column:
    """Return the bytes after the header (empty if there are none), without validating the header."""
    return substr(value, lit(HEADER_BYTES + 1))


def magic_byte(value: Column) -> Column:
    """Return the first byte as an integer from 0 to 255, or null for an empty value."""
    return _read_unsigned_int(value, first=1, width=1).cast("int")


def has_magic_byte(value: Column) -> Column:
    """Check whether the value starts with the expected magic byte."""
    return substring(value, 1, 1) == lit(MAGIC)


def schema_id(value: Column) -> Column:
    """Read the schema id from bytes 2 to 5 without checking the magic byte. Null if the header is truncated."""
    return _read_unsigned_int(value, first=2, width=4)


def extract_schema_id(value: Column) -> Column:
    """Return the schema id if the header is valid, otherwise null."""
    return when(has_magic_byte(value), schema_id(value))


def _read_unsigned_int(value: Column, first: int, width: int) -> Column:
    decoded = conv(F.hex(substring(value, first, width)), 16, 10).cast("bigint")
    return when(length(value) >= first + width - 1, decoded)
