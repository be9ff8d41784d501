"""Vectorized Avro encoding of columns, one Arrow batch at a time."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cupel.schemas.record import FlatField, RecordSchema

_FLOAT_TYPES = {"float": "<f4", "double": "<f8"}


def encode(field_cols: Sequence[Column], schema: RecordSchema) -> Column:
    """Encode each row as an Avro body, given one column per field in schema order.

    Varints use the shortest encoding and NaNs are canonicalized. A null in a required field produces a null body.
    """
    fields = schema.fields

    @arrow_udf("binary")
    def encode_avro(*columns: pa.Array) -> pa.Array:
        return _concat(
            *(
                _encode_field(column, field)
                for column, field in zip(columns, fields, strict=True)
            )
        )

    return encode_avro(*field_cols)


def _encode_field(column: pa.Array, field: FlatField) -> pa.Array:
    encoded = _encode_values(column, field.kind)
    if field.required:
        return pc.if_else(column.is_valid(), encoded, None)
    null_tag, value_tag = _encode_varints(
        np.array([field.null_branch, 1 - field.null_branch])
    )
    return pc.if_else(column.is_valid(), _concat(value_tag, encoded), null_tag)


def _encode_values(column: pa.Array, avro_type: str) -> pa.Array:
    if avro_type in ("string", "bytes"):
        raw = column.cast(pa.binary()).fill_null(b"")
        return _concat(_encode_varints(pc.binary_length(raw).to_numpy()), raw)
    if avro_type in _FLOAT_TYPES:
        values = column.fill_null(0).to_numpy()
        return _encode_fixed_width(
            np.where(np.isnan(values), np.nan, values).astype(_FLOAT_TYPES[avro_type])
        )
    values = column.cast(pa.int64()).fill_null(0).to_numpy()
    return (
        _encode_fixed_width(values.astype(np.uint8))
        if avro_type == "boolean"
        else _encode_varints(values)
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    values = values.astype(np.int64)
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    max_bits = max(1, int(zigzag.max(initial=0)).bit_length())
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    write_mask = shifted > 0
    write_mask[:, 0] = True
    varint_bytes = shifted.astype(np.uint8) | ((shifted > 0x7F).view(np.uint8) << 7)
    return _build_binary_array(varint_bytes[write_mask], write_mask.sum(axis=1))


def _encode_fixed_width(values: np.ndarray) -> pa.Array:
    return _build_binary_array(
        values.view(np.uint8), np.full(len(values), values.itemsize)
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.pad(np.cumsum(lengths, dtype=np.int32), (1, 0))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _concat(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
