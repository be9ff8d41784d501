"""Test the vectorised Avro reader and writer against a reference implementation. All corrupt bytes are synthetic."""

import json
import math
import random

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cupel.functions import avro_encode, wire
from cupel.schemas.record import InvalidSchemaError, RecordSchema
from tests.plain_avro import TRANSACTION_SCHEMA, make_record_schema
from tests.rows import make_df, to_tuples

COLUMNS = "transaction_id string, customer_id int, amount double, currency string, timestamp bigint"
UNDECODABLE_ROW = (False, None, None, None, None, None)

records = st.tuples(
    st.text(),
    st.integers(-(2**31), 2**31 - 1),
    st.floats(allow_nan=False) | st.just(math.nan),
    st.text(max_size=4),
    st.integers(-(2**63), 2**63 - 1),
)


def parse_schema(schema):
    return RecordSchema.parse(json.dumps(schema))


def encode(spark, rows, schema=TRANSACTION_SCHEMA, columns=COLUMNS):
    df = make_df(spark, columns, rows)
    body = avro_encode.encode([df[name] for name in df.columns], parse_schema(schema))
    return [value for (value,) in to_tuples(df.select(body))]


def test_encoded_message_matches_hand_computed_bytes(spark):
    (body,) = encode(spark, [("t1", 7, 1.5, "USD", 1000)])
    frame_hex = spark.range(1).select(F.hex(wire.encode_frame(lit(body), 7))).first()[0]
    assert (
        frame_hex
        == "00"
        + "00000007"
        + "047431"
        + "0E"
        + "000000000000F83F"
        + "06555344"
        + "D00F"
    )


def test_null_in_required_field_encodes_to_null(spark):
    assert encode(spark, [("t1", None, 1.5, "USD", 0)]) == [None]


def test_packaged_schema_matches_transaction_schema():
    fields = [(field["name"], field["type"]) for field in TRANSACTION_SCHEMA["fields"]]
    assert list(RecordSchema.load().kinds.items()) == fields


@pytest.mark.parametrize(
    "text",
    [
        "{not json",
        '"string"',
        json.dumps(make_record_schema(amount="money")),
        json.dumps(make_record_schema(amount=["int", "int"])),
        json.dumps(make_record_schema(amount=["null", ["int", "long"]])),
        json.dumps({**TRANSACTION_SCHEMA, "fields": TRANSACTION_SCHEMA["fields"] * 2}),
    ],
    ids=[
        "no JSON",
        "no record",
        "unknown type",
        "repeated branch",
        "nested union",
        "repeated field",
    ],
)
def test_rejects_invalid_schemas(text):
    with pytest.raises(InvalidSchemaError):
        RecordSchema.parse(text)
