"""Test column expressions on edge cases. The malformed frames and JSON lines are synthetic."""

import math
from datetime import date

from pyspark.sql.functions import col

from cupel.functions import clock, json_members, wire
from tests.rows import make_df, to_tuples


def evaluate(spark, spark_type, values, *expressions):
    return to_tuples(
        make_df(spark, f"x {spark_type}", zip(values)).select(*expressions)
    )


def test_splits_frame_header_without_validation(spark):
    x = col("x")
    expected = {
        None: (None, None, None, None),
        b"": (None, None, None, b""),
        b"\x00\x00\x00\x00": (0, None, None, b""),
        b"\x00\xff\xff\xff\xff": (0, 2**32 - 1, 2**32 - 1, b""),
        b"\xfe\x00\x00\x01\x05body": (254, 261, None, b"body"),
    }
    expressions = [
        wire.magic_byte(x),
        wire.schema_id(x),
        wire.extract_schema_id(x),
        wire.body(x),
    ]
    assert evaluate(spark, "binary", expected, *expressions) == list(expected.values())


def test_converts_millis_to_timestamps_without_inferring_units(spark):
    in_range = [
        0,
        -1,
        1_772_323_200,
        1_765_152_000_123,
        clock.FIRST_MILLIS,
        clock.LAST_MILLIS,
    ]
    out_of_range = [None, clock.FIRST_MILLIS - 1, clock.LAST_MILLIS + 1, 2**63 - 1]
    timestamps = evaluate(
        spark, "bigint", in_range + out_of_range, clock.from_millis(col("x"))
    )
    assert timestamps == [(millis * 1000,) for millis in in_range] + [(None,)] * len(
        out_of_range
    )


def test_dates_and_intervals_are_utc_and_round_down_before_epoch(spark):
    expressions = [clock.utc_date("x"), clock.interval_start("x", clock.HOUR)]
    assert evaluate(spark, "timestamp", [-1, 0, clock.DAY - 1], *expressions) == [
        (date(1969, 12, 31), -clock.HOUR),
        (date(1970, 1, 1), 0),
        (date(1970, 1, 1), 23 * clock.HOUR),
    ]


def test_members_are_null_unless_line_is_single_valid_json_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": {"a": 1}}']
    invalid = [
        None,
        "",
        "[{}]",
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},2',
        '{"a": 1}]',
        '{"a": 1, "a": 1}',
    ]
    parsed_df = json_members.with_json_members(
        make_df(spark, "line string", zip(valid + invalid)), "line"
    )
    assert [
        line
        for (line,) in to_tuples(
            parsed_df.where(col("members").isNotNull()).select("line")
        )
    ] == valid


def test_json_members_preserve_types(spark):
    expected = {
        '"1.5"': ("string", "1.5", None),
        '"\\u00e9\\n"': ("string", "é\n", None),
        "-15e-1": ("number", None, -1.5),
        "0.30000000000000004": ("number", None, 0.1 + 0.2),
        "1e400": ("number", None, float("inf")),
        '"Infinity"': ("string", "Infinity", None),
        "true": ("boolean", None, None),
        "null": ("null", None, None),
        "[1]": ("array", None, None),
        "{}": ("object", None, None),
    }
    lines = make_df(spark, "line string", [(f'{{"a": {text}}}',) for text in expected])
    readers = [json_members.json_type, json_members.as_string, json_members.as_number]
    members = json_members.with_json_members(lines, "line").select(
        *(read(col("members")["a"]) for read in readers)
    )
    assert to_tuples(members) == list(expected.values())
