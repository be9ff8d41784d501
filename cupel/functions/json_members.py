"""Strict, typed access to the members of JSON objects.

``from_json`` coerces numbers to strings and accepts duplicate keys. This module instead parses each line once into
Spark's variant type, which preserves each member's JSON type.

The parser rejects duplicate keys in any object, including nested ones. It also rejects nesting of about 1,000 levels,
numbers with over 1,000 digits and keys with over 50,000 characters. A number with an exponent or with over 38 digits
is rounded to the nearest double.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    rint,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cupel.functions.structs import expand_struct_once

# Maps Spark variant type names to JSON types. Any other variant type is a number.
_VARIANT_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def with_json_members(
    df: DataFrame, json_col: str, member_names: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``members`` column: a struct of variants for ``member_names``, or a map of all members if none are given.

    The column is null unless the text is exactly one JSON object with no duplicate keys. Spark's parser ignores
    anything after the first value, so the text is wrapped in an array with its own hash as a trailing sentinel:
    any content after the object then either fails to parse or displaces the sentinel.
    """
    members_type = (
        f"struct<{', '.join(f'`{name}`: variant' for name in member_names)}>"
        if member_names
        else "map<string, variant>"
    )
    sentinel = xxhash64(json_col)
    wrapped = try_parse_json(
        concat(lit("["), json_col, lit(","), sentinel.cast("string"), lit("]"))
    )
    sentinel_matches = try_variant_get("sealed", "$[1]", "bigint") == sentinel
    members = when(sentinel_matches, try_variant_get("sealed", "$[0]", members_type))
    return df.withColumn("sealed", wrapped).select(
        *df.columns, expand_struct_once(struct(members.alias("members")))
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of an existing member: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_map = map_from_arrays(
        lit(list(_VARIANT_TYPES)), lit(list(_VARIANT_TYPES.values()))
    )
    return coalesce(
        type_map[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )


def as_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to the nearest double (infinity on overflow). Quoted numbers and other types yield null."""
    return when(json_type(value) == "number", value.try_cast("double"))


def as_whole_number(value: Column) -> Column:
    """Cast an integral JSON number below 2 ** 53 in magnitude to bigint. Other values yield null, never rounding."""
    number = as_number(value)
    has_fraction = (number != rint(number)) | to_json(value).rlike(
        r"\.[0-9]*[1-9][0-9]*$"
    )
    return when((F.abs(number) < 2.0**53) & ~has_fraction, number.try_cast("bigint"))
