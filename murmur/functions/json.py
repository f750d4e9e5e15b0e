"""Strict typing of JSON message fields on top of Spark's Variant type.

``from_json`` is lenient: it turns a JSON number into text for a string field,
so it cannot tell ``"5"`` from ``5``. Parsing once into a Variant keeps the JSON
type of each field, which lets the decoders demand, for example, an integer
timestamp and a string event type. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of JSON integers that fit in 64 bits.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Largest epoch second whose instant still fits in a microsecond timestamp.
MAX_EPOCH_SECOND = 9_223_372_036_854


def parse_wrapped(value: Column) -> Column:
    """Binary message value -> Variant list of the value and its hash; null for null, invalid UTF-8 or bad JSON.

    The parser ignores what follows a complete value. The hash stands after the value, so text left over
    keeps it from its place, and no message can bring the hash of itself along.
    """
    wrapped = F.concat(F.lit("["), value.cast("string"), F.lit(","), F.xxhash64(value).cast("string"), F.lit("]"))
    return F.when(F.is_valid_utf8(value), F.try_parse_json(wrapped))


def unwrap(parsed: Column, value: Column) -> Column:
    """The value of a wrapped list, or null when anything but blanks follows it in the message."""
    ended = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(value)
    return F.when(ended, F.try_variant_get(parsed, "$[0]", "variant"))


def field(v: Column, name: str) -> Column:
    """The sub-Variant of one top-level field (null when absent or v is no object)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def json_type(v: Column, name: str) -> Column:
    """Variant type name of one field: 'STRING', 'BIGINT', 'VOID' (JSON null), ..."""
    return F.schema_of_variant(field(v, name))


def is_integer(v: Column, name: str) -> Column:
    """True when the field is a JSON integer within 64 bits."""
    return F.coalesce(json_type(v, name).isin(*INTEGER_TYPES), F.lit(False))


def is_string(v: Column, name: str) -> Column:
    """True when the field is a JSON string (the empty string counts)."""
    return F.coalesce(json_type(v, name) == "STRING", F.lit(False))


def integer_field(v: Column, name: str) -> Column:
    """The field as bigint when it is a JSON integer, else null."""
    return F.when(is_integer(v, name), F.variant_get(v, f"$['{name}']", "bigint"))


def string_field(v: Column, name: str) -> Column:
    """The field as text when it is a JSON string, else null."""
    return F.when(is_string(v, name), F.variant_get(v, f"$['{name}']", "string"))


def in_timestamp_range(epoch: Column) -> Column:
    return epoch.between(-MAX_EPOCH_SECOND, MAX_EPOCH_SECOND)
