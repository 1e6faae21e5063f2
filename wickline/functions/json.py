"""Typed checks on JSON members.

Messages are parsed with ``from_json`` into ``variant`` members, which keep
the JSON type of each value (string, integer, decimal, double, null) while
tolerating non-standard tokens such as ``NaN``.  These helpers turn a variant
member into a type test or a typed value, all as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# A decimal number written as a string: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_STRING = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DIGIT_STRING = r"^[0-9]+\z"


def json_options() -> dict:
    return {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def vtype(v: Column) -> Column:
    """Variant type name such as STRING, BIGINT, DECIMAL(5,2), DOUBLE, VOID."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == F.lit("STRING"), F.lit(False))


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_bigint(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_json_object_text(text: Column, parsed_corrupt: Column) -> Column:
    """Text parsed cleanly as one JSON object, surrounding white space allowed.

    ``from_json`` flags cut-off text, arrays and a leading byte-order mark as
    corrupt, but stops reading after the first object.  A text whose only
    closing brace is its last character can't go on behind the object.  Others
    are read again, once as the only element of a list and once as the member
    of an object: the first lets only a bracket follow, the second only a brace.
    """
    t = F.trim(text, F.lit(" \t\r\n"))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<variant>", options)
    member = F.from_json(F.concat(F.lit('{"x":'), t, F.lit("}")), f"x variant, {CORRUPT} string", json_options())
    alone = F.coalesce((F.size(listed) == 1) & member[CORRUPT].isNull(), F.lit(False))
    return (
        text.isNotNull()
        & F.is_valid_utf8(text)
        & parsed_corrupt.isNull()
        & t.startswith("{")
        & t.endswith("}")
        & F.when(F.instr(t, "}") == F.length(t), F.lit(True)).otherwise(alone)
    )
