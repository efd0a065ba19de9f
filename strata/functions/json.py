"""Strict JSON handling on text columns, on Spark's variant type.

``try_parse_json`` alone ignores anything after the first value and
``json_array_length`` alone accepts single quotes; a text is strict JSON only when
both accept it as exactly one value. Duplicate keys, ``NaN``, trailing commas,
comments and single quotes are all rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a reply before parsing: ASCII and Unicode spaces.
EDGE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# A finite decimal number written as text, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# An integer written as text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?\d+\z"
# A calendar date written exactly as YYYY-MM-DD.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def strip_edges(c: Column) -> Column:
    """Text without white space at either end."""
    return F.regexp_replace(c, f"^{EDGE_SPACE}+|{EDGE_SPACE}+$", "")


def strict_json(c: Column) -> Column:
    """The parsed variant when ``c`` is exactly one strict JSON value, else null."""
    # Text after a closing bracket of its own hides from the first length, not from the second.
    one_value = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    then_another = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    return F.when(one_value & then_another, F.try_parse_json(c))


def variant_kind(v: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' for a variant, else null."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def field(obj: Column, key: str) -> Column:
    """The variant value of top-level ``key`` of an object (SQL null when the key is absent)."""
    return F.variant_get(obj, f"$.{key}", "variant")


def is_present(v: Column) -> Column:
    """True when the key exists, even if its JSON value is null."""
    return v.isNotNull()


def as_string(v: Column) -> Column:
    """A JSON string's text; null for any other kind."""
    return F.when(variant_kind(v) == "string", F.variant_get(v, "$", "string"))


def as_boolean(v: Column) -> Column:
    """A JSON true/false; null for any other kind (the string 'false' included)."""
    return F.when(variant_kind(v) == "boolean", F.variant_get(v, "$", "boolean"))


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def as_number(v: Column) -> Column:
    """A JSON number, or a JSON string holding only a finite decimal number, as double."""
    kind = variant_kind(v)
    text = as_string(v)
    return _finite(
        F.when(kind == "number", F.try_variant_get(v, "$", "double")).when(
            text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double")
        )
    )


def as_padded_integer(v: Column) -> Column:
    """Like ``as_integer``, but a JSON string may have white space around the number."""
    return as_integer(v, padded=True)


def as_integer(v: Column, padded: bool = False) -> Column:
    """A JSON integer, a JSON fraction truncated toward zero, or a JSON string of optional
    sign and digits, as int; null when none of these or out of range."""
    kind = variant_kind(v)
    text = F.regexp_replace(as_string(v), r"^\s+|\s+$", "") if padded else as_string(v)
    return F.when(kind == "number", F.try_variant_get(v, "$", "double").try_cast("int")).when(
        text.rlike(INTEGER_TEXT), text.try_cast("int")
    )


def as_date(v: Column) -> Column:
    """A JSON string of exactly the form YYYY-MM-DD naming a real date, else null."""
    text = as_string(v)
    parsed = F.when(text.rlike(DATE_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    return F.when(F.year(parsed) >= 1, parsed)
