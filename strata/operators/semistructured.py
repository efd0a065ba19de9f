"""JSON parameter extraction from free-text model replies, one status per row.

Two extraction rules are offered:

* ``extract_json_outer``: parse the trimmed text; if that fails, parse from the first
  ``{`` to the last ``}``. Valid JSON that is not an object is ``not_object`` with no
  fallback. Statuses: ``ok``, ``not_object``, ``malformed``, ``no_object``.
* ``extract_json_fenced``: take the object inside a json code fence, else the first
  brace pair, else the whole text, and parse only that candidate (``ok`` or
  ``malformed``).

Validation then turns the parsed object into typed parameters: each field either
falls back to its own default, or any failed numeric conversion resets the whole
record. Everything is built-in expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import json as J

OUTER_BRACES = r"(?s)\{.*\}"
FENCED_OBJECT = r"(?sU)```json\s*(\{.*?\})\s*```"
FIRST_BRACE_PAIR = r"(?s)\{.*?\}"


def extract_json_outer(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``status``, ``object_text`` and ``key_count`` (top-level keys) to ``df``."""
    trimmed = J.strip_edges(F.col(text_col))
    whole = J.strict_json(trimmed)
    candidate = F.regexp_extract(trimmed, OUTER_BRACES, 0)
    braced = J.strict_json(candidate)
    status = (
        F.when(whole.isNotNull(), F.when(J.variant_kind(whole) == "object", "ok").otherwise("not_object"))
        .when(candidate == "", "no_object")
        .when(J.variant_kind(braced) == "object", "ok")
        .otherwise("malformed")
    )
    out = df.withColumn("status", status).withColumn(
        "object_text",
        F.when(F.col("status") == "ok", F.when(whole.isNotNull(), trimmed).otherwise(candidate)),
    )
    return out.withColumn("key_count", F.size(F.json_object_keys("object_text")).cast("int")).withColumn(
        "key_count", F.when(F.col("status") == "ok", F.col("key_count"))
    )


def extract_json_fenced(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``status``, ``candidate_text`` and ``value_type`` to ``df``.

    Only one candidate is parsed, so an unfenced nested object is malformed and a
    bare array is ``ok`` with ``value_type`` 'array'.
    """
    text = F.col(text_col)
    fenced = F.regexp_extract(text, FENCED_OBJECT, 1)
    pair = F.regexp_extract(text, FIRST_BRACE_PAIR, 0)
    candidate = F.when(fenced != "", fenced).when(pair != "", pair).otherwise(text)
    out = df.withColumn("_candidate", candidate).withColumn("_value", J.strict_json(F.col("_candidate")))
    ok = F.col("_value").isNotNull()
    return out.select(
        *df.columns,
        F.when(ok, "ok").otherwise("malformed").alias("status"),
        F.when(ok, F.col("_candidate")).alias("candidate_text"),
        F.when(ok, J.variant_kind(F.col("_value"))).alias("value_type"),
    )


@dataclass(frozen=True)
class Param:
    """One parameter: its JSON key, output type, default and converter (variant -> value or null)."""

    name: str
    default: object
    convert: Callable[[Column], Column]
    sql_type: str
    numeric: bool = False  # a failed conversion of a numeric field may reset the record


def _default(p: Param) -> Column:
    return (p.default if isinstance(p.default, Column) else F.lit(p.default)).cast(p.sql_type)


def validate_fields(obj: Column, params: Sequence[Param], ok: Column) -> tuple[dict[str, Column], Column]:
    """Each field takes its converted value or, failing that, its own default.

    Returns the typed columns and a ``defaulted`` array naming, in parameter order, the
    fields that took their default. When ``ok`` is false every field is defaulted.
    """
    values: dict[str, Column] = {}
    flags = []
    for p in params:
        converted = F.when(ok, p.convert(J.field(obj, p.name))).cast(p.sql_type)
        values[p.name] = F.coalesce(converted, _default(p))
        flags.append(F.when(converted.isNull(), F.lit(p.name)))
    return values, F.filter(F.array(*flags), lambda x: x.isNotNull())


def validate_record(
    obj: Column, params: Sequence[Param], ok: Column, required: Sequence[str] = ()
) -> tuple[dict[str, Column], Column]:
    """A missing key takes its own default; any present numeric field that fails its
    conversion, or any missing ``required`` key, resets all fields to their defaults.

    Returns the typed columns and a ``was_reset`` flag.
    """
    fails = []
    converted: dict[str, Column] = {}
    for p in params:
        raw = J.field(obj, p.name)
        conv = p.convert(raw).cast(p.sql_type)
        converted[p.name] = conv
        if p.numeric:
            fails.append(J.is_present(raw) & conv.isNull())
        if p.name in required:
            fails.append(~J.is_present(raw) | conv.isNull())
    failed = F.lit(False)
    for f in fails:
        failed = failed | F.coalesce(f, F.lit(True))
    reset = ~F.coalesce(ok, F.lit(False)) | failed
    values = {
        p.name: F.when(reset, _default(p)).otherwise(F.coalesce(converted[p.name], _default(p)))
        for p in params
    }
    return values, F.when(ok, failed).otherwise(F.lit(False))


def parsed_object(object_text: Column) -> Column:
    """The variant of an already validated object text."""
    return F.try_parse_json(object_text)
