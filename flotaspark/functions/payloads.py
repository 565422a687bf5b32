"""Parsing of logged request bodies (JSON text) into typed columns.

Bodies are parsed once into a VARIANT with ``try_parse_json``. ``with_fields``
then extracts each wanted member once, in its own projection, together with
its JSON type and its text, integer and double views. The conversion rules
below are small expressions over those columns, so the generated code stays
compact (no member is re-extracted inside CASE branches):

* ``int_like``: a JSON integer, a JSON float truncated toward zero, or text of
  an optional sign and digits with surrounding white space; it must fit a
  64-bit id.
* ``int_or_digits``: a JSON integer or such digit text (floats rejected).
* ``whole_number``: a JSON number without a fraction (7.0 is 7) or such digit text.
* ``decimal_like``: a JSON number, or text holding a decimal number, NaN and
  infinities included.
* ``device_time``: a JSON string which, trimmed, has at least 14 characters
  whose first 14 are a valid ``yyyyMMddHHmmss`` time, read as UTC.

A member of any other JSON type, a missing member or a failed conversion
gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flotaspark.functions.text import col_of

# Substitute character that trackers append to their messages.
TRACKER_TRAILER = "\x1a"
# Name of the parsed-body column added by ``with_fields``.
BODY = "_body"

_WS = "[\\s\\x1c-\\x1f]"
_TRIM = f"(?U)^{_WS}+|{_WS}+$"
_DIGITS = f"(?U)^{_WS}*[+-]?[0-9]+{_WS}*$"
_DECIMAL = (f"(?iU)^{_WS}*[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)(e[+-]?[0-9]+)?"
            f"|nan|inf|infinity){_WS}*$")
# A bare NaN or Infinity token as a member value, which strict JSON lacks. What comes
# before it is read string by string, so that a token inside a text value is no match.
_BARE = "\\s*(?:-?Infinity|NaN)\\s*[,}]"
_BARE_NONFINITE = (f'\\G((?:[^":]++|"(?:[^"\\\\]++|\\\\.)*+"|:(?!{_BARE}))*+:\\s*)'
                   "(-?Infinity|NaN)")
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, newlines included."""
    return F.regexp_replace(col_of(c), _TRIM, "")


def parse_body(body: Column | str) -> Column:
    """VARIANT of a JSON object body; NULL when it is not one JSON object.

    The tracker's 0x1A bytes are dropped first. In a body that is no JSON only
    because of bare NaN / Infinity member values, these are read as the text
    'NaN' / 'Infinity'.
    """
    cleaned = F.translate(col_of(body), TRACKER_TRAILER, "")
    repaired = F.regexp_replace(cleaned, _BARE_NONFINITE, '$1"$2"')
    v = F.coalesce(F.try_parse_json(cleaned), F.try_parse_json(repaired))
    return F.when(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), v)


def with_fields(df: DataFrame, body: str, keys: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus, per member ``k`` of the JSON body: ``_t_k`` (JSON type:
    'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'VOID' for null,
    'OBJECT<…>', 'ARRAY<…>'; NULL when absent), ``_s_k`` (text rendering of a
    scalar), ``_i_k`` (BIGINT view of a number) and ``_d_k`` (DOUBLE view), and
    ``_body`` (the VARIANT, NULL unless the body is one JSON object)."""
    parsed = df.select(*keep, parse_body(body).alias(BODY))
    members = parsed.select(*keep, BODY, *[F.variant_get(BODY, f"$.{k}", "variant").alias(f"_x_{k}")
                                         for k in keys])
    views = []
    for k in keys:
        x = F.col(f"_x_{k}")
        views += [F.schema_of_variant(x).alias(f"_t_{k}"),
                  F.try_variant_get(x, "$", "string").alias(f"_s_{k}"),
                  F.try_variant_get(x, "$", "bigint").alias(f"_i_{k}"),
                  F.try_variant_get(x, "$", "double").alias(f"_d_{k}")]
    return members.select(*keep, BODY, *views)


def is_object() -> Column:
    return F.col(BODY).isNotNull()


def json_type(k: str) -> Column:
    return F.col(f"_t_{k}")


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("FLOAT", "DOUBLE")


def text_of(k: str) -> Column:
    """Member ``k`` when it is a JSON string, else NULL."""
    return F.when(json_type(k) == "STRING", F.col(f"_s_{k}"))


def as_text(k: str) -> Column:
    """Member ``k`` rendered as text whatever its scalar type (JSON null -> NULL)."""
    return F.when(json_type(k) != "VOID", F.col(f"_s_{k}"))


def digits_value(text: Column) -> Column:
    """BIGINT of text holding an optional sign and digits with white space around."""
    return F.when(text.rlike(_DIGITS), strip_ws(text).try_cast("bigint"))


def decimal_value(text: Column) -> Column:
    """DOUBLE of text holding a decimal number (NaN and infinities accepted)."""
    return F.when(text.rlike(_DECIMAL), strip_ws(text).try_cast("double"))


# 2**63 as a double. A double at or beyond it does not fit a 64-bit id, but its
# cast to BIGINT saturates instead of failing, so doubles are bounded first;
# integer and decimal members fail their cast on overflow by themselves.
_LONG_LIMIT = 9.223372036854775807e18


def int_like(k: str) -> Column:
    t = json_type(k)
    d = F.col(f"_d_{k}")
    fits = ~t.isin("FLOAT", "DOUBLE") | ((d >= F.lit(-_LONG_LIMIT)) & (d < F.lit(_LONG_LIMIT)))
    return (F.when(_is_number(t) & fits, F.col(f"_i_{k}"))
            .when(t == "STRING", digits_value(F.col(f"_s_{k}"))))


def int_or_digits(k: str) -> Column:
    t = json_type(k)
    return (F.when(t.isin(*_INTEGER_TYPES), F.col(f"_i_{k}"))
            .when(t == "STRING", digits_value(F.col(f"_s_{k}"))))


def whole_number(k: str) -> Column:
    value = int_like(k)
    return F.when((json_type(k) == "STRING") | (F.col(f"_d_{k}") == value.cast("double")), value)


def decimal_like(k: str) -> Column:
    t = json_type(k)
    return (F.when(_is_number(t), F.col(f"_d_{k}"))
            .when(t == "STRING", decimal_value(F.col(f"_s_{k}"))))


def compact_time(text: Column) -> Column:
    """UTC instant of text whose first 14 characters are yyyyMMddHHmmss (after trimming)."""
    s = strip_ws(text)
    head = F.substring(s, 1, 14)
    return F.when((F.length(s) >= 14) & head.rlike("^[0-9]{14}$"),
                  F.try_to_timestamp(head, F.lit("yyyyMMddHHmmss")))


def device_time(k: str = "hora") -> Column:
    return compact_time(text_of(k))
