"""Column functions for reading schemaless JSON payloads.

All functions build Spark SQL expressions (no Python UDFs), so they run inside
whole-stage code generation next to the scan.  Documents are parsed once into
a ``VARIANT`` value; fields are then read from the binary form without
re-parsing the text.

Field reading follows the tree-model conventions of the summary and extract
jobs:

* ``field_text``: a string's content as is, a number's digits, ``true`` /
  ``false``, JSON null as the text ``null``, an object or array as ``""`` and
  a missing member as SQL NULL.
* ``lenient_long``: numbers truncated toward zero, numeric text parsed, true
  as 1 and everything else 0.
* ``strict_int``: only an optional sign followed by digits, within 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End-of-document marker appended after the value.  The lenient variant parser
# stops after the first complete value, so ``[value, marker]`` parses to
# exactly two elements only when ``value`` is one complete JSON text.
_EOD_CHAR = "\x1e"
_EOD_JSON = ',"\\u001e"]'

# White space that JSON and numeric text may carry around a value.
_WS = " \t\n\r\f\x0b"

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_NUMERIC_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json_wrapped(value: Column | str) -> Column:
    """The value wrapped as ``[value, marker]`` and parsed; NULL if not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), col_(value), F.lit(_EOD_JSON)))


def strict_json_from_wrapped(wrapped: Column | str) -> Column:
    """The document out of :func:`strict_json_wrapped`, or NULL unless strict.

    Strict means one complete JSON text and nothing after it: single quotes,
    truncation, trailing text and empty values are rejected.
    """
    w = col_(wrapped)
    ok = (
        w.isNotNull()
        & (F.try_variant_get(w, "$[1]", "string") == F.lit(_EOD_CHAR))
        & F.variant_get(w, "$[2]", "variant").isNull()
    )
    return F.when(F.coalesce(ok, F.lit(False)), F.variant_get(w, "$[0]", "variant"))


def strict_json(value: Column | str) -> Column:
    """Parse ``value`` as strict JSON into a VARIANT (NULL when invalid)."""
    return strict_json_from_wrapped(strict_json_wrapped(value))


def starts_object(value: Column | str) -> Column:
    """True when the text's first non-blank character opens an object.

    For a value already known to be valid JSON this is the object test, and it
    avoids describing the whole document.
    """
    return col_(value).rlike(r"\A\s*\{")


def starts_array(value: Column | str) -> Column:
    return col_(value).rlike(r"\A\s*\[")


def member(doc: Column | str, name: str) -> Column:
    """A top-level member of a parsed document as VARIANT; NULL when absent."""
    return F.variant_get(col_(doc), f"$.{name}", "variant")


def variant_kind(x: Column | str, schema: Column | None = None) -> Column:
    """JSON kind of a VARIANT: object, array, string, number, boolean or null.

    ``schema`` may pass an already computed ``schema_of_variant(x)``.
    """
    x = col_(x)
    sch = F.schema_of_variant(x) if schema is None else schema
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(sch == "VOID", F.lit("null"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .when(sch.startswith("OBJECT"), F.lit("object"))
        .when(sch.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def field_text(x: Column | str, kind: Column | None = None, text: Column | None = None) -> Column:
    """Text of a member VARIANT with the tree-model rules (see module doc).

    ``kind`` and ``text`` (``try_variant_get(x, '$', 'string')``) may be
    passed when already computed.
    """
    x = col_(x)
    kind = variant_kind(x) if kind is None else kind
    text = F.try_variant_get(x, "$", "string") if text is None else text
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(kind == "null", F.lit("null"))
        .when(kind.isin("object", "array"), F.lit(""))
        .otherwise(text)
    )


def trim_ws(s: Column) -> Column:
    return F.btrim(s, F.lit(_WS))


def text_to_long(s: Column) -> Column:
    """Numeric text as a long: integer text, else decimal text truncated.

    Forms that only a cast to double knows, such as ``12d``, are not numbers here.
    """
    t = trim_ws(s)
    return F.when(is_numeric_text(t), F.coalesce(t.try_cast("bigint"), t.try_cast("decimal(38,18)").try_cast("bigint")))


def lenient_long(x: Column | str, kind: Column | None = None, text: Column | None = None) -> Column:
    """Member VARIANT as a long, never failing (NULL only when absent)."""
    x = col_(x)
    kind = variant_kind(x) if kind is None else kind
    text = F.try_variant_get(x, "$", "string") if text is None else text
    return (
        F.when(x.isNull(), F.lit(None).cast("bigint"))
        .when(kind == "number", F.coalesce(F.try_variant_get(x, "$", "bigint"), F.lit(0)))
        .when(kind == "string", F.coalesce(text_to_long(text), F.lit(0)))
        .when(kind == "boolean", F.when(F.try_variant_get(x, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def is_signed_digits(text: Column | str) -> Column:
    return col_(text).rlike(_SIGNED_DIGITS)


def is_numeric_text(text: Column | str) -> Column:
    return trim_ws(col_(text)).rlike(_NUMERIC_TEXT)


def strict_int(text: Column | str) -> Column:
    """Text as a 32-bit int when it is an optional sign and digits in range."""
    t = col_(text)
    return F.when(is_signed_digits(t), t.try_cast("int"))


def object_members(doc: Column | str) -> Column:
    """A parsed object as ``map<string, variant>`` (NULL for other documents)."""
    return F.try_variant_get(col_(doc), "$", "map<string,variant>")


def is_empty_value(x: Column) -> Column:
    """JSON null, the empty string, an empty list or an empty object."""
    return (
        F.is_variant_null(x)
        | (F.coalesce(F.size(F.try_variant_get(x, "$", "array<variant>")), F.lit(-1)) == 0)
        | (F.coalesce(F.size(F.try_variant_get(x, "$", "map<string,variant>")), F.lit(-1)) == 0)
        | ((F.schema_of_variant(x) == "STRING") & (F.try_variant_get(x, "$", "string") == ""))
    )


def compact_json(doc: Column | str, drop: str = "keep") -> Column:
    """Re-encode a parsed document compactly.

    ``drop`` selects which top-level object members are removed: ``keep``
    (none), ``non_null`` (members holding null) or ``non_empty`` (null, empty
    text, empty list or empty object).  Nested members are never touched and
    documents that are not objects are written unchanged.
    """
    d = col_(doc)
    if drop == "keep":
        return F.to_json(d)
    members = object_members(d)
    if drop == "non_null":
        kept = F.map_filter(members, lambda k, v: ~F.is_variant_null(v))
    elif drop == "non_empty":
        kept = F.map_filter(members, lambda k, v: ~is_empty_value(v))
    else:
        raise ValueError(f"unknown drop mode {drop!r}")
    return F.when(members.isNotNull(), F.to_json(kept)).otherwise(F.to_json(d))


def status_event_text(status: Column | str, reason: Column | str) -> Column:
    """History entry text of the summary job, raw and unescaped."""
    return F.concat(
        F.lit('{ "STATUS":"'), col_(status), F.lit('", "REASON_CODE":"'), col_(reason), F.lit('"}')
    )
