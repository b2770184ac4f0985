"""Parsing of each topic's payload into typed columns.

Each parser is a chain of projections over the envelope: the value is parsed
once (strictly) into a VARIANT, members are read from it, and only scalar
columns come out, so later shuffles never carry the document itself.  All
parsers work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json as J
from ledgerflow.sources.topics import epoch_ms

STATUS_FIELDS = ["PAYMENT_ID", "UPDATE_TIME", "STATUS", "REASON_CODE"]

TRANSACTION_FIELDS = {"paymentID": "text", "paymenttimeinMS": "long", "fromID": "text", "toID": "text"}
CARD_FIELDS = {"paymentID": "text", "cardID": "text"}

NAME_FIELDS = ["TO_LAST_NM", "TO_FRST_NM", "FR_FRST_NM", "FR_LAST_NM", "PDS_TRANS_ID"]
BALANCE_FIELDS = ["FR_ACC_BAL", "TO_CURR_BAL"]
DOCUMENT_FIELDS = NAME_FIELDS + BALANCE_FIELDS

_ENV = ["key", "value", "partition", "offset", "timestamp"]


def parsed_once(df: DataFrame) -> DataFrame:
    """Pass the parsed columns through a one-row generator.

    Catalyst pushes filters down through projections by substituting the
    projected expressions into the filter; on a parser's output that would
    copy the whole parse into every predicate and evaluate it again per
    reference.  Filters are not pushed below a generator, so everything above
    this point reads the parsed columns instead of re-deriving them.
    Envelope columns pass around the generator, so filters on them still
    reach the scan.
    """
    passing = [c for c in df.columns if c in _ENV]
    parsed = [c for c in df.columns if c not in _ENV]
    return df.select(*passing, F.inline(F.array(F.struct(*[F.col(c) for c in parsed])))).select(*df.columns)


def parse_documents(df: DataFrame, keep_doc: bool = False) -> DataFrame:
    """Envelope plus ``doc`` (strict VARIANT or NULL) and kind flags.

    Adds ``value_null``, ``json_ok`` (value is one strict JSON text),
    ``is_object`` and, when ``keep_doc``, the VARIANT column ``doc``.
    """
    wrapped = df.select(*_ENV, J.strict_json_wrapped("value").alias("_w"))
    parsed = wrapped.select(*_ENV, J.strict_json_from_wrapped("_w").alias("doc"))
    out = parsed.select(
        *_ENV,
        "doc",
        F.col("value").isNull().alias("value_null"),
        F.col("doc").isNotNull().alias("json_ok"),
        (F.col("doc").isNotNull() & J.starts_object("value")).alias("is_object"),
    )
    return parsed_once(out if keep_doc else out.drop("doc"))


def _members(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Add ``_x_<name>`` (member VARIANT, NULL unless the doc is an object)."""
    cols = [F.when(F.col("is_object"), J.member("doc", n)).alias(f"_x_{n}") for n in names]
    return df.select(*keep, "doc", *cols)


def _kinds(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Add ``_k_<name>`` (JSON kind) and ``_t_<name>`` (scalar text) per member.

    Each variant function runs once per member in its own projection, so the
    generated code stays small and nothing is evaluated twice.
    """
    probe = []
    for n in names:
        x = F.col(f"_x_{n}")
        probe += [x, F.schema_of_variant(x).alias(f"_s_{n}"), F.try_variant_get(x, "$", "string").alias(f"_t_{n}")]
    p = df.select(*keep, *probe)
    cols = []
    for n in names:
        cols += [F.col(f"_x_{n}"), J.variant_kind(f"_x_{n}", F.col(f"_s_{n}")).alias(f"_k_{n}"), F.col(f"_t_{n}")]
    return p.select(*keep, *cols)


def status_records(df: DataFrame) -> DataFrame:
    """Status topic records with the four status fields read.

    Columns: envelope, ``ts_ms``, ``value_null``, ``json_ok``, ``is_object``,
    ``has_<field>`` flags, ``payment_id`` / ``status`` / ``reason_code`` (field
    texts), ``payment_id_kind``, ``update_time`` (lenient long, NULL when
    absent), ``valid`` (an object holding all four fields) and ``problem``
    (first failing check, NULL for valid records).
    """
    p = parse_documents(df, keep_doc=True)
    keep = _ENV + ["value_null", "json_ok", "is_object"]
    m = _kinds(_members(p, STATUS_FIELDS, keep), STATUS_FIELDS, keep)
    has = {n: F.col(f"_x_{n}").isNotNull() for n in STATUS_FIELDS}
    text = {n: J.field_text(f"_x_{n}", F.col(f"_k_{n}"), F.col(f"_t_{n}")) for n in STATUS_FIELDS}
    valid = F.col("is_object") & has["PAYMENT_ID"] & has["UPDATE_TIME"] & has["STATUS"] & has["REASON_CODE"]
    problem = (
        F.when(F.col("value_null"), F.lit("null_value"))
        .when(~F.col("json_ok"), F.lit("not_json"))
        .when(~F.col("is_object"), F.lit("not_object"))
    )
    for n in STATUS_FIELDS:
        problem = problem.when(~has[n], F.lit(f"missing:{n}"))
    return parsed_once(m.select(
        *_ENV,
        epoch_ms("timestamp").alias("ts_ms"),
        "value_null",
        "json_ok",
        "is_object",
        *[has[n].alias(f"has_{n.lower()}") for n in STATUS_FIELDS],
        text["PAYMENT_ID"].alias("payment_id"),
        F.col("_k_PAYMENT_ID").alias("payment_id_kind"),
        text["STATUS"].alias("status"),
        text["REASON_CODE"].alias("reason_code"),
        J.lenient_long("_x_UPDATE_TIME", F.col("_k_UPDATE_TIME"), F.col("_t_UPDATE_TIME")).alias("update_time"),
        valid.alias("valid"),
        problem.alias("problem"),
    ))


def normalized_status(status) -> F.Column:
    """Status text trimmed of white space and upper-cased."""
    return F.upper(J.trim_ws(J.col_(status)))


def decode_changelog(df: DataFrame, fields: dict[str, str], keep_value: bool = False) -> DataFrame:
    """Bind each record's JSON object to a fixed record type.

    ``fields`` maps member names to ``text`` or ``long``.  A null value or the
    literal ``null`` is a tombstone.  A value that is not a strict JSON object
    is ``not_json``; a member outside ``fields`` is ``unknown_field``; an
    object or array in a field, or non-numeric text for a long, is
    ``bad_type``.  Text fields take strings as is and numbers as digits; long
    fields truncate numbers and parse numeric text; absent or null fields are
    NULL texts and 0 longs.  Fields are NULL for tombstones and errors.
    With ``keep_value``, the record's own text stays as ``value``.
    """
    names = list(fields)
    p = parse_documents(df, keep_doc=True)
    keep = _ENV + ["value_null", "json_ok", "is_object"]
    with_keys = p.select(
        *keep,
        "doc",
        F.size(F.array_except(F.map_keys(J.object_members("doc")), F.array(*[F.lit(n) for n in names]))).alias(
            "_n_unknown"
        ),
    )
    m = _kinds(_members(with_keys, names, keep + ["_n_unknown"]), names, keep + ["_n_unknown", "doc"])
    tombstone = F.col("value_null") | (F.col("json_ok") & F.is_variant_null("doc"))
    bad_type = F.lit(False)
    for n, kind in fields.items():
        k = F.col(f"_k_{n}")
        bad = k.isin("object", "array")
        if kind == "long":
            bad = bad | (k == "boolean") | ((k == "string") & ~J.is_numeric_text(F.col(f"_t_{n}")))
        bad_type = bad_type | F.coalesce(bad, F.lit(False))
    error = (
        F.when(tombstone, F.lit(None).cast("string"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("_n_unknown") > 0, F.lit("unknown_field"))
        .when(bad_type, F.lit("bad_type"))
    )
    ok = ~tombstone & error.isNull()
    values = []
    for n, kind in fields.items():
        x, k = F.col(f"_x_{n}"), F.col(f"_k_{n}")
        if kind == "text":
            v = F.when(k.isin("string", "number", "boolean"), F.col(f"_t_{n}"))
        else:
            v = (
                F.when(k == "number", F.try_variant_get(x, "$", "bigint"))
                .when(k == "string", J.text_to_long(F.col(f"_t_{n}")))
                .otherwise(F.lit(0))
            )
            v = F.coalesce(v, F.lit(0)).cast("bigint")
        values.append(F.when(ok, v).alias(n))
    return parsed_once(m.select(
        "key",
        "partition",
        "offset",
        "timestamp",
        *["value"] * keep_value,
        tombstone.alias("is_tombstone"),
        *values,
        error.alias("error"),
    ))


def decode_transactions(df: DataFrame) -> DataFrame:
    return decode_changelog(df, TRANSACTION_FIELDS)


def decode_card_details(df: DataFrame) -> DataFrame:
    return decode_changelog(df, CARD_FIELDS)


def account_versions(df: DataFrame) -> DataFrame:
    """Account records with their ``status``, when that is text.

    A null value or the literal ``null`` deletes the account (``is_tombstone``); any other value that is not a
    strict JSON object has ``error`` ``not_json``.
    """
    p = parse_documents(df, keep_doc=True)
    tombstone = F.col("value_null") | (F.col("json_ok") & F.is_variant_null("doc"))
    p = p.withColumn("is_tombstone", F.coalesce(tombstone, F.lit(False)))
    keep = ["key", "partition", "offset", "timestamp", "is_object", "is_tombstone"]
    m = _kinds(_members(p, ["status"], keep), ["status"], keep)
    return parsed_once(m.select(
        *keep[:4], "is_tombstone", F.when(F.col("_k_status") == "string", F.col("_t_status")).alias("status"),
        F.when(~F.col("is_object") & ~F.col("is_tombstone"), F.lit("not_json")).alias("error"),
    ))


def document_records(df: DataFrame) -> DataFrame:
    """Payment documents with the seven customer fields read.

    Names use the tree-model text rules.  A balance's text is the member as
    written (``12.9``, ``100.0``), ``null`` for JSON null and ``""`` for an
    object or array; its int is set only for an optional sign and digits
    within 32 bits.  ``problem`` is the first failing check in field order.
    """
    raw_schema = ", ".join(f"{n} string" for n in BALANCE_FIELDS)
    p = parse_documents(df, keep_doc=True).withColumn(
        "_raw", F.when(F.col("is_object"), F.from_json("value", raw_schema))
    )
    keep = _ENV + ["value_null", "json_ok", "is_object", "_raw"]
    m = _kinds(_members(p, DOCUMENT_FIELDS, keep), DOCUMENT_FIELDS, keep)
    cols = []
    has = {n: F.col(f"_x_{n}").isNotNull() for n in DOCUMENT_FIELDS}
    for n in NAME_FIELDS:
        cols.append(J.field_text(f"_x_{n}", F.col(f"_k_{n}"), F.col(f"_t_{n}")).alias(n))
    bal_text = {}
    for n in BALANCE_FIELDS:
        k = F.col(f"_k_{n}")
        bal_text[n] = (
            F.when(~has[n], F.lit(None).cast("string"))
            .when(k == "null", F.lit("null"))
            .when(k.isin("object", "array"), F.lit(""))
            .otherwise(F.col(f"_raw.{n}"))
        )
        cols.append(bal_text[n].alias(f"{n}_text"))
        cols.append(J.strict_int(bal_text[n]).alias(n))
    problem = (
        F.when(F.col("value_null"), F.lit("null_value"))
        .when(~F.col("json_ok"), F.lit("not_json"))
        .when(~F.col("is_object"), F.lit("not_object"))
    )
    for n in DOCUMENT_FIELDS:
        problem = problem.when(~has[n], F.lit(f"missing:{n}"))
        if n in BALANCE_FIELDS:
            problem = problem.when(J.strict_int(bal_text[n]).isNull(), F.lit(f"bad_int:{n}"))
    return parsed_once(m.select(*_ENV, "value_null", "json_ok", "is_object", *cols, problem.alias("problem")))
