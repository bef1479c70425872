"""Decoding of broker record values into typed transactions.

The value is UTF-8 JSON holding one transaction object.  Decoding follows a
fixed schema and never infers one.  A field is null when it is absent, JSON
null or of the wrong JSON type; the other fields of the record are kept.  A
value that is null, blank, not JSON or not a JSON object decodes to seven nulls.

One ``from_json`` pass does the work; a second checks that the text is one complete value where the first can't tell.
Numeric fields are parsed straight into their Spark types.  ``status`` and ``time`` are parsed as VARIANT so that a
number or object in their place is recognised as the wrong type rather than
turned into text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quarantine causes of a record, in the order they are checked.
NULL_VALUE = "null_value"
EMPTY = "empty"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"

_PARSE_SCHEMA = (
    "card_no BIGINT, account_no BIGINT, amount DOUBLE, status VARIANT, "
    "decline_code INT, merchant_id INT, time VARIANT, _corrupt_record STRING"
)
# NaN and Infinity are not JSON numbers.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _variant_string(v: Column, kind: Column) -> Column:
    """The text of a JSON string, null for JSON null or any other JSON type."""
    return F.when(kind == F.lit("STRING"), F.variant_get(v, "$", "string"))


def _variant_not_string(v: Column, kind: Column) -> Column:
    """True when a present, non-null value is not a JSON string."""
    return v.isNotNull() & (kind != F.lit("STRING")) & (kind != F.lit("VOID"))


def is_complete_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value.

    Parsers stop after the first value and ignore what follows.  Put into a list
    before a last element that the text cannot foresee, its own hash, one
    complete value gives a list of two.
    """
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", _PARSE_OPTIONS)
    return F.coalesce(F.array_position(listed, mark) == 2, F.lit(False))


def is_parsed_whole(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON value, given what :func:`parse_value` made of it.

    An object that was parsed without a fault reaches to a closing brace.  Where
    the text's only one is its last character, nothing can follow the object.
    """
    ends = text.startswith("{") & (F.instr(text, "}") == F.length(text)) & parsed["_corrupt_record"].isNull()
    return F.when(ends, F.lit(True)).otherwise(is_complete_json(text))


def value_text(df: DataFrame) -> Column:
    """The record's value as text (the broker delivers bytes)."""
    value = df["value"]
    return value.cast("string") if dict(df.dtypes)["value"] == "binary" else value


def parse_value(text: Column) -> Column:
    """The parsed struct of a value text; select it once, then read fields from it."""
    return F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)


def checked_value(row: Column) -> Column:
    """``row`` (text, parsed) with what several fields need to know: ``whole`` and the JSON types of status and time."""
    kinds = [F.schema_of_variant(row["parsed"][name]).alias(f"{name}_kind") for name in ("status", "time")]
    return F.struct(row["text"].alias("text"), row["parsed"].alias("parsed"), is_parsed_whole(row["text"], row["parsed"]).alias("whole"), *kinds)


def decode_columns(row: Column) -> tuple[dict[str, Column], Column]:
    """Expressions for the seven transaction fields and the decode cause.

    ``row`` holds :func:`checked_value` of a record, computed once beforehand
    (see :func:`decode_records`).  Returns the field columns by name and a
    column holding the first quarantine cause, null for a clean record.
    """
    text, parsed, whole = row["text"], row["parsed"], row["whole"]
    corrupt = parsed["_corrupt_record"].isNotNull()
    is_object = text.startswith("{") | text.rlike(r"\A[ \t\r\n]*\{")
    amount = parsed["amount"]
    bad_number = F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))
    fields = {
        "card_no": F.when(whole, parsed["card_no"]),
        "account_no": F.when(whole, parsed["account_no"]),
        "amount": F.when(whole & ~bad_number, amount),
        "status": F.when(whole, _variant_string(parsed["status"], row["status_kind"])),
        "decline_code": F.when(whole, parsed["decline_code"]),
        "merchant_id": F.when(whole, parsed["merchant_id"]),
        "time": F.when(whole, _variant_string(parsed["time"], row["time_kind"])),
    }
    cause = (
        F.when(text.isNull(), F.lit(NULL_VALUE))
        .when(~text.startswith("{") & text.rlike(r"^\s*$"), F.lit(EMPTY))
        .when(~whole, F.lit(NOT_JSON))
        .when(~is_object, F.lit(NOT_OBJECT))
        .when(
            corrupt
            | bad_number.eqNullSafe(F.lit(True))
            | _variant_not_string(parsed["status"], row["status_kind"])
            | _variant_not_string(parsed["time"], row["time_kind"]),
            F.lit(BAD_FIELD),
        )
    )
    return fields, cause


def decode_records(
    records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset"), with_value: bool = False
) -> DataFrame:
    """Broker records with their value decoded into the seven transaction fields.

    Returns the ``keep`` columns, the seven typed fields and ``decode_cause``
    (null for a clean record); with ``with_value`` also the ``value`` text of
    bad records.  Bad records stay as rows with null fields.
    """
    # The fields are generator outputs: Spark does not push a filter on them
    # below the generator, so a filter on any decoded field runs after the one
    # parse instead of parsing the value again in the scan.  The parsed value
    # stays inside the generator.  As a column it would make rows look so wide that
    # Spark takes what is selected of them for tiny and broadcasts all records.
    text = value_text(records)
    parsed = F.struct(text.alias("text"), parse_value(text).alias("parsed"))

    def decoded(row: Column) -> Column:
        fields, cause = decode_columns(row)
        cols = [col.alias(name) for name, col in fields.items()] + [cause.alias("decode_cause")]
        if with_value:
            cols.append(row["text"].alias("value"))
        return F.struct(*cols)

    out = records.select(*[records[c] for c in keep], F.inline(F.transform(F.transform(F.array(parsed), checked_value), decoded)))
    # Within the generator the cause would be worked out a second time to decide on the text.
    return out.withColumn("value", F.when(F.col("decode_cause").isNotNull(), F.col("value"))) if with_value else out
