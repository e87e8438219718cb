"""Strict, schema-driven JSON decoding with Spark's variant functions.

A payload is accepted only when it is exactly one JSON object: double-quoted
strings, no trailing text other than white space.  Required keys are looked
up with their exact case; a missing key or a JSON null is a reject, and a value
of the wrong JSON type is a reject too, rather than being coerced the way
``from_json`` would coerce it.  A key given twice takes its last value (this
needs ``spark.sql.variant.allowDuplicateKeys``, set by
:func:`blockpulse.session.configure`).

The parse runs in the JVM (``try_parse_json``).  Spark's parser stops after
the first complete value and ignores anything behind it, so a second check
makes sure the outermost object closes at the last bracket of the payload:
string literals are removed, the remaining brackets form a short skeleton, and
the nesting depth of that skeleton may reach zero only at its end.

Reject reasons, in order of precedence:

* ``not_json``: not one strict JSON object;
* ``missing``: a required key is absent or null;
* ``bad_type``: a required key holds the wrong type (or a non-whole number).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockpulse.functions import compute_once

NOT_JSON = "not_json"
MISSING = "missing"
BAD_TYPE = "bad_type"

# JSON white space.
_JSON_WS = " \t\n\r"
# A JSON string literal; possessive loops keep the regex engine iterative on
# very long strings such as call data.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NOT_BRACKET = r"[^\[\]{}]"
_WHOLE_DECIMAL = r"^DECIMAL\(\d+,0\)$"
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_DIGIT_STRING = r"^-?[0-9]+\z"
# Doubles with an absolute value below 2^63 convert to BIGINT without overflow.
_LONG_LIMIT = 9.223372036854775e18


@dataclass(frozen=True)
class Field:
    """A required field: JSON key, output column and kind ('string' or 'long')."""

    key: str
    name: str
    kind: str = "string"


def _bracket_skeleton(text: Column) -> Column:
    no_strings = F.regexp_replace(text, _STRING_LITERAL, "")
    return F.regexp_replace(no_strings, _NOT_BRACKET, "")


def _closes_at_end(skeleton: Column) -> Column:
    """True when the bracket depth returns to zero exactly once, at the end."""
    chars = F.split(skeleton, "", -1)
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("zeros"))

    def step(acc: Column, ch: Column) -> Column:
        depth = acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"),
            (acc["zeros"] + F.when(depth == 0, 1).otherwise(0)).alias("zeros"),
        )

    final = F.aggregate(chars, init, step)
    return (final["depth"] == 0) & (final["zeros"] == 1)


def strict_object(text: Column, parsed: Column) -> Column:
    """``parsed`` (the variant of ``text``) if ``text`` is one strict JSON object."""
    trimmed = F.trim(text, F.lit(_JSON_WS))
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    strict = (
        parsed.isNotNull()
        & is_object
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & _closes_at_end(_bracket_skeleton(text))
    )
    return F.when(strict, parsed)


def is_absent(value: Column) -> Column:
    """True for a key that is missing or holds JSON null."""
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False))


def string_value(value: Column) -> Column:
    """The text of a JSON string, null for any other JSON type."""
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", F.variant_get(value, "$", "string"))


def long_value(value: Column) -> Column:
    """A whole number in BIGINT range, from a JSON number or digit string.

    ``12``, ``12.0``, ``1e3`` and ``"12"`` are accepted; ``12.5``, booleans,
    objects and out-of-range numbers give null.
    """
    kind = F.schema_of_variant(value)
    as_double = F.try_variant_get(value, "$", "double")
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
        .when(kind.rlike(_WHOLE_DECIMAL), F.try_variant_get(value, "$", "bigint"))
        .when(
            (kind == "DOUBLE")
            & (as_double == F.floor(as_double))
            & (F.abs(as_double) < F.lit(_LONG_LIMIT)),
            as_double.cast("bigint"),
        )
        .when(
            (kind == "STRING") & as_text.rlike(_DIGIT_STRING),
            as_text.try_cast("bigint"),
        )
    )


def decode(df: DataFrame, text: str, fields: list[Field], nullable: tuple[str, ...] = (), extra: list[Field] | None = None) -> DataFrame:
    """Add ``error`` and one typed column per field to ``df``.

    ``error`` is null for an accepted payload, else one of the reject reasons;
    typed columns are null on rejected rows.  Keys named in ``nullable`` may
    also hold JSON null (their value is then null).  ``extra`` fields never
    cause a reject: one that is absent or of another type is null.

    The parse is projected once into a column of its own and the fields are
    read from it, so each payload is parsed once per row.
    """
    base, extra = df.columns, extra or []
    every = [*fields, *extra]
    parsed = df.withColumn("_parsed", F.try_parse_json(F.col(text)))
    with_obj = parsed.withColumn("_obj", strict_object(F.col(text), F.col("_parsed"))).drop("_parsed")
    with_raw = with_obj.select(
        *base,
        F.col("_obj"),
        *[F.try_variant_get(F.col("_obj"), f"$.{f.key}", "variant").alias(f"_raw_{f.name}") for f in every],
    )
    raw = {f.name: F.col(f"_raw_{f.name}") for f in every}
    typed_df = with_raw.select(
        *base,
        F.col("_obj").isNull().alias("_not_json"),
        *raw.values(),
        *[
            (long_value(raw[f.name]) if f.kind == "long" else string_value(raw[f.name])).alias(f"_typed_{f.name}")
            for f in every
        ],
    )
    typed = {f.name: F.col(f"_typed_{f.name}") for f in every}
    missing = F.lit(False)
    bad = F.lit(False)
    for f in fields:
        if f.name in nullable:
            missing = missing | raw[f.name].isNull()
            bad = bad | (~is_absent(raw[f.name]) & typed[f.name].isNull())
        else:
            missing = missing | is_absent(raw[f.name])
            bad = bad | typed[f.name].isNull()
    error = (
        F.when(F.col("_not_json"), F.lit(NOT_JSON))
        .when(missing, F.lit(MISSING))
        .when(bad, F.lit(BAD_TYPE))
    )
    with_error = typed_df.withColumn("error", error)
    return compute_once(
        with_error,
        base,
        {
            "error": F.col("error"),
            **{f.name: F.when(F.col("error").isNull(), typed[f.name]) for f in every},
        },
    )
