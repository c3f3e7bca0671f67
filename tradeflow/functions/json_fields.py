"""Typed field access on JSON text, with the wire's strict typing rules.

A JSON document is parsed once into a variant (``try_parse_json``); each field
is then read with its JSON type checked, so a quoted number or a quoted
boolean gives NULL for that field alone and leaves the other fields intact.
Keys are matched case-sensitively whatever ``spark.sql.caseSensitive`` says,
which is what keeps the wire keys ``S`` (side) and ``s`` (symbol) apart.
All of it is built-in expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal number text: optional sign, digits with an optional fraction (or a
#: bare fraction), optional exponent. No spaces, no thousands separators.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

#: Words that number text may hold instead of digits, spelled exactly so.
SPECIAL_NUMBERS = ("NaN", "Infinity", "-Infinity")

#: Written after a document before it is parsed; see ``parse_variant``.
END_KEY = "__end_of_document"


def parse_variant(text: Column) -> Column:
    """JSON text -> an envelope variant that ``document_of`` opens.

    Spark's parser stops at the end of the first value and ignores what
    follows. So the text is parsed as the first element of an array with an end
    mark behind it: with anything else in the text, the mark isn't the second
    element. Put the envelope in a column of its own, so that the text is parsed once.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_KEY}"]')))


def document_of(envelope: Column) -> Column:
    """The document in an envelope of ``parse_variant``; NULL for NULL, empty,
    cut-short or non-JSON text and for text with anything after its value."""
    ended = F.try_variant_get(envelope, "$[1]", "string") == END_KEY
    return F.when(ended, F.variant_get(envelope, "$[0]", "variant"))


def parse_struct(text: Column, fields: str) -> Column:
    """JSON text -> an envelope that ``struct_of`` opens, with typed ``fields``.

    The end mark is an object here, as all elements have one type.
    """
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{END_KEY}":0}}]'))
    return F.from_json(marked, f"array<struct<{fields}, {END_KEY}: int>>")


def struct_of(envelope: Column) -> Column:
    """The fields of the one JSON object in an envelope of ``parse_struct``; NULL
    for any other text."""
    ended = (F.size(envelope) == 2) & (F.get(envelope, F.lit(1))[END_KEY] == 0)
    return F.when(ended, F.get(envelope, F.lit(0)))


def json_kind(doc: Column, key: str | None = None) -> Column:
    """The JSON type name of ``doc`` or of its top-level ``key``.

    Names are those of ``schema_of_variant``: ``OBJECT<...>``, ``ARRAY<...>``,
    ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID``
    (JSON null). NULL when the key is absent.
    """
    target = doc if key is None else F.variant_get(doc, _path(key), "variant")
    return F.schema_of_variant(target)


def is_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object (never NULL)."""
    return F.coalesce(json_kind(doc).startswith("OBJECT"), F.lit(False))


def is_number_kind(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def decimal_text_to_double(text: Column) -> Column:
    """Decimal text -> double. ``NaN``, ``Infinity`` and ``-Infinity`` give
    these values; any other text (empty, other words, ``1,5``) gives NULL."""
    return F.when(text.rlike(DECIMAL_TEXT) | text.isin(*SPECIAL_NUMBERS), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """True for a non-NULL, non-NaN, finite double (never NULL)."""
    return F.coalesce(
        ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), F.lit(False))


def field_variant(doc: Column, key: str) -> Column:
    """The value of top-level ``key`` as a variant; NULL when the key is
    absent or the document is not an object."""
    return F.variant_get(doc, _path(key), "variant")


def text_of(value: Column, kind: Column) -> Column:
    """A field variant holding a JSON string, as text (other types: NULL)."""
    return F.when(kind == "STRING", F.variant_get(value, "$", "string"))


def long_of(value: Column, kind: Column) -> Column:
    """A field variant holding a JSON integer, as a long."""
    return F.when(kind == "BIGINT", F.variant_get(value, "$", "bigint"))


def bool_of(value: Column, kind: Column) -> Column:
    """A field variant holding a JSON boolean."""
    return F.when(kind == "BOOLEAN", F.variant_get(value, "$", "boolean"))


def number_of(value: Column, kind: Column) -> Column:
    """A field variant holding a JSON number or decimal text, as a double."""
    return (F.when(kind == "STRING",
                   decimal_text_to_double(F.variant_get(value, "$", "string")))
            .when(is_number_kind(kind), F.variant_get(value, "$", "double")))


def _path(key: str) -> str:
    # Bracket notation keeps any key, whatever characters it holds.
    return "$['" + key.replace("'", "\\'") + "']"
