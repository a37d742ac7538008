"""JSON field access that respects JSON types.

A value is parsed once into a ``VARIANT`` (``try_parse_json``), and fields
are read from it by path. Field readers look at the JSON type of the field,
so a string ``"18"`` is told apart from the number ``18`` and a JSON
``1000.0`` is not mistaken for an integer.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# JSON white space (space, tab, line feed, carriage return) may surround a value.
_OBJECT_START = r"^[ \t\n\r]*\{"
# Closes the array that a value is parsed in; no input holds it.
_MARKER = "end-of-value-5b1f9c6e"
_DIGITS = r"^[0-9]+\z"


def path(field: str) -> str:
    """Variant path of a top-level field."""
    if _IDENT.match(field):
        return f"$.{field}"
    return "$['" + field.replace("'", "\\'") + "']"


def _framed(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')))


def _unframed(framed: Column) -> Column:
    return F.when(F.try_variant_get(framed, "$[1]", "string") == _MARKER, F.variant_get(framed, "$[0]", "variant"))


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; null when the text is not JSON, or JSON followed by something else.

    Spark's parser stops after the first value. Inside an array that closes with a marker, anything between the
    value and the marker is an error or moves the marker from its place.
    """
    return _unframed(_framed(text))


def with_parsed(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the parsed ``value`` as column ``name``, parsing each text once.

    The column comes out of a generator, so that Catalyst does not copy the parser call into every expression that
    reads a field. The generator's input is a column of its own: Spark estimates that a generator leaves a table's size
    as it is, and would take the rows for far smaller than they are once the wide parsed column is dropped again.
    """
    framed = f"{name}_framed"
    rows = df.select("*", F.array(_framed(F.col(value))).alias(framed))
    return rows.select(*df.columns, F.explode(F.transform(F.col(framed), _unframed)).alias(name))


def is_object(text: Column, doc: Column) -> Column:
    """True when ``text`` parsed and its first non-white-space character opens an object."""
    return doc.isNotNull() & text.rlike(_OBJECT_START)


def field_type(doc: Column, field: str) -> Column:
    """JSON type name of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...>, VOID for JSON null, or null when absent."""
    return F.schema_of_variant(F.variant_get(doc, path(field), "variant"))


def string_field(doc: Column, field: str, ftype: Column | None = None) -> Column:
    """The field when it is a JSON string, text kept exactly; else null."""
    t = field_type(doc, field) if ftype is None else ftype
    return F.when(t == "STRING", F.variant_get(doc, path(field), "string"))


def integer_field(doc: Column, field: str, ftype: Column | None = None) -> Column:
    """The field when it is a JSON integer that fits a long; else null."""
    t = field_type(doc, field) if ftype is None else ftype
    return F.when(t == "BIGINT", F.variant_get(doc, path(field), "bigint"))


def count_field(doc: Column, field: str, dtype: str = "bigint", ftype: Column | None = None) -> Column:
    """A JSON integer, or a JSON string of ASCII digits, as ``dtype``; else null.

    Values that do not fit ``dtype`` become null.
    """
    t = field_type(doc, field) if ftype is None else ftype
    as_text = F.variant_get(doc, path(field), "string")
    return (F.when(t == "BIGINT", F.try_variant_get(doc, path(field), dtype))
            .when((t == "STRING") & as_text.rlike(_DIGITS), as_text.try_cast(dtype)))


def text_field(doc: Column, field: str, ftype: Column | None = None) -> Column:
    """The field as text: a string as is, any other value in its JSON form,
    null when absent or JSON null."""
    t = field_type(doc, field) if ftype is None else ftype
    return (F.when(t == "STRING", F.variant_get(doc, path(field), "string"))
            .when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .otherwise(F.to_json(F.variant_get(doc, path(field), "variant"))))


def n_fields(doc: Column) -> Column:
    """Number of top-level fields of an object variant."""
    return F.size(F.try_variant_get(doc, "$", "map<string,variant>"))
