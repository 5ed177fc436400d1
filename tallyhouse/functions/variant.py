"""Typed access to schemaless JSON items held as Spark variants.

Landed items are parsed once into a ``VariantType`` column.  A missing key then
reads as SQL NULL while a JSON ``null`` reads as a variant null, a difference
the builders depend on.  Values may arrive plain, as JSON text, or wrapped in a
typed-attribute object such as ``{"S": "x"}``, ``{"M": {...}}`` or ``{"L": [...]}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; text that is not valid JSON gives NULL."""
    return F.try_parse_json(text)


def at(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant: SQL NULL when the key is missing."""
    return F.try_variant_get(v, path, "variant")


def key(name: str) -> str:
    """A variant path step for an arbitrary object key."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def kind(v: Column) -> Column:
    """The JSON kind of a value: 'OBJECT<..>', 'ARRAY<..>', 'STRING', 'BOOLEAN', a number type, or 'VOID' for null."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object.  A cast to a one-field struct succeeds only for
    objects and does not walk the value, unlike a schema or text rendering."""
    return F.try_variant_get(v, "$", "struct<__probe:int>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    """True for JSON numbers; booleans are not numbers."""
    return F.coalesce(kind(v).rlike(_NUMBER_KINDS), F.lit(False))


def is_null(v: Column) -> Column:
    """True for a JSON null; False for a missing value."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def present(v: Column) -> Column:
    """True when the key exists, whatever its value, JSON null included."""
    return v.isNotNull()


def text(v: Column) -> Column:
    """The value as text: strings as they are, other scalars in JSON form, containers as compact JSON."""
    return F.try_variant_get(v, "$", "string")


def string_or_null(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v), text(v))


def parse_if_text(v: Column) -> Column:
    """A container sent as JSON text is parsed; unparsable text gives NULL, other values pass through."""
    return F.when(is_string(v), F.try_parse_json(text(v))).otherwise(v)


def has_key(v: Column, name: str) -> Column:
    return at(v, key(name)).isNotNull()


def unwrap_s(v: Column) -> Column:
    """A field value under the nested-field rule: ``{"S": x}`` gives x, any other object NULL, else the value."""
    return F.when(is_object(v), text(at(v, "$.S"))).otherwise(text(v))


def as_array(v: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON list, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")
