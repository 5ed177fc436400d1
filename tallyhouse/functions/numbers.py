"""Numeric conversion of loosely typed values.

Spark's string-to-double cast accepts forms such as '5f' or '1d' that a
plain numeric reading rejects, so text is checked against a numeric pattern
before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import variant as V

# Numeric text: optional sign, digits with an optional fraction, optional exponent, surrounding spaces allowed.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A plain signed decimal number, as money amounts are written after cleaning.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def numeric_text(s: Column) -> Column:
    """True when text reads as a number."""
    return F.coalesce(s.rlike(NUMERIC_TEXT), F.lit(False))


def is_numeric(v: Column) -> Column:
    """True for a JSON number or numeric text."""
    return V.is_number(v) | (V.is_string(v) & numeric_text(V.text(v)))


def to_double(v: Column) -> Column:
    """A JSON number or numeric text as a double, else NULL."""
    return (
        F.when(V.is_number(v), F.try_variant_get(v, "$", "double"))
        .when(V.is_string(v) & numeric_text(V.text(v)), F.trim(V.text(v)).try_cast("double"))
    )


def round_half_away(x: Column, to: str = "bigint") -> Column:
    """Round a double half away from zero to an integer type; out-of-range values give NULL."""
    return F.round(x, 0).try_cast(to)


def truncate(x: Column, to: str = "bigint") -> Column:
    """Truncate a double toward zero to an integer type; out-of-range values give NULL."""
    return x.try_cast(to)


def falsy(v: Column) -> Column:
    """True for null, false, 0, '', an empty list or an empty object."""
    k = V.kind(v)
    return (
        V.is_null(v)
        | ((k == "BOOLEAN") & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(True)))
        | (V.is_number(v) & (F.try_variant_get(v, "$", "double") == 0))
        | ((k == "STRING") & (V.text(v) == ""))
        | (V.is_array(v) & (F.size(V.as_array(v)) == 0))
        | (V.is_object(v) & (V.text(v) == "{}"))
    )
