"""Text cleaning: whitespace trimming, claim-number keys and column naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode white space plus the
# ASCII separator controls U+001C to U+001F.
_WS = r"[\s\x1c-\x1f]"


def rstrip(c: Column) -> Column:
    """Remove trailing whitespace only, so padded spellings of a firm group together."""
    return F.regexp_replace(c, rf"(?U){_WS}+$", "")


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def claim_key(c: Column) -> Column:
    """A claim number with all whitespace removed and upper-cased; empty gives NULL."""
    k = F.upper(F.regexp_replace(c, rf"(?U){_WS}+", ""))
    return F.when(k != "", k)


def camel_case(label: Column) -> Column:
    """Column name of a report label.

    Everything but ASCII letters, digits and spaces is deleted; the rest is split
    on runs of spaces, the first word lower-cased and each later word
    capitalised, joined without separator.  '' when nothing remains.
    """
    cleaned = F.trim(F.regexp_replace(label, "[^A-Za-z0-9 ]", ""))
    words = F.split(cleaned, " +")
    first = F.lower(F.element_at(words, 1))
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    tail = F.array_join(
        F.transform(rest, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        "",
    )
    return F.when(cleaned == "", F.lit("")).otherwise(F.concat(first, tail))
