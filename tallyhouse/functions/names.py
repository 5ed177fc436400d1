"""Person names held in nested items.

A person is an object with ``firstName`` and ``lastName``; each part may be
plain text or ``{"S": text}``, anything else counts as ''.  The name is both
parts joined with a space and trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import text as X
from tallyhouse.functions import variant as V


def _part(v: Column) -> Column:
    return F.coalesce(
        F.when(V.is_string(v), V.text(v)).when(V.is_object(v), V.text(V.at(v, "$.S"))),
        F.lit(""),
    )


def person_name(person: Column) -> Column:
    """Full name of a person object."""
    first = _part(V.at(person, "$.firstName"))
    last = _part(V.at(person, "$.lastName"))
    return X.strip(F.concat(first, F.lit(" "), last))


def non_empty_object(v: Column) -> Column:
    return V.is_object(v) & (V.text(v) != "{}")


def names_from_list(container: Column, list_key: str = "caseManagers") -> Column:
    """Names of the people listed under ``list_key`` of a container, first occurrences kept.

    The list may be plain, ``{"L": list}`` or JSON text; entries may be
    ``{"M": person}``.  Non-object entries are skipped, and no list gives [].
    """
    raw = V.parse_if_text(V.at(container, V.key(list_key)))
    listed = F.when(V.is_array(raw), raw).when(V.is_object(raw), V.at(raw, "$.L"))
    entries = F.filter(F.coalesce(V.as_array(listed), F.array().cast("array<variant>")), V.is_object)

    def details(e: Column) -> Column:
        wrapped = V.at(e, "$.M")
        return F.when(wrapped.isNull(), e).when(V.is_object(wrapped), wrapped)

    people = F.filter(F.transform(entries, details), lambda d: d.isNotNull())
    return F.array_distinct(F.transform(people, person_name))
