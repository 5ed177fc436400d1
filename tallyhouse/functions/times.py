"""Time handling: epoch seconds, month labels, status histories and report date-times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import numbers as N
from tallyhouse.functions import text as X
from tallyhouse.functions import variant as V

# ISO date or date-time: 'T' or space between date and time, optional seconds and fraction, 'Z' or an offset.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.\d+)?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Unix epoch seconds as an instant."""
    return F.timestamp_seconds(seconds)


def month_label(ts: Column) -> Column:
    """'YYYY-MM' of an instant in the session zone (UTC)."""
    return F.date_format(ts, "yyyy-MM")


def last_status_time(entries: Column, status: str) -> Column:
    """Time of the last entry of a status history (``array<variant>``), in list
    order, with this status and a non-null timestamp.

    The time is truncated toward zero; a non-numeric time gives NULL.
    """
    hits = F.filter(
        entries,
        lambda e: (V.text(V.at(e, "$.documentStatus")) == status)
        & V.at(e, "$.timestamp").isNotNull()
        & ~V.is_null(V.at(e, "$.timestamp")),
    )
    last = F.try_element_at(hits, F.lit(-1))
    return N.truncate(N.to_double(V.at(last, "$.timestamp")))


def _iso_parts(v: Column) -> tuple[Column, Column, Column]:
    s = X.strip(V.string_or_null(v))
    date = F.regexp_extract(s, ISO_DATETIME, 1)
    hm = F.regexp_extract(s, ISO_DATETIME, 2)
    sec = F.regexp_extract(s, ISO_DATETIME, 3)
    return date, hm, sec


def clean_timestamp(v: Column) -> Column:
    """An ISO date or date-time as a wall-clock timestamp to the second; the offset is ignored, else NULL."""
    date, hm, sec = _iso_parts(v)
    time = F.when(hm == "", F.lit("00:00:00")).otherwise(
        F.concat(hm, F.lit(":"), F.when(sec == "", F.lit("00")).otherwise(sec))
    )
    return F.when(date != "", F.concat(date, F.lit(" "), time).try_cast("timestamp_ntz"))


def clean_date(v: Column) -> Column:
    """The date of an ISO date or date-time, else NULL; impossible days give NULL."""
    date, hm, sec = _iso_parts(v)
    valid_time = (hm == "") | F.concat(F.lit("2000-01-01 "), hm, F.lit(":"), F.when(sec == "", F.lit("00")).otherwise(sec)).try_cast("timestamp_ntz").isNotNull()
    return F.when((date != "") & valid_time, date.try_cast("date"))
