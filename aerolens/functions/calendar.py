"""Dates, instants, seasons and weekdays.

All helpers give the same answer under any session time zone: instants are
read from text that always carries its offset, and wall-clock times are kept as
``timestamp_ntz`` values, which Spark never shifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.zones import valid_zone

# ISO-8601 instant: date, 'T', time, an optional fraction of 1 to 9 digits and a
# zone designator that is 'Z' or a numeric offset: +01:00 (XXX), +0100 or +01 (X).
ISO_INSTANT_PATTERNS = ["yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"]

# Texts that a cast reads exactly as the patterns do, at a fraction of their cost.
_PLAIN_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
_PLAIN_DATE = r"\A\d{4}-\d\d-\d\d\z"

# Full English weekday names, in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Northern-hemisphere meteorological seasons by month number.
SEASON_NAMES = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

_NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text) -> Column:
    """Read ISO-8601 text with 'Z' or a numeric offset as an instant; NULL when unreadable."""
    t = _col(text)
    plain = F.when(t.rlike(_PLAIN_INSTANT), t.try_cast("timestamp"))
    return F.coalesce(plain, *[F.try_to_timestamp(t, F.lit(p)) for p in ISO_INSTANT_PATTERNS])


def partition_date(text) -> Column:
    """The first ten characters of a date-time text read as yyyy-MM-dd, NULL when not a real date.

    This is the raw calendar date used to partition and range-filter bookings; it
    ignores any zone designator in the text.
    """
    day = F.substring(_col(text), 1, 10)
    return F.coalesce(F.when(day.rlike(_PLAIN_DATE), day.try_cast("date")), F.try_to_date(day, "yyyy-MM-dd"))


def utc_wall_clock(instant) -> Column:
    """An instant as its UTC wall-clock time, a ``timestamp_ntz`` independent of the session zone."""
    return _ntz_from_micros(F.unix_micros(_col(instant)))


def _ntz_from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(_NTZ_EPOCH))


def local_arrival_date(arrival_text, zone, fallback_date) -> Column:
    """Destination-local calendar date of an arrival.

    The arrival text is read as an instant and turned into wall-clock time in
    the given IANA zone, daylight saving included.  When the zone is missing or
    not a valid region ID, or the arrival text is unreadable, the raw
    ``fallback_date`` (the partition date) is used instead.
    """
    zone_c = _col(zone)
    safe_zone = F.when(valid_zone(zone_c), zone_c)
    utc = utc_wall_clock(iso_instant(arrival_text))
    local = F.convert_timezone(F.lit("UTC"), safe_zone, utc)
    return F.coalesce(local.cast("date"), _col(fallback_date))


def season(date) -> Column:
    """Season name of a date's month; NULL stays NULL."""
    m = F.month(_col(date))
    expr = None
    for name, months in SEASON_NAMES.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def weekday_name(date) -> Column:
    """Full English weekday name of a date, independent of locale and session zone."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    d = _col(date)
    return F.when(d.isNotNull(), F.element_at(names, F.dayofweek(d)))
