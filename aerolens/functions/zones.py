"""Validity of IANA time-zone region IDs.

Spark raises on an unknown zone ID, so zones are checked against a fixed list
before any conversion.  The list is the IANA region IDs known to Python's
time-zone database, limited to the ``Area/Location`` form (plus ``UTC``): bare
abbreviations such as ``EST`` are not region IDs.  Membership is an ``InSet``
expression evaluated inside generated code; no join is needed.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level areas of the IANA time-zone database that name geographic regions.
IANA_AREAS = (
    "Africa", "America", "Antarctica", "Arctic", "Asia", "Atlantic",
    "Australia", "Europe", "Indian", "Pacific", "Etc",
)


@functools.lru_cache(maxsize=1)
def valid_zone_ids() -> tuple[str, ...]:
    """Sorted IANA region IDs accepted as destination time zones."""
    names = set()
    for name in zoneinfo.available_timezones():
        area = name.split("/", 1)[0]
        if ("/" in name and area in IANA_AREAS) or name == "UTC":
            names.add(name)
    return tuple(sorted(names))


def valid_zone(zone) -> Column:
    """True when the text is exactly a known IANA region ID, NULL when the text is NULL."""
    z = F.col(zone) if isinstance(zone, str) else zone
    return z.isin(*valid_zone_ids())
