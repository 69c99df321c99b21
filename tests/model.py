"""A brute-force, single-process model of the core jobs, written from their definitions.

It uses only the Python standard library (csv-free character scanning, json,
zoneinfo) and is meant for small inputs in tests: the Spark jobs must give the
same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import struct
import zoneinfo
from collections import defaultdict

AIRPORT_TYPES = ["int", "str", "str", "str", "str", "str", "float", "float", "int", "float", "str", "str", "str", "str"]
AIRPORT_NAMES = ["airport_id", "name", "city", "country", "IATA", "ICAO", "lat", "lon", "alt", "timezone", "DST",
                 "timezone_tz", "type", "source"]

_INT = re.compile(r"^[+-]?\d+$")
_FLOAT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})$")
_AREAS = ("Africa", "America", "Antarctica", "Arctic", "Asia", "Atlantic", "Australia", "Europe", "Indian",
          "Pacific", "Etc")
VALID_ZONES = {z for z in zoneinfo.available_timezones()
               if ("/" in z and z.split("/", 1)[0] in _AREAS) or z == "UTC"}
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def has_doubled_quote(line: str) -> bool:
    return '""' in line.strip('"') and re.search(r'[^,]""[^,]', line) is not None


def split_csv(line: str) -> list[tuple[str, bool]]:
    """Fields of a CSV line as (text, was_quoted); backslash escapes inside quotes."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n and line[i] != '"':
                if line[i] == "\\" and i + 1 < n:
                    i += 1
                buf.append(line[i])
                i += 1
            i += 1
            while i < n and line[i] != ",":
                buf.append(line[i])
                i += 1
            fields.append(("".join(buf), True))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append((line[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("", False))
            return fields


def _f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def scan_airport(line: str) -> list | None:
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    fields = split_csv(text)[:14]
    fields += [("", False)] * (14 - len(fields))
    row = []
    for (value, _), kind in zip(fields, AIRPORT_TYPES):
        if value == "":
            row.append(None)
        elif kind == "int":
            row.append(int(value) if _INT.match(value) and -2**31 <= int(value) < 2**31 else None)
        elif kind == "float":
            row.append(_f32(float(value)) if _FLOAT.match(value) else None)
        else:
            row.append(value)
    return row


def curated_airports(lines: list[str]) -> set[tuple]:
    out = set()
    for line in lines:
        row = scan_airport(line)
        if row is None:
            continue
        out.add(tuple(None if (k == "str" and v == "\\N") else v for v, k in zip(row, AIRPORT_TYPES)))
    return out


# --------------------------------------------------------------------------- bookings

def is_blank(line: str) -> bool:
    return line.strip(" \t\n\r\x0b\x0c") == ""


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def classify(line: str):
    """('blank'|'bad'|'good', event dict or None)."""
    if is_blank(line):
        return "blank", None
    try:
        ev = json.loads(line)
    except ValueError:
        return "bad", None
    if not isinstance(ev, dict):
        return "bad", None
    tr = ev
    for key in ("event", "DataElement", "travelrecord"):
        tr = tr.get(key)
        if tr is None:
            tr = {}
        if not isinstance(tr, dict):
            return "bad", None
    pl, ql = tr.get("passengersList"), tr.get("productsList")
    for lst in (pl, ql):
        if lst is not None and not isinstance(lst, list):
            return "bad", None
    for p in pl or []:
        if p is not None and not isinstance(p, dict):
            return "bad", None
        if p is not None and p.get("age") is not None and type(p.get("age")) is not int:
            return "bad", None
    for q in ql or []:
        if q is not None and not isinstance(q, dict):
            return "bad", None
        f = q.get("flight") if q else None
        if f is not None and not isinstance(f, dict):
            return "bad", None
    return "good", ev


def flat_rows(ev: dict) -> list[tuple]:
    tr = ev["event"]["DataElement"]["travelrecord"] if isinstance(ev.get("event"), dict) else {}
    rows = []
    for p in tr.get("passengersList") or []:
        p = p or {}
        for q in tr.get("productsList") or []:
            q = q or {}
            f = q.get("flight") or {}
            rows.append((
                _text(ev.get("timestamp")), _text(p.get("uci")), p.get("age"), _text(p.get("passengerType")),
                _text(q.get("bookingStatus")), _text(f.get("operatingAirline")), _text(f.get("originAirport")),
                _text(f.get("destinationAirport")), _text(f.get("departureDate")), _text(f.get("arrivalDate")),
            ))
    return rows


def text_date(s):
    if s is None or len(s) < 10 or not re.match(r"^\d{4}-\d{2}-\d{2}$", s[:10]):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def instant(s):
    if s is None:
        return None
    m = _ISO.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(8) or "").ljust(6, "0")[:6]
    z = m.group(9)
    tz = dt.timezone.utc if z == "Z" else dt.timezone(
        (1 if z[0] == "+" else -1) * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6])))
    try:
        return dt.datetime(y, mo, d, h, mi, se, int(frac), tzinfo=tz)
    except ValueError:
        return None


def curated_bookings(lines: list[str]) -> set[tuple]:
    """Curated rows as 11-tuples: the ten value columns and arrival_date."""
    out = set()
    for line in lines:
        kind, ev = classify(line)
        if kind == "good":
            out.update(flat_rows(ev))
    return {r + (text_date(r[9]),) for r in out}


def _key_nulls_last(v):
    return (v is None, v if v is not None else "")


def current_state(rows, start=None, end=None) -> dict:
    """identity -> (event_timestamp, booking_status, arrival_datetime, arrival_date)."""
    groups = defaultdict(list)
    for r in rows:
        if start is not None and (r[10] is None or not (start <= r[10] <= end)):
            continue
        groups[(r[1], r[5], r[6], r[7], r[8])].append(r)
    out = {}
    for k, rs in groups.items():
        def order(r):
            t = instant(r[0])
            return ((t is None, -(t.timestamp()) if t else 0), _key_nulls_last(r[4]), _key_nulls_last(r[9]),
                    _key_nulls_last(r[0]))
        best = min(rs, key=order)
        out[k] = (best[0], best[4], best[9], best[10])
    return out


def enriched_legs(rows, airports, start, end, carrier="KL", status="CONFIRMED", home="Netherlands"):
    home_codes = {a[4] for a in airports if a[3] == home and a[4] is not None}
    by_code = defaultdict(list)
    for a in airports:
        if a[4] is not None:
            by_code[a[4]].append(a)
    legs = []
    for k, (ets, st, arr, adate) in current_state(rows, start, end).items():
        uci, airline, origin, dest, dep = k
        if st != status or airline != carrier or origin not in home_codes:
            continue
        for a in by_code.get(dest) or [None]:
            country = a[3] if a else None
            tz = a[11] if a else None
            t = instant(arr)
            if tz in VALID_ZONES and t is not None:
                local = t.astimezone(zoneinfo.ZoneInfo(tz)).date()
            else:
                local = adate
            season = None
            if local is not None:
                season = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
                          6: "Summer", 7: "Summer", 8: "Summer"}.get(local.month, "Autumn")
            day = WEEKDAYS[local.weekday()] if local is not None else None
            legs.append((uci, origin, dest, dep, arr, country, tz, local, season, day))
    return legs


def destination_counts(legs) -> dict:
    groups = defaultdict(set)
    for leg in legs:
        g = groups[(leg[5], leg[8], leg[9])]
        if leg[0] is not None:
            g.add(leg[0])
    return {k: len(v) for k, v in groups.items()}


def top_destinations(counts: dict) -> set[tuple]:
    best = {}
    for (country, season, day), n in counts.items():
        key = (-n, country is None, country or "")
        if (season, day) not in best or key < best[(season, day)][0]:
            best[(season, day)] = (key, country, n)
    return {(c, s, d, n) for (s, d), (_, c, n) in best.items()}
