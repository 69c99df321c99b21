"""Scan of the booking feed: JSON Lines against a declared nested schema.

Each line is parsed once with ``from_json`` in PERMISSIVE mode with a
corrupt-record column, so there is no schema-inference pass over the input and a
value of the wrong JSON kind on a projected path marks its line as bad instead
of changing a column's type.  A line is

* ``blank`` when it is empty or only white space (ignored everywhere),
* ``bad``   when it is not one strict JSON object and nothing else, or a projected
  path holds the wrong kind (``event`` or an object below it that is not an object,
  a list that is not an array, an element or flight that is not an object, an age
  that is not an integer),
* ``good``  otherwise.

Text fields accept any JSON value; a number or boolean keeps the text it has in
the line, so ``1.50`` stays ``1.50``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.schemas import BOOKING_EVENT_SCHEMA, CORRUPT_COLUMN

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
                "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

GOOD, BAD, BLANK = "good", "bad", "blank"


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return line.rlike(r"^\s*$")


# How Spark's parser writes a number with a fraction or an exponent, and -0, into a text field.
_REWRITTEN_NUMBER = r"^(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|0)$"
# What lies before the next number outside of strings, and that number.
_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][-+.0-9eE]*)'

_DECLARED = T.StructType([f for f in BOOKING_EVENT_SCHEMA if f.name != CORRUPT_COLUMN])


def _with_text_ages(t: T.DataType) -> T.DataType:
    """The declared schema with text in place of integers, for lines whose numbers are quoted."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _with_text_ages(f.dataType)) for f in t])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_with_text_ages(t.elementType))
    return T.StringType()


def _records(line: Column, record: T.DataType) -> Column:
    """A line's records ``r`` and the corrupt-record column.

    The parser stops after the first object of a text, so the line is read as the
    content of an array, where anything after the object shows.
    """
    whole = T.StructType([T.StructField("r", T.ArrayType(record)), T.StructField(CORRUPT_COLUMN, T.StringType())])
    return F.from_json(F.concat(F.lit('{"r":['), line, F.lit("]}")), whole, JSON_OPTIONS)


def _any_text(value: Column, t: T.DataType, test) -> Column:
    """Whether any text within ``value`` passes ``test``; NULL when there is none to test."""
    if isinstance(t, T.StructType):
        return reduce(Column.__or__, [F.coalesce(_any_text(value[f.name], f.dataType, test), F.lit(False)) for f in t])
    if isinstance(t, T.ArrayType):
        return F.exists(value, lambda e: _any_text(e, t.elementType, test))
    return test(value) if isinstance(t, T.StringType) else F.lit(False)


def _exact_texts(parsed: Column, exact: Column, t: T.DataType) -> Column:
    """``parsed`` with the texts of ``exact``, where those are not objects or arrays."""
    if isinstance(t, T.StructType):
        fields = [_exact_texts(parsed[f.name], exact[f.name], f.dataType).alias(f.name) for f in t]
        return F.when(parsed.isNotNull(), F.struct(*fields))
    if isinstance(t, T.ArrayType):
        return F.zip_with(parsed, exact, lambda p, e: _exact_texts(p, e, t.elementType))
    return F.when(parsed.rlike(r"^[\[{]"), parsed).otherwise(exact) if isinstance(t, T.StringType) else parsed


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` (good, bad or blank) and the parsed ``event`` struct to feed lines.

    The parsed struct is NULL for blank and bad lines, so downstream steps see
    only whole, well-typed events.
    """
    line = F.col("line")
    blank = is_blank(line)
    # The parse is produced by a one-element generator: the optimizer never copies a generator's output, so each
    # line is parsed once however the result is used.  A line is parsed again where a text may be a rewritten number.
    parsed = lines.select("*", F.explode(F.array(_records(line, _DECLARED))).alias("__p"))
    first = F.col("__p")
    record = F.get(first["r"], 0)
    quoted = F.get(_records(F.regexp_replace(line, _NUMBER, '$1"$2"'), _with_text_ages(_DECLARED))["r"], 0)
    rewritten = _any_text(record, _DECLARED, lambda text: text.rlike(_REWRITTEN_NUMBER))
    with_parse = parsed.select("*", F.explode(F.array(F.when(rewritten, quoted))).alias("__exact"))
    exact = F.col("__exact")
    good = first[CORRUPT_COLUMN].isNull() & (F.size(first["r"]) == 1) & record.isNotNull()
    kind = F.when(blank, F.lit(BLANK)).when(good, F.lit(GOOD)).otherwise(F.lit(BAD))
    event = F.when(exact.isNull(), record).otherwise(_exact_texts(record, exact, _DECLARED))
    return (with_parse.withColumn("line_kind", kind)
            .withColumn("event", F.when(F.col("line_kind") == GOOD, event)).drop("__p", "__exact"))


def passengers_of(event: Column) -> Column:
    return event["event"]["DataElement"]["travelrecord"]["passengersList"]


def products_of(event: Column) -> Column:
    return event["event"]["DataElement"]["travelrecord"]["productsList"]


def scan_booking_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank line keyed by ``line_id``: the corrupt flag and the projected fields.

    Bad lines carry only ``is_corrupt = true``; all other columns are NULL.
    """
    c = classify_lines(lines).where(F.col("line_kind") != BLANK)
    ev = F.col("event")
    return c.select(
        "line_id",
        (F.col("line_kind") == BAD).alias("is_corrupt"),
        ev["timestamp"].alias("event_timestamp"),
        passengers_of(ev).alias("passengers"),
        products_of(ev).alias("products"),
    )
