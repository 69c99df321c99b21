"""Scan of the airport master file: headerless CSV against a fixed schema.

The file arrives as a table of lines, so each line is parsed with ``from_csv``
using the same parser and options as ``spark.read.csv``: comma separator,
double-quote enclosure and backslash escape.  Missing trailing fields become
NULL, fields past the 14th are dropped and a number that does not parse becomes
NULL while the rest of its row is kept.  An empty field, quoted or not, is NULL;
the placeholder ``\\N`` is left as text here and nulled by the ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.schemas import AIRPORT_COLUMNS, AIRPORT_CSV_SCHEMA

# Options of Spark's CSV reader that define the airport dialect.  The escape
# character is exposed because the feed writes doubled quotes inside names,
# which a backslash-escaped dialect does not undo.
DEFAULT_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
}


def strip_line_ending(line: Column) -> Column:
    """Drop one trailing carriage return, which belongs to the line ending."""
    return F.regexp_replace(line, "\r$", "")


def scan_airport_lines(lines: DataFrame, options: dict | None = None) -> DataFrame:
    """Parse every non-empty airport line into the 14 typed columns, keyed by ``line_no``.

    Nothing is cleaned: repeated lines stay repeated and ``\\N`` stays text.
    """
    opts = dict(DEFAULT_CSV_OPTIONS, **(options or {}))
    text = strip_line_ending(F.col("line"))
    parsed = F.from_csv(text, AIRPORT_CSV_SCHEMA.simpleString(), opts)
    return (
        lines.where(text != "")
        .select(F.col("line_no").cast("bigint").alias("line_no"), parsed.alias("r"))
        .select("line_no", *[F.col(f"r.{c}").alias(c) for c in AIRPORT_COLUMNS])
    )


def csv_field_count(line: Column) -> Column:
    """Number of fields in a CSV line: commas outside double quotes, plus one.

    A doubled quote inside a quoted field is a literal quote, so quotes are
    removed pairwise as quoted sections before the separators are counted.
    """
    # Quoted sections (with doubled quotes inside them) contain no separators.
    unquoted = F.regexp_replace(line, '"(?:[^"]|"")*"', "")
    # An unterminated quote runs to the end of the line.
    unquoted = F.regexp_replace(unquoted, '"[^"]*$', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")
