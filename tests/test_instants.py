"""Instants written with every kind of zone designator."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolens.functions.calendar import iso_instant


def test_offsets(spark):
    same = ["2019-03-01T12:00:00Z", "2019-03-01T13:00:00+01:00", "2019-03-01T13:00:00+0100", "2019-03-01T13:00:00+01",
            "2019-03-01T06:30:00.000-0530"]
    unreadable = ["2019-03-01T12:00:00", "2019-03-01 12:00:00Z", "2019-03-01T12:00:00+1", "", None]
    df = spark.createDataFrame([(t,) for t in same + unreadable], "text string").coalesce(1)
    got = [r[0] for r in df.select(F.unix_seconds(iso_instant("text"))).collect()]
    assert got == [1551441600] * len(same) + [None] * len(unreadable)


def test_only_whole_texts_are_instants(spark):
    texts = {"2019-03-01T12:00:00.1234567Z": 1551441600123456, "2019-03-01T12:00:00Z\n": None, " 2019-03-01T12:00:00Z": None,
             "2019-03-01T12:00:00.Z": None, "2019-02-29T12:00:00Z": None, "2019-03-01T24:00:00Z": None}
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [r[0] for r in df.select(F.unix_micros(iso_instant("text"))).collect()] == list(texts.values())
