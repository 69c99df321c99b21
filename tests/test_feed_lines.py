"""Which feed lines count as events.  All lines are made up for the test."""

from __future__ import annotations

import pytest

from aerolens.sources.bookings_json import classify_lines

GOOD = '{"timestamp": "2020-01-01T00:00:00Z", "event": {"DataElement": {"travelrecord": {"passengersList": []}}}}'


@pytest.mark.parametrize("line, kind", [
    (GOOD, "good"),
    ("{}", "good"),
    (GOOD + " trailing", "bad"),
    (GOOD + GOOD, "bad"),
    (GOOD + "," + GOOD, "bad"),
    ("[" + GOOD + "]", "bad"),
    (GOOD.replace('"', "'"), "bad"),
    ('{"timestamp": NaN}', "bad"),
    (GOOD[:-3], "bad"),
    ("null", "bad"),
    ("17", "bad"),
    ('{"timestamp": "t", "event": "text"}', "bad"),
    ('{"timestamp": "t", "event": [1, 2]}', "bad"),
    ('{"timestamp": "t", "event": {"DataElement": 5}}', "bad"),
    ('{"timestamp": "t", "event": {"DataElement": {"travelrecord": []}}}', "bad"),
    ('{"event": {"DataElement": {"travelrecord": {"passengersList": {}}}}}', "bad"),
    ('{"event": {"DataElement": {"travelrecord": {"passengersList": [{"age": "34"}]}}}}', "bad"),
    ('{"timestamp": "t", "event": {"DataElement": null}}', "good"),
    ("   ", "blank"),
])
def test_line_kind(spark, line, kind):
    row = classify_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.line_kind == kind
    if kind == "good" and '"t"' in line:
        assert row.event.timestamp == "t"


def test_numbers_in_text_fields_keep_their_text(spark):
    line = """{"timestamp": 1.50, "eventId": "say \\" : 3.0, \\\\", "event": {"DataElement": {"travelrecord": {
      "passengersList": [{"uci": -0, "age": 34, "passengerType": true}, null, {"uci": {"a": 1}, "age": null}],
      "productsList": [{"bookingStatus": 1E2, "flight": {"originAirport": 100000000000000000000.0,
      "arrivalDate": "2020-01-01T00:00:00.5Z"}}, {"flight": null}]}}}}""".replace("\n", " ")
    event = classify_lines(spark.createDataFrame([(line,)], "line string")).first().event
    assert (event.timestamp, event.eventId) == ("1.50", 'say " : 3.0, \\')
    record = event.event.DataElement.travelrecord
    assert [p and tuple(p) for p in record.passengersList] == [("-0", 34, "true"), None, ('{"a":1}', None, None)]
    first, second = record.productsList
    assert (first.bookingStatus, first.flight.originAirport) == ("1E2", "100000000000000000000.0")
    assert first.flight.arrivalDate == "2020-01-01T00:00:00.5Z" and tuple(second) == (None, None)


def test_fractional_age_is_bad(spark):
    line = '{"event": {"DataElement": {"travelrecord": {"passengersList": [{"age": 34.0}]}}}}'
    assert classify_lines(spark.createDataFrame([(line,)], "line string")).first().line_kind == "bad"
