"""Destination changes, on hand-worked rows made up for the test."""

from __future__ import annotations

import datetime as dt

from seatrack.operators.destinations import destination_changes


def test_changes_of_two_vessels(spark):
    typed = [
        (1, 3, "ÖSTERHAMN "),
        (1, 1, " Nordby"),
        (1, 2, "NORDBY"),
        (1, 4, "österhamn"),
        (1, 5, None),
        (1, 6, "  "),
        (1, 7, "NORDBY, DK"),
        (1, 8, "Nordby"),
        (2, 1, None),
        (2, 9, "Kiel"),
    ]
    rows = [(m, dt.datetime(2024, 3, 1, h), "f", h, d) for m, h, d in typed]
    timed = spark.createDataFrame(
        rows, "mmsi long, timestamp timestamp_ntz, file_name string, line_no long, destination string"
    )
    got = sorted((r.mmsi, r.change_no, r.reported_at.hour, r.destination, r.previous_destination) for r in destination_changes(timed).collect())
    assert got == [
        (1, 1, 1, "Nordby", None),
        (1, 2, 3, "ÖSTERHAMN", "Nordby"),
        (1, 3, 7, "NORDBY, DK", "ÖSTERHAMN"),
        (1, 4, 8, "Nordby", "NORDBY, DK"),
        (2, 1, 9, "Kiel", None),
    ]


def test_a_destination_kept_overnight_is_no_change(spark):
    typed = [(1, "Kiel"), (2, "KIEL"), (2, "Nordby"), (3, "nordby"), (4, None), (5, "Nordby"), (6, "Kiel")]
    rows = [(1, dt.datetime(2024, 3, day, 12), "f", line, text) for line, (day, text) in enumerate(typed)]
    timed = spark.createDataFrame(
        rows, "mmsi long, timestamp timestamp_ntz, file_name string, line_no long, destination string"
    )
    got = sorted((r.change_no, r.reported_at.day, r.destination, r.previous_destination) for r in destination_changes(timed).collect())
    assert got == [(1, 1, "Kiel", None), (2, 2, "Nordby", "Kiel"), (3, 6, "Kiel", "Nordby")]
