"""Traffic jobs against plain versions over the same cleaned reports, and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatrack.operators import clean as C
from seatrack.operators import port_calls as PC
from seatrack.operators import quarantine as Q
from seatrack.plans import jobs
from seatrack.schema import REPORTS_SCHEMA

HOUR = dt.timedelta(hours=1)
REPORT = (
    "mmsi long, timestamp timestamp_ntz, file_name string, line_no long, latitude double, longitude double, "
    "nav_status string, mobile_type string, sog double"
)


def km(a, b):
    p, q = math.radians(a.latitude), math.radians(b.latitude)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def reports(spark, small):
    """Usable cleaned reports of each vessel in time order."""
    rows = C.with_times(jobs.clean_reports(spark, small)).collect()
    by_vessel = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.timestamp, r.file_name, r.line_no)):
        if r.longitude is not None and -90 <= r.latitude and -180 <= r.longitude <= 180:
            by_vessel[r.mmsi].append(r)
    return by_vessel


def write_reports(spark, folder, rows):
    """A feed made up for a test: ``rows`` are (file, line, time of 25/03/2024, mmsi, latitude, more columns)."""
    names = [f.name for f in REPORTS_SCHEMA]
    full = [
        {"file_name": f, "line_no": n, "ts_text": f"25/03/2024 {t}", "mmsi": m, "latitude": y, "longitude": 10.0} | rest
        for f, n, t, m, y, rest in rows
    ]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], REPORTS_SCHEMA).write.parquet(f"{folder}/ais_reports.parquet")


def test_a_repeated_line_does_not_count_as_the_last(spark, tmp_path, small):
    """The repeat in line 3 comes after another report of the same second, but is dropped."""
    rows = [("a.zip", 1, "12:00:00", 7, 50.0, {}), ("a.zip", 2, "12:00:00", 7, 51.0, {}), ("a.zip", 3, "12:00:00", 7, 50.0, {})]
    write_reports(spark, tmp_path, rows)
    assert [r.latitude for r in jobs.hourly_positions(spark, str(tmp_path)).collect()] == [51.0]
    for name in ("country_sheet", "prior_countries", "prior_dictionaries", "prior_vessels", "prior_tracks"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    assert [r.latitude for r in jobs.latest_positions(spark, str(tmp_path)).where("mmsi = 7").collect()] == [51.0]


def close(got, want):
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=str), sorted(want, key=str)):
        assert all(x == y or isinstance(x, float) and math.isclose(x, y, abs_tol=1e-6) for x, y in zip(a, b)), (a, b)


def test_port_calls_and_voyages(spark, small, reports):
    calls, voyages = [], []
    for mmsi, rows in reports.items():
        i, number, last = 0, 0, None
        while i < len(rows):
            if rows[i].nav_status not in ("Moored", "At anchor"):
                i += 1
                continue
            end = i
            while end + 1 < len(rows) and km(rows[i], rows[end + 1]) <= 1:
                end += 1
            number += 1
            calls.append((mmsi, number, rows[i].latitude, rows[i].longitude, rows[i].timestamp, rows[end].timestamp))
            if last is not None:
                way = sum(km(rows[k], rows[k + 1]) for k in range(last, i))
                voyages.append((*calls[-2][:2], calls[-2][5], calls[-1][4], *calls[-2][2:4], *calls[-1][2:4], way))
            last, i = end, end + 1
    assert calls and voyages
    close([tuple(r) for r in jobs.port_calls(spark, small).collect()], calls)
    close([tuple(r) for r in jobs.voyages(spark, small).collect()], voyages)


def test_hourly_positions(spark, small, reports):
    want = {}
    for mmsi, rows in reports.items():
        rows = list({r.timestamp: r for r in rows}.values())
        for r in rows:
            if (r.timestamp.minute, r.timestamp.second) == (0, 0):
                want[mmsi, r.timestamp] = r.latitude, r.longitude
        for a, b in zip(rows, rows[1:]):
            hour = a.timestamp.replace(minute=0, second=0) + HOUR
            if a.timestamp < hour < b.timestamp and b.timestamp - a.timestamp <= HOUR:
                part = (hour - a.timestamp) / (b.timestamp - a.timestamp)
                turn = (b.longitude - a.longitude + 180) % 360 - 180
                longitude = (a.longitude + part * turn + 180) % 360 - 180
                want[mmsi, hour] = a.latitude + part * (b.latitude - a.latitude), longitude
    close([tuple(r) for r in jobs.hourly_positions(spark, small).collect()], [(*k, *v) for k, v in want.items()])


def test_traffic_density(spark, small, reports):
    cells = defaultdict(set)
    for mmsi, rows in reports.items():
        for r in rows:
            if r.mobile_type in ("Class A", "Class B"):
                cells[math.floor(r.latitude * 64), math.floor(r.longitude * 64)].add((mmsi, r.timestamp.date()))
    want = {(*cell, len({m for m, _ in days}), len(days)) for cell, days in cells.items()}
    assert {tuple(r) for r in jobs.traffic_density(spark, small).collect()} == want


def test_latest_positions(spark, small, reports):
    tracks = {r.mmsi: r.trajectory for r in spark.read.parquet(f"{small}/prior_tracks.parquet").collect()}
    want = {}
    for mmsi in tracks.keys() | reports.keys():
        seen = [(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v.m), 0, i, v.y, v.x) for i, v in enumerate(tracks.get(mmsi) or [])]
        seen += [(r.timestamp, 1, i, r.latitude, r.longitude) for i, r in enumerate(reports.get(mmsi, []))]
        seen = [s for s in seen if -90 <= s[3] <= 90 and -180 <= s[4] <= 180]
        if seen:
            last = max(seen)
            want[mmsi] = last[0], last[3], last[4]
    got = jobs.latest_positions(spark, small).collect()
    assert {r.mmsi: (r.seen_at, r.latitude, r.longitude) for r in got} == want and len(got) == len(want)
    named = {r.vessel_mmsi: (r.vessel_name, r.ship_type, r.country) for r in jobs.message_enriched(spark, small).collect()}
    assert all((r.name, r.ship_type, r.country) == named[r.mmsi] for r in got if r.mmsi in named)


def test_every_row_is_accounted_for(spark):
    columns = {f.name: F.lit(None).cast(f.dataType) for f in REPORTS_SCHEMA}
    rows = [
        ("a.zip", 1, 50.0, "01/03/2024 10:00:00", None),
        ("a.zip", 2, 50.0, "01/03/2024 10:00:00", "N/A"),  # the same as the first
        ("a.zip", 3, 91.0, "no time", None),
        ("a.zip", 4, float("nan"), "01/03/2024 10:00:00", None),
        ("a.zip", 5, 50.0, "31/02/2024 10:00:00", None),
        ("a.zip", 6, 50.0, "01/03/2024 11:00:00", "soon"),
        ("b.zip", 1, 50.0, "01/03/2024 10:00:00", None),
    ]
    given = spark.createDataFrame(rows, "file_name string, line_no long, latitude double, ts_text string, eta_text string")
    table = given.select(*[F.col(n) if n in given.columns else c.alias(n) for n, c in columns.items()])
    bad = Q.unloadable_rows(table)
    assert {tuple(r) for r in bad.collect()} == {
        ("a.zip", 2, "repeats"), ("a.zip", 3, "bad_position"), ("a.zip", 4, "bad_position"),
        ("a.zip", 5, "bad_time"), ("a.zip", 6, "bad_time"),
    }
    assert {tuple(r) for r in Q.archive_report(table, bad).collect()} == {("a.zip", 6, 2, 1, 2, 1), ("b.zip", 1, 0, 0, 0, 1)}


def test_port_calls_without_rows(spark):
    assert PC.calls(spark.createDataFrame([], REPORT)).collect() == []


def test_calls_of_many_vessels_are_found_together(monkeypatch):
    """Batches may end anywhere, and distances are computed for a batch, not for each vessel."""
    n, ships = 40, 50
    k = np.arange(n * ships)
    reports = pd.DataFrame({"mmsi": k // n, "time": k % n * 60.0, "latitude": 55 + k % n // 10 * 0.1, "longitude": 10.0})
    reports = reports.assign(rests=k // n % 2 == 0, file_name="a.zip", line_no=k)
    whole = pd.concat(PC._calls(iter([reports])), ignore_index=True)
    assert whole.groupby("mmsi").call_no.max().to_dict() == {m: 4 for m in range(0, ships, 2)}
    parts = PC._calls(reports[i : i + 37] for i in range(0, len(reports), 37))
    pd.testing.assert_frame_equal(pd.concat([x for x in parts if len(x)], ignore_index=True), whole)

    asked, km_between = [], PC.km_between
    monkeypatch.setattr(PC, "km_between", lambda *x: asked.append(x) or km_between(*x))
    list(PC._calls(iter([reports.assign(rests=False)])))
    assert len(asked) == 1
