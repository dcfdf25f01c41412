"""Harbours, arrival times, tracks, speeds, areas and silences against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from seatrack.operators import clean as C
from seatrack.operators import history, tracks
from seatrack.operators.harbours import harbour_cells
from seatrack.plans import jobs
from tests.test_traffic import close, km

HOUR = dt.timedelta(hours=1)
SHIPS = ("Class A", "Class B")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def cleaned(spark, folder):
    return C.with_times(jobs.clean_reports(spark, folder)).cache()


@pytest.fixture(scope="module")
def every(cleaned):
    return sorted(cleaned.collect(), key=lambda r: (r.timestamp, r.file_name, r.line_no))


@pytest.fixture(scope="module")
def by_vessel(every):
    """Usable reports of each vessel in time order."""
    found = defaultdict(list)
    for r in every:
        if r.longitude is not None and -90 <= r.latitude and -180 <= r.longitude <= 180:
            found[r.mmsi].append(r)
    return found


@pytest.fixture(scope="module")
def calls(spark, folder):
    found = defaultdict(list)
    for r in sorted(jobs.port_calls(spark, folder).collect(), key=lambda r: (r.mmsi, r.call_no)):
        found[r.mmsi].append(r)
    return found


@pytest.fixture(scope="module")
def plain_harbours(calls):
    """The harbour's cell by busy cell, by flooding from cell to cell."""
    cells = Counter(cell_of(c) for rows in calls.values() for c in rows)
    busy, names = {c for c, n in cells.items() if n >= 3}, {}
    while busy:
        harbour, open_ = set(), [busy.pop()]
        while open_:
            y, x = cell = open_.pop()
            harbour.add(cell)
            near = {(y + dy, (x + dx + 11520) % 23040 - 11520) for dy in (-1, 0, 1) for dx in (-1, 0, 1)} & busy
            busy -= near
            open_ += near
        name = min(harbour, key=lambda c: (-cells[c], c))
        names |= {cell: name for cell in harbour}
    return names


def cell_of(call) -> tuple[int, int]:
    return math.floor(call.latitude * 64), math.floor((-180 if call.longitude == 180 else call.longitude) * 64)


def test_harbours(spark, folder, calls, plain_harbours):
    cells, visits = Counter(plain_harbours.values()), defaultdict(list)
    for rows in calls.values():
        for c in rows:
            if cell_of(c) in plain_harbours:
                visits[plain_harbours[cell_of(c)]].append(c.mmsi)
    want = {(*name, cells[name], len(v), len(set(v))) for name, v in visits.items()}
    assert {tuple(r) for r in jobs.harbours(spark, folder).collect()} == want and want


def test_a_harbour_may_lie_on_the_180th_meridian(spark):
    places = [(0.0, 179.999), (0.0, 180.0), (0.0, -180.0), (0.01, -179.99), (50.0, 0.0)]
    rows = [(n, 1, *place) for n in range(3) for place in places] + [(9, 1, 60.0, 0.0)]
    found = harbour_cells(spark.createDataFrame(rows, "mmsi long, call_no long, latitude double, longitude double")).collect()
    assert {(r.cell_y, r.cell_x): r.calls for r in found} == {(0, 11519): 3, (0, -11520): 9, (3200, 0): 3}
    assert len({r.harbour for r in found}) == 2


def test_harbour_traffic(spark, folder, calls, plain_harbours):
    voyages = {(r.mmsi, r.voyage_no): r for r in jobs.voyages(spark, folder).collect()}
    pairs = defaultdict(list)
    for rows in calls.values():
        for a, b in zip(rows, rows[1:]):
            ends = [plain_harbours.get(cell_of(c)) for c in (a, b)]
            if None not in ends:
                pairs[*ends[0], *ends[1]].append(voyages[a.mmsi, a.call_no])
    want = [
        (*k, len(v), len({x.mmsi for x in v}), median((x.arrival - x.departure) / HOUR for x in v), median(x.distance_km for x in v))
        for k, v in pairs.items()
    ]
    close([tuple(r) for r in jobs.harbour_traffic(spark, folder).collect()], want)


def test_eta_accuracy(spark, folder, calls, by_vessel):
    last = {}
    for mmsi, rows in calls.items():
        reports = by_vessel[mmsi]
        starts = [next(i for i, r in enumerate(reports) if (r.timestamp, r.latitude, r.longitude) == (c.arrival, c.latitude, c.longitude)) for c in rows]
        for call, a, b in zip(rows[1:], starts, starts[1:]):
            for r in reports[a:b]:
                if r.eta:
                    lead = math.floor((call.arrival - r.timestamp) / HOUR)
                    last[mmsi, call.call_no, lead] = (call.arrival - r.eta) / HOUR
    by_lead = defaultdict(list)
    for (mmsi, _, lead), error in last.items():
        by_lead[lead].append((mmsi, error))
    want = [
        (lead, len(v), len({m for m, _ in v}), median(e for _, e in v), median(abs(e) for _, e in v)) for lead, v in by_lead.items()
    ]
    close([tuple(r) for r in jobs.eta_accuracy(spark, folder).collect()], want)


def test_tracks_of_one_mmsi(spark, folder, by_vessel):
    want = []
    for mmsi, rows in by_vessel.items():
        found = []
        for r in (r for r in rows if r.mobile_type in SHIPS):
            near = [(km(t[-1], r), n) for n, t in enumerate(found) if km(t[-1], r) <= 1 + 100 * ((r.timestamp - t[-1].timestamp) / HOUR)]
            if near:
                found[min(near)[1]].append(r)
            else:
                found.append([r])
        want += [(mmsi, n, len(t), t[0].timestamp, t[-1].timestamp) for n, t in enumerate(found, 1)]
    assert {tuple(r) for r in jobs.mmsi_tracks(spark, folder).collect()} == set(want) and any(n > 1 for _, n, *_ in want)


def plain_thin(rows: list, a: int, b: int) -> set[int]:
    """The numbers of the reports that are kept between two kept ones."""
    off = []
    for i in range(a + 1, b):
        part = (rows[i].timestamp - rows[a].timestamp) / (rows[b].timestamp - rows[a].timestamp)
        turn = (rows[b].longitude - rows[a].longitude + 180) % 360 - 180
        where = rows[a].latitude + part * (rows[b].latitude - rows[a].latitude), rows[a].longitude + part * turn
        off.append((km(rows[i], type("Place", (), dict(zip(("latitude", "longitude"), where)))), -i))
    if not off or max(off)[0] <= 0.1:
        return set()
    split = -max(off)[1]
    return {split} | plain_thin(rows, a, split) | plain_thin(rows, split, b)


@pytest.mark.parametrize("stretch", [200_000, 40])
def test_thinned_tracks(spark, small, monkeypatch, stretch):
    """Whole vessels in one task, and split into short stretches by jobs first, keep the same reports."""
    monkeypatch.setattr(tracks, "STRETCH", stretch)
    timed, by_second = C.with_times(jobs.clean_reports(spark, small)), defaultdict(dict)
    for r in sorted(timed.collect(), key=lambda r: (r.timestamp, r.file_name, r.line_no)):
        if r.longitude is not None and -90 <= r.latitude and -180 <= r.longitude <= 180:
            by_second[r.mmsi][r.timestamp] = r
    want = set()
    for mmsi, seconds in by_second.items():
        rows = list(seconds.values())
        kept = {0, len(rows) - 1} | plain_thin(rows, 0, len(rows) - 1)
        want |= {(mmsi, rows[i].timestamp, rows[i].latitude, rows[i].longitude) for i in kept}
    got = [tuple(r) for r in jobs.simplified_tracks(spark, small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_splitting_a_long_track_makes_no_more_partitions(spark, monkeypatch):
    """Positions are made up: a station with many stray ones, which are split off one after another."""
    monkeypatch.setattr(tracks, "STRETCH", 40)
    start = dt.datetime(2024, 3, 25)
    rows = [(7, start + dt.timedelta(seconds=n), "f", n, 56.0 + (n % 10 == 5), 10.0) for n in range(100)]
    schema = "mmsi long, timestamp timestamp_ntz, file_name string, line_no long, latitude double, longitude double"
    thinned = tracks.simplify_tracks(spark.createDataFrame(rows, schema))
    assert thinned.rdd.getNumPartitions() < 40
    stray = {n + k for n in range(5, 100, 10) for k in (-1, 0, 1)}
    assert sorted((r.timestamp - start).seconds for r in thinned.collect()) == sorted({0, 99} | stray)


def test_area_reports_skip_most_of_the_history(spark, tmp_path, every, cleaned):
    path = str(tmp_path / "history")
    history.add_to_history(cleaned, path)
    assert spark.read.parquet(path).count() == len(every)
    start, end = dt.datetime(2024, 3, 28), dt.datetime(2024, 3, 31)
    found = history.area_reports(spark, path, (55, 56), (10, 12), start, end)
    want = {(r.file_name, r.line_no) for r in every if 55 <= r.latitude <= 56 and r.longitude is not None and 10 <= r.longitude <= 12 and start <= r.timestamp < end}
    assert {(r.file_name, r.line_no) for r in found.collect()} == want and len(want) == found.count()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.selectedPartitions().partitionCount() == 3  # the folders of three days
    assert "GreaterThanOrEqual(latitude,55.0)" in scan.metadata().apply("PushedFilters")


def test_areas_over_the_180th_meridian(spark, tmp_path):
    rows = [("f", n, 1, dt.datetime(2024, 3, 1, n), 0.0, x) for n, x in enumerate((179.5, -179.5, 180.0, -180.0, 0.0, None, 178.0))]
    schema = "file_name string, line_no long, mmsi long, timestamp timestamp_ntz, latitude double, longitude double"
    history.add_to_history(spark.createDataFrame(rows, schema), str(tmp_path / "h"))
    day = dt.datetime(2024, 3, 1)
    found = history.area_reports(spark, str(tmp_path / "h"), (-1, 1), (179, -179), day, day + 24 * HOUR).collect()
    assert {r.line_no for r in found} == {0, 1, 2, 3}


def plain_silences(rows: list) -> set[tuple]:
    now, last, want = max(r.timestamp for r in rows), {}, set()
    for r in sorted(rows, key=lambda r: (r.timestamp, r.file_name, r.line_no)):
        before = last.get(r.mmsi)
        if before and r.timestamp - before.timestamp >= 12 * HOUR:
            want.add((r.mmsi, before.timestamp, r.timestamp, before.latitude, before.longitude))
        last[r.mmsi] = r
    return want | {(m, r.timestamp, None, r.latitude, r.longitude) for m, r in last.items() if now - r.timestamp >= 12 * HOUR}
