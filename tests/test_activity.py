"""Daily activity: distances against a direct computation, and days split per vessel."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from seatrack.operators.activity import EARTH_RADIUS_KM, daily_activity, great_circle_km


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_great_circle_matches_direct_formula(spark):
    pairs = [(55.0, 12.0, 56.0, 12.0), (0.0, 179.5, 0.0, -179.5), (-33.9, 18.4, 51.5, -0.1), (10.0, 10.0, 10.0, 10.0)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = [r.km for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()]
    for (a, b, c, d), km in zip(pairs, got):
        assert math.isclose(km, haversine(a, b, c, d), rel_tol=1e-12, abs_tol=1e-9)
    assert math.isclose(got[0], 111.195, abs_tol=0.01)


def test_daily_activity_splits_days_and_skips_invalid_positions(spark):
    t = dt.datetime
    rows = [
        (1, t(2024, 3, 1, 23, 0), "f", 1, 55.0, 12.0, "Under way using engine"),
        (1, t(2024, 3, 1, 23, 30), "f", 2, 56.0, 12.0, "Moored"),
        (1, t(2024, 3, 1, 23, 45), "f", 3, 91.0, 12.0, None),
        (1, t(2024, 3, 2, 0, 15), "f", 4, 56.0, 13.0, None),
        (2, t(2024, 3, 1, 12, 0), "g", 1, -95.0, 181.0, "Under way sailing"),
    ]
    timed = spark.createDataFrame(
        rows, "mmsi long, timestamp timestamp_ntz, file_name string, line_no long, latitude double, longitude double, nav_status string"
    )
    got = {(r.mmsi, r.day): r for r in daily_activity(timed).collect()}
    first = got[(1, dt.date(2024, 3, 1))]
    assert first.reports == 3 and first.hours_under_way == 0.5
    assert math.isclose(first.distance_km, round(haversine(55, 12, 56, 12), 3))
    assert got[(1, dt.date(2024, 3, 2))].distance_km == 0.0
    assert got[(2, dt.date(2024, 3, 1))].reports == 1


def test_an_invalid_position_between_two_valid_ones_keeps_the_distance(spark):
    t = dt.datetime
    rows = [(1, t(2024, 3, 1, h), "f", h, lat, 12.0, None) for h, lat in ((1, 55.0), (2, 91.0), (3, None), (4, 56.0))]
    timed = spark.createDataFrame(
        rows, "mmsi long, timestamp timestamp_ntz, file_name string, line_no long, latitude double, longitude double, nav_status string"
    )
    assert math.isclose(daily_activity(timed).first().distance_km, round(haversine(55, 12, 56, 12), 3))


def test_a_day_joins_its_hours_over_gaps_and_equal_times(spark):
    r, rows = random.Random(4), []
    for line in range(300):
        time = dt.datetime(2024, 3, 1 + r.randrange(2), r.choice((0, 1, 2, 7, 23)), r.randrange(0, 60, 5))
        position = r.choice([(r.uniform(50, 60), r.uniform(5, 15)), (91.0, 0.0), (None, None)])
        rows.append((r.randrange(3), time, "f", line, *position, r.choice(("Under way sailing", "Moored", None))))
    timed = spark.createDataFrame(
        rows, "mmsi long, timestamp timestamp_ntz, file_name string, line_no long, latitude double, longitude double, nav_status string"
    )
    want = {}
    for mmsi, time, _, _, lat, lon, status in sorted(rows, key=lambda x: x[:4]):
        day = want.setdefault((mmsi, time.date()), {"km": 0.0, "s": 0.0, "position": None, "left": None})
        if day["left"]:
            day["s"] += (time - day["left"]).total_seconds()
        day["left"] = time if status == "Under way sailing" else None
        if lat is not None and lat <= 90:
            day["km"] += haversine(*day["position"], lat, lon) if day["position"] else 0.0
            day["position"] = lat, lon
    got = {(x.mmsi, x.day): x for x in daily_activity(timed).collect()}
    assert got.keys() == want.keys()
    for key, day in want.items():
        assert math.isclose(got[key].distance_km, day["km"], abs_tol=0.001)
        assert math.isclose(got[key].hours_under_way, day["s"] / 3600, abs_tol=0.001)
