"""Port calls, where vessels lie moored or at anchor, and the voyages between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.times import epoch_seconds, from_epoch_seconds
from seatrack.operators.positions import EARTH_KM, usable

#: How far from where it began a call goes on.
RADIUS_KM = 1.0
AT_REST = ("Moored", "At anchor")


def calls(timed: DataFrame) -> DataFrame:
    """mmsi, call_no, latitude, longitude, arrival, departure, sailed_km, and file_name and line_no of
    the first report.

    ``timed`` are cleaned reports with their ``timestamp``; a vessel's usable ones are taken in
    time order, ties by file and line. A call starts at a report of a vessel at rest and goes
    on until the first report over a kilometre from there, which may start the next call.
    ``sailed_km`` is the way from the last report of the vessel's call before.

    Where a call starts depends on where the one before ended, so a vessel's reports pass
    through one task, in order and without being held there. Stations that never report to be at
    rest, such as busy coast stations, are left out before.
    """
    resting = F.coalesce(F.col("nav_status").isin(*AT_REST), F.lit(False))
    reports = usable(timed).select("mmsi", "timestamp", "file_name", "line_no", "latitude", "longitude", resting.alias("rests"))
    ships = reports.where("rests").select("mmsi").distinct()
    ordered = (
        reports.join(ships, "mmsi", "left_semi")
        .repartition("mmsi")
        .sortWithinPartitions("mmsi", "timestamp", "file_name", "line_no")
        .select("mmsi", epoch_seconds(F.col("timestamp")).alias("time"), "latitude", "longitude", "rests", "file_name", "line_no")
    )
    schema = (
        "mmsi long, call_no long, latitude double, longitude double, arrived double, left double, sailed_km double, "
        "file_name string, line_no long"
    )
    times = {"arrival": from_epoch_seconds(F.col("arrived")), "departure": from_epoch_seconds(F.col("left"))}
    return ordered.mapInPandas(_calls, schema).select(
        "mmsi", "call_no", "latitude", "longitude", *[c.alias(n) for n, c in times.items()], "sailed_km", "file_name", "line_no"
    )


def km_between(lat1, lon1, lat2, lon2):
    """Great-circle distances of positions in degrees, as numbers or numpy arrays."""
    a, b = np.radians(lat1), np.radians(lat2)
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.minimum(1.0, np.sqrt(h)))


def _calls(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Steps from call to call. What lies between is searched in growing runs of reports at once."""
    columns = ["mmsi", "call_no", "latitude", "longitude", "arrived", "left", "sailed_km", "file_name", "line_no"]
    vessel, number, call, before, sailed = None, 0, None, None, 0.0
    for frame in frames:
        ended = []
        if frame.empty:
            continue
        vessels, times, lats, lons, rest, files, lines = (
            frame[c].to_numpy() for c in ("mmsi", "time", "latitude", "longitude", "rests", "file_name", "line_no")
        )
        starts = np.flatnonzero(np.append(True, vessels[1:] != vessels[:-1]))
        # The way from each report's predecessor to it.
        from_lat, from_lon = (np.append(x[0], x[:-1]) for x in (lats, lons))
        from_lat[starts], from_lon[starts] = lats[starts], lons[starts]
        if vessels[0] == vessel:
            from_lat[0], from_lon[0] = before
        ways, before = km_between(from_lat, from_lon, lats, lons), (lats[-1], lons[-1])
        for first, last in zip(starts, np.append(starts[1:], len(vessels))):
            if vessels[first] != vessel:
                if call:
                    ended.append(call)
                vessel, number, call, sailed = vessels[first], 0, None, 0.0
            time, lat, lon, way, file, line = (x[first:last] for x in (times, lats, lons, ways, files, lines))
            resting, at = np.flatnonzero(rest[first:last]), 0
            while at < len(time):
                if not call:
                    k = np.searchsorted(resting, at)
                    start = resting[k] if k < len(resting) else len(time)
                    sailed += way[at : start + 1].sum()
                    if start == len(time):
                        break
                    number += 1
                    call = [vessel, number, lat[start], lon[start], time[start], time[start], sailed if number > 1 else None]
                    call += [file[start], line[start]]
                    at, sailed = start + 1, 0.0
                end, size = at, 16
                while end < len(time):
                    away = np.flatnonzero(km_between(call[2], call[3], lat[end : end + size], lon[end : end + size]) > RADIUS_KM)
                    if len(away):
                        end += away[0]
                        break
                    end, size = min(len(time), end + size), 2 * size
                if end > at:
                    call[5] = time[end - 1]
                if end < len(time):
                    ended.append(call)
                    call = None
                at = end
        yield pd.DataFrame(ended, columns=columns)
    if call:
        yield pd.DataFrame([call], columns=columns)


def voyages(calls: DataFrame) -> DataFrame:
    """mmsi, voyage_no, departure, arrival, both positions and distance_km: one row for each
    call but a vessel's first, from the call before."""
    order = Window.partitionBy("mmsi").orderBy("call_no")
    start = F.lag(F.struct("call_no", "departure", "latitude", "longitude")).over(order)
    return calls.withColumn("start", start).where("start IS NOT NULL").select(
        "mmsi",
        F.col("start.call_no").alias("voyage_no"),
        "start.departure",
        "arrival",
        F.col("start.latitude").alias("from_latitude"),
        F.col("start.longitude").alias("from_longitude"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
        F.col("sailed_km").alias("distance_km"),
    )
