"""Tracks of single ships: told apart where several send under one MMSI, and thinned for maps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.functions.times import epoch_seconds, from_epoch_seconds
from seatrack.operators.activity import great_circle_km
from seatrack.operators.port_calls import km_between
from seatrack.operators.positions import EARTH_KM, last_of_second, ships
from seatrack.session import stored

#: How far from its latest report a ship may be: this much at once, and so much more in each hour.
SLACK_KM, KM_PER_HOUR = 1.0, 100.0
#: Reports of a vessel that one task thins at once, over three weeks of every second; longer stretches are
#: split by jobs over all tasks.
STRETCH = 2_000_000
#: Reports of many vessels that are thinned together.
AT_ONCE = 200_000
POINT = ["at", "latitude", "longitude"]


def assign_tracks(timed: DataFrame) -> DataFrame:
    """file_name, line_no, mmsi, timestamp, track_no of every usable report of a ship.

    A vessel's reports come in time order, ties by file and line. Each joins the track with the nearest
    latest report that a ship could have come from, or starts one. This depends on all reports
    before, so a vessel's reports pass through one task, which holds its tracks' latest reports only.
    """
    reports = ships(timed).select("mmsi", "timestamp", "file_name", "line_no", "latitude", "longitude")
    ordered = reports.repartition("mmsi").sortWithinPartitions("mmsi", "timestamp", "file_name", "line_no")
    seconds = epoch_seconds(F.col("timestamp")).alias("time")
    return ordered.select("*", seconds).mapInPandas(
        _assign, "file_name string, line_no long, mmsi long, timestamp timestamp_ntz, track_no long"
    )


def _assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    vessel, latest = None, []
    for frame in frames:
        numbers = []
        for mmsi, time, lat, lon in frame[["mmsi", "time", "latitude", "longitude"]].itertuples(index=False, name=None):
            if mmsi != vessel:
                vessel, latest = mmsi, []
            near = []
            for number, (last_lat, last_lon, last_time) in enumerate(latest):
                km = km_between(last_lat, last_lon, lat, lon)
                if km <= SLACK_KM + KM_PER_HOUR * (time - last_time) / 3600:
                    near.append((km, number))
            if near:
                number = min(near)[1]
                latest[number] = (lat, lon, time)
            else:
                number = len(latest)
                latest.append((lat, lon, time))
            numbers.append(number + 1)
        yield frame[["file_name", "line_no", "mmsi", "timestamp"]].assign(track_no=numbers)


def track_summary(tracks: DataFrame) -> DataFrame:
    """mmsi, track_no, reports, first_seen, last_seen of each assigned track."""
    return tracks.groupBy("mmsi", "track_no").agg(
        F.count("*").alias("reports"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def _off_track(at: Column, latitude: Column, longitude: Column, a: Column, b: Column) -> Column:
    """Kilometres from where a vessel would be that went straight from ``a`` to ``b``."""
    done = (at - a["at"]) / (b["at"] - a["at"])
    turn = F.pmod(b["longitude"] - a["longitude"] + 180, F.lit(360.0)) - 180
    expected = a["latitude"] + (b["latitude"] - a["latitude"]) * done, a["longitude"] + turn * done
    return great_circle_km(latitude, longitude, *expected, EARTH_KM)


def simplify_tracks(timed: DataFrame, tolerance_km: float = 0.1) -> DataFrame:
    """mmsi, timestamp, latitude, longitude: the reports from which all others can be estimated.

    A vessel's first and last report are kept. Between two kept ones, the report farthest from where the
    vessel would be at steady speed is kept too, if that is over ``tolerance_km``, and so on.
    Of several reports in a second the last counts.

    Each task thins whole vessels, many at once. A vessel has one report a second at most, so its history is
    bounded by its time span. One of over ``STRETCH`` reports is first split at its farthest reports, stretch
    by stretch, by aggregations that no single task has to hold.
    """
    point = F.struct("at", "r.latitude", "r.longitude")
    reports = stored(last_of_second(timed).select("mmsi", point.alias("p")), "positions")
    ends = reports.groupBy("mmsi").agg(F.min("p").alias("a"), F.max("p").alias("b"))
    kept = ends.select("mmsi", F.explode(F.array_distinct(F.array("a", "b"))).alias("p"))
    inner = reports.join(ends, "mmsi").where("p.at > a.at AND p.at < b.at").select("mmsi", "p", "a", "b")
    done = []
    while True:
        keyed = inner.withColumn("start", F.col("a.at"))
        long = keyed.groupBy("mmsi", "start").agg(F.count("*").alias("n")).where(F.col("n") > STRETCH).drop("n")
        long = stored(long, "long-stretches")
        if long.isEmpty():
            break
        off = _off_track(F.col("p.at"), F.col("p.latitude"), F.col("p.longitude"), F.col("a"), F.col("b"))
        open_ = keyed.join(F.broadcast(long), ["mmsi", "start"])
        farthest = F.max(F.struct(off.alias("km"), (-F.col("p.at")).alias("earlier"), "p")).alias("f")
        split = open_.groupBy("mmsi", "start").agg(farthest).where(F.col("f.km") > tolerance_km)
        split = stored(split.select("mmsi", "start", F.col("f.p").alias("split")), "splits")
        kept = kept.union(split.select("mmsi", "split"))
        # A long stretch without a split is done: its reports are all where they are expected.
        done.append(keyed.join(F.broadcast(long), ["mmsi", "start"], "left_anti").drop("start"))
        halves = open_.join(F.broadcast(split), ["mmsi", "start"]).where("p.at != split.at").select(
            "mmsi",
            "p",
            F.when(F.col("p.at") < F.col("split.at"), F.col("a")).otherwise(F.col("split")).alias("a"),
            F.when(F.col("p.at") < F.col("split.at"), F.col("split")).otherwise(F.col("b")).alias("b"),
        )
        inner = stored(halves, "stretches")
    for part in done:
        inner = inner.union(part)
    flat = inner.select("mmsi", "p.*", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in "ab" for c in POINT])
    ordered = flat.repartition("mmsi").sortWithinPartitions("mmsi", "at")
    thinned = ordered.mapInPandas(
        lambda frames: _thin_all(frames, tolerance_km), "mmsi long, at long, latitude double, longitude double"
    )
    return kept.select("mmsi", "p.*").union(thinned).select(
        "mmsi", from_epoch_seconds(F.col("at")).alias("timestamp"), "latitude", "longitude"
    )


def _thin_all(frames: Iterator[pd.DataFrame], tolerance_km: float) -> Iterator[pd.DataFrame]:
    """The kept reports between the ends of stretches, which come one after another in order of time."""
    held, size, enough = [], 0, AT_ONCE
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size < enough:
            continue
        rows = pd.concat(held, ignore_index=True)
        last = rows.iloc[-1]
        # The last stretch may go on in the next frame.
        whole = len(rows) - int(((rows["mmsi"] == last["mmsi"]) & (rows["a_at"] == last["a_at"])).sum())
        if whole:
            yield _thin(rows.iloc[:whole], tolerance_km)
        held, size = [rows.iloc[whole:]], len(rows) - whole
        enough = max(AT_ONCE, 2 * size)
    if held:
        yield _thin(pd.concat(held, ignore_index=True), tolerance_km)


def _thin(rows: pd.DataFrame, tolerance_km: float) -> pd.DataFrame:
    """The kept reports of whole stretches. All open stretches are split at once, again and again."""
    at, lat, lon = (rows[name].to_numpy(float) for name in POINT)
    vessel, start = rows["mmsi"].to_numpy(), rows["a_at"].to_numpy()
    begin = np.flatnonzero(np.append(True, (vessel[1:] != vessel[:-1]) | (start[1:] != start[:-1])))
    end = np.append(begin[1:], len(rows))
    ends = [rows[f"{end}_{name}"].to_numpy(float)[begin] for end in "ab" for name in POINT]
    kept = np.zeros(len(rows), bool)
    while len(begin):
        size = end - begin
        offset = np.cumsum(size) - size
        stretch = np.repeat(np.arange(len(size)), size)
        row = np.arange(size.sum()) + (begin - offset)[stretch]
        a_at, a_lat, a_lon, b_at, b_lat, b_lon = ends
        turn = (b_lon - a_lon + 180) % 360 - 180
        part = (at[row] - a_at[stretch]) / (b_at - a_at)[stretch]
        to_lat = a_lat[stretch] + (b_lat - a_lat)[stretch] * part
        to_lon = a_lon[stretch] + turn[stretch] * part
        # No way is longer than on a plane of degrees, which is soon told for the many reports near their place.
        plane = np.hypot(lat[row] - to_lat, lon[row] - to_lon) * (np.pi / 180 * EARTH_KM)
        away, off = np.flatnonzero(plane > 0.999 * tolerance_km), np.zeros(len(row))
        off[away] = km_between(to_lat[away], to_lon[away], lat[row[away]], lon[row[away]])
        farthest = np.maximum.reduceat(off, offset)
        # The earliest of equally far ones.
        equal = np.flatnonzero((off > tolerance_km) & (off == farthest[stretch]))
        open_, first = np.unique(stretch[equal], return_index=True)
        split = row[equal[first]]
        kept[split] = True
        middle = [at[split], lat[split], lon[split]]
        before, after = [x[open_] for x in ends[:3]], [x[open_] for x in ends[3:]]
        begin, end = np.append(begin[open_], split + 1), np.append(split, end[open_])
        some = end > begin
        begin, end = begin[some], end[some]
        ends = [np.append(x, y)[some] for x, y in zip(before + middle, middle + after)]
    return rows.loc[kept, ["mmsi", *POINT]]
