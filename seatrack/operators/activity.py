"""Daily activity per vessel: how much each station reported and how far it sailed each day.

Days are calendar days of the zone-less report time. Within a vessel's day, cleaned reports are
taken in time order (ties by file and line); the distance is the sum of great-circle distances
between consecutive valid positions (latitude within [-90, 90], longitude within [-180, 180]),
whatever reports without one lie between them, on a sphere of radius 6371.0088 km (the mean
Earth radius). A leg from one day into the next counts for neither. Time under way is the
sum of the gaps after reports whose navigational status starts with ``Under way``.

Reports are followed within each hour first, and a day's hours are joined by their first and last
reports, so that no task sorts the whole day of a station that reports without pause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.times import epoch_seconds

EARTH_RADIUS_KM = 6371.0088


def _valid(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Haversine distance in kilometres between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _leg_km(before: Column, here: Column) -> Column:
    """Distance between two positions; null if one of them is."""
    km = great_circle_km(before["latitude"], before["longitude"], here["latitude"], here["longitude"])
    return F.when(before.isNotNull() & here.isNotNull(), km)


def _under_way_s(before: Column, here: Column) -> Column:
    """Seconds between two reports if the first one was sent under way."""
    return F.when(before["under_way"], epoch_seconds(here["timestamp"]) - epoch_seconds(before["timestamp"]))


def daily_activity(timed: DataFrame) -> DataFrame:
    """mmsi, day, reports, first_time, last_time, distance_km, hours_under_way."""
    under_way = F.coalesce(F.col("nav_status").startswith("Under way"), F.lit(False)).alias("under_way")
    order = ["timestamp", "file_name", "line_no"]
    rows = timed.select(
        "mmsi",
        F.to_date("timestamp").alias("day"),
        F.hour("timestamp").alias("hour"),
        F.struct(*order, under_way).alias("report"),
        F.when(
            _valid(F.col("latitude"), F.col("longitude")), F.struct(*order, "latitude", "longitude")
        ).alias("position"),
    )
    report, position = F.col("report"), F.col("position")
    w = Window.partitionBy("mmsi", "day", "hour").orderBy("report")
    before = F.last("position", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    steps = rows.withColumns(
        {"km": _leg_km(before, position), "under_way_s": _under_way_s(F.lag("report").over(w), report)}
    )
    hours = steps.groupBy("mmsi", "day", "hour").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("report").alias("first"),
        F.max("report").alias("last"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.sum("km").alias("km"),
        F.sum("under_way_s").alias("under_way_s"),
    )
    w = Window.partitionBy("mmsi", "day").orderBy("hour")
    before = F.last("last_position", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    joined = hours.withColumns(
        {
            "km_between": _leg_km(before, F.col("first_position")),
            "s_between": _under_way_s(F.lag("last").over(w), F.col("first")),
        }
    )

    def total(*names: str) -> Column:
        return sum((F.coalesce(F.sum(name), F.lit(0.0)) for name in names), F.lit(0.0))

    return joined.groupBy("mmsi", "day").agg(
        F.sum("reports").alias("reports"),
        F.min("first.timestamp").alias("first_time"),
        F.max("last.timestamp").alias("last_time"),
        F.round(total("km", "km_between"), 3).alias("distance_km"),
        F.round(total("under_way_s", "s_between") / 3600.0, 3).alias("hours_under_way"),
    )
