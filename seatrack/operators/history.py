"""A history of reports that answers questions about an area and a time span from a small part of it.

Reports lie in a folder for each day, and within it along a Z-shaped curve over the globe. So the rows
near each other in a file come from one area, and the reader skips files and row groups whose smallest
and largest positions lie elsewhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Reports in one row group, the least part that can be skipped, by their size of about 40 bytes.
GROUP_BYTES = 4 << 20


def _spread(number: Column) -> Column:
    """The lowest 16 bits of a number with a free bit after each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return number


def area_order(latitude: Column, longitude: Column) -> Column:
    """The place of a position on the curve: its coordinates in 2^16 steps, bit by bit in turn."""
    def steps(degrees: Column, least: int, span: int) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(65535), F.floor((degrees - least) * (65536 / span)))).cast("long")

    return _spread(steps(latitude, -90, 180)).bitwiseOR(F.shiftleft(_spread(steps(longitude, -180, 360)), 1))


def add_to_history(timed: DataFrame, path: str) -> None:
    """Adds cleaned reports with their ``timestamp`` to the history in ``path``, each exactly once.

    A day's folder has the reports of that day, however late they arrived. Days and areas are dealt to
    tasks by ranges, so a busy day or area is split among them.
    """
    order = ["day", "area"]
    rows = timed.select("file_name", "line_no", "mmsi", "timestamp", "latitude", "longitude").withColumns(
        {"day": F.to_date("timestamp"), "area": area_order(F.col("latitude"), F.col("longitude"))}
    )
    (
        rows.repartitionByRange(*order, "timestamp")
        .sortWithinPartitions(*order, "timestamp")
        .drop("area")
        .write.mode("append")
        .option("parquet.block.size", GROUP_BYTES)
        .partitionBy("day")
        .parquet(path)
    )


def area_reports(
    spark: SparkSession,
    path: str,
    latitudes: tuple[float, float],
    longitudes: tuple[float, float],
    start: dt.datetime,
    end: dt.datetime,
) -> DataFrame:
    """The history's reports in an area, limits included, from ``start`` up to but without ``end``.

    An area over the 180th meridian has its western limit above its eastern one. Reports without a
    longitude are in no area.
    """
    west, east = longitudes
    inside = F.col("longitude").between(west, east)
    if west > east:
        inside = (F.col("longitude") >= west) | (F.col("longitude") <= east)
    begin, until = (F.lit(str(t)).cast("timestamp_ntz") for t in (start, end))
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return (
        spark.read.parquet(path)
        .where(F.col("day").between(F.lit(start.date()), F.lit(last_day)))
        .where(F.col("latitude").between(*latitudes) & inside)
        .where((F.col("timestamp") >= begin) & (F.col("timestamp") < until))
        .select("file_name", "line_no", "mmsi", "timestamp", "latitude", "longitude")
    )
