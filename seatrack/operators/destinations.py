"""Changes of the destination that a vessel's crew has typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def destination_changes(timed: DataFrame) -> DataFrame:
    """mmsi, change_no, reported_at, destination, previous_destination.

    ``timed`` are cleaned reports with their ``timestamp``. Reports without a destination are no
    change. Spaces around a text and letter case don't tell destinations apart; going back to
    an earlier one is a change. Reports of a vessel are taken in time order, ties by file and line.
    Each day is reduced to its own changes first, so that no task sorts a vessel's whole history.
    """
    order = Window.partitionBy("mmsi").orderBy("timestamp", "file_name", "line_no")
    within_day = Window.partitionBy("mmsi", "day").orderBy("timestamp", "file_name", "line_no")
    typed = timed.select("mmsi", "timestamp", "file_name", "line_no", F.trim("destination").alias("destination"))
    typed = typed.where("destination != ''")
    changes = typed.withColumn("day", F.to_date("timestamp"))
    for reports in (within_day, order):
        before = F.lower(F.lag("destination").over(reports))
        changes = changes.withColumn("same", F.lower("destination").eqNullSafe(before)).where("NOT same")
    return changes.select(
        "mmsi",
        F.row_number().over(order).cast("long").alias("change_no"),
        F.col("timestamp").alias("reported_at"),
        "destination",
        F.lag("destination").over(order).alias("previous_destination"),
    )
