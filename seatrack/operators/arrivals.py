"""How well the arrival times that crews type come true."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.times import epoch_seconds
from seatrack.operators.positions import usable


def eta_accuracy(timed: DataFrame, calls: DataFrame) -> DataFrame:
    """lead_hours, etas, vessels, median_error, median_miss (hours), by full hours before the arrival.

    ``timed`` are cleaned reports with ``timestamp`` and ``eta``. A voyage has a vessel's reports from the first
    of one port call up to that of the next. Its last report of each lead hour counts, so that frequent
    senders weigh no more. Reports meet the voyages of their own day only.
    """
    order = Window.partitionBy("mmsi").orderBy("call_no")
    first = F.struct(F.col("arrival").alias("timestamp"), "file_name", "line_no")
    voyages = calls.select("mmsi", "call_no", "arrival", first.alias("next")).withColumn("begin", F.lag("next").over(order))
    days = F.sequence(F.to_date("begin.timestamp"), F.to_date("arrival"))
    voyages = voyages.where("begin IS NOT NULL").withColumn("day", F.explode(days))
    typed = usable(timed).where("eta IS NOT NULL").select(
        "mmsi", F.to_date("timestamp").alias("day"), F.struct("timestamp", "file_name", "line_no").alias("report"), "eta"
    )
    on_way = typed.join(voyages, ["mmsi", "day"]).where("report >= begin AND report < next")
    arrival = epoch_seconds(F.col("arrival"))
    lead = F.floor((arrival - epoch_seconds(F.col("report.timestamp"))) / 3600).alias("lead_hours")
    error = (arrival - epoch_seconds(F.max_by("eta", "report"))) / 3600
    counted = on_way.groupBy("mmsi", "call_no", "arrival", lead).agg(error.alias("error"))
    return counted.groupBy("lead_hours").agg(
        F.count("*").alias("etas"),
        F.count_distinct("mmsi").alias("vessels"),
        F.median("error").alias("median_error"),
        F.median(F.abs("error")).alias("median_miss"),
    )
