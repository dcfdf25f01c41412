"""Account for every raw row before a load: which ones it would take, drop or fail on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.times import parse_day_first
from seatrack.operators import clean as C
from seatrack.schema import CHUNK_ROWS, REPORT_COLUMNS

REASONS = ("bad_position", "repeats", "bad_time")


def unloadable_rows(reports: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """file_name, line_no, reason of each row that a load drops or fails on.

    ``bad_position`` is a latitude that is missing or above 90, ``repeats`` an exact repeat of an
    earlier row of its batch, and ``bad_time`` a missing or unreadable time or an unreadable ETA.
    """
    placed = F.coalesce(C.position_ok(F.col("latitude")), F.lit(False))
    outside = reports.where(~placed).select("file_name", "line_no", F.lit("bad_position").alias("reason"))
    rows = C.cluster_by_station(C.with_chunk(C.normalise_reports(C.filter_positions(reports)), chunk_rows))
    rest = [c for c in REPORT_COLUMNS if c != "mmsi"]
    copies = Window.partitionBy(*C.STATION_KEYS, *rest).orderBy("line_no")
    bad_time = parse_day_first(F.col("ts_text")).isNull() | (
        F.col("eta_text").isNotNull() & parse_day_first(F.col("eta_text")).isNull()
    )
    reason = F.when(F.col("copy") > 1, "repeats").when(bad_time, "bad_time")
    inside = rows.withColumn("copy", F.row_number().over(copies)).select("file_name", "line_no", reason.alias("reason"))
    return outside.unionByName(inside.where("reason IS NOT NULL"))


def archive_report(reports: DataFrame, unloadable: DataFrame) -> DataFrame:
    """file_name, raw_rows, the number of rows for each reason, and ``loadable``, all others."""
    raw = reports.groupBy("file_name").agg(F.count("*").alias("raw_rows"))
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    bad = unloadable.groupBy(F.col("file_name").alias("bad_file")).agg(*counts)
    numbers = {r: F.coalesce(r, F.lit(0)) for r in REASONS}
    joined = raw.join(bad, F.col("file_name").eqNullSafe(F.col("bad_file")), "left").withColumns(numbers)
    return joined.select("file_name", "raw_rows", *REASONS, F.expr(f"raw_rows - {' - '.join(REASONS)}").alias("loadable"))
