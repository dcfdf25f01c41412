"""Cleaning raw reports: missing values, the position test, batches and exact repeats.

A *batch* is what the feed loader processes in one go: the rows of one file cut into chunks of
:data:`~seatrack.schema.CHUNK_ROWS` data lines. Batches are ordered by file name, then chunk;
rows within a batch by line number. De-duplication never crosses a batch boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.functions.cleaning import nan_to_null, token_to_null
from seatrack.functions.times import require_day_first
from seatrack.schema import CHUNK_ROWS, DOUBLE_COLUMNS, REPORT_COLUMNS, STRING_COLUMNS

BATCH_COLUMNS = ["file_name", "chunk"]


def chunk_of(line_no: Column, chunk_rows: int = CHUNK_ROWS) -> Column:
    """0-based chunk of a 1-based data line."""
    return F.floor((line_no - 1) / F.lit(chunk_rows)).cast("int")


def normalise_reports(reports: DataFrame) -> DataFrame:
    """Missing-value tokens in string columns and NaN in double columns become NULL.

    One row per input row; other values are kept byte for byte. Applying it twice changes
    nothing. Columns not in the report schema (``file_name``, ``line_no``, ...) pass through.
    """
    exprs = []
    for name in reports.columns:
        if name in STRING_COLUMNS:
            exprs.append(token_to_null(F.col(name)).alias(name))
        elif name in DOUBLE_COLUMNS:
            exprs.append(nan_to_null(F.col(name)).alias(name))
        else:
            exprs.append(F.col(name))
    return reports.select(*exprs)


def position_ok(latitude: Column) -> Column:
    """The feed's only position test: latitude at most 90 (NULL and NaN fail, -95 passes)."""
    return latitude <= 90


def filter_positions(reports: DataFrame) -> DataFrame:
    """Rows whose latitude passes :func:`position_ok`; repeats kept, longitude untested.

    NaN and NULL both fail ``<= 90``, so the test gives the same rows on raw and on normalised
    reports. Applied to raw rows it reaches the Parquet scan as a pushed filter.
    """
    return reports.where(position_ok(F.col("latitude")))


def with_chunk(reports: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``chunk``, the batch number within the file."""
    return reports.withColumn("chunk", chunk_of(F.col("line_no"), chunk_rows))


def _report_key_columns(reports: DataFrame) -> list[str]:
    # Every report column, plus any extra columns a scanner packed from unknown headers.
    extra = [c for c in reports.columns if c == "extra"]
    return [c for c in REPORT_COLUMNS if c in reports.columns] + extra


STATION_KEYS = ["file_name", "chunk", "mmsi"]


def cluster_by_station(keyed: DataFrame) -> DataFrame:
    """Hash-partitions rows by batch and station (file_name, chunk, mmsi).

    Every later per-station step groups by keys that include these three -- exact repeats,
    vessel profiles, segments, distinct messages -- so this one shuffle serves them all and
    Spark plans no further exchange for them. A key never holds more than one chunk's lines,
    so even a station that sends a large share of the feed gives bounded partitions.
    """
    return keyed.repartition(*STATION_KEYS)


def dedup_groups(normalised: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Groups of rows equal in every report column within one batch.

    Returns file_name, chunk, the report columns, ``line_no`` of the group's first line and
    ``copies``, its number of rows. NULLs compare equal, text compares exactly. The rows are
    clustered by batch and station first (:func:`cluster_by_station`), which also satisfies
    the grouping, so the whole cleaning costs one shuffle.
    """
    keyed = cluster_by_station(with_chunk(normalised, chunk_rows))
    return keyed.groupBy("file_name", "chunk", *_report_key_columns(keyed)).agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")
    )


def dedup_reports(reports: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per group of exact repeats within a batch: first line and number of copies.

    No position test is applied; the copies add up to the number of raw rows.
    """
    groups = dedup_groups(normalise_reports(reports), chunk_rows)
    return groups.select("file_name", "line_no", "copies")


def clean_reports(reports: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Normalised rows that pass the position test, first of each exact repeat in a batch.

    Output columns: file_name, chunk, line_no and the 26 report columns. The position filter
    runs first, on the raw column, so it is pushed into the Parquet scan.
    """
    kept = normalise_reports(filter_positions(reports))
    groups = dedup_groups(kept, chunk_rows)
    extra = ["extra"] if "extra" in groups.columns else []
    return groups.select("file_name", "chunk", "line_no", *REPORT_COLUMNS, *extra)


def with_times(cleaned: DataFrame) -> DataFrame:
    """Adds ``timestamp`` and ``eta`` parsed from the day-first texts of cleaned rows.

    A missing or unparseable ``ts_text``, or an ``eta_text`` that is present but unparseable,
    makes the query fail. Only cleaned rows are parsed: rows dropped by the position test may
    carry junk times.
    """
    return cleaned.withColumns(
        {
            "timestamp": require_day_first(F.col("ts_text"), "time", allow_null=False),
            "eta": require_day_first(F.col("eta_text"), "ETA", allow_null=True),
        }
    )


def parse_times(cleaned: DataFrame) -> DataFrame:
    """file_name, line_no, timestamp and eta of each cleaned row; fails on a bad time."""
    return with_times(cleaned).select("file_name", "line_no", "timestamp", "eta")


def time_errors(cleaned: DataFrame) -> DataFrame:
    """Rows that would make a load fail: a missing mmsi, missing or unparseable ts_text, or a
    present but unparseable eta_text. Used to check a whole load before anything is written.

    Takes cleaned rows, or raw rows after :func:`position_rows`: an exact repeat carries the
    same texts as the row it repeats, so both give a failure for the same loads."""
    from seatrack.functions.times import parse_day_first

    ts = parse_day_first(F.col("ts_text"))
    eta = parse_day_first(F.col("eta_text"))
    bad = F.col("mmsi").isNull() | ts.isNull() | (F.col("eta_text").isNotNull() & eta.isNull())
    return cleaned.where(bad).select("file_name", "line_no", "mmsi", "ts_text", "eta_text")


def position_rows(reports: DataFrame) -> DataFrame:
    """Normalised file_name, line_no, mmsi, ts_text and eta_text of every row passing the
    position test: what decides whether a load is valid, read without any shuffle."""
    columns = ["file_name", "line_no", "mmsi", "latitude", "ts_text", "eta_text"]
    kept = filter_positions(reports.select(*columns))
    return normalise_reports(kept)
