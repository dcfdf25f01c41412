"""Parquet tables: the report feed as a table, the country sheet and the stored state.

Each reader takes the folder that holds the tables, so the same jobs run on any copy of them.
Reads select columns by name; Catalyst prunes the rest at the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.schema import REPORTS_SCHEMA


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports (``ais_reports``): file_name, line_no and the 26 report columns."""
    df = _table(spark, folder, "ais_reports")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORTS_SCHEMA])


def read_country_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The MID sheet (``country_sheet``): row_no, digit, allocated_to."""
    return _table(spark, folder, "country_sheet").select(
        F.col("row_no").cast("long"), F.col("digit").cast("long"), "allocated_to"
    )


def scan_country_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The MID sheet from a CSV file with ``Digit`` and ``Allocated to`` among its columns:
    row_no (from 0, in the file's order), digit, allocated_to (as written; NULL if empty).

    A file without one of the two columns fails, as does a digit that is no number. The sheet
    has a few hundred rows, so one task reads it, which keeps its order.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8"}
    sheet = spark.read.options(**options).csv(path).coalesce(1)
    if absent := {"Digit", "Allocated to"} - set(sheet.columns):
        raise ValueError(f"{path} has no column {', '.join(sorted(absent))}")
    return sheet.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col("Digit").cast("long").alias("digit"),
        F.col("Allocated to").alias("allocated_to"),
    )


def read_prior_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ``mid`` rows: id, country, country_short."""
    return _table(spark, folder, "prior_countries").select(
        F.col("id").cast("long"), "country", F.col("country_short").cast("string")
    )


def read_prior_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Stored dictionary rows of all three dictionaries: dictionary, id, name."""
    return _table(spark, folder, "prior_dictionaries").select(
        "dictionary", F.col("id").cast("long"), "name"
    )


def read_prior_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ``vessel`` registry rows."""
    from seatrack.schema import VESSEL_SCHEMA

    df = _table(spark, folder, "prior_vessels")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in VESSEL_SCHEMA])


def read_prior_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ``vessel_trajectory`` lines: mmsi, srid, trajectory."""
    return _table(spark, folder, "prior_tracks").select(
        F.col("mmsi").cast("long"), F.col("srid").cast("int"), "trajectory"
    )
