"""Reading the loaded star schema back as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_messages(
    messages: DataFrame, dictionaries: DataFrame, vessels: DataFrame, mid: DataFrame
) -> DataFrame:
    """Each message with its type of mobile, status, vessel name, ship type and country as text.

    All lookups are left joins, so a message is never lost and a missing id, row or name gives
    NULL. The dictionaries and the country table are small; the registry join is on the
    station id, where adaptive execution splits a station that sends a large share of messages.
    """

    def names(dictionary: str, id_col: str, name_col: str) -> DataFrame:
        return dictionaries.where(F.col("dictionary") == dictionary).select(
            F.col("id").alias(id_col), F.col("name").alias(name_col)
        )

    registry = vessels.select(
        F.col("mmsi").alias("vessel_mmsi"),
        F.col("name").alias("vessel_name"),
        F.col("ship_type_id").alias("_ship_type_id"),
        F.col("country_id").alias("_country_id"),
    )
    countries = mid.select(F.col("id").alias("_country_id"), "country")
    out = (
        messages.join(names("mobile_type", "mobile_type_id", "mobile_type"), "mobile_type_id", "left")
        .join(names("nav_status", "nav_status_id", "nav_status"), "nav_status_id", "left")
        .join(registry, "vessel_mmsi", "left")
        .join(names("ship_type", "_ship_type_id", "ship_type"), "_ship_type_id", "left")
        .join(countries, "_country_id", "left")
    )
    return out.select(
        "timestamp",
        "vessel_mmsi",
        "vessel_name",
        "ship_type",
        "country",
        "mobile_type",
        "nav_status",
        "destination",
        "rot",
        "sog",
        "cog",
        "heading",
        "draught",
        "cargo_type",
        "eta",
        "data_source_type",
    )


def name_vessels(rows: DataFrame, dictionaries: DataFrame, vessels: DataFrame, mid: DataFrame) -> DataFrame:
    """``rows`` with name, ship_type and country of their ``mmsi``; NULL where something is missing."""
    registry = vessels.select("mmsi", "name", "ship_type_id", "country_id")
    types = dictionaries.where("dictionary = 'ship_type'").select(F.col("id").alias("ship_type_id"), F.col("name").alias("ship_type"))
    named = rows.join(registry, "mmsi", "left").join(types, "ship_type_id", "left")
    named = named.join(mid.select(F.col("id").alias("country_id"), "country"), "country_id", "left")
    return named.select(*rows.columns, "name", "ship_type", "country")
