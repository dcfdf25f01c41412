"""Named jobs over a folder of tables.

Each job takes a Spark session and the folder holding the report feed (``ais_reports``), the
country sheet and the stored state (``prior_*``), and returns a DataFrame. They are lazy: the
work runs when the result is written or collected, so Catalyst can prune columns and push
filters into the Parquet scans, and shared sub-plans (the cleaned reports) are computed once
and reused by exchange reuse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import arrivals as A
from seatrack.operators import clean as C
from seatrack.operators import countries as K
from seatrack.operators import dictionaries as D
from seatrack.operators import enrich as E
from seatrack.operators import harbours as H
from seatrack.operators import history as HI
from seatrack.operators import messages as M
from seatrack.operators import port_calls as PC
from seatrack.operators import positions as P
from seatrack.operators import quarantine as Q
from seatrack.operators import speeds as S
from seatrack.operators import tracks as T
from seatrack.operators import trajectories as TR
from seatrack.operators import vessels as V
from seatrack.schema import REPORT_COLUMNS
from seatrack.session import checkpoint_root, new_work_dir, stored
from seatrack.sources.tables import (
    read_country_sheet,
    read_prior_countries,
    read_prior_dictionaries,
    read_prior_tracks,
    read_prior_vessels,
    read_reports,
)


# ---------------------------------------------------------------- cleaning


def missing_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every report with missing-value tokens and NaN turned into NULL; no row dropped."""
    return C.normalise_reports(read_reports(spark, folder)).select(
        "file_name", "line_no", *REPORT_COLUMNS
    )


def filter_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Reports passing the position test (latitude at most 90), repeats kept."""
    reports = read_reports(spark, folder).select("file_name", "line_no", "latitude", "longitude")
    kept = C.normalise_reports(C.filter_positions(reports))
    return kept.select("file_name", "line_no", "latitude", "longitude")


def dedup_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of exact repeats within each batch: first line and number of copies."""
    return C.dedup_reports(read_reports(spark, folder))


def cleaned_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned reports every table is loaded from."""
    return C.clean_reports(read_reports(spark, folder))


def valid_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned reports with their exact repeats: enough for what repeats cannot change, such as
    names and first values, and read without a shuffle."""
    return C.with_chunk(C.normalise_reports(C.filter_positions(read_reports(spark, folder))))


def clean_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports: normalised, position-tested, first of each repeat within a batch."""
    return cleaned_reports(spark, folder)


def parse_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned report's time and ETA as zone-less timestamps; fails on unparseable text."""
    return C.parse_times(cleaned_reports(spark, folder))


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return C.with_times(cleaned_reports(spark, folder))


# ---------------------------------------------------------------- dictionaries and countries


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    # Ids need the new names twice; the reports are scanned for them once.
    known = read_prior_dictionaries(spark, folder)
    return D.assign_ids(stored(D.dictionary_additions(valid_reports(spark, folder), known), "new-names"), known)


def _dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """All three dictionaries after the load, for the lookup joins."""
    known = read_prior_dictionaries(spark, folder)
    return stored(D.all_dictionaries(known, _entries(spark, folder)).coalesce(1), "dictionaries")


def _dictionary_table(spark: SparkSession, folder: str, dictionary: str) -> DataFrame:
    stored = read_prior_dictionaries(spark, folder)
    return D.dictionary_table(stored, _entries(spark, folder), dictionary)


def ship_type_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ship_type dictionary after loading every batch."""
    return _dictionary_table(spark, folder, "ship_type")


def mobile_type_table(spark: SparkSession, folder: str) -> DataFrame:
    """The mobile_type dictionary after loading every batch."""
    return _dictionary_table(spark, folder, "mobile_type")


def nav_status_table(spark: SparkSession, folder: str) -> DataFrame:
    """The nav_status dictionary after loading every batch."""
    return _dictionary_table(spark, folder, "nav_status")


def dictionary_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Names the load adds to each dictionary, with the batch each first appeared in."""
    stored = read_prior_dictionaries(spark, folder)
    return D.dictionary_additions(valid_reports(spark, folder), stored).select(
        "dictionary", "name", "file_name", "chunk"
    )


def countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country rows of the MID sheet: first row of each code."""
    return K.sheet_countries(read_country_sheet(spark, folder))


def mid_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored country table plus the sheet's new codes."""
    return K.mid_table(read_country_sheet(spark, folder), read_prior_countries(spark, folder))


def vessel_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's MMSI prefix and, when the sheet knows it, its country code."""
    return K.vessel_country(valid_reports(spark, folder), read_country_sheet(spark, folder))


# ---------------------------------------------------------------- vessels


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    dictionaries = _dictionaries(spark, folder)
    return V.vessel_profiles(valid_reports(spark, folder), dictionaries, read_country_sheet(spark, folder))


def vessel_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One consolidated profile per batch and MMSI."""
    return _profiles(spark, folder)


def vessel_table(spark: SparkSession, folder: str) -> DataFrame:
    """The vessel registry after loading every batch."""
    return V.vessel_table(_profiles(spark, folder), read_prior_vessels(spark, folder))


def registry_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels the load registers, with their earliest batch and number of cleaned reports."""
    return V.registry_additions(cleaned_reports(spark, folder), read_prior_vessels(spark, folder))


# ---------------------------------------------------------------- messages


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    timed = _timed(spark, folder)
    return M.message_rows(timed, _dictionaries(spark, folder))


def ais_message_table(spark: SparkSession, folder: str) -> DataFrame:
    """The message rows the load appends, over all batches."""
    from seatrack.schema import MESSAGE_COLUMNS

    return _messages(spark, folder).select(*MESSAGE_COLUMNS)


def message_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Each appended message with its names, vessel, ship type and country as text."""
    from seatrack.schema import MESSAGE_COLUMNS

    cleaned = cleaned_reports(spark, folder)
    dictionaries = _dictionaries(spark, folder)
    sheet = read_country_sheet(spark, folder)
    messages = M.message_rows(C.with_times(cleaned), dictionaries).select(*MESSAGE_COLUMNS)
    profiles = V.vessel_profiles(valid_reports(spark, folder), dictionaries, sheet)
    vessels = V.vessel_table(profiles, read_prior_vessels(spark, folder))
    mid = K.mid_table(sheet, read_prior_countries(spark, folder))
    return E.enrich_messages(messages, dictionaries, vessels, mid)


# ---------------------------------------------------------------- trajectories


def trajectory_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and MMSI, the time-ordered measured line of its cleaned positions."""
    return TR.segments(_timed(spark, folder))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    stored = read_prior_tracks(spark, folder)
    # Lines use the segments and their ends; a checkpoint makes both from one scan of the reports.
    checkpoint_root(spark)
    segs = TR.segments(_timed(spark, folder)).checkpoint()
    appended = TR.append_pieces(segs, TR.line_tails(stored))
    return TR.seed_pieces(stored).unionByName(appended)


def vessel_trajectory_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's stored line extended by its segments in batch order."""
    return TR.fold_lines(_pieces(spark, folder))


def trajectory_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vertex of every vessel line, numbered in line order."""
    return TR.line_vertices(_pieces(spark, folder))


def trajectory_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Every vessel line as well-known text of a measured line string."""
    return TR.line_texts(_pieces(spark, folder))


def trajectory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What path each vessel took: vertex count and first and last time of its line."""
    return TR.line_summary(_pieces(spark, folder))



# ---------------------------------------------------------------- activity


def vessel_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per vessel and day: reports, first and last time, distance sailed, hours under way."""
    from seatrack.operators.activity import daily_activity

    return daily_activity(_timed(spark, folder))


def destination_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vessel, each change of the crew-typed destination and when it was first reported."""
    from seatrack.operators import destinations

    return destinations.destination_changes(_timed(spark, folder))


# ---------------------------------------------------------------- traffic


def port_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Spans in which a vessel is moored or at anchor near one position."""
    return PC.calls(_timed(spark, folder)).drop("sailed_km", "file_name", "line_no")


def voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's way from one port call to the next, with the distance sailed."""
    return PC.voyages(PC.calls(_timed(spark, folder)))


def harbours(spark: SparkSession, folder: str) -> DataFrame:
    """Harbours and anchorages, found from where ships stop."""
    return H.harbours(stored(PC.calls(_timed(spark, folder)), "port-calls"))


def harbour_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages between each two harbours and how long they usually take."""
    return H.harbour_traffic(stored(PC.calls(_timed(spark, folder)), "port-calls"))


def eta_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far crews' typed arrival times are off, by hours left before the arrival."""
    timed = _timed(spark, folder)
    return A.eta_accuracy(timed, PC.calls(timed))


def mmsi_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks that one ship could have sailed, of each MMSI. Every report's track is written to a work folder."""
    return T.track_summary(stored(T.assign_tracks(_timed(spark, folder)), "tracks"))


def simplified_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The reports from which all positions can be estimated to within 100 metres."""
    return T.simplify_tracks(_timed(spark, folder))


def usual_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Slow, usual and fast speeds in each sea area and hour of the day, from each archive's summary."""
    path = new_work_dir(spark, "speeds")
    S.add_summaries(_timed(spark, folder), path)
    return S.usual_speeds(spark, path)


def area_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports from the Danish straits in three days, from a history of all reports."""
    path = new_work_dir(spark, "history")
    HI.add_to_history(_timed(spark, folder), path)
    return HI.area_reports(spark, path, (55, 56), (10, 12), dt.datetime(2024, 3, 28), dt.datetime(2024, 3, 31))


def latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each vessel was last seen, with its name, ship type and country."""
    seen = P.latest_positions(_timed(spark, folder), read_prior_tracks(spark, folder))
    dictionaries = _dictionaries(spark, folder)
    sheet = read_country_sheet(spark, folder)
    profiles = V.vessel_profiles(valid_reports(spark, folder), dictionaries, sheet)
    vessels = V.vessel_table(profiles, read_prior_vessels(spark, folder))
    return E.name_vessels(seen, dictionaries, vessels, K.mid_table(sheet, read_prior_countries(spark, folder)))


def hourly_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where every vessel was at each full hour, interpolated between close reports."""
    return P.hourly_positions(_timed(spark, folder))


def traffic_density(spark: SparkSession, folder: str) -> DataFrame:
    """Ships, and ships by day, that reported from each cell of a fine grid."""
    return P.traffic_density(C.with_times(valid_reports(spark, folder)))


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of moving ships that came within a nautical mile of each other."""
    return P.close_encounters(C.with_times(valid_reports(spark, folder)))


def check_archives(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per archive, how many rows a load would take, drop or fail on. The rows that it wouldn't
    take are written with their reason to ``quarantine``, by default a new work folder."""
    reports = read_reports(spark, folder)
    path = quarantine or new_work_dir(spark, "quarantine")
    Q.unloadable_rows(reports).write.parquet(path)
    return Q.archive_report(reports, spark.read.parquet(path))
