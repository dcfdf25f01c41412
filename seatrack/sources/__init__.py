"""Readers: stored Parquet tables, zipped CSV archives and plain CSV files."""
from seatrack.sources.csv_files import scan_csv
from seatrack.sources.tables import (
    read_country_sheet,
    read_prior_countries,
    read_prior_dictionaries,
    read_prior_tracks,
    read_prior_vessels,
    read_reports,
)

__all__ = [
    "read_country_sheet",
    "read_prior_countries",
    "read_prior_dictionaries",
    "read_prior_tracks",
    "read_prior_vessels",
    "read_reports",
    "scan_csv",
]
