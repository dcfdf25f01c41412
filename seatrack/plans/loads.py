"""Named load jobs over a folder of tables.

Each job loads the report feed of ``folder`` onto a fresh store under the cluster's checkpoint
folder (``spark.checkpoint.dir``) and returns the seven tables' row counts, read back from
what was written. The store stays in place for inspection; :func:`store_of` finds it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.plans.load import bulk_load as bulk_unit
from seatrack.plans.load import load_files, open_store, stored_state
from seatrack.plans.store import TableStore
from seatrack.session import new_work_dir
from seatrack.sources.tables import read_country_sheet, read_reports

_LAST_STORES: dict[str, TableStore] = {}


def store_of(job: str) -> TableStore:
    """The store the last run of ``job`` in this process wrote."""
    return _LAST_STORES[job]


def _new_store(spark: SparkSession, job: str, seed: dict[str, DataFrame]) -> TableStore:
    store = open_store(spark, new_work_dir(spark, job), seed)
    _LAST_STORES[job] = store
    return store


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive, one after another in file order, onto the stored tables."""
    store = _new_store(spark, "incremental_load", stored_state(spark, folder))
    load_files(store, read_reports(spark, folder), read_country_sheet(spark, folder))
    return store.counts()


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive in file order into empty tables, with the country sheet."""
    store = _new_store(spark, "initial_load", {})
    load_files(store, read_reports(spark, folder), read_country_sheet(spark, folder))
    return store.counts()


def smallest_file(reports: DataFrame) -> str:
    """The first archive in loading order."""
    return reports.agg(F.min("file_name").alias("f")).first().f


def load_archive(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """One archive (by default the first in file order) onto the stored tables, as one run of
    the command line does. Fails without writing when no report comes from that file."""
    reports = read_reports(spark, folder)
    name = file_name or smallest_file(reports)
    selected = reports.where(F.col("file_name") == name)
    if not selected.limit(1).collect():
        raise FileNotFoundError(f"no reports from archive {name!r}")
    store = _new_store(spark, "load_archive", stored_state(spark, folder))
    load_files(store, selected, read_country_sheet(spark, folder), files=[name])
    return store.counts()


def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: every archive in one unit, each table written by a single job."""
    store = _new_store(spark, "bulk_load", stored_state(spark, folder))
    bulk_unit(store, read_reports(spark, folder), read_country_sheet(spark, folder))
    return store.counts()
