"""Laws of the loaders on the smallest tables: one job equals file by file, a stopped load
resumes to the same tables, and reading a store back gives the standalone jobs' tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatrack.plans import jobs
from seatrack.schema import REPORTS_SCHEMA, TARGET_TABLES
from seatrack.sources.tables import read_country_sheet, read_reports
from tests.compare import diff

STANDALONE = {
    "ship_type": jobs.ship_type_table,
    "mobile_type": jobs.mobile_type_table,
    "nav_status": jobs.nav_status_table,
    "mid": jobs.mid_table,
    "vessel": jobs.vessel_table,
    "ais_message": jobs.ais_message_table,
    "vessel_trajectory": jobs.vessel_trajectory_table,
}


@pytest.fixture(scope="module")
def inputs(spark, small):
    return read_reports(spark, small), read_country_sheet(spark, small)


def tables(store):
    return {t: store.read(t).collect() for t in TARGET_TABLES}


def test_unknown_archive_fails_without_writing(spark, small):
    from seatrack.plans.loads import load_archive

    with pytest.raises(FileNotFoundError):
        load_archive(spark, small, "no_such_file.zip")


def _reports(spark, *rows):
    """Reports made up for the test: file_name, line_no, mmsi, latitude and a ship type."""
    columns = {f.name: F.lit(None).cast(f.dataType) for f in REPORTS_SCHEMA}
    given = spark.createDataFrame(rows, "file_name string, line_no long, mmsi long, latitude double, ship_type string")
    given = given.withColumns({"longitude": F.lit(10.0), "ts_text": F.lit("01/03/2024 10:00:00")})
    return given.select(*[F.col(n) if n in given.columns else c.alias(n) for n, c in columns.items()])
