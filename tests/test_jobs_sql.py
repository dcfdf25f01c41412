"""Every job with an SQL statement of its result gives the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from seatrack.plans import jobs
from seatrack.plans.sql_statements import statements
from tests.compare import diff, duckdb_rows

JOBS = [n for n in sorted(statements()) if hasattr(jobs, n)]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duckdb_rows(folder, statements()[name])
    assert not diff(got, want)


def test_parse_times_fails_on_a_bad_time(spark, small, tmp_path):
    reports = spark.read.parquet(f"{small}/ais_reports.parquet")
    first = reports.orderBy("file_name", "line_no").limit(1).collect()[0]
    from pyspark.sql import functions as F

    broken = reports.withColumn(
        "ts_text",
        F.when(
            (F.col("file_name") == first.file_name) & (F.col("line_no") == first.line_no)
            & (F.col("latitude") <= 90),
            F.lit("31/02/2024 12:00:00"),
        ).otherwise(F.col("ts_text")),
    )
    folder = tmp_path / "broken"
    folder.mkdir()
    for t in ["country_sheet", "prior_countries", "prior_dictionaries", "prior_vessels", "prior_tracks"]:
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(str(folder / f"{t}.parquet"))
    broken.write.parquet(str(folder / "ais_reports.parquet"))
    if first.latitude is None or not first.latitude <= 90:
        pytest.skip("first report fails the position test")
    with pytest.raises(Exception, match="unparseable time"):
        jobs.parse_times(spark, str(folder)).collect()
