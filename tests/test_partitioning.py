"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

from seatrack.plans import jobs
from tests.compare import diff

ORDER_SENSITIVE = [
    jobs.ship_type_table,
    jobs.vessel_table,
    jobs.vessel_trajectory_table,
    jobs.trajectory_vertices,
    jobs.dedup_reports,
]


def test_same_rows_with_other_partition_counts(spark, odd):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = {}
    try:
        for n in ("3", "13"):
            spark.conf.set(key, n)
            results[n] = [job(spark, odd).collect() for job in ORDER_SENSITIVE]
    finally:
        spark.conf.set(key, before)
    for job, a, b in zip(ORDER_SENSITIVE, results["3"], results["13"]):
        assert not diff(a, b), job.__name__
