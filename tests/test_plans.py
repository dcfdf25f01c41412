"""Physical plans: pruning and pushdown reach the scan, and no Python runs in the jobs."""

from __future__ import annotations

import re

from seatrack.operators import dictionaries
from seatrack.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_position_filter_and_columns_reach_the_scan(spark, small):
    text = plan_text(jobs.filter_positions(spark, small))
    assert "PushedFilters: [IsNotNull(latitude), LessThanOrEqual(latitude,90.0)]" in text
    assert "ReadSchema: struct<file_name:string,line_no:bigint,latitude:double,longitude:double>" in text


def test_no_python_in_table_jobs(spark, small):
    for job in (jobs.vessel_table, jobs.ais_message_table, jobs.trajectory_wkt, jobs.message_enriched):
        text = plan_text(job(spark, small))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "PythonUDF" not in text


def test_cleaning_is_one_shuffle(spark, small):
    text = plan_text(jobs.clean_reports(spark, small))
    assert text.count("Exchange hashpartitioning") == 1


def test_dictionaries_keep_their_true_size(spark, small, data_root):
    """Lookup joins broadcast the dictionaries: their estimated size doesn't follow the reports'."""
    for folder in (small, f"{data_root}/sf0.1"):
        dictionaries = jobs._dictionaries(spark, folder)
        size = dictionaries._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        assert int(str(size)) < 20_000


def test_names_are_found_without_sorting_the_reports(spark, small):
    text = plan_text(dictionaries.first_batches(jobs.valid_reports(spark, small)))
    # The last one in the text is the first to run.
    assert re.findall(r"\w+Aggregate", text)[-1] == "HashAggregate"
