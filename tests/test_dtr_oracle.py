"""The DTR jobs against their reference SQL, on the small tables and on odd rows."""

from __future__ import annotations

import pytest

from timepay.plans import dtr
from timepay.plans.sql import statement

from oracle import assert_same_rows

JOBS = {
    "dtr_file_validation": dtr.file_validation_job,
    "clean_raw_logs": dtr.clean_raw_logs_job,
    "punch_logs": dtr.punch_logs_job,
    "attendance_summary": dtr.attendance_summary_job,
    "first_in_last_out": dtr.first_in_last_out_job,
    "raw_row_counts": dtr.raw_row_counts_job,
    "directional_in_out": dtr.directional_in_out_job,
    "classify_punches": dtr.classify_punches_job,
    "run_statistics": dtr.run_statistics_job,
    "distinct_employees": dtr.distinct_employees_job,
    "total_tracked_hours": dtr.total_tracked_hours_job,
    "daily_log_counts": dtr.daily_log_counts_job,
    "daily_tracked_hours": dtr.daily_tracked_hours_job,
    "ordered_outputs": dtr.ordered_outputs_job,
    "dtr_raw_log_export": dtr.raw_log_export_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_tables_match_sql(spark, small_dir, name):
    assert_same_rows(JOBS[name](spark, small_dir), small_dir, statement(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows_match_sql(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), odd_dir, statement(name))
