"""Job-catalogue reports against reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from claimforge.operators import catalog as cat
from claimforge.queries import catalog as q
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (q.list_agent_jobs, q.LIST_AGENT_JOBS_SQL),
    (q.count_agent_jobs, q.COUNT_AGENT_JOBS_SQL),
    (q.job_steps_in_databases, q.JOB_STEPS_IN_DATABASES_SQL),
    (q.job_target_databases, q.JOB_TARGET_DATABASES_SQL),
    (q.decode_job_schedules, q.DECODE_JOB_SCHEDULES_SQL),
    (q.packed_run_datetime, q.PACKED_RUN_DATETIME_SQL),
    (q.job_summary_report, q.JOB_SUMMARY_REPORT_SQL),
    (q.job_detail_report, q.JOB_DETAIL_REPORT_SQL),
    (q.job_step_report, q.JOB_STEP_REPORT_SQL),
    (q.running_agent_jobs, q.RUNNING_AGENT_JOBS_SQL),
    (q.job_list_export, q.JOB_LIST_EXPORT_SQL),
    (q.job_load_by_hour, q.JOB_LOAD_BY_HOUR_SQL),
]
ORDERED = {q.list_agent_jobs, q.job_summary_report, q.job_detail_report, q.job_list_export}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    got, want = rows_of(job(spark, source)), sql_rows(source, sql)
    assert_same_rows(got, want)
    if job in ORDERED:
        assert [r[0] for r in got] == [r[0] for r in want]


def test_packed_datetime_examples(spark):
    from claimforge.functions.formatting import packed_datetime
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(20250102, 93005), (0, 0), (None, None)], "d int, t int")
    got = [r[0] for r in df.select(packed_datetime(F.col("d"), F.col("t"))).collect()]
    assert got == ["2025-01-02 09:30:05", "Never", None]


def test_job_without_steps_or_schedules(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/agent_jobs.parquet")
    bare = df.orderBy("job_id").limit(1).selectExpr(
        "* EXCEPT (steps, schedules)", "filter(steps, s -> false) AS steps",
        "filter(schedules, s -> false) AS schedules")
    row = cat.job_detail(bare).collect()[0]
    assert (row.ScheduleName, row.Frequency, row.FrequencyInterval, row.SubdayType,
            row.TargetDatabases, row.NextRunTime) == ("No Schedule", "Unknown", "N/A", "N/A",
                                                      None, None)


def test_target_databases_sorted_distinct(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(["b", "a", "b", None, ""],)], "dbs array<string>").select(
        F.transform("dbs", lambda d: F.struct(d.alias("database_name"))).alias("steps"))
    assert df.select(cat.target_databases(F.col("steps"))).collect()[0][0] == ", N/A, a, b"


def test_older_report_form_sorts_by_name_with_raw_dates(spark):
    import datetime as dt
    df = spark.read.parquet(f"{data_dir('sf0.01')}/agent_jobs.parquet")
    rows = cat.job_summary(df, format_dates=False, order="name").collect()
    assert isinstance(rows[0].DateModified, dt.datetime)
    keys = [(r.JobName, r.job_id, r.ScheduleName or "") for r in rows]
    assert [k[:2] for k in keys] == sorted(k[:2] for k in keys)


def test_show_all_keeps_every_job(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/agent_jobs.parquet")
    kept = {r.job_id for r in cat.job_summary(df, show_all=True).collect()}
    assert kept == {r.job_id for r in df.select("job_id").collect()}


def test_reports_with_plain_dates_by_name(spark, sf001):
    for job in (q.job_summary_report, q.job_detail_report):
        rows = job(spark, sf001, show_all=True, format_dates=False, order="name")
        assert dict(rows.dtypes)["DateCreated"].startswith("timestamp")
        names = [r.JobName for r in rows.collect()]
        assert names and names == sorted(names, key=lambda n: (n is not None, n))


def test_load_by_hour_cuts_runs_and_counts_overlaps(spark):
    def at(day, hour, minute):
        return dt.datetime(2026, 3, day, hour, minute)

    runs = {"a": [(at(1, 9, 30), at(1, 11, 15)), (at(2, 9, 0), at(2, 9, 30)), (None, at(1, 9, 0))],
            "b": [(at(1, 9, 45), at(1, 10, 0)), (at(2, 9, 30), at(2, 9, 40)), (at(1, 9, 0), at(1, 9, 0))],
            "c": [(at(1, 9, 50), at(1, 9, 55)), (at(3, 23, 30), None), (at(5, 1, 0), None)], "d": None}
    jobs = spark.createDataFrame(list(runs.items()), "job_id string, runs array<struct<start_execution_date: "
                                 "timestamp_ntz, stop_execution_date: timestamp_ntz>>")
    got = {r.hour: (r.jobs, r.run_minutes, r.peak) for r in cat.load_by_hour(jobs, at(4, 1, 30)).collect()}
    assert got == {h: (0, 0.0, 0) for h in range(24)} | {
        0: (1, 60.0, 1), 1: (1, 30.0, 1), 23: (1, 30.0, 1), 9: (3, 90.0, 3), 10: (1, 60.0, 1), 11: (1, 15.0, 1)}
