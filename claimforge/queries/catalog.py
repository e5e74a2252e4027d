"""Job-catalogue report jobs over the agent's job table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.functions.columns import as_datetime
from claimforge.operators import catalog as cat
from claimforge.rules import DEFAULT_NOW
from claimforge.session import run_dir
from claimforge.sinks.files import read_csv_file, write_csv_file
from claimforge.sources.tables import TableSet

Stamp = dt.datetime | str


def _jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableSet(spark, source_dir)["agent_jobs"]


def list_agent_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain job list by name."""
    return cat.list_jobs(_jobs(spark, source_dir))


def count_agent_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of catalogued jobs."""
    return cat.count_jobs(_jobs(spark, source_dir))


def job_steps_in_databases(spark: SparkSession, source_dir: str,
                           databases=cat.DEFAULT_DATABASES, show_all: bool = False) -> DataFrame:
    """Steps touching the databases of interest, keeping jobs without steps."""
    return cat.steps_in_databases(_jobs(spark, source_dir), databases, show_all)


def job_target_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job, its steps' databases as one text."""
    return cat.job_databases(_jobs(spark, source_dir))


def decode_job_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable labels of every schedule."""
    return cat.decode_schedules(_jobs(spark, source_dir))


def packed_run_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each step's last run as readable text."""
    return cat.step_last_runs(_jobs(spark, source_dir))


def job_summary_report(spark: SparkSession, source_dir: str, databases=cat.DEFAULT_DATABASES,
                       show_all: bool = False, format_dates: bool = True,
                       order: str = "modified") -> DataFrame:
    """One row per job and schedule, newest modified first.

    ``format_dates=False`` keeps dates as timestamps; ``order="name"`` sorts by job name.
    """
    return cat.job_summary(_jobs(spark, source_dir), databases, show_all, format_dates, order)


def job_detail_report(spark: SparkSession, source_dir: str, databases=cat.DEFAULT_DATABASES,
                      show_all: bool = False, format_dates: bool = True,
                      order: str = "modified") -> DataFrame:
    """The detailed job report; options as in ``job_summary_report``."""
    return cat.job_detail(_jobs(spark, source_dir), databases, show_all, format_dates, order)


def job_step_report(spark: SparkSession, source_dir: str, databases=cat.DEFAULT_DATABASES,
                    show_all: bool = False) -> DataFrame:
    """Steps of the catalogued jobs by job name and step."""
    return cat.job_step_report(_jobs(spark, source_dir), databases, show_all)


def running_agent_jobs(spark: SparkSession, source_dir: str,
                       name: str | None = None) -> DataFrame:
    """Per job, runs started and not yet stopped."""
    return cat.running_jobs(_jobs(spark, source_dir), name)


def job_load_by_hour(spark: SparkSession, source_dir: str, now: Stamp = DEFAULT_NOW) -> DataFrame:
    """When in the day jobs run, how long and how many at once."""
    return cat.load_by_hour(_jobs(spark, source_dir), now)


def job_list_export(spark: SparkSession, source_dir: str, now: Stamp = DEFAULT_NOW,
                    output_dir: str | None = None, prefix: str = "agent_jobs_") -> DataFrame:
    """Write the job list to ``<prefix>yyyyMMdd.csv`` and return it as read back."""
    out = output_dir or run_dir(spark, "job_list_export")
    listed = cat.list_jobs(_jobs(spark, source_dir))
    path = f"{out}/{prefix}{as_datetime(now):%Y%m%d}.csv"
    write_csv_file(spark, listed, [F.lower("name"), F.col("job_id")], path)
    back = read_csv_file(spark, path, listed.schema)
    return back.orderBy(F.lower("name"), "job_id")


# Reference SQL (DuckDB) -------------------------------------------------------

_KEEP = ("(s.database_name IN ('claims_db', 'pricing_db') OR s.database_name IS NULL "
         "OR s.database_name = '')")

_PACKED = ("CASE WHEN {d} IS NULL OR {t} IS NULL THEN NULL WHEN {d} = 0 THEN 'Never' ELSE "
           "substr(lpad({d}::VARCHAR, 8, '0'), 1, 4) || '-' || substr(lpad({d}::VARCHAR, 8, '0'), 5, 2)"
           " || '-' || substr(lpad({d}::VARCHAR, 8, '0'), 7, 2) || ' ' || "
           "substr(lpad({t}::VARCHAR, 6, '0'), 1, 2) || ':' || substr(lpad({t}::VARCHAR, 6, '0'), 3, 2)"
           " || ':' || substr(lpad({t}::VARCHAR, 6, '0'), 5, 2) END")

LIST_AGENT_JOBS_SQL = """
SELECT job_id, name, enabled, description, date_created, date_modified FROM agent_jobs
ORDER BY lower(name), job_id
"""

JOB_LIST_EXPORT_SQL = LIST_AGENT_JOBS_SQL

COUNT_AGENT_JOBS_SQL = "SELECT count(*) AS job_count FROM agent_jobs"

_KEPT_JOBS = f"""
  SELECT j.*, list_filter(j.steps, lambda s: {_KEEP}) AS kept_steps FROM agent_jobs j
  WHERE len(j.steps) = 0 OR len(list_filter(j.steps, lambda s: {_KEEP})) > 0"""

JOB_STEPS_IN_DATABASES_SQL = f"""
SELECT job_id, s.step_id, s.database_name
FROM (SELECT job_id, unnest(kept_steps) AS s FROM ({_KEPT_JOBS}))
UNION ALL
SELECT job_id, NULL, NULL FROM agent_jobs WHERE len(steps) = 0
"""

_TARGETS = ("CASE WHEN len(steps) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct("
            "list_transform(steps, lambda s: coalesce(s.database_name, 'N/A')))), ', ') END")

JOB_TARGET_DATABASES_SQL = f"""
SELECT job_id, {_TARGETS} AS TargetDatabases FROM agent_jobs
"""

_LABELS_TEMPLATE = """
  CASE WHEN s.schedule_id IS NULL THEN 'No Schedule' ELSE s.name END AS ScheduleName,
  CASE s.enabled WHEN 1 THEN 'Enabled' WHEN 0 THEN 'Disabled' ELSE 'No Schedule' END
    AS ScheduleStatus,
  CASE s.freq_type WHEN 1 THEN 'One time only' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly'
    WHEN 16 THEN 'Monthly' WHEN 32 THEN 'Monthly relative'
    WHEN 64 THEN 'When SQL Server Agent starts' WHEN 128 THEN 'When computer is idle'
    ELSE 'Unknown' END AS Frequency,
  CASE WHEN s.freq_type IN (4, 8, 16, 32) THEN
    CASE s.freq_interval WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
      WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday'
      WHEN 7 THEN 'Saturday' WHEN 8 THEN 'Day' WHEN 9 THEN 'Weekdays'
      WHEN 10 THEN 'Weekend days' ELSE s.freq_interval::VARCHAR END
    ELSE 'N/A' END AS FrequencyInterval,
  CASE s.freq_subday_type WHEN 1 THEN 'At the specified time' WHEN 2 THEN 'Seconds'
    WHEN 4 THEN 'Minutes' WHEN 8 THEN 'Hours' ELSE 'N/A' END AS SubdayType,
  CASE WHEN s.freq_subday_type = 1 THEN
    substr(lpad(s.active_start_time::VARCHAR, 6, '0'), 1, 2) || ':'
    || substr(lpad(s.active_start_time::VARCHAR, 6, '0'), 3, 2) || ':'
    || substr(lpad(s.active_start_time::VARCHAR, 6, '0'), 5, 2)
    ELSE s.freq_subday_interval::VARCHAR END AS TimeOrInterval"""
_LABELS = _LABELS_TEMPLATE
_SCHEDULE_LABELS = _LABELS_TEMPLATE.replace("s.", "sch.")

DECODE_JOB_SCHEDULES_SQL = f"""
SELECT schedule_id, ScheduleName, ScheduleStatus, Frequency, FrequencyInterval, SubdayType,
       TimeOrInterval
FROM (SELECT DISTINCT s.schedule_id AS schedule_id, {_LABELS}
      FROM (SELECT unnest(schedules) AS s FROM agent_jobs))
"""

PACKED_RUN_DATETIME_SQL = f"""
SELECT job_id, s.step_id, {_PACKED.format(d='s.last_run_date', t='s.last_run_time')} AS LastRun
FROM (SELECT job_id, unnest(steps) AS s FROM agent_jobs)
"""

_REPORT_ROWS = f"""
  SELECT k.*, {_TARGETS} AS TargetDatabases,
         {_SCHEDULE_LABELS},
         {_PACKED.format(d='sch.next_run_date', t='sch.next_run_time')} AS NextRunTime
  FROM ({_KEPT_JOBS}) k
  LEFT JOIN LATERAL (SELECT unnest(k.schedules) AS sch) u ON true"""

JOB_SUMMARY_REPORT_SQL = f"""
SELECT DISTINCT job_id, name AS JobName, enabled, description,
       strftime(date_created, '%Y-%m-%d %H:%M:%S') AS DateCreated,
       strftime(date_modified, '%Y-%m-%d %H:%M:%S') AS DateModified,
       category_name AS CategoryName, TargetDatabases, ScheduleName, ScheduleStatus,
       Frequency, TimeOrInterval, NextRunTime
FROM ({_REPORT_ROWS})
ORDER BY DateModified DESC, job_id, ScheduleName
"""

JOB_DETAIL_REPORT_SQL = f"""
SELECT DISTINCT job_id, name AS JobName, enabled, description,
       strftime(date_created, '%Y-%m-%d %H:%M:%S') AS DateCreated,
       strftime(date_modified, '%Y-%m-%d %H:%M:%S') AS DateModified,
       version_number, start_step_id, category_id, category_name AS CategoryName, owner_sid,
       notify_level_eventlog, notify_level_email, notify_level_netsend, notify_level_page,
       notify_email_operator_id, notify_netsend_operator_id, notify_page_operator_id,
       delete_level, originating_server_id, master_server_id, TargetDatabases, ScheduleName,
       ScheduleStatus, Frequency, FrequencyInterval, SubdayType, TimeOrInterval, NextRunTime
FROM ({_REPORT_ROWS})
ORDER BY DateModified DESC, job_id, ScheduleName
"""

JOB_STEP_REPORT_SQL = f"""
SELECT name AS JobName, job_id, s.step_id, s.step_name, s.subsystem, s.database_name,
       s.command, s.retry_attempts, s.retry_interval, s.on_success_action, s.on_fail_action,
       s.last_run_outcome, {_PACKED.format(d='s.last_run_date', t='s.last_run_time')} AS LastRun,
       s.last_run_duration
FROM (SELECT job_id, name, unnest(kept_steps) AS s FROM ({_KEPT_JOBS}))
ORDER BY lower(JobName), job_id, s.step_id
"""

RUNNING_AGENT_JOBS_SQL = """
SELECT job_id, name, len(list_filter(runs, lambda r: r.start_execution_date IS NOT NULL
                                     AND r.stop_execution_date IS NULL))::BIGINT AS running
FROM agent_jobs
"""

# The most runs at once in an hour are reached as a run starts, or as the hour does.
JOB_LOAD_BY_HOUR_SQL = """
WITH runs AS (
  SELECT job_id, r.start_execution_date AS a,
         coalesce(r.stop_execution_date, TIMESTAMP '2026-06-30 12:00:00') AS b
  FROM (SELECT job_id, unnest(runs) AS r FROM agent_jobs)),
parts AS (
  SELECT *, unnest(range(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS slot FROM runs WHERE b > a),
cut AS (SELECT job_id, slot, greatest(a, slot) AS a, least(b, slot + INTERVAL 1 HOUR) AS b FROM parts),
peaks AS (
  SELECT m.slot, m.a, count(*) AS running
  FROM (SELECT DISTINCT slot, a FROM cut) m JOIN cut c ON c.slot = m.slot AND c.a <= m.a AND c.b > m.a
  GROUP BY m.slot, m.a)
SELECT h::INTEGER AS hour,
       (SELECT count(DISTINCT job_id) FROM cut WHERE hour(slot) = h) AS jobs,
       coalesce((SELECT sum(epoch_us(b) - epoch_us(a)) / 6e7 FROM cut WHERE hour(slot) = h), 0)::DOUBLE
         AS run_minutes,
       coalesce((SELECT max(running) FROM peaks WHERE hour(slot) = h), 0)::BIGINT AS peak
FROM range(24) t(h)
"""
