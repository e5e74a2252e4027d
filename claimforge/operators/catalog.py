"""Reports on the job catalogue of the database agent.

Each job row holds its steps, schedules and recent runs as arrays. Step
filters, database lists and run counts are array expressions on the job
row; only the reports that list steps or schedules explode them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from claimforge.functions import schedule as sc
from claimforge.functions.columns import ts_literal
from claimforge.functions.formatting import packed_datetime, timestamp_text

DEFAULT_DATABASES = ("claims_db", "pricing_db")
JOB_LIST_COLUMNS = ["job_id", "name", "enabled", "description", "date_created", "date_modified"]
DETAIL_COLUMNS = ["version_number", "start_step_id", "category_id"]
OWNER_COLUMNS = ["owner_sid", "notify_level_eventlog", "notify_level_email",
                 "notify_level_netsend", "notify_level_page", "notify_email_operator_id",
                 "notify_netsend_operator_id", "notify_page_operator_id", "delete_level",
                 "originating_server_id", "master_server_id"]


def list_jobs(jobs: DataFrame) -> DataFrame:
    """Id, name, enabled, description and dates, by name ignoring case."""
    return jobs.select(*JOB_LIST_COLUMNS).orderBy(F.lower("name"), "job_id")


def count_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.agg(F.count(F.lit(1)).alias("job_count"))


def _step_kept(databases, show_all: bool):
    def keep(s: Column) -> Column:
        if show_all:
            return F.lit(True)
        db = s["database_name"]
        return db.isin(list(databases)) | db.isNull() | (db == "")
    return keep


def with_kept_steps(jobs: DataFrame, databases=DEFAULT_DATABASES,
                    show_all: bool = False) -> DataFrame:
    """Jobs with ``kept_steps``: steps in the listed databases (or none named).

    A job without steps stays; a job whose steps are all filtered out is dropped.
    """
    steps = F.coalesce(F.col("steps"), F.array())
    kept = F.filter(steps, _step_kept(databases, show_all))
    return (jobs.withColumn("kept_steps", kept)
            .filter((F.size(steps) == 0) | (F.size("kept_steps") > 0)))


def steps_in_databases(jobs: DataFrame, databases=DEFAULT_DATABASES,
                       show_all: bool = False) -> DataFrame:
    """(job, step, database) of the kept steps; a job without steps gives one NULL step."""
    return (with_kept_steps(jobs, databases, show_all)
            .select("job_id", F.explode_outer("kept_steps").alias("s"))
            .select("job_id", F.col("s.step_id").alias("step_id"),
                    F.col("s.database_name").alias("database_name")))


def target_databases(steps: Column) -> Column:
    """Distinct databases of all steps, NULL as ``N/A``, sorted, joined by ``', '``."""
    names = F.array_sort(F.array_distinct(F.transform(
        steps, lambda s: F.coalesce(s["database_name"], F.lit("N/A")))))
    return F.when(F.size(F.coalesce(steps, F.array())) > 0, F.array_join(names, ", "))


def job_databases(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_id", target_databases(F.col("steps")).alias("TargetDatabases"))


def schedule_labels(s: Column, detail: bool = True) -> list[Column]:
    out = [sc.schedule_name(s["name"], s["schedule_id"]).alias("ScheduleName"),
           sc.schedule_status(s["enabled"]).alias("ScheduleStatus"),
           sc.frequency(s["freq_type"]).alias("Frequency")]
    if detail:
        out += [sc.frequency_interval(s["freq_type"], s["freq_interval"])
                .alias("FrequencyInterval"),
                sc.subday_type(s["freq_subday_type"]).alias("SubdayType")]
    out.append(sc.time_or_interval(s["freq_subday_type"], s["active_start_time"],
                                   s["freq_subday_interval"]).alias("TimeOrInterval"))
    return out


def decode_schedules(jobs: DataFrame) -> DataFrame:
    """Labels of every distinct schedule found in any job."""
    s = F.col("s")
    return (jobs.select(F.explode("schedules").alias("s"))
            .groupBy(F.col("s.schedule_id").alias("schedule_id"))
            .agg(F.min("s").alias("s"))
            .select("schedule_id", *schedule_labels(s)))


def step_last_runs(jobs: DataFrame) -> DataFrame:
    return (jobs.select("job_id", F.explode("steps").alias("s"))
            .select("job_id", F.col("s.step_id").alias("step_id"),
                    packed_datetime(F.col("s.last_run_date"), F.col("s.last_run_time"))
                    .alias("LastRun")))


def _report(jobs: DataFrame, databases, show_all: bool, format_dates: bool, order: str,
            detail: bool) -> DataFrame:
    kept = with_kept_steps(jobs, databases, show_all)
    date = timestamp_text if format_dates else (lambda c: c)
    s = F.col("s")
    cols = [F.col("job_id"), F.col("name").alias("JobName"), F.col("enabled"),
            F.col("description"), date(F.col("date_created")).alias("DateCreated"),
            date(F.col("date_modified")).alias("DateModified")]
    if detail:
        cols += [F.col(c) for c in DETAIL_COLUMNS]
    cols.append(F.col("category_name").alias("CategoryName"))
    if detail:
        cols += [F.col(c) for c in OWNER_COLUMNS]
    cols.append(target_databases(F.col("steps")).alias("TargetDatabases"))
    cols += schedule_labels(s, detail)
    cols.append(packed_datetime(s["next_run_date"], s["next_run_time"]).alias("NextRunTime"))
    rows = kept.select("*", F.explode_outer("schedules").alias("s")).select(*cols).distinct()
    if order == "modified":
        return rows.orderBy(F.col("DateModified").desc(), "job_id", "ScheduleName")
    return rows.orderBy("JobName", "job_id", "ScheduleName")


def job_summary(jobs: DataFrame, databases=DEFAULT_DATABASES, show_all: bool = False,
                format_dates: bool = True, order: str = "modified") -> DataFrame:
    """One row per job and schedule with labels, target databases and next run."""
    return _report(jobs, databases, show_all, format_dates, order, detail=False)


def job_detail(jobs: DataFrame, databases=DEFAULT_DATABASES, show_all: bool = False,
               format_dates: bool = True, order: str = "modified") -> DataFrame:
    """The summary plus the job's settings and two more schedule labels."""
    return _report(jobs, databases, show_all, format_dates, order, detail=True)


def job_step_report(jobs: DataFrame, databases=DEFAULT_DATABASES,
                    show_all: bool = False) -> DataFrame:
    """Kept steps with job name, command, retries and last run, by job name and step."""
    return (with_kept_steps(jobs, databases, show_all)
            .select("job_id", F.col("name").alias("JobName"), F.explode("kept_steps").alias("s"))
            .select("JobName", "job_id", "s.step_id", "s.step_name", "s.subsystem",
                    "s.database_name", "s.command", "s.retry_attempts", "s.retry_interval",
                    "s.on_success_action", "s.on_fail_action", "s.last_run_outcome",
                    packed_datetime(F.col("s.last_run_date"), F.col("s.last_run_time"))
                    .alias("LastRun"), "s.last_run_duration")
            .orderBy(F.lower("JobName"), "job_id", "step_id"))


def running_jobs(jobs: DataFrame, name: str | None = None) -> DataFrame:
    """Per job, runs started and not stopped; ``name`` matches ignoring case."""
    if name is not None:
        jobs = jobs.filter(F.lower("name") == name.lower())
    open_runs = F.filter(F.coalesce(F.col("runs"), F.array()),
                         lambda r: r["start_execution_date"].isNotNull()
                         & r["stop_execution_date"].isNull())
    return jobs.select("job_id", "name", F.size(open_runs).cast("long").alias("running"))


def _hour_start(moment: Column) -> Column:
    """The full hour of a timestamp without zone."""
    return F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(moment))


def load_by_hour(jobs: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Per hour of the day, over all dates: jobs running, their run time, and the most at once.

    A run lasts up to, but not including, its stop, or ``now`` if it has none. Each run is cut at
    full hours. The most runs at once come from a sweep over the starts and stops within an
    hour of one date; those at the same moment are summed first, so a run that starts as
    another stops doesn't overlap it. Hours without runs have zeros.
    """
    hour = F.make_dt_interval(hours=F.lit(1))
    moment = F.make_dt_interval(secs=F.lit(0.000001))
    runs = (jobs.select("job_id", F.explode("runs").alias("run"))
            .select("job_id", F.col("run.start_execution_date").alias("start"),
                    F.coalesce("run.stop_execution_date", ts_literal(now)).alias("stop"))
            .filter("stop > start"))
    parts = (runs.select("*", F.explode(F.sequence(
                 _hour_start(F.col("start")), _hour_start(F.col("stop") - moment), hour)).alias("slot"))
             .withColumns({"start": F.greatest("start", "slot"),
                           "stop": F.least("stop", F.col("slot") + hour)}))
    time = F.col("time")  # an interval of days, hours, minutes and seconds
    minutes = (F.extract(F.lit("DAY"), time) * 1440 + F.extract(F.lit("HOUR"), time) * 60
               + F.extract(F.lit("MINUTE"), time) + F.extract(F.lit("SECOND"), time).cast("double") / 60)
    totals = (parts.groupBy(F.hour("slot").alias("hour"))
              .agg(F.count_distinct("job_id").alias("jobs"),
                   F.sum(F.col("stop") - F.col("start")).alias("time"))
              .select("hour", "jobs", minutes.alias("run_minutes")))
    events = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))))
    running = F.sum("change").over(Window.partitionBy("slot").orderBy("at"))
    peaks = (parts.select("slot", events.alias("event")).groupBy("slot", "event.at")
             .agg(F.sum("event.change").alias("change"))
             .select(F.hour("slot").alias("hour"), running.alias("running"))
             .groupBy("hour").agg(F.max("running").alias("peak")))
    hours = jobs.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(totals, "hour", "left").join(peaks, "hour", "left")
            .select("hour", *[F.coalesce(name, F.lit(0).cast(kind)).alias(name) for name, kind in
                              (("jobs", "long"), ("run_minutes", "double"), ("peak", "long"))]))
