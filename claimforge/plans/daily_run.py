"""The daily reconciliation job.

1. Reconcile networks (current variant) and publish the next queue and
   override tables.
2. Drain the queue, new rows included: clear commands, and adjudicate
   commands when asked, go to the outbox by run and action; only then is the
   queue written again with exactly the sent snapshot marked processed.
3. Write today's logged mismatches as the dated report and count its rows.

The outbox run is named after the date and the pending rows: a retry replaces its own
commands, and another run on the same date adds to them.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimforge.functions.columns import as_datetime
from claimforge.operators import reconcile as rc
from claimforge.operators.reconcile import ReconTables, report_order
from claimforge.plans.queue_runs import drain_run
from claimforge.plans.reconcile_run import RunOutput, reconcile_run
from claimforge.rules import DEFAULT_RULES, Rules
from claimforge.sinks.outbox import snapshot_id
from claimforge.sinks.reports import write_report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyOutput:
    reconcile: RunOutput
    queue_path: str
    outbox_path: str
    report_path: str | None
    reported_rows: int


def daily_run(spark: SparkSession, t: ReconTables, queue: DataFrame, out_dir: str,
              rules: Rules = DEFAULT_RULES, since: dt.datetime | str | None = None,
              user: str = "", credential: str = "", now: dt.datetime | str | None = None,
              adjudicate: bool = False, outbox_path: str | None = None,
              report_prefix: str = "mismatch_results_") -> DailyOutput:
    """Reconcile, drain, mark and report; returns where everything went."""
    day = as_datetime(now)
    recon = reconcile_run(spark, t, queue, f"{out_dir}/reconcile", rules, since, user, now,
                          "current")
    snapshot = spark.read.parquet(recon.queue_path)
    outbox = outbox_path or f"{out_dir}/outbox"
    run_id = snapshot_id(snapshot.filter("to_process"), f"run-{day:%Y%m%d}")
    drain_run(spark, snapshot, outbox, f"{out_dir}/mismatch_queue", user, credential,
              adjudicate, run_id)
    drained = spark.read.parquet(f"{out_dir}/mismatch_queue")
    report = rc.daily_report(drained, now)
    path = write_report(spark, report, report_order(), f"{out_dir}/reports", day, report_prefix)
    rows = report.count() if path else 0
    log.info("daily report %s: %d rows", path, rows)
    return DailyOutput(recon, f"{out_dir}/mismatch_queue", outbox, path, rows)
