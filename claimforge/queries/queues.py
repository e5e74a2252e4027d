"""Queue, batch and command jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.operators import files as fl
from claimforge.operators import planning
from claimforge.operators import queues as qu
from claimforge.plans.queue_runs import batch_run, drain_run, mass_run
from claimforge.queries.files import LOAD_CLAIM_ID_LISTS_SQL
from claimforge.rules import (DEFAULT_CREDENTIAL, DEFAULT_NOW, DEFAULT_RUN_ID, DEFAULT_USER)
from claimforge.session import run_dir
from claimforge.sinks.outbox import read_outbox, write_outbox
from claimforge.sinks.runs import write_run
from claimforge.sources.tables import TableSet

Stamp = dt.datetime | str


def pending_queue_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim ids of pending mismatch-queue rows, one per row."""
    return qu.pending_claims(TableSet(spark, source_dir)["mismatch_queue"])


def pending_queue_claims_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct claim ids with a pending mismatch-queue row."""
    return qu.pending_claims(TableSet(spark, source_dir)["mismatch_queue"], distinct=True)


def clear_claim_commands(spark: SparkSession, source_dir: str, user: str = DEFAULT_USER,
                         credential: str = DEFAULT_CREDENTIAL) -> DataFrame:
    """One clear-from-adjudication command per pending queue row."""
    pending = qu.pending_claims(TableSet(spark, source_dir)["mismatch_queue"])
    return qu.clear_commands(pending, user, credential)


def adjudicate_claim_commands(spark: SparkSession, source_dir: str,
                              user: str = DEFAULT_USER) -> DataFrame:
    """One adjudicate command per pending queue row."""
    pending = qu.pending_claims(TableSet(spark, source_dir)["mismatch_queue"])
    return qu.adjudicate_commands(pending, user)


def negate_claim_commands(spark: SparkSession, source_dir: str, batch_id: int = 1,
                          user: str = DEFAULT_USER) -> DataFrame:
    """One negate command per batch row flagged for negation (original claim id)."""
    items = TableSet(spark, source_dir)["batch_items"]
    selected = qu.select_batch(items, batch_id, "negate", use_original=True)
    return qu.negate_commands(selected, user).select("item_id", "claim_id", "action", "body")


def adjudicate_queue_command(spark: SparkSession, source_dir: str, batch_id: int = 1,
                             user: str = DEFAULT_USER, now: Stamp = DEFAULT_NOW,
                             output_dir: str | None = None) -> DataFrame:
    """Queue-wide adjudicate command for a batch; writes the marked batch table."""
    items = TableSet(spark, source_dir)["batch_items"]
    command, marked = qu.adjudicate_queue(items, batch_id, user, now)
    out = output_dir or run_dir(spark, "adjudicate_queue")
    marked.write.mode("errorifexists").parquet(f"{out}/batch_items")
    return command


def mark_queue_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mismatch queue with every pending row flagged processed."""
    return qu.mark_processed(TableSet(spark, source_dir)["mismatch_queue"])


def drain_mismatch_queue(spark: SparkSession, source_dir: str, user: str = DEFAULT_USER,
                         credential: str = DEFAULT_CREDENTIAL, adjudicate: bool = False,
                         run_id: str = DEFAULT_RUN_ID,
                         output_dir: str | None = None) -> DataFrame:
    """Send the pending queue to the outbox, then write the queue marked processed."""
    queue = TableSet(spark, source_dir)["mismatch_queue"]
    out = output_dir or run_dir(spark, "drain_mismatch_queue")
    return drain_run(spark, queue, f"{out}/outbox", f"{out}/mismatch_queue", user, credential,
                     adjudicate, run_id)


def select_batch_claims(spark: SparkSession, source_dir: str, batch_id: int = 1,
                        action: str = "clear", use_original: bool = False,
                        limit: int | None = None) -> DataFrame:
    """Claims of one batch flagged for an action, in processing order."""
    items = TableSet(spark, source_dir)["batch_items"]
    return qu.select_batch(items, batch_id, action, use_original, limit)


def mark_batch_done(spark: SparkSession, source_dir: str, batch_id: int = 1,
                    action: str = "clear", use_original: bool = False,
                    limit: int | None = None, now: Stamp = DEFAULT_NOW) -> DataFrame:
    """The batch table after one action was sent for the selected claims."""
    items = TableSet(spark, source_dir)["batch_items"]
    # Without a limit every flagged row is sent, and marking needs no join.
    selected = (None if limit is None
                else qu.select_batch(items, batch_id, action, use_original, limit))
    return qu.mark_batch_done(items, selected, batch_id, action, use_original, now)


def process_claim_batch(spark: SparkSession, source_dir: str, batch_id: int = 1,
                        actions=qu.PHASE_ORDER, use_original: bool = False,
                        limit: int | None = None, user: str = DEFAULT_USER,
                        credential: str = DEFAULT_CREDENTIAL, run_id: str = DEFAULT_RUN_ID,
                        now: Stamp = DEFAULT_NOW, output_dir: str | None = None,
                        queue_wide: bool = False) -> DataFrame:
    """Negate, clear and adjudicate one batch; publish commands and the marked table.

    With ``queue_wide``, one command adjudicates the whole queue in place of one per claim.
    """
    items = TableSet(spark, source_dir)["batch_items"]
    out = output_dir or run_dir(spark, "process_claim_batch")
    return batch_run(spark, items, f"{out}/outbox", f"{out}/batch_items", batch_id, actions,
                     user, credential, run_id, now, use_original, limit, queue_wide=queue_wide)


def mass_claim_run(spark: SparkSession, source_dir: str, user: str = DEFAULT_USER,
                   credential: str = DEFAULT_CREDENTIAL, run_id: str = DEFAULT_RUN_ID,
                   now: Stamp = DEFAULT_NOW, output_dir: str | None = None) -> DataFrame:
    """Negate and clear all batches claim by claim, then adjudicate with a queue-wide command."""
    out = output_dir or run_dir(spark, "mass_claim_run")
    return mass_run(spark, TableSet(spark, source_dir)["batch_items"], f"{out}/outbox",
                    f"{out}/batch_items", user, credential, run_id, now)


def next_batch_items(spark: SparkSession, source_dir: str, batch_id: int = 1,
                     actions=qu.PHASE_ORDER, use_original: bool = False,
                     limit: int | None = None, user: str = DEFAULT_USER,
                     credential: str = DEFAULT_CREDENTIAL, run_id: str = DEFAULT_RUN_ID,
                     now: Stamp = DEFAULT_NOW) -> DataFrame:
    """The batch table after all phases of one batch run."""
    items = TableSet(spark, source_dir)["batch_items"]
    _, state = qu.process_batch(items, batch_id, actions, user, credential, run_id, now,
                                use_original, limit)
    return state


def batch_pending_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each batch still waiting for each action."""
    return qu.pending_counts(TableSet(spark, source_dir)["batch_items"])


def queue_age_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per claim still pending in the mismatch queue: first and last logging, count."""
    return qu.queue_age(TableSet(spark, source_dir)["mismatch_queue"])


def batch_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and action: rows done, rows pending, latest action time."""
    return qu.batch_progress(TableSet(spark, source_dir)["batch_items"])


def claim_network_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per claim and logging time: logged networks, later override change, relogging."""
    t = TableSet(spark, source_dir)
    return qu.claim_network_history(t["mismatch_queue"], t["claim_lines"], t["result_keys"],
                                    t["network_overrides"])


def write_command_outbox(spark: SparkSession, source_dir: str, user: str = DEFAULT_USER,
                         credential: str = DEFAULT_CREDENTIAL, run_id: str = DEFAULT_RUN_ID,
                         output_dir: str | None = None) -> DataFrame:
    """Publish the drain's commands twice (a retry) and read the outbox back.

    The retry replaces the run's commands, so every command appears once.
    """
    queue = TableSet(spark, source_dir)["mismatch_queue"]
    commands = qu.drain_commands(queue, user, credential, True, run_id)
    path = f"{output_dir or run_dir(spark, 'write_command_outbox')}/outbox"
    write_outbox(commands, path, run_id)
    write_outbox(commands, path, run_id)
    return (read_outbox(spark, path).filter(F.col("run_id") == run_id)
            .select("run_id", "phase", "action", "claim_id", "body"))


def manual_claim_batch(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """A new batch of the claim numbers in the uploaded lists.

    Writes the next batch table and, as ``unknown``, the listed numbers that no claim has.
    """
    t = TableSet(spark, source_dir)
    out = output_dir or run_dir(spark, "manual_claim_batch")
    requested = fl.load_id_list(fl.files_named(t["upload_files"], fl.ID_LIST_PREFIX))
    batch, unknown = planning.manual_batch(requested, t["claims"], t["batch_items"])
    unknown.write.mode("errorifexists").parquet(f"{out}/unknown")
    batch.write.mode("errorifexists").parquet(f"{out}/new_items")
    batch = spark.read.schema(batch.schema).parquet(f"{out}/new_items")
    t["batch_items"].unionByName(batch).write.mode("errorifexists").parquet(f"{out}/batch_items")
    return batch


def adjudication_server_plan(spark: SparkSession, source_dir: str, servers: int = 4, user: str = DEFAULT_USER,
                             run_id: str = DEFAULT_RUN_ID, output_dir: str | None = None) -> DataFrame:
    """Spread the claims that wait for adjudication over the servers, and write each one's commands."""
    t = TableSet(spark, source_dir)
    out = output_dir or run_dir(spark, "adjudication_server_plan")
    plan = planning.server_plan(t["batch_items"], t["claim_lines"], servers)
    plan.write.mode("errorifexists").parquet(f"{out}/plan")
    plan = spark.read.schema(plan.schema).parquet(f"{out}/plan")
    write_run(qu.adjudicate_commands(plan.drop("lines"), user), f"{out}/outbox", run_id, ("server",))
    return plan


# Reference SQL (DuckDB) -------------------------------------------------------

PENDING_QUEUE_CLAIMS_SQL = "SELECT claim_id FROM mismatch_queue WHERE to_process"

PENDING_QUEUE_CLAIMS_DISTINCT_SQL = (
    "SELECT DISTINCT claim_id FROM mismatch_queue WHERE to_process")

MARK_QUEUE_PROCESSED_SQL = """
SELECT claim_id, claim_ud, repriced_network, ark_network, arko_network, expected_network,
       CASE WHEN to_process THEN false ELSE to_process END AS to_process,
       created_user_name, created_date, modified_date, modified_user_name
FROM mismatch_queue
"""

SELECT_BATCH_CLAIMS_SQL = """
SELECT item_id, new_claim_id AS claim_id FROM batch_items
WHERE batch_id = 1 AND to_clear AND new_claim_id IS NOT NULL ORDER BY item_id
"""

MARK_BATCH_DONE_SQL = """
WITH s AS (SELECT DISTINCT new_claim_id AS id FROM batch_items
           WHERE batch_id = 1 AND to_clear AND new_claim_id IS NOT NULL),
m AS (SELECT b.*, (b.batch_id = 1 AND b.to_clear
                   AND b.new_claim_id IN (SELECT id FROM s)) AS hit FROM batch_items b)
SELECT item_id, batch_id, claim_id, new_claim_id, to_negate,
       CASE WHEN hit THEN false ELSE to_clear END AS to_clear, to_adjudicate, negate_time,
       CASE WHEN hit THEN TIMESTAMP '2026-06-30 12:00:00' ELSE clear_time END AS clear_time,
       adjudicate_time
FROM m
"""

NEXT_BATCH_ITEMS_SQL = """
WITH n AS (SELECT DISTINCT claim_id AS id FROM batch_items
           WHERE batch_id = 1 AND to_negate AND claim_id IS NOT NULL),
c AS (SELECT DISTINCT new_claim_id AS id FROM batch_items
      WHERE batch_id = 1 AND to_clear AND new_claim_id IS NOT NULL),
a AS (SELECT DISTINCT new_claim_id AS id FROM batch_items
      WHERE batch_id = 1 AND to_adjudicate AND new_claim_id IS NOT NULL),
m AS (SELECT b.*,
        coalesce(b.batch_id = 1 AND b.to_negate AND b.claim_id IN (SELECT id FROM n), false) AS hn,
        coalesce(b.batch_id = 1 AND b.to_clear AND b.new_claim_id IN (SELECT id FROM c), false) AS hc,
        coalesce(b.batch_id = 1 AND b.to_adjudicate AND b.new_claim_id IN (SELECT id FROM a), false) AS ha
      FROM batch_items b)
SELECT item_id, batch_id, claim_id, new_claim_id,
       CASE WHEN hn THEN false ELSE to_negate END AS to_negate,
       CASE WHEN hc THEN false ELSE to_clear END AS to_clear,
       CASE WHEN ha THEN false ELSE to_adjudicate END AS to_adjudicate,
       CASE WHEN hn THEN TIMESTAMP '2026-06-30 12:00:00' ELSE negate_time END AS negate_time,
       CASE WHEN hc THEN TIMESTAMP '2026-06-30 12:00:00' ELSE clear_time END AS clear_time,
       CASE WHEN ha THEN TIMESTAMP '2026-06-30 12:00:00' ELSE adjudicate_time END
         AS adjudicate_time
FROM m
"""

BATCH_PENDING_COUNTS_SQL = """
SELECT batch_id, action, count(*) AS pending, count(*) FILTER (WHERE new_claim_id IS NULL)
       AS missing_new_id
FROM (SELECT batch_id, 'negate' AS action, new_claim_id FROM batch_items WHERE to_negate
      UNION ALL SELECT batch_id, 'clear', new_claim_id FROM batch_items WHERE to_clear
      UNION ALL SELECT batch_id, 'adj', new_claim_id FROM batch_items WHERE to_adjudicate)
GROUP BY batch_id, action
"""

QUEUE_AGE_REPORT_SQL = """
SELECT claim_id, min(created_date) AS first_logged, max(created_date) AS last_logged,
       count(*) AS times_logged, count(*) FILTER (WHERE to_process) AS pending_rows
FROM mismatch_queue GROUP BY claim_id HAVING count(*) FILTER (WHERE to_process) > 0
"""

CLAIM_NETWORK_HISTORY_SQL = """
WITH logs AS (
  SELECT claim_id, created_date AS logged_at, expected_network,
         coalesce(arko_network, ark_network) AS logged_network,
         count(*) AS log_rows, count(*) FILTER (WHERE to_process) AS pending_rows
  FROM mismatch_queue GROUP BY ALL),
last_log AS (
  SELECT claim_id, max(created_date) AS last_logged FROM mismatch_queue GROUP BY claim_id),
changes AS (
  SELECT l.claim_id, max(o.modified_date) AS last_override_change
  FROM network_overrides o
  JOIN result_keys k ON o.adjudication_result_key_id = k.adjudication_result_key_id
  JOIN claim_lines l ON k.claim_procedure_id = l.claim_procedure_id
  WHERE l.claim_id IN (SELECT claim_id FROM mismatch_queue)
  GROUP BY l.claim_id)
SELECT g.claim_id, g.logged_at, g.expected_network, g.logged_network, g.log_rows,
       g.pending_rows, c.last_override_change,
       coalesce(c.last_override_change >= g.logged_at, false) AS repaired_after,
       g.logged_at < m.last_logged AS logged_again
FROM logs g
JOIN last_log m ON g.claim_id IS NOT DISTINCT FROM m.claim_id
LEFT JOIN changes c ON m.claim_id = c.claim_id
"""

BATCH_PROGRESS_SQL = """
SELECT batch_id, action, count(done_at) AS done, count(*) FILTER (WHERE flag) AS pending,
       max(done_at) AS last_done
FROM (SELECT batch_id, 'negate' AS action, to_negate AS flag, negate_time AS done_at
      FROM batch_items
      UNION ALL SELECT batch_id, 'clear', to_clear, clear_time FROM batch_items
      UNION ALL SELECT batch_id, 'adj', to_adjudicate, adjudicate_time FROM batch_items)
GROUP BY batch_id, action
"""

_DECL = '<?xml version="1.0" encoding="utf-8"?>'

CLEAR_CLAIM_COMMANDS_SQL = f"""
SELECT claim_id, 'clear' AS action,
       '{_DECL}<ClearClaimFromAdjudication><InternalId>' || claim_id::VARCHAR
       || '</InternalId><SecurityUserCredential>svc_clear_cred</SecurityUserCredential>'
       || '<Username>svc_netrecon</Username><SendResponse>false</SendResponse>'
       || '</ClearClaimFromAdjudication>' AS body
FROM mismatch_queue WHERE to_process
"""

ADJUDICATE_CLAIM_COMMANDS_SQL = f"""
SELECT claim_id, 'adjudicate' AS action,
       '{_DECL}<AdjudicateClaim><InternalId>' || claim_id::VARCHAR
       || '</InternalId><SecurityUserCredential>svc_netrecon</SecurityUserCredential>'
       || '<Username>svc_netrecon</Username><SendResponse>false</SendResponse>'
       || '</AdjudicateClaim>' AS body
FROM mismatch_queue WHERE to_process
"""

NEGATE_CLAIM_COMMANDS_SQL = f"""
SELECT item_id, claim_id, 'negate' AS action,
       '{_DECL}<NegateClaim><InternalId>' || claim_id::VARCHAR
       || '</InternalId><Procedures /><SecurityUserCredential>svc_netrecon'
       || '</SecurityUserCredential><Username>svc_netrecon</Username>'
       || '<SendResponse>false</SendResponse></NegateClaim>' AS body
FROM batch_items WHERE batch_id = 1 AND to_negate AND claim_id IS NOT NULL
"""

ADJUDICATE_QUEUE_COMMAND_SQL = f"""
SELECT 'adjudicate_queue' AS action, count(*) AS selected,
       '{_DECL}<AdjudicateQueue><InternalId>2</InternalId><Username>svc_netrecon'
       || '</Username></AdjudicateQueue>' AS body
FROM batch_items WHERE batch_id = 1 AND to_adjudicate AND new_claim_id IS NOT NULL
"""

DRAIN_MISMATCH_QUEUE_SQL = f"""
SELECT 'run-20260630' AS run_id, 1 AS phase, action, claim_id, body
FROM ({CLEAR_CLAIM_COMMANDS_SQL}) c
"""

WRITE_COMMAND_OUTBOX_SQL = f"""
SELECT 'run-20260630' AS run_id, 1 AS phase, action, claim_id, body
FROM ({CLEAR_CLAIM_COMMANDS_SQL}) c
UNION ALL
SELECT 'run-20260630' AS run_id, 2 AS phase, action, claim_id, body
FROM ({ADJUDICATE_CLAIM_COMMANDS_SQL}) a
"""

PROCESS_CLAIM_BATCH_SQL = f"""
SELECT 'run-20260630' AS run_id, 1 AS phase, 'negate' AS action, item_id, claim_id, body
FROM ({NEGATE_CLAIM_COMMANDS_SQL}) n
UNION ALL
SELECT 'run-20260630', 2, 'clear', item_id, new_claim_id,
       '{_DECL}<ClearClaimFromAdjudication><InternalId>' || new_claim_id::VARCHAR
       || '</InternalId><SecurityUserCredential>svc_clear_cred</SecurityUserCredential>'
       || '<Username>svc_netrecon</Username><SendResponse>false</SendResponse>'
       || '</ClearClaimFromAdjudication>'
FROM batch_items WHERE batch_id = 1 AND to_clear AND new_claim_id IS NOT NULL
UNION ALL
SELECT 'run-20260630', 3, 'adjudicate', item_id, new_claim_id,
       '{_DECL}<AdjudicateClaim><InternalId>' || new_claim_id::VARCHAR
       || '</InternalId><SecurityUserCredential>svc_netrecon</SecurityUserCredential>'
       || '<Username>svc_netrecon</Username><SendResponse>false</SendResponse>'
       || '</AdjudicateClaim>'
FROM batch_items WHERE batch_id = 1 AND to_adjudicate AND new_claim_id IS NOT NULL
"""

MANUAL_CLAIM_BATCH_SQL = f"""
SELECT (SELECT coalesce(max(item_id), 0) FROM batch_items) + row_number() OVER (ORDER BY claim_id) AS item_id,
       (SELECT coalesce(max(batch_id), 0) + 1 FROM batch_items)::INTEGER AS batch_id, claim_id,
       NULL::BIGINT AS new_claim_id, false AS to_negate, true AS to_clear, true AS to_adjudicate,
       NULL::TIMESTAMP AS negate_time, NULL::TIMESTAMP AS clear_time, NULL::TIMESTAMP AS adjudicate_time
FROM claims WHERE lower(rtrim(claim_ud)) IN (SELECT lower(rtrim(claim_ud)) FROM ({LOAD_CLAIM_ID_LISTS_SQL}))
"""
