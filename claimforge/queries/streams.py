"""Streaming jobs over a folder of tables, run until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators.reconcile import ReconTables
from claimforge.rules import DEFAULT_CREDENTIAL, DEFAULT_USER
from claimforge.session import run_dir
from claimforge.sources.tables import TableSet, stream_path
from claimforge.streaming import mismatch_detection as md
from claimforge.streaming import queue_commands as qc


def stream_queue_commands(spark: SparkSession, source_dir: str, user: str = DEFAULT_USER,
                          credential: str = DEFAULT_CREDENTIAL, adjudicate: bool = False,
                          output_dir: str | None = None) -> DataFrame:
    """Drain the mismatch queue as a stream; return the committed commands."""
    t = TableSet(spark, source_dir)
    out = output_dir or run_dir(spark, "stream_queue_commands")
    schema = t["mismatch_queue"].schema
    qc.stream_commands(spark, stream_path(spark, t.path("mismatch_queue")), schema, f"{out}/outbox",
                       f"{out}/checkpoint", user, credential, adjudicate)
    return qc.read_commands(spark, f"{out}/outbox")


def stream_mismatch_detection(spark: SparkSession, source_dir: str, user: str = DEFAULT_USER,
                              output_dir: str | None = None) -> DataFrame:
    """Detect line mismatches for claims read as a stream; return the logged rows."""
    tables = TableSet(spark, source_dir)
    t = ReconTables.from_folder(spark, source_dir)
    out = output_dir or run_dir(spark, "stream_mismatch_detection")
    md.stream_mismatches(spark, stream_path(spark, tables.path("claims")),
                         tables["claims"].schema, t, user,
                         f"{out}/tracking", f"{out}/checkpoint")
    return md.read_mismatches(spark, f"{out}/tracking")


# Reference SQL (DuckDB) -------------------------------------------------------

STREAM_QUEUE_COMMANDS_SQL = """
SELECT 1 AS phase, 'clear' AS action, claim_id,
       '<?xml version="1.0" encoding="utf-8"?><ClearClaimFromAdjudication><InternalId>'
       || claim_id::VARCHAR
       || '</InternalId><SecurityUserCredential>svc_clear_cred</SecurityUserCredential>'
       || '<Username>svc_netrecon</Username><SendResponse>false</SendResponse>'
       || '</ClearClaimFromAdjudication>' AS body
FROM mismatch_queue WHERE to_process
"""
