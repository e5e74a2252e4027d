"""Work queues, batches and the commands sent for them.

The mismatch queue and the claim-batch table flag claims that still need an
action. Draining turns each flagged row into an XML command for the claims
application (clear from adjudication, adjudicate, negate) and then marks the
row done. Here a command is a row of an outbox table; marking is a
projection that returns the next state of the queue or batch table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimforge.functions.columns import ts_literal
from claimforge.functions.xml import xml_document

# Batch actions: flag column, time column and command action of each.
BATCH_ACTIONS = {
    "negate": ("to_negate", "negate_time", "negate"),
    "clear": ("to_clear", "clear_time", "clear"),
    "adj": ("to_adjudicate", "adjudicate_time", "adjudicate"),
}
PHASE_ORDER = ("negate", "clear", "adj")

BATCH_COLUMNS = ["item_id", "batch_id", "claim_id", "new_claim_id", "to_negate", "to_clear",
                 "to_adjudicate", "negate_time", "clear_time", "adjudicate_time"]


# ----------------------------------------------------------------------------
# Command bodies
# ----------------------------------------------------------------------------

def clear_body(claim_id: Column, user: str, credential: str,
               namespace: str | None = None) -> Column:
    """``ClearClaimFromAdjudication`` command for one claim."""
    return xml_document("ClearClaimFromAdjudication", [
        ("InternalId", claim_id), ("SecurityUserCredential", F.lit(credential)),
        ("Username", F.lit(user)), ("SendResponse", F.lit("false"))], namespace)


def adjudicate_body(claim_id: Column, user: str, namespace: str | None = None) -> Column:
    """``AdjudicateClaim`` command for one claim; the credential is the user."""
    return xml_document("AdjudicateClaim", [
        ("InternalId", claim_id), ("SecurityUserCredential", F.lit(user)),
        ("Username", F.lit(user)), ("SendResponse", F.lit("false"))], namespace)


def negate_body(claim_id: Column, user: str, namespace: str | None = None) -> Column:
    """``NegateClaim`` command for one claim, with an empty procedure list."""
    return xml_document("NegateClaim", [
        ("InternalId", claim_id), ("Procedures", None), ("SecurityUserCredential", F.lit(user)),
        ("Username", F.lit(user)), ("SendResponse", F.lit("false"))], namespace)


def adjudicate_queue_body(user: str, namespace: str | None = None) -> Column:
    """``AdjudicateQueue`` command: adjudicate everything queued (internal id 2)."""
    return xml_document("AdjudicateQueue", [("InternalId", F.lit("2")),
                                            ("Username", F.lit(user))], namespace)


def clear_commands(claims: DataFrame, user: str, credential: str,
                   namespace: str | None = None) -> DataFrame:
    """One clear command per row of ``claims`` (column ``claim_id``)."""
    return claims.select("*", F.lit("clear").alias("action"),
                         clear_body(F.col("claim_id"), user, credential, namespace).alias("body"))


def adjudicate_commands(claims: DataFrame, user: str,
                        namespace: str | None = None) -> DataFrame:
    """One adjudicate command per row of ``claims``."""
    return claims.select("*", F.lit("adjudicate").alias("action"),
                         adjudicate_body(F.col("claim_id"), user, namespace).alias("body"))


def negate_commands(claims: DataFrame, user: str, namespace: str | None = None) -> DataFrame:
    """One negate command per row of ``claims``."""
    return claims.select("*", F.lit("negate").alias("action"),
                         negate_body(F.col("claim_id"), user, namespace).alias("body"))


# ----------------------------------------------------------------------------
# Mismatch queue
# ----------------------------------------------------------------------------

def pending_claims(queue: DataFrame, distinct: bool = False) -> DataFrame:
    """Claim ids of pending queue rows; one per row unless ``distinct``."""
    out = queue.filter(F.col("to_process") == F.lit(True)).select("claim_id")
    return out.distinct() if distinct else out


def mark_processed(queue: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The queue with pending rows flagged processed; nothing else changes.

    With ``as_of`` only rows created at or before that time are marked, so
    rows that arrived after the queue was read stay pending.
    """
    hit = F.col("to_process") == F.lit(True)
    if as_of is not None:
        hit = hit & (F.col("created_date") <= ts_literal(as_of))
    return queue.withColumn("to_process",
                            F.when(hit, F.lit(False)).otherwise(F.col("to_process")))


def drain_commands(queue: DataFrame, user: str, credential: str, adjudicate: bool = False,
                   run_id: str = "", namespace: str | None = None) -> DataFrame:
    """Clear commands (phase 1) and optional adjudicate commands (phase 2)."""
    pending = pending_claims(queue)
    out = (clear_commands(pending, user, credential, namespace)
           .select(F.lit(run_id).alias("run_id"), F.lit(1).alias("phase"), "action",
                   "claim_id", "body"))
    if adjudicate:
        out = out.unionByName(
            adjudicate_commands(pending, user, namespace)
            .select(F.lit(run_id).alias("run_id"), F.lit(2).alias("phase"), "action",
                    "claim_id", "body"))
    return out


# ----------------------------------------------------------------------------
# Claim batches
# ----------------------------------------------------------------------------

def _chosen(use_original: bool) -> str:
    return "claim_id" if use_original else "new_claim_id"


def select_batch(items: DataFrame, batch_id: int, action: str, use_original: bool = False,
                 limit: int | None = None) -> DataFrame:
    """Rows of a batch flagged for ``action`` in item order, optionally the first N.

    Rows whose chosen id (original or new claim id) is NULL are skipped.
    With a limit the plan is a bounded top-N, not a full sort.
    """
    flag = BATCH_ACTIONS[action][0]
    chosen = _chosen(use_original)
    out = (items.filter((F.col("batch_id") == batch_id) & (F.col(flag) == F.lit(True))
                        & F.col(chosen).isNotNull())
           .select("item_id", F.col(chosen).alias("claim_id"))
           .orderBy("item_id"))
    return out.limit(limit) if limit is not None else out


def mark_batch_done(items: DataFrame, selected: DataFrame | None, batch_id: int, action: str,
                    use_original: bool, now: dt.datetime | str,
                    flag_column: str | None = None) -> DataFrame:
    """Clear the action's flag and stamp its time on rows of the sent claims.

    A row is marked when it is in the batch, its flag is set and its chosen id
    is among the selected claim ids, so rows beyond a limit that share a sent
    claim are marked too. ``flag_column`` overrides the flag tested for the
    marking (an older job tested ``to_adjudicate`` when marking clears).
    ``selected`` None means that every flagged row with an id was sent; marking then is a
    projection without a join.
    """
    flag, time_col, _ = BATCH_ACTIONS[action]
    test_flag = flag_column or flag
    chosen = _chosen(use_original)
    hit = (F.col("batch_id") == batch_id) & (F.col(test_flag) == F.lit(True))
    if selected is None:
        joined, hit = items, hit & F.col(chosen).isNotNull()
    else:
        sent = selected.select(F.col("claim_id").alias("sent_id")).distinct()
        joined = items.join(sent, items[chosen] == sent["sent_id"], "left")
        hit = hit & F.col("sent_id").isNotNull()
    return joined.select(*[
        F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == flag else
        F.when(hit, ts_literal(now)).otherwise(F.col(c)).alias(c) if c == time_col else
        F.col(c) for c in BATCH_COLUMNS])


def phase_commands(selected: DataFrame, action: str, user: str, credential: str,
                   namespace: str | None = None) -> DataFrame:
    """Command rows for one batch phase: the body depends on the action."""
    claim = F.col("claim_id")
    if action == "negate":
        body = negate_body(claim, user, namespace)
    elif action == "clear":
        body = clear_body(claim, user, credential, namespace)
    else:
        body = adjudicate_body(claim, user, namespace)
    return selected.select("item_id", "claim_id",
                           F.lit(BATCH_ACTIONS[action][2]).alias("action"), body.alias("body"))


def queue_command(spark: SparkSession, user: str, namespace: str | None = None) -> DataFrame:
    """The one command that adjudicates the whole queue, with the columns of a batch phase."""
    return spark.range(1).select(
        F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("long").alias("claim_id"),
        F.lit("adjudicate_queue").alias("action"), adjudicate_queue_body(user, namespace).alias("body"))


def process_batch(items: DataFrame, batch_id: int, actions=PHASE_ORDER, user: str = "",
                  credential: str = "", run_id: str = "", now: dt.datetime | str = "",
                  use_original: bool = False, limit: int | None = None,
                  namespace: str | None = None,
                  queue_wide: bool = False) -> tuple[DataFrame, DataFrame]:
    """Run the batch phases in fixed order: negate, clear, adjudicate.

    Each phase selects on the state left by the earlier ones, emits its
    commands and marks its rows. With ``queue_wide``, one command adjudicates the
    whole queue in place of one per claim, even if no row is selected. Negation always addresses the original
    claim id. Returns (commands, next batch table).
    """
    commands = None
    state = items
    for phase, action in enumerate(PHASE_ORDER, start=1):
        if action not in actions:
            continue
        original = True if action == "negate" else use_original
        selected = select_batch(state, batch_id, action, original, limit)
        cmds = (queue_command(items.sparkSession, user, namespace) if queue_wide and action == "adj"
                else phase_commands(selected, action, user, credential, namespace))
        cmds = cmds.select(F.lit(run_id).alias("run_id"), F.lit(phase).alias("phase"), "action",
                           "item_id", "claim_id", "body")
        commands = cmds if commands is None else commands.unionByName(cmds)
        state = mark_batch_done(state, selected if limit is not None else None, batch_id, action,
                                original, now)
    return commands, state


def process_all_batches(items: DataFrame, user: str, credential: str, run_id: str,
                        now: dt.datetime | str,
                        namespace: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Negate and clear the flagged rows of all batches, then adjudicate with one command.

    The queue-wide command is sent even if nothing is flagged. Rows without the id that
    an action needs get no command and stay pending. Returns (commands, next batch
    table); both are projections of ``items``.
    """

    def rows(phase: int, action: str, claim: str) -> DataFrame:
        flagged = items.filter(F.col(BATCH_ACTIONS[action][0]) & F.col(claim).isNotNull())
        body = (negate_body(F.col(claim), user, namespace) if action == "negate"
                else clear_body(F.col(claim), user, credential, namespace))
        return flagged.select(F.lit(run_id).alias("run_id"), F.lit(phase).alias("phase"),
                              F.lit(action).alias("action"), "batch_id", "item_id",
                              F.col(claim).alias("claim_id"), body.alias("body"))

    whole = queue_command(items.sparkSession, user, namespace).select(
        F.lit(run_id).alias("run_id"), F.lit(3).alias("phase"), "action",
        F.lit(None).cast("int").alias("batch_id"), "item_id", "claim_id", "body")
    commands = rows(1, "negate", "claim_id").unionByName(rows(2, "clear", "new_claim_id")).unionByName(whole)
    marks = {}
    for action, claim in (("negate", "claim_id"), ("clear", "new_claim_id"), ("adj", "new_claim_id")):
        flag, stamp, _ = BATCH_ACTIONS[action]
        sent = F.col(flag) & F.col(claim).isNotNull()
        marks[flag] = F.when(sent, F.lit(False)).otherwise(F.col(flag))
        marks[stamp] = F.when(sent, ts_literal(now)).otherwise(F.col(stamp))
    return commands, items.select(*[marks.get(c, F.col(c)).alias(c) for c in BATCH_COLUMNS])


def adjudicate_queue(items: DataFrame, batch_id: int, user: str, now: dt.datetime | str,
                     use_original: bool = False,
                     namespace: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One queue-wide adjudicate command in place of per-claim ones.

    Returns the one-row command (with the number of selected rows) and the
    batch table with the selected rows marked adjudicated.
    """
    selected = select_batch(items, batch_id, "adj", use_original)
    command = selected.agg(F.count(F.lit(1)).alias("selected")).select(
        F.lit("adjudicate_queue").alias("action"), "selected",
        adjudicate_queue_body(user, namespace).alias("body"))
    return command, mark_batch_done(items, None, batch_id, "adj", use_original, now)


def pending_counts(items: DataFrame) -> DataFrame:
    """Per batch and action: rows still flagged, and those without a new claim id."""
    per_action = F.explode(F.array(*[
        F.struct(F.lit(action).alias("action"), (F.col(flag) == F.lit(True)).alias("on"))
        for action, (flag, _, _) in BATCH_ACTIONS.items()])).alias("a")
    return (items.select("batch_id", "new_claim_id", per_action)
            .filter(F.col("a.on"))
            .groupBy("batch_id", F.col("a.action").alias("action"))
            .agg(F.count(F.lit(1)).alias("pending"),
                 F.count_if(F.col("new_claim_id").isNull()).alias("missing_new_id")))


def queue_age(queue: DataFrame) -> DataFrame:
    """Per claim with a pending queue row: when it was first and last logged, how often.

    Claims logged by many runs are the ones reconciliation cannot repair.
    One partial aggregate per claim.
    """
    return (queue.groupBy("claim_id")
            .agg(F.min("created_date").alias("first_logged"),
                 F.max("created_date").alias("last_logged"),
                 F.count(F.lit(1)).alias("times_logged"),
                 F.count_if(F.col("to_process") == F.lit(True)).alias("pending_rows"))
            .filter(F.col("pending_rows") > 0))


def claim_network_history(queue: DataFrame, claim_lines: DataFrame, result_keys: DataFrame,
                          overrides: DataFrame) -> DataFrame:
    """Per claim and logging time: what was logged and what followed it.

    For every (claim, created_date, expected network, logged effective network)
    of the queue: its rows and pending rows, the latest change to any override
    of the claim's result keys, whether that change came at or after the log
    (``repaired_after``) and whether a later run logged the claim again
    (``logged_again``). A claim repaired and then logged again is one whose
    repair did not stick. Only per-claim aggregates (partial aggregation) are
    joined back; there is no window over a claim, so a claim logged by many
    runs does not become one task. Override lookups start from the logged
    claims, so only their lines and keys take part in the joins.
    """
    logs = (queue.groupBy("claim_id", F.col("created_date").alias("logged_at"),
                          "expected_network",
                          F.coalesce("arko_network", "ark_network").alias("logged_network"))
            .agg(F.count(F.lit(1)).alias("log_rows"),
                 F.count_if(F.col("to_process") == F.lit(True)).alias("pending_rows")))
    last_log = logs.groupBy("claim_id").agg(F.max("logged_at").alias("last_logged"))
    keys = (claim_lines.select("claim_id", "claim_procedure_id")
            .join(last_log.select("claim_id"), "claim_id", "left_semi")
            .join(result_keys.select("adjudication_result_key_id", "claim_procedure_id"),
                  "claim_procedure_id"))
    changes = (overrides.select("adjudication_result_key_id", "modified_date")
               .join(keys, "adjudication_result_key_id")
               .groupBy("claim_id")
               .agg(F.max("modified_date").alias("last_override_change")))
    per_claim = last_log.join(changes, "claim_id", "left").withColumnRenamed("claim_id", "_c")
    return (logs.join(per_claim, logs["claim_id"].eqNullSafe(per_claim["_c"]))
            .select("claim_id", "logged_at", "expected_network", "logged_network", "log_rows",
                    "pending_rows", "last_override_change",
                    F.coalesce(F.col("last_override_change") >= F.col("logged_at"),
                               F.lit(False)).alias("repaired_after"),
                    (F.col("logged_at") < F.col("last_logged")).alias("logged_again")))


def batch_progress(items: DataFrame) -> DataFrame:
    """Per batch and action: rows done, rows pending and the latest action time."""
    per_action = F.explode(F.array(*[
        F.struct(F.lit(action).alias("action"), F.col(flag).alias("flag"),
                 F.col(time_col).alias("at"))
        for action, (flag, time_col, _) in BATCH_ACTIONS.items()])).alias("a")
    return (items.select("batch_id", per_action)
            .groupBy("batch_id", F.col("a.action").alias("action"))
            .agg(F.count_if(F.col("a.at").isNotNull()).alias("done"),
                 F.count_if(F.col("a.flag") == F.lit(True)).alias("pending"),
                 F.max("a.at").alias("last_done")))


# ----------------------------------------------------------------------------
# Outbox consumption
# ----------------------------------------------------------------------------

def queue_backlog(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """Unconsumed commands per destination, and whether it is drained.

    A command is consumed by an acknowledgement with the same run, action and
    claim id; one acknowledgement consumes all equal commands.
    """
    seen = (acks.select("run_id", "action", "claim_id").distinct()
            .withColumn("acked", F.lit(True)))
    return (outbox.join(seen, ["run_id", "action", "claim_id"], "left")
            .groupBy("action")
            .agg(F.count_if(F.col("acked").isNull()).alias("waiting"))
            .withColumn("drained", F.col("waiting") == 0))
