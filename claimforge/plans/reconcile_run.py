"""One reconciliation run: log mismatches, insert overrides, correct overrides.

Detection and the insert step read the initial state; the update step reads
the overrides after the insert. The keys that any step touches are resolved once and
written as a table of the run; every step works on that small table. The steps' rows
are written too, which cuts the lineage and survives lost executors. The next
queue and override versions are built from them, and the whole run folder is
published at once: a failed run leaves no output.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.operators import reconcile as rc
from claimforge.operators.reconcile import OVERRIDE_COLUMNS, QUEUE_COLUMNS, ReconTables
from claimforge.plans.commit import staged
from claimforge.rules import DEFAULT_RULES, Rules
from claimforge.sinks.runs import read_runs, write_run

STEPS = ("tracking", "insert", "update")


@dataclass(frozen=True)
class RunOutput:
    """Where a run put its tables, and the row count of each step."""

    folder: str
    counts: dict[str, int]

    @property
    def queue_path(self) -> str:
        return f"{self.folder}/mismatch_queue"

    @property
    def overrides_path(self) -> str:
        return f"{self.folder}/network_overrides"


def step_frames(keys: DataFrame, networks: DataFrame, rules: Rules, user: str, now,
                variant: str) -> dict[str, DataFrame]:
    """The rows of each step, from the resolved keys of the run."""
    found = rc.mismatches_of if variant == "current" else rc.claim_mismatches_of
    state = rc.after_insert(keys, networks, rules, user, now)
    return {"tracking": rc.tracking_rows(found(keys.filter("detects")), user, now, variant),
            "insert": state.filter("inserted").select("ov.*"),
            "update": rc.corrections_of(state, rules, variant)}


def reconcile_run(spark: SparkSession, t: ReconTables, queue: DataFrame, out_dir: str,
                  rules: Rules = DEFAULT_RULES, since: dt.datetime | str | None = None,
                  user: str = "", now: dt.datetime | str | None = None,
                  variant: str = "current") -> RunOutput:
    """Run reconciliation once and publish the next queue and override tables.

    The legacy variant looks back one day from ``now``; the current one uses ``since``.
    """
    since = since if variant == "current" else rc.legacy_since(now)
    with staged(spark, out_dir) as tmp:
        def written(frame: DataFrame, name: str) -> DataFrame:
            frame.write.mode("errorifexists").parquet(f"{tmp}/{name}")
            return spark.read.schema(frame.schema).parquet(f"{tmp}/{name}")

        keys = written(rc.run_keys(t, rules, since, variant), "steps/keys")
        frames = step_frames(keys, t.networks, rules, user, now, variant)
        steps = {name: written(frames[name], f"steps/{name}") for name in STEPS}
        enlarged = t.overrides.select(*OVERRIDE_COLUMNS).unionByName(steps["insert"])
        written(rc.with_corrections(enlarged, steps["update"]), "network_overrides")
        written(queue.select(*QUEUE_COLUMNS).unionByName(steps["tracking"].select(*QUEUE_COLUMNS)),
                "mismatch_queue")
        counts = {name: steps[name].count() for name in STEPS}
    return RunOutput(out_dir, counts)


def counts_frame(spark: SparkSession, run: RunOutput) -> DataFrame:
    """The run's step counts as (step, rows)."""
    return spark.createDataFrame([(s, run.counts[s]) for s in STEPS], "step string, rows long")


def append_rows(spark: SparkSession, target: DataFrame, rows: DataFrame, path: str,
                run_id: str) -> tuple[int, int]:
    """Add ``rows`` to the table ``target`` as run ``run_id`` of the folder ``path``.

    Only the new rows are written; the table is ``target`` and all runs in the folder
    (``appended_table``). Adding a run again replaces its rows. Returns the number of rows
    added, and of the whole table, both from the files' metadata.
    """
    write_run(rows.select(*target.columns), path, run_id)
    runs = read_runs(spark, path, f"{target.schema.toDDL()}, run_id string")
    return runs.filter(F.col("run_id") == run_id).count(), target.count() + runs.count()


def appended_table(spark: SparkSession, target: DataFrame, path: str) -> DataFrame:
    """``target`` followed by the runs that ``append_rows`` added in ``path``."""
    runs = read_runs(spark, path, f"{target.schema.toDDL()}, run_id string")
    return target.unionByName(runs.drop("run_id"))
