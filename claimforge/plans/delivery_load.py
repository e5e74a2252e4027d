"""Loading a delivery into the amounts table.

A delivery may omit columns that the table fills by itself. Rows that break the table's
contract are set aside with all their reasons; the others get consecutive ids after the
table's highest and are added. Both are one run of the table (see ``sinks.runs``), split by
``status``, so they appear together or not at all, and only the delivery's rows are written.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from claimforge.contracts import TableContract
from claimforge.operators import quality as dq
from claimforge.sinks.runs import read_runs, write_run

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryLoad:
    """What a load added to the table, and how many rows it set aside."""

    loaded: int
    rejected: int


def _schema(contract: TableContract) -> str:
    """The stored columns: the contract's, then how each row was delivered and judged."""
    return (f"{contract.schema.toDDL().replace(' NOT NULL', '')}, delivered_id long, "
            "reasons array<string>, run_id string, status string")


def stored_rows(spark: SparkSession, contract: TableContract, path: str, status: str = "loaded") -> DataFrame:
    """Rows of all loads in ``path``: the ``loaded`` ones, or those ``rejected``."""
    return read_runs(spark, path, _schema(contract)).filter(F.col("status") == status)


def load_delivery(delivery: DataFrame, contract: TableContract, parents: DataFrame, foreign_key: str,
                  path: str, load_id: str, user: str, now: dt.datetime | str,
                  start_after: int | None = None) -> DeliveryLoad:
    """Add a delivery to the table in ``path`` as load ``load_id``.

    Omitted columns get the contract's defaults; a delivered NULL stays. ``parents`` holds the
    known values of ``foreign_key``. Loaded rows are numbered by their delivered id, after
    ``start_after`` or else the highest id of the table's other loads. Rows that repeat a
    delivered id are all loaded, in no set order among themselves. Rejected rows keep their
    delivered id. Loading a ``load_id`` again replaces what it added.

    The ids are numbered apart from the wide rows, which are shuffled once, by delivered id.
    """
    spark, key = delivery.sparkSession, contract.key[0]
    if start_after is None:
        others = stored_rows(spark, contract, path).filter(F.col("run_id") != load_id)
        start_after = others.agg(F.max(key)).first()[0] or 0
    filled = dq.apply_defaults(delivery, contract, user, now)
    judged = (dq.with_row_reasons(filled, contract, parents, foreign_key)
              .withColumn("status", F.when(F.size("reasons") == 0, "loaded").otherwise("rejected")))
    ids = judged.filter("status = 'loaded'").select(key)
    first = (dq.assign_identity(ids, [F.col(key).asc()], start_after, "number")
             .groupBy(key).agg(F.min("number").alias("first")))
    nth = F.row_number().over(Window.partitionBy(key, "status").orderBy(F.col(foreign_key)))
    number = F.when(F.col("status") == "loaded", F.col("first") + nth - 1).otherwise(F.col(key))
    rows = judged.join(first, key, "left").withColumns({"delivered_id": F.col(key), "number": number})
    columns = [F.col("number" if c.name == key else c.name).try_cast(c.data_type).alias(c.name)
               for c in contract.columns]
    write_run(rows.select(*columns, "delivered_id", "reasons", "status"), path, load_id, ("status",))
    counts = dict(read_runs(spark, path, _schema(contract)).filter(F.col("run_id") == load_id)
                  .groupBy("status").count().collect())
    done = DeliveryLoad(counts.get("loaded", 0), counts.get("rejected", 0))
    log.info("load %s: %d rows loaded, %d rejected", load_id, done.loaded, done.rejected)
    return done
