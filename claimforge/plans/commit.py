"""All-or-nothing publication of a run's outputs.

A run writes every output under a staging folder next to its target. Only
when all writes succeed is the staging folder renamed to the target; on
failure the staging folder (made by this run) is removed, so readers never
see part of a run.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession

from claimforge.sinks import fs


@contextlib.contextmanager
def staged(spark: SparkSession, target: str):
    """Yield a staging folder that becomes ``target`` when the block succeeds."""
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"
    try:
        yield staging
    except BaseException:
        fs.delete(spark, staging)
        raise
    fs.rename(spark, staging, target)
