"""Session helpers: a tuned SparkSession and the shared working folder.

Jobs that write intermediate or next-state tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. That folder must be shared by
all executors (HDFS, S3, ABFS, ...). Only a local-mode session without the
setting gets a fresh private folder, which is what tests and laptops need.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Parquet timestamps without zone stay TIMESTAMP_NTZ.
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "claimforge",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings every job here relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Private folders made for local sessions without the setting, by application.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session.

    When the setting is missing on a local-mode session a fresh private
    folder is made once per application and registered as the checkpoint
    folder (the setting itself cannot change on a running session). A cluster
    session without the setting is an error: a machine-local folder would
    not be visible to the other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = _LOCAL_WORK_DIRS.get(spark.sparkContext.applicationId)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[app] = tempfile.mkdtemp(prefix="claimforge-")
        spark.sparkContext.setCheckpointDir(_LOCAL_WORK_DIRS[app])
    return _LOCAL_WORK_DIRS[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty location for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/claimforge/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Partitioned writes keep up to ``most`` files open in a task.

    By default Spark sorts all rows of a task by partition first, which holds them in memory.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)
