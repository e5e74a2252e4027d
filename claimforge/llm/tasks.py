"""Running functions over Arrow batches in tasks."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimforge.shipping import ship_package


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow`` with this package importable where ``run`` runs.

    Python workers outlive their tasks, so each task hands the memory it freed back to
    the system; else idle workers would keep it from the executor's later stages.
    """
    ship_package(rows.sparkSession)

    def tidy(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(parts)
        pa.default_memory_pool().release_unused()
        with contextlib.suppress(OSError, AttributeError):  # only glibc has it
            ctypes.CDLL("libc.so.6").malloc_trim(0)

    return rows.mapInArrow(tidy, schema)
