"""Makes this package importable in the Python workers of a session, and bounds what those keep."""

from __future__ import annotations

import os

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

import playbill

#: Text that the executor's JVM and a worker exchange at once. Both hold a batch several times over, outside
#: the heap; Spark's default of 64 MB then takes hundreds of megabytes for each running task.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"

T = TypeVar("T")
_kept: dict[str, object] = {}
_stage: int | None = None


def share_package(spark: SparkSession) -> None:
    """Adds the folder this package was imported from to the workers' search path, and keeps their batches small.

    Clusters that install the package on every machine, or ship it with
    ``--py-files``, need no such path. A batch size that the session sets itself stays.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    home = os.path.dirname(os.path.dirname(os.path.abspath(playbill.__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])


def give_back() -> None:
    """Returns memory that is free inside this process to the machine, where the executor's heap needs it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def keep_for_stage(name: str, make: Callable[[], T]) -> T:
    """An object that a worker makes once for all tasks of a stage.

    Workers outlive the stages they serve. The first task of another stage drops
    what was kept before, so that memory does not grow from stage to stage.
    """
    global _stage
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if stage != _stage:
        _stage = stage
        _kept.clear()
        give_back()
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]
