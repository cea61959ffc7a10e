"""Barrier stages for iterative training, in which a few tasks frequently exchange small values.

Spark's ``allGather`` polls for its result once a second, which is far longer than a training step takes.
Values are therefore exchanged through files in the shared directory, provided it is on a mounted file system.
"""

import ctypes
import pickle
import sys
import tempfile
import time
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any, NamedTuple
from urllib.parse import urlparse

from pyspark import RDD
from pyspark.sql import SparkSession

from forecourt.runtime import scratch_folder

# A task fails its stage after waiting this long for a value from another task.
BARRIER_TIMEOUT_SECONDS = 60.0
# Amount of freed memory that a worker retains for its next task.
_MAX_RETAINED_BYTES = 32 << 20


class BarrierTask(NamedTuple):
    """One of the ``size`` tasks in a barrier stage, with the directory the tasks use to exchange values."""

    rank: int
    size: int
    folder: Path
    patience: float

    def post(self, name: str, value: Any) -> None:
        """Atomically publish ``value`` to the other tasks under ``name``."""
        temp_path = self.folder / f"{name}.draft"
        temp_path.write_bytes(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
        temp_path.replace(self.folder / name)

    def wait_for(self, name: str) -> Any:
        """Block until another task publishes a value under ``name``, then return it."""
        path = self.folder / name
        start_time = time.monotonic()
        while not path.exists():
            elapsed = time.monotonic() - start_time
            if elapsed > self.patience:
                raise TimeoutError(f"no task has posted {path}")
            time.sleep(0.0002 + elapsed / 50)
        return pickle.loads(path.read_bytes())


def get_shared_scratch_dir(spark: SparkSession) -> Path | None:
    """Return the application's shared scratch directory, or None if it is not on a mounted file system."""
    uri = urlparse(scratch_folder(spark, "lockstep"))
    return Path(uri.path).parent if uri.scheme == "file" else None


def barrier_slots(spark: SparkSession) -> int:
    """Return the maximum number of tasks in a barrier stage, or 0 if dynamic allocation is enabled."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    context = spark.sparkContext._jsc.sc()
    return context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )


def _return_memory() -> None:
    """Release freed memory to the OS. An idle worker would otherwise retain everything its last task allocated."""
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(_MAX_RETAINED_BYTES))


def _run_barrier_task(
    task_fn: Callable[[BarrierTask, Iterable], Iterable],
    task: BarrierTask,
    partition: Iterable,
) -> list:
    results = list(task_fn(task, partition))
    _return_memory()
    return results


def run_barrier_stage(
    rdd: RDD,
    size: int,
    shared_dir: Path,
    task_fn: Callable[[BarrierTask, Iterable], Iterable],
) -> list:
    """Run ``task_fn`` on all ``size`` partitions concurrently in a barrier stage and collect the results.

    Any task failure fails the job. Spark does not retry it, so retries are the caller's responsibility.
    """
    with tempfile.TemporaryDirectory(
        prefix="lockstep-", dir=shared_dir, ignore_cleanup_errors=True
    ) as stage_dir:
        tasks = [
            BarrierTask(rank, size, Path(stage_dir), BARRIER_TIMEOUT_SECONDS)
            for rank in range(size)
        ]
        results = rdd.barrier().mapPartitionsWithIndex(
            lambda rank, partition: _run_barrier_task(task_fn, tasks[rank], partition)
        )
        return results.collect()
