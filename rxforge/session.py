"""Spark session setup, plus helpers for shared storage, checkpointing and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 10

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Reference count and original value of each config currently overridden by `setting`.
_changed_settings: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("rxforge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config, restoring it when the last override in any thread exits."""
    with _settings_lock:
        ref_count, original_value = _changed_settings.get(
            (spark, name), (0, spark.conf.get(name))
        )
        _changed_settings[spark, name] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, _ = _changed_settings.pop((spark, name))
            if ref_count > 1:
                _changed_settings[spark, name] = ref_count - 1, original_value
            else:
                spark.conf.set(name, original_value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it is then given a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rxforge-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for a job with no output folder."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and compute aggregate metrics over all rows in the same pass.

    Metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(df.observe(observation, *metric_columns)), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so Spark has accurate size statistics to plan joins."""
    path = new_run_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_all(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently and return their results in input order."""
    return run_concurrently(spark, lambda action: action(), actions)
