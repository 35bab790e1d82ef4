"""Spark session setup, shared temporary storage, and partitioning and concurrency helpers."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Condition
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The JVM does not JIT-compile methods over 8000 bytes, which plans over all loan columns generate.
QUERY_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_DEFAULTS = {
    **QUERY_DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Below this many input bytes per core, a scan has too few partitions to keep every core busy.
_MIN_BYTES_PER_CORE = 4 * 2**20
# At this many tasks per core, additional concurrent jobs barely improve throughput.
_TASKS_PER_CORE = 4

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_query_defaults(spark: SparkSession) -> None:
    """Apply ``QUERY_DEFAULTS`` to an existing session without overriding explicit settings."""
    for key, value in QUERY_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and configured_dir.split(":")[-1].strip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory using ``new_temp_path`` and delete it on exit."""
    temp_dir = new_temp_path(spark, purpose)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything ``checkpoint_to_parquet`` and ``checkpoint`` wrote in this scope.

    Intended for recurring work such as micro-batches. The checkpoints must not be used after exit.
    """
    with scratch_folder(spark, "scope") as temp_dir:
        token = _scope_folder.set(temp_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory, preserving partitioning and order.

    Spark controls the checkpoint location, so a ``scratch_scope`` uses ``checkpoint_to_parquet`` instead.
    """
    if _scope_folder.get():
        return checkpoint_to_parquet(rows)
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, enabling column pruning and accurate size statistics for joins."""
    base_dir = _scope_folder.get() or shared_dir(rows.sparkSession)
    return write_table(rows, f"{base_dir}/stash-{uuid.uuid4().hex}")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores for expensive per-row work. Large inputs are unchanged."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(rows) < n_cores * _MIN_BYTES_PER_CORE:
        return rows.repartition(n_cores)
    return rows


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item concurrently, submitting Spark jobs in the caller's job group."""
    shared_dir(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent callables with ``parallel_map`` and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


class ConcurrencyLimiter:
    """Limit concurrent memory-intensive steps to the number needed to keep all cores busy."""

    def __init__(self):
        self._changed, self._n_tasks = Condition(), 0

    @contextmanager
    def take(self, spark: SparkSession, n_tasks: int) -> Iterator[None]:
        """Block until the cluster has capacity for a step whose jobs have ``n_tasks`` tasks each."""
        task_limit = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        with self._changed:
            self._changed.wait_for(lambda: self._n_tasks < task_limit)
            self._n_tasks += n_tasks
        try:
            yield
        finally:
            with self._changed:
                self._n_tasks -= n_tasks
                self._changed.notify_all()
