"""Helpers for Spark sessions, shared storage, and caching or checkpointing intermediate data."""

import ctypes
import gc
import logging
import platform
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
HUGE_METHOD_LIMIT_BYTES = 8000
MALLOC_MMAP_THRESHOLD_BYTES = 32 << 20
MALLOC_TRIM_THRESHOLD_BYTES = 256 << 20
M_TRIM_THRESHOLD, M_MMAP_THRESHOLD = -1, -3

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let glibc reuse freed memory for NumPy temporaries instead of mapping new pages for each.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(MALLOC_MMAP_THRESHOLD_BYTES),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(MALLOC_TRIM_THRESHOLD_BYTES),
}

log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("modelmill")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def keep_freed_memory() -> None:
    """Apply the malloc thresholds in `SESSION_SETTINGS` to a worker, even in external sessions."""
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(M_MMAP_THRESHOLD, MALLOC_MMAP_THRESHOLD_BYTES)
        mallopt(M_TRIM_THRESHOLD, MALLOC_TRIM_THRESHOLD_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="modelmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job in shared storage."""
    output_path = (
        output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )
    log.info("%s writes to %s", job_name, output_path)
    return str(output_path).rstrip("/")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path in shared storage and delete it recursively on exit."""
    location = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield location
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_rdd(rdd: RDD) -> Iterator[RDD]:
    """Like `cached`, for an RDD of packed records, stored in the form Python workers read."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rdd
    finally:
        rdd.unpersist()


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast model state and destroy it on exit, so long fits do not accumulate copies."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    Several operators on a few dozen columns exceed the JIT limit, which is far below Spark's
    default `hugeMethodLimit`.
    """
    previous_limit = spark.conf.get(METHOD_LIMIT_SETTING)
    spark.conf.set(
        METHOD_LIMIT_SETTING, min(int(previous_limit), HUGE_METHOD_LIMIT_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT_SETTING, previous_limit)


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the session that owns `df`."""
    return df.sparkSession.sparkContext.defaultParallelism


def target_task_count(df: DataFrame) -> int:
    """Return a task count that saturates the cluster, even before executors are allocated."""
    return max(
        2 * get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer partitions than that."""
    if df.rdd.getNumPartitions() >= get_parallelism(df):
        return df
    return df.repartition(get_parallelism(df), *key)


def release_unused(spark: SparkSession) -> None:
    """Trigger GC so Spark deletes unreferenced DataFrames' files now, not every 30 minutes."""
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so Spark can read it without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect `df` as an Arrow table, raising ValueError if it has more than `limit` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return table
