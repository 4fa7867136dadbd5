"""Session helpers: a tuned SparkSession, the shared checkpoint folder and the table warehouse."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Timestamps in feeds and tables are UTC; AQE re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Catalog tables are narrow, so shuffles can be small in bytes but heavy in CPU (exploded
    # arrays, pair scoring); keep AQE from merging them into a handful of tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.feedloom.warehouse"

# Folders that stash() has written for the job at hand, while one asks for their removal.
_stashed: ContextVar[list[str] | None] = ContextVar("stashed", default=None)


def build_session(app_name: str = "feedloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it in ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; on a cluster the setting
    is required, because a machine-local folder would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="feedloom-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``spark.feedloom.warehouse``, else under checkpoints."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/warehouse"


def new_run_id() -> str:
    """A unique id for one job run; each run writes into its own folders."""
    return uuid.uuid4().hex[:16]


# Rows of a written file; a stage that reads files of like size has tasks of like length.
ROWS_PER_FILE = 100_000


def stash(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return it read back.

    Like ``checkpoint()`` this cuts lineage (a lost executor re-reads files instead of
    recomputing), and the files keep size statistics, so the planner can still broadcast a small
    result instead of shuffling the other side of a join. With ``by``, rows lie in one folder per value of
    that column, so that a reader of few values leaves the others out.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stash/{name}-{new_run_id()}"
    if (made := _stashed.get()) is not None:
        made.append(path)
    rows = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    if by is None:
        rows.parquet(path)
        return spark.read.parquet(path)
    rows.partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stashes_removed(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stash`` writes inside the block when the block ends, also after a failure.

    What is used later must have been written elsewhere by then.
    """
    made: list[str] = []
    token = _stashed.set(made)
    try:
        yield
    finally:
        _stashed.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


# Bytes of the rows that a Python worker gets at a time, where rows are whole texts.
TEXT_BATCH = "4m"
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_text_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python workers in small batches, for jobs that run inside the block.

    Spark and the worker each hold a batch in memory, and by default it may have 64 MB.
    """
    before = spark.conf.get(_BATCH_CONF)
    spark.conf.set(_BATCH_CONF, TEXT_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_CONF, before)


def at_once(steps: list[Callable[[], object]]) -> list:
    """Run independent steps side by side and return their results, so that small Spark jobs don't wait for each other."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = [pool.submit(copy_context().run, inheritable_thread_target(step)) for step in steps]
        return [step.result() for step in running]
