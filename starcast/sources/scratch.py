"""Intermediate results, stored in a shared scratch folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts
    until the process ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_temp_folder(
                sc.master
            )
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def _get_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="starcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint eagerly to truncate the lineage. Best for tables with one row per key."""
    get_scratch_folder(frame.sparkSession)
    return frame.checkpoint()


def release_shuffles(df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that was checkpointed, up to any cached ancestor.

    They would otherwise stay on disk until garbage collection and accumulate in iterative jobs.
    """
    df.rdd.cleanShuffleDependencies(blocking=True)


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its shuffle files."""
    checkpointed_df = checkpoint(frame)
    release_shuffles(frame)
    return checkpointed_df


def spill(frame: DataFrame) -> DataFrame:
    """Materialize as Parquet. Best for frequently scanned tables with one row per rating."""
    path = new_scratch_path(frame.sparkSession, "rows")
    frame.write.parquet(path)
    if stack := _cleanup_stack.get():
        file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, path)
        stack.callback(file_system.delete, hadoop_path, True)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def releasing_spills() -> Iterator[None]:
    """Delete the tables that ``spill`` created within a block or decorated job when it exits.

    Any result used afterwards must have been published or checkpointed before then.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so lost partitions are recomputed.

    The cache is populated eagerly because Spark relies on its partitioning only once materialized.
    """
    frame.persist()
    try:
        frame.write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()
