"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_RUN_FOLDER = f"starloom-{uuid.uuid4().hex}"
_created_run_folders: set[str] = set()
_folder_creation_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    with _folder_creation_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="starloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch directory, which is deleted on exit."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    with _folder_creation_lock:
        if run_dir not in _created_run_folders:
            fs, path = filesystem.resolve_path(spark, run_dir)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _created_run_folders.add(run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, packed: bool = False) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage, enables column pruning downstream, and gives the planner the actual
    size instead of an estimate. The files last until the enclosing ``scratch_scope`` exits, or
    until the application ends if there is none. ``packed`` uses zstd and dictionary encoding to
    save disk space, but makes file size a less reliable guide to whether the data can be broadcast.
    """
    spark = df.sparkSession
    scope_dir = _scope.get()
    path = f"{scope_dir}/{uuid.uuid4().hex}" if scope_dir else new_folder(spark, "step")
    # Without dictionary encoding, writes are faster and file size better reflects in-memory size.
    options = COMPRESSION_OPTIONS if packed else {"parquet.enable.dictionary": "false"}
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Store tables materialized inside the block in a new directory, and delete it on exit.

    Intended for jobs that end by writing their results: DataFrames that read these tables must not
    be used after the block. Yields the directory path for any other temporary files.
    """
    scope_dir = new_folder(spark, "job")
    token = _scope.set(scope_dir)
    try:
        yield scope_dir
    finally:
        _scope.reset(token)
        fs, path = filesystem.resolve_path(spark, scope_dir)
        fs.delete(path, True)
