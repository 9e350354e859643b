"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_concurrently
from starmart.sources.files import read_parquet, write_parquet
from starmart.sources.filesystem import ManagedFolder

_scratch_root_lock = threading.Lock()
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _scratch_root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str, scoped: bool = True) -> str:
    """Create an empty folder on shared storage and return its path.

    The folder is deleted when the enclosing :func:`scratch_scope` exits. If there is no active
    scope or ``scoped`` is false, it is deleted when the Spark application exits.
    """
    folder = ManagedFolder(spark, _get_shared_root(spark), f"{prefix}-{uuid4().hex}")
    folder.remove_at_exit()
    if scoped and (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders and tables created within the block when it exits."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and has accurate size statistics, which Spark uses to plan broadcast joins.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    write_parquet(df, folder)
    return read_parquet(spark, folder, df.schema)


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Run :func:`materialize` on several DataFrames concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, {name: partial(materialize, df) for name, df in tables.items()}
    )
