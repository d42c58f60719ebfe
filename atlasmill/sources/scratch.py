"""Intermediate tables stored in the shared folder set by ``spark.checkpoint.dir``.

They survive executor loss, and are deleted when their scope or the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from atlasmill.operators.frames import Tables, is_small
from atlasmill.session import map_concurrently
from atlasmill.sources.files import Folder

SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch subfolder, which is deleted when the application exits."""
    shared_root = _shared_folder(spark)
    if shared_root not in _application_folders:
        _application_folders[shared_root] = Folder(spark, shared_root).make_temporary(
            "atlasmill"
        )
    return _application_folders[shared_root]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's intermediate tables on exit. Required for long-running jobs."""
    with Folder(spark, application_folder(spark)).temporary("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed only once.

    Besides truncating the lineage, this enables column pruning for downstream reads, and gives
    the optimizer accurate size statistics for choosing broadcast joins.
    """
    return _materialize_to_parquet(df, scratch_path(df.sparkSession, "rows"))


class IterationCheckpointer:
    """Checkpoints each loop iteration, deleting the previous one once the new one is written."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, _current_folder(spark))
        self._last = None

    def store(self, df: DataFrame) -> DataFrame:
        previous_folder, self._last = self._last, self._folder.make_temporary("pass")
        materialized_df = _materialize_to_parquet(df, f"{self._last}/rows")
        if previous_folder:
            self._folder.discard(previous_folder)
        return materialized_df


def with_size_stats(df: DataFrame) -> DataFrame:
    """Return ``df`` with size statistics accurate enough for choosing broadcast joins.

    Spark assumes an aggregate is as large as its input, so ``df`` is materialized if it looks large.
    """
    return df if is_small(df) else materialize(df)


def materialize_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """:func:`materialize` to a new path, counting the rows during the write."""
    observation = Observation()
    materialized_df = _materialize_to_parquet(
        df.observe(observation, count("*").alias("rows")), path
    )
    return materialized_df, observation.get["rows"]


def materialize_all(tables: Tables) -> dict[str, DataFrame]:
    """:func:`materialize` several tables concurrently."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, lambda name: materialize(tables[name]), tables)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _current_folder(spark: SparkSession) -> str:
    return _scope.get() or application_folder(spark)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SETTING, None) or sc.getCheckpointDir():
        return folder
    if not is_single_process(spark):
        raise RuntimeError(f"set {SETTING} to a folder that all executors share")
    sc.setCheckpointDir(
        Folder(spark, tempfile.gettempdir()).make_temporary("atlasmill")
    )
    return sc.getCheckpointDir()
