"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from demandcast.session import temporary_settings
from demandcast.sources.filesystem import FileSystem

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="demandcast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder. It is kept until the application ends because lazy DataFrames may read from it."""
    return _create_folder(spark, purpose)[1]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for plans that reuse it or need its rows to be stable.

    Later reads benefit from column pruning, and joins are planned using the table's actual size.
    """
    return _write_and_read(df, create_scratch_folder(df.sparkSession, purpose))


class Workspace:
    """Context manager for temporary tables that are deleted on exit.

    A materialized table no longer depends on its upstream shuffles, so their files are cleaned up immediately.
    Only one step's shuffle files are on disk at a time, regardless of the number of steps.
    """

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folders: list[tuple[FileSystem, str]] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        while self._folders:
            fs, path = self._folders.pop()
            fs.remove_own_folder(path)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a temporary table that is only valid inside the ``with`` block."""
        fs, path = _create_folder(df.sparkSession, self._purpose)
        self._folders.append((fs, path))
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return _write_and_read(df, path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a final result that is kept until the application ends."""
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(df, self._purpose)


class RollingTable:
    """Rolling checkpoint for iterative state. Each checkpoint is fully written before the previous one is deleted."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._previous: tuple[FileSystem, str] | None = None

    def __enter__(self) -> RollingTable:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()

    def replace(self, df: DataFrame) -> DataFrame:
        fs, path = _create_folder(df.sparkSession, self._purpose)
        materialized_df = _write_and_read(df, path)
        self.discard()
        self._previous = fs, path
        return materialized_df

    def discard(self) -> None:
        """Delete the current checkpoint. It must not be read afterwards."""
        if self._previous:
            fs, path = self._previous
            fs.remove_own_folder(path)
            self._previous = None


def _create_folder(spark: SparkSession, purpose: str) -> tuple[FileSystem, str]:
    path = f"{get_shared_folder(spark)}/demandcast-{purpose}-{uuid.uuid4().hex}"
    fs = FileSystem(spark, path)
    fs.make_temporary_folder(path)
    return fs, path


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)
