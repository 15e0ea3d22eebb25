"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files
from starsift.sources.parquet import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that all executors can access for the lifetime of the application."""
    return files.join_path(
        _application_scratch_folder(_scratch_root(spark)),
        f"{purpose}-{uuid.uuid4().hex}",
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back."""
    return write_table(rows, scratch_path(rows.sparkSession, purpose))


class ScratchTables:
    """Manages short-lived scratch tables. Only tables written by this instance are deleted."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self._paths: list[str] = []

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a scratch table and track it for cleanup."""
        self._paths.append(scratch_path(self._spark, self._purpose))
        return write_table(rows, self._paths[-1])

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next iteration's state, then delete the earlier tables."""
        state_df = self.write(rows)
        self.release(keep_last=1)
        return state_df

    def release(self, keep_last: int = 0) -> None:
        """Delete all tracked tables except the `keep_last` most recent."""
        while len(self._paths) > keep_last:
            file_system, location = files.resolve(self._spark, self._paths.pop(0))
            file_system.delete(location, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[ScratchTables]:
    """Yield a `ScratchTables` whose tables are deleted on exit."""
    tables = ScratchTables(spark, purpose)
    try:
        yield tables
    finally:
        tables.release()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    # In local mode, all tasks run on this machine and can access its temp directory.
    return f"file://{tempfile.gettempdir()}"


@cache
def _application_scratch_folder(shared_folder: str) -> str:
    return files.create_temporary_folder(SparkSession.active(), shared_folder)
