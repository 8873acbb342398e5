"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import get_checkpoint_dir
from clickweave.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory shared by all executors. It is deleted when the current scope or application ends."""
    path = f"{get_checkpoint_dir(spark)}/clickweave-{label}-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, path)
    if scope := _scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory for a trial run without one."""
    return output_dir or scratch_folder(spark, "output")


def output_path(spark: SparkSession, output_dir: str | None, table_name: str) -> str:
    """Return the output path for ``table_name``."""
    return f"{output_folder(spark, output_dir)}/{table_name}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, to avoid recomputation or truncate its lineage.

    A Parquet copy in the shared directory survives executor loss, supports column pruning, and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    path = f"{scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
