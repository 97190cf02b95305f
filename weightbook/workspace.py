"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from weightbook.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar(
    "workspace_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weightbook-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory, deleted when the enclosing ``scope`` or the application exits."""
    scratch_dir, remove_dir = filesystem.create_temp_dir(
        spark, get_checkpoint_root(spark), label, remove_on_exit=True
    )
    if exit_stack := _current_scope.get():
        exit_stack.callback(remove_dir)
    return scratch_dir


@contextmanager
def scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running streams do not leak them."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_current_scope.reset, _current_scope.set(exit_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to Parquet and return a DataFrame that reads it.

    Unlike an RDD checkpoint, Parquet gives later steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
