"""Write-ahead log stored under a table's root, used to recover from interrupted runs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weightbook.sources import filesystem

_STAGED_MARKER = "_STAGED"
_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class Journal:
    """A log of staged DataFrames. Prefix ``root`` with an underscore so Parquet readers skip it."""

    spark: SparkSession
    root: str

    @contextmanager
    def staging(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a staged copy of ``df``, deleting it on success and retaining it on failure."""
        entry_dir, cleanup = filesystem.create_temp_dir(
            self.spark, self.root, "entry", remove_on_exit=False
        )
        df.write.parquet(f"{entry_dir}/rows")
        filesystem.touch(self.spark, f"{entry_dir}/{_STAGED_MARKER}")
        yield self.spark.read.schema(df.schema).parquet(f"{entry_dir}/rows")
        cleanup()

    @contextmanager
    def unfinished(self) -> Iterator[list[DataFrame]]:
        """Yield entries pending from interrupted runs; mark them applied if the block succeeds."""
        names = filesystem.iter_child_names(self.spark, self.root)
        pending_dirs = [
            entry_dir
            for name in names
            if self._is_open(entry_dir := f"{self.root}/{name}")
        ]
        yield [
            self.spark.read.parquet(f"{entry_dir}/rows") for entry_dir in pending_dirs
        ]
        for entry_dir in pending_dirs:
            filesystem.touch(self.spark, f"{entry_dir}/{_APPLIED_MARKER}")

    def _is_open(self, entry_dir: str) -> bool:
        markers = set(filesystem.iter_child_names(self.spark, entry_dir))
        return _STAGED_MARKER in markers and _APPLIED_MARKER not in markers
