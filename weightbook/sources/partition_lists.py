"""A table's partition metadata, stored as Parquet.

Partitioning by code and date yields about as many partitions as rows. Storing the entries lets
executors compare them with a storage inventory, whereas the catalog only returns them all at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weightbook import schemas
from weightbook.functions.parsing import as_utc
from weightbook.sources import filesystem
from weightbook.sources.inputs import create_local_df


@dataclass(frozen=True)
class PartitionRegistry:
    """Partition entries: key values as written in paths, ``location`` and ``registered_at``."""

    spark: SparkSession
    root: str
    keys: Sequence[str] = schemas.PARTITION_BY_CODE_AND_DATE

    @property
    def schema(self) -> StructType:
        names = (*self.keys, "location", "registered_at")
        return StructType([schemas.REFINED_PARTITIONS_SCHEMA[name] for name in names])

    def read(self) -> DataFrame:
        """Return a snapshot of the entries; later appends are not visible."""
        if not filesystem.exists(self.spark, self.root):
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root)

    def append(self, entries_df: DataFrame) -> None:
        """Append entries, defaulting a missing ``registered_at`` to the current time."""
        self._stamped(entries_df).write.mode("append").parquet(self.root)

    def replace(self, entries_df: DataFrame) -> None:
        """Overwrite the registry with the given entries."""
        self._stamped(entries_df).write.mode("overwrite").parquet(self.root)

    def _stamped(self, entries_df: DataFrame) -> DataFrame:
        timestamp_cols = (
            ["registered_at"] if "registered_at" in entries_df.columns else []
        )
        registered_at = F.coalesce(*timestamp_cols, as_utc(F.current_timestamp()))
        return entries_df.withColumn("registered_at", registered_at).select(
            *self.schema.names
        )
