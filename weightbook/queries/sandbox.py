"""Isolated scratch directory and database for a single query run."""

from uuid import uuid4

from pyspark.sql import SparkSession

from weightbook import schemas
from weightbook.sources.catalog import ExternalTable, ensure_database
from weightbook.sources.folders import PartitionedDataset
from weightbook.sources.tables import get_raw_dataset, get_refined_dataset
from weightbook.workspace import create_scratch_dir


class Sandbox:
    """Isolates a query's output from concurrent and repeated runs."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = create_scratch_dir(spark, "query")
        self._database = f"weightbook_{uuid4().hex}"

    def path(self, name: str) -> str:
        """Return a path under the sandbox's initially empty scratch directory."""
        return f"{self._root}/{name}"

    def table(self, name: str, dataset: PartitionedDataset) -> ExternalTable:
        """Return a handle to a table in the sandbox database without creating the table."""
        ensure_database(self._spark, self._database, self.path("database"))
        return ExternalTable(self._database, name, dataset)

    def raw_table(self) -> ExternalTable:
        """Return the raw table."""
        return self.table("raw", get_raw_dataset(self._spark, self.path("raw")))

    def refined_table(
        self, partition_keys: tuple[str, ...] = schemas.PARTITION_BY_DATE
    ) -> ExternalTable:
        """Return the refined table, partitioned by date by default to suit large runs."""
        return self.table(
            "refined",
            get_refined_dataset(self._spark, self.path("refined"), partition_keys),
        )
