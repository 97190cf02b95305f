"""External catalog tables backed by partitioned datasets.

Partition entries are DataFrames with one column per partition key, escaped as in directory names,
and a ``location`` relative to the table root.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weightbook.functions.paths import (
    HIVE_DEFAULT_PARTITION,
    partition_path_pattern,
    partition_values,
    unescape_folder_value,
)
from weightbook.operators.cleaning import quoted
from weightbook.session import run_concurrently
from weightbook.sources.folders import PartitionedDataset
from weightbook.sources.inputs import create_local_df
from weightbook.workspace import create_scratch_dir

log = logging.getLogger(__name__)

PARTITIONS_PER_REQUEST = 100
MAX_CONCURRENT_REQUESTS = 8
CATALOG_ERRORS = (PySparkException, Py4JJavaError)


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, in the warehouse directory or at ``location``."""
    location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")


def get_table_location(spark: SparkSession, table: str) -> str:
    """Look up a table's root location in the catalog."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])[
        "location"
    ]


def overwrite_with_no_rows(dataset: PartitionedDataset, partitions: DataFrame) -> None:
    """Delete all rows from the partitions with the given key values.

    Dynamic overwrite skips partitions with no new rows, so each is overwritten explicitly. A
    temporary table keeps the write under the dataset root, wherever other catalog entries point.
    """
    if partitions.isEmpty():
        return
    table = ExternalTable("default", f"weightbook_{uuid4().hex}", dataset)
    nulls = ", ".join(
        "NULL" for name in dataset.schema.names if name not in dataset.keys
    )
    table.declare()
    try:
        for values in partitions.select(*dataset.keys).toLocalIterator():
            target = (
                f"{table.qualified_name} {_format_partition_spec(values, dataset.keys)}"
            )
            dataset.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")
    finally:
        dataset.spark.sql(f"DROP TABLE {table.qualified_name}")


@dataclass(frozen=True)
class RegistrationResult:
    """Result of registering partitions in the catalog.

    ``refused`` is the number of failed entries, ``error`` is the first error message, and
    ``refusals`` is the path of a Parquet dataset listing the failed locations.
    """

    refused: int = 0
    error: str | None = None
    refusals: str | None = None

    def accepted(self, entries: DataFrame) -> DataFrame:
        """Return the entries that were registered successfully."""
        if not self.refused:
            return entries
        return entries.join(
            entries.sparkSession.read.parquet(self.refusals), "location", "anti"
        )

    def raise_if_incomplete(self) -> None:
        """Raise if any partition failed to register. The others remain registered."""
        if self.refused:
            raise RuntimeError(
                f"{self.refused} partitions were not registered: {self.error}"
            )


@dataclass(frozen=True)
class ExternalTable:
    """A catalog table over a partitioned dataset. Only ``empty_partitions`` modifies data."""

    database: str
    name: str
    folder: PartitionedDataset

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def qualified_name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified_name)

    def declare(self) -> None:
        """Create the database and table if missing, leaving any existing definition unchanged."""
        ensure_database(self.spark, self.database)
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.qualified_name} ({self.folder.schema.toDDL()})
            USING parquet
            PARTITIONED BY ({", ".join(map(quoted, self.folder.keys))})
            LOCATION {_quote_sql_string(self.folder.root)}
            TBLPROPERTIES ('classification' = 'parquet')
        """)

    def read(self) -> DataFrame:
        """Refresh the cached table metadata and read the registered partitions."""
        self.spark.catalog.refreshTable(self.qualified_name)
        return self.spark.table(self.qualified_name).select(*self.folder.schema.names)

    def partitions(self) -> DataFrame:
        """Return the key values of the registered partitions."""
        keys = self.folder.keys
        path = F.concat("partition", F.lit("/"))
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.qualified_name}")
        return partitions_df.select(
            *partition_values(path, partition_path_pattern(keys), keys)
        )

    def add_partitions(self, entries: DataFrame) -> RegistrationResult:
        """Register entries in batches. Failed batches are reported without blocking the others."""
        result = RegistrationResult()
        for batches in batched(
            self._requests(self._unescaped(entries, "location")),
            MAX_CONCURRENT_REQUESTS,
        ):
            jobs = {batch: partial(self._try_to_add, batch) for batch in batches}
            for batch, error in run_concurrently(self.spark, jobs).items():
                if error:
                    result = self._note_refusal(result, batch, error)
        return result

    def add_written_partitions(self, partitions: DataFrame) -> None:
        """Register the partitions with the given key values at their default locations."""
        for batch in self._requests(partitions.select(*self.folder.keys)):
            specs = " ".join(
                _format_partition_spec(values, self.folder.keys) for values in batch
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD IF NOT EXISTS {specs}"
            )

    def drop_partitions(self, entries: DataFrame) -> None:
        """Remove the partition entries from the catalog."""
        self._drop(self._unescaped(entries))

    def empty_partitions(self, partitions: DataFrame) -> None:
        """Truncate the partitions with the given key values and drop them from the catalog."""
        overwrite_with_no_rows(self.folder, partitions)
        self._drop(partitions.select(*self.folder.keys))

    def _try_to_add(self, batch: Sequence[Row]) -> str | None:
        clauses = " ".join(
            f"{_format_partition_spec(entry, self.folder.keys)} "
            f"LOCATION {_quote_sql_string(f'{self.folder.root}/{entry.location}')}"
            for entry in batch
        )
        try:
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD IF NOT EXISTS {clauses}"
            )
        except CATALOG_ERRORS as error:
            return str(error).strip().partition("\n")[0] or type(error).__name__
        log.info("Registered %d partitions of %s", len(batch), self.name)
        return None

    def _note_refusal(
        self, result: RegistrationResult, batch: Sequence[Row], error: str
    ) -> RegistrationResult:
        log.error("%s refused %d partitions: %s", self.name, len(batch), error)
        if not result.refused:
            result = RegistrationResult(
                error=error, refusals=create_scratch_dir(self.spark, "refused")
            )
        locations = create_local_df(
            self.spark, [(entry.location,) for entry in batch], "location string"
        )
        locations.write.parquet(result.refusals, mode="append")
        return replace(result, refused=result.refused + len(batch))

    def _drop(self, partitions: DataFrame) -> None:
        for batch in self._requests(partitions):
            specs = ", ".join(
                _format_partition_spec(values, self.folder.keys) for values in batch
            )
            self.spark.sql(f"ALTER TABLE {self.qualified_name} DROP IF EXISTS {specs}")
            log.info("Dropped %d partitions of %s", len(batch), self.name)

    def _unescaped(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        key_cols = (
            unescape_folder_value(F.col(key)).alias(key) for key in self.folder.keys
        )
        return entries.select(*key_cols, *extra_cols)

    @staticmethod
    def _requests(df: DataFrame) -> Iterator[Sequence[Row]]:
        """Batch rows for catalog requests, fetching one Spark partition at a time."""
        return batched(df.hint("rebalance").toLocalIterator(), PARTITIONS_PER_REQUEST)


def _format_partition_spec(values: Row, keys: Sequence[str]) -> str:
    pairs = (
        f"{quoted(key)} = {_quote_sql_string(values[key] or HIVE_DEFAULT_PARTITION)}"
        for key in keys
    )
    return f"PARTITION ({', '.join(pairs)})"


def _quote_sql_string(text: str) -> str:
    """Quote a SQL string literal, also escaping ``$`` to prevent ``${...}`` substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
