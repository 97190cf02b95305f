"""Parquet datasets with Hive-style ``key=value/`` partitioning."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weightbook.functions.parsing import as_utc
from weightbook.functions.paths import relative_object_key
from weightbook.session import SMALL_SCAN_PARTITION_CONF, preferring
from weightbook.sources import filesystem
from weightbook.sources.inputs import create_local_df
from weightbook.sources.journal import Journal

log = logging.getLogger(__name__)

# File open overhead dominates when writing many small partitions, so keep AQE from coalescing
# the write into a single task.
_SMALL_WRITE_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

MIN_FILE_ROWS_KEY = "spark.weightbook.minFileRows"
DEFAULT_MIN_FILE_ROWS = 2_000

# Approximate number of snapshot rows that Spark coalesces into one task after a shuffle.
_TYPICAL_ROWS_PER_TASK = 1_000_000

_LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp_ntz"


def _get_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return config for one listing task per core; per-directory tasks are mostly startup cost."""
    num_tasks = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def _get_min_file_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_FILE_ROWS_KEY, str(DEFAULT_MIN_FILE_ROWS)))


def read_partitioned(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet by path, ignoring non-partition directories as a catalog table would."""
    with preferring(spark, _get_listing_conf(spark)):
        return spark.read.load(
            root, "parquet", schema, ignoreInvalidPartitionPaths=True
        )


def build_partition_filter(key: str, values: Collection[str | None]) -> Column:
    """Build a partition pruning predicate for the given values, which may include null."""
    in_values = F.col(key).isin([value for value in values if value is not None])
    return (
        F.col(key).isNull() | in_values
        if None in values
        else F.col(key).isNotNull() & in_values
    )


def build_partition_filter_from_df(df: DataFrame, key: str) -> Column:
    """Build a filter for the partitions in ``df``, collecting only the distinct key values."""
    return build_partition_filter(
        key, [value for (value,) in df.select(key).distinct().collect()]
    )


@dataclass(frozen=True)
class PartitionedDataset:
    """A Parquet dataset defined by its root path, schema and partition keys."""

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]

    def __post_init__(self) -> None:
        # The catalog would resolve a relative root against its warehouse directory.
        object.__setattr__(self, "root", filesystem.qualify_path(self.spark, self.root))

    def exists(self) -> bool:
        """Return whether the root directory exists. A missing dataset reads as empty."""
        return filesystem.exists(self.spark, self.root)

    def read(self) -> DataFrame:
        """Read all rows with the declared schema, so keys like ``007`` stay strings."""
        return self.read_with_files().drop("_file")

    def read_with_files(self) -> DataFrame:
        """Read all rows, adding the source file's object key as ``_file``."""
        if not self.exists():
            return create_local_df(self.spark, [], self.schema).withColumn(
                "_file", F.lit("")
            )
        df = read_partitioned(self.spark, self.root, self.schema)
        return df.select(*self.schema.names, self.object_key().alias("_file"))

    def list_objects(self) -> DataFrame:
        """List the key, size and modification time of every non-hidden, non-empty file."""
        if not self.exists():
            return create_local_df(self.spark, [], _LISTING_SCHEMA)
        with preferring(self.spark, _get_listing_conf(self.spark)):
            files_df = self.spark.read.load(
                self.root, "binaryFile", recursiveFileLookup=True
            )
        return files_df.select(
            self.object_key().alias("object_key"),
            F.col("length").alias("size_bytes"),
            as_utc(F.col("modificationTime")).alias("last_modified"),
        )

    def object_key(self) -> Column:
        """Return each row's file path relative to the root, for use in a scan of this dataset."""
        return relative_object_key(
            F.col("_metadata.file_path"), filesystem.depth(self.spark, self.root)
        )

    def needs_gathering(self, num_rows: int, num_partitions: int) -> bool:
        """Return whether files would be too small if every task wrote to every partition.

        If not, a write can disable ``gather`` to skip the shuffle by partition key.
        """
        rows_per_task = min(
            num_rows / self.spark.sparkContext.defaultParallelism,
            _TYPICAL_ROWS_PER_TASK,
        )
        return rows_per_task <= num_partitions * _get_min_file_rows(self.spark)

    def copy_in(self, source_df: DataFrame, *, append: bool = False) -> None:
        """Overwrite or append from a file-backed DataFrame, which is cheap to count.

        Shuffle only if the input is small, or so fragmented that it would produce small files.
        """
        with preferring(self.spark, SMALL_SCAN_PARTITION_CONF):
            file_row_counts = source_df.groupBy(
                F.spark_partition_id(), *self.keys
            ).count()
            num_rows, num_files, num_partitions = file_row_counts.agg(
                F.zeroifnull(F.sum("count")),
                F.count("*"),
                F.count_distinct(F.struct(*self.keys)),
            ).first()
            is_fragmented = num_rows < num_files * _get_min_file_rows(self.spark)
            is_small = num_rows < _TYPICAL_ROWS_PER_TASK and self.needs_gathering(
                num_rows, num_partitions
            )
            write = self.append if append else self.replace
            write(source_df, gather=is_fragmented or is_small)

    def append(self, df: DataFrame, *, gather: bool = True) -> None:
        """Append rows as new files."""
        self._write(df, "append", gather)

    def replace(self, df: DataFrame, *, gather: bool = True) -> None:
        """Overwrite the entire dataset, regardless of the session's partition overwrite mode."""
        self._refuse_foreign_root()
        self._write(df, "overwrite", gather, partitionOverwriteMode="static")

    def replace_unless_empty(
        self, df: DataFrame, probe: DataFrame | None = None
    ) -> bool:
        """Like ``replace``, but skip the write if ``df`` is empty or lacks a partition column.

        An optional ``probe`` avoids computing ``df`` twice and must be empty exactly when it is.
        """
        if missing_keys := [key for key in self.keys if key not in df.columns]:
            log.warning(
                "Not writing %s: the rows lack %s", self.root, ", ".join(missing_keys)
            )
            return False
        if (df if probe is None else probe).isEmpty():
            log.warning("Not writing %s: there are no rows", self.root)
            return False
        self.replace(df)
        return True

    def replace_partitions(self, df: DataFrame, *, gather: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, "overwrite", gather, partitionOverwriteMode="dynamic")

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        A failure mid-overwrite would lose the only copy of the input, so the rows are staged first.
        Call ``finish_interrupted_rewrite`` before reading the dataset for the next rewrite.
        """
        with self.journal("rewrites").staging(
            df.select(*self.schema.names)
        ) as staged_df:
            self.replace_partitions(staged_df)

    def finish_interrupted_rewrite(self) -> None:
        """Replay any rewrite that was fully staged but interrupted before it was committed."""
        with self.journal("rewrites").unfinished() as pending_rewrites:
            for staged_df in pending_rewrites:
                log.warning("Finishing an interrupted rewrite of %s", self.root)
                self.replace_partitions(staged_df)

    def journal(self, name: str) -> Journal:
        """Return a journal stored under the dataset root and hidden from readers."""
        return Journal(self.spark, f"{self.root}/_journal/{name}")

    def _refuse_foreign_root(self) -> None:
        """Raise if the root has unrelated content, to avoid overwriting a mistyped location."""
        allowed_prefixes = ("_", ".", *(f"{column}=" for column in self.schema.names))
        for name in filesystem.iter_child_names(self.spark, self.root):
            if not name.startswith(allowed_prefixes):
                raise ValueError(
                    f"{self.root} holds {name}, which is no part of this table"
                )

    def _write(self, df: DataFrame, mode: str, gather: bool, **options: str) -> None:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        output_df = df.hint("rebalance", *self.keys) if gather else df
        writer = output_df.write.partitionBy(*self.keys)
        with preferring(
            df.sparkSession, _SMALL_WRITE_PARALLELISM_CONF | _ZSTD_COMPRESSION_CONF
        ):
            writer.options(**options).parquet(self.root, mode=mode)
