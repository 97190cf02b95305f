"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from weightbook.sources.folders import PartitionedDataset
from weightbook.sources.tables import scan_uploads


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips a file that is over a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from a single Parquet file or a directory of incoming files."""
    # A plain path must be a directory, but a glob pattern can also match a single file.
    parent, sep, name = path.rstrip("/").rpartition("/")
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}{sep}{{{name}}}")
    )


def read_uploads_stream(
    dataset: PartitionedDataset, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from each new file under a raw root, adding its object key and landing time.

    Spark tracks files by path, so a file that is overwritten in place is not reprocessed.
    """
    return scan_uploads(dataset, _create_stream_reader(dataset.spark, files_per_batch))
