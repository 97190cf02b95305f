"""Run each batch job end to end, from the input tables to the persisted output."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.functions.parsing import utc_literal
from weightbook.jobs.extract import extract
from weightbook.jobs.housekeeping import compact, quarantine
from weightbook.jobs.incremental import backfill, update_refined
from weightbook.jobs.ingest import ingest
from weightbook.jobs.load import load, repair_partitions
from weightbook.jobs.refresh import refresh
from weightbook.jobs.transform import transform, transform_files
from weightbook.jobs.versions import ChangeSet, VersionedTable
from weightbook.plans.changes import compute_change_set
from weightbook.plans.storage import refined_repair_report
from weightbook.plans.uploads import UploadMerge, merge_uploads
from weightbook.queries.sandbox import Sandbox
from weightbook.session import run_concurrently
from weightbook.sources.inputs import read_raw, read_table, get_table_path
from weightbook.sources.partition_lists import PartitionRegistry
from weightbook.sources.tables import (
    get_refined_dataset,
    restore_empty_keys,
    get_uploads_dataset,
)
from weightbook.workspace import materialize


def _build_pending_merge(spark: SparkSession, data_dir: str) -> UploadMerge:
    incoming = read_table(spark, data_dir, "incoming_snapshots")
    return merge_uploads(read_raw(spark, data_dir), incoming).materialized()


def _stored_partition_list(
    spark: SparkSession, data_dir: str, sandbox: Sandbox
) -> PartitionRegistry:
    registry = PartitionRegistry(spark, sandbox.path("partition_list"))
    registry.replace(read_table(spark, data_dir, "refined_partitions"))
    return registry


def register_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract: register every listed date partition and return the raw table's partitions."""
    table = Sandbox(spark).raw_table()
    existing_partitions = read_table(spark, data_dir, "raw_partitions").select(
        "date", "location"
    )
    table.declare()
    table.add_partitions(existing_partitions).raise_if_incomplete()
    new_partitions = extract(table, read_table(spark, data_dir, "raw_objects"))
    submitted_partitions = existing_partitions.withColumn("added", F.lit(False)).union(
        new_partitions.withColumn("added", F.lit(True))
    )
    return table.partitions().join(submitted_partitions, "date", "left")


def refine_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform: write and read back cleaned snapshots with rolling statistics per security."""
    output_path = Sandbox(spark).path("refined")
    transform_files(
        spark,
        get_table_path(data_dir, "raw_snapshots"),
        output_path,
        schemas.PARTITION_BY_DATE,
    )
    return restore_empty_keys(
        get_refined_dataset(spark, output_path, schemas.PARTITION_BY_DATE).read()
    )


def register_refined_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load: register every listed code/date partition and return the refined partition list."""
    sandbox = Sandbox(spark)
    partition_keys = list(schemas.PARTITION_BY_CODE_AND_DATE)
    registry = _stored_partition_list(spark, data_dir, sandbox)
    existing_partitions = registry.read().select(
        *partition_keys, F.lit(False).alias("added")
    )
    listing = read_table(spark, data_dir, "refined_objects")
    load(sandbox.refined_table(schemas.PARTITION_BY_CODE_AND_DATE), listing, registry)
    return (
        registry.read()
        .drop("registered_at")
        .join(existing_partitions, partition_keys, "left")
        .fillna({"added": True})
    )


def refresh_refined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extract, transform and load over the raw date partitions and return the refined table."""
    sandbox = Sandbox(spark)
    raw_table = sandbox.raw_table()
    refined_table = sandbox.refined_table()
    raw_table.folder.copy_in(
        read_raw(spark, data_dir).select(*schemas.RAW_SCHEMA.names)
    )
    refresh(raw_table, refined_table)
    return refined_table.read()


def upsert_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming uploads by object key and return the stored raw rows."""
    uploads = get_uploads_dataset(spark, Sandbox(spark).path("uploads"))
    uploads.replace(read_raw(spark, data_dir))
    ingest(uploads, read_table(spark, data_dir, "incoming_snapshots"))
    return uploads.read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the dates affected by the incoming uploads and return the refined table.

    The raw rows are partitioned by date, as for ``ingest``, so partition pruning skips other dates.
    """
    sandbox = Sandbox(spark)
    raw = read_raw(spark, data_dir)
    table = sandbox.refined_table()
    uploads = get_uploads_dataset(spark, sandbox.path("uploads"))
    # Partition paths cannot distinguish empty from null, so keep the few empty-date rows separate.
    is_empty_date = F.col("date").eqNullSafe("")
    initial_writes = {
        "uploads": lambda: uploads.copy_in(raw.filter(~is_empty_date)),
        "refined": lambda: transform(raw, table.folder),
        "blank": lambda: materialize(raw.filter(is_empty_date)),
    }
    empty_date_rows = run_concurrently(spark, initial_writes)["blank"]
    incoming = read_table(spark, data_dir, "incoming_snapshots")
    merge = merge_uploads(
        uploads.read().union(empty_date_rows), incoming
    ).materialized()
    update_refined(table, merge.merged, merge.changed)
    return table.read()


def refresh_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code/date partitions that the incoming uploads add, remove or update."""
    return compute_change_set(_build_pending_merge(spark, data_dir))


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-01-08",
    last: str = "2024-01-19",
) -> DataFrame:
    """Backfill a date range from the corrected raw rows and return the refined table."""
    table = Sandbox(spark).refined_table()
    transform(read_raw(spark, data_dir), table.folder)
    backfill(table, _build_pending_merge(spark, data_dir).merged, first, last)
    return table.read()


def sync_refined_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the refined partition list and report what was added, dropped, relocated or kept."""
    registry = _stored_partition_list(spark, data_dir, Sandbox(spark))
    listing = read_table(spark, data_dir, "refined_objects")
    return refined_repair_report(repair_partitions(listing, registry))


def compact_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw uploads and report row, source file and output file counts per date."""
    compacted_dataset = get_uploads_dataset(spark, Sandbox(spark).path("compacted"))
    compact(read_raw(spark, data_dir), compacted_dataset.root)
    compacted_rows = compacted_dataset.read().withColumn("file", F.input_file_name())
    file_row_counts = compacted_rows.groupBy("date", "object_key", "file").count()
    return file_row_counts.groupBy("date").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("object_key").alias("source_files"),
        F.count_distinct("file").alias("output_files"),
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows by validity and return the quarantined rows with rejection reasons."""
    sandbox = Sandbox(spark)
    quarantine(
        read_raw(spark, data_dir), sandbox.path("accepted"), sandbox.path("rejected")
    )
    reader = spark.read.schema(f"{schemas.UPLOADED_SCHEMA.toDDL()}, reasons string")
    rejected_rows = reader.parquet(sandbox.path("rejected"))
    return rejected_rows.select("object_key", "cod", "asset", "part", "date", "reasons")


def overlapping_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh concurrently at the first, median and last arrival; return the published table."""
    raw = read_raw(spark, data_dir)
    incoming = read_table(spark, data_dir, "incoming_snapshots")
    table = VersionedTable(spark, Sandbox(spark).path("refined"))
    base_version = table.add_base(raw)

    def refresh_up_to(cutoff: datetime) -> bool:
        batch = incoming.filter(F.col("landed_at") <= utc_literal(cutoff))
        merge = merge_uploads(raw, batch).materialized()
        return table.refresh(
            lambda: merge.merged, cutoff, ChangeSet(base_version, merge.changed)
        )

    arrival_times = incoming.agg(
        F.percentile_approx("landed_at", [0.0, 0.5, 1.0])
    ).first()[0]
    cutoffs = arrival_times or [datetime.max]
    run_concurrently(
        spark, {cutoff: partial(refresh_up_to, cutoff) for cutoff in cutoffs}
    )
    return table.read()
