"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.functions.parsing import utc_literal
from weightbook.plans.storage import parse_notifications
from weightbook.queries.sandbox import Sandbox
from weightbook.sources.inputs import INPUT_SCHEMAS, read_raw, get_table_path
from weightbook.streaming.notifications import NotificationSessions, RefreshRequests
from weightbook.streaming.refresh import refresh_on_arrival
from weightbook.streaming.sources import read_table_stream
from weightbook.streaming.summaries import DailyTotals, LatestStatistics, UploadLedger


def _run_streaming_job(
    spark: SparkSession, data_dir: str, name: str, job_type: type
) -> DataFrame:
    sandbox = Sandbox(spark)
    job = job_type(spark, sandbox.path("result"))
    stream = read_table_stream(
        spark, get_table_path(data_dir, name), INPUT_SCHEMAS[name]
    )
    job.follow(stream, sandbox.path("progress")).awaitTermination()
    return job.read()


def stream_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a refresh request for each notification and return the files it references."""
    return parse_notifications(
        _run_streaming_job(spark, data_dir, "arrival_events", RefreshRequests)
    )


def stream_arrival_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group notifications into sessions separated by gaps of more than five minutes."""
    return _run_streaming_job(spark, data_dir, "arrival_events", NotificationSessions)


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload ledger, with the date and row count of each upload."""
    return _run_streaming_job(spark, data_dir, "raw_snapshots", UploadLedger)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per trading day, deduplicating re-sent rows and including all late data."""
    return _run_streaming_job(spark, data_dir, "raw_snapshots", DailyTotals)


def stream_latest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rolling statistics for each security."""
    return _run_streaming_job(spark, data_dir, "raw_snapshots", LatestStatistics)


def stream_refresh_on_arrival(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Ingest the raw files in ``waves`` batches and return the refined table.

    The stream resumes from its checkpoint after each batch is written.
    """
    sandbox = Sandbox(spark)
    uploads = read_raw(spark, data_dir)
    raw_table = sandbox.raw_table()
    refined_table = sandbox.refined_table()
    percentiles = [(batch_index + 1) / waves for batch_index in range(waves)]
    arrival_times = uploads.select("landed_at").distinct()
    cutoffs = (
        arrival_times.agg(F.percentile_approx("landed_at", percentiles)).first()[0]
        or []
    )
    after_cutoff_flags = (
        (F.col("landed_at") > utc_literal(cutoff)).cast("int")
        for cutoff in cutoffs[:-1]
    )
    batch_index_col = sum(after_cutoff_flags, F.lit(0))
    for batch_index in range(waves):
        batch_df = uploads.filter(batch_index_col == batch_index).select(
            *schemas.RAW_SCHEMA.names
        )
        raw_table.folder.copy_in(batch_df, append=True)
        refresh_on_arrival(
            raw_table, refined_table, sandbox.path("progress")
        ).awaitTermination()
    return refined_table.read()
