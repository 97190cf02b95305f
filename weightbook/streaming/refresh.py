"""Event-driven refresh: keep the refined table current as raw files or notifications arrive.

A micro-batch only triggers the refresh. Changes are detected from the raw directory itself, so
batch sizes, order, replays and restarts cannot affect the table. Batches run sequentially, so the
refreshes of one stream never overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weightbook import schemas
from weightbook.jobs.incremental import refresh_incrementally
from weightbook.jobs.load import sync_partitions
from weightbook.sources.catalog import ExternalTable
from weightbook.streaming.sinks import start
from weightbook.streaming.sources import read_table_stream, read_uploads_stream


def refresh_on_arrival(
    raw: ExternalTable,
    refined: ExternalTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh on each batch of new files. In-place overwrites are picked up with the next batch."""
    return _start_refresh_stream(
        read_uploads_stream(raw.folder), raw, refined, checkpoint_dir, interval
    )


def refresh_on_notification(
    raw: ExternalTable,
    refined: ExternalTable,
    notifications_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh on each batch of storage notifications, regardless of their payloads.

    Overwrites also emit notifications, so a correction does not wait for the next new file.
    """
    notifications_df = read_table_stream(
        raw.spark, notifications_path, schemas.NOTIFICATIONS_SCHEMA
    )
    return _start_refresh_stream(
        notifications_df, raw, refined, checkpoint_dir, interval
    )


def _start_refresh_stream(
    stream_df: DataFrame,
    raw: ExternalTable,
    refined: ExternalTable,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    if not refined.exists():
        sync_partitions(refined)
    writer = stream_df.writeStream.foreachBatch(
        lambda *_: refresh_incrementally(raw, refined)
    )
    return start(writer, checkpoint_dir, interval)
