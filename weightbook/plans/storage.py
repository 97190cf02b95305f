"""Partition discovery and file audits from storage listings, partition lists and notifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.functions.notifications import (
    parse_event_record,
    notification_records,
    parse_body,
)
from weightbook.functions.parsing import parse_day
from weightbook.functions.paths import (
    ANY_VALUE_PATTERN,
    RAW_DATE_PATTERN,
    data_file_pattern,
    partition_path_pattern,
    partition_location,
    partition_values,
    unescape_folder_value,
)
from weightbook.operators.cleaning import filter_computed


def _parse_matching_keys(
    listing: DataFrame, pattern: str, partition_keys: Sequence[str]
) -> DataFrame:
    object_key = F.col("object_key")
    return listing.filter(object_key.rlike(pattern)).select(
        "*", *partition_values(object_key, pattern, partition_keys)
    )


def extract_partitions(
    listing: DataFrame,
    partition_keys: Sequence[str],
    value_pattern: str = ANY_VALUE_PATTERN,
) -> DataFrame:
    """Extract the distinct partitions found anywhere in object keys, with canonical locations."""
    partitions = (
        _parse_matching_keys(
            listing,
            partition_path_pattern(partition_keys, value_pattern),
            partition_keys,
        )
        .select(*partition_keys)
        .distinct()
    )
    return partitions.withColumn("location", partition_location(partition_keys))


def extract_raw_partitions(listing: DataFrame) -> DataFrame:
    """Extract the raw partitions from a listing. Dates may contain only digits and hyphens."""
    return extract_partitions(listing, schemas.RAW_PARTITION_KEYS, RAW_DATE_PATTERN)


def filter_live_files(listing: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Return non-empty, non-hidden files directly in a partition folder, with partition values."""
    return _parse_matching_keys(
        listing.filter(F.col("size_bytes") > 0),
        data_file_pattern(partition_keys),
        partition_keys,
    )


def plan_partition_repairs(
    listing: DataFrame, registered_partitions: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Compare partitions with live files and assign ``add``, ``drop``, ``relocate`` or ``keep``.

    ``location`` is the canonical path, or null for a drop. Other registry columns are preserved.
    """
    file_counts = (
        filter_live_files(listing, partition_keys)
        .groupBy(*partition_keys)
        .agg(F.count("*").alias("file_count"))
    )
    has_files = F.col("file_count").isNotNull()
    action = (
        F.when(~has_files, "drop")
        .when(F.col("location").isNull(), "add")
        .when(F.col("location") != partition_location(partition_keys), "relocate")
        .otherwise("keep")
    )
    return (
        file_counts.join(registered_partitions, list(partition_keys), "full")
        .withColumn("action", action)
        .withColumn("location", F.when(has_files, partition_location(partition_keys)))
        .fillna({"file_count": 0})
    )


def refined_repair_report(repairs: DataFrame) -> DataFrame:
    """Report repairs to code/date partitions, with the unescaped code as the trading ``symbol``."""
    symbol = unescape_folder_value(F.col("code")).alias("symbol")
    return repairs.select(
        *schemas.PARTITION_BY_CODE_AND_DATE, symbol, "action", "location", "file_count"
    )


def summarize_refined_storage(listing: DataFrame) -> DataFrame:
    """Summarize partition counts, file counts and sizes per security in the code/date layout."""
    partition_stats = (
        filter_live_files(listing, schemas.PARTITION_BY_CODE_AND_DATE)
        .groupBy(*schemas.PARTITION_BY_CODE_AND_DATE)
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("size_bytes").alias("largest"),
        )
    )
    return partition_stats.groupBy("code").agg(
        F.count("*").alias("folders"),
        F.sum("files").alias("file_count"),
        F.count_if(F.col("files") > 1).alias("crowded_folders"),
        F.sum("bytes").alias("total_bytes"),
        F.max("largest").alias("largest_bytes"),
    )


def stray_raw_files(listing: DataFrame) -> DataFrame:
    """Find raw files that are ignored, misplaced or unreadable, with the first matching reason."""
    object_key = F.col("object_key")
    file_name = F.substring_index(object_key, "/", -1)
    partition_pattern = partition_path_pattern(
        schemas.RAW_PARTITION_KEYS, RAW_DATE_PATTERN
    )
    reason = (
        F.when(~object_key.rlike(partition_pattern), "no_partition")
        .when(~object_key.rlike(rf"\A{partition_pattern}[^/]+\z"), "wrong_place")
        .when(
            parse_day(F.regexp_extract(object_key, partition_pattern, 1)).isNull(),
            "bad_date",
        )
        .when(file_name.startswith("_") | file_name.startswith("."), "hidden")
        .when(F.col("size_bytes") <= 0, "empty")
        .when(~file_name.endswith(".parquet"), "other_format")
    )
    files = listing.filter(~object_key.endswith("/")).select(
        object_key, "size_bytes", reason.alias("reason")
    )
    return filter_computed(files, "reason", F.isnotnull)


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Explode each delivery into records numbered from 1, or one row numbered 0 if it has none."""
    records = notifications.withColumn("body", parse_body(F.col("body"))).select(
        "delivery_id",
        F.posexplode_outer(notification_records(F.col("body"))).alias("at", "record"),
    )
    record_no = F.coalesce(F.col("at") + 1, F.lit(0)).cast("long").alias("record_no")
    return records.select(
        "delivery_id", record_no, *parse_event_record(F.col("record"))
    )


def reconcile_arrivals(notifications: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile notifications with the storage listing, returning a status per object key.

    Uses a union and aggregation to avoid a skewed join on keys with many notifications.
    """
    notified_objects = parse_notifications(notifications).select(
        "object_key", "etag", F.lit(False)
    )
    stored_objects = listing.select("object_key", "etag", F.lit(True).alias("listed"))
    has_notifications = F.col("notifications") > 0
    versions = (
        stored_objects.union(notified_objects)
        .groupBy("object_key", "etag")
        .agg(
            F.count_if(~F.col("listed")).alias("notifications"),
            F.bool_or("listed").alias("listed"),
        )
    )
    status = (
        F.when(~F.bool_or(has_notifications), "unannounced")
        .when(~F.bool_or("listed"), "vanished")
        .when(F.bool_or(has_notifications & F.col("listed")), "ok")
        .otherwise("unconfirmed")
    )
    return (
        filter_computed(versions, "object_key", F.isnotnull)
        .groupBy("object_key")
        .agg(
            F.sum("notifications").alias("notifications"),
            F.count_if(has_notifications & F.col("etag").isNotNull()).alias("versions"),
            status.alias("status"),
        )
    )
