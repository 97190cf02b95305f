"""Incremental updates of the refined table. Cost scales with the change, not the full history.

Changed partitions are rebuilt from raw rows. If only a few securities' rolling windows are affected
in a large date partition, its other rows are reused. Changes are journaled before any write, and a
rerun after an interruption uses only raw rows, so it restores any data that was lost.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.parsing import as_utc
from weightbook.functions.paths import RAW_DATE_PATTERN, partition_path_pattern
from weightbook.jobs.extract import register_dates
from weightbook.jobs.load import sync_partitions
from weightbook.jobs.state import RefinedState, read_state, write_state
from weightbook.jobs.transform import needs_date_repartition, transform
from weightbook.plans.changes import (
    find_changed_series_days,
    refine_partitions,
    find_sparsely_affected_dates,
    find_stale_partitions,
)
from weightbook.plans.ranges import evaluate_date_predicate, refine_dates
from weightbook.plans.refine import RawProfile, coded_rows, profile
from weightbook.sources.catalog import ExternalTable
from weightbook.sources.folders import (
    PartitionedDataset,
    build_partition_filter,
    build_partition_filter_from_df,
)
from weightbook.sources.inputs import create_local_df
from weightbook.sources.tables import restore_empty_keys
from weightbook.workspace import materialize, scope

log = logging.getLogger(__name__)


def update_refined(table: ExternalTable, raw: DataFrame, changed: DataFrame) -> None:
    """Sync the table with ``raw``, writing and registering only the affected partitions.

    ``raw`` holds all current rows; ``changed`` holds the ``cod`` and ``date`` of the rows inserted
    or deleted since the table was last in sync.
    """
    if state := _ensure_registered_state(table):
        _apply_changes(table, state, raw, changed, keep_if_emptied=False)
    else:
        _rebuild_all(table, raw)


def refresh_incrementally(raw: ExternalTable, refined: ExternalTable) -> None:
    """Extract, transform and load the changes to the raw dataset since the last run.

    New, overwritten and deleted files are detected by size and modification time, so the result
    matches a full refresh. If no refinable rows remain, the table is left unchanged.
    """
    date = F.regexp_extract(
        "object_key", partition_path_pattern(raw.folder.keys, RAW_DATE_PATTERN), 1
    )
    listing_df = raw.folder.list_objects().filter(date != "").withColumn("date", date)
    fingerprints = dict(listing_df.groupBy("date").agg(_files_fingerprint()).collect())
    register_dates(raw, create_local_df(raw.spark, zip(fingerprints), "date string"))
    raw_df, state = raw.read(), _ensure_registered_state(refined)
    if state is None or state.files is None:
        if _rebuild_all(refined, raw_df):
            write_state(
                refined.folder, replace(read_state(refined.folder), files=fingerprints)
            )
        return

    changed_dates = {date for date, _ in fingerprints.items() ^ state.files.items()}
    append_watermarks = _find_append_only_dates(
        listing_df.filter(build_partition_filter("date", changed_dates)), state
    )
    modified_dates = changed_dates - append_watermarks.keys()
    existing_df = restore_empty_keys(
        refined.read().filter(build_partition_filter("reference_date", modified_dates))
    )
    modified_keys_df = find_changed_series_days(
        raw_df.filter(build_partition_filter("date", modified_dates)), existing_df
    )
    changed_keys_df = modified_keys_df.union(
        _read_appended_keys(raw, append_watermarks)
    )
    # Rows with a null code are not in the table, but they can still change the earliest date.
    null_code_keys_df = create_local_df(
        raw.spark, [(None, date) for date in changed_dates], "cod string, date string"
    )
    state = replace(state, files=fingerprints)
    _apply_changes(
        refined,
        state,
        raw_df,
        changed_keys_df.union(null_code_keys_df),
        keep_if_emptied=True,
    )


def backfill(table: ExternalTable, raw: DataFrame, first: str, last: str) -> None:
    """Rebuild the dates from ``first`` to ``last`` inclusive, leaving all others unchanged."""
    if first > last:
        raise ValueError(f"The range {first} to {last} ends before it starts")
    folder, raw_profile = table.folder, profile(raw)
    in_range = F.col("reference_date").between(first, last)
    write_state(folder, None)
    with scope():
        existing_keys_df = (
            restore_empty_keys(folder.read()).filter(in_range).select(*folder.keys)
        )
        expected_keys_df = coded_rows(raw).filter(in_range).select(*folder.keys)
        emptied_partitions_df = materialize(
            existing_keys_df.distinct().subtract(expected_keys_df.distinct())
        )
        refined_df = refine_dates(raw, in_range, raw_profile)
        folder.replace_partitions(
            refined_df, gather=_needs_repartition(table, in_range, raw_profile)
        )
        table.empty_partitions(emptied_partitions_df)
    sync_partitions(table)


def _files_fingerprint() -> Column:
    return F.bit_xor(F.xxhash64("object_key", "size_bytes", "last_modified"))


def _find_append_only_dates(
    listing_df: DataFrame, state: RefinedState
) -> dict[str, datetime | None]:
    """Map each append-only date to its last known file's modification time, or None if new.

    The older files of such a date still match the stored fingerprint, so no row diff is needed.
    """
    fingerprints_df = create_local_df(
        listing_df.sparkSession, state.files.items(), "date string, so_far bigint"
    )
    running_fingerprint = _files_fingerprint().over(
        Window.partitionBy("date").orderBy("last_modified")
    )
    matched_df = listing_df.withColumn("so_far", running_fingerprint).join(
        F.broadcast(fingerprints_df), ["date", "so_far"]
    )
    new_dates_df = listing_df.filter(
        ~build_partition_filter("date", {*state.files, *state.profile.dates})
    )
    watermarks_df = matched_df.select("date", "last_modified").union(
        new_dates_df.select("date", F.lit(None))
    )
    return dict(watermarks_df.distinct().collect())


def _read_appended_keys(
    raw: ExternalTable, watermarks: Mapping[str, datetime | None]
) -> DataFrame:
    """Read ``cod`` and ``date`` from the files newer than each append-only date's watermark."""
    watermarks_df = create_local_df(
        raw.spark, watermarks.items(), "date string, known_until timestamp_ntz"
    )
    landed_at = as_utc(F.col("_metadata.file_modification_time")).alias("landed_at")
    return (
        raw.spark.table(raw.qualified_name)
        .select("cod", "date", landed_at)
        .filter(build_partition_filter("date", watermarks))
        .join(F.broadcast(watermarks_df), "date")
        .filter("known_until IS NULL OR landed_at > known_until")
        .select("cod", "date")
    )


def _needs_repartition(
    table: ExternalTable, date_filter: Column, raw_profile: RawProfile
) -> bool:
    dates = [
        date
        for date, matches in evaluate_date_predicate(
            table.spark, raw_profile, date_filter
        ).items()
        if matches
    ]
    return needs_date_repartition(table.folder, raw_profile, dates)


def _ensure_registered_state(table: ExternalTable) -> RefinedState | None:
    """Return the dataset's state, first syncing the catalog with the last full write if needed."""
    state = read_state(table.folder)
    if state and not (state.registered and table.exists()):
        sync_partitions(table)
    return state and replace(state, registered=True)


def _rebuild_all(table: ExternalTable, raw: DataFrame) -> bool:
    is_new = not table.folder.exists()
    was_written = transform(raw, table.folder)
    sync_partitions(table, is_new=is_new)
    return was_written


def _apply_changes(
    table: ExternalTable,
    state: RefinedState,
    raw: DataFrame,
    changed: DataFrame,
    *,
    keep_if_emptied: bool,
) -> None:
    journal = table.folder.journal("changes")
    with scope(), journal.unfinished() as unfinished_dfs:
        all_changes_df = reduce(
            DataFrame.union, unfinished_dfs, changed.select("cod", "date")
        ).distinct()
        with journal.staging(all_changes_df) as pending_df:
            dates = {date for (date,) in pending_df.select("date").distinct().collect()}
            raw_profile = state.profile.updated(
                dates, profile(raw.filter(build_partition_filter("date", dates)))
            )
            if keep_if_emptied and not raw_profile.has_refinable_rows:
                log.warning(
                    "No raw row has both a code and a date; %s stays as it is",
                    table.name,
                )
                write_state(table.folder, None)
                return
            initial_date_changed = (
                raw_profile.initial_date != state.profile.initial_date
            )
            if initial_date_changed:
                write_state(table.folder, None)
            _rebuild_stale_partitions(
                table,
                raw,
                pending_df,
                dates,
                raw_profile,
                initial_date_changed,
                is_intact=not unfinished_dfs,
            )
            write_state(table.folder, replace(state, profile=raw_profile))


def _rebuild_stale_partitions(
    table: ExternalTable,
    raw: DataFrame,
    changed: DataFrame,
    dates: Collection[str | None],
    raw_profile: RawProfile,
    initial_date_changed: bool,
    *,
    is_intact: bool,
) -> None:
    """Rebuild the stale partitions and update the catalog.

    A new earliest date rewrites every row, but only stale partitions are registered or emptied.
    """
    stale_df, affected_df = find_stale_partitions(
        raw, changed, dates, table.folder.keys, raw_profile
    )
    non_empty_df = stale_df.filter("filled").drop("filled")
    date_filter = (
        F.lit(True)
        if initial_date_changed
        else build_partition_filter_from_df(non_empty_df, "reference_date")
    )
    should_repartition = _needs_repartition(table, date_filter, raw_profile)
    if initial_date_changed:
        refined_df = refine_dates(raw, F.lit(True), raw_profile)
    elif is_intact and not should_repartition and affected_df is not None:
        refined_df = _recompute_affected_series(
            table.folder, raw, date_filter, affected_df, raw_profile
        )
    else:
        refined_df = refine_partitions(raw, non_empty_df, raw_profile)
    table.folder.replace_partitions(refined_df, gather=should_repartition)
    table.add_written_partitions(non_empty_df)
    table.empty_partitions(stale_df.filter(~F.col("filled")))
    table.spark.catalog.refreshTable(table.qualified_name)


def _recompute_affected_series(
    folder: PartitionedDataset,
    raw: DataFrame,
    date_filter: Column,
    affected_df: DataFrame,
    raw_profile: RawProfile,
) -> DataFrame:
    """Recompute stale dates, reusing unaffected rows on dates where few series are affected."""
    sparse_dates = find_sparsely_affected_dates(affected_df, raw_profile)
    is_sparse = build_partition_filter("reference_date", sparse_dates)
    rebuilt_df = refine_dates(raw, date_filter & ~is_sparse, raw_profile)
    if not sparse_dates:
        return rebuilt_df
    sparse_keys_df = affected_df.filter(is_sparse)
    existing_df = replace(folder, schema=rebuilt_df.schema).read().filter(is_sparse)
    unchanged_df = existing_df.join(
        F.broadcast(sparse_keys_df), sparse_keys_df.columns, "anti"
    )
    return rebuilt_df.unionByName(
        refine_partitions(raw, sparse_keys_df, raw_profile)
    ).unionByName(unchanged_df)
