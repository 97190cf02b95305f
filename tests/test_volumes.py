"""Tests for shuffle volume and the number of rows per task."""

from datetime import datetime

import pytest

from tests import metrics
from tests.awkward import write_tables
from tests.builders import (
    list_data_files,
    build_history,
    raw_frame,
    compute_expected_refined,
    weekdays,
)
from tests.compare import assert_same_rows
from tests.faults import stopping_at
from weightbook import schemas
from weightbook.jobs import incremental
from weightbook.jobs.transform import transform
from weightbook.jobs.versions import VersionedTable
from weightbook.operators.rolling import ORDINAL_COL
from weightbook.plans import changes
from weightbook.plans.changes import flag_affected_series_days
from weightbook.plans.quality import frame_span_audit
from weightbook.plans.series import membership_spells
from weightbook.queries.registry import QUERIES
from weightbook.session import preferring
from weightbook.sources.folders import PartitionedDataset
from weightbook.streaming.summaries import DailyTotals

DAYS = weekdays(12)
ROWS = build_history([f"C{index}" for index in range(100)], DAYS)


@pytest.fixture(autouse=True)
def small_files_will_do(spark):
    with preferring(spark, {"spark.weightbook.minFileRows": "20"}):
        yield


def write_and_read_rows(spark, sandbox, rows, files=1):
    path = sandbox.path(f"given-{files}")
    raw_frame(spark, rows).select(*schemas.RAW_SCHEMA.names).repartition(
        files
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_large_date_partitions_are_refined_and_written_in_one_shuffle(spark, sandbox):
    dataset = sandbox.refined_table().folder
    raw_df = write_and_read_rows(spark, sandbox, ROWS)
    assert metrics.count_shuffle_write_rows(
        spark, lambda: transform(raw_df, dataset)
    ) < 1.1 * len(ROWS)
    assert_same_rows(dataset.read(), compute_expected_refined(ROWS))


def test_copy_in_shuffles_only_when_input_is_not_clustered_by_partition(spark, sandbox):
    dataset = sandbox.raw_table().folder
    clustered_df = write_and_read_rows(spark, sandbox, ROWS)
    assert metrics.count_shuffle_write_rows(
        spark, lambda: dataset.copy_in(clustered_df)
    ) < 0.1 * len(ROWS)
    assert_same_rows(dataset.read(), [record[:8] for record in ROWS])
    dataset.copy_in(write_and_read_rows(spark, sandbox, ROWS, files=2).repartition(12))
    assert [
        len(file_names) for file_names in list_data_files(dataset.root).values()
    ] == [1] * len(DAYS)


def test_backfill_shuffles_large_date_partitions_once(spark, sandbox):
    table = sandbox.refined_table()
    raw_df = write_and_read_rows(spark, sandbox, ROWS)
    transform(raw_df.limit(5), table.folder)
    shuffled_rows = metrics.count_shuffle_write_rows(
        spark, lambda: incremental.backfill(table, raw_df, "2024", "2025")
    )
    assert shuffled_rows < 1.5 * len(ROWS)
    assert_same_rows(table.read(), compute_expected_refined(ROWS))


def test_raw_to_dashboard_pipeline_shuffles_rows_once(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"raw_snapshots": ROWS})
    query = QUERIES["dashboard_from_refined_table"]
    assert metrics.count_shuffle_write_rows(
        spark, lambda: query(spark, input_dir)
    ) < 1.5 * len(ROWS)


def test_update_shuffles_little_more_than_rewritten_dates(spark, sandbox):
    table = sandbox.refined_table()
    late_rows = [ROWS[0]._replace(part="9,0")]
    transform(raw_frame(spark, ROWS), table.folder)
    raw_df = write_and_read_rows(spark, sandbox, ROWS + late_rows)
    changed_df = raw_frame(spark, late_rows)
    shuffled_rows = metrics.count_shuffle_write_rows(
        spark, lambda: incremental.update_refined(table, raw_df, changed_df)
    )
    assert shuffled_rows < len(ROWS)
    assert_same_rows(table.read(), compute_expected_refined(ROWS + late_rows))


def test_append_only_partitions_skip_row_level_diff(spark, sandbox):
    raw = sandbox.raw_table()
    refined = sandbox.refined_table()
    late_rows = build_history(["C0"], DAYS)
    raw.folder.append(raw_frame(spark, ROWS))
    incremental.refresh_incrementally(raw, refined)
    raw.folder.append(raw_frame(spark, late_rows))
    shuffled_rows = metrics.count_shuffle_write_rows(
        spark, lambda: incremental.refresh_incrementally(raw, refined)
    )
    assert shuffled_rows < 1.5 * len(ROWS)
    assert_same_rows(refined.read(), compute_expected_refined(ROWS + late_rows))


def test_corrected_file_shuffles_little_more_than_affected_dates(spark, sandbox):
    raw = sandbox.raw_table()
    refined = sandbox.refined_table()
    corrected_rows = [ROWS[0]._replace(part="9,0"), *ROWS[1:]]
    raw.folder.append(raw_frame(spark, ROWS))
    incremental.refresh_incrementally(raw, refined)
    raw.folder.replace_partitions(raw_frame(spark, corrected_rows[:: len(DAYS)]))
    assert metrics.count_shuffle_write_rows(
        spark, lambda: incremental.refresh_incrementally(raw, refined)
    ) < len(ROWS)
    assert_same_rows(refined.read(), compute_expected_refined(corrected_rows))


def test_correction_affecting_many_dates_shuffles_only_corrected_security(
    spark, sandbox
):
    raw = sandbox.raw_table()
    refined = sandbox.refined_table()
    sparse_rows = build_history(["R"], DAYS[::2])
    rows = [record._replace(segment=1) for record in sparse_rows + ROWS]
    corrected_rows = [rows[0]._replace(part="9,0"), *rows[1:]]
    raw.folder.append(raw_frame(spark, rows))
    incremental.refresh_incrementally(raw, refined)
    raw.folder.replace_partitions(
        raw_frame(spark, corrected_rows).filter(f"date = '{DAYS[0]}'")
    )
    shuffled_rows = metrics.count_shuffle_write_rows(
        spark, lambda: incremental.refresh_incrementally(raw, refined)
    )
    assert shuffled_rows < 0.5 * len(rows)
    assert_same_rows(refined.read(), compute_expected_refined(corrected_rows))
    extra_columns_df = spark.read.parquet(refined.folder.root).filter(
        f"segment = 1 AND {ORDINAL_COL} > 0"
    )
    assert extra_columns_df.count() == len(rows)


def test_affected_dates_are_fully_recomputed_above_broadcast_limit(
    spark, sandbox, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_BROADCAST_ROWS", 3)
    table = sandbox.refined_table()
    late_rows = [ROWS[0]._replace(part="9,0", date=None)]
    transform(raw_frame(spark, ROWS), table.folder)
    incremental.update_refined(
        table, raw_frame(spark, ROWS + late_rows), raw_frame(spark, late_rows)
    )
    assert_same_rows(table.read(), compute_expected_refined(ROWS + late_rows))


def test_rows_lost_in_interrupted_update_are_recomputed(spark, sandbox):
    table = sandbox.refined_table()
    late_rows = [ROWS[0]._replace(part="9,0")]
    transform(raw_frame(spark, ROWS), table.folder)
    raw_df = raw_frame(spark, ROWS + late_rows)
    with stopping_at(PartitionedDataset, "replace_partitions"):
        incremental.update_refined(table, raw_df, raw_frame(spark, late_rows))
    table.folder.replace_partitions(
        table.read().filter(f"reference_date = '{DAYS[3]}'").limit(1)
    )
    incremental.update_refined(table, raw_df, raw_frame(spark, []))
    assert_same_rows(table.read(), compute_expected_refined(ROWS + late_rows))


def test_publishing_version_shuffles_rows_once(spark, sandbox):
    table = VersionedTable(spark, sandbox.path("versioned"))
    raw_df = write_and_read_rows(spark, sandbox, ROWS)
    shuffled_rows = metrics.count_shuffle_write_rows(
        spark, lambda: table.refresh(lambda: raw_df, datetime(2024, 3, 1))
    )
    assert shuffled_rows < 1.1 * len(ROWS)
    assert_same_rows(table.read(), compute_expected_refined(ROWS))


def test_concurrent_refreshes_shuffle_shared_history_once(spark, tmp_path):
    rows = [record._replace(object_key=record.date) for record in ROWS]
    late_rows = [
        ROWS[40 * hour]._replace(part="9,0", landed_at=datetime(2024, 3, 2, hour))
        for hour in range(3)
    ]
    input_dir = write_tables(
        tmp_path, {"raw_snapshots": rows, "incoming_snapshots": late_rows}
    )
    query = QUERIES["overlapping_refreshes"]
    results = []
    shuffled_rows = metrics.count_shuffle_write_rows(
        spark, lambda: results.append(query(spark, input_dir))
    )
    assert shuffled_rows < 1.5 * len(rows)
    assert_same_rows(results[0], compute_expected_refined(rows + late_rows))


def count_tasks_at_two_sizes(spark, build_plan) -> list[int]:
    with preferring(spark, {"spark.weightbook.maxTaskRows": "100"}):
        return [
            build_plan(raw_frame(spark, ROWS[:size])).rdd.getNumPartitions()
            for size in (600, 1200)
        ]


def test_frame_span_audit_task_count_scales_with_input(spark):
    assert count_tasks_at_two_sizes(spark, frame_span_audit) == [6, 12]


def test_membership_spells_task_count_scales_with_input(spark):
    assert count_tasks_at_two_sizes(spark, membership_spells) == [6, 12]


def test_flag_affected_series_days_task_count_scales_with_input(spark):
    assert count_tasks_at_two_sizes(
        spark, lambda df: flag_affected_series_days(df, df)
    ) == [12, 24]


def test_daily_totals_deduplicate_with_bounded_task_size(spark, sandbox):
    job = DailyTotals(spark, sandbox.path("totals"))
    batch_df = raw_frame(spark, [record._replace(part="1,0") for record in ROWS] * 2)
    with preferring(spark, {"spark.weightbook.maxTaskRows": "100"}):
        assert (
            metrics.count_max_shuffle_tasks(spark, lambda: job.absorb(batch_df, 0))
            == 24
        )
    assert_same_rows(
        job.read().select("row_count", "code_count"), [(100, 100)] * len(DAYS)
    )
