"""Tests for upload ingestion, incremental updates of the refined table, and concurrent refreshes."""

from datetime import datetime
from functools import partial

import pytest

from tests.builders import (
    list_data_files,
    build_history,
    raw_frame,
    compute_expected_refined,
    find_rewritten_partitions,
    row,
    weekdays,
)
from tests.compare import assert_same_rows
from tests.faults import stopping_at
from weightbook import schemas
from weightbook.jobs import incremental, versions
from weightbook.jobs import ingest as ingest_job
from weightbook.jobs.incremental import backfill, update_refined
from weightbook.jobs.ingest import ingest
from weightbook.jobs.load import load, sync_partitions
from weightbook.jobs.transform import transform
from weightbook.jobs.versions import ChangeSet, VersionedTable
from weightbook.plans import cuts
from weightbook.sources import filesystem
from weightbook.sources.catalog import ExternalTable
from weightbook.sources.folders import PartitionedDataset
from weightbook.sources.tables import get_uploads_dataset

DAYS = weekdays(24)
ROWS = build_history(["AAA3", "007"], DAYS)
LATER = datetime(2024, 3, 2)


def publish_table(spark, sandbox, rows, layout=schemas.PARTITION_BY_DATE):
    table = sandbox.refined_table(layout)
    transform(raw_frame(spark, rows), table.folder)
    sync_partitions(table)
    return table


def write_uploads(spark, sandbox, rows):
    uploads = get_uploads_dataset(spark, sandbox.path("uploads"))
    uploads.replace(raw_frame(spark, rows))
    return uploads


def test_reuploaded_file_replaces_its_rows_and_rewrites_only_affected_partitions(
    spark, sandbox
):
    unchanged_rows = [row("AAA3", DAYS[0]), row("AAA3", DAYS[1]), row("AAA3", None)]
    old_rows = [row("BBB3", day, object_key="resent") for day in (DAYS[1], DAYS[2])]
    superseded_row = row("BBB3", DAYS[0], object_key="resent")
    new_rows = [row("BBB3", DAYS[3], object_key="resent", landed_at=LATER)] * 2
    uploads = write_uploads(spark, sandbox, unchanged_rows + old_rows)
    files_before = list_data_files(uploads.root)
    for _ in range(2):
        ingest(uploads, raw_frame(spark, [superseded_row, *new_rows]))
        assert_same_rows(uploads.read(), unchanged_rows + new_rows)
        assert spark.read.parquet(uploads.root).count() == len(
            unchanged_rows + new_rows
        )
    assert find_rewritten_partitions(files_before, uploads.root) == {
        f"date={DAYS[1]}",
        f"date={DAYS[3]}",
    }


@pytest.mark.parametrize(
    ("layout", "folder_name"),
    [
        (schemas.PARTITION_BY_DATE, "reference_date={}"),
        (schemas.PARTITION_BY_CODE_AND_DATE, "code=007/reference_date={}"),
    ],
)
def test_late_arriving_row_rewrites_its_partition_and_next_six(
    spark, sandbox, layout, folder_name
):
    table = publish_table(spark, sandbox, ROWS, layout)
    files_before = list_data_files(table.folder.root)
    late_rows = [row("007", DAYS[14], "50,0")]
    update_refined(
        table, raw_frame(spark, ROWS + late_rows), raw_frame(spark, late_rows)
    )
    assert_same_rows(table.read(), compute_expected_refined(ROWS + late_rows))
    assert find_rewritten_partitions(files_before, table.folder.root) == set(
        map(folder_name.format, DAYS[14:21])
    )


def test_earlier_date_updates_all_rows_even_with_null_code(spark, sandbox):
    table = publish_table(spark, sandbox, ROWS)
    backdated_rows = [row(None, "2020-01-01")]
    update_refined(
        table, raw_frame(spark, ROWS + backdated_rows), raw_frame(spark, backdated_rows)
    )
    assert_same_rows(table.read(), compute_expected_refined(ROWS + backdated_rows))


@pytest.mark.parametrize(
    "layout", [schemas.PARTITION_BY_DATE, schemas.PARTITION_BY_CODE_AND_DATE]
)
def test_empty_partition_is_dropped_and_can_be_recreated(spark, sandbox, layout):
    rows = build_history(["A/B"], DAYS[:3])
    extra_rows = [row("A/B", DAYS[3])]
    table = publish_table(spark, sandbox, rows + extra_rows, layout)

    update_refined(table, raw_frame(spark, rows), raw_frame(spark, extra_rows))
    load(table)
    assert (
        table.partitions().count() == spark.read.parquet(table.folder.root).count() == 3
    )
    assert_same_rows(table.read(), compute_expected_refined(rows))
    assert_same_rows(table.folder.read(), compute_expected_refined(rows))

    update_refined(
        table, raw_frame(spark, rows + extra_rows), raw_frame(spark, extra_rows)
    )
    assert_same_rows(table.read(), compute_expected_refined(rows + extra_rows))


def test_interrupted_update_is_completed_by_next_update_with_different_changes(
    spark, sandbox
):
    table = publish_table(spark, sandbox, ROWS)
    first_row = row("007", DAYS[2])
    second_row = row("A", DAYS[20])
    with stopping_at(PartitionedDataset, "replace_partitions"):
        update_refined(
            table, raw_frame(spark, [*ROWS, first_row]), raw_frame(spark, [first_row])
        )
    update_refined(
        table,
        raw_frame(spark, [*ROWS, first_row, second_row]),
        raw_frame(spark, [second_row]),
    )
    assert_same_rows(
        table.read(), compute_expected_refined([*ROWS, first_row, second_row])
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (PartitionedDataset, "replace_partitions"),
        (ExternalTable, "empty_partitions"),
        (incremental, "write_state"),
        (PartitionedDataset, "rewrite_partitions"),
        (ingest_job, "overwrite_with_no_rows"),
    ],
)
def test_ingest_can_be_retried_after_interruption(spark, sandbox, owner, step):
    rows = build_history(["AAA3"], DAYS[:5])
    moved_row = rows[1]._replace(date=DAYS[6], part="9,0", landed_at=LATER)
    merged_rows = [rows[0], *rows[2:], moved_row]
    batch_df = raw_frame(spark, [moved_row])
    uploads = write_uploads(spark, sandbox, rows)
    table = publish_table(spark, sandbox, rows)
    with stopping_at(owner, step):
        ingest(uploads, batch_df, table)
    ingest(uploads, batch_df, table)
    assert_same_rows(uploads.read(), merged_rows)
    assert_same_rows(table.read(), compute_expected_refined(merged_rows))


def test_rows_lost_in_interrupted_overwrite_are_restored_from_staging(spark, sandbox):
    rows = build_history(["AAA3", "007"], DAYS[:1])
    new_row = row("NEW3", DAYS[0])
    uploads = write_uploads(spark, sandbox, rows)
    with stopping_at(PartitionedDataset, "replace_partitions"):
        ingest(uploads, raw_frame(spark, [new_row]))
    uploads.replace_partitions(raw_frame(spark, rows[:1]))
    ingest(uploads, raw_frame(spark, [new_row]))
    assert_same_rows(uploads.read(), [*rows, new_row])


def test_backfill_rebuilds_date_range_and_leaves_other_dates_unchanged(spark, sandbox):
    sparse_rows = [row("PAUSE3", DAYS[0], "1,0"), row("PAUSE3", DAYS[20], "3,0")]
    table = publish_table(spark, sandbox, ROWS + sparse_rows)
    files_before = list_data_files(table.folder.root)
    corrected_rows = [
        record._replace(part="2,5") for record in ROWS if record.date != DAYS[19]
    ]
    corrected_rows += [*sparse_rows, row(None, "2020-01-01")]
    expected = [
        record
        for record in compute_expected_refined(corrected_rows)
        if record[1] in DAYS[18:21]
    ]
    expected += [
        record
        for record in compute_expected_refined(ROWS + sparse_rows)
        if record[1] not in DAYS[18:21]
    ]
    for _ in range(2):
        backfill(table, raw_frame(spark, corrected_rows), DAYS[18], DAYS[20])
        assert_same_rows(table.read(), expected)
    assert spark.read.parquet(table.folder.root).count() == len(expected)
    assert find_rewritten_partitions(files_before, table.folder.root) == {
        f"reference_date={DAYS[n]}" for n in (18, 20)
    }


def test_backfill_rejects_reversed_date_range(spark, sandbox):
    with pytest.raises(ValueError, match="ends before it starts"):
        backfill(sandbox.refined_table(), raw_frame(spark, ROWS), DAYS[1], DAYS[0])


class TestOverlappingRefreshes:
    @pytest.fixture
    def table(self, spark, sandbox) -> VersionedTable:
        return VersionedTable(spark, sandbox.path("versioned"))

    @staticmethod
    def refresh(table: VersionedTable, days: int) -> bool:
        return table.refresh(
            lambda: raw_frame(table.spark, ROWS[:days]), datetime(2024, 3, days)
        )

    def test_stale_refresh_does_not_overwrite_newer_version(self, table, monkeypatch):
        def transform_after_newer_refresh(raw_df, dataset):
            monkeypatch.undo()
            assert self.refresh(table, days=3)
            return transform(raw_df, dataset)

        monkeypatch.setattr(versions, "transform", transform_after_newer_refresh)
        assert not self.refresh(table, days=2)
        assert_same_rows(table.read(), compute_expected_refined(ROWS[:3]))
        assert (
            len(
                list(filesystem.iter_child_names(table.spark, f"{table.root}/versions"))
            )
            == 1
        )

    def test_older_refresh_is_published_when_newer_refresh_fails(self, table):
        def run_older_refresh_then_fail():
            assert self.refresh(table, days=2)
            raise OSError

        with pytest.raises(OSError):
            table.refresh(run_older_refresh_then_fail, datetime(2024, 3, 3))
        assert_same_rows(table.read(), compute_expected_refined(ROWS[:2]))

    def test_orphaned_version_directory_does_not_block_refresh(self, table):
        filesystem.touch(
            table.spark, f"{table.root}/versions/20990101T000000000000-killed/part"
        )
        assert self.refresh(table, days=2)
        assert_same_rows(table.read(), compute_expected_refined(ROWS[:2]))

    def test_readers_see_only_committed_versions(self, table):
        assert self.refresh(table, days=1)
        old_snapshot_df = table.read()
        with stopping_at(versions, "transform", after=True):
            self.refresh(table, days=2)
        assert_same_rows(table.read(), compute_expected_refined(ROWS[:1]))

        assert self.refresh(table, days=2)
        assert not self.refresh(table, days=2)
        assert_same_rows(table.read(), compute_expected_refined(ROWS[:2]))
        assert_same_rows(old_snapshot_df, compute_expected_refined(ROWS[:1]))

    @pytest.mark.parametrize(
        ("slots", "layout"),
        [
            (1_000_000, schemas.PARTITION_BY_DATE),
            (3, schemas.PARTITION_BY_CODE_AND_DATE),
        ],
    )
    def test_versions_with_shared_base_are_complete_snapshots(
        self, spark, sandbox, monkeypatch, as_if_large, slots, layout
    ):
        monkeypatch.setattr(cuts, "MAX_BROADCAST_ROWS", slots)
        table = VersionedTable(spark, sandbox.path("versioned"), layout)
        removed_rows = [ROWS[2], row("GONE3", DAYS[5])]
        unchanged_rows = [
            *ROWS[:2],
            *ROWS[3:],
            *build_history(["PAUSE3", "SAME3", "LED3", ""], ["", *DAYS[:3]]),
        ]
        added_rows = [
            row("PAUSE3", DAYS[22], "9,0"),
            row("LED3", None, "7,0"),
            row("007", DAYS[15]),
        ]
        added_rows += [row("NEW3", "latest"), row("", DAYS[1], "4,0")]
        base = table.add_base(raw_frame(spark, unchanged_rows + removed_rows))
        snapshots = []
        assert table.read().isEmpty()
        steps = [
            (unchanged_rows + removed_rows, []),
            (unchanged_rows + added_rows, removed_rows + added_rows),
        ]
        for day, (rows, changed_rows) in enumerate(steps, 1):
            changes = ChangeSet(base, raw_frame(spark, changed_rows))
            assert table.refresh(
                partial(raw_frame, spark, rows), datetime(2024, 3, day), changes
            )
            snapshots.append(table.read())
        for snapshot_df, (rows, _) in zip(snapshots, steps):
            assert_same_rows(snapshot_df, compute_expected_refined(rows))

    def test_earlier_date_updates_base_rows(self, spark, table):
        backdated_rows = [row(None, "2020-01-01")]
        changes = ChangeSet(
            table.add_base(raw_frame(spark, ROWS)), raw_frame(spark, backdated_rows)
        )
        assert table.refresh(
            lambda: raw_frame(spark, ROWS + backdated_rows), LATER, changes
        )
        assert_same_rows(table.read(), compute_expected_refined(ROWS + backdated_rows))

    def test_refresh_handles_empty_base_or_version(self, spark, table):
        populated_df = raw_frame(spark, ROWS[:3])
        empty_df = raw_frame(spark, [])
        assert not table.refresh(
            lambda: empty_df,
            LATER,
            ChangeSet(table.add_base(populated_df), populated_df),
        )
        assert table.read().isEmpty()
        assert table.refresh(
            lambda: populated_df,
            LATER,
            ChangeSet(table.add_base(empty_df), populated_df),
        )
        assert_same_rows(table.read(), compute_expected_refined(ROWS[:3]))
