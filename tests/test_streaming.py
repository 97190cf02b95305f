"""Tests that streaming results are independent of batching, input order, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import build_edge_case_tables, write_tables
from tests.builders import (
    list_data_files,
    build_history,
    raw_frame,
    compute_expected_refined,
    find_rewritten_partitions,
    row,
    weekdays,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stopping_at
from tests.metrics import count_input_rows
from weightbook import schemas
from weightbook.jobs.incremental import refresh_incrementally
from weightbook.plans.storage import parse_notifications
from weightbook.sources.folders import PartitionedDataset
from weightbook.sources.inputs import INPUT_SCHEMAS, create_local_df
from weightbook.sources.tables import get_raw_dataset
from weightbook.streaming.notifications import NotificationSessions, RefreshRequests
from weightbook.streaming.refresh import refresh_on_arrival, refresh_on_notification
from weightbook.streaming.sources import read_table_stream, read_uploads_stream
from weightbook.streaming.summaries import DailyTotals, LatestStatistics, UploadLedger

INPUTS = build_edge_case_tables()
SUMMARY_JOBS = {
    "stream_file_arrivals": UploadLedger,
    "stream_daily_totals": DailyTotals,
    "stream_latest_statistics": LatestStatistics,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("streamed"), INPUTS)


def run_stream_in_three_batches(spark, sandbox, job_cls, table_name):
    """Split the rows round-robin into three files and restart the stream after the first two."""
    input_dir = sandbox.path("inbox")
    rows = INPUTS[table_name]
    for split_indices in ([2, 0], [1]):
        for split_index in split_indices:
            batch_df = create_local_df(
                spark, rows[split_index::3], INPUT_SCHEMAS[table_name]
            )
            batch_df.coalesce(1).write.parquet(input_dir, mode="append")
        job = job_cls(spark, sandbox.path("result"))
        stream_df = read_table_stream(
            spark, input_dir, INPUT_SCHEMAS[table_name], files_per_batch=1
        )
        query = job.follow(stream_df, sandbox.path("progress"))
        query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    return job.read()


@pytest.mark.parametrize("name", SUMMARY_JOBS)
def test_summary_is_independent_of_batching_and_restarts(
    spark, sandbox, data_dir, name
):
    result_df = run_stream_in_three_batches(
        spark, sandbox, SUMMARY_JOBS[name], "raw_snapshots"
    )
    assert_matches_sql(result_df, name, data_dir)


@pytest.mark.parametrize("name", SUMMARY_JOBS)
def test_summary_counts_batch_once_when_replayed_after_failure(
    spark, sandbox, data_dir, name
):
    job = SUMMARY_JOBS[name](spark, sandbox.path("result"))
    first_df, second_df = (
        raw_frame(spark, INPUTS["raw_snapshots"][split_index::2])
        for split_index in (0, 1)
    )
    job.absorb(first_df, 0)
    with stopping_at(PartitionedDataset, "replace_partitions"):
        job.absorb(second_df, 1)
    job.absorb(second_df, 1)
    assert_matches_sql(job.read(), name, data_dir)


def test_late_notification_merges_two_sessions(spark, sandbox, data_dir):
    sessions_df = run_stream_in_three_batches(
        spark, sandbox, NotificationSessions, "arrival_events"
    )
    assert_matches_sql(sessions_df, "stream_arrival_bursts", data_dir)


def test_each_notification_is_stored_once_with_payload_unchanged(
    spark, sandbox, data_dir
):
    requests_df = run_stream_in_three_batches(
        spark, sandbox, RefreshRequests, "arrival_events"
    )
    assert_same_rows(requests_df, INPUTS["arrival_events"])
    assert_matches_sql(
        parse_notifications(requests_df), "stream_run_requests", data_dir
    )


def test_ledger_parses_object_keys_and_dates_from_file_paths(
    spark, sandbox, tmp_path: Path
):
    date_by_key = {
        "date=2024-01-02/ação a+b%.parquet": "2024-01-02",
        "misfiled/000000_0": None,
    }
    portfolio_df = raw_frame(spark, build_history(["AAA3", "007"], ["unused"])).drop(
        "date", "landed_at"
    )
    for key in date_by_key:
        (tmp_path / key).parent.mkdir()
        pq.write_table(portfolio_df.toArrow(), tmp_path / key)
    ledger = UploadLedger(spark, sandbox.path("ledger"))
    stream_df = read_uploads_stream(get_raw_dataset(spark, str(tmp_path)))
    ledger.follow(stream_df, sandbox.path("progress")).awaitTermination()
    assert_same_rows(
        ledger.read().drop("landed_at"), [(*entry, 2) for entry in date_by_key.items()]
    )


def test_refined_table_ingests_new_and_late_files_across_restarts(spark, sandbox):
    raw = sandbox.raw_table()
    refined = sandbox.refined_table()
    ingested_rows = []

    def append_and_verify_refresh(rows) -> set[str]:
        files_before = list_data_files(refined.folder.root)
        raw.folder.append(raw_frame(spark, rows))
        refresh_on_arrival(raw, refined, sandbox.path("progress")).awaitTermination()
        ingested_rows.extend(record for record in rows if record.date != "latest")
        assert_same_rows(refined.read(), compute_expected_refined(ingested_rows))
        return find_rewritten_partitions(files_before, refined.folder.root)

    days = weekdays(14)
    late_rows = [row("007", days[2], "40,0"), row("007", "latest")]
    assert not append_and_verify_refresh([row(None, days[0])])
    assert len(append_and_verify_refresh(build_history(["AAA3", "007"], days))) == 14
    assert append_and_verify_refresh(late_rows) == {
        f"reference_date={day}" for day in days[2:9]
    }
    assert len(append_and_verify_refresh([row(None, "2020-01-01")])) == 14

    refresh_incrementally(raw, refined)
    assert_same_rows(refined.read(), compute_expected_refined(ingested_rows))


def test_notification_reprocesses_overwritten_file(spark, sandbox, tmp_path: Path):
    raw = sandbox.table("raw", get_raw_dataset(spark, str(tmp_path)))
    refined = sandbox.refined_table()
    file_path = tmp_path / "date=2024-01-02" / "portfolio.parquet"
    events_dir = sandbox.path("inbox")
    events_df = create_local_df(
        spark, INPUTS["arrival_events"], INPUT_SCHEMAS["arrival_events"]
    )
    file_path.parent.mkdir()
    for part in ("1,0", "2,125"):
        rows = [row("AAA3", "2024-01-02", part)]
        pq.write_table(raw_frame(spark, rows).drop("date").toArrow(), file_path)
        events_df.write.parquet(events_dir, mode="append")
        refresh_on_notification(
            raw, refined, events_dir, sandbox.path("progress")
        ).awaitTermination()
        assert_same_rows(refined.read(), compute_expected_refined(rows))


def upload(spark, root: Path, object_key: str, rows) -> None:
    """Write one portfolio file, overwriting any existing file at the same path."""
    (root / object_key).parent.mkdir(exist_ok=True)
    pq.write_table(raw_frame(spark, rows).drop("date").toArrow(), root / object_key)


@pytest.mark.parametrize(
    ("layout", "batch_size"),
    [(schemas.PARTITION_BY_DATE, 1), (schemas.PARTITION_BY_CODE_AND_DATE, 8)],
)
def test_any_batch_reprocesses_overwritten_file(
    spark, sandbox, tmp_path, layout, batch_size
):
    raw = sandbox.table("raw", get_raw_dataset(spark, str(tmp_path)))
    refined = sandbox.refined_table(layout)
    days = weekdays(10)
    initial_files = {
        f"date={day}/000000_0": build_history(["AAA3", "007"], [day])
        for day in days[:9]
    }
    later_files = {
        f"date={days[0]}/000000_0": [row("AAA3", days[0], "9,0")],
        f"date={days[9]}/000000_0": [
            row(f"NEW{n}", days[9]) for n in range(batch_size)
        ],
    }
    for uploads in (initial_files, later_files):
        for object_key, rows in uploads.items():
            upload(spark, tmp_path, object_key, rows)
        refresh_on_arrival(raw, refined, sandbox.path("progress")).awaitTermination()
    expected = compute_expected_refined(
        [record for rows in (initial_files | later_files).values() for record in rows]
    )
    assert_same_rows(refined.read(), expected)
    assert_same_rows(refined.folder.read(), expected)


def test_refined_table_is_preserved_when_raw_dataset_is_empty(spark, sandbox, tmp_path):
    raw = sandbox.table("raw", get_raw_dataset(spark, str(tmp_path)))
    refined = sandbox.refined_table()
    first = [row("AAA3", "1")]
    second = [row("BBB3", "2")]
    for day, rows, expected_raw_rows in (
        ("1", first, first),
        ("1", [], first),
        ("2", second, second),
    ):
        upload(spark, tmp_path, f"date={day}/a.parquet", rows)
        refresh_incrementally(raw, refined)
        assert_same_rows(refined.read(), compute_expected_refined(expected_raw_rows))


def test_refreshing_latest_date_scans_fraction_of_history(spark, sandbox, monkeypatch):
    raw = sandbox.raw_table()
    refined = sandbox.refined_table()
    days = weekdays(61)
    rows = build_history([f"C{index}" for index in range(30)], days[:60])
    new_rows = [row("C1", days[60])]
    raw.folder.append(raw_frame(spark, rows))
    refresh_incrementally(raw, refined)
    raw.folder.append(raw_frame(spark, new_rows))

    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or original_sql(sql)
    )
    assert (
        0
        < count_input_rows(spark, lambda: refresh_incrementally(raw, refined))
        < len(rows) / 2
    )
    (partition_ddl,) = [sql for sql in statements if refined.qualified_name in sql]
    assert partition_ddl.endswith(
        f"ADD IF NOT EXISTS PARTITION (`reference_date` = '{days[60]}')"
    )
    assert_same_rows(refined.read(), compute_expected_refined(rows + new_rows))


def test_latest_statistics_write_only_codes_in_batch(spark, sandbox):
    job = LatestStatistics(spark, sandbox.path("state"))
    codes = [f"C{n}" for n in range(300)]
    job.absorb(raw_frame(spark, build_history(codes, weekdays(1))), 0)
    files_before = list_data_files(sandbox.path("state"))
    job.absorb(raw_frame(spark, build_history(codes[:20], weekdays(2))), 1)
    (written_partition,) = find_rewritten_partitions(
        files_before, sandbox.path("state")
    )
    assert spark.read.parquet(sandbox.path(f"state/{written_partition}")).count() == 20
    assert_same_rows(job.read().groupBy("frame_rows").count(), [(1, 280), (3, 20)])


def test_latest_statistics_are_correct_after_compaction_and_replay(
    spark, sandbox, data_dir
):
    job = LatestStatistics(spark, sandbox.path("state"), fold_every=2)
    rows = sorted(INPUTS["raw_snapshots"], key=lambda record: record.cod or "")
    batch_size = len(rows) // 5 + 1
    for batch_id in (0, 1, 2, 2, 3, 4):
        job.absorb(
            raw_frame(spark, rows[batch_id * batch_size :][:batch_size]), batch_id
        )
    assert_matches_sql(job.read(), "stream_latest_statistics", data_dir)
    assert set(list_data_files(sandbox.path("state"))) == {
        "shard=0",
        "shard=1",
        "shard=base",
    }
