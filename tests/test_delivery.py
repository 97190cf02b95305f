"""Tests for the compaction, quarantine, export and dashboard publishing jobs."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests import awkward
from tests.builders import (
    list_data_files,
    build_history,
    raw_frame,
    compute_expected_refined,
    row,
    weekdays,
)
from tests.compare import assert_matches_sql, assert_same_rows
from weightbook import schemas
from weightbook.jobs.housekeeping import compact, quarantine
from weightbook.jobs.incremental import update_refined
from weightbook.jobs.load import sync_partitions
from weightbook.jobs.publish import export_watchlist, publish_dashboard
from weightbook.jobs.transform import transform
from weightbook.queries import batch, charts, steps
from weightbook.sources.inputs import read_table
from weightbook.sources.tables import get_refined_dataset, get_uploads_dataset

ROWS = awkward.build_raw_rows()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.build_edge_case_tables()
    )


def test_compaction_preserves_rows_and_splits_only_large_partitions(spark, sandbox):
    bulk_rows = [row(f"C{i}", "2030-01-01") for i in range(900)] + [
        row("X", "2031")
    ] * 900
    dataset = get_uploads_dataset(spark, sandbox.path("compacted"))
    compact(raw_frame(spark, ROWS + bulk_rows), dataset.root, rows_per_file=200)
    stored_rows = dataset.read_with_files().collect()
    expected = [
        record._replace(date=record.date or None) for record in ROWS + bulk_rows
    ]
    assert_same_rows([record[:-1] for record in stored_rows], expected)
    assert max(Counter(record[-1] for record in stored_rows).values()) <= 200
    split_partitions = {
        name for name, files in list_data_files(dataset.root).items() if len(files) > 1
    }
    assert split_partitions == {"date=2030-01-01", "date=2031"}


def test_compaction_report_counts_rows_and_files_per_date(spark, data_dir):
    row_counts = Counter(record.date or None for record in ROWS)
    file_counts = Counter(
        day for day, _ in {(record.date or None, record.object_key) for record in ROWS}
    )
    expected = [(day, row_counts[day], file_counts[day], 1) for day in row_counts]
    assert_same_rows(batch.compact_raw_partitions(spark, data_dir), expected)


def test_compaction_fails_if_target_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        compact(raw_frame(spark, ROWS), str(tmp_path))


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, sandbox):
    quarantine(raw_frame(spark, ROWS), sandbox.path("good"), sandbox.path("bad"))
    accepted_df, rejected_df = (
        spark.read.parquet(sandbox.path(name)) for name in ("good", "bad")
    )
    assert accepted_df.columns == schemas.UPLOADED_SCHEMA.names
    assert_same_rows(accepted_df.union(rejected_df.drop("reasons")), ROWS)


def test_dropping_all_null_columns_preserves_rows(spark, data_dir):
    expected = [(*record[1:5], record.theoricalQty, record.date) for record in ROWS]
    assert_same_rows(steps.drop_all_null_columns(spark, data_dir), expected)


def test_export_overwrites_previous_output_unless_result_is_empty(spark, sandbox):
    rows = [
        *build_history(["007", "A/B", "OLD3"], weekdays(3)),
        row("OLD3", "2020-01-01"),
    ]
    raw_df = raw_frame(spark, rows)
    dataset = get_refined_dataset(spark, sandbox.path("export"))
    assert export_watchlist(raw_df, ["OLD3"], dataset)
    assert export_watchlist(raw_df, ["007", "A/B", "007"], dataset)
    assert not export_watchlist(raw_df, ["NONE3"], dataset)
    assert not dataset.replace_unless_empty(raw_df)
    assert_same_rows(
        dataset.read(), [r for r in compute_expected_refined(rows) if r[0] != "OLD3"]
    )


@pytest.mark.parametrize("late_days", [(), awkward.DAYS[-2:]])
def test_published_datasets_match_reference_sql(spark, sandbox, data_dir, late_days):
    table = sandbox.table(
        "refined",
        get_refined_dataset(spark, sandbox.path("a b%"), schemas.PARTITION_BY_DATE),
    )
    initial_rows, late_rows = (
        [r for r in ROWS if (r.date in late_days) == is_late] for is_late in (0, 1)
    )
    transform(raw_frame(spark, initial_rows), table.folder)
    sync_partitions(table)
    update_refined(table, raw_frame(spark, ROWS), raw_frame(spark, late_rows))
    watchlist_df = read_table(spark, data_dir, "watchlist")
    target = sandbox.path("charts")
    publish_dashboard(spark, table.qualified_name, target, ["FLAT3"], date(2024, 1, 3))
    datasets = publish_dashboard(
        spark, table.qualified_name, target, watchlist_df, charts.AS_OF
    )
    assert len(datasets) == 6
    for name in datasets:
        assert_matches_sql(spark.read.parquet(f"{target}/{name}"), name, data_dir)


def test_watchlist_above_inline_limit_selects_same_rows(spark, data_dir, monkeypatch):
    monkeypatch.setattr("weightbook.operators.joins.MAX_INLINE_VALUES", 2)
    result = charts.participation_history(spark, data_dir)
    assert_matches_sql(result, "participation_history", data_dir)


def test_charts_are_empty_when_previous_day_has_no_data(spark, data_dir):
    monday = date(2024, 1, 29)
    assert charts.previous_day_distribution(spark, data_dir, monday).isEmpty()
    assert charts.mean_vs_volatility(spark, data_dir, monday).isEmpty()


def test_ticker_mean_series_filters_by_ticker(spark, data_dir):
    expected = (
        charts.ticker_mean_series(spark, data_dir).filter("ticker = 'ALFA'").collect()
    )
    assert {point.code for point in expected} == {"AAA3", "AAA4"}
    assert_same_rows(charts.ticker_mean_series(spark, data_dir, "ALFA"), expected)
