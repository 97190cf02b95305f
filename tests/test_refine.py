"""Tests for the refinement rules and the transform job that writes the refined table."""

import math

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import (
    list_data_files,
    build_history,
    raw_frame,
    compute_expected_refined,
    row,
    weekdays,
)
from tests.compare import assert_same_rows
from weightbook import schemas
from weightbook.jobs.transform import transform, transform_files
from weightbook.operators.cleaning import MissingColumnsError
from weightbook.operators.rolling import ORDINAL_COL
from weightbook.plans.ranges import DateRange, build_covering_ranges, refine_dates
from weightbook.plans.refine import STATISTIC_COLUMNS, refine
from weightbook.session import preferring
from weightbook.sources.tables import get_raw_dataset, get_refined_dataset

# Code, date, raw weight, then expected mean, median, stddev, max and min (omitted for dropped rows).
WORKED_EXAMPLE = [
    ("AAA3", "2024-01-02", "1,0", 1, 1, None, 1, 1),
    ("AAA3", "2024-01-03", "2,0", 1.5, 1, 0.707107, 2, 1),
    ("AAA3", "2024-01-04", "n/d", 1.5, 1, 0.707107, 2, 1),
    ("AAA3", "2024-01-05", "4,0", 2.333333, 2, 1.527525, 4, 1),
    ("AAA3", "2024-01-08", "10,0", 4.25, 2, 4.031129, 10, 1),
    ("AAA3", "2024-01-09", "3,0", 4, 3, 3.535534, 10, 1),
    ("AAA3", "2024-01-10", "7,0", 4.5, 3, 3.391165, 10, 1),
    ("AAA3", "2024-01-22", "5,5", 5.25, 4, 2.928310, 10, 2),
    ("AAA4", None, "9,0"),
    ("AAA4", "2024-01-22", "1,0", 5, 1, 5.656854, 9, 1),
    ("BBB3", "2024-01-10", "1.234,5", None, None, None, None, None),
    ("BBB3", "2024-01-22", "0,25", 0.25, 0.25, None, 0.25, 0.25),
    (None, "2023-12-29", "3,0"),
]


def test_refine_matches_worked_example(spark):
    refined_df = refine(raw_frame(spark, [row(*case[:3]) for case in WORKED_EXAMPLE]))
    rounded_cols = (F.round(name, 6) for name in STATISTIC_COLUMNS)
    expected = [
        (code, day, "2023-12-29", *stats)
        for code, day, _, *stats in WORKED_EXAMPLE
        if stats
    ]
    assert_same_rows(
        refined_df.select("code", "reference_date", "initial_date", *rounded_cols),
        expected,
    )


def test_refine_is_independent_of_input_order_and_partitioning(spark, as_if_large):
    rows = awkward.build_raw_rows()
    refined_df = refine(raw_frame(spark, rows[::-1]).repartition(5, "asset"))
    assert_same_rows(
        refined_df.select(schemas.REFINED_SCHEMA.names), compute_expected_refined(rows)
    )


def test_non_finite_weight_affects_only_windows_containing_it(spark):
    weights = ["NaN", "Infinity", *["2,0"] * 7]
    rows = [row("AAA3", day, part) for day, part in zip(weekdays(9), weights)]
    first, second, *_, last = (
        refine(raw_frame(spark, rows)).orderBy("reference_date").collect()
    )
    assert math.isnan(first.part) and second.part == math.inf
    assert [last[name] for name in STATISTIC_COLUMNS] == [2, 2, 0, 2, 2]


@pytest.mark.parametrize(
    "dates",
    [
        [awkward.DAYS[0]],
        [awkward.DAYS[-1]],
        [awkward.DAYS[6], awkward.DAYS[34], awkward.DAYS[-1], "latest"],
        ["2030-01-01"],
    ],
)
def test_refine_dates_matches_filtered_full_refresh(spark, dates):
    rows = awkward.build_raw_rows()
    refined_df = refine_dates(
        raw_frame(spark, rows), F.col("reference_date").isin(dates)
    )
    expected = [
        record for record in compute_expected_refined(rows) if record[1] in dates
    ]
    assert_same_rows(refined_df.select(schemas.REFINED_SCHEMA.names), expected)


def test_target_dates_with_contiguous_lookbacks_share_a_range():
    days = weekdays(60)
    ranges = build_covering_ranges(
        {day: index in (3, 12, 40) for index, day in enumerate(days)}
    )
    assert ranges == [
        DateRange(days[0], days[3], days[12]),
        DateRange(*days[30:41:10], days[40]),
    ]


def test_sparse_dates_are_covered_by_bounded_number_of_ranges():
    days = weekdays(2000)
    ranges = build_covering_ranges({day: day in days[::25] for day in days})
    assert len(ranges) <= 16
    assert all(
        any(date_range.first <= day <= date_range.last for date_range in ranges)
        for day in days[::25]
    )


@pytest.mark.parametrize(
    "layout", [schemas.PARTITION_BY_CODE_AND_DATE, schemas.PARTITION_BY_DATE]
)
def test_transform_overwrites_all_partitions_and_preserves_key_values(
    spark, sandbox, layout
):
    dataset = get_refined_dataset(spark, sandbox.path("refined"), layout)
    rows = build_history(["007", "A/B"], weekdays(3))
    with preferring(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert transform(raw_frame(spark, [row("GONE3", "2020-01-01")]), dataset)
        assert transform(raw_frame(spark, rows), dataset)
    assert_same_rows(dataset.read(), compute_expected_refined(rows))


@pytest.mark.parametrize("rows", [[], [row(None, "2024-01-02"), row("AAA3", None)]])
def test_transform_keeps_existing_output_when_result_is_empty(spark, sandbox, rows):
    dataset = get_refined_dataset(spark, sandbox.path("refined"))
    transform(raw_frame(spark, [row("AAA3", "2024-01-02")]), dataset)
    files_before = list_data_files(dataset.root)
    assert not transform(raw_frame(spark, rows), dataset)
    assert files_before and list_data_files(dataset.root) == files_before


def test_optional_columns_are_written_only_when_populated(spark, sandbox):
    dataset = get_refined_dataset(spark, sandbox.path("refined"))
    transform(raw_frame(spark, [row("AAA3", "2024-01-02", segment=4)]), dataset)
    extra_columns = set(spark.read.parquet(dataset.root).columns) ^ set(
        schemas.REFINED_SCHEMA.names
    )
    assert extra_columns == {"segment", ORDINAL_COL}
    assert dataset.read().columns == schemas.REFINED_SCHEMA.names


def test_transform_reports_missing_columns(spark, sandbox):
    source_path = sandbox.path("source")
    raw_frame(spark, [row("AAA3", "2024-01-02")]).drop("cod", "part").write.parquet(
        source_path
    )
    with pytest.raises(MissingColumnsError, match="lacks cod, part"):
        transform_files(spark, source_path, sandbox.path("refined"))


def test_transform_identifies_file_with_missing_column(spark, sandbox):
    source_path = sandbox.path("source")
    raw_df = raw_frame(spark, [row("AAA3", "unused")]).drop("date")
    for day, partition_df in (("1", raw_df), ("2", raw_df.drop("part")), ("3", raw_df)):
        partition_df.write.parquet(f"{source_path}/date={day}")
    with pytest.raises(MissingColumnsError, match="date=2/.* lacks part"):
        transform_files(spark, source_path, sandbox.path("refined"))


def test_one_unexpected_directory_among_many_partitions_blocks_overwrite(
    spark, tmp_path
):
    empty_df = raw_frame(spark, [])
    for trial in range(4):
        partition_dirs = [f"date={trial}-{index}" for index in range(400)]
        for name in (*partition_dirs[:200], f"notes {trial}", *partition_dirs[200:]):
            (tmp_path / str(trial) / name).mkdir(parents=True)
        with pytest.raises(ValueError, match="notes"):
            get_raw_dataset(spark, str(tmp_path / str(trial))).replace(empty_df)


def test_transform_refuses_to_overwrite_another_table(spark, sandbox):
    raw_df = raw_frame(spark, [row("AAA3", "2024-01-02")])
    raw_path = sandbox.path("raw")
    get_raw_dataset(spark, raw_path).append(raw_df)
    with pytest.raises(ValueError, match="no part of this table"):
        transform(raw_df, get_refined_dataset(spark, raw_path))
    assert list(list_data_files(raw_path)) == ["date=2024-01-02"]
