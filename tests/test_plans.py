"""Tests for the physical plan properties that let the jobs scale to large datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.builders import build_history, raw_frame, weekdays
from weightbook import schemas
from weightbook.jobs.transform import transform
from weightbook.operators.joins import join_per_key
from weightbook.operators.rolling import ORDINAL_COL
from weightbook.plans import dashboard
from weightbook.plans.refine import add_statistics, standardize
from weightbook.queries.registry import QUERIES
from weightbook.session import preferring
from weightbook.sources.inputs import read_raw
from weightbook.sources.tables import get_refined_dataset


def get_physical_plan(df: DataFrame) -> str:
    with preferring(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scan_detail(df: DataFrame, label: str) -> str:
    return re.search(rf"{label}: (\[.*?\]|struct<.*>)", get_physical_plan(df))[1]


def assert_single_pass(plan: str) -> None:
    for operator in ("FileScan", "Exchange", "- Sort", "- Window"):
        assert plan.count(operator) == 1, plan
    assert not re.search("Python|Arrow|lambdafunction", plan)


def test_refine_uses_single_scan_shuffle_sort_and_window(spark, sample_dir):
    assert_single_pass(
        get_physical_plan(add_statistics(standardize(read_raw(spark, sample_dir))))
    )


def test_hot_key_slicing_adds_no_shuffle(spark, sample_dir, as_if_large):
    plan = get_physical_plan(add_statistics(standardize(read_raw(spark, sample_dir))))
    assert re.search(r"hashpartitioning\(code#\d+, _slice", plan)
    assert_single_pass(plan)


@pytest.mark.parametrize(
    "name",
    [
        "daily_series",
        "security_attribute_history",
        "smoothed_participation",
        "monthly_participation",
        "quantity_changes",
        "frame_span_audit",
    ],
)
def test_per_security_reports_shuffle_once(spark, sample_dir, name):
    assert get_physical_plan(QUERIES[name](spark, sample_dir)).count("Exchange") == 1


def test_hot_key_is_preaggregated_by_date_before_shuffle(
    spark, sample_dir, as_if_large
):
    plan = get_physical_plan(QUERIES["monthly_participation"](spark, sample_dir))
    shuffle_subplan = plan.rpartition("Exchange hashpartitioning")[2]
    assert "reference_date" in shuffle_subplan.splitlines()[0]
    assert "partial_max" in shuffle_subplan.splitlines()[1]


@pytest.mark.parametrize("name", ["daily_top_movers", "daily_volatility_ranking"])
def test_rankings_apply_partial_top_ten_limit_before_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[reference_date.*, 10, Partial", plan)


def test_previous_day_query_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    df = QUERIES["previous_day_distribution"](spark, sample_dir)
    assert "EqualTo(date,2024-01-30)" in get_scan_detail(df, "PushedFilters")
    assert (
        re.findall(r"(\w+):", get_scan_detail(df, "ReadSchema"))
        == "cod asset part date".split()
    )


def test_chart_queries_use_partition_pruning(spark, sandbox):
    dataset = get_refined_dataset(
        spark, sandbox.path("refined"), schemas.PARTITION_BY_CODE_AND_DATE
    )
    transform(raw_frame(spark, build_history(["AAA3", "BBB3"], weekdays(2))), dataset)
    scatter_df = dashboard.mean_vs_volatility(dataset.read(), date(2024, 1, 3))
    with_ordinal_df = spark.read.schema(
        f"{schemas.REFINED_SCHEMA.toDDL()}, {ORDINAL_COL} long"
    ).parquet(dataset.root)
    bands_df = dashboard.band_points(
        dashboard.filter_watchlist(with_ordinal_df, ["AAA3"])
    )
    assert "= 2024-01-02" in get_scan_detail(scatter_df, "PartitionFilters")
    assert "= AAA3" in get_scan_detail(bands_df, "PartitionFilters")


def test_table_above_broadcast_threshold_uses_salted_join(
    spark, sample_dir, as_if_large
):
    raw_df = read_raw(spark, sample_dir)
    plan = get_physical_plan(
        join_per_key(raw_df, raw_df.groupBy("cod").count(), ["cod"])
    )
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(cod#\d+, _salt", plan)
