"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import GROUP_ROWS, compute_window_statistics, nulls_first
from tests.compare import assert_same_rows
from weightbook.operators import joins
from weightbook.operators.cleaning import drop_all_null_columns, filter_not_null
from weightbook.operators.components import connected_components
from weightbook.operators.long_frames import add_long_frame_statistics
from weightbook.operators.quantiles import box_outliers, box_statistics
from weightbook.operators.rolling import ORDINAL_COL, add_rolling_statistics
from weightbook.operators.running import add_row_numbers, add_running_totals
from weightbook.operators.skew import MAX_GROUP_ROWS_KEY, find_hot_keys
from weightbook.operators.slicing import OVERLAP_COL, SLICE_COL, slice_groups
from weightbook.operators.smoothing import add_exponential_smoothing
from weightbook.session import preferring
from weightbook.sources.inputs import create_local_df
from weightbook.workspace import materialize

SCHEMA = "key string, step int, value double"
ORDER = ["step", "value"]


def build_skewed_rows() -> list[tuple]:
    """Build rows covering a hot key with gaps and ties, a hot null key, duplicates and small groups."""
    rng = random.Random(3)

    def generate_row(key: str | None) -> tuple:
        step = rng.choice([None, *range(12)])
        return (
            key,
            step,
            rng.choice([None, 2.5, rng.uniform(-5, 50), rng.uniform(0, 1)]),
        )

    sizes = {"hot": 150, None: 60, "one": 1, "two": 2, "few": 9}
    rows = [generate_row(key) for key, size in sizes.items() for _ in range(size)]
    return rows + [("copies", 1, 0.1)] * 100 + [("copies", 0, 7.0), ("copies", 2, 9.0)]


def group_and_sort(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for record in sorted(rows, key=nulls_first):
        groups[record[0]].append(record)
    return list(groups.values())


def compute_trailing_statistics(group: list[tuple], index: int, length: int) -> tuple:
    return compute_window_statistics(
        value for *_, value in group[max(index + 1 - length, 0) : index + 1]
    )


def assert_rolling_matches_brute_force(spark, rows: list[tuple], length: int) -> None:
    df = create_local_df(spark, rows, SCHEMA)
    result = add_rolling_statistics(df, ["key"], ORDER, "value", length, "{}").drop(
        ORDINAL_COL
    )
    expected = [
        (*record, *compute_trailing_statistics(group, index, length))
        for group in group_and_sort(rows)
        for index, record in enumerate(group)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("length", [1, 7, 2 * GROUP_ROWS + 5])
def test_rolling_statistics_are_exact_across_slices(spark, as_if_large, length):
    assert_rolling_matches_brute_force(spark, build_skewed_rows(), length)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.none() | st.integers(0, 4),
            st.none() | st.floats(-1e3, 1e3),
        ),
        min_size=20,
        max_size=60,
    ),
    st.integers(2, 9),
)
def test_rolling_statistics_are_independent_of_slice_size(spark, rows, max_group_rows):
    with preferring(spark, {MAX_GROUP_ROWS_KEY: str(max_group_rows)}):
        assert_rolling_matches_brute_force(spark, rows, 7)


def test_stddev_is_zero_for_equal_values_and_stable_for_close_values(spark):
    rows = [("equal", step, 0.1) for step in range(7)] + [
        ("close", n, 1e9 + n) for n in range(7)
    ]
    result = add_rolling_statistics(
        create_local_df(spark, rows, SCHEMA), ["key"], ORDER, "value", 7, "{}"
    )
    stddevs = dict(result.filter("step = 6").select("key", "std").collect())
    assert stddevs == {
        "equal": 0.0,
        "close": pytest.approx(np.std(range(7), ddof=1), rel=1e-12),
    }


def test_long_frames_are_exact_across_slices_and_batches(spark, as_if_large):
    rows = build_skewed_rows()
    frames = {1: "{}_1", 4: "{}_4", 33: "{}_33"}
    expected = [
        (
            *record,
            index + 1,
            *(
                x
                for length in frames
                for x in compute_trailing_statistics(group, index, length)
            ),
        )
        for group in group_and_sort(rows)
        for index, record in enumerate(group)
    ]
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        df = create_local_df(spark, rows, SCHEMA)
        result = add_long_frame_statistics(df, ["key"], ORDER, "value", frames, "place")
        assert_same_rows(result, expected)


def test_long_frames_recover_after_non_finite_values(spark):
    rows = [
        ("a", step, value)
        for step, value in enumerate([np.nan, np.inf, -np.inf, 1.0, 3.0])
    ]
    df = create_local_df(spark, rows, SCHEMA)
    result = add_long_frame_statistics(df, ["key"], ORDER, "value", {2: "{}"}, "place")
    assert_same_rows(
        result.filter("step = 4"),
        [(*rows[-1], 5, *compute_window_statistics([1.0, 3.0]))],
    )


@pytest.mark.parametrize("order", ["id", "constant"])
def test_hot_key_is_split_into_balanced_slices(spark, order):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(300_000).withColumns({"key": key, "constant": F.lit(0)})
    with preferring(spark, {MAX_GROUP_ROWS_KEY: "5000"}):
        sliced_df = slice_groups(df, ["key"], [order], lead_in=6).rows
    sizes = (
        sliced_df.groupBy("key", SLICE_COL)
        .agg(F.count("*"), F.count_if(OVERLAP_COL))
        .collect()
    )
    assert max(size for *_, size, _ in sizes) < 7500
    assert sum(size - overlap for *_, size, overlap in sizes) == 300_000
    assert sum(overlap for *_, overlap in sizes) < 5000


def test_detects_hot_key_in_highly_compressed_duplicates(spark):
    duplicates_df = materialize(
        spark.range(1_000_000).select(F.lit("same").alias("key"))
    )
    assert find_hot_keys(duplicates_df, ["key"]).largest_rows == pytest.approx(
        1_000_000, rel=0.1
    )


def test_uniformly_distributed_keys_are_not_hot(spark):
    with preferring(spark, {MAX_GROUP_ROWS_KEY: "5000"}):
        assert not find_hot_keys(
            spark.range(300_000).selectExpr("id % 100 AS key"), ["key"]
        )


def test_running_totals_continue_across_slices(spark, as_if_large):
    rows = [(key, step, abs(value or 0.0)) for key, step, value in build_skewed_rows()]
    df = create_local_df(spark, rows, SCHEMA)
    result = add_running_totals(
        df, ["key"], ORDER, {"so_far": F.col("value")}, {"total": "so_far"}
    )
    expected = []
    for group in group_and_sort(rows):
        sums = list(accumulate(value for *_, value in group))
        expected += [
            (*record, running_total, sums[-1])
            for record, running_total in zip(group, sums)
        ]
    assert_same_rows(result, expected)


def test_rows_are_numbered_globally_without_gaps(spark, as_if_large):
    rows = build_skewed_rows()
    numbered_df = add_row_numbers(
        create_local_df(spark, rows, SCHEMA), [], ["key", *ORDER], "position"
    )
    expected = [
        (*record, n) for n, record in enumerate(sorted(rows, key=nulls_first), start=1)
    ]
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    df = create_local_df(spark, build_skewed_rows(), SCHEMA)
    labels_df = create_local_df(
        spark, [("hot", 1), ("two", 2), ("absent", 3)], "key string, label int"
    )
    assert_same_rows(
        joins.join_per_key(df, labels_df, ["key"], how), df.join(labels_df, "key", how)
    )


def test_lookup_join_above_broadcast_limit_matches_regular_join(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    df = create_local_df(spark, build_skewed_rows(), SCHEMA)
    lookup_df = create_local_df(
        spark, [("hot", 1), ("hot", 2), ("one", 3)], "key string, label int"
    )
    assert_same_rows(
        joins.join_lookup(df, lookup_df, ["key"]), df.join(lookup_df, "key")
    )


def test_box_plot_statistics_match_numpy(spark, as_if_large):
    rows = [
        record for record in build_skewed_rows() if record[0] and record[2] is not None
    ]
    box_stats, outliers = [], []
    for group in group_and_sort(rows):
        values = [value for *_, value in group]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], method="hazen").tolist()
        low, high = q1 - 1.5 * (q3 - q1) - 1e-9, q3 + 1.5 * (q3 - q1) + 1e-9
        inliers = [value for value in values if low <= value <= high]
        whiskers = (min(inliers), max(inliers))
        outlier_count = len(values) - len(inliers)
        box_stats.append(
            (group[0][0], len(values), q1, median, q3, *whiskers, outlier_count)
        )
        outliers += [(*record, "low") for record in group if record[2] < low]
        outliers += [(*record, "high") for record in group if record[2] > high]
    df = create_local_df(spark, rows, SCHEMA)
    assert outliers
    assert_same_rows(box_statistics(df, "key", "value"), box_stats)
    assert_same_rows(box_outliers(df, "key", "value"), outliers)


def test_connected_components_handles_long_chain_and_star_graphs(spark, as_if_large):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "one int, other int")
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in (*range(101, 150), 199)
    ]
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize("weight", [0.25, 0.99])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(9)
    rows = [("long", step, rng.uniform(0, 100)) for step in range(3000)] + [
        ("short", 0, 4.0)
    ]
    expected = []
    for group in group_and_sort(rows):
        mean, variance = group[0][2], 0.0
        for record in group:
            residual = record[2] - mean
            mean += weight * residual
            variance = (1 - weight) * (variance + weight * residual**2)
            expected.append((*record, mean, variance**0.5))
    df = create_local_df(spark, rows, SCHEMA)
    assert_same_rows(
        add_exponential_smoothing(df, "key", "step", "value", weight), expected
    )


def test_null_filter_keeps_nan(spark):
    df = create_local_df(
        spark, [("a", 1, float("nan")), ("b", 1, None), (None, 1, 1.0)], SCHEMA
    )
    assert [record.key for record in filter_not_null(df, "key", "value").collect()] == [
        "a"
    ]


def test_drops_only_unprotected_all_null_columns(spark):
    df = create_local_df(spark, [(None, None, 1.0), (None, None, None)], SCHEMA)
    assert drop_all_null_columns(df, protected=["key"]).columns == ["key", "value"]
    assert drop_all_null_columns(df.limit(0), protected=["key"]).columns == ["key"]
