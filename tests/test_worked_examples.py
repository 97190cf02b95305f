"""Tests for reports against hand-computed results on small inputs with ties, duplicates and nulls."""

from datetime import date, datetime
from math import sqrt

import pytest

from tests.awkward import write_tables
from tests.builders import raw_frame, row
from tests.compare import assert_same_rows
from weightbook.plans import quality
from weightbook.queries import batch, charts

MONDAY = date(2024, 1, 29)
TUESDAY = date(2024, 1, 30)
LATER = datetime(2024, 3, 2)

RAW = [
    row("A/3", "2024-01-29", "1,0"),
    *[row("A/3", "2024-01-30", "4,0")] * 2,
    row("007", "2024-01-29", "2,0"),
    row("007", "2024-01-30", None),
    row("007", "2024-01-30", "6,0", asset=None),
    row("007", "latest", "9,0"),
    row("OFF3", "2024-01-29", "5,0", asset="BETA"),
    row("OFF3", "2024-01-30", "5,0", asset="BETA"),
    row(None, "2024-01-30", "7,0"),
]
INCOMING = [
    row("A/3", "2024-01-29", "4,0", landed_at=LATER),
    row(
        "007",
        "2024-01-31",
        "1,0",
        object_key="date=latest/007.parquet",
        landed_at=LATER,
    ),
    row("OFF3", "2024-01-29", "5.000", asset="BETA", landed_at=LATER),
]

# Rolling (mean, stddev) for A/3's two duplicate rows on Tuesday, over [1, 4] and [1, 4, 4].
FIRST, SECOND = (2.5, sqrt(4.5)), (3.0, sqrt(3))


def expected_band(mean: float, stddev: float) -> tuple:
    return mean, stddev, mean + stddev, mean - stddev


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    watchlist = list(zip(["A/3", "007", "A/3"]))
    tables = {
        "raw_snapshots": RAW,
        "incoming_snapshots": INCOMING,
        "watchlist": watchlist,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_participation_history(spark, data_dir):
    assert_same_rows(
        charts.participation_history(spark, data_dir),
        [
            (1, "007", MONDAY, 2.0, "ALFA"),
            (2, "A/3", MONDAY, 1.0, "ALFA"),
            (3, "A/3", TUESDAY, 4.0, "ALFA"),
            (4, "A/3", TUESDAY, 4.0, "ALFA"),
        ],
    )


def test_volatility_bands(spark, data_dir):
    assert_same_rows(
        charts.volatility_bands(spark, data_dir),
        [
            (1, "A/3", TUESDAY, "ALFA", *expected_band(*FIRST)),
            (2, "A/3", TUESDAY, "ALFA", *expected_band(*SECOND)),
        ],
    )


def test_band_outline(spark, data_dir):
    bounds = (
        expected_band(*FIRST)[2],
        expected_band(*SECOND)[2],
        expected_band(*SECOND)[3],
        expected_band(*FIRST)[3],
    )
    expected = [
        ("ALFA", vertex, TUESDAY, bound) for vertex, bound in enumerate(bounds, start=1)
    ]
    assert_same_rows(charts.band_outline(spark, data_dir), expected)


def test_previous_day_distribution(spark, data_dir):
    assert_same_rows(
        charts.previous_day_distribution(spark, data_dir),
        [(4.0, "ALFA", "A/3"), (4.0, "ALFA", "A/3"), (5.0, "BETA", "OFF3")],
    )


def test_mean_vs_volatility(spark, data_dir):
    assert_same_rows(
        charts.mean_vs_volatility(spark, data_dir),
        [(*FIRST, "ALFA"), (*SECOND, "ALFA"), (5.0, 0.0, "BETA")],
    )


def test_dashboard_from_refined_table(spark, data_dir):
    duplicate_key = ("A/3", TUESDAY, "ALFA")
    null_stats = (None,) * 4
    assert_same_rows(
        charts.dashboard_from_refined_table(spark, data_dir),
        [
            ("participation_history", 1, "007", MONDAY, "ALFA", 2.0, *null_stats),
            ("participation_history", 1, "A/3", MONDAY, "ALFA", 1.0, *null_stats),
            *[("participation_history", 3, *duplicate_key, 4.0, *null_stats)] * 2,
            *[
                ("volatility_bands", 1, *duplicate_key, None, *expected_band(*stats))
                for stats in (FIRST, SECOND)
            ],
            *[("previous_day_distribution", None, *duplicate_key, 4.0, *null_stats)]
            * 2,
            (
                "previous_day_distribution",
                None,
                "OFF3",
                TUESDAY,
                "BETA",
                5.0,
                *null_stats,
            ),
            ("mean_vs_volatility", None, *duplicate_key, None, *FIRST, None, None),
            ("mean_vs_volatility", None, *duplicate_key, None, *SECOND, None, None),
            (
                "mean_vs_volatility",
                None,
                "OFF3",
                TUESDAY,
                "BETA",
                None,
                5.0,
                0.0,
                None,
                None,
            ),
        ],
    )


def test_refresh_change_set(spark, data_dir):
    assert_same_rows(
        batch.refresh_change_set(spark, data_dir),
        [
            ("A/3", "2024-01-29", "restated", 1, 1),
            ("A/3", "2024-01-30", "restated", 2, 2),
            ("007", "2024-01-31", "added", 0, 1),
            ("007", "latest", "removed", 1, 0),
        ],
    )


def test_query_watchlist_table(spark, data_dir):
    result_df = charts.query_watchlist_table(spark, data_dir)
    assert_same_rows(
        result_df.select("code", "reference_date", "part", "mean_part_7_days", "added"),
        [
            ("A/3", "2024-01-29", 4.0, 4.0, False),
            *[("A/3", "2024-01-30", 4.0, 4.0, False)] * 2,
            ("007", "2024-01-29", 2.0, 2.0, False),
            ("007", "2024-01-30", None, 2.0, False),
            ("007", "2024-01-30", 6.0, 4.0, False),
            ("007", "2024-01-31", 1.0, 3.0, True),
        ],
    )


def test_resent_file_is_detected_despite_duplicate_rows(spark):
    files = {
        "a original": [("A", "1"), ("B", "2")],
        "b copy": [("B", "2,0"), ("A", "1"), ("A", "1")],
        "c swapped": [("A", "2"), ("B", "1"), ("B", "1")],
        "d other": [("A", "1"), ("A", "1")],
    }
    rows = [
        row(code, "1", part, object_key=key)
        for key in files
        for code, part in files[key]
    ]
    assert_same_rows(
        quality.resent_files(raw_frame(spark, rows)),
        [("1", "b copy", "a original", False), ("1", "c swapped", "a original", True)],
    )
