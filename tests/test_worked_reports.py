"""Tests for the series, market and audit reports against hand-computed results for nine rows.

Security A is revised by a late file, is duplicated within a file, and changes issuer. Security B
has a one-day gap, and its late row has an unparseable weight. There is no file for February 1.
"""

from datetime import date, datetime

import pytest

from tests.awkward import write_tables
from tests.builders import row
from tests.compare import assert_same_rows
from weightbook.queries.registry import QUERIES

TUE = date(2024, 1, 30)
WED = date(2024, 1, 31)
FRI = date(2024, 2, 2)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
LANDING_TIMES = {
    "tue": datetime(2024, 1, 30, 21),
    "late": datetime(2024, 2, 5),
    "wed": datetime(2024, 2, 1, 23, 59),
    "fri": datetime(2024, 2, 2, 21),
}
UPLOADS = [
    ("tue", TUE, "A", "ALFA", "60", "1.000"),
    ("tue", TUE, "B", "BETA", "40", "0"),
    ("late", TUE, "A", "ALFA", "50", "1000"),
    ("late", TUE, "B", "BETA", "n/d", "0"),
    ("wed", WED, "A", "ALFA", "50", "-"),
    ("wed", WED, "A", "ALFA", "50,0", "-"),
    ("fri", FRI, "A", "BETA", "30", "2.000"),
    ("fri", FRI, "B", None, "30", "5"),
    ("fri", FRI, None, "ALFA", None, None),
]

EXPECTED = {
    "daily_series": [
        ("A", TUE, "ALFA", "ON", 50.0, "1000", LANDING_TIMES["late"], 2),
        ("A", WED, "ALFA", "ON", 50.0, "-", LANDING_TIMES["wed"], 2),
        ("A", FRI, "BETA", "ON", 30.0, "2.000", LANDING_TIMES["fri"], 1),
        ("B", TUE, "BETA", "ON", 40.0, "0", LANDING_TIMES["tue"], 1),
        ("B", FRI, None, "ON", 30.0, "5", LANDING_TIMES["fri"], 1),
    ],
    "monthly_participation": [
        ("A", JANUARY, 2, *[50.0] * 5),
        ("A", FEBRUARY, 1, *[30.0] * 5),
        ("B", JANUARY, 1, *[40.0] * 5),
        ("B", FEBRUARY, 1, *[30.0] * 5),
    ],
    "membership_spells": [
        ("A", TUE, FRI, 3, None, True),
        ("B", TUE, TUE, 1, None, False),
        ("B", FRI, FRI, 1, 1, True),
    ],
    "filled_daily_panel": [
        ("A", TUE, 50.0, TUE, False),
        ("A", WED, 50.0, WED, False),
        ("A", FRI, 30.0, FRI, False),
        ("B", TUE, 40.0, TUE, False),
        ("B", WED, 40.0, TUE, True),
        ("B", FRI, 30.0, FRI, False),
    ],
    "quantity_changes": [("A", FRI, 2000, TUE, 1000, 2.0), ("B", FRI, 5, TUE, 0, None)],
    "security_attribute_history": [
        ("A", 1, "ALFA", "ON", TUE, FRI, 2),
        ("A", 2, "BETA", "ON", FRI, None, 1),
        ("B", 1, "BETA", "ON", TUE, None, 1),
    ],
    "daily_top_movers": [(FRI, "down", 1, "A", "BETA", 30.0, -20.0)],
    "daily_turnover": [(WED, TUE, 0, 1, 1, 20.0), (FRI, WED, 1, 0, 1, 25.0)],
    "daily_concentration": [
        (TUE, 2, 90.0, 41 / 81, 1.0),
        (WED, 1, 50.0, 1.0, 1.0),
        (FRI, 2, 60.0, 0.5, 1.0),
    ],
    "accumulated_participation": [
        ("tue", 1, "A", 60.0, 60.0),
        ("tue", 2, "B", 40.0, 100.0),
        ("late", 1, "A", 50.0, 50.0),
        ("wed", 1, "A", 50.0, 50.0),
        ("wed", 2, "A", 50.0, 100.0),
        ("fri", 1, "A", 30.0, 30.0),
        ("fri", 2, "B", 30.0, 60.0),
    ],
    "daily_quality_report": [
        (str(TUE), True, 4, 2, 2, 0, 0, 0, 1),
        (str(WED), True, 2, 1, 1, 0, 0, 0, 0),
        (str(FRI), True, 3, 1, 2, 1, 1, 1, 0),
    ],
    "repeated_key_report": [
        ("A", str(TUE), 2, 2, 2, 50.0, 60.0, True),
        ("A", str(WED), 2, 1, 1, 50.0, 50.0, False),
        ("B", str(TUE), 2, 2, 1, 40.0, 40.0, False),
    ],
    "code_ticker_conflicts": [
        ("A", "ALFA", 4, 2, 1),
        ("A", "BETA", 1, 2, 2),
        ("B", "BETA", 2, 1, 2),
    ],
    "file_weight_check": [
        ("tue", 2, 0, 100.0, True),
        ("late", 2, 1, 50.0, False),
        ("wed", 2, 0, 100.0, True),
        ("fri", 3, 1, 60.0, False),
    ],
    "arrival_lateness": [
        (TUE, 2, 1, 2, 6, LANDING_TIMES["tue"], LANDING_TIMES["late"]),
        (WED, 1, 0, 0, 1, LANDING_TIMES["wed"], LANDING_TIMES["wed"]),
        (FRI, 1, 0, 0, 0, LANDING_TIMES["fri"], LANDING_TIMES["fri"]),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rows = [
        row(code, str(day), part, asset=issuer, theoricalQty=quantity)._replace(
            object_key=object_key, landed_at=LANDING_TIMES[object_key]
        )
        for object_key, day, code, issuer, part, quantity in UPLOADS
    ]
    return write_tables(tmp_path_factory.mktemp("worked"), {"raw_snapshots": rows})


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir), EXPECTED[name])
