"""Tests for column expressions. The malformed input strings are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from weightbook.functions import parsing, paths
from weightbook.functions.notifications import form_decode
from weightbook.session import preferring
from weightbook.sources.inputs import create_local_df

CASES = {
    parsing.parse_decimal_comma: {
        "8,125": 8.125,
        "-0,25": -0.25,
        "7": 7.0,
        " 1,5 ": 1.5,
        "1.234": 1.234,
        "1,5e2": 150.0,
        "NaN": math.nan,
        "Infinity": math.inf,
        **dict.fromkeys(["1.234,56", "1,2,3", "8,125%", "n/d", "", None]),
    },
    parsing.parse_day: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-1-02", "2024-01-02 ", "2024-01-02\n", "20240102"]
        ),
        **dict.fromkeys(
            ["2024-01-02T10", "28-11-2023", "0000-01-01", "latest", "", None]
        ),
    },
    parsing.parse_quantity: {
        "4.250.000": 4_250_000,
        "1000": 1000,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["9" * 19, "1.000,00", "-", "-5", " 5", "٣", "", None]),
    },
    parsing.parse_utc_time: {
        "2023-08-01T21:00:40.352Z": datetime(2023, 8, 1, 21, 0, 40, 352_000),
        "2023-08-01T21:00:40-03:00": datetime(2023, 8, 2, 0, 0, 40),
        "2023-08-01T21:00:40": datetime(2023, 8, 1, 21, 0, 40),
        **dict.fromkeys(["2023-08-01T25:00:00Z", "2023", "now", None]),
    },
    paths.unescape_folder_value: {
        "007": "007",
        "A%2FB": "A/B",
        "%2f%2F": "//",
        "%252F": "%2F",
        "50%+%zz%2": "50%+%zz%2",
        "%E7": "ç",
        paths.HIVE_DEFAULT_PARTITION: None,
    },
    form_decode: {
        "date%3D2024-01-02/a+b%2Bc": "date=2024-01-02/a b+c",
        "a%C3%A7%C3%A3o": "ação",
        "%2541": "%41",
        "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
        **dict.fromkeys(["cut%2", "%zz", "%+1", "%C3", "%FF", None]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES)
def test_parsers_return_value_or_null_without_raising(spark, parse, ansi):
    with preferring(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_local_df(spark, zip(CASES[parse]), "text string")
        assert_same_rows(df.select("text", parse(F.col("text"))), CASES[parse].items())


def test_day_before_handles_leap_day_and_defaults_to_today(spark):
    days_back = F.datediff(F.current_date(), parsing.day_before())
    result = (
        spark.range(1).select(parsing.day_before(date(2024, 3, 1)), days_back).first()
    )
    assert tuple(result) == ("2024-02-29", 1)


def test_partition_values_and_location_round_trip(spark):
    keys = ["code", "reference_date"]
    partition_path = "code=A%2FB/reference_date=2024-01-02/"
    values = paths.partition_values(
        F.lit(f"x/{partition_path}a"), paths.partition_path_pattern(keys), keys
    )
    result = spark.range(1).select(*values).select("*", paths.partition_location(keys))
    assert tuple(result.first()) == ("A%2FB", "2024-01-02", partition_path)
