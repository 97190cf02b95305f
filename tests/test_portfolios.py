"""Tests for holdings, missing uploads and overlaps against hand-computed or brute-force results."""

import random
from datetime import date, datetime

from tests.builders import raw_frame, row, weekdays
from tests.compare import assert_same_rows
from weightbook import schemas
from weightbook.jobs.holdings import write_holdings
from weightbook.plans import portfolios
from weightbook.sources.inputs import create_local_df

DAYS = weekdays(6)
LATER = datetime(2024, 3, 2)
HOLDINGS_SCHEMA = "portfolio_id long, code string, part double"


def register(spark, **portfolio_id_by_file):
    return create_local_df(
        spark, portfolio_id_by_file.items(), schemas.PORTFOLIO_FILES_SCHEMA
    )


def test_latest_upload_replaces_entire_portfolio(spark, sandbox):
    resent = [
        ("A", "1,5"),
        ("A", "2,5"),
        ("A", "101"),
        ("B", "n/d"),
        (None, "3"),
        ("Z", "0"),
    ]
    rows = [
        row(code, DAYS[0], part, object_key="again", landed_at=LATER)
        for code, part in resent
    ]
    rows += [row(code, DAYS[0], "9", object_key="first") for code in "ABC"]
    rows += [
        row("A", DAYS[1], "4", object_key="tie_a"),
        row("B", DAYS[1], "5", object_key="tie_b"),
    ]
    rows += [
        row("A", "latest", object_key="first"),
        row("A", DAYS[2], object_key="unassigned"),
    ]
    files_df = register(spark, first=1, again=1, tie_a=1, tie_b=1, unassigned=None)
    stale_df = raw_frame(spark, [row("X", DAYS[5], object_key="first")])
    write_holdings(stale_df, files_df, sandbox.path("h"))
    assert_same_rows(
        write_holdings(raw_frame(spark, rows * 2), files_df, sandbox.path("h")),
        [
            (1, date(2024, 1, 1), "A", 2.5, "again"),
            (1, date(2024, 1, 1), "Z", 0.0, "again"),
            (1, date(2024, 1, 2), "B", 5.0, "tie_b"),
        ],
    )


def test_missing_uploads_count_trading_days_since_first_upload(spark):
    rows = [row(None, DAYS[index], object_key="stops") for index in (1, 3, 3)]
    rows += [
        row("A", DAYS[5], object_key="starts"),
        row("A", "2024-01-06", object_key="weekend"),
    ]
    missing_df = portfolios.find_missing_uploads(
        raw_frame(spark, rows),
        register(spark, stops=1, starts=2, weekend=3, silent=4),
        create_local_df(
            spark, zip([*weekdays(9), "2024-01-32"]), schemas.TRADING_CALENDAR_SCHEMA
        ),
        as_of=date(2024, 1, 9),
    )
    expected = [(3, 2, 1), (5, 4, 1), (8, 4, 2)]
    assert_same_rows(
        missing_df, [(1, date(2024, 1, a), date(2024, 1, b), n) for a, b, n in expected]
    )


def test_nearest_portfolios_match_brute_force(spark, as_if_large):
    rng, holdings = random.Random(0), {}
    for portfolio_id in rng.sample(range(1_000), 150):
        codes = [f"RARE{rng.randrange(200)}" for _ in range(2)] + ["EVERYWHERE"]
        codes += [code for code in ("OFTEN", "ALSO") if rng.random() < 0.2]
        holdings[portfolio_id] = {
            code: rng.randrange(40) / 4 for code in codes[rng.random() < 0.1 :]
        }
    expected = []
    for portfolio_id, weights in holdings.items():
        scores = [
            (
                -sum(min(weights[code], other_weights[code]) for code in common_codes),
                other_id,
                len(common_codes),
            )
            for other_id, other_weights in holdings.items()
            if other_id != portfolio_id
            and (common_codes := weights.keys() & other_weights.keys())
        ]
        top_ranked = enumerate(sorted(scores)[:5], start=1)
        expected += [
            (portfolio_id, rank, other_id, -score, n)
            for rank, (score, other_id, n) in top_ranked
            if score
        ]
    rows = [
        (portfolio_id, *holding)
        for portfolio_id, weights in holdings.items()
        for holding in weights.items()
    ]
    assert_same_rows(
        portfolios.find_nearest_portfolios(
            create_local_df(spark, rows, HOLDINGS_SCHEMA)
        ),
        expected,
    )


def test_code_held_by_every_portfolio_does_not_cause_join_explosion(spark):
    # A full self-join would produce 400 million rows.
    holdings_df = spark.range(20_000).selectExpr(
        "id", "'EVERYWHERE'", "double(1 + pmod(hash(id), 99))"
    )
    nearest_df = portfolios.find_nearest_portfolios(
        holdings_df.toDF("portfolio_id", "code", "part")
    )
    assert nearest_df.count() == 5 * 20_000
