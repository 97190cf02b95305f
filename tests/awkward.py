"""A full set of input tables covering dirty data and edge cases in a few hundred rows.

All content is synthetic, including the corrupted text. The data is skewed: one security accounts
for a third of the raw rows, many of them exact duplicates in a single file.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import RawRow, row, weekdays
from weightbook.sources.inputs import INPUT_SCHEMAS, get_table_path

DAYS = weekdays(47, date(2023, 11, 27))
NOON = datetime(2024, 1, 30, 12)

# The last two sort one way by code point and the other way in UTF-16.
_TICKER_CODES = ("AAA3", "AAA4", "007", "A/B", "", None, "Ａ", "\U0001f4c8")
_ISSUERS = {"AAA3": "ALFA", "AAA4": "ALFA", "007": "BETA", "A/B": "AÇO", "HOT3": "HOT"}
_INVALID_DATES = (
    None,
    "",
    "latest",
    "2024-01-1",
    "2023-12-32",
    "20240105",
    "0000-01-01",
)
_EDGE_CASE_WEIGHTS = (
    None,
    "",
    "n/d",
    "1.234,5",
    " 2,5 ",
    "-0,0",
    "-3,5",
    "8125",
    "1,5e1",
    "100",
)
_QUANTITIES = ("1.000", "1000", "2.000", "0", "-", "1.000,00", None, "1" * 19)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables as Parquet; any missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [dict(zip(schema.names, values)) for values in tables.get(name, ())]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, get_table_path(str(data_dir), name))
    return str(data_dir)


def build_edge_case_tables() -> dict[str, Sequence[Sequence]]:
    return {
        "raw_snapshots": build_raw_rows(),
        "incoming_snapshots": _build_incoming_rows(),
        "raw_objects": _build_listing(_RAW_SIZES),
        "refined_objects": _build_listing(_REFINED_SIZES),
        "raw_partitions": [
            ("2024-01-02", "old/date=2024-01-02/", NOON),
            ("9", "date=9/", NOON),
        ],
        "refined_partitions": [
            ("007", "2024-01-02", "code=007/reference_date=2024-01-02/", NOON),
            ("A%2FB", "2024-01-02", "old/code=A%2FB/reference_date=2024-01-02/", NOON),
            ("GONE3", "2024-01-02", "code=GONE3/reference_date=2024-01-02/", NOON),
        ],
        "arrival_events": _build_deliveries(),
        "watchlist": list(
            zip(("AAA3", "AAA4", "AAA3", "007", "A/B", "HOT3", "", "NONE3"))
        ),
        "portfolio_files": _build_portfolio_registry(),
        "trading_calendar": list(
            zip((*DAYS[1:], "2024-01-31", "2024-02-01", *_INVALID_DATES[1:]))
        ),
    }


def _build_portfolio_registry() -> list[tuple]:
    """Randomly assign most files to 12 portfolios, so each has gaps and several files per day."""
    rng = random.Random(3)
    keys = {
        record.object_key for record in (*build_raw_rows(), *_build_incoming_rows())
    }
    registered_keys = [key for key in sorted(keys) if rng.random() < 0.95]
    return [(key, rng.choice([None, *range(12)])) for key in registered_keys] + [
        ("never landed", 99)
    ]


def build_raw_rows() -> list[RawRow]:
    rng = random.Random(7)

    def make_noisy_row(code: str | None, day: str | None) -> RawRow:
        trade_date = (
            datetime.fromisoformat(day) if day in DAYS else datetime(2023, 11, 28)
        )
        portfolio = rng.randrange(3)
        delay = timedelta(rng.choice((0, 0, 0, 1, 2, 9)), hours=21)
        weight = f"{rng.uniform(0, 30):.3f}".replace(".", ",")
        return row(
            code,
            day,
            rng.choice(_EDGE_CASE_WEIGHTS) if rng.random() < 0.12 else weight,
            asset=(
                rng.choice((None, "", " ", "BETA"))
                if rng.random() < 0.1
                else _ISSUERS.get(code)
            ),
            type=rng.choice(("ON",) * 8 + ("ON ED", None)),
            theoricalQty=rng.choice(_QUANTITIES),
            object_key=f"date={day}/portfolio {portfolio}.parquet",
            landed_at=min(trade_date + delay, NOON + timedelta(hours=10)),
        )

    rows = [
        make_noisy_row(code, day)
        for code in _TICKER_CODES
        for day in DAYS
        if rng.random() < 0.95
    ]
    rows += [make_noisy_row("HOT3", day) for day in DAYS for _ in range(3)]
    rows += [row("HOT3", DAYS[-1], "5,0", asset="HOT", landed_at=NOON)] * 90
    rows += [
        make_noisy_row("PAUSE3", day) for day in (*DAYS[:8], *DAYS[33:35], DAYS[-1])
    ]
    rows += [
        make_noisy_row(code, day)
        for code in ("aaa3", "AAA3 ", "NEW3")
        for day in DAYS[-2:]
    ]
    rows += [
        make_noisy_row(code, day)
        for code in ("AAA3", "HOT3", "NEW3", None)
        for day in _INVALID_DATES
    ]
    rows += [row("FLAT3", day, "0,1", asset="FLAT", landed_at=NOON) for day in DAYS]
    rows += [
        row("FLAT3", DAYS[3], weight, object_key=f"again {weight}")
        for weight in ("0.10", "0,2")
    ]
    rows += rng.sample(rows, 25)
    rng.shuffle(rows)
    return rows


def _build_incoming_rows() -> list[RawRow]:
    first_arrival = datetime(2024, 1, 31, 20)
    second_arrival = datetime(2024, 1, 31, 21)
    corrected_key = f"date={DAYS[32]}/portfolio 0.parquet"
    return [
        *(
            row(code, "2024-01-31", "4,5", landed_at=second_arrival)
            for code in (*_TICKER_CODES, "HOT3")
        ),
        row("AAA3", DAYS[32], "9,9", object_key=corrected_key, landed_at=first_arrival),
        row(
            "AAA4", DAYS[32], "7,7", object_key=corrected_key, landed_at=second_arrival
        ),
        row("PAUSE3", DAYS[5], "3,3", landed_at=first_arrival),
        row("007", None, "6,6", landed_at=first_arrival),
        row("FLAT3", DAYS[20], "0,1", asset="FLAT", landed_at=first_arrival),
        # Overwrite every file in one date partition with rows for a different date.
        *(
            row("A/B", DAYS[34], n, object_key=f"date=latest/portfolio {n}.parquet")
            for n in "012"
        ),
    ]


_RAW_SIZES = {
    "date=2024-01-02/a.parquet": 9,
    "date=2024-01-02/ação b+c.parquet": 9,
    "date=2024-01-03/": 0,
    "date=2024-01-04/_SUCCESS": 0,
    "date=2024-01-04/.a.parquet.crc": 9,
    "date=2024-01-04/empty.parquet": 0,
    "date=2024-01-04/a.csv": 9,
    "date=2024-01-04/sub/a.parquet": 9,
    "date=2024-02-30/a.parquet": 9,
    "archive/date=2024-01-05/date=2024-01-08/a.parquet": 9,
    "backup/update=3/a.parquet": 9,
    "date=latest/a.parquet": 9,
    "DATE=2024-01-09/a.parquet": 9,
    "date=/a.parquet": 9,
    "readme": 9,
}

_REFINED_SIZES = {
    "code=007/reference_date=2024-01-02/a.parquet": 5,
    "code=007/reference_date=2024-01-02/b.parquet": 7,
    "code=007/reference_date=2024-01-03/a.parquet": 5,
    "code=A%2FB/reference_date=2024-01-02/a.parquet": 5,
    "code=100%25%2541%zz+/reference_date=2024-01-02/a.parquet": 5,
    "code=O'HARA ${x}/reference_date=2024-01-02/a.parquet": 5,
    "code=__HIVE_DEFAULT_PARTITION__/reference_date=2024-01-02/a.parquet": 5,
    "code=GONE3/reference_date=2024-01-02/empty.parquet": 0,
    "code=GONE3/reference_date=2024-01-02/_hidden": 5,
    "_temporary/0/code=TMP3/reference_date=2024-01-02/a.parquet": 5,
    "exports/barcode=1/reference_date=2/a.parquet": 5,
    "reference_date=2024-01-02/code=007/a.parquet": 5,
    "_SUCCESS": 0,
}


def _build_listing(sizes: Mapping[str, int]) -> list[tuple]:
    return [(key, size, NOON, "tag1") for key, size in sizes.items()]


def build_notification_body(*objects: Mapping) -> str:
    """Build an S3 event notification body with one record per object."""
    event = {"eventName": "ObjectCreated:Put", "eventTime": "2024-01-30T12:00:00.352Z"}
    return json.dumps(
        {"Records": [{**event, "s3": {"object": obj}} for obj in objects]}
    )


def _build_deliveries() -> list[tuple]:
    first_obj, second_obj = (
        {"key": quote_plus(key), "size": 9} for key in list(_RAW_SIZES)[:2]
    )
    bodies = [
        *[build_notification_body({**first_obj, "eTag": "tag1"})] * 30,
        build_notification_body(
            {**first_obj, "eTag": "tag0"}, {**second_obj, "eTag": "tag0"}, second_obj
        ),
        build_notification_body(
            {"key": "gone.parquet"}, {"key": "cut%2"}, {"key": "bad%FF"}, {}
        ),
        build_notification_body(first_obj)[:-9],
        build_notification_body(first_obj) + " and more",
        build_notification_body(),
        '{"Event": "Test"}',
        "[]",
        "null",
        "",
    ]
    gap_seconds = (0, 300, 300.000001, 1, 599, 299, 86400)
    delivered_at = NOON
    deliveries = []
    for index, body in enumerate(bodies):
        delivered_at += timedelta(seconds=gap_seconds[index % len(gap_seconds)])
        deliveries.append((1000 - index, delivered_at, body))
    return deliveries
