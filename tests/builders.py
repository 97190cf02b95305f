"""Test data builders and a pure-Python reference implementation of the refinement rules."""

import statistics
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from weightbook import schemas
from weightbook.operators.skew import MAX_GROUP_ROWS_KEY
from weightbook.sources.inputs import create_local_df

GROUP_ROWS = 20
LARGE_DATA_CONF = {
    MAX_GROUP_ROWS_KEY: str(GROUP_ROWS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class RawRow(NamedTuple):
    segment: int | None
    cod: str | None
    asset: str | None
    type: str | None
    part: str | None
    partAcum: int | None
    theoricalQty: str | None
    date: str | None
    object_key: str
    landed_at: datetime


def row(
    cod: str | None, day: str | None, part: str | float | None = "1,0", **overrides
) -> RawRow:
    """Build a raw row whose default object key is derived from its code and date."""
    weight_text = None if part is None else str(part)
    key = f"date={day}/{cod}.parquet"
    default_row = RawRow(
        None,
        cod,
        "ALFA",
        "ON",
        weight_text,
        None,
        "1.000",
        day,
        key,
        datetime(2024, 3, 1),
    )
    return default_row._replace(**overrides)


def raw_frame(spark: SparkSession, rows: Iterable[RawRow]) -> DataFrame:
    return create_local_df(spark, rows, schemas.UPLOADED_SCHEMA)


def weekdays(n_days: int, start_date: date = date(2024, 1, 1)) -> list[str]:
    days = (start_date + timedelta(offset) for offset in count())
    return list(islice((day.isoformat() for day in days if day.weekday() < 5), n_days))


def build_history(codes: Sequence[str], days: Sequence[str]) -> list[RawRow]:
    """Build one row per code and day, with weights that vary by day."""
    return [
        row(code, day, 1 + code_index + (day_index * 7) % 11 / 4)
        for code_index, code in enumerate(codes)
        for day_index, day in enumerate(days)
    ]


def list_data_files(root: str) -> dict[str, set[str]]:
    """Return the data file names in each partition directory. Any rewrite changes the names."""
    root_path = Path(urlparse(root).path)
    files_by_partition = defaultdict(set)
    for path in root_path.glob("*=*/**/*.parquet"):
        files_by_partition[str(path.parent.relative_to(root_path))].add(path.name)
    return dict(files_by_partition)


def find_rewritten_partitions(files_before: dict[str, set[str]], root: str) -> set[str]:
    """Return the partitions that are new or whose file names differ from ``files_before``."""
    return {
        partition
        for partition, names in list_data_files(root).items()
        if names != files_before.get(partition)
    }


def nulls_first(values: Iterable) -> tuple:
    return tuple((value is not None, value) for value in values)


def compute_window_statistics(window_values: Iterable[float | None]) -> tuple:
    values = [value for value in window_values if value is not None]
    if not values:
        return (None,) * 5
    stddev = statistics.stdev(values) if len(values) > 1 else None
    mean = statistics.fmean(values)
    median = statistics.median_low(values)
    return mean, median, stddev, max(values), min(values)


def parse_weight(text: str | None) -> float | None:
    try:
        return float((text or "").replace(",", "."))
    except ValueError:
        return None


def compute_expected_refined(rows: Sequence[RawRow]) -> list[tuple]:
    """Compute the expected refined rows, in the column order of ``schemas.REFINED_SCHEMA``."""
    initial_date = min((raw.date for raw in rows if raw.date is not None), default=None)
    records_by_code, refined = defaultdict(list), []
    for raw in rows:
        if raw.cod is not None:
            record = (
                raw.date,
                parse_weight(raw.part),
                raw.asset,
                raw.type,
                raw.theoricalQty,
            )
            records_by_code[raw.cod].append(record)
    for code, records in records_by_code.items():
        records.sort(key=nulls_first)
        for index, (day, weight, ticker, share_type, quantity) in enumerate(records):
            stats = compute_window_statistics(
                record[1] for record in records[max(index - 6, 0) : index + 1]
            )
            if day is not None:
                refined.append(
                    (
                        code,
                        day,
                        ticker,
                        share_type,
                        weight,
                        quantity,
                        initial_date,
                        *stats,
                    )
                )
    return refined
