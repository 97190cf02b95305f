"""End-to-end tests for each CLI command, from arguments to output files and tables."""

import os
from uuid import uuid4

import pytest

from tests.builders import (
    build_history,
    raw_frame,
    compute_expected_refined,
    row,
    weekdays,
)
from tests.compare import assert_matches_sql, assert_same_rows
from weightbook import schemas
from weightbook.cli import main
from weightbook.jobs.versions import VersionedTable
from weightbook.sources.tables import get_raw_dataset, get_refined_dataset
from weightbook.streaming.summaries import DailyTotals

DAYS = weekdays(3)
ROWS = build_history(["PETR4", "007"], DAYS)
MISSING_DATE_ROW = row("PETR4", None, "99,0")
EXPECTED_REFINED = compute_expected_refined(ROWS)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> str:
    """Create a raw root with a misplaced file. Return its relative path, which contains a space."""
    root = tmp_path_factory.mktemp("raw uploads")
    get_raw_dataset(spark, str(root)).append(
        raw_frame(spark, ROWS).select(schemas.RAW_SCHEMA.names)
    )
    raw_frame(spark, [MISSING_DATE_ROW]).drop("date").write.parquet(str(root / "misc"))
    return os.path.relpath(root)


@pytest.fixture
def database() -> str:
    return f"test_{uuid4().hex}"


def run(command: str, **options: object) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def assert_table_is_refined(spark, database: str) -> None:
    refined_df = spark.table(f"{database}.snapshots_refined")
    assert_same_rows(refined_df.select(schemas.REFINED_SCHEMA.names), EXPECTED_REFINED)


def test_extract_transform_load_then_repair(spark, raw, database, tmp_path, capsys):
    refined = tmp_path / "refined"
    partition_list = tmp_path / "entries"
    run("extract", raw=raw, database=database)
    run("transform", raw=raw, refined=refined)
    run("load", refined=refined, database=database, partition_list=partition_list)
    run("repair", refined=refined, database=database, partition_list=partition_list)
    assert spark.table(f"{database}.snapshots").count() == len(ROWS)
    assert_table_is_refined(spark, database)
    assert "|keep|6|" in capsys.readouterr().out.replace(" ", "")


def test_refresh_then_publish(spark, raw, database, tmp_path):
    table_options = {
        "refined": tmp_path / "refined",
        "database": database,
        "layout": "date",
    }
    run("refresh", raw=raw, **table_options)
    run("publish", target=tmp_path / "charts", as_of="2024-01-04", **table_options)
    assert_table_is_refined(spark, database)
    history_df = spark.read.parquet(str(tmp_path / "charts" / "participation_history"))
    assert_same_rows(
        history_df.select("position", "code"), [(n, "PETR4") for n in (1, 2, 3)]
    )


def test_watch(spark, raw, database, tmp_path):
    run(
        "watch",
        raw=raw,
        refined=tmp_path / "out",
        progress=tmp_path / "log",
        database=database,
    )
    assert_table_is_refined(spark, database)


def test_backfill(spark, raw, database, tmp_path):
    run(
        "backfill",
        raw=raw,
        refined=tmp_path,
        first=DAYS[0],
        last=DAYS[-1],
        database=database,
    )
    assert_table_is_refined(spark, database)


def test_ingest_into_new_tables(spark, database, tmp_path):
    paths = {name: tmp_path / name for name in ("batch", "uploads", "refined")}
    raw_frame(spark, ROWS).write.parquet(str(paths["batch"]))
    run("ingest", database=database, **paths)
    assert_table_is_refined(spark, database)


def test_refresh_version(spark, raw, database, tmp_path):
    run("refresh-version", raw=raw, target=tmp_path, database=database)
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), EXPECTED_REFINED)


def test_export(spark, raw, database, tmp_path):
    run("export", raw=raw, target=tmp_path, watchlist="007", database=database)
    expected = [record for record in EXPECTED_REFINED if record[0] == "007"]
    assert_same_rows(get_refined_dataset(spark, str(tmp_path)).read(), expected)


def test_serve_then_chart(spark, raw, database, tmp_path):
    table_options = {"database": database, "refined_table": "watched"}
    run("serve", raw=raw, refined=tmp_path / "watched", **table_options)
    run("charts", target=tmp_path / "rows", as_of="2024-01-04", **table_options)
    counts_df = (
        spark.read.parquet(str(tmp_path / "rows")).groupBy("chart", "code").count()
    )
    assert sorted(record[1:] for record in counts_df.collect()) == [
        ("PETR4", n) for n in (1, 1, 2, 3)
    ]


def test_holdings(spark, raw, tmp_path):
    files_df = (
        get_raw_dataset(spark, raw)
        .list_objects()
        .selectExpr("object_key", "7L AS portfolio_id")
    )
    files_df.write.parquet(str(tmp_path / "register"))
    run("holdings", raw=raw, register=tmp_path / "register", target=tmp_path / "held")
    assert spark.read.parquet(str(tmp_path / "held")).count() == len(ROWS)


def test_transform_files(spark, raw, tmp_path):
    run("transform-files", source=raw, refined=tmp_path)
    assert_same_rows(get_refined_dataset(spark, str(tmp_path)).read(), EXPECTED_REFINED)


def test_compact(spark, raw, tmp_path):
    run("compact", raw=raw, target=tmp_path / "copy")
    compacted_df = get_raw_dataset(spark, str(tmp_path / "copy")).read()
    assert_same_rows(compacted_df, [record[:8] for record in (*ROWS, MISSING_DATE_ROW)])


def test_quarantine(spark, raw, tmp_path):
    run("quarantine", raw=raw, target=tmp_path)
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == len(ROWS)
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert_same_rows(
        rejected_df.select("part", "reasons"), [(MISSING_DATE_ROW.part, "no_date")]
    )


def test_follow(spark, raw, tmp_path):
    run(
        "follow",
        summary="totals",
        source=raw,
        target=tmp_path / "out",
        progress=tmp_path / "log",
    )
    totals_df = DailyTotals(spark, str(tmp_path / "out")).read()
    assert [day.code_count for day in totals_df.collect()] == [2, 2, 2]


def test_query(spark, sample_dir, tmp_path):
    run("query", name="stray_raw_files", data=sample_dir, target=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), "stray_raw_files", sample_dir
    )


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        run("refresh", raw="anywhere")
    assert "required: --refined" in capsys.readouterr().err
