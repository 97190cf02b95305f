"""Tests for table creation, partition registration and the ETL pipeline."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    list_data_files,
    build_history,
    raw_frame,
    compute_expected_refined,
    row,
    weekdays,
)
from tests.compare import assert_same_rows
from tests.faults import stopping_at
from weightbook import schemas
from weightbook.jobs import refresh as refresh_job
from weightbook.jobs.extract import extract
from weightbook.jobs.load import load, repair_partitions
from weightbook.jobs.refresh import refresh
from weightbook.jobs.transform import transform
from weightbook.sources import filesystem
from weightbook.sources.inputs import create_local_df
from weightbook.sources.partition_lists import PartitionRegistry
from weightbook.sources.tables import get_raw_dataset

OLD_TIMESTAMP = datetime(2020, 1, 1)


def make_listing(spark, keys):
    return create_local_df(
        spark,
        [(key, 9, OLD_TIMESTAMP, "tag") for key in keys],
        schemas.OBJECT_LISTING_SCHEMA,
    )


def intercept_add_partitions(spark, monkeypatch, on_request) -> None:
    original_sql = spark.sql

    def patched_sql(statement: str):
        if "ADD IF NOT EXISTS" in statement:
            on_request(statement)
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", patched_sql)


def test_extract_registers_only_dates_of_digits_and_hyphens(spark, sandbox):
    table = sandbox.raw_table()
    rows = [
        row("AAA3", day) for day in ("2024-01-02", "2024-13-45", "007", "latest", None)
    ]
    table.folder.append(raw_frame(spark, rows))
    table.folder.append(raw_frame(spark, rows[:1]))
    files_before = list_data_files(table.folder.root)
    assert extract(table).count() == 3
    assert_same_rows(table.read(), [record[:8] for record in (rows[0], *rows[:3])])
    assert extract(table).isEmpty()
    assert list_data_files(table.folder.root) == files_before


def test_extract_registers_partitions_in_batches_of_100(spark, sandbox, monkeypatch):
    table = sandbox.raw_table()
    days = weekdays(101)
    batch_sizes = []
    intercept_add_partitions(
        spark, monkeypatch, lambda sql: batch_sizes.append(sql.count("PARTITION ("))
    )
    extract(table, make_listing(spark, [f"date={day}/a.parquet" for day in days]))
    assert batch_sizes == [100, 1]
    assert_same_rows(table.partitions(), zip(days))


def test_preserves_existing_table_definition_and_partition_location(spark, sandbox):
    table = sandbox.raw_table()
    table.folder.append(raw_frame(spark, [row("NEW3", "1")]))
    get_raw_dataset(spark, f"{table.folder.root}/old").append(
        raw_frame(spark, [row("OLD3", "1")])
    )
    table.declare()
    table.add_partitions(
        create_local_df(spark, [("1", "old/date=1/")], "date string, location string")
    )
    extract(table)
    replace(table, folder=get_raw_dataset(spark, sandbox.path("elsewhere"))).declare()
    assert [record.cod for record in table.read().collect()] == ["OLD3"]


def test_load_registers_thousands_of_partitions_in_batches(spark, sandbox, monkeypatch):
    table = sandbox.refined_table(schemas.PARTITION_BY_CODE_AND_DATE)
    batch_sizes = []
    partitions = [(f"C{number}", day) for number in range(3) for day in weekdays(1_700)]
    listing = make_listing(
        spark, [f"code={code}/reference_date={day}/a" for code, day in partitions]
    )
    intercept_add_partitions(
        spark, monkeypatch, lambda sql: batch_sizes.append(sql.count("PARTITION ("))
    )
    load(table, listing).raise_if_incomplete()
    assert_same_rows(table.partitions(), partitions)
    assert max(batch_sizes) == 100


def test_load_creates_partition_directories_before_registration(
    spark, sandbox, monkeypatch
):
    table = sandbox.refined_table(schemas.PARTITION_BY_CODE_AND_DATE)
    dirs_exist = []
    partition_dirs = [
        f"code={code}/reference_date=1" for code in ("007", "A%2FB", "A B")
    ]

    def record_dir_existence(statement):
        dirs_exist.extend(
            filesystem.exists(spark, f"{table.folder.root}/{path}")
            for path in partition_dirs
        )

    intercept_add_partitions(spark, monkeypatch, record_dir_existence)
    load(
        table, make_listing(spark, [f"{path}/a" for path in partition_dirs])
    ).raise_if_incomplete()
    assert dirs_exist == [True] * 3
    assert len(list(filesystem.iter_child_names(spark, table.folder.root))) == 3


def test_load_registers_codes_with_special_characters(spark, sandbox):
    table = sandbox.refined_table(schemas.PARTITION_BY_CODE_AND_DATE)
    rows = build_history(["007", "A/B", "O'HARA ${x}\\", "50% +", "AÇO3 "], weekdays(2))
    transform(raw_frame(spark, rows), table.folder)
    assert not load(table).refused
    assert_same_rows(table.read(), compute_expected_refined(rows))


def test_load_reports_failed_batch_and_continues(spark, sandbox, monkeypatch):
    table = sandbox.refined_table(schemas.PARTITION_BY_CODE_AND_DATE)
    registry = PartitionRegistry(spark, sandbox.path("list"))
    listing = make_listing(
        spark, [f"code=A/reference_date={day}/a" for day in weekdays(120)]
    )
    failures = [AnalysisException("The catalog is busy")]

    def fail_once(statement):
        if failures and statement.count("PARTITION (") == 100:
            raise failures.pop()

    intercept_add_partitions(spark, monkeypatch, fail_once)
    result = load(table, listing, registry)
    assert table.partitions().count() == registry.read().count() == 20
    with pytest.raises(RuntimeError, match="100 partitions .* busy"):
        result.raise_if_incomplete()

    load(table, listing, registry).raise_if_incomplete()
    assert table.partitions().count() == registry.read().count() == 120


def test_repair_updates_registry_and_catalog_without_modifying_data_files(
    spark, sandbox
):
    table = sandbox.refined_table(schemas.PARTITION_BY_CODE_AND_DATE)
    rows = build_history(["KEEP3", "MOVE3", "ADD3"], ["1"])
    transform(raw_frame(spark, rows), table.folder)
    files_before = list_data_files(table.folder.root)
    prefixes = {"KEEP3": "", "MOVE3": "old/", "DROP3": ""}
    entries = [
        (code, "1", f"{prefix}code={code}/reference_date=1/", OLD_TIMESTAMP)
        for code, prefix in prefixes.items()
    ]
    registry = PartitionRegistry(spark, sandbox.path("list"))
    registry.replace(create_local_df(spark, entries, schemas.REFINED_PARTITIONS_SCHEMA))
    table.declare()
    table.add_partitions(registry.read())

    repairs = repair_partitions(table.folder.list_objects(), registry, table)

    expected_actions = {
        "KEEP3": "keep",
        "MOVE3": "relocate",
        "ADD3": "add",
        "DROP3": "drop",
    }
    assert_same_rows(repairs.select("code", "action"), expected_actions.items())
    has_old_timestamp = registry.read().selectExpr("code", "year(registered_at) = 2020")
    assert_same_rows(
        has_old_timestamp, [("KEEP3", True), ("MOVE3", False), ("ADD3", False)]
    )
    assert_same_rows(table.read(), compute_expected_refined(rows))
    assert list_data_files(table.folder.root) == files_before


def test_refresh_drops_security_removed_from_raw_data(spark, sandbox):
    raw = sandbox.raw_table()
    refined = sandbox.refined_table(schemas.PARTITION_BY_CODE_AND_DATE)
    rows = build_history(["007", "A/B"], weekdays(2))
    raw.folder.replace(raw_frame(spark, [*rows, row("GONE3", "2024-01-02")]))
    refresh(raw, refined)
    raw.folder.replace(
        raw_frame(spark, [*rows, row("007", "latest"), row("007", None)])
    )
    refresh(raw, refined)
    assert_same_rows(refined.read(), compute_expected_refined(rows))
    assert (
        refined.partitions().count() == len(list_data_files(refined.folder.root)) == 4
    )


@pytest.mark.parametrize("stage", ["extract", "transform", "reload"])
def test_refresh_aborts_on_stage_failure_and_can_be_rerun(spark, sandbox, stage):
    raw = sandbox.raw_table()
    refined = sandbox.refined_table()
    rows = build_history(["AAA3"], weekdays(3))
    raw.folder.append(raw_frame(spark, rows))
    with stopping_at(refresh_job, stage):
        refresh(raw, refined)
    assert not refined.exists()
    refresh(raw, refined)
    assert_same_rows(refined.read(), compute_expected_refined(rows))
