"""Maintenance jobs for raw data: small-file compaction and quarantine of invalid rows.

Both jobs write to new directories and fail if the target exists, so the source is never modified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.cleaning import filter_computed
from weightbook.operators.joins import join_lookup
from weightbook.operators.skew import salt
from weightbook.plans.quality import add_failed_checks
from weightbook.session import run_concurrently
from weightbook.workspace import materialize, scope

# Roughly 100 MB of Parquet.
DEFAULT_ROWS_PER_FILE = 5_000_000


def compact(
    raw_df: DataFrame, target_path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> None:
    """Write a date-partitioned copy with at most ``rows_per_file`` rows per file.

    A partition within the limit gets exactly one file. Larger ones are salted across several tasks.
    """
    if rows_per_file < 1:
        raise ValueError(f"A file must hold at least one row, not {rows_per_file}")
    # Empty and null dates share a partition. Filling nulls also lets them match on the join key.
    normalized_df = raw_df.fillna("", ["date"])
    file_count = F.ceil(F.count("*") / rows_per_file).alias("_files")
    with scope():
        file_counts_df = materialize(normalized_df.groupBy("date").agg(file_count))
        (
            join_lookup(normalized_df, file_counts_df, ["date"])
            .withColumn(
                "_file",
                F.when(F.col("_files") > 1, salt(normalized_df, F.col("_files"))),
            )
            .repartition("date", "_file")
            .select(raw_df.columns)
            .write.option("maxRecordsPerFile", rows_per_file)
            .parquet(target_path, partitionBy="date")
        )


def quarantine(raw_df: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Write valid rows unchanged to one path, and invalid rows with ``reasons`` to another."""
    checked_df = add_failed_checks(raw_df)
    valid_df = filter_computed(
        checked_df, "reasons", lambda reasons: reasons == ""
    ).drop("reasons")
    invalid_df = filter_computed(checked_df, "reasons", lambda reasons: reasons != "")
    write_tasks = {
        "accepted": lambda: valid_df.write.parquet(accepted_path),
        "rejected": lambda: invalid_df.write.parquet(rejected_path),
    }
    run_concurrently(raw_df.sparkSession, write_tasks)
