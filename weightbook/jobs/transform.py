"""Transform job: refine the raw rows and overwrite the refined dataset."""

import logging
from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weightbook import schemas
from weightbook.jobs.state import RefinedState, write_state
from weightbook.operators.cleaning import MissingColumnsError, require_columns
from weightbook.operators.rolling import ORDINAL_COL
from weightbook.plans.refine import REQUIRED_COLUMNS, RawProfile, profile, refine
from weightbook.sources.folders import PartitionedDataset, read_partitioned
from weightbook.sources.tables import get_refined_dataset
from weightbook.workspace import scope

log = logging.getLogger(__name__)


def transform(raw_df: DataFrame, refined: PartitionedDataset) -> bool:
    """Overwrite the refined dataset, or leave it unchanged and return False if no row is refinable.

    The files also contain ``ORDINAL_COL``, which orders duplicate rows and is not part of the
    table schema.
    """
    raw_profile = profile(raw_df)
    if not raw_profile.has_refinable_rows:
        log.warning(
            "No raw row has both a code and a date; %s stays as it is", refined.root
        )
        return False
    with scope():
        pruned_df = raw_df.drop(*raw_profile.empty_columns)
        refined_df = refine(pruned_df, F.lit(raw_profile.initial_date), [ORDINAL_COL])
        refined.replace(
            refined_df,
            gather=needs_date_repartition(
                refined, raw_profile, raw_profile.refined_dates
            ),
        )
    write_state(refined, RefinedState(raw_profile))
    log.info("Rewrote %s", refined.root)
    return True


def needs_date_repartition(
    refined: PartitionedDataset, raw_profile: RawProfile, dates: Collection[str]
) -> bool:
    """Return whether writing these dates needs a second shuffle to avoid small files."""
    row_count = sum(raw_profile.dates[date].coded_rows for date in dates)
    return tuple(refined.keys) != schemas.PARTITION_BY_DATE or refined.needs_gathering(
        row_count, len(dates)
    )


def transform_files(
    spark: SparkSession,
    source: str,
    target: str,
    partition_cols: Sequence[str] = schemas.PARTITION_BY_CODE_AND_DATE,
) -> bool:
    """Run ``transform`` from a source path to a target path, without a catalog."""
    _require_columns_in_every_file(spark, source)
    raw_df = read_partitioned(spark, source, schemas.RAW_SCHEMA)
    return transform(raw_df, get_refined_dataset(spark, target, partition_cols))


def _require_columns_in_every_file(spark: SparkSession, source: str) -> None:
    """Raise ``MissingColumnsError`` if any source file is missing a required column.

    Reading with the declared schema would silently fill a missing column with nulls. Spark uses
    the column's default value instead if it has one, so this sets a sentinel default and filters
    on it. Files that have the columns are skipped based on their statistics and dictionaries.
    """
    require_columns(read_partitioned(spark, source), REQUIRED_COLUMNS)
    sentinel = uuid4().hex
    default_metadata = {"EXISTS_DEFAULT": f"'{sentinel}'"}
    fields = [
        StructField(name, StringType(), metadata=default_metadata)
        for name in REQUIRED_COLUMNS
    ]
    df = read_partitioned(spark, source, StructType(fields)).select(
        "*", "_metadata.file_path"
    )
    has_missing_column = " OR ".join(
        f"{name} = '{sentinel}'" for name in REQUIRED_COLUMNS
    )
    if invalid_row := df.filter(has_missing_column).first():
        missing = ", ".join(
            name for name in REQUIRED_COLUMNS if invalid_row[name] == sentinel
        )
        raise MissingColumnsError(f"{invalid_row.file_path} lacks {missing}")
