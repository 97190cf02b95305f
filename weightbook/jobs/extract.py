"""Extract job: register the uploaded date partitions in the raw table."""

from pyspark.sql import DataFrame

from weightbook.functions.paths import partition_location
from weightbook.plans.storage import extract_raw_partitions
from weightbook.sources.catalog import ExternalTable


def extract(table: ExternalTable, listing_df: DataFrame | None = None) -> DataFrame:
    """Create the raw table if needed, then register and return its new date partitions.

    ``listing_df`` is a storage inventory of the root. If omitted, the root is listed. Existing
    partitions keep their location, and no data files are modified.
    """
    objects_df = table.folder.list_objects() if listing_df is None else listing_df
    return register_dates(table, extract_raw_partitions(objects_df))


def register_dates(table: ExternalTable, dates_df: DataFrame) -> DataFrame:
    """Register and return new partitions like ``extract``, but for the given dates."""
    table.declare()
    partitions_df = dates_df.withColumn(
        "location", partition_location(table.folder.keys)
    )
    new_partitions_df = partitions_df.join(table.partitions(), "date", "left_anti")
    table.add_partitions(new_partitions_df).raise_if_incomplete()
    return new_partitions_df
