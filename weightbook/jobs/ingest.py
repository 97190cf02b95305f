"""Ingest job: merge a batch of new, late-arriving and corrected uploads into the tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.jobs.incremental import update_refined
from weightbook.plans.uploads import merge_uploads
from weightbook.sources.catalog import ExternalTable, overwrite_with_no_rows
from weightbook.sources.folders import PartitionedDataset
from weightbook.workspace import materialize, scope


def ingest(
    raw: PartitionedDataset, batch: DataFrame, refined: ExternalTable | None = None
) -> None:
    """Merge the batch into the raw dataset, rewriting only the affected date partitions.

    If given, ``refined`` is updated first, because a rerun can only identify the rows that the
    batch replaces before the raw partitions are rewritten.
    """
    raw.finish_interrupted_rewrite()
    # Empty and null dates share a directory, so they must be treated as one partition.
    batch = batch.withColumn("date", F.nullif("date", F.lit("")))
    with scope():
        merge_result = merge_uploads(raw.read(), batch)
        if refined:
            merge_result = merge_result.materialized()
            update_refined(refined, merge_result.merged, merge_result.changed)
        emptied_dates_df = materialize(merge_result.emptied_dates)
        raw.rewrite_partitions(merge_result.surviving)
        overwrite_with_no_rows(raw, emptied_dates_df)
