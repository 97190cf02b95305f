"""Upsert a batch of uploads into the raw rows. A re-uploaded file replaces its earlier version."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.joins import join_per_key
from weightbook.sources.folders import build_partition_filter_from_df
from weightbook.workspace import materialize

# Column holding each row's merge action, and its possible values.
MERGE_ACTION_COL = "fate"
KEPT = "kept"
REPLACED = "replaced"
ADDED = "added"


@dataclass(frozen=True)
class UploadMerge:
    """Result of merging a batch into the raw rows, split into unaffected and affected dates.

    ``touched`` holds the affected dates' existing and new rows, tagged with ``MERGE_ACTION_COL``.
    """

    untouched: DataFrame
    touched: DataFrame

    @property
    def changed(self) -> DataFrame:
        """The rows inserted or deleted by the merge."""
        return self.touched.filter(F.col(MERGE_ACTION_COL) != KEPT).drop(
            MERGE_ACTION_COL
        )

    @property
    def surviving(self) -> DataFrame:
        """The rows in the affected date partitions after the merge."""
        return self.touched.filter(F.col(MERGE_ACTION_COL) != REPLACED).drop(
            MERGE_ACTION_COL
        )

    @property
    def merged(self) -> DataFrame:
        """All rows after the merge."""
        return self.untouched.unionByName(self.surviving)

    @property
    def emptied_dates(self) -> DataFrame:
        """The date partitions left empty by the merge."""
        dates = self.touched.groupBy("date").agg(
            F.every(F.col(MERGE_ACTION_COL) == REPLACED).alias("emptied")
        )
        return dates.filter("emptied").select("date")

    def materialized(self) -> "UploadMerge":
        """Return a copy with ``touched`` materialized, so repeated reads do not rerun the join."""
        return replace(self, touched=materialize(self.touched))


def get_latest_uploads(batch: DataFrame) -> DataFrame:
    """Return the rows from the latest upload of each file."""
    latest_timestamps = batch.groupBy("object_key").agg(
        F.max("landed_at").alias("landed_at")
    )
    return join_per_key(
        batch, latest_timestamps, ["object_key", "landed_at"], "left_semi"
    )


def merge_uploads(raw: DataFrame, batch: DataFrame) -> UploadMerge:
    """Upsert the batch by object key, replacing all matching raw rows regardless of date.

    A column-pruned scan first finds the affected raw partitions. Only those are joined.
    """
    incoming_rows = materialize(get_latest_uploads(batch).select(raw.columns))
    incoming_keys = incoming_rows.select("object_key").distinct()
    replaced_files = (
        raw.select("object_key", "date")
        .distinct()
        .join(incoming_keys, "object_key", "left_semi")
    )
    is_affected = build_partition_filter_from_df(
        replaced_files.select("date").union(incoming_rows.select("date")), "date"
    )
    replacement_keys = incoming_keys.withColumn(MERGE_ACTION_COL, F.lit(REPLACED))
    existing_rows = join_per_key(
        raw.filter(is_affected), replacement_keys, ["object_key"], "left"
    ).fillna({MERGE_ACTION_COL: KEPT})
    new_rows = incoming_rows.withColumn(MERGE_ACTION_COL, F.lit(ADDED))
    return UploadMerge(raw.filter(~is_affected), existing_rows.unionByName(new_rows))
