"""Lock-free concurrent table refreshes, within one application or across several.

Each refresh writes to its own directory, then publishes it by creating an empty marker file named
after the data's as-of timestamp. Readers use the latest marker. A marker is created only once its
directory is complete, and an older refresh that finishes late still sorts before newer ones, so
readers always see a complete snapshot and never regress to older data.

Refreshes that start from the same raw rows can share a base snapshot, which is refined once. Each
version then stores only the changed series, from their earliest change onward, and reads all other
rows from the base.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.functions.paths import HIVE_DEFAULT_PARTITION
from weightbook.jobs.state import read_state
from weightbook.jobs.transform import needs_date_repartition, transform
from weightbook.plans.cuts import (
    CHANGED_SINCE_COL,
    ChangeCutoffs,
    compute_change_cutoffs,
)
from weightbook.plans.ranges import refine_since
from weightbook.plans.refine import profile
from weightbook.sources import filesystem
from weightbook.sources.folders import PartitionedDataset
from weightbook.sources.inputs import create_local_df
from weightbook.sources.tables import get_refined_dataset, restore_empty_keys
from weightbook.workspace import scope

_ORIGIN_FILE = "_base/origin.json"
_CUTS_DIR = "_base/cuts"


@dataclass(frozen=True)
class ChangeSet:
    """The ``cod`` and ``date`` of all raw ``rows`` added or removed since ``base`` was created."""

    base: str
    rows: DataFrame


@dataclass(frozen=True)
class VersionedTable:
    """A refined table with immutable published versions, so long-running reads are safe."""

    spark: SparkSession
    root: str
    layout: Sequence[str] = schemas.PARTITION_BY_DATE

    def versions(self) -> list[str]:
        """List the published versions by as-of timestamp, oldest first."""
        return sorted(filesystem.iter_child_names(self.spark, f"{self.root}/published"))

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none is published."""
        versions = self.versions()
        if not versions:
            return create_local_df(self.spark, [], schemas.REFINED_SCHEMA)
        folder = get_refined_dataset(
            self.spark, f"{self.root}/versions/{versions[-1]}", self.layout
        )
        version_df = restore_empty_keys(folder.read())
        if origin := filesystem.read_text(self.spark, f"{folder.root}/{_ORIGIN_FILE}"):
            return version_df.unionByName(self._inherited(folder, **json.loads(origin)))
        return version_df

    def add_base(self, raw: DataFrame) -> str:
        """Refine raw rows into an unpublished base for later refreshes and return its name."""
        location, cleanup = filesystem.create_temp_dir(
            self.spark, f"{self.root}/bases", "base", remove_on_exit=False
        )
        try:
            transform(
                raw,
                get_refined_dataset(self.spark, location, schemas.PARTITION_BY_DATE),
            )
        except BaseException:
            cleanup()
            raise
        return location.rpartition("/")[2]

    def refresh(
        self,
        read_raw: Callable[[], DataFrame],
        as_of: datetime,
        changes: ChangeSet | None = None,
    ) -> bool:
        """Refine the raw rows as of a UTC timestamp and return whether they were published.

        Only a published version can supersede a refresh, because a newer refresh that is still
        running may fail or be killed. A superseded or failed refresh deletes its output.
        With ``changes``, the result is the same, but unchanged rows are shared with a base.
        """
        timestamp = f"{as_of:%Y%m%dT%H%M%S%f}"
        if self._live_stamp() >= timestamp:
            return False
        location, cleanup = filesystem.create_temp_dir(
            self.spark, f"{self.root}/versions", timestamp, remove_on_exit=False
        )
        folder = get_refined_dataset(self.spark, location, self.layout)
        should_publish = False
        try:
            with scope():
                raw = read_raw()
                written = (
                    self._extend(raw, folder, changes)
                    if changes
                    else transform(raw, folder)
                )
            should_publish = written and self._live_stamp() < timestamp
        finally:
            if not should_publish:
                cleanup()
        if should_publish:
            filesystem.touch(
                self.spark, f"{self.root}/published/{location.rpartition('/')[2]}"
            )
        return should_publish

    def _extend(
        self, raw: DataFrame, folder: PartitionedDataset, changes: ChangeSet
    ) -> bool:
        """Run an incremental ``transform`` that skips the rows shared with the base."""
        raw_profile = profile(raw)
        base_state = read_state(self._base_folder(changes.base))
        # A date equal to the Hive default partition name does not round-trip, so it cannot be
        # compared with a cutoff.
        if (
            not (base_state and raw_profile.has_refinable_rows)
            or HIVE_DEFAULT_PARTITION in base_state.profile.dates
        ):
            return transform(raw, folder)
        cutoffs = compute_change_cutoffs(changes.rows)
        needs_repartition = needs_date_repartition(
            folder, raw_profile, raw_profile.refined_dates
        )
        folder.replace(
            refine_since(raw, cutoffs, raw_profile), gather=needs_repartition
        )
        cutoffs.rows.write.parquet(f"{folder.root}/{_CUTS_DIR}")
        origin = {
            "base": changes.base,
            "slots": cutoffs.slots,
            "initial_date": raw_profile.initial_date,
        }
        filesystem.write_text(
            self.spark, f"{folder.root}/{_ORIGIN_FILE}", json.dumps(origin)
        )
        return True

    def _inherited(
        self, folder: PartitionedDataset, base: str, slots: int, initial_date: str
    ) -> DataFrame:
        """Return the base rows that precede the change cutoffs of the version in ``folder``."""
        base_folder = self._base_folder(base)
        if read_state(base_folder) is None:
            raise FileNotFoundError(
                f"{folder.root} builds on {base_folder.root}, which is gone"
            )
        cutoffs = ChangeCutoffs(
            self.spark.read.parquet(f"{folder.root}/{_CUTS_DIR}"), slots
        )
        base_df = cutoffs.added_to(restore_empty_keys(base_folder.read()))
        unchanged_df = base_df.filter(
            F.col(CHANGED_SINCE_COL).isNull()
            | (F.col("reference_date") < F.col(CHANGED_SINCE_COL))
        )
        return unchanged_df.drop(CHANGED_SINCE_COL).withColumn(
            "initial_date", F.lit(initial_date)
        )

    def _base_folder(self, name: str) -> PartitionedDataset:
        return get_refined_dataset(
            self.spark, f"{self.root}/bases/{name}", schemas.PARTITION_BY_DATE
        )

    def _live_stamp(self) -> str:
        return max(self.versions(), default="").partition("-")[0]
