"""Load job: register, sync and repair the refined table's partition metadata."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.jobs.state import read_state, write_state
from weightbook.plans.storage import extract_partitions, plan_partition_repairs
from weightbook.sources import filesystem
from weightbook.sources.catalog import ExternalTable, RegistrationResult
from weightbook.sources.partition_lists import PartitionRegistry
from weightbook.workspace import materialize, scope


def load(
    table: ExternalTable,
    listing_df: DataFrame | None = None,
    registry: PartitionRegistry | None = None,
) -> RegistrationResult:
    """Create the table if needed and register new partitions, leaving existing ones unchanged.

    ``listing_df`` is a storage inventory of the root; if omitted, the root is listed. If given,
    ``registry`` determines which partitions are new, and the accepted ones are appended to it.
    Partitions that the catalog rejects are reported and left for the next run.
    """
    table.declare()
    keys = list(table.folder.keys)
    partitions_df = extract_partitions(
        table.folder.list_objects() if listing_df is None else listing_df, keys
    )
    with scope():
        new_partitions_df = materialize(
            partitions_df.join(
                registry.read() if registry else table.partitions(), keys, "anti"
            )
        )
        if listing_df is not None:
            filesystem.create_local_partition_dirs(table.folder.root, new_partitions_df)
        result = table.add_partitions(new_partitions_df)
        if registry:
            registry.append(result.accepted(new_partitions_df))
    return result


def sync_partitions(table: ExternalTable, *, is_new: bool = False) -> None:
    """Sync the catalog after a full write: add new partitions and drop those no longer in storage.

    Only the difference is sent to the catalog. If ``is_new`` is set, there is nothing to drop,
    so the registered partitions are not fetched.
    """
    is_new = is_new or not table.exists()
    table.declare()
    keys = list(table.folder.keys)
    partitions_df = extract_partitions(table.folder.list_objects(), keys)
    with scope():
        if not is_new:
            registered_df = table.partitions().withColumn("registered", F.lit(True))
            is_unmatched = F.col("location").isNull() | F.col("registered").isNull()
            diff_df = materialize(
                partitions_df.join(registered_df, keys, "full").filter(is_unmatched)
            )
            table.drop_partitions(diff_df.filter("registered"))
            partitions_df = diff_df.filter(F.col("registered").isNull())
        table.add_partitions(partitions_df).raise_if_incomplete()
    if (state := read_state(table.folder)) and not state.registered:
        write_state(table.folder, replace(state, registered=True))
    table.spark.catalog.refreshTable(table.qualified_name)


def repair_partitions(
    listing_df: DataFrame,
    registry: PartitionRegistry,
    table: ExternalTable | None = None,
) -> DataFrame:
    """Reconcile the partition registry, and the catalog if a table is given, with the live files.

    Returns the action taken for each partition. No data files are deleted or moved.
    """
    repairs_df = materialize(
        plan_partition_repairs(listing_df, registry.read(), registry.keys)
    )
    action = F.col("action")
    if table:
        table.declare()
        table.drop_partitions(repairs_df.filter(action.isin("drop", "relocate")))
        table.add_partitions(
            repairs_df.filter(action.isin("add", "relocate"))
        ).raise_if_incomplete()
    preserved_registered_at = F.when(action == "keep", F.col("registered_at"))
    registry.replace(
        repairs_df.filter(action != "drop").withColumn(
            "registered_at", preserved_registered_at
        )
    )
    return repairs_df
