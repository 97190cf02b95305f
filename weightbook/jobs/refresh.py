"""Full refresh: the ETL pipeline from raw date partitions to a refined table in the catalog."""

from weightbook.jobs.extract import extract
from weightbook.jobs.load import sync_partitions
from weightbook.jobs.transform import transform
from weightbook.sources.catalog import ExternalTable


def refresh(raw: ExternalTable, refined: ExternalTable) -> None:
    """Run extract, transform and load in order. A failed stage raises and aborts the run.

    Each stage reads its input from storage rather than from the previous stage, so a rerun after
    an interruption at any point produces the same table.
    """
    extract(raw)
    transform(raw.read(), refined.folder)
    sync_partitions(refined)
