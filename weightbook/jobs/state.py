"""Persisted state describing a refined dataset's last input, so updates can avoid a full scan.

The state is one small JSON file with a summary per raw date. It is only an optimization: if it is
missing or unreadable, such as after an interrupted rewrite, the next update does a full rebuild.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from weightbook.plans.refine import DateSummary, RawProfile
from weightbook.sources import filesystem
from weightbook.sources.folders import PartitionedDataset

_STATE_FILE = "_state.json"


@dataclass(frozen=True)
class RefinedState:
    """The last build's raw data ``profile``, and whether its partitions have been ``registered``.

    ``files`` maps each raw date to a file fingerprint, if the input came from date partitions.
    """

    profile: RawProfile
    registered: bool = False
    files: Mapping[str, int] | None = None


def read_state(dataset: PartitionedDataset) -> RefinedState | None:
    """Return the persisted state, or ``None`` if it is missing or incomplete."""
    try:
        payload = json.loads(
            filesystem.read_text(dataset.spark, f"{dataset.root}/{_STATE_FILE}")
        )
    except json.JSONDecodeError:
        return None
    date_summaries = {date: DateSummary(*stats) for date, *stats in payload["dates"]}
    return RefinedState(
        RawProfile(date_summaries), payload["registered"], payload["files"]
    )


def write_state(dataset: PartitionedDataset, state: RefinedState | None) -> None:
    """Persist the state, or invalidate it if ``state`` is ``None``."""
    text = ""
    if state:
        date_summaries = [[date, *stats] for date, stats in state.profile.dates.items()]
        text = json.dumps(
            {
                "dates": date_summaries,
                "registered": state.registered,
                "files": state.files,
            }
        )
    filesystem.write_text(dataset.spark, f"{dataset.root}/{_STATE_FILE}", text)
