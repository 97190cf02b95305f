from collections.abc import Iterator

import pytest

from tests.builders import LARGE_DATA_CONF
from weightbook.llm.frames import BROADCAST_ROWS_SETTING
from weightbook.session import preferring


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Force small inputs to use the shuffled, salted and chunked plans of a large corpus."""
    with preferring(spark, LARGE_DATA_CONF | {BROADCAST_ROWS_SETTING: "-1"}):
        yield
