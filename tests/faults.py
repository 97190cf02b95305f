"""Fault injection helpers that crash a job at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(owner: object, step: str, *, after: bool = False) -> Iterator[None]:
    """Inject a crash just before or after ``owner.step`` and assert that the block triggers it."""
    original = getattr(owner, step)

    def inject_crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(step)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, inject_crash)
        yield
