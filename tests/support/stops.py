"""Fault injection for crashing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch the method to raise `SimulatedCrash` after `after_calls` calls, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, call_or_crash)
        yield
