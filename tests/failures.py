"""Fault injection to simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure into the ``call``-th call of a function and assert that the block raises it.

    The failure occurs before the function runs, or after it returns if ``after`` is true.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
