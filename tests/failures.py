"""Fault injection: abort a job at a chosen point to simulate a node failure or a manual kill."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


class SimulatedCrash(BaseException):
    """Aborts a job immediately, bypassing `except Exception` handlers."""


@contextmanager
def stopping_at(
    owner: object,
    name: str,
    after: bool = False,
    error: type[BaseException] = SimulatedCrash,
) -> Iterator[None]:
    """Raise `error` just before or after the first call to `owner.name`, and assert that it aborts the block.

    Inside a streaming micro-batch, `error` must subclass `Exception`, as nothing else propagates to Spark.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise error("stopped on purpose")

    with patch.object(owner, name, inject_failure), pytest.raises(
        BaseException, match="stopped on purpose"
    ):
        yield
