"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Patch ``owner.name`` to fail on calls matching ``when``, and assert that the block raises."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when is None or when(*args, **kwargs):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield
