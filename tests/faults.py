"""Fault injection for failing a job at a specific step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch


@contextmanager
def failing_once(
    owner: type, method: str, error: Exception | None = None, *, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise on its next call, and assert on exit that it was called.

    If ``after`` is true, the original method runs before the error is raised.
    """
    original = getattr(owner, method)
    pending_errors = [error or InterruptedError("stopped by the test")]

    def fail_first_call(*args: object, **kwargs: object) -> object:
        if not pending_errors:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise pending_errors.pop()

    with patch.object(owner, method, fail_first_call):
        yield
    assert not pending_errors, f"{method} was never called"
