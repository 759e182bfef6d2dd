"""Fault injection helpers for crashing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``Stopped`` on call number ``call``, and assert that the block raises it."""
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise Stopped
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_nth_call), pytest.raises(Stopped):
        yield
