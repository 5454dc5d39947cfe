"""Fault injection helpers for crashing a job at a chosen point."""

from contextlib import contextmanager

import pytest

from scorebook.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_before_commit(spec, seen_as=SimulatedCrash):
    """Expect the enclosed job to write to the given table, and crash it before the files are committed."""
    original_publish = Table._publish

    def crash_or_publish(table, segments):
        if table.spec.name == spec.name:
            raise SimulatedCrash(spec.name)
        original_publish(table, segments)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(seen_as):
        monkeypatch.setattr(Table, "_publish", crash_or_publish)
        yield
