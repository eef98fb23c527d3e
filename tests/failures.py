"""Fault injection for simulating a job crash at a specific commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillwatch.sources.commits import CommitLog


@contextmanager
def stop_before_commit(location_suffix: str) -> Iterator[None]:
    """Inject a failure between a location's data write and commit; assert that the block raises."""
    original_commit = CommitLog.commit

    def patched_commit(log: CommitLog, entry: dict) -> None:
        publishes_data = "folder" in entry or entry["base"] or entry["updates"]
        if publishes_data and log.location.endswith(location_suffix):
            raise RuntimeError("stopped on purpose")
        original_commit(log, entry)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "commit", patched_commit)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
