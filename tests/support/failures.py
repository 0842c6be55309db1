"""Fault injection that fails a job after its data is written but before it is committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from courtcast.sources.stored import CommitLog


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_before_commit(path: str, after: int = 0) -> Iterator[None]:
    """Allow the first `after` commits at or below `path`, then raise `SimulatedFailure` instead of committing."""
    original_commit = CommitLog.commit
    attempts = count()

    def commit_or_fail(log: CommitLog, *args) -> None:
        if log.folder.startswith(f"{path}/") and next(attempts) >= after:
            raise SimulatedFailure
        original_commit(log, *args)

    with patch.object(CommitLog, "commit", commit_or_fail):
        yield
