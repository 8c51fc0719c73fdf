"""Fault injection: simulate a job crash after a batch's files are written."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from kiosklens.sources.files import Folder


@contextmanager
def crash_when_publishing(
    number: int = 1, *, just_after: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before, or ``just_after``, the n-th batch is published."""
    original_publish, calls = Folder.publish, []

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        calls.append(name)
        should_crash = len(calls) == number
        if just_after or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise OSError("the machine was lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="machine was lost"
    ):
        patch.setattr(Folder, "publish", publish_or_crash)
        yield
