"""Fault injection that fails a job just before or just after it publishes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.files import FileSystem

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at_publication(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure at the ``number``-th publish (1-based) and assert that the block raises."""
    publish = FileSystem.create_text
    call_counter = count(1)

    def publish_or_fail(fs: FileSystem, path: str, text: str) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            publish(fs, path, text)
        if should_fail:
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    with (
        patch.object(FileSystem, "create_text", publish_or_fail),
        pytest.raises(
            (InterruptedError, StreamingQueryException), match=INJECTED_FAILURE_MESSAGE
        ),
    ):
        yield
