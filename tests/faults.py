"""Fault injection helpers that simulate a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter


class Stop(Exception):
    """Raised to simulate a job crash."""


def stop_before(owner: object, step: str) -> AbstractContextManager:
    """Patch `step` on `owner` to raise Stop without calling the original."""
    return patch.object(owner, step, side_effect=Stop)


def stop_after(owner: object, step: str) -> AbstractContextManager:
    """Patch `step` on `owner` to call the original and then raise Stop."""
    original = getattr(owner, step)

    def call_then_raise(*args: object, **kwargs: object) -> None:
        original(*args, **kwargs)
        raise Stop

    return patch.object(owner, step, call_then_raise)


@contextmanager
def stopping_before_commit() -> Iterator[None]:
    """Crash a stream after it processes its next micro-batch but before the commit, and assert that it fails."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handler):
        def call_then_raise(batch_df, batch_number):
            handler(batch_df, batch_number)
            raise Stop

        return original_foreach_batch(writer, call_then_raise)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(StreamingQueryException, match="Stop"):
            yield
