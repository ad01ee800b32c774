"""Fault injection for interrupting a job at a chosen rename during an output swap."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from echofall.storage import files


@contextmanager
def stopped_at_rename(number: int, ending: str = ""):
    """Inject a rename failure and assert that the block raises it.

    `number` is the zero-based index among renames whose source path ends with `ending`.
    """
    original_move = files.move
    rename_counter = count()

    def failing_move(spark, source, target):
        if source.endswith(ending) and next(rename_counter) == number:
            raise InterruptedError("stopped on purpose")
        original_move(spark, source, target)

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped on purpose"
    )
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(files, "move", failing_move)
        yield
