"""Fault injection for failing a job at a specific table write."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from shelflift.errors import TableWriteError
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Table


@contextmanager
def failing_write(
    spec: TableSpec, at_call: int = 1, after_writing: bool = False
) -> Iterator[None]:
    """Raise TableWriteError on write number `at_call` to the given table.

    By default, the error is raised before the write starts. With `after_writing`, the rows are stored
    first, simulating a successful write that the job sees as a failure.
    """
    original_write = Table._write
    call_counter = itertools.count(1)

    def write_with_failure(table: Table, *args: object, **kwargs: object) -> None:
        should_fail = table.spec == spec and next(call_counter) == at_call
        if after_writing or not should_fail:
            original_write(table, *args, **kwargs)
        if should_fail:
            raise TableWriteError(f"made-up failure while writing {spec.name}")

    with mock.patch.object(Table, "_write", write_with_failure):
        yield
