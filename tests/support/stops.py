"""Fault injection that simulates an application crash at a given commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from orgpulse.sinks.table import Table

_INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopping(table_name: str, version: int, committed: bool = False) -> Iterator[None]:
    """Inject a failure once the given table version's files are written, and assert that the job raises it.

    The failure occurs just before the commit, or just after it if ``committed`` is true.
    """
    method_name = "replace" if committed else "write_uncommitted"
    original_method = getattr(Table, method_name)

    def call_then_fail(table, *args, **kwargs):
        should_fail = (table.name, table.version() + 1) == (table_name, version)
        result = original_method(table, *args, **kwargs)
        if should_fail:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return result

    with patch.object(Table, method_name, call_then_fail), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
