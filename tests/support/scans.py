"""Counting how often a job's plans read each table."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

_ACTIONS = [
    (DataFrameWriter, "parquet"),
    *((DataFrame, name) for name in ("collect", "count", "isEmpty")),
]


@contextmanager
def counting_scans() -> Iterator[Callable[[str], int]]:
    """Yields a function that tells how many scans of a table the actions in the block have had."""
    scanned = []

    def noting(action):
        def noted(subject, *arguments, **keywords):
            scanned.extend(
                _iter_first_input_files(
                    subject if isinstance(subject, DataFrame) else subject._df
                )
            )
            return action(subject, *arguments, **keywords)

        return noted

    with ExitStack() as patches:
        for owner, name in _ACTIONS:
            patches.enter_context(
                patch.object(owner, name, noting(getattr(owner, name)))
            )
        yield lambda table: sum(f"/{table}/" in file for file in scanned)


def _iter_first_input_files(rows: DataFrame) -> Iterator[str]:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            yield from list(leaf.relation().inputFiles())[:1]
