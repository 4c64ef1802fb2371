"""Plain Parquet tables for downstream tools, published together as one edition."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from orgpulse.sinks.files import Folder

CURRENT = "current"


@contextmanager
def new_edition(spark: SparkSession, place: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``place/current`` if the block succeeds.

    Readers see either the old edition or the new one, never a mix, but may fail between the two
    renames. This requires a file system with atomic directory renames, such as HDFS. The previous
    edition is kept in a hidden folder for rollback.
    """
    folder = Folder(spark, place)
    edition_id = uuid.uuid4().hex
    yield f"{place}/_draft-{edition_id}"
    if folder.has(CURRENT):
        folder.rename(CURRENT, f"_before-{edition_id}")
    folder.rename(f"_draft-{edition_id}", CURRENT)


def list_unused_editions(spark: SparkSession, place: str) -> list[str]:
    """List the paths of previous editions and of drafts left by interrupted publishes."""
    return [f"{place}/{name}" for name in Folder(spark, place).names(hidden=True)]
