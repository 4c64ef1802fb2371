"""Index of the dates each event has been staged under, stored as a narrow table bucketed by uuid.

It lets a load of any size find the date partitions it corrects while shuffling only the incoming
events. The index is append-only: a stale or duplicate entry at worst makes a load read an extra
partition. It therefore needs no commit protocol, and an interrupted append can simply be retried.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from orgpulse.operators.skew import get_shuffle_partitions
from orgpulse.sinks.files import Folder
from orgpulse.sinks.table import Table

_KEYS_PER_HASH_TABLE = 1 << 22


class EventDateIndex:
    """A uuid-to-date index in the staged table's folder, reset after each full table rebuild."""

    def __init__(self, staged_table: Table):
        self._staged = staged_table
        self._spark = staged_table.spark
        self._builds = Folder(self._spark, f"{staged_table.path}/_event_dates")
        self._build = f"v{staged_table.notes().get('built_in', 1)}"
        self._folder = Folder(self._spark, f"{self._builds.path}/{self._build}")

    def of(self, events: DataFrame) -> set[str | None]:
        """Return all staged dates containing a uuid in ``events``. May include false positives."""
        num_buckets = self._buckets()
        fits_in_memory = events.count() <= num_buckets * _KEYS_PER_HASH_TABLE
        lookup_keys = events.select(xxhash64("uuid").alias("key")).repartition(
            num_buckets, "key"
        )
        lookup_keys = lookup_keys.hint("shuffle_hash" if fits_in_memory else "merge")
        with self._registered(num_buckets) as table_name:
            self._catch_up(table_name, num_buckets)
            return self._staged.dates_of(
                self._spark.table(table_name).join(lookup_keys, "key", "semi")
            )

    def unused_folders(self) -> list[str]:
        """List the index folders left by previous full builds."""
        return [
            f"{self._builds.path}/{b}" for b in self._builds.names() if b != self._build
        ]

    def _buckets(self) -> int:
        """Return the bucket count, fixed to the number of shuffle partitions on first use."""
        if not self._folder.has("buckets"):
            self._folder.publish_text(
                "buckets", str(get_shuffle_partitions(self._spark))
            )
        return int(self._folder.read_text("buckets"))

    def _catch_up(self, table_name: str, num_buckets: int) -> None:
        """Append entries for loads that are not yet indexed, writing one file per bucket."""
        last_indexed_load = max(map(int, self._folder.names("loads")), default=0)
        latest_load = self._staged.notes()["load_no"]
        if last_indexed_load < latest_load:
            new_events = self._staged.read().filter(col("load_no") > last_indexed_load)
            entries = new_events.select(xxhash64("uuid").alias("key"), "activity_date")
            entries.repartition(num_buckets, "key").write.insertInto(table_name)
            self._folder.publish_text(f"loads/{latest_load}", "")

    @contextmanager
    def _registered(self, num_buckets: int) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark only reads bucketing metadata from the catalog. Dropping the table keeps the files.
        """
        table_name = f"orgpulse_event_dates_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} (key long, activity_date date) USING parquet "
            f"CLUSTERED BY (key) INTO {num_buckets} BUCKETS LOCATION :folder",
            {"folder": f"{self._folder.full_path()}/entries"},
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
