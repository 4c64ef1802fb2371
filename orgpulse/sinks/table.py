"""Parquet tables with atomic commits.

Spark cannot merge into plain Parquet or overwrite a folder it is reading, and an interrupted
overwrite leaves a partial table. Each change is therefore written to a new folder, and a small
commit file then lists the folders that make up the table::

    fct_org_daily_activity/
        _commits/0000000002.json
        _data/write=v1-g0-5c0f.../activity_date=2025-06-29/part-....parquet
        _data/write=v2-g0-91ab.../activity_date=2025-06-30/part-....parquet

A commit also stores job metadata (``notes``), such as read progress, so data and progress stay
consistent. Superseded folders are left to the storage retention policy. The data folder is hidden,
so reading the table path directly fails instead of mixing versions; other tools read a published
edition. Each table supports only one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orgpulse.operators.keys import join_null_safe, validate_key
from orgpulse.operators.skew import estimate_task_count
from orgpulse.session import setting
from orgpulse.sinks.files import Folder, RunOwnedFolder
from orgpulse.sinks.scratch import materialize

# Partition dates are ISO strings, as in the folder names; None is the null partition.
Dates = Collection[str | None]

_NULL_DATE_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Appended rows record the version that added them, which compaction would otherwise lose.
_ADDED_IN = "_added_in"
FOLDERS_PER_GENERATION = 6
_MAX_TRACKED_WRITES = 16
# By default, Spark assigns at most this many files to a read task, however small they are.
_FILES_PER_TASK = 32

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Version 0 is the state before the first write."""

    version: int = 0
    schema: str = ""
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned table, optionally partitioned by a date column and sorted within partitions.

    ``derive`` computes the derived columns. It is applied after the shuffle by date, so those
    columns do not have to be shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark, self.path, self.key = spark, path, key
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self.name = path.rsplit("/", 1)[-1]
        self._derive = derive
        self._known_version = 0
        self._own_writes: deque[RunOwnedFolder] = deque(maxlen=_MAX_TRACKED_WRITES)
        # Commit files and data folders are immutable, so reads and file listings can be cached.
        self._commit_at = lru_cache(maxsize=4)(self._read_commit)
        self._open = lru_cache(maxsize=2)(self._open_folders)

    def version(self) -> int:
        """Find the latest version by exponential search from the last known one (no listing)."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_file(version))

        step = 1
        while not is_missing(self._known_version + step):
            self._known_version, step = self._known_version + step, 2 * step
        candidates = range(self._known_version + 1, self._known_version + step)
        self._known_version += bisect_left(candidates, True, key=is_missing)
        return self._known_version

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict:
        return dict(self._latest().notes)

    def read(self, dates: Dates | None = None, version: int | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        commit = self._latest() if version is None else self._commit_at(version)
        folders = [
            f
            for f in commit.folders
            if dates is None or _parse_partition_date(f) in dates
        ]
        return self._scan(commit.schema, folders).drop(_ADDED_IN)

    def read_or(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists, otherwise return the result of ``compute``."""
        return self.read() if self.exists() else compute()

    def read_added_since(self, version: int) -> DataFrame:
        """Read the current rows that were written after ``version``."""
        latest = self._latest()
        previous = self._commit_at(version)
        df = self._scan(latest.schema, set(latest.folders) - set(previous.folders))
        if _ADDED_IN in df.columns:
            return df.filter(col(_ADDED_IN) > version).drop(_ADDED_IN)
        return df

    def dates_changed_since(self, version: int) -> set[str | None]:
        """Return the partition dates added, rewritten or removed after ``version``."""
        changed = set(self._latest().folders) ^ set(self._commit_at(version).folders)
        return {_parse_partition_date(folder) for folder in changed}

    def dates_of(self, df: DataFrame) -> set[str | None]:
        """Collect the partition dates in ``df``: at most one short string per calendar day."""
        dates = df.select(self.partition_by).distinct()
        return {
            day
            for (day,) in dates.select(col(self.partition_by).cast("string")).collect()
        }

    def unused_folders(self) -> list[str]:
        """List folders of superseded or aborted writes. Call only while no job uses the table."""
        referenced = set(self._latest().folders)
        written = [
            f
            for write_dir in self._data.names()
            for f in self._leaves(write_dir) or [write_dir]
        ]
        return [
            f"{self._data.path}/{folder}"
            for folder in written
            if folder not in referenced
        ]

    def replace(
        self,
        df: DataFrame,
        dates: Dates | None = None,
        notes: dict | None = None,
        check_key: bool = False,
        staying: DataFrame | None = None,
    ) -> None:
        """Drop the partitions in ``dates`` (the whole table by default) and add ``df``.

        ``notes`` is merged into the existing commit metadata. With ``check_key``, the new files
        are validated before the commit, and a duplicate or null key leaves the table unchanged.
        ``staying`` holds existing rows of those partitions to retain. They are already partitioned
        by date, so a large table copies them without a shuffle.
        """
        base, added = self._latest(), []
        version = base.version + 1
        if staying is not None and self._is_worth_copying(dates):
            added = self._copy_uncommitted(staying, version)
        elif staying is not None:
            df = staying.unionByName(df)
        schema = df.schema.json()
        added += self.write_uncommitted(df, version)
        if check_key:
            validate_key(self._scan(schema, added), self.key, self.name)
        retained = (
            []
            if dates is None
            else [f for f in base.folders if _parse_partition_date(f) not in dates]
        )
        self._publish(
            Commit(version, schema, retained + added, base.notes | (notes or {}))
        )

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        self.replace(
            df.withColumn(_ADDED_IN, lit(self.version() + 1)), dates=(), notes=notes
        )
        self.compact()

    def compact(self) -> None:
        """Compact partitions that have accumulated too many folders of the same generation.

        The compacted folder belongs to the next generation, so both the rewrites per row and the
        folders per partition grow only logarithmically.
        """
        while True:
            base = self._latest()
            folder_tiers = {
                f: (_parse_generation(f), _parse_partition_date(f))
                for f in base.folders
            }
            full_tiers = {
                t
                for t, n in Counter(folder_tiers.values()).items()
                if n >= FOLDERS_PER_GENERATION
            }
            if not full_tiers:
                return
            min_generation = min(generation for generation, _ in full_tiers)
            to_compact = {
                f
                for f, tier in folder_tiers.items()
                if tier in full_tiers and tier[0] == min_generation
            }
            df = self._scan(base.schema, to_compact)
            added = self.write_uncommitted(df, base.version + 1, min_generation + 1)
            retained = [folder for folder in base.folders if folder not in to_compact]
            self._publish(
                Commit(base.version + 1, base.schema, retained + added, base.notes)
            )

    def keep_only(
        self, filter_fn: Callable[[DataFrame], DataFrame], dates: Dates | None = None
    ) -> None:
        """Rewrite ``dates`` (the whole table by default) with the rows ``filter_fn`` returns."""
        base = self._latest()
        folders = [
            f
            for f in base.folders
            if dates is None or _parse_partition_date(f) in dates
        ]
        df = self._scan(base.schema, folders)
        self.replace(df.limit(0), dates, staying=filter_fn(df).select(df.columns))

    def remove_own_unused_folders(self) -> None:
        """Delete unreferenced folders, but only those from this instance's recent writes."""
        referenced = set(self._latest().folders)
        for write_dir in self._own_writes:
            for folder in set(self._leaves(write_dir.name)) - referenced:
                write_dir.remove(folder.partition("/")[2] or ".")

    def insert_missing(self, df: DataFrame) -> None:
        """Append rows whose key is not stored yet, checking only the partitions in ``df``."""
        if self.exists():
            df = materialize(df)
            existing_df = self.read(self.dates_of(df) if self.partition_by else None)
            df = join_null_safe(df, existing_df.select(*self.key), self.key, "anti")
        self.append(df)

    def upsert(self, df: DataFrame, notes: dict | None = None) -> None:
        """Update or insert the rows of ``df`` by key, retaining all other existing rows.

        The table adopts the schema of ``df``: retained rows get nulls in new columns, and columns
        missing from ``df`` are dropped.
        """
        if self.exists():
            df = materialize(df)
            retained_df = join_null_safe(
                self.read(), df.select(*self.key), self.key, "anti"
            )
            df = df.unionByName(_conform_to_schema(retained_df, df.schema))
        self.replace(df, notes=notes, check_key=True)

    def write_uncommitted(
        self, df: DataFrame, version: int, generation: int = 0
    ) -> list[str]:
        """Write ``df`` and return the new folders, which readers cannot see until committed."""
        return self._write(self.arranged(df), version, generation)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so a small date partition gets one file and a large one many tasks."""
        if not self.partition_by:
            return df
        rebalanced_df = df.hint("rebalance", self.partition_by)
        return self._derive(
            rebalanced_df.sortWithinPartitions(self.partition_by, *self.cluster_by)
        )

    def _is_worth_copying(self, dates: Dates | None) -> bool:
        """Decide whether to copy rows directly. Sorted, fragmented or small data is reshuffled."""
        if not dates or self.cluster_by or estimate_task_count(self.read()) <= 1:
            return False
        existing_df = self.read(dates)
        max_files = FOLDERS_PER_GENERATION * len(
            dates
        ) + _FILES_PER_TASK * estimate_task_count(existing_df)
        return len(existing_df.inputFiles()) <= max_files

    def _copy_uncommitted(self, df: DataFrame, version: int) -> list[str]:
        # With one open writer per date it reads, a task does not need to sort its rows by date.
        with setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", _FILES_PER_TASK + 1
        ):
            return self._write(df, version, generation=0)

    def _write(self, df: DataFrame, version: int, generation: int) -> list[str]:
        write_dir = RunOwnedFolder(
            self.spark, self._data.path, f"write=v{version}-g{generation}-"
        )
        self._own_writes.append(write_dir)
        # Most of the bytes are hexadecimal IDs, which Snappy cannot compress.
        df.write.parquet(
            write_dir.path, partitionBy=self.partition_by, compression="zstd"
        )
        return self._leaves(write_dir.name)

    def _publish(self, commit: Commit) -> None:
        self._folder.publish_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        logger.info(
            "%s v%d has %d folders", self.name, commit.version, len(commit.folders)
        )

    @cached_property
    def _data(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_data")

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _latest(self) -> Commit:
        return self._commit_at(self.version())

    def _read_commit(self, version: int) -> Commit:
        if version == 0:
            return Commit()
        return Commit(**json.loads(self._folder.read_text(_commit_file(version))))

    def _leaves(self, write_dir: str) -> list[str]:
        if self.partition_by:
            return [f"{write_dir}/{name}" for name in self._data.names(write_dir)]
        return [write_dir]

    def _scan(self, schema_json: str, folders: Iterable[str]) -> DataFrame:
        if not schema_json:
            raise FileNotFoundError(f"{self.path} has not been built yet")
        return self._open(schema_json, tuple(sorted(folders)))

    def _open_folders(self, schema_json: str, folders: tuple[str, ...]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        if not folders:
            return _conform_to_schema(self.spark.range(0).select().limit(0), schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*(f"{self._data.path}/{f}" for f in folders)).select(
            *schema.names
        )


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_partition_date(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_DATE_FOLDER) else value


def _parse_generation(folder: str) -> int:
    return int(folder.split("-")[1].removeprefix("g"))


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing ones with nulls."""
    columns = {name: col(name) for name in df.columns}
    return df.select(
        *(columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in schema)
    )
