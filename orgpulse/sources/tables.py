"""Readers for the source folder, which holds one ``<table>.parquet`` file or folder per table."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orgpulse.sources.schemas import MART_SOURCES, SCHEMAS

# Columns that identify a source file. A file overwritten in place is treated as new.
FILE_VERSION_COLUMNS = ("path", "length", "modificationTime")


@dataclass(frozen=True)
class SourceFiles:
    """A fixed set of a table's files, with their metadata (``listing``) and data (``rows``)."""

    listing: DataFrame
    rows: DataFrame
    count: int


class SourceSchemaError(ValueError):
    """A source table is missing a declared column or stores it with a different type."""


@dataclass(frozen=True)
class Sources:
    """The source tables in one folder, always read with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def files(self, table: str, exclude: DataFrame | None = None) -> SourceFiles:
        """Return the table's current files, skipping those in the earlier listing ``exclude``."""
        listing = (
            self.spark.read.format("binaryFile")
            .load(self._path(table))
            .select(*FILE_VERSION_COLUMNS)
        )
        if exclude is not None:
            listing = listing.join(exclude, list(FILE_VERSION_COLUMNS), "anti")
        # Spark holds this list on the driver for any read; collecting it also pins the file set.
        arrow_listing = listing.toArrow()
        paths = [
            re.sub(r"([*?{}\[\]\\])", r"\\\1", path)
            for path in arrow_listing["path"].to_pylist()
        ]
        df = self.spark.read.schema(SCHEMAS[table]).parquet(*paths)
        return SourceFiles(
            self.spark.createDataFrame(arrow_listing).coalesce(1), df, len(paths)
        )

    def stream(self, table: str, **reader_options: int) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # The file stream source rejects a single file but accepts a glob matching a file or folder.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(**reader_options)
        # By default, Spark skips files more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(pattern)

    def validate(self, tables: Iterable[str] = MART_SOURCES) -> None:
        """Raise if the stored schemas do not match the declared ones. Extra columns are allowed.

        A read alone would not catch this, because Parquet fills missing columns with nulls.
        """
        errors = [error for table in tables for error in self._mismatches(table)]
        if errors:
            raise SourceSchemaError("; ".join(errors))

    def _mismatches(self, table: str) -> Iterable[str]:
        dtypes = self.spark.read.parquet(self._path(table)).dtypes
        actual_types = {name.lower(): data_type.lower() for name, data_type in dtypes}
        for field in SCHEMAS[table]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                yield f"{table}.{field.name} is missing"
            elif actual_types[field.name] != expected_type:
                yield f"{table}.{field.name} is {actual_types[field.name]}, but declared as {expected_type}"

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
