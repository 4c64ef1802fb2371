"""Data quality reports for the sources, intended for review before a build."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    trim,
    when,
)

from orgpulse.sources.schemas import MART_SOURCES
from orgpulse.workspace import Workspace


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row, null, blank string and exact distinct counts for every column."""

    def profile_column(name: str, data_type: str) -> Column:
        blank_count = (
            count_if(trim(name) == "") if data_type == "string" else lit(0).cast("long")
        )
        value = _hash_long_text(col(name)) if data_type == "string" else col(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            blank_count.alias("blank_count"),
            count_distinct(value).alias("distinct_count"),
        )

    profiles = array(
        *(profile_column(name, data_type) for name, data_type in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def dq_source_profile(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Validate the sources against their declared schemas and profile their raw columns.

    Sync metadata columns, whose names start with an underscore, are not profiled.
    """
    sources = Workspace(spark, source_dir, **options).sources
    sources.validate()

    def profile_table(table: str) -> DataFrame:
        source_df = sources.read(table)
        data_df = source_df.select(
            *(name for name in source_df.columns if not name.startswith("_"))
        )
        return profile_columns(data_df).select(lit(table).alias("source_table"), "*")

    return reduce(DataFrame.unionByName, map(profile_table, MART_SOURCES))


def count_orphan_keys(
    relations: dict[str, DataFrame], organizations: DataFrame
) -> DataFrame:
    """Count the ids with no matching organization in each named single-column DataFrame."""
    labeled_ids = [
        ids.toDF("org_id").withColumn("relation", lit(relation))
        for relation, ids in relations.items()
    ]
    return (
        reduce(DataFrame.unionByName, labeled_ids)
        .filter(col("org_id").isNotNull())
        .groupBy("relation", "org_id")
        .agg(count("*").alias("row_count"))
        .join(organizations, col("org_id") == col("organization_id"), "anti")
    )


def dq_orphan_keys(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return nonexistent organization ids referenced by users, accounts or system events."""
    work = Workspace(spark, source_dir, **options)
    relations = {
        "user": work.users().select("organization_id"),
        "account": work.accounts().select("organization_id__c"),
        "event": work.staged_events().select("org_id_direct"),
    }
    return count_orphan_keys(relations, work.organizations())


def _hash_long_text(text: Column) -> Column:
    """Replace strings of 64 bytes or more with their SHA-256 hex digest to limit shuffle size."""
    return when(octet_length(text) < 64, text).otherwise(sha2(text, 256))
