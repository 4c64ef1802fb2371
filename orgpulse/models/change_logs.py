"""Apply a change data capture (CDC) log of full row images to a table keyed by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    lit,
    struct,
    when,
)

from orgpulse.operators.keys import first_per_key
from orgpulse.operators.ranking import with_row_number


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest state of each id, with the metadata of its last change, if any.

    Deleted ids are retained as tombstones, so further logs can be applied in any order:
    a late-arriving change neither overwrites a newer one nor restores a deleted id.
    """
    return get_latest_states(snapshot.unionByName(changes, allowMissingColumns=True))


def get_latest_states(changes: DataFrame) -> DataFrame:
    newest_first = [desc_nulls_last("changed_at"), desc_nulls_last("change_id")]
    return first_per_key(changes, ["id"], newest_first)


def drop_deleted(states: DataFrame) -> DataFrame:
    return states.filter(~col("is_deleted").eqNullSafe(True))


def get_current_rows(states: DataFrame) -> DataFrame:
    """Drop tombstones and CDC metadata columns from the result of ``apply_changes``."""
    return drop_deleted(states).drop("change_id", "changed_at", "is_deleted")


def versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one version per continuous period in which an id existed unchanged.

    Versions are numbered chronologically. A row with a null ``changed_at`` is the initial state.
    Only the last change per timestamp is kept. Adjacent rows are joined by row number, so no
    single task sorts all changes for a hot key.
    """
    value_columns = get_current_rows(changes).drop("id").columns
    content = when(~col("is_deleted").eqNullSafe(True), struct(*value_columns))
    states = first_per_key(changes, ["id", "changed_at"], [desc("change_id")]).select(
        "id", col("changed_at").alias("valid_from"), content.alias("content")
    )
    changed = _with_neighbour(states, "content", -1).filter(
        ~expr("content <=> neighbour")
    )
    periods = _with_neighbour(changed.drop("neighbour"), "valid_from", 1).dropna(
        subset="content"
    )
    return with_row_number(periods, "version_no", ["valid_from"], ["id"]).select(
        "id",
        "version_no",
        "content.*",
        "valid_from",
        col("neighbour").alias("valid_to"),
        col("neighbour").isNull().alias("is_current"),
    )


def find_overlapping_versions(history: DataFrame) -> DataFrame:
    """Return the ``id`` and ``version_no`` of each version that overlaps the next one."""
    successors = history.select("id", col("version_no") - 1, "valid_from")
    has_ended = coalesce(col("valid_to") <= col("next_from"), lit(False))
    joined = history.join(
        successors.toDF("id", "version_no", "next_from"), ["id", "version_no"]
    )
    return joined.filter(~has_ended).select("id", "version_no")


def _with_neighbour(states: DataFrame, column: str, offset: int) -> DataFrame:
    """Add ``neighbour``, the lead of ``column`` by ``offset`` rows per id (lag if negative)."""
    ranked = with_row_number(states, "place", ["valid_from"], ["id"])
    shifted = ranked.select("id", col("place") - offset, column).toDF(
        "id", "place", "neighbour"
    )
    return ranked.join(shifted, ["id", "place"], "left").drop("place")
