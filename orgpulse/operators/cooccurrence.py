"""Exact co-occurrence counts for item pairs that share a minimum number of owners.

Enumerating each owner's item pairs is quadratic in that owner's item count. Two techniques avoid
this cost without missing any pairs:

- Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Two items with ``n`` common owners
  still share one after each holds out its ``n - 1`` owners with the most items. Only the remaining
  owners generate candidate pairs, and held-out owners are then checked for those pairs only.
- Bitmasks. Each owner's items are packed into a few masks, which are summed per bit position over
  each item's owners. A pair is expanded into a row only after it has been counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from orgpulse.operators.keys import top_n_per_key
from orgpulse.operators.ranking import with_row_number
from orgpulse.sinks.scratch import materialize

_ITEMS_PER_MASK = 32
_ITEMS_PER_TILE = 256


def find_frequent_pairs(owner_items: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs ``item_a < item_b`` with ``owners_a``, ``owners_b``, ``owners_both``.

    ``owner_items`` must contain distinct ``(owner, item)`` rows and is read several times.
    ``min_support`` is the minimum number of common owners and must be at least 2.
    """
    item_support = owner_items.groupBy("item").agg(count("*").alias("owners"))
    frequent = owner_items.join(
        item_support.filter(col("owners") >= min_support), "item"
    )
    items_per_owner = frequent.groupBy("owner").agg(count("*").alias("breadth"))
    frequent = materialize(frequent.join(items_per_owner, "owner"))

    items = materialize(_index_items_by_frequency(frequent, set_aside=min_support - 1))
    prefixes = frequent.join(items, "item").filter(
        ~array_contains("set_aside", col("owner"))
    )
    candidates = _count_candidates(prefixes.select("owner", "breadth", "number"))
    for side in "ab":
        suffixed_items = items.toDF(*(f"{name}_{side}" for name in items.columns))
        candidates = candidates.join(suffixed_items, f"number_{side}")

    held_out_owners = items.select(explode("set_aside").alias("owner")).distinct()
    pairs = _add_held_out_owners(
        candidates, frequent.join(held_out_owners, "owner", "semi")
    )
    return _canonicalize_pairs(pairs.filter(col("owners_both") >= min_support))


def _index_items_by_frequency(owner_items: DataFrame, set_aside: int) -> DataFrame:
    """Return each item with its held-out owners in ``set_aside`` and its index in ``number``.

    Items are indexed by descending frequency, so most of an owner's items fall into a few masks.
    """
    held_out = top_n_per_key(
        owner_items, ["item"], [desc("breadth"), "owner"], set_aside, "place"
    )
    items = held_out.groupBy("item", "owners").agg(
        collect_list("owner").alias("set_aside")
    )
    return with_row_number(items, "number", [desc("owners"), "item"])


def _count_candidates(owner_items: DataFrame) -> DataFrame:
    """Count the common owners of each pair ``number_a < number_b`` as ``proposers``.

    Owners with many items are split into tiles to limit join skew.
    """
    index = col("number")
    n_tiles = ceil(col("breadth") / _ITEMS_PER_TILE)
    mask_start = index - index % _ITEMS_PER_MASK
    item_bit = F.pow(lit(2), index % _ITEMS_PER_MASK).cast("long")
    masks = (
        owner_items.groupBy("owner", "breadth", mask_start.alias("start"))
        .agg(bit_or(item_bit).alias("mask"))
        .select(
            "owner",
            "start",
            "mask",
            explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
        )
    )
    bit_counts = array(
        *(F.sum(getbit("mask", lit(bit))) for bit in range(_ITEMS_PER_MASK))
    )
    return (
        owner_items.withColumn("tile", pmod(xxhash64(index), n_tiles))
        .join(masks, ["owner", "tile"])
        .filter(mask_start <= col("start"))
        .groupBy(index.alias("number_a"), "start")
        .agg(bit_counts.alias("sums"))
        .select("number_a", "start", posexplode("sums").alias("bit", "proposers"))
        .select("number_a", (col("start") + col("bit")).alias("number_b"), "proposers")
        .filter((col("proposers") > 0) & (col("number_a") < col("number_b")))
    )


def _add_held_out_owners(
    candidates: DataFrame, held_out_owner_items: DataFrame
) -> DataFrame:
    """Add the held-out owners that have both items to each candidate pair's count."""
    lookups = candidates.withColumn(
        "owner", explode(array_union("set_aside_a", "set_aside_b"))
    )
    for side in "ab":
        ownership = held_out_owner_items.select(
            "owner", col("item").alias(f"item_{side}"), lit(True).alias(f"holds_{side}")
        )
        lookups = lookups.join(ownership, ["owner", f"item_{side}"], "left")
    pair_support = F.max("proposers") + count_if(col("holds_a") & col("holds_b"))
    pair_columns = ["item_a", "item_b", "owners_a", "owners_b"]
    return lookups.groupBy(*pair_columns).agg(pair_support.alias("owners_both"))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    def pack(side: str) -> Column:
        return struct(
            col(f"item_{side}").alias("item"), col(f"owners_{side}").alias("count")
        )

    first = least(pack("a"), pack("b"))
    second = greatest(pack("a"), pack("b"))
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        first["count"].alias("owners_a"),
        second["count"].alias("owners_b"),
        "owners_both",
    )
