"""Skew-tolerant joins: a broadcast join for small lookups, and a salted shuffle join otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gridcarbon.scratch import materialize

# Lookup tables here have only a few code and numeric columns, so this is tens of megabytes.
BROADCAST_ROW_LIMIT = 250_000
# Keys with more rows than this are salted across several tasks.
HOT_KEY_ROWS = 100_000


def is_broadcastable(rows: DataFrame, limit: int | None = None) -> bool:
    """Return whether `rows` is small enough to broadcast, without scanning past the row limit."""
    return rows.offset(BROADCAST_ROW_LIMIT if limit is None else limit).isEmpty()


def broadcast_if_small(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Add a broadcast hint if `rows` is within the row limit. The input should be cheap to read."""
    return broadcast(rows) if is_broadcastable(rows, limit) else rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a join's smaller side and broadcast it if small, to avoid shuffling the other."""
    return broadcast_if_small(materialize(rows))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a narrow lookup table: broadcast if it is small, else salted."""
    lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting each hot key in `rows` in proportion to its row count.

    Keys are counted first, so `rows` is read twice. Only the lookup rows of hot keys are
    replicated. The salt is a hash of the row, so it is deterministic across task retries.
    """
    keys = list(keys)
    salt_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / HOT_KEY_ROWS).alias("_ways")
    )
    hot_keys = prepare_lookup(salt_counts.filter("_ways > 1"))
    num_salts = coalesce("_ways", lit(1))
    salt = pmod(xxhash64(*_get_hashable_columns(rows)), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_rows = (
        rows.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_ways")
    )
    replicated_lookup = (
        lookup.join(hot_keys, keys, "left").withColumn("_salt", all_salts).drop("_ways")
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
