"""Lookup joins for skewed data, where a single key may account for most of the rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_small_df
from tillhouse.schemas import LONG, build_schema

MAX_HOT_KEYS = 1024
HASH_SLOTS = 4096

# Salting is not worth the overhead below this row count.
MIN_ROWS_PER_SALT = 128


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join with ``lookup_df``, which has one row per key and its frequency in ``count_col``.

    The ``hot_keys`` most frequent entries are broadcast, so their rows are never shuffled. Any
    other key accounts for less than ``1 / hot_keys`` of the rows. Both inputs are read twice, so
    materialize them first.
    """
    repeated_keys_df = lookup_df.filter(F.col(count_col) > 1)
    hot_df = F.broadcast(
        repeated_keys_df.orderBy(F.desc(count_col), key).limit(hot_keys)
    )
    return df.join(hot_df, key).union(
        df.join(hot_df, key, "left_anti").join(lookup_df, key)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join when the hot keys are unknown. Join key types must match.

    Adaptive query execution cannot split a join that reuses an aggregation's shuffle. Instead,
    keys are hashed into ``HASH_SLOTS`` slots, whose rows are counted in an extra pass. Rows in a
    slot with over twice the mean count are salted by content hash, and the slot's ``lookup_df``
    rows are replicated for each salt. This grows the lookup table by about half at worst, and
    broadcasts at most one row per slot.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(HASH_SLOTS))
    slot_counts = dict(df.groupBy(slot).count().collect())
    threshold = max(2 * sum(slot_counts.values()) / HASH_SLOTS, MIN_ROWS_PER_SALT)
    hot_slots = [
        (slot_id, math.ceil(n / threshold))
        for slot_id, n in slot_counts.items()
        if n > threshold
    ]
    if not hot_slots:
        return df.join(lookup_df, keys, how)
    plan_df = F.broadcast(
        create_small_df(df.sparkSession, build_schema(slot=LONG, salts=LONG), hot_slots)
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("slot", slot).join(plan_df, "slot", "left")
        return joined_df.select(*input_df.columns, salt.alias("salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")
