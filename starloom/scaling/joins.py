"""Equi-joins that handle large inputs on both sides and skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import unique_column_name
from starloom.scaling.membership import KeyFilter
from starloom.scaling.scratch import materialize
from starloom.scaling.sizing import (
    has_generator,
    is_plain_scan,
    is_small,
    rereadable,
    shuffle_partitions,
)

# Hot keys are detected by sampling. Any key outside the top 100 holds under 1% of the rows.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 100
# The hot key threshold and the salt bucket size, both as fractions of an average partition.
# Buckets are hash-partitioned, so they must be small for the load to balance.
HOT_KEY_THRESHOLD = 1 / 4
SALT_BUCKET_FRACTION = 1 / 64


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: str | None = None,
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table of any size.

    * A small lookup table is broadcast.
    * If only ``rows`` is small, its keys prefilter the lookup table to avoid shuffling all of it.
    * Otherwise both sides are shuffled, and each hot key is salted in proportion to its row count.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``where`` is an extra SQL join condition.
    Hot keys are sampled only from a plain scan: either ``keys_from``, which has the same keys as
    ``rows``, or ``rows`` itself, materialized first if needed. ``skewed=False`` skips detection.
    """
    conditions = [where] if where else []
    # Materialize an exploded side, or the planner might broadcast it based on its pre-explode size.
    lookup_df = materialize(lookup_df) if has_generator(lookup_df) else lookup_df
    if is_small(lookup_df):
        return _join(rows, F.broadcast(lookup_df), on, how, nulls_match, conditions)
    should_sample_rows = skewed and (keys_from is None or not is_plain_scan(keys_from))
    if has_generator(rows) or (
        should_sample_rows and not is_small(rows) and not is_plain_scan(rows)
    ):
        rows = materialize(rows)
    if is_small(rows):
        matched = _join(
            lookup_df, F.broadcast(rows.select(*on).distinct()), on, "semi", nulls_match
        )
        return _join(rows, matched, on, how, nulls_match, conditions)

    num_salts = (
        _salts_per_key(rows if should_sample_rows else keys_from, on)
        if skewed
        else None
    )
    if num_salts is None:
        return _join(rows, lookup_df, on, how, nulls_match, conditions)
    # The salt must split identical rows but stay deterministic across task retries. A row's position
    # in its task is deterministic directly after a scan; after a shuffle only its partition ID is.
    salt_source = (
        "monotonically_increasing_id()"
        if is_plain_scan(rows)
        else "spark_partition_id()"
    )
    salt_col = unique_column_name("_salt", rows, lookup_df)
    rows = rows.withColumn(salt_col, F.expr(f"pmod(hash({salt_source}), {num_salts})"))
    lookup_df = lookup_df.withColumn(
        salt_col, F.expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return _join(rows, lookup_df, [*on, salt_col], how, nulls_match, conditions).drop(
        salt_col
    )


def bounded_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: str | None = None,
) -> DataFrame:
    """Run a ``lookup`` against a table with few rows per key and the same key types as ``rows``.

    The lookup rows for hot keys then fit in a broadcast regardless of table size. Rows with hot
    keys avoid the shuffle, and the rest need no salting, which would reshuffle a table already
    partitioned by the join key. The lookup table is read twice.
    """
    if (
        is_small(lookup_df)
        or is_small(rows)
        or has_generator(lookup_df)
        or has_generator(rows)
    ):
        return lookup(rows, lookup_df, on, how, where=where)
    rows = rereadable(rows)
    conditions = [where] if where else []
    is_hot = has_hot_key(
        rows, on, max(shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS)
    )
    hot_df = _join(
        rows.filter(is_hot),
        F.broadcast(lookup_df.filter(is_hot)),
        on,
        how,
        False,
        conditions,
    )
    cold_df = _join(rows.filter(~is_hot), lookup_df, on, how, False, conditions)
    return cold_df.unionByName(hot_df)


def sparse_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    skewed: bool = False,
) -> DataFrame:
    """Run a ``lookup`` optimized for a low match rate.

    Only rows that pass a Bloom filter of the lookup table's keys are shuffled. The join is
    null-safe. Both sides are read more than once, so they should be cheap to read.
    """
    if is_small(lookup_df):
        return lookup(rows, lookup_df, on, how, nulls_match=True)
    bloom_filter = KeyFilter(lookup_df, on)
    candidates = bloom_filter.possible(rows)
    joined = lookup(
        candidates, lookup_df, on, how, nulls_match=True, keys_from=rows, skewed=skewed
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(bloom_filter.absent(rows), allowMissingColumns=True)


def has_hot_key(rows: DataFrame, on: Sequence[str], partitions: int) -> Column:
    """Return a predicate matching keys that are hot for this partition count. Scans ``rows`` once.

    Detection covers all hot keys, since there can be only a few per partition.
    """
    hot_keys = _find_hot_keys(
        rows, on, partitions, most=math.ceil(partitions / HOT_KEY_THRESHOLD)
    )
    return F.expr(
        f"{_key_hash(on)} IN ({', '.join(hot_keys)})" if hot_keys else "false"
    )


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool,
    conditions: Sequence[str] = (),
) -> DataFrame:
    right_keys = {key: unique_column_name(f"_their_{key}", rows) for key in on}
    eq_op = "<=>" if nulls_match else "="
    predicates = [
        f"{left} {eq_op} {right}" for left, right in right_keys.items()
    ] + list(conditions)
    condition = F.expr(" AND ".join(f"({predicate})" for predicate in predicates))
    joined = rows.join(lookup_df.withColumnsRenamed(right_keys), condition, how)
    return joined if how in ("semi", "anti") else joined.drop(*right_keys.values())


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], partitions: int, most: int
) -> dict[str, int]:
    """Map the hashes of the hottest keys, as SQL literals, to their salt bucket counts.

    Sampling affects only how the work is partitioned, never the join result.
    """
    sample = rows.selectExpr(f"{_key_hash(on)} AS key_hash").sample(
        SAMPLE_FRACTION, seed=0
    )
    counts_df = sample.rollup("key_hash").count().filter(f"count >= {MIN_SAMPLED_ROWS}")
    counts = dict(counts_df.orderBy(F.desc("count")).take(most + 1))
    rows_per_partition = counts.pop(None, 0) / partitions
    return {
        f"{key_hash}L": math.ceil(count / (rows_per_partition * SALT_BUCKET_FRACTION))
        for key_hash, count in counts.items()
        if count >= rows_per_partition * HOT_KEY_THRESHOLD
    }


def _salts_per_key(rows: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL expression for each key's salt bucket count, or ``None`` if no key is hot."""
    bucket_counts = _find_hot_keys(
        rows, on, shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS
    )
    if not bucket_counts:
        return None
    hash_expr = _key_hash(on)
    map_entries = ", ".join(
        f"{key_hash}, {count}" for key_hash, count in bucket_counts.items()
    )
    return f"if({hash_expr} IN ({', '.join(bucket_counts)}), map({map_entries})[{hash_expr}], 1)"
