"""Deduplicate and filter rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.scaling import KeyFilter, is_small, lookup, materialize


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Return the first row per key by ``order_by``, then by the other columns. Nulls sort lowest.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    agg_func = F.max if descending else F.min
    first_rows = df.groupBy(*keys).agg(agg_func(F.struct(*sort_cols)).alias("_chosen"))
    return first_rows.selectExpr(
        *(c if c in keys else f"_chosen.{c}" for c in df.columns)
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts in ``occurrences``."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
    )


def get_distinct_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one incoming row per key not in ``existing``, using null-safe equality."""
    return filter_new_rows(first_per_key(incoming, keys, []), existing, keys)


def filter_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Anti-join a batch with unique keys against ``existing``, using null-safe equality.

    Existing rows are scanned, but only those that pass a Bloom filter of the batch are shuffled,
    so the shuffle does not grow with the history. ``keys_from`` should be cheap to read and must
    contain all of the batch's keys.
    """
    existing = existing.select(*keys)
    if not is_small(existing) and not is_small(batch):
        if keys_from is None:
            batch = keys_from = materialize(batch)
        existing = KeyFilter(keys_from, keys).possible(existing)
    return lookup(batch, existing, keys, "anti", nulls_match=True, skewed=False)
