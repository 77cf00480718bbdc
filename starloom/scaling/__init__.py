"""Joins and window functions that stay parallel under heavy key skew."""

from starloom.scaling.asof import History
from starloom.scaling.concurrency import together
from starloom.scaling.joins import bounded_lookup, has_hot_key, lookup, sparse_lookup
from starloom.scaling.membership import KeyFilter, split_off_repeats
from starloom.scaling.ordering import number_rows, running_totals, walk_groups
from starloom.scaling.scratch import materialize, new_folder, scratch_scope
from starloom.scaling.sizing import (
    is_small,
    rereadable,
    settle,
    shuffle_partitions,
    spread,
)

__all__ = [
    "History",
    "KeyFilter",
    "bounded_lookup",
    "has_hot_key",
    "is_small",
    "lookup",
    "materialize",
    "new_folder",
    "number_rows",
    "rereadable",
    "running_totals",
    "scratch_scope",
    "settle",
    "shuffle_partitions",
    "sparse_lookup",
    "split_off_repeats",
    "spread",
    "together",
    "walk_groups",
]
