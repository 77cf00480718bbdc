"""Tiled product of a sparse matrix and its transpose, limited to blocks that may hold similar rows.

Two similar rows must share a prefix column (prefix filtering). Each prefix column is assigned to
the block of its lowest row ID, so every similar pair shares a block. Blocks are hash-partitioned
into bounded-size strips, and each tile multiplies two strips. A tile emits only link counts and a
spanning forest, so a large cluster of near-duplicates is never materialized pair by pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, local_components
from starloom.llm.sparse_product import count_overlaps
from starloom.llm.tasks import flatten_lists, map_groups
from starloom.scaling import lookup, materialize

# Approximate upper bounds on the number of rows and entries per strip.
STRIP_ROWS = 1024
ROW_BLOCK_ENTRIES = 500_000
# Up to this many strips, multiplying all tiles of a block is cheaper than pruning them.
FEW_STRIPS = 16

_BLOCK_ASSIGNMENT_COLUMNS = ("set_id", "length", "block", "earlier_blocks")


def spanning_forests(rows: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Return ``(set_id, root)`` edges with the same connected components as the similarity graph.

    ``rows`` has ``set_id``, ``n_shingles``, ``copies``, the sorted ``columns`` and their ``prefix``
    length. With ``count_links``, a set's ``n_links`` values sum to the total copies of all sets
    linked to it. That requires computing every tile, which is quadratic in the block size.
    """
    assignments = _assign_strips(
        _assign_blocks(rows).withColumn("group", F.array_min("earlier_blocks"))
    )
    if count_links:
        return _multiply_tiles(assignments, rows, percent)
    is_large_block = F.col("outer_strips") > FEW_STRIPS
    forests = _multiply_tiles(assignments.filter(~is_large_block), rows, percent)
    large_blocks = assignments.filter(is_large_block)
    return (
        forests
        if large_blocks.isEmpty()
        else _connect_large_blocks(large_blocks, forests, rows, percent)
    )


def _connect_large_blocks(
    large_blocks: DataFrame, forests: DataFrame, rows: DataFrame, percent: int
) -> DataFrame:
    """Add the edges of large blocks, without comparing rows that are known to be connected.

    Two rounds of random partitioning, each comparing rows only within a strip, connect the core of
    a near-duplicate cluster. Only the rows left outside the core are then compared with all others.
    """
    num_strips = F.col("outer_strips") + F.col("core_strips")
    for salt in range(2):
        strip = F.pmod(F.xxhash64("set_id", F.lit(salt)), num_strips)
        assignments = large_blocks.withColumns(
            {"strip": strip, "others": F.array(strip)}
        )
        forests = forests.union(_multiply_tiles(assignments, rows, percent))
    roots = connected_components(forests.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    with_roots = lookup(large_blocks, roots, ["set_id"], "left", skewed=False)
    grouped = materialize(
        with_roots.selectExpr(
            *_BLOCK_ASSIGNMENT_COLUMNS, "coalesce(root, set_id) AS group"
        )
    )
    return forests.union(_multiply_tiles(_assign_strips(grouped), rows, percent))


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Return one row per ``(set_id, block)``, with the set's ``length`` and ``earlier_blocks``."""
    prefix_expr = "explode(slice(columns, 1, int(prefix))) AS column"
    prefix_entries = materialize(
        rows.selectExpr("set_id", "size(columns) AS length", prefix_expr)
    )
    column_blocks = materialize(
        prefix_entries.groupBy("column")
        .agg(F.min("set_id").alias("block"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    return materialize(
        lookup(prefix_entries, column_blocks, ["column"])
        .groupBy("set_id", "length")
        .agg(F.collect_set("block").alias("blocks"))
        .withColumn("block", F.explode("blocks"))
        .withColumn("earlier_blocks", F.expr("filter(blocks, other -> other < block)"))
        .select(*_BLOCK_ASSIGNMENT_COLUMNS)
    )


def _assign_strips(assignments: DataFrame) -> DataFrame:
    """Add each block assignment's ``strip`` and the strips to multiply it with (``others``).

    Rows in the same non-null ``group`` need not be compared. A block's largest group (its core)
    therefore gets separate strips that are paired only with the outer (non-core) strips. Blocks
    that contain only core rows are dropped.
    """
    load_expr = f"sum(least(greatest(length, {ROW_BLOCK_ENTRIES // STRIP_ROWS}), {ROW_BLOCK_ENTRIES})) AS load"
    largest_group = F.expr("max(if(group IS NULL, NULL, (load, group))) AS core")
    group_loads = assignments.groupBy("block", "group").agg(F.expr(load_expr))
    strip_counts = materialize(
        group_loads.groupBy("block")
        .agg(largest_group, F.sum("load").alias("total"))
        .filter(f"total > {ROW_BLOCK_ENTRIES} OR total = core.load")
        .selectExpr(
            "block",
            "core.group AS core",
            f"ceil(coalesce(core.load, 0) / {ROW_BLOCK_ENTRIES}) AS core_strips",
            f"ceil((total - coalesce(core.load, 0)) / {ROW_BLOCK_ENTRIES}) AS outer_strips",
        )
    )
    strip_expr = """if(group = core, outer_strips + pmod(xxhash64(set_id), core_strips),
                  pmod(xxhash64(set_id), outer_strips))"""
    others_expr = "sequence(0, outer_strips + if(group = core, 0, core_strips) - 1)"
    return (
        lookup(assignments, strip_counts, ["block"], "left")
        .fillna({"outer_strips": 1, "core_strips": 0})
        .filter("outer_strips > 0")
        .withColumns({"strip": F.expr(strip_expr), "others": F.expr(others_expr)})
    )


def _multiply_tiles(assignments: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Replicate each row to the ``(block, low, high)`` tiles of its strips and multiply them."""
    tiles = (
        assignments.select("set_id", "block", "earlier_blocks", "strip", "others")
        .join(rows.drop("prefix"), "set_id")
        .withColumn("others", F.explode("others"))
        .withColumns(
            {"low": F.least("strip", "others"), "high": F.greatest("strip", "others")}
        )
    )
    multiply = partial(_multiply_tile, percent=percent)
    schema = "set_id long, root long, n_links long"
    return materialize(map_groups(tiles, ["block", "low", "high"], multiply, schema))


def _multiply_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the linked rows of a tile, each with its local component root and link count."""
    ids, sizes, copies, strips = (
        tile[name].to_numpy() for name in ("set_id", "n_shingles", "copies", "strip")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(strips == low)
    right = np.flatnonzero(strips == high)

    def count_shared(name: str) -> np.ndarray:
        return count_overlaps(
            flatten_lists(tile[name].take(left)), flatten_lists(tile[name].take(right))
        )

    size_sums = np.add.outer(sizes[left], sizes[right])
    is_linked = (100 + percent) * count_shared("columns") >= percent * size_sums
    # A pair that shares several blocks is counted only in the first one.
    is_linked &= count_shared("earlier_blocks") == 0
    src, dst = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    src, dst = left[src], right[dst]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = ids[local_components(len(ids), src, dst)]
    return pa.table({"set_id": ids, "root": roots, "n_links": link_counts}).filter(
        link_counts > 0
    )
