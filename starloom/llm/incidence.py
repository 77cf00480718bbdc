"""Build the sparse document-shingle matrix, keeping only columns shared by multiple rows.

Entries are shuffled by column and then back by row in packed blocks, rather than as one Spark row
each, and the blocks are partitioned into buckets of bounded size. Hot columns, too frequent for one
bucket, are detected up front and partitioned by row, which changes the layout but never the result.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, distinct, mix64, find_runs
from starloom.llm.tasks import (
    annotate,
    to_list_array,
    flatten_lists,
    map_batches,
    map_groups,
    chunk_by_bytes,
)
from starloom.llm.words import TokenizedTexts, window_hashes
from starloom.scaling import shuffle_partitions

BUCKET_ENTRIES = 1_000_000
BLOCK_TEXT_BYTES = 4 << 20
# Sample one in this many entries as a probe. Up to HOT_COLUMNS columns reaching MIN_PROBES are hot.
PROBE_SPACING = 1024
MIN_PROBES = 4
HOT_COLUMNS = 1 << 16

_BLOCK_SCHEMA = "bucket int, keys array<bigint>, values array<bigint>"


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sets = []
    for rows in chunk_by_bytes(texts):
        words = TokenizedTexts(texts[rows])
        hashes = words.hashes()
        windows = window_hashes(hashes, width)
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= width:
                sets.append(distinct(windows[start : start + count - width + 1]))
            else:
                sets.append(window_hashes(hashes[start : start + count], max(count, 1)))
    return sets


def profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its hash and its shingle set's size, fingerprint and sampled probes."""

    def profile_batch(batch: pa.Array) -> dict:
        sets = build_shingle_sets(batch, width)
        fingerprints = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        sizes = np.array([len(shingles) for shingles in sets])
        entries = np.concatenate(sets).view(np.int64)
        seeds = np.repeat(np.frombuffer(b"".join(fingerprints), np.int64)[::2], sizes)
        probes = np.flatnonzero((entries ^ seeds) % PROBE_SPACING == 0)
        return {
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "probes": to_list_array(
                np.searchsorted(probes, lengths_to_offsets(sizes)), entries[probes]
            ),
        }

    schema = "n_shingles bigint, fingerprint binary, probes array<bigint>"
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    return annotate(hashed, "text", profile_batch, schema).drop("text")


def find_shared_columns(texts: DataFrame, profiles: DataFrame, width: int) -> DataFrame:
    """Return ``(set_id, columns)`` for each ``(doc_id, text)`` that shares a shingle with another.

    Column ids are sorted in ascending order within each row, and rarer columns have smaller ids.
    """
    n_entries = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * (n_entries // (n_partitions * BUCKET_ENTRIES) + 1)
    hot_bc = texts.sparkSession.sparkContext.broadcast(_estimate_hot_columns(profiles))
    to_columns = partial(_bucket_by_column, width=width, hot=hot_bc, buckets=n_buckets)
    by_column = map_batches(texts, to_columns, _BLOCK_SCHEMA)

    def map_buckets(blocks: DataFrame, function: Callable, schema: str) -> DataFrame:
        # Hash partitioning so few keys would cause skew, giving some tasks several times the work.
        return map_groups(
            blocks.repartitionById(n_partitions, "bucket"), ["bucket"], function, schema
        )

    by_row = map_buckets(
        by_column, partial(_bucket_by_row, hot=hot_bc, buckets=n_buckets), _BLOCK_SCHEMA
    )
    return map_buckets(by_row, _assemble_rows, "set_id bigint, columns array<bigint>")


def _estimate_hot_columns(profiles: DataFrame) -> pd.Series:
    """Estimate the row counts of the most frequent columns, indexed by shingle."""
    probe_counts = (
        profiles.select(F.explode("probes").alias("shingle")).groupBy("shingle").count()
    )
    frequent = probe_counts.where(F.col("count") >= MIN_PROBES).orderBy(
        F.desc("count"), "shingle"
    )
    top_counts = np.array(frequent.take(HOT_COLUMNS), np.int64).reshape(-1, 2)
    return pd.Series(top_counts[:, 1] * PROBE_SPACING, top_counts[:, 0])


def _bucket_by_column(
    batches: Iterator[pa.RecordBatch], width: int, hot: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], BLOCK_TEXT_BYTES):
            sets = build_shingle_sets(batch["text"][rows], width)
            shingles = np.concatenate(sets).view(np.int64)
            ids = np.repeat(batch["doc_id"][rows].to_numpy(), [len(s) for s in sets])
            is_hot = hot.value.index.get_indexer(shingles) >= 0
            yield _pack_into_buckets(
                np.where(is_hot, ids, shingles), buckets, shingles, ids
            )


def _bucket_by_row(bucket: pa.Table, hot: Broadcast, buckets: int) -> pa.Table:
    """Count column frequencies in a bucket, and rebucket the entries of shared columns by row."""
    (shingles, _), (ids, _) = flatten_lists(bucket["keys"]), flatten_lists(
        bucket["values"]
    )
    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    counts = lengths.copy()
    hot_idx = hot.value.index.get_indexer(shingles[order[starts]])
    counts[hot_idx >= 0] = hot.value.to_numpy()[hot_idx[hot_idx >= 0]]
    counts = np.repeat(counts, lengths)
    shared = order[counts > 1]
    counts = counts[counts > 1]
    # The top byte of a column id encodes its log frequency; the other bytes identify the shingle.
    log_freq = np.minimum(4 * np.log2(counts), 127).astype(np.int64)
    columns = log_freq << 56 | shingles[shared] & (1 << 56) - 1
    return pa.table(_pack_into_buckets(ids[shared], buckets, ids[shared], columns))


def _assemble_rows(bucket: pa.Table) -> pa.Table:
    (ids, _), (columns, _) = flatten_lists(bucket["keys"]), flatten_lists(
        bucket["values"]
    )
    order = np.lexsort((columns, ids))
    starts, lengths = find_runs(ids[order])
    return pa.table(
        {
            "set_id": ids[order[starts]],
            "columns": to_list_array(lengths_to_offsets(lengths), columns[order]),
        }
    )


def _pack_into_buckets(
    by: np.ndarray, buckets: int, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition entries on ``by`` and pack them into one row per bucket."""
    bucket = (mix64(by.view(np.uint64)) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    starts, lengths = find_runs(bucket[order])
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int32),
            "keys": to_list_array(offsets, keys[order]),
            "values": to_list_array(offsets, values[order]),
        }
    )
