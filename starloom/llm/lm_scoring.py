"""Text scoring with a hashed maximum-entropy language model trained on the corpus with Spark.

A word's class is a hash of its suffix. Given the preceding words, ``maxent`` predicts the class and
then the word within that class. Every vocabulary word is a distinct context and outcome.

The vocabulary is a table of unbounded size. Only the most frequent words are broadcast; all other
tokens are looked up with a join, then used for training and scoring in the same way. Words are
compared by hash.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, mix64, find_runs
from starloom.llm.columns import column, text_or_empty
from starloom.llm.maxent import FactoredSoftmax, build_histories, log_ratios
from starloom.llm.tasks import (
    annotate,
    to_list_array,
    flatten_lists,
    map_batches,
    chunk_by_bytes,
    sum_arrays,
)
from starloom.llm.word_tree import CLASSES, PSEUDO_COUNT, WordTree
from starloom.llm.words import TokenizedTexts
from starloom.scaling import lookup, materialize

# Maximum number of words to broadcast. Does not affect the trained model.
MAX_FREQUENT_WORDS = 1 << 21
# Word counts are pre-aggregated over text chunks of this size before being returned to Spark.
COUNTING_BYTES = 16 << 20
# Number of leading hash bits that define a word's shard. A shard's counts are shuffled together.
SHARD_BITS = 12
MIN_HASH_BITS = 16
# Tokens required per additional task, since each emits a full gradient regardless of input size.
TOKENS_PER_GRADIENT = 1 << 21
# Approximate tokens per partial sum. A single large float32 sum would lose the small terms.
TOKENS_PER_SUM = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_END_OF_TEXT = 0
_IS_PUNCTUATION = np.array(
    [code < 0x80 and not chr(code).isalnum() for code in range(256)]
)
_CLASS_BY_SUFFIX = (mix64(np.arange(1 << 16, dtype=np.uint64)) % CLASSES).astype(
    np.uint8
)
_HISTORY_COLUMNS = ("before_1", "before_2", "before_3")
_NGRAM_COLUMNS = ("word", *_HISTORY_COLUMNS)
_NGRAM_SCHEMA = ", ".join(f"{name} bigint" for name in _NGRAM_COLUMNS)


class Lexicon:
    """Lookup table from frequent words to their symbols.

    Words are stored as sorted hashes, so the leading bits narrow a search to a few positions.
    """

    def __init__(self, words: np.ndarray, symbols: np.ndarray):
        order = np.argsort(words)
        # Append a sentinel so that every search terminates.
        self._words = np.append(words[order], np.iinfo(np.int64).max)
        self._symbols = np.append(symbols[order], -1)
        self._bits = len(self._words).bit_length()

    @property
    def words(self) -> np.ndarray:
        """The frequent words, in ascending order."""
        return self._words[:-1]

    def encode(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's symbol, or -1 if it must be looked up in the full vocabulary."""
        indices, is_found = self._search(tokens)
        return np.where(is_found, self._symbols.take(indices), -1)

    def lacks(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that must be looked up in the full vocabulary."""
        indices, is_found = self._search(tokens)
        return ~is_found | (indices == len(self.words))

    def _search(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self._starts.take(self._buckets(tokens)).astype(np.int64)
        candidates = self._words.take(indices)
        pending = np.flatnonzero(candidates < tokens)
        while len(pending):
            indices[pending] = next_indices = indices.take(pending) + 1
            candidates[pending] = words = self._words.take(next_indices)
            pending = pending.compress(words < tokens.take(pending))
        return indices, candidates == tokens

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self._buckets(self._words))).astype(
            np.int32
        )

    def _buckets(self, words: np.ndarray) -> np.ndarray:
        return (words >> (64 - self._bits)) + (1 << (self._bits - 1))


@dataclass(frozen=True)
class TextModel:
    """A trained language model.

    ``vocabulary`` holds each training ``word``, its count ``n``, and ``place``, its index among the
    words with the same class and count.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    softmax: FactoredSoftmax


def train_text_model(
    docs: DataFrame, *, text_col: str = "text", steps: int = 4, max_hash_bits: int = 20
) -> TextModel:
    """Count all tokens, then fit the weights in a single pass over the corpus.

    Text is split on ASCII whitespace, and A-Z is lowercased. Every text, even a null or empty one,
    gets an end-of-text token. Texts are assigned by hash to ``steps`` mini-batches. Each batch's
    gradient is summed across all partitions before the weights are updated, so the model is
    independent of partitioning, apart from rounding, and failed tasks are safe to retry.

    Each feature's hash table grows with the corpus but is capped at ``2 ** max_hash_bits`` weights,
    since every task holds a copy. A fuller table drops no words or n-grams, but more of them share
    a weight through hash collisions.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    tier_keys = F.pmod("word", CLASSES), F.col("n")
    index_in_tier = (
        F.row_number().over(Window.partitionBy(*tier_keys).orderBy("word")) - 1
    )
    vocabulary = materialize(_count_words(texts).withColumn("place", index_in_tier))
    tiers = vocabulary.groupBy(*tier_keys).count().toArrow()
    classes, counts, sizes = (values.to_numpy() for values in tiers.columns)
    n_tokens = int(counts @ sizes)
    n_distinct = int(sizes.sum())
    tree = WordTree(classes, counts, sizes)
    cutoff = tree.count_at(MAX_FREQUENT_WORDS)
    lexicon = _build_lexicon(tree, vocabulary.filter(F.col("n") > cutoff))

    # Each task emits a full gradient, so give a step's tasks as much input as a scan task.
    sc = docs.sparkSession.sparkContext
    n_tasks = max(texts.rdd.getNumPartitions() // max(steps, 1), sc.defaultParallelism)
    n_tasks = min(n_tasks, n_tokens // (max(steps, 1) * TOKENS_PER_GRADIENT) + 1)
    n_rare_tasks = math.ceil(
        n_tasks * (counts * sizes)[counts <= cutoff].sum() / (n_tokens or 1)
    )
    lexicon_bc = sc.broadcast(lexicon)
    batched_texts = texts.withColumn("step", F.pmod(F.xxhash64("text"), steps))
    rare = (
        _find_rare_tokens(batched_texts, lexicon_bc, vocabulary)
        if steps and n_rare_tasks
        else None
    )
    hash_bits = min(
        max((n_tokens * CLASSES).bit_length(), MIN_HASH_BITS), max_hash_bits
    )
    softmax = FactoredSoftmax(tree, hash_bits)
    for step in range(steps):
        batch = batched_texts.filter(F.col("step") == step).coalesce(n_tasks)
        if rare is not None:
            rare_batch = rare.filter(F.col("step") == step).coalesce(n_rare_tasks)
            batch = batch.unionByName(rare_batch, allowMissingColumns=True)
        softmax.take_step(_compute_gradient(batch, lexicon_bc, softmax))
    lexicon_bc.destroy()
    return TextModel(vocabulary, n_tokens, n_distinct, lexicon, softmax)


def score_texts(
    docs: DataFrame, model: TextModel, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.

    Both scores are log10 probabilities of the whole text: ``score`` uses the full model, and
    ``unigram_score`` uses only the training counts, with add-0.5 smoothing and a single unknown
    word. ``n_known`` is the number of tokens that were seen in training.

    A null or empty text has only the end-of-text token. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored. Empty input returns an empty
    DataFrame. If the model was trained on an empty corpus, every token is unknown.
    """
    lexicon_bc, softmax_bc = map(
        docs.sparkSession.sparkContext.broadcast, (model.lexicon, model.softmax)
    )
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    annotated = annotate(
        texts,
        "text",
        lambda batch: _score_batch(lexicon_bc.value, softmax_bc.value, batch),
        f"n_tokens bigint, log_counts double, log_p double, rare array<struct<{_NGRAM_SCHEMA}>>",
    )
    partial_scores = materialize(
        annotated.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    def score_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_probs = softmax_bc.value.log_probabilities(
                *_get_symbols_and_history(softmax_bc.value.tree, batch)
            )
            yield pa.record_batch(
                {"row": batch["row"], "n": batch["n"], "log_p": log_probs}
            )

    rare = lookup(
        partial_scores.select("row", F.inline("rare")),
        model.vocabulary,
        ["word"],
        "left",
    )
    rare_scores = (
        map_batches(
            rare.fillna(0), score_rare_tokens, "row bigint, n bigint, log_p double"
        )
        .groupBy("row")
        .agg(
            F.count_if(F.col("n") > 0).alias("rare_known"),
            F.sum(F.log10(1 + F.col("n") / PSEUDO_COUNT)).alias("rare_gain"),
            F.sum("log_p").alias("rare_log_p"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_gain", F.lit(0.0))
    log_total = np.log10(model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1)).item()
    score = F.col("log_p") + F.coalesce("rare_log_p", F.lit(0.0))
    frequent_scores = partial_scores.withColumn(
        "n_frequent", F.expr("n_tokens - size(rare)")
    ).drop("rare")
    return lookup(frequent_scores, rare_scores, ["row"], "left", skewed=False).select(
        F.col("doc_id").alias(id_col),
        "n_tokens",
        F.expr("n_frequent + coalesce(rare_known, 0) AS n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text token counts. A token's class is ``hash % CLASSES``."""
    words = TokenizedTexts(texts)
    data = words.data
    last = words.ends - 1
    last -= _IS_PUNCTUATION.take(data.take(last)) & (last > words.starts)
    suffixes = data.take(last - 1).astype(np.uint16) << 8 | data.take(last)
    tokens = words.hashes()
    tokens &= ~np.uint64(CLASSES - 1)
    tokens |= _CLASS_BY_SUFFIX.take(suffixes)
    return (
        np.insert(tokens.view(np.int64), words.bounds[1:], _END_OF_TEXT),
        words.counts + 1,
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` and its count ``n``. Words stay packed in arrays until fully summed."""
    partial_counts = map_batches(
        texts, _count_tokens, "shard bigint, word array<bigint>, n array<bigint>"
    )
    by_shard = partial_counts.repartition("shard").sortWithinPartitions("shard")
    return map_batches(by_shard, _merge_counts, "word bigint, n bigint")


def _shard_ids(words: np.ndarray) -> np.ndarray:
    return words >> (64 - SHARD_BITS)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in (
            batch["text"][rows]
            for rows in chunk_by_bytes(batch["text"], COUNTING_BYTES)
        ):
            tokens = np.concatenate(
                [_tokenize(texts[rows])[0] for rows in chunk_by_bytes(texts)]
            )
            tokens.sort()
            starts, counts = find_runs(tokens)
            words = tokens[starts]
            shard_starts, sizes = find_runs(_shard_ids(words))
            lists = (
                to_list_array(lengths_to_offsets(sizes), values)
                for values in (words, counts)
            )
            yield pa.record_batch(
                [_shard_ids(words[shard_starts]), *lists], ["shard", "word", "n"]
            )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial counts sorted by ascending shard, buffering only the current shard's totals."""
    buffer = pa.record_batch(
        {"word": np.empty(0, np.int64), "n": np.empty(0, np.int64)}
    )
    for batch in filter(len, batches):
        words, counts = (
            np.append(buffer[name], flatten_lists(batch[name])[0])
            for name in ("word", "n")
        )
        order = np.argsort(words, kind="stable")
        starts, _ = find_runs(words.take(order))
        words = words.take(order[starts])
        counts = np.add.reduceat(counts.take(order), starts)
        merged = pa.record_batch({"word": words, "n": counts})
        last_shard_start = np.searchsorted(_shard_ids(words), _shard_ids(words[-1]))
        buffer = merged[last_shard_start:]
        yield merged[:last_shard_start]
    yield buffer


def _symbols(tree: WordTree, entries: pa.Table | pa.RecordBatch) -> np.ndarray:
    return tree.symbols(*(entries[name].to_numpy() for name in ("word", "n", "place")))


def _build_lexicon(tree: WordTree, frequent_words: DataFrame) -> Lexicon:
    entries = frequent_words.toArrow()
    return Lexicon(entries["word"].to_numpy(), _symbols(tree, entries))


def _get_symbols_and_history(
    tree: WordTree, tokens: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols and histories of tokens that were joined to the vocabulary."""
    return _symbols(tree, tokens), np.stack(
        [tokens[name].to_numpy() for name in _HISTORY_COLUMNS]
    )


def _select_ngrams(
    tokens: np.ndarray, history: np.ndarray, indices: np.ndarray
) -> dict:
    return dict(zip(_NGRAM_COLUMNS, (tokens[indices], *history.take(indices, axis=1))))


def _find_rare_tokens(
    texts: DataFrame, lexicon_bc: Broadcast, vocabulary: DataFrame
) -> DataFrame:
    """Return the tokens missing from the lexicon, with their step, history and vocabulary entry."""

    def extract_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_by_bytes(batch["text"]):
                tokens, lengths = _tokenize(batch["text"][rows])
                rare_idx = np.flatnonzero(lexicon_bc.value.lacks(tokens))
                steps = np.repeat(batch["step"][rows].to_numpy(), lengths)
                ngrams = _select_ngrams(
                    tokens, build_histories(tokens, lengths), rare_idx
                )
                yield pa.record_batch({"step": steps[rare_idx], **ngrams})

    rare_ngrams = map_batches(
        texts, extract_rare_ngrams, f"step bigint, {_NGRAM_SCHEMA}"
    )
    return materialize(lookup(rare_ngrams, vocabulary, ["word"], skewed=False))


def _compute_gradient(
    rows: DataFrame, lexicon_bc: Broadcast, softmax: FactoredSoftmax
) -> np.ndarray:
    """Compute ``log_ratios`` for all weights from a union of text rows and rare-token rows."""
    softmax_bc = rows.sparkSession.sparkContext.broadcast(softmax)
    shape = (2, len(softmax.weights))

    def iter_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            texts = batch["text"].drop_null()
            for chunk in chunk_by_bytes(texts):
                tokens, lengths = _tokenize(texts[chunk])
                symbols = lexicon_bc.value.encode(tokens)
                history = build_histories(tokens, lengths)
                frequent_idx = np.flatnonzero(symbols >= 0)
                yield symbols[frequent_idx], history.take(frequent_idx, axis=1)
            if batch["text"].null_count:
                yield _get_symbols_and_history(
                    softmax_bc.value.tree, batch.filter(batch["text"].is_null())
                )

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape, np.float32)
        counts = np.zeros(shape, np.float32)
        n_tokens = 0
        for symbols, history in iter_examples(batches):
            softmax_bc.value.statistics(symbols, history, counts)
            n_tokens += len(symbols)
            if n_tokens >= TOKENS_PER_SUM:
                totals += counts
                counts[:], n_tokens = 0, 0
        return np.add(counts, totals, out=counts)

    with _shuffle_cleanup_enabled(rows.sparkSession):
        gradient = sum_arrays(
            rows, accumulate_counts, shape[1], single=True, combine=log_ratios
        )
    softmax_bc.destroy()
    return gradient


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable post-query shuffle file cleanup so gradients do not accumulate on disk."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def _score_batch(lexicon: Lexicon, softmax: FactoredSoftmax, texts: pa.Array) -> dict:
    """Return partial sums per text. Rare tokens count as unknown and are listed to score later."""
    tokens, lengths = _tokenize(texts)
    symbols = lexicon.encode(tokens)
    history = build_histories(tokens, lengths)
    frequent_idx = np.flatnonzero(symbols >= 0)
    rare_idx = np.flatnonzero(symbols < 0)
    frequent_symbols = symbols.take(frequent_idx)
    log_counts = np.full(len(tokens), np.log10(PSEUDO_COUNT))
    log_probs = np.zeros(len(tokens))
    log_counts[frequent_idx] = softmax.tree.log_counts(frequent_symbols)
    log_probs[frequent_idx] = softmax.log_probabilities(
        frequent_symbols, history.take(frequent_idx, axis=1)
    )
    offsets = lengths_to_offsets(lengths)
    ngrams = pa.record_batch(_select_ngrams(tokens, history, rare_idx))
    return {
        "n_tokens": lengths,
        "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
        "log_p": np.add.reduceat(log_probs, offsets[:-1]),
        "rare": to_list_array(
            np.searchsorted(rare_idx, offsets), ngrams.to_struct_array()
        ),
    }
