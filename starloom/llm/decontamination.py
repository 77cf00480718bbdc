"""Detect benchmark contamination in training text using BM25 retrieval and an overlap check.

Items are split into short *units* and indexed by word bigrams. Documents are split into passages
that overlap by one unit length, so each unit fits entirely in a passage. Every passage is a query,
and block-max WAND retrieves every unit that reaches the threshold. A retrieved item is reported
only if its question and answer pass the overlap check against the text around the passage.

Spark builds the index using statistics over all items. It is broadcast in shards of bounded size,
and the documents are scanned once per shard and never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import lengths_to_offsets, distinct, find_runs
from starloom.llm.columns import column, text_or_empty, with_row_key
from starloom.llm.tasks import annotate, to_list_array, map_batches, chunk_by_bytes
from starloom.llm.wand import ImpactIndex
from starloom.llm.words import PUNCTUATION_TABLE, TokenizedTexts, window_hashes
from starloom.scaling import lookup, materialize, running_totals, sparse_lookup

TERM_WORDS = 2
UNIT_TERMS = 24
BM25_K1, BM25_B = 1.2, 0.75
# Impacts are integers, scaled so that a unit gets this score against its own text.
FULL_SCORE = 1 << 20
# Item words per shard, exceeded by at most one item. The resulting index is about 60 MB.
SHARD_WORDS = 1_000_000
# Overlap counts words in shared n-grams of this length. Shorter items cannot be matched reliably.
MATCH_WORDS = 4

_MEASURES = ("bm25", "question_overlap", "answer_overlap", "longest_run")


class ContaminationRule(NamedTuple):
    """Thresholds for flagging a document as contaminated by a benchmark item.

    An item is a candidate if a passage reaches the fraction ``min_bm25`` of the self-score of one
    of its units. At least ``min_words`` of its words must then overlap (all, if it has fewer), and
    they must cover ``min_overlap`` of the question or include ``min_run`` consecutive words.
    """

    min_bm25: float = 0.2
    min_words: int = 8
    min_overlap: float = 0.5
    min_run: int = 13


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Return one row per matching pair of document row and benchmark item.

    The output has ``doc_id``, ``item_id``, the best normalized ``bm25`` score, the fractions
    ``question_overlap`` and ``answer_overlap`` (null without an answer), and the ``longest_run`` of
    overlapping words. Case, punctuation and whitespace are ignored; each Chinese, Japanese or
    Thai character counts as a word.

    Null texts, questions and answers are treated as empty, and nothing is truncated. Items with
    fewer than four words are ignored, and items with identical words are deduplicated, keeping the
    smallest id. Ids are only passed through, so nulls and duplicates are allowed. Other columns
    are ignored. The result is empty if either input is empty.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    items = _shard_items(items, item_col, question_col, answer_col)
    postings = _build_postings(items)
    schema = StructType([texts.schema["doc_id"], items.schema["item_id"]]).toNullable()
    for name in _MEASURES:
        schema.add(name, "double")

    shards = sorted(shard for (shard,) in items.select("shard").distinct().collect())
    matches = [texts.sparkSession.createDataFrame([], schema)] if not shards else []
    for shard in shards:
        in_shard = F.col("shard") == shard
        index = _IndexShard(
            items.filter(in_shard).toArrow(), postings.filter(in_shard).toArrow()
        )
        index_bc = texts.sparkSession.sparkContext.broadcast(index)
        matches.append(
            materialize(map_batches(texts, partial(_search, index_bc, rule), schema))
        )
        index_bc.destroy()
    return reduce(DataFrame.union, matches).withColumn(
        "longest_run", F.expr("bigint(longest_run)")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **item_columns: str,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    keyed, key = with_row_key(docs, id_col, text_col)
    matches = find_contamination(
        keyed, items, rule, id_col=key, text_col=text_col, **item_columns
    )
    contaminated_keys = materialize(
        matches.select(F.col("doc_id").alias(key)).distinct()
    )
    return sparse_lookup(keyed, contaminated_keys, [key], "anti").drop(key)


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    # Replace punctuation in any script with spaces, and pad single-character words with spaces.
    pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
    return TokenizedTexts(
        pc.replace_substring_regex(texts, pattern, r" \1 "), PUNCTUATION_TABLE
    )


def _shard_items(
    items: DataFrame, item_col: str, question_col: str, answer_col: str | None
) -> DataFrame:
    """Convert items to word hashes, deduplicate them, and assign shards and unit id ranges."""

    def count_question_words(texts: pa.Array) -> dict:
        return {"asked": _normalize_words(texts).counts}

    def hash_words_and_terms(texts: pa.Array) -> dict:
        words = _normalize_words(texts)
        hashes = words.hashes()
        terms = window_hashes(
            np.append(hashes, np.zeros(TERM_WORDS - 1, np.uint64)), TERM_WORDS
        )
        return {
            "words": to_list_array(words.bounds, hashes.view(np.int64)),
            "terms": to_list_array(words.bounds, terms.view(np.int64)),
        }

    question = text_or_empty(question_col)
    full_text = (
        F.concat_ws(" ", question, text_or_empty(answer_col))
        if answer_col
        else question
    )
    rows = items.select(column(item_col), question, full_text).toDF(
        "item_id", "question", "whole"
    )
    rows = annotate(rows, "question", count_question_words, "asked bigint")
    rows = annotate(
        rows, "whole", hash_words_and_terms, "words array<bigint>, terms array<bigint>"
    )
    distinct_items = materialize(
        rows.filter(F.size("words") >= MATCH_WORDS)
        .groupBy("words", "asked", "terms")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("terms", F.slice("terms", 1, F.size("words") - TERM_WORDS + 1))
        .withColumn("units", F.ceil(F.size("terms") / UNIT_TERMS))
    )
    with_offsets = running_totals(
        distinct_items,
        ["words", "asked"],
        word_end=F.size("words"),
        unit_end=F.col("units"),
    )
    return with_offsets.withColumn("shard", F.expr(f"word_end div {SHARD_WORDS}"))


def _build_postings(items: DataFrame) -> DataFrame:
    """Build ``(shard, term, unit, impact)`` postings from global BM25 weights, scaled per unit."""
    n_units, n_terms = items.agg(F.sum("units"), F.sum(F.size("terms"))).first()
    n_units, mean_length = n_units or 0, (n_terms or 1) / (n_units or 1)
    term_freqs = materialize(
        items.selectExpr("*", "size(terms) AS n", "posexplode(terms) AS (place, term)")
        .groupBy(
            "shard", F.expr("unit_end - units + place * units div n AS unit"), "term"
        )
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs = materialize(term_freqs.groupBy("term").agg(F.count("*").alias("df")))
    unit_window = Window.partitionBy("unit")
    tf = F.col("tf")
    df = F.col("df")
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.sum(tf).over(unit_window) / mean_length
    )
    weight = (
        F.log1p((n_units - df + 0.5) / (df + 0.5))
        * tf
        * (BM25_K1 + 1)
        / (tf + length_norm)
    )
    impact = F.ceil(FULL_SCORE * F.col("weight") / F.sum("weight").over(unit_window))
    weighted = lookup(term_freqs, doc_freqs, ["term"]).withColumn("weight", weight)
    return materialize(weighted.select("shard", "term", "unit", impact.alias("impact")))


class _IndexShard:
    """A shard of benchmark items and the inverted index of their units."""

    def __init__(self, items: pa.Table, postings: pa.Table):
        items = items.sort_by("unit_end")
        self.items = items.select(["item_id", "words", "asked"]).combine_chunks()
        self._unit_bounds = lengths_to_offsets(items["units"].to_numpy())
        terms, units, impacts = (
            postings[name].to_numpy() for name in ("term", "unit", "impact")
        )
        self._index = ImpactIndex(terms, units - units.min(), impacts)

    def retrieve(
        self, words: TokenizedTexts, hashes: np.ndarray, min_bm25: float
    ) -> Iterator[tuple]:
        """Yield ``(text index, item index, best score, matching passages)`` per candidate pair.

        Passage ``p`` of a text covers strides ``p - 1`` and ``p``, each of ``UNIT_TERMS`` terms.
        """
        term_ids = self._index.terms.get_indexer(
            window_hashes(hashes, TERM_WORDS).view(np.int64)
        )
        pos = np.flatnonzero(term_ids >= 0)
        texts = np.searchsorted(words.bounds, pos, "right") - 1
        in_bounds = pos + TERM_WORDS <= words.bounds[texts + 1]
        pos, texts = pos[in_bounds], texts[in_bounds]
        offsets = lengths_to_offsets(words.counts // UNIT_TERMS + 2)
        vocab_size = len(self._index.terms)
        query_keys = (
            offsets[texts] + (pos - words.bounds[texts]) // UNIT_TERMS
        ) * vocab_size + term_ids[pos]
        queries = np.divmod(
            distinct(np.append(query_keys, query_keys + vocab_size)), vocab_size
        )
        threshold = max(round(min_bm25 * FULL_SCORE), 1)
        passages, units, scores = self._index.search(*queries, threshold).T

        texts = np.searchsorted(offsets, passages, "right") - 1
        items = np.searchsorted(self._unit_bounds, units, "right") - 1
        pair_keys = texts * len(self.items) + items
        order = np.argsort(pair_keys)
        for start, length in zip(*find_runs(pair_keys[order])):
            hits = order[start : start + length]
            text_idx = texts[hits[0]]
            best_score = min(scores[hits].max() / FULL_SCORE, 1.0)
            yield text_idx, items[hits[0]], best_score, passages[hits] - offsets[
                text_idx
            ]

    def verify(
        self,
        item_idx: int,
        text: np.ndarray,
        passages: np.ndarray,
        rule: ContaminationRule,
    ):
        """Return an item's overlap metrics around the passages, or None if ``rule`` is not met."""
        strides = distinct(np.add.outer(passages, np.arange(-3, 3)).ravel())
        positions = np.add.outer(strides * UNIT_TERMS, np.arange(UNIT_TERMS)).ravel()
        context = text[positions[(positions >= 0) & (positions < len(text))]]
        words = self.items["words"][item_idx].values.to_numpy().view(np.uint64)
        parts = np.split(words, [self.items["asked"][item_idx].as_py()])
        question_mask, answer_mask = (_overlap_mask(part, context) for part in parts)
        ngram_mask = _shared_window_mask(words, context, MATCH_WORDS)
        starts, lengths = find_runs(ngram_mask)
        longest_run = (lengths + MATCH_WORDS - 1)[ngram_mask[starts]].max(initial=0)
        overlaps = [
            mask.mean() if len(mask) else None for mask in (question_mask, answer_mask)
        ]
        has_min_words = question_mask.sum() + answer_mask.sum() >= min(
            rule.min_words, len(words)
        )
        if has_min_words and (
            (overlaps[0] or 0) >= rule.min_overlap or longest_run >= rule.min_run
        ):
            return *overlaps, longest_run
        return None


def _shared_window_mask(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    text_ngrams = set(window_hashes(text, width).tolist())
    return np.array(
        [ngram in text_ngrams for ngram in window_hashes(words, width).tolist()], bool
    )


def _overlap_mask(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that also occurs in ``text``."""
    width = min(MATCH_WORDS, len(words))
    if not width:
        return np.zeros(0, bool)
    return np.convolve(_shared_window_mask(words, text, width), np.ones(width)) > 0


def _search(
    shared: Broadcast, rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = shared.value
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_by_bytes(batch["text"])
    ):
        words = _normalize_words(chunk["text"])
        hashes = words.hashes()
        matches = []
        for text_idx, item_idx, score, passages in shard.retrieve(
            words, hashes, rule.min_bm25
        ):
            text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            if overlaps := shard.verify(item_idx, text_hashes, passages, rule):
                matches.append((text_idx, item_idx, score, *overlaps))
        if matches:
            texts, items, *measures = map(list, zip(*matches))
            ids = chunk["doc_id"].take(texts), shard.items["item_id"].chunk(0).take(
                items
            )
            values = [*ids, *(pa.array(measure, pa.float64()) for measure in measures)]
            yield pa.record_batch(values, ["doc_id", "item_id", *_MEASURES])
