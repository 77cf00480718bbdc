"""Language identification with span labels for mixed-language text.

A word's script narrows the candidates to the languages written in it. Naive Bayes over hashed
character n-grams scores the word for each candidate. Viterbi decoding then finds the best label
sequence, penalizing each language switch so that a single outlier word does not start a span.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import quote_identifier, unique_column_name
from starloom.llm.arrays import (
    lengths_to_offsets,
    chunk_by_weight,
    owners,
    positions_in_sequence,
)
from starloom.llm.columns import column, text_or_empty
from starloom.llm.scripts import SCRIPTS, ScriptTokens
from starloom.llm.tasks import annotate, to_list_array, chunk_by_bytes, sum_arrays
from starloom.llm.viterbi import best_spans

UNDETERMINED = "und"
# Together these limit the model size to 64 MB.
MAX_LANGUAGES = 256
BUCKET_BITS = 17
# A language uses a script if at least this fraction of its words are written in it.
MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the all-language mean in each language's n-gram distribution.
SMOOTHING = 0.02
# Scores are quantized to integers, and each word contributes at most MAX_WORD_EVIDENCE nats.
UNITS_PER_NAT = 64
MAX_WORD_EVIDENCE = 8
# Approximate limit on a text chunk's size in bytes multiplied by the number of languages.
WORKSPACE_BYTES = 1 << 20

_NUM_BUCKETS = 1 << BUCKET_BITS
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Model ``weights`` by n-gram bucket and language, and a script-by-language mask, ``writes``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray


def train_language_model(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model from per-language character n-gram and script counts over all labelled rows.

    If there are no labelled rows, the model classifies every text as undetermined.
    """
    labelled = docs.select(
        text_or_empty(text_col), column(lang_col).cast("string")
    ).toDF("text", "lang")
    labelled = labelled.filter("lang IS NOT NULL")
    doc_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in doc_counts.take(MAX_LANGUAGES + 1)] or [
        UNDETERMINED
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} distinct values")
    shape = len(languages), _NUM_BUCKETS + len(SCRIPTS)

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                lang_counts = counts[languages.index(lang.as_py())]
                for rows in chunk_by_bytes(texts, WORKSPACE_BYTES // 4):
                    tokens = ScriptTokens(texts[rows])
                    lang_counts[_NUM_BUCKETS:] += np.bincount(
                        tokens.scripts, minlength=len(SCRIPTS)
                    )
                    for buckets in _iter_ngram_buckets(tokens):
                        np.add.at(lang_counts, buckets, 1)
        return counts

    counts = sum_arrays(labelled, count_features, shape[0] * shape[1]).reshape(shape).T
    parts = np.split(counts, [_NUM_BUCKETS])
    ngram_probs, script_probs = (
        part / np.maximum(part.sum(axis=0), 1) for part in parts
    )
    mean_probs = ngram_probs.mean(axis=1, keepdims=True)
    ratios = np.divide(
        ngram_probs, mean_probs, out=np.ones_like(ngram_probs), where=mean_probs > 0
    )
    # The three n-grams of a letter overlap, so they are averaged instead of summed.
    weights = np.log(SMOOTHING + (1 - SMOOTHING) * ratios) * UNITS_PER_NAT / 3
    return LanguageModel(
        tuple(languages),
        weights.round().astype(np.int16, order="C"),
        script_probs >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add each text's ``spans``, its main language ``lang_pred`` and a ``score`` from 0 to 1.

    A span has a ``start``, an exclusive ``end`` in code points and a ``lang``. Starting one costs
    ``switch_penalty`` nats. The main language covers the most letters, with ties broken by training
    frequency. The score is the fraction of letters it covers times its probability on them.

    A text that is null or has no letters is ``und`` with score 0 and no spans. A text in scripts
    that no language uses gets the most frequent language and score 0. Texts are not truncated.
    Each input row, including duplicates, produces one output row. Other columns are preserved
    unless overwritten by a result column of the same name. Empty input produces an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty * UNITS_PER_NAT)

    def identify(texts: pa.Array) -> dict:
        return _identify_batch(model_bc.value, ScriptTokens(texts), penalty)

    chunk_bytes = WORKSPACE_BYTES // min(len(model.languages), 16)
    return annotate(docs, text_col, identify, _RESULT_SCHEMA, chunk_bytes)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (any, if None), and set ``lang_col`` to it."""
    row_col = unique_column_name("_row", docs)
    packed = docs.select(F.struct("*").alias(row_col), column(text_col).alias("text"))
    predictions = identify_languages(packed, model)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    filtered = predictions.filter(
        F.col("lang_pred").isin(sorted(allowed)) & (F.col("score") >= min_score)
    )
    relabelled = F.col(row_col).withField(
        quote_identifier(lang_col), F.col("lang_pred")
    )
    return filtered.select(relabelled.alias(row_col)).select(f"{row_col}.*")


def _iter_ngram_buckets(tokens: ScriptTokens) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the within-word 1-, 3- and 5-grams centred on each letter."""
    codes = tokens.codes
    factor = np.uint32(0x9E3779B1)
    far_left, left, centre, right, far_right = (
        codes[i : len(codes) - 4 + i] for i in range(5)
    )
    unigrams = centre * factor
    trigrams = ((unigrams + left) * factor + right) * factor
    fivegrams = (
        (trigrams + far_left * (left != 0)) * factor + far_right * (right != 0)
    ) * factor
    letter_positions = np.flatnonzero(centre != 0)
    for hashes in (unigrams, trigrams, fivegrams):
        yield (hashes.take(letter_positions) >> (32 - BUCKET_BITS)).astype(np.intp)


def _score_words(
    model: LanguageModel, tokens: ScriptTokens, penalty: int
) -> np.ndarray:
    """Return a language-by-word matrix of scores relative to each word's best language."""
    ngrams = list(_iter_ngram_buckets(tokens))
    lengths = tokens.ends - tokens.starts
    offsets = lengths_to_offsets(lengths)
    sums = np.empty((len(model.languages), len(lengths)), np.int64)
    for words in chunk_by_weight(lengths, WORKSPACE_BYTES // len(model.languages)):
        letters = slice(offsets[words.start], offsets[words.stop])
        letter_scores = sum(
            model.weights.take(buckets[letters], axis=0) for buckets in ngrams
        )
        sums[:, words] = np.add.reduceat(
            letter_scores.astype(np.int64), offsets[words] - letters.start
        ).T
    scores = np.maximum(
        sums - sums.max(axis=0), -MAX_WORD_EVIDENCE * UNITS_PER_NAT
    ).astype(np.int32)
    # Any candidate beats a language that the script rules out, even if it takes two switches.
    excluded_score = -(2 * penalty + MAX_WORD_EVIDENCE * UNITS_PER_NAT + 1)
    return np.where(model.writes.T[:, tokens.scripts], scores, excluded_score)


def _identify_batch(model: LanguageModel, tokens: ScriptTokens, penalty: int) -> dict:
    labels = pa.array([*model.languages, UNDETERMINED])
    text_idx = np.arange(len(tokens.counts))
    scores = _score_words(model, tokens, penalty)
    span_starts, states = best_spans(
        scores.T, positions_in_sequence(tokens.counts) == 0, penalty
    )
    n_words = np.diff(span_starts, append=len(tokens.starts))
    span_to_text = owners(tokens.counts)[span_starts]

    lengths = tokens.ends - tokens.starts
    in_script_lengths = (
        lengths * model.writes[tokens.scripts, np.repeat(states, n_words)]
    )
    coverage = np.zeros((len(text_idx), len(model.languages)))
    np.add.at(
        coverage,
        (span_to_text, states),
        np.add.reduceat(in_script_lengths, span_starts),
    )
    main_lang = coverage.argmax(axis=1)
    n_letters = np.bincount(
        span_to_text, np.add.reduceat(lengths, span_starts), len(text_idx)
    )

    logits = np.zeros_like(coverage)
    is_main = states == main_lang[span_to_text]
    np.add.at(
        logits,
        span_to_text[is_main],
        np.add.reduceat(scores, span_starts, axis=1).T[is_main] / UNITS_PER_NAT,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    main_share = coverage[text_idx, main_lang] / np.maximum(n_letters, 1)

    offsets = tokens.text_starts[span_to_text]
    starts = tokens.starts[span_starts] - offsets
    ends = tokens.ends[span_starts + n_words - 1] - offsets
    spans = pa.StructArray.from_arrays(
        [starts, ends, labels.take(states)], ["start", "end", "lang"]
    )
    return {
        "lang_pred": labels.take(
            np.where(tokens.counts > 0, main_lang, len(model.languages))
        ),
        "score": main_share * odds[text_idx, main_lang] / odds.sum(axis=1),
        "spans": to_list_array(
            lengths_to_offsets(np.bincount(span_to_text, minlength=len(text_idx))),
            spans,
        ),
    }
