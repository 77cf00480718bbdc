"""Test the language model against reference word counts, numerical gradients and held-out text."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import lm_scoring, maxent
from starloom.llm.arrays import positions_in_sequence
from starloom.llm.lm_scoring import Lexicon, score_texts, train_text_model
from starloom.llm.maxent import FactoredSoftmax, build_histories
from starloom.llm.word_tree import CLASSES, WordTree
from tests.helpers import collect_metric, settings, watching_writes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    ascii_lower,
    prose,
    table,
    with_conflicting_columns,
    words,
)


def tokens(text: str | None) -> list:
    return [*words(ascii_lower(text)), None]


def generate_markov_texts(rng: random.Random, n_texts: int, lag: int) -> list[str]:
    """Generate texts where each word is usually determined by the word ``lag`` positions earlier."""
    vocabulary = prose(random.Random(0), 80).split()
    texts = []
    for _ in range(n_texts):
        word_ids = rng.choices(range(80), k=lag)
        while len(word_ids) < 60:
            word_ids.append(
                (word_ids[-lag] * 7 + 1) % 80
                if rng.random() < 0.8
                else rng.randrange(80)
            )
        texts.append(" ".join(vocabulary[word_id] for word_id in word_ids))
    return texts


@pytest.fixture
def tiers() -> tuple[np.ndarray, ...]:
    """Return five frequency tiers per word class, each containing up to eleven words."""
    classes = np.repeat(np.arange(CLASSES), 5)
    counts = np.tile([1, 2, 3, 10, 500], CLASSES)
    return classes, counts, np.random.default_rng(0).integers(1, 12, len(classes))


@pytest.fixture
def softmax(tiers) -> FactoredSoftmax:
    rng = np.random.default_rng(1)
    untrained_model = FactoredSoftmax(WordTree(*tiers), 16)
    weights = rng.normal(0, 0.5, len(untrained_model.weights)).astype(np.float32)
    return FactoredSoftmax(untrained_model.tree, untrained_model.bits, weights)


@pytest.fixture
def symbols(tiers, softmax) -> np.ndarray:
    """Return the symbols for all words, including each class's unknown word."""
    (classes, counts, sizes), zeros = tiers, np.zeros(CLASSES, int)
    known_symbols = softmax.tree.symbols(
        classes.repeat(sizes), counts.repeat(sizes), positions_in_sequence(sizes)
    )
    return np.concatenate(
        [known_symbols, softmax.tree.symbols(np.arange(CLASSES), zeros, zeros)]
    )


def test_probabilities_sum_to_one_in_any_context(softmax, symbols):
    for context in ([], [5], [900, 17, 3, 44]):
        sequences = np.column_stack(
            [np.tile(np.array(context, int), (len(symbols), 1)), symbols]
        )
        history = build_histories(
            sequences.ravel(), np.full(len(sequences), sequences.shape[1])
        )
        log_probs = softmax.log_probabilities(
            symbols, history.reshape(3, *sequences.shape)[:, :, -1]
        )
        assert (10**log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_observed_minus_expected_counts_match_numerical_gradient(softmax, symbols):
    symbols = symbols[np.random.default_rng(2).integers(0, 40, 50)]
    history = build_histories(symbols, np.array([20, 30]))
    gradient = np.subtract(*softmax.statistics(symbols, history))
    perturbation = np.sign(gradient) * 1e-3
    log_prob_minus, log_prob_plus = (
        FactoredSoftmax(
            softmax.tree, softmax.bits, softmax.weights + sign * perturbation
        )
        .log_probabilities(symbols, history)
        .sum()
        for sign in (-1, 1)
    )
    assert (log_prob_plus - log_prob_minus) * math.log(10) / 2 == pytest.approx(
        gradient @ perturbation, rel=1e-2
    )


@pytest.fixture
def examples(symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return Zipf-distributed symbols and their histories."""
    sampled_symbols = symbols[np.random.default_rng(3).zipf(1.2, 3000) % len(symbols)]
    return sampled_symbols, build_histories(sampled_symbols, np.full(60, 50))


def test_exponentials_are_not_recomputed(softmax, examples):
    softmax.log_probabilities(*examples)
    with patch.object(np, "exp", wraps=np.exp) as exp_spy:
        softmax.log_probabilities(*examples)
        softmax.statistics(*examples)
    assert exp_spy.call_count == 0


def test_uses_fewer_scatter_adds_per_token_than_classes(softmax, examples):
    with patch.object(np, "add", wraps=np.add) as add_spy:
        softmax.statistics(*examples)
    assert (
        0
        < sum(call.args[1].size for call in add_spy.at.call_args_list)
        < CLASSES * len(examples[0])
    )


def test_results_do_not_depend_on_batch_size(softmax, examples):
    log_probs = softmax.log_probabilities(*examples)
    counts = softmax.statistics(*examples)
    with patch.multiple(maxent, BATCH_TOKENS=7, FORK_BATCH_TOKENS=100):
        assert np.allclose(softmax.log_probabilities(*examples), log_probs, rtol=1e-6)
        assert np.allclose(softmax.statistics(*examples), counts, rtol=1e-4)


def test_context_hashing_does_not_depend_on_block_size(softmax, examples):
    log_probs = softmax.log_probabilities(*examples)
    with patch.object(maxent, "BLOCK_HASHES", 7):
        assert np.array_equal(softmax.log_probabilities(*examples), log_probs)


def test_model_uses_current_weights_at_each_training_step(softmax, examples):
    model = FactoredSoftmax(softmax.tree, softmax.bits)
    for _ in range(3):
        rebuilt_model = FactoredSoftmax(model.tree, model.bits, model.weights.copy())
        counts = model.statistics(*examples)
        assert np.allclose(counts, rebuilt_model.statistics(*examples), rtol=1e-4)
        assert np.allclose(
            model.log_probabilities(*examples),
            rebuilt_model.log_probabilities(*examples),
        )
        model.take_step(maxent.log_ratios(*counts))


def test_deep_low_probability_path_does_not_underflow():
    depth = 30
    zero = np.array([0])
    one = np.array([1])
    untrained_model = FactoredSoftmax(WordTree(zero, one, one << depth), 16)
    min_weight_model = FactoredSoftmax(
        untrained_model.tree, 16, untrained_model.weights - maxent.MAX_WEIGHT
    )
    last_symbol = untrained_model.tree.symbols(zero, one, (one << depth) - 1)
    odds = math.exp(-maxent.WORD_FEATURES * maxent.MAX_WEIGHT)
    expected = depth * math.log10(odds) + math.log10(odds * 3 * 2**depth)
    assert min_weight_model.log_probabilities(
        last_symbol, build_histories(zero, one)
    ) == pytest.approx([expected])


@pytest.mark.parametrize("size", [0, 1, 300, 1102])
def test_lexicon_encodes_known_words_and_flags_unknown_words(size):
    rng = np.random.default_rng(size)
    limits = np.iinfo(np.int64)
    random_hashes = rng.integers(limits.min, limits.max, 1000)
    hashes = rng.permutation([*random_hashes, *range(-50, 50), limits.min, limits.max])
    encoded = Lexicon(hashes[:size], np.arange(size)).encode(hashes)
    assert encoded.tolist() == [*range(size), *[-1] * (len(hashes) - size)]
    assert np.array_equal(
        Lexicon(hashes[:size], np.arange(size)).lacks(hashes), encoded < 0
    )


def test_histories_do_not_cross_document_boundaries():
    assert build_histories(np.arange(1, 8), np.array([4, 0, 1, 2, 0])).tolist() == [
        [-1, 1, 2, 3, -1, -1, 6],
        [-1, -1, 1, 2, -1, -1, -1],
        [-1, -1, -1, 1, -1, -1, -1],
    ]


@pytest.mark.parametrize("frequent", [1 << 21, 50])
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    spark, large, frequent
):
    rng = random.Random(3)
    texts = (
        EDGE_CASE_TEXTS
        + [prose(rng, rng.randint(0, 80), "aB") for _ in range(60)]
        + EDGE_CASE_TEXTS
    )
    texts += [prose(rng, 50_000, "abc")]
    counts = Counter(token for text in texts[:40] for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs_df = documents(spark, texts)
    with patch.object(lm_scoring, "MAX_FREQUENT_WORDS", frequent):
        model = train_text_model(docs_df.filter("doc_id < 40"), steps=0)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    for row, doc_tokens in zip(
        by_id(score_texts(docs_df, model)), map(tokens, texts), strict=True
    ):
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        expected = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        assert row.unigram_score == pytest.approx(expected, rel=1e-10)
        # The untrained model differs from the unigram model only by having an unknown word per class.
        log_correction = math.log10(
            smoothed_total / (smoothed_total + 0.5 * (CLASSES - 1))
        )
        assert row.score == pytest.approx(
            expected + len(doc_tokens) * log_correction, rel=1e-5
        )


def test_shuffles_one_row_per_word_regardless_of_task_count(spark):
    text = " ".join(f"w{word_id}" for word_id in range(40_000))
    docs_df = spark.range(0, 4, 1, 4).withColumn("text", F.lit(text))
    with watching_writes(
        lambda df: collect_metric(df, "shuffleRecordsWritten")
    ) as shuffle_record_counts:
        model = train_text_model(docs_df, steps=0)
    assert (model.n_tokens, model.n_distinct) == (4 * 40_001, 40_001)
    assert 0 < sum(shuffle_record_counts) < 2 * model.n_distinct


def test_word_counts_are_exact_when_a_shard_spans_batches(spark):
    rng = random.Random(8)
    texts = [prose(rng, 40, "ab") for _ in range(30)]
    counts = Counter(token for text in texts for token in tokens(text))
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "100"}):
        model = train_text_model(documents(spark, texts).repartition(5), steps=0)
    assert sorted(row.n for row in model.vocabulary.collect()) == sorted(
        counts.values()
    )


@pytest.mark.parametrize("lag", [1, 2])
def test_learns_adjacent_and_skip_gram_word_order(spark, lag):
    rng = random.Random(lag)
    model = train_text_model(documents(spark, generate_markov_texts(rng, 600, lag)))
    held_out = generate_markov_texts(rng, 20, lag)
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in held_out]
    scored = by_id(score_texts(documents(spark, held_out + shuffled), model))
    assert all(row.score > 0.8 * row.unigram_score for row in scored[:20])
    assert max(row.perplexity for row in scored[:20]) < min(
        row.perplexity for row in scored[20:]
    )


@pytest.mark.parametrize("frequent", [1 << 21, 50])
def test_learns_word_order_within_large_word_class(spark, frequent):
    rng = random.Random(5)
    phrases = [(f"a{n}ing", f"b{n}ing") for n in range(3000)]
    texts = [" ".join(map(" ".join, rng.sample(phrases, 100))) for _ in range(1200)]
    with patch.object(lm_scoring, "MAX_FREQUENT_WORDS", frequent):
        model = train_text_model(documents(spark, texts))
    pairs = list(zip(phrases[::2], phrases[1::2]))
    original_texts = [f"{a} {b} {c} {d}" for (a, b), (c, d) in pairs]
    swapped_texts = [f"{a} {d} {c} {b}" for (a, b), (c, d) in pairs]
    scored = by_id(score_texts(documents(spark, original_texts + swapped_texts), model))
    assert all(
        original.score > swapped.score + 1
        for original, swapped in zip(scored, scored[len(pairs) :])
    )


def test_scores_do_not_depend_on_which_words_are_broadcast(spark, large):
    rng = random.Random(6)
    docs_df = documents(spark, generate_markov_texts(rng, 60, 1) + [prose(rng, 30)])
    scores = []
    for max_frequent_words in (1 << 21, 40):
        with patch.object(lm_scoring, "MAX_FREQUENT_WORDS", max_frequent_words):
            model = train_text_model(docs_df.filter("doc_id < 50"), steps=2)
        assert 0 < len(model.lexicon.words) <= max_frequent_words
        scores.append([row.score for row in by_id(score_texts(docs_df, model))])
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_model_does_not_depend_on_partitioning(spark):
    docs_df = documents(spark, generate_markov_texts(random.Random(4), 60, 1))
    baseline_model, partitioned_model = (
        train_text_model(docs_df.repartition(n), steps=2) for n in (1, 4)
    )
    assert np.allclose(
        baseline_model.softmax.weights, partitioned_model.softmax.weights, atol=1e-4
    )


def test_gradient_aggregation_partitions_by_token_count_and_returns_one_value_per_weight(
    spark,
):
    texts = generate_markov_texts(random.Random(7), 60, 1)
    original_sum_arrays = lm_scoring.sum_arrays
    partition_counts = []
    gradient_lengths = []
    weights = []

    def sum_arrays_spy(df, *args, **kwargs):
        sums = original_sum_arrays(df, *args, **kwargs)
        partition_counts.append(df.rdd.getNumPartitions())
        gradient_lengths.append(len(sums))
        return sums

    for n_texts, tokens_per_gradient in ((10, 1000), (60, 1000), (60, 10_000)):
        with (
            patch.object(
                lm_scoring, "TOKENS_PER_GRADIENT", tokens_per_gradient, create=True
            ),
            patch.object(lm_scoring, "sum_arrays", sum_arrays_spy),
        ):
            model = train_text_model(
                documents(spark, texts[:n_texts]).repartition(8), steps=1
            )
        weights.append(model.softmax.weights)
    assert partition_counts == [1, 4, 1]
    assert gradient_lengths == [len(model_weights) for model_weights in weights]
    assert weights[1].any() and np.allclose(weights[1], weights[2], atol=1e-4)


def test_model_trained_on_empty_input_scores_edge_case_rows(spark):
    docs_df = table(
        spark,
        "doc_id int, text string",
        [(1, "a b"), (1, "a b"), (1, "c"), (None, None)],
    )
    docs_df = with_conflicting_columns(docs_df, "score", "row", "word", "n")
    model = train_text_model(docs_df.limit(0), steps=1)
    scored = score_texts(docs_df, model).collect()
    assert Counter(row[:3] for row in scored) == {
        (1, 3, 0): 2,
        (1, 2, 0): 1,
        (None, 1, 0): 1,
    }
    assert all(math.isfinite(row.score) for row in scored)
    assert score_texts(docs_df.limit(0), model).collect() == []
