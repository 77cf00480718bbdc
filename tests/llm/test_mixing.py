"""Test raking against a NumPy reference implementation, and the token shares of sampled mixtures."""

import itertools
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from starloom.llm import mixing
from starloom.llm.mixing import (
    MixtureTarget,
    calibrate_sampling_rates,
    sample_mixture,
    with_tokens_and_topic,
)
from tests.helpers import physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    uses_python_udf,
    table,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
TARGETS = (
    MixtureTarget("source", {"web": 5, "books": 3, "code": 2}),
    MixtureTarget("lang", {"en": 0.6, None: 0.4}),
    MixtureTarget("topic", exponent=0),
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            doc_id,
            source := rng.choices(["web", "books", "code"], [6, 2, 2])[0],
            rng.choices(["en", None], [4 if source == "web" else 1, 1])[0],
            rng.choices(["law", "sport"], [2, 1])[0],
            rng.randint(50, 150),
        )
        for doc_id in range(12_000)
    ]


def test_sampling_rates_match_numpy_reference(spark, rows):
    levels = ["web", "books", "code"], ["en", None], ["law", "sport"]
    tokens_by_cell = Counter()
    for _, *cell, n_tokens in rows:
        tokens_by_cell[tuple(cell)] += n_tokens
    cells = list(itertools.product(*levels))
    observed = np.array([tokens_by_cell[cell] for cell in cells], float).reshape(
        3, 2, 2
    )
    fitted = observed.copy()
    for _ in range(100):
        for axis, shares in enumerate([[0.5, 0.3, 0.2], [0.6, 0.4], [0.5, 0.5]]):
            view = np.moveaxis(fitted, axis, -1)
            view *= 0.2 * observed.sum() * np.array(shares) / view.sum(axis=(0, 1))

    result = calibrate_sampling_rates(
        table(spark, SCHEMA, rows), TARGETS, budget=0.2, tolerance=1e-9
    )
    rates = {tuple(row[:3]): row.rate for row in result.cells.collect()}
    assert result.converged
    assert [rates[cell] for cell in cells] == pytest.approx(
        (fitted / observed).ravel().tolist()
    )


def test_sample_meets_all_targets_regardless_of_partitioning(spark, rows):
    docs_df = table(spark, SCHEMA, rows)
    sampled_df = sample_mixture(docs_df, TARGETS, budget=0.4)
    sampled_rows = sampled_df.collect()
    total_tokens = sum(row.n_tokens for row in sampled_rows)
    assert total_tokens == pytest.approx(0.4 * sum(row[-1] for row in rows), rel=0.03)
    for column, value, share in (
        ("source", "books", 0.3),
        ("lang", None, 0.4),
        ("topic", "law", 0.5),
    ):
        group_tokens = sum(row.n_tokens for row in sampled_rows if row[column] == value)
        assert group_tokens / total_tokens == pytest.approx(share, abs=0.02)
    assert max(row.sampling_rate for row in sampled_rows) <= 1 and not uses_python_udf(
        sampled_df
    )
    assert "SortMergeJoin" not in physical_plan(sampled_df)
    assert collect_rows(
        sample_mixture(docs_df.repartition(7), TARGETS, budget=0.4)
    ) == collect_rows(sampled_df)


def test_join_based_raking_matches_single_task_raking(spark, rows):
    docs_df = table(spark, SCHEMA, rows[:300])
    targets = TARGETS[:2]
    with patch.object(mixing, "SWEEPS_PER_CHECK", 1):
        expected = collect_rows(sample_mixture(docs_df, targets, max_sweeps=2))
        with patch.object(mixing, "CELLS_PER_TASK", 0):
            assert (
                collect_rows(sample_mixture(docs_df, targets, max_sweeps=2)) == expected
            )


def test_upsamples_rare_source_or_reports_gap_when_capped(spark):
    docs_df = table(
        spark, SCHEMA, [(n, "rare" if n < 10 else "web", "", "", 10) for n in range(60)]
    )
    uniform_targets = [MixtureTarget("source", exponent=0)]
    upsampled_df = sample_mixture(
        docs_df, uniform_targets, budget=1, max_epochs=5
    ).filter("source = 'rare'")
    assert collect_rows(upsampled_df, "copy_no") == {(1,): 10, (2,): 10, (3,): 10}
    capped_result = calibrate_sampling_rates(docs_df, uniform_targets, budget=1)
    assert not capped_result.converged and capped_result.gap == pytest.approx(1 / 3)


def test_samples_rows_with_null_ids_independently(spark):
    docs_df = table(
        spark, SCHEMA, [(None, "web", "en", "law", 1000 + n) for n in range(1000)]
    )
    assert sample_mixture(
        docs_df, [MixtureTarget("source")], budget=0.3
    ).count() == pytest.approx(300, abs=50)


def test_handles_edge_case_inputs(spark):
    edge_case_rows = [
        (None, "a", None, None, 5),
        (1, "a", None, None, 5),
        (1, "a", None, None, 5),
    ]
    edge_case_rows += [
        (2, "empty", None, None, None),
        (3, "empty", None, None, -4),
        (4, "other", "x", "y", 9),
    ]
    docs_df = with_conflicting_columns(
        table(spark, SCHEMA, edge_case_rows),
        "_cell",
        "_rate",
        "tokens",
        "copy_no",
        "level_0",
    )
    targets = [MixtureTarget("source", {"a": 1, "empty": 1, "absent": 1})]
    sampled_rows = collect_rows(
        sample_mixture(docs_df, targets, budget=1),
        "doc_id",
        "copy_no",
        "_rate",
        "tokens",
    )
    assert sampled_rows == {(None, 1, "mine", "mine"): 1, (1, 1, "mine", "mine"): 2}
    assert sample_mixture(docs_df.limit(0)).collect() == []


def test_adds_token_counts_and_topics(spark):
    texts = EDGE_CASE_TEXTS + [
        "the court and the team",
        "team coach law",
        "a b " * 50_000,
    ]
    actual = by_id(
        with_tokens_and_topic(
            with_conflicting_columns(documents(spark, texts), "topic")
        )
    )
    assert [row.n_tokens for row in actual] == [len(words(text)) for text in texts]
    assert [row.topic for row in actual[-4:]] == ["general", "law", "sport", "general"]
