"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import itertools
import random
from unittest.mock import patch

import numpy as np
import pytest

from starloom.llm import incidence, jaccard, sparse_product, tiles
from starloom.llm.components import connected_components
from starloom.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    replace_random_words,
    ascii_lower,
    prose,
    table,
    with_conflicting_columns,
    words,
)


def reference_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force(texts: list, width: int, percent: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width, 0) + 1)
        }
        - {()}
        for tokens in (words(ascii_lower(text)) for text in texts)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(texts))
    roots = reference_component_roots(len(texts), edges)
    return [(n, len(shingle_sets[n]), roots[n], degrees[n]) for n in range(len(texts))]


def make_near_duplicate_corpus(seed: int) -> list:
    """Generate exact and near duplicates, chained revisions, prefixes and texts sharing a header."""
    rng = random.Random(seed)
    header = prose(rng, 40)
    base_text = prose(rng, 120)
    long_text = prose(rng, 30_000)
    texts = EDGE_CASE_TEXTS * 2 + [long_text, long_text[:-2000], "a b", "A  b", "a b c"]
    texts += [base_text] * 30 + [
        replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(70)
    ]
    texts += itertools.accumulate(
        [prose(rng, 110), *range(30)], lambda t, _: replace_random_words(rng, t, 2)
    )
    prefix_words = prose(rng, 45).split()
    texts += [" ".join(prefix_words[:n_words]) for n_words in (5, 8, 9, 20, 24, 29, 45)]
    texts += [f"{header} {prose(rng, rng.randint(1, 12))}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 70))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_clusters_and_degrees_match_brute_force(spark):
    texts = make_near_duplicate_corpus(1)
    actual = by_id(cluster_near_duplicates(documents(spark, texts)))
    assert list(map(tuple, actual)) == brute_force(texts, 5, 80)


def test_tiles_and_hot_columns_do_not_change_the_result(spark, large):
    texts = make_near_duplicate_corpus(2)
    with patch.object(tiles, "STRIP_ROWS", 12), patch.object(
        incidence, "MIN_PROBES", 1
    ):
        actual = by_id(
            cluster_near_duplicates(documents(spark, texts), width=3, percent=60)
        )
    assert list(map(tuple, actual)) == brute_force(texts, 3, 60)


def test_templated_documents_collapse_to_one_row_before_multiplication(spark):
    rng = random.Random(5)
    prefix = prose(rng, 60)
    suffix = prose(rng, 60)
    short_text = prose(rng, 24)
    texts = [f"{prefix} number{n} {suffix}" for n in range(300)] + [
        f"{prefix} number0 {suffix}"
    ] * 3
    texts += [f"{prefix} {suffix} page{n}" for n in range(200)] + [f"{prefix} {suffix}"]
    # These also share a template, but each meets the similarity threshold only with short_text.
    texts += [f"{short_text} {prose(rng, 4)}" for _ in range(5)] + [short_text]
    rng.shuffle(texts)
    with patch.object(
        jaccard, "spanning_forests", wraps=tiles.spanning_forests
    ) as forests_spy:
        actual = by_id(cluster_near_duplicates(documents(spark, texts)))
    assert list(map(tuple, actual)) == brute_force(texts, 5, 80)
    assert forests_spy.call_args.args[0].count() == 3 + 6


def test_deduplication_preserves_connectivity_of_large_clusters(spark):
    texts = make_near_duplicate_corpus(3)
    with patch.object(tiles, "STRIP_ROWS", 5), patch.object(tiles, "FEW_STRIPS", 1):
        deduplicated = by_id(drop_near_duplicates(documents(spark, texts)))
    assert [row.doc_id for row in deduplicated] == sorted(
        {row[2] for row in brute_force(texts, 5, 80)}
    )


@pytest.mark.parametrize("shape", [(1, 1), (3, 40), (90, 70)])
def test_sparse_product_matches_dense_product(shape):
    rng = np.random.default_rng(shape[0])
    left, right = (
        rng.random((n_rows, 400)) < 1 / np.arange(1, 401) ** 0.7 for n_rows in shape
    )
    sparse_blocks = [
        (np.nonzero(matrix)[1] * 7919, matrix.sum(axis=1)) for matrix in (left, right)
    ]
    with patch.object(sparse_product, "WORKSPACE", 256):
        assert np.array_equal(
            sparse_product.count_overlaps(*sparse_blocks), left.astype(int) @ right.T
        )


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled_ids = random.Random(3).sample(range(100, 200), 100)
    edges = [*itertools.pairwise(range(100)), *itertools.pairwise(shuffled_ids), (5, 5)]
    edges += [(299, leaf) for leaf in range(200, 299)]
    components_df = connected_components(table(spark, "a bigint, b bigint", edges))
    expected = [
        (n, root)
        for n, root in enumerate(reference_component_roots(300, edges))
        if root != n
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


def test_keeps_one_row_per_cluster_with_nulls_duplicates_and_conflicting_columns(spark):
    rng = random.Random(4)
    text, other_text = prose(rng, 200), prose(rng, 50)
    rows = [
        (-5, text),
        (-5, text),
        (2, text),
        (3, replace_random_words(rng, text, 1)),
        (None, text),
    ]
    rows += [
        (4, other_text),
        (4, "shorter"),
        (6, "shorter"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs_df = table(spark, "doc_id int, text string", rows)
    docs_df = with_conflicting_columns(
        docs_df, "_id", "_stays", "component_id", "set_id", "_their__id_"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in by_id(deduplicated_df)] == [
        rows[n] for n in (0, 5, 7, 8, 9, 10, 4)
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
