"""Test retrieval against exhaustive scoring, and contamination detection on synthetic text."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from starloom.llm import decontamination
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.wand import ImpactIndex
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("seed", range(12))
def test_block_max_wand_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    density = 1 / np.arange(1, 41)[:, None]
    impacts = (rng.random((40, 300)) < density) * rng.geometric(0.1, (40, 300))
    impacts[:, 0] += 1
    queries = rng.random((60, 40)) < 0.3
    terms, entries = np.nonzero(impacts)
    index = ImpactIndex(terms, entries, impacts[terms, entries])
    scores = queries @ impacts
    for threshold in (1, 25, 60, 10_000):
        expected = [[q, e, scores[q, e]] for q, e in np.argwhere(scores >= threshold)]
        assert (
            sorted(index.search(*np.nonzero(queries), threshold).tolist()) == expected
        )


def test_finds_injected_items_without_false_positives(spark):
    rng = random.Random(8)
    items = [
        prose(rng, n_words)
        for n_words in [4, 9, 300, *(rng.randint(15, 70) for _ in range(40))]
    ]
    items += ["Große Übung: wie heißt „die“ Straße", "北京是中华人民共和国的首都"]
    injected = [(item_id, item) for item_id, item in enumerate(items)]
    injected += [
        (item_id, item.upper().replace(" ", ",\n"))
        for item_id, item in enumerate(items)
    ]
    injected += [
        (n, replace_random_words(rng, items[n], len(items[n].split()) // 15))
        for n in range(2, 43)
    ]
    injected += [
        (2, " ".join(items[2].split()[start : start + 13])) for start in range(0, 60)
    ]
    texts = [
        f"{prose(rng, rng.randint(0, 90))} {snippet} {prose(rng, 9)}"
        for _, snippet in injected
    ]
    texts += [f"{prose(rng, 60_000)} {items[5]}"]
    clean_texts = EDGE_CASE_TEXTS + [
        prose(rng, 500),
        " ".join(sorted(items[2].split())),
    ]
    clean_texts += [" ".join(items[2].split()[:7]), *items[0].rsplit(" ", 2)]

    docs_df = documents(spark, texts + clean_texts)
    items_df = table(spark, ITEMS_SCHEMA, enumerate(items))
    leaks = collect_rows(find_contamination(docs_df, items_df))
    assert sorted(leak[:2] for leak in leaks) == list(
        enumerate([n for n, _ in injected] + [5])
    )
    assert {leak[2:5] for leak in leaks if leak[0] < 2 * len(items)} == {(1, 1, None)}
    with patch.object(decontamination, "SHARD_WORDS", 800):
        assert (
            collect_rows(find_contamination(docs_df.repartition(3), items_df)) == leaks
        )


def test_question_and_answer_are_verified_separately(spark):
    rng = random.Random(9)
    question = prose(rng, 20)
    long_answer = prose(rng, 30)
    short_question = prose(rng, 5)
    rows = [
        ("q", question, "forty two"),
        ("e", prose(rng, 20), long_answer),
        ("s", short_question, "blue whale"),
    ]
    items_df = table(spark, "name string, question string, answer string", rows)
    texts = [f"{question}? Answer: forty two", question, long_answer, "forty two"]
    texts += [short_question, f"{short_question} Blue whale"]
    columns = {"item_col": "name", "question_col": "question", "answer_col": "answer"}
    leaks = by_id(find_contamination(documents(spark, texts), items_df, **columns))
    assert [
        (r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in leaks
    ] == [
        (0, "q", 1, 1),
        (1, "q", 1, 0),
        (2, "e", 0, 1),
        (5, "s", 1, 1),
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark, large):
    item = "one two three four five six"
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        [(7, item), (3, item.upper()), (None, None), (4, ""), (5, "fine")],
    )
    rows = [
        (1, item),
        (1, item),
        (1, "fine"),
        (None, item),
        (None, "fine"),
        (2, None),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id int, text string", rows), "item_id", "_row_key"
    )
    leaks_df = find_contamination(
        docs_df, with_conflicting_columns(items_df, "words", "shard")
    )
    assert collect_rows(leaks_df, "doc_id", "item_id") == {(1, 3): 2, (None, 3): 1}
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_rows(clean_df, "doc_id", "text") == {
        (1, "fine"): 1,
        (None, "fine"): 1,
        (2, None): 2,
    }


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = documents(spark, ["a b c d e"])
    items_df = table(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 1
