"""Test Viterbi decoding against the textbook recurrence, and span detection on synthetic languages."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from starloom.llm import viterbi
from starloom.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import by_id, documents, prose, table, with_conflicting_columns

# Synthetic languages: two share most of their letters, and three use distinct scripts.
ALPHABETS = {
    "aa": "aeiklmnst",
    "bb": "aouklmnrz",
    "cc": "бвгджаео",
    "dd": "山川日月",
    "ee": "कखगि",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 100, ALPHABETS[lang]), lang) for lang in [*ALPHABETS, "aa"] * 30
    ]
    rows += [(None, "aa"), ("", "bb"), ("qqq", None)]
    return train_language_model(table(spark, LABELLED_SCHEMA, rows).repartition(3))


@pytest.mark.parametrize("penalty", [0, 3, 12, 500])
def test_chunked_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(penalty)
    scores = rng.integers(-6, 1, (900, 4)).astype(np.int32)
    scores[200:400] = 0
    is_sequence_start = np.isin(np.arange(900), [0, 1, 2, 8, 16, 100, 899])
    with patch.object(viterbi, "LANE_STEPS", 8):
        starts, states = viterbi.best_spans(scores, is_sequence_start, penalty)

    best_scores = np.zeros(4, int)
    for step_scores, is_start in zip(scores, is_sequence_start):
        best_scores = (
            np.maximum(best_scores, best_scores.max() - (0 if is_start else penalty))
            + step_scores
        )
    path = np.repeat(states, np.diff(starts, append=900))
    assert (
        scores[np.arange(900), path].sum()
        - penalty * (~is_sequence_start[starts]).sum()
        == best_scores.max()
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    expected_langs = list(ALPHABETS) * 40
    texts = [
        prose(rng, rng.randint(6, 300), ALPHABETS[lang]).upper()
        for lang in expected_langs
    ]
    predictions = by_id(identify_languages(documents(spark, texts), model))
    assert [row.lang_pred for row in predictions] == expected_langs
    assert all(0.95 < row.score <= 1 and len(row.spans) == 1 for row in predictions)


def test_splits_mixed_text_into_spans_ignoring_single_word_from_similar_language(
    spark, model
):
    segments = [
        ("aa", "tesi sile kite " * 9 + "zoru " + "site leti " * 8),
        ("bb", "zoru ruzo " * 6),
    ]
    segments += [("cc", "бвг "), ("aa", "tesi sile kite " * 20_000)]
    text = "😀 " + "12, ".join(segment for _, segment in segments)
    docs_df = documents(spark, [text])
    row = identify_languages(docs_df, model).first()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == [(lang, segment.strip()) for lang, segment in segments]
    assert row.lang_pred == "aa" and 0.99 < row.score < 1
    assert (
        len(identify_languages(docs_df, model, switch_penalty=1).first().spans)
        == len(segments) + 2
    )


def test_handles_unidentifiable_texts_and_ties(spark, model):
    texts = [None, "", "12 -- 😀 \u0301", "αβγ δε", "山川 бв"]
    predictions = by_id(identify_languages(documents(spark, texts), model))
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "aa", "cc"]
    assert [row.score for row in predictions] == pytest.approx([0, 0, 0, 0, 0.5])
    assert [row.spans for row in predictions[:3]] == [[], [], []]


def test_filter_relabels_retained_rows_with_predicted_language(spark, model):
    rows = [
        ("бвг дже", None),
        ("бвг дже", None),
        ("山川", "aa"),
        (None, "aa"),
        ("αβγ", "aa"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, LABELLED_SCHEMA, rows), "score", "lang_pred", "spans", "_row"
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted((row.lang, row.score) for row in filtered_df.collect()) == [
        ("cc", "mine"),
        ("cc", "mine"),
        ("dd", "mine"),
    ]
    assert filter_by_language(docs_df, model, ["dd"]).count() == 1
    assert identify_languages(docs_df, model).first().lang_pred == "cc"
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    row = identify_languages(documents(spark, ["some words"]), empty_model).first()
    assert (row.lang_pred, row.score) == ("und", 0)
