"""Test the suffix automaton against substring search, and license detection on synthetic files."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.license_texts import GRANT_TEMPLATES, LicenseTemplate, phrase_template
from starloom.llm.licenses import scan_licenses
from starloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(0, 2), max_size=14)


@given(st.lists(TOKENS, max_size=4), TOKENS)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_equal_substring_search(sequences, stream):
    def find_end_positions(pattern: list[int]) -> list[tuple[int, int]]:
        return [
            (sequence_id, end)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(stream), 1):
        assert length == sum(
            bool(find_end_positions(stream[start:end])) for start in range(end)
        )
        for suffix_length in range(1, length + 1):
            actual = automaton.ends[automaton.shortened(state, suffix_length)]
            assert actual == find_end_positions(stream[end - suffix_length : end])


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(1)
    phrases = ["a b", "b b", "a b a", "c a b c", "a a a a a"]
    streams = [rng.choices("aaabbcx", k=rng.randint(0, 40)) for _ in range(300)]
    docs_df = documents(
        spark, [rng.choice(" -_\n").join(tokens).upper() for tokens in streams]
    )
    actual = by_id(
        scan_licenses(docs_df, [phrase_template(phrase, phrase) for phrase in phrases])
    )
    for row, tokens in zip(actual, streams, strict=True):
        expected = [
            (start, phrase)
            for start in range(len(tokens))
            for phrase in phrases
            if tokens[start : start + len(phrase.split())] == phrase.split()
        ]
        assert row.n_words == len(tokens)
        assert sorted(
            (match.first_word, match.label) for match in row.licenses
        ) == sorted(expected)


def test_distinguishes_similar_license_grants_despite_insertions(spark):
    rng = random.Random(2)
    notices = []
    for grant in GRANT_TEMPLATES:
        tokens = grant.text.split()
        tokens[5:5], tokens[-6:-6] = ["(c)", "2019", "Émile", "Nobody"], [
            "\n",
            "*",
            "2.",
        ]
        notices.append(" ".join(tokens).rstrip("."))
    texts = [
        f"é {prose(rng, 30)}\n/* {notice} */ {prose(rng, 30)}" for notice in notices
    ]
    grant_names = {grant.name for grant in GRANT_TEMPLATES}
    for row, grant, notice in zip(
        by_id(scan_licenses(documents(spark, texts))), GRANT_TEMPLATES, notices
    ):
        (grant_match,) = [
            match for match in row.licenses if match.template in grant_names
        ]
        assert (grant_match.label, grant_match.coverage) == (grant.label, 1)
        assert row.text[grant_match.start : grant_match.end] == notice


def test_chained_matches_require_order_proximity_and_coverage(spark):
    rng = random.Random(3)
    a, b, c, d = (prose(rng, 10) for _ in range(4))
    cases = {
        f"{a} {b} x {d}": [0.75],
        f"{a} {b}": [],
        f"{d} {c} {b} {a}": [],
        f"{a} {b} {prose(rng, 30)} {c} {d}": [],
        f"{a} {b} {c} {d} " * 2000: [1] * 2000,
    }
    actual = by_id(
        scan_licenses(
            documents(spark, cases), [LicenseTemplate("t", "t", f"{a} {b} {c} {d}")]
        )
    )
    assert [[match.coverage for match in row.licenses] for row in actual] == list(
        cases.values()
    )


def test_handles_edge_case_inputs(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS + ["cc", "by"])
    docs_df = with_conflicting_columns(docs_df, "licenses", "n_words", "_record")
    actual = scan_licenses(docs_df.union(docs_df)).collect()
    assert [(row.licenses, row["_record"]) for row in actual] == [
        ([], "mine")
    ] * 2 * docs_df.count()
    assert scan_licenses(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs_df, [phrase_template("mit", "mit")])
