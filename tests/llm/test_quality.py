"""Test quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from starloom.llm.quality import COUNT_COLUMNS, QualityRule, apply_rules
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    uses_python_udf,
    with_conflicting_columns,
    words,
)


def counted(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def random_sentences(rng: random.Random, count: int) -> list[str]:
    return [f"The {prose(rng, 4)} and {prose(rng, 3)}" for _ in range(count)]


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "c#", "é", " ", " ", " ", "\n", "\r\n"]
    texts = EDGE_CASE_TEXTS + [
        "a a a",
        "a a a a",
        "x y " * 40_000,
        prose(rng, 60_000, "abc"),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(300)
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = by_id(apply_rules(documents(spark, texts)).drop("text"))
    assert [tuple(row[name] for name in count_columns) for row in results] == list(
        map(counted, texts)
    )


def test_each_low_quality_text_fails_only_its_expected_rule(spark):
    rng = random.Random(2)
    lines = random_sentences(rng, 10)
    clean_text = "\n".join(lines)
    cases = {
        clean_text: [],
        "\n".join(lines[:5]): ["too_short"],
        " ".join(lines[:4] * 3): ["repetitive"],
        clean_text + " x" + "y" * 900: ["odd_word_length"],
        clean_text.replace(" ", "## ", 8): ["many_symbols"],
        prose(rng, 90, "qwx"): ["few_stop_words"],
        clean_text + " " + " ".join(map(str, range(1000, 1040))): ["few_letters"],
        clean_text.upper(): ["shouting"],
        "\nok\n".join(lines): ["repeated_lines"],
        "\n".join(f" •{line}" for line in lines): ["mostly_bullets"],
        "... \n".join(lines): ["trailing_off"],
    }
    results = by_id(apply_rules(documents(spark, cases)))
    assert [row.failed_rules for row in results] == list(cases.values())
    assert [row.kept for row in results] == [
        not failed_rules for failed_rules in cases.values()
    ]


def test_thresholds_are_inclusive(spark):
    rules = [
        QualityRule("size", "n_words", 2, 3),
        QualityRule("symbols", "symbol_ratio", high=0.5),
    ]
    docs = documents(spark, ["a", "a #", "a b c", "a b c d", "# #"])
    assert [row.text for row in by_id(apply_rules(docs, rules)) if row.kept] == [
        "a #",
        "a b c",
    ]


def test_unknown_measure_raises_and_empty_rule_list_keeps_all_rows(spark):
    docs = documents(spark, [None])
    with pytest.raises(ValueError, match="unknown measure"):
        apply_rules(docs, [QualityRule("typo", "n_wrods", 1)])
    row = apply_rules(docs, []).first()
    assert row.kept and {row[name] for name in COUNT_COLUMNS} == {0}


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b"]), "N_WORDS", "kept", "_record", "col"
    )
    rows = apply_rules(docs.union(docs)).collect()
    assert [(row.n_words, row.kept, row["_record"]) for row in rows] == [
        (2, False, "mine")
    ] * 2
    assert apply_rules(docs.limit(0)).collect() == []


def test_quality_filter_splits_text_once_without_shuffle_or_python_udf(spark):
    filtered_docs = apply_rules(spark.range(3).selectExpr("string(id) AS text")).filter(
        "kept"
    )
    plan = physical_plan(filtered_docs)
    assert "Exchange" not in plan and not uses_python_udf(filtered_docs)
    assert plan.count("split(") == 1
