"""Test corpus queries on the sample dataset against labels and SQL and Python reference implementations."""

import hashlib
import html
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries, statements
from starloom.llm.queries import read_corpus_table
from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    write_corpus_dataset,
    documents,
    prose,
    run_reference_sql,
    table,
)
from tests.llm.test_secret_scan import brute_force as plain_secrets


@pytest.fixture(scope="module")
def corpus_dir(spark, data_dir, tmp_path_factory) -> str:
    """Write the sample corpus with edge-case documents added and return its directory."""
    edge_case_docs = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", -1 - F.col("doc_id")
    )
    docs = read_corpus_table(spark, data_dir, "documents").unionByName(
        edge_case_docs, True
    )
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return write_corpus_dataset(
        tmp_path_factory.mktemp("corpus"), documents=docs, benchmark=benchmark
    )


@pytest.fixture(scope="module")
def docs(spark, corpus_dir) -> list:
    return by_id(read_corpus_table(spark, corpus_dir, "documents"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLUSTERS_SQL),
        (queries.license_findings, statements.LICENSE_FAMILY_POSITIONS_SQL),
        (queries.quality_verdicts, statements.QUALITY_COUNTS_SQL),
    ],
    ids=["near_duplicates", "licenses", "quality"],
)
def test_queries_match_reference_sql(spark, corpus_dir, query, statement):
    columns, expected_rows = run_reference_sql(
        read_corpus_table(spark, corpus_dir, "documents"), statement
    )
    assert collect_rows(query(spark, corpus_dir), *columns) == to_multiset(
        expected_rows
    )


def test_secret_spans_and_digests_match_brute_force(spark, corpus_dir, docs):
    for row, doc in zip(
        by_id(queries.secret_findings(spark, corpus_dir)), docs, strict=True
    ):
        secrets = plain_secrets(doc.text, whole_match=True)
        assert row.spans == ",".join(":".join(map(str, secret)) for secret in secrets)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row.n_hex == sum(kind == "hex" for kind, *_ in secrets)


def test_page_texts_match_article_content(spark, data_dir):
    pages = by_id(read_corpus_table(spark, data_dir, "pages"), "page_id")
    for row, page in zip(
        by_id(queries.page_texts(spark, data_dir), "page_id"), pages, strict=True
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        article = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (row.url, row.text, row.n_chars) == (page.url, article, len(article))


def test_flags_documents_with_benchmark_ngram_overlap(spark, corpus_dir, docs):
    def extract_ngrams(text: str | None) -> set:
        tokens = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(tokens[offset:] for offset in range(13))))

    items = read_corpus_table(spark, corpus_dir, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    flags = [
        row.contaminated for row in by_id(queries.benchmark_leaks(spark, corpus_dir))
    ]
    assert any(flags) and flags == [
        bool(extract_ngrams(doc.text) & benchmark_ngrams) for doc in docs
    ]


def test_reports_all_matching_benchmark_items_per_document(spark, tmp_path):
    # The benchmark items are synthetic test data.
    rng = random.Random(1)
    items = {item_id: prose(rng, 30) for item_id in (100, 9, 10, 4)}
    texts = [f"{items[10]} {items[100]} {items[9]}", items[4], prose(rng, 30), None]
    benchmark = table(spark, "item_id bigint, text string", items.items())
    dataset_dir = write_corpus_dataset(
        tmp_path, documents=documents(spark, texts), benchmark=benchmark
    )
    matches = [
        (row.n_items, row.item_ids)
        for row in by_id(queries.benchmark_leaks(spark, dataset_dir))
    ]
    assert matches == [(3, "9,10,100"), (1, "4"), (0, ""), (0, "")]


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    beats_baseline = [
        row.score > row.base_score for row in rows if row.held_out and row.n_tokens > 50
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_language_detection_is_accurate_on_held_out_documents(spark, corpus_dir, docs):
    rows = by_id(queries.document_languages(spark, corpus_dir))
    is_correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(rows, docs)
        if row.held_out and doc.lang
    ]
    assert len(rows) == len(docs) and sum(is_correct) > 0.95 * len(is_correct)


def test_source_mix_samples_underrepresented_languages_at_higher_rates(
    spark, corpus_dir
):
    sampled_docs = queries.source_mix(spark, corpus_dir)
    rates = dict(sampled_docs.groupBy("lang").avg("sampling_rate").collect())
    assert (
        rates["en"] < 0.5 < rates["es"]
        and max(collect_rows(sampled_docs, "doc_id").values()) == 1
    )
