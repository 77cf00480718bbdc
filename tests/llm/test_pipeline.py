"""Test that each pipeline stage takes effect and that clean documents pass through.

The documents and the credential they contain are synthetic test data.
"""

import random

import corpus_pipeline
from starloom.scaling import materialize
from tests.llm.corpus import (
    write_corpus_dataset,
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ALPHABETS = {"aa": "aeiklmnst", "bb": "ouprvwz"}


def test_injected_cases_are_handled_by_expected_stage(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = prose(rng, 30, ALPHABETS["aa"])
    languages = ["aa", "aa", "bb"] * 40
    texts = {
        doc_id: prose(rng, 150, ALPHABETS[lang])
        for doc_id, lang in enumerate(languages)
    }
    texts[3] = prose(rng, 20_000, ALPHABETS["aa"])
    rows = [
        (i, texts[i], languages[i], ["web", "web", "news", None][i % 4], None)
        for i in texts
    ]
    injected_texts = {
        200: None,
        201: "12 34",
        202: texts[0],
        203: replace_random_words(rng, texts[1], 2),
        204: f"{prose(rng, 99, ALPHABETS['aa'])} {benchmark_text}",
        205: f"{prose(rng, 99, ALPHABETS['aa'])} password = made-up-value",
        None: prose(rng, 99, ALPHABETS["bb"]),
    }
    rows += [rows[5]] + [
        (doc_id, text, None, "web", None) for doc_id, text in injected_texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "score", "component_id", "secrets"
    )
    dataset_dir = write_corpus_dataset(
        tmp_path,
        benchmark=table(spark, "item_id bigint, text string", [(1, benchmark_text)]),
    )

    columns = docs.columns
    remaining_ids = {row[0] for row in rows}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, dataset_dir))
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert docs.columns == columns
        dropped_by_stage[name], remaining_ids = remaining_ids - rows_by_id.keys(), set(
            rows_by_id
        )
    assert dropped_by_stage == {
        "language": {200, 201},
        "near_duplicates": {202, 203},
        "decontamination": {204},
        "secrets": set(),
    }
    assert docs.count() == len(rows_by_id) and all(
        rows_by_id[doc_id].text == texts[doc_id] for doc_id in texts
    )
    assert rows_by_id[205].text.endswith("password = <SECRET>")
    assert (rows_by_id[205].lang, rows_by_id[205].n_chars) == (
        "aa",
        len(rows_by_id[205].text),
    )

    sampled_rows = corpus_pipeline.mix_sources(spark, docs, dataset_dir).collect()
    assert (
        20 < len(sampled_rows) < len(rows_by_id)
        and {row.doc_id for row in sampled_rows} <= remaining_ids
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    benchmark = table(spark, "item_id bigint, text string", [])
    dataset_dir = write_corpus_dataset(
        tmp_path, documents=table(spark, DOCUMENTS_SCHEMA, []), benchmark=benchmark
    )
    assert corpus_pipeline.run(spark, dataset_dir).collect() == []
