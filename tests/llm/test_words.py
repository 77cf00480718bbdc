"""Test batch tokenization, word hashing and the supporting Spark helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.arrays import chunk_by_weight
from starloom.llm.columns import extract_spans
from starloom.llm.tasks import SLICE_LENGTH, sum_arrays
from starloom.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, ascii_lower, words

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAb\0é \n", max_size=60), max_size=8
)


@given(TEXTS)
@settings(deadline=None, max_examples=200)
def test_hashes_match_if_and_only_if_words_match(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [words(ascii_lower(text)) for text in texts]
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(all_tokens)) == len(set(hashes)) == len(set(zip(all_tokens, hashes)))


def test_long_word_hashes_depend_on_chunk_content_and_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    hashes = TokenizedTexts(
        pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c} {a}{b}{c}x {a}{b}"])
    ).hashes()
    assert len(set(hashes)) == 5


def test_chunk_by_weight_covers_input_and_isolates_oversized_elements():
    weights = [1, 1, 9, 1, 2, 1]
    assert [weights[chunk] for chunk in chunk_by_weight(weights, 3)] == [
        [1, 1],
        [9],
        [1, 2],
        [1],
    ]


def test_sum_arrays_aggregates_across_partitions(spark):
    length = 2 * SLICE_LENGTH + 5

    def count_by_bucket(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.bincount(ids * 37 % length, minlength=length)

    expected = np.bincount(np.arange(3000) * 37 % length, minlength=length)
    assert np.array_equal(
        sum_arrays(spark.range(0, 3000, 1, 5), count_by_bucket, length), expected
    )


def test_sum_arrays_supports_single_precision_output(spark):
    def make_partial_sum(batches):
        (row_id,) = (value for batch in batches for value in batch["id"].to_pylist())
        return np.array([1 if row_id else 2**24])

    sums = sum_arrays(spark.range(0, 3, 1, 3), make_partial_sum, 1, single=True)
    assert sums.dtype == np.float32 and sums.tolist() == [2**24 + 2]


def test_extract_spans_uses_code_point_offsets(spark):
    spans = F.expr("array((0, 2), (2, 2), (1, 4))").cast(
        "array<struct<start:int,end:int>>"
    )
    substrings = documents(spark, ["\ufeff😀é\0z"]).select(
        extract_spans(F.col("text"), spans)
    )
    assert substrings.first()[0] == ["\ufeff😀", "", "😀é\0"]
