"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.language import filter_by_language, train_language_model
from starloom.llm.mixing import sample_mixture, with_tokens_and_topic
from starloom.llm.queries import read_corpus_table
from starloom.llm.secret_scan import redact_secrets
from starloom.scaling import new_folder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents with no confident prediction.

    The model is trained on the labelled documents, so the result is empty if there are none. Texts
    that are null, empty or contain no letters are dropped. Duplicate rows get the same prediction.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each cluster.

    Texts with no words never count as duplicates, and rows with no id are skipped. Both are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    Adds or replaces ``n_tokens``, ``topic``, ``sampling_rate`` and ``copy_no``. A null source or
    language is its own category, null text has no tokens, and duplicate rows share one random draw.
    """
    return sample_mixture(with_tokens_and_topic(docs))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to Parquet for the next stage.

    Texts are never truncated, extra columns pass through, and empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = new_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
