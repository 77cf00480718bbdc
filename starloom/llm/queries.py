"""Queries that run the corpus operators on a dataset. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_contamination
from starloom.llm.extraction import extract_main_text
from starloom.llm.jaccard import cluster_near_duplicates
from starloom.llm.language import identify_languages, train_language_model
from starloom.llm.license_texts import FAMILY_PHRASES
from starloom.llm.licenses import scan_licenses
from starloom.llm.lm_scoring import score_texts, train_text_model
from starloom.llm.mixing import sample_mixture, with_tokens_and_topic
from starloom.llm.quality import apply_rules
from starloom.llm.secret_rules import FORMAT_RULES, GENERIC_RULES
from starloom.llm.secret_scan import scan_secrets
from starloom.scaling import lookup, materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset's ``documents``, ``pages``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents totalling half the tokens, rebalanced by source, language and topic."""
    docs = with_tokens_and_topic(read_corpus_table(spark, data_dir, "documents"))
    # Materialize the few columns that raking and sampling both need, so the text is read only once.
    doc_metadata = materialize(
        docs.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return sample_mixture(doc_metadata).drop("copy_no")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rule matches.

    An assignment's span runs from the start of its name to the end of its value.
    """

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), rules=rules
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and report the item with the highest overlap.

    ``item_ids`` is a comma-separated list of all matching items in ascending order.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    top_match = F.max(F.struct("question_overlap", "longest_run", "bm25", "item_id"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        top_match.alias("worst"),
        F.sort_array(F.collect_list("item_id")).cast("array<string>").alias("item_ids"),
    )
    return lookup(
        docs.select("doc_id"), matches_by_doc, ["doc_id"], "left", skewed=False
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "worst.item_id",
        "coalesce(worst.bm25, 0) AS bm25",
        "coalesce(worst.question_overlap, 0) AS overlap",
        "concat_ws(',', item_ids) AS item_ids",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=5)
    model = train_text_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its license family phrases."""

    def format_labels(licenses: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(licenses["label"])), ",")

    template_names = [template.name for template in FAMILY_PHRASES]
    family_matches = F.filter(
        "licenses", lambda match: match["template"].isin(template_names)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches["first_word"]).alias("first_word"),
        F.array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = train_language_model(docs.filter(~is_held_out))
    spans = F.transform(
        "spans", lambda s: F.concat_ws(":", s["lang"], s["start"], s["end"])
    )
    return identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(spans, ",").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, a too-short-or-repetitive flag and its quality result."""
    return apply_rules(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold`` when ``doc_id`` is hashed into ``of`` folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
