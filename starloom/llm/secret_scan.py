"""Incremental secret scanning with a ledger of content-addressed blobs.

Each file version is keyed by the SHA-256 of its text. The ledger records which rule versions have
been run on each blob, along with their findings. A scan processes only the (blob, rule version)
pairs missing from the ledger, then joins all findings back to every path that references the blob.
A new commit therefore scans only new content, and adding a rule runs only that rule.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.names import unique_column_name
from starloom.llm.columns import column, extract_spans, text_or_empty, with_row_key
from starloom.llm.secret_rules import DEFAULT_RULES, SecretRule, find_candidate_rows
from starloom.llm.tasks import map_batches
from starloom.llm.words import decode_texts
from starloom.scaling import KeyFilter, lookup, materialize, new_folder, sparse_lookup
from starloom.sources.table import Table

LEDGER_SCHEMA = {
    "blob_id": "binary",
    "rule_versions": "array<string>",
    "findings": "array<struct<rule_version:string,start:bigint,end:bigint>>",
}

_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule_version": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SECRETS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"


def open_ledger(spark: SparkSession, folder: str | None = None) -> Table:
    """Open the ledger in ``folder``, or create a temporary one for the application's lifetime.

    Each scan appends one write, which becomes visible only once it completes.
    """
    return Table(spark, folder or new_folder(spark, "ledger"), LEDGER_SCHEMA)


def scan_secrets(
    file_versions: DataFrame,
    ledger: Table | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and return each row's ``path_cols``, ``blob_id`` and ``secrets``.

    ``secrets`` lists ``(kind, start, end)`` with code point offsets, sorted by start and then rule
    order. Findings from inactive rule versions remain in the ledger but are not returned.

    Null text is treated as an empty blob, and text is not truncated. Each input row produces one
    output row, even if its path is null, duplicated or shared. Other columns are ignored. Empty
    input produces empty output.
    """
    ledger = ledger or open_ledger(file_versions.sparkSession)
    rules = list(dict.fromkeys(rules))
    blobs = file_versions.select(
        F.struct(*map(column, path_cols)).alias("path"),
        text_or_empty(text_col).alias("text"),
    ).withColumns(
        {
            "blob_id": F.unhex(F.sha2("text", 256)),
            "row_hash": F.xxhash64("path", "text"),
        }
    )
    paths = materialize(blobs.drop("text"))

    unscanned_blobs = _find_unscanned_blobs(blobs, paths, ledger.read(), rules)
    ledger.append(
        map_batches(unscanned_blobs, partial(_scan, rules=rules), ledger.read().schema)
    )

    findings = lookup(
        paths,
        materialize(_get_secrets_by_blob(ledger.read(), rules)),
        ["blob_id"],
        "left",
    )
    secrets = F.coalesce("secrets", F.array().cast(_SECRETS_SCHEMA))
    output_path_cols = [
        name for name in path_cols if name.lower() not in ("blob_id", "secrets")
    ]
    return findings.select(
        *(F.col("path")[name].alias(name) for name in output_path_cols),
        F.lower(F.hex("blob_id")).alias("blob_id"),
        secrets.alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    ledger: Table | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``.

    All rows and columns are preserved. Text without secrets, including null, is left unchanged and
    is not shuffled.
    """
    keyed_docs, key_col = with_row_key(docs, id_col, text_col)
    spans_col = unique_column_name("_secrets", docs)
    findings = scan_secrets(
        keyed_docs, ledger, rules, path_cols=[key_col], text_col=text_col
    )
    findings = findings.filter("size(secrets) > 0").select(
        key_col, F.col("secrets").alias(spans_col)
    )
    joined = sparse_lookup(
        keyed_docs, materialize(findings.dropDuplicates([key_col])), [key_col], "left"
    )
    text = column(text_col)
    masked = F.when(F.col(spans_col).isNull(), text).otherwise(
        _mask_spans(text, F.col(spans_col), mask)
    )
    return joined.withColumn(text_col, masked).drop(key_col, spans_col)


def _find_unscanned_blobs(
    blobs: DataFrame, paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row per blob that needs scanning, with its text and missing rule versions.

    New blobs that occur at a single path are scanned without a shuffle. For the rest, text is
    shuffled only for the representative row of each blob that needs scanning.
    """
    active_versions = _rule_versions_literal(rules)
    occurrences = paths.select("blob_id", "row_hash").unionByName(
        ledger.select("blob_id", "rule_versions"), allowMissingColumns=True
    )
    missing_versions = F.array_except(
        active_versions, F.flatten(F.collect_set("rule_versions"))
    )
    blob_states = materialize(
        occurrences.groupBy("blob_id")
        .agg(
            F.min("row_hash").alias("row_hash"),
            missing_versions.alias("rule_versions"),
            (F.count("*") > 1).alias("known"),
        )
        .filter("row_hash IS NOT NULL")
    )
    known_filter = KeyFilter(blob_states.filter("known"), ["blob_id"])
    pending_scans = materialize(
        known_filter.possible(blob_states).filter("size(rule_versions) > 0")
    )
    representatives = sparse_lookup(
        blobs, pending_scans, ["row_hash", "blob_id"], "inner"
    )
    new_blobs = known_filter.absent(blobs).withColumn("rule_versions", active_versions)
    output_cols = ["blob_id", "rule_versions", "text"]
    return new_blobs.select(output_cols).union(
        representatives.select(output_cols).dropDuplicates(["blob_id"])
    )


def _scan(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    """Scan each blob with its missing rule versions and yield batches of ledger entries."""
    rules_by_version = {rule.version: rule for rule in rules}
    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        batch_rules = [
            rules_by_version[v]
            for v in batch["rule_versions"].flatten().unique().to_pylist()
        ]
        candidate_rows = find_candidate_rows(batch["text"], batch_rules)
        for row, text in zip(
            candidate_rows, decode_texts(batch["text"].take(candidate_rows))
        ):
            for version in batch["rule_versions"][row].as_py():
                findings[row] += [
                    (version, *span) for span in rules_by_version[version].spans(text)
                ]
        yield batch.drop_columns("text").append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )


def _get_secrets_by_blob(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the sorted findings of the active rules per blob, omitting blobs with no findings."""
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    findings = (
        ledger.select("blob_id", F.inline("findings"))
        .withColumn(
            "rule_no",
            F.array_position(_rule_versions_literal(rules), F.col("rule_version")) - 1,
        )
        .filter("rule_no >= 0")
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule_no", "end")))
    secrets = F.transform(
        sorted_spans, lambda span: F.struct(kinds[span.rule_no], span.start, span.end)
    )
    return findings.groupBy("blob_id").agg(
        secrets.cast(_SECRETS_SCHEMA).alias("secrets")
    )


def _rule_versions_literal(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the given spans of ``text`` with ``mask``, merging spans that overlap.

    With starts and ends sorted independently, unmasked text runs from each end to the next start.
    """
    ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    starts = F.concat(spans["start"], F.array(F.length(text)))
    gaps = F.zip_with(
        ends, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    unmasked_spans = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
    return F.array_join(extract_spans(text, unmasked_spans), mask)
