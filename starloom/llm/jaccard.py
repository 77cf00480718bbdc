"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If ``A`` is the document-shingle incidence matrix, ``A @ A.T`` holds the size of every
intersection. Bounds derived from the set sizes prune all but a few of its blocks:

1. Identical sets are deduplicated.
2. ``incidence`` drops the columns that occur in only one row, and sorts the rest rarest first.
3. Rows with too few remaining columns to reach the threshold are dropped.
4. When counting links, similar rows that are now identical are merged.
5. ``tiles`` multiplies the blocks of rows that share one of their rarest columns.

Shingles are compared by hash. Nothing is sampled or capped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import unique_column_name
from starloom.llm import incidence
from starloom.llm.columns import column, text_or_empty, with_row_key
from starloom.llm.components import connected_components
from starloom.llm.tiles import spanning_forests
from starloom.scaling import KeyFilter, lookup, materialize, sparse_lookup


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle Jaccard similarity is at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are n-grams of ``width``
    words; a shorter text forms a single shingle. The result has one row per id: the id,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``n_links``
    (the number of other documents it is linked to, including exact duplicates).

    Texts that are null or have no words are never linked. Texts are not truncated, and the
    threshold is inclusive. Ids are integers; rows with a null id are excluded, and for duplicate
    ids the text with the most shingles is used. Other columns are ignored. Empty input produces
    an empty result.
    """
    clusters = _classes(docs, id_col, text_col, width, percent, count_links=True)
    return clusters.select(
        F.col("doc_id").alias(id_col), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``.

    All columns are preserved. Rows with a null id are kept without being compared. Links are not
    counted, so the cost of a cluster of near duplicates is linear in its size.
    """
    clusters = _classes(docs, id_col, text_col, width, percent, count_links=False)
    return _keep_representatives(docs, id_col, text_col, clusters, "component_id")


def _classes(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    width: int,
    percent: int,
    count_links: bool,
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    texts = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    ).filter("doc_id IS NOT NULL")
    members = _group_identical_sets(incidence.profile_shingle_sets(texts, width))
    sets = members.filter("doc_id = set_id")

    representatives = _keep_representatives(texts, "doc_id", "text", members, "set_id")
    rows = incidence.find_shared_columns(representatives, sets, width)
    sized = rows.join(sets.select("set_id", "n_shingles", "copies"), "set_id")
    overlap_slack = F.expr(f"size(columns) - (n_shingles * {percent} + 99) div 100")
    rows = materialize(
        sized.withColumn("prefix", overlap_slack + 1).filter("prefix > 0")
    )
    if count_links:
        equivalent_sets = _find_equivalent_sets(rows, percent)
        rows = sparse_lookup(rows, equivalent_sets, ["set_id"], "left")
        rows = _merge_equivalent_sets(
            rows.filter("twin_id IS NULL OR twin_id = set_id")
        )
        members = _merge_equivalent_sets(
            lookup(members, equivalent_sets, ["set_id"], "left")
        )

    forests = spanning_forests(rows, percent, count_links)
    roots = connected_components(forests.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    linked = materialize(
        forests.drop("root")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
    )
    return lookup(members, linked, ["set_id"], "left").withColumns(
        {
            "component_id": F.coalesce("root", "set_id"),
            "n_links": F.expr("coalesce(n_links, 0) + copies - 1"),
        }
    )


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per id, with its set's smallest id (``set_id``) and number of ``copies``."""
    largest_profile = F.max(
        F.struct("n_shingles", "text_hash", "fingerprint", "probes")
    )
    documents = materialize(
        profiles.groupBy("doc_id")
        .agg(largest_profile.alias("best"), F.count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "best.*")
    )
    duplicate_sets = materialize(
        documents.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    defaults = {
        "set_id": F.coalesce("set_id", "doc_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    members = lookup(documents, duplicate_sets, ["fingerprint"], "left").withColumns(
        defaults
    )
    return materialize(members.drop("fingerprint"))


def _find_equivalent_sets(rows: DataFrame, percent: int) -> DataFrame:
    """Map equivalent sets to their group's smallest id (``twin_id``) and total number of copies.

    Equivalent sets are linked, equal in size, and differ only in shingles found in no other set,
    as with templated documents. They have the same links, so one can represent the whole group.
    """
    meets_threshold = (
        f"{100 + percent} * bigint(size(columns)) >= {2 * percent} * n_shingles"
    )
    keyed, key = with_row_key(rows.filter(meets_threshold), "n_shingles", "columns")
    keyed = materialize(keyed.select("set_id", "copies", key))
    groups = materialize(
        keyed.groupBy(key)
        .agg(F.min("set_id"), F.sum("copies"), F.count("*"))
        .toDF(key, "twin_id", "twin_copies", "sets")
        .filter("sets > 1")
    )
    return materialize(
        lookup(keyed, groups, [key]).select("set_id", "twin_id", "twin_copies")
    )


def _merge_equivalent_sets(rows: DataFrame) -> DataFrame:
    merged = {
        "set_id": F.coalesce("twin_id", "set_id"),
        "copies": F.coalesce("twin_copies", "copies"),
    }
    return rows.withColumns(merged).drop("twin_id", "twin_copies")


def _keep_representatives(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    members: DataFrame,
    representative_col: str,
) -> DataFrame:
    """Keep one row per id that equals its ``representative_col``.

    Rows that the key filter rules out as duplicates bypass the shuffle.
    """
    key, keep_col, hash_col = (
        unique_column_name(name, docs) for name in ("_id", "_stays", "_text_hash")
    )
    duplicates = materialize(
        members.filter(f"doc_id <> {representative_col} OR n_rows > 1")
        .selectExpr("doc_id", f"doc_id = {representative_col}", "text_hash")
        .toDF(key, keep_col, hash_col)
    )
    keyed = docs.withColumn(key, column(id_col).cast("bigint"))
    key_filter = KeyFilter(duplicates, [key])
    candidates = key_filter.possible(keyed).filter(F.col(key).isNotNull())
    is_representative = F.col(keep_col) & (
        F.col(hash_col) == F.xxhash64(text_or_empty(text_col))
    )
    deduplicated = (
        lookup(candidates, duplicates, [key], "left", skewed=False)
        .filter(F.col(keep_col).isNull() | is_representative)
        .drop(keep_col, hash_col)
        .dropDuplicates([key])
    )
    unmatched = key_filter.absent(keyed).filter(F.col(key).isNotNull())
    return (
        unmatched.union(keyed.filter(F.col(key).isNull())).union(deduplicated).drop(key)
    )
