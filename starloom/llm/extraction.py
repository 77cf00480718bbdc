"""Extract the main text of web pages using wrapper induction.

The DOM trees of a host's pages are aligned into a wrapper. Nodes whose text is constant across
pages are boilerplate; the article is the varying text under the headline. Menus, ads and comments
vary too, so their structure in the wrapper and their names in the markup are also used as signals.
If a host has only one page, extraction relies on those signals and on text density.

Spark counts how many distinct pages contain each slot and each text in that slot, per host and per
layout within it. These counts determine what is constant. Only for alignment is a host partitioned
into groups of bounded size, with pages of the same layout colocated. Pages are therefore shuffled
once, and a very large host is spread across the cluster. Pages are reparsed for counting,
partitioning and extraction to avoid storing them.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.article import article_text
from starloom.llm.census import content_key, layout_key, marks, tallies
from starloom.llm.columns import column, text_or_empty
from starloom.llm.page_tree import Node, parse_page
from starloom.llm.tasks import annotate, map_groups
from starloom.llm.words import decode_texts
from starloom.llm.wrapper import Wrapper, content_of
from starloom.scaling import lookup, materialize

# A layout with fewer pages in a group is aligned with all the group's pages to learn its structure.
MIN_LAYOUT_PAGES = 5

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = "layout bigint, content bigint, marks array<bigint>"


def extract_main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    group_size: int = 32,
) -> DataFrame:
    """Return each page's id, URL and main ``text``. About ``group_size`` pages share a wrapper.

    The text is the article's blocks in page order, joined by newlines, with character references
    decoded and whitespace collapsed within each block. It does not depend on partitioning.

    Null or empty HTML produces an empty text, and malformed or very long HTML is parsed in full. A
    page without a URL is extracted on its own. Each input row produces one output row, and duplicate
    pages count once per host. Other columns are ignored. Empty input produces an empty result.
    """
    host = F.regexp_extract(F.lower(text_or_empty(url_col)), _HOST_PATTERN, 1)
    rows = pages.select(
        column(id_col).alias("page_id"),
        column(url_col).cast("string").alias("url"),
        text_or_empty(html_col).alias("html"),
        host.alias("host"),
    )
    rows = rows.withColumn("draw", F.xxhash64("page_id", "url", "html"))
    outlines = annotate(
        rows.drop("page_id", "url"), "html", _compute_outlines, _OUTLINE_SCHEMA
    )
    outlines = materialize(outlines.drop("html"))
    n_groups = F.ceil(F.count("*") / group_size)
    large_hosts = materialize(
        outlines.groupBy("host").agg(n_groups.alias("groups")).filter("groups > 1")
    )
    large_layouts = materialize(
        outlines.groupBy("host", "layout")
        .agg(n_groups.alias("span"))
        .filter("span > 1")
    )

    def assign_groups(df: DataFrame) -> DataFrame:
        """Salt each layout over as many of its host's groups as it fills, from a hashed offset."""
        sized = lookup(df, large_hosts, ["host"], "left", keys_from=outlines)
        sized = lookup(
            sized, large_layouts, ["host", "layout"], "left", keys_from=outlines
        )
        group_id = F.expr("pmod(pmod(layout, groups) + pmod(draw, span), groups)")
        return (
            sized.fillna(1, ["groups", "span"])
            .withColumn("part", group_id)
            .drop("groups", "span")
        )

    grouped = assign_groups(
        annotate(rows, "html", _compute_layout_keys, "layout bigint")
    ).unionByName(
        _count_shared_fingerprints(outlines, assign_groups(outlines)),
        allowMissingColumns=True,
    )
    schema = rows.selectExpr("page_id", "url", "html AS text").schema.toNullable()
    texts = map_groups(grouped, ["host", "part"], _extract_group, schema)
    return texts.toDF(id_col, url_col, "text")


def _compute_layout_keys(pages: pa.Array) -> dict:
    return {
        "layout": pa.array(
            [layout_key(parse_page(html)) for html in decode_texts(pages)]
        )
    }


def _compute_outlines(pages: pa.Array) -> dict:
    trees = map(parse_page, decode_texts(pages))
    layouts, contents, fingerprints = zip(
        *((layout_key(t), content_key(t), marks(t)) for t in trees)
    )
    return {
        "layout": pa.array(layouts),
        "content": pa.array(contents),
        "marks": pa.array(fingerprints),
    }


def _count_shared_fingerprints(
    outlines: DataFrame, grouped_outlines: DataFrame
) -> DataFrame:
    """Return host and layout page counts for each group's fingerprints seen on multiple pages."""
    fingerprint = F.explode("marks").alias("mark")
    key = F.xxhash64("host", "mark").alias("key")
    distinct_pages = (
        outlines.filter("host != ''")
        .groupBy("host", "content")
        .agg(F.min(F.struct("layout", "marks")).alias("first"))
        .select("host", "first.*")
    )
    counts = materialize(
        distinct_pages.select("host", "layout", fingerprint)
        .groupBy(key, "layout")
        .agg(F.count("*").alias("in_layout"))
        .withColumn("in_host", F.expr("sum(in_layout) OVER (PARTITION BY key)"))
        .filter("in_host > 1")
    )
    group_fingerprints = grouped_outlines.select(
        "host", "part", "layout", fingerprint
    ).select("*", key)
    shared = lookup(
        group_fingerprints, counts.select("key", "in_host").distinct(), ["key"]
    )
    return (
        lookup(shared, counts.drop("in_host"), ["key", "layout"], "left")
        .drop("key")
        .distinct()
    )


def _extract_group(group: pa.Table) -> pa.Table:
    """Extract each page's text from a group containing page rows and fingerprint count rows."""
    counts = group.filter(group["mark"].is_valid())
    group = group.filter(group["mark"].is_null()).sort_by("draw")
    trees = [parse_page(html) for html in decode_texts(group["html"])]
    has_host = group["host"][0].as_py()
    wrappers = (
        _induce_wrappers(trees, counts)
        if has_host
        else [Wrapper([tree]) for tree in trees]
    )
    texts = list(map(article_text, trees, wrappers))
    return pa.table(
        {
            "page_id": group["page_id"],
            "url": group["url"],
            "text": pa.array(texts, pa.string()),
        }
    )


def _induce_wrappers(trees: list[Node], counts: pa.Table) -> list[Wrapper]:
    """Return the wrapper for each page in a group."""
    host_counts, layout_counts = {}, defaultdict(dict)
    for row in counts.select(["layout", "mark", "in_host", "in_layout"]).to_pylist():
        host_counts[row["mark"]] = row["in_host"]
        layout_counts[row["layout"]][row["mark"]] = row["in_layout"] or 1
    layouts, trees_by_layout, node_counts = (
        list(map(layout_key, trees)),
        defaultdict(list),
        {},
    )
    for tree, layout in zip(trees, layouts):
        trees_by_layout[layout].append(tree)
        node_counts |= tallies(tree, host_counts, layout_counts[layout])
    layout_wrappers = {
        layout: Wrapper(pages, node_counts)
        for layout, pages in trees_by_layout.items()
        if len(set(map(content_of, pages))) >= MIN_LAYOUT_PAGES
    }
    fallback = (
        Wrapper(trees, node_counts)
        if len(layout_wrappers) < len(trees_by_layout)
        else None
    )
    return [layout_wrappers.get(layout, fallback) for layout in layouts]
