"""Apply catalog edits to the product dimension, ordered by ``requested_at``, then ``edit_id``.

Edits are not replayed row by row. Each edit's effect is derived from the previous edit for the
same product name, so a whole batch needs only a few joins and one ordered pass.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import whole_seconds
from starloom.functions.keys import (
    PRODUCT_PREFIX,
    VERSION_PREFIX,
    format_key,
    key_number,
)
from starloom.functions.text import match_key, title_case
from starloom.operators.keyed import first_per_key
from starloom.operators.products import get_max_keys, get_products_by_name
from starloom.scaling import lookup, materialize, number_rows, settle, walk_groups
from starloom.schemas import CATALOG_EDITS, EDIT_LOG, PRODUCTS, REJECTED_EDITS

EDIT_ORDER = ("requested_at", "edit_id")


class EditResult(NamedTuple):
    """The resulting product versions and the rejected edits, with their rejection reasons."""

    versions: DataFrame
    rejected: DataFrame


def filter_edits_by_kind(edits: DataFrame, *kinds: str) -> DataFrame:
    """Filter edits to the given kinds and add the ``name_key`` join key."""
    return edits.filter(F.col("edit_kind").isin(*kinds)).withColumn(
        "name_key", match_key("product_name")
    )


def get_active_prices(products: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``price_each`` for each product name with an active version."""
    active = products.filter("active_status = 'Y'")
    return get_products_by_name(active).select("name_key", "product_id", "price_each")


def validate_price_changes(edits: DataFrame, active_prices: DataFrame) -> DataFrame:
    """Return price changes with the matching ``product_id`` and a rejection ``reason``, if any."""
    product_ids = active_prices.select("name_key", "product_id")
    reason = """CASE WHEN product_id IS NULL THEN 'product_not_found'
                     WHEN price_each IS NULL THEN 'price_missing' END"""
    changes = lookup(
        filter_edits_by_kind(edits, "change"), product_ids, ["name_key"], "left"
    )
    return changes.withColumn("reason", F.expr(reason))


def change_prices(products: DataFrame, edits: DataFrame) -> EditResult:
    """Apply the ``change`` edits and return the full dimension.

    Each active version matching the edit's name is expired and replaced by a new version (SCD
    Type 2). A version that already has the price is unchanged, and a null price is set in place.
    """
    updated, new_versions, rejected = _resolve_price_changes(products, edits)
    max_version_no, _ = get_max_keys(products)
    versions = updated.unionByName(
        _assign_version_keys(new_versions, max_version_no), True
    )
    return EditResult(versions.select(*PRODUCTS), rejected)


def add_products(products: DataFrame, edits: DataFrame) -> EditResult:
    """Apply the ``add`` edits and return only the new versions, with names in title case.

    For each name without an active version, the first complete edit is accepted. The ``made_by``
    column identifies the edit that created each version.
    """
    additions = filter_edits_by_kind(edits, "add").withColumn(
        "is_complete",
        F.expr("coalesce(name_key != '' AND price_each IS NOT NULL, false)"),
    )
    active_names = settle(get_active_prices(products).select("name_key"))
    unmatched = lookup(
        additions.filter("is_complete"), active_names, ["name_key"], "anti"
    )
    # Title casing changes the key for a few letters (U+00DF, U+00B5), so check the stored form too.
    title_cased = unmatched.withColumn(
        "product_name", title_case(F.trim("product_name"))
    )
    title_cased = title_cased.select(
        match_key("product_name").alias("name_key"),
        *EDIT_ORDER,
        "product_name",
        "price_each",
    )
    eligible = lookup(title_cased, active_names, ["name_key"], "anti")
    accepted = number_rows(
        first_per_key(eligible, ["name_key"], EDIT_ORDER), EDIT_ORDER, "new_no"
    )

    max_version_no, max_product_no = get_max_keys(products)
    versions = accepted.withColumns(
        {
            "product_key": format_key(
                VERSION_PREFIX, F.expr(f"new_no + {max_version_no}")
            ),
            "product_id": format_key(
                PRODUCT_PREFIX, F.expr(f"new_no + {max_product_no}")
            ),
            "last_update_date": whole_seconds("requested_at"),
            "active_status": F.lit("Y"),
            "action_flag": F.lit("I"),
        }
    )
    rejected = additions.join(accepted.select("edit_id"), "edit_id", "anti").withColumn(
        "reason", F.expr("if(is_complete, 'already_exists', 'incomplete')")
    )
    made_by = F.struct(*EDIT_ORDER).alias("made_by")
    return EditResult(
        versions.select(*PRODUCTS, made_by), rejected.select(*REJECTED_EDITS)
    )


def correct_prices(products: DataFrame, edits: DataFrame) -> EditResult:
    """Apply the ``correct`` edits to expired versions in place and return the full dimension.

    Each version also includes its ``old_price`` and the ``applied_edit_id``, if any.
    """
    corrections = edits.filter("edit_kind = 'correct'")
    complete = corrections.filter(
        "price_each IS NOT NULL AND product_key IS NOT NULL"
    ).select("product_key", *EDIT_ORDER, "price_each")
    latest = first_per_key(
        complete, ["product_key"], EDIT_ORDER, descending=True
    ).selectExpr("product_key", "price_each AS new_price", "edit_id AS applied_edit_id")
    versions = lookup(
        products, settle(latest), ["product_key"], "left", where="active_status = 'N'"
    ).withColumns(
        {
            "price_each": F.coalesce("new_price", "price_each"),
            "old_price": F.col("price_each"),
        }
    )

    reason = """CASE WHEN product_key IS NULL THEN 'key_missing'
                     WHEN active_status IS NULL THEN 'key_not_found'
                     WHEN active_status != 'N' THEN 'version_active'
                     WHEN price_each IS NULL THEN 'price_missing' END"""
    validated = lookup(
        corrections,
        products.select("product_key", "active_status"),
        ["product_key"],
        "left",
    ).withColumn("reason", F.expr(reason))
    return EditResult(
        versions.select(*PRODUCTS, "old_price", "applied_edit_id"),
        validated.filter("reason IS NOT NULL").select(*REJECTED_EDITS),
    )


def apply_edits(products: DataFrame, edits: DataFrame) -> EditResult:
    """Apply edits of all kinds as one ordered sequence and return the full dimension.

    Additions are independent of other kinds, changes depend only on when a name was added, and
    corrections only on when a version expired. Each kind is therefore applied in turn, rejecting
    edits that precede their dependencies. Additions and changes share one surrogate key sequence.
    """
    added, rejected_additions = add_products(products, edits)
    addition_times = added.select(
        match_key("product_name").alias("name_key"), "made_by"
    )
    changes = lookup(
        filter_edits_by_kind(edits, "change"), addition_times, ["name_key"], "left"
    )
    changes, early_changes = _split_by_dependencies(
        changes, {"product_not_found": "made_by"}
    )

    all_products = products.unionByName(added, allowMissingColumns=True)
    updated, successors, rejected_changes = _resolve_price_changes(
        all_products, changes
    )
    updated = materialize(updated.withColumn("origin_no", key_number("product_key")))
    new_versions = (
        updated.filter("made_by IS NOT NULL")
        .drop("product_key")
        .unionByName(successors)
    )
    keyed_versions = _assign_version_keys(new_versions, get_max_keys(products)[0])
    versions = updated.filter("made_by IS NULL").unionByName(keyed_versions)

    validity = walk_groups(
        versions, ["origin_no"], ["made_by"], following={"retired_by": "made_by"}
    )
    validity = settle(validity.select("product_key", "made_by", "retired_by"))
    corrections = lookup(
        edits.filter("edit_kind = 'correct'"), validity, ["product_key"], "left"
    )
    corrections, early_corrections = _split_by_dependencies(
        corrections, {"key_not_found": "made_by", "version_active": "retired_by"}
    )
    corrected, rejected_corrections = correct_prices(versions, corrections)

    unknown_edits = edits.filter("edit_kind NOT IN ('add', 'change', 'correct')")
    rejected = unknown_edits.selectExpr(*CATALOG_EDITS, "'unknown_kind' AS reason")
    for df in (rejected_additions, early_changes, rejected_changes):
        rejected = rejected.union(df)
    return EditResult(
        corrected, rejected.union(early_corrections).union(rejected_corrections)
    )


def get_edit_outcomes(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the outcome of each addition and price change when applied as one sequence."""
    requests = filter_edits_by_kind(edits, "add", "change").select(
        "name_key", "edit_kind", *EDIT_ORDER, "price_each"
    )
    is_valid = F.expr("coalesce(name_key != '' AND price_each IS NOT NULL, false)")
    valid = requests.filter(is_valid)

    active_prices = get_active_prices(products).selectExpr(
        "name_key", "price_each AS listed_price", "true AS is_listed"
    )
    first_additions = (
        valid.filter("edit_kind = 'add'")
        .groupBy("name_key")
        .agg(F.expr("min((requested_at, edit_id)) AS added_at"))
    )
    initial_state = settle(active_prices.join(first_additions, "name_key", "full"))
    product_exists = "coalesce(is_listed, added_at < (requested_at, edit_id), false)"
    price_updates = (
        lookup(valid, initial_state, ["name_key"], "left")
        .withColumn("found", F.expr(product_exists))
        .withColumn(
            "sets",
            F.expr("if(if(edit_kind = 'add', NOT found, found), price_each, NULL)"),
        )
    )
    outcome = """CASE WHEN edit_kind = 'add' THEN if(found, 'exists', 'added')
                      WHEN NOT found THEN 'not_found'
                      WHEN price_before = price_each THEN 'unchanged'
                      ELSE 'changed' END"""
    classified = (
        walk_groups(
            price_updates, ["name_key"], EDIT_ORDER, previous={"last_set": "sets"}
        )
        .withColumn("price_before", F.coalesce("last_set", "listed_price"))
        .withColumn("price_after", F.coalesce("sets", "price_before"))
        .withColumn("outcome", F.expr(outcome))
    )
    invalid = requests.filter(~is_valid).withColumn("outcome", F.lit("invalid"))
    return classified.unionByName(invalid, allowMissingColumns=True).select(*EDIT_LOG)


def _resolve_price_changes(
    products: DataFrame, edits: DataFrame
) -> tuple[DataFrame, ...]:
    """Return the updated versions, their successors (without keys) and the rejected edits.

    On each successor, ``made_by`` identifies the edit that created it and ``origin_no`` the input
    version it derives from.
    """
    changes = validate_price_changes(edits, settle(get_active_prices(products)))
    lagged = walk_groups(
        changes.filter("reason IS NULL").selectExpr(
            "name_key", *EDIT_ORDER, "price_each AS asked"
        ),
        ["name_key"],
        EDIT_ORDER,
        previous={"asked_before": "asked"},
    )
    transitions = settle(lagged.filter("asked_before IS NULL OR asked_before != asked"))
    change_summary = transitions.groupBy("name_key").agg(
        F.expr("count(*) AS steps"),
        F.expr("max(if(asked_before IS NULL, asked, NULL)) AS asked_first"),
        F.expr("max((requested_at, edit_id)).edit_id AS last_edit_id"),
    )
    existing = lookup(
        products.withColumn("name_key", match_key("product_name")),
        settle(change_summary),
        ["name_key"],
        "left",
        where="active_status = 'Y'",
    )
    is_expired = "steps > 1 OR price_each != asked_first"
    updated = existing.withColumns(
        {
            "price_each": F.coalesce("price_each", "asked_first"),
            "active_status": F.expr(f"if({is_expired}, 'N', active_status)"),
        }
    )

    successors = lookup(
        transitions,
        settle(existing.filter("steps IS NOT NULL")),
        ["name_key"],
        where="asked_before IS NOT NULL OR price_each != asked",
    ).select(
        F.struct(*EDIT_ORDER).alias("made_by"),
        key_number("product_key").alias("origin_no"),
        "product_id",
        "product_name",
        F.expr("asked AS price_each"),
        F.expr("if(edit_id = last_edit_id, 'Y', 'N') AS active_status"),
        whole_seconds("requested_at").alias("last_update_date"),
        F.expr("'U' AS action_flag"),
    )
    rejected = changes.filter("reason IS NOT NULL").select(*REJECTED_EDITS)
    return updated.select(*products.columns), successors, rejected


def _assign_version_keys(versions: DataFrame, max_version_no: int) -> DataFrame:
    """Assign sequential surrogate keys in edit order, starting after ``max_version_no``."""
    numbered = number_rows(versions, ["made_by", "origin_no"], "new_no")
    key = format_key(VERSION_PREFIX, F.expr(f"new_no + {max_version_no}"))
    return numbered.withColumn("product_key", key).drop("new_no")


def _split_by_dependencies(
    edits: DataFrame, deps: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split edits into those that follow all their dependencies and rejects with a ``reason``.

    ``deps`` maps each rejection reason to the column holding the prerequisite edit, if any.
    """
    edit_order = F.struct(*EDIT_ORDER)
    reasons = (
        F.when(edit_order < F.col(dep_col), reason) for reason, dep_col in deps.items()
    )
    validated = settle(
        edits.select(*CATALOG_EDITS, F.coalesce(*reasons).alias("reason"))
    )
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    )
