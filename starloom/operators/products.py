"""Product dimension (SCD Type 2): one row per price version, effective until the next starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import (
    PRODUCT_PREFIX,
    VERSION_PREFIX,
    format_key,
    key_number,
)
from starloom.functions.measures import row_count
from starloom.functions.text import match_key
from starloom.operators.keyed import first_per_key
from starloom.scaling import (
    is_small,
    lookup,
    materialize,
    running_totals,
    settle,
    together,
    walk_groups,
)
from starloom.schemas import PRODUCTS

VERSION_ORDER = ("last_update_date", "price_each")


def get_first_seen_prices(orders: DataFrame) -> DataFrame:
    """Return the earliest order date and the order line count for each product and price."""
    return orders.groupBy(match_key("product").alias("name_key"), "price_each").agg(
        F.min("order_date").alias("first_seen"), row_count("order_lines")
    )


def detect_price_changes(orders: DataFrame) -> DataFrame:
    """Return each product's initial price and every change, including price reversions."""
    observed_prices = orders.select(
        match_key("product").alias("name_key"),
        F.expr("order_date AS valid_from"),
        "price_each",
    ).distinct()
    with_previous = walk_groups(
        observed_prices,
        ["name_key"],
        ["valid_from", "price_each"],
        previous={"previous_price": "price_each"},
    )
    return with_previous.filter(
        "previous_price IS NULL OR previous_price != price_each"
    )


def build_product_dimension(orders: DataFrame, every_change: bool = False) -> DataFrame:
    """Build a batch's price versions, with keys numbered from 1 by name, start date and price.

    By default, only the first occurrence of a price creates a version. With ``every_change``,
    reverting to an earlier price also creates one.
    """
    versions = walk_groups(
        _build_candidate_versions(orders, every_change).withColumn(
            "product_id", F.expr("string(NULL)")
        ),
        ["name_key"],
        VERSION_ORDER,
        position="version_no",
        following={"replaced_at": "last_update_date"},
    )
    keyed = _assign_surrogate_keys(
        versions.withColumn("opens_product", F.expr("version_no = 1")), 0, 0
    )
    status = F.expr("if(replaced_at IS NULL, 'Y', 'N')")
    return keyed.withColumn("active_status", status).select(*PRODUCTS)


def merge_product_versions(
    stored: DataFrame, orders: DataFrame, every_change: bool = False
) -> DataFrame:
    """Merge a batch's price versions into the stored dimension. The merge is idempotent.

    Existing keys are preserved and new keys continue the sequence. Versions are ordered by
    effective date, even if they arrive late, and a new version is dropped if its price equals
    that of the preceding version.
    """
    candidates, (max_version_no, max_product_no) = together(
        stored.sparkSession,
        lambda: _build_candidate_versions(orders, every_change),
        lambda: get_max_keys(stored),
    )
    new_versions = _assign_surrogate_keys(
        _drop_unchanged_prices(candidates, stored), max_version_no, max_product_no
    )
    new_versions = new_versions.withColumn("active_status", F.lit("N")).select(
        *PRODUCTS
    )
    return _activate_latest(stored.unionByName(new_versions), max_version_no)


def get_max_keys(products: DataFrame) -> tuple[int, int]:
    """Return the highest version and product numbers in use, each defaulting to 0."""
    next_version_no, next_product_no = get_next_keys(products).first()
    return next_version_no - 1, next_product_no - 1


def get_next_keys(products: DataFrame) -> DataFrame:
    """Return a single row with the next available version and product numbers."""
    return products.agg(
        (F.zeroifnull(F.max(key_number("product_key"))) + 1).alias("next_version_no"),
        (F.zeroifnull(F.max(key_number("product_id"))) + 1).alias("next_product_no"),
    )


def get_products_by_name(products: DataFrame) -> DataFrame:
    """Return the version with the highest surrogate key for each ``name_key``."""
    named_products = products.filter("product_name IS NOT NULL").withColumns(
        {"name_key": match_key("product_name"), "key_no": key_number("product_key")}
    )
    columns = ["name_key", "key_no", "product_id", "product_name", "price_each"]
    return first_per_key(
        named_products.select(*columns), ["name_key"], ["key_no"], descending=True
    )


def lookup_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order with a matching product, adding the product ID and stored name."""
    product_lookup = settle(
        get_products_by_name(products).select("name_key", "product_id", "product_name")
    )
    keyed = orders.withColumn("name_key", match_key("product"))
    return lookup(keyed, product_lookup, ["name_key"]).drop("name_key")


def _build_candidate_versions(orders: DataFrame, every_change: bool) -> DataFrame:
    """Build a batch's versions without keys, using the product name variant that sorts first."""
    variant_prices = materialize(
        orders.groupBy("product", "price_each").agg(
            F.min("order_date").alias("order_date")
        )
    )
    if every_change:
        version_starts = detect_price_changes(orders).withColumnRenamed(
            "valid_from", "last_update_date"
        )
    else:
        version_starts = get_first_seen_prices(variant_prices).withColumnRenamed(
            "first_seen", "last_update_date"
        )
    canonical_names = variant_prices.groupBy(
        match_key("product").alias("name_key")
    ).agg(F.expr("min(trim(product)) AS product_name"))
    return lookup(
        settle(version_starts.select("name_key", *VERSION_ORDER)),
        canonical_names,
        ["name_key"],
    )


def _drop_unchanged_prices(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep candidates whose price differs from the product's preceding version."""
    existing_products = get_products_by_name(stored).selectExpr(
        "name_key", "product_id", "product_name AS stored_name"
    )
    candidates = settle(
        lookup(candidates, existing_products, ["name_key"], "left").selectExpr(
            "product_id",
            "if(product_id IS NULL, name_key, NULL) AS new_name",
            "coalesce(stored_name, product_name) AS product_name",
            *VERSION_ORDER,
            "true AS is_candidate",
        )
    )
    if not is_small(stored):
        stored = lookup(
            stored, candidates.select("product_id").distinct(), ["product_id"], "semi"
        )
    timeline = candidates.unionByName(
        stored.selectExpr(
            "product_id", *VERSION_ORDER, "false AS is_candidate", "product_key"
        ),
        allowMissingColumns=True,
    )
    # Wrap the price in a struct so that a preceding version with a null price is not skipped.
    with_previous = walk_groups(
        timeline.withColumn("priced", F.struct("price_each")),
        ["product_id", "new_name"],
        [*VERSION_ORDER, "is_candidate", "product_name", "product_key"],
        previous={"before": "priced"},
    )
    return with_previous.filter(
        "is_candidate AND NOT before.price_each <=> price_each"
    ).selectExpr(
        "product_id",
        "product_name",
        *VERSION_ORDER,
        "product_id IS NULL AND before IS NULL AS opens_product",
    )


def _assign_surrogate_keys(
    versions: DataFrame, max_version_no: int, max_product_no: int
) -> DataFrame:
    """Assign sequential keys to new versions and products, starting after the given maximums."""
    numbered = running_totals(
        versions,
        ["product_name", *VERSION_ORDER],
        versions_so_far=F.lit(1),
        products_so_far=F.expr("int(opens_product)"),
    )
    new_product_id = format_key(
        PRODUCT_PREFIX, F.expr(f"products_so_far + {max_product_no}")
    )
    return numbered.withColumns(
        {
            "product_key": format_key(
                VERSION_PREFIX, F.expr(f"versions_so_far + {max_version_no}")
            ),
            "product_id": F.coalesce("product_id", new_product_id),
            "action_flag": F.expr("if(opens_product, 'I', 'U')"),
        }
    )


def _activate_latest(versions: DataFrame, max_version_no: int) -> DataFrame:
    """Mark only the latest version active for each product with a key above ``max_version_no``."""
    versions = versions.withColumn("key_no", key_number("product_key"))
    latest = (
        versions.groupBy("product_id")
        .agg(
            F.expr("max((last_update_date, key_no)).key_no AS active_no"),
            F.expr("max(key_no) AS highest_no"),
        )
        .filter(f"highest_no > {max_version_no}")
    )
    status = "if(active_no IS NULL, active_status, if(key_no = active_no, 'Y', 'N'))"
    joined = lookup(versions, settle(latest), ["product_id"], "left")
    return joined.withColumn("active_status", F.expr(status)).select(*PRODUCTS)
